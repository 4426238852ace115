"""Ranked search over bit-sliced Bloom signatures, with exact results.

The index holds no words. Documents of similar size share a table of bits with one
column per document: each term of a document sets a few bits in its column, chosen
by hashes, and so do the facts that the term occurs at least 2, 4 or 8 times. A row
of the table, a slice, tells for one hash value which documents may hold a term.

The slices of a term, taken together, never miss a document that holds it. The sum
of the weights of a query's terms over these bitmaps is therefore an upper bound of
every document's score. The exact scores of the documents with the highest bounds
give a score that the k-th best has to reach; every document whose bound reaches it is
scored exactly from its text, and all others are proven to be worse.

Queries are a table too. They meet the index in blocks of bounded size by a join, so
neither passes through the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.text import Words, mix, slices, text_bytes
from marketlens.session import materialize

#: A count of at least this many is a fact of its own in the signature.
LEVELS = (1, 2, 4, 8)
#: Bits that a fact sets, and bits of a column per fact that it has to hold.
HASHES, SPACE = 4, 12
#: What the k-th best has to reach is found among this many times k documents: those
#: with the highest bounds, at most k from each table of slices.
FIRST = 10
#: Terms of documents that a task holds before it writes them, documents and bits per table of
#: slices, terms per block of queries, and terms that are looked up at once.
HELD, MOST_DOCS, MOST_BITS, BLOCK, AT_ONCE = 1 << 21, 2048, 1 << 25, 1 << 20, 256
TEXT = ["text_1", "text_2"]

_LETTERS = np.full(256, 32, np.uint8)
_LETTERS[128:] = np.arange(128, 256)
for _first, _last in ("09", "az"):
    _LETTERS[ord(_first):ord(_last) + 1] = np.arange(ord(_first), ord(_last) + 1)
_LETTERS[ord("A"):ord("Z") + 1] = _LETTERS[ord("a"):ord("z") + 1]


def term_counts(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, hash and count of every distinct term of each text. A term is a run
    of ASCII letters and digits and of all characters beyond ASCII, in lower case
    as far as ASCII goes."""
    data, offsets = text_bytes(column)
    words = Words(_LETTERS[data], offsets)
    order = np.lexsort((words.hashes, words.docs))
    docs, terms = words.docs[order], words.hashes[order]
    new = np.ones(len(docs), bool)
    new[1:] = (docs[1:] != docs[:-1]) | (terms[1:] != terms[:-1])
    first = np.flatnonzero(new)
    return docs[first].astype(np.int32), terms[first], np.diff(np.append(first, len(docs))).astype(np.int32)


def bit_places(terms: np.ndarray, level: np.ndarray | int) -> np.ndarray:
    """Hash values (term, bit) of a term's bits, before they are cut to a table's size."""
    salts = np.arange(1, HASHES + 1, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    return mix((terms + np.asarray(level, np.uint64) * np.uint64(0xA0761D6478BD642F))[:, None] + salts)


def _tables(docs: np.ndarray, terms: np.ndarray, counts: np.ndarray, n_docs: int) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
    """Documents, height and packed slices of each table."""
    facts = sum(np.bincount(docs[counts >= least], minlength=n_docs) for least in LEVELS)
    height = 1 << np.ceil(np.log2(np.maximum(facts * SPACE, 64))).astype(np.int64)
    for size in np.unique(height[facts > 0]):
        alike = np.flatnonzero((height == size) & (facts > 0))
        most = max(8, min(MOST_DOCS, MOST_BITS // int(size)))
        for start in range(0, len(alike), most):
            chosen = alike[start:start + most]
            column = np.full(n_docs, -1)
            column[chosen] = np.arange(len(chosen))
            bits = np.zeros((size, -(-len(chosen) // 8) * 8), bool)
            own = np.flatnonzero(column[docs] >= 0)
            for level, least in enumerate(LEVELS):
                own = own[counts[own] >= least]
                bits[bit_places(terms[own], level) & np.uint64(size - 1), column[docs[own]][:, None]] = True
            yield chosen, int(size), np.packbits(bits, axis=1)


def _build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, n_held = [], 0

    def rows() -> Iterator[pa.RecordBatch]:
        columns = [pa.concat_arrays([part.column(name) for part, *_ in held]) for name in ("doc_id", *TEXT)]
        shifts = np.cumsum([0, *(part.num_rows for part, *_ in held)], dtype=np.int32)
        docs = np.concatenate([own + shift for (_, own, _, _), shift in zip(held, shifts)])
        terms, counts = (np.concatenate([part[k] for part in held]) for k in (2, 3))
        sizes = np.bincount(docs, weights=counts, minlength=shifts[-1]).astype(np.int64)
        words, uses = np.unique(terms, return_counts=True)
        for chosen, height, packed in _tables(docs, terms, counts, int(shifts[-1])):
            lists = [pa.array([c.take(pa.array(chosen))], pa.list_(c.type)) for c in columns]
            blobs = [pa.array([x.tobytes()], pa.binary()) for x in (sizes[chosen], packed, words, uses)]
            yield pa.RecordBatch.from_arrays([*lists, pa.array([int(sizes[chosen].sum())]), pa.array([height]), *blobs],
                                             ["ids", *TEXT, "n_terms", "height", "sizes", "slices", "terms", "uses"])
            words, uses = words[:0], uses[:0]

    for batch in batches:
        for part in slices(batch, ["text"]):
            held.append((part.drop_columns(["text"]), *term_counts(part.column("text"))))
            n_held += len(held[-1][1])
            if n_held >= HELD:
                yield from rows()
                held, n_held = [], 0
    if n_held:
        yield from rows()


def with_text_hashes(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` with two hashes that stand for the text."""
    return docs.select("doc_id", "text", F.xxhash64("text").alias(TEXT[0]), F.xxhash64(F.lit(1), "text").alias(TEXT[1]))


def build_index(docs: DataFrame) -> DataFrame:
    """Signatures of all documents that have a term, one row per table of slices,
    and in how many of these documents each term is."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    return with_text_hashes(docs).mapInArrow(
        _build, f"ids array<{kind}>, text_1 array<bigint>, text_2 array<bigint>, n_terms bigint, height bigint, "
                "sizes binary, slices binary, terms binary, uses binary")


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, ["text"]):
            docs, terms, counts = term_counts(part.column("text"))
            yield pa.RecordBatch.from_arrays([part.column("item_id").take(pa.array(docs)), pa.array(terms.view(np.int64)), pa.array(counts, pa.int64())],
                                             ["item_id", "term", "times"])


def _blocks(asked: DataFrame) -> int:
    """Number of blocks that queries are cut into."""
    return int((asked.agg(F.sum(F.size("terms"))).first()[0] or 0) // BLOCK) + 1


def _meet(index: DataFrame, asked: DataFrame) -> DataFrame:
    """Every row of the index with every block of queries. ``asked`` has ``item_id``,
    ``least`` and the lists ``terms`` and ``weights``."""
    spark = index.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    packed = asked.groupBy(F.pmod(F.xxhash64("item_id"), F.lit(_blocks(asked))).alias("block")).agg(
        F.collect_list(F.struct("item_id", "least", "terms", "weights")).alias("queries")).select("queries")
    copies = materialize(packed, "queries").withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    return index.withColumn("part", F.pmod(F.xxhash64("sizes", "text_1"), F.lit(parts)).cast("int")).join(copies, "part").drop("part")


def _queries(cell: pa.ListScalar) -> Iterator[tuple[object, int, np.ndarray, np.ndarray]]:
    rows = cell.values
    least, terms, weights = rows.field("least").to_numpy(), rows.field("terms"), rows.field("weights")
    for k, item in enumerate(rows.field("item_id")):
        yield item, int(least[k]), terms[k].values.to_numpy().view(np.uint64), weights[k].values.to_numpy()


def _uses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            known = np.frombuffer(batch.column("terms")[row].as_buffer(), np.uint64)
            uses = np.frombuffer(batch.column("uses")[row].as_buffer(), np.int64)
            asked = np.unique(np.concatenate([terms for _, _, terms, _ in _queries(batch.column("queries")[row])]))
            asked = asked[np.isin(asked, known)]
            yield pa.RecordBatch.from_arrays([pa.array(asked.view(np.int64)), pa.array(uses[np.searchsorted(known, asked)])], ["term", "n"])


def gain(count, size, n_docs: int, n_terms: int):
    """What a term adds to a score per unit of weight, for numbers and columns of numbers."""
    length = 25 + 75 * size * n_docs // n_terms
    return 1_000_000_000 * count // (1000 * count + 8 * length)


def upper_bounds(slices_: np.ndarray, terms: np.ndarray, weights: np.ndarray, gains: np.ndarray) -> np.ndarray:
    """At least the score of every document of a table. ``gains`` has the most that a
    term can add by level and document."""
    height = np.uint64(len(slices_) - 1)
    total = np.zeros(gains.shape[1], np.int64)
    for start in range(0, len(terms), AT_ONCE):
        some, may = terms[start:start + AT_ONCE], None
        for level, extra in enumerate(np.diff(gains, axis=0, prepend=0)):
            held = np.bitwise_and.reduce(slices_[bit_places(some, level) & height], axis=1)
            may = held if may is None else may & held
            bits = np.unpackbits(may, axis=1, count=gains.shape[1])
            total += (weights[start:start + AT_ONCE].astype(float) @ bits).astype(np.int64) * extra
    return total


def _bounded(k: int | None, n_docs: int, n_terms: int) -> Callable:
    """Documents by query whose bound reaches ``least``, or only the k highest."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                sizes = np.frombuffer(batch.column("sizes")[row].as_buffer(), np.int64)
                bits = np.frombuffer(batch.column("slices")[row].as_buffer(), np.uint8).reshape(batch.column("height")[row].as_py(), -1)
                # Below the next level, a count is at most one less than that level.
                gains = np.array([*(gain(most - 1, sizes, n_docs, n_terms) for most in LEVELS[1:]), np.full(len(sizes), 1_000_000)])
                for item, least, terms, weights in _queries(batch.column("queries")[row]):
                    bounds = upper_bounds(bits, terms, weights, gains)
                    chosen = np.flatnonzero(bounds >= max(least, 1))
                    if k is not None and len(chosen) > k:
                        chosen = chosen[np.argpartition(-bounds[chosen], k - 1)[:k]]
                    lists = [batch.column(name)[row].values.take(pa.array(chosen)) for name in ("ids", *TEXT)]
                    yield pa.RecordBatch.from_arrays([pa.repeat(item, len(chosen)), *lists, pa.array(bounds[chosen])],
                                                     ["item_id", "doc_id", *TEXT, "bound"])
    return run


def _scores(n_docs: int, n_terms: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, ["text"]):
                docs, terms, counts = term_counts(part.column("text"))
                places = np.searchsorted(docs, np.arange(part.num_rows + 1))
                for row, (start, end) in enumerate(zip(places, places[1:])):
                    own, size = terms[start:end], int(counts[start:end].sum())
                    gains = np.append(gain(counts[start:end].astype(np.int64), size, n_docs, n_terms), 0)
                    items, scores = [], []
                    for item, _, asked, weights in _queries(part.column("queries")[row]):
                        at = np.searchsorted(own, asked)
                        at[own[np.minimum(at, end - start - 1)] != asked] = end - start
                        items.append(item)
                        scores.append(int((gains[at] * weights).sum()))
                    yield pa.RecordBatch.from_arrays([pa.array(items), *(pa.repeat(part.column(name)[row], len(items)) for name in TEXT),
                                                      pa.array(scores, pa.int64())], ["item_id", *TEXT, "score"])
    return run


def _exact(docs: DataFrame, found: DataFrame, asked: DataFrame, n_docs: int, n_terms: int) -> DataFrame:
    """``found`` with the exact ``score`` of each document, from its text. Equal texts
    are scored once, against a block of queries at a time."""
    pairs = found.select("item_id", *TEXT).distinct().join(asked, "item_id") \
        .groupBy(*TEXT, F.pmod(F.xxhash64("item_id"), F.lit(_blocks(asked))).alias("block")) \
        .agg(F.collect_list(F.struct("item_id", F.lit(0).cast("bigint").alias("least"), "terms", "weights")).alias("queries"))
    texts = with_text_hashes(docs).join(found.select(*TEXT).distinct(), TEXT, "left_semi").dropDuplicates(TEXT)
    kind = found.schema["item_id"].dataType.simpleString()
    scores = texts.join(pairs, TEXT).select("text", *TEXT, "queries") \
        .mapInArrow(_scores(n_docs, n_terms), f"item_id {kind}, text_1 bigint, text_2 bigint, score bigint")
    return found.join(scores, ["item_id", *TEXT])


def _best(scored: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
    return scored.filter("score > 0").withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def rank(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score``: the k best documents (``doc_id``,
    ``text``) for every item (``item_id``, ``text``), equal scores by document id.

    Only documents that share a term of some weight with an item are found; a null or
    empty text is never found and finds nothing. Repeated documents all count and are all
    found, a null id last. Repeated items count as one; items that share an id
    but not the text are one query with the terms of all. Items without an id are left out.
    """
    item_kind, kind = (t.schema[c].dataType.simpleString() for t, c in ((items, "item_id"), (docs, "doc_id")))
    index = materialize(build_index(docs), "signatures")
    terms = items.filter("item_id is not null").select("item_id", "text").distinct() \
        .mapInArrow(_query_terms, f"item_id {item_kind}, term bigint, times bigint") \
        .groupBy("item_id", "term").agg(F.sum("times").alias("times"))
    n_docs, n_terms = index.agg(F.sum(F.size("ids")), F.sum("n_terms")).first()
    result = f"item_id {item_kind}, rank int, doc_id {kind}, score bigint"
    if not n_docs:
        return docs.sparkSession.createDataFrame([], result)

    packed = terms.groupBy("item_id").agg(F.collect_list("term").alias("terms"), F.collect_list("times").alias("weights"))
    uses = _meet(index.filter(F.octet_length("terms") > 0).select("sizes", "text_1", "terms", "uses"), packed.withColumn("least", F.lit(0).cast("bigint"))) \
        .select("terms", "uses", "queries").mapInArrow(_uses, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n"))
    weight = F.floor(1000 * F.log(F.lit(2.0 * n_docs + 2) / (2 * F.col("n") + 1)))
    asked = terms.join(uses, "term").groupBy("item_id") \
        .agg(F.sort_array(F.collect_list(F.struct("term", (F.col("times") * weight).alias("weight")))).alias("t")) \
        .select("item_id", F.col("t.term").alias("terms"), F.col("t.weight").alias("weights"))
    asked = materialize(asked, "weights")
    tables = index.drop("terms", "uses")
    row = f"item_id {item_kind}, doc_id {kind}, text_1 bigint, text_2 bigint, bound bigint"
    highest = Window.partitionBy("item_id").orderBy(F.desc("bound"), *TEXT)
    most = FIRST * k
    first = _meet(tables, asked.withColumn("least", F.lit(0).cast("bigint"))).mapInArrow(_bounded(k, n_docs, n_terms), row) \
        .withColumn("place", F.row_number().over(highest)).filter(F.col("place") <= most)
    # An item with fewer than k documents so far has no score to reach.
    least = _best(_exact(docs, materialize(first, "first"), asked, n_docs, n_terms), k).groupBy("item_id") \
        .agg(F.when(F.count("*") >= k, F.min("score")).otherwise(0).alias("least"))
    found = materialize(_meet(tables, asked.join(least, "item_id")).mapInArrow(_bounded(None, n_docs, n_terms), row), "candidates")
    return _best(_exact(docs, found, asked, n_docs, n_terms), k).select("item_id", "rank", "doc_id", "score")
