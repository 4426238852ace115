"""Exact top-k search by BM25 over an inverted index in shards.

The index is a table with one row per shard: the shard's words in order of
their hash, and for each word the documents that have it. Queries are packed into
blocks. A task takes one block through a few shards, one after the other, and
keeps the best documents so far, so that later shards only look for better ones.

A query's words are mostly frequent ones, whose long lists decide little. Their
greatest contributions to each document are therefore added for many queries at a time, as
a product of two matrices, which together with the exact sum over the rare words bounds
each document's score. Only documents whose bound reaches the k-th best are
scored exactly. The rare words of several queries are added up together.

Word frequencies, document count and mean length are those of all shards, so the
best documents of each shard merge into exactly the best of all.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.text import Words, ragged, slices, text_bytes
from marketlens.session import materialize

K1, B = 1.2, 0.75
#: A word's contribution to a score counts in these parts, rounded, so that scores are sums
#: of whole numbers and the same in any order.
UNITS = 1_000_000
#: Words and documents per shard, and words per block of queries.
SHARD_WORDS, SHARD_DOCS, BLOCK_WORDS = 1 << 20, 1 << 15, 1 << 20
#: Shards that a task searches, on average. What it sends to Python at once grows with them.
TASK_SHARDS = 2
#: A word is frequent in a shard if at least one document in so many has it.
FREQUENT = 16
#: Postings and documents that are added up at a time, so that they stay in a core's cache.
RUN = 1 << 17
#: A document that has a word, and what the word adds to its score before weighting.
POSTING = np.dtype([("doc", np.int32), ("gain", np.float32)])
#: Rounding of the matrix product for each word, as a share of the greatest bound.
ROUNDING = 1e-7


def _postings(words: Words) -> tuple[np.ndarray, ...]:
    """Distinct words with the place of their first posting; documents and counts."""
    order = np.lexsort((words.docs, words.hashes))
    hashes, docs = words.hashes[order], words.docs[order]
    new = np.r_[True, (hashes[1:] != hashes[:-1]) | (docs[1:] != docs[:-1])] if len(hashes) else np.zeros(0, bool)
    first = np.flatnonzero(new)
    counts = np.diff(np.append(first, len(hashes)))
    hashes, docs = hashes[first], docs[first]
    terms, places = np.unique(hashes, return_index=True)
    return terms, np.append(places, len(hashes)), docs, counts


def _narrow(values: np.ndarray) -> np.ndarray:
    """The same numbers in as few bytes each as the greatest needs."""
    return values.astype(np.min_scalar_type(values.max(initial=0)))


def _build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ids, parts, held = [], [], 0

    def shard() -> pa.RecordBatch:
        words = object.__new__(Words)
        shifts = np.cumsum([0, *(p.n_docs for p in parts)])
        words.hashes = np.concatenate([p.hashes for p in parts])
        words.docs = np.concatenate([p.docs + s for p, s in zip(parts, shifts)])
        lengths = np.bincount(words.docs, minlength=shifts[-1])
        terms, places, docs, counts = _postings(words)
        packed = [terms, places.astype(np.int32), _narrow(docs), _narrow(counts), lengths]
        return pa.RecordBatch.from_arrays(
            [pa.array([pa.concat_arrays(ids).to_pylist()]), *[pa.array([x.tobytes()], pa.binary()) for x in packed],
             pa.array([int(lengths.sum())])],
            ["ids", "terms", "places", "docs", "counts", "lengths", "n_words"])

    for batch in batches:
        for part in slices(batch, ["text"]):
            parts.append(Words(*text_bytes(part.column("text"))))
            ids.append(part.column("doc_id"))
            held += len(parts[-1].hashes)
            if held >= SHARD_WORDS or sum(map(len, ids)) >= SHARD_DOCS:
                yield shard()
                ids, parts, held = [], [], 0
    if parts:
        yield shard()


def build_index(docs: DataFrame) -> DataFrame:
    """The index of all documents. A null or empty text is in it without words."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        _build, f"ids array<{kind}>, terms binary, places binary, docs binary, counts binary, lengths binary, n_words bigint")


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for terms, places in zip(batch.column("terms"), batch.column("places")):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.frombuffer(terms.as_buffer(), np.int64)),
                 pa.array(np.diff(np.frombuffer(places.as_buffer(), np.int32)), pa.int64())], ["term", "n"])


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, ["text"]):
            terms, places, docs, _ = _postings(Words(*text_bytes(part.column("text"))))
            yield pa.RecordBatch.from_arrays(
                [part.column("query_id").take(pa.array(docs)), pa.array(np.repeat(terms, np.diff(places)).view(np.int64))],
                ["query_id", "term"])


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A block of queries: their ids, the place of each one's first word, all words and weights."""
    parts = [batch for batch in batches if batch.num_rows]
    if parts:
        block = pa.Table.from_batches(parts).combine_chunks()
        name, terms, weights = (block[c].combine_chunks() for c in ("query_id", "terms", "weights"))
        arrays = [np.r_[0, np.cumsum(pc.list_value_length(terms).to_numpy(), dtype=np.int64)], terms.flatten().to_numpy(),
                  weights.flatten().to_numpy().astype(np.float32)]
        yield pa.RecordBatch.from_arrays(
            [pa.array([name.to_pylist()], pa.list_(name.type)), *[pa.array([x.tobytes()], pa.binary()) for x in arrays]],
            ["names", "starts", "asked", "weights"])


class Shard:
    """One row of the index, ready to be searched."""

    def __init__(self, row: dict, mean_length: float):
        read = lambda name, kind: np.frombuffer(row[name], kind)
        self.ids, self.terms = row["ids"], read("terms", np.int64).view(np.uint64)
        self.places, lengths = read("places", np.int32).astype(np.int64), read("lengths", np.int64)
        docs, counts = (read(name, f"u{len(row[name]) // self.places[-1] if self.places[-1] else 1}").astype(np.int64)
                        for name in ("docs", "counts"))
        norm = (K1 * (1 - B + B * lengths / max(mean_length, 1e-9))).astype(np.float32)
        postings = np.empty(len(docs), POSTING)
        self.docs, self.gains = postings["doc"], postings["gain"]
        self.docs[:], self.gains[:] = docs, counts * np.float32(K1 + 1) / (counts + norm[docs])
        # A word's postings are one binary value, which is copied as a whole.
        self.lists = pa.Array.from_buffers(pa.large_binary(), len(self.terms), [
            None, pa.py_buffer(self.places * POSTING.itemsize), pa.py_buffer(postings)])
        size = len(self.ids)
        self.rank = np.empty(size, np.int64)
        self.rank[sorted(range(size), key=lambda i: (self.ids[i] is None, self.ids[i]))] = np.arange(size)
        # Gains of the frequent words in every document; the matrix is never larger than the shard allows.
        found = np.diff(self.places)
        frequent = np.flatnonzero(found * FREQUENT >= size)
        frequent = frequent[np.argsort(-found[frequent], kind="stable")][:4 * SHARD_WORDS // max(size, 1)]
        self.slot = np.full(len(self.terms), -1)
        self.slot[frequent] = np.arange(len(frequent))
        self.matrix = np.zeros((size, len(frequent)), np.float32)
        postings = ragged(self.places[frequent], found[frequent])
        self.matrix[self.docs[postings], np.repeat(np.arange(len(frequent)), found[frequent])] = self.gains[postings]

    def search(self, starts: np.ndarray, terms: np.ndarray, weights: np.ndarray, k: int,
               least: np.ndarray | None = None, which: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each query, the places and scores of the k best documents that share a
        word with it, ties by id. Query i has the words from ``starts[i]`` on, and
        documents that score less than ``least[i]`` may be left out. With ``which``,
        the queries' words are those places of ``terms``, so that each is looked up once."""
        if not len(self.terms):
            return
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        at[self.terms[at] != terms] = -1
        at = at if which is None else at[which]
        known = at >= 0
        starts = np.r_[0, np.cumsum(known)][starts]
        at, weights = at[known], weights[known].astype(float) * UNITS
        least = np.zeros(len(starts) - 1) if least is None else least * UNITS
        most = max((1 << 19) // len(self.ids), 1)
        for first in range(0, len(starts) - 1, most):
            cuts = starts[first:first + most + 1]
            mine = slice(cuts[0], cuts[-1])
            yield from self._search(cuts - cuts[0], at[mine], weights[mine], k, least[first:first + most])

    def _search(self, starts: np.ndarray, at: np.ndarray, weights: np.ndarray, k: int, least: np.ndarray):
        """Search for a few queries, whose words are all known, at places ``at``."""
        number, size = np.diff(starts), len(self.ids)
        query, slots = np.repeat(np.arange(len(number)), number), self.slot[at]
        frequent, rare = np.flatnonzero(slots >= 0), np.flatnonzero(slots < 0)
        share = np.zeros((len(number), self.matrix.shape[1]), np.float32)
        share[query[frequent], slots[frequent]] = weights[frequent]
        bounds = share @ self.matrix.T
        of_frequent, of_rare = np.searchsorted(frequent, starts), np.searchsorted(rare, starts)
        slots, heavy = slots[frequent], weights[frequent]
        query, weights, at = query[rare], weights[rare], at[rare]
        counts = self.places[at + 1] - self.places[at]
        postings = np.bincount(query, counts, len(number)).astype(np.int64)
        for a, b in _runs(postings + size, RUN):
            mine = slice(of_rare[a], of_rare[b])
            # In the order of the index, which is how memory is read fastest.
            mine = of_rare[a] + np.argsort(at[mine])
            found = np.frombuffer(self.lists.take(pa.array(at[mine])).buffers()[2] or b"", POSTING)
            gains = found["gain"] * np.repeat(weights[mine], counts[mine])
            cells = found["doc"] + np.repeat((query[mine] - a) * size, counts[mine])
            scores = np.bincount(cells, np.rint(gains, out=gains), (b - a) * size)
            near = bounds[a:b] + scores.reshape(b - a, size)
            # A bound is off by the product's rounding and by less than a unit for each word.
            slack = 2 * number[a:b] * (ROUNDING * near.max(axis=1) + 1)
            enough = np.maximum(least[a:b] - slack, np.finfo(float).tiny)
            groups = min(8 * k, size)
            if groups > k:
                # The k-th best of the groups' greatest bounds is no more than the k-th best of all.
                greatest = near[:, :size // groups * groups].reshape(b - a, -1, groups).max(axis=1)
                enough = np.maximum(enough, np.partition(greatest, -k, axis=1)[:, -k] - slack)
            cells = np.flatnonzero(near >= enough[:, None])
            asked, docs = np.divmod(cells, size)
            exact, words = scores[cells].astype(float), np.diff(of_frequent)[a + asked]
            for c, d in _runs(words, RUN):
                pair = np.repeat(np.arange(d - c), words[c:d])
                word = ragged(of_frequent[a + asked[c:d]], words[c:d])
                exact[c:d] += np.bincount(pair, np.rint(self.matrix[docs[c:d][pair], slots[word]] * heavy[word]), d - c)
            best = np.lexsort((self.rank[docs], -exact, asked))
            best = best[exact[best] > 0]
            asked = asked[best]
            best = best[np.arange(len(best)) - np.searchsorted(asked, asked) < k]
            docs, exact, cuts = docs[best], exact[best] / UNITS, np.searchsorted(cells[best] // size, np.arange(b - a + 1))
            for c, d in pairwise(cuts):
                yield docs[c:d], exact[c:d]


def _runs(sizes: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Cut a row of items into runs whose sizes add up to about ``most``."""
    return pairwise([0, *(np.flatnonzero(np.diff(np.cumsum(sizes) // most)) + 1), len(sizes)])


def _leading(found: pa.Table, k: int) -> tuple[pa.Table, np.ndarray]:
    """The k best documents of each query, ties by id and a null id last, and the
    place of each among its query's."""
    found = found.take(pc.sort_indices(found, [("query", "ascending"), ("score", "descending"), ("doc_id", "ascending")]))
    query = found["query"].to_numpy()
    place = np.arange(len(query)) - np.searchsorted(query, query)
    return found.filter(pa.array(place < k)), place[place < k]


def _search_shards(batches: Iterator[pa.RecordBatch], mean_length: float, k: int) -> Iterator[pa.RecordBatch]:
    """Take blocks of queries through shards. Each row has a shard and a block; rows of
    the same shard follow one another."""
    blocks, number, shard = {}, None, None
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1)
            ids, kind = row.column("ids").flatten(), row.column("names").type.value_type
            row = row.to_pylist()[0]
            if row["shard"] != number:
                number, shard = row["shard"], Shard(row, mean_length)
            if row["block"] not in blocks:
                words = np.unique(np.frombuffer(row["asked"], np.uint64), return_inverse=True)
                blocks[row["block"]] = pa.array(row["names"], kind), None, np.zeros(len(row["names"])), words
            names, best, least, (terms, which) = blocks[row["block"]]
            found = list(shard.search(
                np.frombuffer(row["starts"], np.int64), terms, np.frombuffer(row["weights"], np.float32), k, least, which))
            if found:
                places, scores = map(np.concatenate, zip(*found))
                query = np.repeat(np.arange(len(found)), [len(p) for p, _ in found])
                more = pa.table({"query": query, "doc_id": ids.take(pa.array(places)), "score": scores})
                best, place = _leading(pa.concat_tables([best, more]) if best else more, k)
                last = place == k - 1
                least[best["query"].to_numpy()[last]] = best["score"].to_numpy()[last]
                blocks[row["block"]] = names, best, least, (terms, which)
    for names, best, *_ in blocks.values():
        for part in best.to_batches() if best else []:
            yield pa.RecordBatch.from_arrays([names.take(part["query"]), part["doc_id"], part["score"]],
                                             ["query_id", "doc_id", "score"])


def search(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``query_id``, ``rank``, ``doc_id`` and ``score``: the k best documents for
    each query (``query_id``, ``text``), by all distinct words of its whole text.

    Documents that share no word with a query are not found, so a null or empty
    query finds nothing. Ties go to the smaller id, a null id last.
    """
    # A file is written and read as a whole, so each has one shard.
    index = materialize(build_index(docs), "index", maxRecordsPerFile=1)
    n_docs, n_words = index.agg(F.coalesce(F.sum(F.size("ids")), F.lit(0)), F.coalesce(F.sum("n_words"), F.lit(0))).first()
    frequencies = index.select("terms", "places").mapInArrow(_frequencies, "term bigint, n bigint") \
        .groupBy("term").agg(F.sum("n").alias("n"))
    query_kind, kind = queries.schema["query_id"].dataType.simpleString(), docs.schema["doc_id"].dataType.simpleString()
    asked = queries.mapInArrow(_query_terms, f"query_id {query_kind}, term bigint").join(frequencies, "term")
    weight = F.log(1 + (n_docs - F.col("n") + 0.5) / (F.col("n") + 0.5))
    packed = asked.groupBy("query_id").agg(F.sort_array(F.collect_list(F.struct("term", weight.alias("weight")))).alias("t")) \
        .select("query_id", F.col("t.term").alias("terms"), F.col("t.weight").alias("weights"))
    packed = materialize(packed.withColumn("size", F.size("terms")), "queries")
    number = int((packed.agg(F.sum("size")).first()[0] or 0) // BLOCK_WORDS) + 1
    # Partitions of equal size, each packed into one block. Read back from files, a partition
    # would have more blocks the more there are.
    blocks = packed.repartition(number).mapInArrow(
        _pack, f"names array<{query_kind}>, starts binary, asked binary, weights binary")
    mean_length = n_words / max(n_docs, 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _search_shards(batches, mean_length, k)

    shards = index.drop("n_words").repartition(index.count() // TASK_SHARDS + 1).withColumn("shard", F.monotonically_increasing_id())
    pairs = shards.hint("shuffle_replicate_nl").crossJoin(blocks.withColumn("block", F.monotonically_increasing_id()))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
    return pairs.mapInArrow(run, f"query_id {query_kind}, doc_id {kind}, score double") \
        .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "doc_id", "score")
