"""Near-duplicate documents by weighted MinHash of word shingles.

A document is the multiset of its runs of five words. Its signature comes from
BagMinHash: every shingle carries Poisson processes over the discretised
weights up to its count, arranged in intervals that double in width, and each
signature place keeps its earliest point. Two signatures agree at a place with
a probability equal to the weighted Jaccard similarity of the two multisets.
Points are drawn in order of time, so a process stops as soon as its next point
comes too late for every place.

Documents that agree in a whole band of places are compared through the most
central document of their bucket, by the true overlap of their multisets.
Those of a bucket that are then still in different classes are compared with
each other, unless their shingle counts show that they cannot be alike.
Equal texts count once, so no step lists the pairs within a group of copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.text import Words, mix, shingles, slices, text_bytes
from marketlens.session import materialize

WIDTH = 5
SIMILAR = 0.8
#: At similarity 0.8, two documents share one of these bands but for one case
#: in 150,000, and ten of them on average.
BANDS, ROWS = 30, 5
#: Bits of the filter for texts to compare (16 MB), and of each of its rows.
FILTER_BITS, PAGE_BITS = 1 << 27, 1 << 15
#: Documents of a bucket that one task compares at a time: so many outside the
#: bucket's largest class with so many of all.
ASKING, ASKED = 128, 512
#: Shingles are counted in so many bins, and first in fewer, to bound an overlap.
BINS, FEW_BINS = 1024, 64


def _counted(hashes: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles per document, and how often each occurs."""
    order = np.lexsort((hashes, docs))
    hashes, docs = hashes[order], docs[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (docs[1:] != docs[:-1])
    first = np.flatnonzero(new)
    return hashes[first], docs[first], np.diff(np.append(first, len(hashes)))


def signatures(hashes: np.ndarray, docs: np.ndarray, n_docs: int, places: int) -> np.ndarray:
    """BagMinHash signatures: for each document the time of the earliest point
    at every place (infinite without shingles)."""
    keys, owner, counts = _counted(hashes, docs)
    # Intervals of weight (0, 1], (1, 2], (2, 4], (4, 8] ... up to each count.
    levels = np.ceil(np.log2(counts)).astype(np.int64) + 1
    item = np.repeat(np.arange(len(keys)), levels)
    level = np.arange(len(item)) - np.repeat(np.cumsum(levels) - levels, levels)
    low = np.where(level == 0, 0, 1 << np.maximum(level - 1, 0))
    width = np.where(level == 0, 1, low)
    seed, owner, limit = mix(keys[item] + level.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), owner[item], counts[item]
    times = np.zeros(len(seed))
    earliest = np.full(n_docs * places, np.inf)
    while len(seed):
        seed = mix(seed + np.uint64(0x9E3779B97F4A7C15))
        times = times - np.log(((seed >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0 ** -53) / width
        draw = mix(seed)
        place = ((draw & np.uint64(0xFFFFFFFF)) * np.uint64(places) >> np.uint64(32)).astype(np.int64)
        unit = low + ((draw >> np.uint64(32)) * width.astype(np.uint64) >> np.uint64(32)).astype(np.int64)
        within = unit < limit
        np.minimum.at(earliest, owner[within] * places + place[within], times[within])
        late = earliest.reshape(n_docs, places).max(axis=1)
        going = times < late[owner]
        seed, times, owner, limit, low, width = (x[going] for x in (seed, times, owner, limit, low, width))
    return earliest.reshape(n_docs, places)


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One 64-bit key per document and band."""
    points = np.ascontiguousarray(signature).view(np.uint64).reshape(len(signature), BANDS, ROWS)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), points.shape[:2]).copy()
    for row in range(ROWS):
        keys = mix(keys ^ points[:, :, row]) + np.uint64(row)
    return keys.view(np.int64)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, ["text"]):
            words = Words(*text_bytes(part.column("text")))
            hashes, docs = shingles(words, WIDTH)
            bands = band_keys(signatures(hashes, docs, part.num_rows, BANDS * ROWS))
            filled = np.bincount(docs, minlength=part.num_rows) > 0
            ends = np.concatenate([[0], np.cumsum(filled * BANDS)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("node"),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(bands[filled].ravel()))], ["doc_id", "node", "bands"])


def overlap(first: pa.Array, second: pa.Array) -> np.ndarray:
    """Weighted Jaccard similarity of the shingles of each pair of texts."""
    n = len(first)
    sides = [shingles(Words(*text_bytes(side)), WIDTH) for side in (first, second)]
    keys = np.concatenate([h for h, _ in sides])
    pairs = np.concatenate([d for _, d in sides])
    order = np.lexsort((keys, pairs))
    keys, pairs, is_first = keys[order], pairs[order], order < len(sides[0][0])
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (pairs[1:] != pairs[:-1])
    group = np.cumsum(new) - 1
    a, b = (np.bincount(group, weights=side, minlength=new.sum()) for side in (is_first, ~is_first))
    common, total = (np.bincount(pairs[new], weights=x, minlength=n) for x in (np.minimum(a, b), np.maximum(a, b)))
    return np.divide(common, total, out=np.zeros(n), where=total > 0)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, ["text", "centre_text"]):
            yield pa.RecordBatch.from_arrays(
                [part.column("node"), part.column("centre"),
                 pa.array(overlap(part.column("text"), part.column("centre_text")))], ["node", "centre", "similarity"])


def _candidates(members: DataFrame) -> DataFrame:
    """Pairs of a ``node`` and the ``centre`` of a bucket it is in. ``members``
    has ``node``, ``reach`` and ``key``; the centre is the member with the
    greatest reach."""
    buckets = members.groupBy("key").agg(F.max(F.struct("reach", "node")).alias("top"), F.count("*").alias("n")) \
        .filter("n > 1").select("key", F.col("top.node").alias("centre"))
    return members.join(buckets, "key").filter("node != centre").select("node", "centre").distinct()


def _likely(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The documents whose ``node`` is wanted, and few others: a bitmap of hashes
    with a fixed size keeps most texts out of the shuffle that follows."""
    place = F.pmod(F.xxhash64("node"), F.lit(FILTER_BITS))
    page, bit = F.floor(place / PAGE_BITS).alias("page"), place % PAGE_BITS
    pages = wanted.groupBy(page).agg(F.bitmap_construct_agg(bit).alias("bits"))
    byte = F.conv(F.hex(F.substr("bits", F.floor(F.col("bit") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return docs.select("*", page, bit.cast("int").alias("bit")).join(F.broadcast(pages), "page") \
        .filter(F.getbit(byte, F.col("bit") % 8) == 1).drop("page", "bits", "bit")


def _verified(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs with their true similarity."""
    wanted = pairs.select(F.explode(F.array("node", "centre")).alias("node")).distinct()
    texts = materialize(_likely(docs.select("node", "text"), wanted).join(wanted, "node").dropDuplicates(["node"]), "texts")
    both = pairs.join(texts, "node").join(
        texts.select(F.col("node").alias("centre"), F.col("text").alias("centre_text")), "centre")
    return materialize(both.select("node", "centre", "text", "centre_text").mapInArrow(
        _compare, "node binary, centre binary, similarity double"), "compared")


def _missing_links(texts: pa.Array, classes: np.ndarray, asks: np.ndarray, main: np.ndarray, turn: np.ndarray,
                   similar: float) -> tuple[list[int], list[int]]:
    """Places of alike texts that connect classes. Each text that asks is compared
    with the others of ``main``, and with the rest where its turn is first."""
    n = len(texts)
    hashes, docs = shingles(Words(*text_bytes(texts)), WIDTH)
    size = np.bincount(docs, minlength=n)
    bins = np.bincount(docs * BINS + (hashes % np.uint64(BINS)).astype(np.int64), minlength=n * BINS).astype(np.int32).reshape(n, BINS)
    few = bins.reshape(n, FEW_BINS, -1).sum(axis=2)
    classes, found = classes.copy(), ([], [])
    for x in np.flatnonzero(asks):
        left = np.flatnonzero(~asks & (classes != classes[x]) & (main | (turn[x] <= turn)))
        for counts in (few, bins):
            # No more shingles can be common than each bin allows.
            most = np.minimum(counts[x], counts[left]).sum(axis=1)
            left = left[most + 1e-6 >= similar * (size[x] + size[left] - most)]
        while len(left):
            # One text of each class at a time: a link settles the whole class.
            _, first = np.unique(classes[left], return_index=True)
            now = left[first]
            alike = now[overlap(texts.take(pa.array(np.full(len(now), x))), texts.take(pa.array(now))) >= similar]
            found[0].extend([x] * len(alike))
            found[1].extend(alike)
            classes[np.isin(classes, classes[alike])] = classes[x]
            left = np.delete(left, first)
            left = left[classes[left] != classes[x]]
    return found


def _between_classes(shared: DataFrame, roots: DataFrame, docs: DataFrame, similar: float) -> DataFrame:
    """``node``, ``centre``: the links that ``roots`` lacks between texts that share a bucket.

    Of two texts in different classes, one is outside the bucket's largest class.
    These are dealt out in blocks, and each block meets all others of the bucket in
    slices, so that no task holds a large bucket."""
    rows = shared.select("node", "key").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    buckets = rows.groupBy("key", "root").agg(F.count("*").alias("n")).groupBy("key").agg(
        F.sum("n").alias("n"), F.max(F.struct("n", "root")).alias("top")).filter("n > top.n")
    turn = F.xxhash64("node")
    blocks, parts = F.ceil((F.col("n") - F.col("top.n")) / ASKING), F.ceil(F.col("n") / ASKED)
    members = materialize(rows.join(buckets, "key").select(
        "key", "node", "root", (F.col("root") == F.col("top.root")).alias("main"), turn.alias("turn"),
        blocks.alias("blocks"), parts.alias("parts")), "unsettled")
    every = lambda name: F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(name) - 1))
    own = lambda name: F.pmod(F.xxhash64("turn"), F.col(name))
    columns = ["key", "node", "root", "main", "turn"]
    dealt = members.select(*columns, F.lit(False).alias("asks"), every("blocks").alias("block"), own("parts").alias("part")) \
        .unionByName(members.filter("not main").select(
            *columns, F.lit(True).alias("asks"), own("blocks").alias("block"), every("parts").alias("part")))
    wanted = members.select("node").distinct()
    texts = materialize(_likely(docs.select("node", "text"), wanted).join(wanted, "node").dropDuplicates(["node"]), "texts")

    def compare(group: pa.Table) -> pa.Table:
        column = lambda name: group[name].to_numpy()
        classes = group["root"].combine_chunks().dictionary_encode().indices.to_numpy()
        first, second = _missing_links(group["text"].combine_chunks(), classes, column("asks"), column("main"), column("turn"), similar)
        take = lambda places: group["node"].take(pa.array(places, pa.int64()))
        return pa.table({"node": take(first), "centre": take(second)})

    return dealt.withColumn("tile", F.xxhash64("key", "block", "part")).join(texts, "node") \
        .select("tile", "node", "root", "main", "turn", "asks", "text") \
        .groupBy("tile").applyInArrow(compare, "node binary, centre binary")


def links(signed: DataFrame, docs: DataFrame, similar: float) -> DataFrame:
    """``node``, ``centre``: pairs of different texts at least ``similar`` alike,
    enough of them to connect every group.

    A bucket's centre is the member that shares buckets with the most others.
    Documents that are unlike their centre are dealt out again among
    themselves, by pairs of bands, which chance agreement does not survive. What
    is left in different classes of one bucket is compared at last.
    """
    nodes = signed.groupBy("node").agg(F.any_value("bands").alias("bands"))
    members = nodes.select("node", F.explode("bands").alias("key"))
    crowded = members.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1")
    shared = materialize(members.join(crowded, "key"), "shared")
    reach = shared.groupBy("node").agg(F.sum("n").alias("reach"))
    first = _verified(materialize(_candidates(shared.drop("n").join(reach, "node")), "pairs"), docs)
    found = first.filter(F.col("similarity") >= similar).select("node", "centre")
    unlike = first.filter(F.col("similarity") < similar).select(F.explode(F.array("node", "centre")).alias("node")).distinct()
    if unlike.isEmpty():
        return found
    bands = materialize(shared.drop("n").join(unlike, "node"), "unlike")
    twice = bands.groupBy("node").agg(F.sort_array(F.collect_set("key")).alias("keys"))
    paired = twice.join(reach, "node").select(
        "node", "reach", F.explode(F.flatten(F.transform("keys", lambda a, i: F.transform(
            F.slice("keys", i + 2, F.size("keys")), lambda b: F.xxhash64(a, b))))).alias("key"))
    again = _candidates(paired).join(first, ["node", "centre"], "left_anti")
    more = _verified(materialize(again, "pairs"), docs)
    found = materialize(found.unionByName(more.filter(F.col("similarity") >= similar).select("node", "centre")), "links")
    return found.unionByName(materialize(_between_classes(shared, components(found), docs, similar), "links"))


def components(edges: DataFrame) -> DataFrame:
    """``node``, ``root``: the smallest node connected to each node.

    Alternates two steps until nothing changes: every node links its larger
    neighbours, then its smaller ones, to the smallest it knows. Groups turn
    into stars in a few rounds, and only grouped minima are shuffled.
    """
    stars = materialize(edges.select(F.greatest("node", "centre").alias("a"), F.least("node", "centre").alias("b"))
                        .filter("a != b").distinct(), "edges")
    state = None
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        small = large.groupBy("a").agg(F.min("b").alias("m"))
        stars = materialize(large.join(small, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
                            .filter("a != b").distinct(), "edges")
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now


def classified(docs: DataFrame, similar: float = SIMILAR) -> DataFrame:
    """``doc_id``, ``node`` (digest of the text, null for a null text) and
    ``root`` (digest that names the class), one row per input row."""
    texts = docs.filter(F.col("text").isNotNull()).select("doc_id", F.unhex(F.md5("text")).alias("node"), "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    signed = materialize(texts.mapInArrow(_sign, f"doc_id {kind}, node binary, bands array<bigint>"), "signatures")
    roots = components(links(signed, texts, similar))
    named = signed.select("doc_id", "node").join(roots, "node", "left") \
        .withColumn("root", F.coalesce("root", "node"))
    nulls = docs.filter(F.col("text").isNull()).select("doc_id", F.lit(None).cast("binary").alias("node"),
                                                       F.lit(None).cast("binary").alias("root"))
    return named.select("doc_id", "node", "root").unionByName(nulls)


def duplicate_classes(docs: DataFrame, similar: float = SIMILAR) -> DataFrame:
    """``doc_id``, ``class_id`` (smallest id of the class), ``class_size`` and
    ``is_copy`` (the text equals that of a smaller id), one row per document.

    Equal texts are always in one class, empty ones too; a document of under
    five words is one shingle. A null text is a class of its own.
    """
    rows = materialize(classified(docs, similar), "classes")
    classes = rows.filter(F.col("root").isNotNull()).groupBy("root").agg(
        F.min("doc_id").alias("class_id"), F.count("*").alias("class_size"))
    firsts = rows.filter(F.col("node").isNotNull()).groupBy("node").agg(F.min("doc_id").alias("first"))
    return rows.join(classes, "root", "left").join(firsts, "node", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("class_size", F.lit(1)).alias("class_size"),
        F.coalesce(F.col("doc_id") > F.col("first"), F.lit(False)).alias("is_copy"))


def drop_duplicates(docs: DataFrame, similar: float = SIMILAR) -> DataFrame:
    """One document of each class, the one with the smallest id, with its
    columns unchanged. Documents with a null text all stay."""
    rows = materialize(classified(docs, similar).filter(F.col("node").isNotNull()), "classes")
    chosen = rows.groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "node")).alias("top")) \
        .select("top.doc_id", "top.node")
    counts = rows.groupBy("doc_id", "node").agg(F.count("*").alias("rows"))
    same = lambda a, b: a["doc_id"].eqNullSafe(b["doc_id"]) & (a["node"] == b["node"])
    winners = materialize(chosen.join(counts, same(chosen, counts)).select(
        chosen["doc_id"].alias("_id"), chosen["node"].alias("_node"), "rows"), "winners")
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.col("doc_id").alias("id"),
                         F.unhex(F.md5("text")).alias("node"))
    kept = packed.join(winners, (packed["node"] == winners["_node"]) & packed["id"].eqNullSafe(winners["_id"]))
    single = kept.filter("rows = 1").select("doc.*")
    repeated = kept.filter("rows > 1").dropDuplicates(["node"]).select("doc.*")
    return single.unionByName(repeated).unionByName(docs.filter(F.col("text").isNull()))
