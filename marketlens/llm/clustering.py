"""k-means on whole numbers, with distances from bit counts.

A vector of 64 components becomes whole numbers and then bit planes: plane i
holds bit i of every component in one 64-bit word. The dot product of two vectors
is the weighted sum, over all pairs of their planes, of the number of bits that
both planes have set. Distances are therefore exact, and a vector takes one word
per plane, about a quarter of its size as floats.

The planes are written once and read by every round. A task returns the sums of
its vectors by cluster, so that only the centroids pass through the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.session import materialize

SIZE = 64
#: Whole numbers per unit of a component.
SCALE = 64
#: Whole components stay within this many bits, so that distances fit 64 bits.
MOST_BITS = 27


def pack(values: np.ndarray) -> np.ndarray:
    """Bit planes (vector, plane) of whole numbers (vector, component), as few as
    these need. The last plane holds the signs."""
    low, high = int(values.min(initial=0)), int(values.max(initial=0))
    planes = max(low.bit_length() if low >= 0 else (-low - 1).bit_length(), high.bit_length()) + 1
    bits = (values[:, None, :] >> np.arange(planes)[:, None]) & 1
    return np.packbits(bits.astype(bool), axis=2, bitorder="little").view("<u8")[:, :, 0]


def weights(planes: int) -> np.ndarray:
    """What a set bit of each plane counts."""
    powers = 1 << np.arange(planes, dtype=np.int64)
    powers[-1] *= -1
    return powers


def dot(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Dot products of packed vectors, broadcast over all but the last axis."""
    total = np.int64(0)
    for i, x in enumerate(weights(a.shape[-1])):
        for j, y in enumerate(weights(b.shape[-1])):
            total = total + x * y * np.bitwise_count(a[..., i] & b[..., j]).astype(np.int64)
    return total


def component_sums(packed: np.ndarray) -> np.ndarray:
    """The sum of packed vectors by component."""
    bits = np.unpackbits(np.ascontiguousarray(packed).view(np.uint8), axis=1, bitorder="little")
    counts = bits.sum(axis=0, dtype=np.int64).reshape(packed.shape[1], SIZE)
    return weights(packed.shape[1]) @ counts


def nearest(packed: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid, the smaller one of two as near, and the
    squared distance to it."""
    distances = dot(packed, packed)[:, None] - 2 * dot(packed[:, None], centroids[None]) + dot(centroids, centroids)[None]
    clusters = distances.argmin(axis=1)
    return clusters, distances[np.arange(len(packed)), clusters]


def _pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column("embedding").cast(pa.large_list(pa.float64()))
        rows = np.flatnonzero(pc.equal(pc.list_value_length(lists), SIZE).fill_null(False).to_numpy(zero_copy_only=False))
        values = pc.fill_null(lists.take(pa.array(rows)).flatten(), float("nan")).to_numpy().reshape(-1, SIZE)
        with np.errstate(invalid="ignore", over="ignore"):
            values = np.floor(values * SCALE)
            usable = (np.abs(values) < 1 << MOST_BITS).all(axis=1)
        packed = pack(values[usable].astype(np.int64))
        ids = batch.column("vec_id").take(pa.array(rows[usable]))
        yield pa.RecordBatch.from_arrays([ids, pa.array([row.tobytes() for row in packed], pa.binary())], ["vec_id", "planes"])


def pack_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``planes`` of all vectors that can be clustered: those with
    exactly 64 components, none of them null, infinite, not a number, or 2^21 and
    more in size."""
    kind = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.select("vec_id", "embedding").mapInArrow(_pack_batches, f"vec_id {kind}, planes binary")


def _read(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and packed vectors of a column, by number of planes."""
    lengths = pc.binary_length(column).to_numpy()
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        joined = b"".join(column.take(pa.array(rows)).to_pylist())
        yield rows, np.frombuffer(joined, "<u8").reshape(len(rows), -1)


def _summaries(centroids: np.ndarray) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, distances = np.zeros((2, len(centroids)), np.int64)
        sums = np.zeros((len(centroids), SIZE), np.int64)
        for batch in batches:
            for _, packed in _read(batch.column("planes")):
                clusters, own = nearest(packed, centroids)
                np.add.at(distances, clusters, own)
                for c in np.unique(clusters):
                    mine = packed[clusters == c]
                    counts[c] += len(mine)
                    sums[c] += component_sums(mine)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(centroids), dtype=np.int32)), pa.array(counts), pa.array(distances),
                                          pa.array(list(sums))], ["cluster", "n", "distance", "sums"])
    return run


def summarise(packed: DataFrame, centroids: np.ndarray) -> list:
    """Per cluster: number of vectors, their distance and their component sums."""
    parts = packed.select("planes").mapInArrow(_summaries(pack(centroids)), "cluster int, n bigint, distance bigint, sums array<bigint>")
    return parts.groupBy("cluster").agg(
        F.sum("n").alias("n"), F.sum("distance").alias("distance"),
        F.array(*[F.sum(F.col("sums")[j]) for j in range(SIZE)]).alias("sums")).orderBy("cluster").collect()


def first_centroids(packed: DataFrame, k: int, seed: int) -> np.ndarray:
    """The k vectors whose ids, after the seed and a colon, have the smallest SHA-256."""
    chosen = packed.orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256).asc_nulls_last(),
                            "planes").limit(k).collect()
    vectors = [component_sums(np.frombuffer(row.planes, "<u8")[None]) for row in chosen]
    return np.array(vectors, np.int64).reshape(-1, SIZE)


def cluster(vectors: DataFrame, k: int = 16, rounds: int = 3, seed: int = 1) -> DataFrame:
    """``vec_id``, ``cluster``, ``distance`` (squared, in whole numbers), and for its
    cluster ``cluster_inertia`` and ``centroid_sha256``; ``inertia`` is that of all.

    Components count in 64ths, rounded down. Each round moves every centroid to the
    mean of its vectors, rounded down; one without vectors stays. Vectors that
    ``pack_vectors`` leaves out are not returned; repeated rows all count. With
    fewer than k vectors each starts a cluster, and equal ones end up in the first.
    """
    packed = materialize(pack_vectors(vectors), "vectors")
    centroids = first_centroids(packed, k, seed)
    schema = (f"vec_id {packed.schema['vec_id'].dataType.simpleString()}, cluster int, distance bigint, "
              "cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    if not len(centroids):
        return packed.sparkSession.createDataFrame([], schema)
    for _ in range(rounds):
        centroids = np.array([[s // row.n for s in row.sums] if row.n else old.tolist()
                              for row, old in zip(summarise(packed, centroids), centroids)], np.int64)
    inertias = np.array([row.distance for row in summarise(packed, centroids)], np.int64)
    names = np.array([hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()])
    final = pack(centroids)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, own in _read(batch.column("planes")):
                clusters, distances = nearest(own, final)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id").take(pa.array(rows)), pa.array(clusters.astype(np.int32)), pa.array(distances),
                     pa.array(inertias[clusters]), pa.array(np.full(len(rows), inertias.sum())), pa.array(names[clusters])],
                    ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"])

    return packed.mapInArrow(label, schema)
