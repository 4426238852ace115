"""Co-occurrence pairs within groups, with hot groups split across tasks.

Item similarity and basket mining need, for every group (a customer's
history, an order's basket), each pair of distinct items it holds. The input
is first reduced to one weighted row per (group, item). A group holding many
items would put all of its pairs in one task, so such a group's left side is
split into ``ceil(items / chunk)`` salted slices and its right side is
replicated once per slice: each task then produces about ``chunk * items``
pairs, and every pair is still produced exactly once. Small groups get a
single slice and are joined as usual.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_CHUNK = 2_000


def group_item_pairs(weights: DataFrame, group: str, item: str, weight: str,
                     chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Rows (group, item_a, item_b, weight_a, weight_b) for item_a < item_b.

    ``weights`` must hold one row per (group, item).
    """
    sizes = weights.groupBy(group).agg(F.count(F.lit(1)).alias("_items"))
    sized = weights.join(sizes, group).withColumn(
        "_slices", F.greatest(F.lit(1), F.ceil(F.col("_items") / F.lit(chunk))).cast("int"))
    left = sized.select(
        F.col(group), F.col(item).alias("item_a"), F.col(weight).alias("weight_a"),
        F.pmod(F.xxhash64(F.col(item)), F.col("_slices")).cast("int").alias("_slice"))
    right = sized.select(
        F.col(group), F.col(item).alias("item_b"), F.col(weight).alias("weight_b"),
        F.explode(F.sequence(F.lit(0), F.col("_slices") - 1)).alias("_slice"))
    pairs = left.join(right, [group, "_slice"]).where(F.col("item_a") < F.col("item_b"))
    return pairs.select(group, "item_a", "item_b", "weight_a", "weight_b")
