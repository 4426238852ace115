"""Exact order statistics from counts of distinct values.

Spark's ``percentile`` keeps every distinct value of a group in one task's
memory, and a global ``row_number`` sorts everything in one task. Here equal
rows are counted first, so a very common value is one row. The counts are
sorted over range partitions and added up in that order, which gives every
value the ranks it covers. Only the rows asked for reach the caller.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.session import materialize


def _ranked(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct rows of ``cols`` with ``_n`` (how often) and ``_upto`` (rows up to
    and with them), NULLs last."""
    order = [F.col(c).asc_nulls_last() for c in cols]
    counts = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    placed = materialize(counts.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()), "ranked")
    # One row per partition is left to add up in order.
    before = placed.groupBy("_part").agg(F.sum("_n").alias("_size")).withColumn(
        "_before", F.coalesce(F.sum("_size").over(
            Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    inside = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (placed.withColumn("_in", F.sum("_n").over(inside)).join(before, "_part")
            .select(*cols, "_n", (F.col("_before") + F.col("_in")).alias("_upto")))


def rows_at_ranks(df: DataFrame, order_cols: Sequence[str], ranks: Sequence[int]) -> dict:
    """Rows at the given 0-based ranks of ``df`` sorted ascending by ``order_cols``,
    NULLs last. Returns a dict rank -> Row of the ``order_cols`` fields."""
    wanted = sorted(set(ranks))
    covers = F.filter(F.array(*[F.lit(r).cast("bigint") for r in wanted]),
                      lambda r: (r < F.col("_upto")) & (r >= F.col("_upto") - F.col("_n")))
    hits = (_ranked(df, order_cols).withColumn("_ranks", covers).where(F.size("_ranks") > 0)
            .drop("_n", "_upto").collect())
    found = {rank: hit for hit in hits for rank in hit["_ranks"]}
    if missing := [r for r in wanted if r not in found]:
        raise IndexError(f"ranks {missing} outside the input")
    return found


def grouped_quantiles(df: DataFrame, group: str, column: str, probs: Sequence[float]) -> dict:
    """Group value -> {p: linearly interpolated quantile at p * (n - 1)}, NULLs
    ignored, for a modest number of groups. Decimal columns stay exact."""
    values = df.select(F.col(group).alias("g"), F.col(column).alias("v")).where(F.col("v").isNotNull())
    sizes = sorted(((r["g"], r["count"]) for r in values.groupBy("g").count().collect()),
                   key=lambda r: (r[0] is None, r[0]))
    places, start = {}, 0
    for g, n in sizes:
        for p in probs:
            at = Decimal(str(p)) * (n - 1)
            low = int(at)
            places[g, p] = (start + low, start + min(low + 1, n - 1), at - low)
        start += n
    if not places:
        return {}
    rows = rows_at_ranks(values, ["g", "v"], [r for low, high, _ in places.values() for r in (low, high)])
    out: dict = {g: {} for g, _ in sizes}
    for (g, p), (low, high, part) in places.items():
        a, b = rows[low]["v"], rows[high]["v"]
        out[g][p] = a + (b - a) * part if isinstance(a, Decimal) else float(a) + (float(b) - float(a)) * float(part)
    return out


def exact_quantiles(df: DataFrame, column: str, probs: Sequence[float]) -> dict[float, float | Decimal | None]:
    """Linearly interpolated quantiles of a whole column, NULLs ignored."""
    found = grouped_quantiles(df.select(F.lit(0).alias("_all"), F.col(column).alias("_value")), "_all", "_value", probs)
    return found.get(0, {p: None for p in probs})
