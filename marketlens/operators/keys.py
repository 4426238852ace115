"""Surrogate keys in one pass over the rows.

Rows are spread over hash buckets of their natural key and numbered inside their
bucket in natural-key order. Bucket b of n owns the keys b + 1, b + 1 + n, b + 1 + 2n
and so on, so no bucket has to know how many rows another one has. Keys are unique,
with gaps where a bucket has fewer rows than others. Natural keys are unique by the
time keys are assigned, so buckets are evenly filled and no single task sees a hot key.
Because the key is a plain projection, Catalyst drops the whole computation from
any plan that does not use the key. The numbering depends only on the set of natural keys
and the number of buckets, so a rerun assigns the same keys to the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def assign_surrogate_keys(df: DataFrame, natural_keys: Sequence[str], key_name: str,
                          start: Column | int = 0, buckets: int | None = None) -> DataFrame:
    """Add ``key_name``: unique longs above ``start``.

    ``start`` is usually the stored maximum key (a scalar subquery), so new
    keys land above every stored one. There are as many buckets as the session
    has shuffle partitions, unless ``buckets`` says otherwise.
    """
    keys = list(natural_keys)
    buckets = buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket = F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("long")
    inside = F.row_number().over(Window.partitionBy("_bucket").orderBy(*keys)).cast("long")
    start_col = F.coalesce((start if isinstance(start, Column) else F.lit(start)).cast("long"), F.lit(0).cast("long"))
    return (df.withColumn("_bucket", bucket)
            .withColumn(key_name, start_col + (inside - 1) * buckets + F.col("_bucket") + 1)
            .select(key_name, *df.columns))
