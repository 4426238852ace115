"""Keep one row per natural key, and insert only keys that are not stored yet."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str],
                  order_by: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row whose ``order_by`` columns are smallest.

    ``order_by`` defaults to every other column, so the winner is fully
    determined (struct comparison goes column by column, strings as binary,
    NULL first). The choice is a ``min`` aggregate, so Spark combines map-side
    before the shuffle: a key holding a large share of the rows sends one
    partial row per task rather than all of its rows.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    order = list(order_by) if order_by is not None else rest
    tail = [c for c in rest if c not in order]
    fields = [F.col(c).alias(f"_o{i}") for i, c in enumerate(order)]
    fields += [F.col(c).alias(c) for c in tail]
    best = df.groupBy(*keys).agg(F.min(F.struct(*fields)).alias("_best"))
    out = [F.col(k) for k in keys]
    for c in rest:
        if c in order:
            out.append(F.col(f"_best._o{order.index(c)}").alias(c))
        else:
            out.append(F.col(f"_best.{c}").alias(c))
    return best.select(*out).select(*df.columns)


def insert_if_absent(new: DataFrame, existing: DataFrame | None,
                     keys: Sequence[str]) -> DataFrame:
    """Rows of ``new`` whose natural key is not in ``existing`` (stored rows win)."""
    if existing is None:
        return new
    stored = existing.select(*keys).distinct()
    return new.join(stored, on=list(keys), how="left_anti")
