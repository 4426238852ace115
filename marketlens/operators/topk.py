"""Top-k with a deterministic tie-break."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame


def top_k(df: DataFrame, n: int | None, order: Sequence[Column]) -> DataFrame:
    """The first ``n`` rows in ``order``; the order must end in a unique key.

    ``orderBy().limit()`` plans as TakeOrderedAndProject: every task keeps only
    its own best ``n`` rows before the final merge.
    """
    ordered = df.orderBy(*order)
    return ordered if n is None else ordered.limit(n)
