"""Reusable DataFrame operators: first row per key, surrogate keys, top-k,
co-occurrence pairs and exact quantiles. Each one is a plain composition of DataFrame calls
that partitions by its keys and keeps any per-key state bounded."""

from marketlens.operators.dedup import first_per_key, insert_if_absent
from marketlens.operators.keys import assign_surrogate_keys
from marketlens.operators.pairs import group_item_pairs
from marketlens.operators.quantiles import exact_quantiles, grouped_quantiles, rows_at_ranks
from marketlens.operators.topk import top_k

__all__ = [
    "assign_surrogate_keys",
    "exact_quantiles",
    "grouped_quantiles",
    "first_per_key",
    "group_item_pairs",
    "insert_if_absent",
    "rows_at_ranks",
    "top_k",
]
