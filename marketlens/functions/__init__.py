"""Column-level helpers built only from Spark's built-in functions."""

from marketlens.functions.columns import (
    floor_days,
    local_time,
    mean_amount,
    money,
    month_name,
    parse_timestamp,
    percent,
    weekday_name,
    whole_days,
)

__all__ = [
    "floor_days",
    "local_time",
    "mean_amount",
    "money",
    "month_name",
    "parse_timestamp",
    "percent",
    "weekday_name",
    "whole_days",
]
