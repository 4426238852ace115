"""Data quality and warehouse health: constraint checks, table counts,
orphan checks, the daily monitor and post-load statistics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions import local_time, mean_amount, money
from marketlens.plans.reports import warehouse_metrics
from marketlens.plans.warehouse import Warehouse
from marketlens.schemas import (
    FOREIGN_KEYS,
    LENGTH_LIMITS,
    STAR_TABLES,
    SURROGATE_KEYS,
)
from marketlens.sources.raw import RawTables

# Foreign keys that may be NULL: an order whose purchase time is unreadable is
# kept with no date key. Their non-null values must still exist in the parent.
NULLABLE_FOREIGN_KEYS = {("fact_orders", "purchase_date_key")}

# Natural keys that must be unique on their own.
UNIQUE_COLUMNS = {
    "dim_customers": "customer_id", "dim_products": "product_id",
    "dim_sellers": "seller_id", "dim_date": "date", "fact_orders": "order_id",
    "fact_reviews": "review_id",
}


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _taken_values(df: DataFrame, column: str, stored: DataFrame | None = None) -> Column:
    """Rows whose non-null ``column`` value another row shares, plus those whose value
    a stored row already has (a grouped count, combined map-side, so a hot value costs
    one partial row per task)."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    taken = F.when(F.col("n") > 1, F.col("n")).otherwise(0)
    if stored is not None:
        counts = counts.alias("counts")
        is_stored = stored.alias("stored").where(
            F.col(f"stored.{column}") == F.col(f"counts.{column}").outer()).exists()
        counts = counts.select("n", is_stored.alias("is_stored"))
        taken += F.when(F.col("is_stored"), F.col("n")).otherwise(0)
    return counts.agg(F.coalesce(F.sum(taken), F.lit(0))).scalar()


def _rule_row(table: str, rule: str, column: str, value: Column) -> Column:
    return F.struct(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                    F.lit(column).alias("column_name"),
                    value.cast("long").alias("violations"))


def check_constraints(wh: Warehouse, stored: Warehouse | None = None) -> DataFrame:
    """One row per rule: primary key, unique, not null, foreign key and length.

    Each table is scanned once for its null and length counts; duplicate
    counts and foreign-key misses come from grouped counts and anti-joins used
    as scalar subqueries. ``violations`` counts offending rows; a load writes
    only when every count is zero.

    With ``stored``, ``wh`` holds the new rows of a batch. These are then checked
    against each other and against the stored keys, so the work grows with the
    batch; stored rows are not checked again.
    """
    def duplicates(table: str, column: str) -> Column:
        return _taken_values(wh.table(table), column, None if stored is None else stored.table(table))

    def keys(table: str, column: str, name: str) -> DataFrame:
        new = wh.table(table).select(F.col(column).alias(name))
        return new if stored is None else new.unionByName(stored.table(table).select(F.col(column).alias(name)))

    parts: list[DataFrame] = []
    for table in STAR_TABLES:
        df = wh.table(table)
        key = SURROGATE_KEYS[table]
        rules = [_rule_row(table, "primary_key", key,
                           F.count_if(F.col(key).isNull()) + duplicates(table, key))]
        if table in UNIQUE_COLUMNS:
            col = UNIQUE_COLUMNS[table]
            rules.append(_rule_row(table, "unique", col, duplicates(table, col)))
            rules.append(_rule_row(table, "not_null", col, F.count_if(F.col(col).isNull())))
        for (child, col), (parent, pcol) in FOREIGN_KEYS.items():
            if child != table:
                continue
            rules.append(_rule_row(table, "not_null", col, F.count_if(F.col(col).isNull())))
            missing = (df.select(col).where(F.col(col).isNotNull())
                       .join(keys(parent, pcol, col), col, "left_anti").agg(F.count(F.lit(1))).scalar())
            rules.append(_rule_row(table, "foreign_key", col, F.coalesce(missing, F.lit(0))))
        for col, limit in LENGTH_LIMITS.get(table, {}).items():
            rules.append(_rule_row(table, "length", col, F.count_if(F.length(col) > limit)))
        parts.append(df.agg(F.array(*rules).alias("r"))
                     .select(F.explode("r").alias("r")).select("r.*"))
    return _union_all(parts)


def assert_constraints(wh: Warehouse, stored: Warehouse | None = None) -> None:
    """Raise when any constraint has violations (the gate before writing a batch
    ``wh`` to the ``stored`` tables)."""
    allowed = F.lit(False)
    for table, col in NULLABLE_FOREIGN_KEYS:
        allowed |= ((F.col("table_name") == table) & (F.col("column_name") == col)
                    & (F.col("rule") == "not_null"))
    bad = check_constraints(wh, stored).where((F.col("violations") > 0) & ~allowed).collect()
    if bad:
        detail = ", ".join(f"{r.table_name}.{r.column_name} {r.rule}={r.violations}"
                           for r in bad)
        raise ValueError(f"constraint violations: {detail}")


def table_counts(wh: Warehouse) -> DataFrame:
    """Row count per star table and their total, which is added up from the counts so
    that no table is derived again for it."""
    parts = [wh.table(t).agg(F.lit(t).alias("table_name"),
                             F.count(F.lit(1)).alias("records")) for t in STAR_TABLES]
    return (_union_all(parts).rollup("table_name").agg(F.sum("records").alias("records"))
            .select(F.coalesce("table_name", F.lit("total")).alias("table_name"), "records"))


def _null_keys(wh: Warehouse) -> DataFrame:
    orders = wh.fact_orders.agg(
        F.count_if(F.col("customer_key").isNull()).alias("orders_null_customer_key"))
    items = wh.fact_order_items.agg(F.count_if(F.col("product_key").isNull())).scalar()
    return orders.select("orders_null_customer_key",
                         items.alias("items_null_product_key"))


def orphan_counts(wh: Warehouse, raw: RawTables) -> DataFrame:
    """NULL-key counts in the warehouse next to true counts of raw orphans."""
    customers = raw.mkt_customers.select("customer_id").where(
        F.col("customer_id").isNotNull()).distinct()
    orphan_orders = (raw.mkt_orders.join(customers, "customer_id", "left_anti")
                     .agg(F.count_distinct("order_id")).scalar())
    products = raw.mkt_products.select("product_id").where(
        F.col("product_id").isNotNull()).distinct()
    orphan_items = (raw.mkt_order_items.join(products, "product_id", "left_anti")
                    .select("order_id", "order_item_id").distinct()
                    .agg(F.count(F.lit(1))).scalar())
    keys = _null_keys(wh)
    return keys.select(
        "orders_null_customer_key", "items_null_product_key",
        orphan_orders.alias("orders_unknown_customer"),
        orphan_items.alias("items_unknown_product"),
        ((F.col("orders_null_customer_key") > 0) | (F.col("items_null_product_key") > 0))
        .alias("warning"))


def daily_warehouse_monitor(wh: Warehouse) -> DataFrame:
    """Counts of three key tables, the orphan check and all-time metrics."""
    keys = _null_keys(wh)
    metrics = warehouse_metrics(wh)
    customers = wh.dim_customers.agg(F.count(F.lit(1))).scalar()
    products = wh.dim_products.agg(F.count(F.lit(1))).scalar()
    orders = wh.fact_orders.agg(F.count(F.lit(1))).scalar()
    m = {c: metrics.select(c).scalar() for c in metrics.columns}
    return keys.select(
        customers.alias("customers"), products.alias("products"), orders.alias("orders"),
        "orders_null_customer_key", "items_null_product_key",
        ((F.col("orders_null_customer_key") > 0) | (F.col("items_null_product_key") > 0))
        .alias("warning"),
        *[m[c].alias(c) for c in metrics.columns])


def orders_on_day(wh: Warehouse, day: dt.date | None = None) -> DataFrame:
    """Warehouse orders purchased on one date (midnight to next midnight)."""
    day = day or dt.date.today()
    start = dt.datetime.combine(day, dt.time())
    end = start + dt.timedelta(days=1)
    ts = F.col("order_purchase_timestamp")
    hits = wh.fact_orders.where((ts >= local_time(start)) & (ts < local_time(end)))
    return hits.agg(F.lit(day.isoformat()).cast("date").alias("day"),
                    F.count(F.lit(1)).alias("orders"))


def order_load_stats(wh: Warehouse) -> DataFrame:
    """Orders with a delivery time: count, delivered count, mean days."""
    orders = wh.fact_orders.where(F.col("delivery_time_days").isNotNull())
    agg = orders.agg(F.count(F.lit(1)).alias("total_orders"),
                     F.count_if(F.col("order_status") == "delivered").alias("delivered_orders"),
                     F.avg("delivery_time_days").alias("avg"))
    return agg.select("total_orders", "delivered_orders",
                      money(F.col("avg"), 12).alias("avg_delivery_days"))


def item_load_stats(wh: Warehouse) -> DataFrame:
    """Line count, total price and mean price of all warehouse order lines."""
    agg = wh.fact_order_items.agg(F.count(F.lit(1)).alias("total_items"),
                                  F.sum("price").alias("rev"), mean_amount("price").alias("avg"))
    return agg.select("total_items", money(F.col("rev"), 20).alias("total_revenue"),
                      money(F.col("avg"), 14).alias("avg_item_price"))


__all__ = [
    "assert_constraints", "check_constraints", "daily_warehouse_monitor",
    "item_load_stats", "order_load_stats", "orders_on_day", "orphan_counts",
    "table_counts",
]
