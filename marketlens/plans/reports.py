"""Business reports over the star schema: revenue, geography, payments,
satisfaction and delivery.

"Delivered" means ``order_status = 'delivered'`` exactly. Money is summed as
exact decimals and rounded half up to two places only at the end. Shares of a
grand total take the total from the groups, so rows are read once. Joins are on natural ids; Spark picks broadcast or shuffle joins
from measured sizes at run time (AQE), and splits skewed join partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import mean_amount, money, percent
from marketlens.operators import top_k
from marketlens.plans.warehouse import Warehouse

DELIVERED = "delivered"
UNKNOWN_CATEGORY = "unknown"


def _dec(c: Column, precision: int) -> Column:
    return money(c, precision, 2)


def _over_groups(amount: Column) -> Column:
    """The sum of an aggregated column over all groups, which are few."""
    return F.sum(amount).over(Window.partitionBy())


def _one_row(df: DataFrame, **cols: Column) -> DataFrame:
    """A one-row frame whose columns are scalar subqueries."""
    return df.sparkSession.range(1).select(*[c.alias(n) for n, c in cols.items()])


def order_lines(wh: Warehouse, delivered_only: bool) -> DataFrame:
    """Order lines joined to their order (status, customer, day counts, date key)."""
    orders = wh.fact_orders.select("order_id", "customer_id", "order_status",
                                   "delivery_time_days", "purchase_date_key")
    if delivered_only:
        orders = orders.where(F.col("order_status") == DELIVERED)
    lines = wh.fact_order_items.select("order_id", "order_item_id", "product_id",
                                       "seller_id", "price", "freight_value")
    return lines.join(orders, "order_id")


def _customer_lines(wh: Warehouse) -> DataFrame:
    customers = wh.dim_customers.select("customer_id", "customer_state", "customer_city")
    return order_lines(wh, True).join(customers, "customer_id")


def revenue_overview(wh: Warehouse) -> DataFrame:
    """Delivered orders that have lines: orders, customers, revenue, freight,
    mean line price and revenue per order."""
    agg = _customer_lines(wh).agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.count_distinct("customer_id").alias("total_customers"),
        F.sum("price").alias("revenue"),
        F.sum("freight_value").alias("freight"),
        mean_amount("price").alias("avg_price"))
    return agg.select(
        "total_orders", "total_customers",
        _dec(F.col("revenue"), 20).alias("total_revenue"),
        _dec(F.col("freight"), 20).alias("total_freight"),
        _dec(F.col("avg_price"), 14).alias("avg_item_price"),
        _dec(F.try_divide(F.col("revenue"), F.col("total_orders")), 20)
        .alias("avg_order_value"))


def _category_lines(wh: Warehouse, delivered_only: bool) -> DataFrame:
    products = wh.dim_products.select(
        "product_id", F.col("product_category_name_english").alias("category"))
    return (order_lines(wh, delivered_only).join(products, "product_id")
            .where(F.col("category") != UNKNOWN_CATEGORY))


def category_revenue(wh: Warehouse, n: int = 15) -> DataFrame:
    """Top English categories by line revenue over orders of every status."""
    agg = _category_lines(wh, False).groupBy("category").agg(
        F.count_distinct("order_id").alias("orders"),
        F.sum("price").alias("revenue"), mean_amount("price").alias("avg_price"))
    top = top_k(agg, n, [F.col("revenue").desc(), F.col("category").asc()])
    return top.select("category", "orders", _dec(F.col("revenue"), 20).alias("revenue"),
                      _dec(F.col("avg_price"), 14).alias("avg_price"))


def delivered_category_revenue(wh: Warehouse, n: int = 15) -> DataFrame:
    """Top English categories by revenue of delivered orders, with order counts."""
    agg = _category_lines(wh, True).groupBy("category").agg(
        F.count_distinct("order_id").alias("orders"), F.sum("price").alias("revenue"))
    top = top_k(agg, n, [F.col("revenue").desc(), F.col("category").asc()])
    return top.select("category", "orders", _dec(F.col("revenue"), 20).alias("revenue"))


def state_revenue(wh: Warehouse, n: int = 10) -> DataFrame:
    """Top customer states by delivered revenue with line-weighted delivery days
    and each state's share of all delivered revenue (taken before the cut)."""
    agg = _customer_lines(wh).groupBy(F.col("customer_state").alias("state")).agg(
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
        F.sum("price").alias("revenue"),
        F.avg("delivery_time_days").alias("avg_days")) \
        .withColumn("total", _over_groups(F.col("revenue")))
    top = top_k(agg, n, [F.col("revenue").desc(), F.col("state").asc()])
    return top.select(
        "state", "orders", "customers", _dec(F.col("revenue"), 20).alias("revenue"),
        _dec(F.col("avg_days"), 14).alias("avg_delivery_days"),
        _dec(F.try_divide(F.col("revenue") * 100, F.col("total")), 10).alias("market_share"))


def state_concentration(wh: Warehouse, state: str) -> DataFrame:
    """One customer state's percent of all delivered line revenue."""
    lines = _customer_lines(wh)
    agg = lines.agg(
        F.sum("price").alias("all_revenue"),
        F.coalesce(F.sum(F.when(F.col("customer_state") == state, F.col("price"))),
                   F.lit(0).cast("decimal(20,2)")).alias("revenue"))
    return agg.select(
        F.lit(state).alias("state"), _dec(F.col("revenue"), 20).alias("revenue"),
        _dec(F.try_divide(F.col("revenue") * 100, F.col("all_revenue")), 10)
        .alias("percent"))


def _monthly(wh: Warehouse, delivered_only: bool) -> DataFrame:
    dates = wh.dim_date.select(F.col("date_key").alias("purchase_date_key"), "year",
                               "month", "month_name")
    return order_lines(wh, delivered_only).join(dates, "purchase_date_key")


def monthly_trend(wh: Warehouse) -> DataFrame:
    """Orders, revenue and mean line price per purchase month, every status."""
    agg = _monthly(wh, False).groupBy("year", "month", "month_name").agg(
        F.count_distinct("order_id").alias("orders"),
        F.sum("price").alias("revenue"), mean_amount("price").alias("avg_price"))
    return agg.select(
        "year", "month", "month_name", "orders",
        _dec(F.col("revenue"), 20).alias("revenue"),
        _dec(F.col("avg_price"), 14).alias("avg_item_price")).orderBy("year", "month")


def delivered_monthly_trend(wh: Warehouse) -> DataFrame:
    """Delivered orders and revenue per purchase month with a 'yyyy-MM' label."""
    agg = _monthly(wh, True).groupBy("year", "month", "month_name").agg(
        F.count_distinct("order_id").alias("orders"), F.sum("price").alias("revenue"))
    return agg.select(
        "year", "month", "month_name",
        F.format_string("%04d-%02d", "year", "month").alias("year_month"),
        "orders", _dec(F.col("revenue"), 20).alias("revenue")).orderBy("year", "month")


def revenue_growth(wh: Warehouse) -> DataFrame:
    """Percent change of monthly revenue from the first to the last month."""
    trend = monthly_trend(wh)
    ym = F.struct("year", "month")
    agg = trend.agg(
        F.min_by(F.struct("year", "month", "revenue"), ym).alias("first"),
        F.max_by(F.struct("year", "month", "revenue"), ym).alias("last"))
    def label(side: str) -> Column:
        return F.format_string("%04d-%02d", F.col(f"{side}.year"), F.col(f"{side}.month"))

    first, last = F.col("first.revenue"), F.col("last.revenue")
    return agg.select(
        label("first").alias("first_month"), label("last").alias("last_month"),
        first.alias("first_revenue"), last.alias("last_revenue"),
        F.when(first != 0, (last - first).cast("double") * 100 / first.cast("double"))
        .alias("growth_percent"))


def peak_revenue_month(wh: Warehouse) -> DataFrame:
    """The all-status month with the highest line revenue; the earliest wins a tie."""
    trend = monthly_trend(wh)
    top = top_k(trend, 1, [F.col("revenue").desc(), F.col("year"), F.col("month")])
    return top.select("year", "month", F.trim("month_name").alias("month_name"), "revenue")


def _share_table(df: DataFrame, key: str, count_name: str) -> DataFrame:
    agg = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    return agg.withColumn(
        "percentage", _dec(F.try_divide(F.col(count_name) * 100.0, _over_groups(F.col(count_name))), 10))


def payment_preferences(wh: Warehouse) -> DataFrame:
    """Per payment type: transactions, percent, mean installments and value."""
    agg = wh.fact_payments.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.avg("payment_installments").alias("inst"),
        mean_amount("payment_value").alias("value"))
    return agg.select(
        "payment_type", "transactions",
        _dec(F.try_divide(F.col("transactions") * 100.0, _over_groups(F.col("transactions"))), 10).alias("percentage"),
        _dec(F.col("inst"), 14).alias("avg_installments"),
        _dec(F.col("value"), 14).alias("avg_payment_value"))


def review_distribution(wh: Warehouse) -> DataFrame:
    """Count and percent of deduplicated reviews per score."""
    return _share_table(wh.fact_reviews, "review_score", "count").orderBy(
        F.col("review_score").desc())


def satisfaction_score(wh: Warehouse) -> DataFrame:
    """Promoters (4-5), detractors (1-2) and 100 * (promoters - detractors) / all."""
    agg = wh.fact_reviews.agg(
        F.count_if(F.col("review_score") >= 4).alias("promoters"),
        F.count_if(F.col("review_score") <= 2).alias("detractors"),
        F.count(F.lit(1)).alias("total"))
    return agg.select(
        "promoters", "detractors", "total",
        percent("promoters", "total").alias("promoter_percent"),
        percent("detractors", "total").alias("detractor_percent"),
        percent(F.col("promoters") - F.col("detractors"), F.col("total"))
        .alias("satisfaction"))


def status_distribution(wh: Warehouse) -> DataFrame:
    """Warehouse orders and percent per order status."""
    return _share_table(wh.fact_orders, "order_status", "orders").orderBy(
        F.col("orders").desc(), "order_status")


def delivery_performance(wh: Warehouse) -> DataFrame:
    """Delivery-day statistics and the late share over orders with a delivery time.

    The median is Spark's exact ``median``: its state is a map of distinct
    day counts, a few hundred values whatever the row count.
    """
    orders = wh.fact_orders.where(F.col("delivery_time_days").isNotNull())
    agg = orders.agg(
        F.count(F.lit(1)).alias("total_delivered"),
        F.avg("delivery_time_days").alias("avg"),
        F.median("delivery_time_days").alias("median"),
        F.min("delivery_time_days").alias("min_delivery"),
        F.max("delivery_time_days").alias("max_delivery"),
        F.count_if(F.col("delivery_delay_days") > 0).alias("late_deliveries"))
    return agg.select(
        "total_delivered", _dec(F.col("avg"), 14).alias("avg_delivery"),
        _dec(F.col("median"), 14).alias("median_delivery"),
        "min_delivery", "max_delivery", "late_deliveries",
        percent("late_deliveries", "total_delivered").alias("late_percent"))


def seller_locations(wh: Warehouse, n: int = 10) -> DataFrame:
    """Top seller (state, city) pairs by line revenue over every status."""
    sellers = wh.dim_sellers.select("seller_id", "seller_state", "seller_city")
    lines = wh.fact_order_items.select("order_id", "seller_id", "price").join(
        sellers, "seller_id")
    agg = lines.groupBy("seller_state", "seller_city").agg(
        F.count_distinct("order_id").alias("orders"), F.sum("price").alias("revenue"))
    top = top_k(agg, n, [F.col("revenue").desc(), F.col("seller_state"),
                         F.col("seller_city")])
    return top.select("seller_state", "seller_city", "orders",
                      _dec(F.col("revenue"), 20).alias("revenue"))


def top_customers(wh: Warehouse, n: int = 100) -> DataFrame:
    """Buyer records with the highest delivered spend."""
    agg = _customer_lines(wh).groupBy("customer_id", "customer_state", "customer_city").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.sum("price").alias("spent"))
    top = top_k(agg, n, [F.col("spent").desc(), F.col("customer_id")])
    return top.select("customer_id", "customer_state", "customer_city", "total_orders",
                      _dec(F.col("spent"), 20).alias("total_spent"))


def _order_totals(wh: Warehouse) -> DataFrame:
    return wh.fact_order_items.groupBy("order_id").agg(F.sum("price").alias("order_total"))


def warehouse_metrics(wh: Warehouse) -> DataFrame:
    """All-time orders, revenue, mean order total, delivered orders and rate."""
    orders = wh.fact_orders.agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if(F.col("order_status") == DELIVERED).alias("delivered_orders"))
    items = wh.fact_order_items.agg(F.sum("price"))
    aov = _order_totals(wh).agg(mean_amount("order_total"))
    return orders.select(
        "total_orders", _dec(items.scalar(), 20).alias("total_revenue"),
        _dec(aov.scalar(), 20).alias("avg_order_value"), "delivered_orders",
        F.when(F.col("total_orders") > 0,
               percent("delivered_orders", "total_orders")).otherwise(F.lit(0.0))
        .alias("delivery_rate"))


def headline_kpis(wh: Warehouse) -> DataFrame:
    """Dashboard headline figures."""
    customers = wh.dim_customers.agg(F.count_distinct("customer_id")).scalar()
    products = wh.dim_products.agg(F.count_distinct("product_id")).scalar()
    delivered = wh.fact_orders.where(F.col("order_status") == DELIVERED)
    orders = delivered.agg(F.count(F.lit(1))).scalar()
    revenue = order_lines(wh, True).agg(F.sum("price")).scalar()
    aov = _order_totals(wh).agg(mean_amount("order_total")).scalar()
    zero = F.lit(0).cast("decimal(20,2)")
    per_customer = F.when(customers > 0, orders.cast("double") / customers).otherwise(0.0)
    return _one_row(
        wh.fact_orders, customers=customers, products=products, orders=orders,
        revenue=F.coalesce(_dec(revenue, 20), zero),
        aov=F.coalesce(_dec(aov, 20), zero),
        orders_per_customer=per_customer,
        orders_per_100_customers=per_customer * 100)
