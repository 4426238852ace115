"""Questions about customers, sellers and money that need several tables at once:
retention, seller scorecards, payment reconciliation, conversion and abandoned carts.

Everything is added up to the grain of an order, a person or a product before it is
joined, so that several lines, payments and reviews of an order never multiply each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import percent
from marketlens.plans.clickstream import parse_click_messages
from marketlens.plans.warehouse import Warehouse
from marketlens.sources.raw import RawTables

_MONEY = "decimal(20,2)"


def _amount(total):
    return F.coalesce(total, F.lit(0)).cast(_MONEY)


def retention_cohorts(wh: Warehouse) -> DataFrame:
    """Of the persons who first ordered in a month, how many order in each month from
    then on, and what they spend.

    Orders of every status count by their purchase month. Every cohort has a row for each
    month up to the last one with an order, also where nobody came back.
    """
    orders = wh.fact_orders.where("order_purchase_timestamp IS NOT NULL").select(
        "order_id", "customer_id", F.trunc(F.to_date("order_purchase_timestamp"), "month").alias("month"))
    people = wh.dim_customers.select("customer_id", "customer_unique_id")
    spent = wh.fact_order_items.groupBy("order_id").agg(F.sum("price").alias("spent"))
    months = orders.join(people, "customer_id").join(spent, "order_id", "left") \
        .groupBy("customer_unique_id", "month").agg(F.sum("spent").alias("spent"))
    first = F.min("month").over(Window.partitionBy("customer_unique_id"))
    activity = months.withColumn("cohort_month", first).groupBy("cohort_month", "month").agg(
        F.count(F.lit(1)).alias("active"), F.sum("spent").alias("spent"))
    last = orders.agg(F.max("month")).scalar()
    grid = activity.where(F.col("month") == F.col("cohort_month")).select(
        "cohort_month", F.col("active").alias("cohort_size"),
        F.explode(F.sequence("cohort_month", last, F.expr("INTERVAL 1 MONTH"))).alias("month"))
    since = F.months_between("month", "cohort_month").cast("int")
    return grid.join(activity, ["cohort_month", "month"], "left").select(
        "cohort_month", since.alias("months_since"), "cohort_size", F.coalesce("active", F.lit(0)).cast("long").alias("active"),
        percent(F.coalesce("active", F.lit(0)), "cohort_size").alias("retention_percent"), _amount(F.col("spent")).alias("revenue"))


def seller_scorecard(wh: Warehouse) -> DataFrame:
    """Orders, revenue, late deliveries and review scores of every seller.

    An order with lines of several sellers counts for each of them, with its delivery and
    its reviews; revenue is that of the seller's own lines. Sellers without sales are listed.
    """
    sales = wh.fact_order_items.groupBy("seller_id", "order_id").agg(F.sum("price").alias("price"))
    orders = wh.fact_orders.select("order_id", "delivery_time_days", "delivery_delay_days")
    reviews = wh.fact_reviews.groupBy("order_id").agg(F.count(F.lit(1)).alias("reviews"), F.sum("review_score").alias("score"))
    delivered = F.col("delivery_time_days").isNotNull()
    totals = sales.join(orders, "order_id").join(reviews, "order_id", "left").groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("price").alias("revenue"), F.count_if(delivered).alias("delivered_orders"),
        F.count_if(delivered & (F.col("delivery_delay_days") > 0)).alias("late_orders"),
        F.sum("reviews").alias("reviews"), F.sum("score").alias("score"))
    count = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return wh.dim_sellers.select("seller_id").join(totals, "seller_id", "left").select(
        "seller_id", count("orders"), _amount(F.col("revenue")).alias("revenue"), count("delivered_orders"), count("late_orders"),
        percent("late_orders", "delivered_orders").alias("late_percent"), count("reviews"),
        F.try_divide(F.col("score").cast("double"), F.col("reviews")).alias("avg_review_score"))


def reconcile_payments(raw: RawTables) -> DataFrame:
    """Orders whose payments don't add up to the price and freight of their lines.

    Repeated rows count once. Orders, lines and payments that have no counterpart in
    the other tables count too; a missing side is 0.
    """
    orders = raw.mkt_orders.dropDuplicates(["order_id"])
    lines = raw.mkt_order_items.dropDuplicates(["order_id", "order_item_id"])
    payments = raw.mkt_payments.dropDuplicates(["order_id", "payment_sequential"])
    nothing = F.lit(None).cast(_MONEY)
    rows = orders.select("order_id", "order_status", nothing.alias("due"), nothing.alias("paid")) \
        .unionByName(lines.select("order_id", F.lit(None).cast("string").alias("order_status"),
                                  (F.col("price") + F.col("freight_value")).cast(_MONEY).alias("due"), nothing.alias("paid"))) \
        .unionByName(payments.select("order_id", F.lit(None).cast("string").alias("order_status"), nothing.alias("due"),
                                     F.col("payment_value").cast(_MONEY).alias("paid")))
    totals = rows.groupBy("order_id").agg(
        F.max("order_status").alias("order_status"), F.count("due").alias("lines"), F.count("paid").alias("payments"),
        _amount(F.sum("due")).alias("order_total"), _amount(F.sum("paid")).alias("paid"))
    return totals.withColumn("difference", (F.col("paid") - F.col("order_total")).cast(_MONEY)).where("difference <> 0")


def _shop_events(messages: DataFrame) -> DataFrame:
    """Events of the topic with a known type and product. A message that was delivered
    several times is one event."""
    events = parse_click_messages(messages.dropDuplicates(["payload"]))
    return events.withColumn("event_type", F.lower("event_type")).where(
        F.col("event_type").isin("view", "add_to_cart", "purchase") & F.col("product_id").isNotNull())


def _with_category(df: DataFrame, wh: Warehouse) -> DataFrame:
    products = wh.dim_products.select("product_id", F.col("product_category_name_english").alias("category"))
    return df.join(products, "product_id", "left")


def product_conversion(messages: DataFrame, wh: Warehouse) -> DataFrame:
    """Views, additions to a cart and purchases per product, and the share of its
    viewers who also bought it.

    Events are counted per customer first, which spreads a popular product over tasks.
    """
    kinds = {"views": "view", "add_to_carts": "add_to_cart", "purchases": "purchase"}
    customers = _shop_events(messages).groupBy("product_id", "customer_id").agg(
        *[F.count_if(F.col("event_type") == kind).alias(name) for name, kind in kinds.items()])
    viewer = F.col("customer_id").isNotNull() & (F.col("views") > 0)
    products = customers.withColumns({"viewer": viewer, "converted": viewer & (F.col("purchases") > 0)}).groupBy("product_id").agg(
        *[F.sum(name).alias(name) for name in kinds], F.count_if("viewer").alias("viewers"), F.count_if("converted").alias("converted"))
    return _with_category(products, wh).select("product_id", "category", *kinds, "viewers", "converted",
                                               percent("converted", "viewers").alias("conversion_percent"))


def abandoned_carts(messages: DataFrame, wh: Warehouse) -> DataFrame:
    """Products that a customer put in the cart and did not buy at that time or later.

    ``additions`` are those since the customer's last purchase of the product. A purchase
    without a readable time counts as the latest, so that nobody is reminded of something
    already bought.
    """
    events = _shop_events(messages).where("customer_id IS NOT NULL AND event_type <> 'view'")
    bought = F.when(F.col("event_type") == "purchase", F.coalesce("event_time", F.lit("9999-12-31 00:00:00").cast("timestamp")))
    own = Window.partitionBy("customer_id", "product_id")
    left = events.withColumn("last_bought", F.max(bought).over(own)).where(
        (F.col("event_type") == "add_to_cart") & F.col("event_time").isNotNull()
        & (F.col("last_bought").isNull() | (F.col("event_time") > F.col("last_bought"))))
    carts = left.groupBy("customer_id", "product_id").agg(F.count(F.lit(1)).alias("additions"), F.max("event_time").alias("last_added"))
    return _with_category(carts, wh).select("customer_id", "product_id", "category", "additions", "last_added")
