"""Exploratory profiles of the raw extracts, before any cleaning.

These see rows the star schema later drops or deduplicates, so figures can
differ from the reports. Unless a function says otherwise, every raw row
counts, repeats included; a timestamp is valid only as exact
'YYYY-MM-DD HH:MM:SS' text naming a real time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions import floor_days, mean_amount, money, parse_timestamp, percent
from marketlens.operators import exact_quantiles, first_per_key, grouped_quantiles, top_k
from marketlens.schemas import RAW_TABLES
from marketlens.sources.raw import ORDINAL_FILE, ORDINAL_ROW, RawTables


def _translated(raw: RawTables) -> DataFrame:
    translation = first_per_key(raw.category_translation, ["product_category_name"])
    return raw.mkt_products.join(translation, "product_category_name", "left")


def categories_by_products(raw: RawTables, n: int = 15) -> DataFrame:
    """English categories with the most raw products; untranslated ones left out."""
    counted = (_translated(raw).where(F.col("product_category_name_english").isNotNull())
               .groupBy(F.col("product_category_name_english").alias("category"))
               .agg(F.count(F.lit(1)).alias("products")))
    return top_k(counted, n, [F.col("products").desc(), F.col("category").asc()])


def untranslated_products(raw: RawTables) -> DataFrame:
    """Raw products whose category is NULL or has no translation row."""
    translation = raw.category_translation.select("product_category_name").distinct()
    missing = raw.mkt_products.join(translation, "product_category_name", "left_anti")
    return missing.agg(F.count(F.lit(1)).alias("untranslated"))


def sales_totals(raw: RawTables) -> DataFrame:
    """Revenue, freight, their sum, line count and mean price over raw lines."""
    agg = raw.mkt_order_items.agg(
        F.sum("price").alias("rev"), F.sum("freight_value").alias("fr"),
        F.count(F.lit(1)).alias("total_items"))
    return agg.select(
        F.coalesce("rev", F.lit(0)).cast("decimal(20,2)").alias("total_revenue"),
        F.coalesce("fr", F.lit(0)).cast("decimal(20,2)").alias("total_freight"),
        (F.coalesce("rev", F.lit(0)) + F.coalesce("fr", F.lit(0)))
        .cast("decimal(21,2)").alias("combined_total"),
        "total_items",
        money(F.try_divide(F.col("rev"), F.col("total_items")), 20).alias("avg_item_price"))


def order_value_stats(raw: RawTables) -> DataFrame:
    """Mean, median, min and max of per-order price sums over raw lines.

    The median is found by distributed selection, since order values are
    nearly as many as orders.
    """
    values = raw.mkt_order_items.groupBy("order_id").agg(F.sum("price").alias("value"))
    median = exact_quantiles(values, "value", [0.5])[0.5]
    agg = values.agg(mean_amount("value").alias("mean"), F.min("value").alias("lo"),
                     F.max("value").alias("hi"))
    return agg.select(
        F.col("mean").cast("double").alias("mean_value"),
        F.lit(None if median is None else float(median)).cast("double").alias("median_value"),
        F.col("lo").cast("decimal(20,2)").alias("min_value"),
        F.col("hi").cast("decimal(20,2)").alias("max_value"))


def items_per_order(raw: RawTables) -> DataFrame:
    """Mean, median and maximum raw lines per order.

    Line counts take few distinct values, so Spark's exact ``median`` keeps a
    small state.
    """
    sizes = raw.mkt_order_items.groupBy("order_id").agg(F.count(F.lit(1)).alias("n"))
    return sizes.agg(F.avg("n").cast("double").alias("mean_items"),
                     F.median("n").cast("double").alias("median_items"),
                     F.max("n").cast("long").alias("max_items"))


def raw_payment_mix(raw: RawTables) -> DataFrame:
    """Per payment type: count, percent of non-null-type rows, mean value."""
    pays = raw.mkt_payments.where(F.col("payment_type").isNotNull())
    total = pays.agg(F.count(F.lit(1))).scalar()
    agg = pays.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("count"),
        mean_amount("payment_value").cast("double").alias("avg_value"))
    return agg.select("payment_type", "count", percent(F.col("count"), total).alias("percent"),
                      "avg_value").orderBy(F.col("count").desc(), "payment_type")


def installment_mix(raw: RawTables, n: int = 10) -> DataFrame:
    """Count and percent of raw payments for the n smallest installment values."""
    pays = raw.mkt_payments
    total = pays.agg(F.count(F.lit(1))).scalar()
    agg = (pays.where(F.col("payment_installments").isNotNull())
           .groupBy("payment_installments").agg(F.count(F.lit(1)).alias("count")))
    top = top_k(agg, n, [F.col("payment_installments").asc()])
    return top.select("payment_installments", "count",
                      percent(F.col("count"), total).alias("percent"))


def _top_values(df: DataFrame, column: str, name: str, count_name: str,
                n: int) -> DataFrame:
    total = df.agg(F.count(F.lit(1))).scalar()
    agg = (df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias(name))
           .agg(F.count(F.lit(1)).alias(count_name)))
    top = top_k(agg, n, [F.col(count_name).desc(), F.col(name).asc()])
    return top.select(name, count_name, percent(F.col(count_name), total).alias("percent"))


def top_customer_cities(raw: RawTables, n: int = 10) -> DataFrame:
    """Commonest customer city texts (exact text, states ignored)."""
    return _top_values(raw.mkt_customers, "customer_city", "city", "customers", n)


def top_customer_states(raw: RawTables, n: int = 10) -> DataFrame:
    """Commonest customer states."""
    return _top_values(raw.mkt_customers, "customer_state", "state", "customers", n)


def top_seller_states(raw: RawTables, n: int = 10) -> DataFrame:
    """Commonest seller states."""
    return _top_values(raw.mkt_sellers, "seller_state", "state", "sellers", n)


def raw_review_mix(raw: RawTables) -> DataFrame:
    """Count and percent of raw reviews per score (denominator: all rows)."""
    reviews = raw.mkt_reviews
    total = reviews.agg(F.count(F.lit(1))).scalar()
    agg = (reviews.where(F.col("review_score").isNotNull()).groupBy("review_score")
           .agg(F.count(F.lit(1)).alias("count")))
    return agg.select("review_score", "count",
                      percent(F.col("count"), total).alias("percent")).orderBy("review_score")


def review_summary(raw: RawTables) -> DataFrame:
    """Mean raw score; number and percent of reviews with a message."""
    agg = raw.mkt_reviews.agg(
        F.avg("review_score").cast("double").alias("avg_score"),
        F.count("review_comment_message").alias("with_message"),
        F.count(F.lit(1)).alias("total"))
    return agg.select("avg_score", "with_message",
                      percent("with_message", "total").alias("message_percent"))


def repeat_customers(raw: RawTables, identity: str = "customer_id") -> DataFrame:
    """Buyers with one order and with two or more, percents and the most orders.

    With ``identity='customer_unique_id'`` orders map to persons through the
    customer row the star schema keeps; orders of unknown customers drop out.
    """
    orders = raw.mkt_orders.select("order_id", "customer_id")
    if identity == "customer_unique_id":
        persons = first_per_key(
            raw.mkt_customers, ["customer_id"],
            ["customer_unique_id", "customer_zip_code_prefix", "customer_city",
             "customer_state"]).select("customer_id", "customer_unique_id")
        orders = orders.join(persons, "customer_id")
    elif identity != "customer_id":
        raise ValueError(f"unknown identity column {identity!r}")
    per_buyer = (orders.where(F.col(identity).isNotNull()).groupBy(identity)
                 .agg(F.count_distinct("order_id").alias("n")))
    agg = per_buyer.agg(F.count_if(F.col("n") == 1).alias("one_order"),
                        F.count_if(F.col("n") >= 2).alias("repeat"),
                        F.count(F.lit(1)).alias("buyers"),
                        F.max("n").cast("long").alias("max_orders"))
    return agg.select("one_order", "repeat",
                      percent("one_order", "buyers").alias("one_order_percent"),
                      percent("repeat", "buyers").alias("repeat_percent"), "max_orders")


def _data_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in (ORDINAL_FILE, ORDINAL_ROW)]


def raw_inventory(raw: RawTables, tables: Sequence[str] = RAW_TABLES) -> DataFrame:
    """Rows and columns per raw table, plus a total without the translation list."""
    parts = [raw.table(t).agg(F.lit(t).alias("table_name"),
                              F.count(F.lit(1)).alias("rows"),
                              F.lit(len(_data_columns(raw.table(t)))).alias("columns"))
             for t in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    body = out.where(F.col("table_name") != "category_translation")
    total = body.agg(F.lit("total").alias("table_name"),
                     F.sum("rows").cast("long").alias("rows"),
                     F.sum("columns").cast("int").alias("columns"))
    return out.unionByName(total)


def _simple_type(dtype: T.DataType) -> str:
    if isinstance(dtype, T.TimestampNTZType):
        return "timestamp"
    return dtype.simpleString()


def null_profile(raw: RawTables, tables: Sequence[str] = RAW_TABLES) -> DataFrame:
    """Columns holding NULLs per raw table, with their type and NULL count."""
    parts = []
    for t in tables:
        df = raw.table(t)
        cols = _data_columns(df)
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        stacked = counts.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"),
                     F.lit(_simple_type(df.schema[c].dataType)).alias("data_type"),
                     F.col(c).alias("nulls")) for c in cols])).alias("s")).select("s.*")
        parts.append(stacked.select(F.lit(t).alias("table_name"), "column_name",
                                    "data_type", "nulls"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("nulls") > 0)


_NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
                  T.DoubleType, T.DecimalType)


def describe_columns(raw: RawTables, table: str) -> DataFrame:
    """Summary statistics of every column of one raw table.

    Text columns: count, distinct, most frequent value (smallest on ties) and
    its frequency, from one grouped count of (column, value) pairs, which
    Spark combines map-side. Numeric columns: mean, sample std, min, max and
    interpolated quartiles, which come from one ranking of all numeric columns.
    """
    df = raw.table(table)
    cols = _data_columns(df)
    text = [c for c in cols if not isinstance(df.schema[c].dataType, _NUMERIC_TYPES)]
    nums = [c for c in cols if isinstance(df.schema[c].dataType, _NUMERIC_TYPES)]
    spark = df.sparkSession
    parts: list[DataFrame] = []
    null_d = F.lit(None).cast("double")
    if text:
        pairs = df.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
            for c in text])).alias("p")).select("p.*").where(F.col("value").isNotNull())
        freq = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
        per_col = freq.groupBy("column_name").agg(
            F.sum("n").cast("long").alias("count"),
            F.count(F.lit(1)).alias("distinct"),
            F.min(F.struct((-F.col("n")).alias("neg"), F.col("value").alias("value")))
            .alias("best"))
        text_rows = per_col.select(
            "column_name", "count", "distinct", F.col("best.value").alias("top"),
            (-F.col("best.neg")).alias("freq"),
            *[null_d.alias(k) for k in ("mean", "std", "min", "q25", "q50", "q75", "max")])
        empty = spark.createDataFrame([(c,) for c in text], "column_name string")
        text_rows = empty.join(text_rows, "column_name", "left").select(
            "column_name", F.coalesce("count", F.lit(0)).cast("long").alias("count"),
            F.coalesce("distinct", F.lit(0)).cast("long").alias("distinct"), "top",
            F.col("freq").cast("long").alias("freq"),
            "mean", "std", "min", "q25", "q50", "q75", "max")
        parts.append(text_rows)
    if nums:
        moments = df.agg(*[e for c in nums for e in (
            F.count(c).alias(f"{c}__n"), F.avg(F.col(c).cast("double")).alias(f"{c}__mean"),
            F.stddev_samp(F.col(c).cast("double")).alias(f"{c}__std"),
            F.min(c).cast("double").alias(f"{c}__min"),
            F.max(c).cast("double").alias(f"{c}__max"))]).first()
        stacked = df.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("c"), F.col(c).cast("double").alias("v")) for c in nums])).alias("p")).select("p.*")
        found = grouped_quantiles(stacked, "c", "v", [0.25, 0.5, 0.75])
        quart = {c: list(found[c].values()) if c in found else [None] * 3 for c in nums}
        rows = [(c, moments[f"{c}__n"], None, None, None, moments[f"{c}__mean"],
                 moments[f"{c}__std"], moments[f"{c}__min"], *quart[c],
                 moments[f"{c}__max"]) for c in nums]
        parts.append(spark.createDataFrame(rows, _DESCRIBE_SCHEMA))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


_DESCRIBE_SCHEMA = T.StructType([
    T.StructField("column_name", T.StringType()), T.StructField("count", T.LongType()),
    T.StructField("distinct", T.LongType()), T.StructField("top", T.StringType()),
    T.StructField("freq", T.LongType()),
    *[T.StructField(k, T.DoubleType()) for k in ("mean", "std", "min", "q25", "q50", "q75",
                                                 "max")]])


def key_cardinalities(raw: RawTables) -> DataFrame:
    """Distinct orders and buyers in raw orders; products and sellers in lines."""
    orders = raw.mkt_orders.agg(F.count_distinct("order_id").alias("unique_orders"),
                                F.count_distinct("customer_id").alias("unique_customers"))
    lines = raw.mkt_order_items
    return orders.select(
        "unique_orders", "unique_customers",
        lines.agg(F.count_distinct("product_id")).scalar().alias("unique_products"),
        lines.agg(F.count_distinct("seller_id")).scalar().alias("unique_sellers"))


def quality_summary(raw: RawTables) -> DataFrame:
    """Missing approval and delivery times, uncategorised products, review gaps."""
    orders = raw.mkt_orders
    agg = orders.agg(
        F.count_if(parse_timestamp("order_approved_at").isNull()).alias("missing_approved"),
        F.count_if(parse_timestamp("order_delivered_customer_date").isNull())
        .alias("missing_delivered"),
        F.count(F.lit(1)).alias("order_rows"))
    missing_category = raw.mkt_products.agg(
        F.count_if(F.col("product_category_name").isNull())).scalar()
    review_rows = raw.mkt_reviews.agg(F.count(F.lit(1))).scalar()
    reviewed = raw.mkt_reviews.select("order_id").where(F.col("order_id").isNotNull())
    without = (orders.select("order_id").where(F.col("order_id").isNotNull())
               .join(reviewed, "order_id", "left_anti")
               .agg(F.count_distinct("order_id")).scalar())
    return agg.select(
        "missing_approved", "missing_delivered",
        missing_category.alias("missing_category"),
        (F.col("order_rows") - review_rows).alias("reviews_gap"),
        without.alias("orders_without_review"))


def _valid_purchases(raw: RawTables) -> DataFrame:
    return (raw.mkt_orders.select(parse_timestamp("order_purchase_timestamp").alias("ts"))
            .where(F.col("ts").isNotNull()))


def order_date_range(raw: RawTables) -> DataFrame:
    """First and last valid purchase time, span in floored days and in years."""
    agg = _valid_purchases(raw).agg(F.min("ts").alias("first_purchase"),
                                    F.max("ts").alias("last_purchase"))
    span = floor_days("first_purchase", "last_purchase")
    return agg.select("first_purchase", "last_purchase", span.alias("span_days"),
                      (span.cast("double") / 365).alias("span_years"))


def orders_by_month(raw: RawTables) -> DataFrame:
    """Raw order rows per purchase year-month."""
    return (_valid_purchases(raw).groupBy(F.date_format("ts", "yyyy-MM").alias("year_month"))
            .agg(F.count(F.lit(1)).alias("order_count")).orderBy("year_month"))


def peak_order_month(raw: RawTables) -> DataFrame:
    """The year-month with the most raw orders; the earliest wins a tie."""
    return top_k(orders_by_month(raw), 1, [F.col("order_count").desc(),
                                           F.col("year_month").asc()])


def raw_status_mix(raw: RawTables) -> DataFrame:
    """Count and percent of raw orders per status (NULL status left out)."""
    orders = raw.mkt_orders.where(F.col("order_status").isNotNull())
    total = orders.agg(F.count(F.lit(1))).scalar()
    agg = orders.groupBy("order_status").agg(F.count(F.lit(1)).alias("count"))
    return agg.select("order_status", "count",
                      percent(F.col("count"), total).alias("percent")).orderBy(
        F.col("count").desc(), "order_status")


def delivery_time_stats(raw: RawTables) -> DataFrame:
    """Floored delivery days of delivered raw orders: count, mean, median, min, max.

    Day counts take few distinct values, so Spark's exact ``median`` keeps a
    small state.
    """
    delivered = raw.mkt_orders.where(F.col("order_status") == "delivered")
    days = floor_days(parse_timestamp("order_purchase_timestamp"),
                      parse_timestamp("order_delivered_customer_date"))
    d = delivered.select(days.alias("d"))
    return d.agg(F.count(F.lit(1)).alias("delivered_orders"),
                 F.avg("d").cast("double").alias("mean_days"),
                 F.median("d").cast("double").alias("median_days"),
                 F.min("d").alias("min_days"), F.max("d").alias("max_days"))
