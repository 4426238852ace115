"""The star schema: five dimensions and four facts built from staging.

Loads only insert. Each table keeps one row per natural key; a key that is
already stored is never updated (stored rows win), so running a batch twice,
or again after a stop, inserts nothing the second time. New rows get
surrogate keys above the table's stored maximum and the batch's load time.

Fact tables keep the natural ids of their parents (``customer_id``,
``product_id``, ``seller_id``) beside the surrogate keys. Reports join on
those, which lets Catalyst prune the surrogate-key assignment from every plan
that does not output a key.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions import local_time, month_name, weekday_name, whole_days
from marketlens.operators import assign_surrogate_keys, first_per_key, insert_if_absent
from marketlens.plans.staging import RAW_TEXT_PREFIX, UNKNOWN, StagedTables, stage
from marketlens.schemas import NATURAL_KEYS, STAR_TABLES, SURROGATE_KEYS
from marketlens.sources.raw import ORDINAL_FILE, ORDINAL_ROW, RawTables, read_raw

# Columns of each star table as stored. Facts also store the natural ids of
# their parents after the contract columns.
STAR_COLUMNS: dict[str, tuple[str, ...]] = {
    "dim_customers": ("customer_key", "customer_id", "customer_unique_id",
                      "customer_zip_code_prefix", "customer_city", "customer_state",
                      "created_at", "updated_at"),
    "dim_products": ("product_key", "product_id", "product_category_name",
                     "product_category_name_english", "product_name_length",
                     "product_description_length", "product_photos_qty",
                     "product_weight_g", "product_length_cm", "product_height_cm",
                     "product_width_cm", "created_at", "updated_at"),
    "dim_sellers": ("seller_key", "seller_id", "seller_zip_code_prefix", "seller_city",
                    "seller_state", "created_at", "updated_at"),
    "dim_date": ("date_key", "date", "year", "quarter", "month", "month_name", "week",
                 "day", "day_of_week", "day_name", "is_weekend", "is_holiday"),
    "dim_geolocation": ("geo_key", "zip_code_prefix", "latitude", "longitude", "city",
                        "state", "created_at"),
    "fact_orders": ("order_key", "order_id", "customer_key", "order_status",
                    "order_purchase_timestamp", "order_approved_at",
                    "order_delivered_carrier_date", "order_delivered_customer_date",
                    "order_estimated_delivery_date", "purchase_date_key",
                    "delivery_time_days", "estimated_delivery_time_days",
                    "delivery_delay_days", "created_at", "updated_at", "customer_id"),
    "fact_order_items": ("order_item_key", "order_key", "order_id", "order_item_id",
                         "product_key", "seller_key", "product_id", "seller_id",
                         "shipping_limit_date", "price", "freight_value", "created_at"),
    "fact_payments": ("payment_key", "order_key", "order_id", "payment_sequential",
                      "payment_type", "payment_installments", "payment_value",
                      "created_at"),
    "fact_reviews": ("review_key", "order_key", "review_id", "order_id", "review_score",
                     "review_comment_title", "review_comment_message",
                     "review_creation_date", "review_answer_timestamp", "created_at"),
}

_KEY_COLUMNS = {"customer_key", "product_key", "seller_key", "geo_key", "order_key",
                "order_item_key", "payment_key", "review_key", "created_at", "updated_at"}

# Columns of each table when derived without surrogate keys (for reports).
KEYLESS_COLUMNS: dict[str, tuple[str, ...]] = {
    t: tuple(c for c in cols if c not in _KEY_COLUMNS) for t, cols in STAR_COLUMNS.items()
}

# The columns each table's own query reports (load stamps and helper ids left out).
OUTPUT_COLUMNS: dict[str, tuple[str, ...]] = {
    t: tuple(c for c in cols if c not in ("created_at", "updated_at")
             and not (t == "fact_orders" and c == "customer_id"))
    for t, cols in STAR_COLUMNS.items()
}


class Warehouse:
    """The nine star tables as DataFrames, stored or derived on first use.

    ``source`` maps a table name to its DataFrame, or is a function producing
    it; a derived table's plan is built only when a job touches the table.
    """

    def __init__(self, source: Mapping[str, DataFrame] | Callable[[str], DataFrame]):
        self._source = source
        self._tables: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in STAR_TABLES:
            raise KeyError(name)
        if name not in self._tables:
            src = self._source
            self._tables[name] = src[name] if isinstance(src, Mapping) else src(name)
        return self._tables[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in STAR_TABLES:
            return self.table(name)
        raise AttributeError(name)

    def items(self) -> list[tuple[str, DataFrame]]:
        return [(name, self.table(name)) for name in STAR_TABLES]

    def materialize(self) -> Warehouse:
        """Write every table once to the shared work folder and read it back.

        Plans that read all nine tables several times (constraint checks,
        counts) then scan the written rows instead of deriving them again.
        For a derived warehouse build it with ``materialize_new`` so that
        child tables also read their parents' written rows.
        """
        from marketlens.session import materialize

        return Warehouse({name: materialize(df, name) for name, df in self.items()})


def _stamp(df: DataFrame, load_ts: Column, updated: bool) -> DataFrame:
    df = df.withColumn("created_at", load_ts)
    return df.withColumn("updated_at", load_ts) if updated else df


def _start_after(existing: Warehouse | None, table: str) -> Column | int:
    """Largest stored surrogate key of ``table`` (0 when nothing is stored)."""
    if existing is None:
        return 0
    key = SURROGATE_KEYS[table]
    return F.coalesce(existing.table(table).agg(F.max(key)).scalar(), F.lit(0))


def _new_with_keys(candidates: DataFrame, table: str, existing: Warehouse | None,
                   ) -> DataFrame:
    keys = NATURAL_KEYS[table]
    stored = existing.table(table) if existing is not None else None
    fresh = insert_if_absent(candidates, stored, keys)
    return assign_surrogate_keys(fresh, keys, SURROGATE_KEYS[table],
                                 start=_start_after(existing, table))


def _union(existing: Warehouse | None, table: str, new: DataFrame) -> DataFrame:
    if existing is None:
        return new
    cols = new.columns
    return existing.table(table).select(*cols).unionByName(new)


def copies_once(df: DataFrame, keys: list[str], filterable: tuple[str, ...] = ()
                ) -> DataFrame:
    """One row per natural key for extracts whose rows sharing a key are exact
    copies (orders, order lines, payments) or whose key is unique (products,
    translations).

    Grouping on the key and the columns reports filter on lets those filters
    reach the Parquet scan; every other column is taken from any copy, so
    Catalyst can prune the ones a plan does not read. Copies are combined
    map-side. Loads verify the result: the unique-key rules of
    ``check_constraints`` reject a batch whose rows break the guarantee.
    """
    return df.dropDuplicates(list(keys) + list(filterable))


def customer_rows(staged: StagedTables) -> DataFrame:
    """One row per customer_id: the smallest (unique id, zip, city, state)."""
    return first_per_key(
        staged.customers, ["customer_id"],
        ["customer_unique_id", "customer_zip_code_prefix", "customer_city",
         "customer_state"])


def seller_rows(staged: StagedTables) -> DataFrame:
    """One row per seller_id: the smallest (zip, city, state)."""
    return first_per_key(staged.sellers, ["seller_id"],
                         ["seller_zip_code_prefix", "seller_city", "seller_state"])


def product_rows(staged: StagedTables) -> DataFrame:
    """Filled products with their English category ('unknown' when untranslated).

    The translation list is a small lookup; Spark broadcasts it when its
    measured size is under the broadcast threshold.
    """
    translation = copies_once(staged.translation, ["product_category_name"])
    products = copies_once(staged.products, ["product_id"])
    joined = products.join(translation, "product_category_name", "left")
    return joined.select(
        "product_id", "product_category_name",
        F.coalesce("product_category_name_english", F.lit(UNKNOWN))
        .alias("product_category_name_english"),
        "product_name_length", "product_description_length", "product_photos_qty",
        "product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm")


def date_rows(staged: StagedTables) -> DataFrame:
    """One row per calendar date with a parseable purchase time.

    Dates are made distinct first, so calendar columns are derived once per
    date rather than once per order.
    """
    dates = (staged.orders.select(F.to_date("order_purchase_timestamp").alias("date"))
             .where(F.col("date").isNotNull()).distinct())
    dow = F.dayofweek("date") - 1
    return dates.select(
        F.date_format("date", "yyyyMMdd").cast("int").alias("date_key"),
        "date",
        F.year("date").alias("year"),
        F.quarter("date").alias("quarter"),
        F.month("date").alias("month"),
        month_name("date").alias("month_name"),
        F.weekofyear("date").alias("week"),
        F.dayofmonth("date").alias("day"),
        dow.alias("day_of_week"),
        weekday_name("date").alias("day_name"),
        dow.isin(0, 6).alias("is_weekend"),
        F.lit(False).alias("is_holiday"))


def geolocation_rows(staged: StagedTables) -> DataFrame:
    """One row per zip prefix: the first row in table order (file, position)."""
    geo = staged.geolocation
    first = first_per_key(geo, ["geolocation_zip_code_prefix"], [ORDINAL_FILE, ORDINAL_ROW])
    return first.select(
        F.col("geolocation_zip_code_prefix").alias("zip_code_prefix"),
        F.col("geolocation_lat").alias("latitude"),
        F.col("geolocation_lng").alias("longitude"),
        F.col("geolocation_city").alias("city"),
        F.col("geolocation_state").alias("state"))


def _ids(df: DataFrame, natural: str, key: str | None) -> DataFrame:
    return df.select(natural, key) if key else df.select(natural)


def order_rows(staged: StagedTables, customers: DataFrame, with_keys: bool = True,
               ) -> DataFrame:
    """One row per order of a known customer, with date key and day counts."""
    orders = copies_once(staged.orders, ["order_id"], ("order_status",))
    known = orders.join(_ids(customers, "customer_id", with_keys and "customer_key"),
                        "customer_id")
    purchase = F.col("order_purchase_timestamp")
    delivered = F.col("order_delivered_customer_date")
    estimated = F.col("order_estimated_delivery_date")
    return known.select(
        "order_id", *(["customer_key"] if with_keys else []), "order_status",
        "order_purchase_timestamp",
        "order_approved_at", "order_delivered_carrier_date",
        "order_delivered_customer_date", "order_estimated_delivery_date",
        F.date_format(F.to_date(purchase), "yyyyMMdd").cast("int").alias("purchase_date_key"),
        whole_days(purchase, delivered).alias("delivery_time_days"),
        whole_days(purchase, estimated).alias("estimated_delivery_time_days"),
        whole_days(estimated, delivered).alias("delivery_delay_days"),
        "customer_id")


def order_item_rows(staged: StagedTables, orders: DataFrame, products: DataFrame,
                    sellers: DataFrame, with_keys: bool = True) -> DataFrame:
    """One row per (order_id, order_item_id) whose order, product and seller exist."""
    lines = copies_once(staged.order_items, ["order_id", "order_item_id"])
    k = with_keys
    return (lines
            .join(_ids(orders, "order_id", k and "order_key"), "order_id")
            .join(_ids(products, "product_id", k and "product_key"), "product_id")
            .join(_ids(sellers, "seller_id", k and "seller_key"), "seller_id")
            .select(*(["order_key"] if k else []), "order_id", "order_item_id",
                    *(["product_key", "seller_key"] if k else []),
                    "product_id", "seller_id", "shipping_limit_date", "price",
                    "freight_value"))


def payment_rows(staged: StagedTables, orders: DataFrame, with_keys: bool = True,
                 ) -> DataFrame:
    """One row per (order_id, payment_sequential) of a known order."""
    pays = copies_once(staged.payments, ["order_id", "payment_sequential"])
    return (pays.join(_ids(orders, "order_id", with_keys and "order_key"), "order_id")
            .select(*(["order_key"] if with_keys else []), "order_id", "payment_sequential", "payment_type",
                    "payment_installments", "payment_value"))


def review_rows(staged: StagedTables, orders: DataFrame, with_keys: bool = True,
                ) -> DataFrame:
    """One row per review_id among reviews of known orders.

    Reviews of unknown orders are dropped first. Among rows sharing a
    review_id the smallest order_id wins, then the smallest score, title,
    message and the two timestamp texts (NULL first).
    """
    known = staged.reviews.join(orders.select("order_id"), "order_id", "left_semi")
    kept = first_per_key(
        known, ["review_id"],
        ["order_id", "review_score", "review_comment_title", "review_comment_message",
         RAW_TEXT_PREFIX + "review_creation_date",
         RAW_TEXT_PREFIX + "review_answer_timestamp"])
    return (kept.join(_ids(orders, "order_id", with_keys and "order_key"), "order_id")
            .select(*(["order_key"] if with_keys else []), "review_id", "order_id",
                    "review_score",
                    "review_comment_title", "review_comment_message",
                    "review_creation_date", "review_answer_timestamp"))


def build_warehouse(staged: StagedTables, load_ts: dt.datetime | None = None,
                    existing: Warehouse | None = None, with_keys: bool = True,
                    materialize_new: bool = False) -> tuple[Warehouse, Warehouse]:
    """Derive a batch's rows for all nine tables.

    Returns ``(new_rows, all_rows)``: the rows this batch inserts and the
    tables after the insert (stored rows plus new rows). With no ``existing``
    warehouse both are the full tables. Plans are built on first use.

    ``with_keys=False`` leaves out surrogate and foreign keys (and the load
    stamps); reports join on natural ids and need neither. With
    ``materialize_new`` each table's new rows are computed once, when first
    used, so child tables resolve keys against fixed parent rows.
    """
    k = with_keys
    ts = local_time(load_ts or dt.datetime.now())
    new_rows: dict[str, DataFrame] = {}

    def candidates(table: str) -> DataFrame:
        if table == "dim_customers":
            return customer_rows(staged)
        if table == "dim_products":
            return product_rows(staged)
        if table == "dim_sellers":
            return seller_rows(staged)
        if table == "dim_date":
            return date_rows(staged)
        if table == "dim_geolocation":
            return geolocation_rows(staged)
        if table == "fact_orders":
            return order_rows(staged, full.table("dim_customers"), k)
        if table == "fact_order_items":
            return order_item_rows(staged, full.table("fact_orders"),
                                   full.table("dim_products"), full.table("dim_sellers"), k)
        if table == "fact_payments":
            return payment_rows(staged, full.table("fact_orders"), k)
        return review_rows(staged, full.table("fact_orders"), k)

    def new(table: str) -> DataFrame:
        if table not in new_rows:
            rows = candidates(table)
            if table == "dim_date":
                stored = existing.table("dim_date") if existing is not None else None
                rows = insert_if_absent(rows, stored, ["date"])
                new_rows[table] = rows.select(*STAR_COLUMNS[table])
            elif k:
                updated = "updated_at" in STAR_COLUMNS[table]
                rows = _stamp(_new_with_keys(rows, table, existing), ts, updated)
                new_rows[table] = rows.select(*STAR_COLUMNS[table])
            else:
                stored = existing.table(table) if existing is not None else None
                rows = insert_if_absent(rows, stored, NATURAL_KEYS[table])
                new_rows[table] = rows.select(*KEYLESS_COLUMNS[table])
            if materialize_new:
                from marketlens.session import materialize

                new_rows[table] = materialize(new_rows[table], table)
        return new_rows[table]

    full = Warehouse(lambda table: _union(existing, table, new(table)))
    return Warehouse(new), full


# Tables in dependency order: each level needs only the levels before it.
LOAD_LEVELS: tuple[tuple[str, ...], ...] = (
    ("dim_customers", "dim_products", "dim_sellers", "dim_date", "dim_geolocation"),
    ("fact_orders",),
    ("fact_order_items", "fact_payments", "fact_reviews"),
)


def build_all(wh: Warehouse, workers: int = 5) -> Warehouse:
    """Build every table of ``wh`` level by level, the tables of one level as
    concurrent Spark jobs (they share no input). Useful when tables are
    materialised on first use, as in loads."""
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=workers) as pool:
        for level in LOAD_LEVELS:
            list(pool.map(wh.table, level))
    return wh


def warehouse_from_raw(raw: RawTables, load_ts: dt.datetime | None = None,
                       with_keys: bool = True, materialize_new: bool = False) -> Warehouse:
    """The star schema derived lazily from raw extracts (written to the work
    folder table by table only with ``materialize_new``)."""
    return build_warehouse(stage(raw), load_ts, with_keys=with_keys,
                           materialize_new=materialize_new)[1]


def warehouse_from_path(spark: SparkSession, raw_root: str,
                        load_ts: dt.datetime | None = None,
                        with_keys: bool = True) -> Warehouse:
    """The star schema derived lazily from the Parquet extracts under ``raw_root``."""
    return warehouse_from_raw(read_raw(spark, raw_root), load_ts, with_keys)


def star_output(wh: Warehouse, table: str) -> DataFrame:
    """A star table with the columns its own query reports."""
    return wh.table(table).select(*OUTPUT_COLUMNS[table])


__all__ = [
    "STAR_COLUMNS", "STAR_TABLES", "Warehouse", "build_warehouse", "star_output",
    "warehouse_from_path", "warehouse_from_raw",
]
