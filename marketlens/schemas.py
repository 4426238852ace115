"""Schemas of the raw extracts and of the star schema, and its length rules."""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()
MONEY = T.DecimalType(10, 2)
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# The nine raw marketplace extracts as they arrive (timestamps are text).
RAW_SCHEMAS: dict[str, T.StructType] = {
    "mkt_customers": _schema(("customer_id", S), ("customer_unique_id", S),
                             ("customer_zip_code_prefix", S), ("customer_city", S),
                             ("customer_state", S)),
    "mkt_sellers": _schema(("seller_id", S), ("seller_zip_code_prefix", S),
                           ("seller_city", S), ("seller_state", S)),
    "mkt_products": _schema(("product_id", S), ("product_category_name", S),
                            ("product_name_lenght", I), ("product_description_lenght", I),
                            ("product_photos_qty", I), ("product_weight_g", I),
                            ("product_length_cm", I), ("product_height_cm", I),
                            ("product_width_cm", I)),
    "category_translation": _schema(("product_category_name", S),
                                    ("product_category_name_english", S)),
    "mkt_orders": _schema(("order_id", S), ("customer_id", S), ("order_status", S),
                          ("order_purchase_timestamp", S), ("order_approved_at", S),
                          ("order_delivered_carrier_date", S),
                          ("order_delivered_customer_date", S),
                          ("order_estimated_delivery_date", S)),
    "mkt_order_items": _schema(("order_id", S), ("order_item_id", I), ("product_id", S),
                               ("seller_id", S), ("shipping_limit_date", S),
                               ("price", MONEY), ("freight_value", MONEY)),
    "mkt_payments": _schema(("order_id", S), ("payment_sequential", I),
                            ("payment_type", S), ("payment_installments", I),
                            ("payment_value", MONEY)),
    "mkt_reviews": _schema(("review_id", S), ("order_id", S), ("review_score", I),
                           ("review_comment_title", S), ("review_comment_message", S),
                           ("review_creation_date", S), ("review_answer_timestamp", S)),
    "mkt_geolocation": _schema(("geolocation_zip_code_prefix", S), ("geolocation_lat", D),
                               ("geolocation_lng", D), ("geolocation_city", S),
                               ("geolocation_state", S)),
}

RAW_TABLES: tuple[str, ...] = tuple(RAW_SCHEMAS)

# Timestamp text columns of each raw table.
RAW_TIMESTAMPS: dict[str, tuple[str, ...]] = {
    "mkt_orders": ("order_purchase_timestamp", "order_approved_at",
                   "order_delivered_carrier_date", "order_delivered_customer_date",
                   "order_estimated_delivery_date"),
    "mkt_order_items": ("shipping_limit_date",),
    "mkt_reviews": ("review_creation_date", "review_answer_timestamp"),
}

# Numbers a staged row cannot do without; rows lacking one are quarantined.
REQUIRED_NUMBERS: dict[str, tuple[str, ...]] = {
    "mkt_order_items": ("order_item_id", "price", "freight_value"),
    "mkt_payments": ("payment_sequential", "payment_installments", "payment_value"),
    "mkt_reviews": ("review_score",),
}

# The click topic as read from the broker.
CLICK_MESSAGE_SCHEMA = T.StructType([
    T.StructField("kafka_partition", I, True),
    T.StructField("kafka_offset", L, True),
    T.StructField("kafka_timestamp", T.TimestampType(), True),
    T.StructField("payload", S, True),
])

# The eleven fields of a click event's JSON payload.
CLICK_EVENT_SCHEMA = _schema(
    ("event_id", S), ("event_type", S), ("customer_id", S), ("product_id", S),
    ("timestamp", S), ("session_id", S), ("device", S), ("page_url", S),
    ("referrer", S), ("price", D), ("quantity", I))

STAR_TABLES: tuple[str, ...] = (
    "dim_customers", "dim_products", "dim_sellers", "dim_date", "dim_geolocation",
    "fact_orders", "fact_order_items", "fact_payments", "fact_reviews")

# Natural key of each star table.
NATURAL_KEYS: dict[str, tuple[str, ...]] = {
    "dim_customers": ("customer_id",),
    "dim_products": ("product_id",),
    "dim_sellers": ("seller_id",),
    "dim_date": ("date",),
    "dim_geolocation": ("zip_code_prefix",),
    "fact_orders": ("order_id",),
    "fact_order_items": ("order_id", "order_item_id"),
    "fact_payments": ("order_id", "payment_sequential"),
    "fact_reviews": ("review_id",),
}

# Surrogate key column of each star table.
SURROGATE_KEYS: dict[str, str] = {
    "dim_customers": "customer_key",
    "dim_products": "product_key",
    "dim_sellers": "seller_key",
    "dim_date": "date_key",
    "dim_geolocation": "geo_key",
    "fact_orders": "order_key",
    "fact_order_items": "order_item_key",
    "fact_payments": "payment_key",
    "fact_reviews": "review_key",
}

# Text length limits of the star schema, in characters.
LENGTH_LIMITS: dict[str, dict[str, int]] = {
    "dim_customers": {"customer_id": 50, "customer_unique_id": 50,
                      "customer_zip_code_prefix": 10, "customer_city": 100,
                      "customer_state": 2},
    "dim_products": {"product_id": 50, "product_category_name": 100,
                     "product_category_name_english": 100},
    "dim_sellers": {"seller_id": 50, "seller_zip_code_prefix": 10, "seller_city": 100,
                    "seller_state": 2},
    "dim_geolocation": {"zip_code_prefix": 10, "city": 100, "state": 2},
    "fact_orders": {"order_id": 50, "order_status": 20},
    "fact_order_items": {"order_id": 50, "product_id": 50, "seller_id": 50},
    "fact_payments": {"order_id": 50, "payment_type": 20},
    "fact_reviews": {"review_id": 50, "order_id": 50},
}

# Foreign keys: (child table, column) -> (parent table, parent column).
FOREIGN_KEYS: dict[tuple[str, str], tuple[str, str]] = {
    ("fact_orders", "customer_key"): ("dim_customers", "customer_key"),
    ("fact_orders", "purchase_date_key"): ("dim_date", "date_key"),
    ("fact_order_items", "order_key"): ("fact_orders", "order_key"),
    ("fact_order_items", "product_key"): ("dim_products", "product_key"),
    ("fact_order_items", "seller_key"): ("dim_sellers", "seller_key"),
    ("fact_payments", "order_key"): ("fact_orders", "order_key"),
    ("fact_reviews", "order_key"): ("fact_orders", "order_key"),
}
