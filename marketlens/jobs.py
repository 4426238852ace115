"""End-to-end jobs that write their outputs: segmentation, recommendations,
staging and warehouse loads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from marketlens.plans import quality, recommend, segmentation, staging
from marketlens.plans.warehouse import (
    Warehouse,
    build_all,
    build_warehouse,
    warehouse_from_path,
)
from marketlens.schemas import RAW_SCHEMAS, STAR_TABLES
from marketlens.session import materialize
from marketlens.sources import artifacts, star
from marketlens.sources.raw import ORDINAL_FILE, ORDINAL_ROW, RawTables, read_raw


def run_customer_segmentation(spark: SparkSession, raw_root: str, out_root: str,
                              k: int = 4, restarts: int = 20, max_iter: int = 300,
                              seed: int = 42, identity: str = "customer_id") -> DataFrame:
    """RFM, outlier fences, scaling, k-means and names; writes the customer
    segments, the cluster profiles and the model under ``out_root``.

    ``identity`` says who is a customer: a buyer record, or with
    "customer_unique_id" a person with all their records.
    """
    wh = warehouse_from_path(spark, raw_root, with_keys=False)
    r = materialize(segmentation.rfm(segmentation.customer_orders(wh), identity))
    clean = materialize(segmentation.rfm_outlier_filter(r))
    segments, model = segmentation.segment_customers(clean, k, restarts, max_iter, seed)
    segments = materialize(segments)
    segments.withColumnRenamed("customer_id", identity).write.mode("errorifexists").parquet(f"{out_root}/customer_segments")
    segmentation.cluster_profiles(segments).write.mode("errorifexists").parquet(
        f"{out_root}/cluster_profiles")
    segmentation.save_model(spark, model, f"{out_root}/model")
    return spark.read.parquet(f"{out_root}/customer_segments")


# Staging and star-schema loads.

STAR_COMMENTS: dict[str, dict[str, str]] = {
    "dim_customers": {"customer_key": "surrogate key", "customer_id": "buyer record id"},
    "dim_products": {"product_key": "surrogate key",
                     "product_category_name_english": "English category, 'unknown' if none"},
    "dim_sellers": {"seller_key": "surrogate key"},
    "dim_date": {"date_key": "yyyymmdd", "week": "ISO-8601 week number",
                 "day_of_week": "0 = Sunday"},
    "dim_geolocation": {"geo_key": "surrogate key",
                        "zip_code_prefix": "first observed point of the prefix"},
    "fact_orders": {"delivery_time_days": "whole days, truncated toward zero",
                    "delivery_delay_days": "delivered minus estimated, whole days"},
    "fact_order_items": {"price": "line price; revenue is the sum of price"},
    "fact_payments": {"payment_sequential": "payment number within the order"},
    "fact_reviews": {"review_id": "one row per review id"},
}


def stage_raw_files(spark: SparkSession, raw_root: str, out_root: str) -> DataFrame:
    """Stage the raw extracts under ``out_root`` and report per-table counts."""
    return staging.stage_raw_files(read_raw(spark, raw_root), out_root)


def init_warehouse(spark: SparkSession, root: str, reset: bool = False) -> DataFrame:
    """Create empty staging and star tables with their schemas and comments.

    Existing tables are kept, except that ``reset`` replaces the star tables
    with empty ones. Returns one row per table with its column count.
    """
    rows = []
    for table in STAR_TABLES:
        star.create_star_table(spark, root, table, STAR_COMMENTS.get(table), replace=reset)
        rows.append((table, "star", len(star.star_schema(spark, table).fields)))
    empty = RawTables(lambda t: spark.createDataFrame([], _staging_input_schema(t)))
    staged = staging.stage(empty)
    for table, name in staging.STAGING_NAMES.items():
        df = staged.raw_table(table)
        df = df.drop(*[c for c in df.columns if c.startswith("_")])
        df.write.mode("ignore").parquet(f"{root}/staging/{name}")
        rows.append((name, "staging", len(df.columns)))
    return spark.createDataFrame(rows, "table_name string, layer string, columns int")


def _staging_input_schema(table: str):
    from pyspark.sql import types as T

    schema = RAW_SCHEMAS[table]
    if table == "mkt_geolocation":
        schema = T.StructType(schema.fields + [T.StructField(ORDINAL_FILE, T.StringType()),
                                               T.StructField(ORDINAL_ROW, T.LongType())])
    return schema


def _write_new_rows(new: Warehouse, root: str, load_id: str) -> dict[str, int]:
    """Append each table's new rows; returns how many there were, counted as they
    are written."""
    inserted = dict.fromkeys(STAR_TABLES, 0)
    for table in STAR_TABLES:
        rows = new.table(table)
        if not rows.isEmpty():
            written = Observation()
            star.append_star_table(rows.observe(written, F.count(F.lit(1)).alias("rows")),
                                   root, table, load_id)
            inserted[table] = written.get["rows"]
    return inserted


def load_batch(spark: SparkSession, raw: RawTables, root: str,
               load_ts: dt.datetime | None = None) -> DataFrame:
    """Load one batch of raw extracts into the star schema under ``root``.

    Inserts only unseen natural keys, with surrogate keys above the stored
    maximum; checks every constraint on the new rows before writing
    anything, and writes the raw batch's staging tables. Returns
    (table_name, inserted, records) per star table.
    """
    load_ts = load_ts or dt.datetime.now().replace(microsecond=0)
    load_id = load_ts.strftime("%Y%m%dT%H%M%S")
    existing = star.read_star(spark, root)
    staged = staging.stage(raw)
    new, _ = build_warehouse(staged, load_ts, existing=existing, materialize_new=True)
    build_all(new)
    quality.assert_constraints(new, existing)
    staging.write_staging(staged, f"{root}/batches/{load_id}", mode="overwrite")
    inserted = _write_new_rows(new, root, load_id)
    counts = quality.table_counts(star.read_star(spark, root)).collect()
    rows = [(r["table_name"], inserted.get(r["table_name"], sum(inserted.values())),
             r["records"]) for r in counts]
    return spark.createDataFrame(rows, "table_name string, inserted bigint, records bigint")


def load_warehouse(spark: SparkSession, raw_root: str, root: str,
                   load_ts: dt.datetime | None = None) -> DataFrame:
    """Build the star schema from empty into ``root``; returns row counts."""
    init_warehouse(spark, root)
    result = load_batch(spark, read_raw(spark, raw_root), root, load_ts)
    return result.select("table_name", "records")


def reload_warehouse(spark: SparkSession, raw: RawTables, root: str,
                     load_ts: dt.datetime | None = None) -> DataFrame:
    """Load a further batch into an existing star schema (insert-only); returns one
    row per star table."""
    return load_batch(spark, raw, root, load_ts).where(F.col("table_name") != "total")


# Recommendations.

def run_product_recommendations(spark: SparkSession, raw_root: str, out_root: str,
                                customers: int = 1000, n: int = 10) -> DataFrame:
    """Fit the recommenders and export similarity, rules with categories, the
    recommendation table and popular products; returns the recommendation
    table as written."""
    wh = warehouse_from_path(spark, raw_root, with_keys=False)
    model = recommend.fit_recommender(recommend.purchases(wh))
    artifacts.write_artifact(model.similarity, f"{out_root}/similarity")
    cats = model.purchases.groupBy("product_id").agg(F.min("category").alias("category"))
    rules = (model.rules
             .join(cats.select(F.col("product_id").alias("product_a"),
                               F.col("category").alias("category_a")), "product_a", "left")
             .join(cats.select(F.col("product_id").alias("product_b"),
                               F.col("category").alias("category_b")), "product_b", "left")
             .select("product_a", "product_b", "support", "confidence_a_to_b",
                     "confidence_b_to_a", "lift", "pair_count",
                     F.coalesce("category_a", F.lit("unknown")).alias("category_a"),
                     F.coalesce("category_b", F.lit("unknown")).alias("category_b")))
    artifacts.write_artifact(rules, f"{out_root}/rules")
    table = recommend.recommendation_table(model, customers, n)
    artifacts.write_artifact(table, f"{out_root}/recommendations")
    artifacts.write_artifact(recommend.popular_products(model.purchases),
                             f"{out_root}/popular_products")
    return artifacts.read_artifact(spark, f"{out_root}/recommendations", "recommendations",
                                   missing_ok=False)
