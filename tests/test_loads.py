"""Writing the star schema: a load, a further batch, and reruns."""

import datetime as dt

from pyspark.sql import functions as F

from marketlens import jobs
from marketlens.plans import quality
from marketlens.schemas import NATURAL_KEYS, STAR_TABLES, SURROGATE_KEYS
from marketlens.sources import star
from marketlens.sources.raw import read_raw
from tests.conftest import data_dir


def _first_half(raw):
    early = raw.mkt_orders.where(F.col("order_purchase_timestamp") < "2022-07")
    ids = early.select("order_id")
    return raw.with_tables(
        mkt_orders=early,
        mkt_order_items=raw.mkt_order_items.join(ids, "order_id", "left_semi"),
        mkt_payments=raw.mkt_payments.join(ids, "order_id", "left_semi"),
        mkt_reviews=raw.mkt_reviews.join(ids, "order_id", "left_semi"))


def _content(wh, table):
    cols = [c for c in wh.table(table).columns
            if c not in ("created_at", "updated_at") and not c.endswith("_key")]
    return sorted(tuple(r) for r in wh.table(table).select(*cols).collect())


def test_batches_then_rerun_equal_one_load(spark, scratch):
    raw = read_raw(spark, data_dir("sf0.001"))
    one = f"{scratch}/one"
    jobs.load_warehouse(spark, data_dir("sf0.001"), one, dt.datetime(2024, 1, 1))
    two = f"{scratch}/two"
    jobs.load_batch(spark, _first_half(raw), two, dt.datetime(2024, 1, 1))
    second = {r.table_name: r for r in
              jobs.reload_warehouse(spark, raw, two, dt.datetime(2024, 1, 2)).collect()}
    again = {r.table_name: r for r in
             jobs.reload_warehouse(spark, raw, two, dt.datetime(2024, 1, 3)).collect()}
    assert second["fact_orders"].inserted > 0
    assert all(r.inserted == 0 for r in again.values())
    a, b = star.read_star(spark, one), star.read_star(spark, two)
    for table in STAR_TABLES:
        assert _content(a, table) == _content(b, table), table
        key = SURROGATE_KEYS[table]
        df = b.table(table)
        assert df.select(key).distinct().count() == df.count()
        assert df.select(*NATURAL_KEYS[table]).distinct().count() == df.count()
    quality.assert_constraints(b)
    # Orders without a readable time are counted, and allowed.
    violations = quality.check_constraints(b).where(
        (F.col("violations") > 0) & (F.col("column_name") != "purchase_date_key")).collect()
    assert violations == []


def test_init_creates_empty_commented_tables(spark, scratch):
    listing = {r.table_name: r for r in jobs.init_warehouse(spark, scratch).collect()}
    assert set(STAR_TABLES) <= set(listing)
    wh = star.read_star(spark, scratch)
    for table in STAR_TABLES:
        assert wh.table(table).count() == 0
    orders = spark.read.parquet(f"{scratch}/fact_orders")
    comment = orders.schema["delivery_time_days"].metadata.get("comment", "")
    assert "truncated" in comment
    staged = spark.read.parquet(f"{scratch}/staging/orders")
    assert dict(staged.dtypes)["order_purchase_timestamp"] == "timestamp_ntz"
