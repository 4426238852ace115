"""Hand-worked cases for staging, the star schema and the reports."""

import datetime as dt
from decimal import Decimal

from marketlens.functions import floor_days, parse_timestamp, whole_days
from marketlens.plans import exploration, quality, reports
from marketlens.plans.staging import stage, staging_summary
from marketlens.plans.warehouse import warehouse_from_raw
from marketlens.sources.raw import read_raw_table
from tests.helpers import TRANSLATION, customer, item, order, product, raw_tables, seller


def test_strict_timestamp_text(spark):
    texts = ["2022-01-01 10:00:00", "2022-02-30 00:00:00", "2022-01-01", "not-a-date",
             "2022-01-01T10:00:00", "2022-1-01 10:00:00", "2022-01-01 24:00:00", None]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(parse_timestamp("s")).collect()]
    assert got == [dt.datetime(2022, 1, 1, 10), None, None, None, None, None, None, None]


def test_day_counts_truncate_and_floor(spark):
    base = dt.datetime(2022, 1, 10, 12)
    cases = [base - dt.timedelta(hours=36), base + dt.timedelta(hours=23),
             base + dt.timedelta(hours=24), None]
    df = spark.createDataFrame([(base, c) for c in cases], "a timestamp_ntz, b timestamp_ntz")
    rows = df.select(whole_days("a", "b"), floor_days("a", "b")).collect()
    assert [r[0] for r in rows] == [-1, 0, 1, None]
    assert [r[1] for r in rows] == [-2, 0, 1, None]


def _one_order_warehouse(spark, delivered, estimated="2022-01-20 00:00:00"):
    raw = raw_tables(spark, mkt_customers=[customer("c1")],
                     mkt_orders=[order("o1", "c1", delivered=delivered, estimated=estimated)])
    return warehouse_from_raw(raw)


def test_delivery_delay_is_truncated_toward_zero(spark):
    est = "2022-01-20 00:00:00"
    cases = {"2022-01-18 12:00:00": -1, "2022-01-20 23:00:00": 0, "2022-01-21 00:00:00": 1,
             None: None}
    for delivered, delay in cases.items():
        row = _one_order_warehouse(spark, delivered, est).fact_orders.first()
        assert row["delivery_delay_days"] == delay


def test_date_dimension_calendar_fields(spark):
    raw = raw_tables(spark, mkt_customers=[customer("c1")],
                     mkt_orders=[order("o1", "c1", purchase="2022-01-01 08:00:00"),
                                 order("o2", "c1", purchase="not-a-date")])
    wh = warehouse_from_raw(raw)
    rows = wh.dim_date.collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.date_key, r.year, r.quarter, r.month, r.week, r.day, r.day_of_week) == \
        (20220101, 2022, 1, 1, 52, 1, 6)
    assert r.month_name == "January  " and r.day_name == "Saturday "
    assert r.is_weekend and not r.is_holiday
    orders = {o.order_id: o for o in wh.fact_orders.collect()}
    assert orders["o2"].order_purchase_timestamp is None
    assert orders["o2"].purchase_date_key is None


def test_products_fill_and_translate(spark):
    raw = raw_tables(spark, category_translation=TRANSLATION,
                     mkt_products=[("p1", None, None, None, None, None, None, None, None),
                                   product("p2", "cat_z"), product("p3", "cat_a")])
    rows = {r.product_id: r for r in warehouse_from_raw(raw).dim_products.collect()}
    assert rows["p1"].product_category_name == "unknown"
    assert rows["p1"].product_category_name_english == "unknown"
    assert rows["p1"].product_weight_g == 0
    assert rows["p2"].product_category_name_english == "unknown"
    assert rows["p3"].product_category_name_english == "category_a"


def test_customer_dimension_keeps_smallest_row(spark):
    raw = raw_tables(spark, mkt_customers=[customer("c1", city="b"), customer("c1", city="a"),
                                           customer("c1", city="a")])
    rows = warehouse_from_raw(raw).dim_customers.collect()
    assert len(rows) == 1 and rows[0].customer_city == "a"


def test_review_kept_is_of_smallest_order(spark):
    # Made-up review ids and texts.
    reviews = [("r1", "o2", 5, None, "later", "2022-02-01 00:00:00", "2022-02-02 00:00:00"),
               ("r1", "o1", 3, None, "first", "2022-02-01 00:00:00", "2022-02-02 00:00:00"),
               ("r2", "o9", 4, None, None, "2022-02-01 00:00:00", "2022-02-02 00:00:00")]
    raw = raw_tables(spark, mkt_customers=[customer("c1")],
                     mkt_orders=[order("o1", "c1"), order("o2", "c1")], mkt_reviews=reviews)
    rows = warehouse_from_raw(raw).fact_reviews.collect()
    assert [(r.review_id, r.order_id, r.review_score) for r in rows] == [("r1", "o1", 3)]


def test_geolocation_first_row_in_file_order(spark, scratch):
    geo = [("01037", -1.0, -2.0, "first", "AA"), ("01037", -3.0, -4.0, "second", "AA"),
           ("02000", -5.123456789, -6.0, "other", "BB")]
    spark.createDataFrame(geo, "geolocation_zip_code_prefix string, geolocation_lat double, "
                               "geolocation_lng double, geolocation_city string, "
                               "geolocation_state string").coalesce(1).write.parquet(
        f"{scratch}/mkt_geolocation.parquet")
    table = read_raw_table(spark, scratch, "mkt_geolocation", with_ordinal=True)
    raw = raw_tables(spark).with_tables(mkt_geolocation=table)
    rows = {r.zip_code_prefix: r for r in warehouse_from_raw(raw).dim_geolocation.collect()}
    assert rows["01037"].city == "first"
    assert rows["02000"].latitude == Decimal("-5.12345679")


def test_unknown_customer_drops_order_and_children(spark):
    raw = raw_tables(spark, mkt_customers=[customer("c1")], mkt_products=[product("p1")],
                     mkt_sellers=[seller("s1")],
                     mkt_orders=[order("o1", "c1"), order("o2", "ghost")],
                     mkt_order_items=[item("o1", 1, "p1"), item("o2", 1, "p1")])
    wh = warehouse_from_raw(raw)
    assert [r.order_id for r in wh.fact_orders.collect()] == ["o1"]
    assert [r.order_id for r in wh.fact_order_items.collect()] == ["o1"]
    health = quality.orphan_counts(wh, raw).first()
    assert health.orders_null_customer_key == 0 and health.orders_unknown_customer == 1
    assert health.warning is False


def test_three_meanings_of_average_order_value(spark):
    raw = raw_tables(spark, mkt_customers=[customer("c1")], mkt_products=[product("p1")],
                     mkt_sellers=[seller("s1")], category_translation=TRANSLATION,
                     mkt_orders=[order("o1", "c1"), order("o2", "c1", status="shipped")],
                     mkt_order_items=[item("o1", 1, "p1", price="10.00"),
                                      item("o1", 2, "p1", price="20.00"),
                                      item("o2", 1, "p1", price="90.00")])
    wh = warehouse_from_raw(raw)
    assert reports.revenue_overview(wh).first().avg_order_value == Decimal("30.00")
    assert reports.warehouse_metrics(wh).first().avg_order_value == Decimal("60.00")
    assert reports.monthly_trend(wh).first().avg_item_price == Decimal("40.00")


def test_state_delivery_days_weigh_orders_by_lines(spark):
    raw = raw_tables(
        spark, mkt_customers=[customer("c1", state="ZZ"), customer("c2", state="ZZ")],
        mkt_products=[product("p1")], mkt_sellers=[seller("s1")],
        mkt_orders=[order("o1", "c1", purchase="2022-01-01 00:00:00",
                          delivered="2022-01-11 00:00:00"),
                    order("o2", "c2", purchase="2022-01-01 00:00:00",
                          delivered="2022-01-03 00:00:00")],
        mkt_order_items=[item("o1", 1, "p1"), item("o1", 2, "p1"), item("o1", 3, "p1"),
                         item("o2", 1, "p1")])
    row = reports.state_revenue(warehouse_from_raw(raw)).first()
    assert row.avg_delivery_days == Decimal("8.00")
    assert row.market_share == Decimal("100.00")


def test_satisfaction_score(spark):
    scores = [5, 5, 4, 3, 1]
    reviews = [(f"r{i}", f"o{i}", s, None, None, "2022-02-01 00:00:00", "2022-02-01 00:00:00")
               for i, s in enumerate(scores)]
    raw = raw_tables(spark, mkt_customers=[customer("c1")],
                     mkt_orders=[order(f"o{i}", "c1") for i in range(5)], mkt_reviews=reviews)
    row = reports.satisfaction_score(warehouse_from_raw(raw)).first()
    assert (row.promoters, row.detractors, row.total) == (3, 1, 5)
    assert row.satisfaction == 40.0


def test_describe_columns_text_and_numbers(spark):
    raw = raw_tables(spark, mkt_payments=[
        ("o1", 1, "voucher", 1, Decimal("10.00")), ("o2", 1, "voucher", 2, Decimal("20.00")),
        ("o3", 1, "card", 3, Decimal("30.00")), ("o4", 1, "card", 4, Decimal("40.00"))])
    rows = {r.column_name: r for r in exploration.describe_columns(raw, "mkt_payments").collect()}
    assert (rows["payment_type"].distinct, rows["payment_type"].top,
            rows["payment_type"].freq) == (2, "card", 2)
    v = rows["payment_value"]
    assert (v["count"], v.min, v.q25, v.q50, v.q75, v.max) == (4, 10.0, 17.5, 25.0, 32.5, 40.0)
    assert abs(v.std - 12.909944487358056) < 1e-9


def test_staging_summary_counts_bad_timestamps(spark):
    raw = raw_tables(spark, mkt_orders=[order("o1", "c1", purchase="bad", approved="x"),
                                        order("o2", "c1")])
    rows = {r.table_name: r for r in staging_summary(raw).collect()}
    assert rows["mkt_orders"].bad_timestamps == 2
    assert rows["mkt_orders"].rows_read == rows["mkt_orders"].rows_staged == 2


def test_missing_required_number_is_quarantined(spark):
    raw = raw_tables(spark, mkt_payments=[("o1", 1, "card", None, Decimal("1.00")),
                                          ("o2", 1, "card", 1, Decimal("1.00"))])
    staged = stage(raw)
    assert staged.payments.count() == 1
    assert staged.rejected["mkt_payments"].count() == 1
    row = [r for r in staging_summary(raw).collect() if r.table_name == "mkt_payments"][0]
    assert (row.rows_read, row.rows_staged, row.rows_rejected) == (2, 1, 1)


def test_customer_orders_by_hand(spark):
    from marketlens.plans.segmentation import customer_orders
    from marketlens.plans.warehouse import warehouse_from_raw

    raw = raw_tables(spark, mkt_customers=[customer("c1"), customer("c2", state="BB")],
                     mkt_orders=[order("o1", "c1"), order("o2", "c2"), order("o3", "c1", status="canceled"), order("o4", "c2")],
                     mkt_order_items=[item("o1", 1, "p1", price="10.00"), item("o1", 2, "p1", price="2.50"),
                                      item("o2", 1, "p1", price="7.00"), item("o3", 1, "p1")],
                     mkt_products=[product("p1")], mkt_sellers=[seller("s1")], category_translation=TRANSLATION)
    found = {r.order_id: (r.customer_id, float(r.order_value)) for r in customer_orders(warehouse_from_raw(raw)).collect()}
    assert {k: found[k] for k in ("o1", "o2")} == {"o1": ("c1", 12.5), "o2": ("c2", 7.0)}
    assert "o3" not in found


def test_times_followed_by_a_line_break_are_unreadable(spark):
    from pyspark.sql import functions as F

    from marketlens.functions import parse_timestamp
    from marketlens.plans.clickstream import event_time

    row = spark.range(1).select(parse_timestamp(F.lit("2022-01-10 10:00:00\n")).alias("a"), event_time(F.lit("2022-01-10T10:00:00\n")).alias("b"),
                                parse_timestamp(F.lit("2022-01-10 10:00:00")).alias("c")).first()
    assert row.a is None and row.b is None and row.c is not None


def test_split_with_missing_times_above_any_task_size(spark):
    from marketlens.plans.recommend import PURCHASE_COLUMNS, temporal_split

    lines = spark.range(150_000).selectExpr(
        "cast(id as string) AS order_id", "1 AS order_item_id",
        "CASE WHEN id >= 50 THEN timestamp_ntz'2022-01-01 00:00:00' + make_interval(0, 0, 0, 0, 0, 0, id % 1000) END AS order_purchase_timestamp")
    for column in set(PURCHASE_COLUMNS) - set(lines.columns):
        lines = lines.selectExpr("*", f"'x' AS {column}")
    counts = {r["split"]: r["count"] for r in temporal_split(lines).groupBy("split").count().collect()}
    assert counts == {"train": 120_000, "test": 30_000}
    late = temporal_split(lines).where("order_purchase_timestamp IS NULL AND split = 'train'").count()
    assert late == 0


def test_new_files_and_uri_folders_are_read(spark, scratch):
    from marketlens.schemas import CLICK_MESSAGE_SCHEMA
    from marketlens.sources.topic import TopicSource, read_topic

    path = f"{scratch}/click_messages.parquet"
    for expected in (1, 2):
        spark.createDataFrame([(0, expected, None, "{}")], CLICK_MESSAGE_SCHEMA).write.mode("append").parquet(path)
        assert read_topic(spark, TopicSource(path=f"file://{path}")).count() == expected
