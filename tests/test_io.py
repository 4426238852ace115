"""Sources and sinks: CSV extracts, artifacts and the saved segmentation model."""

from decimal import Decimal

from marketlens import jobs
from marketlens.plans import segmentation
from marketlens.schemas import RAW_SCHEMAS
from marketlens.sources import artifacts
from marketlens.sources.raw import read_raw_csv, read_raw_table
from tests.conftest import data_dir


def test_csv_extract_round_trip(spark, scratch):
    # Made-up reviews: a message with a line break, quotes and blanks.
    rows = [("r1", "o1", 5, None, 'fine "really"\nthanks ', "2022-01-01 00:00:00",
             "2022-01-02 00:00:00"),
            ("r2", "o2", 1, "Bad", None, "2022-01-03 00:00:00", "not-a-date")]
    df = spark.createDataFrame(rows, RAW_SCHEMAS["mkt_reviews"])
    (df.coalesce(1).write.option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(f"{scratch}/rev"))
    back = read_raw_csv(spark, f"{scratch}/rev", "mkt_reviews")
    assert sorted(back.collect()) == sorted(df.collect())


def test_csv_keeps_zip_zeros_and_reads_float_ints(spark, scratch):
    path = f"{scratch}/customers.csv"
    with open(path, "w") as f:
        f.write("customer_id,customer_unique_id,customer_zip_code_prefix,customer_city,"
                "customer_state\nc1,u1,01037,city,AA\n")
    row = read_raw_csv(spark, path, "mkt_customers").first()
    assert row.customer_zip_code_prefix == "01037"
    ppath = f"{scratch}/payments.csv"
    with open(ppath, "w") as f:
        f.write("order_id,payment_sequential,payment_type,payment_installments,"
                "payment_value\no1,1,card,40.0,12.50\n")
    p = read_raw_csv(spark, ppath, "mkt_payments").first()
    assert (p.payment_installments, p.payment_value) == (40, Decimal("12.50"))


def test_parquet_extract_reads_with_declared_schema(spark):
    df = read_raw_table(spark, data_dir("sf0.001"), "mkt_orders")
    assert [f.name for f in df.schema] == [f.name for f in RAW_SCHEMAS["mkt_orders"]]


def test_missing_artifact_reads_empty_and_typed(spark, scratch):
    df = artifacts.read_artifact(spark, f"{scratch}/nothing", "rules")
    assert df.count() == 0 and "lift" in df.columns


def test_saved_model_labels_customers_identically(spark, scratch):
    segments = jobs.run_customer_segmentation(spark, data_dir("sf0.001"), scratch,
                                              restarts=3)
    model = segmentation.load_model(spark, f"{scratch}/model")
    clean = segments.drop("cluster", "segment_name")
    relabelled = model.label(clean).select("customer_id", "cluster", "segment_name")
    assert sorted(relabelled.collect()) == sorted(
        segments.select("customer_id", "cluster", "segment_name").collect())
    profiles = spark.read.parquet(f"{scratch}/cluster_profiles")
    assert profiles.agg({"size": "sum"}).first()[0] == segments.count()


def test_whole_extract_set_from_csv_gives_the_same_report(spark, scratch):
    from marketlens.plans import reports
    from marketlens.plans.warehouse import warehouse_from_raw
    from marketlens.schemas import RAW_TABLES
    from marketlens.sources.raw import read_raw, read_raw_csv_tables

    raw = read_raw(spark, data_dir("sf0.001"))
    paths = {}
    for table in RAW_TABLES:
        df = raw.table(table)
        df = df.drop(*[c for c in df.columns if c.startswith("_")])
        paths[table] = f"{scratch}/{table}"
        (df.coalesce(1).write.option("header", True).option("escape", '"')
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
         .csv(paths[table]))
    from_csv = warehouse_from_raw(read_raw_csv_tables(spark, paths), with_keys=False)
    from_parquet = warehouse_from_raw(raw, with_keys=False)
    assert (reports.delivered_category_revenue(from_csv).collect()
            == reports.delivered_category_revenue(from_parquet).collect())
    assert (sorted(from_csv.dim_geolocation.collect())
            == sorted(from_parquet.dim_geolocation.collect()))
