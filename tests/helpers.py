"""Small hand-made raw tables for the tests."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from marketlens.schemas import RAW_SCHEMAS
from marketlens.sources.raw import ORDINAL_FILE, ORDINAL_ROW, RawTables


def raw_tables(spark: SparkSession, **rows) -> RawTables:
    """Raw extracts from lists of tuples; tables not given are empty."""
    frames = {t: spark.createDataFrame(rows.get(t, []), RAW_SCHEMAS[t]) for t in RAW_SCHEMAS}
    # Points carry their place in the files, which decides between those of one prefix.
    frames["mkt_geolocation"] = frames["mkt_geolocation"].coalesce(1).withColumns(
        {ORDINAL_FILE: F.lit("made"), ORDINAL_ROW: F.monotonically_increasing_id()})
    return RawTables(frames)


def customer(cid, state="AA", city="x", zip_code="01000", unique=None):
    return (cid, unique or f"u{cid}", zip_code, city, state)


def order(oid, cid, status="delivered", purchase="2022-01-10 10:00:00", approved=None,
          carrier=None, delivered=None, estimated="2022-01-20 00:00:00"):
    return (oid, cid, status, purchase, approved, carrier, delivered, estimated)


def item(oid, n, pid, sid="s1", price="10.00", freight="1.00",
         limit="2022-01-11 10:00:00"):
    from decimal import Decimal

    return (oid, n, pid, sid, limit, Decimal(price), Decimal(freight))


def product(pid, category="cat_a"):
    return (pid, category, 10, 100, 1, 500, 10, 10, 10)


def seller(sid, state="AA", city="y"):
    return (sid, "02000", city, state)


TRANSLATION = [("cat_a", "category_a"), ("cat_b", "category_b")]
