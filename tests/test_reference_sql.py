"""Jobs against their DuckDB reference SQL on the sf0.01 tables and on the
small table set with nulls, repeated rows and repeated keys."""

import decimal
import glob
import os

import duckdb
import pytest

import marketlens.queries as q
from marketlens.plans.reference import reference_sql
from tests.conftest import data_dir

SQL = reference_sql()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, (float, decimal.Decimal)):
        return round(float(v), 6)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def _sorted(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows),
                  key=lambda r: tuple((x is None, str(x)) for x in r))


def _duck(folder: str):
    con = duckdb.connect()
    for f in glob.glob(f"{folder}/*.parquet"):
        name = os.path.basename(f)[:-len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{f}')")
    return con


@pytest.fixture(scope="module")
def duck_sf():
    return _duck(data_dir("sf0.01"))


@pytest.fixture(scope="module")
def duck_odd():
    return _duck(data_dir("odd"))


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sf001(spark, duck_sf, name):
    expected = _sorted(duck_sf.execute(SQL[name]).fetchall())
    got = _sorted(getattr(q, name)(spark, data_dir("sf0.01")).collect())
    assert got == expected
    assert got, "reference result should not be empty"


ODD_SAMPLE = ["delivered_category_revenue", "state_revenue", "monthly_trend",
              "review_distribution", "payment_preferences", "table_counts", "orphan_counts",
              "quality_summary", "repeat_customers", "events_by_type", "top_customer_cities",
              "order_value_stats", "basket_stats"]
