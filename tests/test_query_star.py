"""SQL with parameters over stored star tables."""

import pytest
from pyspark.errors import PySparkException

from marketlens.schemas import STAR_TABLES
from marketlens.sources import star

CUSTOMERS = "SELECT customer_id FROM dim_customers WHERE customer_state = :state ORDER BY 1"


@pytest.fixture()
def stored(spark, scratch):
    row = spark.createDataFrame([("c1", "QX"), ("c2", "O'Hara"), ("c3", "QX")], "customer_id string, customer_state string")
    star.append_star_table(row, scratch, "dim_customers", "made")
    return scratch


def test_values_are_only_data(spark, stored):
    ask = lambda state: [r.customer_id for r in star.query_star(spark, stored, CUSTOMERS, {"state": state}).collect()]
    assert ask("QX") == ["c1", "c3"]
    assert ask("O'Hara") == ["c2"]
    # A made-up attempt to widen the filter.
    assert ask("QX' OR '1'='1") == []


def test_missing_value_is_an_error(spark, stored):
    with pytest.raises(PySparkException):
        star.query_star(spark, stored, CUSTOMERS)


def test_all_tables_are_there_and_own_views_come_back(spark, stored):
    spark.range(7).createOrReplaceTempView("fact_orders")
    for table in STAR_TABLES:
        assert star.query_star(spark, stored, f"SELECT count(*) AS n FROM {table}").first().n == 3 * (table == "dim_customers")
    assert spark.table("fact_orders").count() == 7
    spark.catalog.dropTempView("fact_orders")
    assert not spark.catalog.tableExists("dim_customers")
