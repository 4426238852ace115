"""Row counts of the star tables."""

from marketlens import queries
from marketlens.plans import quality
from marketlens.plans.warehouse import Warehouse
from marketlens.schemas import STAR_TABLES
from tests.conftest import data_dir


def test_counts_and_their_total(spark):
    tables = {table: spark.range(n) for n, table in enumerate(STAR_TABLES)}
    rows = quality.table_counts(Warehouse(tables)).collect()
    assert sorted(map(tuple, rows)) == sorted([*zip(STAR_TABLES, range(9), strict=True), ("total", 36)])


def test_the_total_derives_no_table_again(spark):
    plan = queries.table_counts(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [review_id#") == 1
