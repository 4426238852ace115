"""Every kind of constraint, broken on purpose."""

from pyspark.sql import functions as F

from marketlens.plans import quality
from marketlens.plans.warehouse import Warehouse
from tests.test_reports import warehouse


def broken(wh, stored=None):
    return {(r.table_name, r.rule, r.column_name): r.violations
            for r in quality.check_constraints(wh, stored).where("violations > 0").collect()}


def test_each_violation_is_counted(spark):
    whole = warehouse(spark).materialize()
    assert broken(whole) == {}
    tables = dict(whole.items())
    customers, orders = tables["dim_customers"], tables["fact_orders"]
    tables["dim_customers"] = customers.unionByName(customers.where("customer_id = 'c1'").withColumn("customer_key", F.lit(None).cast("long"))) \
        .withColumn("customer_state", F.when(F.col("customer_id") == "c2", "TOO LONG").otherwise(F.col("customer_state")))
    tables["fact_orders"] = orders.withColumn("customer_key", F.when(F.col("order_id") == "o1", 999_999).otherwise(F.col("customer_key"))) \
        .withColumn("purchase_date_key", F.when(F.col("order_id") != "o2", F.col("purchase_date_key")))
    assert broken(Warehouse(tables)) == {
        ("dim_customers", "primary_key", "customer_key"): 1, ("dim_customers", "unique", "customer_id"): 2,
        ("dim_customers", "length", "customer_state"): 1, ("fact_orders", "foreign_key", "customer_key"): 1,
        ("fact_orders", "not_null", "purchase_date_key"): 1}


def test_a_batch_is_checked_against_stored_keys(spark):
    stored = warehouse(spark).materialize()
    none = {name: df.limit(0) for name, df in stored.items()}
    # An order whose id and key are taken, with a customer that only the stored tables have.
    again = Warehouse(none | {"fact_orders": stored.fact_orders.where("order_id = 'o1'")})
    assert broken(again, stored) == {("fact_orders", "primary_key", "order_key"): 1, ("fact_orders", "unique", "order_id"): 1}
    fresh = Warehouse(none | {"fact_orders": stored.fact_orders.where("order_id = 'o1'").withColumn("order_id", F.lit("o9"))
                              .withColumn("order_key", F.lit(10**6).cast("long"))})
    assert broken(fresh, stored) == {}
    assert ("fact_orders", "foreign_key", "customer_key") in broken(fresh)


def test_repeated_and_stored_values_add_up(spark):
    stored = warehouse(spark).materialize()
    none = {name: df.limit(0) for name, df in stored.items()}
    customer = stored.dim_customers.where("customer_id = 'c1'")
    nameless = customer.withColumns({"customer_id": F.lit(None).cast("string"), "customer_key": F.lit(None).cast("long")})
    # Two rows with a value that a stored row has too count twice each; nulls are only null.
    rows = customer.unionByName(customer).unionByName(nameless).unionByName(nameless)
    assert broken(Warehouse(none | {"dim_customers": rows}), stored) == {
        ("dim_customers", "primary_key", "customer_key"): 6, ("dim_customers", "unique", "customer_id"): 4,
        ("dim_customers", "not_null", "customer_id"): 2}


def test_new_keys_are_read_once_for_both_comparisons(spark):
    stored, new = warehouse(spark).materialize(), warehouse(spark).materialize()
    plan = quality.check_constraints(new, stored)._jdf.queryExecution().optimizedPlan().toString()
    # New rows for their nulls and lengths, new keys, stored keys.
    assert plan.count("Relation [geo_key#") == 3
