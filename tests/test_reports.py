"""Reports on hand-made orders."""

from decimal import Decimal

from pyspark.sql import functions as F

from marketlens.functions import mean_amount, money
from marketlens.plans import reports
from marketlens.plans.warehouse import warehouse_from_raw
from tests.helpers import TRANSLATION, customer, item, order, product, raw_tables, seller


def warehouse(spark):
    """January: two delivered orders and a canceled one; March: one delivered."""
    return warehouse_from_raw(raw_tables(
        spark,
        mkt_customers=[customer("c1", "AA"), customer("c2", "BB"), customer("c3", "AA"), customer("c4", "BB")],
        mkt_orders=[order("o1", "c1", purchase="2022-01-10 10:00:00"), order("o2", "c2", purchase="2022-01-31 23:59:59"),
                    order("o3", "c3", "canceled", purchase="2022-01-11 10:00:00"), order("o4", "c4", purchase="2022-03-01 00:00:00")],
        mkt_order_items=[item("o1", 1, "p1", price="10.00"), item("o1", 2, "p1", price="5.50"), item("o2", 1, "p1", price="1.25"),
                         item("o3", 1, "p1", price="100.00"), item("o4", 1, "p1", price="40.00", freight="2.00")],
        mkt_payments=[("o1", 1, "voucher", 1, Decimal("1.00")), ("o1", 2, "voucher", 2, Decimal("2.01")),
                      ("o2", 1, "credit_card", 3, Decimal("5.00"))],
        mkt_products=[product("p1")], mkt_sellers=[seller("s1")], category_translation=TRANSLATION))


def test_delivered_months(spark):
    rows = reports.delivered_monthly_trend(warehouse(spark)).collect()
    assert [(r.year_month, r.month_name, r.orders, r.revenue) for r in rows] == [
        ("2022-01", "January  ", 2, Decimal("16.75")), ("2022-03", "March    ", 1, Decimal("40.00"))]


def test_growth_counts_every_status(spark):
    row = reports.revenue_growth(warehouse(spark)).first()
    assert (row.first_month, row.last_month, row.first_revenue) == ("2022-01", "2022-03", Decimal("116.75"))
    assert abs(row.growth_percent - (40 / 116.75 - 1) * 100) < 1e-9


def test_shares_are_of_all_groups(spark):
    wh = warehouse(spark)
    states = {r.state: r.market_share for r in reports.state_revenue(wh, 1).collect()}
    assert states == {"BB": Decimal("72.69")}
    kinds = {r.payment_type: (r.transactions, r.percentage, r.avg_payment_value) for r in reports.payment_preferences(wh).collect()}
    assert kinds == {"voucher": (2, Decimal("66.67"), Decimal("1.51")), "credit_card": (1, Decimal("33.33"), Decimal("5.00"))}
    assert {r.order_status: r.percentage for r in reports.status_distribution(wh).collect()} == {
        "delivered": Decimal("75.00"), "canceled": Decimal("25.00")}


def test_headline_figures(spark):
    row = reports.headline_kpis(warehouse(spark)).first()
    assert (row.customers, row.products, row.orders, row.revenue) == (4, 1, 3, Decimal("56.75"))
    # Mean of 15.50, 1.25, 100.00 and 40.00.
    assert (row.aov, row.orders_per_customer) == (Decimal("39.19"), 0.75)


def test_means_are_rounded_once(spark):
    prices = spark.range(20_001).select((10 + F.when(F.col("id") < 10_000, 0.01).otherwise(0)).cast("decimal(10,2)").alias("price"))
    assert prices.agg(money(mean_amount("price")).alias("mean")).first().mean == Decimal("10.00")
