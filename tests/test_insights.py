"""Questions across tables, on hand-made rows."""

import datetime as dt
import json
from decimal import Decimal

from marketlens.plans import insights
from marketlens.plans.warehouse import warehouse_from_raw
from marketlens.schemas import CLICK_MESSAGE_SCHEMA
from tests.helpers import TRANSLATION, customer, item, order, product, raw_tables, seller


def test_retention_counts_persons(spark):
    raw = raw_tables(
        spark, mkt_products=[product("p")], mkt_sellers=[seller("s1")], category_translation=TRANSLATION,
        # "ann" has three buyer records, one per order.
        mkt_customers=[customer("c1", unique="ann"), customer("c2", unique="ann"), customer("c3", unique="ann"), customer("c4", unique="bob"),
                       customer("c5", unique="eve")],
        mkt_orders=[order("o1", "c1", purchase="2022-01-31 23:00:00"), order("o2", "c2", purchase="2022-03-01 00:00:00"),
                    order("o3", "c3", "canceled", purchase="2022-03-09 00:00:00"), order("o4", "c4", purchase="2022-01-02 00:00:00"),
                    order("o5", "c5", purchase="2022-02-02 00:00:00"), order("o6", "c5", purchase="not-a-date")],
        mkt_order_items=[item("o1", 1, "p", price="1.00"), item("o2", 1, "p", price="2.00"), item("o2", 2, "p", price="3.00"),
                         item("o5", 1, "p", price="7.00"), item("o6", 1, "p", price="99.00")])
    rows = {(str(r.cohort_month), r.months_since): (r.cohort_size, r.active, r.retention_percent, r.revenue)
            for r in insights.retention_cohorts(warehouse_from_raw(raw)).collect()}
    assert rows == {("2022-01-01", 0): (2, 2, 100.0, Decimal("1.00")), ("2022-01-01", 1): (2, 0, 0.0, Decimal("0.00")),
                    ("2022-01-01", 2): (2, 1, 50.0, Decimal("5.00")), ("2022-02-01", 0): (1, 1, 100.0, Decimal("7.00")),
                    ("2022-02-01", 1): (1, 0, 0.0, Decimal("0.00"))}


def test_scorecards_count_an_order_once(spark):
    review = lambda rid, oid, score: (rid, oid, score, None, None, "2022-02-01 00:00:00", "2022-02-02 00:00:00")
    raw = raw_tables(
        spark, mkt_products=[product("p")], mkt_sellers=[seller("s1"), seller("s2"), seller("s3")], category_translation=TRANSLATION,
        mkt_customers=[customer("c1"), customer("c2")],
        mkt_orders=[order("o1", "c1", delivered="2022-01-25 00:00:00"), order("o2", "c2", "shipped")],
        mkt_order_items=[item("o1", 1, "p", "s1", "1.00"), item("o1", 2, "p", "s1", "2.00"), item("o1", 3, "p", "s2", "4.00"),
                         item("o2", 1, "p", "s1", "8.00")],
        mkt_reviews=[review("r1", "o1", 1), review("r2", "o1", 4), review("r3", "o2", 5)])
    rows = {r.seller_id: tuple(r)[1:] for r in insights.seller_scorecard(warehouse_from_raw(raw)).collect()}
    assert rows == {"s1": (2, Decimal("11.00"), 1, 1, 100.0, 3, 10 / 3), "s2": (1, Decimal("4.00"), 1, 1, 100.0, 2, 2.5),
                    "s3": (0, Decimal("0.00"), 0, 0, None, 0, None)}


def test_only_unequal_orders_are_listed(spark):
    pay = lambda oid, n, value: (oid, n, "voucher", 1, Decimal(value))
    raw = raw_tables(
        spark, mkt_orders=[order("even", "c"), order("even", "c"), order("short", "c"), order("empty", "c")],
        mkt_order_items=[item("even", 1, "p"), item("even", 2, "p"), item("even", 2, "p"), item("short", 1, "p"), item("stray", 1, "p")],
        mkt_payments=[pay("even", 1, "20.00"), pay("even", 2, "2.00"), pay("short", 1, "10.99"), pay("paid", 1, "5.00")])
    rows = {r.order_id: tuple(r)[1:] for r in insights.reconcile_payments(raw).collect()}
    money = lambda *values: tuple(map(Decimal, values))
    assert rows == {"short": ("delivered", 1, 1, *money("11.00", "10.99", "-0.01")), "stray": (None, 1, 0, *money("11.00", "0.00", "-11.00")),
                    "paid": (None, 0, 1, *money("0.00", "5.00", "5.00"))}


def clicks(spark, events):
    """Made-up messages; each event is delivered twice."""
    start = dt.datetime(2023, 11, 24)
    payloads = [json.dumps({"event_id": str(k), "event_type": kind, "customer_id": who, "product_id": what,
                            "timestamp": None if minute is None else (start + dt.timedelta(minutes=minute)).isoformat()})
                for k, (kind, who, what, minute) in enumerate(events)]
    return spark.createDataFrame([(0, k, start, p) for k, p in enumerate([*payloads, *payloads, "{bad"])], CLICK_MESSAGE_SCHEMA)


def shop(spark):
    return warehouse_from_raw(raw_tables(spark, mkt_products=[product("p")], category_translation=TRANSLATION))


def test_conversion_is_a_share_of_viewers(spark):
    events = [("view", "a", "p", 1), ("VIEW", "a", "p", 2), ("view", "b", "p", None), ("view", None, "p", 3), ("purchase", "a", "p", 0),
              ("purchase", "c", "p", 5), ("add_to_cart", "a", "q", 1), ("view", "a", None, 1), ("search", "a", "p", 1)]
    rows = {r.product_id: tuple(r)[1:] for r in insights.product_conversion(clicks(spark, events), shop(spark)).collect()}
    assert rows == {"p": ("category_a", 4, 0, 2, 2, 1, 50.0), "q": (None, 0, 1, 0, 0, 0, None)}


def test_bought_products_are_not_abandoned(spark):
    events = [("add_to_cart", "a", "p", 1), ("purchase", "a", "p", 2), ("add_to_cart", "a", "p", 3), ("Add_To_Cart", "a", "p", 4),
              ("add_to_cart", "b", "p", 5), ("purchase", "b", "p", 5), ("add_to_cart", "c", "p", 9), ("purchase", "c", "p", None),
              ("add_to_cart", "d", "q", None), ("add_to_cart", None, "q", 1), ("add_to_cart", "e", "q", 1), ("purchase", "f", "q", 2)]
    rows = {(r.customer_id, r.product_id): (r.category, r.additions, r.last_added.minute)
            for r in insights.abandoned_carts(clicks(spark, events), shop(spark)).collect()}
    assert rows == {("a", "p"): ("category_a", 2, 4), ("e", "q"): (None, 1, 1)}
