"""Recommendation rules on hand-made purchases."""

import math
from decimal import Decimal

from pyspark.sql import functions as F

from marketlens.plans import recommend

COLS = "order_id string, order_item_id int, customer_id string, product_id string, " \
       "category string, price decimal(10,2), order_purchase_timestamp timestamp_ntz"


def purchases(spark, rows):
    """rows: (order, customer, product); made-up ids."""
    data = []
    counter = {}
    for o, c, p in rows:
        counter[o] = counter.get(o, 0) + 1
        data.append((o, counter[o], c, p, f"cat_{p}", Decimal("1.00"), None))
    return spark.createDataFrame(data, COLS)


def test_cosine_counts_repeats(spark):
    p = purchases(spark, [("o1", "u1", "A"), ("o1", "u1", "A"), ("o1", "u1", "B"),
                          ("o2", "u2", "A")])
    active = recommend.active_purchases(p, min_purchases=1)
    sim = {(r.product_a, r.product_b): r.similarity
           for r in recommend.item_similarity(recommend.interactions(active)).collect()}
    assert math.isclose(sim[("A", "B")], 2 / math.sqrt(5))
    assert sim[("A", "B")] == sim[("B", "A")]
    binary = recommend.item_similarity(recommend.interactions(active, binary=True)).collect()
    assert math.isclose(binary[0].similarity, 1 / math.sqrt(2))


def test_basket_rules_keep_multiset_counts(spark):
    p = purchases(spark, [("o1", "u1", "A"), ("o1", "u1", "A"), ("o1", "u1", "B"),
                          ("o2", "u2", "C"), ("o2", "u2", "D"), ("o3", "u3", "E")])
    pairs = {(r.product_a, r.product_b): r for r in
             recommend.pair_counts(recommend.baskets(p)).collect()}
    assert pairs[("A", "A")].pair_count == 1 and pairs[("A", "B")].pair_count == 2
    assert pairs[("A", "B")].baskets == 2
    rules = {(r.product_a, r.product_b): r for r in recommend.association_rules(
        recommend.pair_counts(recommend.baskets(p)), min_support=0).collect()}
    assert set(rules) == {("A", "B"), ("C", "D")}
    assert rules[("A", "B")].lift == 2.0 and rules[("A", "B")].confidence_b_to_a == 2.0
    assert rules[("C", "D")].lift == 2.0


def test_zero_scores_pad_short_lists_and_strangers_get_popular(spark):
    p = purchases(spark, [("o1", "u1", "A"), ("o2", "u2", "A"), ("o2", "u2", "B"),
                          ("o3", "u3", "C")])
    model = recommend.fit_recommender(p, min_purchases=1, n=2)
    # "stranger" is a made-up id that bought nothing.
    wanted = spark.createDataFrame([("u1",), ("stranger",)], "customer_id string")
    rows = recommend.recommend(model, wanted, n=2).orderBy("customer_id", "rank").collect()
    got = [(r.customer_id, r.rank, r.product_id, round(r.score, 6), r.method) for r in rows]
    assert got == [("stranger", 1, "A", 1.0, "popularity"),
                   ("stranger", 2, "B", 0.5, "popularity"),
                   ("u1", 1, "B", 1.0, "collaborative"),
                   ("u1", 2, "C", 0.0, "collaborative")]
    assert rows[0].category is None


def test_evaluation_precision_and_recall(spark):
    recs = spark.createDataFrame([("u1", f"P{i}", "collaborative") for i in range(10)],
                                 "customer_id string, product_id string, method_group string")
    truth = spark.createDataFrame([("u1", "P3"), ("u1", "Q")], "customer_id string, "
                                                               "product_id string")
    row = recommend.evaluate(recs, truth, 10).where(F.col("method") == "collaborative").first()
    assert (row.customers, row.precision_at_k, row.recall_at_k) == (1, 0.1, 0.5)


def test_temporal_split_cuts_by_time_then_ids(spark):
    import datetime as dt

    rows = [(f"o{i}", 1, "u", "p", "c", Decimal("1.00"),
             None if i == 0 else dt.datetime(2022, 1, 1 + i % 3)) for i in range(10)]
    p = spark.createDataFrame(rows, COLS)
    split = {r.order_id: r.split for r in recommend.temporal_split(p, 0.8).collect()}
    assert sum(v == "train" for v in split.values()) == 8
    assert split["o0"] == "test"


def test_basket_size_histogram(spark):
    def bins(sizes):
        p = purchases(spark, [(f"o{i}", "u1", "A") for i, size in enumerate(sizes) for _ in range(size)])
        return {r.bin: (r.low, r.high, r.n) for r in recommend.basket_size_histogram(p).collect()}

    found = bins([1, 1, 2, 21])
    assert len(found) == 20
    assert found[0] == (1.0, 2.0, 2) and found[1] == (2.0, 3.0, 1) and found[19] == (20.0, 21.0, 1)
    assert sum(n for _, _, n in found.values()) == 4
    equal = bins([3, 3])
    assert equal[0][0] == 2.5 and equal[19][1] == 3.5 and equal[10] == (3.0, 3.05, 2)
    assert bins([]) == {}


def test_buyers_of_the_same_products_share_their_recommendations(spark):
    p = purchases(spark, [("o1", "u1", "A"), ("o2", "u2", "A"), ("o2", "u2", "B"), ("o3", "u3", "A"), ("o4", "u4", "A"),
                          ("o4", "u4", "B"), ("o5", "u5", "C"), ("o6", "u5", "A")])
    model = recommend.fit_recommender(p, min_purchases=1, min_support=0, min_lift=0)
    everyone = p.select("customer_id").distinct()
    for method in recommend.METHODS:
        rows = {}
        for r in recommend.recommend(model, everyone, 5, method).collect():
            rows.setdefault(r.customer_id, set()).add((r.rank, r.product_id, r.score, r.method))
        alone = recommend.recommend(model, everyone.where("customer_id = 'u3'"), 5, method).collect()
        assert rows["u1"] == rows["u3"] == {(r.rank, r.product_id, r.score, r.method) for r in alone}
        assert rows["u2"] == rows["u4"] != rows["u1"]


def test_association_scores_are_summed_lifts(spark):
    p = purchases(spark, [("o1", "u1", "A"), ("o1", "u1", "B"), ("o2", "u2", "A"), ("o2", "u2", "C"), ("o3", "u3", "B"),
                          ("o3", "u3", "D"), ("o4", "u4", "A"), ("o5", "u5", "E")])
    model = recommend.fit_recommender(p, min_purchases=1, min_support=0, min_lift=0)
    wanted = spark.createDataFrame([("u4",), ("u5",)], "customer_id string")
    rows = recommend.recommend(model, wanted, 3, "association").collect()
    lift = {frozenset((r.product_a, r.product_b)): r.lift for r in model.rules.collect()}
    ab, ac = lift[frozenset("AB")], lift[frozenset("AC")]
    mine = sorted((r.rank, r.product_id, r.score) for r in rows if r.customer_id == "u4")
    assert mine == [(1, "C", 1.0), (2, "B", ab / ac)]
    # No rule has E, so its buyer gets the popular products.
    assert {r.method for r in rows if r.customer_id == "u5"} == {"popularity_fallback"}


def test_evaluation_of_persons_with_lines_on_both_sides(spark):
    import datetime as dt

    # The same eight persons buy A, then B; the last two lines are the test.
    rows = [(f"o{i}", 1, f"u{i % 8}", "AB"[i // 8], "c", Decimal("1.00"), dt.datetime(2022, 1, 1 + i)) for i in range(10)]
    found = recommend.recommendation_evaluation(spark.createDataFrame(rows, COLS), n=None, max_customers=None, top_pairs=None,
                                                min_purchases=1).collect()
    assert [(r.method, r.customers, r.avg_hits) for r in found] == [("association", 2, 0.0), ("collaborative", 2, 0.0)]
