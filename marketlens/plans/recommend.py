"""Product recommendations: purchases, item similarity, association rules,
personalised and popularity lists, and their offline evaluation.

Everything stays in long form: interactions are (customer, product, weight)
rows, similarity is (product_a, product_b, similarity) rows for pairs that
share a buyer (absent pairs are zero), and baskets are (order, product,
multiplicity) rows. Ties in every ranking are broken by id; scores are
rounded to nine places before ranking so that float noise cannot reorder
equal scores.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.operators import group_item_pairs, rows_at_ranks, top_k
from marketlens.functions import percent
from marketlens.plans.reports import order_lines
from marketlens.plans.warehouse import Warehouse
from marketlens.session import materialize

PURCHASE_COLUMNS = ("order_id", "order_item_id", "customer_id", "product_id", "category",
                    "price", "order_purchase_timestamp")
METHODS = ("collaborative", "association")
SCORE_PLACES = 9


def purchases(wh: Warehouse) -> DataFrame:
    """One row per delivered order line with buyer, product, category, price, time."""
    lines = order_lines(wh, True).select("order_id", "order_item_id", "customer_id",
                                         "product_id", "price")
    times = wh.fact_orders.select("order_id", "order_purchase_timestamp")
    products = wh.dim_products.select(
        "product_id", F.col("product_category_name_english").alias("category"))
    return (lines.join(times, "order_id").join(products, "product_id")
            .select(*PURCHASE_COLUMNS))


def by_person(p: DataFrame, wh: Warehouse) -> DataFrame:
    """Purchases whose buyer is the person behind the buyer record, who may have
    several records."""
    people = wh.dim_customers.select("customer_id", "customer_unique_id")
    return (p.join(people, "customer_id").drop("customer_id")
            .withColumnRenamed("customer_unique_id", "customer_id").select(*PURCHASE_COLUMNS))


def purchase_summary(p: DataFrame) -> DataFrame:
    """Lines and distinct buyers, products, orders and categories."""
    return p.agg(F.count(F.lit(1)).alias("lines"),
                 F.count_distinct("customer_id").alias("customers"),
                 F.count_distinct("product_id").alias("products"),
                 F.count_distinct("order_id").alias("orders"),
                 F.count_distinct("category").alias("categories"))


def basket_stats(p: DataFrame) -> DataFrame:
    """Basket size statistics; sizes take few distinct values, so the exact
    ``median`` keeps a small state."""
    sizes = p.groupBy("order_id").agg(F.count(F.lit(1)).alias("size"))
    agg = sizes.agg(F.count(F.lit(1)).alias("orders"),
                    F.avg("size").cast("double").alias("mean_size"),
                    F.median("size").cast("double").alias("median_size"),
                    F.max("size").cast("long").alias("max_size"),
                    F.count_if(F.col("size") > 1).alias("multi_line_orders"))
    return agg.select("orders", "mean_size", "median_size", "max_size", "multi_line_orders",
                      percent("multi_line_orders", "orders").alias("multi_line_percent"))


def basket_size_histogram(p: DataFrame, bins: int = 20) -> DataFrame:
    """Orders per number of lines, in bins of equal width; empty bins are kept.

    A size on an edge belongs to the bin that starts there, the largest size to
    the last bin. If all sizes are equal, the range reaches half a line to each
    side. Without purchases there are no rows.
    """
    sizes = p.groupBy("order_id").agg(F.count(F.lit(1)).alias("size")) \
        .groupBy("size").agg(F.count(F.lit(1)).alias("orders"))
    # Edges are counted in parts of 1 / bins of a line, which keeps them whole.
    even = F.min("size") == F.max("size")
    start = bins * F.min("size") - F.when(even, bins / 2).otherwise(0)
    width = F.when(even, 1).otherwise(F.max("size") - F.min("size"))
    place = F.floor((bins * F.col("size") - sizes.agg(start).scalar()) / sizes.agg(width).scalar())
    counts = sizes.groupBy(F.least(place, F.lit(bins - 1)).cast("int").alias("bin")).agg(F.sum("orders").alias("n"))
    edges = sizes.agg(start.alias("start"), width.alias("width")).where("start IS NOT NULL") \
        .select("start", "width", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    edge = lambda k: ((F.col("start") + k * F.col("width")) / bins).cast("double")
    return edges.join(counts, "bin", "left").select(
        "bin", edge(F.col("bin")).alias("low"), edge(F.col("bin") + 1).alias("high"),
        F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def product_lines(p: DataFrame) -> DataFrame:
    """Lines and category per product of the purchases."""
    return p.groupBy("product_id").agg(F.count(F.lit(1)).alias("lines"),
                                       F.min("category").alias("category"))


def top_products(p: DataFrame, n: int = 10) -> DataFrame:
    """The n products with the most lines."""
    top = top_k(product_lines(p), n, [F.col("lines").desc(), F.col("product_id")])
    return top.select("product_id", "category", "lines")


def top_categories(p: DataFrame, n: int = 10) -> DataFrame:
    """The n categories with the most lines, with their percent of all lines."""
    total = p.agg(F.count(F.lit(1))).scalar()
    agg = p.groupBy("category").agg(F.count(F.lit(1)).alias("lines"))
    top = top_k(agg, n, [F.col("lines").desc(), F.col("category")])
    return top.select("category", "lines", percent(F.col("lines"), total).alias("percent"))


def active_purchases(p: DataFrame, min_purchases: int = 5,
                     max_customers: int | None = 10_000) -> DataFrame:
    """Purchases of products with at least ``min_purchases`` lines, then only
    the ``max_customers`` buyers with the most remaining lines (ties by id)."""
    counts = p.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    kept = p.join(counts.where(F.col("n") >= min_purchases).select("product_id"),
                  "product_id", "left_semi")
    if max_customers is None:
        return kept.select(*PURCHASE_COLUMNS)
    per_customer = kept.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
    chosen = top_k(per_customer, max_customers, [F.col("n").desc(), F.col("customer_id")])
    return (kept.join(chosen.select("customer_id"), "customer_id", "left_semi")
            .select(*PURCHASE_COLUMNS))


def interactions(active: DataFrame, binary: bool = False) -> DataFrame:
    """Customer x product weights: line counts (or 1 with ``binary``)."""
    x = active.groupBy("customer_id", "product_id").agg(F.count(F.lit(1)).alias("weight"))
    if binary:
        x = x.withColumn("weight", F.lit(1).cast("long"))
    return x


def interaction_stats(x: DataFrame) -> DataFrame:
    """Customers, products, non-zero cells and percent sparsity."""
    agg = x.agg(F.count_distinct("customer_id").alias("customers"),
                F.count_distinct("product_id").alias("products"),
                F.count(F.lit(1)).alias("cells"))
    return agg.select("customers", "products", "cells",
                      (F.lit(100.0) * (F.lit(1.0) - F.try_divide(
                          F.col("cells").cast("double"),
                          F.col("customers").cast("double") * F.col("products"))))
                      .alias("sparsity"))


def item_similarity(x: DataFrame) -> DataFrame:
    """Cosine similarity of products over buyers' weights, both orders of each
    pair with a shared buyer.

    Pairs come from a self-join of interactions on the buyer (hot buyers are
    split across tasks), the dot products are summed per pair with map-side
    combining, and the norms join in by product.
    """
    norms = x.groupBy("product_id").agg(
        F.sqrt(F.sum(F.col("weight").cast("double") ** 2)).alias("norm"))
    pairs = group_item_pairs(x, "customer_id", "product_id", "weight")
    dots = pairs.groupBy("item_a", "item_b").agg(
        F.sum(F.col("weight_a") * F.col("weight_b")).cast("double").alias("dot"))
    na = norms.select(F.col("product_id").alias("item_a"), F.col("norm").alias("na"))
    nb = norms.select(F.col("product_id").alias("item_b"), F.col("norm").alias("nb"))
    sim = (dots.join(na, "item_a").join(nb, "item_b")
           .select(F.col("item_a").alias("product_a"), F.col("item_b").alias("product_b"),
                   (F.col("dot") / (F.col("na") * F.col("nb"))).alias("similarity"))
           .where(F.col("similarity") > 0))
    mirrored = sim.select(F.col("product_b").alias("product_a"),
                          F.col("product_a").alias("product_b"), "similarity")
    return sim.unionByName(mirrored)


def mean_similarity(sim: DataFrame, active: DataFrame) -> DataFrame:
    """Mean similarity over all unordered pairs of modelled products, zeros included."""
    products = active.agg(F.count_distinct("product_id").alias("products"))
    total = sim.where(F.col("product_a") < F.col("product_b")).agg(
        F.sum("similarity")).scalar()
    pairs = (F.col("products") * (F.col("products") - 1) / 2).cast("long")
    return products.select(
        "products", pairs.alias("pairs"),
        F.when(pairs > 0, F.coalesce(total, F.lit(0.0)) / pairs).alias("mean_similarity"))


def _rounded(c: Column) -> Column:
    return F.round(c, SCORE_PLACES)


def _first_ids(ids: DataFrame, count: int) -> Column:
    """Sorted array of the smallest ``count`` product ids (a scalar subquery)."""
    chosen = ids.orderBy("product_id").limit(count)
    return chosen.agg(F.sort_array(F.collect_list("product_id"))).scalar()


def similar_products(sim: DataFrame, active: DataFrame, p: DataFrame,
                     product_ids: DataFrame, n: int = 10) -> DataFrame:
    """The n most similar other modelled products of each listed product.

    Lists shorter than n are padded at score 0 with the lowest product ids
    that are neither the product nor already listed; those always lie among
    the n + 1 lowest modelled ids, so only that many ids are offered.
    """
    modelled = active.select("product_id").distinct()
    queries = (product_ids.select(F.col("product_id").alias("query_product_id")).distinct()
               .join(modelled.select(F.col("product_id").alias("query_product_id")),
                     "query_product_id", "left_semi"))
    positives = (sim.select(F.col("product_a").alias("query_product_id"),
                            F.col("product_b").alias("product_id"), "similarity")
                 .join(queries, "query_product_id", "left_semi"))
    pool = _first_ids(modelled, n + 1)
    padding = (queries.select("query_product_id",
                              F.explode(pool).alias("product_id"))
               .where(F.col("product_id") != F.col("query_product_id"))
               .join(positives.select("query_product_id", "product_id"),
                     ["query_product_id", "product_id"], "left_anti")
               .withColumn("similarity", F.lit(0.0)))
    ranked = positives.unionByName(padding).withColumn("rank", F.row_number().over(
        Window.partitionBy("query_product_id").orderBy(
            _rounded(F.col("similarity")).desc(), F.col("product_id"))))
    info = product_lines(p).select("product_id", "category",
                                   F.col("lines").alias("purchase_count"))
    return (ranked.where(F.col("rank") <= n).join(info, "product_id", "left")
            .select("query_product_id", F.col("rank").cast("int").alias("rank"),
                    "product_id", "category",
                    F.col("similarity").alias("similarity_score"), "purchase_count"))


def baskets(p: DataFrame) -> DataFrame:
    """(order_id, product_id, multiplicity) of orders with more than one line."""
    m = p.groupBy("order_id", "product_id").agg(F.count(F.lit(1)).alias("m"))
    multi = m.groupBy("order_id").agg(F.sum("m").alias("size")).where(F.col("size") > 1)
    return m.join(multi.select("order_id"), "order_id", "left_semi")


def pair_counts(b: DataFrame) -> DataFrame:
    """Occurrences of each unordered product pair (and self pair) in baskets.

    With multiplicities m, pair (a, b) counts m_a * m_b per basket and a self
    pair (a, a) counts m_a * (m_a - 1) / 2.
    """
    n_baskets = b.agg(F.count_distinct("order_id")).scalar()
    items = b.groupBy("product_id").agg(F.sum("m").cast("long").alias("item_count"))
    cross = group_item_pairs(b, "order_id", "product_id", "m").groupBy("item_a", "item_b").agg(
        F.sum(F.col("weight_a") * F.col("weight_b")).cast("long").alias("pair_count"))
    selfs = (b.where(F.col("m") >= 2)
             .groupBy(F.col("product_id").alias("item_a"))
             .agg(F.sum(F.col("m") * (F.col("m") - 1) / 2).cast("long").alias("pair_count"))
             .withColumn("item_b", F.col("item_a")))
    pairs = cross.unionByName(selfs).where(F.col("pair_count") > 0)
    ia = items.select(F.col("product_id").alias("item_a"), F.col("item_count").alias("item_count_a"))
    ib = items.select(F.col("product_id").alias("item_b"), F.col("item_count").alias("item_count_b"))
    return (pairs.join(ia, "item_a").join(ib, "item_b")
            .select(F.col("item_a").alias("product_a"), F.col("item_b").alias("product_b"),
                    "pair_count", "item_count_a", "item_count_b",
                    n_baskets.alias("baskets")))


def association_rules(pairs: DataFrame, top_pairs: int | None = 1000, min_support: float = 0.001,
                      min_lift: float = 1.5) -> DataFrame:
    """Support, confidences and lift of the ``top_pairs`` commonest pairs (all, if
    None) that pass both thresholds, strongest lift first."""
    top = pairs if top_pairs is None else top_k(pairs, top_pairs, [F.col("pair_count").desc(), F.col("product_a"),
                                   F.col("product_b")])
    n = F.col("baskets").cast("double")
    c = F.col("pair_count").cast("double")
    rules = top.select(
        "product_a", "product_b", (c / n).alias("support"),
        (c / F.col("item_count_a")).alias("confidence_a_to_b"),
        (c / F.col("item_count_b")).alias("confidence_b_to_a"),
        (c * n / (F.col("item_count_a") * F.col("item_count_b"))).alias("lift"),
        "pair_count")
    return (rules.where((F.col("support") >= min_support) & (F.col("lift") > min_lift))
            .orderBy(F.col("lift").desc(), "product_a", "product_b"))


def _categories(p: DataFrame) -> DataFrame:
    return p.groupBy("product_id").agg(F.min("category").alias("category"))


def top_rules(rules: DataFrame, p: DataFrame, n: int = 10) -> DataFrame:
    """The n strongest rules with both categories and a short label."""
    top = top_k(rules, n, [F.col("lift").desc(), F.col("product_a"), F.col("product_b")])
    cats = _categories(p)
    ca = cats.select(F.col("product_id").alias("product_a"), F.col("category").alias("category_a"))
    cb = cats.select(F.col("product_id").alias("product_b"), F.col("category").alias("category_b"))
    out = (top.join(ca, "product_a", "left").join(cb, "product_b", "left")
           .withColumns({"category_a": F.coalesce("category_a", F.lit("unknown")),
                         "category_b": F.coalesce("category_b", F.lit("unknown"))}))
    label = F.concat(F.substring("category_a", 1, 15), F.lit(" → "),
                     F.substring("category_b", 1, 15))
    rank = F.row_number().over(Window.orderBy(F.col("lift").desc(), "product_a", "product_b"))
    return out.select(rank.cast("int").alias("rank"), "product_a", "product_b", "category_a",
                      "category_b", label.alias("rule_label"), "support",
                      "confidence_a_to_b", "lift", "pair_count").orderBy("rank")


def rule_summary(pairs: DataFrame, rules: DataFrame) -> DataFrame:
    """Distinct pairs, rule count, mean and maximum lift."""
    r = rules.agg(F.count(F.lit(1)).alias("rules"), F.avg("lift").alias("mean_lift"),
                  F.max("lift").alias("max_lift"))
    return r.select(pairs.agg(F.count(F.lit(1))).scalar().alias("pairs"), "rules",
                    "mean_lift", "max_lift")


def popularity_scores(p: DataFrame, n: int = 10) -> DataFrame:
    """The n most purchased products scored by lines / lines of the first."""
    top = top_k(product_lines(p), n, [F.col("lines").desc(), F.col("product_id")])
    w = Window.orderBy(F.col("lines").desc(), "product_id")
    return (top.select(F.row_number().over(w).cast("int").alias("rank"), "product_id",
                       "lines",
                       (F.col("lines") / F.max("lines").over(Window.partitionBy()))
                       .cast("double").alias("score"))
            .orderBy("rank"))


def popular_products(p: DataFrame, n: int = 100) -> DataFrame:
    """The n most purchased products with distinct buyers and category."""
    agg = p.groupBy("product_id").agg(F.count_distinct("customer_id").alias("unique_customers"),
                                      F.count(F.lit(1)).alias("purchase_count"),
                                      F.min("category").alias("category"))
    return top_k(agg, n, [F.col("purchase_count").desc(), F.col("product_id")]).select(
        "product_id", "unique_customers", "purchase_count", "category")


class RecommenderModel:
    """Everything the recommenders read, fitted on one set of purchases.

    Each part is computed and written to the work folder when first used, so
    a job that needs only similarity never mines rules, and the other way
    round.
    """

    def __init__(self, p: DataFrame, min_purchases: int = 5,
                 max_customers: int | None = 10_000, top_pairs: int | None = 1000,
                 min_support: float = 0.001, min_lift: float = 1.5, n: int = 10):
        self.purchases = materialize(p, "purchases")
        self._args = (min_purchases, max_customers, top_pairs, min_support, min_lift, n)

    @cached_property
    def active(self) -> DataFrame:
        min_purchases, max_customers = self._args[:2]
        return materialize(active_purchases(self.purchases, min_purchases, max_customers),
                           "active_purchases")

    @cached_property
    def similarity(self) -> DataFrame:
        return materialize(item_similarity(interactions(self.active)), "similarity")

    @cached_property
    def rules(self) -> DataFrame:
        top_pairs, min_support, min_lift = self._args[2:5]
        return materialize(association_rules(pair_counts(baskets(self.purchases)), top_pairs,
                                             min_support, min_lift), "rules")

    @cached_property
    def popularity(self) -> DataFrame:
        return materialize(popularity_scores(self.purchases, self._args[5]), "popularity")


def fit_recommender(p: DataFrame, min_purchases: int = 5, max_customers: int | None = 10_000,
                    top_pairs: int | None = 1000, min_support: float = 0.001,
                    min_lift: float = 1.5, n: int = 10) -> RecommenderModel:
    """Similarity, rules and popularity over purchases ``p`` (built on first use)."""
    return RecommenderModel(p, min_purchases, max_customers, top_pairs, min_support,
                            min_lift, n)


def _scored(model: RecommenderModel, owned: DataFrame, method: str) -> DataFrame:
    """(customer_id, product_id, score) of unowned candidates with a positive link."""
    if method == "collaborative":
        links = model.similarity.select(F.col("product_a").alias("owned_id"),
                                        F.col("product_b").alias("product_id"),
                                        F.col("similarity").alias("s"))
    else:
        r = model.rules.select("product_a", "product_b", "lift")
        links = (r.select(F.col("product_a").alias("owned_id"),
                          F.col("product_b").alias("product_id"), F.col("lift").alias("s"))
                 .unionByName(r.select(F.col("product_b").alias("owned_id"),
                                       F.col("product_a").alias("product_id"),
                                       F.col("lift").alias("s"))))
    hits = owned.select("customer_id", F.col("product_id").alias("owned_id")).join(
        links, "owned_id")
    scores = hits.groupBy("customer_id", "product_id").agg(F.sum("s").alias("score"))
    return scores.join(owned, ["customer_id", "product_id"], "left_anti")


def recommend(model: RecommenderModel, customers: DataFrame, n: int = 10,
              method: str = "collaborative") -> DataFrame:
    """Top-n recommendations per requested customer.

    Collaborative: unowned modelled products scored by summed similarity to
    owned products, zero-score products padding short lists. Association:
    unowned products linked by a rule to an owned product, scored by summed
    lift. Scores are divided by the customer's best score (by 1 if it is not
    positive). Unknown customers get the popularity list tagged
    'popularity'; customers without candidates (or, for collaborative,
    without a modelled product) get it tagged 'popularity_fallback'.

    Recommendations depend on nothing but the products a customer owns, so they are
    made for one customer of each set of products and shared with the others.
    """
    if method not in METHODS:
        raise ValueError(f"unknown recommendation method {method!r}")
    wanted = customers.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    owned = (model.purchases.select("customer_id", "product_id").distinct()
             .join(wanted, "customer_id", "left_semi"))
    alike = _alike(owned)
    unknown = wanted.join(alike, "customer_id", "left_anti").withColumn(
        "method", F.lit("popularity"))
    owned = owned.join(alike.where(F.col("customer_id") == F.col("like")), "customer_id", "left_semi")
    known = owned.select("customer_id").distinct()
    scored = _scored(model, owned, method)
    if method == "collaborative":
        modelled = model.active.select("product_id").distinct()
        owned_modelled = owned.join(modelled, "product_id", "left_semi")
        eligible = owned_modelled.groupBy("customer_id").agg(
            F.count(F.lit(1)).alias("h"))
        modelled_n = modelled.agg(F.count(F.lit(1))).scalar()
        scored = scored.join(modelled, "product_id", "left_semi")
        counts = scored.groupBy("customer_id").agg(F.count(F.lit(1)).alias("k"))
        short = (eligible.join(counts, "customer_id", "left")
                 .withColumn("k", F.coalesce("k", F.lit(0)))
                 .where((F.col("k") < n) & (F.col("h") < modelled_n)))
        pool = _first_ids(modelled, _pool_length(short, n))
        padding = (short.select("customer_id",
                                F.explode(F.slice(pool, 1, F.col("h") + F.lit(n)))
                                .alias("product_id"))
                   .join(owned, ["customer_id", "product_id"], "left_anti")
                   .join(scored.select("customer_id", "product_id"),
                         ["customer_id", "product_id"], "left_anti")
                   .withColumn("score", F.lit(0.0)))
        candidates = scored.select("customer_id", "product_id",
                                   F.col("score").cast("double")).unionByName(padding)
        personal = candidates.join(eligible.select("customer_id"), "customer_id", "left_semi")
    else:
        personal = scored.select("customer_id", "product_id", F.col("score").cast("double"))
    w = Window.partitionBy("customer_id").orderBy(_rounded(F.col("score")).desc(),
                                                  F.col("product_id"))
    ranked = personal.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    best = F.max("score").over(Window.partitionBy("customer_id"))
    cats = _categories(model.purchases)
    personal_rows = (ranked.withColumn("best", best)
                     .join(cats, "product_id", "left")
                     .select("customer_id", F.col("rank").cast("int").alias("rank"),
                             "product_id", "category",
                             (F.col("score") / F.when(F.col("best") > 0, F.col("best"))
                              .otherwise(F.lit(1.0))).alias("score"),
                             F.lit(method).alias("method")))
    served = personal_rows.select("customer_id").distinct()
    popular = model.popularity.agg(F.collect_list(F.struct(
        "rank", "product_id", "score"))).scalar()
    fallback = (known.join(served, "customer_id", "left_anti")
                .withColumn("method", F.lit("popularity_fallback")))

    def popular_rows(people: DataFrame) -> DataFrame:
        return (people.select("customer_id", "method", F.explode(popular).alias("p"))
                .select("customer_id", F.col("p.rank").cast("int").alias("rank"),
                        F.col("p.product_id").alias("product_id"),
                        F.lit(None).cast("string").alias("category"),
                        F.col("p.score").alias("score"), "method"))

    rows = personal_rows.unionByName(popular_rows(fallback))
    shared = rows.withColumnRenamed("customer_id", "like").join(alike, "like").select(*rows.columns)
    return shared.unionByName(popular_rows(unknown))


def _alike(owned: DataFrame) -> DataFrame:
    """``customer_id`` and ``like``, the first customer with the same products."""
    sets = owned.groupBy("customer_id").agg(F.array_sort(F.collect_set("product_id")).alias("products"))
    first = sets.groupBy("products").agg(F.min("customer_id").alias("like"))
    return materialize(sets.join(first, "products").select("customer_id", "like"), "alike")


def _pool_length(short: DataFrame, n: int) -> int:
    """Ids to offer for zero padding: n plus the most modelled products that a
    customer with a short list owns. A customer owning h of them needs at most
    the n + h lowest modelled ids, and takes only that slice of the pool."""
    h = short.agg(F.max("h")).first()[0]
    return int(h or 0) + n


def recommendation_table(model: RecommenderModel, customers: int = 1000,
                         n: int = 10) -> DataFrame:
    """Collaborative top-n for the buyers with the most purchase lines."""
    per_customer = model.purchases.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
    chosen = top_k(per_customer, customers, [F.col("n").desc(), F.col("customer_id")])
    return recommend(model, chosen.select("customer_id"), n, "collaborative").select(
        "customer_id", "rank", "product_id", "category", "score", "method")


def lookup_recommendations(table: DataFrame, popular: DataFrame,
                           customers: DataFrame, n: int = 10) -> DataFrame:
    """Stored recommendations of the given buyers, or else the top popular products."""
    wanted = customers.select("customer_id").distinct()
    stored = (table.join(wanted, "customer_id", "left_semi")
              .select("customer_id", "rank", "product_id", "category", "score",
                      F.lit("stored").alias("source")))
    top = top_k(popular, n, [F.col("purchase_count").desc(), F.col("product_id")])
    ranked = top.select(F.row_number().over(
        Window.orderBy(F.col("purchase_count").desc(), "product_id")).alias("rank"),
        "product_id", "category")
    items = ranked.agg(F.collect_list(F.struct("rank", "product_id", "category"))).scalar()
    others = (wanted.join(table.select("customer_id").distinct(), "customer_id", "left_anti")
              .select("customer_id", F.explode(items).alias("p"))
              .select("customer_id", F.col("p.rank").cast("int").alias("rank"),
                      F.col("p.product_id").alias("product_id"),
                      F.col("p.category").alias("category"),
                      F.lit(None).cast("double").alias("score"),
                      F.lit("popular").alias("source")))
    return stored.unionByName(others)


def recommendation_coverage(table: DataFrame, rules: DataFrame) -> DataFrame:
    """Recommendation rows, rule count and distinct buyers covered."""
    agg = table.agg(F.count(F.lit(1)).alias("recommendations"),
                    F.count_distinct("customer_id").alias("customers_covered"))
    return agg.select("recommendations", rules.agg(F.count(F.lit(1))).scalar().alias("rules"),
                      "customers_covered")


def temporal_split(p: DataFrame, train: float = 0.8) -> DataFrame:
    """Label the earliest ``floor(train * rows)`` purchase lines 'train', the rest 'test'.

    Lines are ordered by purchase time (NULL last), order id and line number.
    The cut row is found by distributed selection, so no task sorts all lines.
    """
    keyed = p.withColumn("_late", F.col("order_purchase_timestamp").isNull().cast("int"))
    order = ["_late", "order_purchase_timestamp", "order_id", "order_item_id"]
    total = p.count()
    cut = int(train * total)
    if cut <= 0:
        split = F.lit("test")
    elif cut >= total:
        split = F.lit("train")
    else:
        row = rows_at_ranks(keyed, order, [cut - 1])[cut - 1]
        bound = F.struct(*[F.lit(row[c]).cast(keyed.schema[c].dataType).alias(c)
                           for c in order])
        split = F.when(F.struct(*order) <= bound, "train").otherwise("test")
    return keyed.withColumn("split", split).select(*PURCHASE_COLUMNS, "split")


def evaluate(recs: DataFrame, truth: DataFrame, k: int = 10) -> DataFrame:
    """Per method: customers, mean precision@k, recall@k and hits."""
    hit = recs.join(truth.withColumn("_hit", F.lit(1)), ["customer_id", "product_id"], "left")
    per = hit.groupBy("method_group", "customer_id").agg(
        F.coalesce(F.sum("_hit"), F.lit(0)).alias("hits"))
    sizes = truth.groupBy("customer_id").agg(F.count(F.lit(1)).alias("truth"))
    per = per.join(sizes, "customer_id")
    scores = per.groupBy(F.col("method_group").alias("method")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg(F.col("hits") / F.lit(float(k))).alias("precision_at_k"),
        F.avg(F.col("hits") / F.col("truth")).alias("recall_at_k"),
        F.avg(F.col("hits").cast("double")).alias("avg_hits"))
    methods = recs.sparkSession.createDataFrame([(m,) for m in METHODS], "method string")
    return methods.join(scores, "method", "left").select(
        "method", F.coalesce("customers", F.lit(0)).cast("long").alias("customers"),
        "precision_at_k", "recall_at_k", "avg_hits")


def recommendation_evaluation(p: DataFrame, n: int | None = 1000, k: int = 10, seed: int = 42,
                              train: float = 0.8, **fit_args) -> DataFrame:
    """Fit both recommenders on the training lines and score them on the test lines
    of ``n`` buyers with lines on both sides (all of them, if None)."""
    split = materialize(temporal_split(materialize(p), train))
    train_p = split.where(F.col("split") == "train").select(*PURCHASE_COLUMNS)
    test_p = split.where(F.col("split") == "test").select(*PURCHASE_COLUMNS)
    both = (train_p.select("customer_id").distinct()
            .join(test_p.select("customer_id").distinct(), "customer_id"))
    cohort = materialize(both, "cohort") if n is None else top_k(
        both.withColumn("_h", F.xxhash64(F.lit(seed), F.col("customer_id"))), n,
        [F.col("_h"), F.col("customer_id")]).select("customer_id")
    truth = (test_p.join(cohort, "customer_id", "left_semi")
             .select("customer_id", "product_id").distinct())
    model = fit_recommender(train_p, **fit_args)
    recs = [recommend(model, cohort, k, m).withColumn("method_group", F.lit(m))
            for m in METHODS]
    return evaluate(recs[0].unionByName(recs[1]), truth, k).orderBy("method")
