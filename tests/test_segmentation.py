"""Segmentation rules on hand-made feature rows."""

import math
from decimal import Decimal

import numpy as np
import pyarrow as pa

from marketlens.plans import segmentation


def test_fences_remove_outlier(spark):
    rows = [(f"c{i}", 10, 1, Decimal(v), "S", "x") for i, v in enumerate([1, 2, 3, 4, 100])]
    df = spark.createDataFrame(rows, "customer_id string, recency int, frequency bigint, "
                                     "monetary decimal(20,2), customer_state string, "
                                     "customer_city string")
    kept = segmentation.rfm_outlier_filter(df, monetary_multiplier=1.5)
    assert sorted(r.monetary for r in kept.collect()) == [Decimal(v) for v in (1, 2, 3, 4)]


def test_scaling_and_constant_feature(spark):
    df = spark.createDataFrame([("a", 1, 1, Decimal(1)), ("b", 3, 1, Decimal(3))],
                               "customer_id string, recency int, frequency bigint, "
                               "monetary decimal(20,2)")
    z, _ = segmentation.standardize_features(df)
    got = {r.customer_id: (r.recency_z, r.frequency_z) for r in z.collect()}
    assert got == {"a": (-1.0, 0.0), "b": (1.0, 0.0)}
    corr = {(r.a, r.b): r.r for r in segmentation.rfm_correlation(df).collect()}
    assert corr[("recency", "frequency")] is None and corr[("recency", "recency")] == 1.0


def test_cluster_scores_of_two_pairs(spark):
    pts = [("a", 0.0, 0.0, 0.0, 0), ("b", 2.0, 0.0, 0.0, 0), ("c", 10.0, 0.0, 0.0, 1),
           ("d", 12.0, 0.0, 0.0, 1)]
    z = spark.createDataFrame([p[:4] for p in pts], "customer_id string, recency_z double, "
                                                     "frequency_z double, monetary_z double")
    labels = spark.createDataFrame([(p[0], p[4]) for p in pts], "customer_id string, cluster int")
    q = segmentation.quality_scores(z, labels)
    assert math.isclose(q.inertia, 4.0)
    assert math.isclose(q.silhouette, 0.797979797979798, rel_tol=1e-9)
    assert math.isclose(q.davies_bouldin, 0.2)


def test_histogram_of_constant_feature(spark):
    df = spark.createDataFrame([("a", 1), ("b", 1), ("c", 1)], "customer_id string, recency int")
    rows = segmentation.rfm_histograms(df, {"recency": 4}).collect()
    assert [r.n for r in rows] == [0, 0, 3, 0]
    assert (rows[0].low, rows[-1].high) == (0.5, 1.5)


def test_kmeans_recovers_planted_clusters(spark):
    rng = np.random.default_rng(1)
    centres = np.array([[0, 0, 0], [5, 5, 0], [0, 5, 5], [5, 0, 5]], dtype=float)
    pts = np.vstack([c + rng.normal(scale=0.3, size=(50, 3)) for c in centres])
    z = spark.createDataFrame([(f"p{i}", *map(float, x)) for i, x in enumerate(pts)],
                              "customer_id string, recency_z double, frequency_z double, "
                              "monetary_z double")
    labels, found = segmentation.fit_segments(z, k=4, restarts=5)
    got = {r.customer_id: r.cluster for r in labels.collect()}
    groups = [{got[f"p{i}"] for i in range(50 * g, 50 * (g + 1))} for g in range(4)]
    assert all(len(g) == 1 for g in groups) and len(set.union(*groups)) == 4
    for c in range(4):
        members = pts[[i for i in range(200) if got[f"p{i}"] == c]]
        assert np.allclose(members.mean(axis=0), found[c], atol=1e-6)


def test_segment_names_follow_the_rule(spark):
    rows = []
    for i in range(20):
        cluster = i % 4
        monetary = [10, 20, 300, 400][cluster] + i
        recency = [5, 900, 10, 600][cluster] + i
        rows.append((f"c{i}", recency, 1, Decimal(monetary), cluster))
    df = spark.createDataFrame(rows, "customer_id string, recency int, frequency bigint, "
                                     "monetary decimal(20,2), cluster int")
    names = {r.cluster: r.segment_name for r in segmentation.name_segments(df).collect()}
    assert names == {0: segmentation.POTENTIAL, 1: segmentation.CHURNED,
                     2: segmentation.LOYAL, 3: segmentation.AT_RISK}
    actions = segmentation.segment_actions(segmentation.name_segments(df)).collect()
    assert len(actions) == 16


def test_pca_signs_and_ratios(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(300, 3)) * np.array([3.0, 1.0, 0.1])
    z = spark.createDataFrame([(f"p{i}", *map(float, r)) for i, r in enumerate(x)],
                              "customer_id string, recency_z double, frequency_z double, "
                              "monetary_z double")
    rows = segmentation.pca_projection(z).collect()
    cov = np.cov(x.T, bias=True)
    vals = np.sort(np.linalg.eigvalsh(cov))[::-1]
    assert math.isclose(rows[0].evr1, vals[0] / vals.sum(), rel_tol=1e-9)
    pc1 = np.array([r.pc1 for r in rows])
    assert math.isclose(np.var(pc1), vals[0], rel_tol=1e-6)


def test_profiles_round_half_cents_up(spark):
    rows = [("a", 10, 1, Decimal("500.56"), 0), ("b", 13, 1, Decimal("516.27"), 0)]
    df = spark.createDataFrame(rows, "customer_id string, recency int, frequency bigint, "
                                     "monetary decimal(20,2), cluster int")
    row = segmentation.cluster_profiles(df).first()
    assert (row.monetary_mean, row.monetary_median, row.monetary_sum) == (508.42, 508.42, 1016.83)
    assert (row.recency_mean, row.recency_median, row.size) == (11.5, 11.5, 2)


def test_map_puts_centres_where_customers_are(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(50, 3)) * np.array([3.0, 1.0, 0.1])
    z = spark.createDataFrame([(f"p{i}", *map(float, r)) for i, r in enumerate(x)],
                              "customer_id string, recency_z double, frequency_z double, monetary_z double")
    # The last centre is nearest to no customer.
    points = {r.point_id: r for r in segmentation.segment_map(z, [x[4], x[7], [99.0, 0.0, 0.0]]).collect()}
    assert len(points) == 53 and points["centre 2"].is_centre and points["p7"].cluster == 1
    for centre, customer in (("centre 0", "p4"), ("centre 1", "p7")):
        assert np.allclose([points[centre].pc1, points[centre].pc2], [points[customer].pc1, points[customer].pc2])
    alone = {r.customer_id: (r.pc1, r.pc2) for r in segmentation.pca_projection(z).collect()}
    assert alone["p9"] == (points["p9"].pc1, points["p9"].pc2)


def _scaled(spark, points):
    return spark.createDataFrame([(f"p{i}", *map(float, x)) for i, x in enumerate(points)],
                                 "customer_id string, recency_z double, frequency_z double, monetary_z double")


def _plain_silhouette(x, label):
    total = 0.0
    groups = [x[label == c] for c in range(label.max() + 1)]
    for point, own in zip(x, label):
        means = [np.sqrt(((g - point) ** 2).sum(axis=1)).sum() / (len(g) - (c == own) or 1) for c, g in enumerate(groups)]
        other = min(m for c, m in enumerate(means) if c != own)
        total += (other - means[own]) / max(other, means[own]) if len(groups[own]) > 1 else 0
    return total / len(x)


def test_fit_does_not_depend_on_partitions(spark):
    rng = np.random.default_rng(5)
    z = _scaled(spark, rng.normal(size=(2000, 3)))
    fits = [segmentation.fit_segments(z.repartition(n), restarts=3, max_iter=20)[1] for n in (4, 70)]
    assert np.array_equal(*fits)


def test_sweep_recommends_the_planted_number(spark):
    rng = np.random.default_rng(6)
    x = np.vstack([rng.normal(scale=0.2, size=(40, 3)) + c for c in ([0, 0, 0], [5, 0, 0], [0, 5, 0])])
    rows = {r.k: r for r in segmentation.sweep_k(_scaled(spark, x), range(2, 6), restarts=3).collect()}
    assert [k for k, r in rows.items() if r.recommended] == [3]
    assert rows[2].inertia > rows[3].inertia > rows[5].inertia
