"""Customer segmentation: RFM features, outlier fences, scaling, k-means,
cluster quality, segment names, projections and segment reports.

Recency, frequency and monetary value are computed per delivered buyer;
outliers are removed with interquartile-range fences (exact interpolated
quartiles by distributed selection); features are standardised with the
population deviation; clusters come from best-of-n k-means; clusters are
numbered by their centres so results do not depend on run order.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Sequence
from dataclasses import dataclass
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions import floor_days, local_time, mean_amount, percent
from marketlens.operators import exact_quantiles, grouped_quantiles
from marketlens.plans import kmeans
from marketlens.plans.reports import DELIVERED
from marketlens.plans.warehouse import Warehouse

FEATURES = ("recency", "frequency", "monetary")
SCALED = ("recency_z", "frequency_z", "monetary_z")
# Cluster numbering: ascending centre monetary, then recency, then frequency.
CENTRE_ORDER = (2, 0, 1)

# Segment names given by the naming rule.
VIP = "VIP Champions"
AT_RISK = "High Spenders (At Risk)"
LOYAL = "Loyal Customers"
CHURNED = "Lost/Churned"
POTENTIAL = "Potential Loyalists"

# What to do with each segment, from what the other jobs store about its customers.
PLAYBOOK: dict[str, tuple[str, str, str, str]] = {
    VIP: ("Mail each customer the top row of their stored recommendations",
          "Check the constraint report first when one of their orders is missing a payment",
          "Watch the segment's share of revenue in the segment report every month",
          "Compare their sellers' delivery times with the delivery report"),
    AT_RISK: ("List those whose last order arrived late and answer them one by one",
              "Mail recommendations from the association rules of their last basket",
              "Read the reviews they left with one or two stars",
              "Score them again after the next load to see who came back"),
    LOYAL: ("Show them similar products to the one they bought last",
            "Put the strongest association rules of their categories on their start page",
            "Track how many of them move to a higher segment at the next fit",
            "Keep them out of discount tests as the group to compare with"),
    CHURNED: ("Mail the popular products list once, then stop",
              "Look up the delivery and review reports for the month of their last order",
              "Leave them out of the data the recommendations are fitted to",
              "Count how many order again within a quarter"),
    POTENTIAL: ("Show the popular products of the category they bought in",
                "Find their next likely product in the association rules",
                "Match their clicks with their purchases to see where they stop",
                "Score them again after every load"),
}
GENERIC_ACTIONS = ("Show the popular products list",
                   "Read the segment's row in the segment report",
                   "Score its customers with the stored model after the next load",
                   "Give the segment a name and actions of its own")


def customer_orders(wh: Warehouse) -> DataFrame:
    """One row per delivered order with lines: buyer, location, time and value."""
    orders = wh.fact_orders.where(F.col("order_status") == DELIVERED).select(
        "order_id", "customer_id", "order_purchase_timestamp")
    customers = wh.dim_customers.select("customer_id", "customer_state", "customer_city",
                                        "customer_unique_id")
    values = wh.fact_order_items.groupBy("order_id").agg(F.sum("price").alias("order_value"))
    return (orders.join(values, "order_id").join(customers, "customer_id")
            .select("customer_id", "customer_state", "customer_city", "order_id",
                    "order_purchase_timestamp",
                    F.col("order_value").cast("decimal(20,2)").alias("order_value"),
                    "customer_unique_id"))


def _newest_first(ts: Column, order_id: Column) -> Column:
    """A key whose minimum is the newest order (NULL times last, then order id)."""
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00")
                              .cast("timestamp_ntz"), ts)
    return F.struct(ts.isNull().alias("late"), (-micros).alias("age"), order_id.alias("id"))


def rfm(orders: DataFrame, identity: str = "customer_id",
        as_of: dt.datetime | None = None) -> DataFrame:
    """Recency, frequency and monetary value per buyer, with location.

    ``as_of`` defaults to the latest purchase time plus one day (a scalar
    subquery). Location is the first non-null value, newest order first.
    """
    ts = F.col("order_purchase_timestamp")
    if as_of is None:
        ref = orders.agg(F.max(ts) + F.expr("INTERVAL 1 DAY")).scalar()
    else:
        ref = local_time(as_of)
    key = _newest_first(ts, F.col("order_id"))
    agg = orders.groupBy(F.col(identity).alias("customer_id")).agg(
        F.max(ts).alias("last"),
        F.count_distinct("order_id").alias("frequency"),
        F.sum("order_value").alias("monetary"),
        F.min_by("customer_state", F.when(F.col("customer_state").isNotNull(), key))
        .alias("customer_state"),
        F.min_by("customer_city", F.when(F.col("customer_city").isNotNull(), key))
        .alias("customer_city"))
    return agg.select("customer_id", floor_days(F.col("last"), ref).alias("recency"),
                      "frequency", F.col("monetary").cast("decimal(20,2)").alias("monetary"),
                      "customer_state", "customer_city")


def _fence(df: DataFrame, column: str, multiplier: float) -> DataFrame:
    q = exact_quantiles(df, column, [0.25, 0.75])
    q1, q3 = q[0.25], q[0.75]
    if q1 is None:
        return df.where(F.lit(False))
    iqr = q3 - q1
    m = type(iqr)(str(multiplier)) if not isinstance(iqr, float) else multiplier
    low, high = q1 - m * iqr, q3 + m * iqr
    return df.where(F.col(column).between(F.lit(low), F.lit(high)))


def rfm_outlier_filter(r: DataFrame, monetary_multiplier: float = 2.0,
                       recency_multiplier: float = 1.5) -> DataFrame:
    """Keep rows inside the monetary fences, then inside the recency fences
    recomputed over the survivors (inclusive bounds; NULL recency removed)."""
    step1 = _fence(r, "monetary", monetary_multiplier)
    return _fence(step1, "recency", recency_multiplier)


def standardize_features(clean: DataFrame, features: Sequence[str] = FEATURES,
                         ) -> tuple[DataFrame, dict[str, tuple[float, float]]]:
    """z = (x - mean) / population std per feature; a constant feature gives 0.

    Returns the scaled rows and the (mean, std) of each feature.
    """
    stats_row = clean.agg(*[e for f in features for e in (
        F.avg(F.col(f).cast("double")).alias(f"{f}_mean"),
        F.stddev_pop(F.col(f).cast("double")).alias(f"{f}_std"))]).first()
    stats = {f: (stats_row[f"{f}_mean"], stats_row[f"{f}_std"]) for f in features}
    return scale(clean, stats), stats


def scale(df: DataFrame, stats: dict[str, tuple[float, float]]) -> DataFrame:
    """Apply stored scaler statistics."""
    cols = []
    for f, (mean, std) in stats.items():
        z = ((F.col(f).cast("double") - F.lit(mean)) / F.lit(std)) if std else F.lit(0.0)
        cols.append(z.cast("double").alias(f"{f}_z"))
    return df.select("customer_id", *cols)


def fit_segments(z: DataFrame, k: int = 4, restarts: int = 20, max_iter: int = 300,
                 seed: int = 42) -> tuple[DataFrame, np.ndarray]:
    """Best-of-``restarts`` k-means on scaled features; clusters numbered by
    ascending centre (monetary_z, recency_z, frequency_z)."""
    fit = kmeans.fit_kmeans(z, SCALED, [k], restarts, max_iter, seed)[k]
    centres = kmeans.order_centres(fit.centres, CENTRE_ORDER)
    return kmeans.label_points(z, "customer_id", SCALED, centres), centres


def score_segments(z: DataFrame, centres: Sequence[Sequence[float]]) -> DataFrame:
    """Nearest stored centre (recency_z, frequency_z, monetary_z) per customer."""
    return kmeans.label_points(z, "customer_id", SCALED, np.array(centres, dtype=float))


@dataclass(frozen=True)
class ClusterQuality:
    inertia: float
    silhouette: float | None
    davies_bouldin: float | None


def quality_scores(z: DataFrame, labels: DataFrame, tolerance: float = kmeans.TOLERANCE) -> ClusterQuality:
    """Inertia, silhouette (at most ``tolerance`` off) and Davies-Bouldin index;
    centres are cluster means."""
    labelled = z.join(labels.select("customer_id", "cluster"), "customer_id")
    means = kmeans.cluster_means(labelled, SCALED)
    inertia, spread = kmeans.inertia_and_spread(labelled, SCALED, means)
    sil = kmeans.silhouette(labelled, SCALED, tolerance)
    return ClusterQuality(inertia, sil, kmeans.davies_bouldin(means, spread))


def cluster_quality(z: DataFrame, labels: DataFrame, tolerance: float = kmeans.TOLERANCE) -> DataFrame:
    q = quality_scores(z, labels, tolerance)
    return z.sparkSession.createDataFrame(
        [(q.inertia, q.silhouette, q.davies_bouldin)],
        "inertia double, silhouette double, davies_bouldin double")


def sweep_k(z: DataFrame, ks: Sequence[int] = range(2, 11), restarts: int = 10,
            max_iter: int = 300, seed: int = 42) -> DataFrame:
    """Inertia, silhouette and Davies-Bouldin for each k; the best silhouette
    is marked as recommended. All k are fitted in one batched loop."""
    fits = kmeans.fit_kmeans(z, SCALED, list(ks), restarts, max_iter, seed)
    rows = []
    for k in ks:
        centres = kmeans.order_centres(fits[k].centres, CENTRE_ORDER)
        labels = kmeans.label_points(z, "customer_id", SCALED, centres)
        q = quality_scores(z, labels)
        rows.append((k, q.inertia, q.silhouette, q.davies_bouldin))
    best = max((r for r in rows if r[2] is not None), key=lambda r: (r[2], -r[0]),
               default=None)
    out = [(*r, best is not None and r[0] == best[0]) for r in rows]
    return z.sparkSession.createDataFrame(
        out, "k int, inertia double, silhouette double, davies_bouldin double, "
             "recommended boolean")


def cluster_sizes(labels: DataFrame) -> DataFrame:
    """Customers and percent per cluster."""
    total = labels.agg(F.count(F.lit(1))).scalar()
    agg = labels.groupBy("cluster").agg(F.count(F.lit(1)).alias("customers"))
    return agg.select("cluster", "customers",
                      percent(F.col("customers"), total).alias("percent")).orderBy("cluster")


def _cents(value: Decimal | None) -> float | None:
    return None if value is None else float(value.quantize(Decimal("0.01"), ROUND_HALF_UP))


def cluster_profiles(labelled: DataFrame, by: str = "cluster") -> DataFrame:
    """Mean and median of each feature, total monetary and size per group,
    rounded half up to two places (original units). All figures stay decimals
    until then, since a double holds no half cents."""
    exact = labelled.select(by, *[F.col(f).cast("decimal(20,2)").alias(f) for f in FEATURES])
    rows = exact.groupBy(by).agg(
        *[mean_amount(f).alias(f"{f}_mean") for f in FEATURES],
        F.sum("monetary").alias("monetary_sum"), F.count(F.lit(1)).alias("size")).collect()
    medians = {f: grouped_quantiles(exact, by, f, [0.5]) for f in FEATURES}
    spark = labelled.sparkSession
    out = []
    for r in rows:
        g = r[by]
        figures = [v for f in FEATURES for v in (r[f"{f}_mean"], medians[f].get(g, {}).get(0.5))]
        out.append((g, *map(_cents, [*figures, r["monetary_sum"]]), r["size"]))
    key_type = "int" if by == "cluster" else "string"
    return spark.createDataFrame(out, f"{by} {key_type}, " + ", ".join(
        f"{f}_mean double, {f}_median double" for f in FEATURES)
        + ", monetary_sum double, size bigint").orderBy(by)


def segment_rule(m: Column, r: Column, m50: float, m75: float, r50: float, r75: float,
                 ) -> Column:
    """The naming rule: the first matching condition wins."""
    return (F.when((m > m75) & (r < r50), VIP).when(m > m75, AT_RISK).when(m > m50, LOYAL)
            .when(r > r75, CHURNED).otherwise(POTENTIAL))


def name_segments(labelled: DataFrame) -> DataFrame:
    """A segment name per cluster from its mean spend and recency against
    quantiles of all labelled customers."""
    mq = exact_quantiles(labelled.select(F.col("monetary").cast("double").alias("m")), "m",
                         [0.5, 0.75])
    rq = exact_quantiles(labelled.select(F.col("recency").cast("double").alias("r")), "r",
                         [0.5, 0.75])
    means = labelled.groupBy("cluster").agg(
        F.avg(F.col("monetary").cast("double")).alias("avg_monetary"),
        F.avg(F.col("recency").cast("double")).alias("avg_recency"))
    name = segment_rule(F.col("avg_monetary"), F.col("avg_recency"), mq[0.5], mq[0.75],
                        rq[0.5], rq[0.75])
    return means.select("cluster", "avg_monetary", "avg_recency",
                        name.alias("segment_name")).orderBy("cluster")


def named_customers(labelled: DataFrame) -> DataFrame:
    """Labelled customers with their cluster's segment name (a k-row lookup)."""
    names = name_segments(labelled).select("cluster", "segment_name")
    return labelled.join(F.broadcast(names), "cluster")


@dataclass(frozen=True)
class Projection:
    """Axes through the mean of the customers, with the share of the variance that
    each of them explains."""

    features: tuple[str, ...]
    mean: tuple[float, ...]
    axes: np.ndarray
    explained: tuple[float | None, ...]

    def columns(self) -> list[Column]:
        """A row's place on the first two axes."""
        return [sum((F.col(f) - F.lit(m)) * F.lit(float(self.axes[i, j]))
                    for i, (f, m) in enumerate(zip(self.features, self.mean))).alias(f"pc{j + 1}") for j in range(2)]


def fit_projection(z: DataFrame, features: Sequence[str] = SCALED) -> Projection | None:
    """The principal components of scaled customers; none without customers.

    The covariance matrix is one aggregate (3 x 3); its eigen-decomposition
    happens on the driver. The largest entry of an axis is positive, the first one
    of several that are equally large.
    """
    feats = list(features)
    row = z.agg(F.count(F.lit(1)).alias("n"), *[F.avg(f).alias(f"m_{f}") for f in feats],
                *[F.covar_pop(a, b).alias(f"c_{i}_{j}") for i, a in enumerate(feats)
                  for j, b in enumerate(feats) if j >= i]).first()
    if not row["n"]:
        return None
    d = len(feats)
    cov = np.zeros((d, d))
    for i in range(d):
        for j in range(i, d):
            cov[i, j] = cov[j, i] = row[f"c_{i}_{j}"] or 0.0
    values, vectors = np.linalg.eigh(cov)
    order = np.argsort(values)[::-1]
    values, vectors = values[order], vectors[:, order]
    for j in range(d):
        size = np.abs(vectors[:, j])
        if vectors[np.argmax(size >= size.max() - 1e-6), j] < 0:
            vectors[:, j] *= -1
    total = float(values.sum())
    return Projection(tuple(feats), tuple(row[f"m_{f}"] for f in feats), vectors,
                      tuple(float(v) / total if total > 0 else None for v in values))


def pca_projection(z: DataFrame, features: Sequence[str] = SCALED) -> DataFrame:
    """Customers on their first two principal components, with explained variance."""
    found = fit_projection(z, features)
    schema = "customer_id string, pc1 double, pc2 double, evr1 double, evr2 double"
    if found is None:
        return z.sparkSession.createDataFrame([], schema)
    return z.select("customer_id", *found.columns(), *[
        F.lit(found.explained[j]).cast("double").alias(f"evr{j + 1}") for j in range(2)])


def segment_map(z: DataFrame, centres: Sequence[Sequence[float]]) -> DataFrame:
    """Customers and cluster centres on the same two principal components, which
    are those of the customers alone.

    One row per point: ``point_id`` is the customer or "centre <cluster>". A centre
    that no customer is nearest to is on the map too.
    """
    found = fit_projection(z)
    if found is None:
        return z.sparkSession.createDataFrame([], "point_id string, is_centre boolean, cluster int, pc1 double, pc2 double")
    cluster, _ = kmeans.nearest(SCALED, np.array(centres, dtype=float))
    customers = z.select(F.col("customer_id").alias("point_id"), F.lit(False).alias("is_centre"),
                         cluster.alias("cluster"), *found.columns())
    rows = [(f"centre {k}", True, k, *map(float, c)) for k, c in enumerate(centres)]
    places = z.sparkSession.createDataFrame(rows, "point_id string, is_centre boolean, cluster int, " + ", ".join(
        f"{f} double" for f in SCALED)).select("point_id", "is_centre", "cluster", *found.columns())
    return customers.unionByName(places)


def segment_revenue(named: DataFrame) -> DataFrame:
    """Customers, percent of customers and revenue per segment name."""
    total = named.agg(F.count(F.lit(1))).scalar()
    agg = named.groupBy("segment_name").agg(F.count(F.lit(1)).alias("customers"),
                                            F.sum("monetary").alias("revenue"))
    return agg.select("segment_name", "customers",
                      percent(F.col("customers"), total).alias("percent"),
                      F.col("revenue").cast("decimal(20,2)").alias("revenue")).orderBy(
        F.col("revenue").desc(), "segment_name")


def segment_report(named: DataFrame, orders: DataFrame) -> DataFrame:
    """Per cluster: name, size and share, mean features, revenue and share,
    with overall customers, revenue and purchase date range."""
    total_customers = named.agg(F.count(F.lit(1))).scalar()
    total_revenue = named.agg(F.sum("monetary")).scalar()
    first = orders.agg(F.min("order_purchase_timestamp")).scalar()
    last = orders.agg(F.max("order_purchase_timestamp")).scalar()
    agg = named.groupBy("cluster", "segment_name").agg(
        F.count(F.lit(1)).alias("customers"),
        *[F.avg(F.col(f).cast("double")).alias(f"avg_{f}") for f in FEATURES],
        F.sum("monetary").alias("revenue"))
    return agg.select(
        "cluster", "segment_name", "customers",
        percent(F.col("customers"), total_customers).alias("customer_share"),
        "avg_recency", "avg_frequency", "avg_monetary",
        F.col("revenue").cast("decimal(20,2)").alias("revenue"),
        percent(F.col("revenue"), total_revenue).alias("revenue_share"),
        total_customers.alias("total_customers"),
        total_revenue.cast("decimal(20,2)").alias("total_revenue"),
        first.alias("first_purchase"), last.alias("last_purchase")).orderBy("cluster")


def segment_actions(names: DataFrame) -> DataFrame:
    """Four marketing actions for each present segment name (generic ones for
    a name the playbook does not know)."""
    playbook = F.create_map(*[e for name, acts in PLAYBOOK.items()
                              for e in (F.lit(name), F.array(*[F.lit(a) for a in acts]))])
    generic = F.array(*[F.lit(a) for a in GENERIC_ACTIONS])
    present = names.select("segment_name").distinct()
    actions = F.coalesce(F.element_at(playbook, F.col("segment_name")), generic)
    return (present.select("segment_name", F.posexplode(actions).alias("pos", "action"))
            .select("segment_name", (F.col("pos") + 1).cast("int").alias("action_rank"),
                    "action").orderBy("segment_name", "action_rank"))


def segment_overview(named: DataFrame, segments: Sequence[str] | None = None) -> DataFrame:
    """Customers, segment count and mean and total spend over chosen segments."""
    chosen = named if segments is None else named.where(
        F.col("segment_name").isin(list(segments)))
    agg = chosen.agg(F.count(F.lit(1)).alias("customers"),
                     F.count_distinct("segment_name").alias("segments"),
                     F.avg(F.col("monetary").cast("double")).alias("avg_monetary"),
                     F.sum("monetary").alias("total"))
    return agg.select("customers", "segments", "avg_monetary",
                      F.coalesce(F.col("total"), F.lit(0)).cast("decimal(20,2)")
                      .alias("total_monetary"))


HISTOGRAM_BINS = {"recency": 50, "frequency": 30, "monetary": 50}


def rfm_histograms(r: DataFrame, bins: dict[str, int] | None = None) -> DataFrame:
    """Equal-width histograms; the last bin holds the maximum, and a constant
    feature spans [value - 0.5, value + 0.5]. Empty bins are included."""
    bins = bins or HISTOGRAM_BINS
    parts = []
    for f, b in bins.items():
        x = r.select(F.col(f).cast("double").alias("x")).where(F.col("x").isNotNull())
        stats = x.agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
        lo0, hi0 = F.col("lo"), F.col("hi")
        lo = F.when(lo0 == hi0, lo0 - 0.5).otherwise(lo0)
        hi = F.when(lo0 == hi0, hi0 + 0.5).otherwise(hi0)
        edges = stats.select(lo.alias("lo"), ((hi - lo) / b).alias("w"))
        lo_s, w_s = edges.select("lo").scalar(), edges.select("w").scalar()
        raw_bin = F.floor((F.col("x") - lo_s) / w_s).cast("int")
        low_edge = lo_s + raw_bin * w_s
        adjusted = (F.when(F.col("x") < low_edge, raw_bin - 1)
                    .when((F.col("x") >= low_edge + w_s) & (raw_bin < b - 1), raw_bin + 1)
                    .otherwise(raw_bin))
        clamped = F.least(F.greatest(adjusted, F.lit(0)), F.lit(b - 1))
        counts = x.groupBy(clamped.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
        grid = edges.select(F.explode(F.sequence(F.lit(0), F.lit(b - 1))).alias("bin"), "lo",
                            "w")
        parts.append(grid.join(counts, "bin", "left").select(
            F.lit(f).alias("feature"), "bin",
            (F.col("lo") + F.col("bin") * F.col("w")).alias("low"),
            (F.col("lo") + (F.col("bin") + 1) * F.col("w")).alias("high"),
            F.coalesce("n", F.lit(0)).cast("long").alias("n")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("feature", "bin")


def rfm_correlation(r: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Pearson correlation of each ordered feature pair; NULL when a feature
    is constant over the rows where both are present."""
    feats = list(features)
    exprs = []
    for i, a in enumerate(feats):
        for j, b in enumerate(feats):
            if j < i:
                continue
            both = F.col(a).isNotNull() & F.col(b).isNotNull()
            xa = F.when(both, F.col(a).cast("double"))
            xb = F.when(both, F.col(b).cast("double"))
            exprs += [F.covar_samp(xa, xb).alias(f"cov_{i}_{j}"),
                      F.stddev_samp(xa).alias(f"sa_{i}_{j}"),
                      F.stddev_samp(xb).alias(f"sb_{i}_{j}")]
    row = r.agg(*exprs).first()
    out = []
    for i, a in enumerate(feats):
        for j, b in enumerate(feats):
            lo, hi = min(i, j), max(i, j)
            cov, sa, sb = row[f"cov_{lo}_{hi}"], row[f"sa_{lo}_{hi}"], row[f"sb_{lo}_{hi}"]
            if not sa or not sb:
                value = None
            elif i == j:
                value = 1.0
            else:
                value = max(-1.0, min(1.0, cov / (sa * sb)))
            out.append((a, b, value))
    return r.sparkSession.createDataFrame(out, "a string, b string, r double")


@dataclass(frozen=True)
class SegmentationModel:
    """What scoring new customers needs, plus the fit's quality scores."""

    centres: np.ndarray
    stats: dict[str, tuple[float, float]]
    names: dict[int, str]
    k: int
    silhouette: float | None
    davies_bouldin: float | None
    features: tuple[str, ...] = FEATURES

    def to_json(self) -> str:
        return json.dumps({
            "centres": self.centres.tolist(), "stats": self.stats,
            "names": {str(k): v for k, v in self.names.items()}, "k": self.k,
            "silhouette": self.silhouette, "davies_bouldin": self.davies_bouldin,
            "features": list(self.features)})

    @staticmethod
    def from_json(text: str) -> SegmentationModel:
        d = json.loads(text)
        return SegmentationModel(np.array(d["centres"], dtype=float),
                                 {k: tuple(v) for k, v in d["stats"].items()},
                                 {int(k): v for k, v in d["names"].items()}, d["k"],
                                 d["silhouette"], d["davies_bouldin"], tuple(d["features"]))

    def label(self, clean: DataFrame) -> DataFrame:
        """Cluster and segment name of RFM rows under this model."""
        z = scale(clean, self.stats)
        labels = score_segments(z, self.centres)
        names = F.create_map(*[e for c, n in self.names.items()
                               for e in (F.lit(c), F.lit(n))])
        return (clean.join(labels.select("customer_id", "cluster"), "customer_id")
                .withColumn("segment_name", F.element_at(names, F.col("cluster"))))


def save_model(spark: SparkSession, model: SegmentationModel, path: str) -> None:
    """Write the model as a one-row JSON table."""
    spark.createDataFrame([(model.to_json(),)], "model string").coalesce(1).write.mode(
        "errorifexists").json(path)


def load_model(spark: SparkSession, path: str) -> SegmentationModel:
    text = spark.read.schema(T.StructType([T.StructField("model", T.StringType())])).json(
        path).first()["model"]
    return SegmentationModel.from_json(text)


SEGMENT_COLUMNS = ("customer_id", "recency", "frequency", "monetary", "customer_state",
                   "customer_city", "cluster", "segment_name")


def segment_customers(clean: DataFrame, k: int = 4, restarts: int = 20,
                      max_iter: int = 300, seed: int = 42,
                      ) -> tuple[DataFrame, SegmentationModel]:
    """Scale, cluster and name cleaned RFM rows; returns segments and the model."""
    z, stats = standardize_features(clean)
    labels, centres = fit_segments(z, k, restarts, max_iter, seed)
    labelled = clean.join(labels.select("customer_id", "cluster"), "customer_id")
    names_df = name_segments(labelled)
    names = {r["cluster"]: r["segment_name"] for r in names_df.collect()}
    q = quality_scores(z, labels)
    model = SegmentationModel(centres, stats, names, k, q.silhouette, q.davies_bouldin)
    name_map = F.create_map(*[e for c, n in names.items() for e in (F.lit(c), F.lit(n))])
    segments = labelled.withColumn("segment_name", F.element_at(name_map, F.col("cluster")))
    return segments.select(*SEGMENT_COLUMNS), model
