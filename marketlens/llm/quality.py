"""Quality rules: text statistics and robust multivariate outliers.

Every document gets statistics of its words, symbols and repetitions. Fixed
rules fail documents that are very short or largely repeat themselves. Of the
others, those are rejected whose statistics lie far from what is usual for
their language and source. What is usual comes from the minimum covariance
determinant: the mean and covariance of the most concentrated majority of the
group, so that junk, even in large amounts, does not shift the yardstick. A small
group is measured by its whole language, or by all documents if that is small too.

All steps are column expressions and grouped sums. A source with a third of
all documents is summed within each task first, and no step needs the
documents of one group together.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.text import BLANK, word_list
from marketlens.session import materialize

WINDOW = 5
GROUP = ["lang", "source"]
STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

#: Documents count as having this many more ordinary words, which keeps the
#: ratios of short documents from scattering.
PRIOR_WORDS = 50
USUAL_WORD_LENGTH = 5.5
#: Transformed statistics are whole multiples of 1 / SCALE, so sums are exact.
SCALE = 1000
#: Least standard deviation of each transformed statistic: word length in
#: characters, then symbols, repeated lines and repeated words as square roots
#: of their number per word.
FLOORS = (0.35, 0.08, 0.05, 0.08)
#: Share of a group that its estimate rests on, and the chi-squared quantile
#: of that share for four statistics.
MAJORITY, MAJORITY_QUANTILE = 0.7, 4.878
#: A squared distance that one document in ten million exceeds in normal data.
CUTOFF = 38.2
MIN_GROUP = 20
STEPS = 4


def with_statistics(docs: DataFrame) -> DataFrame:
    """One row per document: the struct ``doc`` of all input columns, ``lang``,
    ``source`` and the five statistics. A null text has no words."""
    text = F.coalesce(F.col("text"), F.lit(""))
    words = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
                        *GROUP, text.alias("text"), word_list(text).alias("words"))
    hashed = words.select(
        "doc", *GROUP,
        F.size("words").cast("bigint").alias("n_words"),
        F.length(F.regexp_replace("text", BLANK, "")).cast("bigint").alias("word_chars"),
        (F.length("text") - F.length(F.regexp_replace("text", r"[#*$%&|<>]+", "")))
        .cast("bigint").alias("n_symbols"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        F.transform("words", lambda word: F.xxhash64(word)).alias("hashes"))
    windows = hashed.select(
        "doc", *GROUP, "n_words", "word_chars", "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        F.transform(
            F.slice("hashes", F.lit(1), F.greatest(F.size("hashes") - (WINDOW - 1), F.lit(0))),
            lambda h, i: F.xxhash64(h, *[F.get("hashes", i + k) for k in range(1, WINDOW)]),
        ).alias("windows"))
    ordered = windows.select(
        "doc", *GROUP, *STATISTICS[:4],
        F.when(F.size("windows") > F.size(F.array_distinct("windows")),
               F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
        .alias("ordered"))
    return ordered.select("doc", *GROUP, *STATISTICS[:4],
                          _covered_words(F.col("ordered")).alias("n_repeat_words"))


def _covered_words(ordered: Column) -> Column:
    """Words within windows that occur twice or more. ``ordered`` holds the
    windows by hash and place, or is null if none occurs twice."""
    def repeated(window: Column, k: Column) -> Column:
        before = F.when(k > 0, F.get(ordered, k - 1)["h"])
        after = F.get(ordered, k + 1)["h"]
        return window["h"].eqNullSafe(before) | window["h"].eqNullSafe(after)

    places = F.sort_array(F.transform(F.filter(ordered, repeated), lambda w: w["i"]))
    covered = F.aggregate(
        places,
        F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).cast("bigint").alias("words")),
        lambda s, i: F.struct(i.alias("last"), (s["words"] + F.least(F.lit(WINDOW), i - s["last"]))
                              .alias("words")),
        lambda s: s["words"])
    return F.coalesce(covered, F.lit(0)).cast("bigint")


def base_failed() -> Column:
    """Fewer than ten words, or over a fifth of them in repeated passages."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def _features() -> list[Column]:
    """The transformed statistics as whole numbers of 1 / SCALE."""
    n = F.col("n_words") + PRIOR_WORDS
    values = [(F.col("word_chars") + PRIOR_WORDS * USUAL_WORD_LENGTH) / n,
              *[F.sqrt(F.col(c) / n) for c in STATISTICS[2:]]]
    return [F.round(v * SCALE).cast("bigint") for v in values]


def _distance(values: list[Column]) -> Column:
    """Squared Mahalanobis distance to the columns ``m0..`` and the Cholesky
    factor ``l00, l10, l11..`` of the group's covariance."""
    solved: list[Column] = []
    for i, value in enumerate(values):
        rest = value - F.col(f"m{i}")
        for j in range(i):
            rest = rest - F.col(f"l{i}{j}") * solved[j]
        solved.append(rest / F.col(f"l{i}{i}"))
    return reduce(lambda a, b: a + b, (s * s for s in solved))


def _factor(fits: DataFrame, keys: list[str], size: int) -> DataFrame:
    """From the count and sums ``n, s0.., p00, p10..``: mean and Cholesky factor
    of the covariance, with the squared floors added to the variances."""
    columns = [*[F.col(k) for k in keys], F.col("n"), *[(F.col(f"s{i}") / F.col("n")).alias(f"m{i}") for i in range(size)]]
    for i in range(size):
        for j in range(i + 1):
            cov = F.col(f"p{i}{j}") / F.col("n") - F.col(f"s{i}") / F.col("n") * (F.col(f"s{j}") / F.col("n"))
            columns.append((cov + (FLOORS[i] * SCALE) ** 2 if i == j else cov).alias(f"c{i}{j}"))
    fits = fits.select(columns)
    for j in range(size):
        square = F.col(f"c{j}{j}")
        for k in range(j):
            square = square - F.col(f"l{j}{k}") * F.col(f"l{j}{k}")
        fits = fits.withColumn(f"l{j}{j}", F.sqrt(F.greatest(square, F.lit(1.0))))
        below = {}
        for i in range(j + 1, size):
            rest = F.col(f"c{i}{j}")
            for k in range(j):
                rest = rest - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
            below[f"l{i}{j}"] = rest / F.col(f"l{j}{j}")
        if below:
            fits = fits.withColumns(below)
    return fits.drop(*[f"c{i}{j}" for i in range(size) for j in range(i + 1)])


def _same_group(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on keys that may be null; the keys come from the left. Wider groups
    than language and source are few, and every task gets them all."""
    if keys != GROUP:
        right = F.broadcast(right)
    if not keys:
        return left.crossJoin(right)
    renamed = right.withColumnsRenamed({k: f"_{k}" for k in keys})
    match = reduce(lambda a, b: a & b, (left[k].eqNullSafe(renamed[f"_{k}"]) for k in keys))
    return left.join(renamed, match, how).drop(*[f"_{k}" for k in keys])


def _concentrate(features: DataFrame, fits: DataFrame, group: list[str], size: int) -> DataFrame:
    """One concentration step: refit each group to the documents nearest to its
    last fit. Sums are taken per step of distance and added up from the centre
    outwards until they hold the majority, in one pass."""
    keys = [*group, "start"]
    values = [F.col(f"f{i}") for i in range(size)]
    near = _same_group(features, fits.drop("n"), group).withColumn(
        "step", F.floor(16 * F.log2(1 + _distance(values))))
    sums = {"n": F.count("*"), **{f"s{i}": F.sum(values[i]) for i in range(size)},
            **{f"p{i}{j}": F.sum(values[i] * values[j]) for i in range(size) for j in range(i + 1)}}
    steps = near.groupBy(*keys, "step").agg(*[v.alias(k) for k, v in sums.items()])
    outward = Window.partitionBy(*keys).orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    everyone = Window.partitionBy(*keys)
    summed = steps.select(*keys, "step", F.sum("n").over(everyone).alias("total"),
                          *[F.sum(k).over(outward).alias(k) for k in sums])
    enough = summed.filter(F.col("n") >= MAJORITY * F.col("total"))
    inner = enough.groupBy(*keys).agg(F.min(F.struct("step", "total", *sums)).alias("best"))
    return inner.select(*keys, "best.*")


def _starts(features: DataFrame, group: list[str], size: int) -> DataFrame:
    """Two first fits per group: medians with quartile ranges, and the plain
    mean with the whole covariance."""
    counts = features.select(*group, F.posexplode(F.array(*[f"f{i}" for i in range(size)])).alias("k", "v")) \
        .groupBy(*group, "k", "v").agg(F.count("*").alias("n"))
    upward = Window.partitionBy(*group, "k").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = counts.withColumns({"upto": F.sum("n").over(upward),
                                 "total": F.sum("n").over(Window.partitionBy(*group, "k"))})
    at = {q: F.min(F.when(F.col("upto") >= q * F.col("total"), F.col("v"))) for q in (0.25, 0.5, 0.75)}
    quartiles = ranked.groupBy(*group, "k").agg(at[0.5].alias("m"), ((at[0.75] - at[0.25]) / 1.349).alias("d"))
    pick = lambda name, i: F.max(F.when(F.col("k") == i, F.col(name)))
    middle = quartiles.groupBy(*group).agg(
        *[pick("m", i).cast("double").alias(f"m{i}") for i in range(size)],
        *[F.greatest(pick("d", i), F.lit(FLOORS[i] * SCALE)).alias(f"l{i}{i}") for i in range(size)],
        *[F.lit(0.0).alias(f"l{i}{j}") for i in range(size) for j in range(i)])
    sums = features.groupBy(*group).agg(
        F.count("*").alias("n"), *[F.sum(f"f{i}").alias(f"s{i}") for i in range(size)],
        *[F.sum(F.col(f"f{i}") * F.col(f"f{j}")).alias(f"p{i}{j}") for i in range(size) for j in range(i + 1)])
    plain = _factor(sums, group, size).drop("n")
    return middle.withColumn("start", F.lit(0)).unionByName(plain.withColumn("start", F.lit(1)))


def _fit(features: DataFrame, group: list[str], least: int) -> DataFrame:
    """The columns of ``group`` and the struct ``best``, for groups of ``least`` documents or more.

    Each group keeps the fit with the smaller determinant of its two starts.
    """
    size = len(FLOORS)
    features = features.select(*group, *[f"f{i}" for i in range(size)])
    fits = _starts(features, group, size)
    for _ in range(STEPS):
        inner = _concentrate(features, fits, group, size)
        fits = _factor(inner, [*group, "start", "total", "step"], size)
    # How far the majority reached, against its reach in normal data.
    reach = (F.pow(F.lit(2.0), (F.col("step") + 1) / 16) - 1) / MAJORITY_QUANTILE
    spread = reduce(lambda a, b: a + b, (F.log(F.col(f"l{i}{i}")) for i in range(size)))
    best = fits.filter(F.col("total") >= least).withColumns(
        {"spread": spread, "limit": CUTOFF * F.greatest(F.lit(1.0), reach)})
    return best.groupBy(*group).agg(F.min(F.struct("spread", "start", *_fit_columns())).alias("best"))


def _fit_columns() -> list[str]:
    size = len(FLOORS)
    return [*[f"m{i}" for i in range(size)], *[f"l{i}{j}" for i in range(size) for j in range(i + 1)], "limit"]


def fit_groups(statistics: DataFrame) -> DataFrame:
    """Robust mean, covariance factor and distance limit per language and source.

    Groups of under ``MIN_GROUP`` documents that pass the fixed rules get those of
    their language, and small languages those of all documents.
    """
    features = statistics.filter(~base_failed()).select(
        *GROUP, *[f.alias(f"f{i}") for i, f in enumerate(_features())])
    groups = features.select(*GROUP).distinct()
    fits = materialize(_same_group(groups, _fit(features, GROUP, MIN_GROUP), GROUP, "left"), "fits")
    for group, least in ((GROUP[:1], MIN_GROUP), ([], 1)):
        if fits.filter("best IS NULL").isEmpty():
            break
        wider = _fit(features, group, least).withColumnRenamed("best", "wider")
        fits = materialize(_same_group(fits, wider, group, "left").select(
            *GROUP, F.coalesce("best", "wider").alias("best")), "fits")
    return fits.select(*GROUP, *[f"best.{c}" for c in _fit_columns()])


def judge(statistics: DataFrame, fits: DataFrame) -> DataFrame:
    """Add ``base_failed``, ``distance`` (squared; null without a fit) and ``kept``.

    Only a group in which all documents fail the fixed rules has no fit.
    """
    judged = _same_group(statistics, fits, GROUP, "left").withColumns(
        {"base_failed": base_failed(), "distance": _distance(_features())})
    # One comparison: a separate condition on the statistics would move down to
    # the scan in a filter, and work out the list of windows for each of its items.
    reached = F.when(F.col("base_failed"), float("inf")).otherwise(F.coalesce("distance", F.lit(0.0)))
    kept = reached <= F.coalesce("limit", F.lit(1e300))
    return judged.withColumn("kept", kept).select(*statistics.columns, "base_failed", "distance", "kept")


def quality_report(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, its statistics, ``base_failed``,
    ``distance`` and ``kept``.

    Null texts have no words and fail; null languages and sources form groups
    of their own; repeated rows are judged alike. The statistics are written
    once, since the estimates read them several times.
    """
    statistics = materialize(with_statistics(docs).select("doc.doc_id", *GROUP, *STATISTICS), "statistics")
    return judge(statistics, fit_groups(statistics)).select(
        "doc_id", *STATISTICS, "base_failed", "kept", "distance")


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their columns unchanged."""
    statistics = with_statistics(docs)
    fits = materialize(fit_groups(materialize(statistics.select(*GROUP, *STATISTICS), "statistics")), "fits")
    return judge(statistics, fits).filter("kept").select("doc.*")
