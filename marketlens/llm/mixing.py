"""Mix the sources of a corpus to target weights by systematic sampling.

Each source gets a target number of words from its weight. Every document of
the source is then expected to appear target / source size times. Documents
are lined up by size, their expected copies are summed up from the first to
the last, one random offset is added, and a document appears once for each
whole number that the sum crosses at its place. Large and small documents are
thus taken in proportion, and the words taken miss the target by no more than
about the largest document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.text import word_count
from marketlens.session import materialize

CYCLE = (3, 1, 2)
#: Documents of like size in one source are split over this many runs, so that
#: no task has to line up a whole source.
RUNS = 256


def cycle_weights(sizes: DataFrame) -> DataFrame:
    """``source`` and ``weight``: the weights of ``CYCLE`` over and over, to the
    sources in the order of their code points, a null source last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weights = F.array(*[F.lit(w) for w in CYCLE])
    return sizes.select("source").distinct().select("source", F.get(weights, place % len(CYCLE)).alias("weight"))


def source_targets(sizes: DataFrame, weights: DataFrame, share: float, most: float) -> DataFrame:
    """``source``, ``source_size``, ``target`` and ``rate``, one row per source.

    ``share`` times the size of the corpus is dealt out by weight. A target
    stops at ``most`` times the source's size, and what is left over goes to
    the others by weight. With the sources in the order of their limit per
    weight, the share per weight that uses up the budget is the largest one
    found by taking the first k sources as full, for any k.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    given = weights.withColumnRenamed("source", "_source")
    known = totals.join(given, totals["source"].eqNullSafe(given["_source"])).drop("_source") \
        .withColumn("cap", most * F.col("source_size"))
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everyone = Window.partitionBy()
    rest = share * F.sum("source_size").over(everyone) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    levels = known.withColumn("level", rest / open_weight)
    target = F.least(F.col("cap"), F.col("weight") * F.max("level").over(everyone))
    return levels.withColumn("target", target).select(
        "source", "source_size", "target",
        F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0).alias("rate"))


def with_copies(rows: DataFrame, sizes: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """Add the source's figures and ``copies`` to rows with ``source``, ``size``
    and ``id``; ``sizes`` holds these three columns of the same rows.

    Rows are lined up by size class, then by a hash of the id, then by size.
    Counts per run give each run its first place, so only the rows of one run
    are sorted together, and the rows themselves move once.
    """
    keys = ["key", "class", "run"]

    def placed(df: DataFrame) -> DataFrame:
        return df.withColumns({"key": F.coalesce(F.concat(F.lit("="), "source"), F.lit("")),
                               "class": F.floor(8 * F.log2(F.col("size") + 1)),
                               "run": F.pmod(F.xxhash64("id", "size"), F.lit(RUNS))})

    line = Window.partitionBy("key").orderBy("class", "run").rowsBetween(Window.unboundedPreceding, -1)
    runs = placed(sizes).groupBy(*keys, "source").agg(F.count("*").alias("n")) \
        .withColumn("before", F.coalesce(F.sum("n").over(line), F.lit(0)))
    figures = runs.join(targets.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s"))) \
        .drop("_s", "n", "source")
    numbered = placed(rows).withColumn("place", F.row_number().over(Window.partitionBy(*keys).orderBy("size", "id")))
    offset = F.pmod(F.xxhash64(F.lit(seed), "key"), F.lit(1 << 30)) / float(1 << 30)
    crossed = lambda place: F.floor(F.col("rate") * place + offset)
    upto = F.col("before") + F.col("place")
    return numbered.join(figures, keys).withColumn("copies", crossed(upto) - crossed(upto - 1)) \
        .drop(*keys, "place", "before", "rate")


def mix_report(docs: DataFrame, share: float = 1.5, most: float = 2.0, seed: int = 17) -> DataFrame:
    """What the mix takes of each document: ``doc_id``, its ``size`` in words,
    ``source_size`` and ``target`` of its source, ``taken`` (words with repeats)
    and ``copies``.

    A null text has size 0; a null source is a source. Repeated rows are rows
    of their own. The same input and seed give the same result.
    """
    sizes = materialize(docs.select(F.col("doc_id").alias("id"), "source", word_count(F.col("text")).alias("size")),
                        "sizes")
    targets = source_targets(sizes, cycle_weights(sizes), share, most)
    return with_copies(sizes, sizes, targets, seed).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target",
        (F.col("size") * F.col("copies")).alias("taken"), "copies")


def mix(docs: DataFrame, share: float = 1.5, most: float = 2.0, seed: int = 17) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it, with its
    columns unchanged."""
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.col("doc_id").alias("id"),
                       "source", word_count(F.col("text")).alias("size"))
    sizes = materialize(rows.drop("doc"), "sizes")
    targets = source_targets(sizes, cycle_weights(sizes), share, most)
    return with_copies(rows, sizes, targets, seed).filter("copies > 0") \
        .select("doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*")
