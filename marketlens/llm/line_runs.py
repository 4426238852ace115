"""Removal of lines that many documents share, with counts kept in sorted runs.

Documents arrive in batches. The store keeps, for every line seen, in how many
documents it was. It holds these counts in runs: tables in buckets by line hash
and sorted within them. A level has one run at most; a second one is merged with
it into the next level, so that n batches leave about log2(n) runs.

A new batch is merged against the runs first: lines already known to be common
need no more counting and are left out. The rest of its counts become a run. Equal
buckets meet without moving the stored runs; only the batch is shuffled.

A line's key is the line without blanks at its ends and with A-Z in lower case. Runs
hold two 64-bit hashes of it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.text import slices
from marketlens.session import delete_at_exit, new_work_path

BLANKS = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
HASH = ["line_1", "line_2"]
TEXT = ["text_1", "text_2"]


def hashes(value: Column, names: list[str]) -> list[Column]:
    """Two independent hashes of a string."""
    return [F.xxhash64(value).alias(names[0]), F.xxhash64(F.lit(1), value).alias(names[1])]


def lines(text: Column) -> Column:
    """The lines of a text; a null or empty text has one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def line_key(line: Column) -> Column:
    """What equal lines have in common."""
    bare = F.btrim(line, F.lit(BLANKS))
    # Lower case is the same thing as long as there is only ASCII, and much faster.
    return F.when(F.octet_length(bare) == F.length(bare), F.lower(bare)).otherwise(F.translate(bare, UPPER, LOWER))


class LineRuns:
    """Counts of the documents that hold a line, over all batches added."""

    def __init__(self, spark: SparkSession, common: int, buckets: int | None = None):
        self.spark, self.common = spark, common
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: dict[int, DataFrame] = {}

    def add(self, docs: DataFrame) -> None:
        """Count the lines of a batch (column ``text``). Each row is a document."""
        keys = docs.select(F.explode(F.array_distinct(F.transform(lines(F.col("text")), line_key))).alias("key"))
        counts = keys.filter("key <> ''").select(*hashes(F.col("key"), HASH)).groupBy(HASH).agg(F.count("*").alias("n"))
        for run in self.levels.values():
            counts = counts.join(run.filter(F.col("n") >= self.common), HASH, "left_anti")
        run, level = self._write(counts), 0
        while level in self.levels:
            run, level = self._write(_merge(run, self.levels.pop(level))), level + 1
        self.levels[level] = run

    def common_lines(self) -> DataFrame:
        """Hashes of the lines in at least ``common`` documents."""
        return reduce(_merge, self.levels.values()).filter(F.col("n") >= self.common).select(HASH)

    def _write(self, counts: DataFrame) -> DataFrame:
        path = new_work_path(self.spark, "lines")
        name = path.rpartition("/")[2].replace("-", "_")
        counts.repartition(self.buckets, *HASH).write.option("path", path).bucketBy(self.buckets, *HASH).sortBy(*HASH).saveAsTable(name)
        delete_at_exit(self.spark, path)
        return self.spark.table(name)


def _merge(run: DataFrame, other: DataFrame) -> DataFrame:
    """Counts of both runs. Each has a line once, so a merge join of equal buckets
    is enough, and neither run is shuffled."""
    more = other.withColumnRenamed("n", "more")
    return run.join(more, HASH, "full").select(*HASH, (F.coalesce("n", F.lit(0)) + F.coalesce("more", F.lit(0))).alias("n"))


def _without_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, ["text"]):
            kept, sizes = [], []
            for text, dropped in zip(part.column("text").to_pylist(), part.column("dropped").to_pylist()):
                own = (text or "").split("\n")
                sizes.append(len(own))
                if dropped:
                    gone = set(dropped)
                    own = [line for k, line in enumerate(own) if k not in gone]
                kept.append("\n".join(own))
            rest = [part.column(name) for name in part.schema.names if name not in ("text", "dropped")]
            yield pa.RecordBatch.from_arrays(
                [*rest, pa.array(kept, pa.string()), pa.array(sizes, pa.int64()),
                 pa.array([len(d or ()) for d in part.column("dropped").to_pylist()], pa.int64())],
                [*(n for n in part.schema.names if n not in ("text", "dropped")), "text", "n_lines", "n_dropped"])


def drop_common_lines(batches: Iterable[DataFrame], docs: DataFrame, common: int = 10) -> DataFrame:
    """``doc_id``, the ``text`` without lines that are in at least ``common`` documents
    of all batches, ``n_lines`` (before) and ``n_dropped``.

    Blank lines always stay. A null text becomes an empty one, of one line. Repeated
    rows are documents of their own. The result doesn't depend on how documents are
    dealt to batches, which together have to hold what ``docs`` does.
    """
    runs = LineRuns(docs.sparkSession, common)
    for batch in batches:
        runs.add(batch)
    own = docs.select("doc_id", "text", *hashes(F.coalesce("text", F.lit("")), TEXT))
    places = own.select(*TEXT, F.posexplode(lines(F.col("text"))).alias("place", "line")) \
        .select(*TEXT, "place", *hashes(line_key(F.col("line")), HASH))
    # Equal texts lose equal lines, so places are found once for all copies.
    dropped = places.join(runs.common_lines(), HASH, "left_semi").groupBy(TEXT).agg(F.collect_set("place").alias("dropped"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return own.join(dropped, TEXT, "left").select("doc_id", "text", "dropped") \
        .mapInArrow(_without_lines, f"doc_id {kind}, text string, n_lines bigint, n_dropped bigint")
