"""Removal of common lines against plain counting."""

import re
from collections import Counter

from pyspark.sql import functions as F

from marketlens.llm import line_runs

SCHEMA = "doc_id bigint, text string, place string, dropped string, line_1 bigint, n bigint"
BLANKS = " \t\n\x0b\x0c\r"


def plain(texts, common):
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(BLANKS))
    counts = Counter(k for t in texts for k in {key(x) for x in (t or "").split("\n")})
    found = []
    for i, text in enumerate(texts):
        own = (text or "").split("\n")
        kept = [x for x in own if not key(x) or counts[key(x)] < common]
        found.append((i, "\n".join(kept), len(own), len(own) - len(kept)))
    return found


def texts():
    made = [f"own line {i}\nShared By All \n\n{'rare' if i % 5 == 0 else 'pair'} {i // 8}\n\tÉcole\r" for i in range(40)]
    made += [None, "", "\n", " \n\t", "shared by all", "école", "École", "\xa0shared by all", "x\n" * 3000 + "pair 1", "Shared by all\n" * 500]
    return made + [made[0]] * 12


def test_lines_agree_with_plain_counts(spark):
    own = texts()
    table = spark.createDataFrame([(i, t, "p", "d", i, None) for i, t in enumerate(own)], SCHEMA)
    for n in (1, 2, 5):
        batches = [table.filter(F.col("doc_id") % n == k) for k in range(n)]
        for common in (1, 4, 10):
            found = sorted(map(tuple, line_runs.drop_common_lines(batches, table, common).collect()))
            assert found == plain(own, common)


def test_levels_hold_one_run_each(spark):
    runs = line_runs.LineRuns(spark, 3, 4)
    for k in range(7):
        runs.add(spark.createDataFrame([(f"always\nbatch {k}\nhalf {k // 2}",), ("always",)], "text string"))
        assert len(runs.levels) == (k + 1).bit_count()
    assert runs.common_lines().count() == 1
    # Once known to be common, a line is not counted any more.
    assert sum(run.filter("n >= 3").count() for run in runs.levels.values()) == 1


def test_no_documents(spark):
    table = spark.createDataFrame([], SCHEMA)
    assert line_runs.drop_common_lines([table], table).count() == 0
