"""Operators against brute-force versions on small made-up inputs."""

import itertools
import random
from decimal import Decimal

import numpy as np

from marketlens.operators import (
    assign_surrogate_keys,
    exact_quantiles,
    grouped_quantiles,
    first_per_key,
    group_item_pairs,
    rows_at_ranks,
)


def test_first_per_key_takes_smallest_row(spark):
    df = spark.createDataFrame([("k", "b", 2), ("k", "a", 9), ("k", "a", 3), ("j", None, 1),
                                ("j", "z", 0)], "key string, x string, y int")
    rows = sorted(first_per_key(df, ["key"]).collect())
    assert [tuple(r) for r in rows] == [("j", None, 1), ("k", "a", 3)]


def test_surrogate_keys_are_unique_and_stable(spark):
    ids = [f"id{i:04d}" for i in range(500)]
    df = spark.createDataFrame([(i,) for i in ids], "nk string")
    first = {r.nk: r.k for r in assign_surrogate_keys(df, ["nk"], "k", start=100, buckets=7)
             .collect()}
    again = {r.nk: r.k for r in assign_surrogate_keys(df.repartition(5), ["nk"], "k",
                                                      start=100, buckets=7).collect()}
    assert len(set(first.values())) == 500 and min(first.values()) > 100
    # Buckets are even, so gaps stay small.
    assert max(first.values()) < 1000 and first == again


def test_quantiles_match_numpy(spark):
    rnd = random.Random(3)
    values = [rnd.randint(0, 50) for _ in range(3000)] + [7] * 500
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    probs = [0.0, 0.25, 0.5, 0.75, 1.0]
    want = {p: float(np.quantile(values, p)) for p in probs}
    assert exact_quantiles(df, "v", probs) == want


def test_quantiles_with_one_dominant_value(spark):
    df = spark.range(150_000).selectExpr("CASE WHEN id < 149000 THEN 5.0D ELSE id * 1.0D END AS v", "1.0D AS same")
    assert exact_quantiles(df, "v", [0.25, 0.5, 0.75]) == {0.25: 5.0, 0.5: 5.0, 0.75: 5.0}
    assert exact_quantiles(df, "same", [0.5]) == {0.5: 1.0}


def test_grouped_quantiles_ignore_nulls(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 4.0), ("a", None), ("b", 7.0), (None, 2.0), (None, 3.0), ("c", None)],
                               "g string, v double")
    assert grouped_quantiles(df, "g", "v", [0.5]) == {"a": {0.5: 2.5}, "b": {0.5: 7.0}, None: {0.5: 2.5}}


def test_decimal_quantiles_are_exact(spark):
    df = spark.createDataFrame([(Decimal(x),) for x in ["1.00", "2.00", "3.00", "4.00",
                                                        "100.00"]], "v decimal(10,2)")
    q = exact_quantiles(df, "v", [0.25, 0.75])
    assert q == {0.25: Decimal("2.00"), 0.75: Decimal("4.00")}


def test_rows_at_ranks_with_ties_and_text(spark):
    rnd = random.Random(5)
    rows = [(rnd.randint(0, 3), f"{rnd.randint(0, 99999):05d}", i) for i in range(2000)]
    df = spark.createDataFrame(rows, "a int, b string, c int")
    ordered = sorted(rows)
    for rank in (0, 17, 999, 1999):
        got = rows_at_ranks(df, ["a", "b", "c"], [rank])[rank]
        assert tuple(got[:3]) == ordered[rank]


def test_group_pairs_match_brute_force_with_split_groups(spark):
    rnd = random.Random(11)
    cells = {}
    for g in range(6):
        size = 40 if g == 0 else rnd.randint(1, 6)
        for item in rnd.sample(range(60), size):
            cells[(f"g{g}", f"i{item:02d}")] = rnd.randint(1, 3)
    df = spark.createDataFrame([(g, i, w) for (g, i), w in cells.items()],
                               "g string, i string, w long")
    got = sorted(tuple(r) for r in group_item_pairs(df, "g", "i", "w", chunk=7).collect())
    want = []
    by_group = {}
    for (g, i), w in cells.items():
        by_group.setdefault(g, []).append((i, w))
    for g, items in by_group.items():
        for (a, wa), (b, wb) in itertools.combinations(sorted(items), 2):
            want.append((g, a, b, wa, wb))
    assert got == sorted(want)
