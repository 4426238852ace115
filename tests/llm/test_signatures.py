"""Search by signatures against scores computed for every document."""

import math
import re
from collections import Counter

import numpy as np

from marketlens.llm import signatures

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "doc_id bigint, text string, item_id bigint, rank string, bound double"


def bag(text):
    return Counter(TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))


def plain_ranks(docs, items, k):
    bags = [(i, b) for i, b in ((i, bag(t)) for i, t in docs) if b]
    n, total = len(bags), sum(b.total() for _, b in bags)
    uses = Counter(t for _, b in bags for t in b)
    found = []
    for item, text in items:
        scores = []
        for i, b in bags:
            m = 25 + 75 * b.total() * n // total
            score = sum(times * math.floor(1000 * math.log((2 * n + 2) / (2 * uses[t] + 1))) * (10**9 * b[t] // (1000 * b[t] + 8 * m))
                        for t, times in bag(text).items() if t in b)
            scores += [(-score, i is None, i or 0)] if score else []
        found += [(item, r, None if none else i, -s) for r, (s, none, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found, key=str)


def corpus():
    rng = np.random.default_rng(8)
    vocabulary = np.array([f"w{k}" for k in range(400)])
    draw = lambda size: " ".join(vocabulary[np.minimum(rng.zipf(1.3, size) - 1, 399)])
    docs = [(i, draw(int(rng.integers(1, 300)))) for i in range(500)]
    items = [(i, draw(25)) for i in range(12)]
    docs += [(600 + i, f"{docs[i][1]}\n{items[i % 12][1]}") for i in range(40)]
    docs += [(700 + i, docs[500][1]) for i in range(15)] + [docs[500], (None, docs[501][1])]
    docs += [(800, None), (801, ""), (802, " .-\n"), (803, "É école W1,w2-W2"), (804, draw(30_000)), (805, "w1")]
    items += [(20, None), (21, "?"), (22, "absent everywhere"), (23, "W1 w1 É"), (24, draw(3000)), (25, docs[500][1])]
    return docs, items


def test_ranks_are_exact(spark):
    docs, items = corpus()
    table = spark.createDataFrame([(i, t, i, "x", 1.0) for i, t in docs], SCHEMA)
    asked = spark.createDataFrame([(i, t, 5) for i, t in [*items, items[0]]], "item_id bigint, text string, doc_id int")
    for partitions in (1, 7):
        found = signatures.rank(table.repartition(partitions), asked).collect()
        assert sorted(map(tuple, found), key=str) == plain_ranks(docs, items, 10)


def test_few_or_no_documents(spark):
    docs, items = corpus()
    asked = spark.createDataFrame(items, "item_id bigint, text string")
    few = docs[:3]
    assert sorted(map(tuple, signatures.rank(spark.createDataFrame(few, "doc_id bigint, text string"), asked, 5).collect()), key=str) \
        == plain_ranks(few, items, 5)
    assert signatures.rank(spark.createDataFrame([], SCHEMA), asked).count() == 0
    assert signatures.rank(spark.createDataFrame(few, "doc_id bigint, text string"), asked.limit(0)).count() == 0


def test_bounds_exclude_most_documents(spark):
    docs, items = corpus()
    table = spark.createDataFrame(docs, "doc_id bigint, text string")
    index = signatures.build_index(table).collect()
    assert sum(len(row.ids) for row in index) == len(docs) - 3
    n_docs, n_terms = len(docs) - 3, sum(row.n_terms for row in index)
    item = bag(items[0][1])
    import pyarrow as pa

    _, terms, counts = signatures.term_counts(pa.array([items[0][1]]))
    bounds, scores = {}, {}
    for row in index:
        sizes = np.frombuffer(row.sizes, np.int64)
        gains = np.array([*(signatures.gain(m - 1, sizes, n_docs, n_terms) for m in signatures.LEVELS[1:]), np.full(len(sizes), 10**6)])
        found = signatures.upper_bounds(np.frombuffer(row.slices, np.uint8).reshape(row.height, -1), terms, counts, gains)
        bounds |= dict(zip(row.ids, found.tolist()))
    texts = dict(docs)
    for i, size in ((i, bag(texts[i]).total()) for i in bounds if i is not None):
        own = bag(texts[i])
        scores[i] = sum(times * int(signatures.gain(own[t], size, n_docs, n_terms)) for t, times in item.items() if t in own)
        assert bounds[i] >= scores[i]
    tenth = sorted(scores.values())[-10]
    assert sum(b >= tenth for b in bounds.values()) < len(bounds) / 4
