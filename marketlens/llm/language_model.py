"""Score texts by how probable a language model finds them.

The model reads subword ids of a public vocabulary through a small causal
attention network (``attention``). Words that the training documents hold are
also known as wholes: a word's probability is the mean of its share of all training
words and of the product of its subwords' probabilities, which follow the language
and style of the text so far and cover new words. Next to the model's score stands
that of plain word counts with one added to each.

Counts cover every training document and stay in a table. The most frequent
words travel to the tasks; the others, of which no single one is frequent, are
joined. The network is fitted in a few rounds: each task fits a copy to all words
of its documents, and the copies are averaged.
"""

from __future__ import annotations

import base64
import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm import attention
from marketlens.llm.attention import Model
from marketlens.llm.text import Words, ragged, slices, text_bytes
from marketlens.session import materialize

#: Every seventh id, by checksum, is held out.
FOLDS, HELD_OUT = 7, 2
#: Words whose counts every task holds.
FREQUENT = 300_000
#: Each round fits on every training document.
ROUNDS = 2
#: Weight of the subwords' probability against that of the whole word.
SUBWORDS = 0.5
#: The vocabulary's pattern for cutting text.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words of more bytes than this are encoded in parts.
LONGEST = 400

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class Subwords:
    """Encodes single words; one more id than the vocabulary has ends a text."""

    def __init__(self, ranks: bytes):
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.library = tiktoken.Encoding("subwords", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
        self.end = max(table.values()) + 1
        #: One row that flags the ids which begin a word.
        self.opens = np.zeros((1, self.end + 1), bool)
        self.opens[0, [rank for token, rank in table.items() if token.startswith(b" ")]] = True

    def encode(self, data: np.ndarray, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words one after the other, and how many each word has.

        Each distinct word is encoded once, all in one text with a space before
        each, so that the ids which begin with a space tell the words apart."""
        _, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
        starts, ends = words.starts[first], words.ends[first]
        sizes = ends - starts
        text = np.full(sizes.sum() + len(sizes), 32, np.uint8)
        text[ragged(np.cumsum(sizes + 1) - sizes, sizes)] = data[ragged(starts, sizes)]
        ids = np.array(self.library.encode_ordinary(text.tobytes().decode()), np.int64)
        at = np.flatnonzero(self.opens[0, ids])
        if len(at) != len(first) or sizes.max() > LONGEST:
            # A very long word, or one with white space of other kinds at its edge.
            each = [self._encode(data[a:b].tobytes().decode()) for a, b in zip(starts, ends)]
            ids, at = np.concatenate(each), np.cumsum([0, *map(len, each[:-1])])
        sizes = np.diff(np.append(at, len(ids)))
        return ids[ragged(at[which], sizes[which])], sizes[which]

    def _encode(self, word: str) -> np.ndarray:
        text = " " + word
        return np.array([i for k in range(0, len(text), LONGEST)
                         for i in self.library.encode_ordinary(text[k:k + LONGEST])], np.int64)


@lru_cache(maxsize=2)
def subwords(ranks: bytes) -> Subwords:
    """The encoder of a vocabulary file, kept for the tasks that follow."""
    return Subwords(ranks)


def _lower_words(part: pa.RecordBatch) -> tuple[np.ndarray, Words]:
    data, offsets = text_bytes(part.column("text"))
    data = _LOWER[data]
    return data, Words(data, offsets)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, ["text"], 1 << 22):
            words, counts = np.unique(_lower_words(part)[1].hashes, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "n"])


def is_held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training; a null id counts as empty text."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % FOLDS == HELD_OUT


def _lookup(hashes: np.ndarray, common: np.ndarray, uses: np.ndarray) -> np.ndarray:
    """Uses of the words that are common, 0 for the others."""
    if not len(common):
        return np.zeros(len(hashes), np.int64)
    at = np.minimum(np.searchsorted(common, hashes), len(common) - 1)
    return np.where(common[at] == hashes, uses[at], 0)


def _with_ends(ids: np.ndarray, counts: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Put the end id before each text and after the last. ``counts`` has the ids
    per text. Returns all ids and the place of each text's first."""
    at = np.cumsum(counts) - counts
    return np.append(np.insert(ids, at, end), end), at + np.arange(len(counts))


def fit(training: DataFrame, ranks: bytes) -> Model:
    """Fit the network to the training documents."""
    model = attention.new_model(len(ranks.splitlines()) + 1)
    columns = model.vectors.shape[1] + model.counts.shape[1] + 1
    for _ in range(ROUNDS):
        def run(batches: Iterator[pa.RecordBatch], start: Model = model) -> Iterator[pa.RecordBatch]:
            own, trainer = subwords(ranks), attention.Trainer(start)
            for batch in batches:
                for part in slices(batch, ["text"], 1 << 22):
                    data, words = _lower_words(part)
                    if not len(words.hashes):
                        continue
                    ids, counts = own.encode(data, words)
                    sizes = np.bincount(words.docs, weights=counts, minlength=part.num_rows).astype(np.int64)
                    stream, _ = _with_ends(ids, sizes, own.end)
                    # The end is never learnt: word counts know how often texts end.
                    trainer.fit(stream, sizes + 1, np.where(stream[1:] == own.end, -1, stream[1:]))
            used = np.flatnonzero(trainer.uses + trainer.gathered.sum(axis=1) > 0)
            if len(used):
                weight = trainer.uses[used, None] + 0.001
                rows = np.hstack([weight, trainer.model.vectors[used] * weight, trainer.gathered[used]])
                near = np.zeros((1, columns))
                near[0, 0], near[0, 1:1 + len(start.nearness)] = 1, trainer.model.nearness
                rows = np.vstack([near, rows])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.r_[-1, used]), pa.ListArray.from_arrays(
                        pa.array(np.arange(len(rows) + 1, dtype=np.int32) * columns), pa.array(rows.ravel()))],
                    ["id", "sums"])

        copies = training.select("text").mapInArrow(run, "id bigint, sums array<double>")
        mean = copies.groupBy("id").agg(F.array(*[F.sum(F.get("sums", F.lit(i))) for i in range(columns)]).alias("sums")).toArrow()
        model = _averaged(model, mean)
    return model


def _averaged(model: Model, mean: pa.Table) -> Model:
    if not mean.num_rows:
        return model
    ids = mean["id"].to_numpy()
    sums = mean["sums"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    vectors, counts = model.vectors.copy(), np.zeros_like(model.counts)
    width, real = vectors.shape[1], ids >= 0
    vectors[ids[real]] = sums[real, 1:1 + width] / sums[real, :1]
    counts[ids[real]] = sums[real, 1 + width:]
    near = sums[~real][0]
    return Model(vectors, counts, (near[1:1 + len(model.nearness)] / near[0]).astype(np.float32))


def score_documents(docs: DataFrame, ranks_file: str) -> DataFrame:
    """``doc_id``, ``held_out``, ``n_tokens`` (words and one end), ``n_known`` (of
    them, those that training documents have), ``train_tokens``, ``base_score``
    (plain counts) and ``score`` (the model), as decimal logarithms.

    One row per document. A null text is empty and has only its end. Without any
    training document nothing is known, and every word is as good as new.
    """
    with open(ranks_file, "rb") as file:
        ranks = file.read()
    training = docs.filter(~is_held_out())
    counts = materialize(training.select("text").mapInArrow(_count, "word bigint, n bigint")
                         .groupBy("word").agg(F.sum("n").alias("n")), "words")
    texts = training.count()
    distinct, total = counts.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    total, distinct = total + texts, distinct + (texts > 0)
    whole = (1 - SUBWORDS) / max(total + distinct, 1)
    common = counts.orderBy(F.desc("n"), "word").limit(FREQUENT).toArrow()
    order = np.argsort(common["word"].to_numpy())
    words, uses = common["word"].to_numpy()[order], common["n"].to_numpy()[order]
    model = fit(training, ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, lists = subwords(ranks), attention.word_lists(model.counts)
        for batch in batches:
            for part in slices(batch, ["text"]):
                yield _score(part, own, model, lists, words, uses, texts, whole)

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = materialize(
        docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInArrow(
            run, f"row bigint, doc_id {kind}, n_tokens bigint, n_known bigint, base double, score double, "
                 "rare array<bigint>, chances array<double>"), "scored")
    rare = scored.select("row", F.explode(F.arrays_zip("rare", "chances")).alias("w")) \
        .select("row", F.col("w.rare").alias("word"), F.col("w.chances").alias("chance"))
    n = F.coalesce("n", F.lit(0))
    rest = rare.join(counts, "word", "left").groupBy("row").agg(
        F.count("n").alias("more_known"), F.sum(F.log10(n + 1)).alias("more_base"),
        F.sum(F.log10(F.when(n > 0, whole * (n + 1)).otherwise(0.0) + SUBWORDS * F.col("chance"))).alias("more_score"))
    plus = lambda name, more: F.col(name) + F.coalesce(more, F.lit(0))
    return scored.join(rest, "row", "left").select(
        "doc_id", is_held_out().alias("held_out"), "n_tokens", plus("n_known", "more_known").alias("n_known"),
        F.lit(total).cast("bigint").alias("train_tokens"),
        (plus("base", "more_base") - F.col("n_tokens") * math.log10(total + distinct + 1)).alias("base_score"),
        plus("score", "more_score").alias("score"))


def _score(part: pa.RecordBatch, own: Subwords, model: Model, lists: np.ndarray, common: np.ndarray, uses: np.ndarray,
           texts: int, whole: float) -> pa.RecordBatch:
    """Score a slice of documents as far as the common words go; the rare words are
    returned with the chance that their subwords give them."""
    data, words = _lower_words(part)
    n_docs, docs = part.num_rows, words.docs
    ids, counts = own.encode(data, words) if len(docs) else (np.zeros(0, np.int64), np.zeros(0, np.int64))
    sizes = np.bincount(docs, weights=counts, minlength=n_docs).astype(np.int64)
    stream, _ = _with_ends(ids, sizes, own.end)
    following, opening = attention.log_probabilities(model, lists, stream, sizes + 1, own.opens)
    # A word takes its subwords and the fact that another word follows.
    starts = np.cumsum(counts) - counts + docs
    summed = np.r_[0, np.cumsum(following)]
    chance = np.exp(summed[starts + counts] - summed[starts] - opening[starts, 0] + opening[starts + counts, 0])

    hashes = words.hashes.view(np.int64)
    n = _lookup(hashes, common, uses)
    known = n > 0
    n = n[known]
    each = lambda values, of: np.bincount(of, weights=values, minlength=n_docs)
    base = each(np.log10(n + 1), docs[known]) + np.log10(texts + 1)
    score = each(np.log10(whole * (n + 1) + SUBWORDS * chance[known]), docs[known]) \
        + np.log10(whole * (texts + 1))
    tokens = np.bincount(docs, minlength=n_docs) + 1
    n_known = np.bincount(docs[known], minlength=n_docs) + (texts > 0)
    places = pa.array(np.r_[0, np.cumsum(np.bincount(docs[~known], minlength=n_docs))].astype(np.int32))
    return pa.RecordBatch.from_arrays(
        [part.column("row"), part.column("doc_id"), pa.array(tokens), pa.array(n_known), pa.array(base), pa.array(score),
         pa.ListArray.from_arrays(places, pa.array(hashes[~known])),
         pa.ListArray.from_arrays(places, pa.array(chance[~known]))],
        ["row", "doc_id", "n_tokens", "n_known", "base", "score", "rare", "chances"])
