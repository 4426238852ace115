"""A small causal self-attention model over token ids, in NumPy.

Every token id has a query, a key, a value and a direct vector. A position
attends to the tokens before it and to itself; what it gathers, with its direct
vector, weighs a fixed number of word lists, each a distribution over all ids.
The next id's probability is the weighted mean of its probability in the lists,
so no sum over the vocabulary is needed to score a token.

Fitting alternates two things on each batch: the lists are re-estimated from the
tokens that each is responsible for, and the vectors move along the gradient.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import as_strided

WIDTH, LISTS = 8, 24
#: Tokens scored per window; as many before them are context.
SPAN = 32
#: Windows per step of the fit, and per batch of scores.
STEP, BATCH = 64, 64
_COLUMNS = 2 * WIDTH + 2 * LISTS
_RATE, _STRENGTH = 0.15, 0.02
#: A product with ones adds up short rows faster than a sum.
_ONES = np.ones(2 * SPAN, np.float32)


class Model(NamedTuple):
    """``vectors``: query, key, value and direct vector per id. ``counts``: expected
    uses of each id by list. ``nearness``: attention bonus per distance."""

    vectors: np.ndarray
    counts: np.ndarray
    nearness: np.ndarray


def new_model(size: int) -> Model:
    """A model that knows nothing; lists differ at random, alike in every task."""
    rng = np.random.default_rng(7)
    vectors = (rng.standard_normal((size, _COLUMNS)) * 0.3).astype(np.float32)
    counts = np.exp(rng.standard_normal((size, LISTS)) * 1.5).astype(np.float32) * 0.01
    return Model(vectors, counts, np.zeros(2 * SPAN, np.float32))


def word_lists(counts: np.ndarray) -> np.ndarray:
    """The lists as columns that add up to one, no id without a small share."""
    shares = counts.sum(axis=1, keepdims=True)
    usual = (shares + 0.05) / (shares.sum() + 0.05 * len(counts))
    strength = _STRENGTH * counts.sum(axis=0) + 1.0
    return ((counts + usual * strength) / (counts.sum(axis=0) + strength)).astype(np.float32)


class Windows:
    """Texts laid one after the other in rows of ``SPAN`` places, each text from a new
    row on, so that a window is a row with the one before it. ``lengths`` counts the
    inputs of each text. The first row is empty."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        number = -(-lengths // SPAN)
        rows = 1 + np.cumsum(number) - number
        self.places = np.repeat(rows * SPAN - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())
        self.ids = self.spread(ids, 0)
        self.opening = np.zeros(len(self.ids) // SPAN, bool)
        self.opening[rows[number > 0]] = True

    def spread(self, values: np.ndarray, other: int) -> np.ndarray:
        """One value per input, put in its place; ``other`` where there is no input."""
        size = (self.places[-1] // SPAN + 1) * SPAN if len(self.places) else SPAN
        out = np.full(size, other, np.int64)
        out[self.places] = values
        return out

    def parts(self, most: int) -> Iterator[tuple[int, int]]:
        """Runs of at most ``most`` windows, as first and last row."""
        for start in range(1, len(self.opening), most):
            yield start, min(start + most, len(self.opening))


def _distances() -> np.ndarray:
    return SPAN + np.arange(SPAN)[:, None] - np.arange(2 * SPAN)


def _closeness(nearness: np.ndarray) -> np.ndarray:
    """The factor by which distance changes attention; 0 for what follows."""
    distance = _distances()
    return np.where(distance >= 0, np.exp(nearness[np.maximum(distance, 0)]), 0).astype(np.float32)


def _attend(rows: np.ndarray, closeness: np.ndarray, opening: np.ndarray):
    """``rows`` has the vectors of all places of some windows and of the row before them."""
    step = rows.strides[0]
    other = as_strided(rows, (len(opening), 2 * SPAN, _COLUMNS), (SPAN * step, *rows.strides), writeable=False)
    own = rows[SPAN:].reshape(-1, SPAN, _COLUMNS)
    query, key, value = own[..., :WIDTH], other[..., WIDTH:2 * WIDTH], other[..., 2 * WIDTH:2 * WIDTH + LISTS]
    # All exponents are bounded, so their exponentials stay finite.
    weights = query @ key.transpose(0, 2, 1)
    np.exp(weights, out=weights)
    weights *= closeness
    weights[opening, :, :SPAN] = 0
    weights /= (weights @ _ONES[:2 * SPAN])[..., None]
    gathered = weights @ value
    mixed = gathered + own[..., 2 * WIDTH + LISTS:]
    np.clip(mixed, -60, 60, out=mixed)
    np.exp(mixed, out=mixed)
    mixed /= (mixed @ _ONES[:LISTS])[..., None]
    return query, key, value, weights, gathered, mixed


def log_probabilities(model: Model, lists: np.ndarray, ids: np.ndarray, lengths: np.ndarray,
                      groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Natural logarithms of each next id's probability, and of the probabilities
    that the next id is in each of ``groups`` (rows of a flag per id).

    ``ids`` has the inputs of all texts and one more id at the end; every input is
    followed by its target."""
    in_groups = lists.T @ groups.T.astype(np.float32)
    windows, closeness = Windows(ids[:-1], lengths), _closeness(model.nearness)
    targets = windows.spread(ids[1:], 0)
    out, grouped = np.empty(len(targets), np.float32), np.empty((len(targets), len(groups)), np.float32)
    for start, end in windows.parts(BATCH):
        rows = model.vectors.take(windows.ids[(start - 1) * SPAN:end * SPAN], axis=0)
        mixed = _attend(rows, closeness, windows.opening[start:end])[-1].reshape(-1, LISTS)
        own = slice(start * SPAN, end * SPAN)
        out[own] = np.einsum("ik,ik->i", mixed, lists.take(targets[own], axis=0))
        grouped[own] = mixed @ in_groups
    return np.log(out[windows.places], dtype=float), np.log(grouped[windows.places], dtype=float)


def _add_rows(ids: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum rows by id; returns the distinct ids and their sums."""
    order = np.argsort(ids, kind="stable")
    ordered = ids[order]
    first = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]])
    # Two columns are added as one complex number, in half the time.
    pairs = rows.take(order, axis=0).view(np.complex64)
    return ordered[first], np.add.reduceat(pairs, first, axis=0).view(np.float32)


class Trainer:
    """Fits a copy of a model to the batches it is given."""

    def __init__(self, model: Model):
        self.model = Model(*(x.copy() for x in model))
        self.gathered = np.zeros_like(model.counts)
        self.uses = np.zeros(len(model.vectors), np.int64)
        self.squares = np.full(len(model.vectors), 1e-3, np.float32)
        self.near_squares = 1e-3
        self.lists, self.fresh, self.learnt = word_lists(model.counts), 0, 0

    def fit(self, ids: np.ndarray, lengths: np.ndarray, targets: np.ndarray) -> None:
        """``targets`` has what follows each input, or -1 where nothing is to be learnt."""
        windows = Windows(ids[:-1], lengths)
        targets = windows.spread(targets, -1)
        for start, end in windows.parts(STEP):
            self._step(windows.ids[(start - 1) * SPAN:end * SPAN], targets[start * SPAN:end * SPAN], windows.opening[start:end])

    def _step(self, ids: np.ndarray, targets: np.ndarray, opening: np.ndarray) -> None:
        valid = np.flatnonzero(targets >= 0)
        if not len(valid):
            return
        model = self.model
        query, key, value, weights, gathered, mixed = _attend(model.vectors.take(ids, axis=0), _closeness(model.nearness), opening)
        duty = mixed * self.lists.take(targets, axis=0, mode="wrap").reshape(mixed.shape)
        duty /= (duty @ _ONES[:LISTS])[..., None]
        found, sums = _add_rows(targets[valid], duty.reshape(-1, LISTS).take(valid, axis=0))
        self.gathered[found] += sums
        self.fresh += len(valid)
        # The lists are renewed after a quarter more tokens.
        if self.fresh > max(20_000, self.learnt // 4):
            self.lists, self.learnt, self.fresh = word_lists(self.gathered + 0.1 * model.counts), self.learnt + self.fresh, 0

        error = (duty - mixed) * (targets >= 0).reshape(-1, SPAN, 1)
        pull = error @ value.transpose(0, 2, 1)
        pull -= np.einsum("bsk,bsk->bs", error, gathered)[..., None]
        pull *= weights
        slopes = np.zeros((len(opening) + 1, SPAN, _COLUMNS), np.float32)
        slopes[1:, :, :WIDTH], slopes[1:, :, 2 * WIDTH + LISTS:] = pull @ key, error
        for part, change in ((slice(WIDTH, 2 * WIDTH), pull.transpose(0, 2, 1) @ query),
                             (slice(2 * WIDTH, 2 * WIDTH + LISTS), weights.transpose(0, 2, 1) @ error)):
            slopes[:-1, :, part] += change[:, :SPAN]
            slopes[1:, :, part] += change[:, SPAN:]
        touched, slope = _add_rows(ids, slopes.reshape(-1, _COLUMNS))
        self.squares[touched] += (slope ** 2).mean(axis=1)
        changed = model.vectors[touched] + _RATE * slope / np.sqrt(self.squares[touched])[:, None]
        # Bounded queries and keys keep the exponentials of their products finite.
        changed[:, :2 * WIDTH] = np.clip(changed[:, :2 * WIDTH], -2.5, 2.5)
        model.vectors[touched] = changed
        distance = _distances()
        near = np.bincount(distance[distance >= 0], weights=pull.sum(axis=0)[distance >= 0], minlength=2 * SPAN)
        self.near_squares += (near ** 2).mean()
        model.nearness[:] = np.clip(model.nearness + _RATE * near / np.sqrt(self.near_squares), -5, 5)
        np.add.at(self.uses, ids[SPAN:][valid], 1)
