"""Words of documents, as columns and as NumPy arrays.

A word is a run of characters other than space, tab and the other ASCII
line and page breaks. Column functions run in the JVM. The array functions
hash all words of an Arrow column at once, for the operators that work on
word hashes inside Spark tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
BLANK = r"[\x20\x09-\x0D]+"

_BLANK_BYTES = np.zeros(256, bool)
_BLANK_BYTES[[9, 10, 11, 12, 13, 32]] = True
_FACTOR = 0x9E3779B97F4A7C15
_BLOCK = 1 << 18


def word_list(text: Column) -> Column:
    """The words of a text in order; null for a null text."""
    return F.regexp_extract_all(text, F.lit(WORD), F.lit(0))


def word_count(text: Column) -> Column:
    """Number of words as bigint; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(batch: pa.RecordBatch, columns: list[str], most: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``most`` bytes of text each, so
    that the arrays derived from them stay small however long texts are."""
    lengths = np.zeros(batch.num_rows, np.int64)
    for name in columns:
        lengths += pc.fill_null(pc.binary_length(batch.column(name)), 0).to_numpy(zero_copy_only=False)
    run = np.cumsum(lengths) // most
    cuts = [0, *(np.flatnonzero(np.diff(run)) + 1), batch.num_rows]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            yield batch.slice(start, end - start)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts one after the other, and the n + 1 places
    where texts begin and end. A null text counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, places, data = column.buffers()
    offsets = np.frombuffer(places, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def ragged(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """All places of runs that begin at ``starts``."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())


class Words:
    """Hash, document and byte span of every word of a column of texts."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        size = len(data)
        self.n_docs = len(offsets) - 1
        if not size:
            self.hashes = np.zeros(0, np.uint64)
            self.docs = self.starts = self.ends = np.zeros(0, np.int64)
            return
        blank = _BLANK_BYTES[data]
        edge = np.zeros(size + 1, bool)
        edge[offsets] = True
        edge[1:] |= blank
        self.starts = np.flatnonzero(~blank & edge[:-1])
        edge[:] = False
        edge[offsets] = True
        edge[:-1] |= blank
        self.ends = np.flatnonzero(~blank & edge[1:]) + 1
        self.docs = np.searchsorted(offsets, self.starts, "right") - 1
        self.hashes = _hash_spans(data, self.starts, self.ends)


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hashes of byte spans modulo 2^64, from prefix sums."""
    out = np.empty(len(starts), np.uint64)
    cuts = np.unique(np.searchsorted(starts, np.arange(0, len(data) + _BLOCK, _BLOCK)))
    for lo, hi in zip(cuts, cuts[1:]):
        base, end = starts[lo], ends[hi - 1]
        powers, inverses = _powers(end - base)
        sums = np.zeros(end - base + 1, np.uint64)
        np.cumsum((data[base:end].astype(np.uint64) + np.uint64(1)) * powers, out=sums[1:])
        first = starts[lo:hi] - base
        out[lo:hi] = (sums[ends[lo:hi] - base] - sums[first]) * inverses[first]
    return mix(out)


_tables = [np.ones(0, np.uint64), np.ones(0, np.uint64)]


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_tables[0]) < size:
        for k, factor in enumerate((_FACTOR, pow(_FACTOR, -1, 1 << 64))):
            table = np.full(max(size, 2 * _BLOCK), factor, np.uint64)
            table[0] = 1
            _tables[k] = np.cumprod(table)
    return _tables[0][:size], _tables[1][:size]


def shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words, and the document of each. A shorter
    document has one run, of all its words; one without words has none."""
    hashes, docs = words.hashes, words.docs
    counts = np.bincount(docs, minlength=words.n_docs)
    whole = np.zeros(0, np.uint64)
    if len(hashes) >= width:
        n = len(hashes) - width + 1
        whole = hashes[:n].copy()
        for k in range(1, width):
            whole = mix(whole) + hashes[k:k + n]
        inside = docs[:n] == docs[width - 1:]
        whole, owner = whole[inside], docs[:n][inside]
    else:
        owner = np.zeros(0, np.int64)
    short = np.flatnonzero((counts > 0) & (counts < width))
    if len(short):
        first = np.searchsorted(docs, short)
        extra = hashes[first].copy()
        for k in range(1, width):
            more = counts[short] > k
            extra[more] = mix(extra[more]) + hashes[first[more] + k]
        whole, owner = np.concatenate([whole, extra]), np.concatenate([owner, short])
    return mix(whole), owner
