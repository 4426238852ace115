"""Byte-pair encoding and decoding with a vocabulary of whole-word pieces.

Reads a tokenizer file whose tokens mark word ends, and gives the same ids as
the library that the file is made for. Texts are put into composed lower case
and cut into pieces by the file's pattern. A pair of neighbouring characters
that no token of the vocabulary contains can never be merged, so each piece is
also cut there. The fragments are encoded on their own and put together again.

The file is read once by the caller and travels to the tasks with the code, so
executors need no copy of it. Each task remembers the pieces it has met, up to
a fixed number.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from marketlens.llm.text import slices

REMEMBERED = 400_000
#: Characters from which a fragment is merged with a queue.
LONG = 100


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary:
    itself where it is printable, else the next free one from 256 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    free = iter(range(256, 512))
    return [chr(b if b in plain else next(free)) for b in range(256)]


class Pieces(dict):
    """Ids of pieces as bytes, worked out when first asked for. Forgets all when full."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        ids = self[piece] = self.encode(piece)
        return ids


class Codec:
    """Encoder and decoder for one tokenizer file, given as its text."""

    def __init__(self, definition: str):
        file = json.loads(definition)
        model = file["model"]
        self.ids = model["vocab"]
        self.end = model["end_of_word_suffix"]
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(model["merges"])}
        self.inside = {a + b for token in self.ids for word in [token.removesuffix(self.end)]
                       for a, b in zip(word, word[1:])}
        self.bytes = byte_characters()
        self.pattern = regex.compile(file["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.special = {t["content"]: t["id"] for t in file["added_tokens"]}
        self.markers = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))))
        names = {**{i: t for t, i in self.ids.items()}, **{i: t for t, i in self.special.items()}}
        self.tokens = [names.get(i, "") for i in range(max(names) + 1)]
        self.pieces = Pieces(self.encode_piece)

    def encode(self, text: str) -> bytes:
        """The ids of a text, as little-endian unsigned 32-bit integers."""
        parts, start = [], 0
        for marker in self.markers.finditer(text):
            parts += self._plain(text[start:marker.start()])
            parts.append(np.uint32(self.special[marker.group()]).tobytes())
            start = marker.end()
        return b"".join(parts + self._plain(text[start:] if start else text))

    def _plain(self, text: str) -> list[bytes]:
        # A capital sigma becomes the same small letter everywhere, also at a word's end.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        return list(map(self.pieces.__getitem__, self.pattern.findall(text)))

    def encode_piece(self, piece: str) -> bytes:
        chars = [self.bytes[b] for b in piece.encode()]
        cuts = [i for i, (a, b) in enumerate(zip(chars, chars[1:]), 1) if a + b not in self.inside]
        chars[-1] += self.end
        tokens = [t for a, b in zip([0, *cuts], [*cuts, len(chars)]) for t in self.merge(chars[a:b])]
        return np.array([self.ids[t] for t in tokens], "<u4").tobytes()

    def merge(self, symbols: list[str]) -> list[str]:
        """Join neighbours by the order of the merge list, leftmost first."""
        if len(symbols) > LONG:
            return self.merge_long(symbols)
        ranks, none = self.ranks, len(self.ranks)
        pairs = [ranks.get(pair, none) for pair in zip(symbols, symbols[1:])]
        while pairs and (rank := min(pairs)) < none:
            i = pairs.index(rank)
            symbols[i] += symbols.pop(i + 1)
            del pairs[i]
            if i:
                pairs[i - 1] = ranks.get((symbols[i - 1], symbols[i]), none)
            if i < len(pairs):
                pairs[i] = ranks.get((symbols[i], symbols[i + 1]), none)
        return symbols

    def merge_long(self, symbols: list[str]) -> list[str]:
        """The same with a queue, whose cost does not grow with the square of the length."""
        size, ranks = len(symbols), self.ranks
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        queue = [(ranks[pair], i) for i, pair in enumerate(zip(symbols, symbols[1:])) if pair in ranks]
        heapq.heapify(queue)
        while queue:
            rank, i = heapq.heappop(queue)
            j = after[i]
            if j >= size or ranks.get((symbols[i], symbols[j])) != rank:
                continue
            symbols[i] += symbols[j]
            symbols[j] = ""
            k = after[i] = after[j]
            if k < size:
                before[k] = i
            for left, right in ((before[i], i), (i, k)):
                if left >= 0 and right < size and (symbols[left], symbols[right]) in ranks:
                    heapq.heappush(queue, (ranks[symbols[left], symbols[right]], left))
        return [s for s in symbols if s]

    def decode(self, ids: bytes) -> str:
        """The tokens of the ids with spaces between them."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def codec(definition: str) -> Codec:
    """The codec of a tokenizer file, kept for the tasks that follow."""
    return Codec(definition)


def encode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id``, ``ids`` (binary, little-endian unsigned 32-bit integers) and
    ``decoded`` for every whole text; a null text counts as empty."""
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(definition)
        for batch in batches:
            for part in slices(batch, ["text"]):
                ids = [own.encode(text or "") for text in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(ids, pa.binary()), pa.array(map(own.decode, ids), pa.string())],
                    ["doc_id", "ids", "decoded"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids binary, decoded string")
