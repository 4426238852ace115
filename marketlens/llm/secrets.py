"""Secret scans with one automaton for all rules.

The rules are regular expressions over bytes. Their reversed forms are compiled
together into one deterministic automaton by subset construction, then
minimised. It reads a text once, from its end to its beginning, and after each
byte tells which rules have a match that starts there. From each start that is
not inside an earlier match, a small forward automaton of the rule finds the
longest match.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from operator import length_hint
from re import _constants as ops
from re import _parser as parser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.text import slices


SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


class Rule(NamedTuple):
    """A kind of secret: what leads up to it, the secret, and its least length.
    The span found covers both parts. A match that is too short is passed over."""

    kind: str
    lead: str
    body: str
    least: int = 0


BASE_RULES = (
    Rule("assign", r"(?i)(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?", r"[A-Za-z0-9+/_.=-]+", 6),
    Rule("access", "", r"AKIA[A-Z0-9]+", 20),
    Rule("hex", "", r"[0-9a-f]{24,}"),
)
MORE_RULES = (
    Rule("private_key", "", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"),
    Rule("web_token", "", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
    Rule("hub_token", "", r"gh[opsu]_[A-Za-z0-9]+", 40),
)


class _Graph:
    """Nondeterministic automaton: per state, moves on sets of bytes and free moves."""

    def __init__(self, backward: bool):
        self.backward = backward
        self.moves: list[list[tuple[frozenset, int]]] = []
        self.free: list[list[int]] = []

    def state(self) -> int:
        self.moves.append([])
        self.free.append([])
        return len(self.moves) - 1

    def add(self, pattern: str, start: int) -> int:
        """Append a pattern after a state; returns the state where it ends."""
        tree = parser.parse(pattern)
        return self._sequence(tree, start, bool(tree.state.flags & re.IGNORECASE))

    def _sequence(self, items, at: int, fold: bool) -> int:
        for op, value in reversed(list(items)) if self.backward else items:
            at = self._item(op, value, at, fold)
        return at

    def _item(self, op, value, at: int, fold: bool) -> int:
        if op is ops.SUBPATTERN:
            return self._sequence(value[3], at, fold)
        end = self.state()
        if op is ops.BRANCH:
            for option in value[1]:
                self.free[self._sequence(option, at, fold)].append(end)
        elif op is ops.MAX_REPEAT:
            least, most, items = value
            for _ in range(least):
                at = self._sequence(items, at, fold)
            if most is ops.MAXREPEAT:
                again = self.state()
                self.free[at].append(again)
                self.free[self._sequence(items, again, fold)].append(again)
                at = again
            else:
                for _ in range(most - least):
                    self.free[at].append(end)
                    at = self._sequence(items, at, fold)
            self.free[at].append(end)
        elif op in (ops.LITERAL, ops.IN):
            found = set()
            for kind, part in value if op is ops.IN else [(op, value)]:
                if kind not in (ops.LITERAL, ops.RANGE):
                    raise ValueError(f"rules cannot use {kind}")
                found |= {part} if kind is ops.LITERAL else {*range(part[0], part[1] + 1)}
            if fold:
                found |= {ord(c) for b in found for c in (chr(b).lower(), chr(b).upper())}
            self.moves[at].append((frozenset(found), end))
        else:
            raise ValueError(f"rules cannot use {op}")
        return end


class Automaton(NamedTuple):
    """Minimal deterministic automaton. A state is a list of the next states by
    class of byte; its last item tells which patterns end in it."""

    classes: bytes
    start: list


def compile_automaton(patterns: list[tuple[str, ...]], backward: bool, anywhere: bool) -> Automaton:
    """Compile patterns, each given as parts that follow one another. With
    ``anywhere`` a match may begin at any byte read, else only at the first."""
    graph = _Graph(backward)
    root = graph.state()
    if anywhere:
        graph.moves[root].append((frozenset(range(256)), root))
    ends = {}
    for number, parts in enumerate(patterns):
        at = root
        for part in reversed(parts) if backward else parts:
            at = graph.add(part, at)
        ends[at] = number

    sets = {chars for moves in graph.moves for chars, _ in moves}
    marks = [tuple(b in chars for chars in sets) for b in range(256)]
    kinds = {mark: k for k, mark in enumerate(dict.fromkeys(marks))}
    samples = [marks.index(mark) for mark in kinds]

    def closed(states) -> frozenset:
        found, open_ = set(states), list(states)
        while open_:
            for state in graph.free[open_.pop()]:
                if state not in found:
                    found.add(state)
                    open_.append(state)
        return frozenset(found)

    numbers = {closed([root]): 0}
    table = []
    for subset in (queue := list(numbers)):
        row = []
        for byte in samples:
            after = closed({to for s in subset for chars, to in graph.moves[s] if byte in chars})
            if after not in numbers:
                numbers[after] = len(numbers)
                queue.append(after)
            row.append(numbers[after])
        table.append(row)
    accepts = [tuple(sorted(ends[s] for s in subset if s in ends)) for subset in queue]

    firsts = {ends: k for k, ends in enumerate(dict.fromkeys(accepts))}
    block, count = [firsts[a] for a in accepts], 0
    while True:
        signs = [(block[i], *[block[j] for j in row]) for i, row in enumerate(table)]
        names = {sign: k for k, sign in enumerate(dict.fromkeys(signs))}
        block = [names[sign] for sign in signs]
        if len(names) == count:
            break
        count = len(names)
    states: list[list] = [[] for _ in range(count)]
    for i, row in enumerate(table):
        if not states[block[i]]:
            states[block[i]].extend([*[states[block[j]] for j in row], accepts[i]])
    for state in states:
        if not state[-1] and all(after is state for after in state[:-1]):
            state[-1] = None
    return Automaton(bytes(kinds[mark] for mark in marks), states[block[0]])


class Scanner:
    """All rules, ready to scan texts."""

    def __init__(self, rules: tuple[Rule, ...]):
        self.rules = rules
        self.starts = compile_automaton([(r.lead, r.body) for r in rules], backward=True, anywhere=True)
        self.wholes = [compile_automaton([(r.lead, r.body)], backward=False, anywhere=False) for r in rules]
        self.leads = [compile_automaton([(r.lead,)], backward=False, anywhere=False) for r in rules]

    def scan(self, text: str) -> list[tuple[int, int, int]]:
        """``(start, rule number, end)`` of all secrets, in order, in characters.
        Per rule: leftmost longest matches that do not overlap."""
        data = text.encode()
        found = []
        state = self.starts.start
        rest = iter(data.translate(self.starts.classes)[::-1])
        for kind in rest:
            state = state[kind]
            if state[-1]:
                # As many bytes are left to read as stand before this one.
                found.append((length_hint(rest), state[-1]))
        free, out = [0] * len(self.rules), []
        for start, numbers in reversed(found):
            for number in numbers:
                if start >= free[number]:
                    end = free[number] = _longest(self.wholes[number], data, start)
                    if end - _longest(self.leads[number], data, start) >= self.rules[number].least:
                        out.append((start, number, end))
        if not text.isascii():
            out = [(len(data[:a].decode()), n, len(data[:b].decode())) for a, n, b in out]
        return sorted(out)


def _longest(automaton: Automaton, data: bytes, start: int) -> int:
    """Where the longest match from ``start`` ends."""
    state, end = automaton.start, start
    for place in range(start, len(data)):
        state = state[automaton.classes[data[place]]]
        if state[-1]:
            end = place + 1
        elif state[-1] is None:
            break
    return end


@lru_cache(maxsize=4)
def scanner(rules: tuple[Rule, ...]) -> Scanner:
    """The compiled rules, kept for the tasks that follow."""
    return Scanner(rules)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES) -> DataFrame:
    """``doc_id`` and ``spans``, an array of kind, start and end (exclusive, in
    characters) by start, then in the order of the rules; one row per document.
    A null or empty text has none."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scan = scanner(rules).scan
        kinds = [r.kind for r in rules]
        for batch in batches:
            for part in slices(batch, ["text"]):
                spans = [[{"kind": kinds[n], "start": a, "end": b} for a, n, b in scan(text or "")]
                         for text in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(spans, SPANS)], ["doc_id", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, spans array<struct<kind: string, start: int, end: int>>")


def secret_report(docs: DataFrame, base: tuple[Rule, ...] = BASE_RULES, more: tuple[Rule, ...] = MORE_RULES) -> DataFrame:
    """``doc_id``, the number of secrets of each base kind, ``base_sha256`` (a
    digest of the base spans as kind:start:end, joined by commas) and ``spans``,
    all of them joined likewise."""
    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    kinds = [r.kind for r in base]
    return find_secrets(docs, base + more).select(
        "doc_id",
        *map(count, kinds),
        F.sha2(joined(F.filter("spans", lambda s: s["kind"].isin(kinds))), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"))
