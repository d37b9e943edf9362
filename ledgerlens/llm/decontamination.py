"""Removal of benchmark passages from training text.

All test items go into one suffix automaton, which holds every run of words of every item. Training
text is streamed through it word by word; the state tells the longest run of words ending here
that some item contains. Runs that reach the window length are hits.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.batches import LOWER_ASCII, slices, texts
from ledgerlens.llm.storage import stored

WINDOW = 10
#: Item words in one automaton, about 1 kB each; more items are matched in further passes.
BLOCK_WORDS = 50_000
#: ASCII letters and digits and everything beyond ASCII belong to words.
WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in LOWER_ASCII)
WORD = re.compile(rb"[^ ]+")


def words_of(text: str) -> list[bytes]:
    """Lower-cased (A-Z) runs of letters, digits and non-ASCII characters."""
    return text.encode().translate(WORD_BYTES).split()


class ItemAutomaton:
    """Suffix automaton of the items' words, with the items behind each run of words."""

    def __init__(self, items: Iterable[tuple[str | None, list[bytes]]], window: int = WINDOW):
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.items: list[set[str]] = [set()]
        self.whole: list[dict[int, set[str]]] = [{}]  # length of a short item -> its names
        self.least = window
        for name, words in items:
            if not words:
                continue
            state, path = 0, []
            for word in words:
                state = self._extend(state, word)
                path.append(state)
            for at in path:
                self.items[at] |= {name} - {None}
            if len(words) < window:
                self.least = min(self.least, len(words))
                self.whole[state].setdefault(len(words), set()).update({name} - {None})
        for state in sorted(range(1, len(self.length)), key=self.length.__getitem__, reverse=True):
            self.items[self.link[state]] |= self.items[state]
        for state in sorted(range(1, len(self.length)), key=self.length.__getitem__):
            if shorter := self.whole[self.link[state]]:
                self.whole[state] = {**shorter, **self.whole[state]}

    def _state(self, length: int, follows: dict[bytes, int], link: int) -> int:
        for column, value in ((self.next, follows), (self.link, link), (self.length, length), (self.items, set()), (self.whole, {})):
            column.append(value)
        return len(self.length) - 1

    def _split(self, state: int, word: bytes, target: int) -> int:
        """A state of its own for the runs that reach ``target`` from ``state`` or a shorter run."""
        copy = self._state(self.length[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: bytes) -> int:
        known = self.next[last].get(word)
        if known is not None:  # another item begins alike
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        new = self._state(self.length[last] + 1, {}, 0)
        state = last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            target = self.next[state][word]
            self.link[new] = target if self.length[target] == self.length[state] + 1 else self._split(state, word, target)
        return new

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Hit word ranges, merged, and the names of the items whose windows occur."""
        follows, link, length, least = self.next, self.link, self.length, self.least
        spans: list[tuple[int, int]] = []
        names: set[str] = set()
        state = run = 0
        start = follows[0]
        for at, word in enumerate(words):
            target = follows[state].get(word)
            if target is None:
                if word not in start:
                    state = run = 0
                    continue
                while target is None:
                    state = link[state]
                    target = follows[state].get(word)
                run = length[state]
            state = target
            run += 1
            if run >= least:
                self._hit(state, run, at + 1, spans, names)
        return spans, names

    def _hit(self, state: int, run: int, end: int, spans: list[tuple[int, int]], names: set[str]) -> None:
        size = 0
        for n, whole in self.whole[state].items():
            if n <= run:
                size = max(size, n)
                names |= whole
        if run >= self.window:
            size = self.window
            while self.length[self.link[state]] >= self.window:
                state = self.link[state]
            names |= self.items[state]
        if size:
            start = end - size
            while spans and spans[-1][1] >= start:
                start = min(start, spans.pop()[0])
            spans.append((start, end))


def _blocks(benchmark: DataFrame, item: str, text: str) -> Iterator[list[tuple[str | None, list[bytes]]]]:
    block, size = [], 0
    for name, value in benchmark.select(F.col(f"`{item}`").cast("string"), F.col(f"`{text}`")).toLocalIterator():
        words = words_of(value or "")
        block.append((name, words))
        size += len(words)
        if size >= BLOCK_WORDS:
            yield block
            block, size = [], 0
    yield block


def find_benchmark_words(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", window: int = WINDOW) -> DataFrame:
    """``docs`` plus ``n_words``, ``hits`` (word ranges ``first`` to before ``last``) and ``items``.

    A word is hit if it lies in ``window`` consecutive words that an item also contains, or in an
    occurrence of a whole shorter item. ``items`` lists the items with such occurrences, once each
    and sorted as text; an item without a name hits words but is not listed. Null has no words. The benchmark is
    a stated set of queries: it is read in blocks of bounded size, one pass over ``docs`` for each.
    """
    kept = [name for name in docs.columns if name not in ("n_words", "hits", "items")]
    schema = ", ".join([*(f"`{name}` {docs.schema[name].dataType.simpleString()}" for name in kept), "n_words bigint, hits array<struct<first:int,last:int>>, items array<string>"])
    found = docs.select(*(F.col(f"`{name}`") for name in kept), F.lit(None).cast("bigint").alias("n_words"), F.expr("cast(array() as array<struct<first:int,last:int>>)").alias("hits"), F.expr("cast(array() as array<string>)").alias("items"))
    for n, block in enumerate(_blocks(benchmark, item, "text")):
        if n:
            found = stored(found, "benchmark-hits")
        found = found.mapInArrow(_scanner(docs.sparkSession.sparkContext.broadcast(block), text, window), schema)
    return found


def _scanner(block, text: str, window: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = ItemAutomaton(block.value, window)
        for batch in slices(batches, text):
            counts, hits, items = [], [], []
            for value, old_hits, old_items in zip(texts(batch, text), batch.column("hits").to_pylist(), batch.column("items").to_pylist()):
                words = words_of(value)
                spans, names = automaton.scan(words)
                counts.append(len(words))
                hits.append(_merged([*spans, *((h["first"], h["last"]) for h in old_hits)] if old_hits else spans))
                items.append(sorted({*names, *old_items}))
            kind = pa.struct([("first", pa.int32()), ("last", pa.int32())])
            added = [pa.array(counts, pa.int64()), pa.array([[{"first": a, "last": b} for a, b in h] for h in hits], pa.list_(kind)), pa.array(items, pa.list_(pa.string()))]
            n = batch.num_columns - 3
            yield pa.RecordBatch.from_arrays([*batch.columns[:n], *added], batch.schema.names)

    return scan


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and out[-1][1] >= a:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def without_words(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without the given word ranges, each with what stands between its words."""
    raw = text.encode()
    places = [m.span() for m in WORD.finditer(raw.translate(WORD_BYTES))]
    parts, at = [], 0
    for first, last in spans:
        parts.append(raw[at : places[first][0]])
        at = places[last - 1][1]
    return b"".join([*parts, raw[at:]]).decode()


def remove_benchmark_text(docs: DataFrame, benchmark: DataFrame, text: str = "text", most_covered: float = 0.5, window: int = WINDOW) -> DataFrame:
    """``docs`` with hit words cut out of ``text``; documents with over ``most_covered`` of their words hit go."""
    others = [name for name in docs.columns if name != text]
    rows = docs.select(F.struct(F.lit(0).alias("_"), *(F.col(f"`{name}`") for name in others)).alias("row"), F.col(f"`{text}`").alias("text"))
    found = find_benchmark_words(rows, benchmark, window=window)
    covered = F.aggregate("hits", F.lit(0), lambda n, h: n + h["last"] - h["first"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hits = batch.column("hits").to_pylist()
            values = [without_words(value, [(h["first"], h["last"]) for h in some]) if some else value for value, some in zip(batch.column("text").to_pylist(), hits)]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(values, pa.string())], ["row", "text"])

    kept = found.where(covered <= most_covered * F.col("n_words")).select("row", "text", "hits")
    left = kept.mapInArrow(cut, f"row {rows.schema['row'].dataType.simpleString()}, text string")
    return left.select(*(F.col("text").alias(text) if name == text else F.col("row")[name].alias(name) for name in docs.columns))
