"""How far the vocabulary of each source departs from the others of its language.

Tasks count terms in packed integers and hand on one row per term, not per occurrence. The terms
that enough documents of a language use are kept. Two sources are compared by
a symmetric chi-squared distance between their smoothed term frequencies, in whole numbers, so
that results don't depend on the order of the work.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.batches import LOWER_ASCII, slices, texts
from ledgerlens.llm.storage import stored
from ledgerlens.llm.term_counts import PADDING, count_terms, find_runs, terms_at

#: Documents of a language that a term must occur in.
LEAST_DOCS = 10
#: Terms listed for each source.
TOP_TERMS = 10
#: Frequencies are parts of this number.
SCALE = 10**9
#: Text counted at once, in bytes.
COUNTED_BYTES = 6 << 20
#: Frequencies compared at once.
COMPARED = 1 << 20

_LETTER = np.ones(256, bool)  # letters, and all bytes of characters beyond ASCII
_LETTER[:128] = [chr(i).isalpha() for i in range(128)]

COUNTS = "lang string, source string, term string, n bigint, docs bigint"
FOUND = "lang string, source string, part string, item string, value bigint"


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text", COUNTED_BYTES):
        values = [text.encode() for text in texts(batch)]
        groups: dict[tuple[str, str], int] = {}
        own = [groups.setdefault(pair, len(groups)) for pair in zip(batch["lang"].to_pylist(), batch["source"].to_pylist())]
        raw = np.frombuffer(b"\n".join([*values, PADDING]).translate(LOWER_ASCII), np.uint8)
        starts, lengths = find_runs(_LETTER[raw])
        ends = np.cumsum([len(value) + 1 for value in values])
        doc = np.searchsorted(ends, starts, side="right")
        at, n, docs = count_terms(raw, starts, lengths, np.array(own)[doc], doc)
        names = list(groups)
        group = pa.array(np.array(own)[doc[at]])
        yield pa.RecordBatch.from_arrays(
            [pa.array([name[i] for name in names], pa.string()).take(group) for i in (0, 1)] + [terms_at(raw, starts[at], lengths[at]), pa.array(n), pa.array(docs)],
            ["lang", "source", "term", "n", "docs"])


def kept_terms(docs: DataFrame, least_docs: int = LEAST_DOCS) -> DataFrame:
    """Terms that at least ``least_docs`` documents of a language hold: ``lang``, ``term``, ``n``, ``by_source``.

    ``by_source`` lists the sources with the term and its count there. Terms are runs of letters and of characters
    beyond ASCII, with A-Z in lower case. Null texts, languages and sources count as empty;
    repeated rows count as documents of their own.
    """
    empty = lambda name: F.coalesce(F.col(f"`{name}`").cast("string"), F.lit("")).alias(name)
    counts = docs.select(empty("text"), empty("lang"), empty("source")).mapInArrow(_count_batches, COUNTS)
    counts = counts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    return (counts.groupBy("lang", "term")
            .agg(F.sum("docs").alias("docs"), F.sum("n").alias("n"), F.collect_list(F.struct("source", "n")).alias("by_source"))
            .where(F.col("docs") >= least_docs).drop("docs"))


def share(count: np.ndarray, total: int, terms: int) -> np.ndarray:
    """1 + floor(SCALE * (count + 2) / (total + 2 * terms)), exactly: a long division with three digits of 1000."""
    whole = total + 2 * terms
    rest, quotient = count.astype(np.int64) + 2, np.zeros(count.shape, np.int64)
    for _ in range(3):
        quotient = quotient * 1000 + rest * 1000 // whole
        rest = rest * 1000 % whole
    return quotient + 1


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


class _Comparison:
    """Distances between the sources of a language, and each source's most typical terms, as terms come in."""

    def __init__(self, sources: dict[str, int], total: int, terms: int, top: int):
        self.sources, self.total, self.terms, self.top = sources, total, terms, top
        self.names = {name: i for i, name in enumerate(sources)}
        self.sums = np.zeros((len(sources), len(sources)), np.int64)
        self.best: list[list[tuple[int, str]]] = [[] for _ in sources]

    def add(self, names: list[str], n: np.ndarray, source: np.ndarray, term: np.ndarray, count: np.ndarray) -> None:
        """Terms with their counts ``n``; ``count`` of ``term`` in ``source`` is given where it isn't 0."""
        table = np.zeros((len(self.sources), len(names)), np.int64)
        table[source, term] = count
        seen = table > 0
        for i, total in enumerate(self.sources.values()):
            table[i] = share(table[i], total, self.terms)
        usual = share(n, self.total, self.terms)
        for i, own in enumerate(table):
            self.sums[i, i + 1 :] += distance(table[i + 1 :], own).sum(axis=1)
            typical = np.flatnonzero(seen[i] & (own > usual))
            value = distance(own[typical], usual[typical])
            if len(value) > self.top:
                high = value >= np.partition(value, -self.top)[-self.top]  # ties stay
                typical, value = typical[high], value[high]
            self.best[i] = sorted([*self.best[i], *((-v, names[t].encode()) for v, t in zip(value.tolist(), typical.tolist()))])[: self.top] if len(value) else self.best[i]

    def rows(self, lang: str) -> Iterator[tuple]:
        names, sums = list(self.sources), self.sums + self.sums.T
        for i, own in enumerate(names):
            yield from ((lang, own, "pair", other, int(sums[i, j])) for j, other in enumerate(names) if j != i)
            yield from ((lang, own, "term", term.decode(), -value) for value, term in self.best[i])


def compare_sources(docs: DataFrame, least_docs: int = LEAST_DOCS, top: int = TOP_TERMS) -> DataFrame:
    """Distances between all sources of a language, and the terms that set each source apart.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. Part ``pair`` has a row for each other source of the
    language, the most distant first; part ``term`` the ``top`` terms that the source uses more than its
    language does. Ties go by the bytes of the item. A source with no kept terms is compared like the rest; a
    language with no kept terms has distances of 0. Each task knows the list of sources: the result has a row
    for every pair of them, so the list is far smaller than the result.
    """
    spark = docs.sparkSession
    kept = stored(kept_terms(docs, least_docs), "kept-terms")
    empty = lambda name: F.coalesce(F.col(f"`{name}`").cast("string"), F.lit("")).alias(name)
    groups = docs.select(empty("lang"), empty("source")).distinct()
    sizes = kept.select("lang", F.explode("by_source").alias("s")).groupBy("lang", "s.source").agg(F.sum("s.n").alias("n"))
    langs = kept.groupBy("lang").agg(F.sum("n").alias("total"), F.count("*").alias("terms"))
    known = groups.join(sizes, ["lang", "source"], "left").join(langs, "lang", "left").na.fill(0).orderBy("lang", "source").collect()
    sources: dict[str, dict[str, int]] = {}
    for row in known:
        sources.setdefault(row["lang"], {})[row["source"]] = row["n"]
    totals = {row["lang"]: (row["total"], row["terms"]) for row in known}

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_: dict[str, _Comparison] = {}
        for batch in batches:
            langs = np.array(batch["lang"].to_pylist(), object)
            for lang in dict.fromkeys(langs):
                state = open_.get(lang) or open_.setdefault(lang, _Comparison(sources[lang], *totals[lang], top))
                rows = np.flatnonzero(langs == lang)
                for at in range(0, len(rows), step := max(1, COMPARED // len(state.sources))):
                    part = pa.RecordBatch.from_arrays(batch.columns, batch.schema.names).take(pa.array(rows[at : at + step]))
                    lists = part["by_source"]
                    flat = lists.flatten()
                    term = np.repeat(np.arange(part.num_rows), np.diff(lists.offsets.to_numpy()))
                    source = np.array([state.names[name] for name in flat.field("source").to_pylist()])
                    state.add(part["term"].to_pylist(), part["n"].to_numpy(), source, term, flat.field("n").to_numpy())
        rows = [row for lang, state in open_.items() for row in state.rows(lang)]
        for at in range(0, len(rows), 10_000):
            columns = list(zip(*rows[at : at + 10_000]))
            yield pa.RecordBatch.from_arrays([*(pa.array(c, pa.string()) for c in columns[:4]), pa.array(columns[4], pa.int64())], ["lang", "source", "part", "item", "value"])

    found = kept.mapInArrow(compare, FOUND)
    other = groups.select("lang", F.col("source").alias("item"))
    pairs = groups.join(other, "lang").where("source != item").select("lang", "source", F.lit("pair").alias("part"), "item", F.lit(0).cast("bigint").alias("value"))
    summed = found.unionByName(pairs).groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return summed.withColumn("rank", F.row_number().over(order)).where((F.col("part") == "pair") | (F.col("rank") <= top))
