"""Removal of lines that an earlier document already holds.

Documents arrive in batches. The hashes of all lines seen so far lie in sorted runs; a new batch is
anti-joined with the runs, and what is new becomes a run of its own. Once a level has ``FAN_IN``
runs they are compacted into one of the next level, so a hash is rewritten only a few times however
many batches follow. Everything runs as built-in Spark operations.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.storage import stored

SPACES = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
FAN_IN = 3
HASH = ["h1", "h2"]


class LineRuns:
    """The first document of each line, in levelled sorted runs; no hash is in two runs."""

    def __init__(self) -> None:
        self.levels: list[list[DataFrame]] = [[]]

    def all(self) -> DataFrame | None:
        runs = [run for level in self.levels for run in level]
        return reduce(DataFrame.union, runs) if runs else None

    def add(self, lines: DataFrame) -> None:
        """Take in a batch with columns ``h1``, ``h2`` and ``doc``; earlier batches win."""
        new = lines.groupBy(*HASH).agg(F.min("doc").alias("first"))
        known = self.all()
        if known is not None:
            new = new.join(known, HASH, "left_anti")
        self.levels[0].append(self._write(new))
        for level, runs in enumerate(self.levels):
            if len(runs) < FAN_IN:
                break
            if level + 1 == len(self.levels):
                self.levels.append([])
            self.levels[level + 1].append(self._write(reduce(DataFrame.union, runs)))
            self.levels[level] = []

    @staticmethod
    def _write(run: DataFrame) -> DataFrame:
        return stored(run.sortWithinPartitions(*HASH), "line-run")


def line_key(line: Column) -> Column:
    """What makes lines equal: no white space at the ends, A-Z in lower case."""
    bare = F.btrim(line, F.lit(SPACES))
    return F.when(F.octet_length(bare) == F.length(bare), F.lower(bare)).otherwise(F.translate(bare, UPPER, LOWER))


def drop_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", least_chars: int = 10, batches: int = 4) -> DataFrame:
    """``docs`` with ``text`` rid of lines that a document with a smaller key holds, plus ``n_lines`` and ``n_dropped``.

    Lines whose key has fewer than ``least_chars`` characters stay. ``n_lines`` counts before
    dropping; null and empty texts have one empty line. Rows that share a document key are one
    document. Those without a key count as one document that follows all others. Lines are
    compared by two 64-bit hashes. ``batches`` ranges of keys are taken in one after another.
    """
    names = docs.columns
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    doc = F.coalesce(F.col(f"`{key}`").cast("bigint"), F.lit((1 << 63) - 1))
    rows = docs.select(F.struct(*(F.col(f"`{name}`") for name in names)).alias("row"), doc.alias("doc"), body.alias("body"), F.xxhash64(body).alias("body_hash"))
    line = rows.select("doc", "body_hash", F.posexplode(F.split("body", "\n")).alias("at", "line")).withColumn("line", line_key(F.col("line")))
    lines = stored(line.where(F.length("line") >= least_chars).select(
        "doc", "body_hash", "at", F.xxhash64(F.lit(1), "line").alias("h1"), F.xxhash64(F.lit(2), "line").alias("h2")), "line-hashes")

    edges = lines.select(F.percentile_approx("doc", [i / batches for i in range(1, batches)], 1000)).first()[0] or []
    runs = LineRuns()
    low = None
    for high in [*sorted(set(edges)), None]:
        inside = F.lit(True) if low is None else F.col("doc") > low
        runs.add(lines.where(inside if high is None else inside & (F.col("doc") <= high)))
        low = high

    later = lines.join(runs.all(), HASH).where(F.col("first") < F.col("doc"))
    drops = later.groupBy("doc", "body_hash").agg(F.collect_set("at").alias("drops"))
    joined = rows.join(drops, ["doc", "body_hash"], "left").withColumn("n_lines", F.size(F.split("body", "\n")))
    kept = F.array_except(F.sequence(F.lit(0), F.col("n_lines") - 1), F.col("drops"))
    remaining = F.transform(F.array(F.split("body", "\n")), lambda parts: F.array_join(F.transform(kept, lambda i: parts[i]), "\n"))[0]
    return joined.select(
        *(F.when(F.col("drops").isNull(), F.col("row")[name]).otherwise(remaining).alias(name) if name == text else F.col("row")[name].alias(name) for name in names),
        F.col("n_lines").cast("bigint").alias("n_lines"),
        F.coalesce(F.size("drops"), F.lit(0)).cast("bigint").alias("n_dropped"))
