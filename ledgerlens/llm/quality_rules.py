"""Rule-based quality filter whose thresholds follow the corpus.

Fixed limits suit one kind of text. Here each language and source gets its own: the measures of
its documents go into quantile sketches, and a document is an outlier if a measure lies far
beyond the upper quartile of its group. Sketches of small groups are too coarse, so these use the
merged sketches of their language. Everything runs as built-in Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.storage import stored

WINDOW = 5
SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
#: Measure -> least distance between upper quartile and limit, so that even texts aren't outliers.
MEASURES = {"symbol_rate": 0.25, "repeat_rate": 0.1, "dup_line_rate": 0.2, "word_length": 4.0}
#: Quartile distances above the upper quartile that still count as ordinary.
SPREAD = 6.0
#: Documents a group needs for thresholds of its own.
LEAST_DOCS = 200
#: Groups with fewer rows than this are sent to every task; a larger table is joined by shuffling.
SMALL_GROUPS = 10_000


def _bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` worked out once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def _words(text: Column) -> Column:
    trimmed = F.btrim(text, F.lit(SPACES))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[ \t-\r]+"))


def _repeated_words(words: Column) -> Column:
    """Words inside windows of five that occur at least twice in the text."""

    def covered(windows: Column) -> Column:
        order = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def positions(rows: Column) -> Column:
            last = F.size(rows) - 1
            twin = F.transform(rows, lambda r, j: F.when(
                ((j > 0) & (F.get(rows, j - 1)["h"] == r["h"])) | ((j < last) & (F.get(rows, j + 1)["h"] == r["h"])), r["i"]))
            return F.sort_array(F.filter(twin, lambda i: i.isNotNull()))

        starts = _bound(order, positions)
        total = F.aggregate(
            starts, F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("at")),
            lambda acc, i: F.struct((acc["n"] + F.least(F.lit(WINDOW), i - acc["at"])).alias("n"), i.alias("at")))
        return total["n"]

    def of_hashes(hashes: Column) -> Column:
        n = F.size(hashes) - WINDOW
        windows = F.transform(F.sequence(F.lit(0), n), lambda i: F.xxhash64(*(F.get(hashes, i + k) for k in range(WINDOW))))
        some = _bound(windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(0))
        return F.when(n >= 1, some).otherwise(0)

    return _bound(F.transform(words, lambda w: F.xxhash64(w)), of_hashes)


def measure_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts the rules use: ``n_words``, ``word_chars``, ``n_symbols``, ``n_lines`` with a word, ``n_dup_lines``, ``n_repeat_words``.

    Null has no words. Windows are compared by 64-bit hashes within one text.
    """
    value = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    lines = F.filter(F.split(value, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    counted = _bound(_words(value), lambda w: F.struct(F.size(w).alias("n"), _repeated_words(w).alias("repeated")))
    return docs.withColumns({"_words": counted, "_lines": lines}).select(
        *(F.col(f"`{name}`") for name in docs.columns),
        F.col("_words.n").cast("bigint").alias("n_words"),
        F.length(F.translate(value, SPACES, "")).cast("bigint").alias("word_chars"),
        (F.length(value) - F.length(F.translate(value, SYMBOLS, ""))).cast("bigint").alias("n_symbols"),
        F.size("_lines").cast("bigint").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint").alias("n_dup_lines"),
        F.col("_words.repeated").cast("bigint").alias("n_repeat_words"))


def group_limits(measured: DataFrame) -> DataFrame:
    """Upper limit of each measure per ``lang`` and ``source`` (null is a group of its own)."""
    sketches = measured.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *(F.kll_sketch_agg_double(name).alias(name) for name in MEASURES))
    wide = sketches.groupBy("lang").agg(*(F.kll_merge_agg_double(name).alias(f"{name}_lang") for name in MEASURES))
    both = sketches.join(wide, sketches["lang"].eqNullSafe(wide["lang"])).drop(wide["lang"])

    def limit(name: str) -> Column:
        sketch = F.when(F.col("n") >= LEAST_DOCS, F.col(name)).otherwise(F.col(f"{name}_lang"))
        low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
        return (high + F.greatest(SPREAD * (high - low), F.lit(MEASURES[name]))).alias(f"{name}_limit")

    return both.select("lang", "source", *(limit(name) for name in MEASURES))


def judge_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """One row per document: the counts, ``base_failed`` and ``kept``.

    ``base_failed`` marks texts under 10 words and those with over a fifth of their words in
    repeated passages. Thresholds are taken from the other documents, and ``kept`` is false for
    outliers as well. Repeated keys stay repeated; further columns of ``docs`` are left out.
    """
    picked = docs.select(*(F.col(f"`{old}`").alias(new) for old, new in ((key, "key"), (text, "text"), (lang, "lang"), (source, "source"))))
    per_word = lambda name: F.col(name) / F.greatest(F.col("n_words"), F.lit(1))
    counts = stored(measure_documents(picked).drop("text"), "quality-counts")
    rated = counts.withColumns({
        "base_failed": (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")),
        "symbol_rate": per_word("n_symbols"), "repeat_rate": per_word("n_repeat_words"),
        "dup_line_rate": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)), "word_length": per_word("word_chars")})
    limits = stored(group_limits(rated.where(~F.col("base_failed"))), "quality-limits")
    if limits.count() < SMALL_GROUPS:
        limits = F.broadcast(limits)
    same = rated["lang"].eqNullSafe(limits["lang"]) & rated["source"].eqNullSafe(limits["source"])
    ordinary = F.lit(True)
    for name in MEASURES:
        ordinary &= F.col(name) <= F.coalesce(F.col(f"{name}_limit"), F.col(name))
    return rated.join(limits, same, "left").select(
        F.col("key").alias(key), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & ordinary).alias("kept"))
