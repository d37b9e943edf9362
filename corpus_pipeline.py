"""Turns the table of documents into encoded training text.

Documents pass five stages. Each stage reads what the one before it wrote, so a lost
executor costs no more than the work of the running stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.decontamination import remove_benchmark_text
from ledgerlens.llm.line_dedup import drop_repeated_lines
from ledgerlens.llm.ngram_join import link_documents
from ledgerlens.llm.queries import PIECE_MODEL
from ledgerlens.llm.sentencepiece_codec import encode_documents
from ledgerlens.llm.storage import stored
from ledgerlens.llm.trusted_text import keep_good_documents


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _with_length(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of ``docs``, with ``n_chars`` brought into line with the text."""
    return docs.withColumn("n_chars", F.length("text").cast("bigint")).select(columns)


def reject_bad_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that read like trusted text.

    Null and empty texts stay; rows that repeat an id are judged each by their own text.
    """
    return keep_good_documents(docs, _table(spark, tables_dir, "labels"))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each line stays only in the first document that has it; documents left without text go.

    First is the smallest id, null last; rows that share an id count as one document. Null and
    empty texts stay as they are.
    """
    others = [name for name in docs.columns if name not in ("doc_id", "text")]
    packed = docs.select("doc_id", "text", F.struct([F.col(f"`{name}`") for name in others] or [F.lit(1)]).alias("others"))
    kept = drop_repeated_lines(packed).where((F.col("n_dropped") == 0) | (F.btrim("text") != ""))
    return _with_length(kept.select("doc_id", "text", *(F.col("others")[name].alias(name) for name in others)), docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its 5-word shingles: the first one of the table.

    Rows are told apart by their place, so one of several equal rows stays, and rows that share an id are
    judged each by their own text. Null and wordless texts stay.
    """
    place = "place"
    while place in docs.columns:
        place += "_"
    placed = stored(docs.withColumn(place, F.monotonically_increasing_id()), "placed-documents")
    copies = link_documents(placed, key=place, size=5, percent=80).where(F.col(place) != F.col("component_id")).select(place)
    return placed.join(copies, place, "left_anti").select(docs.columns)


def remove_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Text without benchmark passages, and no documents that mainly consist of them; null texts and repeated rows stay."""
    return _with_length(remove_benchmark_text(docs, _table(spark, tables_dir, "benchmark")), docs.columns)


def encode_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each row; a null text has none."""
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)).select("doc_id", "ids")


STAGES = [
    ("quality classifier", reject_bad_documents),
    ("line dedup", remove_repeated_lines),
    ("n-gram join", keep_one_of_each_group),
    ("benchmark decontamination", remove_benchmarks),
    ("sentencepiece encoding", encode_text),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages in turn, from the table of documents to token ids."""
    docs = _table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), "pipeline")
    return docs
