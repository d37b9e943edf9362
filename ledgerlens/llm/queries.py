"""The text operators applied to whole tables, each with its production settings.

Every function takes the session and the folder that holds the tables, and returns one row per
document: what the operator decided, with digests in place of long texts and id lists.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import decontamination, line_dedup, ngram_join, quality_rules, recurrent_lm, sentencepiece_codec, sequence_packing, source_audit, spelling, substring_dedup, token_files, toxicity
from ledgerlens.llm.storage import new_folder, stored

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
#: The id that ends each document in token files.
END_ID = 2
#: The id that ends each document in packed sequences.
PACKED_END_ID = 0


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def piece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents as SentencePiece ids, and the text that decoding gives back."""
    coded = sentencepiece_codec.encode_documents(_table(spark, tables_dir, "documents"), _tokenizer(PIECE_MODEL))
    return coded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule-based quality of documents, with thresholds for each language and source."""
    return quality_rules.judge_documents(_table(spark, tables_dir, "documents"))


def unique_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the lines that an earlier document holds."""
    kept = line_dedup.drop_repeated_lines(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents written to Huffman-coded token files, as read back from them."""
    folder = new_folder(spark, "token-files")
    token_files.write_token_files(_table(spark, tables_dir, "documents"), _tokenizer(WORD_TOKENIZER), folder, END_ID)
    return token_files.read_token_files(spark, folder).select(
        F.col("key").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of documents that also stand in benchmark items."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    found = decontamination.find_benchmark_words(docs, _table(spark, tables_dir, "benchmark"))
    n_hit = F.aggregate("hits", F.lit(0).cast("bigint"), lambda n, h: n + h["last"] - h["first"])
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share most of their 4-word shingles."""
    return ngram_join.link_documents(_table(spark, tables_dir, "documents"))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents scored for toxicity, learning from two thirds of the labels."""
    return toxicity.score_toxicity(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the 200-byte strings that occur anywhere else."""
    docs = _table(spark, tables_dir, "documents").withColumn("text", F.coalesce("text", F.lit("")))
    own = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.octet_length("text").cast("bigint").alias("n_bytes"), F.sha2("text", 256).alias("whole"))
    removed = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["last"] - s["first"])
    found = substring_dedup.find_repeats(docs).select("text_hash", removed.alias("n_removed"), F.size("spans").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("rest"))
    return own.join(found, "text_hash", "left").select(
        "doc_id", "n_bytes", F.coalesce("n_removed", F.lit(0).cast("bigint")).alias("n_removed"),
        F.coalesce("n_spans", F.lit(0).cast("bigint")).alias("n_spans"), F.coalesce("rest", "whole").alias("kept_sha256"))


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents scored by a recurrent language model that learns from six sevenths of them."""
    return recurrent_lm.score_documents(_table(spark, tables_dir, "documents"))


def spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words with the frequent spelling that each is probably a variant of."""
    words = stored(spelling.frequent_words(_table(spark, tables_dir, "documents")), "words")
    return spelling.group_spellings(words)


def source_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far sources of one language differ in their words, and by which words."""
    return source_audit.compare_sources(_table(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's ids lie in the training sequences of 1024 ids."""
    packed = sequence_packing.pack_documents(_table(spark, tables_dir, "documents"), _tokenizer(BYTE_TOKENIZER), PACKED_END_ID)
    return packed.select(F.col("key").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
