"""Operators with one right result, against plain versions and the libraries they follow."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlens.llm import decontamination, line_dedup, quality_rules, queries, sentencepiece_codec, token_files
from tests.llm.conftest import rows_of

WORD = re.compile(r"[^\x20\x09-\x0D]+")
MODELS = os.environ["TOKENIZER_DIR"]


def pairs(docs):
    return [(r["doc_id"], r["text"] or "") for r in docs.select("doc_id", "text").collect()]


def test_pieces_match_the_library(odd_docs, no_docs):
    path = f"{MODELS}/piece_bpe_32k.model"
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    want = sorted(((i, ids := library.encode(t), library.decode(ids)) for i, t in pairs(odd_docs)), key=repr)
    assert rows_of(sentencepiece_codec.encode_documents(odd_docs, path)) == want
    assert sentencepiece_codec.encode_documents(no_docs, path).count() == 0


def test_long_runs_match_the_library():
    with open(f"{MODELS}/piece_bpe_32k.model", "rb") as file:
        model = file.read()
    codec, library = sentencepiece_codec.PieceCodec(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    # invented texts; the model has no piece for the first character
    for text in ("𓀀" * 3000, "a𓀀bc" * 2000, "漢字" * 5000, "abcab" * 5000, "𓀀", " 𓀀 "):
        ids = codec.encode(text)
        assert ids == library.encode(text)
        assert codec.decode(ids) == library.decode(ids)


def test_decoding_any_ids_matches_the_library():
    with open(f"{MODELS}/piece_bpe_32k.model", "rb") as file:
        model = file.read()
    codec, library = sentencepiece_codec.PieceCodec(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    rng = np.random.default_rng(1)
    for _ in range(2000):
        ids = rng.integers(0, 600, 8).tolist()
        assert codec.decode(ids) == library.decode(ids)


def plain_counts(text):
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    windows = defaultdict(list)
    for i in range(len(words) - 4):
        windows[tuple(words[i : i + 5])].append(i)
    repeated = {i + k for at in windows.values() if len(at) > 1 for i in at for k in range(5)}
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated), failed


def test_quality_counts(odd_docs, no_docs):
    found = quality_rules.judge_documents(odd_docs)
    want = sorted(((i, *plain_counts(t)) for i, t in pairs(odd_docs)), key=repr)
    assert rows_of(found.drop("kept")) == want
    assert found.where("base_failed and kept").count() == 0
    assert quality_rules.judge_documents(no_docs).count() == 0


def test_quality_limits_follow_the_group(spark):
    plain = " ".join(f"word{i}" for i in range(40))
    marked = " ".join(f"word{i}##" for i in range(40))  # usual in one source, an outlier in the other
    rows = [(i, plain + f" {i}", "en", "prose") for i in range(300)] + [(300 + i, marked + f" {i}", "en", "code") for i in range(300)]
    rows += [(600, marked, "en", "prose"), (601, marked, "en", "code")]
    kept = {r["doc_id"]: r["kept"] for r in quality_rules.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert [i for i, k in kept.items() if not k] == [600]


def test_repeated_lines_make_an_outlier(spark):
    """Invented documents of a source with long lines: one of them has the same few lines again and again."""
    line = lambda i: " ".join(f"w{i * 7 + k}" for k in range(4))
    rows = [(i, "\n".join(line(i * 20 + k) for k in range(20)), "en", "web") for i in range(300)]
    rows.append((300, "\n".join([*(line(9000 + k) for k in range(14)), *(line(9000 + k) for k in range(14))]), "en", "web"))
    found = quality_rules.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert [r["doc_id"] for r in found.where("not kept").collect()] == [300]


def plain_lines(docs):
    key = lambda line: "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\x0b\x0c\r"))
    order = lambda i: (i is None, i or 0)
    first = {}
    for i, t in docs:
        for k in map(key, t.split("\n")):
            if k not in first or order(i) < order(first[k]):
                first[k] = i
    for i, t in docs:
        lines = t.split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or first[key(x)] == i]
        yield i, len(lines), len(lines) - len(kept), "\n".join(kept)


@pytest.mark.parametrize("batches", [1, 7])
def test_repeated_lines_go(odd_docs, batches):
    found = line_dedup.drop_repeated_lines(odd_docs, batches=batches)
    assert found.columns == [*odd_docs.columns, "n_lines", "n_dropped"]
    found = found.select("doc_id", "n_lines", "n_dropped", F.coalesce("text", F.lit("")))
    assert rows_of(found) == sorted(plain_lines(pairs(odd_docs)), key=repr)


def test_null_texts_have_the_hash_of_an_empty_one(spark, odd_docs, tmp_path):
    odd_docs.write.parquet(str(tmp_path / "documents.parquet"))
    found = queries.unique_lines(spark, str(tmp_path))
    want = sorted(((i, n, d, sha256(t.encode()).hexdigest()) for i, n, d, t in plain_lines(pairs(odd_docs))), key=repr)
    assert rows_of(found) == want


def test_repeated_lines_of_tables(spark, no_docs, tables):
    docs = pairs(spark.read.parquet(f"{tables}/documents.parquet"))
    want = sorted(((i, n, d, sha256(t.encode()).hexdigest()) for i, n, d, t in plain_lines(docs)), key=repr)
    assert any(d for _, _, d, _ in want)
    assert rows_of(queries.unique_lines(spark, tables)) == want
    assert line_dedup.drop_repeated_lines(no_docs).count() == 0


def test_token_files_match_the_library(spark, odd_docs, no_docs, tmp_path):
    path = f"{MODELS}/word_bpe_49k.json"
    tokenizer = Tokenizer.from_file(path)
    token_files.write_token_files(odd_docs, path, str(tmp_path / "some"), 2)
    found = token_files.read_token_files(spark, str(tmp_path / "some")).orderBy("start").collect()
    want = Counter((i, *tokenizer.encode(t, add_special_tokens=False).ids, 2) for i, t in pairs(odd_docs))
    assert Counter((r["key"], *np.frombuffer(r["ids"], "<u4").tolist()) for r in found) == want
    assert [r["key"] or -1 for r in found] == sorted(r["key"] or -1 for r in found)
    assert [r["start"] for r in found] == np.cumsum([0, *(r["n_tokens"] for r in found)])[:-1].tolist()
    token_files.write_token_files(no_docs, path, str(tmp_path / "none"), 2)
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_token_file_index(spark, tables):
    tokenizer, start, want = Tokenizer.from_file(f"{MODELS}/word_bpe_49k.json"), 0, []
    for i, t in sorted(pairs(spark.read.parquet(f"{tables}/documents.parquet"))):
        ids = [*tokenizer.encode(t, add_special_tokens=False).ids, 2]
        want.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert rows_of(queries.token_file_index(spark, tables)) == sorted(want, key=repr)


@pytest.mark.parametrize("counts", [[0, 5], [1] * 300, [2**i for i in range(40)], [7, 7, 0, 1, 1, 1, 90]])
def test_code_is_complete_and_short(counts):
    lengths = token_files.code_lengths(np.array(counts), 12)
    used = lengths[lengths > 0].astype(int)
    assert lengths.max() <= 12 and ((lengths > 0) == (np.array(counts) > 0)).all()
    assert len(used) == 1 or (2.0**-used).sum() == 1
    codes = {format(c, f"0{n}b") for c, n in zip(token_files.canonical_codes(lengths).tolist(), lengths.tolist()) if n}
    assert len(codes) == len(used) and not any(a != b and b.startswith(a) for a in codes for b in codes)


def plain_leaks(docs, items, window=10):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    wanted = defaultdict(set)
    for name, t in items:
        words = word.findall(lower(t))
        n = min(window, len(words))
        for i in range(len(words) - n + 1) if n else ():
            wanted[tuple(words[i : i + n])].add(name)
    for i, t in docs:
        words, hit, names = word.findall(lower(t)), set(), set()
        for n in range(1, window + 1):
            for at in range(len(words) - n + 1):
                if (w := tuple(words[at : at + n])) in wanted:
                    hit |= {*range(at, at + n)}
                    names |= wanted[w]
        yield i, len(words), len(hit), sorted(str(x) for x in names - {None})


@pytest.mark.parametrize("block", [20, 50_000])
def test_benchmark_words(spark, odd_docs, no_docs, block, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", block)
    texts = sorted({t for _, t in pairs(odd_docs) if 5 < len(t) < 5000})
    items = [(i, t[i * 7 :]) for i, t in enumerate(texts[:12])] + [(3, texts[20]), (40, "Thing Thing of the thing"), (41, "the of"), (None, texts[9]), (43, None), (44, " .,")]
    table = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id long, text string, n_words int")
    found = decontamination.find_benchmark_words(odd_docs, table)
    got = sorted(((r["doc_id"], r["n_words"], sum(h["last"] - h["first"] for h in r["hits"]), r["items"]) for r in found.collect()), key=repr)
    assert got == sorted(plain_leaks(pairs(odd_docs), items), key=repr)
    assert decontamination.find_benchmark_words(no_docs, table).count() == 0
    assert decontamination.find_benchmark_words(odd_docs, table.limit(0)).where("size(hits) > 0").count() == 0


def test_benchmark_words_of_tables(spark, tables):
    items = [(r["item_id"], r["text"]) for r in spark.read.parquet(f"{tables}/benchmark.parquet").collect()]
    docs = pairs(spark.read.parquet(f"{tables}/documents.parquet"))
    want = [(i, n, h, len(x), sha256(",".join(x).encode()).hexdigest(), h > 0) for i, n, h, x in plain_leaks(docs, items)]
    assert any(row[2] for row in want)
    assert rows_of(queries.benchmark_leaks(spark, tables)) == sorted(want, key=repr)


def test_benchmark_text_is_cut_out(spark):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa"
    rows = [(1, f"Before it, {item}! and a longer tail of other words that stay here", 0), (2, item, 0), (3, None, 0)]
    left = decontamination.remove_benchmark_text(spark.createDataFrame(rows, "doc_id long, text string, hits int"), spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert rows_of(left) == [(1, "Before it, ! and a longer tail of other words that stay here", 0), (3, None, 0)]
