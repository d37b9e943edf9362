"""Packed sequences: every id lies in exactly one piece, as the tokenizer's own library gives it."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerlens.llm import sequence_packing
from ledgerlens.llm.sequence_packing import pack_documents, pack_lengths

TOKENIZER = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"


@pytest.mark.parametrize("block", [1, 3000, 1 << 20])
def test_documents_come_back(odd_docs, no_docs, monkeypatch, block):
    monkeypatch.setattr(sequence_packing, "BLOCK_IDS", block)
    pieces = pack_documents(odd_docs, TOKENIZER, 0, window=128).collect()
    documents, sequences = defaultdict(list), defaultdict(list)
    for piece in pieces:
        assert len(piece["ids"]) == 4 * piece["length"] > 0
        sequences[piece["sequence_id"]].append((piece["offset"], piece["length"]))
        documents[piece["key"], piece["doc_tokens"]].append((piece["start"], piece["ids"]))
    for parts in sequences.values():
        ends = np.cumsum([0, *(length for _, length in sorted(parts))]).tolist()
        assert [offset for offset, _ in sorted(parts)] == ends[:-1]
        assert ends[-1] <= 128 and ends[-1].bit_count() == 1
    library = Tokenizer.from_file(TOKENIZER)
    want = defaultdict(list)
    for key, text in odd_docs.select("doc_id", "text").collect():
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        want[key, len(ids)].append(np.array(ids, "<u4").tobytes())
    assert documents.keys() == want.keys()
    for key, texts in want.items():
        if len(texts) == 1:
            assert b"".join(ids for _, ids in sorted(documents[key])) == texts[0]
        else:  # repeated rows: the same pieces may be cut differently
            assert sum(len(ids) for _, ids in documents[key]) == sum(map(len, texts))
    assert pack_documents(no_docs, TOKENIZER, 0).count() == 0


def test_long_white_space_matches_the_library():
    with open(TOKENIZER, encoding="utf-8") as file:
        coder = sequence_packing.ByteLevelIds(file.read())
    for text in (" " * 1_500_000 + "a", "<|endoftext|> a<|endoftext|>", "é\x00　 \n\n b's"):
        assert coder.encode(text) == coder.full.encode(text, add_special_tokens=False).ids


def test_few_documents_are_cut():
    """Invented sizes like those of web texts: the solved combinations leave little to be cut."""
    sizes = np.exp(np.random.default_rng(1).normal(6, 1.3, 20_000)).astype(np.int64) + 1
    doc, start, length, sequence, offset = pack_lengths(sizes, 1024)
    pieces = np.bincount(doc)
    needed = -(-sizes // 1024)
    assert (pieces - needed).sum() < 0.02 * len(sizes)
    assert np.bincount(doc, length).tolist() == sizes.tolist()
    filled = np.bincount(sequence, length)
    assert (filled != 1024).sum() <= 10


@pytest.mark.parametrize("sizes", [[1], [1024], [600] * 50, [1, 2, 3], [1023, 1], [512] * 3, [10**6, 24]])
def test_any_sizes(sizes):
    doc, start, length, sequence, offset = pack_lengths(np.array(sizes), 1024)
    ids = defaultdict(set)
    for d, s, n in zip(doc.tolist(), start.tolist(), length.tolist()):
        assert not ids[d] & set(range(s, s + n))
        ids[d] |= set(range(s, s + n))
    assert [len(ids[d]) for d in range(len(sizes))] == sizes
    filled = np.bincount(sequence, length).astype(int).tolist()
    assert all(n <= 1024 and n.bit_count() == 1 for n in filled)
