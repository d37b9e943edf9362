"""Token ids of a corpus in compact files: Huffman-coded, ordered by document, read in parallel.

Ids are counted over the whole corpus, and frequent ids get short codes. The codes are canonical,
so the code length of each id is all that a reader needs; no code is longer than ``LONGEST`` bits,
so one table look-up decodes an id. Every ``BLOCK`` ids the bit position is recorded: blocks are
decoded independently of one another, here many at a time.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterator
from unicodedata import is_normalized

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlens.llm.batches import LOWER_ASCII, kept, only, ragged, slices, texts
from ledgerlens.llm.byte_level import ids_follow_merges, token_bytes
from ledgerlens.llm.storage import stored

#: Bits of the longest code; 2**LONGEST must exceed the vocabulary.
LONGEST = 18
#: Ids between two recorded bit positions.
BLOCK = 512
#: Encoded words kept in a worker, about 250 bytes each.
REMEMBERED = 500_000


# --- Huffman code ---------------------------------------------------------------------------


def code_lengths(counts: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """Code length per id with the fewest bits in total, none over ``longest``; 0 for unused ids.

    Package-merge: each level holds the leaves and the paired packages of the level before, in
    order of weight; the cheapest 2n - 2 of the last level tell how often each leaf is used.
    """
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << longest:
        raise ValueError(f"{len(used)} ids need codes of more than {longest} bits")
    used = used[np.argsort(counts[used], kind="stable")]
    leaves = counts[used].astype(np.float64)
    levels, row = [], leaves
    for _ in range(longest):
        is_leaf = np.ones(len(leaves), bool)
        if levels:
            pairs = row[: len(row) // 2 * 2].reshape(-1, 2).sum(axis=1)
            both = np.concatenate([leaves, pairs])
            order = np.argsort(both, kind="stable")
            row, is_leaf = both[order], order < len(leaves)
        levels.append(is_leaf)
    take = 2 * len(leaves) - 2
    for is_leaf in reversed(levels):
        n_leaves = int(is_leaf[:take].sum())
        lengths[used[:n_leaves]] += 1
        take = 2 * (take - n_leaves)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """The code of each id: ids in order of (length, id) get consecutive codes."""
    codes = np.zeros(len(lengths), np.uint64)
    used = np.flatnonzero(lengths)
    used = used[np.lexsort((used, lengths[used]))]
    width = lengths[used].astype(np.int64)
    # at full width, each code starts where the one before it ends
    starts = np.concatenate([[0], np.cumsum(1 << (64 - 8 - width))[:-1]]) if len(used) else width
    codes[used] = starts >> (56 - width)
    return codes


def pack(ids: np.ndarray, sizes: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> tuple[list[bytes], list[np.ndarray]]:
    """Bit strings of several documents, whose ids follow each other, and their blocks' bit positions."""
    if not len(ids):
        return [b""] * len(sizes), [np.zeros(0, np.int32)] * len(sizes)
    width = lengths[ids].astype(np.int64)
    ends = np.concatenate([[0], np.cumsum(width)])
    edges = np.concatenate([[0], np.cumsum(sizes)])
    words = (ends[edges[1:]] - ends[edges[:-1]] + 31) // 32  # each document starts with a new 32-bit word
    first_word = np.concatenate([[0], np.cumsum(words)])
    at = ends[:-1] + np.repeat(first_word[:-1] * 32 - ends[edges[:-1]], sizes)
    value = codes[ids] << (64 - width - (at & 31)).astype(np.uint64)
    word = at >> 5
    starts = np.flatnonzero(np.diff(word, prepend=-1))
    out = np.zeros(first_word[-1] + 1, np.uint32)
    out[word[starts]] = np.bitwise_or.reduceat(value >> np.uint64(32), starts)
    lasts = np.concatenate([starts[1:], [len(ids)]]) - 1  # only the last code of a word runs into the next
    out[word[lasts] + 1] |= (value[lasts] & np.uint64(0xFFFFFFFF)).astype(np.uint32)
    raw = out.astype(">u4").tobytes()
    bits = [raw[a * 4 : b * 4] for a, b in zip(first_word[:-1].tolist(), first_word[1:].tolist())]
    marks = [(at[a:b:BLOCK] - at[a]).astype(np.int32) if b > a else np.zeros(0, np.int32) for a, b in zip(edges[:-1].tolist(), edges[1:].tolist())]
    return bits, marks


def decoding_table(lengths: np.ndarray) -> np.ndarray:
    """For each value of the next ``LONGEST`` bits: id * 32 + code length."""
    table = np.zeros(1 << LONGEST, np.int64)
    used = np.flatnonzero(lengths)
    used = used[np.lexsort((used, lengths[used]))]
    filled = np.repeat(used * 32 + lengths[used], 1 << (LONGEST - lengths[used].astype(np.int64)))
    table[: len(filled)] = filled
    return table


def unpack(bits: list[bytes], marks: list[np.ndarray], sizes: np.ndarray, table: np.ndarray) -> np.ndarray:
    """The ids of several documents, one after the other; all blocks advance together."""
    out = np.zeros(int(sizes.sum()), np.uint32)
    if not len(out):
        return out
    raw = b"".join(bits) + bytes(8)
    view = np.ndarray((len(raw) - 3,), ">u4", raw, strides=(1,))
    n_blocks = -(-sizes // BLOCK)
    base = np.concatenate([[0], np.cumsum([len(b) * 8 for b in bits])[:-1]])
    at = np.concatenate(marks).astype(np.int64) + np.repeat(base, n_blocks)
    nth = np.arange(len(at)) - np.repeat(np.cumsum(n_blocks) - n_blocks, n_blocks)
    to = np.repeat(np.cumsum(sizes) - sizes, n_blocks) + nth * BLOCK
    left = np.minimum(np.repeat(sizes, n_blocks) - nth * BLOCK, BLOCK)
    order = np.argsort(-left, kind="stable")
    at, to, left = at[order], to[order], left[order]
    for step in range(int(left[0])):
        n = int(np.searchsorted(-left, -step, side="left"))  # blocks with more than ``step`` ids
        at, to = at[:n], to[:n]
        window = view[at >> 3].astype(np.int64) >> (32 - LONGEST - (at & 7))
        found = table[window & ((1 << LONGEST) - 1)]
        out[to + step] = found >> 5
        at = at + (found & 31)
    return out


# --- encoding of words -----------------------------------------------------------------------


class WordIds(dict):
    """Ids of white-space separated words, as the tokenizer gives them in any text.

    The tokenizer drops white space, lower-cases, and never joins letters with punctuation that
    follows them. So a word's ids don't depend on its neighbours, and those of letters with
    punctuation behind are the ids of both parts. Letters alone go through a faster library, with ids as ranks
    of merges and a zero byte in place of the mark for the end of a word.
    """

    #: Punctuation that may be cut off; an apostrophe can begin a token together with letters.
    TAIL = b"!#$%&()*+,-./:;?@[]^_`{|}~"

    def __init__(self, tokenizer: str):
        super().__init__()
        self.full = Tokenizer.from_str(tokenizer)
        model = json.loads(tokenizer)["model"]
        if not ids_follow_merges(model):
            raise ValueError("the tokenizer's ids don't follow its merges")
        ranks = {token_bytes(token.removesuffix("</w>")) + bytes(token.endswith("</w>")): i for token, i in model["vocab"].items()}
        self.letters = tiktoken.Encoding("letters", pat_str="[^\0]+\0", mergeable_ranks=ranks, special_tokens={})
        vocabulary = self.full.get_vocab()
        self.closes = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closes[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def learn(self, words: set[bytes]) -> None:
        """Add words that are missing."""
        cut, whole, letters = [], [], set()
        for word in words:
            head = word.rstrip(self.TAIL)
            text = head.decode()
            if text.isalpha() and text.lower() == text and (head.isascii() or is_normalized("NFC", text)):
                letters.add(text)
                if len(head) < len(word):
                    cut.append((word, head, word[len(head) :]))
            else:
                whole.append(word)
        whole += {tail for _, _, tail in cut}
        found = self.full.encode_batch_fast([word.decode() for word in whole], add_special_tokens=False)
        self.update((word, array("I", e.ids).tobytes()) for word, e in zip(whole, found))
        new = [text for text in letters if text.encode() not in self]
        for at in range(0, len(new), 10_000):
            group = new[at : at + 10_000]
            ids = np.array(self.letters.encode_ordinary("\0".join([*group, ""])), np.uint32)
            ends = ((np.flatnonzero(self.closes[ids]) + 1) * 4).tolist()  # each word ends with a closing id
            flat = ids.tobytes()
            self.update((text.encode(), flat[a:b]) for text, a, b in zip(group, [0, *ends], ends))
        self.update((word, self[head] + self[tail]) for word, head, tail in cut)

    def encode(self, documents: list[bytes]) -> list[bytes]:
        """Ids of each document as unsigned 32-bit integers in this machine's byte order."""
        # in lower case, text that only looks like a special token would become one
        split = [(d if b"<|" in d else d.translate(LOWER_ASCII)).split() for d in documents]
        if len(self) > REMEMBERED:
            recent = {word: self[word] for word in set().union(*split) if word in self}
            self.clear()
            self.update(recent)
        if missing := set().union(*split).difference(self):
            self.learn(missing)
        return [b"".join([self[word] for word in words]) for words in split]


# --- files -----------------------------------------------------------------------------------


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int, text: str = "text", key: str = "doc_id") -> None:
    """Encode every text, end it with ``end_id``, and write the coded ids below ``folder``.

    Null counts as an empty text, which has only the end id. Documents are ordered by ``key``,
    null first; repeated keys stay repeated, in the order of their ids. Only the calling
    process reads ``tokenizer_file``.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = file.read()
    n_ids = max(Tokenizer.from_str(tokenizer).get_vocab_size(), end_id + 1)
    shared = spark.sparkContext.broadcast(tokenizer)
    end = np.array([end_id], np.uint32).tobytes()
    small = np.uint16 if n_ids <= 1 << 16 else np.uint32
    kind = docs.schema[key].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = kept(("word ids", shared.value), lambda: WordIds(shared.value))
        for batch in slices(batches, text):
            ids = words.encode([value.encode() for value in texts(batch, text)])
            packed = [np.frombuffer(value + end, np.uint32).astype(small).tobytes() for value in ids]
            yield pa.RecordBatch.from_arrays([batch.column(key), pa.array(packed, pa.binary())], ["key", "ids"])

    ids = stored(only(docs, key, text).mapInArrow(encode, f"key {kind}, ids binary"), "token-ids")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_ids, np.int64)
        for batch in slices(batches, "ids"):
            total += np.bincount(np.frombuffer(b"".join(batch.column("ids").to_pylist()), small), minlength=n_ids)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int32()), pa.array(total[seen])], ["id", "n"])

    # at most one row per id of the vocabulary
    counts = ids.select("ids").mapInArrow(count, "id int, n bigint").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(n_ids, np.int64)
    total[counts["id"]] = counts["n"]
    lengths = code_lengths(total)
    codes = canonical_codes(lengths)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        for batch in slices(batches, "ids", 1 << 18):
            values = [np.frombuffer(value, small) for value in batch.column("ids").to_pylist()]
            sizes = np.array([len(value) for value in values], np.int64)
            bits, marks = pack(np.concatenate(values), sizes, lengths, codes)
            offsets = before + np.cumsum(sizes) - sizes
            before += int(sizes.sum())
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(sizes), pa.array(bits, pa.binary()), ragged(marks, pa.int32()), pa.array(np.full(batch.num_rows, part), pa.int32()), pa.array(offsets)],
                ["key", "n_tokens", "bits", "marks", "part", "offset"])

    in_order = ids.repartitionByRange("key").sortWithinPartitions("key", "ids")
    in_order.mapInArrow(code, f"key {kind}, n_tokens bigint, bits binary, marks array<int>, part int, offset bigint").write.option("compression", "lz4").parquet(f"{folder}/documents")
    code_table = pd.DataFrame({"id": np.flatnonzero(lengths), "length": lengths[lengths > 0].astype(np.int32)})
    spark.createDataFrame(code_table, "id int, length int").coalesce(1).write.parquet(f"{folder}/code")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the files: ``key``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers, the form that training loaders map.
    """
    documents = spark.read.parquet(f"{folder}/documents")
    code_table = spark.read.parquet(f"{folder}/code").toPandas()  # at most one row per id of the vocabulary
    lengths = np.zeros(int(code_table["id"].max()) + 1 if len(code_table) else 1, np.uint8)
    lengths[code_table["id"]] = code_table["length"]
    kind = documents.schema["key"].dataType.simpleString()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = decoding_table(lengths)
        for batch in slices(batches, "bits", 1 << 20):
            sizes = batch.column("n_tokens").to_numpy()
            marks = [np.asarray(value, np.int32) for value in batch.column("marks").to_pylist()]
            ids = unpack(batch.column("bits").to_pylist(), marks, sizes, table).astype("<u4").tobytes()
            ends = (np.cumsum(sizes) * 4).tolist()
            values = [ids[a:b] for a, b in zip([0, *ends], ends)]
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("part"), batch.column("offset"), batch.column("n_tokens"), pa.array(values, pa.binary())], ["key", "part", "offset", "n_tokens", "ids"])

    # one row per file: ids of all files before it
    totals = documents.groupBy("part").agg(F.sum("n_tokens").alias("n")).toPandas().sort_values("part")
    before = spark.createDataFrame(pd.DataFrame({"part": totals["part"], "before": totals["n"].cumsum() - totals["n"]}), "part int, before bigint")
    decoded = documents.mapInArrow(decode, f"key {kind}, part int, offset bigint, n_tokens bigint, ids binary")
    return decoded.join(F.broadcast(before), "part").select("key", (F.col("before") + F.col("offset")).alias("start"), "n_tokens", "ids")
