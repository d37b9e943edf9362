"""SentencePiece encoding and decoding of whole documents.

A merge-type (BPE) model joins the best-scored neighbouring pieces until none can be joined.
The same result is found here without replaying the merges: at each position the longest piece
is tried first, and a piece may follow another only if merging their joined text gives back
just these two. Where no piece can follow, the position is marked as failed and the search
steps back. Such a chain of compatible neighbours is unique, so it is the model's encoding.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2

from ledgerlens.llm.batches import kept, only, ragged, slices, texts

SPACE = "▁"
#: No piece holds a space mark after another character, nor a line feed, so these runs never merge.
UNIT = re.compile(rf"{SPACE}*[^{SPACE}\n]+|\n|{SPACE}+")
#: Encoded units and piece pairs kept in a worker, about 250 bytes each; longer units are not kept.
REMEMBERED, LONGEST = 200_000, 64


class PieceCodec(dict):
    """Encoder and decoder of one model; as a mapping, it holds the ids of units met so far."""

    def __init__(self, model: bytes):
        super().__init__()
        spec = sentencepiece_model_pb2.ModelProto.FromString(model)
        normal = spec.normalizer_spec
        if spec.trainer_spec.model_type != 2 or normal.precompiled_charsmap or normal.remove_extra_whitespaces:
            raise ValueError("only BPE models that leave characters and white space as they are can be used")
        kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
        self.prefix = SPACE if normal.add_dummy_prefix else ""
        self.score = {p.piece: p.score for p in spec.pieces if p.type in (kinds.NORMAL, kinds.USER_DEFINED)}
        if any(SPACE in piece.lstrip(SPACE) or "\n" in piece for piece in self.score):
            raise ValueError("pieces that run across words can't be used")
        self.pieces = [p.piece for p in spec.pieces]
        self.unknown = next(i for i, p in enumerate(spec.pieces) if p.type == kinds.UNKNOWN)
        self.bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(spec.pieces) if p.type == kinds.BYTE}
        self.byte_of = {i: b for b, i in self.bytes.items()}
        self.surface = [p.piece.replace(SPACE, " ") if p.type in (kinds.NORMAL, kinds.USER_DEFINED) else "" for p in spec.pieces]
        self.surface[self.unknown] = " ⁇ "
        self.pairs: dict[tuple[int, int], bool] = {}
        self.width = [len(piece) for piece in self.pieces]
        whole = {p: i for i, p in enumerate(self.pieces) if p in self.score and self.merged(p) == [p]}
        #: The longest other piece that each piece starts with, or -1.
        self.shorter = [next((whole[p[:n]] for n in range(len(p) - 1, 0, -1) if p[:n] in whole), -1) for p in self.pieces]
        self.matcher = ahocorasick.Automaton()
        for piece, i in whole.items():
            self.matcher.add_word(piece, i)
        self.matcher.make_automaton()

    def merged(self, text: str) -> list[str]:
        """The pieces of a short text by plain merging, best score first and leftmost among equals."""
        parts, score = list(text), self.score
        while len(parts) > 1:
            found = [(-score[pair], i) for i, pair in enumerate(map("".join, zip(parts, parts[1:]))) if pair in score]
            if not found:
                break
            i = min(found)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def fits(self, left: int, right: int) -> bool:
        """Whether two pieces stay apart when their joined text is merged anew."""
        known = self.pairs.get((left, right))
        if known is None:
            if len(self.pairs) > REMEMBERED:
                self.pairs.clear()
            a, b = self.pieces[left], self.pieces[right]
            known = self.pairs[left, right] = self.merged(a + b) == [a, b]
        return known

    def __missing__(self, unit: str) -> tuple[int, ...]:
        ids = tuple(self._search(unit))
        if len(unit) <= LONGEST:
            self[unit] = ids
        return ids

    def _search(self, unit: str) -> list[int]:
        size, width, shorter, fits = len(unit), self.width, self.shorter, self.fits
        longest = [-1] * size
        for end, piece in self.matcher.iter(unit):
            longest[end - width[piece] + 1] = piece  # ends grow, so the longest comes last
        ids: list[int] = []
        if -1 in longest:  # characters without a piece never merge: they stand alone
            start = 0
            for at in [i for i in range(size) if longest[i] < 0]:
                if start < at:
                    ids += self._search(unit[start:at])
                ids += [self.bytes[b] for b in unit[at].encode()] if self.bytes else [self.unknown]
                start = at + 1
            return ids + self._search(unit[start:]) if start < size else ids
        failed = bytearray((size >> 3) + 1)
        at, piece = 0, longest[0]
        while at < size:
            while piece >= 0:
                end = at + width[piece]
                if not failed[end >> 3] >> (end & 7) & 1 and (not ids or fits(ids[-1], piece)):
                    break
                piece = shorter[piece]
            if piece >= 0:
                ids.append(piece)
                at, piece = end, longest[end] if end < size else -1
            else:
                failed[at >> 3] |= 1 << (at & 7)
                last = ids.pop()
                at, piece = at - width[last], shorter[last]
        return ids

    def encode(self, text: str) -> list[int]:
        """The ids of a whole text, without begin or end ids."""
        if not text:
            return []
        if len(self) > REMEMBERED:
            self.clear()
        ids: list[int] = []
        for unit in map(self.__getitem__, UNIT.findall(self.prefix + text.replace(" ", SPACE))):
            ids += unit
        return ids

    def decode(self, ids: list[int]) -> str:
        """The text of ids; bytes that form no character become U+FFFD, one for each byte."""
        surface, byte_of = self.surface, self.byte_of
        if not byte_of.keys().isdisjoint(ids):
            parts, run = [], bytearray()
            for i in ids:
                if i in byte_of:
                    run.append(byte_of[i])
                else:
                    if run:
                        parts.append(_characters(run))
                        run = bytearray()
                    parts.append(surface[i])
            text = "".join(parts) + _characters(run)
        else:
            text = "".join([surface[i] for i in ids])
        first = next((i for i in ids if surface[i] or i in byte_of), self.unknown)
        return text[1:] if self.prefix and self.pieces[first][:1] == SPACE else text


def _characters(run: bytearray) -> str:
    text = []
    while run:
        try:
            return "".join(text) + run.decode()
        except UnicodeDecodeError as error:
            text += [run[: error.start].decode(), "�"]
            run = run[error.start + 1 :]
    return "".join(text)


def encode_documents(docs: DataFrame, model_file: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Encode every text and decode it again: ``key``, ``ids`` (array of int), ``decoded``.

    Null counts as an empty text, which has no ids. Rows are handled one by one, so repeated keys
    stay repeated and further columns of ``docs`` are left out. The model travels with the tasks;
    only the calling process reads ``model_file``.
    """
    with open(model_file, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())
    kind = docs.schema[key].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = kept(("piece codec", model.value), lambda: PieceCodec(model.value))
        for batch in slices(batches, text):
            ids = [codec.encode(value) for value in texts(batch, text)]
            decoded = pa.array([codec.decode(value) for value in ids], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(key), ragged(ids, pa.int32()), decoded], [key, "ids", "decoded"])

    return only(docs, key, text).mapInArrow(encode, f"`{key}` {kind}, ids array<int>, decoded string")
