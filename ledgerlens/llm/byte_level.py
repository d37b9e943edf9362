"""Tokens of byte-level tokenizer files, which write each byte as a printable character."""

from __future__ import annotations

_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that stand for themselves
_OTHERS = [byte for byte in range(256) if byte not in _PRINTABLE]
_BYTE_OF = {chr(byte): byte for byte in _PRINTABLE} | {chr(256 + i): byte for i, byte in enumerate(_OTHERS)}


def token_bytes(token: str) -> bytes:
    return bytes(_BYTE_OF[character] for character in token)


def ids_follow_merges(model: dict) -> bool:
    """Whether every merge gives the id after that of the merge before, so that ids can serve as ranks."""
    vocabulary = model["vocab"]
    merged = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
    return merged == list(range(len(vocabulary) - len(merged), len(vocabulary)))
