"""Reading the vocabulary files of byte-level BPE tokenizers."""

from __future__ import annotations

import base64
import json
from functools import lru_cache


@lru_cache(maxsize=1)
def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in JSON vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    code points from 256 on, in order.
    """
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def token_bytes(letters: str) -> bytes:
    """The bytes of a token as a JSON vocabulary writes it."""
    table = byte_letters()
    return bytes(table[c] for c in letters)


def read_json(path: str) -> dict:
    with open(path, encoding="utf-8") as file:
        return json.load(file)


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a ``.tiktoken`` file."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


#: How these vocabularies cut a text into words before any merge.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
