"""Reuse of per-word results when tokenizing large texts.

Byte-level BPE tokenizers never merge across a single space that stands between
two visible characters: the space starts a new word. So a text can be cut there,
each distinct piece is handled once, and a text is a series of look-ups.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Sequence
from typing import Generic, TypeVar

Value = TypeVar("Value")

_SAFE_SPACE = re.compile(r"(?<=\S) (?=\S)")


def blocks(texts: Sequence[str], chars: int = 2_000_000) -> Iterable[Sequence[str]]:
    """Consecutive texts of about ``chars`` characters together; a longer text stands alone."""
    start = size = 0
    for at, text in enumerate(texts):
        if at > start and size + len(text) > chars:
            yield texts[start:at]
            start, size = at, 0
        size += len(text)
    if start < len(texts):
        yield texts[start:]


class PieceCache(Generic[Value]):
    """Values of text pieces: ``one`` computes that of any text, ``words`` those of new words.

    Words are given without the space that precedes each of them, and hold no
    space. The cache starts anew when it holds more than ``max_chars``
    characters; that costs time and changes no result.
    """

    def __init__(
        self, one: Callable[[str], Value], words: Callable[[list[str]], Iterable[Value]], max_chars: int = 12_000_000
    ) -> None:
        self.one = one
        self.words = words
        self.max_chars = max_chars
        self._reset()

    def _reset(self) -> None:
        self.known: dict[str, Value] = {}
        self.careful: set[str] = set()
        self.chars = 0

    def _learn(self, pieces: set[str]) -> None:
        # A piece with white space at an end comes from a longer run of white space, which
        # the tokenizer takes together; texts with such pieces are cut more carefully.
        odd = {piece for piece in pieces if not piece or piece[0].isspace() or piece[-1].isspace()}
        self.careful |= odd
        new = list(pieces - odd)
        self.known.update(zip(new, self.words(new), strict=True))
        self.chars += sum(map(len, pieces))

    def _cut(self, text: str) -> list[Value]:
        first, *rest = _SAFE_SPACE.split(text)
        return [self.one(first), *(self.one(" " + piece) for piece in rest)]

    def values(self, texts: Sequence[str]) -> Iterable[list[Value]]:
        """The values of each text's pieces, in order."""
        for block in blocks(texts):
            if self.chars > self.max_chars:
                self._reset()
            cut = [text.split(" ") for text in block]
            heads = [pieces.pop(0) for pieces in cut]
            new = set().union(*cut).difference(self.known, self.careful)
            if new:
                self._learn(new)
            look = self.known.__getitem__
            for text, head, pieces in zip(block, heads, cut, strict=True):
                if head[-1:].isspace() or self.careful and not self.careful.isdisjoint(pieces):
                    yield self._cut(text)
                else:
                    yield [self.one(head), *map(look, pieces)]
