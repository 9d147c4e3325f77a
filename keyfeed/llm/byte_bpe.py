"""Byte-level BPE encoding by replaying the merges over many words at once.

The distinct new words of a block of texts stand one behind the other. An index
from each possible merge to the places where its two tokens are neighbours is
walked from the lowest rank up; a merge touches only its own places and their
neighbours, whose new pairs go into the index. Words that come again are looked up.
"""

from __future__ import annotations

import hashlib
from array import array
from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain, pairwise

import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfeed.llm.byte_vocabulary import read_ranks
from keyfeed.llm.text_columns import text_function
from keyfeed.llm.word_pieces import PieceCache


class MergeReplay:
    """Encodes and decodes by a table of token bytes and ranks, a token's rank being its id."""

    def __init__(self, ranks: dict[bytes, int], pattern: str) -> None:
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        # Unicode's white space leaves out four control characters that ``\s`` has in Python.
        pattern = pattern.replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}")
        self.pattern = regex.compile(pattern)
        self.byte_ids = [ranks[bytes([b])] for b in range(256)]
        self.merged: dict[tuple[int, int], int | None] = {}
        self.pieces = PieceCache(lambda text: self.encode_pieces([text])[0], self.encode_new)

    def encode_new(self, words: list[str]) -> list[bytes]:
        return self.encode_pieces([" " + word for word in words])

    def _merge(self, left: int, right: int) -> int | None:
        """The id of two tokens joined, if there is one."""
        try:
            return self.merged[left, right]
        except KeyError:
            found = self.merged[left, right] = self.ranks.get(self.tokens[left] + self.tokens[right])
            return found

    def encode_words(self, words: Sequence[bytes]) -> list[list[int]]:
        """Token ids of each word, all words being merged together."""
        ids: list[int] = []  # -1 ends a word and, once merged away, -2 stands for a token
        bounds = [0]
        for word in words:
            ids += map(self.byte_ids.__getitem__, word)
            ids.append(-1)
            bounds.append(len(ids))
        after = list(range(1, len(ids) + 1))
        before = list(range(-1, len(ids) - 1))
        merge = self._merge
        places: defaultdict[int, list[int]] = defaultdict(list)
        for at, (left, right) in enumerate(pairwise(ids)):
            if left >= 0 and right >= 0 and (rank := merge(left, right)) is not None:
                places[rank].append(at)
        waiting = list(places)
        heapify(waiting)
        while waiting:
            rank = heappop(waiting)
            todo = sorted(places.pop(rank, ()))
            for nth, at in enumerate(todo):
                right = after[at]
                if ids[at] < 0 or ids[right] < 0 or merge(ids[at], ids[right]) != rank:
                    continue  # one of the two is part of another token by now
                ids[at], ids[right] = rank, -2
                after[at] = following = after[right]
                before[following] = at
                lower = False
                for place in (before[at], at):
                    if place >= 0 and ids[place] >= 0 and ids[after[place]] >= 0:
                        found = merge(ids[place], ids[after[place]])
                        if found is not None:
                            if found not in places:
                                heappush(waiting, found)
                            places[found].append(place)
                            lower |= found < rank
                if lower:  # the new pair comes first
                    places[rank] += todo[nth + 1 :]
                    heappush(waiting, rank)
                    break
        return [[i for i in ids[a:b] if i >= 0] for a, b in pairwise(bounds)]

    def encode_pieces(self, pieces: Sequence[str]) -> list[bytes]:
        """Ids, as little-endian unsigned 32-bit integers, of each piece of text."""
        cut = [self.pattern.findall(piece) for piece in pieces]
        words = list(dict.fromkeys(chain.from_iterable(cut)))
        found = self.encode_words([word.encode() for word in words])
        known = {word: array("I", ids).tobytes() for word, ids in zip(words, found, strict=True)}
        return [b"".join([known[word] for word in found]) for found in cut]

    def encode(self, texts: Sequence[str]) -> Iterable[bytes]:
        return map(b"".join, self.pieces.values(texts))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, memoryview(ids).cast("I")))


@lru_cache(maxsize=2)
def replay(ranks_file: str, pattern: str) -> MergeReplay:
    return MergeReplay(read_ranks(ranks_file), pattern)


def encode_texts(docs: DataFrame, ranks_file: str, pattern: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The token ids of each text as binary ``ids``, little-endian unsigned 32-bit integers.

    NULL and empty texts have no ids. One row per input row.
    """
    encode = text_function(lambda texts: ((ids,) for ids in replay(ranks_file, pattern).encode(texts)), "ids binary")
    return docs.select(F.col(id_col), encode(text_col)["ids"].alias("ids"))


def round_trip(docs: DataFrame, ranks_file: str, pattern: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encodes each text and decodes its ids: the number of tokens and the SHA-256 of ids and decoded bytes.

    The hashes make it cheap to compare whole corpora with other encoders and
    with the texts. NULL counts as empty. One row per input row.
    """

    def both_ways(texts: Sequence[str]) -> Iterable[tuple]:
        bpe = replay(ranks_file, pattern)
        for ids in bpe.encode(texts):
            yield len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(bpe.decode(ids)).hexdigest()

    digests = text_function(both_ways, "n_tokens bigint, ids_sha256 string, decoded_sha256 string")
    return docs.select(F.col(id_col), digests(text_col).alias("_d")).select(id_col, "_d.*")
