"""Counting the tokens of texts without making them.

Byte-pair merging starts from the bytes of a word and joins two neighbours at a
time, so a word has as many tokens as bytes, less the merges. The neighbours that
can be merged wait in a heap by rank; a linked list over the bytes tells what
each merge brings together.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import lru_cache
from heapq import heapify, heappop, heappush

import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfeed.llm.byte_vocabulary import SPLIT_PATTERN, read_json, token_bytes
from keyfeed.llm.text_columns import text_function
from keyfeed.llm.word_pieces import PieceCache

Merges = dict[tuple[int, int], tuple[int, int]]


def count_word_tokens(word: bytes, merges: Merges) -> int:
    """Tokens of one word: ``merges`` maps two neighbouring symbols to their rank and the joined symbol.

    Single bytes are the symbols 0 to 255.
    """
    symbols = list(word)
    end = len(symbols)
    after = list(range(1, end + 1))
    before = list(range(-1, end - 1))
    heap = [(*merges[pair], i) for i, pair in enumerate(zip(word, word[1:])) if pair in merges]
    heapify(heap)
    count = end
    while heap:
        rank, joined, left = heappop(heap)
        right = after[left]
        # An entry is stale once either neighbour has been merged into something else.
        if right == end or merges.get((symbols[left], symbols[right])) != (rank, joined):
            continue
        count -= 1
        symbols[left], symbols[right] = joined, -1
        after[left] = following = after[right]
        if following < end:
            before[following] = left
            if found := merges.get((joined, symbols[following])):
                heappush(heap, (*found, left))
        if (previous := before[left]) >= 0 and (found := merges.get((symbols[previous], joined))):
            heappush(heap, (*found, previous))
    return count


@lru_cache(maxsize=2)
def _counts(tokenizer: str) -> PieceCache[int]:
    spec = read_json(tokenizer)
    symbol = {bytes([b]): b for b in range(256)}
    merges: Merges = {}
    for rank, pair in enumerate(spec["model"]["merges"]):
        left, right = map(token_bytes, pair.split(" ") if isinstance(pair, str) else pair)
        joined = symbol.setdefault(left + right, len(symbol))
        merges[symbol[left], symbol[right]] = rank, joined
    # The library takes Unicode's white space, which leaves out four control characters that ``\s`` has here.
    words = regex.compile(SPLIT_PATTERN.replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}"))
    special = [regex.escape(t["content"]) for t in spec["added_tokens"]]
    cut = regex.compile("|".join(special) or r"(?!)")
    known: dict[str, int] = {}

    def one(text: str) -> int:
        count = len(cut.findall(text))
        for part in cut.split(text) if count else [text]:
            for word in words.findall(part):
                found = known.get(word)
                if found is None:
                    found = count_word_tokens(word.encode(), merges)
                    if len(word) < 5:  # punctuation and short words, which come back with many others
                        known[word] = found
                count += found
        return count

    return PieceCache(one, lambda new: [one(" " + word) for word in new])


def count_tokens(
    docs: DataFrame, tokenizer: str, limit: int = 512, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Bytes and tokens of each text, and whether it has more than ``limit`` tokens.

    ``tokenizer`` is the JSON file of a byte-level BPE tokenizer; its special
    strings count as one token each, none is added. NULL and empty texts have 0
    tokens. There is one row per input row; only the two named columns are read.
    """

    def measure(texts: Sequence[str]) -> Iterable[tuple]:
        for text, counts in zip(texts, _counts(tokenizer).values(texts), strict=True):
            total = sum(counts)
            yield len(text.encode()), total, total > limit

    measured = text_function(measure, "n_bytes bigint, n_tokens bigint, over_limit boolean")
    return docs.select(F.col(id_col), measured(text_col).alias("_m")).select(id_col, "_m.*")
