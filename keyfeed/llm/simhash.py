"""Near-duplicate documents by SimHash fingerprints, searched with a Golay code.

A 64-bit fingerprint is cut into three segments. Of two fingerprints that differ
in at most two bits, at least one segment is equal, and the segment after it
differs in at most two bits. Such a segment, read as 23 bits, is close to
codewords of the binary Golay code: any two 23-bit words at distance two or less
share a codeword within distance four of both, and no word has more than six.
So a few keys of an exact segment and a codeword bring all linked pairs together.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import lru_cache
from itertools import combinations, count, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyfeed.functions.util import quote_name
from keyfeed.llm.components import components
from keyfeed.llm.text_columns import arrow_function, text_function
from keyfeed.workspace import checkpointed

SEED = 42
#: Start and width of the segments, from the lowest bit.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: Above this many fingerprints, those of a bucket are linked by their neighbours instead of pairwise.
PAIRED = 16

_GOLAY = 0b101011100011  # generator polynomial of the (23, 12) code


@lru_cache(maxsize=1)
def _golay() -> tuple[np.ndarray, np.ndarray]:
    """The syndrome of each 23-bit word's upper and lower part, and the error patterns of up to 4 bits by syndrome."""

    def remainder(word: int) -> int:
        for bit in range(22, 10, -1):
            if word >> bit & 1:
                word ^= _GOLAY << (bit - 11)
        return word

    of_bit = [remainder(1 << bit) for bit in range(23)]
    syndromes = np.zeros(1 << 23, np.uint16)
    for bit, one in enumerate(of_bit):
        syndromes[1 << bit : 2 << bit] = syndromes[: 1 << bit] ^ one
    found: list[list[int]] = [[] for _ in range(2048)]
    for weight in range(5):
        for bits in combinations(range(23), weight):
            found[syndromes[sum(1 << b for b in bits)]].append(sum(1 << b for b in bits))
    return syndromes, np.array([(errors * 6)[:6] if len(errors) < 6 else errors for errors in found], np.int64)


def search_keys(fingerprints: np.ndarray) -> np.ndarray:
    """Keys of each fingerprint, 18 per row with repeats: those of any two at most two bits apart have one in common."""
    syndromes, errors = _golay()
    parts = [(fingerprints.view(np.uint64) >> np.uint64(at)).astype(np.int64) & ((1 << width) - 1) for at, width in SEGMENTS]
    keys = []
    for i, exact in enumerate(parts):
        near = parts[(i + 1) % 3]
        codewords = near[:, None] ^ errors[syndromes[near]]
        keys.append((i << 34 | exact << 12)[:, None] | codewords >> 11)  # the upper 12 bits tell the codeword
    return np.concatenate(keys, axis=1)


def fingerprint(text: str, shingle: int = 3) -> int:
    """SimHash of the word shingles of a text, as a signed 64-bit integer; 0 without words.

    ASCII letters are lower-cased, words stand between ASCII white space, and each
    occurrence of a shingle counts. A bit is set if more than half of the hashes have it.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    total = max(1, len(words) - shingle + 1)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if total > 1 else [b" ".join(words)]
    digests = b"".join(map(xxhash.xxh64_digest, shingles, repeat(SEED)))
    ones = np.zeros(64, np.int64)
    for at in range(0, len(digests), 1 << 19):
        ones += np.unpackbits(np.frombuffer(digests[at : at + (1 << 19)], np.uint8)).reshape(-1, 64).sum(0, np.uint32)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), signed=True)


def fingerprint_links(prints: DataFrame, max_distance: int = 2) -> DataFrame:
    """Pairs of ``simhash`` values at most 1 or 2 bits apart.

    Not all such pairs, but enough to connect the two values of every one. ``prints``
    holds each value once.
    """

    @arrow_function("array<bigint>")
    def keys_of(values: pa.Array) -> pa.Array:
        return pa.array([sorted(set(row)) for row in search_keys(values.to_numpy()).tolist()], pa.list_(pa.int64()))

    keyed = checkpointed(prints.select("simhash", F.explode(keys_of("simhash")).alias("key")))
    shared = keyed.groupBy("key").count().where("count > 1")
    few = keyed.join(shared.where(F.col("count") <= PAIRED), "key").select("key", "simhash")
    close = F.bit_count(F.col("simhash").bitwiseXOR(F.col("other"))) <= max_distance
    pairs = few.join(few.withColumnRenamed("simhash", "other"), "key").where("simhash < other").where(close)
    many = keyed.join(shared.where(F.col("count") > PAIRED), "key").select("simhash").distinct()
    bits = F.array(F.lit(0).cast("long"), *(F.lit(1 << b if b < 63 else -(1 << 63)).cast("long") for b in range(64)))
    around = many.select("simhash", F.explode(bits).alias("bit"))
    around = around.select("simhash", F.col("simhash").bitwiseXOR(F.col("bit")).alias("other"))
    if max_distance == 1:
        stars = around.join(many.withColumnRenamed("simhash", "other"), "other", "left_semi")
    else:
        # Two values with a third one bit or less from both are two bits or less apart, and those
        # two bits apart have such a third between them. At most 65 values meet at each.
        met = around.groupBy("other").agg(F.collect_set("simhash").alias("met")).where(F.size("met") > 1)
        stars = met.select(F.array_min("met").alias("simhash"), F.explode("met").alias("other"))
    return pairs.select("simhash", "other").union(stars.select("simhash", "other").where("simhash < other"))


def _print_of(shingle: int, text_col: str) -> Column:
    def prints_of(texts: Sequence[str]) -> Iterable[tuple]:
        return ((fingerprint(text, shingle),) for text in texts)

    return text_function(prints_of, "simhash bigint")(text_col)["simhash"]


def _grouped(docs: DataFrame, shingle: int, max_distance: int, id_col: str, text_col: str) -> DataFrame:
    """Every document's id, ``simhash``, the least fingerprint of its group as ``root`` and the group's least id as ``component_id``."""
    if not 0 <= max_distance <= 2:
        raise ValueError("the search covers distances of up to 2 bits")
    printed = checkpointed(docs.select(F.col(id_col).alias("id"), _print_of(shingle, text_col).alias("simhash")))
    prints = printed.groupBy("simhash").agg(F.min("id").alias("least_id"))
    if max_distance:
        roots = components(fingerprint_links(prints, max_distance)).withColumnRenamed("node", "simhash")
        prints = prints.join(roots, "simhash", "left").withColumn("root", F.coalesce("root", "simhash"))
        least = prints.groupBy("root").agg(F.min("least_id").alias("component_id"))
        prints = prints.join(least, "root")
    else:
        prints = prints.select("simhash", F.col("simhash").alias("root"), F.col("least_id").alias("component_id"))
    return printed.join(prints.select("simhash", "root", "component_id"), "simhash")


def near_duplicate_groups(
    docs: DataFrame, shingle: int = 3, max_distance: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Fingerprint and group of every document: its id, ``fingerprint`` in hexadecimal and ``component_id``.

    Documents are linked if their fingerprints differ in at most ``max_distance``
    bits (0 to 2); the group's id is the smallest id reachable over links. Texts
    without words, NULL ones too, have fingerprint 0 and are linked like others.
    NULL ids give no group id unless the whole group has none.
    """
    digits = F.lpad(F.lower(F.hex("simhash")), 16, "0")
    grouped = _grouped(docs, shingle, max_distance, id_col, text_col)
    return grouped.select(F.col("id").alias(id_col), digits.alias("fingerprint"), "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 3, max_distance: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Keeps exactly one document of each group of near-duplicates, with all its columns.

    It is that with the smallest id; documents without an id stay only where none of
    the group has one. Where an id stands for several documents, their fingerprints
    tell which of them stays.
    """
    groups = checkpointed(_grouped(docs, shingle, max_distance, id_col, text_col))
    kept = groups.groupBy("root").agg(F.min(F.struct(F.col("id").isNull().alias("without"), "id", "simhash")).alias("kept")).select("kept.id", "kept.simhash")
    times = groups.groupBy("id").count()
    once = kept.join(times.where("count = 1"), "id").select(F.col("id").alias(id_col))
    again = times.where("count > 1").select(F.col("id").alias(id_col))
    columns = [F.col(quote_name(c)) for c in docs.columns]
    own = next(name for n in count() if (name := f"simhash{n}") not in docs.columns)
    unclear = docs.join(again, id_col, "left_semi").select(columns).union(docs.where(F.col(id_col).isNull()))
    unclear = unclear.withColumn(own, _print_of(shingle, text_col))
    chosen = kept.select(F.col("id").alias(id_col), F.col("simhash").alias(own))
    same = unclear[own].eqNullSafe(chosen[own]) & unclear[id_col].eqNullSafe(chosen[id_col])
    apart = unclear.join(chosen, same, "left_semi").dropDuplicates([id_col, own]).drop(own)
    return docs.join(once, id_col, "left_semi").select(columns).union(apart)
