"""Fingerprints, near-duplicate groups and components against brute force."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
import xxhash
from corpus_rows import no_documents, odd_documents, sentence

from keyfeed.llm import components, lz_fingerprint, simhash


def groups_by_brute_force(values: dict, distance: int) -> dict:
    """The smallest id reachable over pairs of values at most so many bits apart."""
    least = {i: i for i in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if (values[a] ^ values[b]).bit_count() <= distance and least[b] < least[a]:
                    least[a], changed = least[b], True
    return least


def plain_simhash(text: str | None) -> int:
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_any_two_bits_apart_share_a_search_key():
    pick = random.Random(1)
    values = [pick.getrandbits(64) for _ in range(400)]
    flipped = [v ^ 1 << pick.randrange(64) ^ 1 << pick.randrange(64) for v in values]
    keys = [simhash.search_keys(np.array(x, np.uint64).view(np.int64)).tolist() for x in (values, flipped)]
    assert all(set(a) & set(b) for a, b in zip(*keys))


def test_near_duplicate_groups(spark):
    texts = {i: sentence(i % 9, 60) + (" changed" * (i // 9)) for i in range(40)} | {50: None, 51: "", 52: "One", 53: "oNE", 54: "É"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    values = {i: plain_simhash(t) for i, t in texts.items()}
    want = groups_by_brute_force(values, 2)
    rows = simhash.near_duplicate_groups(docs).collect()
    assert {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in rows} == {
        i: (f"{v:016x}", want[i]) for i, v in values.items()
    }


@pytest.mark.parametrize("distance", [1, 2])
def test_crowded_fingerprints_are_linked(spark, distance):
    """Many fingerprints within a few bits of each other share search keys."""
    pick = random.Random(2)
    base = pick.getrandbits(63)
    values = {base ^ sum(1 << b for b in pick.sample(range(12), pick.randint(0, 5))) for _ in range(120)}
    values |= {pick.getrandbits(63) for _ in range(20)}
    prints = spark.createDataFrame([(v,) for v in values], "simhash long")
    found = {r["node"]: r["root"] for r in components.components(simhash.fingerprint_links(prints, distance)).collect()}
    assert {v: found.get(v, v) for v in values} == groups_by_brute_force({v: v for v in values}, distance)


def test_one_document_of_each_group_stays(spark):
    docs = odd_documents(spark)
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    ids = sorted(r["doc_id"] for r in kept.where("doc_id IS NOT NULL").collect())
    first = {r["component_id"] for r in simhash.near_duplicate_groups(docs).where("doc_id IS NOT NULL").collect()}
    assert ids == sorted(first)
    assert kept.where("doc_id IS NULL").count() == 1
    assert simhash.drop_near_duplicates(no_documents(spark)).count() == 0
    assert simhash.near_duplicate_groups(no_documents(spark)).count() == 0


def test_no_text_goes_where_ids_repeat(spark):
    a, b, c = (sentence(i, 60) for i in range(3))
    rows = [(5, a), (5, b), (3, b), (7, a), (5, a), (None, c), (None, c), (None, a), (9, None), (9, "")]
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in rows], "doc_id long, text string, copy_id int, simhash0 int")
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    got = [(r["doc_id"], r["text"] or "") for r in kept.collect()]
    assert sorted(got, key=str) == sorted([(5, a), (3, b), (None, c), (9, "")], key=str)


def test_components_of_long_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, 100 + i) for i in range(1, 50)] + [(7, 7)]
    got = components.components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {(r["node"], r["root"]) for r in got} == {(i, 0) for i in range(61)} | {(100 + i, 100) for i in range(50)}
    assert len(got) == 111


def test_edit_resistance(spark):
    texts = {i * 3: sentence(i, 30 + 17 * i) for i in range(25)} | {1: None, 2: "", 4: "é", 5: "日本語テキスト"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    ids = sorted(texts)
    rows = {r["doc_id"]: r for r in lz_fingerprint.edit_resistance(docs, share_rows=7).collect()}
    assert sorted(rows) == ids
    for at, i in enumerate(ids):
        text, following = texts[i] or "", texts[ids[(at + 1) % len(ids)]] or ""
        cut = len(text) // 4
        edited = text[: len(text) - cut] + following[:cut]
        r = rows[i]
        assert r["n_chars"] == len(text)
        assert r["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert r["fingerprint"] == lz_fingerprint.fingerprint(text)
        assert r["edited_fingerprint"] == lz_fingerprint.fingerprint(edited)
        assert r["near_edited"] == lz_fingerprint.likeness(r["fingerprint"], r["edited_fingerprint"])
        assert r["near_next"] == lz_fingerprint.likeness(r["fingerprint"], lz_fingerprint.fingerprint(following))
    assert lz_fingerprint.edit_resistance(odd_documents(spark)).count() == odd_documents(spark).count()
    assert lz_fingerprint.edit_resistance(no_documents(spark)).count() == 0


def test_likeness_follows_shared_phrases():
    """The estimate is near the true share of phrases."""
    a, b = sentence(1, 900), sentence(1, 600) + " " + sentence(4, 300)

    def phrases(text: str) -> set:
        seen: set = set()
        lz_fingerprint._parse(text, 0, len(text), seen)
        return seen

    share = len(phrases(a) & phrases(b)) / len(phrases(a) | phrases(b))
    assert abs(lz_fingerprint.likeness(*map(lz_fingerprint.fingerprint, (a, b))) - share) < 0.15


def test_fingerprint_by_brute_force():
    """Phrases one by one, each hashed by itself in plain integers."""

    def plain_fingerprint(text):
        phrases, phrase = [], ""
        for char in text:
            phrase += char
            if phrase not in phrases:
                phrases.append(phrase)
                phrase = ""
        slots = {}
        for found in {*phrases, phrase} - {""}:
            value = sum((ord(c) + 1) * pow(0x9E3779B97F4A7C15, i, 2**64) for i, c in enumerate(found)) % 2**64
            for factor in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53, 1):
                value = (value ^ value >> 33) * factor % 2**64
            slots[value >> 57] = min(value, slots.get(value >> 57, value))
        return "".join(f"{min(slots[i] & 0xFFFF, 0xFFFE) if i in slots else 0xFFFF:04x}" for i in range(128))

    for text in ("", "a", "aaaaaaa", "é日本é日本", "ab" * 40, *(sentence(i, 5 + 20 * i) for i in range(8))):
        assert lz_fingerprint.fingerprint(text) == plain_fingerprint(text)
