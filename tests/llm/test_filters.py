"""Quality rules, toxicity and personal data on small documents made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
from corpus_rows import ODD_TEXTS, WORDS, no_documents, odd_documents, sentence

from keyfeed.llm import pii, quality, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_measures_by_brute_force():
    pick = random.Random(4)
    texts = [t or "" for t in ODD_TEXTS]
    for _ in range(300):
        texts.append("".join(pick.choice(["a ", "b ", "c\n", "d ", "#* ", "\n", "é ", "\x1c"]) for _ in range(pick.randint(0, 60))))
    for text in texts:
        words = WORD.findall(text)
        windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        covered = {i + k for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for k in range(8)}
        lines, seen = 0, set()
        for line in text.split("\n"):
            if WORD.search(line):
                lines += line in seen
                seen.add(line)
        failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), lines, len(covered), failed)
        assert quality.measure(text) == want, text


def test_trusted_texts_stay_and_others_go(spark):
    rows = [(i, sentence(i, 60), i // 16 % 2) for i in range(600)]
    rows += [(1000 + i, " ".join(f"{w}%%%" for w in sentence(i, 60).split()), 0) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, good int")
    model = quality.fit_trust(docs, docs.where("good = 1"))
    kept = {r["doc_id"] for r in quality.apply_rules(docs, model).where("kept").collect()}
    assert len([i for i in kept if i < 1000]) >= 595
    assert not [i for i in kept if i >= 1000]


def test_trust_by_brute_force(spark):
    """Ratios and least score from plain counts over all trusted documents, also where their ids are shuffled."""
    rows = [(i, sentence(i, 25 + i % 9), i % 3 == 0) for i in range(240)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, good boolean")
    halves = {r[0]: r[1] % 2 for r in docs.selectExpr("doc_id", "pmod(xxhash64(1, doc_id), 2)").collect()}

    def buckets(text):
        hashes = [zlib.crc32(token.encode()) for token in re.findall(r"\w+|[^\w\s]+", text)]
        return [h % 65536 for h in hashes] + [((a * 0x9E3779B1 + b) % 2**64 >> 7) % 65536 for a, b in zip(hashes, hashes[1:])]

    corpus, good = Counter(range(65536)), Counter()
    for i, text, trusted in rows:
        corpus.update(buckets(text))
        if trusted and halves[i] == 0:
            good.update(buckets(text))

    def ratio(bucket):
        share = corpus[bucket] / corpus.total()
        return math.log((good[bucket] + 655360 * share) / (good.total() + 655360) / share)

    def plain_score(text):
        return sum(map(ratio, buckets(text))) / len(buckets(text))

    checked = sorted(plain_score(text) for i, text, trusted in rows if trusted and halves[i] == 1)
    middle, low = checked[math.ceil(len(checked) / 2) - 1], checked[0]
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        for most in (1 << 20, 0):
            model = quality.fit_trust(docs, docs.where("good"), broadcast_bytes=most)
            assert math.isclose(model.least, middle - 1.5 * (middle - low), abs_tol=1e-5)
            for r in quality.apply_rules(docs, model).collect():
                score = plain_score(rows[r["doc_id"]][1])
                assert math.isclose(r["trust"], score, abs_tol=1e-5)
                assert r["kept"] == (not r["base_failed"] and r["trust"] >= model.least)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_rules_without_trusted_documents_and_odd_rows(spark):
    docs = odd_documents(spark)
    model = quality.fit_trust(docs, docs.limit(0))
    rows = quality.apply_rules(docs, model).collect()
    assert len(rows) == docs.count()
    assert all(r["kept"] != r["base_failed"] for r in rows)
    none = no_documents(spark)
    assert quality.apply_rules(none, quality.fit_trust(none, none)).count() == 0


def toxic_documents(spark, n: int = 700):
    """Made-up insults of invented words among common ones; half are spelled with new endings."""
    pick = random.Random(6)
    rows = []
    for i in range(n):
        words = [pick.choice(WORDS) for _ in range(pick.randint(10, 120))]
        toxic = i % 4 == 0
        if toxic:
            for _ in range(3):
                words.insert(pick.randrange(len(words)), pick.choice(["grumblor", "snarkolt"]) + pick.choice(["", "en", "ix", "s!"]))
        rows.append((i, " ".join(words), int(toxic)))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


def test_toxicity_on_held_out_documents(spark):
    docs = toxic_documents(spark)
    net = toxicity.fit_toxicity(docs, docs.where("doc_id % 5 != 0"), epochs=6)
    held_out = docs.where("doc_id % 5 = 0")
    scored = toxicity.score_documents(held_out, net).join(docs, "doc_id").collect()
    right = sum(r["predicted"] == r["toxic"] for r in scored)
    assert right >= 0.95 * len(scored)
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5) for r in scored)
    odd = toxicity.score_documents(odd_documents(spark), net)
    assert odd.count() == odd_documents(spark).count() and odd.where("score IS NULL").count() == 0


def test_toxicity_without_labels_calls_all_clean(spark):
    docs = odd_documents(spark)
    net = toxicity.fit_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.score_documents(docs, net).where("predicted = 1").count() == 0
    assert toxicity.score_documents(no_documents(spark), net).count() == 0


def test_a_text_scores_the_same_in_any_batch():
    net = toxicity.TextNet()
    texts = [sentence(i, 5 + i) for i in range(40)] + [""]
    alone = [net.scores([t])[0] for t in texts]
    assert np.allclose(net.scores(texts), alone, atol=1e-5)


def test_network_by_plain_loops():
    """Every filter at every word of a text, one number at a time."""
    net = toxicity.TextNet(seed=3)
    net.table *= 30
    net.bias += 0.1

    def vector(word):
        plain = word.lower().strip("\"'()[]{}.,;:!?#*$%&|<>-_/")
        parts = [plain] + [f"{plain[:n]}-" for n in range(4, 9) if len(plain) > n] if plain else []
        return sum((net.table[zlib.crc32(part.encode()) % 65535 + 1] for part in parts), np.zeros(16))

    def plain_score(text):
        vectors = [vector(word) for word in text.split() or [""]]
        log_odds = float(net.level[0])
        for width, filters in zip((1, 2, 3), net.filters, strict=True):
            for k in range(16):
                found = [
                    sum(float(filters[j, :, k] @ vectors[at + j]) for j in range(width) if at + j < len(vectors))
                    for at in range(len(vectors))
                ]
                number = (width - 1) * 16 + k
                log_odds += max(0.0, max(found) + float(net.bias[number])) * float(net.out[number])
        return 1 / (1 + math.exp(-log_odds))

    texts = ["", "  ", "one", "Wonderful, WONDERFUL things!", "... !!", *(sentence(i, 3 * i + 1) for i in range(12))]
    assert np.allclose(net.scores(texts), list(map(plain_score, texts)), atol=1e-4)


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _passes(kind: str, text: str) -> bool:
    digits = re.sub("[^0-9]", "", text)
    if kind == "ip":
        return all(int(part) <= 255 for part in text.split("."))
    if kind == "card":
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return 14 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def test_plain_identifiers_by_their_patterns():
    # Pieces of invented addresses and numbers, put together at random.
    parts = ["a", "b.", "@", ".com", "1", "22", "4111", "1111 1111 1111", "-", " ", "+", "(", ")", ".", "é", "_", "192.168.1.", "\n", "٤"]
    pick = random.Random(3)
    for _ in range(20_000):
        text = "".join(pick.choice(parts) for _ in range(pick.randint(1, 25)))
        want = [(m.start(), m.end(), k) for k, p in PATTERNS.items() for m in re.finditer(p, text) if _passes(k, m[0])]
        assert pii.plain_spans(text) == sorted(want, key=lambda s: (s[0], pii.KINDS.index(s[2]))), text


def test_disguised_identifiers_are_found_in_place():
    # All addresses and numbers are made up for the test.
    texts = {
        "write to john.doe [at] example [dot] com now": "john.doe [at] example [dot] com",
        "mail jane at example dot co dot uk please": "jane at example dot co dot uk",
        "call plus one five five five 0 1 2 3 4 5 6 7": "plus one five five five 0 1 2 3 4 5 6 7",
        "card four one one one 1111 1111 one one one one ok": "four one one one 1111 1111 one one one one",
        "jоhn@exаmple.com in other letters": "jоhn@exаmple.com",
        "call plus 1 555 010 9999": "plus 1 555 010 9999",
        "host 192.168.one.20 is up": "192.168.one.20",
        "joe@exa​mple.com": "joe@exa​mple.com",
    }
    for text, hidden in texts.items():
        plain, spans = pii.find_spans(text)
        assert [text[a:b] for a, b, _ in spans] == [hidden], text
        assert hidden not in pii.mask(text)
    assert pii.find_spans("A look at example.com and the dot on it, one two three.") == ([], [])


def test_disguises_of_every_sign_and_letter():
    # Invented addresses and numbers, each sign and character disguised at random; the whole stretch is known.
    pick = random.Random(6)
    alike = dict(zip("aeocpx", "аеосрх"))
    digits = ("zero", "one", "two", "three", "four", "five", "six", "seven", "eight", "nine")

    def address():
        name, host, end = ("".join(alike[c] if c in alike and pick.random() < 0.3 else c for c in part) for part in ("jane.poe", "example", "com"))
        return name + pick.choice(("@", " [at] ", "(AT)", " { @ } ", "[at]\n")) + host + pick.choice((".", " dot ", "[dot]", " ( . ) ")) + end

    def number():
        spelled = " ".join(digits[int(d)] if pick.random() < 0.5 else d for d in "15550109999")
        return pick.choice(("+", "plus ", "Plus  ")) + spelled

    for _ in range(3000):
        kind, hidden = pick.choice((("email", address), ("phone", number)))
        hidden = hidden()
        text = f"Note: {hidden}; done"
        assert (6, 6 + len(hidden), kind) in pii.find_spans(text)[1], text
        assert pii.mask(text) == f"Note: [{kind.upper()}]; done"


def test_time_grows_with_the_length_only():
    start = time.monotonic()
    for text in (" " * 1_000_000, "7" * 1_000_000, "x at " + "\n" * 1_000_000, "1." * 300_000, "( " * 300_000):
        assert pii.mask(text) in (text, "[IP]." * 75_000)
    assert time.monotonic() - start < 60


def test_a_plain_part_does_not_hide_the_whole_identifier():
    # All addresses are made up for the test; the first has a Cyrillic o.
    for text, whole in {
        "to jоhn@example.com now": "jоhn@example.com",
        "to ann@mail.example dot com now": "ann@mail.example dot com",
    }.items():
        plain, spans = pii.find_spans(text)
        assert len(plain) == 1 and plain[0] in spans
        assert whole in [text[a:b] for a, b, _ in spans]
        assert pii.mask(text) == "to [EMAIL] now"


def test_spans_do_not_depend_on_the_rest_of_the_text():
    # Pieces of invented addresses and numbers, put together at random.
    parts = ["ann", "@", " at ", "mail", ".", " dot ", "com", "plus ", "+", "1", "one", "two ", "555", " ", "-", "192.168.", "(at)", "[.]", "\u200b"]
    pick = random.Random(8)
    found = 0
    for _ in range(20_000):
        text = "".join(pick.choice(parts) for _ in range(pick.randint(4, 16)))
        spans = pii.find_spans(text)
        assert spans == pii.find_spans(f"{text}\n;\nЖ α, a dot.")
        found += len(spans[1]) > len(spans[0])
    assert found > 100


def test_personal_data_table(spark):
    docs = spark.createDataFrame([(1, "a@b.co +1 555 010 9999"), (2, None)], "doc_id long, text string")
    one, two = pii.find_personal_data(docs).orderBy("doc_id").collect()
    listed = "email:0:6,phone:7:22"
    assert tuple(one) == (1, 1, 0, 0, 1, hashlib.sha256(listed.encode()).hexdigest(), listed)
    assert tuple(two) == (2, 0, 0, 0, 0, hashlib.sha256(b"").hexdigest(), "")
    assert [r[0] for r in docs.orderBy("doc_id").select(pii.masked("text")).collect()] == ["[EMAIL] [PHONE]", None]
    assert pii.find_personal_data(odd_documents(spark)).count() == odd_documents(spark).count()
    assert pii.find_personal_data(no_documents(spark)).count() == 0
