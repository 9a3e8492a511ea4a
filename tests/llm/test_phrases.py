"""Phrase counts and scores against a plain count of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from gridpanel.llm import phrases, quotient_filter


def expected(rows, least, most):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        text = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", text):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, 6):
                for i in range(len(words) - size + 1):
                    counts[lang or "und", tuple(words[i : i + size])] += 1
    found = {k: a for k, a in counts.items() if len(k[1]) > 1 and a >= least}
    inside = set()
    for (lang, words), a in found.items():
        for size in range(2, len(words)):
            inside |= {(lang, words[i : i + size]) for i in range(len(words) - size + 1) if a >= found[lang, words[i : i + size]]}
    rows = []
    for (lang, words), a in found.items():
        if (lang, words) not in inside:
            n = totals[lang]
            parts = [(counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, len(words))]
            score, _, l, r = min((1000 * a * n // (l * r), k, l, r) for k, (l, r) in enumerate(parts))
            rows.append((lang, -score, -a, " ".join(words).encode(), l, r, n))
    result, ranks = set(), Counter()
    for lang, score, a, phrase, l, r, n in sorted(rows):
        ranks[lang] += 1
        if ranks[lang] <= most:
            result.add((lang, ranks[lang], phrase.decode(), -a, l, r, n, -score))
    return result


def test_collocations_equal_a_plain_count(spark, monkeypatch):
    rng = random.Random(3)
    words = ["new", "York", "city", "Été", "a", "a", "b", "très", "x-1", "long\xa0word"]
    rows = [("en", None), (None, "A a a a a. a a"), ("fr", ""), ("en", " \t.,")]
    for _ in range(300):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t", "  ", ", ", ".\n", "!?"]) for _ in range(rng.randint(1, 40)))
        rows.append((rng.choice(["en", "fr", None]), text))
    rows += [("en", "once upon a time there was")] * 30
    table = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, n long").repartition(4)
    monkeypatch.setattr(phrases, "BLOCK", 50)
    monkeypatch.setattr(phrases, "MOST_HELD", 500)
    for least, most in ((5, 10_000), (20, 7)):
        assert set(map(tuple, phrases.collocations(table, least_count=least, most_phrases=most).collect())) == expected(rows, least, most)
    assert phrases.collocations(table.limit(0)).count() == 0
    assert phrases.collocations(table, least_count=10**6).count() == 0


def test_scores_are_exact_beyond_64_bits(spark, monkeypatch):
    row = [("en", 2, "p q", 5 * 10**12, [7 * 10**12, 5 * 10**12], [6 * 10**12 + 1, 5 * 10**12], None)]
    counted = spark.createDataFrame(row, "lang string, size int, phrase string, n long, heads array<long>, tails array<long>, longer long")
    totals = spark.createDataFrame([("en", 9 * 10**14)], "lang string, n long")
    monkeypatch.setattr(phrases, "phrase_counts", lambda *_: (counted, totals))
    found = phrases.collocations(counted).first()
    assert found.score == 1000 * 5 * 10**12 * 9 * 10**14 // (7 * 10**12 * (6 * 10**12 + 1))


def test_filters_keep_every_key_and_add_counts():
    rng = np.random.default_rng(0)
    total = Counter()
    filters = []
    for n in (0, 1, 7, 5000):
        keys = rng.integers(0, 2**64, n, np.uint64) if n < 100 else rng.integers(0, 9000, n).astype(np.uint64)
        total.update(keys.tolist())
        distinct, counts = np.unique(quotient_filter.permuted(keys), return_counts=True)
        filters.append(quotient_filter.unpacked(quotient_filter.packed(distinct, counts * 1)))
        assert (filters[-1][0] == distinct).all() and (filters[-1][1] == counts).all()
    keys, counts = quotient_filter.merged(filters)
    assert dict(zip(quotient_filter.restored(keys).tolist(), counts.tolist(), strict=True)) == total


def test_filters_take_few_bits_for_small_keys():
    rng = np.random.default_rng(0)
    for bits in (1, 2, 7, 34, 63):
        keys = rng.integers(0, 1 << bits, 5000, np.uint64)
        distinct, counts = np.unique(quotient_filter.permuted(keys, bits), return_counts=True)
        data = quotient_filter.packed(distinct, counts, bits)
        found = quotient_filter.unpacked(data)
        assert (found[0] == distinct).all() and (found[1] == counts).all()
        assert set(quotient_filter.restored(found[0], bits).tolist()) == set(keys.tolist())
    distinct = np.unique(rng.integers(0, 1 << 34, 5000, np.uint64))
    assert len(quotient_filter.packed(distinct, np.ones(len(distinct), np.int64), 34)) < 3.5 * len(distinct)


def test_steps_leave_little_on_disk_however_shards_are_joined(spark, monkeypatch, tmp_path):
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefghij", k=7)) for _ in range(3000)]
    rows = [(rng.choice(["en", None]), " ".join(rng.choices(words, k=5000)) + " once upon a time") for _ in range(60)]
    table = spark.createDataFrame(rows, "lang string, text string").repartition(2)
    monkeypatch.setattr(phrases, "MOST_HELD", 20_000)
    for most in (30_000, 10**6):
        folder = tmp_path / str(most)
        monkeypatch.setattr(phrases, "MOST_JOINED", most)
        monkeypatch.setattr(phrases, "work_dir", lambda *_, at=folder: str(at))
        assert set(map(tuple, phrases.collocations(table, least_count=20).collect())) == expected(rows, 20, 2000)
        assert sum(f.stat().st_size for f in folder.rglob("*.parquet")) < sum(len(text) for _, text in rows) / 4
