"""Operators that compare documents with each other, against brute-force versions."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from gridpanel.llm import components, jaccard_join, repeats, sharding


def documents(spark, texts):
    rows = [(i * 7 % 101, t, 0, 0) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, component_id int, size int").repartition(3)


@pytest.fixture(scope="module")
def texts():
    """Near copies, exact copies, a shared passage, short and empty texts; made up for the test."""
    rng = random.Random(1)
    words = lambda n: [rng.choice("alpha beta gamma delta eps zeta eta theta iota kappa".split()) + str(rng.randrange(40)) for _ in range(n)]
    passage, made = words(45), [None, "", " \t", "one", "One", "one two three", "aaaa " * 200, "é" * 150]
    for _ in range(12):
        original = words(rng.randint(30, 120))
        made.append(" ".join(original))
        for _ in range(rng.randint(0, 4)):
            copy = list(original)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = "changed"
            made.append(" ".join(copy))
        made.append(" ".join(words(20) + passage + words(20)))
    return made[:100]


def shingle_set(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_similar_groups_equal_brute_force(spark, texts, monkeypatch):
    docs = documents(spark, texts)
    rows = [(r.doc_id, shingle_set(r.text)) for r in docs.collect()]
    group, links = {i: i for i, _ in rows}, Counter()
    for i, a in rows:
        for j, b in rows:
            if i < j and a and b and 100 * len(a & b) >= 80 * len(a | b):
                links[i] += 1
                links[j] += 1
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in jaccard_join.similar_groups(docs).collect()}
    assert got == {i: (len(s), group[i], links[i]) for i, s in rows}
    monkeypatch.setattr(jaccard_join, "BLOCK", 2)  # clusters compared in several blocks
    assert {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in jaccard_join.similar_groups(docs).collect()} == got
    assert jaccard_join.similar_groups(docs.limit(0)).count() == 0


def test_words_of_equal_checksum_stay_apart(spark):
    """The CRC-32 of plumless is that of buckeroo; results must not depend on the number of partitions either."""
    docs = documents(spark, ["plumless", "buckeroo", "Plumless"])
    found = []
    for parts in ("3", "8"):
        before = spark.conf.get("spark.sql.shuffle.partitions")
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        found.append({tuple(r) for r in jaccard_join.similar_groups(docs).collect()})
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found == [{(0, 1, 0, 1), (7, 1, 7, 0), (14, 1, 0, 1)}] * 2


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 130)] + [(5, 5), (None, 3)]
    found = dict(map(tuple, components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert found == {i: 0 for i in range(61)} | {i: 100 for i in range(100, 130)}


def test_removed_passages_equal_brute_force(spark, texts, tmp_path):
    documents(spark, texts).write.parquet(str(tmp_path / "docs"))  # rows need a fixed position
    docs = spark.read.parquet(str(tmp_path / "docs"))
    data = {r.doc_id: (r.text or "").encode() for r in docs.collect()}
    length = repeats.LENGTH
    seen = Counter(d[i : i + length] for d in data.values() for i in range(len(d) - length + 1))
    got = {r.doc_id: r for r in repeats.remove_repeats(docs).collect()}
    assert sum(r.n_removed for r in got.values()) > 0
    for i, d in data.items():
        gone = bytearray(len(d))
        for s in range(len(d) - length + 1):
            if seen[d[s : s + length]] > 1:
                gone[s : s + length] = b"\1" * length
        spans = sum(1 for k in range(len(d)) if gone[k] and not (k and gone[k - 1]))
        kept = bytes(b for b, g in zip(d, gone, strict=True) if not g)
        assert (bytes(got[i].kept), got[i].n_bytes, got[i].n_removed, got[i].n_spans) == (kept, len(d), sum(gone), spans)
    assert repeats.remove_repeats(docs.limit(0)).count() == 0


@pytest.mark.parametrize("data", [b"", b"a", b"banana", b"mississippi" * 3, b"aaaaaaaab", b"\x00\xff" * 20, hashlib.sha512(b"x").digest() * 2])
def test_suffix_array(data):
    assert repeats.suffix_array(data, len(data) + 1).tolist() == sorted(range(len(data)), key=lambda i: data[i:])


def test_shards_are_even_and_keep_equal_texts_together(spark, texts):
    docs = documents(spark, texts * 3)
    rows = sharding.assign_shards(docs, 4).collect()
    assert len(rows) == len(texts) * 3
    loads, slots, homes = Counter(), {}, {}
    for r in rows:
        loads[r.shard] += r["size"]
        slots.setdefault(r.shard, []).append(r.slot)
        homes.setdefault((r.text_crc32, r["size"]), set()).add(r.shard)
    assert max(loads.values()) - min(loads.values()) < 0.05 * sum(loads.values()) / 4 + max(r["size"] for r in rows)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(h) == 1 for h in homes.values())
    assert sharding.assign_shards(docs.limit(0), 4).count() == 0
