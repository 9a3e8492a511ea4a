"""Conversation repair against a search through all edits; every chat turn here is made up for the test."""

from __future__ import annotations

import random
from hashlib import sha256
from heapq import heappop, heappush

import pytest

from gridpanel.llm import dialogue

SCHEMA = "conv_id long, turn long, role string, text string, cost string"
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}


def search(rows):
    """Least cost, then first letters, over all edits, by trying them in that order."""
    heap = [(0, "", 0, "", ())]
    seen = set()
    while heap:
        cost, letters, at, last, out = heappop(heap)
        if at == len(rows) and last in ("", "a"):
            return cost, letters, out
        if (at, last) in seen:
            continue
        seen.add((at, last))
        new = NEXT[last]
        name = {"u": "user", "a": "assistant"}[new]
        heappush(heap, (cost + 3, letters + "I", at, new, (*out, f"{name}:")))
        if at < len(rows):
            role, text, fault = rows[at]
            heappush(heap, (cost + 4, letters + "D", at + 1, last, out))
            if fault in ("", "truncated"):
                more = cost + 3 * (fault == "truncated")
                if role[:1] == new or role[:1] == "s" and last == "":
                    heappush(heap, (more, letters + "K", at + 1, role[:1], (*out, f"{role}:{text}")))
                heappush(heap, (more + 3, letters + "R", at + 1, new, (*out, f"{name}:{text}")))


def expected(rows):
    marked, seen, counts = [], set(), {"blank": 0, "duplicate": 0, "truncated": 0}
    for role, text in rows:
        bare = text.strip(dialogue.SPACES)
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else "" if bare[-1] in ".!?" else "truncated"
        seen.add((role, text))
        marked.append((role, text, fault))
        if fault:
            counts[fault] += 1
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(marked, marked[1:], strict=False))
    cost, letters, out = search(marked)
    return (*counts.values(), illegal, cost, letters, sha256("\n".join(out).encode()).hexdigest())


def results(spark, rows, partitions=3):
    table = spark.createDataFrame(rows, SCHEMA).repartition(partitions)
    audits = dialogue.audit(table).cache()
    marks = dict(map(tuple, dialogue.fingerprints(dialogue.repair(table, audits)).collect()))
    empty = sha256().hexdigest()
    return {r.conv_id: (r.gaps, (*r[2:], marks.get(r.conv_id, empty))) for r in audits.collect()}


def test_audits_equal_a_search_through_all_edits(spark):
    rng = random.Random(4)
    texts = ["Yes.", "No!", "And then", " \t", "", "Is it?\n", "é ü", None]
    roles = ["user"] * 4 + ["assistant"] * 4 + ["system", "tool", "", None]
    rows = []
    for conversation in range(150):
        for turn in range(rng.randint(1, 12)):
            text = rng.choice(texts)
            text = f"{turn} {text}" if text and rng.random() < 0.6 else text
            rows += [(conversation, turn, rng.choice(roles), text, "x")] * rng.choice([1, 1, 1, 1, 2, 3])
    got = results(spark, rows)
    assert len(got) == 150
    for conversation, (gaps, found) in got.items():
        own = [(" " if r is None else r, " " if t is None else t) for c, _, r, t, _ in rows if c == conversation]
        assert gaps == 0
        assert found == expected(own), own


def test_gaps_count_missing_turns_and_ignore_nulls(spark):
    rows = [(1, t, "user", f"{t}.", "") for t in (None, 2, 2, 7)] + [(2, None, "user", "a.", ""), (None, 3, "user", "b.", "")]
    assert {k: v[0] for k, v in results(spark, rows).items()} == {1: 4, 2: 0, None: 0}


def test_a_long_conversation_spans_many_partitions(spark):
    rows = [(1, t, "user" if t % 2 == 0 else "assistant", f"{t}.", "") for t in range(3000)]
    rows += [(1, 5000 + t, "tool", "same.", "") for t in range(1500)]
    gaps, found = results(spark, rows, 7)[1]
    assert gaps == 2000 and found[:5] == (0, 1499, 0, 1500, 1499 * 4 + 4)
    assert found[5] == "K" * 3000 + "D" * 1500


@pytest.mark.parametrize("length", [1, 2, 3, 7, 300, 1025])
def test_runs_of_any_length_equal_single_rows(length):
    for symbol in range(16):
        for end in ([], [(4, 1)], [(8, 2)]):
            runs = [(symbol, length), *end]
            assert dialogue.cheapest_edits(runs) == dialogue.cheapest_edits([(s, 1) for s, n in runs for _ in range(n)])


def test_empty_table(spark):
    assert results(spark, []) == {}
