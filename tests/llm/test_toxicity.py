"""Toxicity models on made-up insults and made-up plain words."""

from __future__ import annotations

import random
from math import isclose, log

from gridpanel.llm import toxicity

SCHEMA = "doc_id long, text string, score double, toxic string"


def made_up(n, seed):
    """Documents of plain invented words; every fourth holds two invented insults with varying endings."""
    rng = random.Random(seed)
    syllables = ["ba", "do", "ki", "lu", "me", "so", "ta"]
    plain = lambda: "".join(rng.choice(syllables) for _ in range(rng.randint(1, 4)))
    rows = []
    for i in range(n):
        words = [plain() for _ in range(rng.randint(5, 120))]
        if i % 4 == 0:
            for _ in range(2):
                words.insert(rng.randrange(len(words)), "grxblat" + rng.choice(syllables))
        rows.append((seed * 100_000 + i, " ".join(words), 0.5, "x"))
    return rows, [(r[0], int(i % 4 == 0)) for i, r in enumerate(rows)]


def test_rare_expressions_of_new_documents_are_found(spark):
    rows, labels = made_up(400, 1)
    labels += [(None, 1), (labels[0][0], 0), (labels[1][0], None)]
    docs = spark.createDataFrame(rows + [(None, "x", 0.5, "x")], SCHEMA).repartition(3)
    model = toxicity.train(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
    fresh, truth = made_up(200, 2)
    odd = [(-1, None, 0.5, "x"), (-2, "", 0.5, "x"), (-3, "?!", 0.5, "x"), (-4, "ba do " * 100_000, 0.5, "x"), (-5, "Grxblatba!", 0.5, "x")]
    odd.append((0, "ba" * 200_000, 0.5, "x"))
    scored = toxicity.score(spark.createDataFrame(fresh + odd, SCHEMA), model, ["doc_id"]).collect()
    assert len(scored) == 206 and all(0 <= r.score <= 1 for r in scored)
    wrong = [r for r in scored if r.doc_id > 5 and (r.score >= 0.5) != dict(truth)[r.doc_id]]
    assert len(wrong) <= 4
    assert [r.score >= 0.5 for r in scored if r.doc_id < 0] == [False, False, False, False, True]


def test_without_labels_of_both_classes_scores_are_zero(spark):
    docs = spark.createDataFrame([(1, "some text", 0.5, "x")], SCHEMA)
    for labels in ([], [(1, 0)]):
        model = toxicity.train(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
        assert toxicity.score(docs, model, ["doc_id"]).first().score < 1e-9
    assert toxicity.score(docs.limit(0), model, ["doc_id"]).count() == 0


def test_models_too_large_for_a_task_give_the_same_scores(spark, monkeypatch):
    rows, labels = made_up(200, 1)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    labels = spark.createDataFrame(labels, "doc_id long, toxic int")
    odd = [(-1, None, 0.5, "x"), (-2, "?!", 0.5, "x"), (-3, "Grxblatba! " + "qu" * 5000, 0.5, "x"), (-3, "ba", 0.5, "x")]
    fresh = spark.createDataFrame(made_up(80, 2)[0] + odd, SCHEMA)
    scores = lambda model: sorted(map(tuple, toxicity.score(fresh, model, ["doc_id"]).collect()))
    expected = scores(toxicity.train(docs, labels))
    for few_words in (toxicity.FEW_WORDS, 0):
        monkeypatch.setattr(toxicity, "FEW_WORDS", few_words)
        found = scores(toxicity.train(docs, labels, most_sequences=50))
        assert [r[0] for r in found] == [r[0] for r in expected]
        assert all(isclose(a, b, rel_tol=1e-6, abs_tol=1e-12) for x, y in zip(found, expected) for a, b in zip(x, y))


def test_ratios_equal_hand_worked_kneser_ney_estimates():
    ordinary, toxic = {b"\1a": 4, b"\1ab": 4}, {b"\1a": 1, b"\1ac": 3}
    ratios, unseen = toxicity.log_ratios(ordinary, toxic)
    d = toxicity.DISCOUNT
    # Continuations after "\1a" in the shared order: "\1ab" and "\1ac", each once, so both back off alike.
    one = lambda s, total, ways, back: (max(s - d, 0) + d * ways * back) / total
    flat = 1 / 256
    ends = {c: one(1, 3, 3, flat) for c in "abc"}  # a, b and c each follow one beginning
    after_a = {c: one(1, 2, 2, ends[c]) for c in "bc"}
    for _ in range(2):  # the orders of three and four bytes hold the same sequences
        after_a = {c: one(1, 2, 2, after_a[c]) for c in "bc"}
    assert isclose(ratios[b"\1ab"], log(one(0, 3, 1, after_a["b"]) / one(4, 4, 1, after_a["b"])), rel_tol=1e-9)
    assert isclose(unseen[b"\1a"], log((d / 3) / (d / 4)), rel_tol=1e-9)
