"""Toxicity scores from class-conditional Kneser-Ney language models.

Two models spell words letter by letter (UTF-8 bytes, five at a time, within
a word): one has read the toxic documents, the other the ordinary ones. Both
back off to the same lower orders, whose continuation counts come from all
documents together, so a rare or unseen spelling moves the two apart only
where one class has really read its beginnings. A word counts as far as its
toxic likelihood exceeds ``MARGIN`` times the ordinary one; a document's
evidence is the sum over its words divided by their number, which a logistic
curve fitted to the labelled documents turns into a probability.

Letter sequences of all labelled documents are counted on the executors, each
word once a document, so that stutter carries no weight. Models of up to
``most_sequences`` sequences are sent to every task. Larger ones stay in tables:
every different word then gets its evidence by joins, and every document the
sum over its words, with the same scores.

Null texts count as empty. A text without words gets the probability of no
evidence. Without labels of both classes all documents score 0.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache
from hashlib import sha256
from math import exp, log

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridpanel.llm.packing import mapped
from gridpanel.llm.quality import held_out
from gridpanel.llm.texts import map_texts, read
from gridpanel.operators.conform import computed_once

WORD = re.compile(rb"[a-z\x80-\xff']+")
ORDER = 5
DISCOUNT = 0.95
MARGIN = 3.0  # natural logarithm
LONG_WORD = 30  # the likelihoods of longer words are scaled down to this many bytes
# A table of labels up to this many rows is sent to every task; beyond it, documents and labels are shuffled.
SMALL_TABLE = 2_000_000
# Up to this many words with evidence are sent to every task; beyond it, the documents' words are shuffled.
FEW_WORDS = 500_000


def words_of(text: str | None) -> list[bytes]:
    return WORD.findall((text or "").encode().lower())


def sequences(word: bytes) -> list[bytes]:
    """Up to ``ORDER`` bytes ending at every byte of the word and at its end; byte 1 opens and 2 closes it."""
    marked = b"\1" + word + b"\2"
    return [marked[max(0, end - ORDER) : end] for end in range(2, len(marked) + 1)]


def _counted(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Sequences of the texts with their counts in ordinary and toxic ones."""
    words: tuple[Counter, Counter] = (Counter(), Counter())

    def counts() -> Iterator[tuple]:
        found = defaultdict(lambda: [0, 0])
        for label in (0, 1):
            for word, n in words[label].items():
                for s in sequences(word):
                    found[s][label] += n
            words[label].clear()
        return ((s, *n) for s, n in found.items())

    for label, text in rows:
        words[label].update(set(words_of(text)))
        if len(words[0]) + len(words[1]) > 200_000:
            yield from counts()
    yield from counts()


def _totals(counts: dict[bytes, int]) -> dict[bytes, tuple[int, int]]:
    """For every beginning, how often it goes on and in how many ways."""
    found: dict[bytes, list[int]] = defaultdict(lambda: [0, 0])
    for s, n in counts.items():
        if n:
            total = found[s[:-1]]
            total[0] += n
            total[1] += 1
    return {s: (a, b) for s, (a, b) in found.items()}


def log_ratios(ordinary: dict[bytes, int], toxic: dict[bytes, int]) -> tuple[dict[bytes, float], dict[bytes, float]]:
    """Log of toxic over ordinary probability, per known sequence and, for unknown ones, per beginning."""
    known = set(ordinary) | set(toxic)
    shared, orders = known, []
    for length in range(ORDER - 1, 0, -1):
        lower = Counter(s[1:] if len(s) > length else s for s in shared)
        orders.append((lower, _totals(lower)))
        shared = set(lower)

    @cache
    def backoff(s: bytes, order: int) -> float:
        if order == len(orders):
            return 1 / 256
        s = s[-(ORDER - 1 - order) :]
        counts, totals = orders[order]
        total, ways = totals.get(s[:-1], (0, 0))
        if not total:
            return backoff(s, order + 1)
        return (max(counts.get(s, 0) - DISCOUNT, 0) + DISCOUNT * ways * backoff(s, order + 1)) / total

    classes = [(c, _totals(c)) for c in (ordinary, toxic)]

    def probability(s: bytes, counts: dict, totals: dict) -> float:
        total, ways = totals.get(s[:-1], (0, 0))
        if not total:
            return backoff(s, 0)
        return (max(counts.get(s, 0) - DISCOUNT, 0) + DISCOUNT * ways * backoff(s, 0)) / total

    def unseen(start: bytes, totals: dict) -> float:
        total, ways = totals.get(start, (1, 1 / DISCOUNT))
        return DISCOUNT * ways / total

    ratios = {s: log(probability(s, *classes[1]) / probability(s, *classes[0])) for s in known}
    starts = {s[:-1] for s in known}
    return ratios, {s: log(unseen(s, classes[1][1]) / unseen(s, classes[0][1])) for s in starts}


def ratio_tables(counts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``log_ratios`` of a table ``s, ordinary, toxic``, as the tables ``s, ratio`` and ``start, unseen``."""
    start = F.expr("substring(s, 1, length(s) - 1)")
    same_start = Window.partitionBy(start)

    def ending(length: int) -> Column:
        return F.when(F.length("s") > length, F.expr("substring(s, 2)")).otherwise(F.col("s"))

    def with_backoff(rows: DataFrame, length: int, lower: DataFrame) -> DataFrame:
        return rows.withColumn("__end", ending(length)).join(lower.select(F.col("s").alias("__end"), "backoff"), "__end")

    def estimate(n: Column, total: Column, ways: Column) -> Column:
        return (F.greatest(n - DISCOUNT, F.lit(0.0)) + DISCOUNT * ways * F.col("backoff")) / total

    orders = [counts]
    for length in range(ORDER - 1, 0, -1):
        orders.append(orders[-1].groupBy(ending(length).alias("s")).agg(F.count("*").alias("n")))
    lower = orders[-1].withColumn("backoff", F.lit(1 / 256))
    for length in range(1, ORDER):
        rows = lower if length == 1 else with_backoff(orders[-length], length - 1, lower)
        shared = estimate(F.col("n"), F.sum("n").over(same_start), F.count("*").over(same_start))
        lower = rows.select("s", shared.alias("backoff"))

    def probability(label: str) -> Column:
        total, ways = F.sum(label).over(same_start), F.count_if(F.col(label) > 0).over(same_start)
        return F.when(total > 0, estimate(F.col(label), total, ways)).otherwise(F.col("backoff"))

    def unseen(label: str) -> Column:
        return F.when(F.sum(label) > 0, DISCOUNT * F.count_if(F.col(label) > 0) / F.sum(label)).otherwise(1.0)

    ratios = with_backoff(counts, ORDER - 1, lower).select("s", F.log(probability("toxic") / probability("ordinary")).alias("ratio"))
    return ratios, counts.groupBy(start.alias("start")).agg(F.log(unseen("toxic") / unseen("ordinary")).alias("unseen"))


@dataclass
class ToxicityModel:
    """Log ratios, and the intercept and slope that turn evidence into a probability."""

    ratios: dict[bytes, float]
    unseen: dict[bytes, float]
    intercept: float = -30.0
    slope: float = 0.0
    excess: dict[bytes, float] = field(default_factory=dict)

    def word_excess(self, word: bytes) -> float:
        ratios, unseen = self.ratios, self.unseen
        ratio = sum(ratios[s] if s in ratios else unseen.get(s[:-1], 0.0) for s in sequences(word))
        return max(ratio * min(1.0, LONG_WORD / max(len(word), 1)) - MARGIN, 0.0)

    def evidence(self, text: str | None) -> float:
        """Mean excess of a word's toxic log-likelihood over its ordinary one."""
        words, excess, total = words_of(text), self.excess, 0.0
        for word in words:
            value = excess.get(word)
            if value is None:
                value = self.word_excess(word)
                if len(word) <= 40 and len(excess) < 1_000_000:
                    excess[word] = value
            total += value
        return total / len(words) if words else 0.0

    def probability(self, evidence: float) -> float:
        return 1 / (1 + exp(-max(-30.0, min(30.0, self.intercept + self.slope * scaled(evidence)))))


def name_of(word: bytes) -> bytes:
    """The word itself, or the digest of a long one, so that no word is repeated at length."""
    return word if len(word) <= 40 else sha256(word).digest()


def _different_words(rows: Iterator[tuple]) -> Iterator[tuple]:
    seen: set[bytes] = set()
    for (text,) in rows:
        for word in set(words_of(text)):
            name = name_of(word)
            if name not in seen:
                seen.add(name)
                yield name, word
        if len(seen) > 200_000:
            seen.clear()


def _sequences_of_words(rows: Iterator[tuple]) -> Iterator[tuple]:
    for name, word in rows:
        for s, n in Counter(sequences(word)).items():
            yield name, len(word), s, s[:-1], n


def _named_counts(texts: list[str]) -> list[list]:
    counts = [Counter(map(name_of, words_of(t))) for t in texts]
    return [[c.total() for c in counts], [list(c) for c in counts], [list(c.values()) for c in counts]]


@dataclass
class StoredModel:
    """The same in tables, for models of any size."""

    ratios: DataFrame
    unseen: DataFrame
    intercept: float = -30.0
    slope: float = 0.0

    def word_excess(self, docs: DataFrame, text: str) -> DataFrame:
        """``name, excess`` of the documents' different words, as far as they have any."""
        words = mapped(docs.select(text), _different_words, "name binary, word binary").dropDuplicates(["name"])
        parts = mapped(words, _sequences_of_words, "name binary, size int, s binary, start binary, n long")
        known = parts.join(self.ratios, "s", "left").join(self.unseen, "start", "left")
        ratio = F.sum(F.col("n") * F.coalesce("ratio", "unseen", F.lit(0.0))) * F.least(F.lit(1.0), LONG_WORD / F.first("size"))
        return known.groupBy("name").agg((ratio - MARGIN).alias("excess")).where("excess > 0")

    def evidence(self, docs: DataFrame, keep: list[str], text: str) -> DataFrame:
        """``keep`` columns of every row and its ``evidence``."""
        excess = computed_once(self.word_excess(docs, text))
        if excess.count() <= FEW_WORDS:
            excess = F.broadcast(excess)
        counted = map_texts(docs, keep, text, "__words long, __names array<binary>, __times array<long>", _named_counts)
        words = counted.withColumn("__row", F.monotonically_increasing_id()).select(
            "__row", "__words", F.struct(*keep).alias("__kept"), F.posexplode_outer(F.arrays_zip("__names", "__times")).alias("__at", "__word")
        )
        first = F.when(F.coalesce("__at", F.lit(0)) == 0, F.col("__kept"))  # the other words needn't carry them
        words = words.select("__row", "__words", first.alias("__kept"), F.col("__word.__names").alias("name"), F.col("__word.__times").alias("n"))
        total = F.coalesce(F.sum(F.col("n") * F.col("excess")), F.lit(0.0)) / F.greatest(F.first("__words"), F.lit(1))
        sums = words.join(excess, "name", "left").groupBy("__row").agg(F.first("__kept", ignorenulls=True).alias("__kept"), total.alias("evidence"))
        return sums.select("__kept.*", "evidence")


def scaled(evidence: float) -> float:
    return log(evidence + 0.01)


def logistic_fit(points: list[tuple[float, int, int]], rounds: int = 50) -> tuple[float, float]:
    """Intercept and slope for ``(x, label, count)`` by Newton's method, with a weak pull to 0."""
    a = b = 0.0
    for _ in range(rounds):
        ga, gb, haa, hab, hbb = 0.1 * a, 0.1 * b, 0.1, 0.0, 0.1
        for x, label, n in points:
            p = 1 / (1 + exp(-max(-30.0, min(30.0, a + b * x))))
            ga, gb, w = ga + n * (p - label), gb + n * (p - label) * x, n * p * (1 - p)
            haa, hab, hbb = haa + w, hab + w * x, hbb + w * x * x
        det = haa * hbb - hab * hab
        a, b = a - (hbb * ga - hab * gb) / det, b - (haa * gb - hab * ga) / det
    return a, b


def train(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    most_sequences: int = 1_000_000,
) -> ToxicityModel | StoredModel:
    """Models of all labelled documents, and the curve that fits their labels best.

    Ids or labels that are null are left out, and an id with contradicting
    labels counts as toxic.
    """
    known = labels.where(F.col(id_column).isNotNull() & F.col(label).isNotNull())
    known = known.groupBy(F.col(id_column).alias("__id")).agg(F.max(F.col(label).cast("int")).alias("__label"))
    if known.count() <= SMALL_TABLE:
        known = F.broadcast(known)
    rows = docs.select(F.col(id_column).alias("__id"), F.col(text).alias("__text")).join(known, "__id")
    counted = mapped(rows.select("__label", "__text"), _counted, "s binary, ordinary long, toxic long")
    sums = computed_once(counted.groupBy("s").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic")))
    size = sums.agg(F.count("*"), F.sum("ordinary"), F.sum("toxic")).first()
    if not size[1] or not size[2]:
        return ToxicityModel({}, {})
    if size[0] <= most_sequences:
        kept = sums.toPandas()
        spelled = [bytes(s) for s in kept["s"]]
        model = ToxicityModel(*log_ratios(*(dict(zip(spelled, kept[c].tolist(), strict=True)) for c in ("ordinary", "toxic"))))
        measured = map_texts(rows, ["__label"], "__text", "x double", lambda t: [[scaled(model.evidence(v)) for v in t]])
    else:
        model = StoredModel(*map(computed_once, ratio_tables(sums)))
        measured = model.evidence(rows, ["__label"], "__text").select("__label", F.log(F.col("evidence") + 0.01).alias("x"))
    points = measured.groupBy(F.round("x", 1).alias("x"), "__label").count().collect()
    model.intercept, model.slope = logistic_fit([tuple(p) for p in points])
    return model


def score(docs: DataFrame, model: ToxicityModel | StoredModel, keep: list[str], text: str = "text") -> DataFrame:
    """``keep`` columns of every row, ``evidence`` and ``score``, the probability of label 1."""
    if isinstance(model, StoredModel):
        logit = model.intercept + model.slope * F.log(F.col("evidence") + 0.01)
        probability = 1 / (1 + F.exp(-F.greatest(F.lit(-30.0), F.least(F.lit(30.0), logit))))
        return model.evidence(docs, keep, text).withColumn("score", probability)

    def run(texts: list[str]) -> list[list[float]]:
        evidence = [model.evidence(t) for t in texts]
        return [evidence, [model.probability(e) for e in evidence]]

    return map_texts(docs, keep, text, "evidence double, score double", run)


def toxicity_of_documents(spark: SparkSession, base_dir: str, least_score: float = 0.5) -> DataFrame:
    """Toxicity score of every document; ``predicted`` is 1 from ``least_score`` on."""
    docs = read(spark, base_dir, "documents")
    model = train(docs, read(spark, base_dir, "labels").where(~held_out()))
    predicted: Column = (F.col("score") >= least_score).cast("int").alias("predicted")
    return score(docs, model, ["doc_id"]).select("doc_id", held_out().alias("held_out"), "score", predicted, "evidence")
