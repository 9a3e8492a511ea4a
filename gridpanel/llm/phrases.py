"""Mine phrases of two to five words that occur far more often than chance.

Texts are lower-cased (A to Z), cut into pieces at ``. , ; : ! ?`` and line
breaks, and into words at spaces and tabs. Everything is counted per
language; a null language counts as ``und``. A phrase's score compares its
count with what the counts of its two parts would give by chance, at the cut
where this says least.

Method: tasks turn their texts into shards, arrays of word numbers. Every
phrase of m + 1 words is the pair of the overlapping phrases of m words at
its start and end, so two numbers packed into 64 bits name it without loss.
Each shard counts its pairs in counting quotient filters, one for each slice
of the key space; the filters of a slice are merged, frequent pairs get
numbers of their own, and the shards learn the numbers of those they hold.
All parts of a frequent phrase are frequent, so rarer ones can be left out at
each length without changing any count.

What passes between tasks is packed: words and numbers are compressed, keys
take no more bits than the numbers in use, the most frequent phrases get the
smallest numbers, and shards are joined once their numbers mean the same.

No task holds more than one shard or one slice, a frequent word or phrase is
one entry in each shard, and nothing is broadcast. There are as many slices
as shuffle partitions, so ``spark.sql.shuffle.partitions`` must grow with the
input, as for any large shuffle. Null and empty texts add
nothing; an empty table gives an empty result.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count, groupby, repeat
from operator import itemgetter
from zlib import crc32

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridpanel.llm.packing import by_part, expanded, mapped, squeezed
from gridpanel.llm.quotient_filter import merged, packed, permuted, restored, unpacked
from gridpanel.llm.texts import read
from gridpanel.session import work_dir

LONGEST = 5
MOST_HELD = 1_000_000  # words and piece ends that a task gathers before it writes its largest shard
MOST_JOINED = 4_000_000  # places up to which shards are joined once their numbers mean the same everywhere
CUTS = bytes.maketrans(b",;:!?\n\x0b\x0c\r", b"." * 9)
BLOCK = 1 << 20  # bytes, or places, that are worked on at once


class Numbers(dict):
    """Numbers words in the order of their first use; a piece end has number 0."""

    def __init__(self) -> None:
        super().__init__({b".": 0})

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def word_numbers(text: str, numbers: Numbers) -> Iterator[np.ndarray]:
    """The text as word numbers with 0 between pieces, in blocks of about a megabyte."""
    data = text.encode().lower().translate(CUTS)
    start = 0
    while start < len(data):
        end = data.find(b" ", start + BLOCK)
        end = len(data) if end < 0 else end
        words = data[start:end].replace(b".", b" . ").split()
        yield np.fromiter(map(numbers.__getitem__, words), np.uint32, len(words))
        start = end
    yield np.zeros(1, np.uint32)


def _shards(slices: int):
    """Texts of one language as word numbers, with the number of words, and the words and their counts by slice."""

    def by_slice(words: list[bytes], counts: np.ndarray) -> Iterator[tuple]:
        home = np.fromiter(map(crc32, words), np.int64, len(words)) % slices
        for part, at in by_part(home):
            own = b" ".join([words[i] for i in at.tolist()])
            yield part, squeezed(np.frombuffer(own, np.uint8)), squeezed(at.astype(np.uint32) + 1), squeezed(counts[at])

    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        made = count(TaskContext.get().partitionId() << 32)
        held: dict[str, tuple[Numbers, list]] = defaultdict(lambda: (Numbers(), []))
        sizes: Counter[str] = Counter()

        def shard(lang: str) -> tuple:
            numbers, parts = held.pop(lang)
            codes = np.concatenate(parts)
            counts = np.bincount(codes, minlength=len(numbers))[1:]
            del sizes[lang]
            return next(made), lang, squeezed(codes), int(counts.sum()), list(by_slice(list(numbers)[1:], counts))

        for lang, text in rows:
            if text:
                numbers, parts = held[lang]
                for part in word_numbers(text, numbers):
                    parts.append(part)
                    sizes[lang] += len(part)
                if sizes.total() > MOST_HELD:
                    yield shard(max(sizes, key=sizes.get))
        for lang in list(held):
            yield shard(lang)

    return run


def _fresh_number(index: np.ndarray | int, part: int, parts: int) -> np.ndarray | int:
    """Numbers from 1 on that no other part gives."""
    number = index * parts + part + 1
    if np.max(number, initial=0) >= 1 << 32:
        raise OverflowError("more than 2**32 frequent phrases of one length; raise least_count")
    return number


def _frequent_words(slices: int, least_count: int):
    """Count each slice's words; return its frequent ones, and to every shard the numbers of those it holds."""

    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        for part, own in groupby(rows, itemgetter(0)):
            held = [(*row[1:3], expanded(row[3], np.uint8).tobytes().split(b" "), *row[4:]) for row in own]
            totals: dict[str, dict[bytes, int]] = defaultdict(lambda: defaultdict(int))
            for _, lang, words, _, counts in held:
                total = totals[lang]
                for word, n in zip(words, expanded(counts, np.int64).tolist(), strict=True):
                    total[word] += n
            found = sorted(((n, lang, word) for lang, total in totals.items() for word, n in total.items() if n >= least_count), reverse=True)
            numbers: dict[str, dict[bytes, int]] = defaultdict(dict)
            for i, (_, lang, word) in enumerate(found):
                numbers[lang][word] = int(_fresh_number(i, part, slices))
            if found:
                yield None, None, None, [(numbers[lang][word], lang, word.decode(), n) for n, lang, word in found]
            for shard, lang, words, local, _ in held:
                fresh = np.fromiter(map(numbers[lang].get, words, repeat(0)), np.uint32, len(words))
                if fresh.any():
                    yield shard, squeezed(expanded(local, np.uint32)[fresh > 0].astype(np.uint64)), squeezed(fresh[fresh > 0]), None

    return run


def pairs_of(codes: np.ndarray, width: int) -> np.ndarray:
    """At every place the numbers there and at the next one, packed in ``width`` bits each; 0 where either is missing."""
    wide = codes.astype(np.uint64)
    return np.where((codes[:-1] > 0) & (codes[1:] > 0), wide[:-1] << np.uint64(width) | wide[1:], np.uint64(0))


def _recoded(width: int | None):
    """Replace every place's pair by its new number, and what is not frequent, however long, by one 0; words if ``width`` is None.

    The new numbers mean the same in all shards, so small shards are joined:
    what they have in common is then counted and answered once.
    """

    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        made = count(TaskContext.get().partitionId() << 32)
        held, size = [], 0
        for _, codes, answers in rows:
            codes = expanded(codes, np.uint32)
            places = codes.astype(np.uint64) if width is None else pairs_of(codes, width)
            keys = np.concatenate([expanded(a["keys"], np.uint64) for a in answers])
            numbers = np.concatenate([expanded(a["numbers"], np.uint32) for a in answers])
            order = np.argsort(keys)
            keys, numbers, fresh = keys[order], numbers[order], np.zeros(len(places), np.uint32)
            for start in range(0, len(places), BLOCK):
                part = places[start : start + BLOCK]
                at = np.minimum(np.searchsorted(keys, part), len(keys) - 1)
                fresh[start : start + BLOCK] = np.where(keys[at] == part, numbers[at], np.uint32(0))
            kept = fresh > 0
            kept[1:] |= kept[:-1].copy()  # one 0 still parts the phrases on both sides of a gap
            if held and size + kept.sum() > MOST_JOINED:
                yield next(made), squeezed(np.concatenate(held))
                held, size = [], 0
            held.append(fresh[kept])
            size += len(held[-1])
        if held:
            yield next(made), squeezed(np.concatenate(held))

    return run


def _span(slices: int, width: int) -> int:
    """How many permuted keys a slice has room for."""
    return -(-(1 << 2 * width) // slices)


def _filters(slices: int, width: int):
    """A filter of the shard's pairs for every slice of the permuted keys."""
    span = _span(slices, width)

    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        for shard, codes in rows:
            pairs = pairs_of(expanded(codes, np.uint32), width)
            keys, counts = np.unique(permuted(pairs[pairs > 0], 2 * width), return_counts=True)
            home, keys = np.divmod(keys, np.uint64(span))
            for part, at in by_part(home.astype(np.int64)):
                yield part, shard, packed(keys[at], counts[at], span.bit_length())

    return run


def _frequent(slices: int, width: int, least_count: int):
    """Merge each slice's filters; return its frequent pairs, and to every shard the numbers of those it holds."""
    span = _span(slices, width)

    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        for part, own in groupby(rows, itemgetter(0)):
            shards, filters = zip(*((shard, unpacked(data)) for _, shard, data in own), strict=True)
            keys, counts = merged(filters)
            keys, counts = keys[counts >= least_count], counts[counts >= least_count]
            if not len(keys):
                continue
            numbers = np.empty(len(keys), np.uint32)
            numbers[np.argsort(-counts, kind="stable")] = _fresh_number(np.arange(len(keys)), part, slices)
            pairs = restored(keys + np.uint64(part * span), 2 * width)
            yield None, squeezed(pairs), squeezed(numbers), squeezed(counts)
            for shard, (held, _) in zip(shards, filters, strict=True):
                known = np.isin(keys, held, assume_unique=True)
                if known.any():
                    yield shard, squeezed(pairs[known]), squeezed(numbers[known]), None

    return run


def _pair_rows(width: int):
    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        for pairs, numbers, counts in rows:
            pairs = expanded(pairs, np.uint64)
            heads, tails = pairs >> np.uint64(width), pairs & np.uint64((1 << width) - 1)
            columns = expanded(numbers, np.uint32), heads, tails, expanded(counts, np.int64)
            yield from zip(*(c.tolist() for c in columns), strict=True)

    return run


def _written(df: DataFrame, folder: str, name: str) -> DataFrame:
    df.write.mode("overwrite").option("compression", "zstd").parquet(f"{folder}/{name}")
    return df.sparkSession.read.parquet(f"{folder}/{name}")


def _width(level: DataFrame) -> int:
    """The bits that the largest number of a frequent phrase takes."""
    return max((level.agg(F.max("number")).first()[0] or 0).bit_length(), 1)


def _recode(codes: DataFrame, answers: DataFrame, width: int | None = None) -> DataFrame:
    """Shards that still hold frequent phrases, in the new numbers."""
    found = answers.groupBy("shard").agg(F.collect_list(F.struct("keys", "numbers")).alias("answers"))
    return mapped(codes.select("shard", "codes").join(found, "shard"), _recoded(width), "shard long, codes binary")


@contextmanager
def small_batches(spark: SparkSession, most_bytes: str = "8MB") -> Iterator[None]:
    """Hand rows to Python in small batches: shards are large, and both sides hold a batch several times over."""
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, most_bytes)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def phrase_counts(docs: DataFrame, text: str = "text", lang: str = "lang", least_count: int = 100) -> tuple[DataFrame, DataFrame]:
    """All frequent phrases of one to five words, and the number of words per language.

    Phrases have the columns ``lang, size, phrase, n``; ``heads`` and
    ``tails``, the counts of their first and last 1, 2, ... words; and
    ``longer``, the highest count of a phrase one word longer around them.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "phrases")
    source = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    slices = int(spark.conf.get("spark.sql.shuffle.partitions"))
    own = "array<struct<part int, words binary, local binary, counts binary>>"
    shards = _written(mapped(source, _shards(slices), f"shard long, lang string, codes binary, n long, own {own}"), folder, "codes-0")
    totals = _written(shards.groupBy("lang").agg(F.sum("n").alias("n")), folder, "totals")

    words = shards.select("shard", "lang", F.inline("own")).select("part", "shard", "lang", "words", "local", "counts")
    found = "shard long, keys binary, numbers binary, frequent array<struct<number long, lang string, words string, n long>>"
    by_slice = words.repartitionById(slices, F.col("part"))
    answers = _written(mapped(by_slice, _frequent_words(slices, least_count), found), folder, "words")
    vocabulary = answers.where("shard IS NULL").select(F.inline("frequent"))
    codes = _written(_recode(shards, answers.where("shard IS NOT NULL")), folder, "codes-1")

    level = vocabulary.select("number", "lang", F.array("words").alias("words"), F.array("n").alias("heads"), F.array("n").alias("tails"))
    levels = []
    for size in range(2, LONGEST + 1):
        width = _width(level)
        filters = mapped(codes, _filters(slices, width), "part int, shard long, filter binary")
        by_slice = filters.repartitionById(slices, F.col("part"))
        merged_slices = mapped(by_slice, _frequent(slices, width, least_count), "shard long, keys binary, numbers binary, counts binary")
        found = _written(merged_slices, folder, f"pairs-{size}")
        pairs = mapped(
            found.where("shard IS NULL").select("keys", "numbers", "counts"), _pair_rows(width), "number long, head long, tail long, n long"
        )
        around = pairs.select(F.explode(F.array("head", "tail")).alias("number"), "n").groupBy("number").agg(F.max("n").alias("longer"))
        levels.append(level.join(around, "number", "left"))
        heads = level.select(F.col("number").alias("head"), "lang", F.col("words").alias("first"), "heads")
        tails = level.select(F.col("number").alias("tail"), F.col("words").alias("rest"), "tails")
        level = _written(
            pairs.join(heads, "head").join(tails, "tail").select(
                "number", "lang", F.concat("first", F.slice("rest", -1, 1)).alias("words"),
                F.concat("heads", F.array("n")).alias("heads"), F.concat("tails", F.array("n")).alias("tails"),
            ),
            folder, f"phrases-{size}",
        )
        if size < LONGEST:
            # Two folders take turns, so the codes before the last ones leave the disk.
            codes = _written(_recode(codes, found.where("shard IS NOT NULL"), width), folder, f"codes-{size % 2}")
    levels.append(level.withColumn("longer", F.lit(None).cast("long")))
    phrases = levels[0]
    for more in levels[1:]:
        phrases = phrases.unionByName(more)
    return phrases.select(
        "lang", F.size("words").alias("size"), F.array_join("words", " ").alias("phrase"),
        F.element_at("heads", -1).alias("n"), "heads", "tails", "longer",
    ), totals


def collocations(
    docs: DataFrame, text: str = "text", lang: str = "lang", least_count: int = 100, most_phrases: int = 2000
) -> DataFrame:
    """Each language's ``most_phrases`` best phrases: ``lang, rank, phrase, a, l, r, n, score``.

    ``a`` counts the phrase, ``l`` and ``r`` the parts before and after the
    cut of the lowest score ``1000 * a * n / (l * r)``, rounded down, and ``n``
    all words of the language. A phrase that only ever occurs inside one
    longer phrase is left out. Ties go to the higher ``a``, then by alphabet.
    """
    with small_batches(docs.sparkSession):
        phrases, totals = phrase_counts(docs, text, lang, least_count)
    alone = phrases.where((F.col("size") > 1) & (F.col("longer").isNull() | (F.col("longer") < F.col("n"))))
    alone = alone.withColumnRenamed("n", "a").join(totals, "lang")
    # Products may pass 64 bits, so they are decimals; the quotient fits again.
    cuts = F.expr("""
        array_min(transform(sequence(1, size - 1), k -> struct(
            (1000BD * a * n) div (CAST(heads[k - 1] AS DECIMAL(19, 0)) * tails[size - k - 1]) AS score,
            k, heads[k - 1] AS l, tails[size - k - 1] AS r)))""")
    best = alone.select("lang", "phrase", "a", "n", cuts.alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most_phrases)
    return ranked.select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def phrases_of_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The phrases of every language in the folder's documents."""
    return collocations(read(spark, base_dir, "documents"))
