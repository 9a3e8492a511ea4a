"""Join documents whose sets of word n-grams are similar, and group them.

Two sets with a Jaccard similarity of at least 4/5 must share one of the
first ``n/5 + 1`` shingles of each, in any order that holds for all
documents. Orders with rare shingles first make this filter sharp: a
document with enough shingles of its own has no partner at all. Several
such orders, which differ in how equally rare shingles are arranged, are
applied one after the other before two sets are compared in full.

The steps:

1. Every distinct text's shingles are hashed and sent to the partition of
   their hash, packed in arrays. There the texts per shingle are counted.
2. Shingles of two or more texts go back to the partition of their texts,
   with these counts. Texts whose own shingles use up the prefix are done.
3. The others form clusters by shared prefix shingles. Within a cluster,
   pairs that pass all orders are compared exactly. Large clusters are
   compared in pairs of blocks, each a task of bounded size.

Words are separated by ASCII white space and compared without regard to
ASCII case. A text with fewer words than a shingle is one shingle; one
without words, or a null, has none and is linked with nothing.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

from gridpanel.llm.components import connected_components
from gridpanel.llm.packing import batches_of, by_part, mixed
from gridpanel.llm.texts import read
from gridpanel.session import checkpoint_root

WORDS = 5
FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)
CHUNK = 1_000_000  # shingles a task holds before it sends them on
BLOCK = 256  # texts of a large cluster compared together


def shingles(text: str) -> np.ndarray:
    """The distinct 64-bit hashes of a text's word 5-grams, ascending."""
    words = text.encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(WORDS, len(words))
    count = len(words) - width + 1
    total = np.full(count, width, np.uint64)
    for i in range(width):
        total += hashes[i : i + count] * FACTORS[i]
    return np.unique(mixed(total))


def least_common(n: int) -> int:
    """How many of ``n`` shingles a similar set must hold."""
    return (4 * n + 4) // 5


# Arrays travel as bytes: texts by key, how many shingles follow for each, and the shingles with their counts.
PACKED = "part int, keys binary, counts binary, tokens binary, texts binary"


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of runs of equal neighbours."""
    starts = np.flatnonzero(np.r_[True, values[1:] != values[:-1]]) if len(values) else np.empty(0, np.int64)
    return starts, np.diff(np.r_[starts, len(values)])


def spread(parts: int, schema: pa.Schema):
    """Send every text's shingles to the partitions of their hashes, and its set size to its own."""

    def send(keys: list[int], sets: list[np.ndarray]) -> Iterator[tuple]:
        key = np.array(keys, np.int64)
        sizes = np.array([len(s) for s in sets], np.uint32)
        for part, rows in by_part(key.view(np.uint64) % np.uint64(parts)):
            yield part, key[rows].tobytes(), sizes[rows].tobytes(), None, None
        tokens = np.concatenate(sets)
        owner = np.repeat(np.arange(len(sets)), sizes)
        for part, rows in by_part(tokens % np.uint64(parts)):
            starts, lengths = runs(owner[rows])
            yield part, key[owner[rows][starts]].tobytes(), lengths.astype(np.uint32).tobytes(), tokens[rows].tobytes(), None

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        seen: set[int] = set()
        keys, sets, held = [], [], 0
        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if key in seen:
                    continue
                seen.add(key)
                keys.append(key)
                sets.append(shingles(text))
                held += len(sets[-1]) + 1
                if held > CHUNK:
                    yield from send(keys, sets)
                    keys, sets, held = [], [], 0
        if keys:
            yield from send(keys, sets)

    return lambda batches: batches_of(rows(batches), schema)


def gathered(batches: Iterator[pa.RecordBatch]) -> dict[int, list[tuple]]:
    """The packed rows of a task by partition number."""
    found = defaultdict(list)
    for batch in batches:
        for part, *row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            found[part].append(row)
    return found


def joined(blobs: list[bytes], kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(blobs), kind)


def count_texts(parts: int, schema: pa.Schema):
    """Count the texts of every shingle; send those of two or more back to their texts."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for part, lines in gathered(batches).items():
            sized = [line for line in lines if line[2] is None]
            yield from ((part, *line) for line in sized)
            lines = [line for line in lines if line[2] is not None]
            if not lines:
                continue
            keys, number = np.unique(joined([line[0] for line in lines], np.int64), return_inverse=True)
            owner = np.repeat(number.astype(np.uint64), joined([line[1] for line in lines], np.uint32))
            distinct, number = np.unique(joined([line[2] for line in lines], np.uint64), return_inverse=True)
            # Copies of a text that met several tasks fall together here.
            pairs = np.unique(number.astype(np.uint64) << np.uint64(32) | owner)
            tokens, owner = (pairs >> np.uint64(32)).astype(np.int64), (pairs & np.uint64(0xFFFFFFFF)).astype(np.int64)
            _, lengths = runs(tokens)
            texts = np.repeat(lengths, lengths).astype(np.uint32)
            shared = texts > 1
            tokens, owner, texts = distinct[tokens[shared]], owner[shared], texts[shared]
            order = np.argsort(owner, kind="stable")
            tokens, owner, texts = tokens[order], owner[order], texts[order]
            for home, at in by_part(keys[owner].view(np.uint64) % np.uint64(parts)):
                starts, lengths = runs(owner[at])
                yield (
                    home, keys[owner[at][starts]].tobytes(), lengths.astype(np.uint32).tobytes(),
                    tokens[at].tobytes(), texts[at].tobytes(),
                )

    return lambda batches: batches_of(rows(batches), schema)


# Per distinct text: set size and, if it may have a partner, its prefixes under two orders and all shared shingles.
SETS = "key long, n long, first binary, second binary, shared binary"


def choose_prefixes(schema: pa.Schema):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for lines in gathered(batches).values():
            sized = [line for line in lines if line[2] is None]
            sizes = dict(zip(joined([s[0] for s in sized], np.int64).tolist(), joined([s[1] for s in sized], np.uint32).tolist(), strict=True))
            lines = [line for line in lines if line[2] is not None]
            owner = np.repeat(joined([line[0] for line in lines], np.int64), joined([line[1] for line in lines], np.uint32))
            tokens = joined([line[2] for line in lines], np.uint64)
            texts = joined([line[3] for line in lines], np.uint32)
            order = np.lexsort((tokens, texts, owner))
            owner, tokens, texts = owner[order], tokens[order], texts[order]
            for start, length in zip(*(x.tolist() for x in runs(owner)), strict=True):
                key = int(owner[start])
                n = sizes.pop(key)
                prefix = n - least_common(n) + 1 - (n - length)
                if prefix > 0:
                    shared = tokens[start : start + length]
                    again = np.lexsort((mixed(shared), texts[start : start + length]))
                    yield key, n, shared[:prefix].tobytes(), shared[again[:prefix]].tobytes(), shared.tobytes()
                else:
                    yield key, n, None, None, None
            yield from ((key, n, None, None, None) for key, n in sizes.items())

    return lambda batches: batches_of(rows(batches), schema)


def shingle_sets(texts: DataFrame) -> DataFrame:
    """The table ``SETS`` for the distinct texts of ``texts`` (``key``, ``text``)."""
    parts = 2 * int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    packed = to_arrow_schema(StructType.fromDDL(PACKED))
    sets = to_arrow_schema(StructType.fromDDL(SETS))
    sent = texts.select("key", "text").mapInArrow(spread(parts, packed), PACKED)
    counted = sent.repartitionById(parts, F.col("part")).mapInArrow(count_texts(parts, packed), PACKED)
    return counted.repartitionById(parts, F.col("part")).mapInArrow(choose_prefixes(sets), SETS)


def compare(group: pd.DataFrame) -> pd.DataFrame:
    """Exact links among the texts of a cluster's block, or between two blocks.

    Per text: the smallest text it is connected with here, and the number
    of document rows it is linked with.
    """
    keys, sizes, copies, block = (group[c].to_numpy() for c in ("key", "n", "copies", "block"))
    across = len(np.unique(block)) > 1

    def overlaps(column: str):
        """For a text's number, how many entries of ``column`` every text shares with it."""
        lists = [np.frombuffer(b, np.uint64) for b in group[column]]
        lengths = [len(x) for x in lists]
        numbers = np.unique(np.concatenate(lists), return_inverse=True)[1]
        owner, ends = np.repeat(np.arange(len(lists)), lengths), np.cumsum(lengths)
        flags = np.zeros(numbers.max() + 1, bool)

        def shared(i: int) -> np.ndarray:
            own = numbers[ends[i] - lengths[i] : ends[i]]
            flags[own] = True
            found = np.bincount(owner[flags[numbers]], minlength=len(lists))
            flags[own] = False
            return found

        return shared

    first, second, common = overlaps("first"), overlaps("second"), overlaps("shared")
    root, links = list(range(len(keys))), np.zeros(len(keys), np.int64)

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    for i in range(len(keys)):
        likely = first(i) > 0
        likely[: i + 1] = False
        if across:
            likely &= block != block[i]
        if not likely.any() or not (likely := likely & (second(i) > 0)).any():
            continue
        both = common(i)
        for j in np.flatnonzero(likely & (100 * both >= 80 * (sizes[i] + sizes - both))).tolist():
            links[i] += copies[j]
            links[j] += copies[i]
            a, b = sorted((top(i), top(j)), key=lambda x: keys[x])
            root[b] = a
    return pd.DataFrame({"key": keys, "root": keys[[top(i) for i in range(len(keys))]], "links": links})


def similar_groups(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: ``n_shingles``, ``component_id`` and ``n_links``.

    ``component_id`` is the smallest id reachable by links, the row's own
    included; ``n_links`` counts the rows it is linked with directly.
    """
    checkpoint_root(docs.sparkSession)
    content = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(id_column).alias("id"), F.xxhash64(content).alias("key"))
    sets = shingle_sets(docs.select(F.xxhash64(content).alias("key"), content.alias("text"))).checkpoint()
    copies = rows.groupBy("key").agg(F.count(F.lit(1)).alias("copies"))

    open_sets = sets.where(F.col("first").isNotNull())
    tokens = open_sets.mapInPandas(prefix_entries, "key long, token long")
    heads = tokens.groupBy("token").agg(F.min("key").alias("head"))
    clusters = connected_components(tokens.join(heads, "token").select(F.col("key").alias("a"), F.col("head").alias("b")))

    members = open_sets.join(clusters, open_sets["key"] == clusters["node"]).join(copies, "key")
    blocks = clusters.groupBy("root").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    placed = members.join(blocks, "root").withColumn("block", F.pmod(F.xxhash64("key"), "blocks").cast("int"))
    # A block meets itself and every other block of its cluster once.
    others = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    paired = placed.select("*", others).select(
        "root", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
        "key", "n", "copies", "block", "first", "second", "shared",
    )
    compared = paired.groupBy("root", "low", "high").applyInPandas(compare, "key long, root long, links long").checkpoint()
    roots = connected_components(compared.select(F.col("key").alias("a"), F.col("root").alias("b")))
    links = compared.groupBy("key").agg(F.sum("links").alias("links"))

    known = (
        rows.join(sets.select("key", "n"), "key").join(copies, "key")
        .join(roots.withColumnRenamed("node", "key"), "key", "left").join(links, "key", "left")
        .select("id", "n", "copies", "links", F.coalesce("root", "key").alias("group"))
    )
    smallest = known.where(F.col("n") > 0).groupBy("group").agg(F.min("id").alias("smallest"))
    return known.join(smallest, "group", "left").select(
        F.col("id").alias(id_column),
        F.col("n").alias("n_shingles"),
        F.coalesce("smallest", "id").alias("component_id"),
        F.when(F.col("n") > 0, F.coalesce("links", F.lit(0)) + F.col("copies") - 1).otherwise(0).alias("n_links"),
    )


def prefix_entries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per text and shingle of its first prefix."""
    for batch in batches:
        lists = [np.frombuffer(b, np.int64) for b in batch["first"]]
        if lists:
            yield pd.DataFrame({"key": np.repeat(batch["key"].to_numpy(), [len(x) for x in lists]), "token": np.concatenate(lists)})


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of similar documents over the whole table."""
    return similar_groups(read(spark, base_dir, "documents"))
