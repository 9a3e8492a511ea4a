"""Find benchmark items that leaked into documents, allowing for small edits.

An item may differ from its copy in a document by a share of its
characters (its error budget). Cut into budget + 1 pieces, at least one
piece must then appear unchanged, so one pass of an Aho-Corasick automaton
over all pieces finds every place worth a look. A place is verified with
Myers' bit-parallel edit distance.

Texts are compared in lower case with white space collapsed. Null or blank
items match nothing; null texts count as empty. Of several matches of an
item in a document, the one with the smallest distance is reported, the
first if tied. Repeated items are reported once for each of their ids,
repeated documents once for each row.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from gridpanel.llm.texts import read


def normal(text: str) -> str:
    return " ".join(text.lower().split())


def best_end(pattern: str, text: str, budget: int) -> tuple[int, int] | None:
    """Smallest edit distance of ``pattern`` to a substring of ``text`` and that substring's first end.

    None if the distance exceeds ``budget``. One machine-independent
    integer holds a column of the alignment matrix (Myers 1999).
    """
    m = len(pattern)
    masks: dict[str, int] = {}
    for i, c in enumerate(pattern):
        masks[c] = masks.get(c, 0) | 1 << i
    full, top = (1 << m) - 1, 1 << (m - 1)
    up, down, score = full, 0, m
    best = (budget + 1, 0)
    for end, c in enumerate(text, 1):
        equal = masks.get(c, 0)
        vertical = equal | down
        equal |= (((equal & up) + up) ^ up) | down
        right = down | ~(equal | up) & full
        left = up & equal
        if right & top:
            score += 1
        elif left & top:
            score -= 1
        right, left = right << 1 & full, left << 1 & full
        up = left | ~(vertical | right) & full
        down = right & vertical
        if score < best[0]:
            best = (score, end)
    return best if best[0] <= budget else None


class Matcher:
    """The pieces of a block of items, ready to scan documents."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float):
        self.items = []
        pieces: dict[str, list[tuple[int, int, int]]] = {}
        for item_id, text in items:
            budget = int(error_rate * len(text))
            cuts = [len(text) * j // (budget + 1) for j in range(budget + 2)]
            for a, b in zip(cuts, cuts[1:], strict=False):
                pieces.setdefault(text[a:b], []).append((len(self.items), a, b))
            self.items.append((item_id, text, budget, cuts))
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(piece, places)
        self.automaton.make_automaton()

    def likely(self, text: str, end: int, item: str, cut: int, budget: int, cuts: list[int]) -> bool:
        """Whether the piece after an exact one has at most one error, judged by its halves.

        With at most ``budget`` errors in a ring of budget + 1 pieces, some
        exact piece is followed by one with at most one error. That piece
        then holds one of its halves unchanged, shifted by one at most. The
        last piece's follower lies at the other end, so it always passes.
        """
        if cut == len(item) or budget < 2:
            return True
        after = cuts[cuts.index(cut) + 1]
        middle = (cut + after) // 2
        near = text[end : end + after - cut + 1]
        return near.startswith(item[cut:middle]) or item[middle:after] in near[max(0, middle - cut - 1) :]

    def find(self, text: str) -> list[tuple[int, int, int, int]]:
        """(item id, distance, first word, end word) for every item in ``text``."""
        best: dict[int, tuple[int, int, int]] = {}
        exact: set[int] = set()
        tried: set[tuple[int, int]] = set()
        for last, places in self.automaton.iter(text):
            for i, _, b in places:
                if i in exact:
                    continue
                _, item, budget, cuts = self.items[i]
                # Starts that lie close together are verified in one window.
                near = (last + 1 - b) // (budget + 1)
                if (i, near) in tried or not self.likely(text, last + 1, item, b, budget, cuts):
                    continue
                if (i, None) not in tried:
                    tried.add((i, None))
                    if (start := text.find(item)) >= 0:
                        best[i] = (0, start, start + len(item))
                        exact.add(i)
                        continue
                tried.add((i, near))
                low = max(0, near * (budget + 1) - budget)
                window = text[low : (near + 1) * (budget + 1) + len(item) + budget]
                if hit := best_end(item, window, budget):
                    distance, end = hit
                    back = best_end(item[::-1], window[:end][::-1], budget)
                    found = (distance, low + end - back[1], low + end)
                    best[i] = min(best.get(i, found), found)
        return [
            (self.items[i][0], distance, text.count(" ", 0, start), text.count(" ", 0, end) + 1)
            for i, (distance, start, end) in sorted(best.items())
        ]


def item_blocks(items: DataFrame, block_chars: int) -> Iterator[list[tuple[int, str]]]:
    """Non-blank items in blocks of about ``block_chars`` characters, fetched one partition at a time."""
    block, size = [], 0
    for key, value in items.where(F.col("item").isNotNull()).toLocalIterator():
        if value := normal(value):
            block.append((key, value))
            size += len(value)
            if size >= block_chars:
                yield block
                block, size = [], 0
    if block:
        yield block


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    error_rate: float = 0.1,
    block_chars: int = 2_000_000,
) -> DataFrame:
    """One row per document row and benchmark item found in it.

    ``distance`` is the number of edits; the match covers the words
    ``first_word`` up to, not including, ``end_word`` (words are separated
    by white space and counted from 0). Benchmarks over ``block_chars``
    characters are searched in blocks, one pass over the documents each, so
    a worker's automaton stays within a fixed size.
    """
    source = docs.select(id_column, F.coalesce(F.col(text), F.lit("")).alias("__text"))
    wanted = items.select(F.col(item_id).cast("long").alias("item_id"), F.col(item_text).alias("item"))
    long_columns = ("item_id", "distance", "first_word", "end_word")
    schema = StructType([source.schema[id_column], *(StructField(c, LongType()) for c in long_columns)])

    def search(block: list[tuple[int, str]]) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            matcher = Matcher(block, error_rate)
            for batch in batches:
                rows, hits = [], []
                for row, value in enumerate(batch.column(1).to_pylist()):
                    for hit in matcher.find(normal(value)):
                        rows.append(row)
                        hits.append(hit)
                columns = list(zip(*hits, strict=True)) or [[]] * 4
                ids = batch.column(0).take(pa.array(rows, pa.int64()))
                yield pa.RecordBatch.from_arrays([ids, *(pa.array(c, pa.int64()) for c in columns)], names=schema.names)

        return source.mapInArrow(run, schema)

    result = None
    for block in item_blocks(wanted, block_chars):
        result = search(block) if result is None else result.unionByName(search(block))
    return docs.sparkSession.createDataFrame([], schema) if result is None else result


def drop_leaked(
    docs: DataFrame,
    items: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    error_rate: float = 0.1,
    block_chars: int = 2_000_000,
) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with all their columns."""
    at = docs.columns.index(text)

    def search(rows: DataFrame, block: list[tuple[int, str]]) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            matcher = Matcher(block, error_rate)
            for batch in batches:
                clean = [not matcher.find(normal(value or "")) for value in batch.column(at).to_pylist()]
                yield batch.filter(pa.array(clean, pa.bool_()))

        return rows.mapInArrow(run, docs.schema)

    wanted = items.select(F.col(item_id).cast("long").alias("item_id"), F.col(item_text).alias("item"))
    for block in item_blocks(wanted, block_chars):
        docs = search(docs, block)
    return docs


def leaks_in_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark items found in every document; clean documents give no row."""
    return find_leaks(read(spark, base_dir, "documents"), read(spark, base_dir, "benchmark"))
