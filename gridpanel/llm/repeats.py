"""Remove passages that occur elsewhere in the corpus, to the byte.

A byte goes if it lies in a string of 200 bytes that also starts anywhere
else. Finding such strings with one suffix array over the whole corpus
would need it in one place, so the corpus is first cut to what can match:

1. In every stretch of 200 bytes, the 50 bytes with the smallest hash are
   its anchor. Equal stretches have equal anchors at equal distances. Only
   the anchors travel, each to the partition of its hash, with a digest of
   all the stretches it stands for (its context).
2. There, contexts whose digests occur twice are repeats as a whole.
   Anchors with different contexts may still share some stretches.
3. One copy of each such context is sent to the partition of its anchor
   and put into a suffix array: suffixes smaller than their successors are
   sorted directly, the others follow by scanning the buckets of first
   bytes. Neighbours with 200 bytes in common are repeats.

Texts are UTF-8; null texts count as empty. Repeated rows repeat each
other. Matches never cross documents and are judged on the input. The
table must be read from storage, since its rows are told apart by position.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from gridpanel.llm.packing import by_part, mapped, mixed
from gridpanel.llm.texts import read
from gridpanel.session import checkpoint_root

LENGTH = 200
ANCHOR = 50
SLICE = 1 << 20  # longer texts are searched in slices, to bound memory
PLACE = np.uint64((1 << 21) - 1)
BASE = 0x9E3779B97F4A7C15

# An anchor's stretches start at ``first`` and the ``more`` bytes after it.
FOUND = np.dtype([("row", "<i8"), ("anchor", "<u4"), ("context", "<u8"), ("first", "<i8"), ("more", "u1")])
MARK = np.dtype([("row", "<i8"), ("part", "<u4"), ("first", "<i8"), ("more", "u1"), ("whole", "?"), ("wanted", "?")])
PACKED = "part int, data binary"


def powers(base: int, count: int) -> np.ndarray:
    """base^0, base^1, ... modulo 2^64, by doubling."""
    out = np.ones(1, np.uint64)
    while len(out) < count:
        out = np.concatenate([out, out * np.uint64(pow(base, len(out), 1 << 64))])
    return out[:count]


def anchors(data: bytes) -> tuple[np.ndarray, ...]:
    """Per anchor of ``data`` (at least 200 bytes): its hash, its context's digest, first start, and further starts."""
    n = len(data)
    up, down = powers(BASE, n + 1), powers(pow(BASE, -1, 1 << 64), n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((np.frombuffer(data, np.uint8).astype(np.uint64) + np.uint64(1)) * up[:n], out=sums[1:])
    hashes = mixed((sums[ANCHOR:] - sums[: n - ANCHOR + 1]) * down[: n - ANCHOR + 1])
    # The smallest hash of every stretch, the first if tied, by doubling the width.
    lowest = hashes & ~PLACE | np.arange(len(hashes), dtype=np.uint64)
    width, wanted = 1, LENGTH - ANCHOR + 1
    while width < wanted:
        step = min(width, wanted - width)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        width += step
    at = (lowest & PLACE).astype(np.int64)
    first = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
    last = np.r_[first[1:], len(at)] - 1
    at = at[first]
    content = (sums[last + LENGTH] - sums[first]) * down[first]
    shape = (last - first).astype(np.uint64) << np.uint64(32) | (at - first).astype(np.uint64)
    return hashes[at], mixed(content + mixed(shape)), first, (last - first).astype(np.uint8)


def split_records(records: np.ndarray, part: np.ndarray) -> Iterator[tuple[int, bytes]]:
    for number, rows in by_part(part):
        yield number, records[rows].tobytes()


def find_anchors(parts: int):
    """Send every anchor of the texts (row, text) to the partition of its hash."""

    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        held, size = [], 0

        def send() -> Iterator[tuple]:
            hashes, records = (np.concatenate(x) for x in zip(*held, strict=True))
            held.clear()
            yield from split_records(records, (hashes & np.uint64(0xFFFFFFFF)) % np.uint64(parts))

        for row, text in rows:
            data = (text or "").encode()
            for start in range(0, max(0, len(data) - LENGTH + 1), SLICE):
                hashes, context, first, more = anchors(data[start : start + SLICE + LENGTH - 1])
                records = np.empty(len(hashes), FOUND)
                records["row"], records["anchor"], records["context"] = row, hashes >> np.uint64(32), context
                records["first"], records["more"] = first + start, more
                held.append((hashes, records))
                size += len(records)
            if size > 500_000:
                yield from send()
                size = 0
        if held:
            yield from send()

    return run


def match_contexts(parts: int):
    """Mark anchors with equal contexts as repeats, and ask for one copy of every context that differs from others."""

    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        by_number = defaultdict(list)
        for part, data in rows:
            by_number[part].append(data)
        for part, blobs in by_number.items():
            found = np.frombuffer(b"".join(blobs), FOUND)
            found = found[np.lexsort((found["context"], found["anchor"]))]
            new_anchor = np.r_[True, found["anchor"][1:] != found["anchor"][:-1]]
            new_context = new_anchor | np.r_[True, found["context"][1:] != found["context"][:-1]]
            anchor, context = np.cumsum(new_anchor) - 1, np.cumsum(new_context) - 1
            whole = np.bincount(context)[context] > 1
            wanted = new_context & (np.bincount(anchor, weights=new_context)[anchor] > 1)
            chosen = whole | wanted
            marks = np.empty(chosen.sum(), MARK)
            for name in ("row", "first", "more"):
                marks[name] = found[name][chosen]
            marks["part"], marks["whole"], marks["wanted"] = part, whole[chosen], wanted[chosen]
            yield from split_records(marks, marks["row"] % parts)

    return run


def marks_by_row(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Per text its marks, and whether any context of it is wanted."""
    marks = np.frombuffer(b"".join(data for _, data in rows), MARK)
    for row, at in by_part(marks["row"]):
        yield row, marks[at].tobytes(), bool(marks["wanted"][at].any())


def cut_contexts(rows: Iterator[tuple]) -> Iterator[tuple]:
    """The wanted contexts of every text, for the partitions of their anchors."""
    for row, text, marks in rows:
        data = text.encode()
        for mark in np.frombuffer(marks, MARK):
            if mark["wanted"]:
                first = int(mark["first"])
                yield int(mark["part"]), row, first, data[first : first + int(mark["more"]) + LENGTH]


def suffix_array(data: bytes, depth: int = LENGTH) -> np.ndarray:
    """The suffixes of ``data`` in the order of their first ``depth`` bytes, by two-stage sorting (Itoh and Tanaka 1999)."""
    text, n = np.frombuffer(data, np.uint8), len(data)
    if not n:
        return np.empty(0, np.int64)
    # Smaller than its successor: the next different byte is larger. The last suffix never is.
    ends = np.r_[np.flatnonzero(text[1:] != text[:-1]), n - 1]
    rising = np.r_[text[ends[:-1]] < text[ends[:-1] + 1], False]
    small = np.repeat(rising, np.diff(np.r_[-1, ends]))
    letters = data.decode("latin-1")
    order: list[list[np.ndarray]] = [[] for _ in range(256)]

    def induce(suffixes: np.ndarray) -> None:
        """Put the larger suffixes that start one byte earlier at the ends of their buckets."""
        before = suffixes[suffixes > 0] - 1
        before = before[~small[before]]
        for byte, at in by_part(text[before]):
            order[byte].append(before[at])

    order[text[-1]].append(np.array([n - 1]))
    sorted_directly = dict(by_part(np.where(small, text.astype(np.int16), -1)))
    for byte in range(256):
        done = 0
        while done < len(order[byte]):  # a run of equal bytes adds to its own bucket
            done += 1
            induce(order[byte][done - 1])
        if (starts := sorted_directly.get(byte)) is not None:
            starts = np.array(sorted(starts.tolist(), key=lambda i: letters[i : i + depth]))
            order[byte].append(starts)
            induce(starts)
    return np.concatenate([suffixes for bucket in order for suffixes in bucket])


def common_stretches(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Starts of stretches that occur in two contexts, as (row, first start, last start)."""
    by_number = defaultdict(list)
    for part, *context in rows:
        by_number[part].append(context)
    for contexts in by_number.values():
        data = b"".join(c[2] for c in contexts)
        lengths = np.array([len(c[2]) for c in contexts])
        ends = np.cumsum(lengths)
        valid = np.ones(len(data), bool)  # whole stretches start here
        for end in ends:
            valid[end - LENGTH + 1 : end] = False
        suffixes = suffix_array(data)
        suffixes = suffixes[valid[suffixes]]
        # Common prefixes of neighbours, eight bytes at a time, as long as they last.
        words = np.lib.stride_tricks.sliding_window_view(np.frombuffer(data, np.uint8), 8)
        words = np.ascontiguousarray(words).view("<u8")[:, 0]
        same = np.arange(len(suffixes) - 1)
        for step in range(0, LENGTH, 8):
            same = same[words[suffixes[same] + step] == words[suffixes[same + 1] + step]]
        repeated = np.zeros(len(data) + 1, bool)
        repeated[suffixes[same]] = repeated[suffixes[same + 1]] = True
        starts = np.flatnonzero(repeated)
        owner = np.searchsorted(ends, starts, side="right")
        new = np.flatnonzero(np.r_[True, (np.diff(starts) > 1) | (np.diff(owner) > 0)]) if len(starts) else []
        for a, b in zip(new, [*new[1:], len(starts)], strict=True):
            row, first, _ = contexts[owner[a]]
            offset = first - int(ends[owner[a]] - lengths[owner[a]])
            yield row, int(starts[a]) + offset, int(starts[b - 1]) + offset


def without_repeats(text: bytes, ranges: list[tuple[int, int]]) -> tuple[bytes, int, int]:
    """What is left of ``text``, how many bytes went, and in how many runs; ``ranges`` are first and last starts."""
    left, gone, runs, at = [], 0, 0, 0
    for first, last in sorted(ranges):
        end = last + LENGTH
        if first > at or not runs:
            left.append(text[at:first])
            runs, gone, at = runs + 1, gone + end - first, end
        elif end > at:
            gone, at = gone + end - at, end
    return b"".join(left) + text[at:], gone, runs


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row ``kept`` (the remaining bytes), ``n_bytes``, ``n_removed`` and ``n_spans``, the number of removed runs."""
    spark = docs.sparkSession
    checkpoint_root(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(id_column), F.monotonically_increasing_id().alias("row"), F.col(text).alias("text"))
    texts = rows.select("row", "text")

    found = mapped(texts, find_anchors(parts), PACKED).repartitionById(parts, F.col("part"))
    matched = mapped(found, match_contexts(parts), PACKED).repartitionById(parts, F.col("part"))
    marks = mapped(matched, marks_by_row, "row long, marks binary, wanted boolean").checkpoint()

    asked = texts.join(marks.where("wanted").select("row", "marks"), "row").select("row", "text", "marks")
    contexts = mapped(asked, cut_contexts, "part int, row long, first long, context binary")
    common = mapped(contexts.repartitionById(parts, F.col("part")), common_stretches, "row long, first long, last long")
    common = common.groupBy("row").agg(F.collect_list(F.struct("first", "last")).alias("common"))

    def cut(lines: Iterator[tuple]) -> Iterator[tuple]:
        for key, value, marked, shared in lines:
            data = (value or "").encode()
            whole = np.frombuffer(marked or b"", MARK)
            whole = whole[whole["whole"]]
            ranges = [*zip(whole["first"].tolist(), (whole["first"] + whole["more"]).tolist(), strict=True)]
            kept, gone, runs = without_repeats(data, ranges + [(s["first"], s["last"]) for s in shared or ()])
            yield key, kept, len(data), gone, runs

    repeats = marks.select("row", "marks").join(common, "row", "left")
    whole_rows = rows.join(repeats, "row", "left").select(id_column, "text", "marks", "common")
    result = StructType.fromDDL("kept binary, n_bytes long, n_removed long, n_spans long")
    return mapped(whole_rows, cut, StructType([StructField(id_column, docs.schema[id_column].dataType), *result.fields]))


def repeats_in_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document repeats, and a digest of what is left."""
    return remove_repeats(read(spark, base_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
