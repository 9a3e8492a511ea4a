"""Find structural faults in conversations and repair them at the least cost.

A sound conversation may open with one system message; then user and
assistant take turns, the assistant speaking last. ``audit`` compares every
conversation with that form and picks the cheapest edits, one letter each:

* K keeps a row, free of cost;
* R gives it the role user or assistant, for 3;
* D deletes it, for 4; blank rows and repetitions must go;
* I inserts an empty user or assistant row, for 3.

A row that stays although its text breaks off costs 3 more. Of equally cheap
edits the alphabetically first are taken.

Method: every row becomes a symbol for its role and fault, and equal
neighbours collapse to a run. The least costs to reach a sound end form one
number per state; a run of any length moves them back by a few cached binary
powers of its min-plus transition. The letters are then read off forwards,
halving each power until single rows are left.

Rows are ordered by turn (nulls first), then role, then text digest. They
are sorted over the whole cluster and reduced to runs before those of one
conversation meet, so a very long one is no burden until its texts are put
in order, and then they stream through a task one batch at a time.

Null roles and texts count as one space. Null ids form one conversation.
An empty table gives an empty result, and other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain, groupby
from operator import itemgetter

from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from gridpanel.llm.packing import mapped

SPACES = " \t\n\x0b\f\r"
FAULTS = ("", "truncated", "blank", "duplicate")
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3

# States by what came last: nothing, system, user, assistant. A conversation may end in the first and last.
START, SYSTEM, USER, ASSISTANT = range(4)
SPOKEN = (USER, USER, ASSISTANT, USER)  # whose turn it is in each state
KEPT = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
NAMES = {USER: "user", ASSISTANT: "assistant"}
AT_END = (0, 2 * INSERT, INSERT, 0)
NEVER = 1 << 60

Costs = tuple[int, ...]


def choices(symbol: int, state: int) -> Iterator[tuple[str, int, int]]:
    """Letter, cost and next state of every edit that uses up a row, in alphabetical order."""
    role, fault = "suax"[symbol >> 2], FAULTS[symbol & 3]
    extra = TRUNCATED if fault == "truncated" else 0
    yield "D", DELETE, state
    if fault in ("", "truncated"):
        if state in KEPT.get(role, ()):
            yield "K", extra, KEPT[role][state]
        yield "R", REROLE + extra, SPOKEN[state]


def with_inserts(costs: Iterable[int]) -> Costs:
    """Least costs when rows may be inserted first."""
    costs = list(costs)
    for _ in range(3):
        costs = [min(c, INSERT + costs[SPOKEN[state]]) for state, c in enumerate(costs)]
    return tuple(costs)


@lru_cache(None)
def power(symbol: int, exponent: int) -> tuple[Costs, ...]:
    """Least cost between any two states over 2**exponent rows of one symbol."""
    if exponent:
        half = power(symbol, exponent - 1)
        return tuple(tuple(min(a + half[k][j] for k, a in enumerate(row)) for j in range(4)) for row in half)
    ends = [[min((c for _, c, to in choices(symbol, i) if to == j), default=NEVER) for i in range(4)] for j in range(4)]
    return tuple(zip(*(with_inserts(column) for column in ends), strict=True))


@lru_cache(1 << 16)
def before(symbol: int, exponent: int, after: Costs) -> tuple[Costs, int]:
    """Costs to a sound end from before 2**exponent rows, less their minimum, and that minimum."""
    costs = [min(a + b for a, b in zip(row, after, strict=True)) for row in power(symbol, exponent)]
    return tuple(c - min(costs) for c in costs), min(costs)


def letters(symbol: int, exponent: int, after: Costs, state: int) -> tuple[str, int]:
    """The edits of 2**exponent rows of one symbol, entered in ``state``, and the state they lead to."""
    if exponent > 8:
        half, _ = before(symbol, exponent - 1, after)
        first, state = letters(symbol, exponent - 1, half, state)
        second, state = letters(symbol, exponent - 1, after, state)
        return first + second, state
    return short_letters(symbol, exponent, after, state)


@lru_cache(1 << 14)
def short_letters(symbol: int, exponent: int, after: Costs, state: int) -> tuple[str, int]:
    if exponent:
        half, _ = before(symbol, exponent - 1, after)
        first, state = short_letters(symbol, exponent - 1, half, state)
        second, state = short_letters(symbol, exponent - 1, after, state)
        return first + second, state
    costs, least = before(symbol, 0, after)
    made = ""
    while True:
        left = costs[state] + least
        edits = [(letter, to) for letter, cost, to in choices(symbol, state) if cost + after[to] == left]
        inserted = SPOKEN[state]
        if edits and (edits[0][0] == "D" or costs[state] != INSERT + costs[inserted]):
            return made + edits[0][0], edits[0][1]
        made, state = made + "I", inserted


def cheapest_edits(runs: list[tuple[int, int]]) -> tuple[int, str]:
    """The least cost of a sound form of ``(symbol, length)`` runs, and its edits."""
    blocks = [(symbol, bit) for symbol, length in runs for bit in range(length.bit_length()) if length >> bit & 1]
    after, total, ends = AT_END, 0, []
    for symbol, exponent in reversed(blocks):
        ends.append(after)
        after, least = before(symbol, exponent, after)
        total += least
    total += after[START]
    state, made = START, []
    for symbol, exponent in blocks:
        part, state = letters(symbol, exponent, ends.pop(), state)
        made.append(part)
    return total, "".join(made) + "I" * (AT_END[state] // INSERT)


def collapsed(runs: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    return [(symbol, sum(n for _, n in same)) for symbol, same in groupby(runs, itemgetter(0))]


def _fixed(conversations: DataFrame) -> DataFrame:
    """The four columns, nulls as one space, and the digest that orders and compares texts."""
    text = F.coalesce(F.col("text"), F.lit(" "))
    role = F.coalesce(F.col("role"), F.lit(" "))
    return conversations.select("conv_id", "turn", role.alias("role"), text.alias("text"), F.unhex(F.md5(text)).alias("digest"))


def _symbol(repeated: Column) -> Column:
    """Role and first fault of a row as a number from 0 to 15."""
    role = F.coalesce(F.nullif(F.instr(F.lit("sua"), F.substring("role", 1, 1)), F.lit(0)), F.lit(4)) - 1
    role = F.when(F.col("role") == "", 3).otherwise(role)
    fault = F.when(F.col("last") == "", 2).when(repeated, 3).when(~F.col("last").isin(*".!?"), 1).otherwise(0)
    return (role * 4 + fault).cast("int")


def _pieces(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Runs, and the first, last and number of turns, of each conversation's rows in this partition."""
    part = TaskContext.get().partitionId()
    for conversation, own in groupby(rows, itemgetter(0)):
        runs, first, last, turns = [], None, None, 0
        for _, turn, symbol, more in own:
            if turn is not None and (last is None or turn != last):
                first, last, turns = turn if first is None else first, turn, turns + 1
            repeated = symbol if symbol & 3 == 2 else symbol | 3
            for s, n in ((symbol, 1), (repeated, more)):
                if n and runs and runs[-1][0] == s:
                    runs[-1][1] += n
                elif n:
                    runs.append([s, n])
        yield conversation, part, first, last, turns, bytes(s for s, _ in runs), [n for _, n in runs]


def _audits(rows: Iterator[tuple]) -> Iterator[tuple]:
    for conversation, own in groupby(rows, itemgetter(0)):
        runs, first, last, turns = [], None, None, 0
        for _, _, low, high, more, symbols, lengths in own:
            if more:
                turns += more - (last is not None and last == low)
                first, last = low if first is None else first, high
            runs += zip(symbols, lengths, strict=True)
        runs = collapsed(runs)
        faults = [sum(n for s, n in runs if s & 3 == fault) for fault in range(4)]
        initials = collapsed((s >> 2, n) for s, n in runs)
        legal = sum((a, b) in ((0, 1), (1, 2), (2, 1)) for (a, _), (b, _) in zip(initials, initials[1:], strict=False))
        cost, edits = cheapest_edits(runs)
        gaps = last - first + 1 - turns if turns else 0
        yield conversation, gaps, faults[2], faults[3], faults[1], sum(n for _, n in runs) - 1 - legal, cost, edits


def audit(conversations: DataFrame) -> DataFrame:
    """Per ``conv_id``: missing turns, rows of each fault, illegal neighbours, and cost and letters of the edits.

    A row counts for its first fault: ``blank``, ``duplicate`` (role and text
    came before) or ``truncated`` (no closing sign at the end).
    """
    fixed = _fixed(conversations)
    last = F.right(F.rtrim(F.col("text"), F.lit(SPACES)), F.lit(1))
    key = ["conv_id", "turn", "role", "digest"]
    units = fixed.groupBy(*key).agg(F.min(last).alias("last"), F.count("*").alias("copies"))
    opening = F.min(F.struct(F.col("turn").isNotNull(), "turn"))["turn"].alias("opening")
    firsts = units.groupBy("conv_id", "role", "digest").agg(opening).select(*(F.col(c).alias(f"f_{c}") for c in ("conv_id", "role", "digest")), "opening")
    same = F.col("conv_id").eqNullSafe(F.col("f_conv_id")) & (F.col("role") == F.col("f_role"))
    same &= (F.col("digest") == F.col("f_digest")) & F.col("turn").eqNullSafe(F.col("opening"))
    marked = units.join(firsts, same, "left").select(*key, _symbol(F.col("f_role").isNull()).alias("symbol"), (F.col("copies") - 1).alias("more"))
    ordered = marked.repartitionByRange(*key).sortWithinPartitions(*key).select("conv_id", "turn", "symbol", "more")
    conversation = conversations.select("conv_id").schema
    turns = "part int, low long, high long, turns long, symbols binary, lengths array<long>"
    pieces = mapped(ordered, _pieces, StructType([*conversation, *StructType.fromDDL(turns)]))
    results = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
    together = pieces.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return mapped(together, _audits, StructType([*conversation, *StructType.fromDDL(results)]))


def _repaired(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Rows after the edits; every conversation's edits come first, then its rows in order."""
    for conversation, own in groupby(rows, itemgetter(0)):
        edits = next(own)[1]
        state, place, at = START, 0, 0
        for _, _, turn, role, text in chain(own, [(None, None, None, None, None)]):
            while edits[at : at + 1] == "I":
                state = SPOKEN[state]
                yield conversation, place, None, NAMES[state], "", "I"
                place, at = place + 1, at + 1
            edit = edits[at : at + 1]
            if edit in ("K", "R"):
                state = KEPT[role[0]][state] if edit == "K" else SPOKEN[state]
                yield conversation, place, turn, role if edit == "K" else NAMES[state], text, edit
                place += 1
            at += 1


def repair(conversations: DataFrame, audits: DataFrame) -> DataFrame:
    """The rows that ``audit``'s edits leave: ``conv_id, place, turn, role, text, edit``.

    ``place`` counts from 0. Rows of one conversation lie together and in
    order, in one partition, so that they can be joined to one text or hashed
    as they pass.
    """
    order = ["conv_id", "kind", "turn", "role", "digest"]
    rows = _fixed(conversations).withColumns({"kind": F.lit(1), "audit": F.lit(None).cast("string")})
    both = audits.select("conv_id", "audit", F.lit(0).alias("kind")).unionByName(rows, allowMissingColumns=True)
    ordered = both.repartition("conv_id").sortWithinPartitions(*order).select("conv_id", "audit", "turn", "role", "text")
    conversation = conversations.select("conv_id").schema
    columns = StructType.fromDDL("place long, turn long, role string, text string, edit string")
    return mapped(ordered, _repaired, StructType([*conversation, *columns]))


def _hashed(rows: Iterator[tuple]) -> Iterator[tuple]:
    for conversation, own in groupby(rows, itemgetter(0)):
        whole, between = sha256(), ""
        for _, role, text in own:
            whole.update(f"{between}{role}:{text}".encode())
            between = "\n"
        yield conversation, whole.hexdigest()


def fingerprints(repaired: DataFrame) -> DataFrame:
    """``conv_id`` and ``repaired_sha256`` of the lines ``role:text`` that ``repair`` returns for it.

    Takes the result of ``repair`` as it is, since that order must hold.
    """
    conversation = repaired.select("conv_id").schema
    columns = StructType([*conversation, StructField("repaired_sha256", StringType())])
    return mapped(repaired.select("conv_id", "role", "text"), _hashed, columns)
