"""Conversation structure repair: the cheapest edits that leave an optional system turn, then user and assistant in turn.

Each conversation is a lattice: one step per turn and, at each step, the role
that came last. Keeping, renaming, deleting and inserting turns are its arcs. An
auction for shortest paths raises the prices of its nodes until every node has
an arc that its price pays for exactly; following these arcs in alphabetical order
of the edits gives the cheapest repair, the same one at every run.

Turns are sorted over the whole table by conversation, so a long conversation
spreads over many partitions. Its partitions are priced side by side and joined
through the four prices at each border.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from lastmile.llm.frames import flagged, saved, schema_with_id, spread_join

# The role that came last.
NOTHING, SYSTEM, ASSISTANT, USER = STATES = range(4)
# The role due next, which inserted and renamed turns take.
DUE = ("user", "user", "user", "assistant")
AFTER = {(NOTHING, "s"): SYSTEM, (NOTHING, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}

RENAME, DELETE, INSERT, KEEP_TRUNCATED = 1, 2, 5, 5
# The prices of two states never differ by more than two insertions, so this much keeps a border closed.
CLOSED = 100

# White space in texts.
BLANKS = " \t\n\x0b\x0c\r"
# Repaired text that one row carries between tasks.
PIECE_CHARS = 1 << 20
BATCH_ROWS = 2048

# Initial of the role, whether the turn must go, whether it is truncated, and how often it stands there.
Turn = tuple[str, bool, bool, int]
Prices = tuple[int, ...]
END: Turn = ("end", False, False, 0)


def _arcs(turn: Turn, state: int) -> Iterator[tuple[str, int, bool, int]]:
    """Edits in alphabetical order: letter, cost, whether the turn is done with, and the next state."""
    initial, must_go, truncated, copies = turn
    next_due = AFTER[state, DUE[state][0]]
    if turn == END:
        if state in (NOTHING, ASSISTANT):
            yield "", 0, True, state
        yield "I", INSERT, False, next_due
        return
    yield "D", DELETE * copies, True, state
    yield "I", INSERT, False, next_due
    if not must_go:
        extra = KEEP_TRUNCATED if truncated else 0
        if (state, initial) in AFTER:
            yield "K", extra, True, AFTER[state, initial]
        yield "R", RENAME + extra, True, next_due


@lru_cache(maxsize=1 << 16)
def price_turn(turn: Turn, after: Prices) -> tuple[int, Prices]:
    """The prices before a turn from those after it, as their minimum and the differences to it.

    From each state in turn, a path grows along an arc that the price of its last
    node pays for exactly. Where the price is too low for every arc, it rises to the
    cheapest one and the path steps back. The path is complete once it leaves the turn.
    """
    prices = [min(after)] * len(STATES)
    for origin in STATES:
        path = [origin]
        while True:
            offers = [
                (cost + (after[to] if done else prices[to]), done, to) for _, cost, done, to in _arcs(turn, path[-1])
            ]
            best, done, to = min(offers)
            if prices[path[-1]] < best:
                prices[path[-1]] = best
                if len(path) > 1:
                    path.pop()
            elif done:
                break
            else:
                path.append(to)
    low = min(prices)
    return low, tuple(price - low for price in prices)


@lru_cache(maxsize=1 << 16)
def cheapest_edits(turn: Turn, after: Prices, state: int) -> tuple[str, int]:
    """The first edits in alphabetical order whose prices are exact, and the state they lead to."""
    low, prices = price_turn(turn, after)
    letters, done = "", False
    while not done:
        for letter, cost, done, to in _arcs(turn, state):
            if prices[state] + low == cost + (after[to] if done else low + prices[to]):
                break
        letters, state = letters + letter, to
    return letters, state


def price_turns(turns: list[Turn], after: Prices) -> tuple[int, list[Prices]]:
    """The cost shared by all states before the first turn, and the price differences before each turn and at the end."""
    total, prices = 0, [after]
    for turn in reversed(turns):
        low, after = price_turn(turn, after)
        total += low
        prices.append(after)
    return total, prices[::-1]


def edit_turns(turns: list[Turn], prices: list[Prices], state: int) -> tuple[list[str], int]:
    """The edits at each turn from ``state`` on, and the last state."""
    edits = []
    for turn, after in zip(turns, prices[1:]):
        letters, state = cheapest_edits(turn, after, state)
        edits.append(letters)
    return edits, state


def _as_turns(rows: Iterable[tuple[str, str | None, int]]) -> list[Turn]:
    return [(initial, fault in ("blank", "duplicate"), fault == "truncated", copies) for initial, fault, copies in rows]


def mark_faults(turns: DataFrame) -> DataFrame:
    """Each turn's first fault (``blank``, ``duplicate``, ``truncated`` or NULL); identical rows become one with a count.

    A turn is a duplicate if an earlier one has its role and text. Only turns whose
    role and text occur again move for this, and equal ones are counted before they do.
    """
    same = F.struct("id", F.xxhash64("role", "text").alias("a"), F.xxhash64(F.lit(1), "text", "role").alias("b"))
    keyed = turns.withColumn("same", same)
    again = saved(
        keyed.groupBy("same")
        .agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("turn")).alias("first"))
        .where("n > 1")
        .drop("n")
    )
    marked = flagged(keyed, again, ["same"], "again")
    single = marked.where(~F.col("again")).select(*turns.columns, F.lit(1).cast("long").alias("copies"), F.lit(False).alias("seen"))
    counted = marked.where("again").groupBy(*turns.columns, "same").agg(F.count(F.lit(1)).alias("copies"))
    repeated = spread_join(counted, again, "same", "left").select(
        *turns.columns, "copies", F.coalesce(F.struct("turn") > F.col("first"), F.lit(False)).alias("seen")
    )
    rest = F.rtrim(F.col("text"), F.lit(BLANKS))
    fault = (
        F.when(rest == "", "blank").when(F.col("seen"), "duplicate").when(~F.right(rest, F.lit(1)).isin(*".!?"), "truncated")
    )
    return single.unionByName(repeated).withColumn("fault", fault).drop("seen")


def _split_copies(turns: DataFrame) -> DataFrame:
    """A first copy that may stay and, as a row of its own, the repeats that must go."""
    copies, fault = F.col("copies"), F.col("fault")
    parts = F.when(
        (copies > 1) & (fault.isNull() | (fault == "truncated")),
        F.array(
            F.struct(F.lit(1).cast("long").alias("copies"), fault.alias("fault")),
            F.struct((copies - 1).alias("copies"), F.lit("duplicate").alias("fault")),
        ),
    ).otherwise(F.array(F.struct(copies.alias("copies"), fault.alias("fault"))))
    return turns.withColumn("part", F.explode(parts)).withColumns({"copies": F.col("part.copies"), "fault": F.col("part.fault")}).drop("part")


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, Iterator[tuple]]]:
    """The rows of each conversation in a sorted partition; the first two columns are its id and the partition."""
    rows = chain.from_iterable(zip(*(column.to_pylist() for column in batch.columns)) for batch in batches)
    return groupby(rows, key=itemgetter(0, 1))


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = BATCH_ROWS) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield _batch(held, schema)
            held = []
    if held:
        yield _batch(held, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows), schema)], schema=schema)


def _price_borders(ordered: DataFrame) -> dict[tuple, tuple[int, Prices | None]]:
    """For conversations in several partitions: the state at which each part starts and the prices after it.

    At most two conversations of a partition reach beyond it, so what the driver
    gets and sends grows with the number of partitions, not with the turns.
    """
    broken = ordered.groupBy("id").agg(F.min("block").alias("low"), F.max("block").alias("high")).where("low < high")
    ids = broken.select(F.col("id").alias("broken_id"))
    parts = ordered.join(F.broadcast(ids), F.col("id").eqNullSafe(F.col("broken_id"))).select(
        "id", "block", F.substring("role", 1, 1), "fault", "copies"
    )
    schema = schema_with_id(ordered, "block int, numbers array<long>")
    arrow_schema = to_arrow_schema(schema)

    def costs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The cost from each state before a part to each state after it."""

        def rows():
            for (key, block), run in _runs(batches):
                turns = _as_turns(row[2:] for row in run)
                found = []
                for leave in STATES:
                    total, prices = price_turns(turns, tuple(0 if state == leave else CLOSED for state in STATES))
                    found += [total + price for price in prices[0]]
                yield key, block, found

        return _batches(rows(), arrow_schema)

    by_conversation: dict[object, list] = {}
    for key, block, numbers in sorted(parts.mapInArrow(costs, schema).collect(), key=itemgetter(1)):
        by_conversation.setdefault(key, []).append((block, numbers))
    if not by_conversation:
        return {}
    after: dict[tuple, Prices | None] = {}
    for key, found in by_conversation.items():
        prices = price_turn(END, (0,) * len(STATES))[1]
        for at in range(len(found) - 1, -1, -1):
            block, numbers = found[at]
            after[key, block] = prices if at < len(found) - 1 else None
            sums = [min(numbers[4 * leave + state] + prices[leave] for leave in STATES) for state in STATES]
            prices = tuple(price - min(sums) for price in sums)

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The state after a part for each state before it."""

        def rows():
            for (key, block), run in _runs(batches):
                turns, prices = _with_prices(_as_turns(row[2:] for row in run), after[key, block])
                yield key, block, [edit_turns(turns, prices, state)[1] for state in STATES]

        return _batches(rows(), arrow_schema)

    borders, state_of = {}, {}
    for key, block, numbers in sorted(parts.mapInArrow(ends, schema).collect(), key=itemgetter(1)):
        state = state_of.get(key, NOTHING)
        borders[key, block] = (state, after[key, block])
        state_of[key] = numbers[state]
    return borders


def _with_prices(turns: list[Turn], after: Prices | None) -> tuple[list[Turn], list[Prices]]:
    """The turns of a part with the prices between them; the last part also has to end well."""
    if after is None:
        turns, after = [*turns, END], (0,) * len(STATES)
    return turns, price_turns(turns, after)[1]


def repair_conversations(
    turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """The edits of the cheapest repair, one row each, in order within every partition.

    A repaired conversation is empty or has an optional system turn followed by
    pairs of user and assistant. Blank turns and repeats of an earlier role and text must
    go. Renaming costs 1, deleting 2, inserting 5, and keeping a turn that does not end
    in ``.``, ``!`` or ``?`` costs 5.

    Returns ``id``, ``block`` (the partition), ``split`` (whether the conversation goes on in
    other partitions), ``edit`` (``K`` keep, ``R`` rename, ``D`` delete, ``I`` insert), ``turn``,
    ``old_role``, ``fault``, ``copies`` (equal rows that one deletion stands for), and
    ``role`` and ``text`` of the repaired turn, NULL where it is deleted.

    Turns are taken by ``turn`` (NULL first), ties by role, then text. A NULL role or text
    counts as one space; an empty or unknown role can be renamed or deleted, not kept.
    """
    named = turns.select(
        F.col(id_col).alias("id"),
        F.col(turn_col).cast("long").alias("turn"),
        *(F.coalesce(F.col(source).cast("string"), F.lit(" ")).alias(name) for name, source in (("role", role_col), ("text", text_col))),
    )
    # A prefix of the text settles the order of nearly all ties without sampling whole texts.
    ordered = saved(
        _split_copies(mark_faults(named))
        .repartitionByRange("id", "turn", "role", F.substring("text", 1, 64))
        .sortWithinPartitions("id", "turn", "role", "text", F.col("fault") == "duplicate")
        .withColumn("block", F.spark_partition_id())
    )
    borders = _price_borders(ordered)
    schema = schema_with_id(
        ordered,
        "block int, split boolean, edit string, turn long, old_role string, fault string, copies long, role string, text string",
    )
    arrow_schema = to_arrow_schema(schema)

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for (key, block), run in _runs(batches):
                held = list(run)
                state, after = borders.get((key, block), (NOTHING, None))
                split = (key, block) in borders
                steps, prices = _with_prices(_as_turns((role[:1], fault, copies) for *_, role, _, fault, copies in held), after)
                edits, _ = edit_turns(steps, prices, state)
                for at, letters in enumerate(edits):
                    for letter in letters:
                        if letter == "I":
                            yield key, block, split, "I", None, None, None, 1, DUE[state], ""
                            state = AFTER[state, DUE[state][0]]
                            continue
                        _, _, turn, role, text, fault, copies = held[at]
                        if letter == "D":
                            yield key, block, split, "D", turn, role, fault, copies, None, None
                            continue
                        kept = role if letter == "K" else DUE[state]
                        yield key, block, split, letter, turn, role, fault, copies, kept, text
                        state = AFTER[state, kept[0]]

        return _batches(rows(), arrow_schema)

    return ordered.select("id", "block", "turn", "role", "text", "fault", "copies").mapInArrow(repaired, schema)


COUNTS = ("blank", "duplicate", "truncated", "illegal", "cost")
PIECE_FIELDS = (
    "block int, part int, whole boolean, first_turn long, last_turn long, turns long, first_role string, last_role string, "
    + ", ".join(f"{name} long" for name in COUNTS)
    + ", audit string, text string"
)
_LEGAL = {"su", "ua", "au"}


def _piece(key: object, block: int, part: int, edits: list[tuple]) -> tuple:
    """What a stretch of edits adds to its conversation's report."""
    count = dict.fromkeys(COUNTS, 0)
    turns, roles, audit, lines = [], [], [], []
    distinct = 0
    for _, _, _, edit, turn, old_role, fault, copies, role, text in edits:
        audit.append(edit * copies)
        count["cost"] += {"K": 0, "R": RENAME, "D": DELETE * copies, "I": INSERT}[edit]
        if edit != "D":
            lines.append(f"{role}:{text}")
            count["cost"] += KEEP_TRUNCATED if fault == "truncated" else 0
        if edit == "I":
            continue
        if fault:
            count[fault] += copies
        initial = old_role[:1]
        count["illegal"] += copies - 1 + (bool(roles) and roles[-1] + initial not in _LEGAL)
        roles = [roles[0] if roles else initial, initial]
        if turn is not None:
            distinct += not turns or turns[-1] != turn
            turns = [turns[0] if turns else turn, turn]
    first, last = (turns[0], turns[-1]) if turns else (None, None)
    ends = (roles[0], roles[-1]) if roles else (None, None)
    return (key, block, part, False, first, last, distinct, *ends, *count.values(), "".join(audit), "\n".join(lines))


def _pieces(key: object, block: int, edits: Iterator[tuple]) -> Iterator[tuple]:
    part, held, size = 0, [], 0
    for edit in edits:
        held.append(edit)
        size += len(edit[-1] or "")
        if size >= PIECE_CHARS:
            yield _piece(key, block, part, held)
            part, held, size = part + 1, [], 0
    if held:
        yield _piece(key, block, part, held)


def _merged(pieces: Iterator[tuple]) -> tuple:
    """One piece for a whole conversation, with the digest of its repaired text in place of the text."""
    digest, begun = hashlib.sha256(), False
    key, first, last, turns, first_role, last_role = None, None, None, 0, None, None
    totals, audits = [0] * len(COUNTS), []
    for key, _, _, _, low, high, distinct, opening, closing, *counts, audit, text in pieces:
        totals = [total + count for total, count in zip(totals, counts)]
        if low is not None:
            turns += distinct - (last == low)
            first, last = low if first is None else first, high
        if opening is not None:
            totals[COUNTS.index("illegal")] += last_role is not None and last_role + opening not in _LEGAL
            first_role, last_role = opening if first_role is None else first_role, closing
        audits.append(audit)
        if text:
            digest.update(("\n" * begun + text).encode())
            begun = True
    return (key, 0, 0, True, first, last, turns, first_role, last_role, *totals, "".join(audits), digest.hexdigest())


def report_repairs(edits: DataFrame) -> DataFrame:
    """One row per conversation from the edits of :func:`repair_conversations`.

    Returns ``id``, ``gaps`` (turn numbers missing between the smallest and the largest),
    the number of ``blank``, ``duplicate`` and ``truncated`` turns and of ``illegal`` neighbours
    before the repair, its ``cost``, ``audit`` (its edits in order, one letter each) and
    ``digest`` (SHA-256 of the repaired turns as lines of ``role:text``).

    A digest needs its text in order. Conversations within one partition are finished
    there; of the others, joined stretches of text pass through one task each, unheld.
    """
    schema = schema_with_id(edits, PIECE_FIELDS)
    arrow_schema = to_arrow_schema(schema)

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for (key, block), run in _runs(batches):
                first = next(run)
                pieces = _pieces(key, block, chain([first], run))
                if first[2]:
                    yield from pieces
                else:
                    yield _merged(pieces)

        return _batches(rows(), arrow_schema, 64)

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(zip(*(column.to_pylist() for column in batch.columns)) for batch in batches)
        return _batches((_merged(run) for _, run in groupby(rows, key=itemgetter(0))), arrow_schema, 64)

    pieces = saved(edits.mapInArrow(summed, schema))
    split = pieces.where(~F.col("whole")).repartition("id").sortWithinPartitions("id", "block", "part")
    whole = pieces.where("whole").unionByName(split.mapInArrow(joined, schema))
    span = F.col("last_turn").cast("decimal(20,0)") - F.col("first_turn") + 1 - F.col("turns")
    gaps = F.coalesce(span.try_cast("long"), F.lit(0))
    return whole.select("id", gaps.alias("gaps"), *COUNTS, "audit", F.col("text").alias("digest"))
