"""Repairing the order of roles in conversations at the least cost.

A conversation should be empty, or an optional system turn followed by pairs
of a user's and an assistant's turn. Each turn may be kept, given another role
or deleted, and empty turns may be inserted. Blank and repeated turns have to
go; keeping a turn whose text breaks off costs extra.

The repair is a weighted parse. A nonterminal (p, q) of the grammar stands for
turns that lead from situation p to situation q of a well-formed conversation
(nothing yet, after the system, a user's or an assistant's turn), and its rules
are (p, q) -> (p, r) (r, q). A span of turns has a cell per nonterminal with
the cheapest edits, as (cost, letters of the edits). The cells of single turns
are closed under insertions on both sides; longer spans are combined from
shorter ones, bottom-up. Every derivation of a span can be cut between any two
turns, so one split for each span finds the minimum, and only spans of doubling
length are built.

Turns are dealt over tasks by place, not by conversation, and parsed in blocks,
so that one conversation may hold any share of the table. Only the letters of
its edits, one for each turn, are combined in one place.

Null texts and roles count as a space: a null text is blank, a null role fits
nowhere. Null turn numbers come first, and turns with the same number are taken
by role and text. Rows with a null conversation id form one conversation.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Iterator
from functools import lru_cache, reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from admitlake.llm.tables import WORD
from admitlake.session import lookup_join, materialize

# Costs of the edits: keep, change the role, delete, insert. A broken-off text costs extra unless deleted.
COSTS = {"K": 0, "R": 1, "D": 2, "I": 5}
BROKEN_OFF = 5

# Which role may follow in each situation, and the situation it leads to.
FOLLOWING = {0: {"s": 1, "u": 2}, 1: {"u": 2}, 2: {"a": 3}, 3: {"u": 2}}
COMPLETE = (0, 3)
NEW_ROLES = {"u": "user", "a": "assistant"}

BLOCK_TURNS = 1024

Cells = dict[tuple[int, int], tuple[int, str]]


def cheapest(found: list[tuple[tuple[int, int], tuple[int, str]]]) -> Cells:
    """The least (cost, edits) of each nonterminal; ties go to the edits first in ASCII order."""
    cells: Cells = {}
    for span, edits in found:
        if span not in cells or edits < cells[span]:
            cells[span] = edits
    return cells


def combined(left: Cells, right: Cells) -> Cells:
    """The cells of two neighbouring spans taken together."""
    return cheapest([((p, q), (a + b, x + y)) for (p, r), (a, x) in left.items() for (s, q), (b, y) in right.items() if r == s])


def inserted() -> Cells:
    """The cells of no turns at all: any number of insertions."""
    cells: Cells = {(p, p): (0, "") for p in FOLLOWING}
    once = cells | {(p, q): (COSTS["I"], "I") for p, roles in FOLLOWING.items() for role, q in roles.items() if role in NEW_ROLES}
    while (longer := combined(cells, once)) != cells:
        cells = longer
    return cells


def turn_cells(mark: str) -> Cells:
    """The cells of one turn, given its mark (see ``marked``)."""
    found = [((p, p), (COSTS["D"], "D")) for p in FOLLOWING]
    if mark != "x":
        extra = BROKEN_OFF if mark.isupper() else 0
        for p, roles in FOLLOWING.items():
            found += [((p, q), (COSTS["K"] + extra, "K")) for role, q in roles.items() if role == mark.lower()]
            found += [((p, q), (COSTS["R"] + extra, "R")) for role, q in roles.items() if role in NEW_ROLES]
    return reduce(combined, [inserted(), cheapest(found), inserted()])


def bottom_up(spans: list[Cells]) -> Cells:
    """Combine neighbouring spans, shortest first, until one is left."""
    while len(spans) > 1:
        spans = [combined(*spans[i:i + 2]) if i + 1 < len(spans) else spans[i] for i in range(0, len(spans), 2)]
    return spans[0]


def parser() -> Callable[[str], str]:
    """A function from the marks of a block of turns to its cells as JSON."""
    of_turn = lru_cache(turn_cells)

    @lru_cache(maxsize=20_000)  # conversations share few different sequences of marks
    def parse(marks: str) -> str:
        return json.dumps([[*span, *edits] for span, edits in bottom_up(list(map(of_turn, marks))).items()])

    return parse


def initial(role: Column) -> Column:
    """s, u or a for roles that begin so, else a hyphen."""
    first = F.substring(role, 1, 1)
    return F.when(first.isin("s", "u", "a"), first).otherwise("-")


def ordered_turns(turns: DataFrame) -> DataFrame:
    """The turns of all conversations with their ``place`` in one overall order, and each one's first fault.

    ``fault`` is blank, duplicate, truncated or null.
    """
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    filled = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    placed = materialize(filled.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "*", F.monotonically_increasing_id().alias("place"), F.sha2(F.to_json(F.struct("conv_id", "role", "text")), 256).alias("same")), "turns")
    # Only keys that occur more than once, and only with their first place.
    first = materialize(placed.groupBy("same").agg(F.min("place").alias("first_place"), F.count("*").alias("n")).where("n > 1").drop("n"), "repeated-turns")
    text = F.col("text")
    fault = (F.when(~text.rlike(WORD), "blank").when(F.col("place") > F.col("first_place"), "duplicate")
             .when(~text.rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated"))
    return lookup_join(placed, first, ["same"]).withColumn("fault", fault).drop("same", "first_place")


def marked(ordered: DataFrame) -> DataFrame:
    """Blocks of neighbouring turns: (conv_id, block, place, initials, marks), with a letter for each turn.

    A mark is the role's initial, in upper case if the text breaks off, or x for a turn that has to go.
    """
    role = initial(F.col("role"))
    mark = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(F.translate(role, "-", "o"))).otherwise(role)
    block = F.col("place").bitwiseAND(-BLOCK_TURNS).alias("block")
    rows = F.array_sort(F.collect_list(F.struct("place", role.alias("initial"), mark.alias("mark"))))
    return ordered.groupBy("conv_id", block).agg(rows.alias("t")).select(
        "conv_id", "block", F.col("t")[0]["place"].alias("place"),
        F.array_join("t.initial", "").alias("initials"), F.array_join("t.mark", "").alias("marks"))


DECISIONS = ("conv_id long, place long, edits string, before long, system boolean, illegal long, cost long, audit string")


def decided(blocks: Iterator[tuple]) -> Iterator[tuple]:
    """The edits of one conversation, cut back into its blocks; the first row also has the conversation's totals."""
    conv, _, places, initials, marks, cells = zip(*blocks)
    whole = bottom_up([{(p, q): (cost, edits) for p, q, cost, edits in json.loads(c)} for c in cells])
    cost, audit = min(whole[0, q] for q in COMPLETE if (0, q) in whole)
    letters = np.frombuffer(audit.encode(), np.uint8)
    of_turns = np.flatnonzero(letters != ord("I"))
    ends = [0, *(of_turns[np.cumsum([len(m) for m in marks]) - 1] + 1).tolist()]
    ends[-1] = len(audit)
    stays = np.concatenate(([0], np.cumsum(letters != ord("D"))))
    roles = "".join(initials)
    illegal = len(roles) - 1 - sum(map(roles.count, ("su", "ua", "au")))
    for i, (start, end) in enumerate(zip(ends, ends[1:])):
        totals = (illegal, cost, audit) if i == 0 else (None, None, None)
        yield (conv[0], places[i], audit[start:end], int(stays[start]), bool(stays[-1] % 2), *totals)


def decisions(blocks: DataFrame) -> DataFrame:
    """The edits of each block of ``marked``."""

    @F.arrow_udf("string")
    def cells_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        parse = parser()
        for marks in batches:
            yield pa.array([parse(m.as_py()) for m in marks], pa.string())

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        found: list[tuple] = []
        for _, blocks_of in groupby(rows, key=lambda row: row[0]):
            found += decided(blocks_of)
            if len(found) >= 10_000:
                yield as_batch(found)
                found = []
        yield as_batch(found)

    names = [f.split()[0] for f in DECISIONS.split(", ")]
    types = {"long": pa.int64(), "string": pa.string(), "boolean": pa.bool_()}
    schema = pa.schema([(n, types[f.split()[1]]) for n, f in zip(names, DECISIONS.split(", "))])

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], schema.types[i]) for i in range(len(names))], schema=schema)

    parsed_blocks = blocks.withColumn("cells", cells_of("marks"))
    return parsed_blocks.repartition("conv_id").sortWithinPartitions("conv_id", "block").mapInArrow(decide, DECISIONS)


def turns_after(edits: str, place: int, before: int, system: bool) -> list[dict]:
    """The turns that a block's edits leave: position, place of the turn behind it and new role (null: as it was)."""
    found = []
    for edit in edits:
        if edit != "D":
            position = before + len(found)
            role = None if edit == "K" else NEW_ROLES["ua"[(position - system) % 2]]
            found.append({"position": position, "place": None if edit == "I" else place, "new_role": role})
        place += edit != "I"
    return found


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repair conversations given as (conv_id, turn, role, text).

    Returns the repaired turns (conv_id, position, role, text), and a report
    with a row per conversation: gaps in the turn numbers, blank, duplicate
    and truncated turns, illegal changes of role, and the cost and letters
    (``audit``) of the edits.
    """
    ordered = materialize(ordered_turns(turns), "ordered-turns")
    decided_blocks = materialize(decisions(marked(ordered)), "edits")

    @F.arrow_udf("array<struct<position: long, place: long, new_role: string>>")
    def left(edits: pa.Array, place: pa.Array, before: pa.Array, system: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("position", pa.int64()), ("place", pa.int64()), ("new_role", pa.string())]))
        return pa.array([turns_after(*row) for row in zip(*(c.to_pylist() for c in (edits, place, before, system)))], kind)

    steps = decided_blocks.select("conv_id", F.explode(left("edits", "place", "before", "system")).alias("s")).select("conv_id", "s.*")
    repaired = steps.join(ordered.select("place", "role", "text"), "place", "left").select(
        "conv_id", "position", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    faults = [F.count(F.when(F.col("fault") == name, 1)).alias(name) for name in ("blank", "duplicate", "truncated")]
    missing = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    counts = ordered.groupBy(F.col("conv_id").alias("conv")).agg(F.coalesce(missing, F.lit(0)).alias("gaps"), *faults)
    totals = decided_blocks.where("cost is not null").select("conv_id", "illegal", "cost", "audit")
    report = totals.join(counts, totals["conv_id"].eqNullSafe(counts["conv"])).select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    return repaired, report


def conversation_digests(turns: DataFrame) -> DataFrame:
    """(conv_id, sha256) of each conversation's turns written as ``role:text`` lines, in order of ``position``.

    A digest needs the text from start to end, so a conversation is read by one
    task, in batches.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(batch["conv_id"].to_pylist(), batch["line"].to_pylist()))
        ids, digests = [], []
        for conv, lines in groupby(rows, key=lambda row: row[0]):
            state = hashlib.sha256(next(lines)[1].encode())
            for _, line in lines:
                state.update(b"\n" + line.encode())
            ids.append(conv), digests.append(state.hexdigest())
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(digests, pa.string())], ["conv_id", "sha256"])

    lines = turns.select("conv_id", "position", F.concat("role", F.lit(":"), "text").alias("line"))
    return lines.repartition("conv_id").sortWithinPartitions("conv_id", "position").mapInArrow(digest, "conv_id long, sha256 string")
