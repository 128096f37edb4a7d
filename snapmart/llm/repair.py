"""Repair of damaged conversations by the cheapest edits.

A sound conversation is empty, or has an optional system turn and then user and
assistant turns in pairs. Each row of a damaged one is kept, given another role
or deleted, and turns without text are inserted where one is missing. Which
edits are cheapest overall depends on all rows. The search goes by halves: the
costs of reaching each state in the middle from the beginning, and of going on
from there to the end, name the state that the cheapest edits pass. Then each
half is searched alone, so memory grows with the rows, not with their square.
Halves need not be in one task. Long conversations are cut into blocks, which
are costed apart; the states between blocks are found first, by the same search.
"""

from __future__ import annotations

import hashlib
from functools import cache, lru_cache
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapmart.llm.chunks import table_of
from snapmart.session import Staged

#: Rows of a conversation that one task searches at once.
BLOCK = 1 << 14
BLANKS = " \t\n\x0b\x0c\r"

#: What has come so far: nothing, the system turn, a user turn, an assistant turn; or the conversation is closed.
START, SYSTEM, USER, ASSISTANT, CLOSED = range(5)
FOLLOWING = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
KEPT = {("s", START): SYSTEM, ("u", START): USER, ("u", SYSTEM): USER, ("u", ASSISTANT): USER, ("a", USER): ASSISTANT}
KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}

#: Between two states: the cost, and what orders the ways of equal cost from one state to different ones.
Step = dict[tuple[int, int], tuple[int, str | int]]


@cache
def row_step(code: str) -> Step:
    """The cheapest edits at a row, by the states before and after it.

    ``code`` is the first letter of the row's role, as a capital if its text is
    truncated; "-" for a row that must go, and "." for the end of the conversation.
    """
    if code == ".":
        return {(START, CLOSED): (0, ""), (SYSTEM, CLOSED): (4, "II"), (USER, CLOSED): (2, "I"), (ASSISTANT, CLOSED): (0, "")}
    found: Step = {}
    for begin in FOLLOWING:
        state = begin
        for inserted in range(3):
            ends = {DELETE: state}
            if code != "-":
                ends[REROLE] = FOLLOWING[state]
                ends[KEEP] = KEPT.get((code.lower(), state))
            for edit, end in ends.items():
                cost = COSTS[INSERT] * inserted + COSTS[edit] + (edit != DELETE and code.isupper())
                way = cost, INSERT * inserted + edit
                if end is not None:
                    found[begin, end] = min(way, found.get((begin, end), way))
            state = FOLLOWING[state]
    return found


def forward(steps: list[Step], start: int) -> dict[int, tuple[int, int]]:
    """For each state that the steps reach from ``start``, the cost and the place of its edits in ASCII order.

    Edits up to a row end with that row's own, so none are the beginning of
    others, and their order stays whatever follows.
    """
    reached = {start: (0, 0)}
    for step in steps:
        found = {}
        for (begin, end), (cost, order) in step.items():
            if begin in reached:
                way = reached[begin][0] + cost, reached[begin][1], order
                found[end] = min(way, found.get(end, way))
        places = sorted(found, key=lambda s: found[s][1:])
        reached = {s: (found[s][0], n) for n, s in enumerate(places)}
    return reached


def backward(steps: list[Step], end: int) -> dict[int, int]:
    """For each state from which the steps lead to ``end``, the cost."""
    left = {end: 0}
    for step in reversed(steps):
        found = {}
        for (a, b), (cost, _) in step.items():
            if b in left:
                found[a] = min(left[b] + cost, found.get(a, left[b] + cost))
        left = found
    return left


def crossings(steps: list[Step], start: int, end: int) -> list[int]:
    """The state after each step on the cheapest way, of equal ones that whose edits come first in ASCII order."""
    if len(steps) == 1:
        return [end]
    half = len(steps) // 2
    reached, left = forward(steps[:half], start), backward(steps[half:], end)
    middle = min(reached.keys() & left.keys(), key=lambda s: (reached[s][0] + left[s], reached[s][1]))
    return crossings(steps[:half], start, middle) + crossings(steps[half:], middle, end)


@lru_cache(1 << 14)
def block_step(codes: str) -> Step:
    """A block of rows as one step."""
    steps = [row_step(c) for c in codes]
    return {(a, b): way for a in FOLLOWING for b, way in forward(steps, a).items()}


@lru_cache(1 << 14)
def block_edits(codes: str, start: int, end: int) -> list[tuple[str, int | None, str | None]]:
    """The edits of a block: letter, which row (none if inserted), and the role given to it."""
    out, states = [], [start, *crossings([row_step(c) for c in codes], start, end)]
    for row, (code, way) in enumerate(zip(codes, pairwise(states), strict=True)):
        state = way[0]
        for edit in row_step(code)[way][1]:
            changed = edit in (INSERT, REROLE)
            state = FOLLOWING[state] if changed else state
            out.append((edit, None if edit == INSERT else row, ROLES[state] if changed else None))
    return out


WAYS = pa.schema([("conv_id", pa.int64()), ("block", pa.int64()), ("ways", pa.list_(pa.int64()))])
BETWEEN = pa.schema([("conv_id", pa.int64()), ("block", pa.int64()), ("begin", pa.int64()), ("end", pa.int64())])
EDITS = pa.schema(
    [("conv_id", pa.int64()), ("block", pa.int64()), ("n", pa.int64())]
    + [("edit", pa.string()), ("row", pa.int64()), ("new_role", pa.string())]
)
DIGESTS = pa.schema([("conv_id", pa.int64()), ("audit", pa.string()), ("repaired_sha256", pa.string())])


def _costed(conv_id: int, block: int, codes: str):
    """The ways through a block, each as four numbers."""
    yield conv_id, block, [n for ends, way in block_step(codes).items() for n in (*ends, *way)]


def _joined(conv_id: int, blocks: list[dict]):
    """The states between the blocks of a conversation."""
    steps = []
    for ways in (b["ways"] for b in blocks):
        steps.append({(a, b): (cost, place) for a, b, cost, place in zip(*(ways[n::4] for n in range(4)), strict=True)})
    for block, (begin, end) in zip(blocks, pairwise([START, *crossings(steps, START, CLOSED)]), strict=True):
        yield conv_id, block["block"], begin, end


def _edited(conv_id: int, block: int, codes: str, begin: int, end: int):
    """The numbered edits of a block."""
    for n, edit in enumerate(block_edits(codes, begin, end)):
        yield conv_id, block, n, *edit


def _mapped(df: DataFrame, each, schema: pa.Schema, sql: str) -> DataFrame:
    """All rows that ``each`` makes of the values of one."""

    def run(batches):
        for batch in batches:
            rows = [r for values in zip(*(c.to_pylist() for c in batch.columns), strict=True) for r in each(*values)]
            yield from table_of(rows, schema).to_batches()

    return df.mapInArrow(run, sql)


def with_faults(conversations: DataFrame) -> DataFrame:
    """The rows of conversations in order, each with its first fault.

    Adds ``position`` (from 0), ``fault`` (blank, duplicate, truncated or null),
    ``illegal`` (the row's role may not follow the one before) and ``new_turn``
    (its turn has a number, and another than the row before).
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    same = Window.partitionBy("conv_id", "role", "text").orderBy("position")
    rows = conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")],
    ).where("conv_id is not null")
    initials = F.concat(F.left(F.lag("role").over(order), F.lit(1)), F.left("role", F.lit(1)))
    rows = rows.select(
        "*",
        (F.row_number().over(order) - 1).cast("long").alias("position"),
        F.lead("role").over(order).isNull().alias("last"),
        F.coalesce(~initials.isin("su", "ua", "au"), F.lit(False)).alias("illegal"),
        (F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(order))).alias("new_turn"),
    )
    said = F.rtrim("text", F.lit(BLANKS))
    return rows.withColumn(
        "fault",
        F.when(said == "", "blank")
        .when(F.row_number().over(same) > 1, "duplicate")
        .when(~F.right(said, F.lit(1)).isin(*".!?"), "truncated"),
    )


def _cheapest_edits(rows: DataFrame, size: int) -> DataFrame:
    """``conv_id``, ``step``, ``edit``, ``position`` (of the row; null if inserted) and ``new_role``."""
    initial = F.when(F.left("role", F.lit(1)).isin(*"sua"), F.left("role", F.lit(1))).otherwise("x")
    code = F.when(F.col("fault").isin("blank", "duplicate"), "-").when(F.col("fault") == "truncated", F.upper(initial)).otherwise(initial)
    code = F.concat(code, F.when(F.col("last"), ".").otherwise(""))
    blocks = rows.select("conv_id", F.floor(F.col("position") / size).alias("block"), F.struct("position", code.alias("code")).alias("row"))
    blocks = blocks.groupBy("conv_id", "block").agg(F.array_sort(F.collect_list("row")).alias("rows"))
    blocks = blocks.select("conv_id", "block", F.array_join("rows.code", "").alias("codes"))
    ways = _mapped(blocks, _costed, WAYS, "conv_id long, block long, ways array<long>")
    ways = ways.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("block", "ways"))).alias("blocks"))
    between = _mapped(ways, _joined, BETWEEN, "conv_id long, block long, begin long, end long")
    found = blocks.join(between, ["conv_id", "block"])
    edits = _mapped(found, _edited, EDITS, "conv_id long, block long, n long, edit string, row long, new_role string")
    # A row has up to three edits, and the end of the conversation two.
    step, position = F.col("block") * 4 * size + F.col("n"), F.col("block") * size + F.col("row")
    return edits.select("conv_id", step.alias("step"), "edit", position.alias("position"), "new_role")


def repair(rows: DataFrame, block_rows: int = BLOCK) -> DataFrame:
    """The cheapest edits that make conversations sound, with the turns that result.

    ``rows`` comes from :func:`with_faults`. Keeping a row costs nothing,
    another role 2, deleting 3 and inserting 2; a truncated row that stays costs
    1 more. Blank and duplicate rows must go. Of equally cheap edits those are
    taken whose letters (K, R, D, I) come first in ASCII order.

    Returns a row per edit: ``conv_id``, ``step`` (rising along the
    conversation), ``edit``, ``cost``, ``role`` and ``text``. The repaired
    conversation is all of them but the deleted ones. A task searches up to
    ``block_rows`` rows of a conversation at once.
    """
    edits = _cheapest_edits(rows, block_rows).join(rows.select("conv_id", "position", "role", "text", "fault"), ["conv_id", "position"], "left")
    edit, cost = F.col("edit"), F.create_map(*[F.lit(v) for pair in COSTS.items() for v in pair])
    stays = F.when((F.col("fault") == "truncated") & (edit != DELETE), 1).otherwise(0)
    role, text = F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text")
    return edits.select("conv_id", "step", "edit", (cost[edit] + stays).alias("cost"), role, text)


def _digests(edits: DataFrame) -> DataFrame:
    """The letters of each conversation's edits, and a SHA-256 digest of its repaired turns."""

    def run(batches):
        now, letters, digest = None, [], None
        for batch in batches:
            rows = []
            for conv_id, edit, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "edit", "role", "text")), strict=True):
                if conv_id != now:
                    if letters:
                        rows.append((now, "".join(letters), digest.hexdigest()))
                    now, letters, digest, between = conv_id, [], hashlib.sha256(), ""
                letters.append(edit)
                if edit != DELETE:
                    digest.update(f"{between}{role}:{text}".encode())
                    between = "\n"
            yield from table_of(rows, DIGESTS).to_batches()
        if letters:
            yield from table_of([(now, "".join(letters), digest.hexdigest())], DIGESTS).to_batches()

    ordered = edits.repartition("conv_id").sortWithinPartitions("conv_id", "step")
    return ordered.mapInArrow(run, "conv_id long, audit string, repaired_sha256 string")


def repair_report(conversations: DataFrame, known: DataFrame | None = None, block_rows: int = BLOCK) -> DataFrame:
    """What is wrong with each conversation, and what its cheapest repair does.

    ``conversations`` has the columns ``conv_id``, ``turn``, ``role`` and
    ``text``. Returns ``conv_id``, ``gaps`` (turn numbers missing between the
    first and the last), the numbers of ``blank``, ``duplicate`` and
    ``truncated`` rows, ``illegal`` (roles that may not follow each other),
    ``cost``, ``audit`` (the edits' letters in order) and ``repaired_sha256``, a
    digest of the repaired ``role:text`` lines. Conversations of which only
    ``known`` has the ``conv_id`` are empty: they need no edits.

    Rows come by turn, those without a number first, and those of equal number
    by role and text; a repeated row is a duplicate. A null role or text counts
    as empty. Rows without a conversation id are left out. Other columns are
    not read, so their names cannot clash.
    """
    spark = conversations.sparkSession
    rows = Staged(spark, with_faults(conversations), "turns").df
    edits = Staged(spark, repair(rows, block_rows), "edits").df
    faults = rows.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn"), F.lit(0)).alias("gaps"),
        *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")],
        F.count_if("illegal").alias("illegal"),
    )
    report = faults.join(edits.groupBy("conv_id").agg(F.sum("cost").alias("cost")), "conv_id").join(_digests(edits), "conv_id")
    if known is None:
        return report
    ids = known.select(F.col("conv_id").cast("long").alias("conv_id")).where("conv_id is not null").distinct()
    nothing = {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return ids.join(report, "conv_id", "left").fillna(0).fillna(nothing)
