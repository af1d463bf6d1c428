"""Repair damaged conversations with the fewest and cheapest edits.

A sound conversation is an optional system turn, then user and assistant turns in
alternation. The cheapest edits are a shortest path through four states (nothing yet,
system, user, assistant), so what a turn does to the costs of going on from each state
depends on the turns after it alone, and a short memory of such cost vectors serves all.

A conversation may be as long as the table. It is cut into chunks, and each chunk first
guesses that the conversation ends with it. Fix-up passes rerun a chunk for the costs with
which the next chunk can start, until these differ from known ones by constants only. As
few such vectors exist, passes are few. Then the chunks' costs are stitched from the last
to the first, and each chunk traces its edits. Conversations within one chunk need no pass.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import SPACE, saved

DELETE, INSERT, REROLE, CUT_OFF = 2, 5, 1, 5  # costs of edits, and of a truncated turn that stays
NEXT = (2, 2, 3, 2)  # by state (0 nothing, 1 system, 2 user, 3 assistant): the role that may follow
NAMES = {2: "user", 3: "assistant"}
ROLES, FINE, TRUNCATED, REMOVED, COPY = "xsua", 0, 1, 2, 3  # a turn's code is 4 * role + kind, as a hexadecimal digit
CHUNK_BITS = 16  # a chunk holds up to 2 ** 16 turns

Costs = tuple[int, int, int, int]


def _with_inserts(costs: Costs) -> Costs:
    """The costs from each state if turns may be inserted first."""
    user, assistant = min(costs[2], INSERT + costs[3]), min(costs[3], INSERT + costs[2])
    return min(costs[0], INSERT + user), min(costs[1], INSERT + user), user, assistant


END: Costs = _with_inserts((0, 10 ** 6, 10 ** 6, 0))


def _edits(code: str, state: int) -> Iterator[tuple[str, int, int]]:
    """(initial, cost, next state) of the edits of a turn, by initial."""
    role, kind = divmod(int(code, 16), 4)
    yield "D", DELETE, state
    if kind in (FINE, TRUNCATED):
        extra = CUT_OFF if kind == TRUNCATED else 0
        if role == NEXT[state] or (role, state) == (1, 0):
            yield "K", extra, role
        yield "R", REROLE + extra, NEXT[state]


class Before(dict):
    """(code, costs after a turn) -> costs before it, less their minimum, and that minimum; remembered for a task."""

    def __missing__(self, key: tuple[str, Costs]) -> tuple[Costs, int]:
        code, after = key
        costs = _with_inserts(tuple(min(cost + after[to] for _, cost, to in _edits(code, state)) for state in range(4)))
        self[key] = found = tuple(c - min(costs) for c in costs), min(costs)
        return found


class Steps(dict):
    """(code, costs after a turn, state) -> least initials of the cheapest edits up to and including it, their cost, the state after it."""

    def __missing__(self, key: tuple[str, Costs, int]) -> tuple[str, int, int]:
        code, after, state = key
        before, low = Before()[code, after]
        initials, paid = "", 0
        while True:
            ways = {initial: (cost, to) for initial, cost, to in _edits(code, state) if cost + after[to] == before[state] + low}
            if "D" in ways or INSERT + before[NEXT[state]] != before[state]:
                break
            initials, paid, state = initials + "I", paid + INSERT, NEXT[state]
        initial = min(ways)
        self[key] = found = initials + initial, paid + ways[initial][0], ways[initial][1]
        return found


BEFORE, STEPS = Before(), Steps()


def trace(codes: str, end: Costs, state: int, last: bool) -> tuple[str, int, int, Costs]:
    """Edits of a chunk entered in ``state``: initials, cost, the state at its end, and the costs before it."""
    after = [end]
    for code in reversed(codes):
        after.append(BEFORE[code, after[-1]][0])
    start, initials, cost = after.pop(), [], 0
    for code in codes:
        text, paid, state = STEPS[code, after.pop(), state]
        initials.append(text)
        cost += paid
    while last and state in (1, 2):
        initials.append("I")
        cost, state = cost + INSERT, NEXT[state]
    return "".join(initials), cost, state, start


def _lines(codes: str, initials: str, state: int) -> list[dict]:
    """The turns that a chunk's edits leave: place among its own turns (None if inserted) and new role (None if kept)."""
    lines, turn, place = [], iter(codes), -1
    for initial in initials:
        role = NEXT[state]
        if initial != "I":
            code = int(next(turn), 16)
            place += code % 4 != COPY
            if initial == "D":
                continue
            if initial == "K":
                role = code // 4
        lines.append({"place": None if initial == "I" else place, "role": None if initial == "K" else NAMES[role]})
        state = role
    return lines


def _run(codes: pd.Series, end: pd.Series) -> pd.DataFrame:
    runs = [[trace(c, tuple(map(int, e)), state, False) for state in range(4)] for c, e in zip(codes, end)]
    return pd.DataFrame({"start": [r[0][3] for r in runs], "exits": [[x[2] for x in r] for r in runs]})


def _repair(codes: pd.Series, end: pd.Series, state: pd.Series, last: pd.Series, previous: pd.Series) -> pd.DataFrame:
    out = []
    for c, e, s, is_last, before in zip(codes, end, state, last, previous):
        initials, cost, *_ = trace(c, tuple(map(int, e)), s, is_last)
        roles = "".join(ROLES[int(x, 16) // 4] for x in before + c)
        legal = sum(map(roles.count, ("su", "ua", "au")))
        out.append((initials, cost, len(roles) - 1 - legal, _lines(c, initials, s)))
    return pd.DataFrame(out, columns=["audit", "cost", "illegal", "lines"])


def _keyed(turns: DataFrame) -> DataFrame:
    """conv_id, turn, role, text (NULL as one space) and a 128-bit key of all four."""
    turns = turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    return turns.withColumn("key", F.struct(F.xxhash64("conv_id", "turn", "role", "text").alias("a"),
                                            F.xxhash64(F.lit(1), "text", "role", "turn", "conv_id").alias("b")))


def ordered_turns(keyed: DataFrame) -> DataFrame:
    """The distinct turns without their texts, with their number of ``copies`` and their place ``at`` in the whole table."""
    order = ["conv_id", "turn", "role", "opening", "key"]
    rows = keyed.select(
        "conv_id", "turn", "role", F.left("text", F.lit(64)).alias("opening"), "key",
        F.struct(F.xxhash64("role", "text").alias("a"), F.xxhash64(F.lit(1), "text", "role").alias("b")).alias("same"),
        (~F.col("text").rlike(f"[^{SPACE}]")).alias("blank"), (~F.col("text").rlike(rf"[.!?][{SPACE}]*\z")).alias("open"))
    rows = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("copies"))
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return saved(rows.drop("opening").withColumn("at", F.monotonically_increasing_id()), "ordered-turns")


def chunks(turns: DataFrame) -> DataFrame:
    """Each conversation's turns by chunk: their codes and keys in order, and the number of each fault."""
    first = turns.groupBy("conv_id", "same").agg(F.min("at").alias("at")).select("at", F.lit(True).alias("first"))
    own = F.col("first").isNotNull()
    role = F.instr(F.lit(ROLES[1:]), F.left("role", F.lit(1))) * F.when(F.length("role") > 0, 1).otherwise(0)
    kind = F.when(F.col("blank") | ~own, REMOVED).when(F.col("open"), TRUNCATED).otherwise(FINE)
    code = lambda k: F.lower(F.hex(4 * role + k))
    turns = turns.join(first, "at", "left").select(
        "conv_id", F.struct("at", F.concat(code(kind), F.repeat(code(F.lit(COPY)), (F.col("copies") - 1).cast("int"))).alias("code"), "key").alias("turn"),
        F.when(F.col("blank"), F.col("copies")).otherwise(0).alias("blank"),
        F.when(F.col("blank"), 0).otherwise(F.col("copies") - own.cast("int")).alias("duplicate"),
        (own & ~F.col("blank") & F.col("open")).cast("long").alias("truncated"))
    chunk = turns.groupBy("conv_id", F.shiftright("turn.at", CHUNK_BITS).alias("chunk")).agg(
        F.sort_array(F.collect_list("turn")).alias("turns"), *(F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated")))
    return saved(chunk.select(
        "conv_id", F.get("turns", F.lit(0))["at"].alias("chunk"), F.array_join(F.transform("turns", lambda t: t["code"]), "").alias("codes"),
        F.transform("turns", lambda t: t["key"]).alias("keys"), "blank", "duplicate", "truncated"), "turn-chunks")


def _stitch(runs: pd.DataFrame) -> pd.DataFrame:
    """Of one conversation's runs: the costs after each chunk and the state before it."""
    known = {(r.chunk, tuple(r.end)): (tuple(r.start), r.exits) for r in runs.itertuples()}
    order, ends, end, state, rows = sorted(set(runs["chunk"])), [], END, 0, []
    for chunk in reversed(order):
        ends.append(end)
        end = known[chunk, end][0]
    for chunk in order:
        end = ends.pop()
        rows.append((chunk, list(end), int(state), chunk == order[-1]))
        state = known[chunk, end][1][state]
    return pd.DataFrame(rows, columns=["chunk", "end", "state", "last"])


def joined_chunks(pieces: DataFrame, chain: DataFrame) -> DataFrame:
    """chunk, end, state, last: how the chunks of conversations with several hang together."""
    chain = chain.where("next IS NOT NULL OR previous != ''")
    run = F.pandas_udf(_run, "start array<int>, exits array<int>")
    known, todo = None, chain.select("chunk", F.array(*map(F.lit, END)).alias("end"))
    while True:
        runs = todo.join(pieces.select("chunk", "codes"), "chunk").select("chunk", "end", run("codes", "end").alias("run"))
        runs = saved(runs.select("chunk", "end", "run.*"), "chunk-runs")
        known = runs if known is None else known.unionByName(runs)
        starts = known.select(F.col("chunk").alias("next"), F.col("start").alias("end"))
        todo = chain.join(starts, "next").select("chunk", "end").distinct().join(known, ["chunk", "end"], "left_anti")
        todo = saved(todo, "chunks-to-rerun")
        if todo.isEmpty():
            break
    return chain.select("head", "chunk").join(known, "chunk").groupBy("head").applyInPandas(
        _stitch, "chunk long, end array<int>, state int, last boolean")


def plan_repairs(turns: DataFrame) -> DataFrame:
    """The cheapest edits of each conversation, in chunks: conv_id, chunk, faults, audit, cost, lines and keys.

    ``turns`` has conv_id, turn, role and text; a NULL role or text counts as a space. Turns are
    taken in order, NULL first, and within one turn by role and text. Rows that repeat are
    duplicates, and rows without conv_id form one conversation. ``audit`` holds the initials of
    the edits: Delete, Insert, Keep, Rerole. Of equally cheap edits the least initials win.
    ``lines`` are the turns that remain. An empty table gives an empty one.
    """
    pieces = chunks(ordered_turns(_keyed(turns)))
    from pyspark.sql import Window
    whole = Window.partitionBy("conv_id")
    ends = pieces.select("conv_id", "chunk", F.right("codes", F.lit(1)).alias("end"))
    chain = saved(ends.select(
        "chunk", F.min("chunk").over(whole).alias("head"), F.lead("chunk").over(whole.orderBy("chunk")).alias("next"),
        F.coalesce(F.lag("end").over(whole.orderBy("chunk")), F.lit("")).alias("previous")), "chunk-order")
    known = joined_chunks(pieces, chain)
    repair = F.pandas_udf(_repair, "audit string, cost long, illegal long, lines array<struct<place:int,role:string>>")
    planned = pieces.join(chain.select("chunk", "previous"), "chunk").join(known, "chunk", "left").withColumn("repair", repair(
        "codes", F.coalesce("end", F.array(*map(F.lit, END))), F.coalesce("state", F.lit(0)), F.coalesce("last", F.lit(True)), "previous"))
    return saved(planned.select("conv_id", "chunk", "keys", "blank", "duplicate", "truncated", "repair.*"), "repair-plan")


def repaired_turns(turns: DataFrame, plan: DataFrame) -> DataFrame:
    """The repaired conversations: conv_id, chunk, line, role and text. Order by chunk and line."""
    lines = plan.select("conv_id", "chunk", "keys", F.posexplode("lines").alias("line", "new"))
    lines = lines.select("conv_id", "chunk", "line", F.get("keys", "new.place").alias("key"), F.col("new.role").alias("new_role"))
    texts = _keyed(turns).groupBy("key").agg(F.min("role").alias("role"), F.min("text").alias("text"))
    kept = lines.where("key IS NOT NULL").join(texts, "key").select("conv_id", "chunk", "line", F.coalesce("new_role", "role").alias("role"), "text")
    return kept.unionByName(lines.where("key IS NULL").select("conv_id", "chunk", "line", F.col("new_role").alias("role"), F.lit("").alias("text")))


def transcript_digests(repaired: DataFrame) -> DataFrame:
    """conv_id and the SHA-256 of its role:text lines. A conversation streams through one task, as the digest is one chain."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def one(conv, state):
            return pa.RecordBatch.from_arrays([pa.array([conv], kind), pa.array([state.hexdigest()])], ["conv_id", "repaired_sha256"])
        state, current, kind = None, None, None
        for batch in batches:
            kind = batch["conv_id"].type
            for conv, role, text in zip(batch["conv_id"].to_pylist(), batch["role"].to_pylist(), batch["text"].to_pylist()):
                if state is None or conv != current:
                    if state is not None:
                        yield one(current, state)
                    state, current = hashlib.sha256(), conv
                else:
                    state.update(b"\n")
                state.update(f"{role}:{text}".encode())
        if state is not None:
            yield one(current, state)

    kind = repaired.schema["conv_id"].dataType.simpleString()
    rows = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "chunk", "line").select("conv_id", "role", "text")
    return rows.mapInArrow(digest, f"conv_id {kind}, repaired_sha256 string")


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per conv_id of ``conversations``: faults, missing turns, the cheapest edits and the repaired text's digest.

    ``gaps`` counts the turn numbers missing between the first and the last, and ``illegal`` the
    neighbouring roles that may not follow each other. Conversations without turns have no faults,
    no edits and the digest of an empty text.
    """
    counts = ["blank", "duplicate", "truncated", "illegal", "cost"]
    plan = plan_repairs(turns)
    gaps = turns.groupBy("conv_id").agg((F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).alias("gaps"))
    edits = plan.groupBy("conv_id").agg(*(F.sum(c).alias(c) for c in counts), F.array_join(
        F.transform(F.sort_array(F.collect_list(F.struct("chunk", "audit"))), lambda c: c["audit"]), "").alias("audit"))
    parts = [conversations.select("conv_id").distinct(), gaps, edits, transcript_digests(repaired_turns(turns, plan))]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part, allowMissingColumns=True)
    count = lambda c: F.coalesce(F.max(c), F.lit(0)).cast("long").alias(c)
    return rows.groupBy("conv_id").agg(
        count("gaps"), *map(count, counts), F.coalesce(F.max("audit"), F.lit("")).alias("audit"),
        F.coalesce(F.max("repaired_sha256"), F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256"))
