"""Repair of conversations whose turns are missing, repeated, cut off or in the wrong role.

A sound conversation starts with at most one system turn and goes on in pairs of a user and an
assistant turn. The cheapest edits that make one are a shortest path over the role of the last turn
kept, which the Viterbi algorithm finds from the end backwards. Conversations are cut into chunks that
are solved at the same time. A chunk doesn't know the costs behind it, so it starts from those of an
ending; where the next chunk turns out to cost something else, it is solved again, until the costs
assumed and found differ only by a constant. That leaves the cheapest path as it is.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from hornero.session import checkpoint_dir, scratch_path

#: States are the role of the last turn kept: none, system, user or assistant.
ROLES = ("", "system", "user", "assistant")
NONE, SYSTEM, USER, ASSISTANT = range(4)
#: The user or assistant turn that may come after each state.
FOLLOWS = (USER, USER, ASSISTANT, USER)
#: What can be wrong with a turn, the first that applies; the last two have to go.
SOUND, TRUNCATED, DUPLICATE, BLANK = range(4)
DELETE, INSERT, REROLE, KEEP_TRUNCATED = 2, 5, 1, 5
WHITE = " \t\n\x0b\x0c\r"

Costs = tuple[int, ...]


def _allowed(state: int, role: int) -> bool:
    return role == FOLLOWS[state] or (state, role) == (NONE, SYSTEM)


def _with_inserts(costs: list[int]) -> list[int]:
    for _ in ROLES:
        costs = [min(cost, INSERT + costs[FOLLOWS[state]]) for state, cost in enumerate(costs)]
    return costs


#: Cost of ending in each state: a conversation may be empty or end with the assistant.
ENDING: Costs = tuple(_with_inserts([0, 99, 99, 0]))


def _edits(code: int, state: int, after: Costs) -> Iterator[tuple[str, int, int, int]]:
    """Edits of one turn as (letter, cost with all that follows, cost of the edit, next state)."""
    role, fault = divmod(code, 4)
    yield "D", DELETE + after[state], DELETE, state
    if fault < DUPLICATE:
        extra = KEEP_TRUNCATED if fault == TRUNCATED else 0
        if _allowed(state, role):
            yield "K", extra + after[role], extra, role
        yield "R", extra + REROLE + after[FOLLOWS[state]], extra + REROLE, FOLLOWS[state]


@lru_cache(maxsize=None)
def _before(code: int, after: Costs) -> tuple[int, Costs]:
    """Costs in front of a turn, less their minimum, which comes first. There are few such vectors."""
    costs = _with_inserts([min(edit[1] for edit in _edits(code, state, after)) for state in range(4)])
    return min(costs), tuple(cost - min(costs) for cost in costs)


@lru_cache(maxsize=None)
def _choose(code: int, after: Costs, state: int) -> tuple[str, int, int]:
    """The cheapest edits up to and with one turn, least letters first: letters, cost, next state."""
    least, costs = _before(code, after)
    letters, spent = "", 0
    while True:
        target = costs[state] + least
        best = [edit for edit in _edits(code, state, after) if edit[1] == target]
        if costs[state] == INSERT + costs[FOLLOWS[state]] and all(edit[0] != "D" for edit in best):
            letters, spent, state = letters + "I", spent + INSERT, FOLLOWS[state]
            continue
        letter, _, cost, state = min(best)
        return letters + letter, spent + cost, state


def solve_chunk(codes: bytes, after: Costs) -> list[Costs]:
    """Costs (up to a constant) in front of each turn and behind the last."""
    found = [after]
    for code in reversed(codes):
        after = _before(code, after)[1]
        found.append(after)
    return found[::-1]


def trace_chunk(codes: bytes, costs: list[Costs], state: int, last: bool) -> tuple[str, int, int]:
    """The cheapest edits of a chunk entered in ``state``: letters, cost and the state it ends in."""
    letters, total = [], 0
    for code, after in zip(codes, costs[1:]):
        chosen, cost, state = _choose(code, after, state)
        letters.append(chosen)
        total += cost
    while last and state in (SYSTEM, USER):
        letters.append("I")
        total, state = total + INSERT, FOLLOWS[state]
    return "".join(letters), total, state


def _map_rows(df: DataFrame, schema: str, work: Callable[[Iterator[dict]], Iterable[dict]]) -> DataFrame:
    """Run ``work`` over each partition's rows in order, in batches of bounded size."""
    types = df.sparkSession.createDataFrame([], schema).toArrow().schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ready, size = [], 0
        for row in work(row for batch in batches for part in _slices(batch) for row in part.to_pylist()):
            ready.append(row)
            size += 100 + sum(len(value) for value in row.values() if isinstance(value, (str, bytes)))
            if size > 1 << 22:
                yield pa.RecordBatch.from_pylist(ready, types)
                ready, size = [], 0
        if ready:
            yield pa.RecordBatch.from_pylist(ready, types)

    return df.mapInArrow(run, schema)


def _slices(batch: pa.RecordBatch, rows: int = 256) -> Iterator[pa.RecordBatch]:
    return (batch.slice(start, rows) for start in range(0, batch.num_rows, rows))


def _mark_turns(rows: DataFrame) -> DataFrame:
    """(conv_id, turn, id, code) of every turn; ``code`` holds its role and fault."""
    initial = F.substring("role", 1, 1)
    role = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT)
    trimmed = F.rtrim("text", F.lit(WHITE))
    marked = rows.select(
        "conv_id", "turn", "id", "role", F.sha2("text", 256).alias("digest"), (trimmed == "").alias("blank"),
        F.coalesce(role, F.lit(NONE)).alias("initial"), F.right(trimmed, F.lit(1)).isin(*".!?").alias("ended"),
    )
    firsts = (
        marked.where("not blank").groupBy("conv_id", "role", "digest")
        .agg(F.min(F.struct("turn", "id")).alias("first")).select(F.col("first.id").alias("first"))
    )
    fault = (
        F.when(F.col("blank"), BLANK).when(F.col("first").isNull(), DUPLICATE)
        .when(~F.col("ended"), TRUNCATED).otherwise(SOUND)
    )
    return marked.join(firsts, F.col("id") == F.col("first"), "left").select(
        "conv_id", "turn", "id", (F.col("initial") * 4 + fault).alias("code")
    )


_CHUNK = (
    "conv_id long, part int, codes binary, illegal long, first_turn long, least_turn long, last_turn long, turns long"
)


def _cut_chunks(rows: Iterator[dict]) -> Iterator[dict]:
    """One row for each conversation that a partition holds turns of, in order."""
    part = TaskContext.get().partitionId()
    for conv_id, turns in groupby(rows, itemgetter("conv_id")):
        codes, seen, first, least, last = bytearray(), 0, None, None, None
        for position, row in enumerate(turns):
            turn = row["turn"]
            codes.append(row["code"])
            first = turn if position == 0 else first
            if turn is not None and turn != last:
                seen, last, least = seen + 1, turn, turn if least is None else least
        yield {
            "conv_id": conv_id, "part": part, "codes": bytes(codes), "illegal": _illegal(codes),
            "first_turn": first, "least_turn": least, "last_turn": last, "turns": seen,
        }


def _illegal(codes: bytes) -> int:
    """Adjacent turns whose roles can't follow each other."""
    roles = np.frombuffer(codes, np.uint8) >> 2
    legal = np.array([[state != NONE and _allowed(state, role) for role in range(4)] for state in range(4)])
    return int((~legal[roles[:-1], roles[1:]]).sum())


def _settle_ends(chunks: DataFrame) -> DataFrame:
    """Add to each chunk the costs behind it (``after``), and whether it is the first or last.

    Each pass solves the chunks whose successor's costs changed. The last chunk's are known, so every
    pass settles at least one more from there; as a rule all agree after two or three.
    """
    order = Window.partitionBy("conv_id").orderBy("part")
    ending = F.array(*map(F.lit, ENDING))
    known = chunks.select(
        "*", F.lag("part").over(order).isNull().alias("is_first"), F.lead("part").over(order).isNull().alias("is_last"),
    ).withColumn("after", ending)
    alone = known.where("is_first and is_last")
    schema = f"{_CHUNK}, is_first boolean, is_last boolean, after array<int>, costs array<int>"

    def solve(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            if row["costs"] is None:
                row["costs"] = list(solve_chunk(row["codes"], tuple(row["after"]))[0])
            yield row

    pending = known.where("not (is_first and is_last)").withColumn("costs", F.lit(None).cast("array<int>"))
    while True:
        solved = _map_rows(pending, schema, solve).checkpoint()
        found = F.coalesce(F.lead("costs").over(order), ending)
        compared = solved.withColumn("found", found).checkpoint()
        if compared.where("found <> after").isEmpty():
            return alone.unionByName(solved.drop("costs"))
        pending = compared.select(
            *known.columns[:-1], F.col("found").alias("after"), F.when(F.col("found") == F.col("after"), F.col("costs")).alias("costs")
        )


_TRACED = f"{_CHUNK}, audits array<string>, spent array<long>, exits array<int>"


def _trace(rows: Iterator[dict]) -> Iterator[dict]:
    """The edits of each chunk for every state it may be entered in."""
    for row in rows:
        costs = solve_chunk(row["codes"], tuple(row.pop("after")))
        last, states = row.pop("is_last"), [NONE] if row.pop("is_first") else range(4)
        traced = [trace_chunk(row["codes"], costs, state, last) for state in states]
        yield row | dict(zip(("audits", "spent", "exits"), map(list, zip(*traced))))


_AUDIT = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
)


def _stitch(rows: Iterator[dict]) -> Iterator[dict]:
    """Join the chunks of each conversation: every one is entered in the state the last one ended in."""
    for conv_id, chunks in groupby(rows, itemgetter("conv_id")):
        state, cost, illegal, turns, least, before = NONE, 0, 0, 0, None, None
        faults, audits = np.zeros(4, np.int64), []
        for chunk in chunks:
            audits.append(chunk["audits"][state])
            cost += chunk["spent"][state]
            state = chunk["exits"][state]
            faults += np.bincount(np.frombuffer(chunk["codes"], np.uint8) & 3, minlength=4)
            illegal, turns = illegal + chunk["illegal"], turns + chunk["turns"]
            least = chunk["least_turn"] if least is None else least
            if before:
                illegal += _illegal(before["codes"][-1:] + chunk["codes"][:1])
                turns -= chunk["first_turn"] is not None and chunk["first_turn"] == before["last_turn"]
            before = chunk
        gaps = 0 if least is None else before["last_turn"] - least + 1 - turns
        yield {
            "conv_id": conv_id, "gaps": gaps, "blank": int(faults[BLANK]), "duplicate": int(faults[DUPLICATE]),
            "truncated": int(faults[TRUNCATED]), "illegal": illegal, "cost": cost, "audit": "".join(audits),
        }


_REPAIRED = "conv_id long, place long, turn long, role string, text string, edit string"


def _apply_edits(rows: Iterator[dict]) -> Iterator[dict]:
    """Apply the edits in each conversation's first row to its turns, which follow in order."""
    for conv_id, turns in groupby(rows, itemgetter("conv_id")):
        letters, state, place = iter(next(turns)["audit"]), NONE, 0
        turn = next(turns, None)
        for letter in letters:
            if letter != "D":
                state = FOLLOWS[state] if letter in "IR" else SYSTEM if turn["role"][0] == "s" else FOLLOWS[state]
                place += 1
                kept = {"turn": None, "text": ""} if letter == "I" else {"turn": turn["turn"], "text": turn["text"]}
                role = turn["role"] if letter == "K" else ROLES[state]
                yield {"conv_id": conv_id, "place": place, "role": role, "edit": letter} | kept
            if letter != "I":
                turn = next(turns, None)


def repair_conversations(spark: SparkSession, turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Find what is wrong with conversations and repair them with the cheapest edits.

    ``turns`` has conv_id, turn, role and text; other columns are not read. Turns are taken by ``turn``,
    nulls first, and by their stored order where that is equal. A null role or text counts as one space,
    and turns without a conv_id form one conversation.

    A turn is blank, a duplicate (role and text occurred earlier) or truncated (no final ``.``, ``!`` or
    ``?``); the first that applies counts. Edits are D (delete, cost 2), I (insert an empty user or
    assistant turn, 5), K (keep) and R (make it a user or assistant turn, 1); keeping a truncated turn
    costs 5 more, and blank and duplicate turns are always deleted. Among equally cheap edits the least
    in the alphabet count.

    Returns the audits (conv_id, gaps in the turn numbers, blank, duplicate, truncated, illegal neighbours,
    cost, audit: the edits in order) and the repaired turns (conv_id, place, turn, role, text, edit). The
    turns of a conversation lie in one partition, in order.
    """
    checkpoint_dir(spark)
    path = scratch_path(spark, f"turns-{uuid.uuid4().hex}")
    turns.select(
        "conv_id", F.col("turn").cast("long"), F.coalesce("role", F.lit(" ")).alias("role"),
        F.coalesce("text", F.lit(" ")).alias("text"), F.monotonically_increasing_id().alias("id"),
    ).write.parquet(path)
    rows = spark.read.parquet(path)
    ordered = _mark_turns(rows).repartitionByRange("conv_id", "turn", "id").sortWithinPartitions("conv_id", "turn", "id")
    chunks = _map_rows(ordered.select("conv_id", "turn", "code"), _CHUNK, _cut_chunks).checkpoint()
    traced = _map_rows(_settle_ends(chunks), _TRACED, _trace)
    together = traced.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    audits = _map_rows(together, _AUDIT, _stitch).checkpoint()
    first = F.lit(0).alias("kind")
    edits = audits.select("conv_id", first, "audit")
    mixed = edits.unionByName(rows.withColumn("kind", F.lit(1)), allowMissingColumns=True)
    streamed = mixed.repartition("conv_id").sortWithinPartitions("conv_id", "kind", "turn", "id")
    return audits, _map_rows(streamed.drop("kind", "id"), _REPAIRED, _apply_edits)


def digest_conversations(repaired: DataFrame) -> DataFrame:
    """(conv_id, repaired_sha256) of repaired turns, as ``role:text`` joined by line feeds.

    A digest reads its input in order, so each conversation streams through one task. Conversations
    without a turn have no row.
    """

    def run(rows: Iterator[dict]) -> Iterator[dict]:
        for conv_id, turns in groupby(rows, itemgetter("conv_id")):
            digest = hashlib.sha256()
            for number, turn in enumerate(turns):
                line = f"{turn['role']}:{turn['text']}"
                digest.update(("\n" * (number > 0) + line).encode("utf-8", "surrogatepass"))
            yield {"conv_id": conv_id, "repaired_sha256": digest.hexdigest()}

    return _map_rows(repaired, "conv_id long, repaired_sha256 string", run)


def summarise_repairs(spark: SparkSession, turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """What was wrong with each of ``conversations`` (conv_id), the edits and a digest of the result.

    Conversations of which ``turns`` has nothing get zeros, no edits and the digest of an empty text.
    """
    audits, repaired = repair_conversations(spark, turns)
    counts = [name for name in audits.columns if name not in ("conv_id", "audit")]
    return (
        _join_conversations(conversations.select("conv_id").distinct(), audits, digest_conversations(repaired))
        .na.fill(0, counts)
        .na.fill({"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()})
    )


def _join_conversations(left: DataFrame, *others: DataFrame) -> DataFrame:
    """Left joins on conv_id in which nulls are equal."""
    for other in others:
        match: Column = left["conv_id"].eqNullSafe(other["conv_id"])
        left = left.join(other, match, "left").drop(other["conv_id"])
    return left
