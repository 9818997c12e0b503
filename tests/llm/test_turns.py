"""Conversation repair against a search over all edits."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from hornero.llm import turns as T

SOUND = re.compile(r"(s?(ua)+)?")


def plain_audit(rows: list[tuple]) -> dict:
    """Try every edit of ``rows`` (role, text), cheapest first."""
    codes, seen = [], set()
    faults = {"blank": 0, "duplicate": 0, "truncated": 0}
    for role, text in rows:
        body = re.sub(r"[\x20\x09-\x0D]+$", "", text)
        fault = "blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else ""
        seen.add((role, text))
        codes.append(fault)
        if fault:
            faults[fault] += 1
    # (cost, audit, lines) of every way to reach a string of roles, the best for each.
    best = {"": (0, "", ())}

    def insert(options):
        for _ in range(3):
            for roles, (cost, audit, lines) in list(options.items()):
                for role in ("user", "assistant"):
                    option = (cost + 5, audit + "I", (*lines, f"{role}:"))
                    key = roles + role[0]
                    if prefix_fits(key) and (key not in options or option < options[key]):
                        options[key] = option
        return options

    def prefix_fits(roles):
        return any(SOUND.fullmatch(roles + rest) for rest in ("", "a", "ua"))

    for (role, text), fault in zip(rows, codes):
        best, before = {}, insert(best)
        for roles, (cost, audit, lines) in before.items():
            options = [(roles, cost + 2, "D", ())]
            if fault not in ("blank", "duplicate"):
                extra = 5 * (fault == "truncated")
                options.append((roles + role[:1], cost + extra, "K", (f"{role}:{text}",)))
                options += [(roles + r[0], cost + extra + 1, "R", (f"{r}:{text}",)) for r in ("user", "assistant")]
            for key, total, letter, line in options:
                option = (total, audit + letter, (*lines, *line))
                if prefix_fits(key) and (key not in best or option < best[key]):
                    best[key] = option
    cost, audit, lines = min(option for roles, option in insert(best).items() if SOUND.fullmatch(roles))
    initials = [role[:1] for role, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    digest = hashlib.sha256("\n".join(lines).encode()).hexdigest()
    return faults | {"illegal": illegal, "cost": cost, "audit": audit, "repaired_sha256": digest}


def made_up_turns(seed: int, conversations: int, most: int) -> list[tuple]:
    """Made-up chat turns for the test, with every fault."""
    rng, rows = random.Random(seed), []
    for conv_id in range(conversations):
        for turn in range(rng.randint(1, most)):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool"])
            text = rng.choice(["Yes.", "No!", "Why", "", " \n", f"Text {turn}.", f"More {turn}", "Ünd so?\t"])
            rows.append((conv_id, turn + turn // 3, role, text))
    return rows


def compare(spark, rows: list[tuple], partitions: int = 8) -> None:
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").coalesce(1)
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        found = {row.conv_id: row.asDict() for row in T.summarise_repairs(spark, turns, turns).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 8)
    grouped: dict = {}
    for conv_id, turn, role, text in rows:
        grouped.setdefault(conv_id, []).append((turn, role or " ", " " if text is None else text))
    assert found.keys() == grouped.keys()
    for conv_id, group in grouped.items():
        group.sort(key=lambda row: (row[0] is not None, row[0] or 0))
        numbers = [turn for turn, _, _ in group if turn is not None]
        gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
        expected = plain_audit([row[1:] for row in group]) | {"conv_id": conv_id, "gaps": gaps}
        assert found[conv_id] == expected, group


def test_equals_a_search_over_all_edits(spark):
    compare(spark, made_up_turns(1, 400, 9))


def test_one_long_conversation_is_solved_in_chunks(spark):
    rows = made_up_turns(2, 3, 120)
    rows = [(0, turn + 1000 * conv_id, role, text) for conv_id, turn, role, text in rows]
    compare(spark, rows + [(7, 0, "user", "Alone.")], partitions=30)


def test_speculative_costs_are_put_right():
    # From any costs behind it, a long sound stretch leads to the same costs up to a constant.
    codes = bytes([T.USER * 4, T.ASSISTANT * 4] * 10)
    assert len({T.solve_chunk(codes, after)[0] for after in (T.ENDING, (5, 0, 9, 2), (0, 0, 0, 0))}) == 1


def test_odd_rows(spark):
    # Made-up turns with nulls in every column, repeats and white space.
    rows = [
        (1, None, "user", "First."), (1, None, None, "What?"), (1, 0, "user", None), (1, 0, "assistant", "Yes."),
        (1, 0, "assistant", "Yes."), (2, 5, None, None), (3, 1, "user", "x" * 200_000), (3, 2, "assistant", "So."),
        (None, 1, "system", "Be kind."), (None, 3, "", "Well."),
    ]
    compare(spark, rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    extra = turns.select("*", F.lit(1).alias("id"), F.lit(2).alias("code"), F.lit(3).alias("kind"))
    assert T.summarise_repairs(spark, extra.where("conv_id = 2"), turns).count() == 4
    assert T.summarise_repairs(spark, extra.where("conv_id < 0"), extra.where("conv_id < 0")).count() == 0


def test_repaired_turns_alternate(spark, small):
    from hornero.llm.tables import read_table

    _, repaired = T.repair_conversations(spark, read_table(spark, small, "conversations"))
    roles = repaired.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("place", "role"))).alias("turns"))
    for row in roles.collect():
        assert SOUND.fullmatch("".join(turn.role[0] for turn in row.turns))
        assert [turn.place for turn in row.turns] == list(range(1, len(row.turns) + 1))
