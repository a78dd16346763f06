"""Repaired conversations against all possible edits, on conversations made up for the tests."""

import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from logspark.llm import chats, queries

SCHEMA = "conv_id long, turn long, role string, text string, part string, split long"
PRICE = {"D": 4, "I": 3, "K": 0, "R": 3}


def made_up_turns() -> list[tuple]:
    rng = random.Random(4)
    rows = []
    for conv_id in [None, *range(60)]:
        for turn in range(rng.randint(1, 5)):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None])
            text = rng.choice(["Well.", "Why?", "and then", "No! ", "", " \n", None, f"Turn {turn}."])
            rows += [(conv_id, rng.choice([turn, turn, turn, None]), role, text, "mine", -1)] * rng.choice([1, 1, 1, 2])
    return rows


def cheapest(turns: list[tuple[str, str]]) -> tuple[int, str, list[tuple[str, str]]]:
    """The best of all edits: of every choice of kept or changed turns, with turns inserted where roles clash."""
    best = None
    for edits in itertools.product("DKRI", repeat=len(turns)):
        if "I" in edits:
            continue
        if any(e != "D" and fault in ("blank", "duplicate") for e, (_, _, fault) in zip(edits, turns)):
            continue
        changed = [i for i, e in enumerate(edits) if e == "R"]
        for roles in itertools.product(("user", "assistant"), repeat=len(changed)):
            named = dict(zip(changed, roles))
            left = [(i, named.get(i, turns[i][0])) for i, e in enumerate(edits) if e != "D"]
            # Insertions go between the turns that are left, at most two in each gap, among the deleted ones anywhere.
            for more in itertools.product(range(3), repeat=len(left) + 1):
                out, places = [], []
                for k, n in enumerate(more):
                    for _ in range(n):
                        last = out[-1][0][:1] if out else ""
                        out.append(("assistant" if last == "u" else "user", ""))
                        places.append(k)
                    if k < len(left):
                        out.append((left[k][1], turns[left[k][0]][1]))
                if not re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "-" for r, _ in out)):
                    continue
                cost = sum(PRICE[e] + 3 * (e != "D" and f == "truncated") for e, (_, _, f) in zip(edits, turns))
                # Deletions sort before insertions, so those come last in their gap.
                audit, k = "", 0
                for e in edits:
                    if e != "D":
                        audit += "I" * more[k]
                        k += 1
                    audit += e
                audit += "I" * more[k]
                best = min(best or (10**9,), (cost + 3 * sum(more), audit, out))
    return best


def faults(rows: list[tuple]) -> list[tuple[str, str, str | None]]:
    seen, found = set(), []
    for _, _, role, text, *_ in rows:
        role, text = role or "", text or ""
        end = text.rstrip(" \t\n\v\f\r")[-1:]
        fault = "blank" if not end else "duplicate" if (role, text) in seen else None if end in ".!?" else "truncated"
        seen.add((role, text))
        found.append((role, text, fault))
    return found


@pytest.mark.parametrize("stretch", [chats.STRETCH_TURNS, 2])
def test_repaired_conversations(spark, monkeypatch, stretch):
    monkeypatch.setattr(chats, "STRETCH_TURNS", stretch)
    digest = F.sha2(F.concat(F.length(F.coalesce("role", F.lit(""))).cast("string"), F.lit(":"),
                             F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))), 256)
    table = spark.createDataFrame(made_up_turns(), SCHEMA).repartition(5)
    rows = table.withColumn("digest", digest).collect()
    rows.sort(key=lambda r: (r.turn is not None, r.turn or 0, r.role or "", r.digest))
    messages = {}
    for r in sorted(chats.repair_conversations(table).collect(), key=lambda r: r.part):
        messages.setdefault(r.conv_id, []).extend(map(tuple, r.messages))
    found = {r.conv_id: r for r in queries.repaired_conversations(table).collect()}
    assert found.keys() == messages.keys() == {r.conv_id for r in rows}
    for conv_id, got in found.items():
        mine = [r for r in rows if r.conv_id == conv_id]
        turns, numbers = faults(mine), [r.turn for r in mine if r.turn is not None]
        assert [got.blank, got.duplicate, got.truncated] == [
            sum(f == x for _, _, f in turns) for x in ("blank", "duplicate", "truncated")]
        assert got.illegal == sum((a[:1] + b[:1]) not in ("su", "ua", "au") for (a, *_), (b, *_) in zip(turns, turns[1:]))
        assert got.gaps == (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0)
        if len(turns) <= 4:
            assert (got.cost, got.audit, messages[conv_id]) == cheapest(turns)


def test_no_conversations(spark):
    assert queries.repaired_conversations(spark.createDataFrame([], SCHEMA)).collect() == []
