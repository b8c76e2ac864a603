"""Cheapest repairs of conversations against all possible edits. All chat turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product

import pytest

from mimeaccord.llm import conversation_repair as repair

SCHEMA = "conv_id long, turn long, role string, text string, copy int, fault string"
LEGAL = re.compile(r"(s?(ua)+)?")
TEXTS = ["Hello there.", "And then?", "Cut off in the mid", "  ", "", "Done! \n", "Fine."]


def ordered(turns):
    return sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1] or "", t[2] or ""))


def faults(turns):
    found, seen = [], set()
    for _, role, text in turns:
        last = re.findall(r"[^\x20\x09-\x0D]", text or "")
        found.append("blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last[-1] not in ".!?" else None)
        seen.add((role, text))
    return found


def cheapest(turns):
    """``(cost, audit, lines)`` by trying every edit of every turn, with up to two insertions."""
    best = None
    inserts = [[]] + [[i] for i in range(len(turns) + 1)] + [[i, k] for i in range(len(turns) + 1) for k in range(i, len(turns) + 1)]
    for letters in product("KDua", repeat=len(turns)):
        for places in inserts:
            for roles in product("ua", repeat=len(places)):
                cost, audit, lines, added = 0, "", [], list(zip(places, roles))
                for i, (letter, fault) in enumerate([*zip(letters, faults(turns)), (None, None)]):
                    for place, role in added:
                        if place == i:
                            cost, audit = cost + 5, audit + "I"
                            lines.append(({"u": "user", "a": "assistant"}[role], ""))
                    if letter is None:
                        break
                    if letter == "D":
                        cost, audit = cost + 2, audit + "D"
                        continue
                    if fault in ("blank", "duplicate"):
                        break
                    cost += (letter != "K") + 5 * (fault == "truncated")
                    audit += "K" if letter == "K" else "R"
                    lines.append((turns[i][1] if letter == "K" else {"u": "user", "a": "assistant"}[letter], turns[i][2]))
                else:
                    continue
                if letter is None and LEGAL.fullmatch("".join(role[:1] or "?" for role, _ in lines)) and (best is None or (cost, audit) < best[:2]):
                    best = cost, audit, lines
    return best


def random_turns(rng, most):
    roles = ["user", "assistant", "user", "assistant", "system", "tool", ""]
    return [(rng.choice([None, *range(6)]), rng.choice(roles), rng.choice(TEXTS)) for _ in range(rng.randint(0, most))]


def test_repairs_are_the_cheapest_and_first_of_all(spark):
    rng = random.Random(12)
    talks = {i: ordered(random_turns(rng, 4)) for i in range(150)}
    rows = [(i, *turn, 1, "x") for i, turns in talks.items() for turn in turns]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, SCHEMA)
    ids = spark.createDataFrame([(i,) for i in talks], "conv_id long")
    found = {r["conv_id"]: r for r in repair.reports(table, ids).collect()}
    assert len(found) == 150
    for i, turns in talks.items():
        cost, audit, lines = cheapest(turns)
        kinds, numbers = faults(turns), {t for t, *_ in turns if t is not None}
        initials = [role[:1] for _, role, _ in turns]
        row = found[i]
        assert (row["cost"], row["audit"]) == (cost, audit), turns
        assert row["repaired_sha256"] == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in lines).encode()).hexdigest()
        assert [row[k] for k in ("blank", "duplicate", "truncated")] == [kinds.count(k) for k in ("blank", "duplicate", "truncated")]
        assert row["illegal"] == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        assert row["gaps"] == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)


@pytest.mark.parametrize("modulus", [repair.Audits.MODULUS, 3])
def test_audits_compare_like_strings(monkeypatch, modulus):
    """Also where most hashes collide."""
    monkeypatch.setattr(repair.Audits, "MODULUS", modulus)
    rng, audits = random.Random(4), repair.Audits()
    nodes = [0]
    for _ in range(600):
        nodes.append(audits.add(rng.choice(nodes[-40:]), rng.choice("DK")))
    for _ in range(4000):
        a, b = rng.choice(nodes), rng.choice(nodes)
        assert audits.less(a, b) == (audits.spelled(a) < audits.spelled(b))


def test_long_conversations_are_repaired_in_little_memory(monkeypatch):
    """Edits given out early are those of the whole; open turns stay few."""
    rng = random.Random(8)
    turns = [repair.Turn(i, "user" if i % 2 == 0 else "assistant", "Yes.") for i in range(6000)]
    turns = [t._replace(role="user") if rng.random() < 0.1 else t._replace(text="") if rng.random() < 0.1 else t for t in turns]

    def edits(many):
        monkeypatch.setattr(repair, "MANY_NODES", many)
        made, given, most = repair.Repair(), [], 0
        for turn in turns:
            given += made.add(turn)
            most = max(most, len(made._open))
        return [*given, *made.finish()], most

    whole, all_open = edits(10**9)
    early, few_open = edits(200)
    assert early == whole and all_open == 6000 and few_open < 1000


def test_odd_rows_have_a_defined_result(spark):
    rows = [(None, None, None, None, 1, "x"), (None, 1, "user", "Hi.", 1, "x"), (None, 2, "assistant", "Hi.", 1, "x"), (1, None, "user", "Hi.", 1, "x"), (1, None, "user", "Hi.", 1, "x")]
    table = spark.createDataFrame(rows, SCHEMA)
    found = {r["conv_id"]: (r["audit"], r["cost"], r["duplicate"]) for r in repair.reports(table).collect()}
    assert found == {None: ("DKK", 2, 0), 1: ("DD", 4, 1)}
    kept = repair.edited(table).where("edit != 'D'").select("role", "text").collect()
    assert [tuple(r) for r in kept] == [("user", "Hi."), ("assistant", "Hi.")]
    assert repair.reports(table.limit(0)).count() == 0 and repair.reports(table.limit(0), table).count() == 2


@pytest.fixture()
def many_talks(spark):
    """More conversations than a batch of rows holds, all in one partition."""
    ids = spark.range(repair.ROWS + 10).withColumnRenamed("id", "conv_id").coalesce(1)
    turns = ids.selectExpr("conv_id", "explode(array(1L, 2L)) AS turn")
    return turns.selectExpr("conv_id", "turn", "if(turn = 1, 'user', 'assistant') AS role", "concat('Line ', turn, '.') AS text")


def test_every_conversation_is_reported_with_all_its_turns(many_talks):
    found = repair.reports(many_talks).groupBy("audit", "cost").count().collect()
    assert [tuple(r) for r in found] == [("KK", 0, repair.ROWS + 10)]


def test_every_turn_has_its_edit(many_talks):
    assert many_talks.exceptAll(repair.edited(many_talks).select("conv_id", "turn", "role", "text")).count() == 0
