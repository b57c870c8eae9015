"""Conversation repair against an enumeration of all edits. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from sparkpatterns.llm.conversation_repair import cheapest_edits, repair_conversations

BLANKS = " \t\n\r\x0b\x0c"


def faults(rows):
    seen, found = set(), []
    for role, text in rows:
        if not text.strip(BLANKS):
            found.append("blank")
        elif (role, text) in seen:
            found.append("duplicate")
        else:
            found.append(None if text.strip(BLANKS)[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return found


def all_repairs(rows, found):
    """Every (cost, audit, repaired rows) with at most two insertions in one place."""
    open_ends = [(0, "", ())]
    for k in range(len(rows) + 1):
        for _ in range(2):
            open_ends += [(c + 3, a + "I", (*out, (r, ""))) for c, a, out in open_ends for r in ("user", "assistant") if fits((*out, (r, "")))]
            open_ends = list(dict.fromkeys(open_ends))
        if k == len(rows):
            return [e for e in open_ends if re.fullmatch("(s?(ua)+)?", initials(e[2]))]
        role, text = rows[k]
        more = 3 if found[k] == "truncated" else 0
        after = [(c + 4, a + "D", out) for c, a, out in open_ends]
        if found[k] not in ("blank", "duplicate"):
            after += [(c + more, a + "K", (*out, (role, text))) for c, a, out in open_ends if fits((*out, (role, text)))]
            after += [(c + 3 + more, a + "R", (*out, (r, text))) for c, a, out in open_ends for r in ("user", "assistant") if fits((*out, (r, text)))]
        open_ends = after


def initials(out):
    return "".join(role[:1] or "-" for role, _ in out)


def fits(out):
    return re.fullmatch("s?(ua)*u?", initials(out))


def conversations(seed: int):
    pick = random.Random(seed)
    roles = ["user", "user", "assistant", "assistant", "system", "tool", ""]
    texts = ["Fine.", "Really?", "cut off", "", " \n", "Yes! ", "It ends\x0b", "ok."]
    return {k: [(pick.choice(roles), pick.choice(texts)) for _ in range(pick.randrange(1, 5))] for k in range(60)}


def test_repairs_are_the_cheapest_and_alphabetically_first(spark):
    given = conversations(1)
    rows = [(k, turn * 2, role, text, "x") for k, turns in given.items() for turn, (role, text) in enumerate(turns)]
    random.Random(2).shuffle(rows)
    got = {r.conv_id: r for r in repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string")).collect()}
    assert set(got) == set(given)
    for k, turns in given.items():
        found = faults(turns)
        cost, audit, out = min(all_repairs(turns, found), key=lambda e: e[:2])
        digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()
        assert tuple(got[k])[1:] == (
            len(turns) - 1, *(found.count(f) for f in ("blank", "duplicate", "truncated")),
            sum((a[:1] + b[:1]) not in ("su", "ua", "au") for (a, _), (b, _) in zip(turns, turns[1:])), cost, audit, digest,
        )


def test_nulls_repeated_rows_and_an_empty_table(spark):
    schema = "conv_id long, turn long, role string, text string"
    rows = [(1, None, None, "Hi."), (1, 4, "user", "Hi."), (1, 4, "user", "Hi."), (2, None, "user", None), (None, 1, "user", "So."), (None, 2, "assistant", "So.")]
    got = {r.conv_id: tuple(r)[1:8] for r in repair_conversations(spark.createDataFrame(rows, schema)).collect()}
    assert got[1] == (0, 0, 1, 0, 2, 10, "RRD")
    assert got[2] == (0, 1, 0, 0, 0, 4, "D")
    assert got[None] == (0, 0, 0, 0, 0, 0, "KK")
    assert repair_conversations(spark.createDataFrame([], schema)).count() == 0


@pytest.mark.parametrize("seed", [4, 5])
def test_long_runs_cost_what_their_turns_cost_one_by_one(seed):
    pick = random.Random(seed)
    kinds = [("u", False, False), ("a", True, False), ("", False, True), ("s", False, False), ("t", True, False)]
    runs = [(kind, pick.choice([1, 2, 7, 1000])) for kind in pick.choices(kinds, k=12)]
    runs = [r for k, r in enumerate(runs) if not k or r[0] != runs[k - 1][0]]
    single = [(kind, 1) for kind, n in runs for _ in range(n)]
    assert cheapest_edits(runs) == cheapest_edits(single)


def test_a_conversation_with_very_many_turns(spark):
    turns = spark.range(200_000).selectExpr("7L as conv_id", "id as turn", "'user' as role", "concat('Number ', id, '.') as text")
    (row,) = repair_conversations(turns).collect()
    # every second turn becomes the assistant's
    assert row.cost == 3 * 100_000 and len(row.audit) == 200_000 and row.gaps == 0
