"""Conversation repair against a search through every sequence of edits.  All turns are made up for the tests."""

import hashlib
import heapq
import itertools
import re

import pytest

from leadledger.llm import conversations

INITIALS, WHITE = {"u": "user", "a": "assistant"}, " \t\n\v\f\r"


def faults(turns):
    """The first fault of each (role, text)."""
    found = []
    for k, (role, text) in enumerate(turns):
        end = text.rstrip(WHITE)[-1:]
        found.append("b" if not end else "d" if (role, text) in turns[:k] else "-" if end in ".!?" else "t")
    return found


def cheapest(turns):
    """(cost, edits, repaired turns): the first in order of cost and edits among all that give the right structure."""
    marks, queue, tick = faults(turns), [], itertools.count()
    heapq.heappush(queue, (0, "", next(tick), 0, ()))
    while True:
        cost, edits, _, i, kept = heapq.heappop(queue)
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "-" for r, _ in kept)):
            return cost, edits, kept
        steps = [(3, "I", i, kept + ((role, ""),)) for role in INITIALS.values()]
        if i < len(turns):
            extra = 3 * (marks[i] == "t")
            steps.append((4, "D", i + 1, kept))
            if marks[i] in "t-":
                steps.append((extra, "K", i + 1, kept + (turns[i],)))
                steps += [(3 + extra, "R", i + 1, kept + ((role, turns[i][1]),)) for role in INITIALS.values()]
        for more, letter, after, result in steps:
            # Roles that can't become right any more are left out, which keeps the search small.
            if re.fullmatch("s?(ua)*u?", "".join(r[:1] or "-" for r, _ in result)):
                heapq.heappush(queue, (cost + more, edits + letter, next(tick), after, result))


CASES = [
    [], [("system", "Be brief."), ("user", "Hi!"), ("assistant", "Hello.")], [("system", "Be brief.")], [("user", "Why?")],
    [("assistant", "Hello."), ("user", "Hi.")], [("user", ""), ("assistant", " \n")], [("user", "Hi."), ("user", "Hi."), ("assistant", "Yes.")],
    [("user", "cut off"), ("assistant", "also cut")], [("tool", "Result."), ("user", "So?"), ("assistant", "So.")],
    [(" ", " "), ("", "No role."), ("assistant", "Fine. "), ("system", "Late.")],
    [("user", "One."), ("user", "Two."), ("user", "Three."), ("assistant", "cut")],
    [("assistant", "A."), ("assistant", "B."), ("system", "C."), ("user", "D."), ("user", "E")],
    [("user", "A"), ("assistant", "B"), ("user", "C"), ("assistant", "D"), ("user", "E.")],
]


@pytest.mark.parametrize("block", [1, 2, 32])
def test_first_of_the_cheapest_edits(spark, monkeypatch, block):
    monkeypatch.setattr(conversations, "BLOCK", block)
    texts = ["Yes.", "No!", "", "cut", "Yes.", "Well?"]
    mixed = [[(role, texts[(k * 7 + j * 3 + k // 5) % 6] + "." * (j == 3)) for j, role in enumerate(roles)]
             for k, roles in enumerate(itertools.product(["system", "user", "assistant"], repeat=4))]
    cases = CASES + mixed
    rows = [(c, t, role, text, 0) for c, turns in enumerate(cases) for t, (role, text) in enumerate(turns)]
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, cost int").repartition(4)
    found = {r.conv_id: r for r in conversations.repair_conversations(frame).collect()}
    assert set(found) == {c for c, turns in enumerate(cases) if turns}
    for c, row in found.items():
        cost, edits, kept = cheapest(cases[c])
        digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in kept).encode()).hexdigest()
        assert (row.cost, row.audit, row.repaired_sha256) == (cost, edits, digest), cases[c]
        marks = faults(cases[c])
        assert (row.blank, row.duplicate, row.truncated) == tuple(marks.count(m) for m in "bdt")
        roles = [r[:1] for r, _ in cases[c]]
        assert row.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
        assert row.gaps == 0


def test_odd_numbers_and_nulls(spark):
    rows = [(1, None, "user", "First."), (1, 7, "assistant", "Last."), (1, 3, None, "Middle."), (1, 3, "user", None), (1, 7, "assistant", "Last."),
            (2, None, "assistant", "cut"), (2, None, "assistant", "cut")]
    frame = spark.createDataFrame(rows, "conv_id int, turn long, role string, text string")
    one, two = conversations.repair_conversations(frame).orderBy("conv_id").collect()
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.audit, one.cost) == (3, 1, 1, 0, "KDDKD", 12)
    assert (two.gaps, two.duplicate, two.truncated, two.audit) == (0, 1, 1, "DD")


def test_a_long_conversation_in_blocks(spark, monkeypatch):
    rows = [(1, t, "user" if t % 2 == 0 else "assistant", f"Turn {t}" + "." * (t % 9 > 0)) for t in range(2000) if t % 13]
    frame = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")
    result = []
    for block in (32, 7):
        monkeypatch.setattr(conversations, "BLOCK", block)
        result.append(conversations.repair_conversations(frame).first())
    assert result[0] == result[1] and result[0].gaps == 153


def test_no_conversations(spark):
    assert conversations.repair_conversations(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).count() == 0
