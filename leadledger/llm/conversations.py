"""Repair of the turn structure of conversations by the cheapest edits.

A conversation should be a system turn, if any, and then pairs of a user and an
assistant turn.  Iterative-deepening A* finds the edits: a depth-first search in
the ASCII order of their initials, under a cost bound that grows until a path is
accepted, with a table of states that failed.  The first accepted path is the
answer, as no cheaper one exists and none of equal cost comes before it.

Spark sorts the turns of each conversation, and they are repaired as they stream
by.  A long conversation is searched in blocks: each way in which a block can end
keeps its best edits and the digest of the text so far, so memory doesn't grow with
the text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Costs: another role for a turn, a turn less, an empty turn more, a truncated turn that stays.
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
#: Turns that are searched at once.
BLOCK = 32
#: The state is the role initial of the last turn that stays; which initials may follow it, and which states may end.
FOLLOW = {"": "su", "s": "u", "u": "a", "a": "u"}
ENDS = ("", "a")
ROLES = {"u": "user", "a": "assistant"}
WHITE = " \t\n\v\f\r"


def next_role(state: str) -> str:
    """The initial that a new or reroled turn takes: the one of user and assistant that may follow."""
    return "a" if state == "u" else "u"


@lru_cache(maxsize=1 << 16)
def cheapest_edits(turns: str, state: str, end: str | None) -> tuple[int, str] | None:
    """The least cost of edits that lead from `state` over all `turns` to the state `end`, and their initials, the
    ASCII-least of that cost.  None where no edits do.

    `turns` has two characters for each turn: its role initial and its fault, b(lank), d(uplicate), t(runcated) or
    '-'.  With `end` None the conversation ends here, and turns may also be inserted after the last one."""
    size = len(turns) // 2

    def options(i: int, state: str) -> Iterator[tuple[str, int, int, str]]:
        """The edits at turn i in ASCII order: initial, cost, next turn, next state."""
        if i < size:
            yield "D", DELETE, i + 1, state
        if i < size or end is None:
            yield "I", INSERT, i, next_role(state)
        if i < size and turns[2 * i + 1] in "t-":
            kept = TRUNCATED if turns[2 * i + 1] == "t" else 0
            if turns[2 * i] in FOLLOW[state]:
                yield "K", kept, i + 1, turns[2 * i]
            yield "R", kept + REROLE, i + 1, next_role(state)

    # The least that the turns from i on can cost, whatever the roles around them: at the start, and after a first turn.
    least = {first: [0] * (size + 1) for first in (True, False)}
    for i in reversed(range(size)):
        for first, costs in least.items():
            kept = {"b": DELETE, "d": DELETE, "t": TRUNCATED, "-": 0}[turns[2 * i + 1]]
            misplaced = turns[2 * i] not in ("sua" if first else "ua")
            costs[i] = costs[i + 1] + min(DELETE, kept + REROLE * misplaced)

    failed: dict[tuple[int, str], int] = {}
    beyond = 0

    def search(i: int, state: str, left: int) -> str | None:
        """The first accepted edits from here that cost no more than `left`."""
        nonlocal beyond
        if end is not None and (end == "" and state != "" or end == "s" and state not in ("", "s")):
            return None  # no way back
        over = least[state == ""][i] - left
        if over > 0:
            beyond = min(beyond, over)
            return None
        if i == size and (state in ENDS if end is None else state == end):
            return ""
        if failed.get((i, state), -1) >= left:
            return None
        for initial, cost, after, follows in options(i, state):
            rest = search(after, follows, left - cost)
            if rest is not None:
                return initial + rest
        failed[i, state] = left
        return None

    bound = least[state == ""][0]
    while True:
        failed.clear()
        beyond = most = DELETE * size + 2 * INSERT + 1
        edits = search(0, state, bound)
        if edits is not None:
            return bound, edits
        if beyond == most or bound >= most:
            return None
        bound += beyond


class Repair:
    """One conversation's repair, block by block."""

    def __init__(self):
        # For each state: cost, place in the ASCII order of all edits so far, the edits as a chain, digest, whether empty.
        self.paths = {"": (0, 0, None, hashlib.sha256(), True)}
        self.block: list[tuple[str, str, str]] = []

    def add(self, role: str, text: str, fault: str) -> None:
        if len(self.block) == BLOCK:
            self.close(("", "s", "u", "a"))
        self.block.append((role, text, fault))

    def close(self, ends: tuple) -> None:
        """Extend the paths over the block to each of the states `ends`."""
        turns = "".join((role[:1] or " ") + fault for role, _, fault in self.block)
        best = {}
        for end in ends:
            for state, (cost, place, *_) in self.paths.items():
                found = cheapest_edits(turns, state, end)
                if found is not None:
                    best[end] = min(best.get(end, (float("inf"),)), (cost + found[0], place, found[1], state))
        order = sorted(best, key=lambda end: best[end][1:])
        self.paths = {end: self.extended(order.index(end), *best[end]) for end in best}
        self.block = []

    def extended(self, place: int, cost: int, _: int, edits: str, state: str) -> tuple:
        """The path to `state` with the block's edits applied."""
        *_, chain, digest, empty = self.paths[state]
        digest, turns = digest.copy(), iter(self.block)
        for edit in edits:
            role, text = (ROLES[next_role(state)], "") if edit == "I" else next(turns)[:2]
            if edit == "D":
                continue
            if edit == "R":
                role = ROLES[next_role(state)]
            digest.update(f"{'' if empty else '\n'}{role}:{text}".encode())
            state, empty = role[0], False
        return cost, place, (chain, edits), digest, empty

    def result(self) -> tuple[int, str, str]:
        """Cost, edits and digest of the whole conversation."""
        self.close((None,))
        cost, _, chain, digest, _ = self.paths[None]
        edits = []
        while chain:
            chain, part = chain
            edits.append(part)
        return cost, "".join(reversed(edits)), digest.hexdigest()


def find_faults(turns: DataFrame) -> DataFrame:
    """`turns` (conv_id, turn, role, text) with the first fault of each: 'b' blank, 'd' said before in the same role,
    't' without an end mark, or '-'."""
    again = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    said = F.rtrim("text", F.lit(WHITE))
    fault = (F.when(said == "", "b").when(F.row_number().over(again) > 1, "d")
             .when(~F.substring(said, -1, 1).isin(".", "!", "?"), "t").otherwise("-"))
    return turns.select("conv_id", "turn", "role", "text", fault.alias("fault"))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row for each conversation of `turns` (conv_id, turn, role, text): its faults, and the cheapest edits that
    give it the right structure.

    Turns are taken by number, null first, and equal numbers by role and text; a null role or text counts as one blank.
    gaps: turn numbers missing between the least and the greatest.  blank, duplicate, truncated: turns by their first
    fault.  illegal: neighbours whose roles may not follow each other.  cost and audit: the edits' cost and initials, K(eep),
    R(erole), D(elete) and I(nsert).  repaired_sha256: digest of the repaired lines `role:text`.  Blank and repeated turns
    are always deleted.  Other columns are left out.

    A conversation is read by one task from end to end, as its digest asks, but never held in memory."""
    filled = turns.select("conv_id", "turn", *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, open_, done = None, None, []
        counts = first = turn = initial = numbers = None

        def finished() -> tuple:
            cost, audit, digest = open_.result()
            gaps = 0 if first is None else turn - first + 1 - numbers
            return conv, gaps, counts["b"], counts["d"], counts["t"], counts["illegal"], cost, audit, digest

        def rows() -> pa.RecordBatch:
            columns = list(zip(*done)) or [[]] * len(kinds)
            return pa.RecordBatch.from_arrays([pa.array(c, k.type) for c, k in zip(columns, kinds)], schema=kinds)

        for batch in batches:
            kinds = pa.schema([("conv_id", batch.schema.field("conv_id").type), *((n, pa.int64()) for n in names),
                               ("audit", pa.string()), ("repaired_sha256", pa.string())])
            for row in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "role", "text", "fault"))):
                if open_ is None or row[0] != conv:
                    if open_ is not None:
                        done.append(finished())
                    conv, open_, counts = row[0], Repair(), dict.fromkeys(["b", "d", "t", "-", "illegal"], 0)
                    first, turn, initial, numbers = None, None, None, 0
                _, number, role, text, fault = row
                if number is not None and number != turn:
                    first, turn, numbers = number if first is None else first, number, numbers + 1
                counts[fault] += 1
                counts["illegal"] += initial is not None and initial + role[:1] not in ("su", "ua", "au")
                initial = role[:1]
                open_.add(role, text, fault)
            yield rows()
            done.clear()
        if open_ is not None:
            done.append(finished())
            yield rows()

    ordered = find_faults(filled).repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text", F.col("fault") == "d")
    kind = turns.schema["conv_id"].dataType.simpleString()
    return ordered.mapInArrow(repair, f"conv_id {kind}, {', '.join(n + ' long' for n in names)}, audit string, repaired_sha256 string")
