"""Repair of conversation structure by weighted interval parsing.

A well-formed conversation is an optional system turn, then user and assistant turns in alternation,
ending with the assistant. Turns that aren't may be given another role, deleted, or have missing
turns inserted beside them, each at a price. The cheapest repair is found by a CYK parser: a grammar
in Chomsky normal form has one nonterminal for every two places of the role pattern, "whatever leads
from here to there", with rules (p, q) -> (p, m) (m, q). A chart cell holds, for a span of turns and
a nonterminal, the cheapest repair and its audit string. Cells of short spans are combined to those
of longer ones. As the places in the middle are all tried, every split of a span gives the same
cell, so one split is enough and the work grows with the turns, not with their cube.
"""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Places in the pattern of role initials: nothing yet, after system, after user, after assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
#: Where each initial leads from a place; all others are against the pattern.
MOVES = {
    (START, "s"): SYSTEM,
    (START, "u"): USER,
    (SYSTEM, "u"): USER,
    (USER, "a"): ASSISTANT,
    (ASSISTANT, "u"): USER,
}
#: Where a conversation may end: it is empty or its last turn is the assistant's.
ENDS = (START, ASSISTANT)
ROLES = {"u": "user", "a": "assistant"}
#: Adjacent role initials that need no repair.
LEGAL_PAIRS = ("su", "ua", "au")

#: Prices of the edits.
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3

SPACE = " \t\n\x0b\x0c\r"
SENTENCE_ENDS = (".", "!", "?")

Cells = dict[tuple[int, int], tuple[int, str]]


def cheapest(cells: Cells, places: tuple[int, int], found: tuple[int, str]) -> None:
    """Puts the repair ``found`` in its cell unless a cheaper one, or an equal one earlier in ASCII order, is there."""
    if places not in cells or found < cells[places]:
        cells[places] = found


def combine(left: Cells, right: Cells) -> Cells:
    """The cells of two adjacent spans taken as one."""
    cells: Cells = {}
    for (start, middle), (cost, audit) in left.items():
        for end in range(4):
            if (middle, end) in right:
                more, rest = right[middle, end]
                cheapest(cells, (start, end), (cost + more, audit + rest))
    return cells


def insertion_closure() -> Cells:
    """What any number of inserted turns leads to, none included."""
    once = {(place, place): (0, "") for place in range(4)}
    for (place, initial), end in MOVES.items():
        if initial in ROLES:
            cheapest(once, (place, end), (INSERT, "I"))
    closed = once
    while (longer := combine(closed, once)) != closed:
        closed = longer
    return closed


INSERTIONS = insertion_closure()


def turn_cells(code: str) -> Cells:
    """The cells of one turn: keep, rerole or delete it, with insertions on both sides.

    ``code`` is ``x`` for a turn that must go, else its role's initial, in upper case if the text is truncated.
    """
    cells = {(place, place): (DELETE, "D") for place in range(4)}
    if code != "x":
        more = TRUNCATED if code.isupper() else 0
        for (place, initial), end in MOVES.items():
            if initial == code.lower():
                cheapest(cells, (place, end), (more, "K"))
            if initial in ROLES:
                cheapest(cells, (place, end), (more + REROLE, "R"))
    return combine(combine(INSERTIONS, cells), INSERTIONS)


def span_cells(codes: str) -> Cells:
    """The cells of a span of turns. Short spans recur in many conversations and are remembered."""
    return short_span(codes) if len(codes) <= 16 else combine(span_cells(codes[: len(codes) // 2]), span_cells(codes[len(codes) // 2 :]))


@lru_cache(100_000)
def short_span(codes: str) -> Cells:
    return turn_cells(codes) if len(codes) == 1 else combine(span_cells(codes[: len(codes) // 2]), span_cells(codes[len(codes) // 2 :]))


def cheapest_repair(codes: str) -> tuple[int, str]:
    """The cost and the edits' initials of the cheapest repair of a conversation."""
    cells = span_cells(codes) if codes else INSERTIONS
    return min(cells[START, end] for end in ENDS if (START, end) in cells)


def turn_faults(turns: list[tuple[str, str]]) -> list[str]:
    """Each turn's first fault: ``blank``, ``duplicate`` of an earlier role and text, ``truncated`` or none."""
    faults, seen = [], set()
    for turn in turns:
        text = turn[1].rstrip(SPACE)
        if not text:
            faults.append("blank")
        elif turn in seen:
            faults.append("duplicate")
        else:
            faults.append("" if text.endswith(SENTENCE_ENDS) else "truncated")
        seen.add(turn)
    return faults


def turn_code(role: str, fault: str) -> str:
    if fault in ("blank", "duplicate"):
        return "x"
    code = role[:1] if role[:1] in ("s", "u", "a") else "o"
    return code.upper() if fault else code


def apply_edits(turns: list[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """The turns after the edits that ``audit`` names. New roles follow from the place in the pattern."""
    repaired, place, rest = [], START, iter(turns)
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(rest)
        if edit == "D":
            continue
        if edit != "K":
            role = ROLES["a" if place == USER else "u"]
        place = MOVES[place, role[0]]
        repaired.append((role, text))
    return repaired


COUNTS = ("blank", "duplicate", "truncated", "illegal", "cost")
REPAIR_COLUMNS = f"{', '.join(f'{name} long' for name in COUNTS)}, audit string, repaired array<struct<role:string,text:string>>"
REPAIR = pa.struct([*((name, pa.int64()) for name in COUNTS), ("audit", pa.string()), ("repaired", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))])


def repair(rows: pa.Array) -> pa.Array:
    """The repair of each conversation, given as an array of turns."""
    out = []
    for row in rows:  # one conversation at a time in Python's memory
        turns = [(t["role"], t["text"]) for t in row.as_py()]
        faults = turn_faults(turns)
        cost, audit = cheapest_repair("".join(turn_code(role, fault) for (role, _), fault in zip(turns, faults, strict=True)))
        initials = [role[:1] for role, _ in turns]
        out.append({fault: faults.count(fault) for fault in ("blank", "duplicate", "truncated")} | {
            "illegal": sum(a + b not in LEGAL_PAIRS for a, b in zip(initials, initials[1:])),
            "cost": cost,
            "audit": audit,
            "repaired": [{"role": role, "text": text} for role, text in apply_edits(turns, audit)],
        })
    return pa.array(out, REPAIR)


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit, repaired``.

    Turns are in order of ``turn`` (NULL first), then role and text. ``gaps`` counts the turn numbers
    missing between the least and the greatest; ``blank``, ``duplicate`` and ``truncated`` the turns
    with that as their first fault; ``illegal`` the adjacent roles against the pattern. ``audit`` has
    one letter for each edit in order (Delete, Insert, Keep, Rerole); of equally cheap repairs it is the
    first in ASCII order. ``repaired`` is the array of turns after the repair. NULL roles and texts are
    empty. Rows without conversation id form one conversation; an empty table gives no rows. A
    conversation must fit into a task's memory. Other columns are not read.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = conversations.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(turn)).alias("turns"), (F.max("turn") - F.min("turn") + 1).cast("long").alias("span")
    )
    numbers = F.size(F.array_distinct(F.filter("turns.turn", lambda number: number.isNotNull())))
    gaps = F.coalesce(F.col("span") - numbers, F.lit(0)).cast("long")
    return grouped.select("conv_id", gaps.alias("gaps"), F.arrow_udf(repair, REPAIR_COLUMNS)("turns").alias("r")).select("conv_id", "gaps", "r.*")


def repaired_digest() -> Column:
    """SHA-256 of the ``repaired`` turns as lines of ``role:text``, in lower-case hex digits."""
    lines = F.transform("repaired", lambda turn: F.concat(turn["role"], F.lit(":"), turn["text"]))
    return F.sha2(F.array_join(lines, "\n").cast("binary"), 256)
