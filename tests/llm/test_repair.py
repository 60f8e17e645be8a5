"""Conversation repair against a search through all edits. All turns are made up, the damaged ones on purpose."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

from floorline.llm import repair

PATTERN = re.compile(r"(s?(ua)+)?")


def slow_repair(codes: str) -> tuple[int, str]:
    """The cheapest edits by trying them in order of price, then of their initials."""
    queue = [(0, "", 0, "")]
    while queue:
        cost, audit, done, initials = heapq.heappop(queue)
        if done == len(codes) and PATTERN.fullmatch(initials):
            return cost, audit
        if len(initials) < 2 * len(codes) + 2:
            for new in "ua":
                if PATTERN.match(initials + new + "a").end() >= len(initials):
                    heapq.heappush(queue, (cost + 3, audit + "I", done, initials + new))
        if done < len(codes):
            code = codes[done]
            heapq.heappush(queue, (cost + 4, audit + "D", done + 1, initials))
            if code != "x":
                more = 3 * code.isupper()
                heapq.heappush(queue, (cost + more, audit + "K", done + 1, initials + code.lower()))
                for new in "ua":
                    heapq.heappush(queue, (cost + more + 3, audit + "R", done + 1, initials + new))
    raise AssertionError("no repair")


def test_cheapest_repair_matches_a_search_through_all_edits():
    rng = random.Random(3)
    cases = ["", "s", "a", "x", "o", "S", "uu", "sa", "ss"] + ["".join(rng.choices("suaxoSUA", k=rng.randint(1, 5))) for _ in range(120)]
    for codes in cases:
        assert repair.cheapest_repair(codes) == slow_repair(codes), codes


def test_every_split_of_a_span_gives_the_same_cells():
    rng = random.Random(4)
    for _ in range(30):
        codes = "".join(rng.choices("suaxoSUAO", k=rng.randint(2, 12)))
        for split in range(1, len(codes)):
            assert repair.combine(repair.span_cells(codes[:split]), repair.span_cells(codes[split:])) == repair.span_cells(codes)


def test_long_conversation_is_repaired_to_the_pattern():
    rng = random.Random(5)
    turns = [(rng.choice(["user", "assistant", "system", "tool"]), f"Text {i}.") for i in range(5_000)]
    codes = "".join(repair.turn_code(role, "") for role, _ in turns)
    _, audit = repair.cheapest_repair(codes)
    assert PATTERN.fullmatch("".join(role[0] for role, _ in repair.apply_edits(turns, audit)))


def test_conversations_with_odd_rows(spark):
    rows = [
        (1, 0, "user", "Hello there.", "x"), (1, 1, "assistant", "Good day!", "x"),
        (2, 5, "assistant", "Yes.", "x"), (2, 1, "user", "May I?", "x"), (2, 1, "user", "May I?", "x"),
        (3, None, None, None, None), (3, None, "user", "\t\n ", "x"),
        (None, 1, "user", "No end", "x"),
        (4, 0, "user", "word " * 50_000 + ".", "x"), (4, 1, "assistant", "", "x"),
    ]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, repaired string")
    got = {r["conv_id"]: r for r in repair.repair_conversations(df).withColumn("digest", repair.repaired_digest()).collect()}
    names = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    assert {k: tuple(r[n] for n in names) for k, r in got.items()} == {
        1: (0, 0, 0, 0, 0, 0, "KK"),
        2: (3, 0, 1, 0, 1, 4, "KDK"),
        3: (0, 2, 0, 0, 1, 8, "DD"),
        4: (0, 1, 0, 0, 0, 7, "KDI"),
        None: (0, 0, 0, 1, 0, 4, "D"),
    }
    assert got[3]["repaired"] == [] and got[3]["digest"] == hashlib.sha256(b"").hexdigest()
    assert got[1]["digest"] == hashlib.sha256(b"user:Hello there.\nassistant:Good day!").hexdigest()
    assert repair.repair_conversations(df.limit(0)).collect() == []
