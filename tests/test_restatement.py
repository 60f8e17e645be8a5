"""Seller groups kept up to date load by load, against the whole history. All rows are made up."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from floorline.plans.compliance import seller_group_asof, violation_streaks
from floorline.plans.groups import add_seller_groups, group_restatement, refresh_restatement, stored_seller_groups
from floorline.session import run_folder
from floorline.sources import versions
from floorline.sources.schemas import OBSERVATIONS
from floorline.sources.versions import newest


def rows_of(rng: random.Random, first_id: int, day: int, groups: dict) -> list[list]:
    rows = []
    for i in range(120):
        seller = rng.choice([None, "S0", "S0", "S0", *(f"S{j}" for j in range(30))])
        date = dt.date(2025, 1, day) - dt.timedelta(rng.choice([0, 0, 0, 9]))
        text = date.strftime("%d/%m/%Y") if rng.random() > 0.05 else None
        rows.append([first_id + i, f"L{i}", text, "1", "p", None, None, None, None, seller, rng.choice([None, groups.get(seller, "A-X")]), None])
    return rows


def restated(rows: list[list]) -> list[list]:
    """Each row with the group of its seller's latest row, where both are known."""
    newest_row = {}
    for r in rows:
        if r[2] and r[9]:
            key = (dt.datetime.strptime(r[2], "%d/%m/%Y"), r[0])
            newest_row[r[9]] = max(newest_row.get(r[9], (key, r[10])), (key, r[10]), key=lambda x: x[0])
    return [[*r[:10], (newest_row.get(r[9], (0, None))[1] or r[10]) if r[9] and r[10] else r[10], r[11]] for r in rows]


def test_only_parts_with_changed_sellers_are_rewritten(spark):
    rng, groups, out = random.Random(2), {}, run_folder(spark, "restatement_test")
    known = [[900 + j, "L", "01/01/2025", "1", "p", None, None, None, None, f"S{j}", "A-X", None] for j in (1, 2)]
    expected = restated(rows_of(rng, 0, 10, groups) + known)
    frame = lambda rows: spark.createDataFrame([tuple(r) for r in rows], OBSERVATIONS)
    result = group_restatement(spark, frame(expected), out)
    assert sorted(map(tuple, result.collect())) == sorted(map(tuple, expected))
    for load in range(1, 3):
        before = newest(spark, out)
        refresh_restatement(spark, out)
        assert newest(spark, out) == before  # nothing changed, so nothing was written
        groups[f"S{load}"] = f"B-{load}"
        arrived = [r for r in rows_of(rng, 1000 * load, 10 + load, groups) if r[9] == f"S{load}" or r[9] is None]
        arrived.append([1000 * load + 999, "L", f"{10 + load}/01/2025", "1", "p", None, None, None, None, f"S{load}", f"B-{load}", None])
        expected = restated(expected + arrived)
        opened = result
        result = refresh_restatement(spark, out, frame(arrived))
        assert sorted(map(tuple, result.collect())) == sorted(map(tuple, expected))
        assert opened.count() < len(expected)  # an open reader keeps its version
        assert len(set(before[1]) - set(newest(spark, out)[1])) == 1  # one seller changed, so one part was replaced


def test_stored_groups_equal_the_full_fill_after_late_rows(spark, monkeypatch):
    monkeypatch.setattr(versions, "LOADS_APART", 2)
    rng, out, history = random.Random(6), run_folder(spark, "stored_groups_test"), []
    for load in range(4):
        arrived = rows_of(rng, 1000 * load, 10 + load, {f"S{j}": f"{rng.choice('ABC')}-{load}" for j in range(30)})
        for row in arrived:
            row[5:8] = [Decimal(5), Decimal(10), Decimal(-5)]
        history += arrived
        for _ in range(1 + load % 2):  # a load that is repeated counts once
            add_seller_groups(spark, spark.createDataFrame([tuple(r) for r in arrived], OBSERVATIONS), out, str(load))
    rows = spark.createDataFrame([tuple(r) for r in history], OBSERVATIONS)
    groups = stored_seller_groups(spark, out)
    for job in (seller_group_asof, violation_streaks):
        assert sorted(map(tuple, job(rows, groups).collect()), key=repr) == sorted(map(tuple, job(rows).collect()), key=repr)
