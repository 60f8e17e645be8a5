"""States kept up to date load by load equal those worked out from all history. All rows are made up."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from floorline.plans import state
from floorline.session import run_folder
from floorline.sources import versions
from floorline.sources.schemas import OBSERVATIONS

DAY = dt.date(2024, 11, 20)


def history(seed: int, days: int = 90, listings: int = 12) -> list[tuple[int, tuple]]:
    """Observations with the number of the load they arrive in; a fifth are late, some repeat or lack a date or id."""
    rng = random.Random(seed)
    rows = []
    for day in range(days):
        if rng.random() < 0.1:
            continue  # nothing was captured that day
        for listing in range(listings):
            for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 1, 1, 1, 2])):
                price = rng.choice([5, 5, 5, 15, None]) if rng.random() < 0.6 else 5
                date = (DAY + dt.timedelta(day)).strftime("%d/%m/%Y") if rng.random() > 0.02 else "32/01/2025"
                name = None if rng.random() < 0.02 else f"L{listing}"
                load = min(days - 1, day + (rng.randint(1, 30) if rng.random() < 0.2 else 0))
                diff = None if price is None else rng.choice([price - 10, price - 10, price - 10, 0])
                rows.append((load, (len(rows), name, date, "1", "p", price, 10, diff, None, "s", None, None)))
    return rows


def slow_violations(rows: list[tuple], run_date: dt.date) -> dict:
    found = {}
    for name in {r[1] for r in rows} - {None}:
        dated = [(parse(r[2]), r) for r in rows if r[1] == name and parse(r[2]) and parse(r[2]) <= run_date]
        complied = [d for d, r in dated if r[5] is None or r[5] >= 10]
        open_days = [d for d, r in dated if r[5] is not None and r[5] < 10 and r[7] < 0 and (not complied or d >= max(complied))]
        if open_days:
            found[name] = (min(open_days), len(open_days))
    return found


def slow_runs(rows: list[tuple], run_date: dt.date) -> dict:
    seen = {(r[1], parse(r[2])) for r in rows if r[1] and parse(r[2]) and parse(r[2]) <= run_date}
    snapshots = sorted({day for _, day in seen}, reverse=True)
    found = {}
    for name in {n for n, day in seen if day == run_date}:
        run = next((i for i, day in enumerate(snapshots) if (name, day) not in seen), len(snapshots))
        found[name] = (snapshots[run - 1], run)
    return found


def parse(text: str) -> dt.date | None:
    try:
        return dt.datetime.strptime(text, "%d/%m/%Y").date()
    except ValueError:
        return None


def as_dict(frame) -> dict:
    rows = frame.collect()
    assert len({r[0] for r in rows}) == len(rows)
    return {r["listing_id"]: (r["first_day"], r["streak_days"]) for r in rows}


def frame(spark, rows):
    decimals = [(*r[:5], *(None if x is None else Decimal(x) for x in r[5:8]), *r[8:]) for r in rows]
    return spark.createDataFrame(decimals, OBSERVATIONS)


@pytest.mark.parametrize("name", ["violation", "restricted"])
def test_refreshes_equal_the_full_computation(spark, name, monkeypatch):
    monkeypatch.setattr(versions, "LOADS_APART", 2)
    rows, out = history(1), run_folder(spark, "state_upkeep_test")
    slow = {"violation": slow_violations, "restricted": slow_runs}[name]
    ends = [40, 56, 57, 58, 70, 89]
    for before, end in zip([-1, *ends], ends):
        run_date = DAY + dt.timedelta(end)
        arrived, so_far = [r for load, r in rows if before < load <= end], [r for load, r in rows if load <= end]
        make = getattr(state, f"refresh_{name}_state" if before > 0 else f"start_{name}_state")
        assert as_dict(make(spark, frame(spark, arrived), out, run_date)) == slow(so_far, run_date)
        if end == 58:  # a refresh run twice, and one whose load has been merged since
            make(spark, frame(spark, arrived), out, run_date)
            make(spark, frame(spark, arrived), out, run_date, load=(DAY + dt.timedelta(56)).isoformat())
            assert as_dict(state.read_state(spark, f"{out}/state")) == slow(so_far, run_date)
    assert len(versions.newest(spark, f"{out}/days")[1]) <= 3


def test_rows_after_the_run_date_wait_for_their_day(spark):
    day = lambda n: (DAY + dt.timedelta(n)).strftime("%d/%m/%Y")
    rows = [(1, "A", day(0), "1", "p", 5, 10, -5, None, "s", None, None), (2, "A", day(3), "1", "p", 15, 10, 5, None, "s", None, None)]
    out = run_folder(spark, "state_upkeep_test")
    assert as_dict(state.start_violation_state(spark, frame(spark, rows), out, DAY)) == {"A": (DAY, 1)}
    assert as_dict(state.refresh_violation_state(spark, frame(spark, []), out, DAY + dt.timedelta(2))) == {"A": (DAY, 1)}
    assert as_dict(state.refresh_violation_state(spark, frame(spark, []), out, DAY + dt.timedelta(3))) == {}


def test_an_open_reader_keeps_its_version(spark):
    out = run_folder(spark, "versions_test")
    number = lambda n: spark.range(n).selectExpr("id AS n")
    versions.replace_rows(spark, out, number(3))
    reader = versions.read_table_version(spark, out, "n long")
    versions.replace_rows(spark, out, number(5))
    assert reader.count() == 3 and versions.read_table_version(spark, out, "n long").count() == 5
