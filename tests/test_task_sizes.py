"""Large shuffles are shared by more tasks as tables grow, whatever the session's settings. All rows are made up."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from floorline.operators import spread
from floorline.operators.observations import dated_observations
from floorline.operators.streaks import still_open, streak_days
from floorline.plans import groups, history, market, state
from floorline.session import run_folder
from floorline.sources.schemas import OBSERVATIONS
from floorline.sources.versions import add_load
from floorline.streaming.streaks import current_streaks


@pytest.fixture
def observations(spark, monkeypatch):
    monkeypatch.setattr(spread, "TASK_ROWS", 100)
    rows = [(i, f"L{i % 50}", f"{1 + i % 28:02d}/01/2025", "1", "p", None, None, None, None, f"s{i % 9}", "A-B", None) for i in range(2000)]
    return spark.createDataFrame(rows, OBSERVATIONS)


def plan(frame, capsys) -> str:
    capsys.readouterr()
    frame.explain()
    return capsys.readouterr().out


def test_states_and_scorecards_share_rows_by_table_size(observations, capsys):
    day = dt.date(2025, 1, 28)
    for frame in (state.violation_state(observations, day), state.attributed_open_violations(observations, day), market.monthly_compliance_scorecard(observations)):
        text = plan(frame, capsys)
        assert "hashpartitioning(listing_id" in text and ", 21), REPARTITION_BY_NUM" in text


def test_streamed_streaks_are_read_by_tasks_of_bounded_size(spark, observations, monkeypatch, capsys):
    monkeypatch.setattr(spread, "TASK_ROWS", 50)
    out = run_folder(spark, "streak_task_size_test")
    add_load(spark, out, streak_days(dated_observations(observations)), "1", still_open)
    assert set(re.findall(r"hashpartitioning\(listing_id#\d+, (\d+)\)", plan(current_streaks(spark, out), capsys))) == {"15"}


def test_latest_rows_of_listings_are_found_by_tasks_of_bounded_size(observations, capsys):
    text = plan(state.attributed_open_violations(observations, dt.date(2025, 1, 28)), capsys)
    assert set(re.findall(r"hashpartitioning\((?:_last_)?listing(?:_id)?#\d+, (\d+)\)", text)) == {"21"}


def written(monkeypatch, module) -> list:
    """The frames that ``module`` writes as parts from now on."""
    frames, write = [], module.write_parts
    monkeypatch.setattr(module, "write_parts", lambda rows, *a: frames.append(rows) or write(rows, *a))
    return frames


def test_restated_history_is_written_by_tasks_of_bounded_size(spark, observations, monkeypatch, capsys):
    frames = written(monkeypatch, groups)
    assert groups.group_restatement(spark, observations, run_folder(spark, "task_size_test")).count() == 2000
    assert ", 21), REPARTITION_BY_NUM" in plan(frames[0], capsys)


def test_compaction_shuffles_rows_once(spark, observations, monkeypatch, capsys):
    out, frames = run_folder(spark, "single_shuffle_test"), written(monkeypatch, history)
    history.add_to_history(spark, observations.withColumn("load", F.col("obs_id") % 3), out, "load")
    history.compact_history(spark, out)
    assert len(frames) == 2
    for frame in frames:
        text = plan(frame, capsys)
        assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text
