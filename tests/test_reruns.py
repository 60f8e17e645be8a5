"""Jobs that write to lasting tables: reruns and repeats leave what one run would."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from floorline.operators.observations import dated_observations, latest_date
from floorline.plans import cycle, daily, history, loading, state
from floorline.sources.tables import read_table
from tests.oracle import canon

NAMES = "obs_id long, listing_id string, obs_date string, loaded_at timestamp_ntz"


def small_tables(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    return root, read_table(spark, root, "observations"), read_table(spark, root, "restricted_observations")


def test_daily_cycle_leaves_no_trace_of_earlier_runs(spark, data_dir, tmp_path):
    _, obs, restricted = small_tables(spark, data_dir)
    day = latest_date(dated_observations(obs))
    before = latest_date(dated_observations(obs).where(F.col("obs_date") < F.lit(day)))
    for run_date in (before, day, day):
        rows = cycle.daily_compliance_cycle(spark, obs, restricted, str(tmp_path / "run"), run_date)
    derived = state.violation_state(obs, day), state.restricted_state(restricted, day)
    violations, barred = (s.withColumn("first_day", F.date_format("first_day", "dd/MM/yyyy")) for s in derived)
    summary = daily.summary_rows(obs, violations, day).withColumn("report", F.lit("summary")).select(*cycle.CYCLE_COLUMNS)
    reports = daily.restricted_report_rows(restricted, barred, day).withColumn("report", F.lit("restricted")).select(*cycle.CYCLE_COLUMNS)
    got = canon(rows.collect())
    assert got and got == canon([*summary.collect(), *reports.collect()])


def test_every_report_is_opened_and_names_its_client(spark, data_dir, tmp_path):
    root, obs, _ = small_tables(spark, data_dir)
    checked, manifest = cycle.run_report_banner_check(spark, root).collect(), daily.run_client_report_manifest(spark, root).collect()
    assert {(r["client"], r["representative"], r["rows_read"]) for r in checked} == {(r["client"], r["representative"], r["row_count"]) for r in manifest}
    assert all(r["ready"] == (r["client"].strip() != "") for r in checked)
    # made-up clients with characters that are special in file names
    odd = obs.limit(3).withColumn("group_name", F.element_at(F.array(*map(F.lit, ("D'Avila: Som-A", "A/B [x]*-B", " -C"))), 1 + (F.monotonically_increasing_id() % 3).cast("int")))
    day = dt.date(2025, 1, 1)
    states = odd.select("listing_id", F.lit("01/01/2025").alias("first_day"), F.lit(3).cast("long").alias("streak_days")).distinct()
    rows = daily.restricted_report_rows(odd.withColumn("obs_date", F.lit("01/01/2025")), states, day)
    _, written = daily.write_client_reports(spark, rows, str(tmp_path), day)
    assert {(r["greeting_name"], r["ready"]) for r in cycle.report_banner_check(spark, written).collect()} == {("D'Avila: Som", True), ("A/B [x]*", True), ("", False)}


def test_repeated_import_adds_nothing(spark, data_dir, tmp_path):
    root, obs, _ = small_tables(spark, data_dir)
    path, export = str(tmp_path / "history"), read_table(spark, root, "brand_export")
    history.start_history(obs, path)
    runs = []
    for run in range(2):
        history.fill_history_gaps(spark, export, loading.OWN_BRAND, path, str(tmp_path / f"rejects{run}"))
        runs.append(canon(history.read_gap_filled(spark, path).collect()))
    assert runs[0] == runs[1]
    ids = history.read_gap_filled(spark, path).groupBy("source").agg(F.count("*").alias("n"), F.countDistinct("obs_id").alias("ids")).collect()
    assert {r["source"] for r in ids} == {"daily", "export"} and all(r["n"] == r["ids"] for r in ids)


def test_clean_history_and_rows_set_aside_hold_every_row(spark, tmp_path):
    early, late = dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 2)
    rows = [(1, "a", "01/01/2025", late), (2, "a", "2025-01-01", early), (3, "a", "1/1/2025", late), (4, None, "01/01/2025", late), (5, "a", "40/01/2025", late), (3, "a", "1/1/2025", late)]
    raw = read_table_like(spark, rows)
    kept, aside = history.listing_day_history(spark, raw, str(tmp_path / "rows"))
    assert [(r["obs_id"], r["obs_date"]) for r in kept.collect()] == [(3, dt.date(2025, 1, 1))]
    assert sorted((r["obs_id"], r["obs_date"]) for r in aside.collect()) == [(1, "01/01/2025"), (2, "2025-01-01"), (3, "1/1/2025"), (4, "01/01/2025"), (5, "40/01/2025")]


def test_a_day_ingested_again_without_rows_is_emptied(spark, tmp_path):
    days = [dt.date(2025, 1, 1), dt.date(2025, 1, 2)]
    at = dt.datetime(2025, 1, 2)
    both = read_table_like(spark, [(1, "a", "01/01/2025", at), (2, "b", "02/01/2025", at)])
    for raw in (both, both, both.where("obs_id = 2")):
        loading.ingest_snapshots(spark, raw, str(tmp_path / "history"), days)
    assert [r["obs_id"] for r in loading.read_history(spark, str(tmp_path / "history")).collect()] == [2]


def read_table_like(spark, rows):
    """Observations with only a few columns filled."""
    empty = spark.createDataFrame([], loading.OBSERVATIONS)
    return empty.unionByName(spark.createDataFrame(rows, NAMES), allowMissingColumns=True)
