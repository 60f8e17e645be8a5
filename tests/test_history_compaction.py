"""Compaction of a history of many small loads. All rows are made up."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from pyspark.sql import functions as F

from floorline.plans.history import add_to_history, compact_history, read_loaded_history
from floorline.session import run_folder
from floorline.sources.schemas import OBSERVATIONS
from floorline.sources.versions import newest

DAYS = ["01/01/2025", "02/01/2025", "2025-01-03", "32/01/2025", None]


def test_days_are_rewritten_in_full_files_and_nothing_is_lost(spark):
    rng, out = random.Random(4), run_folder(spark, "compaction_test")
    rows = [(i, rng.choice([None, "L1", "L2"]), rng.choices(DAYS, [20, 3, 3, 1, 1])[0], "1", "p", None, None, None, None, "s", None, None) for i in range(600)]
    rows += rows[:5]  # repeated rows stay
    loads = spark.createDataFrame(rows, OBSERVATIONS).withColumn("load", F.col("obs_id") % 7)
    add_to_history(spark, loads, out, "load")
    reader = read_loaded_history(spark, out)
    want = Counter(r[0] for r in rows if r[2] in DAYS[:3])
    compact_history(spark, out, file_rows=100)
    after = read_loaded_history(spark, out)
    assert Counter(r["obs_id"] for r in after.collect()) == Counter(r["obs_id"] for r in reader.collect()) == want
    files = after.groupBy("obs_date", "_metadata.file_path").count().collect()
    per_day = Counter(r["obs_date"] for r in files)
    rows_per_day = Counter(r["obs_date"] for r in after.collect())
    assert per_day == {day: -(-n // 100) for day, n in rows_per_day.items()} and max(r["count"] for r in files) <= 100
    version = newest(spark, out)
    compact_history(spark, out, file_rows=100)
    assert newest(spark, out) == version
    add_to_history(spark, loads.where("obs_id < 20").withColumn("load", F.lit(8)), out, "load")  # late rows of the same days
    compact_history(spark, out, file_rows=100)
    assert read_loaded_history(spark, out).count() == sum(want.values()) + sum(want[i] for i in range(20))
    first = dt.date(2025, 1, 3)
    assert {r["obs_date"] for r in read_loaded_history(spark, out, [first]).collect()} == {first}
