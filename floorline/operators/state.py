"""Upstream streak state tables and their joins to a report day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorline.functions.dates import parse_day_first


def parsed_state(state: DataFrame) -> DataFrame:
    """State rows with ``first_day`` parsed day-first (unparsable text becomes NULL)."""
    return state.withColumn("first_day", parse_day_first("first_day"))


def report_day(dated: DataFrame, run_date: dt.date) -> DataFrame:
    """One day's observations; on a date-partitioned history this prunes to one partition."""
    return dated.where(F.col("obs_date") == F.lit(run_date))


def join_state(day_rows: DataFrame, state: DataFrame) -> DataFrame:
    """Attach first day and day count from every matching state row.

    The state table is trusted as it is: a listing with two state rows yields two rows, and
    NULL listing ids never match. The state table is small relative to the history, and
    adaptive execution turns this into a broadcast join when its measured size allows.
    """
    s = parsed_state(state).select(F.col("listing_id").alias("_state_listing"), "first_day", "streak_days")
    return day_rows.join(s, day_rows["listing_id"] == s["_state_listing"], "inner").drop("_state_listing")
