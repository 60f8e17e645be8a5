"""Violation streaks: historical ones per price and group, and the open one per listing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from floorline.operators.attribution import with_filled_group
from floorline.operators.islands import day_counts, named_with_island, with_island
from floorline.operators.observations import is_violation, with_irregular

STREAK_KEYS = [
    "listing_id",
    "island",
    "product_code",
    "product",
    "price",
    "suggested_price",
    "price_diff",
    "link",
    "seller",
    "filled_group",
]


def violation_rows(dated: DataFrame, groups: DataFrame | None = None) -> DataFrame:
    """Rows that count toward a streak, each with its island and as-of group (from ``groups`` if given)."""
    flagged = with_irregular(dated)
    violations = with_island(flagged, rows=flagged.where(is_violation()))
    return with_filled_group(violations, history=dated, groups=groups)


def historical_streaks(dated: DataFrame, groups: DataFrame | None = None) -> DataFrame:
    """First day, last day and row count per listing, island, prices, link, seller and group.

    Price and group are part of the key, so a price change inside an island splits it; a
    missing day does not end a streak and repeated rows count twice. min/max/count combine
    map-side, so the shuffle carries one partial row per key and task.
    """
    return _streaks(violation_rows(dated, groups))


def bucketed_streaks(dated: DataFrame, groups: DataFrame) -> DataFrame:
    """``historical_streaks`` of a history in buckets by listing, which is not shuffled by listing again.

    ``groups`` are the stored groups of all sellers; Spark sends them to all workers if they are small, and
    only else shuffles the violation rows by seller. Rows without listing id take the usual way.
    """
    named = named_with_island(with_irregular(dated)).where(is_violation())
    unnamed = dated.where(F.col("listing_id").isNull())
    return _streaks(with_filled_group(named, groups=groups)).unionByName(historical_streaks(unnamed, groups))


def _streaks(violations: DataFrame) -> DataFrame:
    return violations.groupBy(*STREAK_KEYS).agg(
        F.min("obs_date").alias("first_day"),
        F.max("obs_date").alias("last_day"),
        F.count(F.lit(1)).alias("streak_days"),
    )


DAY_COUNTS_SCHEMA = "listing_id string, obs_date date, compliant_rows long, violation_rows long"


def streak_days(dated: DataFrame, tasks: int | None = None) -> DataFrame:
    """``day_counts`` of rows that name a listing: all that open streaks need, and mergeable by adding them up.

    With ``tasks``, so many share the rows, and then the days by listing, which ``open_streaks`` needs no
    shuffle for. A listing with many rows is spread by day first.
    """
    named = dated.where(F.col("listing_id").isNotNull())
    if not tasks:
        return day_counts(with_irregular(named))
    return day_counts(with_irregular(named.repartition(tasks, "listing_id", "obs_date"))).repartition(tasks, "listing_id")


def still_open(days: DataFrame, run_date: dt.date | None = None) -> DataFrame:
    """Add up ``streak_days`` of several loads and keep each listing's days from its last compliant one on.

    Later rows, late ones included, never need an earlier day again: a compliant row can only move the
    last compliant day forward. Compliant days after ``run_date`` don't count yet.
    """
    summed = days.groupBy("listing_id", "obs_date").agg(
        F.sum("compliant_rows").alias("compliant_rows"), F.sum("violation_rows").alias("violation_rows")
    )
    complied = F.col("compliant_rows") > 0
    if run_date:
        complied &= F.col("obs_date") <= F.lit(run_date)
    last = F.max(F.when(complied, F.col("obs_date"))).over(Window.partitionBy("listing_id"))
    return summed.withColumn("_last", last).where(F.col("_last").isNull() | (F.col("obs_date") >= F.col("_last"))).drop("_last")


def open_streaks(days: DataFrame, run_date: dt.date | None = None) -> DataFrame:
    """Each listing's open streak at ``run_date`` from its ``streak_days``: its violations since it last complied.

    Violations on the last compliant day itself belong to the streak. Price and group changes do not
    split it. Listings without such rows get no row.
    """
    open_days = still_open(days, run_date).where("violation_rows > 0")
    if run_date:
        open_days = open_days.where(F.col("obs_date") <= F.lit(run_date))
    return open_days.groupBy("listing_id").agg(
        F.min("obs_date").alias("first_day"), F.sum("violation_rows").cast("bigint").alias("streak_days")
    )
