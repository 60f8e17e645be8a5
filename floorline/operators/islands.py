"""Gaps and islands of compliance per listing.

A listing's island number on a day is the count of its compliant rows dated on or before
that day. Same-day rows are peers: a compliant row counts for every row of its day, so that
day's violations fall into the next island. Missing days change nothing.

The running count is taken over one row per (listing, day) rather than over the raw rows,
so the window partition of a listing is bounded by the number of days it was seen, even for
the pooled NULL listing, and the per-day counts are combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from floorline.operators.observations import is_violation


def day_counts(flagged: DataFrame) -> DataFrame:
    """One row per (listing_id, obs_date) with its compliant and its violation rows.

    ``flagged`` needs ``listing_id``, ``obs_date`` (date), ``irregular`` and ``price_diff``.
    """
    return flagged.groupBy("listing_id", "obs_date").agg(
        F.count_if(F.col("irregular") == 0).alias("compliant_rows"),
        F.count_if(is_violation()).alias("violation_rows"),
    )


def listing_days(flagged: DataFrame) -> DataFrame:
    """``day_counts`` with the island of each day."""
    days = day_counts(flagged)
    running = Window.partitionBy("listing_id").orderBy("obs_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.withColumn("island", F.sum("compliant_rows").over(running))


def named_with_island(flagged: DataFrame) -> DataFrame:
    """Attach ``island`` to the rows that name a listing, in one window over each listing's rows."""
    upto = Window.partitionBy("listing_id").orderBy("obs_date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return flagged.where(F.col("listing_id").isNotNull()).withColumn("island", F.count_if(F.col("irregular") == 0).over(upto))


def all_with_island(flagged: DataFrame) -> DataFrame:
    """Attach ``island`` to every row of ``flagged``.

    A listing is seen about once a day, so its rows fit one window and need one shuffle. Rows
    without listing id form one listing of any size; they are counted by day first.
    """
    unnamed = flagged.where(F.col("listing_id").isNull())
    return named_with_island(flagged).unionByName(with_island(unnamed, unnamed))


def with_island(flagged: DataFrame, rows: DataFrame) -> DataFrame:
    """Attach ``island`` to ``rows``, a part of ``flagged``; NULL listing ids form one listing.

    Islands are counted over all of ``flagged``. Only the narrow counts of each day are shuffled
    for the rows that are not wanted, which pays where few and wide rows are.
    """
    days = listing_days(flagged).select(
        F.col("listing_id").alias("_island_listing"),
        F.col("obs_date").alias("_island_date"),
        "island",
    )
    cond = rows["listing_id"].eqNullSafe(days["_island_listing"]) & (rows["obs_date"] == days["_island_date"])
    return rows.join(days, cond, "inner").drop("_island_listing", "_island_date")
