"""On which days listings were on sale, as bitmaps that can be merged.

A listing has one row for every 64 days of the calendar in which it was seen, with a bit for each day. Two
bitmaps merge by a bitwise or, so rows may arrive in any order and more than once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD_DAYS = 64
PRESENCE_SCHEMA = "listing_id string, word int, days long"


def day_bitmaps(dated: DataFrame) -> DataFrame:
    """``listing_id, word, days``: a bit for each day on which the listing has a row. Rows without id are left out."""
    number = F.unix_date("obs_date")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(number, F.lit(WORD_DAYS)))
    return dated.where(F.col("listing_id").isNotNull()).groupBy(
        "listing_id", F.floor(number / WORD_DAYS).cast("int").alias("word")
    ).agg(F.bit_or(bit).alias("days"))


def merged_bitmaps(bitmaps: DataFrame) -> DataFrame:
    return bitmaps.groupBy("listing_id", "word").agg(F.bit_or("days").alias("days"))


def up_to(run_date: dt.date) -> tuple[int, int]:
    """The word that ``run_date`` falls into and a mask of its days up to that date, as a signed number."""
    word, place = divmod((run_date - dt.date(1970, 1, 1)).days, WORD_DAYS)
    mask = (1 << (place + 1)) - 1
    return word, mask - (1 << WORD_DAYS if mask >> (WORD_DAYS - 1) else 0)


def last_day(word: Column, days: Column) -> Column:
    """The latest day set in a word's bits; NULL for none."""
    return F.when(days != 0, F.date_from_unix_date((word * WORD_DAYS + F.length(F.bin(days)) - 1).cast("int")))


def calendar_days(word: int, days: int) -> list[dt.date]:
    """The dates set in one word's bits."""
    return [dt.date(1970, 1, 1) + dt.timedelta(word * WORD_DAYS + i) for i in range(WORD_DAYS) if days >> i & 1]


def trailing_runs(bitmaps: DataFrame, run_date: dt.date) -> DataFrame:
    """``listing_id, first_day, streak_days``: the run of snapshot days up to ``run_date`` on which a listing was seen.

    Snapshot days are those on which any listing was seen. Only listings seen on ``run_date`` get a row.
    A listing's run begins after the last snapshot day that it missed.
    """
    spark, (run_word, mask) = bitmaps.sparkSession, up_to(run_date)
    in_time = F.when(F.col("word") == run_word, F.col("days").bitwiseAND(F.lit(mask))).otherwise(F.col("days"))
    known = merged_bitmaps(bitmaps).where(F.col("word") <= run_word).withColumn("days", in_time).where("days <> 0")
    # The calendar: one row for 64 days, however many listings there are.
    words = sorted(map(tuple, known.groupBy("word").agg(F.bit_or("days")).collect()))
    snapshots = [day for word in words for day in calendar_days(*word)]
    before = [None, *words[:-1]]
    calendar = spark.createDataFrame(
        [(word, days, last and last[0], last and calendar_days(*last)[-1]) for (word, days), last in zip(words, before, strict=bool(words))],
        "_word int, _all long, _previous int, _day_before date",
    )
    starts = spark.createDataFrame(
        [(missed, first, len(snapshots) - i) for i, (missed, first) in enumerate(zip([None, *snapshots], snapshots))],
        "_before date, first_day date, streak_days long",
    )
    by_listing = Window.partitionBy("listing_id").orderBy("word")
    missed = last_day(F.col("word"), F.col("_all").bitwiseAND(F.bitwise_not("days")))
    skipped = F.when(~F.lag("word").over(by_listing).eqNullSafe(F.col("_previous")), F.col("_day_before"))
    last = known.join(F.broadcast(calendar), F.col("word") == F.col("_word")).select(
        "listing_id", F.coalesce(missed, skipped).alias("_missed"), last_day(F.col("word"), F.col("days")).alias("_seen")
    ).groupBy("listing_id").agg(F.max("_missed").alias("_missed"), F.max("_seen").alias("_seen"))
    return last.where(F.col("_seen") == F.lit(run_date)).join(F.broadcast(starts), F.col("_missed").eqNullSafe(F.col("_before"))).select(
        "listing_id", "first_day", "streak_days"
    )
