"""Typing of raw observations and the under-floor flag."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from floorline.functions.dates import parse_day_first


def typed_observations(raw: DataFrame, date_col: str = "obs_date") -> tuple[DataFrame, DataFrame]:
    """Split raw rows into dated rows (date parsed in place) and rejects.

    The rejects keep ``obs_id`` (when the table has one) and the raw date text, so an
    unparsable row can be traced back and fixed upstream.

    A column that is already a date (the date-partitioned history) is used as it is: nothing
    is parsed, and a later filter on the date stays a partition filter, so a one-day job
    reads one partition instead of the whole history.
    """
    if isinstance(raw.schema[date_col].dataType, DateType):
        keep = [c for c in ("obs_id",) if c in raw.columns]
        rejects = raw.where(F.col(date_col).isNull()).select(
            *keep, F.col(date_col).cast("string").alias(f"{date_col}_raw"),
            *[c for c in raw.columns if c not in keep + [date_col]],
        )
        return raw.where(F.col(date_col).isNotNull()), rejects
    parsed = raw.withColumn("_parsed_date", parse_day_first(F.col(date_col)))
    dated = (
        parsed.where(F.col("_parsed_date").isNotNull())
        .withColumn(date_col, F.col("_parsed_date"))
        .drop("_parsed_date")
    )
    keep = [c for c in ("obs_id",) if c in raw.columns]
    rejects = parsed.where(F.col("_parsed_date").isNull()).select(
        *keep, F.col(date_col).alias(f"{date_col}_raw"), *[c for c in raw.columns if c not in keep + [date_col]]
    )
    return dated, rejects


def dated_observations(raw: DataFrame) -> DataFrame:
    """Only the rows whose date parses, with ``obs_date`` as a date."""
    return typed_observations(raw)[0]


def below_floor(price: Column | None = None, floor: Column | None = None) -> Column:
    """True when the price is strictly under the floor; NULL prices or floors are compliant."""
    p = F.col("price") if price is None else price
    f = F.col("suggested_price") if floor is None else floor
    return F.coalesce(p < f, F.lit(False))


def with_irregular(df: DataFrame) -> DataFrame:
    """Add ``irregular``: 1 under the floor, 0 otherwise (NULLs and equality are compliant)."""
    return df.withColumn("irregular", F.when(below_floor(), 1).otherwise(0).cast("int"))


def is_violation() -> Column:
    """A row that counts toward a streak: under the floor with a negative stored difference."""
    return (F.col("irregular") == 1) & F.coalesce(F.col("price_diff") < 0, F.lit(False))


def latest_date(dated: DataFrame, col: str = "obs_date") -> dt.date | None:
    """The latest parsed date, the default report day of the daily jobs (one scalar)."""
    return dated.agg(F.max(col)).first()[0]


def resolve_run_date(dated: DataFrame, run_date: dt.date | str | None) -> dt.date | None:
    if run_date is None:
        return latest_date(dated)
    if isinstance(run_date, str):
        return dt.date.fromisoformat(run_date)
    return run_date
