"""Seller attribution: which client-representative group a seller's rows belong to.

Group names are sparse and change over time. The as-of rule gives each row the group of its
seller's latest row (any listing) with a known group dated on or before it, equal dates going
to the higher ``obs_id``.

Both the as-of fill and the newest-group lookup first reduce rows to one per (seller, day),
so a seller holding a large share of all rows still yields a window partition no longer than
its number of active days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from floorline.functions.groups import split_group_lenient, split_group_strict


def _per_group_day(dated: DataFrame) -> DataFrame:
    """One row per (seller, day, group name) with its highest ``obs_id``; NULL sellers dropped.

    Grouping on the text and keeping only a numeric maximum lets Spark use a hash aggregate
    that combines map-side, where a maximum over a struct holding text would be planned as
    a sort-based aggregate sorting every raw row. Anything later that needs the struct runs
    on this reduction, whose size is bounded by the groups a seller uses per day.
    """
    return (
        dated.where(F.col("seller").isNotNull())
        .groupBy("seller", "obs_date", "group_name")
        .agg(F.max("obs_id").alias("_max_id"))
    )


GROUP_DAYS_SCHEMA = "seller string, obs_date date, best struct<max_id:bigint,group_name:string>"


def group_days(dated: DataFrame) -> DataFrame:
    """One row for each day on which a seller was seen, with the ``best`` known group of that day.

    That is the one with the highest ``obs_id``; NULL if none is known. Days of several loads merge
    with ``merged_group_days``.
    """
    known = F.when(F.col("group_name").isNotNull(), F.struct(F.col("_max_id").alias("max_id"), "group_name"))
    return _per_group_day(dated).groupBy("seller", "obs_date").agg(F.max(known).alias("best"))


def merged_group_days(days: DataFrame) -> DataFrame:
    return days.groupBy("seller", "obs_date").agg(F.max("best").alias("best"))


def filled_groups(days: DataFrame) -> DataFrame:
    """``seller, obs_date, filled_group``: each day of ``group_days`` with the seller's last known group."""
    upto = Window.partitionBy("seller").orderBy("obs_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.select("seller", "obs_date", F.last("best.group_name", ignorenulls=True).over(upto).alias("filled_group"))


def seller_day_groups(dated: DataFrame) -> DataFrame:
    """One row per (seller, obs_date) with ``filled_group``, the as-of group for that day."""
    return filled_groups(group_days(dated))


def group_as_of(requests: DataFrame, dated: DataFrame) -> DataFrame:
    """Attach ``filled_group`` to ``requests`` rows naming a ``seller`` and a ``day``.

    The group is the seller's latest known group on or before ``day`` (equal dates going to
    the higher ``obs_id``), also for days on which the seller has no rows. The distinct
    requested (seller, day) pairs are merged into each seller's sequence of days, after
    that day's rows, and take the last known group from a running window, so no request is
    paired with every earlier day. A NULL seller gets NULL. Other request columns are kept.
    """
    best = (
        _per_group_day(dated).where(F.col("group_name").isNotNull())
        .groupBy("seller", "obs_date")
        .agg(F.max(F.struct("_max_id", "group_name")).alias("_best"))
        .select("seller", F.col("obs_date").alias("_day"), F.col("_best.group_name").alias("_known"),
                F.lit(0).alias("_kind"))
    )
    asks = requests.where(F.col("seller").isNotNull()).select("seller", F.col("day").alias("_day")).distinct().select(
        "seller", "_day", F.lit(None).cast("string").alias("_known"), F.lit(1).alias("_kind")
    )
    upto = Window.partitionBy("seller").orderBy("_day", "_kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    answered = best.unionByName(asks).withColumn("filled_group", F.last("_known", ignorenulls=True).over(upto))
    answers = answered.where(F.col("_kind") == 1).select(
        F.col("seller").alias("_a_seller"), F.col("_day").alias("_a_day"), "filled_group"
    )
    same = (requests["seller"] == answers["_a_seller"]) & (requests["day"] == answers["_a_day"])
    return requests.join(answers, same, "left").drop("_a_seller", "_a_day")


def with_filled_group(rows: DataFrame, history: DataFrame | None = None, groups: DataFrame | None = None) -> DataFrame:
    """Attach ``filled_group`` to ``rows``, resolved over all dated rows of ``history``.

    ``history`` defaults to ``rows``; pass the full dated history when ``rows`` is a subset
    (the attribution must see every listing of the seller), or else ``groups``, the history's
    ``seller_day_groups`` from a table that is kept up to date. A NULL seller or a seller
    without an earlier known group gives NULL.
    """
    groups = seller_day_groups(rows if history is None else history) if groups is None else groups
    days = groups.select(
        F.col("seller").alias("_fill_seller"), F.col("obs_date").alias("_fill_date"), "filled_group"
    )
    cond = (rows["seller"] == days["_fill_seller"]) & (rows["obs_date"] == days["_fill_date"])
    return rows.join(days, cond, "left").drop("_fill_seller", "_fill_date")


def latest_group_per_seller(dated: DataFrame) -> DataFrame:
    """Each seller's newest group: that of its latest dated row, then highest ``obs_id``.

    The newest group may be NULL. Rows are first reduced by a hash aggregate to one per
    (seller, day, group); the max over a struct then runs on that reduction only.
    """
    latest = _per_group_day(dated).groupBy("seller").agg(
        F.max(F.struct("obs_date", "_max_id", "group_name")).alias("_latest")
    )
    return latest.select(
        "seller",
        F.col("_latest.obs_date").alias("latest_date"),
        F.col("_latest.group_name").alias("latest_group"),
    )


def restate_groups(rows: DataFrame, latest: DataFrame) -> DataFrame:
    """Rewrite each row's group to its seller's newest group where both are known and differ.

    Rows with a NULL seller or group, and sellers whose newest group is NULL, keep their
    value; the comparison is exact and case-sensitive.
    """
    lg = latest.select(F.col("seller").alias("_rs_seller"), "latest_group")
    joined = rows.join(lg, rows["seller"] == lg["_rs_seller"], "left")
    new_group = F.when(
        F.col("group_name").isNotNull()
        & F.col("latest_group").isNotNull()
        & (F.col("group_name") != F.col("latest_group")),
        F.col("latest_group"),
    ).otherwise(F.col("group_name"))
    return joined.withColumn("group_name", new_group).select(*rows.columns)


def with_lenient_split(df: DataFrame, group_col: str) -> DataFrame:
    client, rep = split_group_lenient(group_col)
    return df.withColumn("client", client).withColumn("representative", rep)


def with_strict_split(df: DataFrame, group_col: str = "group_name") -> DataFrame:
    client, rep = split_group_strict(group_col)
    return df.withColumn("client", client).withColumn("representative", rep)
