"""Analytical jobs over the observation history.

All of them aggregate with map-side combinable functions (count, sum, min, max, HyperLogLog,
quantile sketches), and distinct counts are taken in two levels (distinct keys first, then
counts), so hot sellers, listings or days never pile up in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from floorline.functions.dates import parse_day_first
from floorline.functions.groups import split_group_lenient
from floorline.functions.products import is_restricted, is_unmonitored
from floorline.operators.islands import listing_days
from floorline.operators.observations import (
    below_floor,
    dated_observations,
    is_violation,
    resolve_run_date,
    with_irregular,
)
from floorline.operators.state import report_day
from floorline.sources.tables import read_table


def _relative_gap() -> F.Column:
    return (F.col("suggested_price") - F.col("price")).cast("double") / F.col("suggested_price").cast("double")


def approx_listings_per_client(obs: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct under-floor listings per client and month."""
    client, _ = split_group_lenient("group_name")
    rows = dated_observations(obs).where(
        F.col("listing_id").isNotNull() & F.col("group_name").isNotNull() & below_floor()
    )
    return rows.groupBy(client.alias("client"), F.date_format("obs_date", "yyyy-MM").alias("obs_month")).agg(
        F.approx_count_distinct("listing_id", rsd=relative_error).alias("listings")
    )


def price_gap_quantiles(obs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of the relative gap under the floor per product.

    With ``accuracy`` 10000 the rank error is at most n/10000, well inside 1% of n.
    """
    rows = obs.where(below_floor() & (F.col("suggested_price") > 0)).withColumn("gap", _relative_gap())
    q = rows.groupBy("product_code").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("gap", [0.5, 0.9], accuracy).alias("_q")
    )
    return q.select("product_code", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def listing_time_online(obs: DataFrame) -> DataFrame:
    """First and last day seen, distinct days, span and whether any row offers a restricted product."""
    rows = dated_observations(obs).where(F.col("listing_id").isNotNull())
    days = rows.groupBy("listing_id", "obs_date").agg(F.max(is_restricted("product")).alias("_r"))
    per = days.groupBy("listing_id").agg(
        F.min("obs_date").alias("first_seen"), F.max("obs_date").alias("last_seen"),
        F.count(F.lit(1)).alias("days_seen"), F.max("_r").alias("restricted"),
    )
    return per.select(
        "listing_id", "first_seen", "last_seen", "days_seen",
        (F.datediff("last_seen", "first_seen") + 1).alias("span_days"), "restricted",
    )


def restricted_exposure_by_seller(restricted_obs: DataFrame) -> DataFrame:
    """Restricted listings, listing-days and first/last day per seller."""
    rows = dated_observations(restricted_obs).where(
        is_restricted("product") & F.col("seller").isNotNull() & F.col("listing_id").isNotNull()
    )
    pairs = rows.select("seller", "listing_id", "obs_date").distinct()
    return pairs.groupBy("seller").agg(
        F.countDistinct("listing_id").alias("listings"), F.count(F.lit(1)).alias("listing_days"),
        F.min("obs_date").alias("first_seen"), F.max("obs_date").alias("last_seen"),
    )


def restricted_relisting(restricted_obs: DataFrame, min_missed: int = 1) -> DataFrame:
    """Restricted listings that come back on sale after missing at least ``min_missed`` snapshot days.

    Snapshot days are the distinct dates present in the table; a calendar day without any
    rows breaks nothing. Each return gives one row: the day last seen before the gap, the
    day of return and how many snapshot days were missed. The dates are numbered in one
    ordered window over a calendar-bounded table (one row per day), broadcast to the
    per-(listing, day) rows, and each listing's window is bounded by its days on sale.
    """
    dated = dated_observations(restricted_obs)
    snapshots = dated.select("obs_date").distinct().withColumn(
        "snap_no", F.row_number().over(Window.orderBy("obs_date"))
    )
    on_sale = dated.where(is_restricted("product") & F.col("listing_id").isNotNull()).select(
        "listing_id", "obs_date"
    ).distinct()
    numbered = on_sale.join(F.broadcast(snapshots), "obs_date")
    w = Window.partitionBy("listing_id").orderBy("snap_no")
    seq = numbered.select(
        "listing_id",
        F.lag("obs_date").over(w).alias("last_seen_before"),
        F.col("obs_date").alias("returned_on"),
        (F.col("snap_no") - F.lag("snap_no").over(w) - 1).cast("bigint").alias("missed_snapshots"),
    )
    return seq.where(F.col("missed_snapshots") >= min_missed)


def seller_price_undercut_depth(obs: DataFrame) -> DataFrame:
    """Per seller and month: rows under the floor, their listings, and the mean and worst gap.

    The gap is how far under the floor a row is, as a share of the floor; rows with a floor
    of zero or less carry no share and are left out. All aggregates combine map-side, and
    the distinct listing count runs in two levels.
    """
    rows = dated_observations(obs).where(
        F.col("seller").isNotNull() & below_floor() & (F.col("suggested_price") > 0)
    )
    return rows.groupBy("seller", F.date_format("obs_date", "yyyy-MM").alias("obs_month")).agg(
        F.count(F.lit(1)).alias("under_floor_rows"),
        F.countDistinct("listing_id").alias("listings"),
        F.avg(_relative_gap()).alias("mean_gap"),
        F.max(_relative_gap()).alias("max_gap"),
    )


def listing_migration(restricted_obs: DataFrame) -> DataFrame:
    """Restricted listings whose seller changes between consecutive days on which they appear.

    A day's seller is that of the listing's last row that day (highest ``obs_id``); days
    whose last row has no seller are skipped. Each change gives one row: the previous
    seller and its last day, the new seller and the day it appeared, and the gap in days.
    Rows are first hash-reduced to one per (listing, day, seller), so the ordered window
    runs over a listing's days, never over its raw rows.
    """
    rows = dated_observations(restricted_obs).where(
        is_restricted("product") & F.col("listing_id").isNotNull()
    )
    per_day = (
        rows.groupBy("listing_id", "obs_date", "seller").agg(F.max("obs_id").alias("_max_id"))
        .groupBy("listing_id", "obs_date").agg(F.max(F.struct("_max_id", "seller")).alias("_last"))
        .select("listing_id", "obs_date", F.col("_last.seller").alias("seller"))
        .where(F.col("seller").isNotNull())
    )
    w = Window.partitionBy("listing_id").orderBy("obs_date")
    seq = per_day.select(
        "listing_id",
        F.lag("seller").over(w).alias("previous_seller"),
        F.lag("obs_date").over(w).alias("last_seen_before"),
        "seller",
        F.col("obs_date").alias("seen_on"),
    )
    return seq.where(F.col("previous_seller").isNotNull() & (F.col("previous_seller") != F.col("seller"))).withColumn(
        "gap_days", F.datediff("seen_on", "last_seen_before")
    )


def daily_compliance_rates(obs: DataFrame) -> DataFrame:
    """Per day: listings observed, listings under the floor and their share."""
    rows = dated_observations(obs).where(F.col("listing_id").isNotNull())
    per_listing = rows.groupBy("obs_date", "listing_id").agg(F.max(below_floor()).alias("_under"))
    per_day = per_listing.groupBy("obs_date").agg(
        F.count(F.lit(1)).alias("listings"), F.count_if("_under").alias("under_floor_listings")
    )
    return per_day.withColumn("share", F.col("under_floor_listings").cast("double") / F.col("listings"))


def client_violation_counts(obs: DataFrame, run_date: dt.date) -> DataFrame:
    """For one day, per client and representative of the rows' own group: listings and under-floor listings."""
    client, rep = split_group_lenient("group_name")
    rows = report_day(dated_observations(obs), run_date).where(
        F.col("listing_id").isNotNull() & ~is_unmonitored("product")
    )
    per_listing = rows.groupBy(client.alias("client"), rep.alias("representative"), "listing_id").agg(
        F.max(below_floor()).alias("_under")
    )
    return per_listing.groupBy("client", "representative").agg(
        F.count(F.lit(1)).alias("listings"), F.count_if("_under").alias("under_floor_listings")
    )


def seller_violation_history(obs: DataFrame) -> DataFrame:
    """Per seller over all history: listings, violating listings, violation rows, streaks, longest."""
    rows = dated_observations(obs).where(F.col("seller").isNotNull() & F.col("listing_id").isNotNull())
    flagged = with_irregular(rows)
    # Islands are per (listing, day), so raw rows are reduced to one row per (seller, listing,
    # day) before the island join; the join moves summaries, never raw rows.
    per_day = flagged.groupBy("seller", "listing_id", "obs_date").agg(F.count_if(is_violation()).alias("_day_v"))
    islands = listing_days(flagged).select(
        F.col("listing_id").alias("_i_listing"), F.col("obs_date").alias("_i_date"), "island"
    )
    located = per_day.join(
        islands, (per_day["listing_id"] == islands["_i_listing"]) & (per_day["obs_date"] == islands["_i_date"])
    )
    per_island = located.groupBy("seller", "listing_id", "island").agg(F.sum("_day_v").alias("_v"))
    return per_island.groupBy("seller").agg(
        F.countDistinct("listing_id").alias("listings"),
        F.countDistinct(F.when(F.col("_v") > 0, F.col("listing_id"))).alias("violating_listings"),
        F.sum("_v").cast("bigint").alias("violation_rows"),
        F.count_if(F.col("_v") > 0).alias("streaks"),
        F.max("_v").cast("bigint").alias("longest_streak"),
    )


def product_floor_breaches(obs: DataFrame, run_date: dt.date) -> DataFrame:
    """For one day, per product code: listings, under-floor listings, lowest such price and deepest gap."""
    rows = report_day(dated_observations(obs), run_date).where(F.col("listing_id").isNotNull())
    under = below_floor() & (F.col("suggested_price") > 0)
    return rows.groupBy("product_code").agg(
        F.countDistinct("listing_id").alias("listings"),
        F.countDistinct(F.when(under, F.col("listing_id"))).alias("under_floor_listings"),
        F.min(F.when(under, F.col("price"))).alias("min_price"),
        F.max(F.when(under, _relative_gap())).alias("max_gap"),
    )


def floor_price_history(obs: DataFrame) -> DataFrame:
    """Each product's floors with the days each was seen in force."""
    rows = dated_observations(obs).where(F.col("suggested_price").isNotNull())
    return rows.groupBy("product_code", "suggested_price").agg(
        F.min("obs_date").alias("first_seen"), F.max("obs_date").alias("last_seen"),
        F.count(F.lit(1)).alias("row_count"), F.countDistinct("listing_id").alias("listings"),
    )


VERSION_COLUMNS = [
    "obs_date_raw", "product_code", "product", "price", "suggested_price", "price_diff", "link", "seller", "group_name",
]


def duplicate_observations(obs: DataFrame) -> DataFrame:
    """Listing-days stored more than once: rows, distinct versions and distinct prices.

    Versions compare every column but ``obs_id`` and ``loaded_at``, with the date as stored
    text and NULLs equal, so a reload with another date spelling is a second version.
    """
    rows = obs.where(F.col("listing_id").isNotNull()).select(
        "listing_id", parse_day_first("obs_date").alias("day"), F.col("obs_date").alias("obs_date_raw"),
        *VERSION_COLUMNS[1:],
    ).where(F.col("day").isNotNull())
    versions = rows.groupBy("listing_id", "day", *VERSION_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    per_day = versions.groupBy("listing_id", "day").agg(
        F.sum("_n").cast("bigint").alias("row_count"), F.count(F.lit(1)).alias("versions"),
        F.countDistinct("price").alias("prices"),
    )
    return per_day.where(F.col("row_count") >= 2).select(
        "listing_id", F.col("day").alias("obs_date"), "row_count", "versions", "prices"
    )


def late_arrival_report(obs: DataFrame) -> DataFrame:
    """Per day: rows, rows stored a day or more late, and the greatest lag in days."""
    rows = dated_observations(obs).withColumn("_lag", F.datediff(F.to_date("loaded_at"), F.col("obs_date")))
    return rows.groupBy("obs_date").agg(
        F.count(F.lit(1)).alias("row_count"), F.count_if(F.col("_lag") >= 1).alias("late_rows"),
        F.max("_lag").cast("int").alias("max_lag_days"),
    )


def price_change_events(obs: DataFrame) -> DataFrame:
    """Changes of a listing's price between consecutive clean days (one price that day)."""
    rows = dated_observations(obs).where(F.col("listing_id").isNotNull() & F.col("price").isNotNull())
    days = rows.groupBy("listing_id", "obs_date").agg(F.min("price").alias("_lo"), F.max("price").alias("_hi"))
    clean = days.where(F.col("_lo") == F.col("_hi")).select("listing_id", "obs_date", F.col("_lo").alias("price"))
    w = Window.partitionBy("listing_id").orderBy("obs_date")
    seq = clean.select(
        "listing_id", "obs_date", F.lag("obs_date").over(w).alias("prev_date"),
        F.lag("price").over(w).alias("prev_price"), "price",
    )
    return seq.where(F.col("prev_price").isNotNull() & (F.col("prev_price") != F.col("price")))


def export_history_reconcile(export: DataFrame, obs: DataFrame, brand: str) -> DataFrame:
    """Per export capture day: listings in the export, in the history, in both and in one only."""
    exp = dated_observations(export.where(F.col("brand") == F.lit(brand))).where(
        F.col("listing_id").isNotNull()
    ).select("obs_date", "listing_id").distinct()
    # Capture days are one per month, so this side is calendar-bounded.
    capture_days = exp.select("obs_date").distinct()
    hist = (
        dated_observations(obs).where(F.col("listing_id").isNotNull()).select("obs_date", "listing_id")
        .join(F.broadcast(capture_days), "obs_date", "left_semi").distinct()
    )
    both = exp.withColumn("_e", F.lit(True)).join(
        hist.withColumn("_h", F.lit(True)), ["obs_date", "listing_id"], "full_outer"
    )
    return both.groupBy("obs_date").agg(
        F.count_if(F.col("_e").isNotNull()).alias("export_listings"),
        F.count_if(F.col("_h").isNotNull()).alias("history_listings"),
        F.count_if(F.col("_e").isNotNull() & F.col("_h").isNotNull()).alias("both"),
        F.count_if(F.col("_e").isNotNull() & F.col("_h").isNull()).alias("only_export"),
        F.count_if(F.col("_e").isNull() & F.col("_h").isNotNull()).alias("only_history"),
    )


def excluded_ids_audit(excluded: DataFrame, obs: DataFrame) -> DataFrame:
    """Each listed bad id: how often listed, matching rows, last day seen and whether it matches."""
    ids = excluded.groupBy("listing_id").agg(F.count(F.lit(1)).alias("entries"))
    hits = (
        obs.join(ids.select("listing_id"), "listing_id", "left_semi")
        .groupBy("listing_id")
        .agg(F.count(F.lit(1)).alias("_n"), F.max(parse_day_first("obs_date")).alias("last_seen"))
    )
    joined = ids.join(hits, "listing_id", "left")
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("bigint")
    return joined.select("listing_id", "entries", n.alias("observations"), "last_seen", (n > 0).alias("matched"))


def _obs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "observations")


def _day(obs: DataFrame, run_date):
    return resolve_run_date(dated_observations(obs), run_date)


def run_approx_listings_per_client(spark: SparkSession, root: str) -> DataFrame:
    return approx_listings_per_client(_obs(spark, root))


def run_price_gap_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return price_gap_quantiles(_obs(spark, root))


def run_listing_time_online(spark: SparkSession, root: str) -> DataFrame:
    return listing_time_online(_obs(spark, root))


def run_restricted_exposure_by_seller(spark: SparkSession, root: str) -> DataFrame:
    return restricted_exposure_by_seller(read_table(spark, root, "restricted_observations"))


def run_restricted_relisting(spark: SparkSession, root: str) -> DataFrame:
    return restricted_relisting(read_table(spark, root, "restricted_observations"))


def run_seller_price_undercut_depth(spark: SparkSession, root: str) -> DataFrame:
    return seller_price_undercut_depth(_obs(spark, root))


def run_listing_migration(spark: SparkSession, root: str) -> DataFrame:
    return listing_migration(read_table(spark, root, "restricted_observations"))


def run_daily_compliance_rates(spark: SparkSession, root: str) -> DataFrame:
    return daily_compliance_rates(_obs(spark, root))


def run_client_violation_counts(spark: SparkSession, root: str, run_date: dt.date | None = None) -> DataFrame:
    obs = _obs(spark, root)
    return client_violation_counts(obs, _day(obs, run_date))


def run_seller_violation_history(spark: SparkSession, root: str) -> DataFrame:
    return seller_violation_history(_obs(spark, root))


def run_product_floor_breaches(spark: SparkSession, root: str, run_date: dt.date | None = None) -> DataFrame:
    obs = _obs(spark, root)
    return product_floor_breaches(obs, _day(obs, run_date))


def run_floor_price_history(spark: SparkSession, root: str) -> DataFrame:
    return floor_price_history(_obs(spark, root))


def run_duplicate_observations(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_observations(_obs(spark, root))


def run_late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    return late_arrival_report(_obs(spark, root))


def run_price_change_events(spark: SparkSession, root: str) -> DataFrame:
    return price_change_events(_obs(spark, root))


OWN_BRAND = "VOXTRA"


def run_export_history_reconcile(spark: SparkSession, root: str, brand: str = OWN_BRAND) -> DataFrame:
    return export_history_reconcile(read_table(spark, root, "brand_export"), _obs(spark, root), brand)


def run_excluded_ids_audit(spark: SparkSession, root: str) -> DataFrame:
    return excluded_ids_audit(read_table(spark, root, "excluded_listings"), _obs(spark, root))


def price_diff_audit(obs: DataFrame) -> DataFrame:
    """Rows whose stored difference is missing or differs from price minus floor (exact decimals)."""
    expected = F.col("price") - F.col("suggested_price")
    known = F.col("price").isNotNull() & F.col("suggested_price").isNotNull()
    bad = known & (F.col("price_diff").isNull() | (F.col("price_diff") != expected))
    return obs.where(bad).select(
        "obs_id", "listing_id", "price", "suggested_price", "price_diff", expected.alias("expected_diff")
    )


def product_categories(obs: DataFrame) -> DataFrame:
    """Each distinct product name (NULL included) with its category and row count."""
    from floorline.functions.products import product_category

    counts = obs.groupBy("product").agg(F.count(F.lit(1)).alias("row_count"))
    return counts.select("product", product_category("product").alias("category"), "row_count")


def severity_bands(state: DataFrame) -> DataFrame:
    """Each distinct streak length in the state table with its colour band and row count."""
    from floorline.functions.severity import severity_band

    counts = state.groupBy("streak_days").agg(F.count(F.lit(1)).alias("row_count"))
    return counts.select("streak_days", severity_band("streak_days").alias("severity"), "row_count")


def run_price_diff_audit(spark: SparkSession, root: str) -> DataFrame:
    return price_diff_audit(_obs(spark, root))


def run_product_category(spark: SparkSession, root: str) -> DataFrame:
    return product_categories(_obs(spark, root))


def run_severity_bands(spark: SparkSession, root: str) -> DataFrame:
    return severity_bands(read_table(spark, root, "violation_state"))
