"""History-wide compliance jobs: flags, islands, attribution, streaks and the detail report.

The detail report answers "which listings were under their floor, from when to when, and
whose client are they?" over all history, split into restricted and unrestricted reports.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorline.functions.dates import dated_title
from floorline.functions.groups import split_group_lenient
from floorline.functions.products import is_restricted, is_unmonitored
from floorline.operators.attribution import with_filled_group
from floorline.operators.islands import all_with_island
from floorline.operators.observations import dated_observations, is_violation, with_irregular
from floorline.operators.streaks import historical_streaks
from floorline.session import run_folder
from floorline.sources.sinks import persist_and_read
from floorline.sources.tables import read_table


def below_floor_flags(obs: DataFrame) -> DataFrame:
    """``irregular`` per observation: 1 strictly under the floor, else 0; dates not needed."""
    return with_irregular(obs).select("obs_id", "irregular")


def compliance_islands(obs: DataFrame) -> DataFrame:
    """Each dated row with its flag and island number."""
    flagged = all_with_island(with_irregular(dated_observations(obs)))
    return flagged.select("obs_id", "listing_id", "obs_date", "irregular", "island")


def seller_group_asof(obs: DataFrame, groups: DataFrame | None = None) -> DataFrame:
    """Each dated row with its seller's as-of group, worked out from ``obs`` unless ``groups`` has them.

    ``groups`` is what ``stored_seller_groups`` gives: with it, ``obs`` may be a part of the history.
    """
    return with_filled_group(dated_observations(obs), groups=groups).select("obs_id", "seller", "obs_date", "filled_group")


def violation_rows(obs: DataFrame) -> DataFrame:
    """Rows under the floor with a negative stored difference, with their island."""
    flagged = all_with_island(with_irregular(dated_observations(obs)))
    return flagged.where(is_violation()).select("obs_id", "listing_id", "obs_date", "island")


VIOLATION_STREAK_COLUMNS = [
    "listing_id", "product_code", "product", "price", "suggested_price", "price_diff",
    "link", "seller", "filled_group", "first_day", "last_day", "streak_days",
]


def violation_streaks(obs: DataFrame, groups: DataFrame | None = None) -> DataFrame:
    """Every historical streak before any category or exclusion filter; ``groups`` as in ``seller_group_asof``."""
    return historical_streaks(dated_observations(obs), groups).select(*VIOLATION_STREAK_COLUMNS)


DETAIL_COLUMNS = [
    "category", "product_code", "product", "price", "suggested_price", "price_diff", "link",
    "seller", "client", "representative", "first_day", "last_day", "streak_days", "listing_id",
]


def detail_report(obs: DataFrame, excluded: DataFrame) -> DataFrame:
    """The ``detail_lines`` of all streaks in ``obs``."""
    return detail_lines(historical_streaks(dated_observations(obs)), excluded)


def detail_lines(streaks: DataFrame, excluded: DataFrame) -> DataFrame:
    """Historical streaks with client and representative, tagged restricted or unrestricted.

    Unmonitored products and excluded listing ids are dropped after attribution, because an
    excluded listing still tells which group its seller belongs to. The exclusion is an
    anti-join, so NULL listing ids are kept.
    """
    client, rep = split_group_lenient("filled_group")
    ids = excluded.select(F.col("listing_id").alias("_excluded_id")).distinct()
    kept = (
        streaks.where(~is_unmonitored("product"))
        .join(ids, F.col("listing_id") == F.col("_excluded_id"), "left_anti")
        .withColumn("client", client)
        .withColumn("representative", rep)
        .withColumn("category", F.when(is_restricted("product"), "restricted").otherwise("unrestricted"))
    )
    return kept.select(*DETAIL_COLUMNS, "filled_group")


def detail_report_with_titles(detail: DataFrame, run_date: dt.date) -> DataFrame:
    return detail.withColumn("report_title", dated_title("Listings under the price floor", F.lit(run_date)))


def detail_order() -> list:
    """Report order: product, filled group, seller, NULLs first."""
    return [F.col(c).asc_nulls_first() for c in ("product", "filled_group", "seller")]


def run_below_floor_flags(spark: SparkSession, root: str) -> DataFrame:
    return below_floor_flags(read_table(spark, root, "observations"))


def run_compliance_islands(spark: SparkSession, root: str) -> DataFrame:
    return compliance_islands(read_table(spark, root, "observations"))


def run_seller_group_asof(spark: SparkSession, root: str) -> DataFrame:
    return seller_group_asof(read_table(spark, root, "observations"))


def run_violation_rows(spark: SparkSession, root: str) -> DataFrame:
    return violation_rows(read_table(spark, root, "observations"))


def run_violation_streaks(spark: SparkSession, root: str) -> DataFrame:
    return violation_streaks(read_table(spark, root, "observations"))


def run_detail_streak_report(spark: SparkSession, root: str, run_date: dt.date | None = None) -> DataFrame:
    """Write one report per category (none for an empty one) and return the report rows.

    Rows are range-partitioned and sorted by product, group and seller with NULLs first, so
    each category folder reads in report order.
    """
    detail = detail_report(read_table(spark, root, "observations"), read_table(spark, root, "excluded_listings"))
    titled = detail_report_with_titles(detail, run_date or dt.date.today())
    out = run_folder(spark, "detail_streak_report")
    written = persist_and_read(spark, titled, f"{out}/reports", partition_by=["category"], sort_by=detail_order())
    return written.select(*DETAIL_COLUMNS)
