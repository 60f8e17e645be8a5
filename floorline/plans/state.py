"""State jobs: derive open streaks from history, replace the state tables, audit upstream drift."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorline.functions.groups import split_group_lenient
from floorline.operators.attribution import seller_day_groups
from floorline.operators.observations import dated_observations, resolve_run_date
from floorline.operators.presence import PRESENCE_SCHEMA, day_bitmaps, merged_bitmaps, trailing_runs
from floorline.operators.spread import tasks_for
from floorline.operators.state import parsed_state
from floorline.operators.streaks import DAY_COUNTS_SCHEMA, open_streaks, still_open, streak_days
from floorline.session import run_folder
from floorline.sources.tables import read_table
from floorline.sources.versions import add_load, read_table_version, replace_rows

STATE_COLUMNS = ["listing_id", "first_day", "streak_days"]
STATE_SCHEMA = "listing_id string, first_day date, streak_days long"


def violation_state(obs: DataFrame, run_date: dt.date) -> DataFrame:
    """Open under-floor streak per listing at ``run_date``, from history alone."""
    return open_streaks(streak_days(dated_observations(obs), tasks_for(obs)), run_date).select(*STATE_COLUMNS)


def restricted_state(restricted_obs: DataFrame, run_date: dt.date) -> DataFrame:
    """Consecutive snapshot days on sale per restricted listing at ``run_date``."""
    return trailing_runs(day_bitmaps(dated_observations(restricted_obs)), run_date).select(*STATE_COLUMNS)


def replace_state(spark: SparkSession, state: DataFrame, path: str) -> DataFrame:
    """Make ``state`` the content of the state table at ``path`` and return it read back.

    Readers see the old state or the new one, never half of it.
    """
    replace_rows(spark, path, state)
    return read_state(spark, path)


def read_state(spark: SparkSession, path: str) -> DataFrame:
    """The state written last by ``replace_state``."""
    return read_table_version(spark, path, STATE_SCHEMA)


def start_violation_state(spark: SparkSession, obs: DataFrame, path: str, run_date: dt.date) -> DataFrame:
    """Begin the violation state at ``path``, or begin it anew, from all history up to ``run_date``.

    Beside the ``state``, the table keeps each listing's ``days`` since it last complied, so that
    ``refresh_violation_state`` needs no history.
    """
    replace_rows(spark, f"{path}/days", still_open(streak_days(dated_observations(obs), tasks_for(obs)), run_date), run_date.isoformat())
    return _violation_state_from_days(spark, path, run_date)


def refresh_violation_state(spark: SparkSession, arrived: DataFrame, path: str, run_date: dt.date, load: str | None = None) -> DataFrame:
    """Bring the state at ``path`` up to ``run_date`` with the rows that ``arrived`` since the last refresh.

    The rows may be of any day: late ones revise the streaks they belong to. ``load`` names them, by
    default with the run date; names ascend. A refresh that is repeated replaces what it added before.
    """
    added = streak_days(dated_observations(arrived))
    add_load(spark, f"{path}/days", added, load or run_date.isoformat(), lambda days: still_open(days, run_date))
    return _violation_state_from_days(spark, path, run_date)


def _violation_state_from_days(spark: SparkSession, path: str, run_date: dt.date) -> DataFrame:
    days = read_table_version(spark, f"{path}/days", DAY_COUNTS_SCHEMA)
    return replace_state(spark, open_streaks(days, run_date).select(*STATE_COLUMNS), f"{path}/state")


def start_restricted_state(spark: SparkSession, obs: DataFrame, path: str, run_date: dt.date) -> DataFrame:
    """As ``start_violation_state``, for days on sale. The table keeps a bitmap of each listing's days."""
    replace_rows(spark, f"{path}/days", day_bitmaps(dated_observations(obs)), run_date.isoformat())
    return _restricted_state_from_days(spark, path, run_date)


def refresh_restricted_state(spark: SparkSession, arrived: DataFrame, path: str, run_date: dt.date, load: str | None = None) -> DataFrame:
    """As ``refresh_violation_state``, for days on sale. A late snapshot can join two runs into one."""
    add_load(spark, f"{path}/days", day_bitmaps(dated_observations(arrived)), load or run_date.isoformat(), merged_bitmaps)
    return _restricted_state_from_days(spark, path, run_date)


def _restricted_state_from_days(spark: SparkSession, path: str, run_date: dt.date) -> DataFrame:
    days = read_table_version(spark, f"{path}/days", PRESENCE_SCHEMA)
    return replace_state(spark, trailing_runs(days, run_date).select(*STATE_COLUMNS), f"{path}/state")


def attributed_open_violations(obs: DataFrame, run_date: dt.date) -> DataFrame:
    """Open streaks with the seller and as-of group of the listing's latest row up to run_date."""
    dated = dated_observations(obs).where(F.col("obs_date") <= F.lit(run_date))
    tasks = tasks_for(obs)
    streaks = open_streaks(streak_days(dated, tasks), run_date)
    # Hash-reduce to one row per (listing, day, seller) first; the struct maximum, which
    # Spark plans as a sort-based aggregate, then runs on that reduction only.
    latest = (
        dated.where(F.col("listing_id").isNotNull()).repartition(tasks, "listing_id", "obs_date")
        .groupBy("listing_id", "obs_date", "seller").agg(F.max("obs_id").alias("_max_id"))
        .repartition(tasks, "listing_id").groupBy("listing_id")
        .agg(F.max(F.struct("obs_date", "_max_id", "seller")).alias("_last"))
        .select(F.col("listing_id").alias("_last_listing"), F.col("_last.obs_date").alias("_last_date"),
                F.col("_last.seller").alias("seller"))
    )
    groups = seller_day_groups(dated).select(
        F.col("seller").alias("_g_seller"), F.col("obs_date").alias("_g_date"), "filled_group"
    )
    joined = (
        streaks.join(latest, streaks["listing_id"] == latest["_last_listing"], "inner")
        .join(groups, (F.col("seller") == F.col("_g_seller")) & (F.col("_last_date") == F.col("_g_date")), "left")
    )
    client, rep = split_group_lenient("filled_group")
    return joined.select(
        "listing_id", "first_day", "streak_days", "seller", "filled_group",
        client.alias("client"), rep.alias("representative"),
    )


def state_drift(upstream: DataFrame, derived: DataFrame) -> DataFrame:
    """Listing-by-listing comparison of the upstream state with the derived one.

    Exact repeats of an upstream row count once; a listing whose upstream rows differ is
    'conflicting' and shows no upstream values.
    """
    up = (
        parsed_state(upstream)
        .where(F.col("listing_id").isNotNull() & F.col("first_day").isNotNull())
        .select("listing_id", "first_day", "streak_days")
        .distinct()
        .groupBy("listing_id")
        .agg(
            F.count(F.lit(1)).alias("_versions"),
            F.min(F.struct("first_day", "streak_days")).alias("_row"),
        )
        .select(
            F.col("listing_id").alias("_up_listing"),
            F.col("_versions"),
            F.when(F.col("_versions") == 1, F.col("_row.first_day")).alias("upstream_first_day"),
            F.when(F.col("_versions") == 1, F.col("_row.streak_days")).alias("upstream_streak_days"),
        )
    )
    der = derived.select(
        F.col("listing_id").alias("_der_listing"),
        F.col("first_day").alias("derived_first_day"),
        F.col("streak_days").alias("derived_streak_days"),
    )
    both = up.join(der, up["_up_listing"] == der["_der_listing"], "full_outer")
    status = (
        F.when(F.col("_versions") > 1, "conflicting")
        .when(F.col("_der_listing").isNull(), "upstream_only")
        .when(F.col("_up_listing").isNull(), "derived_only")
        .when(
            (F.col("upstream_first_day") == F.col("derived_first_day"))
            & (F.col("upstream_streak_days") == F.col("derived_streak_days")),
            "match",
        )
        .otherwise("differs")
    )
    return both.select(
        F.coalesce("_up_listing", "_der_listing").alias("listing_id"),
        "upstream_first_day", "upstream_streak_days", "derived_first_day", "derived_streak_days",
        status.alias("status"),
    )


def run_violation_state_refresh(spark: SparkSession, root: str, run_date: dt.date | None = None, path: str | None = None) -> DataFrame:
    """Begin the state at ``path`` (default: a new one in the work folder) from all observations."""
    obs = read_table(spark, root, "observations")
    day = resolve_run_date(dated_observations(obs), run_date)
    return start_violation_state(spark, obs, path or run_folder(spark, "violation_state_refresh"), day)


def run_restricted_state_refresh(spark: SparkSession, root: str, run_date: dt.date | None = None, path: str | None = None) -> DataFrame:
    """Begin the state at ``path`` (default: a new one in the work folder) from all restricted observations."""
    obs = read_table(spark, root, "restricted_observations")
    day = resolve_run_date(dated_observations(obs), run_date)
    return start_restricted_state(spark, obs, path or run_folder(spark, "restricted_state_refresh"), day)


def run_attributed_open_violations(spark: SparkSession, root: str, run_date: dt.date | None = None) -> DataFrame:
    obs = read_table(spark, root, "observations")
    return attributed_open_violations(obs, resolve_run_date(dated_observations(obs), run_date))


def run_state_drift_audit(spark: SparkSession, root: str, run_date: dt.date | None = None) -> DataFrame:
    obs = read_table(spark, root, "observations")
    day = resolve_run_date(dated_observations(obs), run_date)
    return state_drift(read_table(spark, root, "violation_state"), violation_state(obs, day))
