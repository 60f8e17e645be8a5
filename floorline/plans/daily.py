"""Daily report jobs: the unrestricted summary and the per-client restricted reports.

Both trust the upstream state tables as they are: every matching state row yields a report
row, and there is no price test.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from floorline.functions.dates import dated_title
from floorline.functions.groups import report_id, report_key, split_group_strict
from floorline.functions.products import is_restricted, is_unmonitored
from floorline.functions.severity import severity_band
from floorline.operators.observations import dated_observations, resolve_run_date
from floorline.operators.sections import with_line_numbers, with_sections
from floorline.operators.state import join_state, report_day
from floorline.session import run_folder
from floorline.sources.sinks import persist_and_read, read_back, write_report
from floorline.sources.tables import read_table

STATE_JOIN_COLUMNS = [
    "obs_id", "listing_id", "price", "suggested_price", "price_diff", "product", "group_name", "first_day", "streak_days",
]


def state_join(obs: DataFrame, state: DataFrame, run_date: dt.date) -> DataFrame:
    """The report day's observations with first day and day count from every state row."""
    return join_state(report_day(dated_observations(obs), run_date), state)


def _unrestricted_assigned(joined: DataFrame) -> DataFrame:
    client, rep = split_group_strict("group_name")
    return (
        joined.where(~is_restricted("product") & ~is_unmonitored("product"))
        .withColumn("client", client)
        .withColumn("representative", rep)
    )


SUMMARY_COLUMNS = [
    "section_no", "representative", "client", "product_code", "product", "link", "seller", "price",
    "suggested_price", "price_diff", "first_day", "streak_days", "severity", "listing_id",
]


def summary_rows(obs: DataFrame, state: DataFrame, run_date: dt.date) -> DataFrame:
    """The day's unrestricted, assigned listings with section number and severity."""
    rows = _unrestricted_assigned(state_join(obs, state, run_date)).where(
        F.col("client").isNotNull() & F.col("representative").isNotNull()
    )
    return with_sections(rows, ["representative", "client"]).withColumn("severity", severity_band("streak_days"))


def summary_sections(obs: DataFrame, state: DataFrame, run_date: dt.date) -> DataFrame:
    """Each section with its position, row count and distinct listings."""
    return summary_rows(obs, state, run_date).groupBy("representative", "client", "section_no").agg(
        F.count(F.lit(1)).alias("row_count"), F.countDistinct("listing_id").alias("listings")
    ).select("representative", "client", "section_no", "row_count", "listings")


def client_severity_mix(obs: DataFrame, state: DataFrame, run_date: dt.date) -> DataFrame:
    """Per summary section, how many of the day's report lines fall in each severity band.

    The roll-up a manager reads before the per-listing report: one row per (representative,
    client) section, counted with map-side combinable conditional counts.
    """
    sev = F.col("severity")
    return summary_rows(obs, state, run_date).groupBy("representative", "client", "section_no").agg(
        F.count_if(sev == "green").alias("green_rows"),
        F.count_if(sev == "orange").alias("orange_rows"),
        F.count_if(sev == "red").alias("red_rows"),
        F.count_if(sev.isNull()).alias("unbanded_rows"),
        F.count(F.lit(1)).alias("row_count"),
    )


def unassigned_violations(obs: DataFrame, state: DataFrame, run_date: dt.date) -> DataFrame:
    """State-listed unrestricted rows of the day that the summary drops for lack of a group split."""
    rows = _unrestricted_assigned(state_join(obs, state, run_date)).where(F.col("client").isNull())
    return rows.select("obs_id", "listing_id", "seller", "group_name", "product", "first_day", "streak_days")


def summary_report(rows: DataFrame, run_date: dt.date) -> DataFrame:
    """Report layout: title, the two section banners and the line number within the section."""
    return with_line_numbers(rows, "section_no", ["product", "seller", "listing_id", "obs_id"]).select(
        dated_title("Listings under the price floor by representative", F.lit(run_date)).alias("report_title"),
        F.concat(F.lit("Representative: "), "representative").alias("representative_banner"),
        F.concat(F.lit("Client: "), "client").alias("client_banner"),
        "line_no", *SUMMARY_COLUMNS,
    )


RESTRICTED_COLUMNS = [
    "report_key", "client", "representative", "representative_label", "product_code", "product", "link", "seller",
    "price", "suggested_price", "price_diff", "first_day", "streak_days", "severity", "listing_id",
]

UNKNOWN_REPRESENTATIVE = "Desconhecido"


def restricted_report_rows(restricted_obs: DataFrame, restricted_state: DataFrame, run_date: dt.date) -> DataFrame:
    """The day's restricted listings per (client, representative), with report key and severity."""
    client, rep = split_group_strict("group_name")
    rows = (
        state_join(restricted_obs, restricted_state, run_date)
        .withColumn("client", client)
        .withColumn("representative", rep)
        .where(F.col("client").isNotNull() & F.col("representative").isNotNull())
    )
    return rows.select(
        report_key("client", "representative").alias("report_key"),
        "client", "representative",
        F.when(F.col("representative") == "", F.lit(UNKNOWN_REPRESENTATIVE)).otherwise(F.col("representative"))
        .alias("representative_label"),
        "product_code", "product", "link", "seller", "price", "suggested_price", "price_diff",
        "first_day", "streak_days", severity_band("streak_days").alias("severity"), "listing_id", "obs_id",
    )


MANIFEST_SCHEMA = StructType(
    [
        StructField("report_key", StringType()),
        StructField("client", StringType()),
        StructField("representative", StringType()),
        StructField("client_label", StringType()),
        StructField("path", StringType()),
        StructField("row_count", LongType()),
    ]
)

CLIENT_LABEL = "Cliente: "


def write_client_reports(spark: SparkSession, rows: DataFrame, out: str, run_date: dt.date) -> tuple[DataFrame, DataFrame]:
    """Write one report folder per report key and a manifest; return both read back.

    A folder is named by the ``report_id`` alone, since client names may hold characters that
    folder names can't. The manifest is aggregated from the written
    reports, so its row counts are what was persisted.
    """
    reports = f"{out}/reports"
    titled = with_line_numbers(rows, "report_key", ["product", "seller", "listing_id", "obs_id"]).withColumn(
        "report_title", dated_title("Restricted listings", F.lit(run_date))
    ).withColumn("client_banner", F.concat(F.lit(CLIENT_LABEL), "client")).withColumn("report", report_id("client", "representative"))
    schema = titled.schema
    write_report(titled, reports, partition_by=["report"], sort_by=["line_no"])
    written = read_back(spark, reports, schema)
    manifest = written.groupBy("report", "report_key", "client", "representative").agg(F.count(F.lit(1)).alias("row_count"))
    manifest = manifest.select(
        "report_key", "client", "representative",
        F.concat(F.lit(CLIENT_LABEL), "client").alias("client_label"),
        F.concat(F.lit(f"{reports}/report="), "report").alias("path"),
        "row_count",
    )
    manifest_path = f"{out}/manifest"
    manifest.write.parquet(manifest_path)
    return written, read_back(spark, manifest_path, MANIFEST_SCHEMA)


def _tables(spark: SparkSession, root: str, obs_name: str, state_name: str, run_date):
    obs = read_table(spark, root, obs_name)
    state = read_table(spark, root, state_name)
    return obs, state, resolve_run_date(dated_observations(obs), run_date)


def run_daily_state_join(spark: SparkSession, root: str, run_date: dt.date | None = None) -> DataFrame:
    obs, state, day = _tables(spark, root, "observations", "violation_state", run_date)
    return state_join(obs, state, day).select(*STATE_JOIN_COLUMNS)


def run_restricted_state_join(spark: SparkSession, root: str, run_date: dt.date | None = None) -> DataFrame:
    obs, state, day = _tables(spark, root, "restricted_observations", "restricted_state", run_date)
    return state_join(obs, state, day).select(*STATE_JOIN_COLUMNS)


def run_daily_summary_report(spark: SparkSession, root: str, run_date: dt.date | None = None) -> DataFrame:
    """Write the day's summary report (none for an empty day) and return its rows."""
    obs, state, day = _tables(spark, root, "observations", "violation_state", run_date)
    report = summary_report(summary_rows(obs, state, day), day).withColumn("report_date", F.lit(day))
    out = f"{run_folder(spark, 'daily_summary_report')}/summary"
    written = persist_and_read(spark, report, out, partition_by=["report_date"], sort_by=["section_no", "line_no"])
    return written.select(*SUMMARY_COLUMNS)


def run_summary_sections(spark: SparkSession, root: str, run_date: dt.date | None = None) -> DataFrame:
    obs, state, day = _tables(spark, root, "observations", "violation_state", run_date)
    return summary_sections(obs, state, day)


def run_client_severity_mix(spark: SparkSession, root: str, run_date: dt.date | None = None) -> DataFrame:
    obs, state, day = _tables(spark, root, "observations", "violation_state", run_date)
    return client_severity_mix(obs, state, day)


def run_unassigned_violations(spark: SparkSession, root: str, run_date: dt.date | None = None) -> DataFrame:
    obs, state, day = _tables(spark, root, "observations", "violation_state", run_date)
    return unassigned_violations(obs, state, day)


def _restricted_run(spark: SparkSession, root: str, run_date):
    obs, state, day = _tables(spark, root, "restricted_observations", "restricted_state", run_date)
    rows = restricted_report_rows(obs, state, day)
    return write_client_reports(spark, rows, run_folder(spark, "restricted_client_reports"), day), day


def run_restricted_client_reports(spark: SparkSession, root: str, run_date: dt.date | None = None) -> DataFrame:
    (written, _), _ = _restricted_run(spark, root, run_date)
    return written.select(*RESTRICTED_COLUMNS)


def run_client_report_manifest(spark: SparkSession, root: str, run_date: dt.date | None = None) -> DataFrame:
    (_, manifest), _ = _restricted_run(spark, root, run_date)
    return manifest
