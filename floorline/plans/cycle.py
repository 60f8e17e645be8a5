"""The daily run as a whole, and the check of its reports before they are mailed."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorline.functions.notices import client_from_label
from floorline.operators.observations import dated_observations, resolve_run_date
from floorline.plans.daily import SUMMARY_COLUMNS, _restricted_run, restricted_report_rows, summary_report, summary_rows, write_client_reports
from floorline.plans.state import replace_state, restricted_state, violation_state
from floorline.session import run_folder
from floorline.sources.sinks import persist_and_read
from floorline.sources.tables import read_table

CYCLE_COLUMNS = ["report", *SUMMARY_COLUMNS[1:]]


def daily_compliance_cycle(spark: SparkSession, obs: DataFrame, restricted_obs: DataFrame, out: str, run_date: dt.date) -> DataFrame:
    """Replace both state tables under ``out``, build the day's reports from them and return the report rows.

    A rerun, for the same day or another, replaces the states of the last run and writes its reports
    to a new folder under ``out``. Reports without rows are not written.
    """
    reports = f"{out}/reports/{uuid.uuid4().hex}"
    violations = replace_state(spark, violation_state(obs, run_date), f"{out}/violation_state")
    restricted = replace_state(spark, restricted_state(restricted_obs, run_date), f"{out}/restricted_state")
    as_text = lambda state: state.withColumn("first_day", F.col("first_day").cast("string"))
    report = summary_report(summary_rows(obs, as_text(violations), run_date), run_date).withColumn("report_date", F.lit(run_date))
    summary = persist_and_read(spark, report, f"{reports}/summary", partition_by=["report_date"], sort_by=["section_no", "line_no"])
    clients, _ = write_client_reports(spark, restricted_report_rows(restricted_obs, as_text(restricted), run_date), f"{reports}/restricted", run_date)
    return summary.withColumn("report", F.lit("summary")).select(*CYCLE_COLUMNS).unionByName(
        clients.withColumn("report", F.lit("restricted")).select(*CYCLE_COLUMNS)
    )


def report_banner_check(spark: SparkSession, manifest: DataFrame) -> DataFrame:
    """Open every report that a manifest names, read its client back from the banner and count its rows.

    ``ready`` tells whether the report names a client and holds the rows the manifest promises.
    A missing report is an error. Only the paths, one a report, reach the driver.
    """
    paths = [r["path"] for r in manifest.select("path").collect()]
    if not paths:
        return manifest.select("client", "representative", "client_label", F.lit("").alias("greeting_name"), F.lit(0).cast("long").alias("rows_read"), F.lit(False).alias("ready"))
    opened = spark.read.schema("client string, representative string, client_banner string").parquet(*paths)
    read = opened.groupBy("client", "representative").agg(F.max("client_banner").alias("client_label"), F.count("*").alias("rows_read"))
    name = client_from_label("client_label")
    return manifest.select("client", "representative", "row_count").join(read, ["client", "representative"]).select(
        "client", "representative", "client_label", name.alias("greeting_name"), "rows_read",
        ((name != "") & (F.col("rows_read") == F.col("row_count"))).alias("ready"),
    )


def run_daily_compliance_cycle(spark: SparkSession, root: str, run_date: dt.date | None = None) -> DataFrame:
    obs, restricted = read_table(spark, root, "observations"), read_table(spark, root, "restricted_observations")
    day = resolve_run_date(dated_observations(obs), run_date)
    return daily_compliance_cycle(spark, obs, restricted, run_folder(spark, "daily_compliance_cycle"), day)


def run_report_banner_check(spark: SparkSession, root: str, run_date: dt.date | None = None) -> DataFrame:
    """Write the day's restricted reports and check each of them."""
    (_, manifest), _ = _restricted_run(spark, root, run_date)
    return report_banner_check(spark, manifest)
