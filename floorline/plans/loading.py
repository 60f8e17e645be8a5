"""Loading jobs: typed observation history, state tables, brand exports and daily snapshots.

Every reader uses the declared schema. Rows whose date text does not name a day are kept
aside in a reject table with their raw text, never silently dropped.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorline.functions.dates import parse_day_first
from floorline.operators.observations import dated_observations, resolve_run_date, typed_observations
from floorline.operators.state import report_day
from floorline.session import run_folder
from floorline.sources.schemas import OBSERVATIONS
from floorline.sources.sinks import write_table
from floorline.sources.tables import read_table
from floorline.sources.versions import add_load, read_table_version

OBS_COLUMNS = OBSERVATIONS.fieldNames()


def observation_load(raw: DataFrame, rejects_path: str | None = None) -> DataFrame:
    """Dated observations with ``obs_date`` as a date; undated rows go to ``rejects_path``."""
    dated, rejects = typed_observations(raw)
    if rejects_path:
        write_table(rejects.select("obs_id", "obs_date_raw"), rejects_path)
    return dated.select(*OBS_COLUMNS)


def violation_state_load(price_state: DataFrame, restricted_state: DataFrame, rejects_path: str | None = None) -> DataFrame:
    """Both upstream state tables, tagged by scope, with ``first_day`` parsed beside its raw text."""
    both = price_state.select(F.lit("price").alias("scope"), "*").unionByName(
        restricted_state.select(F.lit("restricted").alias("scope"), "*")
    )
    loaded = both.select(
        "scope", "listing_id", parse_day_first("first_day").alias("first_day"),
        F.col("first_day").alias("first_day_raw"), "streak_days",
    )
    if rejects_path:
        write_table(loaded.where(F.col("first_day").isNull()), rejects_path)
    return loaded


EXPORT_COLUMNS = [
    "listing_id", "obs_date", "product_code", "product", "price", "suggested_price", "price_diff",
    "link", "seller", "group_name",
]


def brand_export_rows(export: DataFrame, brand: str) -> tuple[DataFrame, DataFrame]:
    """Observation rows of one brand from a brand-blind export, and its undated rejects.

    The brand is matched exactly; there is no price filter, so fairly priced restricted
    listings stay. The difference is derived as price minus floor. Rows equal in every
    output column collapse, including rows that only wrote the date differently.
    """
    own = export.where(F.col("brand") == F.lit(brand))
    dated, rejects = typed_observations(own)
    rows = dated.withColumn(
        "price_diff", (F.col("price") - F.col("suggested_price")).cast("decimal(18,2)")
    ).select(*EXPORT_COLUMNS).distinct()
    return rows, rejects


def brand_export_import(spark: SparkSession, export: DataFrame, brand: str, history_path: str, rejects_path: str, load: str = "") -> DataFrame:
    """Add a brand's export rows to the history at ``history_path`` and return it; rejects are written aside.

    The history is a table kept in versions. ``load`` names the export, in ascending order such as by month;
    importing it again replaces its rows.
    """
    rows, rejects = brand_export_rows(export, brand)
    write_table(rejects, rejects_path)
    add_load(spark, history_path, rows, load, merge=lambda loads: loads)
    return read_table_version(spark, history_path, rows.schema)


def ingest_snapshots(spark: SparkSession, raw: DataFrame, history_path: str, days: Iterable[dt.date] | None = None) -> list[dt.date]:
    """Write the snapshots of ``days`` (all dated days when None) into a date-partitioned history.

    A requested day without rows gets a marker without values, which readers skip: it replaces
    what the day held before.

    Each day is one ``obs_date`` partition, written with dynamic partition overwrite: ingesting
    a day again replaces exactly that day, and other days are untouched. The write commits
    atomically per job, so a stopped run is repaired by running it again; repeats in
    ``days`` are harmless. Returns the days requested, sorted and distinct.

    Rows are range-partitioned on (date, ``obs_id``) before the write, so every task holds a
    bounded, contiguous slice and writes files for one or two days; a day with a large share
    of all rows is spread over many tasks instead of landing in one.
    """
    dated = dated_observations(raw).select(*OBS_COLUMNS)
    wanted = sorted(set(days)) if days is not None else None
    if wanted is not None:
        if not wanted:
            return []
        marks = raw.sparkSession.createDataFrame([(day,) for day in wanted], "obs_date date")
        dated = dated.where(F.col("obs_date").isin(wanted)).unionByName(marks, allowMissingColumns=True)
    (
        dated.repartitionByRange("obs_date", "obs_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("obs_date")
        .parquet(history_path)
    )
    return wanted if wanted is not None else []


def read_history(spark: SparkSession, history_path: str) -> DataFrame:
    """The partitioned history read back with the typed observation schema."""
    typed = OBSERVATIONS.fieldNames()
    schema = dated_schema()
    rows = spark.read.schema(schema).parquet(history_path).select(*typed)
    return rows.where(F.col("obs_id").isNotNull() | F.col("listing_id").isNotNull() | F.col("loaded_at").isNotNull())


def dated_schema():
    from pyspark.sql.types import DateType, StructField, StructType

    return StructType([StructField(f.name, DateType()) if f.name == "obs_date" else f for f in OBSERVATIONS.fields])


def observation_date_parse(raw: DataFrame) -> DataFrame:
    """Each distinct stored date text with the day it names and how many rows carry it.

    Counting first means the parse runs once per distinct text, not once per row.
    """
    texts = raw.groupBy("obs_date").agg(F.count(F.lit(1)).alias("row_count"))
    return texts.select(
        F.col("obs_date").alias("obs_date_raw"), parse_day_first("obs_date").alias("obs_date"), "row_count"
    )


def report_day_observations(raw: DataFrame, run_date: dt.date) -> DataFrame:
    return report_day(dated_observations(raw), run_date).select(*OBS_COLUMNS)


def excluded_listing_drop(raw: DataFrame, excluded: DataFrame) -> DataFrame:
    """Observations whose listing id is not excluded; NULL ids never match and are kept."""
    ids = excluded.select(F.col("listing_id").alias("_excluded_id")).distinct()
    return raw.join(ids, raw["listing_id"] == ids["_excluded_id"], "left_anti").select(*OBS_COLUMNS)


def run_observation_load(spark: SparkSession, root: str) -> DataFrame:
    out = run_folder(spark, "observation_load")
    return observation_load(read_table(spark, root, "observations"), f"{out}/rejects")


def run_violation_state_load(spark: SparkSession, root: str) -> DataFrame:
    out = run_folder(spark, "violation_state_load")
    return violation_state_load(
        read_table(spark, root, "violation_state"), read_table(spark, root, "restricted_state"), f"{out}/rejects"
    )


OWN_BRAND = "VOXTRA"


def run_brand_export_import(spark: SparkSession, root: str, brand: str = OWN_BRAND) -> DataFrame:
    out = run_folder(spark, "brand_export_import")
    return brand_export_import(spark, read_table(spark, root, "brand_export"), brand, f"{out}/history", f"{out}/rejects")


def run_snapshot_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Ingest every dated day of the observations and return the history read back."""
    history = f"{run_folder(spark, 'snapshot_ingest')}/history"
    ingest_snapshots(spark, read_table(spark, root, "observations"), history)
    return read_history(spark, history)


def run_observation_date_parse(spark: SparkSession, root: str) -> DataFrame:
    return observation_date_parse(read_table(spark, root, "observations"))


def run_report_day_observations(spark: SparkSession, root: str, run_date: dt.date | None = None) -> DataFrame:
    raw = read_table(spark, root, "observations")
    return report_day_observations(raw, resolve_run_date(dated_observations(raw), run_date))


def run_excluded_listing_drop(spark: SparkSession, root: str) -> DataFrame:
    return excluded_listing_drop(read_table(spark, root, "observations"), read_table(spark, root, "excluded_listings"))
