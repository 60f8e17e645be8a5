"""Upkeep of the observation history: one clean row a listing and day, and gaps filled from exports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from floorline.functions.dates import parse_day_first
from floorline.operators.observations import dated_observations
from floorline.plans.loading import OBS_COLUMNS, OWN_BRAND, brand_export_rows, dated_schema
from floorline.session import run_folder, work_root
from floorline.sources.sinks import read_back, write_table
from floorline.sources.tables import read_table
from floorline.sources.versions import change, newest, read_parts, write_parts


def listing_day_history(spark: SparkSession, raw: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """``(history, aside)``: the row stored last for each listing and day, and all other rows as they came.

    The rows are written once under ``out``, a folder for each ``outcome``: ``kept``, ``replaced``
    or ``unplaced`` (no date or no listing id). Rows stored at one time are told apart by
    ``obs_id``. Only rows with listing and day are shuffled.
    """
    placed = F.col("_day").isNotNull() & F.col("listing_id").isNotNull()
    parsed = raw.withColumn("_day", parse_day_first("obs_date"))
    newest = Window.partitionBy("listing_id", "_day").orderBy(F.col("loaded_at").desc_nulls_last(), F.col("obs_id").desc_nulls_last())
    ranked = parsed.where(placed).withColumn("outcome", F.when(F.row_number().over(newest) == 1, "kept").otherwise("replaced"))
    marked = ranked.unionByName(parsed.where(~placed).withColumn("outcome", F.lit("unplaced")))
    schema = marked.schema
    write_table(marked, out, partition_by=["outcome"])
    written = read_back(spark, out, schema)
    history = written.where("outcome = 'kept'").withColumn("obs_date", F.col("_day")).select(*OBS_COLUMNS)
    return history, written.where("outcome <> 'kept'").select(*OBS_COLUMNS, "outcome")


def fill_history_gaps(spark: SparkSession, export: DataFrame, brand: str, history_path: str, rejects_path: str) -> None:
    """Add a brand's export rows to the history at ``history_path`` for listing-days that it lacks.

    Listing-days already there, from the daily capture or an earlier import, are left alone, so
    repeating an import adds nothing. All rows of a listing-day go to one file, so that a stopped
    import never leaves half of them. New ids follow the highest one in the history. Export rows
    without date or listing id are written to ``rejects_path``, a new folder for each import.
    """
    rows, undated = brand_export_rows(export, brand)
    raw = undated.select(F.col("obs_date_raw").alias("obs_date"), "listing_id", "product_code", "price", "link", "seller")
    unnamed = rows.where("listing_id IS NULL").select(F.col("obs_date").cast("string").alias("obs_date"), *raw.columns[1:])
    write_table(raw.unionByName(unnamed), rejects_path)
    history = read_gap_filled(spark, history_path)
    last_id = history.agg(F.coalesce(F.max("obs_id"), F.lit(0))).first()[0]
    missing = rows.where("listing_id IS NOT NULL").join(history.select("listing_id", "obs_date"), ["listing_id", "obs_date"], "left_anti")
    added = missing.repartitionByRange("obs_date", "listing_id").select(
        F.lit("export").alias("source"), (F.monotonically_increasing_id() + F.lit(last_id + 1)).alias("obs_id"),
        *[c for c in OBS_COLUMNS if c not in ("obs_id", "loaded_at")], F.localtimestamp().alias("loaded_at"),
    )
    write_table(added, history_path, partition_by=["obs_date"], mode="append")


def read_gap_filled(spark: SparkSession, history_path: str) -> DataFrame:
    """The history with the ``source`` of each row, ``daily`` or ``export``."""
    schema = dated_schema().add("source", "string")
    return read_back(spark, history_path, schema, ["source", *OBS_COLUMNS])


def start_history(raw: DataFrame, history_path: str) -> None:
    """Write the daily capture's dated rows as a new history that imports can add to."""
    rows = dated_observations(raw).select(F.lit("daily").alias("source"), *OBS_COLUMNS)
    write_table(rows.repartitionByRange("obs_date", "obs_id"), history_path, partition_by=["obs_date"], mode="errorifexists")


# Rows in one file of a compacted history at most.
FILE_ROWS = 1_000_000


def add_to_history(spark: SparkSession, raw: DataFrame, path: str, load: str) -> None:
    """Add the dated rows of one or more loads to the history at ``path``, a part for each load and day.

    The column ``load`` names each row's load. Loads may hold rows of any day. The history is a table
    kept in versions, so readers see all of the loads or none.
    """
    rows = dated_observations(raw).withColumn("day", F.col("obs_date")).select("day", F.col(load).alias("load"), *OBS_COLUMNS)
    sizes = rows.groupBy("load", "day").agg(F.ceil(F.count("*") / FILE_ROWS).alias("files"))
    file = F.pmod(F.xxhash64("obs_id"), F.col("files")).alias("file")  # more than one where a day's load is large
    spread = rows.join(F.broadcast(sizes), ["load", "day"]).select(*rows.columns, file).repartition("load", "day", "file").drop("file")
    change(spark, path, write_parts(spread, path, "day", "load"), drop=[])


def read_loaded_history(spark: SparkSession, path: str, days: list[dt.date] | None = None) -> DataFrame:
    """The history as it is now, or only its ``days``; the frame keeps this version whatever is written later."""
    _, parts = newest(spark, path)
    wanted = parts if days is None else [part for part in parts if part.key in {str(day) for day in days}]
    return read_parts(spark, path, wanted, dated_schema())


def compact_history(spark: SparkSession, path: str, file_rows: int = FILE_ROWS) -> None:
    """Rewrite the days whose rows lie in more files than they need, ``file_rows`` rows a file at most.

    All values stay as they are. Readers keep the version they opened, and loads that end while this
    runs are kept beside the merged files. If it is stopped, the history is as it was before. Days
    that lie in as few files as possible are not touched.

    Rows are numbered by day from their places in the files, so even a day that holds most rows is
    cut into full files by many tasks. Only the list of files goes to all workers; rows are shuffled once.
    """
    _, parts = newest(spark, path)
    file = F.col("_metadata.file_path")
    files = read_parts(spark, path, parts, dated_schema()).groupBy("obs_date", file.alias("_file")).agg(F.count("*").alias("_rows"))
    before = Window.partitionBy("obs_date").orderBy("_file")
    whole_day = Window.partitionBy("obs_date")
    placed = files.select(
        "_file", F.col("obs_date").cast("string").alias("_day"), (F.sum("_rows").over(before) - F.col("_rows")).alias("_before"),
        F.count("*").over(whole_day).alias("_files"), F.ceil(F.sum("_rows").over(whole_day) / file_rows).alias("_needed"),
    ).where("_files > _needed")
    work_root(spark)
    placed = placed.checkpoint()
    scattered = {row["_day"] for row in placed.select("_day").distinct().collect()}
    stale = [part for part in parts if part.key in scattered]
    if not stale:
        return
    rows = read_parts(spark, path, stale, dated_schema()).select("*", file.alias("_path"), F.col("_metadata.row_index").alias("_row"))
    numbered = rows.join(F.broadcast(placed.select("_file", "_before")), F.col("_path") == F.col("_file"))
    chunk = F.floor((F.col("_before") + F.col("_row")) / file_rows)
    merged = numbered.select(F.col("obs_date").alias("day"), chunk.alias("chunk"), *OBS_COLUMNS).repartition("day", "chunk")
    change(spark, path, write_parts(merged, path, "day", "chunk"), stale)


def run_listing_day_history(spark: SparkSession, root: str) -> DataFrame:
    return listing_day_history(spark, read_table(spark, root, "observations"), f"{run_folder(spark, 'listing_day_history')}/rows")[0]


def run_history_gap_fill(spark: SparkSession, root: str, brand: str = OWN_BRAND) -> DataFrame:
    """Start a history from the observations, import the exports into it and return it."""
    out = run_folder(spark, "history_gap_fill")
    start_history(read_table(spark, root, "observations"), f"{out}/history")
    fill_history_gaps(spark, read_table(spark, root, "brand_export"), brand, f"{out}/history", f"{out}/rejects")
    return read_gap_filled(spark, f"{out}/history")
