"""Continuous maintenance of the date-partitioned observation history.

Rows may arrive weeks after their day; all are accepted (no watermark, no state), so a late
row simply lands in its own day's partition. Undated rows go to a quarantine table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from floorline.functions.dates import parse_day_first
from floorline.plans.loading import OBS_COLUMNS, read_history
from floorline.sources.schemas import OBSERVATIONS
from floorline.streaming import BATCH_BYTES


def observation_stream(spark: SparkSession, source: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Observation files arriving in ``source`` as a stream with the declared schema, ``batch_bytes`` of them at a time."""
    return (
        spark.readStream.schema(OBSERVATIONS).option("maxBytesPerTrigger", batch_bytes).parquet(source)
    )


def start_history_ingest(stream: DataFrame, history: str, quarantine: str, checkpoint: str,
                         available_now: bool = True) -> list[StreamingQuery]:
    """Start the history and quarantine queries; both use the exactly-once file sink."""
    parsed = stream.withColumn("_day", parse_day_first("obs_date"))
    dated = parsed.where(F.col("_day").isNotNull()).withColumn("obs_date", F.col("_day")).select(*OBS_COLUMNS)
    undated = parsed.where(F.col("_day").isNull()).select("obs_id", F.col("obs_date").alias("obs_date_raw"), "loaded_at")

    def sink(df: DataFrame, path: str, name: str, partition: list[str] | None):
        writer = df.writeStream.format("parquet").option("checkpointLocation", f"{checkpoint}/{name}")
        if partition:
            writer = writer.partitionBy(*partition)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start(path)

    return [sink(dated, history, "history", ["obs_date"]), sink(undated, quarantine, "quarantine", None)]


def history_table(spark: SparkSession, history: str) -> DataFrame:
    """The history as committed by the stream (the file sink's log decides what is visible)."""
    return read_history(spark, history)
