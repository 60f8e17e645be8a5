"""Running per-day observation counts, late rows included.

Every micro-batch adds its counts per day and listing to a table kept in versions; a late row updates its
own day however late it is. Counts of many batches are merged from time to time, so the table grows
with the listings seen a day, not with the batches, and no state is held between batches but the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from floorline.operators.observations import below_floor, dated_observations
from floorline.sources.versions import add_load, read_table_version

COUNTS_SCHEMA = "obs_date date, listing_id string, row_count long, under_floor_rows long"


def merged_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("obs_date", "listing_id").agg(
        F.sum("row_count").alias("row_count"), F.sum("under_floor_rows").alias("under_floor_rows")
    )


def start_daily_counts(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Add each batch's counts to the table at ``out``; a batch repeated after a stop counts once."""

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        counts = dated_observations(batch).groupBy("obs_date", "listing_id").agg(
            F.count("*").alias("row_count"), F.count_if(below_floor()).alias("under_floor_rows")
        )
        add_load(batch.sparkSession, out, counts, f"{batch_id:012d}", merged_counts)

    w = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(add_batch)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def daily_counts(spark: SparkSession, out: str) -> DataFrame:
    """Each day's rows, rows under the floor and listings after the last batch."""
    return merged_counts(read_table_version(spark, out, COUNTS_SCHEMA)).groupBy("obs_date").agg(
        F.sum("row_count").alias("row_count"), F.sum("under_floor_rows").alias("under_floor_rows"), F.count("listing_id").alias("listings")
    )
