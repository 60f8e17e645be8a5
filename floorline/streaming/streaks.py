"""Each listing's open under-floor streak, kept current as observations stream in.

Every micro-batch adds its counts per listing and day to a table of those that open streaks need; late
rows simply add to their own day. Counts of many batches are merged from time to time, which drops the
days before a listing last complied. So a batch writes no more than its own counts, and no state is
held between batches but the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from floorline.operators.observations import dated_observations
from floorline.operators.spread import tasks_for
from floorline.operators.streaks import DAY_COUNTS_SCHEMA, open_streaks, still_open, streak_days
from floorline.sources.versions import add_load, read_table_version


def start_open_streaks(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Add each batch of ``stream`` to the table at ``out``; a batch repeated after a stop counts once."""

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        add_load(batch.sparkSession, out, streak_days(dated_observations(batch)), f"{batch_id:012d}", still_open)

    w = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(add_batch)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def current_streaks(spark: SparkSession, out: str) -> DataFrame:
    """Each listing's open streak after the last batch."""
    days = read_table_version(spark, out, DAY_COUNTS_SCHEMA)
    return open_streaks(days.repartition(tasks_for(days), "listing_id"))
