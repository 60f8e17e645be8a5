"""History stored in buckets by listing, so that jobs that follow each listing over time need no shuffle.

The table is a bucketed Parquet table of Spark's own catalog. Without a metastore the catalog forgets it
with the session; ``open_buckets`` names the files again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorline.operators.observations import dated_observations


def write_buckets(obs: DataFrame, table: str, path: str, buckets: int) -> None:
    """Store the dated rows of ``obs`` as ``table`` at ``path``, or add them if the table is there.

    A bucket should fit a task: take one for every 100 MB or so. Each write adds one file to a bucket. Rows
    without listing id share a bucket, but are written by many tasks.
    """
    spread = F.when(F.col("listing_id").isNull(), F.col("obs_id").cast("string")).otherwise(F.col("listing_id"))
    rows = dated_observations(obs).repartition(buckets, spread)
    rows.write.mode("append").bucketBy(buckets, "listing_id").sortBy("listing_id", "obs_date").option("path", path).saveAsTable(table)


def open_buckets(spark: SparkSession, table: str, path: str, buckets: int) -> DataFrame:
    """The table that ``write_buckets`` stored at ``path``, in this session or an earlier one."""
    if not spark.catalog.tableExists(table):
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.read.parquet(path).schema)
        where = path.replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE {table} ({columns}) USING parquet LOCATION '{where}' "
            f"CLUSTERED BY (listing_id) SORTED BY (listing_id, obs_date) INTO {buckets} BUCKETS"
        )
    return spark.table(table)
