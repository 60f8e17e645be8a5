"""Sinks: report folders, state tables and partitioned history.

Reports and tables are Parquet folders written in parallel; a report is never funnelled
through one task. A job reads back what it wrote, so callers get the persisted rows and
the lineage is cut at the write. Writing to a folder that exists is an error unless the caller
names another mode, so a mistyped path never costs data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_report(df: DataFrame, path: str, partition_by: list[str], sort_by: list[Column | str] | None = None,
                 mode: str = "errorifexists") -> None:
    """Write a report folder per partition key; an empty input writes no report at all.

    Partitioned writes create no folder for a key without rows, so emptiness needs no
    separate pass over the data. With ``sort_by`` the rows are range-partitioned and sorted,
    so part files read in name order give report order.
    """
    out = df
    if sort_by:
        keys = [*partition_by, *sort_by]
        out = out.repartitionByRange(*keys).sortWithinPartitions(*keys)
    out.write.mode(mode).partitionBy(*partition_by).parquet(path)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "errorifexists") -> str:
    """Write a Parquet table and return its path."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_back(spark: SparkSession, path: str, schema: StructType, columns: list[str] | None = None) -> DataFrame:
    """Read a written Parquet table with a fixed schema (partition columns keep their type)."""
    frame = spark.read.schema(schema).parquet(path)
    return frame.select(*(columns or schema.fieldNames()))


def persist_and_read(spark: SparkSession, df: DataFrame, path: str, partition_by: list[str],
                     sort_by: list[Column | str] | None = None, columns: list[str] | None = None) -> DataFrame:
    """Write a partitioned report and return what was written, read back."""
    schema = df.schema
    write_report(df, path, partition_by, sort_by)
    return read_back(spark, path, schema, columns)
