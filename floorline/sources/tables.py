"""Readers of the raw tables, always with their declared schema.

Tables live as ``<root>/<name>.parquet``. Other layouts can be read with :func:`read_source`,
which takes any Spark format (``parquet``, ``csv``, ``orc``, ``jdbc``) plus its options.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from floorline.sources.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, name: str, path: str | None = None, fmt: str = "parquet", **options) -> DataFrame:
    """Read one raw table in any Spark format with its declared schema."""
    reader = spark.read.format(fmt).options(**options)
    if fmt != "jdbc":
        reader = reader.schema(TABLES[name])
        return reader.load(path)
    frame = reader.load()
    return frame.select([frame[f.name].cast(f.dataType).alias(f.name) for f in TABLES[name].fields])


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with its declared schema."""
    return read_source(spark, name, table_path(root, name))
