"""Tables kept in versions, so that a change writes only what is new.

A version is a list of parts, each a folder of Parquet files. A change writes new parts and then a new
version, which names them beside the parts that stay. A job that stops before that leaves the table as it
was, and a reader keeps the version it opened, whatever is written later. Nothing is deleted: parts and
versions that no reader needs any more can be removed at any time by whoever runs the table.

A part remembers which loads it holds. Loads are named in ascending order, such as by date or batch
number, so a load that is repeated after a stop replaces its part instead of adding its rows again.
Jobs that write one table take turns; the last to finish builds on the newest version.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from floorline.sources.sinks import write_table

#: Loads that lie apart before they are merged into one part.
LOADS_APART = 16
VERSION_SCHEMA = "version long, parts array<struct<folder:string,key:string,first_load:string,last_load:string>>"


class Part(NamedTuple):
    """A folder below the table's path, what its rows have in common, and the first and last load in it."""

    folder: str
    key: str = ""
    first_load: str = ""
    last_load: str = ""


def newest(spark: SparkSession, path: str) -> tuple[int, list[Part]]:
    """The number and parts of the table's newest version; a table not begun has number 0 and no parts."""
    try:
        versions = spark.read.schema(VERSION_SCHEMA).parquet(f"{path}/versions")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0, []
    last = versions.agg(F.max("version").alias("version"), F.max_by("parts", "version").alias("parts")).first()
    return last["version"] or 0, [Part(*part) for part in last["parts"] or []]


def write_part(rows: DataFrame, path: str, key: str = "", load: str = "") -> Part:
    """Write ``rows`` as a new part that no version names yet."""
    folder = f"parts/{uuid.uuid4().hex}"
    write_table(rows, f"{path}/{folder}")
    return Part(folder, key, load, load)


def write_parts(rows: DataFrame, path: str, key: str, load: str | None = None) -> list[Part]:
    """Write ``rows`` as one new part for each value of the columns ``key`` and, if given, ``load``.

    The rows should come ordered or grouped by these columns, as every task writes a file for each of
    its values. The columns themselves are not stored.
    """
    columns = [load, key] if load else [key]
    folder = f"parts/{uuid.uuid4().hex}"
    write_table(rows.withColumns({c: F.col(c).cast("string") for c in columns}), f"{path}/{folder}", partition_by=columns)
    files = rows.sparkSession.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").load(f"{path}/{folder}")
    found = files.select(F.regexp_extract("path", f"{folder}/(.*)/[^/]*$", 1).alias("below")).distinct().collect()  # one a part
    parts = []
    for below in sorted(row["below"] for row in found):
        values = [value.partition("=")[2] for value in below.split("/")]
        parts.append(Part(f"{folder}/{below}", values[-1], *([values[0]] * 2 if load else [])))
    return parts


def change(spark: SparkSession, path: str, add: Iterable[Part], drop: Iterable[Part] | None = None) -> None:
    """Write the next version: the newest one's parts without ``drop`` (by default all), and ``add``."""
    number, parts = newest(spark, path)
    kept = set() if drop is None else set(parts) - set(drop)
    version = spark.createDataFrame([(number + 1, sorted(kept | set(add)))], VERSION_SCHEMA)
    write_table(version.coalesce(1), f"{path}/versions", mode="append")


def read_parts(spark: SparkSession, path: str, parts: Iterable[Part], schema: StructType | str) -> DataFrame:
    """The rows of ``parts``; none for no parts."""
    folders = [f"{path}/{part.folder}" for part in parts]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def replace_rows(spark: SparkSession, path: str, rows: DataFrame, load: str = "") -> None:
    """Make ``rows`` all that the table holds; loads named up to ``load`` are then in it."""
    change(spark, path, [write_part(rows, path)._replace(last_load=load)])


def add_load(spark: SparkSession, path: str, rows: DataFrame, load: str, merge: Callable[[DataFrame], DataFrame]) -> None:
    """Add the rows of one load. Where many loads lie apart, ``merge`` first makes one part of them.

    A load that was added before is replaced; one that has been merged with others since is left as it is.
    """
    _, parts = newest(spark, path)
    if any(part.first_load < part.last_load and part.first_load <= load <= part.last_load for part in parts):
        return
    others = [part for part in parts if part.last_load != load]
    drop, add = set(parts) - set(others), [write_part(rows, path, load=load)]
    if len(others) >= LOADS_APART:
        merged = write_part(merge(read_parts(spark, path, others, rows.schema)), path)
        add.append(merged._replace(first_load=min(p.first_load for p in others), last_load=max(p.last_load for p in others)))
        drop = set(parts)
    change(spark, path, add, drop)


def read_table_version(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """All rows of the newest version. The frame keeps that version, whatever is written later."""
    return read_parts(spark, path, newest(spark, path)[1], schema)
