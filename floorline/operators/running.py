"""Running totals per key in a total order, in two levels so no key becomes one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from floorline.session import work_root


def with_running_sums(rows: DataFrame, key: str, order: list[str], values: list[str], blocks: int | None = None,
                      prefix: str = "running_") -> DataFrame:
    """Add ``<prefix><value>``: the sum of ``value`` over the key's rows up to and including this one.

    Rows are range-partitioned on the key and ``order`` (boundaries sampled from the full
    key, so a key holding most rows is cut into contiguous pieces), and the partition number
    becomes a block key, pinned by a checkpoint in the shared work folder so that every
    branch reads the same assignment. Sums run inside each (key, block); each block then
    adds the totals of the key's earlier blocks, from one summary row per block. As in SQL,
    a running sum is NULL until the key's first non-NULL value. ``order`` should make the
    order total, or equal rows take an arbitrary order.
    """
    keys = [key, *order]
    ranged = rows.repartitionByRange(blocks, *keys) if blocks else rows.repartitionByRange(*keys)
    work_root(rows.sparkSession)
    ranged = ranged.withColumn("_run_blk", F.spark_partition_id()).checkpoint()
    upto = Window.partitionBy(key, "_run_blk").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.select("*", *[F.sum(v).over(upto).alias(f"_local_{v}") for v in values])
    earlier = Window.partitionBy(key).orderBy("_run_blk").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy(key, "_run_blk").agg(*[F.sum(v).alias(f"_blk_{v}") for v in values])
    offsets = totals.select(
        F.col(key).alias("_off_key"), F.col("_run_blk").alias("_off_blk"),
        *[F.sum(f"_blk_{v}").over(earlier).alias(f"_off_{v}") for v in values],
    )
    same = local[key].eqNullSafe(offsets["_off_key"]) & (local["_run_blk"] == offsets["_off_blk"])
    joined = local.join(offsets, same, "inner")

    def combined(v: str):
        mine, before = F.col(f"_local_{v}"), F.col(f"_off_{v}")
        total = F.coalesce(mine, F.lit(0)) + F.coalesce(before, F.lit(0))
        return F.when(mine.isNull() & before.isNull(), F.lit(None)).otherwise(total).cast(local.schema[f"_local_{v}"].dataType)

    return joined.select(*rows.columns, *[combined(v).alias(f"{prefix}{v}") for v in values])
