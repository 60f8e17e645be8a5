"""Report sections: numbering of (representative, client) pairs and line numbers within them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from floorline.session import work_root


def numbered_sections(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct ``keys`` numbered from 1 in ascending code-point order as ``section_no``.

    Only the distinct pairs go through the ordered window, never the report rows, and the
    pairs are bounded by the number of client-representative groups.
    """
    pairs = rows.select(*keys).distinct()
    return pairs.withColumn("section_no", F.row_number().over(Window.orderBy(*keys)).cast("int"))


def with_sections(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Attach ``section_no`` to every row.

    No broadcast is forced: the pair count has no fixed bound, so adaptive execution
    broadcasts the numbered pairs only when their measured size is under the threshold and
    keeps a shuffle join otherwise.
    """
    return rows.join(numbered_sections(rows, keys), keys, "inner")


def with_line_numbers(rows: DataFrame, section_col: str, order: list[str], blocks: int | None = None) -> DataFrame:
    """Position of each row inside its section (1-based), in a stable order.

    Numbered in two levels so that a section holding most of the rows is never one task.
    The rows are range-partitioned on the section and ``order`` keys (boundaries sampled
    from the full key, so a large section is cut into contiguous pieces) and the partition
    number becomes a block key. Rows are numbered inside each (section, block); each block
    then adds the row count of the section's earlier blocks, from a summary of one row per
    block. ``blocks`` sets the number of ranges (default: the shuffle partition count).
    ``order`` should make the order total, or equal keys take an arbitrary order.
    """
    keys = [section_col, *order]
    ranged = rows.repartitionByRange(blocks, *keys) if blocks else rows.repartitionByRange(*keys)
    # A row's block depends on sampled range boundaries, so it is fixed once by a checkpoint
    # in the shared work folder; every branch below then reads the same assignment.
    work_root(rows.sparkSession)
    ranged = ranged.withColumn("_line_blk", F.spark_partition_id()).checkpoint()
    local = ranged.withColumn(
        "_local_line", F.row_number().over(Window.partitionBy(section_col, "_line_blk").orderBy(*order))
    )
    earlier = Window.partitionBy(section_col).orderBy("_line_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ranged.groupBy(section_col, "_line_blk")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .select(
            F.col(section_col).alias("_off_section"), F.col("_line_blk").alias("_off_blk"),
            F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"),
        )
    )
    same = local[section_col].eqNullSafe(offsets["_off_section"]) & (local["_line_blk"] == offsets["_off_blk"])
    numbered = local.join(offsets, same, "inner").withColumn("line_no", (F.col("_offset") + F.col("_local_line")).cast("int"))
    return numbered.select(*rows.columns, "line_no")
