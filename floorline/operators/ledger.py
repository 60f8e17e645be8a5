"""Ledger printouts as numbered lines: furniture removal, record numbering, assembly, parsing.

A record is a dated line plus the continuation lines after it, up to the next dated line,
never crossing files and surviving page breaks. Numbering is a running maximum of opening
line numbers per file, taken in two levels: inside fixed blocks of lines, then carried from
block to block over one summary row per block. A single huge printout therefore spreads
over many window partitions instead of landing in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from floorline.functions.dates import strip_ws
from floorline.functions.ledger import entry_fields, is_boilerplate, is_record_start, strip_cr

# Lines per numbering block; bounds the size of one window partition.
BLOCK_LINES = 8192


def clean_lines(lines: DataFrame) -> DataFrame:
    """Lines with trailing carriage returns removed."""
    return lines.withColumn("line", strip_cr("line"))


def drop_boilerplate(lines: DataFrame, company: str) -> DataFrame:
    """Keep entry and continuation lines; drop blank lines and page furniture."""
    cleaned = clean_lines(lines)
    return cleaned.where(~is_boilerplate(F.col("line"), company))


def number_records(kept: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Add ``record_line``, the opening line number of each kept line's record.

    Lines before a file's first record get none and are dropped.
    """
    blocked = kept.withColumn("_block", F.floor((F.col("line_no") - 1) / F.lit(block_lines))).withColumn(
        "_open", F.when(is_record_start(F.col("line")), F.col("line_no"))
    )
    in_block = (
        Window.partitionBy("source_file", "_block").orderBy("line_no")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    blocked = blocked.withColumn("_open_here", F.max("_open").over(in_block))
    earlier = Window.partitionBy("source_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carry = (
        blocked.groupBy("source_file", "_block").agg(F.max("_open").alias("_last_open"))
        .select(
            F.col("source_file").alias("_c_file"), F.col("_block").alias("_c_block"),
            F.max("_last_open").over(earlier).alias("_carry"),
        )
    )
    joined = blocked.join(
        carry, (blocked["source_file"] == carry["_c_file"]) & (blocked["_block"] == carry["_c_block"])
    )
    numbered = joined.withColumn("record_line", F.coalesce("_open_here", "_carry"))
    return numbered.where(F.col("record_line").isNotNull()).select("source_file", "line_no", "line", "record_line")


def assemble_records(numbered: DataFrame) -> DataFrame:
    """One row per record: opening line, stripped continuation lines joined by spaces, line count.

    The opening line has the record's smallest line number, so it is the first element of
    the record's sorted line list. Keeping it in that list rather than taking it with a
    separate text maximum leaves only ``collect_list`` and ``count``, which Spark runs as a
    hash-based object aggregate instead of sorting every line.
    """
    grouped = numbered.groupBy("source_file", "record_line").agg(
        F.sort_array(F.collect_list(F.struct(F.col("line_no"), F.col("line")))).alias("_lines"),
        F.count(F.lit(1)).cast("int").alias("lines"),
    )
    rest = F.transform(F.slice("_lines", 2, F.size("_lines")), lambda x: strip_ws(x["line"]))
    continuation = F.array_join(rest, " ")
    return grouped.select(
        "source_file", F.col("record_line").alias("line_no"),
        F.concat(F.col("_lines")[0]["line"], F.lit(" "), continuation).alias("record"),
        continuation.alias("continuation"), "lines",
    )


def records_from_lines(lines: DataFrame, company: str) -> DataFrame:
    return assemble_records(number_records(drop_boilerplate(lines, company)))


ENTRY_COLUMNS = [
    "source_file", "line_no", "entry_date_raw", "entry_date", "description", "batch_ref", "origin",
    "establishment", "business_unit", "debit", "credit", "counter_account", "continuation",
]


# Columns of ``parse_records`` that entries and rejects need.
PARSED_SCHEMA = (
    "source_file string, line_no long, entry_date_raw string, entry_date date, description string, batch_ref string, origin string, "
    "establishment string, business_unit string, debit decimal(18,2), credit decimal(18,2), counter_account string, continuation string, "
    "record string, ok boolean"
)


def parse_records(records: DataFrame) -> DataFrame:
    """Records with their typed fields and an ``ok`` flag."""
    fields = entry_fields(F.col("record"))
    return records.select("*", *[c.alias(name) for name, c in fields.items()])
