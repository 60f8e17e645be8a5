"""Ledger entries extracted from printout files as they arrive, each file once.

The stream watches a folder with the binary-file source, selecting only the path, so file
contents are not read by the stream itself. Each micro-batch takes new files up to a total size, not a
number, so a backlog of many small files costs few batches. It hands them to the
batch reader and adds their parsed records to a table kept in versions, where the small files of many
batches are merged from time to time and a replayed batch counts once. The stream's checkpoint remembers
which files were processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from floorline.operators.ledger import ENTRY_COLUMNS, PARSED_SCHEMA, parse_records, records_from_lines
from floorline.plans.ledger import DEFAULT_COMPANY
from floorline.sources.ledger_text import literal_path, scan_ledger_files
from floorline.sources.versions import add_load, read_table_version
from floorline.streaming import BATCH_BYTES


PARSED_COLUMNS = [field.split()[0] for field in PARSED_SCHEMA.split(", ")]
# Fixed schema of Spark's binary-file source.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def start_ledger_ingest(spark: SparkSession, folder: str, out: str, checkpoint: str, batch_bytes: int = BATCH_BYTES,
                        company: str = DEFAULT_COMPANY, available_now: bool = True) -> StreamingQuery:
    arrivals = (
        spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
        .option("maxBytesPerTrigger", batch_bytes).load(folder).select("path")
    )

    def process(batch: DataFrame, batch_id: int) -> None:
        paths = [literal_path(r.path) for r in batch.distinct().collect()]
        if not paths:
            return
        parsed = parse_records(records_from_lines(scan_ledger_files(spark, paths), company))
        add_load(spark, out, parsed.select(*PARSED_COLUMNS), f"{batch_id:012d}", merge=lambda records: records)

    w = arrivals.writeStream.option("checkpointLocation", checkpoint).foreachBatch(process)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def ingested_entries(spark: SparkSession, out: str) -> DataFrame:
    """The entries extracted so far."""
    return read_table_version(spark, out, PARSED_SCHEMA).where("ok").select(*ENTRY_COLUMNS)


def ingested_rejects(spark: SparkSession, out: str) -> DataFrame:
    """The records that did not parse so far."""
    return read_table_version(spark, out, PARSED_SCHEMA).where("NOT ok").select("source_file", "line_no", "record")
