"""Structured Streaming versions of the history ingest, daily counts, open streaks and ledger ingest.

Every query keeps its progress in a checkpoint folder, and every sink is either Spark's exactly-once file
sink or a table kept in versions to which each batch is added once, so a stop and restart never loses or
doubles a row.
"""

#: Bytes of new files that a micro-batch takes at most; a larger file comes alone.
BATCH_BYTES = 1 << 30
