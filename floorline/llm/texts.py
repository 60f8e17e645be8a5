"""What the corpus operators share: words, folds, row keys and table reading."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A word is a run of anything but the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"
ASCII_UPPER, ASCII_LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    return F.translate(text, ASCII_UPPER, ASCII_LOWER)


def held_out(doc_id: Column, folds: int, fold: int = 2) -> Column:
    """True for rows kept out of training: CRC-32 of the id's decimal text modulo ``folds``.

    A row without id is never held out and, having no stable fold, is not trained on either.
    """
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it (names compare without case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def row_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """A 64-bit key of a document row; rows equal in id and text share it."""
    return F.xxhash64(F.col(doc_id), F.col(text), F.col(doc_id).isNull())


def broadcast_if_small(df: DataFrame, rows: int = 100_000) -> DataFrame:
    """``df`` marked for a broadcast join if it has at most ``rows`` rows; beyond, Spark chooses.

    ``df`` should be cheap to count, such as a checkpointed table of a few numbers a row.
    """
    return F.broadcast(df) if df.count() <= rows else df
