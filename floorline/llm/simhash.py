"""Near-duplicate documents by SimHash, matched through a segment-popcount embedding.

A 64-bit fingerprint is embedded as the bit counts of its 32 two-bit segments. The Manhattan
distance of two embeddings never exceeds the Hamming distance of the fingerprints, so it is a
lower bound to search by. The embedding is cut into parts, few enough that two fingerprints
within the maximum distance are at most one step apart in at least one of them. Each part is a
grid with unit cells: one side of the range join looks up its own cell and the cells one step
up, and every candidate is verified by its exact bit distance.

Documents with equal fingerprints are one node, however many copies there are. Links between
different fingerprints become connected components, found with joins and grouped minima.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floorline.llm.texts import free_name, row_key, table
from floorline.operators.components import connected_components
from floorline.session import work_root

#: Seed of the shingle hash.
SEED = 42
#: Shingles whose bits are counted at a time, so that a long text needs no more memory.
BLOCK = 1 << 16


def fingerprint_of(text: bytes, shingle_words: int) -> int:
    """The SimHash of one UTF-8 text: each bit is the majority over its shingles' XXH64."""
    words = text.lower().split()  # for bytes both know ASCII letters and white space only
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    digest, join = xxhash.xxh64_intdigest, b" ".join
    hashes = np.array([digest(join(s), SEED) for s in shingles], dtype=">u8")
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), BLOCK):
        ones += np.unpackbits(hashes[start : start + BLOCK].view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def fingerprint(text: Column, shingle_words: int) -> Column:
    """SimHash of a text column as a long (NULL text: zero)."""

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint_of(t, shingle_words) for t in texts.cast(pa.binary()).to_pylist()], pa.int64())

    return simhash(F.coalesce(text, F.lit("")))


def segment_popcounts(fp: Column) -> Column:
    """The bit counts of the 32 two-bit segments, each in its segment's place."""
    low, upper = F.lit(0x5555555555555555), F.shiftrightunsigned(fp, 1)
    one, two = fp.bitwiseXOR(upper).bitwiseAND(low), fp.bitwiseAND(upper).bitwiseAND(low)
    return F.shiftleft(two, 1).bitwiseOR(one)


def fingerprint_links(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """``(a, b)`` with a < b for distinct values of column ``fp`` within ``max_distance`` bits.

    With two differing bits in each of ``parts`` parts a pair would exceed the distance, so in
    one part there is at most one.
    """
    if not 0 <= max_distance <= 7:
        raise ValueError("max_distance must be from 0 to 7")
    parts = 2 if max_distance <= 3 else 4
    width = 64 // parts
    mask = F.lit((1 << width) - 1)
    grid = F.explode(F.array([F.struct(F.lit(p).alias("part"), F.shiftrightunsigned("_e", p * width).bitwiseAND(mask).alias("cell")) for p in range(parts)]))
    cells = (
        fingerprints.select("fp", segment_popcounts(F.col("fp")).alias("_e"))
        .select("fp", grid.alias("_g"))
        .select("fp", "_g.part", "_g.cell")
    )
    # One more bit in a segment is one step up; two steps cannot be, so a count of two stays.
    up = [
        F.when(F.shiftrightunsigned("cell", s).bitwiseAND(F.lit(2)) == 0, F.col("cell") + F.lit(1 << s))
        for s in range(0, width, 2)
    ]
    reach = cells.select(F.col("fp").alias("a"), "part", F.explode(F.array(F.col("cell"), *up)).alias("cell")).where("cell IS NOT NULL")
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance
    return (
        reach.join(cells.withColumnRenamed("fp", "b"), ["part", "cell"])
        .where(near & (F.col("a") != F.col("b")))
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


def near_duplicate_groups(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """One row per document: ``doc_id, fingerprint, component_id, group_fingerprint, row_key``.

    ``component_id`` is the smallest id reachable over links of at most ``max_distance`` bits,
    the document's own included; ``group_fingerprint`` names the same group, also where no
    document in it has an id. NULL and empty texts have fingerprint zero and link like any
    other. Repeated rows each give a row. Other columns of ``docs`` are not read, so their
    names cannot clash. An empty table gives no rows.
    """
    work_root(docs.sparkSession)
    rows = docs.select(
        F.col(doc_id).alias("doc_id"), fingerprint(F.col(text), shingle_words).alias("fp"), row_key(doc_id, text).alias("row_key")
    ).checkpoint()
    nodes = rows.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    labels = connected_components(fingerprint_links(nodes, max_distance), "a", "b")
    grouped = nodes.join(labels, nodes["fp"] == labels["node"], "left").select(
        "fp", "first_id", F.coalesce("component", "fp").alias("group_fp")
    )
    smallest = grouped.groupBy("group_fp").agg(F.min("first_id").alias("component_id"))
    of_node = grouped.join(smallest, "group_fp").select("fp", "group_fp", "component_id")
    return rows.join(of_node, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id", F.col("group_fp").alias("group_fingerprint"), "row_key"
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """The rows of ``docs`` with one document left of each near-duplicate group.

    The document with the smallest id stays (one without id only if no other is there), and of
    repeated rows one.
    """
    groups = near_duplicate_groups(docs, shingle_words=shingle_words, max_distance=max_distance)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key"))["row_key"]
    key = free_name(docs, "row_key")
    kept = groups.groupBy("group_fingerprint").agg(first.alias(key)).select(key)
    return docs.withColumn(key, row_key()).join(kept, key, "left_semi").dropDuplicates([key]).select(*docs.columns)


def run_near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicate_groups(table(spark, root, "documents")).select("doc_id", "fingerprint", "component_id")
