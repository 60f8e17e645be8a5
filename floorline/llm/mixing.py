"""Mixing sources to target weights with hash-threshold histograms.

Every document draws a fixed pseudo-random number from its id and text. A source's budget is met
by the documents whose draw lies below a threshold; a larger budget has a higher threshold, so
its documents include those of every smaller one. The threshold is found without sorting: words
are summed by source and leading bits of the draw, and only the bucket in which the running sum
crosses the budget is split further, until it holds a single draw (documents that share one are taken together).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from floorline.llm.texts import WORD, broadcast_if_small, free_name, row_key, table
from floorline.session import work_root

#: Bits of the draw, and how many each refinement reads.
DRAW_BITS, STEP_BITS = 48, 12
#: Relative weights of the sources in code-point order, repeated as often as needed.
WEIGHTS = (3.0, 1.0, 2.0)


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def draw(key: Column) -> Column:
    """A number from 0 below 2**DRAW_BITS."""
    return F.shiftrightunsigned(F.xxhash64(key, F.lit("mix")), 64 - DRAW_BITS)


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, repeats: int) -> DataFrame:
    """``source, source_size, target`` from ``source, source_size``.

    ``share`` of all words is dealt out by weight. No source gets more than ``repeats`` times its
    size; what is left over goes to the others by weight until none is above. That is the
    largest level at which the targets ``min(repeats * size, level * weight)`` fit the budget, so
    the sources are taken by how soon they are full, and the first that does not fill sets it.
    """
    order = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (order % len(weights) + 1).cast("int")))
    cap = repeats * F.col("source_size")
    filling = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    every = Window.partitionBy()
    left = share * F.sum("source_size").over(every) - F.coalesce(F.sum(cap).over(before), F.lit(0))
    levels = weighted.withColumn("level", left / F.sum("weight").over(after))
    # the level only falls to where it fits from the first source that stays below its cap
    fits = F.when(F.col("level") * F.col("weight") <= cap, F.struct(F.col("source_size") / F.col("weight"), "level"))
    level = F.min(fits).over(every)["level"]
    return levels.select("source", "source_size", F.least(cap.cast("double"), F.coalesce(level * F.col("weight"), cap.cast("double"))).alias("target"))


def budget_thresholds(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.5, repeats: int = 2) -> DataFrame:
    """``source, source_size, target, copies, threshold`` for rows ``source, size, draw``.

    Every document of a source is taken ``copies`` times, and once more if its draw is below
    ``threshold``. The document at the boundary is in if that comes nearer to the target.
    """
    work_root(docs.sparkSession)
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    copies = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int")
    targets = source_targets(sizes, weights, share, repeats).withColumn("copies", copies).checkpoint()
    need = F.col("target") - F.col("copies") * F.col("source_size")
    boundary = targets.select(F.col("source").alias("of"), need.alias("need"), F.lit(0).cast("long").alias("prefix")).where("need > 0")
    for below in range(DRAW_BITS - STEP_BITS, -1, -STEP_BITS):
        inside = F.shiftright("draw", below + STEP_BITS) == F.col("prefix")
        histogram = (
            docs.join(broadcast_if_small(boundary), F.col("source").eqNullSafe(F.col("of")) & inside)
            .groupBy("of", "need", F.shiftright("draw", below).alias("bucket"))
            .agg(F.sum("size").alias("words"))
        )
        upto = F.sum("words").over(Window.partitionBy("of").orderBy("bucket"))
        crossed = histogram.withColumn("left", F.col("need") - upto + F.col("words")).where(F.col("left") <= F.col("words"))
        first = crossed.groupBy("of").agg(F.min(F.struct("bucket", "left", "words")).alias("b"))
        boundary = first.select("of", F.col("b.left").alias("need"), F.col("b.bucket").alias("prefix"), "b.words").checkpoint()
    last = F.when(2 * F.col("need") >= F.col("words"), F.col("prefix") + 1).otherwise(F.col("prefix"))
    thresholds = boundary.select("of", last.alias("threshold"))
    found = targets.join(thresholds, F.col("source").eqNullSafe(F.col("of")), "left").select(
        "source", "source_size", "target", "copies", F.coalesce("threshold", F.lit(0)).alias("threshold")
    )
    return broadcast_if_small(found.checkpoint())


def mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.5, repeats: int = 2) -> DataFrame:
    """How often the mix takes each document: ``doc_id, size, source_size, target, copies``.

    Size is the number of words (NULL text: 0). Documents without source form a source of their
    own, the last. Repeated rows draw alike and are taken or left together. Reruns give the same
    mix. An empty table gives no rows, and other columns are not read.
    """
    work_root(docs.sparkSession)
    drawn = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), draw(row_key()).alias("draw")).checkpoint()
    thresholds = budget_thresholds(drawn, weights, share, repeats).withColumnRenamed("source", "of")
    copies = F.col("copies") + (F.col("draw") < F.col("threshold")).cast("int")
    return drawn.join(thresholds, F.col("source").eqNullSafe(F.col("of"))).select("doc_id", "size", "source_size", "target", copies.alias("copies"))


def with_copies(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.5, repeats: int = 2) -> DataFrame:
    """The rows of ``docs`` that the mix takes, with ``copies``, how often it takes each.

    Texts are not moved: each row compares its own draw with its source's threshold. A column of
    ``docs`` named ``copies`` keeps its name, and the new one gets an underscore more.
    """
    work_root(docs.sparkSession)
    drawn = docs.select("source", word_count(F.col("text")).alias("size"), draw(row_key()).alias("draw")).checkpoint()
    source, once, threshold, copies = (free_name(docs, n) for n in ("of_source", "source_copies", "threshold", "copies"))
    limits = budget_thresholds(drawn, weights, share, repeats).select(
        F.col("source").alias(source), F.col("copies").alias(once), F.col("threshold").alias(threshold)
    )
    taken = F.col(once) + (draw(row_key()) < F.col(threshold)).cast("int")
    joined = docs.join(limits, docs["source"].eqNullSafe(limits[source]))
    return joined.select(*(docs[c] for c in docs.columns), taken.alias(copies)).where(F.col(copies) > 0)


def run_source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mix at the production weights takes."""
    return mix(table(spark, root, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )
