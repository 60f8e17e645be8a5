"""Group attribution jobs: newest groups, restatement, splits, slugs, histories and name checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from floorline.functions.groups import client_slug, split_group_lenient, split_group_strict
from floorline.functions.text import fold_name
from floorline.operators.attribution import (
    GROUP_DAYS_SCHEMA,
    filled_groups,
    group_days,
    latest_group_per_seller,
    merged_group_days,
    restate_groups,
)
from floorline.operators.components import bipartite_components
from floorline.operators.observations import dated_observations
from floorline.operators.spread import tasks_for
from floorline.session import run_folder, work_root
from floorline.sources.schemas import OBSERVATIONS
from floorline.sources.tables import read_table
from floorline.sources.versions import add_load, change, newest, read_parts, read_table_version, write_parts


def latest_seller_group(obs: DataFrame) -> DataFrame:
    """Each non-NULL seller's latest date and the group of its latest row (possibly NULL)."""
    return latest_group_per_seller(dated_observations(obs))


def add_seller_groups(spark: SparkSession, arrived: DataFrame, path: str, load: str) -> None:
    """Add the groups that ``arrived`` rows name to the as-of table at ``path``, late rows included.

    The table has a row for each seller and day, so jobs that attribute sellers need not read all
    history for it. Loads are named in ascending order; a load that is repeated counts once.
    """
    add_load(spark, path, group_days(dated_observations(arrived)), load, merged_group_days)


def stored_seller_groups(spark: SparkSession, path: str) -> DataFrame:
    """``seller, obs_date, filled_group`` from the as-of table: each seller's last known group on each day it was seen."""
    return filled_groups(merged_group_days(read_table_version(spark, path, GROUP_DAYS_SCHEMA)))


# Parts of the restated history; a seller's rows lie in one of them, so few are rewritten when a group changes.
SELLER_PARTS = 64


def _by_seller(rows: DataFrame, tasks: int) -> DataFrame:
    """Rows grouped by the part that their seller belongs to, a large part's spread over several of the ``tasks``."""
    part = F.pmod(F.xxhash64("seller"), F.lit(SELLER_PARTS))
    return rows.withColumn("seller_part", part).repartitionByRange(tasks, "seller_part", "obs_id")


def group_restatement(spark: SparkSession, obs: DataFrame, path: str) -> DataFrame:
    """Write all history with each seller's newest group as a table in versions, and return it read back.

    The source is only read.
    """
    restated = restate_groups(obs, latest_group_per_seller(dated_observations(obs)))
    change(spark, path, write_parts(_by_seller(restated, tasks_for(obs)), path, "seller_part"))
    return read_table_version(spark, path, OBSERVATIONS)


def refresh_restatement(spark: SparkSession, path: str, arrived: DataFrame | None = None) -> DataFrame:
    """Bring the restated history at ``path`` up to date with rows that ``arrived``, and return the new version.

    Four columns tell which sellers have rows with another group than their newest one. Only the parts
    that hold those sellers are rewritten; the new version names all others as they are. Without
    such sellers and arrivals there is no new version.
    """
    _, parts = newest(spark, path)
    added = write_parts(_by_seller(arrived, tasks_for(arrived)), path, "seller_part") if arrived is not None else []
    rows = read_parts(spark, path, [*parts, *added], OBSERVATIONS)
    latest = latest_group_per_seller(dated_observations(rows)).select(F.col("seller").alias("_seller"), "latest_group")
    outdated = rows.select("seller", "group_name").distinct().join(
        latest, (F.col("seller") == F.col("_seller")) & (F.col("group_name") != F.col("latest_group"))
    ).select("seller", "latest_group").distinct()
    work_root(spark)
    outdated = outdated.checkpoint()
    touched = {str(r[0]) for r in outdated.select(F.pmod(F.xxhash64("seller"), F.lit(SELLER_PARTS))).distinct().collect()}
    stale = [part for part in [*parts, *added] if part.key in touched]
    old = read_parts(spark, path, stale, OBSERVATIONS)
    renewed = write_parts(_by_seller(restate_groups(old, outdated), tasks_for(old)), path, "seller_part") if stale else []
    if renewed or added:
        change(spark, path, [*renewed, *(part for part in added if part not in stale)], stale)
    return read_table_version(spark, path, OBSERVATIONS)


def group_split(obs: DataFrame, strict: bool) -> DataFrame:
    """Each distinct group name (NULL included) with its client and representative."""
    names = obs.select("group_name").distinct()
    client, rep = (split_group_strict if strict else split_group_lenient)("group_name")
    return names.select("group_name", client.alias("client"), rep.alias("representative"))


def client_slugs(obs: DataFrame) -> DataFrame:
    """Distinct clients of hyphenated group names, their slug, and whether the slug is shared."""
    client, _ = split_group_strict("group_name")
    clients = obs.select(client.alias("client")).where(F.col("client").isNotNull()).distinct()
    slugged = clients.withColumn("slug", client_slug("client"))
    per_slug = Window.partitionBy("slug")
    return slugged.withColumn("shared", F.count(F.lit(1)).over(per_slug) > 1).select("client", "slug", "shared")


def seller_group_history(obs: DataFrame, blocks: int | None = None) -> DataFrame:
    """Validity intervals of each seller's group, from runs of equal group names.

    Rows are ordered by date then ``obs_id``. Runs are found in two levels so that no seller,
    and no single seller-day, ever becomes one window partition. The rows are first
    range-partitioned on (seller, date, ``obs_id``); range boundaries come from a sample of
    the full key, so a hot seller-day is cut into contiguous pieces of bounded size, and the
    partition number becomes a block key that follows the row order. Change points are found
    inside each (seller, date, block), and across blocks only one summary row per block is
    scanned. ``blocks`` sets the number of ranges (default: the shuffle partition count).
    """
    rows = dated_observations(obs).where(F.col("seller").isNotNull() & F.col("group_name").isNotNull()).select(
        "seller", "obs_date", "obs_id", "group_name"
    )
    keys = ["seller", "obs_date", "obs_id"]
    ranged = rows.repartitionByRange(blocks, *keys) if blocks else rows.repartitionByRange(*keys)
    # A row's block depends on sampled range boundaries, so it is fixed once by a checkpoint
    # in the shared work folder; every branch below then reads the same assignment.
    work_root(obs.sparkSession)
    rows = ranged.withColumn("_blk", F.spark_partition_id()).checkpoint()
    in_block = Window.partitionBy("seller", "obs_date", "_blk").orderBy("obs_id", "group_name")
    rows = rows.withColumn("_prev_in_block", F.lag("group_name").over(in_block)).withColumn(
        "_first_in_block", F.row_number().over(in_block) == 1
    )
    across = Window.partitionBy("seller").orderBy("obs_date", "_blk")
    summary = rows.groupBy("seller", "obs_date", "_blk").agg(F.max(F.struct("obs_id", "group_name")).alias("_last"))
    summary = summary.select(
        F.col("seller").alias("_b_seller"), F.col("obs_date").alias("_b_date"), F.col("_blk").alias("_b_blk"),
        F.lag(F.col("_last.group_name")).over(across).alias("_prev_block_last"),
    )
    same_block = (
        (F.col("seller") == F.col("_b_seller")) & (F.col("obs_date") == F.col("_b_date")) & (F.col("_blk") == F.col("_b_blk"))
    )
    rows = rows.join(summary, same_block).drop("_b_seller", "_b_date", "_b_blk")
    prev = F.when(F.col("_first_in_block"), F.col("_prev_block_last")).otherwise(F.col("_prev_in_block"))
    rows = rows.withColumn("_start", prev.isNull() | (prev != F.col("group_name")))
    # Within the block, each row belongs to the latest start at or before it.
    upto = in_block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn(
        "_block_run", F.max(F.when(F.col("_start"), F.struct("obs_id", "group_name"))).over(upto)
    )
    # Rows before the block's first start continue the last run started in an earlier block:
    # carry the latest start over the per-block summary, blocks without starts included.
    block_starts = rows.groupBy("seller", "obs_date", "_blk").agg(
        F.max(F.when(F.col("_start"), F.struct("obs_id", "group_name"))).alias("_last_start")
    )
    earlier = across.rowsBetween(Window.unboundedPreceding, -1)
    carried = F.when(
        F.col("_last_start").isNotNull(),
        F.struct(F.col("obs_date").alias("d"), F.col("_last_start.obs_id").alias("s")),
    )
    carry = block_starts.select(
        F.col("seller").alias("_c_seller"), F.col("obs_date").alias("_c_date"), F.col("_blk").alias("_c_blk"),
        F.last(carried, ignorenulls=True).over(earlier).alias("_carry"),
    )
    same_carry = (
        (F.col("seller") == F.col("_c_seller")) & (F.col("obs_date") == F.col("_c_date")) & (F.col("_blk") == F.col("_c_blk"))
    )
    full = rows.join(carry, same_carry)
    run_date = F.when(F.col("_block_run").isNotNull(), F.col("obs_date")).otherwise(F.col("_carry.d"))
    run_id = F.when(F.col("_block_run").isNotNull(), F.col("_block_run.obs_id")).otherwise(F.col("_carry.s"))
    runs = full.groupBy("seller", run_date.alias("valid_from"), run_id.alias("_run_id")).agg(
        F.first("group_name").alias("group_name"), F.count(F.lit(1)).alias("row_count")
    )
    seq = Window.partitionBy("seller").orderBy("valid_from", "_run_id")
    return runs.select(
        "seller", "group_name", "valid_from",
        F.date_sub(F.lead("valid_from").over(seq), 1).alias("valid_to"),
        "row_count",
    )


def group_name_conflicts(obs: DataFrame) -> DataFrame:
    """Seller-days attributed to more than one distinct group name."""
    rows = dated_observations(obs).where(F.col("seller").isNotNull() & F.col("group_name").isNotNull())
    per_day = rows.groupBy("seller", "obs_date").agg(
        F.sort_array(F.collect_set("group_name")).alias("groups"), F.count(F.lit(1)).alias("row_count")
    )
    return per_day.where(F.size("groups") >= 2)


def client_name_variants(obs: DataFrame) -> DataFrame:
    """Client names that fold to the same text under case, spacing and accent folding.

    Rows are counted per client text first, so the folding (a vectorised Python helper,
    Spark has no Unicode normalisation) runs once per distinct client name.
    """
    client, _ = split_group_lenient("group_name")
    counts = (
        obs.where(F.col("group_name").isNotNull())
        .groupBy(client.alias("client"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    folded = counts.withColumn("folded", fold_name("client"))
    grouped = folded.groupBy("folded").agg(
        F.sort_array(F.collect_list("client")).alias("variants"), F.sum("rows").alias("row_count")
    )
    return grouped.where(F.size("variants") >= 2)


def representative_workload(obs: DataFrame) -> DataFrame:
    """Per representative of sellers' newest groups: sellers, clients and listings."""
    dated = dated_observations(obs)
    client, rep = split_group_strict("latest_group")
    latest = latest_group_per_seller(dated).select(
        "seller", client.alias("client"), rep.alias("representative")
    ).where(F.col("representative").isNotNull())
    people = latest.groupBy("representative").agg(
        F.count(F.lit(1)).alias("sellers"), F.countDistinct("client").alias("clients")
    )
    pairs = dated.where(F.col("seller").isNotNull() & F.col("listing_id").isNotNull()).select(
        "seller", "listing_id"
    ).distinct()
    listings = pairs.join(latest.select("seller", "representative"), "seller").groupBy("representative").agg(
        F.countDistinct("listing_id").alias("listings")
    )
    return people.join(listings, "representative", "left").select(
        "representative", "sellers", "clients", F.coalesce("listings", F.lit(0)).cast("bigint").alias("listings")
    )


def seller_client_links(obs: DataFrame) -> DataFrame:
    """Sellers linked directly or transitively by sharing a client, with component sizes."""
    client, _ = split_group_lenient("group_name")
    edges = obs.where(F.col("seller").isNotNull() & F.col("group_name").isNotNull()).select(
        "seller", client.alias("client")
    ).distinct()
    components = bipartite_components(edges, "seller", "client")
    sizes = (
        edges.join(components, "seller")
        .groupBy("component")
        .agg(F.countDistinct("seller").alias("sellers"), F.countDistinct("client").alias("clients"))
    )
    return components.join(sizes, "component").select("seller", "component", "sellers", "clients")


def run_latest_seller_group(spark: SparkSession, root: str) -> DataFrame:
    return latest_seller_group(read_table(spark, root, "observations"))


def run_group_restatement(spark: SparkSession, root: str) -> DataFrame:
    out = run_folder(spark, "group_restatement")
    return group_restatement(spark, read_table(spark, root, "observations"), f"{out}/observations")


def run_group_split_lenient(spark: SparkSession, root: str) -> DataFrame:
    return group_split(read_table(spark, root, "observations"), strict=False)


def run_group_split_strict(spark: SparkSession, root: str) -> DataFrame:
    return group_split(read_table(spark, root, "observations"), strict=True)


def run_client_slugs(spark: SparkSession, root: str) -> DataFrame:
    return client_slugs(read_table(spark, root, "observations"))


def run_seller_group_history(spark: SparkSession, root: str) -> DataFrame:
    return seller_group_history(read_table(spark, root, "observations"))


def run_group_name_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return group_name_conflicts(read_table(spark, root, "observations"))


def run_client_name_variants(spark: SparkSession, root: str) -> DataFrame:
    return client_name_variants(read_table(spark, root, "observations"))


def run_representative_workload(spark: SparkSession, root: str) -> DataFrame:
    return representative_workload(read_table(spark, root, "observations"))


def run_seller_client_links(spark: SparkSession, root: str) -> DataFrame:
    return seller_client_links(read_table(spark, root, "observations"))
