"""Market jobs: who starts price wars, how floors take hold, and the monthly scorecard.

Rows are first reduced to one per seller or listing and day, combined map-side, so repeated rows
change nothing and windows run over a product's days, never over its raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from floorline.functions.groups import split_group_lenient
from floorline.functions.products import is_unmonitored
from floorline.operators.attribution import with_filled_group
from floorline.operators.observations import below_floor, dated_observations
from floorline.operators.spread import tasks_for
from floorline.sources.tables import read_table


def _priced(obs: DataFrame, key: str) -> DataFrame:
    """Dated rows with a price, a floor and a value in ``key``."""
    return dated_observations(obs.where(F.col(key).isNotNull() & F.col("price").isNotNull() & F.col("suggested_price").isNotNull()))


def undercut_episodes(obs: DataFrame) -> DataFrame:
    """Each product's unbroken runs of days under the floor, with who began them and how many followed.

    Days on which the product was not seen do not end a run. ``starters`` are the sellers under
    the floor on its first day, ``followers`` counts the others.
    """
    seller_days = _priced(obs, "seller").groupBy("product_code", "obs_date", "seller").agg(
        F.min(F.when(below_floor(), F.col("price"))).alias("_low")
    )
    upto = Window.partitionBy("product_code").orderBy("obs_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = (
        seller_days.groupBy("product_code", "obs_date").agg(F.min("_low").alias("_day_low"))
        .withColumn("_run", F.count_if(F.col("_day_low").isNull()).over(upto)).where(F.col("_day_low").isNotNull())
    )
    episodes = days.groupBy("product_code", "_run").agg(
        F.min("obs_date").alias("first_day"), F.max("obs_date").alias("last_day"), F.count("*").alias("days"),
        F.min("_day_low").alias("lowest_price"),
    )
    joined = seller_days.where(F.col("_low").isNotNull()).join(days.select("product_code", "obs_date", "_run"), ["product_code", "obs_date"])
    began = joined.groupBy("product_code", "_run", "seller").agg(F.min("obs_date").alias("_since")).join(episodes, ["product_code", "_run"])
    first = F.col("_since") == F.col("first_day")
    return began.groupBy("product_code", "first_day", "last_day", "days", "lowest_price").agg(
        F.sort_array(F.collect_list(F.when(first, F.col("seller")))).alias("starters"), F.count_if(~first).alias("followers")
    ).select("product_code", "first_day", "last_day", "days", "starters", "followers", "lowest_price")


def floor_change_impact(obs: DataFrame) -> DataFrame:
    """For each change of a product's floor: its listings that day, those under it, and how soon they followed.

    A day's floor is the one all its rows share; other days are skipped. A listing follows on its
    first later day without a price under the new floor.
    """
    rows = _priced(obs, "listing_id")
    listing_days = rows.groupBy("product_code", "obs_date", "listing_id").agg(
        F.min("price").alias("_low"), F.min("suggested_price").alias("_floor"), F.max("suggested_price").alias("_top")
    )
    by_day = Window.partitionBy("product_code").orderBy("change_date")
    changes = (
        listing_days.groupBy("product_code", F.col("obs_date").alias("change_date"))
        .agg(F.min("_floor").alias("new_floor"), F.max("_top").alias("_top"), F.count("*").alias("listings"))
        .where(F.col("new_floor") == F.col("_top"))
        .withColumn("old_floor", F.lag("new_floor").over(by_day)).where(F.col("old_floor") != F.col("new_floor"))
        .select("product_code", "change_date", "old_floor", "new_floor", "listings")
    )
    lows = listing_days.select("product_code", "listing_id", "obs_date", "_low")
    under = changes.join(lows.withColumnRenamed("obs_date", "change_date"), ["product_code", "change_date"]).where(
        F.col("_low") < F.col("new_floor")
    ).select("product_code", "change_date", "new_floor", "listing_id")
    # A listing has one row a day here, and few of its days are changes, so the pairs stay few.
    followed = (F.col("obs_date") > F.col("change_date")) & (F.col("_low") >= F.col("new_floor"))
    first = under.join(lows, ["product_code", "listing_id"]).groupBy("product_code", "change_date", "listing_id").agg(
        F.min(F.when(followed, F.col("obs_date"))).alias("_on")
    )
    outcome = first.groupBy("product_code", "change_date").agg(
        F.count("*").alias("under_listings"), F.count("_on").alias("followed"), F.avg(F.datediff("_on", "change_date")).alias("mean_days")
    )
    none = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    return changes.join(outcome, ["product_code", "change_date"], "left").select(
        "product_code", "change_date", "old_floor", "new_floor", "listings", none("under_listings"), none("followed"), "mean_days"
    )


def monthly_compliance_scorecard(obs: DataFrame) -> DataFrame:
    """Listings and listing-days under the floor per month: by client, by representative and in all.

    Counts are distinct within their own row, so a level need not add up to the next. Unmonitored
    products are left out, but still tell which group their seller belongs to.
    """
    dated = dated_observations(obs)
    rows = with_filled_group(dated.where(F.col("listing_id").isNotNull() & ~is_unmonitored("product")), history=dated)
    client, representative = split_group_lenient("filled_group")
    tasks = tasks_for(obs)
    # Days are shared out by listing before they are counted for each level, so the copies for the levels are not shuffled.
    days = rows.repartition(tasks, "listing_id", "obs_date").groupBy("filled_group", "listing_id", "obs_date").agg(
        F.max(below_floor()).alias("_under")
    ).repartition(tasks, "listing_id").select(
        F.date_format("obs_date", "yyyy-MM").alias("obs_month"), "listing_id", "obs_date", "_under",
        client.alias("client"), representative.alias("representative"),
    )
    nobody = F.lit(None).cast("string")
    level = lambda name, r, c: F.struct(F.lit(name).alias("level"), r.alias("representative"), c.alias("client"))
    levels = F.array(
        level("client", F.col("representative"), F.col("client")), level("representative", F.col("representative"), nobody), level("month", nobody, nobody)
    )
    group = ["level", "obs_month", "representative", "client"]
    return (
        days.select("obs_month", "listing_id", "obs_date", "_under", F.inline(levels))
        .groupBy(*group, "listing_id", "obs_date").agg(F.max("_under").alias("_under"))
        .groupBy(*group, "listing_id").agg(F.count("*").alias("_days"), F.count_if("_under").alias("_under_days"))
        .groupBy(*group).agg(
            F.count("*").alias("listings"), F.count_if(F.col("_under_days") > 0).alias("under_listings"),
            F.sum("_days").alias("listing_days"), F.sum("_under_days").alias("under_days"),
        )
    )


def run_undercut_episodes(spark: SparkSession, root: str) -> DataFrame:
    return undercut_episodes(read_table(spark, root, "observations"))


def run_floor_change_impact(spark: SparkSession, root: str) -> DataFrame:
    return floor_change_impact(read_table(spark, root, "observations"))


def run_monthly_compliance_scorecard(spark: SparkSession, root: str) -> DataFrame:
    return monthly_compliance_scorecard(read_table(spark, root, "observations"))
