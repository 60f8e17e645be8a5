"""Streaks from a history in buckets equal the usual ones, without a shuffle by listing."""

from __future__ import annotations

import os
import uuid

import pytest

from floorline.operators.observations import dated_observations
from floorline.operators.streaks import bucketed_streaks, historical_streaks
from floorline.plans.compliance import detail_lines, detail_report
from floorline.plans.groups import add_seller_groups, stored_seller_groups
from floorline.session import run_folder
from floorline.sources.buckets import open_buckets, write_buckets
from floorline.sources.tables import read_table


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_bucketed_history_gives_the_same_streaks_without_a_shuffle_by_listing(spark, data_dir, scale):
    root, out, table = os.path.join(data_dir, scale), run_folder(spark, "buckets_test"), f"history_{uuid.uuid4().hex}"
    obs = read_table(spark, root, "observations")
    for part in ("obs_id % 3 > 0", "obs_id % 3 = 0"):  # two loads
        write_buckets(obs.where(part), table, f"{out}/history", 4)
        add_seller_groups(spark, obs.where(part), f"{out}/groups", part)
    spark.sql(f"DROP TABLE {table}")  # a later session finds the files, which stay
    history, groups = open_buckets(spark, table, f"{out}/history", 4), stored_seller_groups(spark, f"{out}/groups")
    streaks = bucketed_streaks(history, groups)
    plan = bucketed_streaks(history.where("listing_id IS NOT NULL"), groups)._jdf.queryExecution().executedPlan().toString()
    assert "Bucketed: true" in plan and "hashpartitioning(listing_id" not in plan
    canon = lambda df: sorted(map(repr, df.collect()))
    assert canon(streaks) == canon(historical_streaks(dated_observations(obs)).select(*streaks.columns))
    excluded = read_table(spark, root, "excluded_listings")
    assert canon(detail_lines(streaks, excluded)) == canon(detail_report(obs, excluded))
