"""Every job with reference SQL gives the same rows as DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from floorline.jobs import JOBS
from floorline.plans._sql import reference_sql, reference_sql_names
from tests.oracle import assert_same

# Columns whose value is a location, id or time chosen at run time.
RUN_TIME_COLUMNS = {"client_report_manifest": ("path",), "history_gap_fill": ("obs_id", "loaded_at")}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", reference_sql_names())
def test_matches_reference_sql(spark, data_dir, name, scale):
    root = os.path.join(data_dir, scale)
    result = JOBS[name](spark, root)
    assert_same(result, reference_sql(name), root, ignore=RUN_TIME_COLUMNS.get(name, ()))
