"""Colour band of a streak length, as shown in the daily reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def severity_band(days: Column | str) -> Column:
    """'green' for 1 day, 'orange' for 2, 'red' for 3 or more, NULL otherwise."""
    d = F.col(days) if isinstance(days, str) else days
    return (
        F.when(d == 1, F.lit("green"))
        .when(d == 2, F.lit("orange"))
        .when(d >= 3, F.lit("red"))
    )
