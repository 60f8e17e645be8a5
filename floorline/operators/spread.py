"""How many tasks share the rows of a large shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Rows that a task holds at about, however large the table is.
TASK_ROWS = 500_000


def tasks_for(table: DataFrame) -> int:
    """Enough tasks for the rows of ``table``, and one for each core at least.

    A stored table is counted from its files' footers, so pass it before rows are parsed or filtered.
    """
    return max(table.sparkSession.sparkContext.defaultParallelism, table.count() // TASK_ROWS + 1)
