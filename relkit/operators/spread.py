"""Dealing rows over as many tasks as their number asks for.

Adaptive execution sizes tasks by compressed bytes.  That says little about the memory a task
needs where narrow rows compress well or where each row is multiplied after the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

TASK_ROWS = 1_000_000


def tasks_for(rows: DataFrame, expected: int, task_rows: int = TASK_ROWS) -> int:
    """Enough tasks for ``expected`` rows, and at least one for each core."""
    return max(rows.sparkSession.sparkContext.defaultParallelism, -(-expected // task_rows))
