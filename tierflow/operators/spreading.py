"""Dealing rows out to tasks so that none holds too many."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

# Rows that one task holds, as far as keys allow.
TASK_ROWS = 500_000


def gather_rows(df: DataFrame, keys: Sequence[str], task_rows: int = TASK_ROWS) -> DataFrame:
    """Bring rows with equal ``keys`` together, in as many partitions as the number of rows needs.

    A grouping by these keys then needs no other shuffle, and what a task holds in memory does not grow with
    the table. It pays where few rows share their keys; Spark would first group the rows of each file."""
    return df.repartition(max(2, df.count() // task_rows + 1), *keys)
