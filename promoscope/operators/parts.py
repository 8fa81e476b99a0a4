"""Dealing a log to tasks, so that the memory of a task does not grow with the log.

Left to itself, Spark makes about one task for each core of whatever is read or
shuffled, up to sizes at which a task sorts or groups gigabytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Rows of a log in one part; about 100 MB when sorted.
PART_ROWS = 500_000


def n_parts(log: DataFrame) -> int:
    """In how many parts to deal ``log``: about ``PART_ROWS`` rows each, and one at least for every core."""
    return max(log.sparkSession.sparkContext.defaultParallelism, -(-log.count() // PART_ROWS))


def by_member(log: DataFrame) -> DataFrame:
    """``log`` with all rows of a member in one part.

    Members have few rows each, so grouping them before the shuffle would save
    little and hold most members in every task. Grouped afterwards, a task holds
    its own members only; the rows of a busy one stream through."""
    return log.repartition(n_parts(log), "customer_id")
