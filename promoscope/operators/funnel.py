"""Received -> viewed -> completed funnels.

Two counting rules exist and both are needed:

* ``funnel`` counts **event rows** per stage (repeated rows count each time);
* ``reach`` counts **distinct members** with a row of each stage.

``reach`` first reduces to one row of stage flags per (group, member) and then
sums the flags. Three ``count(DISTINCT ...)``
aggregates would instead plan an ``Expand`` that copies every row per stage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promoscope.functions.metrics import COMPLETED, RECEIVED, VIEWED, count_kind, ratio_pct

STAGE_COLUMNS = ("total_sent", "total_viewed", "total_completed")


def stage_counts(event: str = "event", n: Column | None = None) -> list[Column]:
    """Row counts of the three stages, named ``total_sent/viewed/completed``."""
    return [count_kind(RECEIVED, event, n).alias("total_sent"),
            count_kind(VIEWED, event, n).alias("total_viewed"),
            count_kind(COMPLETED, event, n).alias("total_completed")]


def times(log: DataFrame) -> Column:
    """How many equal events each row of a log stands for: its ``n``, or 1."""
    return F.col("n") if "n" in log.columns else F.lit(1)


def with_rates(df: DataFrame, on_zero: float | None, sent: str = "total_sent",
               viewed: str = "total_viewed", completed: str = "total_completed",
               success: bool = True) -> DataFrame:
    """Add ``view_rate`` (viewed/sent), ``completion_rate`` (completed/viewed)
    and ``success_rate`` (completed/sent), percent to 2 places."""
    cols = {"view_rate": ratio_pct(viewed, sent, on_zero),
            "completion_rate": ratio_pct(completed, viewed, on_zero)}
    if success:
        cols["success_rate"] = ratio_pct(completed, sent, on_zero)
    return df.withColumns(cols)


def funnel(df: DataFrame, by: Sequence[str], on_zero: float | None = 0.0,
           extra: Sequence[Column] = ()) -> DataFrame:
    """Stage row counts and rates per group of ``by``."""
    agg = df.groupBy(*by).agg(*stage_counts(n=times(df)), *extra)
    return with_rates(agg, on_zero)


def reach_counts(df: DataFrame, by: Sequence[str], customer: str = "customer_id") -> DataFrame:
    """Distinct non-NULL members per stage and group, without ``Expand``."""
    flags = df.groupBy(*by, customer).agg(
        F.max((F.col("event") == RECEIVED).cast("int")).alias("_s"),
        F.max((F.col("event") == VIEWED).cast("int")).alias("_v"),
        F.max((F.col("event") == COMPLETED).cast("int")).alias("_c"))
    known = F.col(customer).isNotNull()
    return flags.groupBy(*by).agg(
        F.coalesce(F.sum(F.when(known, F.col("_s"))), F.lit(0)).cast("long").alias("total_sent"),
        F.coalesce(F.sum(F.when(known, F.col("_v"))), F.lit(0)).cast("long").alias("total_viewed"),
        F.coalesce(F.sum(F.when(known, F.col("_c"))), F.lit(0)).cast("long").alias("total_completed"))


def reach(df: DataFrame, by: Sequence[str], on_zero: float | None = None) -> DataFrame:
    """Distinct-member stage counts and rates per group of ``by``.

    Groups appear when they have a row with a non-NULL member."""
    return with_rates(reach_counts(df, by), on_zero)


def drop_unsent(report: DataFrame) -> DataFrame:
    """Keep groups with at least one receipt."""
    return report.filter(F.col("total_sent") > 0)


def zero_filled(counts: DataFrame, keys: list[str], series: str) -> DataFrame:
    """(keys..., series, completions): ``counts(keys..., series, n)`` with a zero
    wherever a key lacks a series value that another key has.

    ``counts`` must be small, such as days by offer types: its series values are
    gathered in one place."""
    everywhere = F.collect_set(series).over(Window.partitionBy(F.lit(0)))
    by_key = counts.withColumn("_values", everywhere).groupBy(*keys).agg(
        F.first("_values").alias("_values"), F.map_from_entries(F.collect_list(F.struct(series, "n"))).alias("_counts"))
    return by_key.select(*keys, "_counts", F.explode("_values").alias(series)).select(
        *keys, series, F.coalesce(F.col("_counts")[F.col(series)], F.lit(0)).cast("long").alias("completions"))
