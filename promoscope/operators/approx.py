"""Approximate aggregates for very large logs.

Distinct counts use HyperLogLog++ sketches (``approx_count_distinct``),
which merge across partitions in constant memory instead of shuffling member
ids; quantiles use Greenwald-Khanna summaries (``percentile_approx``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promoscope.functions.metrics import COMPLETED, RECEIVED, VIEWED, ratio_pct
from promoscope.operators.events import valid_events
from promoscope.operators.offers import join_offers
from promoscope.operators.response import hours_distribution

SPEND_QS = (0.1, 0.25, 0.5, 0.75, 0.9, 0.99)
HOURS_QS = (0.25, 0.5, 0.75, 0.9, 0.99)


def approx_reach_by_type(processed: DataFrame, offers: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct members per stage and offer type over valid events."""
    ev = join_offers(valid_events(processed), offers)
    member = F.col("customer_id")
    agg = ev.groupBy("offer_type").agg(
        F.approx_count_distinct(F.when(F.col("event") == RECEIVED, member), rsd).alias("total_sent"),
        F.approx_count_distinct(F.when(F.col("event") == VIEWED, member), rsd).alias("total_viewed"),
        F.approx_count_distinct(F.when(F.col("event") == COMPLETED, member), rsd).alias("total_completed"))
    return agg.select("offer_type", *[F.col(c).cast("long").alias(c) for c in
                                      ("total_sent", "total_viewed", "total_completed")],
                      ratio_pct("total_viewed", "total_sent").alias("view_rate"),
                      ratio_pct("total_completed", "total_viewed").alias("completion_rate"),
                      ratio_pct("total_completed", "total_sent").alias("success_rate"))


def approx_quantiles(df: DataFrame, col: str, qs, out: str, out_type: str, accuracy: int = 10000) -> DataFrame:
    """One row per q with an approximate quantile of ``col`` (rank error
    about 1 / accuracy of the row count); no rows when ``col`` is empty."""
    agg = df.agg(F.percentile_approx(F.col(col), [float(q) for q in qs], accuracy).alias("_v"),
                 F.count(F.col(col)).alias("_n"))
    return agg.filter(F.col("_n") > 0).select(
        F.explode(F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("_v").alias("v")))
        .alias("_p")).select(F.col("_p.q").cast("double").alias("q"), F.col("_p.v").cast(out_type).alias(out))


def approx_spend_quantiles(spend: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of member total spend."""
    return approx_quantiles(spend, "amount_purchased", SPEND_QS, "amount", "double", accuracy)


def approx_response_quantiles(processed: DataFrame) -> DataFrame:
    """Quantiles of pair hours. The hour distribution is already compact (one
    row per distinct hour difference, bounded by the campaign clock), so each
    quantile is read exactly from its running counts: the value of rank
    ``ceil(q * n)``, which satisfies any rank tolerance."""
    d = hours_distribution(processed)
    running = Window.orderBy("hours").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy()
    cum = d.select("hours", F.sum("n_pairs").over(running).alias("_cum"),
                   F.sum("n_pairs").over(everything).alias("_n"))
    qs = F.array(*[F.lit(float(q)) for q in HOURS_QS])
    per_q = cum.select("hours", "_cum", "_n", F.explode(qs).alias("q")) \
        .filter(F.col("_cum") >= F.greatest(F.ceil(F.col("q") * F.col("_n")), F.lit(1)))
    return per_q.groupBy("q").agg(F.min("hours").cast("long").alias("hours"))
