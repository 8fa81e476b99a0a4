"""Small summaries of each campaign day, from which any range of days is answered.

A summary has a fixed size per day, however many events it stands for, and
summaries of several days can be put together: sketches of the members reached,
and counts of each number of response hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promoscope.functions.metrics import COMPLETED, RECEIVED, VIEWED
from promoscope.operators.events import valid_events
from promoscope.operators.offers import join_offers
from promoscope.operators.response import hours_distribution

STAGES = {"total_sent": RECEIVED, "total_viewed": VIEWED, "total_completed": COMPLETED}
#: Logarithm of a sketch's size; estimates are off by 0.8 % as a rule, and 5 % is six times that.
SKETCH_SIZE = 14


def daily_reach(processed: DataFrame, offers: DataFrame) -> DataFrame:
    """Per day and offer, a sketch of the distinct members at each stage, over valid events."""
    return join_offers(valid_events(processed), offers).groupBy("day", "offer_id", "offer_type").agg(*[
        F.hll_sketch_agg(F.when(F.col("event") == kind, F.col("customer_id")), F.lit(SKETCH_SIZE)).alias(stage) for stage, kind in STAGES.items()])


def ranges(summary: DataFrame) -> DataFrame:
    """(first_day, last_day, day): the days of each range that begins and ends on a day of ``summary``."""
    ends = summary.agg(F.collect_set("day").alias("ends"))
    return ends.select("ends", F.explode("ends").alias("first_day")) \
        .select("first_day", F.explode(F.filter("ends", lambda day: day >= F.col("first_day"))).alias("last_day")) \
        .select("*", F.explode(F.sequence("first_day", "last_day")).alias("day"))


def reach_for_ranges(reach: DataFrame) -> DataFrame:
    """Estimated members at each stage per range of days and offer type, from ``daily_reach``."""
    by_type = reach.groupBy("day", "offer_type").agg(*[F.hll_union_agg(s).alias(s) for s in STAGES])
    return by_type.join(ranges(reach), "day").groupBy("first_day", "last_day", "offer_type").agg(
        *[F.hll_sketch_estimate(F.hll_union_agg(s)).alias(s) for s in STAGES])


def daily_response_hours(processed: DataFrame) -> DataFrame:
    """(day, hours, n_pairs): response pairs by day of completion and by their hours, of which a campaign has a limited number."""
    return hours_distribution(processed, F.floor(F.col("ct") / 24).alias("day"))


def response_quantiles_for_ranges(hours: DataFrame) -> DataFrame:
    """Number and quartiles of response hours per range of days, from ``daily_response_hours``."""
    group = ["first_day", "last_day"]
    merged = hours.join(ranges(hours), "day").groupBy(*group, "hours").agg(F.sum("n_pairs").alias("n"))
    so_far = merged.withColumn("up_to", F.sum("n").over(Window.partitionBy(*group).orderBy("hours"))) \
        .withColumn("n_pairs", F.sum("n").over(Window.partitionBy(*group)))
    return so_far.groupBy(*group, "n_pairs").agg(*[
        F.min(F.when(F.col("up_to") >= F.col("n_pairs") * q, F.col("hours"))).alias(name)
        for name, q in (("p25_hours", 0.25), ("median_hours", 0.5), ("p75_hours", 0.75))])
