"""Reach for every choice of dashboard filters at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promoscope.functions.bands import band
from promoscope.functions.channels import channel_list
from promoscope.functions.metrics import COMPLETED, RECEIVED, VIEWED
from promoscope.operators.events import valid_events

FILTERS = ["offer_type", "channel", "gender", "age_group", "income_group"]
STAGES = {"total_sent": RECEIVED, "total_viewed": VIEWED, "total_completed": COMPLETED}


def _set_or_open(value: Column) -> Column:
    """A filter set to a value, and the open filter, which is NULL."""
    return F.array_distinct(F.array(value, F.lit(None).cast("string")))


def dashboard_reach(processed: DataFrame, customers: DataFrame, offers: DataFrame) -> DataFrame:
    """Distinct members at each stage for every combination of set and open filters that an event matches.

    Events become one row per member and offer, and then per member and choice of
    the offer's filters, so nobody counts twice. A member has one gender and one
    band of each kind, so the remaining filters only add up counts."""
    reached = valid_events(processed).filter(F.col("offer_id").isNotNull() & F.col("customer_id").isNotNull()) \
        .groupBy("customer_id", "offer_id").agg(*[F.bool_or(F.col("event") == kind).alias(s) for s, kind in STAGES.items()])
    channels = F.coalesce(channel_list(F.col("channels")), F.array().cast("array<string>"))
    choices = offers.select("offer_id", F.explode(_set_or_open(F.col("offer_type"))).alias("offer_type"), channels.alias("_c")) \
        .select("offer_id", "offer_type", F.explode(F.concat("_c", F.array(F.lit(None).cast("string")))).alias("channel"))
    members = customers.select("customer_id", "gender", band(F.col("age"), "demographic", "age").alias("age_group"),
                               band(F.col("income"), "demographic", "income").alias("income_group"))
    counts = reached.join(choices, "offer_id").groupBy("customer_id", "offer_type", "channel").agg(*[F.bool_or(s).alias(s) for s in STAGES]) \
        .join(members, "customer_id").groupBy(*FILTERS).agg(*[F.count_if(s).alias(s) for s in STAGES])
    for name in FILTERS[2:]:
        counts = counts.withColumn(name, F.explode(_set_or_open(F.col(name))))
    return counts.groupBy(*FILTERS).agg(*[F.sum(s).alias(s) for s in STAGES])
