"""What an offer adds to members' spend, against similar members who got none that day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promoscope.config import ensure_checkpoint_dir
from promoscope.functions.bands import band
from promoscope.functions.metrics import RECEIVED
from promoscope.operators.impute import valid_age

ALIKE = ["day", "gender", "age_group", "income_group", "n_before", "duration"]


def spend_from_days(processed: DataFrame, customers: DataFrame, offers: DataFrame) -> DataFrame:
    """Profiled members on each day on which offers were sent: their group, whether they
    got one, and what they spent from that day through ``duration`` days later, for each
    duration of an offer."""
    members = customers.filter(F.col("gender").isNotNull() & valid_age(F.col("age"))).select(
        "customer_id", "gender", band(F.col("age"), "demographic", "age").alias("age_group"),
        band(F.col("income"), "demographic", "income").alias("income_group")).filter("income_group is not null")
    daily = processed.filter(F.col("amount").isNotNull()).groupBy("customer_id", "day").agg(
        F.sum(F.col("amount").cast("decimal(30,8)")).alias("spent"), F.count(F.lit(1)).alias("n"))
    receipts = processed.filter(F.col("event") == RECEIVED)
    days = processed.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    sent = receipts.select("day").distinct().withColumn("sent", F.lit(True))
    got = receipts.select("customer_id", "day").distinct().withColumn("got", F.lit(True))
    # a portfolio has few durations
    durations = [r["duration"] for r in offers.select("duration").distinct().orderBy("duration").collect()]
    time = Window.partitionBy("customer_id").orderBy("day")
    spent = lambda d: F.coalesce(F.sum("spent").over(time.rangeBetween(0, d)), F.lit(0).cast("decimal(30,8)")).cast("double")
    return members.join(F.broadcast(days)).select("*", F.explode(F.sequence("first", "last")).alias("day")).drop("first", "last") \
        .join(daily, ["customer_id", "day"], "left") \
        .withColumn("n_before", F.coalesce(F.sum("n").over(time.rangeBetween(-7, -1)), F.lit(0))) \
        .withColumn("later", F.array(*[F.struct(F.lit(d).alias("duration"), spent(d).alias("spend")) for d in durations])) \
        .join(sent, "day").join(got, ["customer_id", "day"], "left") \
        .select("customer_id", "day", "gender", "age_group", "income_group", "n_before", F.col("got").isNotNull().alias("got"), F.inline("later"))


def matched_effect(processed: DataFrame, customers: DataFrame, offers: DataFrame) -> DataFrame:
    """Per offer, the mean spend of members who got it and that of their matches.

    A case is a member, offer and day of receipt. Its matches got no offer that
    day and have the same gender, age band, income band and number of
    transactions in the week before. Cases without a match are only counted."""
    if offers.isEmpty():
        return offers.select("offer_id", *[F.lit(0).cast("long").alias(c) for c in ("n_matched", "n_unmatched")],
                             *[F.lit(None).cast("double").alias(c) for c in ("spend", "control_spend", "effect")])
    ensure_checkpoint_dir(processed.sparkSession)
    members = spend_from_days(processed, customers, offers).checkpoint()
    controls = members.filter(~F.col("got")).groupBy(*ALIKE).agg(F.avg("spend").alias("control"))
    cases = processed.filter(F.col("event") == RECEIVED).select("customer_id", "offer_id", "day").distinct() \
        .join(offers.select("offer_id", "duration"), "offer_id").join(members, ["customer_id", "day", "duration"]).join(controls, ALIKE, "left")
    matched = F.col("control").isNotNull()
    return cases.groupBy("offer_id").agg(
        F.count_if(matched).alias("n_matched"), F.count_if(~matched).alias("n_unmatched"),
        F.avg(F.when(matched, F.col("spend"))).alias("spend"), F.avg("control").alias("control_spend")) \
        .withColumn("effect", F.col("spend") - F.col("control_spend"))
