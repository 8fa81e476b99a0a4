"""What became of each offer that was sent, and what members did meanwhile.

A *journey* starts when a member receives an offer. Views and completions belong
to the latest receipt at or before them, and count while the offer is open: from
the day of receipt to ``duration`` days later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promoscope.functions.metrics import COMPLETED, OFFER_EVENTS, RECEIVED, TRANSACTION, VIEWED, ratio_pct
from promoscope.operators.events import covered_spans
from promoscope.operators.offers import offer_channels
from promoscope.operators.response import KEYS, latest_receipt_response


def offer_journeys(processed: DataFrame, offers: DataFrame) -> DataFrame:
    """One row per member, known offer and hour of receipt, with the first counted
    view and completion and the ``outcome``.

    Rows are first reduced to one per member, offer and hour, so a group that is
    sorted is bounded by the campaign's hours, however often rows are repeated."""
    kind = F.col("event")
    hours = (processed.filter(kind.isin(*OFFER_EVENTS) & F.col("customer_id").isNotNull())
             .groupBy(*KEYS, "time").agg(*[F.bool_or(kind == k).alias(c) for c, k in
                                           (("received", RECEIVED), ("viewed", VIEWED), ("completed", COMPLETED))]))
    so_far = Window.partitionBy(*KEYS).orderBy("time").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = hours.withColumn("received_time", F.max(F.when(F.col("received"), F.col("time"))).over(so_far)) \
        .filter(F.col("received_time").isNotNull()).join(offers.select("offer_id", "duration"), "offer_id")
    is_open = F.floor(F.col("time") / 24) <= F.floor(F.col("received_time") / 24) + F.col("duration")
    seen, done = F.col("viewed_time"), F.col("completed_time")
    return placed.groupBy(*KEYS, "received_time").agg(
        F.min(F.when(F.col("viewed") & is_open, F.col("time"))).alias("viewed_time"),
        F.min(F.when(F.col("completed") & is_open, F.col("time"))).alias("completed_time")
    ).withColumn("outcome", F.when(seen <= done, "completed after view").when(done.isNotNull(), "completed unseen")
                 .when(seen.isNotNull(), "viewed").otherwise("ignored"))


def unseen_reward_cost(journeys: DataFrame, offers: DataFrame) -> DataFrame:
    """Per offer, what its completions cost, apart for members who had viewed it before and who had not."""
    counts = journeys.groupBy("offer_id").agg(
        F.count(F.lit(1)).alias("n_sent"), F.count("viewed_time").alias("n_viewed"),
        F.count_if(F.col("outcome") == "completed after view").alias("n_seen"),
        F.count_if(F.col("outcome") == "completed unseen").alias("n_unseen"))
    return counts.join(offers.select("offer_id", F.col("reward").cast("long").alias("_reward")), "offer_id").select(
        "offer_id", "n_sent", "n_viewed", "n_seen", "n_unseen",
        (F.col("n_seen") * F.col("_reward")).alias("seen_cost"), (F.col("n_unseen") * F.col("_reward")).alias("unseen_cost"),
        ratio_pct(F.col("n_unseen"), F.col("n_seen") + F.col("n_unseen")).alias("unseen_share"))


def response_by_attribute(processed: DataFrame, offers: DataFrame) -> DataFrame:
    """Hours from the latest receipt to each completion, per value of every offer attribute.
    A completion counts under each channel of its offer."""
    per_offer = latest_receipt_response(processed).groupBy("offer_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("hours").alias("total"), F.min("hours").alias("least"), F.max("hours").alias("most"))
    values = offers.select("offer_id", *[F.col(c).cast("string").alias(c) for c in ("offer_type", "difficulty", "reward", "duration")]) \
        .unpivot("offer_id", ["offer_type", "difficulty", "reward", "duration"], "attribute", "value") \
        .unionByName(offer_channels(offers).select("offer_id", F.lit("channel").alias("attribute"), F.col("channel").alias("value")))
    return per_offer.join(values, "offer_id").groupBy("attribute", "value").agg(
        F.sum("n").alias("n_completions"),
        ratio_pct(F.sum("total"), F.sum("n") * 100, places=1).alias("avg_hours"),
        F.min("least").alias("fastest_hours"), F.max("most").alias("slowest_hours"))


def spend_while_open(processed: DataFrame, offers: DataFrame) -> DataFrame:
    """Per offer, its members' spend on days on which it was open to them and on their other days.

    ``n_higher`` counts the members who spent more a day while it was open. A member's
    spend is one array with an entry for each day, which all spans of open days look up."""
    days = processed.agg((F.max("day") - F.min("day") + 1)).scalar()
    last_day = processed.agg(F.max("day")).scalar()
    members = processed.filter((F.col("event") == RECEIVED) & F.col("customer_id").isNotNull()) \
        .join(offers.select("offer_id"), "offer_id").select(*KEYS).distinct()
    daily = processed.filter((F.col("event") == TRANSACTION) & F.col("customer_id").isNotNull()) \
        .groupBy("customer_id", "day").agg(F.sum(F.col("amount").cast("decimal(30,8)")).alias("spent"))
    nothing, money = F.lit(0).cast("decimal(30,8)"), "decimal(37,8)"
    in_all = daily.groupBy("customer_id").agg(
        F.sum("spent").alias("all_spend"), F.collect_list(F.struct("day", F.coalesce("spent", nothing).cast(money).alias("spent"))).alias("by_day"))
    inside = F.filter("by_day", lambda d: d["day"].between(F.col("start"), F.col("end_day")))
    while_open = covered_spans(processed, offers).filter(F.col("start") <= last_day).withColumn("end_day", F.least("end_day", last_day)) \
        .join(in_all, "customer_id", "left").groupBy(*KEYS).agg(
            F.sum(F.col("end_day") - F.col("start") + 1).alias("open_days"),
            F.sum(F.aggregate(inside, F.lit(0).cast(money), lambda total, d: (total + d["spent"]).cast(money))).alias("open_spend"))
    rows = members.join(while_open, KEYS, "left").join(in_all.drop("by_day"), "customer_id", "left").select(
        "offer_id", F.coalesce("open_days", F.lit(0)).alias("open_days"), F.coalesce("open_spend", nothing).alias("open_spend"),
        F.coalesce("all_spend", nothing).alias("all_spend")) \
        .withColumn("other_days", days - F.col("open_days")).withColumn("other_spend", F.col("all_spend") - F.col("open_spend"))
    more = F.try_divide(F.col("open_spend").cast("double"), "open_days") \
        - F.try_divide(F.col("other_spend").cast("double"), "other_days") > 0.00001
    return rows.groupBy("offer_id").agg(
        F.count(F.lit(1)).alias("n_members"), F.sum("open_days").alias("open_days"), F.sum("other_days").alias("other_days"),
        F.sum("open_spend").cast("double").alias("open_spend"), F.sum("other_spend").cast("double").alias("other_spend"),
        F.count_if(more).alias("n_higher"))


def completion_curve(journeys: DataFrame, processed: DataFrame, offers: DataFrame) -> DataFrame:
    """Per offer type, the share of journeys completed within so many hours (a Kaplan-Meier estimate).

    A journey that was not completed counts for as long as it was watched: until
    its offer's last hour, the end of the log or the member's next receipt of it."""
    later = F.lead("received_time").over(Window.partitionBy(*KEYS).orderBy("received_time"))
    last_hour = (F.floor(F.col("received_time") / 24) + F.col("duration")) * 24 + 23
    end = F.coalesce("completed_time", F.least(last_hour, F.col("_later") - 1, processed.agg(F.max("time")).scalar()))
    # a type has no more rows than a campaign has hours
    counts = journeys.withColumn("_later", later).join(offers.select("offer_id", "offer_type", "duration"), "offer_id") \
        .withColumn("hours", (end - F.col("received_time")).cast("long")) \
        .groupBy("offer_type", "hours").agg(F.count(F.lit(1)).alias("n"), F.count("completed_time").alias("n_completed"))
    by_hours = Window.partitionBy("offer_type").orderBy("hours")
    at_risk = counts.withColumn("n_open", F.sum("n").over(by_hours.rowsBetween(0, Window.unboundedFollowing))).filter("n_completed > 0")
    left = F.product(1 - F.col("n_completed") / F.col("n_open")).over(by_hours.rowsBetween(Window.unboundedPreceding, 0))
    return at_risk.select("offer_type", "hours", "n_open", "n_completed", (1 - left).alias("completed_share"))
