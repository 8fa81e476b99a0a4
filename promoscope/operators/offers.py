"""Offer reports: funnels, reach, ROI and daily trends by offer attribute.

Inputs are processed events and the offer portfolio. The portfolio is a
dimension table; joins to it are left to the planner, which broadcasts it
when its measured size is under ``spark.sql.autoBroadcastJoinThreshold`` and
falls back to a shuffle join otherwise.

Which completions count differs by report, as in the programme's analyses:
reports by type, reward, duration and channel use valid events only; reports
by difficulty include invalid completions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promoscope.functions.channels import channel_list, split_list_text
from promoscope.functions.metrics import (
    COMPLETED, count_kind, days_label, dollar_label, money_sum, ratio_pct, round_half_up,
)
from promoscope.operators.events import valid_events
from promoscope.operators.funnel import drop_unsent, funnel, reach, stage_counts, times, with_rates, zero_filled

FUNNEL_COLUMNS = ["total_sent", "total_viewed", "total_completed",
                  "view_rate", "completion_rate", "success_rate"]


def join_offers(ev: DataFrame, offers: DataFrame) -> DataFrame:
    """Inner join on ``offer_id``; the offer's reward becomes ``offer_reward``
    so it is not confused with the payload ``reward``."""
    of = offers.select("offer_id", "offer_type", "difficulty",
                       F.col("reward").alias("offer_reward"), "duration", "channels")
    return ev.join(of, "offer_id")


def lookup_offers(ev: DataFrame, offers: DataFrame) -> DataFrame:
    """Left join on ``offer_id``: transactions and unknown offers are kept."""
    of = offers.select("offer_id", "offer_type", "difficulty",
                       F.col("reward").alias("offer_reward"), "duration", "channels")
    return ev.join(of, "offer_id", "left")


def counted_events(processed: DataFrame) -> DataFrame:
    """The log's offer events with equal rows counted in ``n``: a few rows for each offer
    and day, from which the funnel and ROI reports give the same as from the log."""
    return processed.filter(F.col("offer_id").isNotNull()).groupBy("offer_id", "event", "day", "valid_completion", "amount") \
        .agg(F.count(F.lit(1)).alias("n"))


def offer_channels(offers: DataFrame) -> DataFrame:
    """(offer_id, channel) pairs from each offer's channel list literal."""
    return offers.select("offer_id", F.explode(channel_list(F.col("channels"))).alias("channel")) \
        .distinct()


def split_channels_text(offers: DataFrame) -> DataFrame:
    """(offer_id, channel) pairs by plain text splitting; quotes are kept."""
    return offers.filter(F.col("channels").isNotNull()) \
        .select("offer_id", F.explode(split_list_text(F.col("channels"))).alias("channel")) \
        .distinct()


def all_channels(offers: DataFrame) -> DataFrame:
    """Distinct channel names used by any offer."""
    return offer_channels(offers).select("channel").distinct()


# ---------------------------------------------------------------- funnels

def funnel_by_type(processed: DataFrame, offers: DataFrame) -> DataFrame:
    """Row funnel per offer type over valid events; every type of the
    portfolio is listed, with zero counts when it has no events."""
    counts = funnel(join_offers(valid_events(processed), offers), ["offer_type"], on_zero=0.0)
    types = offers.select("offer_type").distinct()
    filled = types.join(counts, "offer_type", "left").select(
        "offer_type",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
          for c in ("total_sent", "total_viewed", "total_completed")])
    return with_rates(filled, 0.0)


def reach_by_type(processed: DataFrame, offers: DataFrame) -> DataFrame:
    """Distinct members per stage and offer type over valid events."""
    return reach(join_offers(valid_events(processed), offers), ["offer_type"], on_zero=None) \
        .select("offer_type", *FUNNEL_COLUMNS)


def funnel_by_difficulty(processed: DataFrame, offers: DataFrame) -> DataFrame:
    """Row funnel per difficulty, invalid completions included."""
    out = funnel(join_offers(processed, offers), ["difficulty"], on_zero=0.0)
    return out.select("difficulty", dollar_label("difficulty").alias("spend_level"), *FUNNEL_COLUMNS)


def reach_by_difficulty(processed: DataFrame, offers: DataFrame) -> DataFrame:
    """Distinct members per stage and difficulty, invalid completions included."""
    out = reach(join_offers(processed.filter(F.col("offer_id").isNotNull()), offers),
                ["difficulty"], on_zero=None)
    return out.select("difficulty", dollar_label("difficulty").alias("spend_level"), *FUNNEL_COLUMNS)


def funnel_by_reward(processed: DataFrame, offers: DataFrame) -> DataFrame:
    """Row funnel per offer reward over valid events; levels with receipts."""
    out = drop_unsent(funnel(join_offers(valid_events(processed), offers), ["offer_reward"], on_zero=0.0))
    return out.select(F.col("offer_reward").alias("reward"),
                      dollar_label("offer_reward").alias("reward_level"), *FUNNEL_COLUMNS)


def reach_by_reward(processed: DataFrame, offers: DataFrame) -> DataFrame:
    """Distinct members per stage and offer reward over valid events."""
    out = drop_unsent(reach(join_offers(valid_events(processed), offers), ["offer_reward"], on_zero=None))
    return out.select(F.col("offer_reward").alias("reward"),
                      dollar_label("offer_reward").alias("reward_level"), *FUNNEL_COLUMNS)


def funnel_by_duration(processed: DataFrame, offers: DataFrame) -> DataFrame:
    """Row funnel per duration with the mean completion day minus the group's
    earliest receipt day (not each completion's own receipt), to 1 place."""
    done = F.when(F.col("event") == COMPLETED, times(processed))
    extra = [(F.sum(done * F.col("day")) / F.sum(done)).alias("_avg_done"),
             F.min(F.when(F.col("event") == "offer received", F.col("day"))).alias("_first_sent")]
    out = drop_unsent(funnel(join_offers(valid_events(processed), offers), ["duration"],
                             on_zero=0.0, extra=extra))
    return out.select(
        "duration", days_label("duration").alias("duration_label"),
        round_half_up(F.col("_avg_done") - F.col("_first_sent"), 1).alias("avg_days_to_complete"),
        *FUNNEL_COLUMNS)


def funnel_by_channel(processed: DataFrame, offers: DataFrame) -> DataFrame:
    """Row funnel per channel; an event counts once per channel of its offer.

    Counts are taken per offer first and then spread over the offer's
    channels, so no event row is copied."""
    per_offer = join_offers(valid_events(processed), offers).groupBy("offer_id").agg(*stage_counts(n=times(processed)))
    per_channel = per_offer.join(offer_channels(offers), "offer_id").groupBy("channel").agg(
        *[F.sum(c).cast("long").alias(c) for c in ("total_sent", "total_viewed", "total_completed")])
    return drop_unsent(with_rates(per_channel, 0.0)).select("channel", *FUNNEL_COLUMNS)


def reach_by_channel(processed: DataFrame, offers: DataFrame) -> DataFrame:
    """Distinct members per stage and channel, channels split from the raw
    text (quotes kept). Distinct counts cannot be summed over offers, so
    events are paired with the (small) per-offer channel list."""
    pairs = split_channels_text(offers)
    ev = valid_events(processed).join(pairs, "offer_id")
    return drop_unsent(reach(ev, ["channel"], on_zero=None)).select("channel", *FUNNEL_COLUMNS)


def effectiveness_score(by_type: DataFrame) -> DataFrame:
    """``0.4 * view_rate + 0.6 * completion_rate`` of the rounded rates, in
    decimals, to 2 places; ranked by descending score, then offer type."""
    score = F.round(F.col("view_rate").cast("decimal(20,2)") * F.lit(0.4).cast("decimal(2,1)")
                    + F.col("completion_rate").cast("decimal(20,2)") * F.lit(0.6).cast("decimal(2,1)"),
                    2).cast("double")
    w = Window.orderBy(F.desc("effectiveness_score"), F.asc("offer_type"))
    return by_type.select("offer_type", "view_rate", "completion_rate",
                          score.alias("effectiveness_score")) \
        .withColumn("score_rank", F.row_number().over(w).cast("int"))


# ---------------------------------------------------------------- ROI

def roi_by_difficulty(processed: DataFrame, offers: DataFrame) -> DataFrame:
    """Reward paid against required spend per difficulty, all completions."""
    done = join_offers(processed.filter(F.col("event") == COMPLETED), offers)
    n = times(processed)
    agg = done.groupBy("difficulty").agg(
        F.sum(n).cast("long").alias("num_completions"),
        F.sum(F.col("offer_reward") * n).cast("long").alias("_reward"))
    required = (F.col("difficulty").cast("long") * F.col("num_completions"))
    return agg.select(
        "difficulty", dollar_label("difficulty").alias("spend_level"), "num_completions",
        F.col("_reward").cast("double").alias("total_reward"),
        required.alias("total_required_spend"),
        ratio_pct(F.col("_reward"), required, on_zero=0.0).alias("roi"))


def roi_detail(processed: DataFrame, offers: DataFrame) -> DataFrame:
    """ROI per difficulty for every level with events, with per-completion
    reward and spend (NULL without completions)."""
    ev = join_offers(processed, offers)
    done = F.col("event") == COMPLETED
    agg = ev.groupBy("difficulty").agg(
        F.count_if(done).alias("num_completions"),
        F.coalesce(F.sum(F.when(done, F.col("offer_reward"))), F.lit(0)).cast("long").alias("_reward"))
    required = F.col("difficulty").cast("long") * F.col("num_completions")
    n = F.col("num_completions")
    return agg.select(
        "difficulty", dollar_label("difficulty").alias("spend_level"), "num_completions",
        F.col("_reward").cast("double").alias("total_reward"),
        required.alias("total_required_spend"),
        ratio_pct(F.col("_reward"), required, on_zero=0.0).alias("roi"),
        F.when(n > 0, ratio_pct(F.col("_reward"), n, places=0) / 100)
        .cast("double").alias("reward_per_completion"),
        F.when(n > 0, ratio_pct(required, n, places=0) / 100)
        .cast("double").alias("spend_per_completion"))


def roi_by_reward(processed: DataFrame, offers: DataFrame, amount: str = "amount") -> DataFrame:
    """Cost, revenue on completion rows, net impact and ROI per offer reward,
    valid events only. Completion rows carry no ``amount`` in the log, so
    revenue is 0 and ROI is -100 (or 0 at no cost); ``amount`` names the
    column revenue is read from."""
    ev = join_offers(valid_events(processed), offers)
    done = F.col("event") == COMPLETED
    n = times(processed)
    agg = ev.groupBy("offer_reward").agg(
        count_kind(COMPLETED, n=n).alias("completions"),
        F.coalesce(money_sum(F.when(done, F.col(amount) * n)), F.lit(0.0)).alias("total_revenue"))
    cost = F.col("offer_reward").cast("long") * F.col("completions")
    net = F.col("total_revenue") - cost
    roi = F.when(cost == 0, F.lit(0.0)).otherwise(
        round_half_up(F.try_divide(net, cost) * 100, 2))
    return agg.select(
        F.col("offer_reward").alias("reward"), dollar_label("offer_reward").alias("reward_level"),
        "completions", cost.cast("double").alias("total_cost"),
        F.col("offer_reward").cast("double").alias("cost_per_completion"),
        "total_revenue", net.cast("double").alias("net_impact"), roi.alias("roi"))


# ---------------------------------------------------------------- daily trends

def daily_completions(processed: DataFrame, offers: DataFrame, series: str,
                      valid_only: bool) -> DataFrame:
    """Completions per (day, series value), zero-filled over the days that have
    a completion and the series values completed on some day.

    The log is read once, for the counts."""
    ev = valid_events(processed) if valid_only else processed
    done = join_offers(ev.filter(F.col("event") == COMPLETED), offers) \
        .withColumn("reward", F.col("offer_reward"))
    counts = done.filter(F.col(series).isNotNull()).groupBy("day", series).agg(F.count(F.lit(1)).alias("n"))
    return zero_filled(counts, ["day"], series)


def completion_share_by_type(processed: DataFrame, offers: DataFrame) -> DataFrame:
    """Each offer type's percentage of all valid completions."""
    done = join_offers(valid_events(processed).filter(F.col("event") == COMPLETED), offers)
    counts = done.groupBy("offer_type").agg(F.count(F.lit(1)).alias("completions"))
    total = F.sum("completions").over(Window.partitionBy())
    return counts.select("offer_type", "completions",
                         ratio_pct(F.col("completions"), total).alias("share_pct"))


def peak_day(daily: DataFrame, series: str) -> DataFrame:
    """Busiest day per series value; the earliest day wins a tie."""
    w = Window.partitionBy(series).orderBy(F.desc("completions"), F.asc("day"))
    return daily.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1) \
        .select(series, F.col("day").alias("peak_day"), "completions")


def best_by_metric(parts: list[tuple[str, DataFrame, str, str | None, list[str]]]) -> DataFrame:
    """Arg-max per (report, metric) over several reports.

    ``parts`` holds (report, frame, label column, numeric order column or
    None for alphabetical, metrics). NULL values are skipped; ties go to the
    smallest group in natural order."""
    longs = []
    for report, df, label, order, metrics in parts:
        ordinal = F.col(order).cast("double") if order else F.lit(None).cast("double")
        longs.append(df.select(F.lit(report).alias("report"), F.col(label).cast("string").alias("best_label"),
                               ordinal.alias("_ord"), *[F.col(m).cast("double").alias(m) for m in metrics])
                     .unpivot(["report", "best_label", "_ord"], metrics, "metric", "best_value"))
    allp = longs[0]
    for p in longs[1:]:
        allp = allp.unionByName(p)
    w = Window.partitionBy("report", "metric").orderBy(F.desc("best_value"), F.asc("_ord"), F.asc("best_label"))
    return allp.filter(F.col("best_value").isNotNull()).withColumn("_rn", F.row_number().over(w)) \
        .filter(F.col("_rn") == 1).select("report", "metric", "best_label", "best_value")


def fastest(report: DataFrame, label: str, metric: str, order: str) -> DataFrame:
    """The group with the smallest non-NULL ``metric``; ties to the smaller ``order``."""
    return report.filter(F.col(metric).isNotNull()).orderBy(F.asc(metric), F.asc(order)).limit(1) \
        .select(label, metric)
