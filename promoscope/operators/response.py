"""Response times: hours from an offer's receipt to its completion.

A *response pair* matches every receipt with every completion of the same
member and offer (re-sent offers therefore give extra, possibly negative,
durations). Listing the pairs is a join; every statistic over them is taken
without materialising them:

* the mean per group is ``sum(nr * sc - nc * sr) / sum(nr * nc)`` from the
  per (member, offer) counts ``nr``, ``nc`` and time sums ``sr``, ``sc``;
* the distribution (quantiles, histogram) comes from the per (member, offer)
  *distinct* receipt and completion hours with their multiplicities. Hours
  live on the campaign clock, so each side has at most one row per hour
  whatever the volume of the log, and the join of the two sides is bounded
  by the clock, not by the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promoscope.config import ensure_checkpoint_dir
from promoscope.functions.bands import band, equal_width_bin
from promoscope.functions.metrics import COMPLETED, RECEIVED, VIEWED, ratio_pct, round_half_up
from promoscope.operators.offers import lookup_offers

KEYS = ["customer_id", "offer_id"]


def _keyed(processed: DataFrame, kind: str) -> DataFrame:
    return processed.filter((F.col("event") == kind) & F.col("customer_id").isNotNull()
                            & F.col("offer_id").isNotNull())


def response_pairs(processed: DataFrame) -> DataFrame:
    """Every receipt x completion pair of one member and offer, with hours."""
    r = _keyed(processed, RECEIVED).select(*KEYS, F.col("time").alias("received_time"))
    c = _keyed(processed, COMPLETED).select(*KEYS, F.col("time").alias("completed_time"))
    return r.join(c, KEYS).select(*KEYS, "received_time", "completed_time",
                                  (F.col("completed_time") - F.col("received_time")).alias("hours"))


def hours_distribution(processed: DataFrame, *by: Column) -> DataFrame:
    """Weighted distribution of pair hours: (*by, hours, n_pairs) over all pairs,
    from distinct hours per side with their multiplicities. ``by`` can use the
    hours of receipt and completion, ``rt`` and ``ct``."""
    r = _keyed(processed, RECEIVED).groupBy(*KEYS, F.col("time").alias("rt")).agg(F.count(F.lit(1)).alias("nr"))
    c = _keyed(processed, COMPLETED).groupBy(*KEYS, F.col("time").alias("ct")).agg(F.count(F.lit(1)).alias("nc"))
    return r.join(c, KEYS).groupBy(*by, (F.col("ct") - F.col("rt")).alias("hours")) \
        .agg(F.sum(F.col("nr") * F.col("nc")).cast("long").alias("n_pairs"))


def response_summary(processed: DataFrame) -> DataFrame:
    """Count, negatives, mean, sample deviation, extremes and exact quartiles
    (linear interpolation) of pair hours; doubles rounded to 2 places."""
    d = hours_distribution(processed)
    h, w = F.col("hours"), F.col("n_pairs")
    n = F.sum(w)
    mean = F.sum(h * w) / n
    var = (F.sum(h.cast("double") * h * w) - n * mean * mean) / (n - 1)
    q = F.percentile(h, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), w)
    agg = d.agg(F.coalesce(n, F.lit(0)).cast("long").alias("n_pairs"),
                F.coalesce(F.sum(F.when(h < 0, w)), F.lit(0)).cast("long").alias("n_negative"),
                F.sum(h * w).alias("_sum"),
                F.when(n > 1, F.sqrt(F.greatest(var, F.lit(0.0)))).alias("_std"),
                F.min(h).alias("min_hours"), F.max(h).alias("max_hours"), q.alias("_q"))
    return agg.select(
        "n_pairs", "n_negative",
        F.when(F.col("n_pairs") > 0, round_half_up(F.col("_sum") / F.col("n_pairs"), 2)).alias("mean_hours"),
        round_half_up(F.col("_std"), 2).alias("std_hours"),
        F.col("min_hours").cast("long").alias("min_hours"),
        round_half_up(F.col("_q")[0], 2).alias("p25_hours"),
        round_half_up(F.col("_q")[1], 2).alias("median_hours"),
        round_half_up(F.col("_q")[2], 2).alias("p75_hours"),
        F.col("max_hours").cast("long").alias("max_hours"))


def equal_width_histogram(dist: DataFrame, value: str, weight: str | None, bins: int,
                          count_name: str) -> DataFrame:
    """Counts in ``bins`` equal-width bins over [min, max] of ``value``; a value
    lies in the bin whose left edge is at or below it and the maximum in the
    last bin. All bins are listed, empty ones with 0; when min = max there is
    one bin holding everything; no rows without values.

    ``dist`` may be pre-aggregated, with ``weight`` the multiplicity. The
    minimum and maximum are scalar subqueries, evaluated once and used as
    constants by every task."""
    w = F.col(weight) if weight else F.lit(1)
    data = dist.filter(F.col(value).isNotNull()).select(F.col(value).cast("double").alias("_x"),
                                                         w.cast("long").alias("_w"))
    lo = data.agg(F.min("_x")).scalar()
    hi = data.agg(F.max("_x")).scalar()
    spread = hi > lo
    width = (hi - lo) / bins
    counts = data.groupBy(equal_width_bin(F.col("_x"), lo, hi, bins).alias("bin")).agg(F.sum("_w").alias("_n"))
    edges = data.agg(F.count(F.lit(1)).alias("_rows")).filter(F.col("_rows") > 0).select(
        F.explode(F.sequence(F.lit(1), F.when(spread, F.lit(bins)).otherwise(F.lit(1)))).alias("bin"))
    start = F.when(spread, lo + (F.col("bin") - 1) * width).otherwise(lo)
    end = F.when(spread & (F.col("bin") < bins), lo + F.col("bin") * width).otherwise(hi)
    return edges.join(counts, "bin", "left").select(
        F.col("bin").cast("int").alias("bin"), start.cast("double").alias("bin_start"),
        end.cast("double").alias("bin_end"),
        F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias(count_name))


def response_histogram(processed: DataFrame, bins: int = 50) -> DataFrame:
    """Pair hours in ``bins`` equal-width bins; no rows without pairs."""
    # as many rows as there are numbers of hours, needed several times
    ensure_checkpoint_dir(processed.sparkSession)
    return equal_width_histogram(hours_distribution(processed).checkpoint(), "hours", "n_pairs", bins, "n_pairs")


# ---------------------------------------------------------------- by segment

def pair_moments(processed: DataFrame) -> DataFrame:
    """Per (member, offer): stage row counts and the pair count and summed
    pair hours, computed from counts and time sums (no pairs are formed).
    Rows with a NULL member or offer keep their stage counts but make no pairs."""
    ev = processed
    r, v, c = (F.col("event") == RECEIVED), (F.col("event") == VIEWED), (F.col("event") == COMPLETED)
    agg = ev.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(r).alias("n_r"), F.count_if(v).alias("n_v"), F.count_if(c).alias("n_c"),
        F.coalesce(F.sum(F.when(r, F.col("time"))), F.lit(0)).alias("s_r"),
        F.coalesce(F.sum(F.when(c, F.col("time"))), F.lit(0)).alias("s_c"))
    keyed = F.col("customer_id").isNotNull() & F.col("offer_id").isNotNull()
    return agg.select(
        *KEYS, "n_rows", "n_r", "n_v", "n_c",
        F.when(keyed, F.col("n_r") * F.col("n_c")).otherwise(F.lit(0)).alias("pairs"),
        F.when(keyed, F.col("n_r") * F.col("s_c") - F.col("n_c") * F.col("s_r"))
        .otherwise(F.lit(0)).alias("pair_hours"))


def _response_report(rows: DataFrame, by: list[str]) -> DataFrame:
    agg = rows.groupBy(*by).agg(
        F.sum("n_r").cast("long").alias("total_received"),
        F.sum("n_v").cast("long").alias("total_viewed"),
        F.sum("n_c").cast("long").alias("total_completed"),
        F.sum("pairs").alias("_pairs"), F.sum("pair_hours").alias("_hours"))
    return agg.select(
        *by, "total_received", "total_viewed", "total_completed",
        ratio_pct("total_viewed", "total_received").alias("view_rate"),
        ratio_pct("total_completed", "total_viewed").alias("completion_rate"),
        ratio_pct(F.col("_hours"), F.col("_pairs") * 100, places=1).alias("avg_hours"))


def lifestage_segments(age: Column, income: Column, gender: Column | None = None) -> Column:
    """Array of (segment_type, segment) structs for stacking segment columns."""
    items = [F.struct(F.lit("age_group").alias("segment_type"), band(age, "lifestage", "age").alias("segment")),
             F.struct(F.lit("income_group").alias("segment_type"),
                      band(income, "lifestage", "income").alias("segment"))]
    if gender is not None:
        items.append(F.struct(F.lit("gender").alias("segment_type"), gender.alias("segment")))
    return F.array(*items)


def response_by_segment(processed: DataFrame, customers: DataFrame) -> DataFrame:
    """Stage counts, rates and mean hours by life-stage age and income band."""
    per_member = pair_moments(processed).groupBy("customer_id").agg(
        *[F.sum(c).alias(c) for c in ("n_rows", "n_r", "n_v", "n_c", "pairs", "pair_hours")])
    rows = per_member.join(customers, "customer_id") \
        .select("*", F.explode(lifestage_segments(F.col("age"), F.col("income"))).alias("_seg")) \
        .select("_seg.segment_type", "_seg.segment", "n_r", "n_v", "n_c", "pairs", "pair_hours") \
        .filter(F.col("segment").isNotNull())
    return _response_report(rows, ["segment_type", "segment"])


def response_by_cluster(processed: DataFrame, clusters: DataFrame) -> DataFrame:
    """Stage counts, rates and mean hours by member cluster."""
    per_member = pair_moments(processed).groupBy("customer_id").agg(
        *[F.sum(c).alias(c) for c in ("n_rows", "n_r", "n_v", "n_c", "pairs", "pair_hours")])
    rows = per_member.join(clusters.select("customer_id", "cluster"), "customer_id")
    return _response_report(rows, ["cluster"])


def response_by_type(processed: DataFrame, offers: DataFrame) -> DataFrame:
    """Stage counts, rates and mean hours by offer type (known offers only)."""
    per_offer = pair_moments(processed).groupBy("offer_id").agg(
        *[F.sum(c).alias(c) for c in ("n_rows", "n_r", "n_v", "n_c", "pairs", "pair_hours")])
    rows = per_offer.join(offers.select("offer_id", "offer_type"), "offer_id") \
        .filter(F.col("offer_type").isNotNull())
    return _response_report(rows, ["offer_type"])


def rank_by_speed(by_type: DataFrame) -> DataFrame:
    """Offer types from fastest to slowest mean response, NULL last."""
    w = Window.orderBy(F.asc_nulls_last("avg_hours"), F.asc("offer_type"))
    return by_type.select("offer_type", "avg_hours", "completion_rate") \
        .withColumn("speed_rank", F.row_number().over(w).cast("int"))


def segment_offer_rates(processed: DataFrame, customers: DataFrame, offers: DataFrame) -> DataFrame:
    """View and completion rates per (segment, offer type), segments being
    life-stage age band, life-stage income band and gender."""
    ev = lookup_offers(processed, offers).filter(F.col("offer_type").isNotNull())
    per_member = ev.groupBy("customer_id", "offer_type").agg(
        F.count_if(F.col("event") == RECEIVED).alias("n_r"),
        F.count_if(F.col("event") == VIEWED).alias("n_v"),
        F.count_if(F.col("event") == COMPLETED).alias("n_c"))
    rows = per_member.join(customers, "customer_id") \
        .select("offer_type", "n_r", "n_v", "n_c",
                F.explode(lifestage_segments(F.col("age"), F.col("income"), F.col("gender"))).alias("_seg")) \
        .select("_seg.segment_type", "_seg.segment", "offer_type", "n_r", "n_v", "n_c") \
        .filter(F.col("segment").isNotNull())
    agg = rows.groupBy("segment_type", "segment", "offer_type").agg(
        F.sum("n_r").alias("n_r"), F.sum("n_v").alias("n_v"), F.sum("n_c").alias("n_c"))
    return agg.select("segment_type", "segment", "offer_type",
                      ratio_pct("n_v", "n_r", on_zero=None).alias("view_rate"),
                      ratio_pct("n_c", "n_v", on_zero=0.0).alias("completion_rate"))


def segment_offer_matrix(rates: DataFrame, offer_types=("bogo", "discount", "informational")) -> DataFrame:
    """Completion rates laid out as segment rows by offer-type columns."""
    return rates.groupBy("segment_type", "segment").pivot("offer_type", list(offer_types)) \
        .agg(F.first("completion_rate")) \
        .select("segment_type", "segment", *[F.col(t).cast("double").alias(t) for t in offer_types])


def segment_mean_rates(rates: DataFrame) -> DataFrame:
    """Unweighted mean of the rounded rates across offer types per segment,
    and each mean's share within its segment type."""
    means = rates.groupBy("segment_type", "segment").agg(
        F.avg(F.col("view_rate").cast("double")).alias("_mv"),
        F.avg(F.col("completion_rate").cast("double")).alias("_mc"))
    within = Window.partitionBy("segment_type")
    tv, tc = F.sum("_mv").over(within), F.sum("_mc").over(within)
    return means.select(
        "segment_type", "segment",
        F.col("_mv").cast("double").alias("mean_view_rate"),
        F.col("_mc").cast("double").alias("mean_completion_rate"),
        F.when(tv != 0, (F.col("_mv") / tv * 100)).cast("double").alias("view_share_pct"),
        F.when(tc != 0, (F.col("_mc") / tc * 100)).cast("double").alias("completion_share_pct"))


def top_combinations(rates: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` (segment, offer type) rows with the highest completion rate."""
    order = [F.desc_nulls_last("completion_rate"), F.asc("segment_type"), F.asc("segment"), F.asc("offer_type")]
    top = rates.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "segment_type", "segment", "offer_type", "completion_rate")


def latest_receipt_response(processed: DataFrame) -> DataFrame:
    """Each completion paired with the latest receipt of the same member and
    offer at or before it, and the hours between them.

    Both sides are first reduced to distinct hours per (member, offer) with
    multiplicities, so the as-of window sorts at most two rows per campaign
    hour per group; repeated completions are restored afterwards."""
    r = _keyed(processed, RECEIVED).select(*KEYS, "time").distinct() \
        .select(*KEYS, "time", F.col("time").alias("_rt"), F.lit(0).alias("_n"))
    c = _keyed(processed, COMPLETED).groupBy(*KEYS, "time").agg(F.count(F.lit(1)).alias("_n")) \
        .select(*KEYS, "time", F.lit(None).cast("long").alias("_rt"), "_n")
    w = Window.partitionBy(*KEYS).orderBy("time").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    matched = r.unionByName(c).withColumn("received_time", F.max("_rt").over(w)) \
        .filter((F.col("_n") > 0) & F.col("received_time").isNotNull())
    return matched.select(*KEYS, "time", "received_time",
                          (F.col("time") - F.col("received_time")).alias("hours"),
                          F.explode(F.array_repeat(F.lit(1), F.col("_n").cast("int"))).alias("_one")) \
        .drop("_one")


def completion_revenue(processed: DataFrame, offers: DataFrame) -> DataFrame:
    """Per offer: valid completions, revenue from the member's transactions in
    the completion hour, reward cost and net.

    Transactions are summed per (member, hour) before the join, so a shared
    account with many transactions per hour still joins one row per hour."""
    spend = processed.filter((F.col("event") == "transaction") & F.col("customer_id").isNotNull()) \
        .groupBy("customer_id", "time").agg(F.sum(F.col("amount").cast("decimal(30,8)")).alias("_spent"))
    done = processed.filter((F.col("event") == COMPLETED) & F.col("valid_completion")) \
        .join(offers.select("offer_id", F.col("reward").alias("offer_reward")), "offer_id")
    rows = done.join(spend, ["customer_id", "time"], "left")
    agg = rows.groupBy("offer_id").agg(
        F.count(F.lit(1)).alias("completions"),
        F.coalesce(F.sum("_spent"), F.lit(0)).alias("_revenue"),
        F.first("offer_reward").alias("_reward"))
    cost = F.col("_reward").cast("long") * F.col("completions")
    return agg.select("offer_id", "completions", F.col("_revenue").cast("double").alias("revenue"),
                      cost.alias("reward_cost"),
                      (F.col("_revenue") - cost).cast("double").alias("net"))
