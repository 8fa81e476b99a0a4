"""Member reports: funnels and reach by age band, income band and gender.

Events are aggregated **per member before** they meet the member table: each
member becomes one row of stage counts and amount sums, and only those rows are
joined to the member profiles. The result is the same as joining every event
row to its profile. The jobs deal the log by member first (``operators.parts``),
so that a task holds its own members only.

Two families exist, as in the programme's analyses:

* ``funnel_by_*`` count event rows of valid events of profiled members, with
  ``demographic`` bands;
* ``reach_by_*`` count distinct members with ``rule`` bands. A member
  qualifies through their valid events on known offers, and is then measured
  over *all* their events. The average spend is weighted by the member's
  number of qualifying events, exactly as if every qualifying event row had
  been joined to the member's whole history (which is what the weights
  replace; that literal join is quadratic in a member's events).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promoscope.functions.bands import band, band_rank
from promoscope.functions.metrics import COMPLETED, RECEIVED, VIEWED, money_sum, ratio_pct, round_half_up
from promoscope.operators.events import valid_events
from promoscope.operators.funnel import drop_unsent, with_rates, zero_filled
from promoscope.operators.offers import join_offers, lookup_offers, offer_channels

FUNNEL_COLUMNS = ["total_sent", "total_viewed", "total_completed",
                  "view_rate", "completion_rate", "success_rate"]


def customer_bands(customers: DataFrame) -> DataFrame:
    """Each member's age and income band under the three schemes."""
    age, income = F.col("age"), F.col("income")
    return customers.select(
        "customer_id",
        band(age, "demographic", "age").alias("demographic_age"),
        band(income, "demographic", "income").alias("demographic_income"),
        band(age, "lifestage", "age").alias("lifestage_age"),
        band(income, "lifestage", "income").alias("lifestage_income"),
        band(age, "rule", "age").alias("rule_age"),
        band(income, "rule", "income").alias("rule_income"))


def enriched_events(processed: DataFrame, customers: DataFrame, offers: DataFrame) -> DataFrame:
    """Valid offer events with the member profile and offer attributes."""
    ev = join_offers(valid_events(processed), offers).join(customers, "customer_id")
    return ev.select("customer_id", "event", "time", "day", "offer_id", "reward", "gender", "age",
                     "income", "offer_type", "difficulty", "offer_reward", "duration")


def channel_events(processed: DataFrame, offers: DataFrame) -> DataFrame:
    """Valid events paired with each channel their offer was sent on."""
    return valid_events(processed).join(offer_channels(offers), "offer_id") \
        .select("channel", "customer_id", "event", "offer_id", "time")


def customer_spend(processed: DataFrame) -> DataFrame:
    """Per member: total of non-NULL amounts (0 when none) and their count."""
    return processed.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.coalesce(money_sum("amount"), F.lit(0.0)).alias("amount_purchased"),
        F.count("amount").alias("n_transactions"))


# ---------------------------------------------------------------- row funnels

def _member_stage_rows(ev: DataFrame, by: list[str] = ()) -> DataFrame:
    """Per member (and ``by``): stage row counts and completion-row amounts."""
    done = F.col("event") == COMPLETED
    return ev.groupBy("customer_id", *by).agg(
        F.count_if(F.col("event") == RECEIVED).alias("total_sent"),
        F.count_if(F.col("event") == VIEWED).alias("total_viewed"),
        F.count_if(done).alias("total_completed"),
        F.sum(F.when(done, F.col("amount").cast("decimal(30,8)"))).alias("_amt_sum"),
        F.count(F.when(done, F.col("amount"))).alias("_amt_n"))


def _profiled_valid_rows(processed: DataFrame, customers: DataFrame, offers: DataFrame,
                         by: list[str] = ()) -> DataFrame:
    """Per-member aggregates of valid events on known offers, joined to the
    member profile (members without a profile drop out)."""
    per_member = _member_stage_rows(join_offers(valid_events(processed), offers), list(by))
    return per_member.join(customers, "customer_id")


def segment_funnel(processed: DataFrame, customers: DataFrame, offers: DataFrame,
                   segment, name: str) -> DataFrame:
    """Row funnel of valid events of profiled members per segment, with the
    mean amount over completion rows as ``avg_spend`` (0 when none)."""
    rows = _profiled_valid_rows(processed, customers, offers).withColumn(name, segment) \
        .filter(F.col(name).isNotNull())
    agg = rows.groupBy(name).agg(
        *[F.sum(c).cast("long").alias(c) for c in ("total_sent", "total_viewed", "total_completed")],
        F.sum("_amt_sum").alias("_amt_sum"), F.sum("_amt_n").alias("_amt_n"))
    avg = F.when(F.col("_amt_n") > 0,
                 round_half_up(F.col("_amt_sum") / F.col("_amt_n"), 8)).otherwise(F.lit(0.0))
    return drop_unsent(with_rates(agg, 0.0)).select(name, *FUNNEL_COLUMNS, avg.alias("avg_spend"))


def funnel_by_age(processed: DataFrame, customers: DataFrame, offers: DataFrame) -> DataFrame:
    """Row funnel by demographic age band."""
    return segment_funnel(processed, customers, offers, band(F.col("age"), "demographic", "age"),
                          "age_group")


def funnel_by_income(processed: DataFrame, customers: DataFrame, offers: DataFrame) -> DataFrame:
    """Row funnel by demographic income band."""
    return segment_funnel(processed, customers, offers,
                          band(F.col("income"), "demographic", "income"), "income_group")


def funnel_by_gender(processed: DataFrame, customers: DataFrame, offers: DataFrame) -> DataFrame:
    """Row funnel by gender (exact text; NULL gender has no group)."""
    return segment_funnel(processed, customers, offers, F.col("gender"), "gender")


def age_income_matrix(processed: DataFrame, customers: DataFrame, offers: DataFrame) -> DataFrame:
    """Completed / received x 100 of valid offer events per demographic age x
    income cell (this rate is the success rate, not completed / viewed)."""
    rows = _profiled_valid_rows(processed, customers, offers).select(
        band(F.col("age"), "demographic", "age").alias("age_group"),
        band(F.col("income"), "demographic", "income").alias("income_group"),
        "total_sent", "total_viewed", "total_completed") \
        .filter(F.col("age_group").isNotNull() & F.col("income_group").isNotNull())
    agg = rows.groupBy("age_group", "income_group").agg(
        F.sum("total_sent").cast("long").alias("received"),
        F.sum("total_completed").cast("long").alias("completed"),
        F.sum(F.col("total_sent") + F.col("total_viewed") + F.col("total_completed")).alias("_rows"))
    return agg.filter(F.col("_rows") > 0).select(
        "age_group", "income_group", "received", "completed",
        ratio_pct("completed", "received").alias("success_rate"))


def offer_preferences(processed: DataFrame, customers: DataFrame, offers: DataFrame) -> DataFrame:
    """Each offer type's share of the valid completions in a demographic age x
    income cell, zero-filled over the types completed anywhere."""
    done = join_offers(valid_events(processed).filter(F.col("event") == COMPLETED), offers)
    per_member = done.groupBy("customer_id", "offer_type").agg(F.count(F.lit(1)).alias("n"))
    cells = per_member.join(customers, "customer_id").select(
        band(F.col("age"), "demographic", "age").alias("age_group"),
        band(F.col("income"), "demographic", "income").alias("income_group"), "offer_type", "n") \
        .filter(F.col("age_group").isNotNull() & F.col("income_group").isNotNull())
    counts = cells.filter(F.col("offer_type").isNotNull()) \
        .groupBy("age_group", "income_group", "offer_type").agg(F.sum("n").alias("n"))
    long = zero_filled(counts, ["age_group", "income_group"], "offer_type")
    cell_total = F.sum("completions").over(Window.partitionBy("age_group", "income_group"))
    return long.select("age_group", "income_group", "offer_type", "completions",
                       ratio_pct(F.col("completions"), cell_total).alias("share_pct"))


# ---------------------------------------------------------------- reach

def member_history(processed: DataFrame, customers: DataFrame, offers: DataFrame) -> DataFrame:
    """Per member with a profile and a valid event on a known offer: the number of
    such events as ``weight``, and stage counts and amounts over all their events."""
    ev = lookup_offers(processed, offers)
    known_valid = F.col("valid_completion") & F.col("offer_type").isNotNull()
    history = ev.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count_if(known_valid).alias("weight"),
        F.count_if(F.col("event") == RECEIVED).alias("n_received"),
        F.count_if(F.col("event") == VIEWED).alias("n_viewed"),
        F.count_if(F.col("event") == COMPLETED).alias("n_completed"),
        F.coalesce(money_sum("amount"), F.lit(0.0)).alias("amount_total"),
        F.count("amount").alias("n_amounts"))
    return history.filter(F.col("weight") > 0).join(customers.select("customer_id"), "customer_id", "left_semi")


def segment_reach(history: DataFrame, customers: DataFrame, segment, name: str, weighted: bool = True) -> DataFrame:
    """Distinct members of ``member_history`` per segment and stage, with the
    activity-weighted (or, with ``weighted=False``, plain) average amount."""
    rows = history.join(customers, "customer_id").withColumn(name, segment)
    w = (F.col("weight") if weighted else F.lit(1)).cast("decimal(20,0)")
    agg = rows.groupBy(name).agg(
        F.count_if(F.col("n_received") > 0).alias("total_sent"),
        F.count_if(F.col("n_viewed") > 0).alias("total_viewed"),
        F.count_if(F.col("n_completed") > 0).alias("total_completed"),
        F.sum(w * F.col("amount_total").cast("decimal(30,8)")).alias("_num"),
        F.sum(w * F.col("n_amounts")).alias("_den"))
    avg = F.when(F.col("_den") > 0, F.round(F.col("_num") / F.col("_den"), 2).cast("double"))
    return with_rates(agg, None).select(name, *FUNNEL_COLUMNS, avg.alias("avg_spend"))


def reach_by_age(history: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct members reached per rule age band, weighted average spend."""
    return segment_reach(history, customers, band(F.col("age"), "rule", "age"), "age_group")


def reach_by_income(history: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct members reached per rule income band, weighted average spend."""
    return segment_reach(history, customers, band(F.col("income"), "rule", "income"), "income_group")


def reach_by_gender(history: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct members reached per gender (NULL is a group), weighted spend."""
    return segment_reach(history, customers, F.col("gender"), "gender")


def unweighted_reach_by_age(history: DataFrame, customers: DataFrame) -> DataFrame:
    """As ``reach_by_age`` with the plain mean of the members' amounts."""
    return segment_reach(history, customers, band(F.col("age"), "rule", "age"), "age_group", weighted=False)


def demographic_interactions(processed: DataFrame, customers: DataFrame, offers: DataFrame) -> DataFrame:
    """Weighted stage counts by gender, rule age band, rule income band and
    offer type: each member's whole-history stage counts, weighted by their
    valid events of that offer type.

    The log is counted once, per member and offer type; whole histories add up those few rows."""
    counts = lookup_offers(processed.filter(F.col("customer_id").isNotNull()), offers).groupBy("customer_id", "offer_type").agg(
        F.count_if("valid_completion").alias("w"),
        *[F.count_if(F.col("event") == kind).alias(n) for n, kind in (("n_r", RECEIVED), ("n_v", VIEWED), ("n_c", COMPLETED))])
    member = Window.partitionBy("customer_id")
    history = counts.withColumns({n: F.sum(n).over(member) for n in ("n_r", "n_v", "n_c")}).filter("offer_type is not null and w > 0")
    rows = history.join(customers, "customer_id").select(
        "gender", band(F.col("age"), "rule", "age").alias("age_group"),
        band(F.col("income"), "rule", "income").alias("income_group"), "offer_type", "w",
        "n_r", "n_v", "n_c")
    agg = rows.groupBy("gender", "age_group", "income_group", "offer_type").agg(
        F.sum(F.col("w") * F.col("n_r")).cast("long").alias("total_received"),
        F.sum(F.col("w") * F.col("n_v")).cast("long").alias("total_viewed"),
        F.sum(F.col("w") * F.col("n_c")).cast("long").alias("total_completed"))
    return agg.select("gender", "age_group", "income_group", "offer_type", "total_received",
                      "total_viewed", "total_completed",
                      ratio_pct("total_viewed", "total_received").alias("view_rate"),
                      ratio_pct("total_completed", "total_viewed").alias("completion_rate"))


def best_segments(by_age: DataFrame, by_income: DataFrame, by_gender: DataFrame) -> DataFrame:
    """Per segment report and metric, the segment with the largest value;
    ties go to the lowest band, or the alphabetically first gender."""
    parts = []
    for report, df, col, rank in (
            ("age", by_age, "age_group", band_rank(F.col("age_group"), "demographic", "age")),
            ("income", by_income, "income_group",
             band_rank(F.col("income_group"), "demographic", "income")),
            ("gender", by_gender, "gender", F.lit(0))):
        long = df.select(F.col(col).alias("best_label"), rank.alias("_rank"),
                         "view_rate", "completion_rate", "avg_spend") \
            .unpivot(["best_label", "_rank"], ["view_rate", "completion_rate", "avg_spend"],
                     "metric", "best_value")
        parts.append(long.withColumn("report", F.lit(report)))
    allp = parts[0].unionByName(parts[1]).unionByName(parts[2]).filter(F.col("best_value").isNotNull())
    w = Window.partitionBy("report", "metric").orderBy(F.desc("best_value"), F.asc("_rank"),
                                                        F.asc("best_label"))
    return allp.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1) \
        .select("report", "metric", "best_label", F.col("best_value").cast("double").alias("best_value"))
