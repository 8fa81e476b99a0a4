"""Jobs: processed events and the offer reports, from a folder of raw tables.

Each job takes a session and the folder holding the raw Parquet tables and
returns its result as a DataFrame; nothing runs until the caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promoscope.config import ensure_checkpoint_dir
from promoscope.operators import events as E
from promoscope.operators import offers as O
from promoscope.operators.shifts import level_shifts
from promoscope.plans.event_log import processed, processed_by_member
from promoscope.sources.tables import Tables


def parse_event_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.parse_event_payloads(Tables(spark, data_dir).events)


def offer_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return E.offer_windows(E.parse_event_payloads(t.events), t.offers)


def valid_completions(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return E.valid_completions(E.parse_event_payloads(t.events), t.offers)


def offer_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.offer_channels(Tables(spark, data_dir).offers)


def split_channels_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.split_channels_text(Tables(spark, data_dir).offers)


def all_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.all_channels(Tables(spark, data_dir).offers)


def _report(fn, log=processed):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(log(spark, data_dir), Tables(spark, data_dir).offers)
    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


funnel_by_type = _report(O.funnel_by_type)
reach_by_type = _report(O.reach_by_type, processed_by_member)
funnel_by_difficulty = _report(O.funnel_by_difficulty)
reach_by_difficulty = _report(O.reach_by_difficulty, processed_by_member)
funnel_by_reward = _report(O.funnel_by_reward)
reach_by_reward = _report(O.reach_by_reward, processed_by_member)
funnel_by_duration = _report(O.funnel_by_duration)
funnel_by_channel = _report(O.funnel_by_channel)
reach_by_channel = _report(O.reach_by_channel, processed_by_member)
roi_by_difficulty = _report(O.roi_by_difficulty)
roi_detail = _report(O.roi_detail)
roi_by_reward = _report(O.roi_by_reward)
completion_share_by_type = _report(O.completion_share_by_type)


def effectiveness_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offer types scored by 0.4 x view rate + 0.6 x completion rate."""
    return O.effectiveness_score(funnel_by_type(spark, data_dir))


def daily_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid completions per day and offer type, zero-filled."""
    return O.daily_completions(processed(spark, data_dir), Tables(spark, data_dir).offers,
                               "offer_type", valid_only=True)


def daily_by_difficulty(spark: SparkSession, data_dir: str) -> DataFrame:
    """All completions per day and difficulty, zero-filled."""
    return O.daily_completions(processed(spark, data_dir), Tables(spark, data_dir).offers,
                               "difficulty", valid_only=False)


def daily_by_reward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid completions per day and offer reward, zero-filled."""
    return O.daily_completions(processed(spark, data_dir), Tables(spark, data_dir).offers,
                               "reward", valid_only=True)


def peak_completion_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Busiest completion day per offer type (valid) and difficulty (all)."""
    by_type = O.peak_day(daily_by_type(spark, data_dir), "offer_type") \
        .select(F.lit("offer_type").alias("series_type"), F.col("offer_type").alias("series"),
                "peak_day", "completions")
    by_diff = O.peak_day(daily_by_difficulty(spark, data_dir), "difficulty") \
        .select(F.lit("difficulty").alias("series_type"),
                F.col("difficulty").cast("string").alias("series"), "peak_day", "completions")
    return by_type.unionByName(by_diff)


def best_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best group per offer report and metric. The log is counted once for all reports."""
    ensure_checkpoint_dir(spark)
    log, offers = O.counted_events(processed(spark, data_dir)).checkpoint(), Tables(spark, data_dir).offers
    rates = ["view_rate", "completion_rate", "success_rate"]
    return O.best_by_metric([
        ("type", O.funnel_by_type(log, offers), "offer_type", None, rates),
        ("difficulty", O.funnel_by_difficulty(log, offers), "spend_level", "difficulty", rates),
        ("difficulty", O.roi_by_difficulty(log, offers), "spend_level", "difficulty", ["roi", "num_completions", "total_reward"]),
        ("reward", O.funnel_by_reward(log, offers), "reward_level", "reward", ["completion_rate", "success_rate"]),
        ("reward", O.roi_by_reward(log, offers), "reward_level", "reward", ["roi"]),
        ("duration", O.funnel_by_duration(log, offers), "duration_label", "duration", ["completion_rate", "success_rate"]),
        ("channel", O.funnel_by_channel(log, offers), "channel", None, ["view_rate", "completion_rate"]),
    ])


def fastest_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """The duration whose completions come soonest after first receipt."""
    return O.fastest(funnel_by_duration(spark, data_dir), "duration_label", "avg_days_to_complete", "duration")


def completion_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of steady daily completions per offer type, difficulty and reward."""
    daily = [df.select(F.lit(series).alias("series_type"), F.col(series).cast("string").alias("series"), "day", "completions")
             for series, df in (("offer_type", daily_by_type(spark, data_dir)), ("difficulty", daily_by_difficulty(spark, data_dir)),
                                ("reward", daily_by_reward(spark, data_dir)))]
    return level_shifts(daily[0].unionByName(daily[1]).unionByName(daily[2]))
