"""Jobs: what became of sent offers, from a folder of raw tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from promoscope.operators import day_summaries as S
from promoscope.operators import journeys as Y
from promoscope.operators import ranking as K
from promoscope.operators.matching import matched_effect
from promoscope.plans.data_jobs import clean_customers
from promoscope.plans.event_log import processed, processed_by_member
from promoscope.plans.sinks import stored_once
from promoscope.sources.tables import Tables, table_file


def offer_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sent offer followed to its end."""
    return Y.offer_journeys(processed_by_member(spark, data_dir), Tables(spark, data_dir).offers)


def unseen_reward_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reward cost of completions with and without an earlier view, per offer."""
    return Y.unseen_reward_cost(offer_journeys(spark, data_dir), Tables(spark, data_dir).offers)


def response_by_attribute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Response hours since the latest receipt, per offer attribute."""
    return Y.response_by_attribute(processed(spark, data_dir), Tables(spark, data_dir).offers)


def spend_while_open(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members' spend while each offer was open to them and on other days."""
    return Y.spend_while_open(processed_by_member(spark, data_dir), Tables(spark, data_dir).offers)


def rank_offers_for_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each member's chance of completing each offer, and the offers' ranks."""
    t = Tables(spark, data_dir)
    return K.rank_offers(offer_journeys(spark, data_dir), t.customers, clean_customers(spark, data_dir), t.offers)


def plan_next_offers(spark: SparkSession, data_dir: str, budget: float | None = None) -> DataFrame:
    """Which offer each member gets next, within a budget for rewards."""
    return K.plan_offers(rank_offers_for_members(spark, data_dir), Tables(spark, data_dir).offers, budget)


def completion_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each offer type's journeys completed within so many hours."""
    return Y.completion_curve(offer_journeys(spark, data_dir), processed(spark, data_dir), Tables(spark, data_dir).offers)


def matched_offer_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each offer adds to spend, against similar members who got none that day."""
    t = Tables(spark, data_dir)
    return matched_effect(processed(spark, data_dir), t.customers, t.offers)


def _summary(spark: SparkSession, data_dir: str, name: str, summarise: Callable[[], DataFrame]) -> DataFrame:
    """A stored summary of the log, which is made once for each version of its inputs."""
    inputs = [table_file(data_dir, n) for n in ("reward_events", "reward_offers")]
    return spark.read.parquet(stored_once(spark, name, inputs, lambda path: summarise().write.parquet(path)))


def reach_for_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members reached per offer type in every range of days, from stored daily sketches."""
    return S.reach_for_ranges(_summary(spark, data_dir, "daily_reach", lambda: S.daily_reach(
        processed(spark, data_dir), Tables(spark, data_dir).offers)))


def response_quantiles_for_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles of response hours in every range of days, from stored daily counts."""
    return S.response_quantiles_for_ranges(_summary(spark, data_dir, "daily_response_hours", lambda: S.daily_response_hours(
        processed(spark, data_dir))))
