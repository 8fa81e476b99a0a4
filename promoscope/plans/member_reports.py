"""Jobs: member-segment reports from a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from promoscope.operators import dashboard
from promoscope.operators import demographics as D
from promoscope.plans.event_log import processed, processed_by_member
from promoscope.plans.sinks import publish_table, stored_once
from promoscope.sources.tables import Tables, table_file

MEMBER_HISTORY_TABLE = "member_history_weights"


def _member_report(fn):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        t = Tables(spark, data_dir)
        return fn(processed_by_member(spark, data_dir), t.customers, t.offers)
    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


funnel_by_age = _member_report(D.funnel_by_age)
funnel_by_income = _member_report(D.funnel_by_income)
funnel_by_gender = _member_report(D.funnel_by_gender)
age_income_matrix = _member_report(D.age_income_matrix)
offer_preferences = _member_report(D.offer_preferences)
demographic_interactions = _member_report(D.demographic_interactions)
enriched_events = _member_report(D.enriched_events)
dashboard_reach = _member_report(dashboard.dashboard_reach)


def _history(spark: SparkSession, data_dir: str) -> str:
    t = Tables(spark, data_dir)
    inputs = [table_file(data_dir, name) for name in ("reward_events", "reward_offers", "reward_customers")]
    return stored_once(spark, MEMBER_HISTORY_TABLE, inputs,
                       lambda path: D.member_history(processed_by_member(spark, data_dir), t.customers, t.offers).write.parquet(path))


def member_history_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity weight and history totals of every member, stored as catalog
    table ``member_history_weights``; the reach reports read what is stored."""
    return publish_table(spark, _history(spark, data_dir), MEMBER_HISTORY_TABLE)


def _reach_report(fn):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(spark.read.parquet(_history(spark, data_dir)), Tables(spark, data_dir).customers)
    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


reach_by_age = _reach_report(D.reach_by_age)
reach_by_income = _reach_report(D.reach_by_income)
reach_by_gender = _reach_report(D.reach_by_gender)
unweighted_reach_by_age = _reach_report(D.unweighted_reach_by_age)


def best_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best segment per member report and metric."""
    return D.best_segments(funnel_by_age(spark, data_dir), funnel_by_income(spark, data_dir),
                           funnel_by_gender(spark, data_dir))


def customer_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each member's bands under the three schemes."""
    return D.customer_bands(Tables(spark, data_dir).customers)


def channel_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid events paired with each channel of their offer."""
    return D.channel_events(processed(spark, data_dir), Tables(spark, data_dir).offers)


def customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each member's transaction total and count."""
    return D.customer_spend(processed_by_member(spark, data_dir))
