"""Long logs are dealt to more tasks, so that the memory of a task stays the same."""

import os

import pytest
from pyspark.sql import functions as F

from promoscope.operators import events as E
from promoscope.operators import parts
from promoscope.plans import data_jobs as J
from promoscope.plans import event_log
from promoscope.plans import member_reports as M
from promoscope.plans.sinks import table_location
from promoscope.sources.tables import RAW_EVENTS_SCHEMA

PARSED = "customer_id string, event string, time long, offer_id string, amount double, reward double, day long"


@pytest.fixture
def short_parts(monkeypatch):
    monkeypatch.setattr(parts, "PART_ROWS", 100)


def test_a_busy_day_is_stored_in_several_parts(spark, short_parts):
    rows = [(f"m{i}", "transaction", "{'amount': 1}", 5, None) for i in range(2_000)]
    offers = spark.createDataFrame([("x", 3)], "offer_id string, duration int")
    location = table_location(spark, "busy_day")
    event_log.write_by_day(spark.createDataFrame(rows, RAW_EVENTS_SCHEMA), offers, location)
    stored = event_log.read_days(spark, location)
    assert stored.count() == 2_000
    assert stored.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0] < 1_000


def test_completions_are_checked_in_parts(spark, short_parts):
    log = spark.createDataFrame([(f"m{i % 500}", kind, i, "x", None, None, 0) for i in range(1_000)
                                 for kind in ("offer received", "offer completed")], PARSED)
    valid = E.valid_completions(log, spark.createDataFrame([("x", 3)], "offer_id string, duration int"))
    assert valid.count() == 1_000
    assert valid.rdd.getNumPartitions() == 20


def test_a_members_rows_stay_together(spark, short_parts):
    log = parts.by_member(spark.range(3_000).select((F.col("id") % 300).cast("string").alias("customer_id")))
    assert log.rdd.getNumPartitions() == 30
    places = log.withColumn("part", F.spark_partition_id()).distinct()
    assert places.count() == 300


@pytest.mark.parametrize("job", [M.member_history_weights, J.customer_features, J.response_by_cluster, J.segment_offer_rates])
def test_member_reports_group_the_log_in_parts(spark, data_root, monkeypatch, job):
    dealt = []
    monkeypatch.setattr(event_log, "by_member", lambda log: dealt.append(log) or parts.by_member(log))
    monkeypatch.setattr(M, "stored_once", lambda spark, name, inputs, write: write(p := table_location(spark, name)) or p)
    job(spark, os.path.join(data_root, "sf0.001")).count()
    assert dealt
