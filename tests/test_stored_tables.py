"""Stored derived tables follow their inputs: a new version of the raw log is
processed again, an unchanged one is read back."""

from __future__ import annotations

import os
import shutil
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from promoscope.operators import events as E
from promoscope.plans import data_jobs as J
from promoscope.plans import event_log as R
from promoscope.sources.tables import OFFERS_SCHEMA, RAW_EVENTS_SCHEMA, Tables


def test_processed_log_follows_its_input(spark, data_root):
    src = os.path.join(data_root, "sf0.001")
    work = tempfile.mkdtemp(prefix="promoscope-versions-")
    for t in ("reward_events", "reward_offers"):
        shutil.copy(os.path.join(src, f"{t}.parquet"), os.path.join(work, f"{t}.parquet"))
    first = R.processed_location(spark, work)
    assert R.processed_location(spark, work) == first
    n = R.processed(spark, work).count()

    # a new version of the log: the same rows once more, written as a folder
    events = spark.read.parquet(os.path.join(src, "reward_events.parquet"))
    os.remove(os.path.join(work, "reward_events.parquet"))
    events.unionByName(events).write.parquet(os.path.join(work, "reward_events.parquet"))
    second = R.processed_location(spark, work)
    assert second != first
    assert R.processed(spark, work).count() == 2 * n
    assert R.processed(spark, work).filter(F.col("valid_completion").isNull()).count() == 0


def test_days_are_stored_apart(spark, data_root, monkeypatch):
    folder = os.path.join(data_root, "odd")
    everything = [tuple(r) for r in R.processed(spark, folder).collect()]
    assert Counter(everything) == Counter(map(tuple, E.processed_events(Tables(spark, folder).events, Tables(spark, folder).offers).collect()))
    days = sorted({r[6] for r in everything})
    a, b = days[len(days) // 3], days[len(days) // 2]
    some = R.processed(spark, folder, a, b)
    assert Counter(map(tuple, some.collect())) == Counter(r for r in everything if a <= r[6] <= b)
    read = {r[0] for r in some.select(F.regexp_extract(F.input_file_name(), "/day=([0-9]+)/", 1).cast("long")).distinct().collect()}
    assert read == {r[6] for r in everything if a <= r[6] <= b}
    assert "PartitionFilters: [isnotnull(day" in some._jdf.queryExecution().toString()
    # whoever comes later finds the stored log and parses nothing
    monkeypatch.setattr(E, "parse_event_payloads", None)
    assert R.processed(spark, folder).count() == len(everything)


def test_logs_without_rows_or_completions(spark, tmp_path):
    events = spark.createDataFrame([("m", "transaction", "{'amount': 2}", 30, None)], RAW_EVENTS_SCHEMA)
    offers = spark.createDataFrame([], OFFERS_SCHEMA)
    for name, rows, count in (("empty", events.limit(0), 0), ("one", events, 1), ("completion", events.withColumn("event", F.lit("offer completed")), 1)):
        R.write_by_day(rows, offers, str(tmp_path / name))
        assert R.read_days(spark, str(tmp_path / name)).count() == count
    assert R.read_days(spark, str(tmp_path / "completion"), 1, 1).first()["valid_completion"] is False


def test_published_tables_move_to_their_new_version(spark, data_root):
    for folder in ("sf0.001", "odd"):
        stored = J.process_events(spark, os.path.join(data_root, folder))
        assert spark.table("processed_events").schema == stored.schema
        assert spark.table("processed_events").count() == Tables(spark, os.path.join(data_root, folder)).events.count()
