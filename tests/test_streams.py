"""Streams that merge into stored tables, over files that land out of order and across restarts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from promoscope.operators.demographics import customer_spend
from promoscope.plans import event_log
from promoscope.plans import journey_reports as Y
from promoscope.sources.tables import Tables
from promoscope.streaming.jobs import start_customer_spend, start_process_events
from promoscope.streaming.merged_table import MergedTable
from promoscope.streaming.open_offers import start_open_offers


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def land(events, folder, parts):
    """Write some of five shares of the log, dealt by a hash, so that rows of all days come late."""
    for k in parts:
        events.filter(F.pmod(F.xxhash64("customer_id", "time"), F.lit(5)) == k).coalesce(1).write.mode("append").parquet(folder)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_open_offers_with_late_rows_and_a_restart(spark, data_root, tmp_path, folder):
    data_dir, landing, out, progress = os.path.join(data_root, folder), *(str(tmp_path / n) for n in ("landing", "out", "progress"))
    t = Tables(spark, data_dir)
    for parts in ((0, 1, 2), (3, 4)):
        land(t.events, landing, parts)
        start_open_offers(spark, landing, t.offers, out, progress, name="test_open_offers", files_per_batch=1).awaitTermination()
    today = t.events.agg(F.max(F.floor(F.col("time") / 24))).scalar()
    last_day = F.floor(F.col("received_time") / 24) + F.col("duration")
    expected = Y.offer_journeys(spark, data_dir).filter("completed_time is null").join(t.offers, "offer_id").filter(last_day >= today).select(
        "customer_id", "offer_id", "received_time", F.col("viewed_time").isNotNull(), last_day, last_day - today)
    got = rows(spark.table("test_open_offers"))
    assert got == rows(expected) and len(got) > 5


def test_spend_after_a_restart(spark, data_root, tmp_path):
    data_dir, landing, out, progress = os.path.join(data_root, "odd"), *(str(tmp_path / n) for n in ("landing", "out", "progress"))
    for parts in ((0, 1, 2), (3, 4)):
        land(Tables(spark, data_dir).events, landing, parts)
        start_customer_spend(spark, landing, out, progress, name="test_spend", files_per_batch=1).awaitTermination()
    assert rows(spark.table("test_spend")) == rows(customer_spend(event_log.processed(spark, data_dir)))


def test_merged_table_against_a_dictionary(spark, tmp_path):
    table = MergedTable(spark, "test_merged", str(tmp_path / "t"), ("k", "part"), rewrite_every=3)
    assert not table.publish()
    expected, before = {}, {}
    for batch in (0, 1, 2, 3, 3, 4, 5, 6, 7, 7):  # two batches are repeated after a failure
        changes = {(k if k else None, "p"): None if (k + batch) % 4 == 0 else 10 * batch + k for k in range(batch % 3, 9, 2)}
        before = before if batch in before else {**before, batch: dict(expected)}
        expected = {**before[batch], **changes}
        expected = {k: v for k, v in expected.items() if v is not None}
        table.merge(spark.createDataFrame([(*k, v, v is None) for k, v in changes.items()], "k int, part string, v int, removed boolean"), batch)
        assert {(r.k, r.part): r.v for r in spark.table("test_merged").collect()} == expected
    spark.sql("DROP VIEW test_merged")
    assert table.publish() and {(r.k, r.part): r.v for r in spark.table("test_merged").collect()} == expected  # as a later application would
    assert len(spark.table("test_merged").inputFiles()) <= 2 * 4  # batches 6 and 7 only


def test_processed_events_by_name_after_a_restart(spark, data_root, tmp_path):
    data_dir, landing, out, progress = os.path.join(data_root, "odd"), *(str(tmp_path / n) for n in ("landing", "out", "progress"))
    t = Tables(spark, data_dir)
    for parts in ((0, 1, 2), (3, 4)):
        land(t.events, landing, parts)
        start_process_events(spark, landing, t.offers, out, progress, name="test_processed", files_per_batch=1).awaitTermination()
    assert rows(spark.table("test_processed")) == rows(event_log.processed(spark, data_dir))


def test_live_windows_are_told_apart_in_parts(spark, data_root, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr("promoscope.operators.parts.PART_ROWS", 100)
    t, (landing, out, progress) = Tables(spark, os.path.join(data_root, "sf0.001")), (str(tmp_path / n) for n in ("landing", "out", "progress"))
    land(t.events, landing, range(5))
    start_process_events(spark, landing, t.offers, out, progress, name="test_live_parts").awaitTermination()
    spark.table("test_live_parts").explain()
    assert "REPARTITION_BY_NUM" in capsys.readouterr().out
    assert spark.table("test_live_parts").count() == t.events.count()
