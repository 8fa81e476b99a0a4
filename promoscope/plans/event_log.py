"""The processed event log, stored by campaign day.

The raw log is read and parsed once. Rows that need no check are written at once
in their final place; only completions are read again, to be checked against
the stored receipts. Every day has its folder, so a range of days reads no other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promoscope.functions.metrics import RECEIVED
from promoscope.operators import events as E
from promoscope.operators.parts import by_member, n_parts
from promoscope.plans.sinks import move_folder, stored_once, table_location
from promoscope.sources.tables import PROCESSED_EVENTS_SCHEMA, Tables, table_file


def write_by_day(raw: DataFrame, offers: DataFrame, location: str) -> None:
    """Process the raw log and store it in ``location``, apart by day."""
    spark = raw.sparkSession
    parsed = E.parse_event_payloads(raw).withColumns({"valid_completion": F.lit(True), "settled": ~E.is_completion()})
    # each day's rows together, but a day of a long log in several parts, as each task sorts its rows by day
    parts = n_parts(raw)
    share = F.pmod(F.xxhash64("customer_id", "time"), F.lit(-(-parts // 4)))
    dealt = parsed.repartition(parts, "settled", "day", share)
    first, completions = table_location(spark, "parsed_events"), table_location(spark, "parsed_completions")
    dealt.write.partitionBy("settled", "day").parquet(first)
    move_folder(spark, f"{first}/settled=true", location)
    move_folder(spark, f"{first}/settled=false", completions)
    receipts = read_days(spark, location).filter(F.col("event") == RECEIVED)
    E.check_completions(read_days(spark, completions), receipts, offers).write.mode("append").partitionBy("day").parquet(location)


def read_days(spark: SparkSession, location: str, first_day: int | None = None, last_day: int | None = None) -> DataFrame:
    """The stored rows of a range of days, both ends included; without ends, all rows."""
    log = spark.read.schema(PROCESSED_EVENTS_SCHEMA).parquet(location).select(PROCESSED_EVENTS_SCHEMA.names)
    if first_day is not None:
        log = log.filter(F.col("day") >= first_day)
    return log if last_day is None else log.filter(F.col("day") <= last_day)


def processed_location(spark: SparkSession, data_dir: str) -> str:
    """Folder of the processed log of ``data_dir``, which is stored first if this
    version of the raw log and the offers is new."""
    t = Tables(spark, data_dir)
    return stored_once(spark, "processed_events", [table_file(data_dir, n) for n in ("reward_events", "reward_offers")],
                       lambda location: write_by_day(t.events, t.offers, location))


def processed(spark: SparkSession, data_dir: str, first_day: int | None = None, last_day: int | None = None) -> DataFrame:
    """Processed events of a range of days, or of all, from the stored log."""
    return read_days(spark, processed_location(spark, data_dir), first_day, last_day)


def processed_by_member(spark: SparkSession, data_dir: str) -> DataFrame:
    """All processed events, dealt by member, for reports that group or follow members."""
    return by_member(processed(spark, data_dir))
