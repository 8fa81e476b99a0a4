"""A live list of the offers that members can still complete.

For every member and offer the stream keeps the hours of receipts, views and
completions, so rows that arrive days late count as if they had come in time.
Each batch works out anew what is open for the members and offers it touches,
and merges that into the stored list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from promoscope.functions.metrics import OFFER_EVENTS
from promoscope.operators.events import parse_event_payloads
from promoscope.operators.journeys import offer_journeys
from promoscope.operators.response import KEYS
from promoscope.streaming.jobs import read_event_stream, run_query
from promoscope.streaming.merged_table import MergedTable


def seen_hours(parsed: DataFrame) -> DataFrame:
    """Per member and offer, the distinct (event, time) pairs, and the latest time of any
    row. A row without member and offer has the latest time of the whole log."""
    of_offer = F.col("event").isin(*OFFER_EVENTS) & F.col("customer_id").isNotNull() & F.col("offer_id").isNotNull()
    hour = F.struct("customer_id", "offer_id", F.struct("event", "time").alias("hour"), "time")
    clock = F.struct(F.lit(None).alias("customer_id"), F.lit(None).alias("offer_id"), F.lit(None).alias("hour"), F.col("time"))
    return parsed.select(F.explode(F.when(of_offer, F.array(hour, clock)).otherwise(F.array(clock))).alias("seen")) \
        .select("seen.*").groupBy(*KEYS).agg(F.collect_set("hour").alias("hours"), F.max("time").alias("latest_time"))


def open_journeys(seen: DataFrame, offers: DataFrame) -> DataFrame:
    """``seen`` with ``journeys``, those not completed, in place of the hours. Keys that have none are marked as ``removed``."""
    events = seen.select(*KEYS, F.explode("hours").alias("hour")).select(*KEYS, "hour.*")
    last_day = (F.floor(F.col("received_time") / 24) + F.col("duration")).cast("long")
    journeys = offer_journeys(events, offers).filter(F.col("completed_time").isNull()).join(offers.select("offer_id", "duration"), "offer_id") \
        .groupBy(*KEYS).agg(F.collect_list(F.struct("received_time", F.col("viewed_time").isNotNull().alias("viewed"), last_day.alias("last_day")))
                            .alias("journeys"))
    return seen.select(*KEYS, "latest_time").join(journeys, KEYS, "left") \
        .withColumn("removed", F.col("customer_id").isNotNull() & F.col("journeys").isNull())


def without_ended(rows: DataFrame) -> DataFrame:
    """Drop the keys whose offers have all ended; the row with the latest time stays."""
    today = F.floor(rows.agg(F.max("latest_time")).scalar() / 24)
    return rows.filter(F.col("customer_id").isNull() | F.exists("journeys", lambda j: j["last_day"] >= today))


def start_open_offers(spark: SparkSession, landing_dir: str, offers: DataFrame, out_dir: str, checkpoint_dir: str,
                      name: str = "open_offers", available_now: bool = True, files_per_batch: int = 100) -> StreamingQuery:
    """Keep the catalog table ``name`` current: (customer_id, offer_id, received_time, viewed, last_day, days_left).

    It has a row for each receipt of a known offer that is not completed and
    whose last day is not over, by the latest time in the log. Completed and
    ended offers leave it. After a restart it goes on where it stopped."""
    state = MergedTable(spark, f"{name}_by_member", out_dir, tuple(KEYS), tidy=without_ended)

    def publish() -> None:
        spark.sql(f"""
            CREATE OR REPLACE VIEW {name} AS
            SELECT customer_id, offer_id, journey.received_time, journey.viewed, journey.last_day, journey.last_day - today AS days_left
            FROM (SELECT customer_id, offer_id, explode(journeys) AS journey, (SELECT max(latest_time) div 24 FROM {state.name}) AS today
                  FROM {state.name})
            WHERE journey.last_day >= today""")

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        seen = batch.persist()
        state.merge(open_journeys(seen, offers), batch_id)
        seen.unpersist()
        publish()

    if state.publish():
        publish()
    return run_query(seen_hours(parse_event_payloads(read_event_stream(spark, landing_dir, files_per_batch))).writeStream
                     .outputMode("update").foreachBatch(merge_batch).option("checkpointLocation", checkpoint_dir), available_now)
