"""Structured Streaming jobs over the live event log.

New raw event files land in a folder; each job reads them as a stream
(``readStream`` with the raw schema), keeps its progress in a checkpoint and
writes its result under an output folder. Every write made for a micro-batch
goes to a folder named after the batch id with ``overwrite``, so a batch that
is replayed after a failure replaces its own output instead of adding to it:
restarts lose nothing and double nothing.

No watermark is set: rows may arrive days late and must still count in their
own day, so the state kept is what the result needs and no more -- counts per
(day, offer type), one flag set per (offer type, member), one total per member.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from promoscope.functions.metrics import COMPLETED, RECEIVED, VIEWED
from promoscope.operators.events import PROCESSED_COLUMNS, covered_days, parse_event_payloads
from promoscope.operators.parts import n_parts
from promoscope.sources.tables import RAW_EVENTS_SCHEMA
from promoscope.streaming.merged_table import MergedTable


def read_event_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 100) -> DataFrame:
    """Raw events as a stream of the Parquet files landing in ``landing_dir``,
    oldest file first."""
    return spark.readStream.schema(RAW_EVENTS_SCHEMA).option("maxFilesPerTrigger", files_per_batch) \
        .option("latestFirst", "false").parquet(landing_dir)


def run_query(writer, available_now: bool) -> StreamingQuery:
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


# ---------------------------------------------------------------- processed events

def start_process_events(spark: SparkSession, landing_dir: str, offers: DataFrame, out_dir: str,
                         checkpoint_dir: str, name: str = "live_processed_events", available_now: bool = True,
                         files_per_batch: int = 100) -> StreamingQuery:
    """Append parsed events to the catalog table ``name``, batch by batch.

    The store keeps three append-only parts: rows whose flag can never change
    (everything but completions, flag true), completions, and the receipt
    windows (covered member/offer/day keys). The table joins completions with
    the windows when read, so a receipt that arrives after its completion --
    even days later -- still validates it."""
    offers = offers.select("offer_id", "duration")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_event_payloads(batch).persist()
        part = f"batch_id={batch_id:012d}"
        parsed.filter(~(F.col("event") == COMPLETED) | F.col("event").isNull()) \
            .withColumn("valid_completion", F.lit(True)).select(*PROCESSED_COLUMNS) \
            .write.mode("overwrite").parquet(os.path.join(out_dir, "rows", part))
        parsed.filter(F.col("event") == COMPLETED).write.mode("overwrite") \
            .parquet(os.path.join(out_dir, "completions", part))
        covered_days(parsed, offers).write.mode("overwrite").parquet(os.path.join(out_dir, "windows", part))
        parsed.unpersist()
        parts = n_parts(spark.read.parquet(os.path.join(out_dir, "windows")))
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS {_processed_query(out_dir, parts)}")

    writer = read_event_stream(spark, landing_dir, files_per_batch).writeStream.foreachBatch(write_batch) \
        .option("checkpointLocation", checkpoint_dir)
    return run_query(writer, available_now)


def _processed_query(out_dir: str, parts: int) -> str:
    """SQL for the processed events that what is stored in ``out_dir`` stands for.

    Windows are dealt to ``parts`` tasks before they are told apart, so that no task holds a large share."""
    columns = ", ".join(PROCESSED_COLUMNS[:-1])
    return f"""
        SELECT {columns}, valid_completion FROM parquet.`{out_dir}/rows`
        UNION ALL
        SELECT {columns}, covered IS NOT NULL FROM parquet.`{out_dir}/completions`
        LEFT JOIN (SELECT DISTINCT *, true AS covered FROM (
            SELECT /*+ REPARTITION({parts}, customer_id, offer_id, day) */ customer_id, offer_id, day FROM parquet.`{out_dir}/windows`))
        USING (customer_id, offer_id, day)"""


# ---------------------------------------------------------------- daily funnel

def start_daily_funnel(spark: SparkSession, landing_dir: str, offers: DataFrame, out_dir: str,
                       checkpoint_dir: str, available_now: bool = True, files_per_batch: int = 100) -> StreamingQuery:
    """Keep stage counts per (day, offer type) current; late rows update
    their own day. The state holds one row per (day, offer type); after each
    batch the whole (small) result is written as a new snapshot."""
    ev = parse_event_payloads(read_event_stream(spark, landing_dir, files_per_batch)) \
        .join(offers.select("offer_id", "offer_type"), "offer_id")
    counts = ev.groupBy("day", "offer_type").agg(
        F.count_if(F.col("event") == RECEIVED).alias("total_sent"),
        F.count_if(F.col("event") == VIEWED).alias("total_viewed"),
        F.count_if(F.col("event") == COMPLETED).alias("total_completed"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(out_dir, f"snapshot={batch_id:012d}"))

    writer = counts.writeStream.outputMode("complete").foreachBatch(write_batch) \
        .option("checkpointLocation", checkpoint_dir)
    return run_query(writer, available_now)


def latest_snapshot(spark: SparkSession, out_dir: str) -> DataFrame:
    """The most recent complete snapshot written under ``out_dir``."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{out_dir}/snapshot=*/_SUCCESS")
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return spark.read.parquet(max(f.getPath().getParent().toString() for f in files))


# ---------------------------------------------------------------- reach by type

def start_reach_by_type(spark: SparkSession, landing_dir: str, offers: DataFrame, out_dir: str,
                        checkpoint_dir: str, available_now: bool = True, files_per_batch: int = 100) -> StreamingQuery:
    """Keep distinct members per offer type and stage current. Each
    (offer type, stage, member) is kept once in the deduplication state and
    then counted, so a member seen again adds nothing. Rows without a member
    count nobody, but their offer type is listed."""
    ev = parse_event_payloads(read_event_stream(spark, landing_dir, files_per_batch)) \
        .join(offers.select("offer_id", "offer_type"), "offer_id") \
        .filter(F.col("event").isin(RECEIVED, VIEWED, COMPLETED)) \
        .select("offer_type", "event", "customer_id").dropDuplicates(["offer_type", "event", "customer_id"])
    counts = ev.groupBy("offer_type").agg(
        F.count_if((F.col("event") == RECEIVED) & F.col("customer_id").isNotNull()).alias("total_sent"),
        F.count_if((F.col("event") == VIEWED) & F.col("customer_id").isNotNull()).alias("total_viewed"),
        F.count_if((F.col("event") == COMPLETED) & F.col("customer_id").isNotNull()).alias("total_completed"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(out_dir, f"snapshot={batch_id:012d}"))

    writer = counts.writeStream.outputMode("complete").foreachBatch(write_batch) \
        .option("checkpointLocation", checkpoint_dir)
    return run_query(writer, available_now)


# ---------------------------------------------------------------- member spend

def start_customer_spend(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str, name: str = "live_customer_spend",
                         available_now: bool = True, files_per_batch: int = 100) -> StreamingQuery:
    """Keep the catalog table ``name``, each member's spend total, current.

    The streaming state holds one running total per member; each batch merges
    the members whose totals changed into the table."""
    table = MergedTable(spark, name, out_dir, ("customer_id",))
    totals = parse_event_payloads(read_event_stream(spark, landing_dir, files_per_batch)) \
        .filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
            F.coalesce(F.sum(F.col("amount").cast("decimal(30,8)")), F.lit(0)).cast("double").alias("amount_purchased"),
            F.count("amount").alias("n_transactions"))

    table.publish()
    return run_query(totals.withColumn("removed", F.lit(False)).writeStream.outputMode("update").foreachBatch(table.merge)
                     .option("checkpointLocation", checkpoint_dir), available_now)
