"""Member deletions and key changes carried out in a stored event log.

The log is stored in buckets by member. A member's rows stay in their bucket
when the id changes, and the member table notes it, so a change rewrites only
the buckets that hold its members. Every run that finds new changes adds a
step: the rewritten buckets, the member table and a report. Nothing that is
stored is overwritten, and a step counts once its report is complete.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from promoscope.operators.integrity import change_counts, resolve_key_changes
from promoscope.plans.event_log import processed
from promoscope.plans.sinks import complete_folders, stored_once
from promoscope.sources.tables import MEMBER_CHANGES_SCHEMA, PROCESSED_EVENTS_SCHEMA, Tables, table_file

BUCKETS = 64
CHANGE = ["changed_at", "customer_id", "new_customer_id"]
#: A row's id belongs to a member, not only to an unknown customer of the same name.
LOG_SCHEMA = T.StructType([*PROCESSED_EVENTS_SCHEMA, T.StructField("of_member", T.BooleanType()), T.StructField("bucket", T.IntegerType())])
REPORT_SCHEMA = T.StructType([MEMBER_CHANGES_SCHEMA[c] for c in CHANGE] + [
    T.StructField("outcome", T.StringType()), T.StructField("n_events", T.LongType())])


def _bucket() -> F.Column:
    return F.pmod(F.xxhash64("customer_id"), F.lit(BUCKETS)).cast("int")


def _store(events: DataFrame, location: str) -> DataFrame:
    """Write events apart by bucket, in files of a good size, and return a reader on them."""
    dealt = events.sparkSession.sql("SELECT /*+ REBALANCE(bucket) */ * FROM {events}", events=events)
    dealt.write.partitionBy("bucket").parquet(location)
    return events.sparkSession.read.schema(LOG_SCHEMA).parquet(location)


@dataclass(frozen=True)
class MemberLog:
    """The stored log of ``data_dir``, with all steps taken so far. One run at a time may add a step."""

    spark: SparkSession
    data_dir: str

    @property
    def base(self) -> str:
        """Folder of the log before any change."""
        t = Tables(self.spark, self.data_dir)

        def write(location: str) -> DataFrame:
            known = t.customers.select("customer_id").distinct().withColumn("of_member", F.lit(True))
            return processed(self.spark, self.data_dir).join(known, "customer_id", "left").withColumn("of_member", F.col("of_member").isNotNull()) \
                .withColumn("bucket", _bucket()).transform(_store, location)

        inputs = [table_file(self.data_dir, n) for n in ("reward_events", "reward_offers", "reward_customers")]
        return stored_once(self.spark, "member_log", inputs, write)

    @property
    def steps(self) -> list[str]:
        """Folders of the steps, the latest last."""
        return [f.rsplit("/", 1)[0] for f in complete_folders(self.spark, f"{self.base}-steps/*/report")]

    def members(self) -> DataFrame:
        """The member table after all changes; ``bucket`` is where a member's events are."""
        if self.steps:
            return self.spark.read.parquet(f"{self.steps[-1]}/members")
        return Tables(self.spark, self.data_dir).customers.withColumn("bucket", _bucket())

    def report(self) -> DataFrame:
        """What each change did, one row a change."""
        reports = [f"{s}/report" for s in self.steps]
        return self.spark.read.schema(REPORT_SCHEMA).parquet(*reports) if reports else self.spark.createDataFrame([], REPORT_SCHEMA)

    def events(self, buckets: list[int] | None = None) -> DataFrame:
        """The log after all changes, or some of its buckets."""
        place = dict.fromkeys(range(BUCKETS), self.base)
        for step in self.steps:
            place.update({r["bucket"]: f"{step}/events" for r in self.spark.read.parquet(f"{step}/buckets").collect()})
        parts = [self.spark.read.schema(LOG_SCHEMA).parquet(root).filter(F.col("bucket").isin([b for b in place if place[b] == root]))
                 for root in sorted(set(place.values()))]
        log = reduce(DataFrame.unionByName, parts)
        return log if buckets is None else log.filter(F.col("bucket").isin(buckets))

    def apply(self, changes: DataFrame) -> None:
        """Carry out those ``changes`` that no earlier run has, in order of their time."""
        same = reduce(lambda a, b: a & b, [F.col(f"c.{c}").eqNullSafe(F.col(f"r.{c}")) for c in CHANGE])
        new = changes.select(*CHANGE).distinct().alias("c").join(self.report().alias("r"), same, "left_anti").select(*CHANGE)
        if new.isEmpty():
            return
        members = self.members()
        fate = resolve_key_changes(members.select("customer_id"), new, "customer_id", "new_customer_id", "changed_at").checkpoint()
        buckets = [r["bucket"] for r in members.join(fate, "customer_id", "left_semi").select("bucket").distinct().collect()]
        events = self.events(buckets)

        counts = events.filter("of_member").groupBy("customer_id").agg(F.count(F.lit(1)).alias("n_rows"))
        current = members.select("customer_id").distinct().join(counts, "customer_id", "left").fillna(0, "n_rows")
        acted = change_counts(current, new, "customer_id", "new_customer_id", "changed_at")
        same = reduce(lambda a, b: a & b, [F.col(f"c.{c}").eqNullSafe(F.col(f"a.{c}")) for c in CHANGE])
        report = new.alias("c").join(acted.alias("a"), same, "left").select(
            *[f"c.{c}" for c in CHANGE],
            F.when(F.col("n_parents").isNull(), "ignored").when(F.col("c.new_customer_id").isNull(), "deleted").otherwise("renamed").alias("outcome"),
            F.coalesce("n_rows", F.lit(0)).alias("n_events"))

        def changed(rows: DataFrame, touched: F.Column) -> DataFrame:
            moved = rows.join(fate.withColumnRenamed("customer_id", "_old"), touched & (F.col("customer_id") == F.col("_old")), "left")
            return moved.filter(~F.coalesce("deleted", F.lit(False))).withColumn("customer_id", F.coalesce("final_id", "customer_id")).select(*rows.columns)

        step = f"{self.base}-steps/{len(self.steps):06d}-{uuid.uuid4().hex[:12]}"
        changed(events, F.col("of_member")).transform(_store, f"{step}/events")
        self.spark.createDataFrame([(b,) for b in buckets], "bucket int").write.parquet(f"{step}/buckets")
        changed(members, F.lit(True)).write.parquet(f"{step}/members")
        report.write.parquet(f"{step}/report")


def apply_key_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carry out new member changes in the stored log and member table; what every change did, those of earlier runs included."""
    log = MemberLog(spark, data_dir)
    log.apply(Tables(spark, data_dir).member_changes)
    return log.report()
