"""Declared schemas and readers for the programme's raw tables.

Raw tables are read with an explicit schema so that a drifted file fails
loudly instead of silently changing column types, and so the Parquet reader
can prune columns and push filters down to the scan.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

OFFERS_SCHEMA = T.StructType([
    T.StructField("offer_id", T.StringType()),
    T.StructField("offer_type", T.StringType()),
    T.StructField("difficulty", T.IntegerType()),
    T.StructField("reward", T.IntegerType()),
    T.StructField("duration", T.IntegerType()),
    T.StructField("channels", T.StringType()),
])

CUSTOMERS_SCHEMA = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("age", T.DoubleType()),
    T.StructField("income", T.DoubleType()),
])

RAW_EVENTS_SCHEMA = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("event", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("time", T.LongType()),
    T.StructField("ingested_at", T.TimestampType()),
])

MEMBER_CHANGES_SCHEMA = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("new_customer_id", T.StringType()),
    T.StructField("changed_at", T.TimestampType()),
])

OFFER_REVISIONS_SCHEMA = T.StructType([
    T.StructField("offer_id", T.StringType()),
    T.StructField("new_offer_id", T.StringType()),
    T.StructField("revised_at", T.TimestampType()),
])

#: Processed events: the parsed log with campaign day and validity flag.
PROCESSED_EVENTS_SCHEMA = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("event", T.StringType()),
    T.StructField("time", T.LongType()),
    T.StructField("offer_id", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("reward", T.DoubleType()),
    T.StructField("day", T.LongType()),
    T.StructField("valid_completion", T.BooleanType()),
])

#: Table name -> schema for the five raw tables, in their storage names.
RAW_TABLES = {
    "reward_events": RAW_EVENTS_SCHEMA,
    "reward_offers": OFFERS_SCHEMA,
    "reward_customers": CUSTOMERS_SCHEMA,
    "member_changes": MEMBER_CHANGES_SCHEMA,
    "offer_revisions": OFFER_REVISIONS_SCHEMA,
}


def table_file(data_dir: str, name: str) -> str:
    """Path of raw table ``name`` in ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw Parquet table ``<data_dir>/<name>.parquet`` with its schema."""
    return spark.read.schema(RAW_TABLES[name]).parquet(table_file(data_dir, name))


@dataclass(frozen=True)
class Tables:
    """Lazy handles on the raw tables of one data folder."""

    spark: SparkSession
    data_dir: str

    @property
    def events(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "reward_events")

    @property
    def offers(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "reward_offers")

    @property
    def customers(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "reward_customers")

    @property
    def member_changes(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "member_changes")

    @property
    def offer_revisions(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "offer_revisions")
