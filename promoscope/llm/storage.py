"""Intermediate results kept on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from promoscope.plans.sinks import table_location


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a fresh shared folder and return a reader on it.

    Later steps then start from files that every executor can read, so losing
    an executor costs neither the rows nor a second run of what made them.
    """
    location = table_location(df.sparkSession, name)
    df.write.parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)
