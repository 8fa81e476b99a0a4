"""Data profiling: shapes, missing values, summary statistics, distributions.

Every statistic is one aggregate over the table (partial on the map side);
exact quantiles use Spark's ``percentile`` (linear interpolation between
ranks, the same rule as pandas), which keeps one counter per distinct value
-- suited to ages and incomes, which have few distinct values.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promoscope.functions.bands import equal_width_bin
from promoscope.operators.response import equal_width_histogram


def table_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row count, column type and non-NULL count of every column of every table."""
    parts = []
    for name, df in tables.items():
        counts = df.agg(F.count(F.lit(1)).alias("row_count"),
                        *[F.count(F.col(f"`{c}`")).alias(f"nn_{i}") for i, c in enumerate(df.columns)])
        rows = F.array(*[F.struct(F.lit(f.name).alias("column_name"),
                                  F.lit(f.dataType.simpleString()).alias("data_type"),
                                  F.col(f"nn_{i}").alias("non_null"))
                         for i, f in enumerate(df.schema.fields)])
        parts.append(counts.select(F.lit(name).alias("table_name"), "row_count",
                                   F.explode(rows).alias("_c"))
                     .select("table_name", "_c.column_name", "_c.data_type", "row_count", "_c.non_null"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def null_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """NULL values per column of every table."""
    parts = []
    for name, df in tables.items():
        agg = df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(f"n_{i}") for i, c in enumerate(df.columns)])
        rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n_{i}").alias("null_count"))
                         for i, c in enumerate(df.columns)])
        parts.append(agg.select(F.lit(name).alias("table_name"), F.explode(rows).alias("_c"))
                     .select("table_name", "_c.column_name", "_c.null_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def describe(df: DataFrame, cols: list[str]) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max per column."""
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"{c}__n"), F.avg(x).alias(f"{c}__mean"),
                 F.stddev_samp(x).alias(f"{c}__std"), F.min(x).alias(f"{c}__min"),
                 F.percentile(x, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias(f"{c}__q"),
                 F.max(x).alias(f"{c}__max")]
    wide = df.agg(*aggs)
    rows = F.array(*[F.struct(
        F.lit(c).alias("column_name"), F.col(f"{c}__n").alias("n"), F.col(f"{c}__mean").alias("mean"),
        F.col(f"{c}__std").alias("std"), F.col(f"{c}__min").alias("min"),
        F.col(f"{c}__q")[0].alias("p25"), F.col(f"{c}__q")[1].alias("p50"),
        F.col(f"{c}__q")[2].alias("p75"), F.col(f"{c}__max").alias("max")) for c in cols])
    return wide.select(F.explode(rows).alias("_r")).select("_r.*") \
        .withColumn("n", F.col("n").cast("long"))


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Frequency and share of each non-NULL value (share among non-NULL rows)."""
    counts = df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    return counts.select(col, "n", (F.col("n") / total).alias("share"))


def compare_distribution(before: DataFrame, after: DataFrame, col: str) -> DataFrame:
    """Shares of each value before and after a change, side by side."""
    b = value_counts(before, col).select(col, F.col("share").alias("before_share"))
    a = value_counts(after, col).select(col, F.col("share").alias("after_share"))
    return b.join(a, col, "full").select(col, "before_share", "after_share")


def quantiles(df: DataFrame, col: str, qs: Mapping[str, float]) -> DataFrame:
    """Exact quantiles (linear interpolation) of the non-NULL values; one row."""
    q = F.percentile(F.col(col).cast("double"), F.array(*[F.lit(v) for v in qs.values()]))
    agg = df.agg(q.alias("_q"))
    return agg.select(*[F.col("_q")[i].alias(name) for i, name in enumerate(qs)])


def histogram(df: DataFrame, col: str, bins: int = 50) -> DataFrame:
    """Equal-width histogram of the non-NULL values."""
    return equal_width_histogram(df.select(col), col, None, bins, "n")


def box_stats(df: DataFrame, cols: list[str]) -> DataFrame:
    """Quartiles, whiskers (last values within 1.5 IQR) and outlier counts."""
    parts = []
    for c in cols:
        x = F.col(c).cast("double")
        data = df.select(x.alias("_x")).filter(F.col("_x").isNotNull())
        qs = data.agg(F.percentile("_x", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("_q")).scalar()
        q1, med, q3 = qs[0], qs[1], qs[2]
        iqr = q3 - q1
        lo_f, hi_f = q1 - 1.5 * iqr, q3 + 1.5 * iqr
        inside = (F.col("_x") >= lo_f) & (F.col("_x") <= hi_f)
        parts.append(data.agg(
            F.lit(c).alias("column_name"), q1.alias("q1"), med.alias("median"), q3.alias("q3"),
            iqr.alias("iqr"), F.min(F.when(inside, F.col("_x"))).alias("lower_whisker"),
            F.max(F.when(inside, F.col("_x"))).alias("upper_whisker"),
            F.count_if(~inside).cast("long").alias("n_outliers")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def density_grid(df: DataFrame, x: str, y: str, bins: int = 20) -> DataFrame:
    """Joint counts on a ``bins`` x ``bins`` equal-width grid over the rows
    where both values are present; non-empty cells only."""
    data = df.select(F.col(x).cast("double").alias("_x"), F.col(y).cast("double").alias("_y")) \
        .filter(F.col("_x").isNotNull() & F.col("_y").isNotNull())
    lims = data.agg(F.min("_x"), F.max("_x"), F.min("_y"), F.max("_y"))

    xlo = lims.select(F.col("min(_x)")).scalar()
    xhi = lims.select(F.col("max(_x)")).scalar()
    ylo = lims.select(F.col("min(_y)")).scalar()
    yhi = lims.select(F.col("max(_y)")).scalar()
    return data.groupBy(equal_width_bin(F.col("_x"), xlo, xhi, bins).alias(f"{x}_bin"), equal_width_bin(F.col("_y"), ylo, yhi, bins).alias(f"{y}_bin")) \
        .agg(F.count(F.lit(1)).alias("n"))


def event_counts(raw: DataFrame) -> DataFrame:
    """Rows and distinct members per exact event name."""
    return raw.groupBy("event").agg(F.count(F.lit(1)).alias("n_rows"),
                                    F.count_distinct("customer_id").alias("n_customers"))


def event_counts_by_day(processed: DataFrame) -> DataFrame:
    """Rows per (day, event name), zero-filled over the days and names that
    occur. The distinct names (few) are one array computed once; each day
    row is expanded over it and matched with the counts."""
    counts = processed.groupBy("day", "event").agg(F.count(F.lit(1)).alias("_n"))
    names = counts.agg(F.sort_array(F.collect_set("event"))).scalar()
    grid = counts.select("day").distinct().select("day", F.explode(names).alias("event"))
    return grid.join(counts, ["day", "event"], "left") \
        .select("day", "event", F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("n"))
