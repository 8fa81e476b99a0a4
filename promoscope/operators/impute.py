"""Repairing member profiles: missing gender, invalid ages, missing incomes.

Random draws are made from a hash of (seed, purpose, member id), never from
a stream consumed in row order, so a member gets the same draw whatever the
partitioning, the number of executors or a task retry.

Order matters: ages are repaired first (from median-filled income), then
incomes are predicted from the repaired ages.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promoscope.operators.profile import value_counts

_TWO_POW_53 = float(2 ** 53)


def uniform(key: Column, seed: int, purpose: str) -> Column:
    """Uniform draw in [0, 1) from a 64-bit hash of (seed, purpose, key)."""
    h = F.xxhash64(F.lit(seed), F.lit(purpose), key)
    return (F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_POW_53))


def gaussian_noise(key: Column, sd: float, seed: int, purpose: str) -> Column:
    """Zero-mean normal draw with deviation ``sd`` (Box-Muller on two hashes)."""
    u1 = F.lit(1.0) - uniform(key, seed, purpose + ":u1")      # in (0, 1]
    u2 = uniform(key, seed, purpose + ":u2")
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2) * F.lit(sd)


def clip(x: Column, lo, hi) -> Column:
    """Clamp to [lo, hi]; NULL stays NULL."""
    return F.when(x.isNotNull(), F.least(F.greatest(x, lo), hi))


def valid_age(age: Column) -> Column:
    """18 <= age < 100; a missing age is invalid."""
    return F.coalesce((age >= 18) & (age < 100), F.lit(False))


def impute_category(df: DataFrame, col: str, key: str = "customer_id", seed: int = 42) -> DataFrame:
    """Fill NULL ``col`` by a draw from the observed values in their shares.

    The observed values get consecutive intervals of [0, 1) as wide as their
    shares; each row with a NULL takes the value whose interval holds its hashed
    uniform draw. Every row is kept; if no value is known, NULLs stay NULL."""
    shares = value_counts(df, col).filter(F.col(col).isNotNull()).orderBy(col).select(col, "share").collect()
    draw, end, drawn = uniform(F.col(key), seed, col), 0.0, []
    for value, share in shares:
        end += share
        drawn.append(F.when(draw < end, F.lit(value)))
    # rounding in the running sum may leave the last interval short of 1
    last = F.lit(shares[-1][0] if shares else None)
    return df.withColumn(col, F.coalesce(F.col(col), *drawn, last).cast(df.schema[col].dataType))


def _number(col: str) -> Column:
    """The column with NaN read as NULL."""
    return F.when(~F.isnan(col), F.col(col))


def impute_income_median(customers: DataFrame) -> DataFrame:
    """Income with NULL replaced by the exact median of known incomes."""
    med = customers.agg(F.percentile(_number("income"), 0.5)).scalar()
    return customers.select("customer_id", F.coalesce(_number("income"), med).alias("income_filled"))


def _with_prediction(rows: DataFrame, feature: Column, label: Column, seed: int, num_trees: int,
                     max_depth: int) -> DataFrame:
    """``rows`` with ``_pred``, a forest's prediction of ``label`` from ``feature``.

    The forest learns from the rows whose label is known. All rows are kept: a
    missing feature counts as 0, and without any known label ``_pred`` is NULL."""
    rows = rows.withColumns({"_feature": F.coalesce(feature, F.lit(0.0)), "_label": label})
    train = rows.filter(F.col("_label").isNotNull()).select("_feature", "_label")
    if train.isEmpty():
        return rows.withColumn("_pred", F.lit(None).cast("double"))
    forest = Pipeline(stages=[
        VectorAssembler(inputCols=["_feature"], outputCol="_features"),
        RandomForestRegressor(featuresCol="_features", labelCol="_label", predictionCol="_pred",
                              numTrees=num_trees, maxDepth=max_depth, seed=seed)])
    return forest.fit(train).transform(rows)


def _repair_age(customers: DataFrame, seed: int, num_trees: int, max_depth: int) -> DataFrame:
    med = customers.agg(F.percentile(_number("income"), 0.5)).scalar()
    known = F.when(valid_age(F.col("age")), F.col("age"))
    scored = _with_prediction(customers, F.coalesce(_number("income"), med), known, seed, num_trees, max_depth)
    drawn = clip(F.col("_pred") + gaussian_noise(F.col("customer_id"), 2.0, seed, "age"), F.lit(18.0), F.lit(100.0))
    return scored.withColumn("age", F.coalesce("_label", drawn)).select(*customers.columns)


def _repair_income(customers: DataFrame, seed: int, num_trees: int, max_depth: int) -> DataFrame:
    bounds = customers.agg(F.percentile(_number("income"), F.array(F.lit(0.01), F.lit(0.99)))).scalar()
    scored = _with_prediction(customers, F.col("age"), _number("income"), seed, num_trees, max_depth)
    drawn = clip(F.col("_pred") + gaussian_noise(F.col("customer_id"), 1000.0, seed, "income"), bounds[0], bounds[1])
    return scored.withColumn("income", F.coalesce("_label", drawn)).select(*customers.columns)


def impute_age(customers: DataFrame, seed: int = 42, num_trees: int = 100, max_depth: int = 10) -> DataFrame:
    """Replace invalid ages (outside [18, 100) or NULL) by a forest prediction
    from median-filled income plus N(0, 2) noise, clipped to [18, 100]."""
    return _repair_age(customers, seed, num_trees, max_depth).select("customer_id", "age")


def impute_income(customers: DataFrame, seed: int = 42, num_trees: int = 100, max_depth: int = 10) -> DataFrame:
    """Fill missing incomes by a forest prediction from the repaired age plus
    N(0, 1000) noise, clipped to the 1st-99th percentile of known incomes."""
    aged = _repair_age(customers, seed, num_trees, max_depth)
    return _repair_income(aged, seed, num_trees, max_depth).select("customer_id", "income")


def clean_customers(customers: DataFrame, seed: int = 42, num_trees: int = 100,
                    max_depth: int = 10) -> DataFrame:
    """Member table with gender filled, invalid ages replaced and incomes
    filled; kept values are unchanged and every member has one row."""
    rows = impute_category(customers.select("customer_id", "gender", "age", "income"), "gender", seed=seed)
    return _repair_income(_repair_age(rows, seed, num_trees, max_depth), seed, num_trees, max_depth)
