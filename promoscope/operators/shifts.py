"""Days on which a daily series moved to a new level."""

from __future__ import annotations

import math
from fractions import Fraction

import pandas as pd
from pyspark.sql import DataFrame


def stretches(values: list[int]) -> list[int]:
    """Where the stretches of steady level begin.

    The best cut has the least sum of squared distances to the stretches' means
    plus a penalty for each stretch, which grows with the differences from day to
    day. Of equal cuts, one with fewer stretches is taken, then the one whose
    stretches begin earlier."""
    n = len(values)
    sums, squares = [0], [0]
    for v in values:
        sums.append(sums[-1] + v)
        squares.append(squares[-1] + v * v)
    spread = lambda i, j: squares[j] - squares[i] - Fraction((sums[j] - sums[i]) ** 2, j - i)
    penalty = math.log(n) / (n - 1) * sum((a - b) ** 2 for a, b in zip(values, values[1:])) if n > 1 else 0.0
    # the best cut of the days from i on into k stretches, as (cost, begins)
    best = {i: (spread(i, n), (i,)) for i in range(n)}
    found, cost = best[0], best[0][0] + penalty
    for k in range(2, n + 1):
        best = {i: min((spread(i, j) + best[j][0], (i, *best[j][1])) for j in range(i + 1, n - k + 2)) for i in range(n - k + 1)}
        if best[0][0] + k * penalty < cost - 0.000001:
            found, cost = best[0], best[0][0] + k * penalty
    return list(found[1])


def level_shifts(daily: DataFrame) -> DataFrame:
    """(series_type, series, first_day, last_day, mean_completions) for each stretch of
    steady level in ``daily(series_type, series, day, completions)``.

    A series has at most one row for each day of the campaign."""
    def cut(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("day", ignore_index=True)
        begins = stretches(series["completions"].tolist())
        rows = [(series["series_type"][a], series["series"][a], series["day"][a], series["day"][b - 1], series["completions"][a:b].mean())
                for a, b in zip(begins, [*begins[1:], len(series)])]
        return pd.DataFrame(rows, columns=["series_type", "series", "first_day", "last_day", "mean_completions"])

    return daily.groupBy("series_type", "series").applyInPandas(
        cut, "series_type string, series string, first_day long, last_day long, mean_completions double")
