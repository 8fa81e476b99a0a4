"""Age and income bands under the programme's three banding schemes.

``demographic`` and ``lifestage`` bands are right-closed intervals
``(lo, hi]``; a value outside every interval (or NULL) has no band.
``rule`` bands are first-match tests with inclusive ends and a catch-all, as
written in the programme's SQL reports: the gaps between the tests (age 25,
35.5, ...) and NULL fall into the catch-all.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = math.inf

# Right-closed band edges and labels, lowest band first.
DEMOGRAPHIC_AGE = ([0, 25, 35, 45, 55, 65, INF],
                   ["18-25", "26-35", "36-45", "46-55", "56-65", "65+"])
DEMOGRAPHIC_INCOME = ([0, 40000, 60000, 80000, 100000, INF],
                      ["<40k", "40k-60k", "60k-80k", "80k-100k", "100k+"])
LIFESTAGE_AGE = ([18, 24, 34, 44, 54, 64, INF],
                 ["18-24", "25-34", "35-44", "45-54", "55-64", "65+"])
LIFESTAGE_INCOME = ([30000, 50000, 75000, 100000, 120000],
                    ["30k-50k", "50k-75k", "75k-100k", "100k-120k"])

# First-match rules: (upper test, label); ``None`` low end means "below hi".
# Age: < 25, then 26-35, 36-45, 46-55, 56-65 inclusive, else 65+.
RULE_AGE = ([(None, 25), (26, 35), (36, 45), (46, 55), (56, 65)],
            ["18-25", "26-35", "36-45", "46-55", "56-65"], "65+")
# Income: < 40k, then 40k-60k, 60k-80k, 80k-100k inclusive, else 100k+.
RULE_INCOME = ([(None, 40000), (40000, 60000), (60000, 80000), (80000, 100000)],
               ["<40k", "40k-60k", "60k-80k", "80k-100k"], "100k+")

SCHEMES = {
    ("demographic", "age"): DEMOGRAPHIC_AGE,
    ("demographic", "income"): DEMOGRAPHIC_INCOME,
    ("lifestage", "age"): LIFESTAGE_AGE,
    ("lifestage", "income"): LIFESTAGE_INCOME,
}
RULES = {"age": RULE_AGE, "income": RULE_INCOME}


def cut(x: Column, edges: list[float], labels: list[str]) -> Column:
    """Right-closed bands ``(edges[i], edges[i+1]] -> labels[i]``; else NULL."""
    expr = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        test = x > F.lit(lo)
        if hi != INF:
            test = test & (x <= F.lit(hi))
        expr = F.when(test, label) if expr is None else expr.when(test, label)
    return expr


def rule_bands(x: Column, rules: list[tuple], labels: list[str], default: str) -> Column:
    """First-match bands with inclusive ends and a catch-all ``default``."""
    expr = None
    for (lo, hi), label in zip(rules, labels):
        test = (x < F.lit(hi)) if lo is None else x.between(F.lit(lo), F.lit(hi))
        expr = F.when(test, label) if expr is None else expr.when(test, label)
    return expr.otherwise(default)


def band(x: Column, scheme: str, measure: str) -> Column:
    """Band of ``x`` (an age or income column) under ``scheme``."""
    if scheme == "rule":
        return rule_bands(x, *RULES[measure])
    return cut(x, *SCHEMES[(scheme, measure)])


def band_order(scheme: str, measure: str) -> list[str]:
    """Band labels from lowest to highest."""
    if scheme == "rule":
        _, labels, default = RULES[measure]
        return [*labels, default]
    return list(SCHEMES[(scheme, measure)][1])


def band_rank(label: Column, scheme: str, measure: str) -> Column:
    """Ordinal of a band label (1 = lowest) for sorting; NULL for no band."""
    order = band_order(scheme, measure)
    return F.array_position(F.array(*[F.lit(b) for b in order]), label).cast("int")


def equal_width_bin(x: Column, lo: Column, hi: Column, bins: int) -> Column:
    """Number, from 1, of the bin of ``x`` among ``bins`` equal ones over [lo, hi].

    Bin b begins at ``lo + (b - 1) * ((hi - lo) / bins)``; ``x`` lies in the last one
    that begins at or below it. The quotient alone can be off by one at an edge,
    so it is compared with the edges. One bin holds everything if lo = hi."""
    width = (hi - lo) / bins
    guess = F.least(F.floor((x - lo) / width) + 1, F.lit(bins))
    found = F.when(x < lo + (guess - 1) * width, guess - 1) \
        .when((guess < bins) & (x >= lo + guess * width), guess + 1).otherwise(guess)
    return F.when(hi > lo, found).otherwise(F.lit(1)).cast("int")
