"""Rates, rounding and labels used by every report.

Rates are computed from integer counts with integer arithmetic, so rounding
half away from zero is exact (a binary double would turn 1.005 into 1.00).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Offer-stage event names, compared exactly (case and spaces matter).
RECEIVED = "offer received"
VIEWED = "offer viewed"
COMPLETED = "offer completed"
TRANSACTION = "transaction"
OFFER_EVENTS = (RECEIVED, VIEWED, COMPLETED)
EVENT_KINDS = (RECEIVED, VIEWED, COMPLETED, TRANSACTION)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio_pct(num: Column | str, den: Column | str, on_zero: float | None = None,
              places: int = 2) -> Column:
    """``num / den * 100`` rounded to ``places`` half away from zero.

    Both inputs must hold whole numbers (counts, sums of whole dollars).
    A zero denominator gives ``on_zero`` (NULL by default).
    """
    # Whole-number arithmetic in decimal(38, 0), so large sums cannot overflow:
    # round(|n| * scale / d) = floor((2 * |n| * scale + d) / (2 * d)).
    n = _col(num).cast("decimal(38,0)")
    d = _col(den).cast("decimal(38,0)")
    scale = 100 * 10 ** places
    top = F.abs(n) * F.lit(2 * scale).cast("decimal(38,0)") + d
    two_d = d * F.lit(2).cast("decimal(38,0)")
    units = (top - top % two_d) / two_d
    signed = F.when(n < 0, -units).otherwise(units).cast("decimal(38,0)")
    value = signed / F.lit(10 ** places).cast("decimal(38,0)")
    zero = F.lit(on_zero).cast("double")
    return F.when(d == 0, zero).otherwise(value.cast("double"))


def round_half_up(x: Column | str, places: int) -> Column:
    """Round a double half away from zero, through a decimal of fixed scale."""
    return F.round(_col(x).cast("decimal(38,12)"), places).cast("double")


def money_sum(x: Column | str) -> Column:
    """Sum of dollar amounts in decimal arithmetic, so the result does not depend
    on the order in which partitions are added; returned as double."""
    return F.sum(_col(x).cast("decimal(30,8)")).cast("double")


def dollar_label(x: Column | str) -> Column:
    """``$`` followed by the whole number, such as ``$10``."""
    return F.concat(F.lit("$"), _col(x).cast("long").cast("string"))


def days_label(x: Column | str) -> Column:
    """The number followed by `` days``, such as ``7 days``."""
    return F.concat(_col(x).cast("long").cast("string"), F.lit(" days"))


def count_kind(kind: str, event: str = "event", n: Column | None = None) -> Column:
    """Rows whose event is ``kind``. If equal rows were counted before, ``n`` is their number."""
    of_kind = F.col(event) == F.lit(kind)
    return F.count_if(of_kind) if n is None else F.coalesce(F.sum(F.when(of_kind, n)), F.lit(0))
