"""From the raw event log to processed events.

Steps: parse each payload into ``offer_id``, ``amount`` and ``reward``; add
the campaign ``day``; decide for every offer completion whether it falls in
the validity window of a receipt of the same offer by the same member.

The validity test is an interval match at day granularity
(``receipt.day <= completion.day <= receipt.day + duration``). Completions and
receipts of a member and offer are read in order of their days: a completion is
valid if some window opened up to its day ends on its day or later. Only
completions and receipts are shuffled, one row each; sorting needs little memory
and spills. Transactions and views keep their partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promoscope.functions import literals as L
from promoscope.functions.metrics import COMPLETED, OFFER_EVENTS, RECEIVED, TRANSACTION
from promoscope.operators.parts import n_parts

PARSED_COLUMNS = ["customer_id", "event", "time", "offer_id", "amount", "reward", "day"]
PROCESSED_COLUMNS = [*PARSED_COLUMNS, "valid_completion"]


def with_day(df: DataFrame, time: str = "time") -> DataFrame:
    """Add the campaign day, ``floor(time / 24)``."""
    return df.withColumn("day", F.floor(F.col(time) / 24).cast("long"))


def parse_event_payloads(raw: DataFrame) -> DataFrame:
    """Replace the raw ``value`` payload by ``offer_id``, ``amount``, ``reward``
    and add ``day``; one output row per input row.

    Offer events carry ``offer_id``: the ``'offer_id'`` entry when present and
    non-empty, else the ``'offer id'`` entry. Transactions carry ``amount``
    and completions ``reward``: the entry's number, or numeric text read as a
    number. Unreadable text and other event names give NULL.

    Each field is one regular-expression extraction referenced once, so a
    filter that the optimizer pushes below this projection repeats little work.
    An empty offer id counts as missing.
    """
    value, event = F.col("value"), F.col("event")
    ok = L.is_dict_literal(value)
    offer_id = F.try_element_at(
        F.array_remove(F.array(L.string_entry(value, "offer_id"), L.string_entry(value, "offer id")),
                       F.lit("")), F.lit(1))
    return raw.select(
        "customer_id", "event", "time",
        F.when(event.isin(*OFFER_EVENTS) & ok, offer_id).cast("string").alias("offer_id"),
        F.when((event == TRANSACTION) & ok, L.number_entry(value, "amount")).cast("double").alias("amount"),
        F.when((event == COMPLETED) & ok, L.number_entry(value, "reward")).cast("double").alias("reward"),
        F.floor(F.col("time") / 24).cast("long").alias("day"))


def offer_windows(parsed: DataFrame, offers: DataFrame) -> DataFrame:
    """Offer events with the offer's ``duration`` and the window ``end_day``:
    ``day + duration`` on receipts, ``day`` on views and completions."""
    durations = offers.select("offer_id", "duration")
    ev = parsed.filter(F.col("event").isin(*OFFER_EVENTS))
    return ev.join(durations, "offer_id", "left").select(
        "customer_id", "event", "offer_id", "day", "duration",
        F.when(F.col("event") == RECEIVED, F.col("day") + F.col("duration"))
        .otherwise(F.col("day")).cast("long").alias("end_day"))


def receipt_windows(parsed: DataFrame, offers: DataFrame) -> DataFrame:
    """``(customer_id, offer_id, day, end_day)`` of every receipt of a known offer;
    receipts with NULL keys open no window."""
    receipts = parsed.filter((F.col("event") == RECEIVED) & F.col("customer_id").isNotNull()
                             & F.col("offer_id").isNotNull() & F.col("day").isNotNull())
    return receipts.join(offers.select("offer_id", "duration").filter(F.col("duration") >= 0), "offer_id") \
        .select("customer_id", "offer_id", "day", (F.col("day") + F.col("duration").cast("long")).alias("end_day"))


def covered_spans(parsed: DataFrame, offers: DataFrame) -> DataFrame:
    """Spans of days ``(customer_id, offer_id, start, end_day)`` inside the windows of
    receipts of known offers; NULL keys never cover anything.

    Each window gives only the days after the end of all earlier ones, so no day comes twice."""
    earlier = Window.partitionBy("customer_id", "offer_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    start = F.greatest(F.col("day"), F.max("end_day").over(earlier) + 1)
    return receipt_windows(parsed, offers).withColumn("start", start).filter(F.col("start") <= F.col("end_day")) \
        .select("customer_id", "offer_id", "start", "end_day")


def covered_days(parsed: DataFrame, offers: DataFrame) -> DataFrame:
    """The days of ``covered_spans``, as distinct ``(customer_id, offer_id, day)`` keys."""
    return covered_spans(parsed, offers).select("customer_id", "offer_id", F.explode(F.sequence("start", "end_day")).alias("day"))


def valid_completions(parsed: DataFrame, offers: DataFrame) -> DataFrame:
    """Completions inside a receipt's window: one row per such completion row."""
    return check_completions(parsed.filter(F.col("event") == COMPLETED), parsed, offers) \
        .filter(F.col("valid_completion")).select("customer_id", "offer_id", "time", "day")


def check_completions(completions: DataFrame, receipts: DataFrame, offers: DataFrame) -> DataFrame:
    """Parsed completions with ``valid_completion``: false exactly for those
    outside every receipt window. Row count is unchanged."""
    windows = receipt_windows(receipts, offers).withColumn("_window", F.lit(True))
    rows = completions.select(*PARSED_COLUMNS, F.lit(False).alias("_window")).unionByName(windows, allowMissingColumns=True) \
        .repartition(n_parts(receipts), "customer_id", "offer_id")
    # with its default frame, the window reaches up to all rows of the same day
    open_until = F.max("end_day").over(Window.partitionBy("customer_id", "offer_id").orderBy("day"))
    return rows.withColumn("valid_completion", F.coalesce(open_until >= F.col("day"), F.lit(False))) \
        .filter(~F.col("_window")).select(*PROCESSED_COLUMNS)


def is_completion() -> Column:
    """Whether a row is a completion; false for NULL events."""
    return F.col("event").eqNullSafe(COMPLETED)


def flag_completions(parsed: DataFrame, offers: DataFrame) -> DataFrame:
    """Add ``valid_completion`` to all parsed rows; it is true on rows of other kinds."""
    others = parsed.filter(~is_completion()).withColumn("valid_completion", F.lit(True)).select(*PROCESSED_COLUMNS)
    return check_completions(parsed.filter(is_completion()), parsed, offers).unionByName(others)


def processed_events(raw: DataFrame, offers: DataFrame) -> DataFrame:
    """Raw log -> processed events (parsed payload, day, validity flag)."""
    return flag_completions(parse_event_payloads(raw), offers)


def valid_events(processed: DataFrame) -> DataFrame:
    """Drop invalid completions, keep every other row."""
    return processed.filter(F.col("valid_completion"))


def offer_events(processed: DataFrame) -> DataFrame:
    """Rows that carry an offer id."""
    return processed.filter(F.col("offer_id").isNotNull())


def events_of_kind(df: DataFrame, *kinds: str) -> DataFrame:
    """Rows whose event is one of ``kinds`` (exact names)."""
    return df.filter(F.col("event").isin(*kinds))
