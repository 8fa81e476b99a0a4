"""Referential integrity: orphan detection and cascading key changes.

The programme's tables relate events to members and offers by key. These
jobs check the relation (orphans) and carry parent-key changes into the
event log the way foreign keys with ``ON DELETE``/``ON UPDATE`` rules would:
a deleted member takes their events along, a withdrawn offer leaves its
events in place with no offer, and a re-keyed parent re-keys its events.

Key changes are applied in time order, one at a time, and a change only acts
on an id that is current at that moment (so an id introduced by an earlier
change can itself be changed or deleted later). The changes are resolved
into one final mapping (old id -> final id, or deleted) by iterating joins on
the change table -- each round advances every chain by one step -- and the
mapping is then applied to the events with a single join. Each round's state
is cut from its lineage with ``checkpoint()`` in the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promoscope.config import ensure_checkpoint_dir


def orphans(processed: DataFrame, customers: DataFrame, offers: DataFrame) -> DataFrame:
    """Event rows whose non-NULL member or offer key has no parent row.

    The ids of the log are checked first; its rows only meet the few that are unknown."""
    def unknown(key: str, parents: DataFrame) -> DataFrame:
        return processed.select(key).distinct().join(parents, key, "left_anti").select(F.col(key).alias(f"_{key}"))

    ev = processed.join(unknown("customer_id", customers), F.col("customer_id") == F.col("_customer_id"), "left") \
        .join(unknown("offer_id", offers), F.col("offer_id") == F.col("_offer_id"), "left")
    missing_c, missing_o = F.col("_customer_id").isNotNull(), F.col("_offer_id").isNotNull()
    return ev.select("customer_id", "event", "time", "offer_id",
                     missing_c.alias("missing_customer"), missing_o.alias("missing_offer")) \
        .filter(F.col("missing_customer") | F.col("missing_offer"))


def _with_next(changes: DataFrame, key: str, new_key: str, at: str) -> DataFrame:
    """(_from, _at, _to, _next): each change with the time of the next change of the id it leads to.

    Of changes to one id at one time the first in order acts, deletions before all."""
    ensure_checkpoint_dir(changes.sparkSession)
    ch = changes.filter(F.col(key).isNotNull()).groupBy(F.col(key).alias("_from"), F.col(at).alias("_at")) \
        .agg(F.array_min(F.collect_set(F.struct(F.col(new_key).isNotNull().alias("kept"), F.col(new_key).alias("to"))))["to"]
             .alias("_to")).checkpoint()
    later = ch.select(F.col("_from").alias("_to"), F.col("_at").alias("_next"))
    after = ch.join(later, "_to").filter("_next > _at").groupBy("_from", "_at").agg(F.min("_next").alias("_next"))
    return ch.join(after, ["_from", "_at"], "left")


def resolve_key_changes(current: DataFrame, changes: DataFrame, key: str, new_key: str, at: str) -> DataFrame:
    """Final fate of every changed id: (``key`` original id, ``final_id``,
    ``deleted``), for ids whose first applicable change exists.

    ``current`` holds the initial ids (one column ``key``); ``changes`` holds
    (``key``, ``new_key``, ``at``) rows, with repeats acting once. A change
    applies when its id is current at its time; ``new_key`` NULL deletes.

    Every change has at most one successor, the next change of the id it leads
    to. Chains of successors are followed by doubling: each pass halves what is
    left, so a chain of n changes takes about log2(n) passes."""
    ch = _with_next(changes, key, new_key, at)
    jumps = ch.select(
        "_from", "_at", F.when(F.col("_next").isNull(), F.col("_from")).otherwise(F.col("_to")).alias("_end"),
        F.coalesce("_next", "_at").alias("_end_at")).checkpoint()
    while True:
        onward = jumps.select(F.col("_from").alias("_end"), F.col("_at").alias("_end_at"), F.col("_end").alias("_far"),
                              F.col("_end_at").alias("_far_at"))
        ahead = jumps.join(onward, ["_end", "_end_at"]).select("_from", "_at", "_end_at", "_far", "_far_at").checkpoint()
        jumps = ahead.select("_from", "_at", F.col("_far").alias("_end"), F.col("_far_at").alias("_end_at"))
        if ahead.filter("_far_at <> _end_at").isEmpty():
            break
    first = current.select(F.col(key).alias("_from")).distinct().join(ch, "_from").groupBy("_from").agg(F.min("_at").alias("_at"))
    last = ch.select(F.col("_from").alias("_end"), F.col("_at").alias("_end_at"), F.col("_to").alias("final_id"))
    return first.join(jumps, ["_from", "_at"]).join(last, ["_end", "_end_at"]) \
        .select(F.col("_from").alias(key), "final_id", F.col("final_id").isNull().alias("deleted"))


def change_counts(current: DataFrame, changes: DataFrame, key: str, new_key: str, at: str) -> DataFrame:
    """(``key``, ``new_key``, ``at``, n_parents, n_rows) for each change that acts, if ``changes`` are applied one at a time.

    ``current`` holds the initial ids, as (``key``, n_rows). n_parents counts those
    that the change deletes or renames, and n_rows adds up their rows: what
    earlier changes led to its id counts too. Changes that change nothing are
    left out. Chains are added up by doubling, as in ``resolve_key_changes``."""
    ch = _with_next(changes, key, new_key, at)
    first = current.join(ch.select(F.col("_from").alias(key), "_at"), key).groupBy(key, "n_rows").agg(F.min("_at").alias("_at")) \
        .groupBy(F.col(key).alias("_from"), "_at").agg(F.count(F.lit(1)).alias("n"), F.sum("n_rows").alias("n_rows"))
    sums = ch.join(first, ["_from", "_at"], "left").select(
        "_from", "_at", "_to", F.when(F.col("_next").isNotNull(), F.col("_to")).alias("_end"), F.col("_next").alias("_end_at"),
        F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("n_rows", F.lit(0)).alias("n_rows")).checkpoint()
    while not sums.filter("_end_at is not null").isEmpty():
        coming = sums.filter("_end_at is not null").groupBy(F.col("_end").alias("_from"), F.col("_end_at").alias("_at")) \
            .agg(F.sum("n").alias("_n"), F.sum("n_rows").alias("_rows"))
        onward = sums.select(F.col("_from").alias("_end"), F.col("_at").alias("_end_at"), F.col("_end").alias("_far"), F.col("_end_at").alias("_far_at"))
        sums = sums.join(coming, ["_from", "_at"], "left").join(onward, ["_end", "_end_at"], "left").select(
            "_from", "_at", "_to", F.col("_far").alias("_end"), F.col("_far_at").alias("_end_at"),
            (F.col("n") + F.coalesce("_n", F.lit(0))).alias("n"), (F.col("n_rows") + F.coalesce("_rows", F.lit(0))).alias("n_rows")).checkpoint()
    return sums.filter("n > 0").select(F.col("_from").alias(key), F.col("_to").alias(new_key), F.col("_at").alias(at), F.col("n").alias("n_parents"), "n_rows")


def cascade_member_changes(processed: DataFrame, customers: DataFrame,
                           changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply member deletions and key changes to the events and member table.

    Returns (events, members)."""
    fate = resolve_key_changes(customers.select("customer_id"), changes, "customer_id",
                               "new_customer_id", "changed_at")
    f = fate.select(F.col("customer_id").alias("_old"), "final_id", "deleted")
    ev = processed.join(f, F.col("customer_id") == F.col("_old"), "left") \
        .filter(F.col("deleted").isNull() | ~F.col("deleted"))
    ev = ev.select(*[F.coalesce(F.col("final_id"), F.col("customer_id")).alias("customer_id")
                     if c == "customer_id" else F.col(c) for c in processed.columns])
    members = customers.join(f, F.col("customer_id") == F.col("_old"), "left") \
        .filter(F.col("deleted").isNull() | ~F.col("deleted"))
    members = members.select(*[F.coalesce(F.col("final_id"), F.col("customer_id")).alias("customer_id")
                               if c == "customer_id" else F.col(c) for c in customers.columns])
    return ev, members


def cascade_offer_revisions(processed: DataFrame, offers: DataFrame,
                            revisions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply offer withdrawals (events keep their rows, offer id NULL) and
    key changes to the events and the offer table. Returns (events, offers)."""
    fate = resolve_key_changes(offers.select("offer_id"), revisions, "offer_id", "new_offer_id",
                               "revised_at")
    f = fate.select(F.col("offer_id").alias("_old"), "final_id", "deleted")
    ev = processed.join(f, F.col("offer_id") == F.col("_old"), "left")
    new_id = F.when(F.col("deleted"), F.lit(None).cast("string")) \
        .otherwise(F.coalesce(F.col("final_id"), F.col("offer_id")))
    ev = ev.select(*[new_id.alias("offer_id") if c == "offer_id" else F.col(c) for c in processed.columns])
    of = offers.join(f, F.col("offer_id") == F.col("_old"), "left") \
        .filter(F.col("deleted").isNull() | ~F.col("deleted"))
    of = of.select(*[F.coalesce(F.col("final_id"), F.col("offer_id")).alias("offer_id")
                     if c == "offer_id" else F.col(c) for c in offers.columns])
    return ev, of
