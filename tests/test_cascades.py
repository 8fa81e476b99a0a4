"""Member key changes and deletions carried into events, against a plain
Python replay of the changes in time order."""

from __future__ import annotations

from datetime import datetime

from promoscope.operators import integrity as G
from promoscope.sources.tables import MEMBER_CHANGES_SCHEMA, PROCESSED_EVENTS_SCHEMA

MEMBERS = ["a", "b", "d", "e", "g"]
# (customer_id, new_customer_id, changed_at): made-up change feed for the test
CHANGES = [
    ("a", "a2", datetime(2026, 1, 1)),
    ("a2", "a3", datetime(2026, 1, 2)),        # chained rename of a
    ("a2", "a3", datetime(2026, 1, 2)),        # repeated row acts once
    ("d", None, datetime(2026, 1, 3)),         # deletion
    ("x", "y", datetime(2026, 1, 1)),          # not a member: no effect
    ("e", "e2", datetime(2026, 1, 5)),
    ("e", None, datetime(2026, 1, 6)),         # e is gone by then: no effect
    ("g", None, datetime(2026, 1, 1)),
    ("g", "g2", datetime(2026, 1, 2)),         # g deleted first: no effect
]
EVENTS = [("a", "transaction", 1), ("a", "offer received", 2), ("b", "offer viewed", 3),
          ("d", "transaction", 4), ("e", "offer completed", 5), ("g", "transaction", 6),
          (None, "transaction", 7), ("zz", "transaction", 8), ("a2", "transaction", 9)]


def _replay():
    current = {m: m for m in MEMBERS}            # original id -> current id, None when deleted
    live = set(MEMBERS)
    for old, new, _ in sorted(set(CHANGES), key=lambda c: c[2]):
        if old not in live:
            continue
        live.discard(old)
        if new is not None:
            live.add(new)
        for k, v in current.items():
            if v == old:
                current[k] = new
    out = []
    for cid, event, t in EVENTS:
        if cid in current:
            if current[cid] is not None:
                out.append((current[cid], event, t))
        else:
            out.append((cid, event, t))
    return sorted(out, key=repr), sorted(live)


def test_member_cascade_matches_replay(spark):
    rows = [(c, e, t, None, None, None, t // 24, True) for c, e, t in EVENTS]
    processed = spark.createDataFrame(rows, PROCESSED_EVENTS_SCHEMA)
    customers = spark.createDataFrame([(m,) for m in MEMBERS], "customer_id string")
    changes = spark.createDataFrame(CHANGES, MEMBER_CHANGES_SCHEMA)
    ev, members = G.cascade_member_changes(processed, customers, changes)
    got = sorted(((r["customer_id"], r["event"], r["time"]) for r in ev.collect()), key=repr)
    expected_events, expected_members = _replay()
    assert got == expected_events
    assert sorted(r["customer_id"] for r in members.collect()) == expected_members
