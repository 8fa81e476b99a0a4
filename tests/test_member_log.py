"""Member changes in the stored log against a replay of one change after the other. All rows are made up."""

from __future__ import annotations

import os
import random
from collections import Counter
from datetime import datetime, timedelta

from promoscope.operators import integrity as G
from promoscope.plans import member_log as L
from promoscope.plans.event_log import processed
from promoscope.sources.tables import CUSTOMERS_SCHEMA, MEMBER_CHANGES_SCHEMA, OFFER_REVISIONS_SCHEMA, OFFERS_SCHEMA, RAW_EVENTS_SCHEMA, Tables


def replay(log, members, changes):
    """The log [(id, of member, hour)], members and report after the changes."""
    report = {}
    for old, new, at in sorted(set(changes), key=lambda c: c[2]):
        if old not in members:
            report[at, old, new] = ("ignored", 0)
            continue
        touched = [r for r in log if r[1] and r[0] == old]
        report[at, old, new] = ("renamed" if new else "deleted", len(touched))
        log = [r for r in log if r not in touched] + [(new, True, r[2]) for r in touched if new]
        members = [m for m in members if m != old] + [new for m in members if m == old and new]
    return log, members, report


def test_each_change_is_carried_out_once(spark, tmp_path):
    rng = random.Random(8)
    ids = [f"m{i}" for i in range(12)]
    events = [(rng.choice([*ids, "stranger", "new1", None]), hour) for hour in range(400)]
    changes = [(rng.choice([*ids, "new1", "new2", "nobody"]), rng.choice([None, "new1", "new2", *ids[:4]]), datetime(2026, 1, 1) + timedelta(hours=k)) for k in range(30)]
    changes += changes[:3]
    folder = str(tmp_path)
    spark.createDataFrame([(m, "transaction", "{'amount': 1}", t, None) for m, t in events], RAW_EVENTS_SCHEMA).write.parquet(f"{folder}/reward_events.parquet")
    spark.createDataFrame([], OFFERS_SCHEMA).write.parquet(f"{folder}/reward_offers.parquet")
    spark.createDataFrame([(m, "F", 30.0, 1.0) for m in ids], CUSTOMERS_SCHEMA).write.parquet(f"{folder}/reward_customers.parquet")
    log, members, report = [(m, m in ids, t) for m, t in events], ids, {}
    for part in (changes[:4], changes, changes):  # the later runs find all changes again
        spark.createDataFrame(part, MEMBER_CHANGES_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{folder}/member_changes.parquet")
        new = [c for c in part if (c[2], c[0], c[1]) not in report]
        log, members, found = replay(log, members, new)
        report |= found
        got = L.apply_key_changes(spark, folder).collect()
        assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == report and len(got) == len(report)
        stored = L.MemberLog(spark, folder)
        assert Counter((r["customer_id"], r["of_member"], r["time"]) for r in stored.events().collect()) == Counter(log)
        assert sorted(r["customer_id"] for r in stored.members().collect()) == sorted(members)
    assert len(stored.steps) == 2
    first = {r["bucket"] for r in spark.read.parquet(f"{stored.steps[0]}/buckets").collect()}
    assert 0 < len(first) <= 4  # one for each member that changed; the others' files stay


def test_given_changes_end_as_the_whole_cascade(spark, data_root):
    folder = os.path.join(data_root, "odd")
    t = Tables(spark, folder)
    report = L.apply_key_changes(spark, folder)
    assert report.count() == t.member_changes.distinct().count()
    events, members = G.cascade_member_changes(processed(spark, folder), t.customers, t.member_changes)
    stored = L.MemberLog(spark, folder)
    assert Counter(map(tuple, stored.events().select(events.columns).collect())) == Counter(map(tuple, events.collect()))
    assert Counter(map(tuple, stored.members().select(members.columns).collect())) == Counter(map(tuple, members.collect()))


def test_withdrawn_offers_leave_their_events(spark):
    day = lambda n: datetime(2026, 1, n)
    offers = spark.createDataFrame([(o, "bogo", 5, 5, 7, "[]") for o in "abcd"], OFFERS_SCHEMA)
    log = spark.createDataFrame([("m", o, k) for k, o in enumerate(["a", "b", "b", "c", "d", "x", None])], "customer_id string, offer_id string, time int")
    revisions = spark.createDataFrame([("a", None, day(1)), ("b", "b2", day(1)), ("b2", "b3", day(2)), ("c", "c2", day(1)), ("c2", None, day(3)),
                                       ("x", "y", day(1)), ("b2", "b3", day(2))], OFFER_REVISIONS_SCHEMA)
    events, portfolio = G.cascade_offer_revisions(log, offers, revisions)
    assert [r["offer_id"] for r in events.orderBy("time").collect()] == [None, "b3", "b3", None, "d", "x", None]
    assert sorted(r["offer_id"] for r in portfolio.collect()) == ["b3", "d"]
