"""Which completions fall inside the window of a receipt."""

import random

from promoscope.operators import events as E

PARSED = "customer_id string, event string, time long, offer_id string, amount double, reward double, day long"
OFFERS = "offer_id string, duration int"


def row(member, event, day, offer):
    return member, event, None if day is None else day * 24, offer, None, None, day


def test_an_offer_may_stay_open_for_ever(spark):
    log = spark.createDataFrame([row("a", "offer received", 3, "x"), row("a", "offer completed", 2, "x"),
                                 row("a", "offer completed", 9_000, "x")], PARSED)
    offers = spark.createDataFrame([("x", 2**31 - 1)], OFFERS)
    assert [tuple(r) for r in E.valid_completions(log, offers).collect()] == [("a", "x", 216_000, 9_000)]


def test_windows_match_plain_search(spark):
    rng = random.Random(2)
    durations = {"x": 0, "y": 3, "z": 7}
    rows = [row(rng.choice(["a", "b", None]), rng.choice(["offer received", "offer completed"]),
                rng.choice([*range(30), None]), rng.choice(["x", "y", "z", "unknown", None])) for _ in range(400)]
    covered = {(m, o, d) for m, e, _, o, _, _, day in rows if e == "offer received" and m and o in durations and day is not None
               for d in range(day, day + durations[o] + 1)}
    log, offers = spark.createDataFrame(rows, PARSED), spark.createDataFrame(list(durations.items()), OFFERS)
    got = [tuple(r) for r in E.covered_days(log, offers).collect()]
    assert len(got) == len(covered) and set(got) == covered
    flags = [(r.customer_id, r.offer_id, r.day, r.valid_completion) for r in E.flag_completions(log, offers).collect()
             if r.event == "offer completed"]
    want = [(r[0], r[3], r[6], (r[0], r[3], r[6]) in covered) for r in rows if r[1] == "offer completed"]
    assert sorted(flags, key=repr) == sorted(want, key=repr)
