"""Completion curve, day ranges, level shifts and matched effect against plain Python."""

from __future__ import annotations

import itertools
import math
import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from promoscope.operators.matching import matched_effect
from promoscope.operators.shifts import stretches
from promoscope.plans import data_jobs as J
from promoscope.plans import event_log
from promoscope.plans import journey_reports as Y
from promoscope.plans import offer_reports as R
from promoscope.sources.tables import Tables


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, spark, data_root):
    folder = os.path.join(data_root, request.param)
    offers = {o["offer_id"]: o for o in Tables(spark, folder).offers.collect()}
    return folder, event_log.processed(spark, folder).collect(), offers


def test_completion_curve(spark, case):
    folder, events, offers = case
    journeys = Y.offer_journeys(spark, folder).collect()
    receipts, ends = defaultdict(list), max(e["time"] for e in events)
    for j in journeys:
        receipts[j["customer_id"], j["offer_id"]].append(j["received_time"])
    watched = defaultdict(list)
    for j in journeys:
        offer, start = offers[j["offer_id"]], j["received_time"]
        until = min([(start // 24 + offer["duration"]) * 24 + 23, ends, *(t - 1 for t in receipts[j["customer_id"], j["offer_id"]] if t > start)])
        done = j["completed_time"] is not None
        watched[offer["offer_type"]].append(((j["completed_time"] if done else until) - start, done))
    expected = {}
    for kind, of in watched.items():
        left = 1.0
        for hours in sorted({h for h, done in of if done}):
            n_open, n_done = sum(h >= hours for h, _ in of), of.count((hours, True))
            left *= 1 - n_done / n_open
            expected[kind, hours] = (n_open, n_done, pytest.approx(1 - left))
    assert {tuple(r)[:2]: tuple(r)[2:] for r in Y.completion_curve(spark, folder).collect()} == expected


def day_ranges(days):
    return [(a, b) for a in days for b in days if a <= b]


def test_reach_for_days(spark, case):
    folder, events, offers = case
    stages = ("offer received", "offer viewed", "offer completed")
    members = defaultdict(lambda: [set(), set(), set()])
    for e in events:
        if e["valid_completion"] and e["offer_id"] in offers:
            of = members[offers[e["offer_id"]]["offer_type"], e["day"]]
            if e["customer_id"] is not None:
                of[stages.index(e["event"])].add(e["customer_id"])
    expected = {}
    for a, b in day_ranges(sorted({day for _, day in members})):
        for kind in {k for k, day in members if a <= day <= b}:
            expected[a, b, kind] = tuple(len(set().union(*(m[s] for (k, day), m in members.items() if k == kind and a <= day <= b))) for s in range(3))
    got = {tuple(r)[:3]: tuple(r)[3:] for r in Y.reach_for_days(spark, folder).collect()}
    assert set(got) == set(expected)
    for key, estimates in got.items():
        assert all(abs(x - y) <= 0.05 * y for x, y in zip(estimates, expected[key])), (key, estimates, expected[key])


def test_reach_is_close_for_many_members(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    wide = Y.reach_for_days(spark, folder).groupBy("offer_type").agg(F.max(F.struct(F.col("last_day") - F.col("first_day"), "total_sent", "total_completed")).alias("w"))
    exact = {r["offer_type"]: r for r in R.reach_by_type(spark, folder).collect()}
    for r in wide.collect():
        for stage in ("total_sent", "total_completed"):
            assert abs(r["w"][stage] - exact[r["offer_type"]][stage]) <= 0.05 * exact[r["offer_type"]][stage]


def test_response_quantiles_for_days(spark, case):
    folder = case[0]
    pairs = defaultdict(list)
    for r in J.response_pairs(spark, folder).collect():
        pairs[r["completed_time"] // 24].append(r["hours"])
    got = {tuple(r)[:2]: tuple(r)[2:] for r in Y.response_quantiles_for_days(spark, folder).collect()}
    assert set(got) == set(day_ranges(sorted(pairs)))
    for (a, b), values in got.items():
        hours = sorted(h for day, of in pairs.items() if a <= day <= b for h in of)
        assert values == (len(hours), *(hours[max(0, math.ceil(q * len(hours)) - 1)] for q in (0.25, 0.5, 0.75)))


def test_stretches_against_all_cuts():
    rng = random.Random(1)
    series = [[rng.choice([3, 4, 20]) for _ in range(n)] for n in range(1, 10) for _ in range(8)] + [[5] * 9, [0, 0, 9, 9], [1, 9, 1, 9, 1]]
    for values in series:
        n = len(values)
        penalty = math.log(n) / (n - 1) * sum((a - b) ** 2 for a, b in zip(values, values[1:])) if n > 1 else 0
        cuts = []
        for inner in itertools.chain.from_iterable(itertools.combinations(range(1, n), k) for k in range(n)):
            parts = [values[a:b] for a, b in itertools.pairwise((0, *inner, n))]
            cuts.append((sum(sum((v - sum(p) / len(p)) ** 2 for v in p) + penalty for p in parts), len(parts), [0, *inner]))
        best = min(c[0] for c in cuts)
        assert stretches(values) == min(c[1:] for c in cuts if c[0] < best + 1e-6)[1], values


def test_completion_shifts_cover_all_days(spark, case):
    folder = case[0]
    days = defaultdict(list)
    for r in R.daily_by_reward(spark, folder).collect():
        days["reward", str(r["reward"])].append((r["day"], r["completions"]))
    got = [r for r in R.completion_shifts(spark, folder).collect() if r["series_type"] == "reward"]
    for key, of in days.items():
        parts = sorted((r["first_day"], r["last_day"], r["mean_completions"]) for r in got if tuple(r)[:2] == key)
        for a, b, mean in parts:
            inside = [n for day, n in of if a <= day <= b]
            assert mean == pytest.approx(sum(inside) / len(inside))
        assert sum(sum(a <= day <= b for day, _ in of) for a, b, _ in parts) == len(of) and {a for a, *_ in parts} <= {d for d, _ in of}


def plain_effect(events, people, offers):
    age_band = lambda a: next((i for i, top in enumerate((25, 35, 45, 55, 65)) if a <= top), 5)
    income_band = lambda x: None if x is None or x <= 0 else next((i for i, top in enumerate((40_000, 60_000, 80_000, 100_000)) if x <= top), 4)
    group = {p["customer_id"]: (p["gender"], age_band(p["age"]), income_band(p["income"])) for p in people
             if p["gender"] is not None and p["age"] is not None and 18 <= p["age"] < 100 and income_band(p["income"]) is not None}
    spent, n, got = defaultdict(float), defaultdict(int), defaultdict(set)
    for e in events:
        if e["amount"] is not None:
            spent[e["customer_id"], e["day"]] += e["amount"]
            n[e["customer_id"], e["day"]] += 1
        if e["event"] == "offer received":
            got[e["day"]].add(e["customer_id"])
    like = lambda m, day: (group[m], sum(n[m, d] for d in range(day - 7, day)))
    spend = lambda m, day, duration: sum(spent[m, d] for d in range(day, day + duration + 1))
    out = defaultdict(lambda: [0, 0, [], []])
    for member, offer, day in {(e["customer_id"], e["offer_id"], e["day"]) for e in events if e["event"] == "offer received"}:
        if member in group and offer in offers:
            duration = offers[offer]["duration"]
            controls = [spend(m, day, duration) for m in group if m not in got[day] and like(m, day) == like(member, day)]
            out[offer][0 if controls else 1] += 1
            if controls:
                out[offer][2].append(spend(member, day, duration))
                out[offer][3].append(sum(controls) / len(controls))
    mean = lambda x: sum(x) / len(x) if x else None
    return {k: (a, b, mean(x), mean(y)) for k, (a, b, x, y) in out.items()}


def test_matched_effect(spark, case):
    folder, events, offers = case
    expected = plain_effect(events, Tables(spark, folder).customers.collect(), offers)
    got = {r["offer_id"]: r for r in Y.matched_offer_effect(spark, folder).collect()}
    assert set(got) == set(expected)
    for offer, (n, missed, spend, control) in expected.items():
        r = got[offer]
        assert (r["n_matched"], r["n_unmatched"]) == (n, missed)
        assert [r["spend"], r["control_spend"], r["effect"]] == ([None] * 3 if spend is None else pytest.approx([spend, control, spend - control]))


def test_planted_effect_is_found(spark):
    # made up: members in good spirits spend 10 dollars a day, and 5 more on the day on which "lift" arrives; "none" changes nothing
    people = [(f"m{i}", "F", 40.0, 50_000.0 + 40_000 * (i % 2)) for i in range(40)]
    sent = {f"m{i}": "lift" if i < 10 else "none" for i in range(20)}
    rows = [(m, "transaction", 24 * d, None, 10.0 + 5 * (sent.get(m) == "lift" and d == 10), d) for m, *_ in people for d in range(20)]
    rows += [(m, "offer received", 240, offer, None, 10) for m, offer in sent.items()]
    log = spark.createDataFrame(rows, "customer_id string, event string, time long, offer_id string, amount double, day long")
    members = spark.createDataFrame(people, "customer_id string, gender string, age double, income double")
    offers = spark.createDataFrame([("lift", 3), ("none", 3)], "offer_id string, duration int")
    got = {r["offer_id"]: (r["n_matched"], r["spend"], r["effect"]) for r in matched_effect(log, members, offers).collect()}
    assert got == {"lift": (10, 45.0, 5.0), "none": (10, 40.0, 0.0)}
    assert matched_effect(log, members, offers.limit(0)).isEmpty()
