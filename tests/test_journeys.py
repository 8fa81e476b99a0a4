"""Journey reports against plain Python over the same rows."""

from __future__ import annotations

import os
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from promoscope.operators.journeys import spend_while_open
from promoscope.plans import event_log
from promoscope.plans import journey_reports as Y
from promoscope.plans import member_reports as M
from promoscope.plans import offer_reports as R
from promoscope.sources.tables import Tables


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, spark, data_root):
    folder = os.path.join(data_root, request.param)
    offers = {o["offer_id"]: o for o in Tables(spark, folder).offers.collect()}
    return folder, event_log.processed(spark, folder).collect(), offers


def plain_journeys(events, offers):
    times = defaultdict(lambda: defaultdict(set))
    for e in events:
        if e["customer_id"] is not None and e["offer_id"] in offers:
            times[e["customer_id"], e["offer_id"]][e["event"]].add(e["time"])
    out = {}
    for (member, offer), kinds in times.items():
        receipts = sorted(kinds["offer received"])
        for k, start in enumerate(receipts):
            until = receipts[k + 1] if k + 1 < len(receipts) else float("inf")
            first = [min((t for t in kinds[kind] if start <= t < until and t // 24 <= start // 24 + offers[offer]["duration"]),
                         default=None) for kind in ("offer viewed", "offer completed")]
            seen, done = first
            outcome = ("ignored" if seen is None else "viewed") if done is None else \
                "completed unseen" if seen is None or seen > done else "completed after view"
            out[member, offer, start] = (seen, done, outcome)
    return out


def test_journeys_and_their_cost(spark, case):
    folder, events, offers = case
    expected = plain_journeys(events, offers)
    rows = [tuple(r) for r in Y.offer_journeys(spark, folder).collect()]
    assert len(rows) == len(expected) and {r[:3]: r[3:] for r in rows} == expected
    costs = {r["offer_id"]: r for r in Y.unseen_reward_cost(spark, folder).collect()}
    assert set(costs) == {k[1] for k in expected}
    for offer, r in costs.items():
        of = [v for k, v in expected.items() if k[1] == offer]
        seen, unseen = (sum(v[2] == o for v in of) for o in ("completed after view", "completed unseen"))
        share = float((Decimal(100 * unseen) / (seen + unseen)).quantize(Decimal("0.01"), ROUND_HALF_UP)) if seen + unseen else None
        reward = offers[offer]["reward"]
        assert tuple(r)[1:] == (len(of), sum(v[0] is not None for v in of), seen, unseen, seen * reward, unseen * reward, share)


def test_response_by_attribute(spark, case):
    folder, events, offers = case
    receipts, hours = defaultdict(set), defaultdict(list)
    for e in events:
        if e["event"] == "offer received":
            receipts[e["customer_id"], e["offer_id"]].add(e["time"])
    channels = defaultdict(list)
    for r in R.offer_channels(spark, folder).collect():
        channels[r["offer_id"]].append(r["channel"])
    for e in events:
        if e["event"] == "offer completed" and e["customer_id"] is not None and e["offer_id"] in offers:
            before = [t for t in receipts[e["customer_id"], e["offer_id"]] if t <= e["time"]]
            if before:
                values = [(a, str(offers[e["offer_id"]][a])) for a in ("offer_type", "difficulty", "reward", "duration")]
                for key in values + [("channel", c) for c in channels[e["offer_id"]]]:
                    hours[key].append(e["time"] - max(before))
    expected = {k: (len(h), float((Decimal(sum(h)) / len(h)).quantize(Decimal("0.1"), ROUND_HALF_UP)), min(h), max(h)) for k, h in hours.items()}
    assert {tuple(r)[:2]: tuple(r)[2:] for r in Y.response_by_attribute(spark, folder).collect()} == expected


def test_spend_while_open(spark, case):
    folder, events, offers = case
    days = range(min(e["day"] for e in events), max(e["day"] for e in events) + 1)
    opened, spent = defaultdict(set), defaultdict(lambda: defaultdict(float))
    for e in events:
        if e["event"] == "offer received" and e["customer_id"] is not None and e["offer_id"] in offers:
            opened[e["offer_id"], e["customer_id"]].update(
                d for d in days if e["day"] <= d <= e["day"] + offers[e["offer_id"]]["duration"])
        if e["event"] == "transaction" and e["customer_id"] is not None and e["amount"] is not None:
            spent[e["customer_id"]][e["day"]] += e["amount"]
    expected = defaultdict(lambda: [0, 0, 0, 0.0, 0.0, 0])
    for (offer, member), inside in opened.items():
        a, b = len(inside), len(days) - len(inside)
        x = sum(v for d, v in spent[member].items() if d in inside)
        y = sum(v for d, v in spent[member].items() if d not in inside)
        higher = bool(a and b and x / a - y / b > 0.00001)
        expected[offer] = [p + q for p, q in zip(expected[offer], (1, a, b, x, y, higher))]
    got = {r["offer_id"]: list(r)[1:] for r in Y.spend_while_open(spark, folder).collect()}
    assert set(got) == set(expected)
    for offer, values in got.items():
        assert values == pytest.approx(expected[offer], abs=1e-4)


def test_member_history(spark, case):
    folder, events, offers = case
    known = {r["customer_id"] for r in Tables(spark, folder).customers.select("customer_id").collect()}
    expected = defaultdict(lambda: [0, 0, 0, 0, 0.0, 0])
    for e in events:
        amount = e["amount"]
        row = (e["valid_completion"] and e["offer_id"] in offers, *(e["event"] == f"offer {k}" for k in ("received", "viewed", "completed")),
               amount or 0.0, amount is not None)
        expected[e["customer_id"]] = [p + q for p, q in zip(expected[e["customer_id"]], row)]
    expected = {k: v for k, v in expected.items() if k in known and v[0]}
    got = {r["customer_id"]: list(r)[1:] for r in M.member_history_weights(spark, folder).collect()}
    assert set(got) == set(expected)
    for member, values in got.items():
        assert values == pytest.approx(expected[member], abs=1e-6)


def test_open_days_are_not_rows_of_their_own(spark, capsys):
    log = spark.createDataFrame([("a", "offer received", 0, "x", None, None, True, 0), ("a", "transaction", 30, None, 2.5, None, True, 1),
                                 ("a", "transaction", 99_999, None, 1.0, None, True, 4_166)],
                                "customer_id string, event string, time long, offer_id string, amount double, reward double, valid_completion boolean, day long")
    report = spend_while_open(log, spark.createDataFrame([("x", 4_000)], "offer_id string, duration int"))
    assert [tuple(r) for r in report.collect()] == [("x", 1, 4_001, 166, 2.5, 1.0, 0)]
    report.explain()
    assert "explode" not in capsys.readouterr().out
