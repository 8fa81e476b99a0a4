"""Reports and feature tables against plain Python over the same rows."""

from __future__ import annotations

import ast
import itertools
import os
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from statistics import median

import numpy as np
import pytest

from promoscope.plans import data_jobs as J
from promoscope.plans import event_log
from promoscope.plans import member_reports as M
from promoscope.plans import offer_reports as R
from promoscope.sources.tables import RAW_TABLES, Tables, read_table

STAGES = ("offer received", "offer viewed", "offer completed")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, spark, data_root):
    folder = os.path.join(data_root, request.param)
    t = Tables(spark, folder)
    offers = {o["offer_id"]: o for o in t.offers.collect()}
    return folder, event_log.processed(spark, folder).collect(), offers, t.customers.collect()


def rounded(value, places):
    return None if value is None else float(value.quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP))


def share(part, whole):
    return rounded(Decimal(100 * part) / whole, 2) if whole else None


def channels(offer):
    try:
        names = ast.literal_eval(offer["channels"] or "")
    except (SyntaxError, ValueError):
        return set()
    return set(names) if isinstance(names, list) else set()


def rows(df):
    return Counter(map(tuple, df.collect()))


def test_channels(spark, case):
    folder, events, offers, _ = case
    pairs = {(o, c) for o, offer in offers.items() for c in channels(offer)}
    assert rows(R.offer_channels(spark, folder)) == Counter(pairs)
    assert rows(R.all_channels(spark, folder)) == Counter({(c,) for _, c in pairs})
    valid = [(c, e) for e in events if e["valid_completion"] and e["offer_id"] in offers for c in channels(offers[e["offer_id"]])]
    assert rows(M.channel_events(spark, folder)) == Counter((c, e["customer_id"], e["event"], e["offer_id"], e["time"]) for c, e in valid)
    counts = Counter((c, e["event"]) for c, e in valid)
    expected = {}
    for channel in {c for c, _ in valid}:
        sent, viewed, done = (counts[channel, s] for s in STAGES)
        if sent:
            expected[channel] = (sent, viewed, done, share(viewed, sent), share(done, viewed) or 0.0, share(done, sent))
    assert {r[0]: tuple(r)[1:] for r in R.funnel_by_channel(spark, folder).collect()} == expected


def test_best_offers(spark, case):
    folder = case[0]
    best = {}
    for report, job, label, order, metrics in (
            ("type", R.funnel_by_type, "offer_type", "offer_type", ["view_rate", "completion_rate", "success_rate"]),
            ("difficulty", R.funnel_by_difficulty, "spend_level", "difficulty", ["view_rate", "completion_rate", "success_rate"]),
            ("difficulty", R.roi_by_difficulty, "spend_level", "difficulty", ["roi", "num_completions", "total_reward"]),
            ("reward", R.funnel_by_reward, "reward_level", "reward", ["completion_rate", "success_rate"]),
            ("reward", R.roi_by_reward, "reward_level", "reward", ["roi"]),
            ("duration", R.funnel_by_duration, "duration_label", "duration", ["completion_rate", "success_rate"]),
            ("channel", R.funnel_by_channel, "channel", "channel", ["view_rate", "completion_rate"])):
        groups = job(spark, folder).collect()
        for metric in metrics:
            if known := [g for g in groups if g[metric] is not None]:
                top = max(g[metric] for g in known)
                best[report, metric] = (min((g for g in known if g[metric] == top), key=lambda g: g[order])[label], float(top))
    assert {tuple(r)[:2]: tuple(r)[2:] for r in R.best_offers(spark, folder).collect()} == best


def test_enriched_events(spark, case):
    folder, events, offers, members = case
    people = {m["customer_id"]: m for m in members}
    expected = Counter()
    for e in events:
        if e["valid_completion"] and e["offer_id"] in offers and e["customer_id"] in people:
            m, o = people[e["customer_id"]], offers[e["offer_id"]]
            expected[e["customer_id"], e["event"], e["time"], e["day"], e["offer_id"], e["reward"], m["gender"], m["age"], m["income"],
                     o["offer_type"], o["difficulty"], o["reward"], o["duration"]] += 1
    assert rows(M.enriched_events(spark, folder)) == expected


def test_profile_and_gender_shares(spark, case):
    folder, _, _, members = case
    expected = set()
    for name, schema in RAW_TABLES.items():
        table = read_table(spark, folder, name).toArrow()
        expected |= {(name, f.name, f.dataType.simpleString(), len(table), len(table) - table[f.name].null_count) for f in schema}
    assert rows(J.table_profile(spark, folder)) == Counter(expected)
    before, after = (Counter(m["gender"] for m in of if m["gender"] is not None) for of in (members, J.impute_gender(spark, folder).collect()))
    got = {r["gender"]: (r["before_share"], r["after_share"]) for r in J.gender_shares_before_after(spark, folder).collect()}
    assert got == {g: (pytest.approx(before[g] / before.total()), pytest.approx(after[g] / after.total())) for g in before}


def test_features_and_components(spark, case):
    folder, events, _, members = case
    middle = median(m["income"] for m in members if m["income"] is not None)
    filled = {r["customer_id"]: r["income_filled"] for r in J.impute_income_median(spark, folder).collect()}
    assert filled == {m["customer_id"]: middle if m["income"] is None else m["income"] for m in members}
    spent, n = defaultdict(float), Counter()
    for e in events:
        if e["amount"] is not None:
            spent[e["customer_id"]] += e["amount"]
            n[e["customer_id"]] += 1
    clean = {m["customer_id"]: (m["age"], m["income"], pytest.approx(spent[m["customer_id"]]), n[m["customer_id"]]) for m in J.clean_customers(spark, folder).collect()}
    features = {r[0]: tuple(r)[1:] for r in J.customer_features(spark, folder).collect()}
    assert features == clean
    ids = sorted(features)
    x = np.array([features[i] for i in ids], float)
    z = (x - x.mean(0)) / x.std(0)
    got = {r[0]: tuple(r)[1:] for r in J.standardize_features(spark, folder).collect()}
    assert np.allclose([got[i] for i in ids], z)
    values, vectors = np.linalg.eigh(np.cov(z.T))
    top = vectors[:, np.argsort(-values)[:2]]
    top = top * np.sign(top[np.abs(top).argmax(0), [0, 1]])
    got = {r[0]: tuple(r)[1:] for r in J.pca_projection(spark, folder).collect()}
    assert np.allclose([got[i] for i in ids], z @ top, atol=1e-6)


def band(value, edges, names):
    """Right-closed bands; beyond the last edge the last name, if there is one more."""
    if value is None or value <= edges[0]:
        return None
    return next((name for top, name in zip(edges[1:], names) if value <= top), names[len(edges) - 1] if len(names) == len(edges) else None)


def test_clusters_of_events_and_responses(spark, case):
    folder, events, _, _ = case
    cluster = {r["customer_id"]: r["cluster"] for r in J.cluster_customers(spark, folder).collect()}
    tags = {m["customer_id"]: (cluster[m["customer_id"]], band(m["age"], [18, 24, 34, 44, 54, 64], ["18-24", "25-34", "35-44", "45-54", "55-64", "65+"]),
                               band(m["income"], [30_000, 50_000, 75_000, 100_000, 120_000], ["30k-50k", "50k-75k", "75k-100k", "100k-120k"]))
            for m in J.clean_customers(spark, folder).collect()}
    assert rows(J.tag_segments(spark, folder)) == Counter(
        (e["customer_id"], e["event"], e["time"], e["offer_id"], e["amount"], e["day"], e["valid_completion"], *tags.get(e["customer_id"], (None,) * 3)) for e in events)
    counts, hours = Counter(), defaultdict(list)
    for e in events:
        if e["customer_id"] in cluster:
            counts[cluster[e["customer_id"]], e["event"]] += 1
    for p in J.response_pairs(spark, folder).collect():
        if p["customer_id"] in cluster:
            hours[cluster[p["customer_id"]]].append(p["hours"])
    expected = {}
    for c in {c for c, _ in counts}:
        sent, viewed, done = (counts[c, s] for s in STAGES)
        expected[c] = (sent, viewed, done, share(viewed, sent), share(done, viewed), rounded(Decimal(sum(hours[c])) / len(hours[c]), 1) if hours[c] else None)
    assert {r[0]: tuple(r)[1:] for r in J.response_by_cluster(spark, folder).collect()} == expected


def test_noise_has_its_mean_and_deviation(spark):
    from pyspark.sql import functions as F

    from promoscope.operators.impute import gaussian_noise
    noise = spark.range(100_000).select(gaussian_noise(F.col("id").cast("string"), 3.0, 42, "test").alias("x"))
    mean, deviation, inside = noise.agg(F.avg("x"), F.stddev("x"), F.avg((F.abs("x") < 3).cast("int"))).first()
    assert abs(mean) < 0.05 and abs(deviation - 3) < 0.05 and abs(inside - 0.6827) < 0.01


def test_dashboard_reach(spark, case):
    folder, events, offers, members = case
    bands = {b["customer_id"]: b for b in M.customer_bands(spark, folder).collect()}
    people = {m["customer_id"]: m for m in members}
    reached = defaultdict(lambda: (set(), set(), set()))
    for e in events:
        if e["valid_completion"] and e["offer_id"] in offers and e["customer_id"] in people:
            b, o = bands[e["customer_id"]], offers[e["offer_id"]]
            sets = [{None, v} for v in (o["offer_type"], people[e["customer_id"]]["gender"], b["demographic_age"], b["demographic_income"])]
            for kind, channel, *rest in itertools.product(sets[0], {None, *channels(o)}, *sets[1:]):
                reached[kind, channel, *rest][STAGES.index(e["event"])].add(e["customer_id"])
    got = {tuple(r)[:5]: tuple(r)[5:] for r in M.dashboard_reach(spark, folder).collect()}
    assert got == {k: tuple(map(len, v)) for k, v in reached.items()}
