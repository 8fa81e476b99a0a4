"""Chances of completion: calibrated per offer and gender, and better than each offer's mean."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

from promoscope.operators import ranking as K
from promoscope.plans import journey_reports as Y
from promoscope.sources.tables import Tables


def test_chances_on_given_tables(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    t = Tables(spark, folder)
    ranked = Y.rank_offers_for_members(spark, folder).cache()
    journeys = Y.offer_journeys(spark, folder).join(t.customers, "customer_id")
    assert ranked.count() == t.customers.count() * journeys.select("offer_id").distinct().count()
    assert ranked.filter("score is null or score < 0 or score > 1").isEmpty()
    done = F.col("completed_time").isNotNull().cast("double")
    scored = journeys.join(ranked, ["customer_id", "offer_id"]).withColumn("done", done)
    for group in ("offer_id", "gender"):
        for r in scored.groupBy(group).agg(F.count("*").alias("n"), F.avg("score").alias("score"), F.avg("done").alias("share")).collect():
            assert r["n"] < 500 or r[group] is None or abs(r["score"] - r["share"]) < 0.05, r
    # the score tells more than the offer's mean does
    surprise = lambda p: F.avg(-F.log(F.greatest(F.lit(1e-9), F.when(F.col("done") == 1, p).otherwise(1 - p))))
    means = scored.groupBy("offer_id").agg(F.avg("done").alias("mean"))
    by_score, by_mean = scored.join(means, "offer_id").agg(surprise(F.col("score")), surprise(F.col("mean"))).first()
    assert by_score < by_mean
    for member in ranked.filter("customer_id < '2'").groupBy("customer_id").agg(F.collect_list(F.struct("rank", "score", "offer_id")).alias("r")).collect():
        of = sorted(member["r"])
        assert [x["rank"] for x in of] == list(range(1, len(of) + 1)) and of == sorted(of, key=lambda x: (-x["score"], x["offer_id"]))
    alike = t.customers.filter("age >= 18 and age < 100 and income is not null and gender is not null").join(ranked, "customer_id") \
        .groupBy("age", "income", "gender", "offer_id").agg((F.max("score") - F.min("score")).alias("apart"))
    assert alike.filter("apart > 0").isEmpty()
    ranked.unpersist()


def test_members_differ_by_what_they_completed_before(spark):
    offers = spark.createDataFrame([("a", "bogo", 5, 5, 7), ("b", "discount", 20, 2, 10), ("c", "bogo", 5, 5, 7)],
                                   "offer_id string, offer_type string, difficulty int, reward int, duration int")
    people = [(f"m{i}", "F" if i % 2 else "M", 20.0 + 60 * (i % 3 == 0), 50_000.0) for i in range(300)]  # made up: the old complete a, the young b
    members = spark.createDataFrame(people, "customer_id string, gender string, age double, income double")
    journeys = spark.createDataFrame([(m, o, 1 if (age > 50) == (o == "a") and i % 5 else None) for i, (m, _, age, _) in enumerate(people) for o in "ab"]
                                     + [("stranger", "c", 1)], "customer_id string, offer_id string, completed_time int")
    best = {r["customer_id"]: r for r in K.rank_offers(journeys, members, members, offers).filter("rank = 1").collect()}
    assert len(best) == 300 and all(best[m]["offer_id"] == ("a" if age > 50 else "b") and abs(best[m]["score"] - 0.8) < 0.05 for m, _, age, _ in people)
    assert K.rank_offers(journeys.limit(0), members, members, offers).isEmpty()
    never = K.rank_offers(journeys.withColumn("completed_time", F.lit(None)), members, members, offers)
    assert never.count() == 600 and never.agg(F.max("score")).first()[0] < 0.01


def test_journeys_are_followed_once(spark):
    read = spark.sparkContext.accumulator(0)
    offers = spark.createDataFrame([("a", "bogo", 5, 5, 7)], "offer_id string, offer_type string, difficulty int, reward int, duration int")
    members = spark.createDataFrame([(f"m{i}", "F", 30.0 + i, 50_000.0) for i in range(20)], "customer_id string, gender string, age double, income double")
    rows = spark.sparkContext.parallelize([(f"m{i}", "a", 1 if i % 2 else None) for i in range(20)], 2).map(lambda r: (read.add(1), r)[1])
    journeys = spark.createDataFrame(rows, "customer_id string, offer_id string, completed_time int")
    assert len(K.rank_offers(journeys, members, members, offers).collect()) == 20 and read.value == 20


def plain_plan(choices, budget, step=1):
    """The most completions that whole-number costs within the budget can buy, one offer a member."""
    best = [0.0] * (budget + 1)
    for offers in choices:
        best = [max([best[b], *(best[b - cost] + score for score, cost in offers if cost <= b)]) for b in range(budget + 1)]
    return best[budget]


def test_plan_is_within_one_completion_of_the_best(spark):
    rng = random.Random(3)
    for budget in (None, 0, 7, 60, 10_000):
        # made up: chances of halves, so that costs are whole numbers
        members = [{o: rng.choice([0, 0.5, 1.0]) for o in "abcd"} for _ in range(60)]
        rewards = {"a": 0 if budget == 7 else 2, "b": 4, "c": 10, "d": 20}
        rows = [(f"m{i}", o, float(s), k) for i, of in enumerate(members) for k, (o, s) in enumerate(sorted(of.items(), key=lambda x: (-x[1], x[0])), 1)]
        got = K.plan_offers(spark.createDataFrame(rows, "customer_id string, offer_id string, score double, rank int"),
                            spark.createDataFrame(list(rewards.items()), "offer_id string, reward int"), budget).collect()
        limit = sum(s * rewards[o] for _, o, s, k in rows if k == 1) / 2 if budget is None else budget
        assert len({r["customer_id"] for r in got}) == len(got) and sum(r["expected_cost"] for r in got) <= limit + 0.005
        assert all(r["score"] == members[int(r["customer_id"][1:])][r["offer_id"]] and r["expected_cost"] == r["score"] * rewards[r["offer_id"]] for r in got)
        best = plain_plan([[(s, int(s * rewards[o])) for o, s in of.items()] for of in members], int(limit))
        assert sum(r["score"] for r in got) > best - 1


def test_steps_are_stored_before_they_are_sorted(spark, monkeypatch, capsys):
    ranked = spark.createDataFrame([(f"m{i}", "a", i / 50, 1) for i in range(1, 51)], "customer_id string, offer_id string, score double, rank int")
    deal = type(ranked).repartitionByRange
    monkeypatch.setattr(type(ranked), "repartitionByRange", lambda self, *by: self.explain() or deal(self, *by))
    assert K.plan_offers(ranked, spark.createDataFrame([("a", 2)], "offer_id string, reward int"), 1000).count() == 50
    plan = capsys.readouterr().out
    assert "Window" in plan and "Generate" not in plan
