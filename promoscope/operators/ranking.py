"""Which offer suits which member: chances of completion learned from past journeys."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Interaction, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promoscope.config import ensure_checkpoint_dir

OFFER_TRAITS = ["difficulty", "reward", "duration"]
MEMBER_TRAITS = ["age", "older", "income", "richer"]


def member_traits(members: DataFrame, clean: DataFrame) -> DataFrame:
    """(customer_id, gender_known, age, older, income, richer) of ``members``, from their repaired profiles in ``clean``.

    A repaired gender is a value of its own, so that chances of members whose
    gender is known are not mixed with those of members without one. Age and
    income count from 0 in steps of 30 years and 50,000 dollars; ``older`` and
    ``richer`` are what exceeds 1, so that effects can change there."""
    known = members.select("customer_id", F.col("gender").isNotNull().alias("_known"))
    age, income = (F.col("age") - 18) / 30, F.col("income") / 50_000
    return clean.join(known, "customer_id").select(
        "customer_id", F.concat(F.when(F.col("_known"), "").otherwise("repaired "), F.coalesce("gender", F.lit(""))).alias("gender_known"),
        *[F.coalesce(c.cast("double"), F.lit(0.0)).alias(n) for n, c in (
            ("age", age), ("older", F.greatest(age - 1, F.lit(0.0))), ("income", income), ("richer", F.greatest(income - 1, F.lit(0.0))))])


def alike_journeys(journeys: DataFrame, traits: DataFrame) -> DataFrame:
    """How many journeys were completed (``done``) and not (``missed``), for each offer and kind of member.

    Journeys of customers without ``traits`` are left out."""
    return journeys.groupBy("customer_id", "offer_id").agg(
        F.count_if(F.col("completed_time").isNotNull()).alias("done"), F.count_if(F.col("completed_time").isNull()).alias("missed")) \
        .join(traits, "customer_id").groupBy("offer_id", "gender_known", *MEMBER_TRAITS).agg(F.sum("done").alias("done"), F.sum("missed").alias("missed"))


def learn_chances(alike: DataFrame, offers: DataFrame) -> PipelineModel:
    """Fit the chance that a journey ends in a completion, from all journeys as counted by ``alike_journeys``.

    It is a logistic regression without a penalty and with a weight for each offer
    and gender: at its best fit, the expected completions of each of them equal the
    actual ones. ``alike`` is read several times."""
    rows = alike.join(offers, "offer_id").select(
        "*", F.explode(F.array(F.struct(F.lit(1.0).alias("label"), F.col("done").cast("double").alias("weight")),
                               F.struct(F.lit(0.0).alias("label"), F.col("missed").cast("double").alias("weight")))).alias("_r")) \
        .select("*", "_r.*").filter("weight > 0")
    texts = ["offer_id", "offer_type", "gender_known"]
    return Pipeline(stages=[
        StringIndexer(inputCols=texts, outputCols=[f"{c}_n" for c in texts], handleInvalid="keep", stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCols=[f"{c}_n" for c in texts], outputCols=[f"{c}_v" for c in texts]),
        VectorAssembler(inputCols=["offer_type_v", *OFFER_TRAITS], outputCol="offer_v"),
        VectorAssembler(inputCols=MEMBER_TRAITS, outputCol="member_v"),
        Interaction(inputCols=["offer_v", "member_v"], outputCol="fit_v"),
        VectorAssembler(inputCols=["offer_id_v", "gender_known_v", "member_v", "fit_v"], outputCol="features"),
        LogisticRegression(weightCol="weight", regParam=0.0, maxIter=200, tol=1e-8),
    ]).fit(rows)


def log_odds(model: PipelineModel, genders: DataFrame, offers: DataFrame) -> DataFrame:
    """The model's log-odds as sums: for each gender, the ``portfolio`` of offers with
    their ``base`` and what one unit of each member trait adds.

    The log-odds are linear in the member traits, so the model is asked about
    members who have none of them, or one unit of one."""
    members = F.array(*[F.struct(F.lit(n).alias("unit"), *[F.lit(float(n == m)).alias(m) for m in MEMBER_TRAITS]) for n in ("base", *MEMBER_TRAITS)])
    asked = model.transform(genders.join(F.broadcast(offers)).select("*", F.inline(members))) \
        .select("gender_known", "offer_id", "unit", vector_to_array("rawPrediction")[1].alias("odds"))
    units = asked.groupBy("gender_known", "offer_id").agg(*[F.max(F.when(F.col("unit") == n, F.col("odds"))).alias(n) for n in ("base", *MEMBER_TRAITS)])
    # without any completion the log-odds are infinite, and traits add nothing
    adds = [F.when(F.col(n) == F.col("base"), 0.0).otherwise(F.col(n) - F.col("base")).alias(n) for n in MEMBER_TRAITS]
    return units.groupBy("gender_known").agg(F.collect_list(F.struct("offer_id", "base", *adds)).alias("portfolio"))


def rank_offers(journeys: DataFrame, members: DataFrame, clean: DataFrame, offers: DataFrame) -> DataFrame:
    """Every member with every offer that has been sent to a member: the estimated
    chance that they complete it, and its rank among theirs.

    ``journeys`` of customers who are no ``members`` teach nothing. Equal chances
    are ranked by offer_id. Journeys are followed once and their counts stored;
    each member's offers are scored and sorted in the member's own row."""
    ensure_checkpoint_dir(members.sparkSession)
    traits = member_traits(members, clean)
    alike = alike_journeys(journeys, traits).checkpoint()
    sent = alike.select("offer_id").distinct().join(offers, "offer_id").select("offer_id", "offer_type", *OFFER_TRAITS)
    if sent.isEmpty():
        return members.limit(0).select("customer_id", F.lit("").alias("offer_id"), F.lit(0.0).alias("score"), F.lit(0).alias("rank"))
    odds = log_odds(learn_chances(alike, offers), traits.select("gender_known").distinct(), sent)

    def scored(offer: Column) -> Column:
        total = sum((F.col(n) * offer[n] for n in MEMBER_TRAITS), offer["base"])
        return F.struct((-1 / (1 + F.exp(-total))).alias("falling"), offer["offer_id"].alias("offer_id"))

    return traits.join(F.broadcast(odds), "gender_known") \
        .select("customer_id", F.posexplode(F.sort_array(F.transform("portfolio", scored))).alias("place", "offer")) \
        .select("customer_id", "offer.offer_id", (-F.col("offer.falling")).alias("score"), (F.col("place") + 1).alias("rank"))


def _steps(choices: Column) -> Column:
    """From no offer up to a member's best one, by steps that each buy the most completions a dollar.

    ``choices`` are a member's offers as (offer_id, score, cost); a step has the
    offer to change to and what a dollar buys (``gain``), less with every step."""
    step = "struct<gain: double, score: double, cost: double, offer_id: string>"
    nothing = F.array().cast(f"array<{step}>")

    def climb(taken: Column, _: Column) -> Column:
        last = F.try_element_at(taken, F.lit(-1))
        score, cost = F.coalesce(last["score"], F.lit(0.0)), F.coalesce(last["cost"], F.lit(0.0))
        better = F.transform(F.filter(choices, lambda o: o["score"] > score), lambda o: F.struct(
            F.when(o["cost"] > cost, (o["score"] - score) / (o["cost"] - cost)).otherwise(float("inf")).alias("gain"),
            o["score"].alias("score"), o["cost"].alias("cost"), o["offer_id"].alias("offer_id")))
        return F.concat(taken, F.array_compact(F.array(F.array_max(better)))).cast(f"array<{step}>")

    return F.aggregate(choices, nothing, climb)


def plan_offers(ranked: DataFrame, offers: DataFrame, budget: float | None = None) -> DataFrame:
    """One offer at most for each member, so that a budget buys as many completions as possible.

    ``ranked`` comes from ``rank_offers``. An offer is expected to cost its
    reward times the chance of its completion. By default the budget is half of
    what every member's first offer would cost. The steps of all members are taken in
    order of what a dollar buys, until the budget is spent: no other plan within
    it brings one completion more."""
    ensure_checkpoint_dir(ranked.sparkSession)
    priced = ranked.join(offers.select("offer_id", "reward"), "offer_id").withColumn("cost", F.col("score") * F.col("reward"))
    choices = priced.groupBy("customer_id").agg(F.collect_list(F.struct("offer_id", "score", "cost")).alias("choices"),
                                                F.sum(F.when(F.col("rank") == 1, F.col("cost"))).alias("first_cost"))
    steps = choices.select("customer_id", "first_cost", F.posexplode(_steps(F.col("choices"))).alias("step", "to")).select("customer_id", "first_cost", "step", "to.*") \
        .checkpoint()  # sorting reads them twice
    order = [F.desc("gain"), "customer_id", "step"]
    before = F.coalesce(F.lag("cost").over(Window.partitionBy("customer_id").orderBy("step")), F.lit(0.0))
    # sorted over all members, in parts of which each is added up by itself
    dealt = steps.withColumn("more", F.col("cost") - before).repartitionByRange(*order).withColumn("part", F.spark_partition_id()).checkpoint()
    parts = dealt.groupBy("part").agg(F.sum("more").alias("sum"))
    earlier = parts.select("part", (F.sum("sum").over(Window.orderBy("part")) - F.col("sum")).alias("earlier"))
    limit = F.lit(budget) if budget is not None else dealt.filter("step = 0").agg(F.sum("first_cost") / 2).scalar()
    spent = F.col("earlier") + F.sum("more").over(Window.partitionBy("part").orderBy(*order))
    return dealt.join(earlier, "part").withColumn("spent", spent).filter(F.col("spent") <= limit) \
        .groupBy("customer_id").agg(F.max_by(F.struct("offer_id", "score", "cost"), "step").alias("to")) \
        .select("customer_id", "to.offer_id", "to.score", F.col("to.cost").alias("expected_cost"))
