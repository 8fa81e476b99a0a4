"""Secrets in texts: candidates found by a pattern, judged by a random forest."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promoscope.llm.storage import stored

#: A candidate: 12 or more characters of the kinds that keys are made of.
CANDIDATE = r"[A-Za-z0-9_/+\-]{12,}+"
CONTEXT = 40
#: Candidates read before their places are put away as one list; adding to a list costs its length.
READ_TOGETHER = 256
PLACES = "array<struct<at: int, candidate: string, left: string, right: string>>"
NUMBERS = ["length", "transitions", "digits", "capitals", "coverage"]
NAMES = ["path", "before", "after"]


def candidates(docs: DataFrame) -> DataFrame:
    """(doc_id, path, at, candidate, before, after) for each place of a text where a candidate stands.

    ``docs(doc_id, text, path)``; ``at`` is the character at which the candidate
    starts there, from 1. ``before`` and ``after`` are the words next to it, in
    lower case, empty if there is none.
    """
    parts = docs.select("doc_id", "path", F.split("text", CANDIDATE, -1).alias("gap"),
                        F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)).alias("candidate"),
                        F.regexp_extract_all("text", F.lit(rf"{CANDIDATE}(?=([\s\S]{{0,{CONTEXT}}}))"), F.lit(1)).alias("right"))
    places = F.arrays_zip("gap", "candidate", "right")
    last = F.floor((F.size("gap") - 1) / READ_TOGETHER).cast("int")
    runs = F.transform(F.sequence(F.lit(0), last), lambda k: F.slice(places, k * READ_TOGETHER + 1, READ_TOGETHER))
    start = F.struct(F.lit(1).alias("at"), F.lit("").alias("left"), F.array().cast(f"array<{PLACES}>").alias("found"))
    found = F.flatten(F.aggregate(runs, start, _add_run, lambda read: read["found"]))
    # the outer explode keeps Spark from searching every text twice, to filter on the array's size
    rows = (parts.select("doc_id", "path", F.explode_outer(found).alias("f"))
            .where(F.col("f.candidate").isNotNull()).select("doc_id", "path", "f.*"))
    return rows.select("doc_id", "path", "at", "candidate",
                       F.lower(F.regexp_extract("left", r"(\p{L}+)[^\p{L}]*$", 1)).alias("before"),
                       F.lower(F.regexp_extract("right", r"^[^\p{L}]*(\p{L}+)", 1)).alias("after"))


def _add_run(read: Column, run: Column) -> Column:
    """What is known of a text after one more run of gaps and candidates."""
    start = F.struct(read["at"].alias("at"), read["left"].alias("left"), F.array().cast(PLACES).alias("found"))
    after = F.array(F.aggregate(run, start, _add_place))
    # as the only element of an array, the result has a name and is worked out once
    return F.transform(after, lambda r: F.struct(
        r["at"].alias("at"), r["left"].alias("left"), F.concat(read["found"], F.array(r["found"])).alias("found")))[0]


def _add_place(read: Column, part: Column) -> Column:
    """What is known of a text after one more gap and the candidate behind it; the last gap has none."""
    at = read["at"] + F.length(part["gap"])
    left = F.concat(read["left"], part["gap"])
    place = F.struct(at.alias("at"), part["candidate"].alias("candidate"), F.right(left, F.lit(CONTEXT)).alias("left"),
                     part["right"].alias("right"))
    return F.struct((at + F.length(part["candidate"])).alias("at"),
                    F.right(F.concat(left, part["candidate"]), F.lit(CONTEXT)).alias("left"),
                    F.concat(read["found"], F.array(place)).alias("found"))


def dictionary(docs: DataFrame, min_uses: int = 3) -> DataFrame:
    """(word): the lower-case words of three or more letters that ``docs(text)`` use at least ``min_uses`` times."""
    words = docs.select(F.explode_outer(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word"))
    return stored(words.where(F.length("word") >= 3).groupBy("word").count().where(F.col("count") >= min_uses).select("word"),
                  "dictionary")


def features(found: DataFrame, words: DataFrame) -> DataFrame:
    """``found(path, candidate, before, after)`` with the forest's inputs: its length, the
    share of places at which the kind of character changes, the shares of digits and
    of capitals, and the share of characters in runs of letters that are words of the
    dictionary."""
    text = F.col("candidate")
    changes = F.regexp_count(text, F.lit("(?<=[a-z])(?=[^a-z])|(?<=[A-Z])(?=[^A-Z])|(?<=[0-9])(?=[^0-9])"))
    different = found.select("candidate").distinct()
    covered = (different.select("candidate", F.explode_outer(F.split(F.lower("candidate"), "[^a-z]+")).alias("word"))
               .where(F.length("word") >= 3).join(words, "word")
               .groupBy(text.alias("c_candidate")).agg(F.sum(F.length("word")).alias("c_chars")))
    joined = found.join(covered, text == F.col("c_candidate"), "left")
    return joined.withColumns({
        "length": F.length(text).cast("double"), "transitions": changes / F.length(text),
        "digits": F.regexp_count(text, F.lit("[0-9]")) / F.length(text),
        "capitals": F.regexp_count(text, F.lit("[A-Z]")) / F.length(text),
        "coverage": F.coalesce(F.col("c_chars") / F.length(text), F.lit(0.0)),
        **{n: F.coalesce(n, F.lit("")) for n in NAMES}}).drop("c_candidate", "c_chars")


def learn(labelled: DataFrame, words: DataFrame, findings: int = 20_000, trees: int = 30,
          depth: int = 8) -> PipelineModel | None:
    """Fit the forest on ``labelled(path, candidate, before, after, is_secret)``, of which
    about ``findings`` are taken, chosen by a hash of the candidate. Secrets are rare,
    so up to half of these are secrets. Rows with a NULL label are passed over.
    Without any labelled secret there is nothing to learn, and the model is None."""
    labelled = stored(labelled.where("is_secret is not null and candidate is not null"), "labelled-findings")
    secrets, others = labelled.select(F.count_if("is_secret"), F.count_if(~F.col("is_secret"))).first()
    if not secrets:
        return None
    rate = F.when(F.col("is_secret"), findings / 2 / max(1, secrets)).otherwise(findings / 2 / max(1, others))
    chosen = labelled.where(F.pmod(F.xxhash64("candidate"), F.lit(1_000_000)) < rate * 1_000_000)
    rows = stored(features(chosen, words).withColumn("label", F.col("is_secret").cast("double")), "training-findings")
    return Pipeline(stages=[
        FeatureHasher(inputCols=NAMES, outputCol="names", numFeatures=256),
        VectorAssembler(inputCols=[*NUMBERS, "names"], outputCol="features"),
        RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=7, featureSubsetStrategy="0.3"),
    ]).fit(rows)


def scan(docs: DataFrame, words: DataFrame, model: PipelineModel | None) -> DataFrame:
    """(doc_id, path, at, candidate, before, after, score, is_secret) for every candidate
    of ``docs(doc_id, text, path)``.

    ``score`` is the share of the forest that takes it for a secret, and
    ``is_secret`` whether that is over a half; without a model it is 0. A candidate that stands in a text
    several times has a row for each place. NULL and empty texts have none, a
    NULL path counts as empty, repeated rows come back as often as they went in,
    and other columns are ignored.
    """
    found = candidates(docs)
    judged = found.fillna("", NAMES).withColumn("score", F.lit(0.0)) if model is None else \
        model.transform(features(found, words)).withColumn("score", vector_to_array("probability")[1])
    return judged.select(
        "doc_id", "path", "at", "candidate", "before", "after", "score", (F.col("score") > 0.5).alias("is_secret"))
