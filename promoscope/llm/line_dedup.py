"""Removal of boilerplate lines: lines that many different sites carry.

How many distinct sites a line has is estimated with a HyperLogLog sketch for
each line, merged by aggregation. Lines whose estimate lies near the limit get
an exact distinct count, so every decision is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """(doc_id, site, at, line): a hash for each line that is long enough, white space around it set aside."""
    lines = docs.select("doc_id", F.col("source").alias("site"), F.posexplode_outer(F.split("text", "\n")).alias("at", "text"))
    return (lines.withColumn("text", F.trim("text")).where(F.length("text") >= min_chars)
            .select("doc_id", "site", "at", F.xxhash64("text").alias("line")))


def boilerplate(docs: DataFrame, min_sites: int = 5, min_chars: int = 20, margin: float = 0.25) -> DataFrame:
    """(line, sites): the hash of each line that stands on ``min_sites`` or more
    distinct sites. ``sites`` is exact within ``margin`` of the limit and an
    estimate above."""
    lines = _lines(docs, min_chars)
    spread = lines.groupBy("line").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(10))).alias("sites"))
    near = F.col("sites") < min_sites * (1 + margin)
    likely = spread.where(F.col("sites") >= min_sites * (1 - margin))
    exact = (lines.join(likely.where(near).select("line"), "line", "left_semi").select("line", "site").distinct()
             .groupBy("line").agg(F.count("site").alias("sites")).where(F.col("sites") >= min_sites))
    return likely.where(~near).union(exact)


def remove_boilerplate(docs: DataFrame, min_sites: int = 5, min_chars: int = 20) -> DataFrame:
    """``docs`` with boilerplate lines cut from ``text``, and a column ``lines_removed``.

    A line of ``min_chars`` or more characters that stands on ``min_sites`` or
    more distinct values of ``source`` is kept once in the whole corpus, at its
    first place in the order of doc_id and line, and removed everywhere else.
    All rows and the other lines stay as they are, in order; ``n_chars`` follows
    the text if it is there. NULL texts stay NULL, a NULL source counts as no
    site, and rows that repeat a doc_id are treated alike.
    """
    lines = _lines(docs, min_chars)
    found = lines.join(boilerplate(docs, min_sites, min_chars).select("line"), "line").select("line", "doc_id", "at")
    first = found.groupBy("line").agg(F.min(F.struct("doc_id", "at")).alias("first"))
    cut = (found.join(first, "line").where(~F.struct("doc_id", "at").eqNullSafe(F.col("first")))
           .groupBy(F.col("doc_id").alias("__doc_id")).agg(F.collect_set("at").alias("__cut")))
    joined = docs.drop("lines_removed").join(cut, F.col("doc_id") == F.col("__doc_id"), "left")
    text = F.when(F.col("__cut").isNull(), F.col("text")).otherwise(_without(F.col("text"), F.col("__cut")))
    out = joined.withColumns({"text": text, "lines_removed": F.coalesce(F.size("__cut"), F.lit(0))})
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out.select(*[c for c in docs.columns if c != "lines_removed"], "lines_removed")


def _without(text: Column, cut: Column) -> Column:
    """The text's lines but for those at the places in ``cut``."""
    return F.array_join(F.filter(F.split(text, "\n"), lambda _, at: ~F.array_contains(cut, at)), "\n")
