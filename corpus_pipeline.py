"""From raw documents to token ids, one stored table after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from promoscope.llm import decontamination, language_id, line_dedup, simhash, subwords
from promoscope.llm.queries import default_model, read
from promoscope.llm.storage import stored


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the languages that ``lang`` labels. Those go that have no
    letters, or of which less than three tenths looks like any of the languages."""
    return language_id.keep_identified(docs, language_id.learn(docs), min_score=0.3)


def without_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without lines that five or more sources carry."""
    return line_dedup.remove_boilerplate(docs).select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.keep_one_of_each(docs, shingle_words=3, max_bits=3)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return decontamination.remove_contaminated(docs, read(spark, sf_dir, "benchmark"))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as SentencePiece ids."""
    return subwords.encode(docs, default_model())


STAGES = [
    ("language ID", known_languages),
    ("line dedup", without_boilerplate),
    ("SimHash near-dedup", one_of_each),
    ("benchmark decontamination", without_benchmark),
    ("SentencePiece encoding", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents.parquet`` in ``sf_dir``; each reads what the one before it stored."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.lower().replace(" ", "-"))
    return docs
