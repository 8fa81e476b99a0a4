"""The corpus operators applied to a folder of tables.

Every function takes (spark, data_dir), where ``data_dir`` holds
``documents.parquet(doc_id, text, lang, source, n_chars)`` and the other tables
named in the functions, and returns one DataFrame over the whole table.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promoscope.llm import decontamination, language_id, line_dedup, main_text, quality, repeats, simhash, subwords, vector_codes
from promoscope.llm.storage import stored


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of documents: 3-word shingles, at most 3 differing bits."""
    return simhash.near_duplicates(read(spark, data_dir, "documents"), shingle_words=3, max_bits=3)


def clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the lines that five or more sources carry."""
    return line_dedup.remove_boilerplate(read(spark, data_dir, "documents"))


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a passage of ``benchmark.parquet(item_id, text)``."""
    return decontamination.overlaps(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from those that are not held out.

    A third of the documents is held out, by a checksum of the id, so that
    ``held_out`` rows show how well the prediction does on new texts.
    """
    docs = read(spark, data_dir, "documents").withColumn(
        "held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False)))
    filters = language_id.learn(docs.where("not held_out"))
    return language_id.identify(docs, filters).select(
        "doc_id", F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False)).alias("held_out"),
        "lang_pred", "score")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict for every document; the trusted texts are those that
    ``labels.parquet(doc_id, quality, toxic)`` calls good and not toxic."""
    docs = read(spark, data_dir, "documents")
    trusted = read(spark, data_dir, "labels").where("quality = 1 and toxic = 0")
    return quality.judge(docs, quality.learn(docs, trusted)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "ratio")


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that occur elsewhere too."""
    return repeats.remove_repeats(read(spark, data_dir, "documents"), 400).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def subword_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as SentencePiece ids, with the check that they decode to its text."""
    return subwords.encode(read(spark, data_dir, "documents"), default_model())


def default_model() -> str:
    """The byte-pair model in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page of ``pages.parquet(page_id, url, html)``."""
    return main_text.extract(read(spark, data_dir, "pages"), main_text.learn(main_text.labelled_pages(spark)))


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector of ``embeddings.parquet(vec_id, embedding, label)`` as 8 bytes of code in hexadecimal, with
    its error, that of its label, and a checksum of the codebooks."""
    codes, books = vector_codes.compress(read(spark, data_dir, "embeddings"))
    codes = stored(codes, "vector-codes")
    by_label = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    checksum = hashlib.sha256(",".join(map(str, books.entries.ravel().tolist())).encode()).hexdigest()
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(checksum).alias("codebooks_sha256"))
