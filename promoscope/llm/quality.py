"""Rules that keep a document or drop it.

Besides simple counts, a document is judged by how much likelier its word pairs
are in trusted texts than in the corpus as a whole: two multinomials over hashed
words and word pairs, compared by their log-likelihood ratio per item.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promoscope.llm.tokens import FACTOR, Texts, mixed

BUCKETS = 1 << 16
WINDOW = 8
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))


def _items(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """(bucket, text) of every word and of every two words in a row."""
    words, at = texts.word_hashes, texts.word_text
    pairs = mixed(words[:-1] * np.uint64(FACTOR) + words[1:])[at[:-1] == at[1:]]
    return (np.concatenate((words, pairs)) % np.uint64(BUCKETS)).astype(np.int64), np.concatenate((at, at[:-1][at[:-1] == at[1:]]))


def learn(docs: DataFrame, trusted: DataFrame, trusted_docs: int = 20_000) -> np.ndarray:
    """Log of (share in trusted texts / share in all texts) for each bucket.

    The shares of the corpus come from every row of ``docs(doc_id, text)``. The
    trusted share comes from those whose doc_id is in ``trusted(doc_id)``, of
    which about ``trusted_docs`` are taken, chosen by a hash of the id. Without
    trusted texts all ratios are 0.
    """
    trusted = trusted.select("doc_id").where("doc_id is not null").distinct()
    rate = min(1.0, trusted_docs / max(1, trusted.count()))
    chosen = trusted.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < rate * 1_000_000).withColumn("__trusted", F.lit(True))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            is_trusted, row = np.array(batch.column(1).is_valid()), 0
            for texts in Texts.blocks(batch.column(0)):
                buckets, at = _items(texts)
                totals[0] += np.bincount(buckets, minlength=BUCKETS)
                totals[1] += np.bincount(buckets[is_trusted[row + at]], minlength=BUCKETS)
                row += texts.count
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(totals[0]), pa.array(totals[1])],
                                         ["bucket", "corpus", "trusted"])

    # about 20,000 ids are small enough to send to every executor
    flagged = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id", "left").select("text", "__trusted")
    sums = (flagged.mapInArrow(count, "bucket long, corpus long, trusted long").groupBy("bucket")
            .agg(F.sum("corpus").alias("corpus"), F.sum("trusted").alias("trusted")).toPandas())
    both = np.zeros((2, BUCKETS))
    both[:, sums["bucket"]] = sums[["corpus", "trusted"]].to_numpy().T
    if not both[1].any():
        return np.zeros(BUCKETS)
    corpus, target = both + 0.5
    return np.log(target / target.sum()) - np.log(corpus / corpus.sum())


def judge(docs: DataFrame, ratios: np.ndarray, min_ratio: float = -0.2) -> DataFrame:
    """Counts and verdict for every row of ``docs(doc_id, text)``.

    n_words, word_chars (code points in words), n_symbols (characters of
    ``#*$%&|<>``), n_dup_lines (lines with a word that equal an earlier line),
    n_repeat_words (words in 8-word windows that occur twice or more in the
    text), base_failed (fewer than 20 words, or over 30 % repeated), ratio (mean
    log-likelihood ratio per word and word pair, 0 without words) and kept: not
    base_failed, and a ratio of ``min_ratio`` or more. NULL texts count as
    empty, so they fail; repeated rows come back as often as they went in; other
    columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [np.stack(_measures(texts, ratios)) for texts in Texts.blocks(batch.column(1))]
            if not parts:
                continue
            values = np.concatenate(parts, axis=1)
            words, repeated, ratio = values[0], values[4], values[5]
            failed = (words < 20) | (100 * repeated > 30 * words)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(v.astype(np.int64)) for v in values[:5]), pa.array(failed), pa.array(ratio),
                 pa.array(~failed & (ratio >= min_ratio))], names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "ratio", "kept"]
    types = [kind, *["long"] * 5, "boolean", "double", "boolean"]
    return docs.select("doc_id", "text").mapInArrow(run, ", ".join(map(" ".join, zip(names, types))))


def _measures(texts: Texts, ratios: np.ndarray) -> list[np.ndarray]:
    data, at = texts.data, texts.word_text
    starts, ends = texts.word_spans
    n_words = texts.per_text(at)
    letters = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))  # UTF-8 continues a character with 10xxxxxx
    word_chars = texts.per_text(at, letters[ends] - letters[starts])
    n_symbols = texts.per_text(texts.of(np.flatnonzero(SYMBOLS[data])))

    breaks = np.flatnonzero(data == 10)
    # a line begins with its text or after a line feed; an empty text has one line without words
    line_starts = np.sort(np.concatenate((texts.offsets[:-1], breaks + 1)), kind="stable")
    line_ends = np.sort(np.concatenate((texts.offsets[1:], breaks)), kind="stable")
    filled = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[filled], line_ends[filled]
    line_text = texts.of(line_starts)
    n_dup_lines = texts.per_text(line_text, texts.repeats(line_text, texts.hashes(line_starts, line_ends)) == 1)

    windows = len(at) - WINDOW + 1
    covered = np.zeros(len(at) + 1, np.int64)
    if windows > 0:
        inside = np.flatnonzero(at[:windows] == at[WINDOW - 1:])
        hashes = np.zeros(windows, np.uint64)
        for i in range(WINDOW):
            hashes = hashes * np.uint64(FACTOR) + texts.word_hashes[i:windows + i]
        found = inside[texts.repeats(at[inside], mixed(hashes[inside])) > 0]
        np.add.at(covered, found, 1)
        np.add.at(covered, found + WINDOW, -1)
    n_repeat_words = texts.per_text(at, np.cumsum(covered)[:-1] > 0)

    buckets, of = _items(texts)
    ratio = texts.per_text(of, ratios[buckets]) / np.maximum(texts.per_text(of), 1)
    return [n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, ratio]
