"""SimHash fingerprints and the groups of documents whose fingerprints are close.

Two fingerprints at most ``max_bits`` apart differ in at most one bit in one of
a few blocks of the 64 bits. In each block the code words of a Hamming code
serve as anchors: every block value lies within one bit of exactly one anchor
(its home), so a partner one more bit away lies within two bits of that anchor.
Each fingerprint is sent to its home and, in a second role, to all anchors
within two bits; partners meet at the home of either.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promoscope.llm.components import connected_components
from promoscope.llm.storage import stored
from promoscope.llm.tokens import in_parts

#: Shingles hashed before their bits are counted; bounds a task's memory on very long texts.
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """64-bit SimHash of a UTF-8 text as an unsigned integer.

    A-Z are lower-cased and words are runs without ASCII white space. A bit is
    set if it is set in more than half of the XXH64 hashes (seed 42) of the word
    shingles, repeats included. A text with fewer words is one shingle; a text
    without words, or None, gives 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(shingle_words, len(words))
    first, last = starts[: len(words) - size + 1], ends[size - 1:]
    ones = np.zeros(64, np.int64)
    for k in range(0, len(first), HASHES_AT_ONCE):
        spans = zip(first[k:k + HASHES_AT_ONCE].tolist(), last[k:k + HASHES_AT_ONCE].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(line[a:b], 42) for a, b in spans], np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(first), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, fingerprint as a signed long) of every row of ``docs(doc_id, text)``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            prints = [fingerprint(t, shingle_words) for t in batch.column(1).cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.array(prints, np.uint64).view(np.int64))], ["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, fingerprint bigint")


def close_pairs(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """(a, b) for every two distinct values of ``prints(fingerprint)`` that differ
    in 1 to ``max_bits`` bits, once each, a < b."""
    blocks = max(2, (max_bits + 2) // 2)
    width = 64 // blocks
    checks = (width + 1).bit_length() - 1
    values = prints.select("fingerprint").distinct()
    parts = [_block("fingerprint", k * width, checks) for k in range(blocks)]
    homes = values.select(F.col("fingerprint").alias("a"), F.posexplode(F.array(
        *[p.bitwiseXOR(F.array(F.lit(0).cast("long"), *_single_bits(checks))[_syndrome(p, checks)]) for p in parts]
    )).alias("block", "anchor"))
    reached = values.select(F.col("fingerprint").alias("b"), F.posexplode(F.array(
        *[_all_flipped(p, _patterns(checks)[_syndrome(p, checks)]) for p in parts]
    )).alias("block", "anchors")).select("b", "block", F.explode("anchors").alias("anchor"))
    differ = F.col("a").bitwiseXOR(F.col("b"))
    # a pair that is close in several blocks is taken in the first of them
    earlier = [(F.col("block") > k) & (F.bit_count(_block(differ, k * width, checks)) <= 1) for k in range(blocks - 1)]
    first = F.lit(True)
    for e in earlier:
        first = first & ~e
    here = F.bit_count(F.array(*[_block(differ, k * width, checks) for k in range(blocks)])[F.col("block")]) <= 1
    return (homes.join(reached.hint("merge"), ["block", "anchor"])
            .where((F.col("a") < F.col("b")) & (F.bit_count(differ) <= max_bits) & here & first)
            .select("a", "b"))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row of ``docs(doc_id, text)``.

    ``fingerprint`` has 16 lower-case hex digits. Documents are linked if their
    fingerprints differ in at most ``max_bits`` bits; ``component_id`` is the
    smallest doc_id that links reach, the document's own included. NULL, empty
    and blank texts have fingerprint 0 and are linked like any other; repeated
    rows come back as often as they went in; a NULL doc_id never names a group
    unless all its documents lack one. Other columns of ``docs`` are ignored.

    Only distinct fingerprints are compared, so a large group of exact copies
    counts as one value. Fingerprints meet in merge joins: none of these tables
    is gathered in the driver to be broadcast.
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    values = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "fingerprint-values")
    roots = connected_components(close_pairs(values, max_bits))
    rooted = values.join(roots.withColumnRenamed("node", "fingerprint").hint("merge"), "fingerprint", "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root"))
    groups = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    named = rooted.join(groups.hint("merge"), "root").select("fingerprint", "component_id")
    return prints.join(named.hint("merge"), "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """The rows of ``docs`` whose doc_id names its group of near-duplicates; all
    columns are kept. Rows without a doc_id go, as nothing can name them."""
    kept = (near_duplicates(docs, shingle_words, max_bits).where("doc_id = component_id")
            .select(F.col("doc_id").alias("__kept")).distinct())
    return docs.join(kept.hint("merge"), F.col("doc_id") == F.col("__kept"), "left_semi")


def _block(value: str | Column, start: int, checks: int) -> Column:
    """The block's first 2**checks - 1 bits, the length of a Hamming code."""
    return F.shiftrightunsigned(value, start).bitwiseAND(F.lit((1 << ((1 << checks) - 1)) - 1).cast("long"))


def _all_flipped(part: Column, patterns: Column) -> Column:
    return F.transform(patterns, lambda pattern: part.bitwiseXOR(pattern))


def _syndrome(part: Column, checks: int) -> Column:
    """Number (from 1) of the bit that leads to the nearest code word; 0 for a code word."""
    total = F.lit(0)
    for j in range(checks):
        covered = sum(1 << (i - 1) for i in range(1, 1 << checks) if i >> j & 1)
        parity = F.bit_count(part.bitwiseAND(F.lit(covered).cast("long"))).bitwiseAND(F.lit(1))
        total = total + parity * F.lit(1 << j)
    return total


def _single_bits(checks: int) -> list[Column]:
    return [F.lit(1 << (i - 1)).cast("long") for i in range(1, 1 << checks)]


def _patterns(checks: int) -> Column:
    """For each syndrome, the flips of at most two bits that end in a code word."""
    rows = []
    for s in range(1 << checks):
        flips = [0] if s == 0 else [1 << (s - 1)] + [
            1 << (i - 1) | 1 << ((i ^ s) - 1) for i in range(1, 1 << checks) if i < i ^ s and i != s]
        rows.append(F.array(*[F.lit(x).cast("long") for x in flips]))
    return F.array(*rows)
