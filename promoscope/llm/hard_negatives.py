"""Hard negatives for contrastive training: rows of other labels that score almost as high as a positive.

Scores are exact inner products of whole-number vectors. A float32 product is
exact only up to 2**24, so the matrices are multiplied once for each of a few
small primes, with components reduced to the prime's residues. The residues of
a score then fix the score itself (Chinese remainder theorem).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promoscope.llm.storage import stored
from promoscope.llm.vectors import matrix, whole_numbers

#: The six largest primes under 1024. Residues lie within 510 of 0, so sums of DEPTH products stay exact in float32.
PRIMES = (1021, 1019, 1013, 1009, 997, 991)
DEPTH = 64
#: Rows that a task holds while all anchors pass by.
ROWS_TOGETHER = 1 << 14
#: Anchors scored at a time.
ANCHORS_TOGETHER = 128
FOUND = ["anchor_id", "positive_id", "positive_score", "other_id", "score"]


def _residue(values: np.ndarray, prime: int) -> np.ndarray:
    """Whole float32 values modulo ``prime``, as close to 0 as can be."""
    return values - np.rint(values * np.float32(1 / prime)) * np.float32(prime)


def residues(vectors: np.ndarray, primes: tuple[int, ...]) -> list[np.ndarray]:
    """The rows of a whole-number matrix modulo each prime, in float32."""
    return [((vectors + p // 2) % p - p // 2).astype(np.float32) for p in primes]


def products(a: list[np.ndarray], b: list[np.ndarray], primes: tuple[int, ...]) -> np.ndarray:
    """All inner products of the rows behind residues ``a`` with those behind ``b``.

    They are exact if they lie within a quarter of the primes' product of 0.
    """
    total, digits = 0, []
    for k, p in enumerate(primes):
        digit = np.zeros((len(a[k]), len(b[k])), np.float32)
        for d in range(0, a[k].shape[1], DEPTH):
            digit = _residue(digit + _residue(a[k][:, d:d + DEPTH] @ b[k][:, d:d + DEPTH].T, p), p)
        # what the digits before leave over, divided by their prime
        for earlier, q in zip(digits, primes):
            digit = _residue(_residue(digit - earlier, p) * np.float32(pow(q, -1, p)), p)
        digits.append(digit)
        total = total + digit.astype(np.int64) * int(np.prod(primes[:k], dtype=np.int64))
    return total


def _highest(scores: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` highest scores, the highest first and earlier places first among equals."""
    places = np.arange(len(scores))
    if len(scores) > count:
        places = np.flatnonzero(scores >= np.partition(scores, -count)[-count])
    return places[np.argsort(-scores[places], kind="stable")[:count]]


def _positives(rows: tuple, anchors: tuple, batch: pa.RecordBatch, primes: tuple[int, ...], count: int) -> Iterator[tuple]:
    """FOUND for the best of ``rows`` for each anchor, among those of its label."""
    (ids, labels, vectors), (anchor_ids, own, reduced) = rows, anchors
    for label in np.unique(own):
        among, which = np.flatnonzero(labels == label), np.flatnonzero(own == label)
        scores = products([r[which] for r in reduced], [v[among] for v in vectors], primes)
        for anchor, row in zip(anchor_ids[which], scores):
            others = ids[among] != anchor
            best = _highest(row[others], count)
            yield from ((anchor, None, None, i, s) for i, s in zip(ids[among][others][best], row[others][best]))


def _negatives(rows: tuple, anchors: tuple, batch: pa.RecordBatch, primes: tuple[int, ...], count: int, least_percent: int) -> Iterator[tuple]:
    """FOUND for the best of ``rows`` for each anchor and each of its positives."""
    (ids, labels, vectors), (anchor_ids, own, reduced) = rows, anchors
    for anchor, label, positives, row in zip(anchor_ids, own, batch.column("positives").to_pylist(), products(reduced, vectors, primes)):
        other = np.flatnonzero(labels != label)
        for p in positives:
            near = other[(100 * row[other] >= least_percent * p["score"]) & (row[other] <= p["score"])]
            best = near[_highest(row[near], count)]
            yield from ((anchor, p["id"], p["score"], i, s) for i, s in zip(ids[best], row[best]))


def _met(rows: DataFrame, anchors: DataFrame, tiles: int, width: int, primes: tuple[int, ...], search: Callable) -> DataFrame:
    """What ``search`` finds: the rows are dealt to ``tiles`` tasks, and all anchors pass by each of these."""
    kind = anchors.schema["positives"].dataType
    both = rows.select("*", F.lit(None).cast(kind).alias("positives"), F.lit(False).alias("is_anchor"),
                       F.pmod(F.xxhash64("vec_id"), F.lit(tiles)).cast("int").alias("tile")) \
        .union(anchors.select(*rows.columns, "positives", F.lit(True), F.explode(F.sequence(F.lit(0), F.lit(tiles - 1)))))
    dealt = both.repartitionById(tiles, "tile").sortWithinPartitions("is_anchor", "vec_id")

    def parts(batches: list[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        ids, labels = (np.concatenate([b.column(c).to_numpy() for b in batches]) for c in ("vec_id", "code"))
        return ids, labels, residues(np.concatenate([matrix(b.column("vector"), width) for b in batches]), primes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, held = [], None
        for batch in batches:
            first = len(batch) - batch.column("is_anchor").true_count
            if first:
                waiting.append(batch.slice(0, first))
            for k in range(first, len(batch) if waiting else 0, ANCHORS_TOGETHER):
                held = held or parts(waiting)
                part = batch.slice(k, ANCHORS_TOGETHER)
                if found := list(search(held, parts([part]), part, primes)):
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], FOUND)

    return dealt.mapInArrow(run, ", ".join(f"{n} long" for n in FOUND))


def _first(found: DataFrame, group: list[str], count: int, rank: str) -> DataFrame:
    """The ``count`` highest scores of each group, equal ones by their id."""
    order = Window.partitionBy(*group).orderBy(F.desc("score"), "other_id")
    return found.withColumn(rank, F.row_number().over(order)).where(F.col(rank) <= count)


def mine(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80,
         scale: int = 256) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score): hard negatives from ``rows(vec_id, embedding, label)``.

    Anchors are the rows for which ``is_anchor``, a condition on vec_id, holds.
    Their positives are the ``positives`` other rows of their label that score
    highest; a score is the inner product with the anchor, of components
    floor(scale * x). For each anchor and positive, the ``negatives`` highest
    scores among rows of other labels count that are no higher than the
    positive's and at least ``least_percent`` of it. Equal scores go by the
    smaller id. vec_id is a whole number.

    Rows without a label take no part, nor do those that have no vector of
    finite numbers; shorter vectors count as if zeros followed. Of rows with one
    id only one counts. Anchors without positives, positives without negatives
    and empty tables give no rows. Every anchor meets every row, so the work
    grows with the product of both.
    """
    usable = stored(whole_numbers(rows.where("label is not null"), scale).select("vec_id", F.xxhash64("label").alias("code"), "vector"),
                    "labelled-vectors")
    squares = F.aggregate("vector", F.lit(0).cast("long"), lambda total, x: total + x.cast("long") * x)
    n, width, largest = usable.select(F.count("*"), F.max(F.size("vector")), F.max(squares)).first()
    used = next((k for k in range(1, len(PRIMES)) if np.prod(PRIMES[:k], dtype=object) > 4 * (largest or 0)), len(PRIMES))
    tiles, primes = -(-n // ROWS_TOGETHER) or 1, PRIMES[:used]

    anchors = usable.where(is_anchor)
    pairs = "array<struct<id: bigint, score: bigint>>"
    best = _met(usable, anchors.withColumn("positives", F.lit(None).cast(pairs)), tiles, width or 0, primes,
                partial(_positives, count=positives))
    chosen = _first(best, ["anchor_id"], positives, "place").groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct(F.col("other_id").alias("id"), "score")).alias("positives"))
    chosen = stored(anchors.join(chosen, "vec_id"), "anchors-with-positives")
    found = _met(usable, chosen, tiles, width or 0, primes, partial(_negatives, count=negatives, least_percent=least_percent))
    return _first(found, ["anchor_id", "positive_id"], negatives, "rank").select(
        "anchor_id", "positive_id", "rank", F.col("other_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
