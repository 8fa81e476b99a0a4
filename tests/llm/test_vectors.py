"""Operators on embedding vectors against brute force over made-up rows."""

import collections
import hashlib
import math
import random

import numpy as np
from pyspark.sql import functions as F

from promoscope.llm import hard_negatives, queries, vector_codes

ROWS = "vec_id long, embedding array<float>, label int, code string, vector string"


def made_up_rows(n=400, size=16):
    rng = random.Random(5)
    vectors = [[rng.gauss(0, 0.3) for _ in range(size)] for _ in range(40)]
    rows = [(i, vectors[rng.randrange(40)] if i % 3 else [rng.gauss(0, 0.3) for _ in range(size)], i % 4) for i in range(n)]  # many equal vectors
    odd = [(n, None, 1), (n + 1, [float("nan")] * size, 1), (n + 2, [float("inf")] * size, 2), (n + 3, [None] * size, 2),
           (n + 4, vectors[0], None), (None, vectors[0], 1), (n + 5, vectors[1][:5], 3), (n + 6, [], 3), (n + 7, [1e30] * size, 0)]
    return [(*r, "clashing", "column") for r in [*rows, *odd, *rows[:3]]]


def kept(rows, scale, largest=(1 << 23) - 1):
    """Usable rows as {id: (label, whole numbers)}."""
    return {i: (label, [max(-largest, min(largest, math.floor(float(np.float32(x)) * scale))) for x in v])
            for i, v, label, *_ in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}


def plain_negatives(rows):
    rows = {i: r for i, r in kept(rows, 256).items() if r[0] is not None}
    for anchor in (i for i in rows if i % 20 == 0):
        label, vector = rows[anchor]
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i) for i, (_, v) in rows.items() if i != anchor)
        for positive, p in [(-s, i) for s, i in scored if rows[i][0] == label][:5]:
            near = [(-s, i) for s, i in scored if rows[i][0] != label and 80 * positive <= -100 * s <= 100 * positive]
            yield from ((anchor, p, k, i, positive, s) for k, (s, i) in enumerate(near[:5], 1))


def test_hard_negatives(spark, monkeypatch):
    rows = made_up_rows()
    df = spark.createDataFrame(rows, ROWS)
    expected = sorted(plain_negatives(rows))
    assert len(expected) > 100
    for together in (1 << 14, 90):  # in one task, and dealt to several
        monkeypatch.setattr(hard_negatives, "ROWS_TOGETHER", together)
        assert sorted(map(tuple, hard_negatives.mine(df, F.col("vec_id") % 20 == 0).collect())) == expected
    assert hard_negatives.mine(df.limit(0), F.col("vec_id") % 20 == 0).isEmpty()


def test_products_by_residues_are_exact():
    rng = np.random.default_rng(1)
    for size, bits in ((7, 8), (200, 12), (1000, 22)):
        a, b = rng.integers(-1 << bits, 1 << bits, (2, 30, size))
        got = hard_negatives.products(*(hard_negatives.residues(v, hard_negatives.PRIMES) for v in (a, b)), hard_negatives.PRIMES)
        assert (got == a @ b.T).all()


def plain_codes(rows, parts=8, entries=16, rounds=6):
    rows = {i: v for i, (_, v) in sorted(kept(rows, 4096).items())}
    width = -(-max(map(len, rows.values())) // parts) * parts
    cut = {i: np.array(v + [0] * (width - len(v)), dtype=object).reshape(parts, -1) for i, v in rows.items()}
    books = [[v[k] for v in list(cut.values())[:entries]] for k in range(parts)]
    for turn in range(rounds + 1):
        near = {i: [min((((v[k] - e) ** 2).sum(), j) for j, e in enumerate(books[k])) for k in range(parts)] for i, v in cut.items()}
        if turn < rounds:
            for k in range(parts):
                for j in range(len(books[k])):
                    if own := [cut[i][k] for i, c in near.items() if c[k][1] == j]:
                        books[k][j] = np.array([sum(x) // len(own) for x in zip(*own)], dtype=object)
    return {i: (bytes(j for _, j in c), sum(d for d, _ in c)) for i, c in near.items()}, np.array(books, dtype=object)


def test_codes_and_codebooks(spark):
    for rows in (made_up_rows(), made_up_rows()[:5], [(1, [0.5] * 3, 1, "", "")]):
        codes, books = vector_codes.compress(spark.createDataFrame(rows, ROWS))
        expected, plain_books = plain_codes(rows)
        got = codes.collect()
        assert {r.vec_id: (bytes(r.code), r.error) for r in got} == expected and len(got) == len(expected)
        assert (books.entries == plain_books).all()
        for r in vector_codes.decode(codes, books).limit(5).collect():
            assert r.vector == [x for k, e in enumerate(r.code) for x in books.entries[k, e]]
    assert [(bytes(r.code), r.error) for r in vector_codes.compress(spark.createDataFrame([(1, [], 1, "", "")], ROWS))[0].collect()] == [(bytes(8), 0)]
    assert vector_codes.compress(spark.createDataFrame([], ROWS))[0].isEmpty()
    assert vector_codes.compress(spark.createDataFrame([(1, None, 1, "", "")], ROWS))[0].isEmpty()


def test_compressed_table(spark, data_root):
    folder = f"{data_root}/odd"
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding", "label").collect()]
    expected, books = plain_codes(rows)
    by_label = collections.Counter()
    for i, _, label in rows:
        by_label[label] += expected.get(i, (b"", 0))[1]
    checksum = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    got = queries.compressed_vectors(spark, folder).collect()
    assert {tuple(r) for r in got} == {(i, expected[i][0].hex(), expected[i][1], by_label[label], checksum) for i, _, label in rows if i in expected}
    assert len(got) == len(expected)
