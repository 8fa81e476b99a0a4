"""Compression of vectors to one byte per part, by a codebook for each part.

The nearest entry of a codebook is found by Orchard search: every entry has a
list of the others, nearest first. A search walks the list of the best entry so
far, goes on to the list of any entry that is nearer, never measures an entry
twice, and stops at the first one that is more than twice as far from the best
entry as the vector is: by the triangle inequality none behind it can be nearer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promoscope.llm.storage import stored
from promoscope.llm.vectors import matrix, whole_numbers


@dataclass(frozen=True)
class Codebooks:
    """``entries[part, entry]`` are whole-number vectors, as long as a part of the coded ones."""

    entries: np.ndarray

    @cached_property
    def neighbours(self) -> tuple[np.ndarray, np.ndarray]:
        """For each entry of each part, the others from near to far and their squared distances; the list ends with an endless one."""
        apart = ((self.entries[:, :, None] - self.entries[:, None]) ** 2).sum(3)
        apart[:, np.arange(apart.shape[1]), np.arange(apart.shape[1])] = np.iinfo(np.int64).max
        order = np.argsort(apart, axis=2, kind="stable")
        return order, np.take_along_axis(apart, order, 2)

    def nearest(self, part: int, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The entry nearest to each point, the first of equally near ones, and its squared distance."""
        entries, (order, apart) = self.entries[part], (of[part] for of in self.neighbours)
        best, step = np.zeros(len(points), np.int64), np.zeros(len(points), np.int64)
        distance = ((points - entries[0]) ** 2).sum(1)
        measured = np.zeros((len(points), len(entries)), bool)
        measured[:, 0] = True
        live = np.arange(len(points))
        while True:
            live = live[apart[best[live], step[live]] <= 4 * distance[live]]
            if not len(live):
                return best, distance
            there = order[best[live], step[live]]
            step[live] += 1
            new = ~measured[live, there]
            at, there = live[new], there[new]
            measured[at, there] = True
            found = ((points[at] - entries[there]) ** 2).sum(1)
            nearer = (found < distance[at]) | (found == distance[at]) & (there < best[at])
            at = at[nearer]
            best[at], distance[at], step[at] = there[nearer], found[nearer], 0

    def codes(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The entry of each part of each vector, and the squared distances to them."""
        found = [self.nearest(k, points) for k, points in enumerate(self.parts(vectors))]
        return np.stack([f[0] for f in found], 1), np.stack([f[1] for f in found], 1)

    def parts(self, vectors: np.ndarray) -> np.ndarray:
        """The vectors' parts, by part, vector and place within the part."""
        return vectors.reshape(len(vectors), len(self.entries), self.entries.shape[2]).transpose(1, 0, 2)


def learn(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> Codebooks:
    """Fit codebooks to ``vectors(vec_id, vector)``, which hold whole numbers.

    Each part has ``entries`` entries, 256 at most. They start as the parts of
    the vectors with the smallest ids; each round moves them to the mean, rounded
    down, of the parts nearest to them. Entries that are nearest to none stay.
    Vectors shorter than the longest count as if zeros followed, and so does one
    whose length is no multiple of ``parts``. Fewer vectors than entries give
    smaller codebooks; without vectors they are empty.
    """
    if not 0 < entries <= 256:
        raise ValueError("a part is coded in one byte, so it can have 1 to 256 entries")
    width = -(-(vectors.agg(F.max(F.size("vector"))).first()[0] or 0) // parts) * parts
    first = vectors.orderBy("vec_id").limit(entries).select("vector").toArrow()
    if not first.num_rows:
        return Codebooks(np.zeros((parts, 0, 0), np.int64))
    books = Codebooks(matrix(first.column(0).combine_chunks(), width).reshape(first.num_rows, parts, width // parts).transpose(1, 0, 2))
    for _ in range(rounds):
        books = _moved(vectors, books)
    return books


def _moved(vectors: DataFrame, books: Codebooks) -> Codebooks:
    """The codebooks with each entry at the mean of its parts."""
    shape = books.entries.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((shape[0], shape[1], shape[2] + 1), np.int64)  # the last column counts
        for batch in batches:
            rows = matrix(batch.column(0), shape[0] * shape[2])
            codes = books.codes(rows)[0]
            for k, points in enumerate(books.parts(rows)):
                np.add.at(sums[k], codes[:, k], np.concatenate((points, np.ones((len(points), 1), np.int64)), 1))
        places = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(sums.ravel()[places])], ["place", "total"])

    totals = vectors.select("vector").mapInArrow(add_up, "place long, total long").groupBy("place").agg(F.sum("total").alias("total")).toPandas()
    sums = np.zeros(shape[0] * shape[1] * (shape[2] + 1), np.int64)
    sums[totals["place"]] = totals["total"]
    sums = sums.reshape(shape[0], shape[1], shape[2] + 1)
    count = sums[:, :, -1:]
    return Codebooks(np.where(count > 0, sums[:, :, :-1] // np.maximum(count, 1), books.entries))


def encode(vectors: DataFrame, books: Codebooks) -> DataFrame:
    """``vectors(..., vector)`` with ``code``, a byte for each part, and ``error``, the squared distance to what the code stands for.

    Other columns stay; empty codebooks give no rows.
    """
    parts, entries, size = books.entries.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, distances = books.codes(matrix(batch.column(batch.schema.get_field_index("vector")), parts * size))
            data = pa.FixedSizeBinaryArray.from_buffers(pa.binary(parts), len(codes), [None, pa.py_buffer(codes.astype(np.uint8).tobytes())])
            yield pa.RecordBatch.from_arrays([*batch.columns, data.cast(pa.binary()), pa.array(distances.sum(1))], [*batch.schema.names, "code", "error"])

    usable = vectors if entries else vectors.limit(0)
    return usable.mapInArrow(run, f"{_columns(vectors)}, code binary, error long")


def decode(codes: DataFrame, books: Codebooks) -> DataFrame:
    """``codes(..., code)`` with ``vector``, what the code stands for. A NULL code gives a NULL vector."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = batch.column(batch.schema.get_field_index("code")).to_pylist()
            vectors = [c and np.concatenate([books.entries[k, e] for k, e in enumerate(c)]) for c in codes]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(vectors, pa.list_(pa.int64()))], [*batch.schema.names, "vector"])

    return codes.mapInArrow(run, f"{_columns(codes)}, vector array<long>")


def _columns(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)


def compress(rows: DataFrame, scale: int = 4096) -> tuple[DataFrame, Codebooks]:
    """Codes of ``rows(vec_id, embedding, label)``, as (vec_id, label, code, error), and the codebooks learned from them.

    Components count as floor(scale * x). Rows without an id or a vector of
    finite numbers are left out; of rows with one id only one counts.
    """
    vectors = stored(whole_numbers(rows, scale), "whole-vectors")
    books = learn(vectors)
    return encode(vectors, books).drop("vector"), books
