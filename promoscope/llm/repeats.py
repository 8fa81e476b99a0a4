"""Removal of long byte strings that occur more than once in a corpus.

Every window of ``size`` bytes is assigned to an anchor inside it, chosen by its
content alone: the least of its hashed k-grams. Equal windows therefore have
equal anchors, and a stretch of windows with one anchor is a *piece*. Only pieces
whose anchor occurs again can hold a repeated window. Pieces that recur whole
need no further look; the others are laid end to end in bounded blocks, whose
suffix arrays put equal windows side by side. If an anchor has too many different
pieces for one block, these are cut again at further anchors, chosen by other
hashes, until the groups are small enough.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promoscope.llm.storage import stored
from promoscope.llm.tokens import FACTOR, Texts, in_parts, mixed

GRAM = 48
#: Low bits of an ordering key that hold a place; a text may have up to this many bytes.
PLACE_BITS = 30
#: Different pieces of one anchor that are compared in one block; those of a larger group are cut again.
PIECES_TOGETHER = 1000
#: Anchors that a window has each time pieces are cut again. Windows that differ in one place mostly have another one.
MORE_ANCHORS = 4
#: Times that pieces are cut again. Only strings that repeat themselves are still alike then, and these have few different windows.
CUTS = 6
BLOCK_BYTES = 1 << 18
#: Stands between pieces; it occurs in no UTF-8 text.
BREAK = b"\xff"


def _pieces(texts: Texts, size: int, cuts: int = 0) -> tuple[np.ndarray, ...]:
    """(text, first, last, anchor, piece): each run of windows that share an anchor,
    by the starts of its first and last window in the text, with hashes of the
    anchor and of the run's bytes. After ``cuts`` earlier ones, runs share several new anchors."""
    n = len(texts.data)
    grams_in_window = size - GRAM + 1
    if n < size:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    at = np.arange(n - GRAM + 1)
    grams = texts.hashes(at, at + GRAM)
    starts = np.arange(n - size + 1)
    of = texts.of(starts)
    whole = starts + size <= texts.offsets[of + 1]
    starts, of = starts[whole], of[whole]
    if not len(starts):
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    changes, anchor = of[1:] != of[:-1], np.zeros(len(starts), np.uint64)
    for k in range(MORE_ANCHORS if cuts else 1):
        salt = np.uint64(cuts * MORE_ANCHORS + k)
        places = _least(mixed(grams + salt * np.uint64(FACTOR)) if cuts else grams, grams_in_window)[starts]
        changes |= places[1:] != places[:-1]
        anchor = mixed(anchor + grams[places]) if cuts else grams[places]
    new = np.flatnonzero(np.concatenate(([True], changes)))
    first, last, of = starts[new], starts[np.concatenate((new[1:], [len(starts)])) - 1], of[new]
    return (of, first - texts.offsets[of], last - texts.offsets[of], anchor[new].view(np.int64),
            texts.hashes(first, last + size).view(np.int64))


def _least(keys: np.ndarray, width: int) -> np.ndarray:
    """For every stretch of ``width`` keys, the place of the least one."""
    low = np.uint64((1 << PLACE_BITS) - 1)
    least, span = keys & ~low | np.arange(len(keys), dtype=np.uint64), 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    rest = width - span
    return (np.minimum(least[:len(least) - rest], least[rest:]) & low).astype(np.int64)


def suffix_array(text: bytes, depth: int) -> np.ndarray:
    """Starts of all suffixes in the order of their first ``depth`` bytes.

    Only the suffixes that are smaller than their successors are sorted by
    comparison. The rest follow from one scan over the buckets of first bytes:
    whatever precedes a suffix already in place comes next in its own bucket.
    """
    data = np.frombuffer(text, np.uint8)
    n = len(data)
    changes = np.flatnonzero(np.concatenate((data[1:] != data[:-1], [True])))
    until = changes[np.searchsorted(changes, np.arange(n))]  # last place of the run of equal bytes
    smaller = np.zeros(n, bool)
    inner = until + 1 < n
    smaller[inner] = data[until[inner] + 1] > data[inner]
    by_order = np.array(sorted(np.flatnonzero(smaller).tolist(), key=lambda i: text[i:i + depth]), np.int64)
    sorted_in = np.split(by_order, np.searchsorted(data[by_order], np.arange(1, 256)))
    arrivals: list[list[np.ndarray]] = [[] for _ in range(256)]
    arrivals[data[-1]].append(np.array([n - 1]))  # precedes the empty suffix
    out = []
    for byte in range(256):
        level = np.concatenate(arrivals[byte]) if arrivals[byte] else np.zeros(0, np.int64)
        bucket = []
        while len(level):
            bucket.append(level)
            before = level[level > 0] - 1
            level = before[data[before] == byte]
        bucket = np.concatenate([*bucket, sorted_in[byte]])
        out.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[data[before] > byte]
        before = before[np.argsort(data[before], kind="stable")]
        bytes_there, cuts = np.unique(data[before], return_index=True)
        for value, part in zip(bytes_there.tolist(), np.split(before, cuts[1:])):
            arrivals[value].append(part)
    return np.concatenate(out)


def _equal_neighbours(text: bytes, order: np.ndarray, size: int) -> np.ndarray:
    """Indices k at which the suffixes order[k] and order[k + 1] share their first ``size`` bytes."""
    data = np.frombuffer(text + bytes(size + 8), np.uint8)
    alive = np.arange(len(order) - 1)
    for k in range(min(16, size)):  # most neighbours differ early; the others are then compared by eights
        alive = alive[data[order[alive] + k] == data[order[alive + 1] + k]]
    words = np.ndarray(len(data) - 7, np.uint64, data.tobytes(), strides=(1,))
    for k in [*range(16, size - 7, 8), max(0, size - 8)]:
        alive = alive[words[order[alive] + k] == words[order[alive + 1] + k]]
    return alive


def _compare(block: list[tuple], size: int) -> list[tuple]:
    """Rows (anchor, piece, first, last, window) for one block of (anchor, piece, split, bytes).

    A row without ``window`` is a run of repeated windows. For anchors that are
    spread over several blocks in the end, each different window gives a row with its hash.
    """
    text = BREAK.join(p[3] for p in block) + BREAK
    order = suffix_array(text, size)
    begins = np.cumsum([0, *(len(p[3]) + 1 for p in block)])
    repeated, later = np.zeros(len(text) + 1, bool), np.zeros(len(text), bool)
    same = _equal_neighbours(text, order, size)
    repeated[order[same]] = repeated[order[same + 1]] = True
    later[order[same + 1]] = True
    rows = []
    for (anchor, piece, split, data), begin in zip(block, begins):
        own = repeated[begin:begin + len(data) - size + 1].astype(np.int8)
        edges = np.flatnonzero(np.diff(np.concatenate(([0], own, [0]))))
        rows += [(anchor, piece, a, b - 1, None) for a, b in edges.reshape(-1, 2).tolist()]
        if split:
            rows += [(anchor, piece, k, k, hashlib.blake2b(data[k:k + size], digest_size=16).digest())
                     for k in range(len(own)) if not later[begin + k]]
    return rows


def repeated_windows(docs: DataFrame, size: int = 400, cuts: int = 0) -> DataFrame:
    """(doc_id, text_hash, first, last): the starts of all windows of ``size`` bytes in
    ``docs(doc_id, text)`` that start anywhere else too, as runs from first to last.

    ``cuts`` tells how often the texts have been cut at anchors before."""
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for texts in Texts.blocks(batch.column(1)):
                of, first, last, anchor, piece = _pieces(texts, size, cuts)
                rows = pa.array(of + row)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(rows), batch.column(2).take(rows), *map(pa.array, (first, last, anchor, piece))],
                    ["doc_id", "text_hash", "first", "last", "anchor", "piece"])
                row += texts.count

    located = stored(keyed.mapInArrow(
        locate, f"doc_id {kind}, text_hash long, first long, last long, anchor long, piece long"), "text-pieces")
    kinds = located.groupBy("anchor", "piece").agg(
        F.count("*").alias("times"), F.min(F.struct("doc_id", "text_hash", "first", "last")).alias("sample"))
    anchors = (kinds.groupBy(F.col("anchor").alias("on")).agg(F.count("*").alias("kinds"), F.sum("times").alias("all"))
               .where("all > 1"))
    kinds = stored(kinds.join(anchors, F.col("anchor") == F.col("on")).drop("on", "all"), "text-piece-kinds")
    whole = kinds.where("times > 1").select(
        "anchor", "piece", F.lit(0).cast("long").alias("start"), (F.col("sample.last") - F.col("sample.first")).alias("stop"))

    # the bytes of one sample of each piece that has to be compared
    wanted = (kinds.where("kinds > 1").select("sample.*", "anchor", "piece", "kinds")
              .groupBy(F.col("doc_id").alias("w_doc"), F.col("text_hash").alias("w_hash"))
              .agg(F.collect_list(F.struct("first", "last", "anchor", "piece", "kinds")).alias("wanted")))
    same_row = F.col("doc_id").eqNullSafe(F.col("w_doc")) & (F.col("text_hash") == F.col("w_hash"))
    data = F.col("text").cast("binary")
    cut = (keyed.join(wanted, same_row).select("text", F.explode("wanted").alias("w"))
           .select("w.anchor", "w.piece", "w.kinds",
                   F.substring(data, (F.col("w.first") + 1).cast("int"), (F.col("w.last") - F.col("w.first") + size).cast("int")).alias("data"))
           .dropDuplicates(["anchor", "piece"]))
    if cuts < CUTS and not kinds.where(F.col("kinds") > PIECES_TOGETHER).isEmpty():
        cut = stored(cut, "text-pieces-to-compare")
        again = repeated_windows(cut.where(F.col("kinds") > PIECES_TOGETHER).select(
            F.struct("anchor", "piece").alias("doc_id"), F.col("data").alias("text")), size, cuts + 1)
        whole = whole.union(again.select("doc_id.anchor", "doc_id.piece", "first", "last"))
        cut = cut.where(F.col("kinds") <= PIECES_TOGETHER)
    part = F.pmod("piece", F.ceil(F.col("kinds") / PIECES_TOGETHER))
    grouped = cut.withColumn("part", part).repartition("anchor", "part").sortWithinPartitions("anchor", "part")

    found = stored(grouped.mapInArrow(
        _comparison(size, PIECES_TOGETHER), "anchor long, piece long, start long, stop long, window binary"), "text-piece-runs")
    elsewhere = found.where("window is not null").groupBy("window").agg(F.count("*").alias("n")).where("n > 1").select("window")
    runs = whole.union(found.where("window is null").drop("window")).union(
        found.join(elsewhere, "window", "left_semi").select("anchor", "piece", "start", "stop"))
    return located.join(runs, ["anchor", "piece"]).select(
        "doc_id", "text_hash", (F.col("first") + F.col("start")).alias("first"), (F.col("first") + F.col("stop")).alias("last"))


def _comparison(size: int, together: int):
    """The task that compares pieces, which arrive in order of anchor and part."""
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
        block, held, group = [], 0, None
        for batch in batches:
            columns = (batch.column(batch.schema.get_field_index(c)).to_pylist() for c in ("anchor", "part", "piece", "kinds", "data"))
            for anchor, part, piece, kinds, data in zip(*columns):
                if held > BLOCK_BYTES and (anchor, part) != group:
                    yield block
                    block, held = [], 0
                group = anchor, part
                block.append((anchor, piece, kinds > together, data))
                held += len(data)
        if block:
            yield block

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["anchor", "piece", "start", "stop", "window"]
        for block in blocks(batches):
            if rows := _compare(block, size):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.binary() if n == "window" else pa.int64()) for n, c in zip(names, zip(*rows))], names)

    return run


def remove_repeats(docs: DataFrame, size: int = 400) -> DataFrame:
    """(doc_id, kept, n_bytes, n_removed, n_spans) of every row of ``docs(doc_id, text)``.

    Each byte is removed that lies in a string of ``size`` bytes which also starts
    anywhere else in the corpus, the same text included; texts are compared as
    they came in, and no string crosses from one text to the next. ``kept`` has
    the remaining bytes (removal can split a character, so it is binary) and
    ``n_spans`` counts the removed runs. NULL counts as an empty text; repeated
    rows are copies of each other and lose all that is long enough; other columns
    are ignored.
    """
    spans = (repeated_windows(docs, size).groupBy(F.col("doc_id").alias("s_doc"), F.col("text_hash").alias("s_hash"))
             .agg(F.collect_list("first").alias("firsts"), F.collect_list("last").alias("lasts")))
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    joined = keyed.join(spans, F.col("doc_id").eqNullSafe(F.col("s_doc")) & (F.col("text_hash") == F.col("s_hash")), "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            texts = batch.column(1).cast(pa.binary()).to_pylist()
            results = [_cut(t or b"", batch.column(2)[i].values, batch.column(3)[i].values, size) for i, t in enumerate(texts)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([r[0] for r in results], pa.binary()),
                 *(pa.array([r[k] for r in results], pa.int64()) for k in (1, 2, 3))],
                ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return joined.select("doc_id", "text", "firsts", "lasts").mapInArrow(
        cut, f"doc_id {kind}, kept binary, n_bytes long, n_removed long, n_spans long")


def _cut(text: bytes, firsts: pa.Array | None, lasts: pa.Array | None, size: int) -> tuple[bytes, int, int, int]:
    if firsts is None:
        return text, len(text), 0, 0
    depth = np.zeros(len(text) + 1, np.int64)
    np.add.at(depth, firsts.to_numpy(zero_copy_only=False), 1)
    np.add.at(depth, lasts.to_numpy(zero_copy_only=False) + size, -1)
    gone = np.cumsum(depth)[:-1] > 0
    kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
    return kept, len(text), len(text) - len(kept), int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
