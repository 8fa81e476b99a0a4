"""Language identification with one Bloom filter per language, stored bit-sliced.

The filters of all languages share their slots: slot ``i`` holds one bit for
each language, so ANDing the slots of an n-gram gives at once the set of
languages that contain it. A text's language is the one that contains the
largest share of its n-grams, after the share that a filter of that fullness
reports by chance has been taken off.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promoscope.llm.tokens import in_parts

#: What a text without letters gets.
UNDETERMINED = "und"
LETTERS = regex.compile(r"\p{L}+")
GRAM = 4
PROBES = 3
#: Characters looked up at a time; bounds a task's memory on very long texts.
CHARS_AT_ONCE = 1 << 18


@dataclass(frozen=True)
class LanguageFilters:
    """``languages`` in order of their bits; ``slots[i, w]`` has bits 64w to 64w+63 of slot i."""

    languages: list[str]
    slots: np.ndarray

    def chance(self) -> np.ndarray:
        """For each language, how often its filter reports an n-gram that it lacks."""
        return np.array([np.mean(self.slots[:, k // 64] >> np.uint64(k % 64) & np.uint64(1))
                         for k in range(len(self.languages))]) ** PROBES

    def shares(self, text: str | None) -> np.ndarray | None:
        """Share of the text's n-grams that each language contains, from 0 to 1; None without letters."""
        found, total = np.zeros(len(self.languages)), 0
        for grams in _grams(text):
            probes = _slots(grams, len(self.slots))
            total += len(grams)
            for w in range(self.slots.shape[1]):
                column = self.slots[:, w]
                masks = column[probes[0]]
                for p in probes[1:]:
                    masks = masks & column[p]
                for k in range(64 * w, min(64 * w + 64, len(found))):
                    found[k] += np.count_nonzero(masks & np.uint64(1 << k % 64))
        if not total:
            return None
        chance = self.chance_share
        return np.clip((found / total - chance) / np.maximum(1 - chance, 1e-9), 0, 1)

    def __post_init__(self) -> None:
        object.__setattr__(self, "chance_share", self.chance())

    def identify(self, text: str | None) -> tuple[str, float]:
        """(language, score); of languages with equal scores the first in alphabetical order."""
        shares = self.shares(text)
        if shares is None or not len(shares):
            return UNDETERMINED, 0.0
        best = int(np.argmax(shares))
        return self.languages[best], float(shares[best])


def _grams(text: str | None) -> Iterator[np.ndarray]:
    """Hashes of the n-grams of the text's lower-case words, each with a space around it."""
    words = " ".join(LETTERS.findall((text or "").lower()))
    if not words:
        return
    line = np.frombuffer(f"  {words} ".encode("utf-32-le"), np.uint32).astype(np.uint64)
    for k in range(0, len(line) - GRAM + 1, CHARS_AT_ONCE):
        part = line[k:k + CHARS_AT_ONCE + GRAM - 1]
        grams = part[: len(part) - GRAM + 1].copy()
        for i in range(1, GRAM):
            grams = grams * np.uint64(0x9E3779B97F4A7C15) + part[i:len(part) - GRAM + 1 + i]
        grams ^= grams >> np.uint64(31)
        yield grams * np.uint64(0xBF58476D1CE4E5B9)


def _slots(grams: np.ndarray, size: int) -> list[np.ndarray]:
    """The slots of each n-gram; ``size`` is a power of two up to 2**20."""
    return [(grams >> np.uint64(4 + 20 * i) & np.uint64(size - 1)).astype(np.int64) for i in range(PROBES)]


def learn(labelled: DataFrame, docs_per_language: int = 2000, slots: int = 1 << 18) -> LanguageFilters:
    """Fit the filters on ``labelled(text, lang)``.

    Of each language about ``docs_per_language`` whole texts are taken, chosen by
    a hash of the text. A language contains an n-gram if it uses it at least a
    fifth as often as the language that uses it most, so stray foreign words and
    wrong labels leave no mark. NULL texts and labels are passed over; without
    any labelled text the filters know no language.
    """
    if slots & slots - 1 or slots > 1 << 20:
        raise ValueError("slots must be a power of two up to 2**20")
    labelled = labelled.select("text", "lang").where("text is not null and lang is not null")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(counts)
    if not languages:
        return LanguageFilters([], np.zeros((slots, 1), np.uint64))
    rate = F.create_map(*[x for lang, n in counts.items() for x in (F.lit(lang), F.lit(docs_per_language / n))])
    chosen = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < rate[F.col("lang")] * 1_000_000)
    number = {lang: k for k, lang in enumerate(languages)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                for grams in _grams(text):
                    values, times = np.unique(grams, return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(values.view(np.int64)), pa.array(np.full(len(values), number[lang], np.int32)),
                         pa.array(times.astype(np.int64))], ["gram", "k", "n"])

    uses = chosen.mapInArrow(count, "gram bigint, k int, n bigint").groupBy("k", "gram").agg(F.sum("n").alias("n"))
    # one row a language
    uses = uses.join(F.broadcast(uses.groupBy("k").agg(F.sum("n").alias("all"))), "k").withColumn("rate", F.col("n") / F.col("all"))
    contained = uses.withColumn("most", F.max("rate").over(Window.partitionBy("gram"))).where("rate >= 0.2 * most")
    gram = F.col("gram")
    slot = F.explode(F.array(*[F.shiftrightunsigned(gram, 4 + 20 * i).bitwiseAND(F.lit(slots - 1).cast("long"))
                               for i in range(PROBES)]))
    filled = (contained.select(slot.alias("slot"), (F.col("k") / 64).cast("int").alias("word"),
                               F.expr("shiftleft(1L, k % 64)").alias("bit"))
              .groupBy("slot", "word").agg(F.bit_or("bit").alias("bits")).toArrow())
    table = np.zeros((slots, (len(languages) + 63) // 64), np.uint64)
    slot, word, bits = (column.to_numpy() for column in filled.columns)
    table[slot, word] = bits.view(np.uint64)
    return LanguageFilters(languages, table)


def identify(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """(doc_id, lang_pred, score) of every row of ``docs(doc_id, text)``.

    NULL texts and texts without a letter get 'und' and 0; so does every text if
    the filters know no language. Repeated rows come back as often as they went
    in and other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            found = [filters.identify(t) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([x[0] for x in found], pa.string()),
                                              pa.array([x[1] for x in found], pa.float64())],
                                             ["doc_id", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, lang_pred string, score double")


def keep_identified(docs: DataFrame, filters: LanguageFilters, min_score: float = 0.5) -> DataFrame:
    """The rows of ``docs`` in a known language: those whose text has letters and
    whose language contains at least ``min_score`` of its n-grams. All columns
    are kept."""
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            found = (filters.identify(t) for t in batch.column(at).to_pylist())
            yield batch.filter(pa.array([lang != UNDETERMINED and score >= min_score for lang, score in found], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
