"""Encoding of texts into SentencePiece ids, and back.

A word's lattice has an edge for each substring that is a piece. For byte-pair
models the best path is not the one with the highest sum of scores: the right
path is the one on which no two neighbours would have been merged across their
boundary before they were whole. At every place at most one such path arrives,
so a fold over the edges finds it.
"""

from __future__ import annotations

import re
from array import array
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promoscope.llm.storage import stored
from promoscope.llm.tokens import in_parts

#: Stands for a space inside pieces.
SPACE = "▁"
LETTER = "[^\\W_²]"
MARK = f"(?:[^\\w{SPACE}\\n]|[_²])"
#: Stretches of text that are encoded alone, the finer ones first: merges never
#: cross from one to the next if no piece matches the pattern beside them.
UNITS = (
    (re.compile(f"{SPACE}*{MARK}*{LETTER}+|{SPACE}*{MARK}+|{SPACE}+|\n"), re.compile(f"{LETTER}{MARK}|[^{SPACE}]{SPACE}|\n")),
    (re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+"), re.compile(f"[^{SPACE}]{SPACE}")),
    (re.compile(r"(?s).+"), re.compile(r"(?!)")),
)
#: Words that are encoded once for all texts and sent to every worker, about 200 bytes each there.
COMMON_WORDS = 200_000
#: Longer words (runs of letters without a break) are always encoded where they stand.
LATTICE_CHARS = 64
#: Tasks that encode the common words; each makes up to 100 substrings a word.
WORD_PARTS = 24
#: Different words that a task counts before it passes them on.
WORDS_COUNTED = 500_000
#: Encoded words that a worker remembers.
WORDS_REMEMBERED = 300_000
#: Pairs of neighbouring pieces whose check is remembered.
PAIRS_REMEMBERED = 300_000
NEVER = 1 << 60


class Pieces:
    """The piece table of a byte-pair model with byte fallback."""

    def __init__(self, model: bytes):
        """Read the table from the content of a SentencePiece model file."""
        model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.ids: dict[str, int] = {}
        self.byte_ids = [0] * 256
        #: What each id stands for.
        self.data: list[bytes] = []
        #: The order in which pieces are merged.
        self.rank: dict[str, int] = {}
        for k in range(model.get_piece_size()):
            piece = model.id_to_piece(k)
            if model.is_byte(k):
                byte = int(piece[3:5], 16)
                self.byte_ids[byte] = k
                self.data.append(bytes([byte]))
            elif model.is_control(k) or model.is_unknown(k):
                self.data.append(b"")
            else:
                self.ids[piece], self.rank[piece] = k, round(-model.get_score(k))
                self.data.append(piece.replace(SPACE, " ").encode())
        #: For each piece that merges lead to, what stood at its left and right end
        #: while it was merged, each with the rank of the merge that ended it.
        self.ends: dict[str, tuple[list[tuple[str, int]], list[tuple[str, int]]]] = {}
        for piece in sorted(self.rank, key=len):
            self._add_ends(piece)
        #: The pieces that merges lead to; they are called by their number here.
        self.parts = list(self.ends)
        number = {piece: k for k, piece in enumerate(self.parts)}
        #: The number of every end of such a piece, or -1 if it is none itself.
        self.tails = {piece[k:]: number.get(piece[k:], -1) for piece in self.parts for k in range(len(piece))}
        self.unit = next(unit for unit, crossing in UNITS if not any(map(crossing.search, self.rank)))
        #: The ids of words met lately, four bytes each.
        self.words: dict[str, bytes] = {}
        #: Whether two parts can be neighbours, by both their numbers in one.
        self.boundaries: dict[int, bool] = {}

    def _add_ends(self, piece: str) -> None:
        """Find the two halves whose merge makes ``piece``, if there are any; shorter pieces are known."""
        if len(piece) == 1:
            self.ends[piece] = [(piece, NEVER)], [(piece, NEVER)]
            return
        rank = self.rank[piece]
        for k in range(1, len(piece)):
            left, right = piece[:k], piece[k:]
            if left in self.ends and right in self.ends and self._apart(left, right, rank):
                self.ends[piece] = tuple(
                    [(piece, NEVER), (half, rank), *self.ends[half][side][1:]] for side, half in enumerate((left, right)))
                return

    def _apart(self, left: str, right: str, before: int = NEVER) -> bool:
        """Whether no merge of a rank under ``before`` crosses from ``left`` to ``right``.

        Of equal merges the one further left comes first.
        """
        for a, a_until in self.ends[left][1]:
            for b, b_until in self.ends[right][0]:
                merge = self.rank.get(a + b, NEVER)
                if merge < a_until and merge < before and merge <= b_until:
                    return False
        return True

    def encode_word(self, word: str) -> tuple[int, ...]:
        """Ids of one stretch of text; characters without a piece become bytes."""
        tails, boundaries, parts = self.tails, self.boundaries, self.parts
        last = [-1]  # the part that ends at each place; -1 for a character without a piece
        for end in range(1, len(word) + 1):
            found = tails.get(word[end - 1], -1)
            for start in range(end - 1, -1, -1):
                part = tails.get(word[start:end])
                if part is None:
                    break
                if part >= 0:
                    before = last[start]
                    if before >= 0:
                        pair = before << 32 | part
                        fits = boundaries.get(pair)
                        if fits is None:
                            fits = boundaries[pair] = self._apart(parts[before], parts[part])
                        if not fits:
                            continue
                    found = part
                    break
            last.append(found)
        path, end = [], len(word)
        while end:
            part = last[end]
            if part >= 0:
                path.append(self.ids[parts[part]])
                end -= len(parts[part])
            else:
                end -= 1
                path.extend(self.byte_ids[b] for b in reversed(word[end].encode()))
        return tuple(reversed(path))

    def units(self, text: str) -> list[str]:
        """The stretches of a text that are encoded alone; a space is put before it and every space counts."""
        return self.unit.findall((" " + text).replace(" ", SPACE)) if text else []

    def count_units(self, texts: Iterable[str], most: int) -> Iterator[Counter[str]]:
        """How often each unit occurs in ``texts``, passed on after about ``most`` different words.

        Words up to the next space are counted first, so that only different ones are cut into units."""
        word = max(self.unit, UNITS[1][0], key=[unit for unit, _ in UNITS].index)
        words: Counter[str] = Counter()
        for text in chain(texts, [None]):
            if text:
                words.update(word.findall((" " + text).replace(" ", SPACE)))
            if text is None or len(words) > most:
                units: Counter[str] = Counter()
                for found, n in words.items():
                    for unit in self.unit.findall(found):
                        units[unit] += n
                yield units
                words.clear()

    def encode(self, text: str, common: dict[str, bytes]) -> np.ndarray:
        """Ids of a text; those of ``common`` words are known."""
        if len(self.words) > WORDS_REMEMBERED:
            self.words.clear()
        if len(self.boundaries) > PAIRS_REMEMBERED:
            self.boundaries.clear()
        units = self.units(text)
        for unit in set(units).difference(self.words):
            self.words[unit] = common.get(unit) or array("i", self.encode_word(unit)).tobytes()
        return np.frombuffer(b"".join(map(self.words.__getitem__, units)), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of some ids, without the space that encoding put before it."""
        return b"".join(map(self.data.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]


@lru_cache(maxsize=1)
def _table_in_use(model: bytes) -> Pieces:
    """The table of this Python worker, whose next task finds the words of the last one."""
    return Pieces(model)


def piece_table(spark: SparkSession, pieces: Pieces) -> DataFrame:
    """(piece, id, rank, lefts, rights) of every piece; the model's size bounds it.

    ``lefts`` and ``rights`` are its ends as merges made them, each as its length
    times 2**20 plus the rank of the merge that ended it; NULL if no merges make it."""
    def packed(ends: list[tuple[str, int]]) -> list[int]:
        return [len(text) << 20 | min(until, (1 << 20) - 1) for text, until in ends]

    rows = [(piece, k, pieces.rank[piece], *([packed(side) for side in pieces.ends[piece]] if piece in pieces.ends else (None, None)))
            for piece, k in pieces.ids.items()]
    return spark.createDataFrame(rows, "piece string, id int, rank int, lefts array<int>, rights array<int>")


#: Edges in the order of their stop, the longest first: the first that no merge crosses is the last
#: step of the best path to that place. ``done`` holds one step for each place so far.
FOLD = """aggregate(edges, cast(array() as array<struct<start:int,stop:int,ids:array<int>,rights:array<int>>>), (done, e) ->
  if(size(done) = e.stop - 1 and (e.start = e.stop - 1 or e.lefts is not null and (e.start = 0 or not coalesce(
       exists(done[e.start - 1].rights, a -> exists(e.lefts, b ->
         ranks[(e.start - shiftright(a, 20)) * 128 + e.start + shiftright(b, 20)] < (a & 1048575)
         and ranks[(e.start - shiftright(a, 20)) * 128 + e.start + shiftright(b, 20)] <= (b & 1048575))), false))),
     concat(done, array(struct(e.start, e.stop, e.ids, e.rights))), done))"""
#: The steps that lead to the word's end, found from behind.
WAY_BACK = """aggregate(reverse(steps), struct(size(steps) as at, cast(array() as array<int>) as ids), (way, step) ->
  if(step.stop = way.at, struct(step.start as at, concat(step.ids, way.ids) as ids), way), way -> way.ids)"""


def encode_words(words: DataFrame, pieces: Pieces) -> DataFrame:
    """(word, ids) of distinct ``words(word)`` of at most LATTICE_CHARS characters.

    All substrings that are pieces become edges of the word's lattice, in which a
    fold finds the path that ``Pieces.encode_word`` finds too. Characters without a
    piece become bytes."""
    longest = max(map(len, pieces.ids))
    of_bytes = f"transform(sequence(1, octet_length(piece)), i -> array({','.join(map(str, pieces.byte_ids))})" \
               "[cast(conv(hex(substring(encode(piece, 'utf-8'), i, 1)), 16, 10) as int)])"
    parts = words.select("word", F.explode(F.expr("sequence(0, length(word) - 1)")).alias("start")) \
        .select("word", "start", F.explode(F.expr(f"sequence(1, least({longest}, length(word) - start))")).alias("size")) \
        .withColumn("piece", F.expr("substring(word, start + 1, size)"))
    edges = parts.join(F.broadcast(piece_table(words.sparkSession, pieces)), "piece", "left").where("id is not null or size = 1") \
        .select("word", F.expr(f"struct(start + size as stop, start, if(id is null, {of_bytes}, array(id)) as ids, rank, lefts, rights)").alias("edge"))
    ranks = "map_from_entries(transform(filter(edges, e -> e.rank is not null), e -> struct(e.start * 128 + e.stop, e.rank)))"
    return edges.groupBy("word").agg(F.array_sort(F.collect_list("edge")).alias("edges")).withColumn("ranks", F.expr(ranks)) \
        .select("word", F.expr(FOLD).alias("steps")).select("word", F.expr(WAY_BACK).alias("ids"))


def common_words(docs: DataFrame, model: bytes) -> pa.Table:
    """(word, ids) of the words that ``docs(doc_id, text)`` hold most often, COMMON_WORDS at most.

    All words are counted. Words that occur about equally often are taken together or not at all.
    The driver gathers them as Arrow columns, a few bytes a word."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = (text or "" for batch in in_parts(batches) for text in batch.column(1).to_pylist())
        for found in _table_in_use(model).count_units(texts, WORDS_COUNTED):
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])

    counts = docs.select("doc_id", "text").mapInArrow(count, "word string, n long").where(F.length("word") <= LATTICE_CHARS) \
        .groupBy("word").agg(F.sum("n").alias("n")).where("n > 1").withColumn("often", F.floor(8 * F.log2("n")))
    counts = stored(counts, "word-counts")
    least, total = None, 0
    for often, n in sorted(counts.groupBy("often").count().collect(), reverse=True):  # 500 rows at most
        total += n
        if total > COMMON_WORDS:
            break
        least = often
    if least is None:
        return pa.table({"word": pa.array([], pa.string()), "ids": pa.array([], pa.list_(pa.int32()))})
    words = counts.where(F.col("often") >= least).select("word").repartition(WORD_PARTS, "word")
    return encode_words(words, Pieces(model)).toArrow()  # the driver keeps no table


def _by_word(table: pa.Table) -> dict[str, bytes]:
    """The words of ``common_words`` with their ids, each id as four bytes."""
    found: dict[str, bytes] = {}
    for batch in table.to_batches():
        ids = batch.column(1)
        ends = (4 * np.cumsum(ids.value_lengths().to_numpy(zero_copy_only=False))).tolist()
        data = ids.flatten().to_numpy(zero_copy_only=False).astype(np.int32).tobytes()
        found.update(zip(batch.column(0).to_pylist(), map(data.__getitem__, map(slice, [0, *ends[:-1]], ends))))
    return found


def encode(docs: DataFrame, model_file: str) -> DataFrame:
    """(doc_id, piece_ids, n_pieces, exact) of every row of ``docs(doc_id, text)``.

    ``piece_ids`` are those of the byte-pair SentencePiece model in
    ``model_file``, which only the driver reads. ``exact`` tells whether decoding
    them gives back the text; it does unless the text holds the character U+2581,
    which stands for a space. NULL and empty texts have no ids and are exact;
    repeated rows come back as often as they went in; other columns are ignored.

    Common words are encoded once for all texts, rare ones where they stand.
    """
    model = Path(model_file).read_bytes()
    common = docs.sparkSession.sparkContext.broadcast(common_words(docs, model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, known = _table_in_use(model), _by_word(common.value)
        for batch in in_parts(batches):
            texts = [t or "" for t in batch.column(1).to_pylist()]
            ids = [pieces.encode(t, known) for t in texts]
            sizes = np.fromiter(map(len, ids), np.int32, len(ids))
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)),
                                             pa.array(np.concatenate([*ids, np.zeros(0, np.int32)])))
            exact = [pieces.decode(i) == t for i, t in zip(ids, texts)]
            yield pa.RecordBatch.from_arrays([batch.column(0), lists, pa.array(sizes), pa.array(exact, pa.bool_())],
                                             ["doc_id", "piece_ids", "n_pieces", "exact"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, piece_ids array<int>, n_pieces int, exact boolean")


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """(doc_id, text) of every row of ``encoded(doc_id, piece_ids)``, with the model that ``encode`` used.

    Ids of control pieces stand for nothing, and bytes that are no UTF-8 text
    become U+FFFD. NULL ids give a NULL text; other columns are ignored."""
    model = Path(model_file).read_bytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _table_in_use(model)
        for batch in in_parts(batches):
            texts = [None if ids is None else pieces.decode(np.array(ids, np.int64)) for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["doc_id", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "piece_ids").mapInArrow(run, f"doc_id {kind}, text string")
