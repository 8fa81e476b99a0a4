"""Documents that contain benchmark passages, word substitutions allowed for.

Two fixed masks each select five words out of six or seven in a row. Documents
and benchmark items that agree on the selected words at some place meet in a
join on the hash of those words, whatever stands at the ignored places; the
texts are then compared word by word around that place. Together the masks find
every stretch of 15 words in which at most 3 were replaced. Items of fewer than 12
words have masks of their own, which fit between any replaced words that are allowed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Places of the words that each mask selects.
MASKS = ((0, 1, 2, 3, 5), (0, 1, 4, 5, 6))
#: Masks for short items, with the least and the most words of these.
SHORT_MASKS = (((0, 1, 2), 3, 11), ((0, 1, 3, 4), 5, 5), ((0, 1), 2, 2), ((0,), 1, 1))
LONG = 12
#: Words in which an overlap is looked for, and the share of them that must agree.
STRETCH, SHARE = 15, 0.8
#: Benchmarks with at most this many seeds (24 bytes each) are sent to every executor.
BROADCAST_SEEDS = 1_000_000


def _word_hashes(text: Column) -> Column:
    """Hashes of the text's lower-case runs of letters and digits."""
    words = F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")
    return F.transform(words, lambda word: F.xxhash64(word))


def _seeds(table: DataFrame, masks: tuple[tuple[int, ...], ...], *keep: str) -> DataFrame:
    """(keep..., at, seed) for each place and mask of ``table(keep..., words)``.

    Too short rows give one NULL seed. The outer explode keeps Spark from also
    filtering on the array's size, for which it would hash every text again.
    """
    def under(mask: tuple[int, ...]) -> Column:
        return F.transform("places", lambda at: F.xxhash64(F.lit(sum(1 << o for o in mask)), *[F.get("words", at + o) for o in mask]))

    last = F.size("words") - min(mask[-1] + 1 for mask in masks)
    placed = table.select(*keep, "words", F.when(last >= 0, F.sequence(F.lit(0), last)).alias("places"))
    seeds = placed.select(*keep, F.size("places").alias("n"), F.concat(*map(under, masks)).alias("seeds"))
    return seeds.select(*keep, "n", F.posexplode_outer("seeds").alias("k", "seed")).select(*keep, (F.col("k") % F.col("n")).alias("at"), "seed")


def overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, at, equal_words) for every document of ``docs(doc_id, text)``
    that shares a passage with an item of ``benchmark(item_id, text)``.

    They share one if, laid side by side, 80 % of some 15 words in a row are
    equal, or of the whole item if it is shorter. ``at`` is the word of the
    document beside the item's first word (negative if the item begins before
    the document), ``equal_words`` the equal words of the best 15. A document
    and an item have one row, for their best place, the first if there are
    several. Words are compared without case and punctuation. NULL texts, NULL
    ids and items without words share nothing; repeated rows count once; other
    columns are ignored.
    """
    items = benchmark.where("item_id is not null").select("item_id", _word_hashes(F.col("text")).alias("words")).distinct()
    sized = items.withColumn("size", F.size("words"))
    sizes = [r["size"] for r in sized.where(F.col("size").between(1, LONG - 1)).select("size").distinct().collect()]
    # documents are only searched under the masks that some item needs
    short = [((mask,), F.col("size").between(least, most)) for mask, least, most in SHORT_MASKS
             if any(least <= size <= most for size in sizes)]
    searches = [(MASKS, F.col("size") >= LONG), *short]
    seeds = reduce(DataFrame.union, [_seeds(sized.where(fits), masks, "item_id", "size") for masks, fits in searches])
    seeds = seeds.withColumnRenamed("at", "item_at").distinct()
    if seeds.limit(BROADCAST_SEEDS + 1).count() <= BROADCAST_SEEDS:
        seeds, items = F.broadcast(seeds), F.broadcast(items)
    hashed = docs.where("doc_id is not null").select("doc_id", _word_hashes(F.col("text")).alias("words"))
    places = reduce(DataFrame.union, [_seeds(hashed, masks, "doc_id") for masks, _ in searches])
    hits = (places.join(seeds, "seed")
            .select("doc_id", F.struct("item_id", "size", (F.col("at") - F.col("item_at")).alias("shift")).alias("hit")).distinct()
            .groupBy(F.col("doc_id").alias("hit_doc")).agg(F.collect_list("hit").alias("hits")))
    beside = (docs.select("doc_id", "text").join(hits, F.col("doc_id") == F.col("hit_doc"))
              .select("doc_id", "hits", _word_hashes(F.col("text")).alias("text_words"))
              .select("doc_id", F.explode_outer(F.transform("hits", lambda hit: F.struct(
                  hit["item_id"].alias("item_id"), hit["shift"].alias("shift"), hit["size"].alias("size"),
                  F.slice("text_words", F.greatest(hit["shift"], F.lit(0)) + 1,
                          hit["size"] + F.least(hit["shift"], F.lit(0))).alias("part")))).alias("hit"))
              .select("doc_id", "hit.*").join(items, "item_id").where(F.size("words") == F.col("size")))
    skipped = F.greatest(-F.col("shift"), F.lit(0))
    equal = F.transform("part", lambda word, k: (word == F.get("words", k + skipped)).cast("int"))
    best = F.array_max(F.transform(
        F.sequence(F.lit(0), F.greatest(F.size("equal") - STRETCH, F.lit(0))),
        lambda k: F.aggregate(F.slice("equal", k + 1, STRETCH), F.lit(0), lambda a, b: a + b)))
    enough = F.ceil(SHARE * F.least(F.col("size"), F.lit(STRETCH)))
    return (beside.withColumn("equal", equal).withColumn("best", best)
            .groupBy("doc_id", "item_id", "size").agg(F.min(F.struct((-F.col("best")).alias("less"), "shift")).alias("found"))
            .where(-F.col("found.less") >= enough)
            .select("doc_id", "item_id", F.col("found.shift").alias("at"), (-F.col("found.less")).alias("equal_words")))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that share no passage with ``benchmark``, with all their
    columns. Rows without a doc_id stay."""
    found = overlaps(docs, benchmark).select(F.col("doc_id").alias("__found")).distinct()
    return docs.join(found, F.col("doc_id") == F.col("__found"), "left_anti")
