"""SimHash groups against a plain implementation of the same definition."""

import itertools
import random

import pytest
import xxhash

from promoscope.llm import components, simhash

SCHEMA = "doc_id long, text string, fingerprint string"


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\v\f\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def plain_groups(rows):
    """Smallest id reachable over links of at most 3 bits, by repeated search."""
    prints = [plain_fingerprint(t) for _, t, _ in rows]
    group = list(range(len(rows)))
    for i, j in itertools.combinations(range(len(rows)), 2):
        if bin(prints[i] ^ prints[j]).count("1") <= 3 and group[i] != group[j]:
            old, new = group[j], group[i]
            group = [new if g == old else g for g in group]
    least = {g: min(r[0] for r, x in zip(rows, group) if x == g) for g in set(group)}
    return sorted((r[0], f"{p:016x}", least[g]) for r, p, g in zip(rows, prints, group))


def made_up_documents():
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)] + ["É", "ABC", "x y"]
    texts = [None, "", " \n\t", "one", "One", "two words", "a a a a a a a a"]
    for _ in range(25):
        base = [rng.choice(words) for _ in range(rng.randrange(3, 400))]
        texts.append(" ".join(base))
        for _ in range(4):
            copy = list(base)
            copy[rng.randrange(len(copy))] = "edited"
            texts.append("\n".join(copy))
    texts.append(" ".join(rng.choice(words) for _ in range(100_000)))
    return [(i, t, "clashing column") for i, t in enumerate(texts, start=3)]


def test_groups_match_plain_search(spark):
    rows = made_up_documents()
    rows.append(rows[-2])
    got = simhash.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, got)) == plain_groups(rows)


@pytest.mark.parametrize("bits", [1, 3, 5])
def test_close_pairs_lose_no_link(spark, bits):
    rng = random.Random(bits)
    values = [rng.getrandbits(64) for _ in range(60)] + [0, (1 << 64) - 1]
    for v in list(values):
        for _ in range(4):
            for b in rng.sample(range(64), rng.randrange(1, 7)):
                v ^= 1 << b
            values.append(v)
    signed = sorted({v - (1 << 64) if v >> 63 else v for v in values})
    got = simhash.close_pairs(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), bits).collect()
    want = [(a, b) for a, b in itertools.combinations(signed, 2) if bin((a ^ b) & (1 << 64) - 1).count("1") <= bits]
    assert sorted(map(tuple, got)) == want


def test_empty_table_and_one_of_each(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []
    rows = [(4, "the same text here", "a"), (2, "The same text here", "b"), (9, "something else entirely", None)]
    kept = simhash.keep_one_of_each(spark.createDataFrame(rows, SCHEMA))
    assert sorted(map(tuple, kept.collect())) == [rows[1], rows[2]]


def test_no_table_of_fingerprints_is_broadcast(spark, capsys):
    rows = [(1, "one text", ""), (2, "One text", ""), (3, "something else entirely", "")]
    simhash.near_duplicates(spark.createDataFrame(rows, SCHEMA)).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_components_of_a_chain_a_star_and_a_loop(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(1000, 1200)]
    links = chain + star + [(3, 3), (50, 51), (51, 52), (52, 50), (51, 50)]
    got = dict(map(tuple, components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {**{i: 100 for i in range(100, 161)}, **{i: 7 for i in (7, *range(1000, 1200))}, 50: 50, 51: 50, 52: 50}
