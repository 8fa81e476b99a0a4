"""Operators that compare documents with each other, against brute force."""

import collections
import itertools
import random
import re

from pyspark.sql import functions as F

from promoscope.llm import decontamination, line_dedup, repeats, secret_scan, url_filters

DOCS = "doc_id long, text string, source string, n_chars long"


def table(spark, texts, sources=None):
    return spark.createDataFrame([(i, t, sources[i] if sources else "s", len(t or "")) for i, t in enumerate(texts)], DOCS)


def plain_removal(texts, size):
    data = [(t or "").encode() for t in texts]
    often = collections.Counter(b[i:i + size] for b in data for i in range(len(b) - size + 1))
    for b in data:
        gone = {i + k for i in range(len(b) - size + 1) if often[b[i:i + size]] > 1 for k in range(size)}
        spans = sum(i - 1 not in gone for i in gone)
        yield bytes(c for i, c in enumerate(b) if i not in gone), len(b), len(gone), spans


def made_up_texts():
    rng = random.Random(2)
    new = lambda n: "".join(rng.choice("abcdé \n") for _ in range(n))
    passage = new(700)
    texts = [None, "", "x" * 1500, "ab" * 900, new(5000), passage, passage, passage[100:600] + new(50)]
    for _ in range(12):
        edited = passage[:rng.randrange(700)] + "!" + passage[rng.randrange(300):]
        texts.append(new(rng.randrange(300)) + edited + new(rng.randrange(300)))
    return texts


def test_repeated_strings(spark, monkeypatch):
    texts = made_up_texts()
    for together, cuts in ((1000, 6), (3, 6), (3, 0)):  # in one block, cut again, and spread over several blocks
        monkeypatch.setattr(repeats, "PIECES_TOGETHER", together)
        monkeypatch.setattr(repeats, "CUTS", cuts)
        got = repeats.remove_repeats(table(spark, texts), 400).orderBy("doc_id").collect()
        assert [(bytes(r.kept), *tuple(r)[2:]) for r in got] == list(plain_removal(texts, 400))
    assert repeats.remove_repeats(table(spark, []), 400).collect() == []


def test_suffix_array_sorts_all_suffixes():
    rng = random.Random(4)
    for text in (b"a", b"aaaa", b"banana", bytes(rng.choice(b"ab") for _ in range(2000)) + b"\xff"):
        assert repeats.suffix_array(text, len(text)).tolist() == sorted(range(len(text)), key=lambda i: text[i:])


def test_benchmark_passages_with_substitutions(spark):
    rng = random.Random(6)
    words = [f"w{i}" for i in range(500)]
    items = [[rng.choice(words) for _ in range(n)] for n in (40, 15, 8, 3)]
    filler = lambda: [rng.choice(words) for _ in range(60)]
    changed = list(items[0])
    for i in range(2, 40, 5):  # one word in five replaced
        changed[i] = "other"
    texts = [" ".join(filler() + items[0] + filler()), " ".join(changed).upper(), ", ".join(items[1]), " ".join(items[2] + filler()),
             " ".join(filler()), None, "", " ".join(items[0][:7] + filler()), " ".join(items[3])]
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)] + [(1, " ".join(items[1])), (9, None)],
                                      "item_id long, text string")
    got = decontamination.overlaps(table(spark, texts), benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r["at"]) for r in got) == [(0, 0, 60), (1, 0, 0), (2, 1, 0), (3, 2, 0), (8, 3, 0)]
    kept = decontamination.remove_contaminated(table(spark, texts), benchmark)
    assert sorted(r.doc_id for r in kept.collect()) == [4, 5, 6, 7] and kept.columns == table(spark, texts).columns


def test_short_benchmark_items_with_all_allowed_substitutions(spark):
    texts, items, want = [], [], set()
    for size in range(1, 15):
        item = [f"w{size}x{k}" for k in range(size)]
        items.append((size, " ".join(item)))
        allowed = size // 5
        for replaced in itertools.combinations(range(size), allowed):
            want.add((len(texts), size, 1))
            texts.append(" ".join(["before", *("other" if k in replaced else w for k, w in enumerate(item)), "after"]))
        texts.append(" ".join("other" if k <= allowed else w for k, w in enumerate(item)))  # one too many
    got = decontamination.overlaps(table(spark, texts), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id, r["at"]) for r in got} == want


def test_boilerplate_lines_stay_once(spark):
    line, local = "All rights reserved by everyone.", "This line is only on two of the sites."
    texts = [f"text {i}\n {line}\n{local if i % 3 == 0 else 'other words of number ' + str(i)}" for i in range(9)] + [None, "", line]
    sources = [f"site{i % 6}" for i in range(12)]
    got = line_dedup.remove_boilerplate(table(spark, texts, sources), min_sites=5).orderBy("doc_id").collect()
    want = [texts[0]] + [t.replace(f"\n {line}", "") for t in texts[1:9]] + [None, "", ""]
    assert [r.text for r in got] == want
    assert [r.lines_removed for r in got] == [0, *[1] * 8, 0, 0, 1]


def test_rules_count_while_they_are_listed(spark):
    entries = spark.createDataFrame([
        ("bad.example", "2025-01-10", True), ("bad.example", "2025-01-10", True), ("bad.example", "2025-02-01", False),
        ("ok.example/ads", "2025-01-01", True), (None, "2025-01-01", True)], "rule string, day string, listed boolean")
    seen = [("http://www.BAD.example/x", "2025-01-09", None), ("http://www.bad.example/x", "2025-01-10", "bad.example"),
            ("http://www.bad.example/x", "2025-02-01", None), ("https://ok.example/ads/1?q", "2025-03-01", "ok.example/ads"),
            ("https://ok.example/adsense", "2025-03-01", None), (None, "2025-03-01", None), ("http://notbad.example", "2025-01-15", None)]
    got = url_filters.evaluate(spark.createDataFrame(seen, "url string, fetched_at string, blocked_by string"), entries).collect()
    assert sorted(map(str, ((r.url, r.fetched_at, r.blocked_by) for r in got))) == sorted(map(str, seen))
    assert all(r.blocked == (r.blocked_by is not None) for r in got)


def test_secrets_among_look_alikes(spark):
    rng = random.Random(8)
    draw = lambda kinds, n: "".join(rng.choice(kinds) for _ in range(n))
    texts, secrets = [None, ""], set()
    for i in range(120):  # keys and order numbers are made up
        key = draw("0123456789abcdef", 32)
        secrets.add(key)
        texts += [f"the api key {key} opens the door", f"your order {draw('0123456789', 16)} is on its way"]
    docs = table(spark, texts).withColumnRenamed("source", "path")
    words = secret_scan.dictionary(docs)
    found = secret_scan.candidates(docs)
    labelled = found.where("doc_id % 4 < 2").withColumn("is_secret", found.before == "key")
    got = secret_scan.scan(docs, words, secret_scan.learn(labelled, words)).collect()
    assert len(got) >= 238 and all(r.is_secret == (r.candidate in secrets) for r in got)


def test_findings_without_labelled_secrets(spark):
    docs = spark.createDataFrame([(1, "see 2024-01-02-0003 and 2024-01-02-0004", None), (2, None, "p")], "doc_id long, text string, path string")
    words, unlabelled = secret_scan.dictionary(docs), secret_scan.candidates(docs).withColumn("is_secret", F.lit(False))
    for labelled in (unlabelled, unlabelled.limit(0)):
        got = secret_scan.scan(docs, words, secret_scan.learn(labelled, words)).collect()
        assert sorted(tuple(r)[:3] + (r.score, r.is_secret) for r in got) == [(1, "", 5, 0.0, False), (1, "", 25, 0.0, False)]
    none = docs.limit(0)
    assert secret_scan.scan(none, words, secret_scan.learn(secret_scan.candidates(none).withColumn("is_secret", F.lit(True)), words)).isEmpty()


def test_places_in_a_long_text(spark):
    found = [f"made-up-{i:06}" for i in range(20_000)]  # over many runs of places
    rows = secret_scan.candidates(spark.createDataFrame([(1, " é ".join(found), "p")], "doc_id long, text string, path string")).collect()
    assert [(r["at"], r.candidate) for r in rows] == [(1 + 17 * i, c) for i, c in enumerate(found)]
    assert {r.before for r in rows} == {"", "é"} == {r.after for r in rows}


def test_secrets_without_digits(spark):
    rng = random.Random(9)
    words = ["international", "Understanding", "responsibility", "well-established", "RESPONSIBILITY"]
    keys = ["AKIA" + "".join(rng.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZ") for _ in range(16)) for _ in range(60)]  # made up
    texts = [f"the access key {key} and an {words[i % 5]} matter" for i, key in enumerate(keys)]
    docs = table(spark, texts).withColumnRenamed("source", "path")
    known = secret_scan.dictionary(docs)
    found = secret_scan.candidates(docs)
    labelled = found.where("doc_id % 2 = 0").withColumn("is_secret", found.before == "key")
    got = secret_scan.scan(docs, known, secret_scan.learn(labelled, known)).collect()
    assert len(got) == 120 and all(r.is_secret == (r.candidate in keys) for r in got)


def test_every_place_of_a_candidate(spark):
    key = "0123456789abcdef"  # made up
    texts = [f"{key} 🎉 first\npassword: {key}", f"é{key}é.{key}-{key}", "x" * 50 + f"1 {key}", "no key", None, ""]
    got = secret_scan.candidates(table(spark, texts).withColumnRenamed("source", "path")).collect()
    want = [(i, m.start() + 1, m[0]) for i, t in enumerate(texts) for m in re.finditer(r"[\w/+-]{12,}", t or "", re.A)]
    assert sorted((r.doc_id, r["at"], r.candidate) for r in got) == want
    assert [(r.before, r.after) for r in sorted(got)[:2]] == [("", "first"), ("password", "")]
