"""Operators on single texts against plain versions of the same definitions."""

import collections
import os
import re
import time
from pathlib import Path

import sentencepiece

from promoscope.llm import language_id, main_text, quality, subwords

# all texts here are made up for the tests
#: Two lines of letters that are often told apart badly by hashes: the places where bits of their number are odd or even in sum.
ALIKE = "\n".join("".join("ab"[(i.bit_count() + k) % 2] for i in range(8192)) for k in (0, 1))
ODD = [None, "", " \n ", ALIKE, "word", "a\tb\x0bc", "same line\nsame line\n\nsame line", "é" * 5000, "x " * 5000, "#*$%&|<>",
       "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen nineteen twenty"]


def rows(spark, texts, schema="doc_id long, text string, score string"):
    return spark.createDataFrame([(i, t, "clashing column") for i, t in enumerate(texts)], schema)


def plain_counts(text):
    text = text or ""
    words, seen, repeated = re.findall(r"[^\x20\x09-\x0D]+", text), set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeated += line in seen
            seen.add(line)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often = collections.Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
    failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
    return len(words), sum(map(len, words)), sum(map(text.count, "#*$%&|<>")), repeated, len(covered), failed


def test_quality_counts_and_verdict(spark):
    good = " ".join(f"river{i % 7} runs{i % 5} over{i % 11} stones" for i in range(40))
    junk = " ".join(f"@@{i % 13} ~~{i % 17}" for i in range(60))
    docs = rows(spark, [*ODD, *[good] * 5, *[junk] * 5, ODD[-1]])
    trusted = docs.where(docs.text == good)
    got = quality.judge(docs, quality.learn(docs, trusted)).collect()
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert len(got) == len(texts)
    for r in got:
        assert tuple(r)[1:7] + (r.base_failed,) == plain_counts(texts[r.doc_id])[:5] + (plain_counts(texts[r.doc_id])[5],) * 2
        if texts[r.doc_id] in (good, junk):
            assert r.kept == (texts[r.doc_id] != junk)
    assert quality.judge(docs.limit(0), quality.learn(docs.limit(0), trusted.limit(0))).collect() == []


def test_subwords_match_the_tokenizer_library(spark):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = [*ODD, "  two  spaces \r\n", "日本語 🎉 naïve", "aaaaaaaaaaaaaaaaaaaaaaa", "------====", "internationalisation's 12345678 (x²)."]
    got = {r.doc_id: r for r in subwords.encode(rows(spark, texts), model).collect()}
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    for i, text in enumerate(texts):
        assert got[i].piece_ids == library.encode(text or "") and got[i].exact and got[i].n_pieces == len(got[i].piece_ids)


def test_common_words_are_gathered_in_few_bytes(spark):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    words = [f"word{k}" for k in range(300)]
    found = subwords.common_words(rows(spark, [" ".join(words)] * 3), Path(model).read_bytes())
    assert 300 <= len(found) and found.nbytes < 60 * len(found)
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    ids = dict(zip(*(c.to_pylist() for c in found.columns)))
    assert all(ids[f"\u2581{word}"] == library.encode(word) for word in words[1:])


def test_long_pages_take_time_in_proportion():
    for page in ("<a " * 200_000, "<! " * 200_000, '<p class="' * 200_000, "<div>" * 50_000 + "</p>" * 50_000, "<div>" * 50_000 + "</div>" * 50_000):
        began = time.process_time()
        main_text.parse(page)
        assert time.process_time() - began < 10  # with its square, each would take minutes
    assert [t for _, t in main_text.parse("<a <p>Kept</p> 1 < 2 <b")[1]] == ["Kept", "1 < 2 <b"]


def test_stored_ids_become_texts_again(spark):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = [*ODD, "  two  spaces \r\n", "日本語 🎉 naïve", "word", "word"]
    encoded = subwords.encode(rows(spark, texts), model)
    assert {r.doc_id: r.text for r in subwords.decode(encoded, model).collect()} == {i: t or "" for i, t in enumerate(texts)}
    odd = spark.createDataFrame([(1, None), (2, []), (3, [1, 2]), (4, [3 + 0xC3])], "doc_id long, piece_ids array<int>")
    assert sorted((r.doc_id, r.text is None) for r in subwords.decode(odd, model).collect()) == [(1, True), (2, False), (3, False), (4, False)]
    assert subwords.decode(encoded.limit(0), model).isEmpty() and subwords.encode(rows(spark, []), model).isEmpty()


def test_language_of_texts_without_letters(spark):
    filters = language_id.learn(spark.createDataFrame([("some words of a language ½",  "en")], "text string, lang string"))
    got = language_id.identify(rows(spark, ["½", "Ⅷ ²", "12", None, "words"]), filters).orderBy("doc_id").collect()
    assert [r.lang_pred for r in got] == ["und"] * 4 + ["en"]


def test_language_of_held_out_texts(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    filters = language_id.learn(docs.where("doc_id % 3 <> 1"))
    held = docs.where("doc_id % 3 = 1 and lang is not null")
    found = language_id.identify(held, filters).join(held.select("doc_id", "lang"), "doc_id").collect()
    assert sum(r.lang_pred == r.lang for r in found) >= 0.97 * len(found)
    odd = rows(spark, [None, "", "123 !?", "Привет, как дела"])
    assert [tuple(r)[1:] for r in language_id.identify(odd, filters).orderBy("doc_id").collect()][:3] == [("und", 0.0)] * 3
    assert language_id.keep_identified(odd, filters).collect() == []
    unknown = language_id.learn(odd.selectExpr("text", "cast(null as string) as lang"))
    assert {r.lang_pred for r in language_id.identify(odd, unknown).collect()} == {"und"}


def test_main_text_of_unseen_pages(spark):
    page = """<!DOCTYPE html><html><head><title>No</title><script>var a = "<p>no</p>";</script></head><body>
      <header>Site name</header><nav><ul><li><a href=x>Menu entry</a></li></ul></nav>
      <article><h1>T&eacute;st &amp;  title</h1><p>A first paragraph with <a href=y>a link</a>
      in it.<p>Short.<div class="ad">Buy this.</div></article>
      <div class="comments"><p>I do not agree with anything that is written above, and here is why.</p></div>
      <form><p>Your mail</p></form><footer>&copy; Site</footer>"""
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", "<p>cut off <b"), (1, "u", page)],
                                  "page_id long, url string, html string")
    got = main_text.extract(pages, main_text.learn(main_text.labelled_pages(spark))).orderBy("page_id").collect()
    want = "Tést & title\nA first paragraph with a link in it.\nShort."
    assert [r.text for r in got] == [want, want, "", "", "cut off <b"] and [r.n_chars for r in got] == [len(r.text) for r in got]


def test_text_behind_unclosed_elements():
    body = "<article><p>Body text.</p></article>"
    for start in ("<svg/>", "<svg class='a' />", "<svg>", "<button>", "<select name=a>", "<noscript>", "<button title='>'>", "<template>", "<iframe>"):
        for end in ("", "<button>Buy</button><svg><text>No</text></svg><select><option>No</select><noscript>No</noscript>"):
            assert [text for _, text in main_text.parse(start + body + end)[1]] == ["Body text."], start
    nested = "<svg><title/><svg><text>No</text></svg><text>No</text></svg>"
    assert [text for _, text in main_text.parse(nested + body)[1]] == ["Body text."]
