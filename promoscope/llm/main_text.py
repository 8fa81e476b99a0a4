"""Main text of web pages, by a tree-structured graphical model.

A page's block elements form a tree. Each has one of three labels: ``main`` text,
``other`` text (menus, adverts, comments, ...), or ``frame``, an element that holds
both. How well a label suits an element depends on its tag, the words in its
class, id and role, its share of link text and the length of its text; parents
and children depend on each other. Messages passed up and down the tree give
each element's exact label probabilities.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promoscope.llm.tokens import in_parts

LABELS = ("main", "other", "frame")
#: Marks an element of a training page, and all inside it, as main or other.
LABEL = "data-label"
BLOCKS = frozenset(
    "html body main article section header footer nav aside div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table caption "
    "thead tbody tfoot tr td th figure figcaption form fieldset blockquote pre address details summary dialog menu".split())
#: Elements that end where the next one of their kind begins.
SIBLINGS = frozenset("li dt dd td th tr".split())
#: Elements whose content is no text of the page, if they are closed.
HIDDEN = frozenset("template noscript iframe svg select button".split())
HIDDEN_TAG = re.compile(
    rf"<(/?)({'|'.join(sorted(HIDDEN))})\b(?:(?:[^>\"']|\"[^\"]*\"|'[^']*')*>|[^>]*(?:>|\Z))", re.I)
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|textarea)\b.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^<>]*(?:>|(?=<))"
    rf"|<(?:{'|'.join(sorted(HIDDEN))})\b"
    # a tag that is never closed ends where the next one begins, so the search goes no further
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*+)(?:>|(?=<))", re.I | re.S)
ATTRIBUTE = re.compile(r"(class|id|role|data-label)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
WORD = re.compile(r"[a-z]+")


@dataclass
class Element:
    parent: int
    tag: str
    names: tuple[str, ...] = ()
    label: str | None = None
    chars: int = 0
    link_chars: int = 0

    def features(self) -> list[str]:
        linked = "none" if not self.chars else "mostly" if 2 * self.link_chars > self.chars else "little"
        return [f"tag {self.tag}", f"links {linked}", f"size {min(self.chars, 2000).bit_length() // 2}",
                *(f"name {n}" for n in self.names)]


def hidden_ends(page: str) -> dict[int, int]:
    """Where each hidden element ends, by where it starts; one that is never closed ends with its opening tag."""
    ends: dict[int, int] = {}
    opened: dict[str, list[int]] = {tag: [] for tag in HIDDEN}
    for m in HIDDEN_TAG.finditer(page):
        tag = m[2].lower()
        if not m[1]:
            ends[m.start()] = m.end()
            if tag != "svg" or not m[0].endswith("/>"):
                opened[tag].append(m.start())
        elif opened[tag]:
            ends[opened[tag].pop()] = m.end()
    return ends


def parse(page: str) -> tuple[list[Element], list[tuple[int, str]]]:
    """The page's block elements, parents first, and its texts in order with the element of each."""
    elements, stack = [Element(-1, "page")], [0]
    texts: list[tuple[int, str]] = []
    parts: list[str] = []
    links = at = 0
    opened: Counter[str] = Counter()  # the tags in ``stack``
    hidden = hidden_ends(page)

    def close_text() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            elements[stack[-1]].chars += len(text)
            texts.append((stack[-1], text))

    while m := MARKUP.search(page, at):
        if m.start() > at:
            parts.append(page[at:m.start()])
            if links:
                elements[stack[-1]].link_chars += m.start() - at
        at = hidden.get(m.start(), m.end())
        closing, tag = m[2], (m[3] or "").lower()
        if tag == "a":
            links = 0 if closing else 1
        elif tag == "br":
            parts.append(" ")
        elif tag in BLOCKS:
            close_text()
            links = 0
            if closing:
                while opened[tag]:
                    last = elements[stack.pop()].tag
                    opened[last] -= 1
                    if last == tag:
                        break
                continue
            if elements[stack[-1]].tag == "p" or tag in SIBLINGS and elements[stack[-1]].tag == tag:
                opened[elements[stack.pop()].tag] -= 1
            found = {a[1].lower(): a[2] or a[3] or a[4] or "" for a in ATTRIBUTE.finditer(m[4])} if m[4] else {}
            names = tuple(sorted({w for k, v in found.items() if k != LABEL for w in WORD.findall(v.lower())}))
            elements.append(Element(stack[-1], tag, names, found.get(LABEL)))
            stack.append(len(elements) - 1)
            opened[tag] += 1
    parts.append(page[at:])
    close_text()
    return elements, texts


@dataclass(frozen=True)
class PageModel:
    """``fits[feature]`` and ``children[parent label]`` have a value for each label."""

    fits: dict[str, tuple[float, ...]]
    children: tuple[tuple[float, ...], ...]
    known: dict[tuple[str, ...], tuple[float, ...]] = field(default_factory=dict)

    def _fit(self, element: Element) -> tuple[float, ...]:
        features = tuple(element.features())
        if features not in self.known:
            if len(self.known) > 100_000:
                self.known.clear()
            rows = [self.fits[f] for f in features if f in self.fits]
            self.known[features] = tuple(math.prod(r[k] for r in rows) for k in range(3))
        return self.known[features]

    def main_chances(self, elements: list[Element]) -> list[float]:
        """For each element, the probability that its text is main text."""
        n, child = len(elements), self.children
        belief = [self._fit(e) for e in elements]
        up: list[tuple[float, ...]] = [(1.0, 1.0, 1.0)] * n
        for i in range(n - 1, 0, -1):
            a, b, c = belief[i]
            message = [r[0] * a + r[1] * b + r[2] * c for r in child]
            total = sum(message)
            up[i] = x, y, z = message[0] / total, message[1] / total, message[2] / total
            a, b, c = belief[elements[i].parent]
            total = a * x + b * y + c * z
            belief[elements[i].parent] = a * x / total, b * y / total, c * z / total
        belief[0] = (0.0, 0.0, 1.0)  # the page as a whole holds both
        chances = [0.0] * n
        for i in range(1, n):
            rest = [p / u for p, u in zip(belief[elements[i].parent], up[i])]
            values = [belief[i][k] * sum(rest[j] * child[j][k] for j in range(3)) for k in range(3)]
            total = sum(values)
            belief[i] = tuple(v / total for v in values)
            chances[i] = belief[i][0]
        return chances

    def main_text(self, page: str | None) -> str:
        """The main text, one line for each block."""
        elements, texts = parse(page or "")
        if not texts:
            return ""
        chances = self.main_chances(elements)
        return "\n".join(text for at, text in texts if chances[at] >= 0.5)


def labelled_pages(spark: SparkSession) -> DataFrame:
    """(html): the labelled pages that come with the library."""
    pages = Path(__file__).with_name("labelled_pages.html").read_text("utf-8").split("<!doctype html>")[1:]
    return spark.createDataFrame([(p,) for p in pages], "html string")


def learn(labelled: DataFrame) -> PageModel:
    """Fit the model on ``labelled(html)``.

    In these pages the attribute ``data-label`` marks elements as ``main`` or
    ``other``, with all inside them unless it says otherwise; the rest are frames.
    What comes to the driver is a count for each feature and label.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter = Counter()
            for page in batch.column(0).to_pylist():
                elements, _ = parse(page or "")
                elements[0].label = "frame"
                for e in elements[1:]:
                    above = elements[e.parent].label
                    e.label = e.label if e.label in LABELS else above
                    counts.update((f, e.label) for f in e.features())
                    counts["below " + above, e.label] += 1
                    counts["", e.label] += 1
            yield pa.RecordBatch.from_pylist([{"feature": f, "label": k, "n": n} for (f, k), n in counts.items()],
                                             pa.schema([("feature", pa.string()), ("label", pa.string()), ("n", pa.int64())]))

    rows = (labelled.select("html").mapInArrow(count, "feature string, label string, n long")
            .groupBy("feature", "label").agg(F.sum("n").alias("n")).collect())
    counts = {(r["feature"], r["label"]): r["n"] for r in rows}
    totals = [counts.get(("", k), 0) + 1 for k in LABELS]
    fits = {f: tuple((counts.get((f, k), 0) + 0.03) / t for k, t in zip(LABELS, totals))
            for f in {f for f, _ in counts} if f and not f.startswith("below ")}
    below = [[counts.get((f"below {a}", b), 0) + 0.1 for b in LABELS] for a in LABELS]
    # a label's own frequency is in ``below``; ``fits`` are scaled so that they only compare labels
    scaled = {f: tuple(x / max(v) for x in v) for f, v in fits.items()}
    return PageModel(scaled, tuple(tuple(x / sum(row) for x in row) for row in below))


def extract(pages: DataFrame, model: PageModel) -> DataFrame:
    """(page_id, url, text, n_chars) of every row of ``pages(page_id, url, html)``.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined in page order by a line feed. Broken markup is
    read as far as it goes. A NULL or empty page has an empty text; repeated rows
    come back as often as they went in; other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            texts = [model.main_text(p) for p in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()),
                                              pa.array(list(map(len, texts)), pa.int64())], ["page_id", "url", "text", "n_chars"])

    kinds = {f.name: f.dataType.simpleString() for f in pages.schema}
    return pages.select("page_id", "url", "html").mapInArrow(
        run, f"page_id {kinds['page_id']}, url {kinds['url']}, text string, n_chars long")
