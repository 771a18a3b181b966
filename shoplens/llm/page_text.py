"""The main text of web pages, found by a linear-chain conditional random field.

A page is a chain of leaf blocks: the texts between the borders of its block elements. Whether a
block belongs to the article shows in the elements around it and in the text itself, and its
neighbours mostly share its fate. The model weighs the features of each block and each pair of
neighbouring labels, learns the weights from labelled pages, and labels a page's whole chain with
the likeliest sequence (Viterbi).
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.linear import sample_texts
from shoplens.llm.page_layouts import labelled_pages

# Elements that begin and end a block of text.
BLOCKS = frozenset("""address article aside blockquote body button caption center dd details dialog div
dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html label legend li main
menu nav ol option p pre search section select summary table tbody td tfoot th thead tr ul""".split())
# Elements without content, and elements whose content is not shown as text.
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
UNSEEN = frozenset("noscript template svg iframe object".split())
# These hold plain characters up to their end tag, none of them text of the page.
RAW = frozenset("script style title textarea".split())
# A whole tag; a ">" within quotes doesn't end it. Nothing here is tried twice.
_TAG = re.compile(r"""</?([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>""")
_CUT_TAG = re.compile(r"</?([a-zA-Z][^\s/>]*+)([^>]*+)>")
_ATTRIBUTE = re.compile(r"""(?<![\w-])(class|id|role|data-main)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_ANCESTORS = 24


@dataclass
class Block:
    """A leaf block: its text, features and label (false if the page has no labels)."""

    text: str
    features: list[str]
    main: bool = False


@dataclass
class _Element:
    """An open element, what its tag says, and whether it lies in labelled main text."""

    tag: str
    names: list[str]
    main: bool
    number: int


def _markup(html: str) -> Iterator[tuple[str, str, str]]:
    """The page as texts ("", text, ""), start tags (name, "", attributes) and end tags ("/", name, "").

    Comments, declarations and the content of ``RAW`` elements are left out, and so is anything
    behind a tag that never ends.
    """
    at, size = 0, len(html)
    while at < size:
        start = html.find("<", at)
        start = size if start < 0 else start
        if start > at:
            yield "", unescape(html[at:start]), ""
        if start == size:
            return
        tag = _TAG.match(html, start) or _CUT_TAG.match(html, start)
        if tag:
            name, at = tag[1].lower(), tag.end()
            if html[start + 1] == "/":
                yield "/", name, ""
                continue
            yield name, "", tag[2]
            if name in RAW:
                end = re.compile(f"</{name}", re.I).search(html, at)
                if not end:
                    return
                at = end.start()
            continue
        following = html[start + 1:start + 3]
        if html.startswith("<!--", start):
            end = html.find("-->", start + 4)
            at = end + 3 if end >= 0 else size
        elif following[:1] in ("!", "?", "/") or following[:1].isalpha():
            end = html.find(">", start)
            at = end + 1 if end >= 0 else size
        else:
            yield "", "<", ""
            at = start + 1


class _Page:
    """Collects a page's blocks from its markup."""

    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self.holders: list[int] = []  # For each block, the element around the one that holds it.
        self.open: list[_Element] = []
        self.count: Counter[str] = Counter()
        self.parts: list[str] = []
        self.linked = self.elements = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        self.parts.clear()
        if text:
            around = self.open[-_ANCESTORS:]
            holders = [e for e in reversed(around) if e.tag in BLOCKS]
            words, links = text.count(" ") + 1, self.linked / len(text)
            features = {name for element in around for name in element.names} | {
                f"in:{holders[0].tag if holders else ''}", f"words:{min(words, 60).bit_length()}",
                f"links:{0 if not links else 1 if links < 0.5 else 2}",
                f"end:{text[-1] in '.!?…”'}"}
            self.blocks.append(Block(text, sorted(features), bool(self.open) and self.open[-1].main))
            self.holders.append(holders[1].number if len(holders) > 1 else 0)
        self.linked = 0

    def start(self, tag: str, attributes: str) -> None:
        if tag in BLOCKS:
            self.end_block()
            # A paragraph ends where another block begins, a list item where the next one does.
            if self.count["p"]:
                self.end("p")
            lists = (e.tag for e in reversed(self.open[-_ANCESTORS:]) if e.tag in ("li", "ul", "ol"))
            if tag == "li" and next(lists, "") == "li":
                self.end("li")
        if tag in EMPTY:
            self.parts.append(" ")
            return
        names, main = [f"tag:{tag}"], bool(self.open) and self.open[-1].main
        for key, value in _ATTRIBUTE.findall(attributes):
            value = value.strip("\"'")
            if key.lower() == "data-main":
                main = value == "1"
            else:
                words = [word.lower() for word in _NAME.findall(value[:200])]
                names += [f"name:{word}" for word in words] + [f"starts:{word[:4]}" for word in words]
        self.elements += 1
        self.open.append(_Element(tag, names, main, self.elements))
        self.count[tag] += 1

    def end(self, tag: str) -> None:
        """Leave the innermost element with this tag, if there is one, and all within it."""
        if tag in BLOCKS:
            self.end_block()
        while self.count[tag]:
            last = self.open.pop().tag
            self.count[last] -= 1
            if last == tag:
                return

    def add(self, text: str) -> None:
        if not any(self.count[tag] for tag in UNSEEN):
            self.parts.append(text)
            if self.count["a"]:
                self.linked += len(text)


def page_blocks(html: str | None) -> list[Block]:
    """The leaf blocks of a page in order, without blank ones."""
    page = _Page()
    for tag, text, attributes in _markup(html or ""):
        if not tag:
            page.add(text)
        elif tag == "/":
            page.end(text)
        else:
            page.start(tag, attributes)
    page.end_block()
    sizes: Counter[int] = Counter()
    for holder, block in zip(page.holders, page.blocks):
        sizes[holder] += len(block.text)
    whole = sum(sizes.values())
    for holder, block in zip(page.holders, page.blocks):
        block.features.append(f"share:{int(5 * sizes[holder] / whole)}")
    return page.blocks


@dataclass
class PageModel:
    """Weights of features for main text, and of neighbouring labels (other, main)."""

    weights: dict[str, float]
    pairs: np.ndarray

    def labels(self, blocks: list[Block]) -> list[bool]:
        """The likeliest labels of a page's blocks."""
        (oo, om), (mo, mm) = self.pairs.tolist()
        other, main, back = 0.0, 0.0, []
        for i, block in enumerate(blocks):
            score = sum(self.weights.get(name, 0.0) for name in block.features)
            to_other, to_main = (main + mo > other + oo, main + mm > other + om) if i else (False, True)
            back.append((to_other, to_main))
            other, main = ((max(other + oo, main + mo), max(other + om, main + mm) + score)
                           if i else (0.0, score))
        now, found = main > other, []
        for way in reversed(back):
            found.append(now)
            now = way[now]
        return found[::-1]

    def text(self, html: str | None) -> str:
        blocks = page_blocks(html)
        return "\n".join(b.text for b, main in zip(blocks, self.labels(blocks)) if main)


def fit(pages: list[list[Block]], *, least: int = 3, l2: float = 1e-4, steps: int = 250) -> PageModel:
    """Learn from labelled pages by maximum likelihood; features seen less than ``least`` times go."""
    pages = sorted((page for page in pages if page), key=len, reverse=True)
    if not pages:
        return PageModel({}, np.zeros((2, 2)))
    seen = Counter(name for page in pages for block in page for name in block.features)
    known = {name: i for i, name in enumerate(sorted(n for n, c in seen.items() if c >= least))}
    # Cells in order of position in the page, then page: one position of all pages is one slice.
    cells = [page[i] for i in range(len(pages[0])) for page in pages if len(page) > i]
    slices = np.cumsum([0, *(sum(len(page) > i for page in pages) for i in range(len(pages[0])))])
    row, column = np.array([(i, known[name]) for i, block in enumerate(cells)
                            for name in block.features if name in known], dtype=int).reshape(-1, 2).T
    y = np.array([block.main for block in cells], dtype=int)
    given = np.zeros((2, 2))
    for start, middle, end in zip(slices, slices[1:], slices[2:]):
        np.add.at(given, (y[start:start + end - middle], y[middle:end]), 1)

    def gradient(w: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Expected less given counts of features and of label pairs."""
        score = np.zeros((len(cells), 2))
        score[:, 1] = np.bincount(row, w[column], len(cells))
        ahead, behind, expected = score.copy(), np.zeros_like(score), np.zeros((2, 2))
        for start, middle, end in zip(slices, slices[1:], slices[2:]):
            before = ahead[start:start + end - middle]
            ahead[middle:end] += np.logaddexp.reduce(before[:, :, None] + pairs, axis=1)
        for start, middle, end in reversed(list(zip(slices, slices[1:], slices[2:]))):
            n = end - middle
            after = (score[middle:end] + behind[middle:end])[:, None, :] + pairs
            behind[start:start + n] = np.logaddexp.reduce(after, axis=2)
            joint = ahead[start:start + n, :, None] + after
            joint -= np.logaddexp.reduce(joint, axis=(1, 2), keepdims=True)
            expected += np.exp(joint).sum(axis=0)
        both = ahead + behind
        chance = np.exp(both[:, 1] - np.logaddexp(both[:, 0], both[:, 1]))
        return (np.bincount(column, (chance - y)[row], len(known)) / len(cells) + l2 * w,
                (expected - given) / len(cells) + l2 * pairs)

    w, pairs = np.zeros(len(known)), np.zeros((2, 2))
    past = [np.full_like(w, 1e-8), np.full_like(pairs, 1e-8)]
    for _ in range(steps):  # Each weight's steps shrink with its past gradients.
        for value, slope, total in zip((w, pairs), gradient(w, pairs), past):
            total += slope ** 2
            value -= 0.5 * slope / np.sqrt(total)
    return PageModel(dict(zip(known, w.tolist())), pairs)


def train(pages: DataFrame, *, sample: int = 300, longest: int = 50_000) -> PageModel:
    """Learn from up to about ``sample`` different pages (column html) and other layouts of them.

    Only pages of up to ``longest`` characters with one ``<article>`` element are learned from.
    If there is none, the model finds no main text; ``fit`` takes pages labelled by other means.
    """
    usable = pages.where((F.char_length("html") <= longest) & F.col("html").rlike("(?i)<article\\b"))
    texts = usable.select(F.col("html").alias("text"))
    keys = texts.select(F.xxhash64("text").alias("key"), F.lit(1).alias("group"))
    chosen = sample_texts(texts, keys, "group", per_group=sample).select("text").collect()
    return fit([page_blocks(page) for page in labelled_pages(sorted(row.text for row in chosen))])


def main_texts(pages: DataFrame, model: PageModel) -> DataFrame:
    """Add ``text``: the blocks of each page's main text, in order, one a line.

    ``pages`` has the column html; a column ``text`` is replaced, other columns and all rows stay.
    Character references are decoded and white space within a block becomes one space. Null and
    empty pages, and pages without main text, give an empty text. Pages are read whole.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([shared.value.text(html) for html in batch], dtype="object")

    return pages.withColumn("text", extract("html"))
