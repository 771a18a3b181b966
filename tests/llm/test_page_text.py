from __future__ import annotations

import itertools
import re
from html import unescape

import numpy as np
import pytest

from shoplens.llm import jobs
from shoplens.llm.page_layouts import labelled_pages
from shoplens.llm.page_text import Block, PageModel, fit, page_blocks
from tests.llm.plain import read


def plain_text(html: str | None) -> str:
    """An article's text by cutting the page at its tags."""
    article = re.search(r"(?s)<article>(.*)</article>", html or "")
    blocks = re.split(r"</?(?:p|h1)>", article[1] if article else "")
    texts = (" ".join(unescape(re.sub(r"<[^>]*>", " ", block)).split()) for block in blocks)
    return "\n".join(text for text in texts if text)


def test_every_stored_page_gives_its_article(spark, corpus_dir):
    pages = {page["page_id"]: page for page in read(corpus_dir, "pages")}
    rows = jobs.page_texts(spark, corpus_dir).collect()
    assert sorted(row.page_id for row in rows) == sorted(pages)
    for row in rows:
        assert row.url == pages[row.page_id]["url"] and row.n_chars == len(row.text)
        if row.page_id < 800_000:
            assert row.text == plain_text(pages[row.page_id]["html"])
        elif not pages[row.page_id]["html"]:
            assert row.text == ""


def test_unseen_pages_in_other_layouts(corpus_dir):
    pages = [page["html"] for page in read(corpus_dir, "pages") if page["page_id"] < 800_000]
    model = fit([page_blocks(page) for page in labelled_pages(pages[:35], copies=12)])
    right = wrong = missed = 0
    for page in labelled_pages(pages[35:], copies=12, seed=99):
        blocks = page_blocks(page)
        for block, main in zip(blocks, model.labels(blocks)):
            right += len(block.text) * (main and block.main)
            wrong += len(block.text) * (main and not block.main)
            missed += len(block.text) * (block.main and not main)
    assert right / (right + wrong) > 0.97 and right / (right + missed) > 0.97


def test_made_up_markup():
    html = """<!DOCTYPE html><TITLE>no &amp; no</TITLE><style>p > a {}</style><body data-main=1>
        <p class='a > b'>One &lt;b&gt;&nbsp; &eacute;<b>t</b>wo<br>three<!-- <p>no --><p>a < b <i
        >c</i><ul><li>x<li>y</ul><script>"<p>no</p>"</script><div data-main="0">menu</div>
        <noscript>no</noscript></div>end <textarea><p>no</textarea>&amp;amp; <a href="""
    blocks = page_blocks(html)
    assert [b.text for b in blocks if b.main] == [
        "One <b> étwo three", "a < b c", "x", "y", "end &amp;"]
    assert [b.text for b in blocks if not b.main] == ["menu"]
    assert page_blocks(None) == page_blocks(" <p> </p>") == []


@pytest.mark.parametrize("piece", ["<!--", "<a ", "<a href=\"", "<div>", "<ul><li>x", "</", "&", "<", "<p>x"])
def test_broken_markup_takes_linear_time(piece):
    page_blocks(piece * 50_000)  # Would take minutes if anything were read again and again.


def test_labels_are_the_likeliest_of_all():
    """Random weights on made-up blocks: the best chain of labels equals that of a full search."""
    rng = np.random.default_rng(0)
    for _ in range(40):
        weights = dict(zip("abcde", rng.normal(size=5).tolist()))
        pairs = rng.normal(size=(2, 2))
        blocks = [Block("", list(rng.choice(list("abcdef"), 2, replace=False)))
                  for _ in range(rng.integers(1, 8))]
        scores = [sum(weights.get(name, 0) for name in block.features) for block in blocks]

        def value(labels: tuple) -> float:
            return (sum(score for score, label in zip(scores, labels) if label)
                    + sum(pairs[a, b] for a, b in zip(labels, labels[1:])))

        best = max(itertools.product((0, 1), repeat=len(blocks)), key=value)
        assert PageModel(weights, pairs).labels(blocks) == [bool(label) for label in best]


def test_learned_chances_match_the_data():
    """Made-up chains of known weights: learning finds the weights again."""
    rng = np.random.default_rng(1)
    weights, pairs = {"a": 1.0, "b": -1.0}, np.array([[0.8, -0.8], [-0.8, 0.8]])
    pages = []
    for _ in range(3000):
        names = rng.choice(["a", "b"], 3)
        ways = list(itertools.product((0, 1), repeat=3))
        values = np.exp([sum(weights[n] for n, y in zip(names, way) if y)
                         + pairs[way[0], way[1]] + pairs[way[1], way[2]] for way in ways])
        way = ways[rng.choice(8, p=values / values.sum())]
        pages.append([Block("", [name], bool(y)) for name, y in zip(names, way)])
    model = fit(pages, steps=400)
    assert abs(model.weights["a"] - model.weights["b"] - 2) < 0.25
    assert abs(model.pairs[0, 0] + model.pairs[1, 1] - model.pairs[0, 1] - model.pairs[1, 0] - 3.2) < 0.35


def test_no_pages(spark, empty_dir):
    assert jobs.page_texts(spark, empty_dir).isEmpty()
