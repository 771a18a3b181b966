"""Labelled pages to learn from: articles of stored pages, laid out as other sites would.

A page whose article stands in one ``<article>`` element labels itself. Its article is also put
into pages of many other layouts, among menus, notices, adverts, forms, side columns and reader
comments, so that a model doesn't rely on the habits of the sites at hand. Elements that hold the
main text carry the attribute ``data-main="1"``, those inside them that don't ``data-main="0"``.
"""

from __future__ import annotations

import random
import re

ARTICLE = re.compile(r"<article\b[^>]*>(.*?)</article\s*>", re.IGNORECASE | re.DOTALL)
_SENTENCE = re.compile(r"[^<>&.!?]{20,200}[.!?]")

# Elements as tag and class. The parts' third entry says what they hold.
MAIN = """article main div.content div.post-body section.story div.entry div.article-text div.text td
div.main-column article.post main.page div.body-copy section div""".split()
PARTS = {
    "menu": ("nav ul.menu div.navbar div.navigation div.breadcrumbs ul.nav-links div.topics", "links"),
    "header": ("header div.header div.masthead header.site-header div.top-bar div.logo", "label"),
    "footer": ("footer div.footer div.copyright footer.site-footer div.bottom div.legal", "label"),
    "side": ("aside div.sidebar div.related section.widget aside.more-stories div.trending "
             "div.recommended div.author-box div.tags div.share-buttons div.social", "links text"),
    "notice": ("div.cookie-notice div.consent div.notice div.alert section.newsletter div.subscribe "
               "div.privacy-banner div.popup div.modal div.paywall div.disclaimer", "text"),
    "advert": ("div.ad div.ads div.advert aside.advertisement div.sponsored div.promo div.banner "
               "section.promotion", "text"),
    "form": ("form form.search form.login form.signup form.newsletter-form", "form"),
    "comments": ("section.comments div.comments ol.comment-list div.reader-comments div.responses "
                 "div.discussion section.replies div.feedback", "comments"),
}
PARTS = {name: (elements.split(), kinds.split()) for name, (elements, kinds) in PARTS.items()}


def _element(rng: random.Random, element: str, inside: str, main: str = "") -> str:
    tag, _, name = element.partition(".")
    label = f' {rng.choice(["class", "class", "id"])}="{name}"' if name else ""
    return f"<{tag}{label}{main}>{inside}</{tag}>"


def _part(rng: random.Random, name: str, sentences: list[str]) -> str:
    """A page's part that is not main text; its words come from other pages."""
    elements, kinds = PARTS[name]
    element, kind = rng.choice(elements), rng.choice(kinds)
    words = rng.choice(sentences).split()
    if kind == "links":
        item = "<li>{}</li>" if rng.random() < 0.6 else "{} "
        inside = "".join(item.format(f'<a href="/{i}">{" ".join(words[i:i + rng.randint(1, 3)])}</a>')
                         for i in range(rng.randint(1, 8)))
        inside = f"<ul>{inside}</ul>" if item[0] == "<" and element[:2] != "ul" else inside
    elif kind == "label":
        inside = rng.choice(["&copy; ", "", ""]) + " ".join(words[:rng.randint(1, 9)])
    elif kind == "form":
        inside = f"<label>{words[0]}</label><input name=q><button>{words[-1]}</button>"
    elif kind == "comments":
        one = rng.choice(["<li>{}</li>", "<div><b>{}</b></div>", "<p>{}</p>", "<article><p>{}</p></article>",
                          "<div class=comment><p>{}</p></div>"])
        inside = f"<h3>{words[0]}</h3>" + "".join(
            one.format(" ".join(rng.choices(sentences, k=rng.randint(1, 4))))
            for _ in range(rng.randint(1, 6)))
    else:
        inside = rng.choice(["{}", "<p>{}</p>", "<h4>{}</h4>"]).format(
            " ".join(rng.choices(sentences, k=rng.randint(1, 3))))
    return _element(rng, element, inside, ' data-main="0"')


def labelled_pages(pages: list[str], *, copies: int = 2, seed: int = 5) -> list[str]:
    """Each page with its article marked, and ``copies`` other layouts of the article.

    Pages without exactly one ``<article>`` element are left out.
    """
    rng = random.Random(seed)
    found = [(page, ARTICLE.findall(page)) for page in pages]
    articles = [(page, inside[0]) for page, inside in found if len(inside) == 1]
    sentences = [s.strip() for _, inside in articles for s in _SENTENCE.findall(inside)[:20]]
    sentences = sentences or ["Read more about this in our next issue."]
    out = [re.sub(r"<article\b", '<article data-main="1"', page, flags=re.IGNORECASE)
           for page, _ in articles]
    for _, inside in articles:
        for _ in range(copies):
            blocks = re.split(r"(?=<p\b)", inside)
            for name in rng.sample(["advert", "side", "notice", "form"], rng.choice([0, 0, 1, 2])):
                blocks.insert(rng.randint(0, len(blocks)), "</p>" + _part(rng, name, sentences))
            if rng.random() < 0.25:
                blocks.append("</p>" + _part(rng, "comments", sentences))
            main = _element(rng, rng.choice(MAIN), "".join(blocks), ' data-main="1"')
            above = [n for n in ("notice", "header", "menu", "form", "advert", "side") if rng.random() < 0.5]
            below = [n for n in ("advert", "comments", "side", "form", "menu", "footer", "notice")
                     if rng.random() < 0.5]
            above, below = ("".join(_part(rng, n, sentences) for n in names) for names in (above, below))
            body = above + main + below
            out.append(f"<html><body>{_element(rng, 'div.wrapper', body) if rng.random() < 0.5 else body}"
                       "</body></html>")
    return out
