"""The main text of web pages, found by a conditional random field over text blocks.

A page is cut into its leaf blocks of text. Each block is described by the
elements around it and by its text; a linear-chain model scores whether a block
belongs to the article, together with how labels follow each other down the
page, and the best labelling of the whole page wins.

The model is trained on labelled pages made from a bounded sample of the corpus.
Pages that mark their article tell which blocks belong to it. These blocks are
set anew in many page layouts, so that the model learns to tell articles from
menus, notices, adverts, forms and comments where the markup differs.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from html import escape
from html.parser import HTMLParser

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchcredit.llm.batches import map_rows

SAMPLE_PAGES = 200
TRAINING_BLOCKS = 50  # of each page
LAYOUTS_PER_PAGE = 3
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_HIDDEN = frozenset("head title script style noscript template svg iframe object textarea select".split())
_IN_HEAD = frozenset("base basefont bgsound head html link meta noframes noscript script style template title".split())
_INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small "
                    "span strike strong sub sup time tt u var wbr".split())
_NAMES = re.compile(r"[a-z]+")


@dataclass
class Block:
    text: str
    around: frozenset[str]  # elements and their names, from the page down to the block
    linked: int  # characters within links


class _Blocks(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, frozenset[str]]] = []
        self.text: list[str] = []
        self.linked = self.hidden = 0

    def flush(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.blocks.append(Block(text, self.open[-1][1] if self.open else frozenset(), self.linked))
        self.text, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body" or tag not in _IN_HEAD and self.open and self.open[-1][0] == "head":
            self.handle_endtag("head")  # this may be left open, too
        if tag not in _INLINE:
            self.flush()
        elif tag == "br":
            self.text.append(" ")
        if tag in _VOID:
            return
        if tag in ("p", "li") and self.open and any(t == tag for t, _ in self.open[-3:]):
            self.handle_endtag(tag)  # these may be left open
        names = {f"<{tag}>"} if tag not in _INLINE else set()
        for key, value in attrs:
            if key in ("class", "id", "role", "aria-label") and value and tag not in _INLINE:
                names.update(_NAMES.findall(value.lower()))
        self.open.append((tag, (self.open[-1][1] if self.open else frozenset()) | names))
        self.hidden += tag in _HIDDEN

    def handle_endtag(self, tag: str) -> None:
        if tag not in _INLINE:
            self.flush()
        if any(t == tag for t, _ in self.open):
            while True:
                last, _ = self.open.pop()
                self.hidden -= last in _HIDDEN
                if last == tag:
                    return

    def handle_data(self, data: str) -> None:
        if self.hidden and self.open[-1][0] == "head" and data.strip():
            self.handle_endtag("head")
        if not self.hidden:
            self.text.append(data)
            if any(t == "a" for t, _ in self.open[-4:]):
                self.linked += len(data)


def blocks(html: str) -> list[Block]:
    """The leaf blocks of a page in order, with character references decoded and white space joined."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.flush()
    return parser.blocks


def features(block: Block) -> list[str]:
    n = len(block.text)
    return [*block.around, "any", f"length {min(n.bit_length(), 9)}", f"linked {min(4 * block.linked // n, 4)}",
            f"sentence {block.text[-1] in '.!?…'}", f"sign {bool(re.search('[©®]', block.text[:40]))}"]


@dataclass
class Model:
    """Weights of features in favour of the article, and of a label after another."""

    weights: dict[str, float]
    follows: np.ndarray

    def label(self, page: list[Block]) -> list[bool]:
        """The most probable labels of all blocks together (Viterbi)."""
        if not page:
            return []
        (stay_out, enter), (leave, stay_in) = self.follows.tolist()
        out, inside, back = 0.0, 0.0, []
        for i, block in enumerate(page):
            own = sum(self.weights.get(f, 0.0) for f in features(block))
            if i:
                back.append((leave + inside > stay_out + out, stay_in + inside > enter + out))
                out, inside = max(stay_out + out, leave + inside), max(enter + out, stay_in + inside)
            inside += own
        labels = [inside > out]
        for choice in reversed(back):
            labels.append(choice[labels[-1]])
        return labels[::-1]


def fit(pages: list[tuple[list[Block], list[bool]]], steps: int = 250, penalty: float = 1e-5) -> Model:
    """Fit the model by gradient steps on the likelihood of the labelled pages."""
    pages = [p for p in pages if p[0]]
    names: dict[str, int] = {}
    found = [[[names.setdefault(f, len(names)) for f in features(b)] for b in page] for page, _ in pages]
    lengths = np.array([len(p) for p in found])
    n, longest = len(pages), max(lengths)
    cell = np.array([i * longest + t for i, p in enumerate(found) for t, fs in enumerate(p) for _ in fs])
    index = np.array([f for p in found for fs in p for f in fs])
    real = np.arange(longest) < lengths[:, None]
    truth = np.zeros((n, longest), int)
    truth[real] = [y for _, ys in pages for y in ys]
    pairs = real[:, 1:]
    seen = np.zeros((2, 2))
    np.add.at(seen, (truth[:, :-1][pairs], truth[:, 1:][pairs]), 1)
    theta, first, second = np.zeros(len(names) + 4), 0.0, 0.0
    for step in range(1, steps + 1):
        follows = theta[-4:].reshape(2, 2)
        score = np.zeros((n, longest, 2))
        score[..., 1] = np.bincount(cell, theta[index], n * longest).reshape(n, longest)
        ahead, behind = score.copy(), np.zeros_like(score)
        for t in range(1, longest):
            ahead[:, t] += np.logaddexp.reduce(ahead[:, t - 1, :, None] + follows, axis=1)
        for t in range(longest - 2, -1, -1):
            later = np.logaddexp.reduce(follows + (score + behind)[:, t + 1, None, :], axis=2)
            behind[:, t] = np.where(real[:, t + 1, None], later, 0)
        both = ahead + behind
        total = np.logaddexp.reduce(both, axis=2, keepdims=True)
        surplus = np.where(real, np.exp(both - total)[..., 1] - truth, 0)
        edge = np.exp(ahead[:, :-1, :, None] + follows + (score + behind)[:, 1:, None, :] - total[:, 1:, :, None])
        gradient = np.r_[np.bincount(index, surplus.ravel()[cell], len(names)), (edge[pairs].sum(0) - seen).ravel()]
        gradient = gradient / real.sum() + penalty * theta
        first, second = 0.9 * first + 0.1 * gradient, 0.99 * second + 0.01 * gradient**2
        theta -= 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return Model(dict(zip(names, theta.tolist())), theta[-4:].reshape(2, 2))


# How pages commonly name their parts; each becomes an element around made-up or sampled blocks.
_ARTICLE = ("article", "main", "div content", "div post", "div entry", "div story", "div article body", "section text",
            "div", "main content", "div main", "article post")
_ASIDE = {
    "links": ("nav", "div menu", "ul nav", "div navigation", "div breadcrumb", "header", "div header", "div related", "div share"),
    "lines": ("header", "div header", "div masthead", "footer", "div footer", "aside", "div sidebar", "div widget",
              "div notice", "div cookie", "div cookie consent", "div privacy notice", "div banner", "div alert", "div ad", "div ads", "div advert", "aside ad",
              "div advertisement", "div sponsored", "div promo", "form", "form newsletter", "div subscribe", "form search"),
    "talk": ("section comments", "div comments", "ol comment list", "div comment", "div reply", "div disqus", "div discussion"),
}


def _within(wrap: str, inner: str) -> str:
    tag, *names = wrap.split()
    return f'<{tag} class="{" ".join(names)}">{inner}</{tag}>' if names else f"<{tag}>{inner}</{tag}>"


def set_anew(texts: list[str], rng: random.Random) -> tuple[str, list[bool]]:
    """A page with these texts as its article in a random layout, and the label of each block."""
    labels: list[bool] = []
    words = " ".join(texts).split()

    def some(least: int, most: int) -> str:
        at = rng.randrange(len(words))
        return escape(" ".join(words[at:at + rng.randint(least, most)]) or "more")

    def aside(kinds: tuple[str, ...]) -> str:
        kind = rng.choice(kinds)
        n = rng.randint(3, 8) if kind == "links" else rng.randint(1, 3)
        labels.extend([False] * n)
        if kind == "links":
            return _within(rng.choice(_ASIDE[kind]), "".join(f'<li><a href="/">{some(1, 3)}</a></li>' for _ in range(n)))
        lines = (some(3, 20) if kind == "lines" else some(5, 60) for _ in range(n))
        return _within(rng.choice(_ASIDE[kind]), "".join(f"<p>{x}</p>" for x in lines))

    top = "".join(aside(("links", "lines")) for _ in range(rng.randint(1, 4)))
    body = ""
    for i, text in enumerate(texts):
        labels.append(True)
        tag = rng.choice(("h1", "h1", "h2", "p")) if i == 0 else rng.choice(("p",) * 8 + ("h2", "li", "blockquote", "div", "td", "pre"))
        body += f"<{tag}>{escape(text)}</{tag}>"
        if rng.random() < 0.08:
            body += aside(("links", "lines"))
    if rng.random() < 0.3:
        body += aside(("talk", "lines"))
    body = _within(rng.choice(_ARTICLE), body)
    end = "".join(aside(("links", "lines", "talk")) for _ in range(rng.randint(1, 4)))
    return f"<html><body>{top}{body}{end}</body></html>", labels


_OUTSIDE = frozenset(name for group in _ASIDE.values() for wrap in group for name in wrap.split()[1:]) | {
    "<nav>", "<aside>", "<footer>", "<form>"}


def labelled_pages(pages: list[str], seed: int = 0) -> list[tuple[list[Block], list[bool]]]:
    """Training pages: those that mark their article, and their texts in other layouts."""
    rng, out = random.Random(seed), []
    for html in pages:
        page = blocks(html)
        labels = [bool(b.around & {"<article>", "<main>"}) and not b.around & _OUTSIDE for b in page]
        texts = [b.text for b, y in zip(page, labels) if y][:25]
        if not texts:
            continue
        out.append((page[:TRAINING_BLOCKS], labels[:TRAINING_BLOCKS]))
        for _ in range(LAYOUTS_PER_PAGE):
            made, known = set_anew(texts, rng)
            if len(cut := blocks(made)) == len(known):
                out.append((cut[:TRAINING_BLOCKS], known[:TRAINING_BLOCKS]))
    return out


_FALLBACK = ["<article><h1>A title</h1><p>This page stands in where the corpus marks no article.</p>"
             "<p>It has a few sentences. They give the layouts some text to hold.</p></article>"]


def train(pages: DataFrame, sample: int = SAMPLE_PAGES, html_col: str = "html") -> Model:
    """A model fitted on at most ``sample`` pages, chosen by the hash of their text."""
    marked = pages.where(F.col(html_col).rlike("(?i)<(article|main)[ >]") & (F.length(html_col) < 50_000))
    # The hashes are chosen first, so that tasks don't each send a full sample of pages.
    chosen = marked.select(F.xxhash64(html_col).alias("h")).orderBy("h").limit(sample)
    bound = chosen.agg(F.max("h")).first()[0]
    rows = marked.where(F.xxhash64(html_col) <= F.lit(bound)).select(html_col).limit(sample).collect()
    return fit(labelled_pages([r[0] for r in rows] + _FALLBACK))


def extract_text(pages: DataFrame, model: Model, html_col: str = "html") -> DataFrame:
    """``pages`` with ``html_col`` replaced by ``text``, the page's article.

    The blocks of the article are joined by line ends in page order. A null or
    empty page, and one without an article, has an empty text. Repeated rows all
    stay. An input column called ``text`` is replaced.
    """
    keep = [c for c in pages.columns if c.lower() not in (html_col.lower(), "text")]
    schema = pages.select(*keep, F.lit("").alias("text")).schema

    def run(batches: Iterable[dict[str, list]]) -> Iterator[dict[str, list]]:
        for b in batches:
            texts = []
            for html in b["_html"]:
                page = blocks(html or "")
                texts.append("\n".join(x.text for x, y in zip(page, model.label(page)) if y))
            yield {c: b[c] for c in keep} | {"text": texts}

    return map_rows(pages.select(*keep, F.col(html_col).alias("_html")), schema, run)
