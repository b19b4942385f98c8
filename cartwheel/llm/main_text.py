"""Main text of web pages: a tree-structured graphical model over the elements of the page.

Every block element is a node with its own evidence (its tag, the words of its
class, id and role, how much text and how much of it is links), and potentials
between parent and child let a short paragraph follow its article, and a long
one its comment section. Sum-product messages up and down the tree give each
block the probability of being content; its weights are learned from labelled
pages.

A null or empty page, and one without content, has the text ''. Markup that is
never closed, never opened or wrongly nested is read as browsers mostly do.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm import binary_tree
from cartwheel.llm.binary_tree import BinaryTreeModel
from cartwheel.llm.labelled_pages import PAGES, written_pages

_TAG = r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)(%s)(>|\Z)"""
#: A quoted value may hold the sign that ends a tag.
_MARKUP = re.compile(_TAG % r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+""", re.DOTALL)
#: For pages in which reading by quotes finds a tag without an end.
_PLAIN_MARKUP = re.compile(_TAG % "[^>]*+", re.DOTALL)
_ATTRIBUTE = re.compile(r"""(?:class|id|role|main)\s*=\s*(?:"[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
#: Elements that stand within a line of text and are part of its block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
#: Elements whose tag tells what they are for.
TELLING = frozenset("article aside footer form header main nav".split())
#: Elements without an end.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is never shown as text of the page.
UNSEEN = frozenset("script style template noscript title textarea svg math iframe object select".split())
#: Elements that an opening tag of the same kind ends.
SIBLINGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr", "td", "th"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "option": {"option"},
}
#: Elements that such a tag can't look beyond for one to end.
HOLDERS = frozenset("ul ol dl table body article section div main".split())


@dataclass
class Page:
    """Block elements in page order, and their runs of text."""

    tags: list[str] = field(default_factory=list)
    parents: list[int] = field(default_factory=list)
    attributes: list[str] = field(default_factory=list)
    texts: list[tuple[int, str]] = field(default_factory=list)  # element and text of each run
    own: list[int] = field(default_factory=list)  # characters of text
    linked: list[int] = field(default_factory=list)  # of these in links

    def open(self, tag: str, parent: int, attributes: str) -> int:
        self.tags.append(tag)
        self.parents.append(parent)
        self.attributes.append(attributes)
        self.own.append(0)
        self.linked.append(0)
        return len(self.tags) - 1


class _OpenElements:
    """The open elements from the outermost to the innermost, found by tag without a search."""

    def __init__(self, page: Page) -> None:
        self.page = page
        self.elements = [page.open("#page", -1, "")]
        self.depths: dict[str, list[int]] = {}

    def push(self, element: int) -> None:
        self.depths.setdefault(self.page.tags[element], []).append(len(self.elements))
        self.elements.append(element)

    def innermost(self, tags: Iterable[str]) -> int:
        """The depth of the innermost open element with one of the tags, 0 if there is none."""
        return max((self.depths[tag][-1] for tag in tags if self.depths.get(tag)), default=0)

    def close(self, depth: int) -> None:
        """End the element at this depth and all within it."""
        while len(self.elements) > depth:
            self.depths[self.page.tags[self.elements.pop()]].pop()


def parse(html: str | None) -> Page:
    """The tree of block elements of a page, in time proportional to its length."""
    html = html if isinstance(html, str) else ""
    page = Page()
    opened = _OpenElements(page)
    run: list[str] = []
    in_link = False

    def add(text: str) -> None:
        if text:
            if len(opened.elements) == 1 and not text.isspace():
                opened.push(page.open("p", 0, ""))  # text outside all elements is a paragraph
            run.append(text)
            size = len(text) - text.count(" ")
            page.own[opened.elements[-1]] += size
            page.linked[opened.elements[-1]] += size * in_link

    def end_run() -> None:
        if run:
            text = " ".join(unescape("".join(run)).split())
            if text:
                page.texts.append((opened.elements[-1], text))
            run.clear()

    at, markup = 0, _MARKUP
    while found := markup.search(html, at):
        if found[2] and not found[4]:
            if markup is _PLAIN_MARKUP:
                break  # no tag ends from here on: the rest is text
            markup = _PLAIN_MARKUP
            continue
        add(html[at : found.start()])
        at = found.end()
        if not found[2]:
            continue
        closing, tag, attributes = found[1], found[2].lower(), found[3]
        if tag in INLINE:
            in_link = (tag == "a" and not closing) if tag == "a" else in_link
            if tag == "br":
                run.append(" ")
        elif tag in UNSEEN:
            if not closing and not attributes.endswith("/"):
                end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.IGNORECASE).search(html, at)
                at = end.end() if end else len(html)
        elif closing:
            end_run()
            if depth := opened.innermost([tag]):
                opened.close(depth)
            in_link = False
        else:
            end_run()
            in_link = False
            if page.tags[opened.elements[-1]] == "p":
                opened.close(len(opened.elements) - 1)  # no block stands inside a paragraph
            if tag in SIBLINGS:
                while (depth := opened.innermost(SIBLINGS[tag])) > opened.innermost(HOLDERS):
                    opened.close(depth)
            kept = " ".join(_ATTRIBUTE.findall(attributes)) if attributes else ""
            element = page.open(tag, opened.elements[-1], kept)
            if tag not in VOID and not attributes.endswith("/"):
                opened.push(element)
    add(html[at:])
    end_run()
    return page


def _name_parts(names: str) -> set[str]:
    """The words of class names and ids, and their beginnings, which related names share."""
    words = re.findall(r"[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", names).lower())
    return {f"word {word}" for word in words} | {f"begins {word[:size]}" for word in words for size in (4, 6) if len(word) > size}


def _evidence(page: Page) -> Iterator[list[str]]:
    """The features of each element, by name."""
    own, linked = list(page.own), list(page.linked)
    for element in range(len(own) - 1, 0, -1):
        own[page.parents[element]] += own[element]
        linked[page.parents[element]] += linked[element]
    surroundings: list[list[str]] = []  # what the innermost telling element around the children of each says
    for tag, parent, attributes, size, links in zip(
        page.tags, page.parents, page.attributes, own, linked, strict=True
    ):
        names = [f"tag {tag}"] if tag in TELLING else []
        if attributes:
            names += _name_parts(re.sub(r"(?:^|\s)(?:class|id|role|main)\s*=", " ", attributes, flags=re.IGNORECASE))
        around = surroundings[parent] if parent >= 0 else []
        surroundings.append([f"in {name}" for name in names] or around)
        own_tag = [] if tag in TELLING else [f"tag {tag}"]
        yield [f"size {min(size.bit_length(), 10)}", f"links {4 * links // max(size, 1)}", *own_tag, *names, *around]


@dataclass
class MainTextModel:
    """The tree model, and the number of each feature it knows."""

    tree: BinaryTreeModel
    features: dict[str, int]

    def __post_init__(self) -> None:
        self._weights = {name: float(self.tree.weights[k]) for name, k in self.features.items()}

    def content(self, page: Page) -> np.ndarray:
        """The probability that each element is content."""
        weights = self._weights
        scores = [sum(weights.get(name, 0.0) for name in names) for names in _evidence(page)]
        return self.tree.marginals(scores, page.parents)

    def extract(self, html: str | None) -> str:
        """The content blocks in page order, parted by empty lines."""
        page = parse(html)
        if not page.texts:
            return ""
        content = self.content(page)
        return "\n\n".join(text for element, text in page.texts if content[element] >= 0.5)


def _labels(page: Page) -> np.ndarray:
    """1 for elements within one marked as main text, 0 for all others."""
    labels = np.zeros(len(page.tags), int)
    for element, (parent, attributes) in enumerate(zip(page.parents, page.attributes, strict=True)):
        marked = re.search(r'main="([01])"', attributes)
        labels[element] = int(marked[1]) if marked else labels[parent] if parent >= 0 else 0
    return labels


def train(pages: list[str] | None = None, passes: int = 30) -> MainTextModel:
    """Learn from pages in which ``main`` attributes mark the content, and digits stand for words."""
    pages = 4 * PAGES + written_pages(400) if pages is None else pages
    marked = [parse(re.sub(r"(?<=>)\s*(\d+)", lambda m: "words " * int(m[1]), page)) for page in pages]
    labels = [_labels(page) for page in marked]
    for page in marked:
        page.attributes = [re.sub(r'main="[01]"', "", a) for a in page.attributes]
    evidence = [list(_evidence(page)) for page in marked]
    numbers = {name: k for k, name in enumerate(sorted({n for page in evidence for names in page for n in names}))}
    examples = []
    for page, names, own in zip(marked, evidence, labels, strict=True):
        features = np.zeros((len(names), len(numbers)))
        for element, found in enumerate(names):
            features[element, [numbers[name] for name in found]] = 1
        examples.append((features, page.parents, own))
    return MainTextModel(binary_tree.train(examples, passes, decay=1e-5), numbers)


def extract_main_text(
    pages: DataFrame, model: MainTextModel, id_column: str = "page_id", url_column: str = "url", html_column: str = "html"
) -> DataFrame:
    """One row per page: its id, url and main text."""

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for htmls in batches:
            yield htmls.map(model.extract, na_action=None)

    return pages.select(
        F.col(id_column).alias("page_id"), F.col(url_column).alias("url"), extract(F.col(html_column)).alias("text")
    )
