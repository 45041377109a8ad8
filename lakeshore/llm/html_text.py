"""Main text of web pages by tag-path ratios.

A page becomes a sequence of text blocks, each with the path of block elements
from the root to it.  Blocks of navigation, adverts, forms, comments and the
like are left out by their elements and by what their class, id or role says,
unless a form or such a word is around the page's main text.  For the rest, text
length and punctuation are averaged per path, smoothed along the page and fused
into one score.  Paths that score well against the page's
best one carry the article; the blocks that share their container belong to it
too, however short.  Only where the container is the whole page are blocks of
links before and after the article taken for menus.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ATTRIBUTES = r"""((?:"[^"]*"|'[^']*'|[^>])*+)"""
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*>"
    rf"|<(script|style|title|template|textarea|noscript|iframe|svg|annotation-xml|annotation|object|select)\b(?!-){_ATTRIBUTES}>.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-zA-Z][^\s/>]*){_ATTRIBUTES}>",
    re.S | re.I,
)
_ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
_NOT_SHOWN = re.compile(r"display\s*:\s*none", re.I)
_WORD = re.compile(r"[a-z]+")

#: Elements that begin and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol option p pre search section summary "
    "table tbody td tfoot th thead tr ul".split()
)
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold article text.
ASIDES = frozenset("aside button dialog footer head label menu nav search".split())
#: Words in a class, id or role that mark an element as no part of the article.
ASIDE_WORDS = frozenset(
    "ad ads adv advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies discussion disqus footer gdpr login masthead menu modal nav navbar navigation newsletter "
    "notice notification pager pagination popup promo promoted promotion recommended related replies respond reviews "
    "share sharing sidebar signup skip social sponsor sponsored subscribe subscription toolbar topbar widget".split()
)
#: Those of them that mark what readers wrote, which looks like an article and is often longer.
REPLY_WORDS = frozenset("comment comments discussion disqus replies respond reviews".split())
#: An opening tag of the key ends an open element of the values.
CLOSES = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
    "th": {"td", "th"}, "option": {"option"}, "body": {"head"},
}
_AROUND = frozenset(["has", "no", "with", "without"])
_TOPIC = frozenset(["category", "tag", "topic"])
_MAIN = frozenset(["article", "main"])
_PUNCTUATION = re.compile(r"[.,;:!?…。，、！？]")

#: Share of the best path's score that makes a path content.
LEAST_SHARE = 0.2


@dataclass
class Element:
    """An open element; ``aside`` marks what is no part of the article, ``words`` are labels that hint at it."""

    name: str
    path: str
    aside: bool
    words: frozenset = frozenset()
    holds_main: bool = False


@dataclass
class Block:
    """Text between two block boundaries, with the open elements around it."""

    path: str
    around: tuple[Element, ...]
    parts: list[str] = field(default_factory=list)
    linked: int = 0

    @property
    def text(self) -> str:
        return " ".join("".join(self.parts).split())


def text_blocks(page: str) -> list[Block]:
    """The blocks of a page that have text, in page order."""
    found: list[Block] = []
    open_elements: list[Element] = [Element("html", "", False)]
    block: Block | None = None
    links = at = 0

    def add(text: str) -> None:
        nonlocal block
        if block is None:
            block = Block(open_elements[-1].path, tuple(open_elements))
            found.append(block)
        decoded = html.unescape(text)
        block.parts.append(decoded)
        block.linked += len(decoded.strip()) if links else 0

    for token in _TOKEN.finditer(page):
        if token.start() > at:
            add(page[at : token.start()])
        at = token.end()
        ending, name = token[3], (token[4] or "").lower()
        if name == "br":
            add(" ")
        elif name == "a":
            links = 0 if ending else 1
        if name not in BLOCKS and name != "head":
            continue
        block = None
        if ending:
            _close(open_elements, {name}, stop=frozenset())
        else:
            if name not in {"html", "body", "head"}:
                _close(open_elements, {"p"}, stop=frozenset(["td", "th", "button", "table"]))
            _close(open_elements, CLOSES.get(name, set()), stop=frozenset(["ul", "ol", "dl", "table", "menu"]))
            if name not in VOID:
                open_elements.append(_opened(name, token[5], open_elements))
    if at < len(page):
        add(page[at:])
    return [b for b in found if b.text]


def _close(open_elements: list[Element], names: set[str], stop: frozenset) -> None:
    """End the innermost open element of ``names`` and all inside it, looking no further out than ``stop``."""
    for k in range(len(open_elements) - 1, 0, -1):
        if open_elements[k].name in names:
            del open_elements[k:]
            return
        if open_elements[k].name in stop:
            return


def _attributes(written: str) -> dict[str, str]:
    """Attributes of a tag by lower-case name; of repeated ones the first counts."""
    found: dict[str, str] = {}
    for name, *values in _ATTRIBUTE.findall(written):
        found.setdefault(name.lower(), "".join(values))
    return found


def _is_hidden(attributes: dict[str, str]) -> bool:
    shown = attributes.get("aria-hidden", "").strip().lower() != "true" and not _NOT_SHOWN.search(attributes.get("style", ""))
    return "hidden" in attributes or not shown


def _opened(name: str, written: str, open_elements: list[Element]) -> Element:
    attributes = _attributes(written)
    named = [_WORD.findall(token.lower()) for key in ("class", "id", "role") for token in attributes.get(key, "").split()]
    # "has-sidebar" or "with-comments" tells what else the page holds, not what the element is.
    # "category-reviews" tells what the text is about.
    labels = sorted({w for token in named if _AROUND.isdisjoint(token) and _TOPIC.isdisjoint(token[:1]) for w in token})
    inside_main = any(e.name in _MAIN for e in open_elements)
    aside = name in ASIDES or (name == "header" and not inside_main)
    if name not in {"html", "body", "main"}:
        aside = aside or _is_hidden(attributes)
    hints = frozenset() if name in {"html", "body", *_MAIN} else frozenset(labels) & (ASIDE_WORDS if inside_main else ASIDE_WORDS | {"header"})
    if name == "form":
        hints |= {"form"}  # some sites put the whole page into a form
    # Comments can be article elements too; those inside marked elements don't make these the article.
    if name in _MAIN and not aside and REPLY_WORDS.isdisjoint(labels) and not any(e.words & REPLY_WORDS for e in open_elements):
        for element in open_elements:
            element.holds_main = True
    path = f"{open_elements[-1].path}/{name}" + "".join(f".{w}" for w in labels)
    return Element(name, path, aside, hints)


def main_text(page: str) -> str:
    """The article of a page: its blocks in page order, joined by empty lines; empty if there is none."""
    blocks = _without_asides([b for b in text_blocks(page) if not any(e.aside for e in b.around)])
    if not blocks:
        return ""
    content = _content_paths(blocks)
    containers = {c.path: c for c in (_container(b) for b in blocks if b.path in content)}.values()
    places = [k for k, b in enumerate(blocks) if b.path in content]

    def belongs(k: int, block: Block) -> bool:
        around = [c for c in containers if block.path == c.path or block.path.startswith(c.path + "/")]
        menu = 2 * block.linked > len(block.text) and not places[0] < k < places[-1]
        return any(c.name not in {"html", "body"} or not menu for c in around)

    return "\n\n".join(b.text for k, b in enumerate(blocks) if b.path in content or belongs(k, b))


def _without_asides(blocks: list[Block]) -> list[Block]:
    """Blocks outside forms and the elements whose labels mark them as no part of the article.

    A form or label alone doesn't exclude the page's main text.  Marked replies stay if
    next to them nothing else reads like an article, other marked elements if
    those with the same path hold nearly all of the page's text.
    """
    for replies in (True, False):
        marked: dict[str, set[int]] = {}
        for k, block in enumerate(blocks):
            for e in block.around:
                if e.words and not e.holds_main and bool(e.words & REPLY_WORDS) == replies:
                    marked.setdefault(e.path, set()).add(k)
        best = max if replies else sum
        worth = [_worth(b) if replies else len(b.text) - b.linked for b in blocks] if marked else []
        dropped: set[int] = set()
        for inside in marked.values():
            beside = best([0, *(w for k, w in enumerate(worth) if k not in inside)])
            if beside >= LEAST_SHARE * best([0, *(worth[k] for k in inside)]):
                dropped |= inside
        blocks = [b for k, b in enumerate(blocks) if k not in dropped]
    return blocks


def _worth(block: Block) -> float:
    """How much a block reads like an article, by its text outside links and its punctuation."""
    return (max(len(block.text) - block.linked, 0) * (1 + len(_PUNCTUATION.findall(block.text)))) ** 0.5


def _container(block: Block) -> Element:
    """The article element around a block, else the element that holds the block."""
    around = next((e for e in block.around if e.name == "article"), None) or next((e for e in block.around if e.name == "main"), None)
    return around or block.around[-2 if len(block.around) > 1 else -1]


def _content_paths(blocks: list[Block]) -> set[str]:
    """Paths whose length and punctuation ratios, smoothed along the page, come near the best."""
    paths = sorted({b.path for b in blocks})
    path_of = np.array([paths.index(b.path) for b in blocks])
    count = np.bincount(path_of)
    length = np.bincount(path_of, [len(b.text) - b.linked for b in blocks]) / count
    marks = np.bincount(path_of, [len(_PUNCTUATION.findall(b.text)) for b in blocks]) / count
    fused = (np.sqrt(np.maximum(length, 0) * (1 + marks)))[path_of]
    near = np.convolve(np.pad(fused, 1, mode="edge"), [0.25, 0.5, 0.25], mode="valid")
    score = np.bincount(path_of, np.maximum(near, fused) * (fused > 0)) / count
    return {p for p, s in zip(paths, score, strict=True) if s >= LEAST_SHARE * score.max()}


def extract_main_text(pages: DataFrame, html_column: str = "html", text: str = "text") -> DataFrame:
    """``pages`` with the html column replaced by the article's text.

    Character references are decoded and white space inside a block becomes one
    space.  A null or empty page has an empty text.  Other columns stay, but one
    that is already named ``text`` is replaced.
    """
    kept = [c for c in pages.columns if c not in (html_column, text)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(value.as_py() or "") for value in batch.column(html_column)], pa.string())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), texts], [*kept, text])

    return pages.mapInArrow(run, pages.select(*kept, F.lit("").alias(text)).schema)
