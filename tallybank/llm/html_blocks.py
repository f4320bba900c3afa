"""Parse a web page into a sequence of leaf blocks, each with its text and a feature vector.

A block is the text between two block-level tags; inline markup does not end one. Its feature vector
has three parts: the element kinds on its tag path, its hashed words, and numeric features
describing its structure and position in the page.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa

from tallybank.llm.words import word_hashes

# The attribute that marks the main text in a labelled page; the value "no" excludes a subtree.
LABEL_ATTRIBUTE = "data-main-text"

# HTML elements grouped by how they are rendered.
HIDDEN_TAGS = set(
    "script style title noscript template svg iframe object select textarea button".split()
)
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INLINE_TAGS = set(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q
    rp rt ruby s samp small span strike strong sub sup time tt u var wbr""".split()
)
# Maps an open element to the start tags that implicitly close it.
IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

# Maps each element kind to its tags and the keywords that identify it in a class, id or role.
BOILERPLATE_KINDS = {
    "menu": (
        "nav menu",
        "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toc",
    ),
    "header": ("header", "header masthead topbar banner hdr logo"),
    "footer": ("footer", "footer foot ftr contentinfo copyright legal colophon"),
    "sidebar": ("aside", "sidebar side aside complementary widget widgets rail"),
    "notice": (
        "dialog",
        "notice cookie cookies consent gdpr alert dialog modal popup disclaimer",
    ),
    "advert": (
        "",
        "ad ads adv advert adverts advertisement adsbygoogle promo sponsor sponsored",
    ),
    "form": ("form fieldset", "form search newsletter subscribe signup login"),
    "comment": (
        "",
        "comment comments reply replies respond responses discussion disqus",
    ),
    "teaser": (
        "",
        "related recommended teaser popular trending share sharing social tags",
    ),
    "byline": ("address", "byline meta dateline"),
    "hidden": ("", "hidden"),
}
STRUCTURE_KINDS = {
    "article": ("article", ""),
    "main": ("main", "main"),
    "content": ("", "article content post entry story text prose"),
    "section": ("section", ""),
    "list": ("li dt dd", ""),
    "cell": ("td th caption", ""),
    "quotation": ("blockquote pre", ""),
    "figure": ("figure", ""),
    "paragraph": ("p", ""),
    "headline": ("h1", ""),
    "heading": ("h2 h3 h4 h5 h6", ""),
}
KIND_BITS = {
    kind: 1 << i
    for i, kind in enumerate(
        [*BOILERPLATE_KINDS, *STRUCTURE_KINDS, "inner_article", "link"]
    )
}
BOILERPLATE_BITS = sum(KIND_BITS[kind] for kind in BOILERPLATE_KINDS)
_TAG_BITS, _WORD_BITS = (
    {
        name: KIND_BITS[kind]
        for kind, names in (BOILERPLATE_KINDS | STRUCTURE_KINDS).items()
        for name in names[i].split()
    }
    for i in (0, 1)
)

WORD_BUCKETS, N_MEASURES = 64, 19
N_FEATURES = len(KIND_BITS) + WORD_BUCKETS + N_MEASURES


@dataclass(slots=True, eq=False)
class Element:
    tag: str
    parent: Element | None
    kinds: int
    is_block: bool
    marked: bool | None
    depth: int = 0
    n_chars: int = 0
    n_link_chars: int = 0
    n_blocks: int = 0
    kinds_within: int = 0
    path: int = 0
    # Depth of the nearest ancestor (or the element itself) that contains a headline.
    headline_depth: int = 0


@dataclass(slots=True)
class Block:
    text: str
    element: Element
    n_link_chars: int
    # Depth of the lowest common ancestor of this block and the previous one.
    fork_depth: int


@dataclass
class Page:
    """A page's blocks: their texts, tag path bitmasks, numeric features and optional labels."""

    texts: list[str]
    paths: np.ndarray
    measures: np.ndarray
    labels: np.ndarray | None


class _BlockParser(HTMLParser):
    """Non-recursive parser that tracks open elements on a stack and tolerates unclosed tags."""

    def __init__(self):
        super().__init__()
        root = Element("", None, 0, True, None)
        self.elements = [root]
        self.stack = [root]
        self.open_tags = Counter()
        self.blocks: list[Block] = []
        self.pending: list[str] = []
        self.title = ""
        self.unseen = 0
        self.link_chars = 0
        self.fork_depth = 0

    def handle_starttag(self, tag, attrs):
        if tag in VOID_TAGS:
            if tag == "hr":
                self.end_block()
            elif tag == "br":
                self.handle_data(" ")
            return
        label = dict(attrs).get(LABEL_ATTRIBUTE, False)
        if tag in ("html", "head", "body"):
            if label is not False:
                self.holder().marked = label != "no"
            return
        attr_kinds = _kinds_from_attributes(attrs) if attrs else 0
        in_code = self.open_tags["pre"] or self.open_tags["code"]
        is_boundary = tag not in INLINE_TAGS or (
            attr_kinds & BOILERPLATE_BITS and not in_code
        )
        is_block = bool(is_boundary) and tag not in HIDDEN_TAGS and not self.unseen
        if is_block and tag not in INLINE_TAGS:
            self._end_implied(tag)
        elif tag == "a":
            self.handle_endtag("a")
        if is_block:
            self.end_block()
        parent = self.holder()
        marked = parent.marked if label is False else label != "no"
        kinds = (
            attr_kinds
            | _TAG_BITS.get(tag, 0)
            | KIND_BITS["link"] * bool(self.open_tags["a"])
        )
        if tag == "article" and self.open_tags["article"]:
            kinds |= KIND_BITS["inner_article"]
        self.stack.append(
            Element(tag, parent, kinds, is_block, marked, parent.depth + 1)
        )
        if is_block:
            self.elements.append(self.stack[-1])
        self.open_tags[tag] += 1
        self.unseen += tag in HIDDEN_TAGS

    def handle_endtag(self, tag):
        if tag == "br":
            self.handle_data(" ")
        target_count = self.open_tags[tag] - 1
        while self.open_tags[tag] > target_count >= 0:
            if self.stack[-1].is_block:
                self.end_block()
                self.fork_depth = min(self.fork_depth, self.stack[-1].depth - 1)
            closed = self.stack.pop()
            self.open_tags[closed.tag] -= 1
            self.unseen -= closed.tag in HIDDEN_TAGS

    def handle_data(self, data):
        if not self.unseen:
            self.pending.append(data)
            self.link_chars += len(data.strip()) * bool(self.open_tags["a"])
        elif self.stack[-1].tag == "title":
            self.title = self.title or " ".join(data.split())

    def parse_marked_section(self, i, report=1):
        """Parse ``<![...`` as a comment, as browsers do; the base class fails on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def holder(self) -> Element:
        top = self.stack[-1]
        return top if top.is_block else top.parent

    def end_block(self) -> None:
        if self.pending and (text := " ".join("".join(self.pending).split())):
            container = self.holder()
            self.blocks.append(
                Block(text, container, min(self.link_chars, len(text)), self.fork_depth)
            )
            self.fork_depth = container.depth
        self.pending, self.link_chars = [], 0

    def _end_implied(self, tag: str) -> None:
        while (open_tag := self.holder().tag) == "p" or tag in IMPLICITLY_CLOSED_BY.get(
            open_tag, ()
        ):
            self.handle_endtag(open_tag)


def _kinds_from_attributes(attributes: list[tuple[str, str | None]]) -> int:
    kinds = 0
    for name, value in attributes:
        if name in ("class", "id", "role", "itemprop") and value:
            for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", value):
                kinds |= _WORD_BITS.get(word.lower(), 0)
        elif name == "hidden" or (
            name == "style" and re.search(r"display:\s*none", value or "")
        ):
            kinds |= KIND_BITS["hidden"]
    return kinds


def parse_page(html: str | None) -> Page:
    """Parse a full page into blocks, decoding character references and collapsing whitespace."""
    parser = _BlockParser()
    # Python rejects integers with thousands of digits, and they are not valid code points anyway.
    parser.feed(re.sub("&#[0-9]{64,};?", "\ufffd", html or ""))
    parser.close()
    parser.end_block()
    blocks, elements = parser.blocks, parser.elements
    _aggregate_element_stats(blocks, elements)
    features = [
        _compute_block_features(blocks, i, elements[0], parser.title)
        for i in range(len(blocks))
    ]
    is_labelled = any(element.marked is not None for element in elements)
    return Page(
        [block.text for block in blocks],
        np.array([block.element.path for block in blocks], np.int64),
        np.array(features, np.float32).reshape(-1, N_MEASURES),
        (
            np.array([bool(block.element.marked) for block in blocks], bool)
            if is_labelled
            else None
        ),
    )


def _aggregate_element_stats(blocks: list[Block], elements: list[Element]) -> None:
    """Aggregate subtree totals bottom-up, then compute each element's tag path top-down."""
    for block in blocks:
        block.element.n_chars += len(block.text)
        block.element.n_link_chars += block.n_link_chars
        block.element.n_blocks += 1
    for element in elements[:0:-1]:
        element.parent.n_chars += element.n_chars
        element.parent.n_link_chars += element.n_link_chars
        element.parent.n_blocks += element.n_blocks
        element.parent.kinds_within |= element.kinds | element.kinds_within
    for element in elements[1:]:
        has_headline = element.kinds_within & KIND_BITS["headline"]
        # A wrapper around most of the page is not boilerplate, even if named "with-sidebar".
        is_wrapper = element.kinds_within & (KIND_BITS["headline"] | KIND_BITS["main"])
        is_wrapper = is_wrapper and 2 * element.n_chars > elements[0].n_chars
        effective_kinds = (
            element.kinds & ~BOILERPLATE_BITS if is_wrapper else element.kinds
        )
        element.path = element.parent.path | effective_kinds
        element.headline_depth = (
            element.depth if has_headline else element.parent.headline_depth
        )


def _compute_block_features(
    blocks: list[Block], index: int, root: Element, title: str
) -> tuple[float, ...]:
    block = blocks[index]
    element, n_chars = block.element, len(block.text)
    parent = element if element.n_blocks > 1 else element.parent or element
    grandparent = parent.parent or parent
    next_fork_depth = blocks[index + 1].fork_depth if index + 1 < len(blocks) else 0
    return (
        min(math.log(n_chars), 7) / 2 - 2,
        block.n_link_chars / n_chars,
        2 * bool(element.path & BOILERPLATE_BITS),
        block.text[-1] in ".!?",
        "©" in block.text,
        n_chars > 3 and title.startswith(block.text),
        index / len(blocks),
        parent.n_chars / root.n_chars,
        parent.n_link_chars / parent.n_chars,
        min(math.log(parent.n_blocks), 3) / 2,
        grandparent.n_chars / root.n_chars,
        grandparent.n_link_chars / grandparent.n_chars,
        parent is root,
        min(element.depth - block.fork_depth, 4) / 2,
        min(element.depth - next_fork_depth, 4) / 2,
        min(element.depth - element.headline_depth, 4) / 2,
        element.headline_depth > 0,
        bool(root.kinds_within & KIND_BITS["article"]),
        bool(root.kinds_within & KIND_BITS["headline"]),
    )


def vectorize_blocks(pages: list[Page]) -> np.ndarray:
    """Build a feature matrix with one row per block: tag path, hashed words, numeric features."""
    paths = np.concatenate([page.paths for page in pages])
    texts = pa.array([text for page in pages for text in page.texts], pa.string())
    words, offsets = word_hashes(texts)
    n_words = np.diff(offsets)
    buckets = (words % np.uint64(WORD_BUCKETS)).astype(np.int64)
    flat_indices = np.repeat(np.arange(len(paths)) * WORD_BUCKETS, n_words) + buckets
    counts = np.bincount(flat_indices, minlength=len(paths) * WORD_BUCKETS).reshape(
        -1, WORD_BUCKETS
    )
    feature_groups = (
        paths[:, None] >> np.arange(len(KIND_BITS)) & 1,
        counts / (n_words[:, None] + 1),
        np.concatenate([page.measures for page in pages]),
    )
    return np.hstack(feature_groups, dtype=np.float32)
