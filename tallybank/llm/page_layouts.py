"""Generate labelled training pages by inserting real paragraphs into random HTML layouts.

Crawled pages are unlabelled, and a sample covers only a few site designs. Synthetic pages have
known main content. Semantic tags and class names are often omitted, so a model must also learn from
structure and neighbouring blocks. Boilerplate mostly uses the same source text as the article, so
the model cannot rely on vocabulary.
"""

from __future__ import annotations

from collections.abc import Sequence
from html import escape
from random import Random

from tallybank.llm.html_blocks import (
    BOILERPLATE_KINDS,
    LABEL_ATTRIBUTE,
    STRUCTURE_KINDS,
)

# Common phrases in page boilerplate.
BOILERPLATE_PHRASES = (
    "Home",
    "Read more",
    "Share this article",
    "Advertisement",
    "We use cookies to improve your experience.",
    "Subscribe to our newsletter",
    "Leave a reply",
    "All rights reserved.",
    "Privacy policy",
    "Sign in",
)


class SyntheticPageGenerator:
    """Generate HTML pages from ``paragraphs``. Output is deterministic for a given seed."""

    def __init__(self, paragraphs: Sequence[str], seed: int):
        self.random = Random(seed)
        self.words = escape(" ".join(paragraphs or BOILERPLATE_PHRASES)).split()
        self.candour = 1.0

    def page(self) -> str:
        pick, chance = self.random.choice, self._chance
        # Probability that an element on this page gets a semantic tag or class name.
        self.candour = pick((1.0, 1.0, 0.9, 0.6, 0.3, 0.0))
        headline = self._prose(2, 12)
        head = f"<head><title>{headline if chance(0.4) else self._prose(1, 6)}</title></head>"
        if chance(0.1):
            return head * chance(0.5) + self._article(headline)
        column = self._some(0.12, "menu", "advert", "notice")
        column += self._article(headline) * chance(0.96)
        column += self._some(0.3, "teaser", "comment", "advert", "form", "sidebar")
        if chance(0.6):
            column = self._element("main", column)
        sidebar = self._some(0.45, "sidebar")
        middle = pick((sidebar + column, column + sidebar))
        if chance(0.4):
            middle = f'<div class="{pick(("row", "page", "content", "wrap"))}">{middle}</div>'
        top = self._some(0.7, "header", "menu") + self._some(0.3, "notice", "advert")
        bottom = self._some(0.8, "footer") + self._some(0.15, "notice", "hidden")
        return head + pick(("{}", "{}", "<div>{}</div>")).format(top + middle + bottom)

    def _article(self, headline: str) -> str:
        pick, chance = self.random.choice, self._chance
        template = pick(
            ("<p>{}</p>",) * 6
            + ("<div>{}</div>",) * 2
            + ("<div><p>{}</p></div>", "{}<br>")
        )
        max_words = pick((20, 100, 150, 150, 150, 300))
        if chance(0.15):
            parts = (
                self._passage(template, max_words, 3) for _ in range(pick((2, 3, 5)))
            )
            body = "".join(
                f"<section><h2>{self._prose(1, 9)}</h2>{p}</section>" for p in parts
            )
        else:
            body = self._passage(
                template, max_words, pick((1, 2, 4, 6, 10, 10, 16, 40))
            )
        body = self._element("content", body) if chance(0.3) else body
        title = pick(("<h1>{}</h1>",) * 4 + ("<h2>{}</h2>", "", "", "")).format(
            headline
        )
        title += self._embedded("byline") if title and chance(0.2) else ""
        title = self._element("header", title) if chance(0.2) else title
        ending = "".join(
            self._embedded(k) for k in ("teaser", "footer", "comment") if chance(0.1)
        )
        if chance(0.15):
            return f"<body {LABEL_ATTRIBUTE}>{title}{body}"
        kind = pick(("article", "article", "content", "main"))
        return self._element(kind, title + body + ending, "yes")

    def _passage(self, template: str, max_words: int, max_paragraphs: int) -> str:
        parts = []
        for _ in range(self.random.randint(1, max_paragraphs)):
            parts.append(
                template.format(
                    self._linked_prose(5 if self._chance(0.2) else max_words)
                )
            )
            if self._chance(0.15):
                parts.append(self._insert())
            if self._chance(0.1):
                kinds = "advert", "sidebar", "teaser", "form", "notice"
                parts.append(self._embedded(self.random.choice(kinds)))
        return "".join(parts)

    def _embedded(self, kind: str) -> str:
        """Generate in-article boilerplate, only if its markup distinguishes it from the content."""
        return self._furniture(kind) if self.candour == 1 or kind == "teaser" else ""

    def _insert(self) -> str:
        """Generate a non-paragraph article element, such as a list, table or figure."""
        text = self._linked_prose
        rows = range(self.random.randint(2, 4))
        match self.random.choice(
            ("heading", "heading", "list", "table", "quote", "code", "figure")
        ):
            case "heading":
                return f"<h2>{self._prose(1, 8)}</h2><p>{text(100)}</p>"
            case "list":
                return f"<ul>{''.join(f'<li>{text(40)}' for _ in rows)}</ul>"
            case "table":
                return f"<table>{''.join(f'<tr><td>{text(4)}<td>{text(20)}' for _ in rows)}</table>"
            case "quote":
                return f"<blockquote>{'<p>' * self._chance(0.5)}{text(80)}</blockquote>"
            case "code":
                return f"<pre>{text(60)}</pre>"
        return f"<figure><figcaption>{text(15)}</figcaption></figure>"

    def _furniture(self, kind: str) -> str:
        pick, chance = self.random.choice, self._chance
        heading = f"<h3>{self._phrase(4)}</h3>" * chance(0.5)
        wrap = pick(("<p>{}</p>", "<div>{}</div>", "{}")).format
        match kind:
            case "menu" | "teaser":
                inner = heading * (kind == "teaser") + self._links(
                    2 if kind == "menu" else 10
                )
            case "header":
                name = pick(("<h1>{}</h1>", "<a>{}</a>", "<p>{}</p>", "{}")).format(
                    self._phrase(8)
                )
                inner = name + self._some(0.5, "menu")
            case "footer":
                inner = wrap("© " * chance(0.6) + self._phrase(30)) + self._links(
                    2
                ) * chance(0.4)
            case "sidebar":
                inner = heading + wrap(self._phrase(60)) * chance(0.6)
                inner += self._links(8) * chance(0.7)
            case "comment":
                inner = heading + self._comments()
            case "form":
                inner = heading + wrap(f"<label>{self._phrase(15)}</label><input>")
            case "byline":
                inner = self._phrase(6)
            case _:
                inner = wrap(
                    self._phrase(40) + f" <a>{self._phrase(3)}</a>" * chance(0.5)
                )
        return self._element(kind, inner, "no")

    def _comments(self) -> str:
        pick = self.random.choice
        wrapper = pick(("<div>{}</div>", "<li>{}</li>", "<article>{}</article>", "{}"))
        template = pick(
            (
                "<p>{1}</p>",
                "<b>{0}</b><p>{1}</p>",
                "<p><a>{0}</a></p><p>{1}</p><a>Reply</a>",
            )
        )
        return "".join(
            wrapper.format(template.format(self._prose(1, 3), self._prose(4, 100)))
            for _ in range(pick((1, 2, 3, 6)))
        )

    def _links(self, max_words: int) -> str:
        wrapper, item = self.random.choice(
            (("<ul>{}</ul>", "<li><a>{}</a></li>"),) * 2
            + (("{}", "<a>{}</a> | "), ("{}", "<p><a>{}</a>"))
        )
        count = self.random.randint(2, 40 if self._chance(0.03) else 6)
        return wrapper.format(
            "".join(item.format(self._phrase(max_words)) for _ in range(count))
        )

    def _element(self, kind: str, inner: str, label: str | None = None) -> str:
        """Wrap ``inner`` in an element whose tag, class or both may indicate its ``kind``."""
        tags, classes = (
            choices.split() for choices in (BOILERPLATE_KINDS | STRUCTURE_KINDS)[kind]
        )
        tag = self.random.choice(("div",) * 6 + ("section", "td"))
        css_class = "box"
        if self._chance(self.candour):
            use_tag = bool(tags) and (not classes or self._chance(0.6))
            tag = tags[0] if use_tag else tag
            css_class = (
                classes[0]
                if classes and (not use_tag or self._chance(0.3))
                else css_class
            )
            css_class += " content" * self._chance(0.1)
            if not use_tag and "<" not in inner and self._chance(0.3):
                tag = "p"
        label_attr = f' {LABEL_ATTRIBUTE}="{label}"' if label else ""
        element = f'<{tag} class="{css_class}"{label_attr}>{inner}</{tag}>'
        return f"<table><tr>{element}</tr></table>" if tag == "td" else element

    def _some(self, probability: float, *kinds: str) -> str:
        shuffled = self.random.sample(kinds, len(kinds))
        return "".join(
            self._furniture(kind) for kind in shuffled if self._chance(probability)
        )

    def _linked_prose(self, max_words: int) -> str:
        text = self._prose(1 if self._chance(0.3) else max_words // 6 + 1, max_words)
        if self._chance(0.2):
            return f"{text} <a>{self._prose(1, 4)}</a> {self._prose(1, 9)}"
        return text

    def _phrase(self, max_words: int) -> str:
        if self._chance(0.15):
            return self.random.choice(BOILERPLATE_PHRASES)
        return self._prose(max_words // 8 + 1, max_words)

    def _prose(self, min_words: int, max_words: int) -> str:
        count = self.random.randint(
            min_words, self.random.randint(min_words, max_words)
        )
        start = self.random.randrange(max(len(self.words) - count, 1))
        return " ".join(self.words[start : start + count]) + "." * (
            count > 5 and self._chance(0.7)
        )

    def _chance(self, probability: float) -> bool:
        return self.random.random() < probability
