"""Synthetic HTML pages with ground-truth main text, for training without labelled real pages.

Only the DOM structure matters, so the pages contain placeholder words. Sections are marked with
semantic tags, with descriptive class names, or not at all. A few pages have no article, and a few
contain only the main text.
"""

from __future__ import annotations

import random
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tableferry.llm.columns import make_elementwise_udf, expand_struct
from tableferry.llm.extraction.roles import TAGS, TOKENS, Role

_NEUTRAL_NAMES = ("", "", "row", "col", "box", "wrap", "inner", "c12")
_WRAPPER_NAMES = (
    "page",
    "container",
    "content",
    "sidebar-layout",
    "site ads-enabled",
    "nav-open",
)


def practice_pages(
    spark: SparkSession, n_pages: int = 1000, first_seed: int = 0
) -> DataFrame:
    """Generate `n_pages` rows of `id`, `html` and `main_text`, deterministic for each seed."""
    generate_page_udf = make_elementwise_udf(
        practice_page, "html string, main_text string"
    )
    return expand_struct(
        spark.range(first_seed, first_seed + n_pages), generate_page_udf(col("id"))
    )


def practice_page(seed: int) -> tuple[str, str]:
    """Generate one synthetic page and return its HTML and main text."""
    return _PageWriter(seed).page()


class _PageWriter:
    def __init__(self, seed: int):
        self._random = random.Random(seed)
        styles = ["tags", "names", "none"]
        self._style = self._random.choices(styles, weights=[5, 4, 1.5])[0]
        self._main_text: list[str] = []

    def page(self) -> tuple[str, str]:
        if self._style == "none" and self._chance(0.1):
            text = self._main(1, 250)
            return text, text
        article = (
            "" if self._style != "none" and self._chance(0.07) else self._article()
        )
        if article.startswith("<article") and self._chance(0.2):
            # Some sites use semantic markup only for the article.
            self._style = "none"
        before = self._some(0.55, self._header, self._menu, self._notice, self._advert)
        middle = article + self._some(0.25, self._comments, self._teasers, self._form)
        if self._chance(0.35):
            middle = self._part(
                Role.MAIN, self._some(0.2, self._menu, self._advert) + middle
            )
        middle = (
            self._some(0.2, self._sidebar) + middle + self._some(0.35, self._sidebar)
        )
        after = self._some(0.15, self._advert, self._notice) + self._some(
            0.85, self._footer
        )
        body = self._wrapped(before + self._wrapped(middle) + after)
        if self._chance(0.03):
            body = f"<form>{body}</form>"
        return f"<html><body>{body}</body></html>", " ".join(self._main_text)

    def _article(self) -> str:
        headline = ""
        if self._chance(0.85):
            headline = _render_element(
                self._pick("h1", "h1", "h1", "h1", "h2"), self._main(1, 12)
            )
            if self._style != "none" and self._chance(0.15):
                headline = self._part(Role.HEADER, headline)
        blocks = [self._paragraph()]
        for _ in range(self._count(1, 24) - 1):
            if self._style != "none" and self._chance(0.12):
                blocks.append(self._insert())
            blocks.append(
                self._paragraph() if self._chance(0.75) else self._other_block()
            )
        body = "".join(blocks)
        if self._chance(0.3):
            body = self._part(Role.CONTENT, body)
        elif self._style != "none" and self._chance(0.05):
            # Page builders add a "widget" class to every container, including the main content.
            for _ in range(self._count(1, 2)):
                body = _render_element("div", body, "widget")
        if self._style != "none":
            body += self._some(0.1, self._comments, self._footer, self._teasers)
        if self._chance(0.06):
            return headline + body
        return self._part(Role.ARTICLE, headline + body)

    def _paragraph(self) -> str:
        text = self._main(1, 250)
        while self._chance(0.15):
            text += f' <a href="/">{self._main(1, 6)}</a> {self._main(1, 30)}'
        if self._style != "none" and self._chance(0.02):
            css_class = self._name(self._pick(Role.ADVERT, Role.HIDDEN))
            text += f' <span class="{css_class}">{self._filler(1, 8)}</span> {self._main(1, 30)}'
        return _render_element("p" if self._chance(0.93) else "div", text)

    def _other_block(self) -> str:
        def render_items(tag: str, max_words: int) -> str:
            return self._repeat(
                2, 5, lambda: _render_element(tag, self._main(1, max_words))
            )

        kinds = (
            "h2",
            "h3",
            "blockquote",
            "pre",
            "ul",
            "table",
            "section",
            "figure",
            "a",
            "bare",
        )
        match self._pick(*kinds):
            case "h2" | "h3" as tag:
                return _render_element(tag, self._main(1, 10))
            case "blockquote":
                return _render_element("blockquote", self._paragraph())
            case "pre":
                return _render_element("pre", self._main(3, 60))
            case "ul":
                return _render_element("ul", render_items("li", 30))
            case "table":
                return _render_element(
                    "table",
                    self._repeat(
                        1, 3, lambda: _render_element("tr", render_items("td", 6))
                    ),
                )
            case "section":
                heading = _render_element("h2", self._main(1, 8))
                return _render_element(
                    "section", heading + self._repeat(1, 3, self._paragraph)
                )
            case "figure":
                return _render_element(
                    "figure", "<img>" + _render_element("figcaption", self._main(2, 20))
                )
            case "a":
                return f'<p><a href="/">{self._main(1, 8)}</a></p>'
        return f" {self._main(3, 80)} <br>"

    def _insert(self) -> str:
        """Generate a boilerplate element to insert between article blocks."""
        hidden = f'<div style="display:none">{self._prose(2, 60)}</div>'
        writers = (
            self._advert,
            self._advert,
            self._sidebar,
            self._form,
            self._notice,
            self._menu,
        )
        return hidden if self._chance(0.1) else self._pick(*writers)()

    def _header(self) -> str:
        tag = self._pick("h1", "div", "div", "p")
        site_name = _render_element(tag, self._pick(self._link, self._filler)(1, 5))
        extras = self._some(0.4, lambda: self._prose(3, 25), self._menu, self._form)
        return self._part(Role.HEADER, site_name + extras)

    def _menu(self) -> str:
        return self._part(
            Role.MENU, self._some(0.15, lambda: self._prose(1, 6)) + self._links(3)
        )

    def _notice(self) -> str:
        button = self._some(0.5, lambda: _render_element("button", self._filler(1, 2)))
        return self._part(Role.NOTICE, self._prose(4, 70) + button)

    def _advert(self) -> str:
        if self._style != "none" and self._chance(0.15):
            return f'<p class="{self._name(Role.ADVERT)}">{self._filler(1, 60)}</p>'
        return self._part(
            Role.ADVERT, self._pick(self._prose, self._prose, self._link)(1, 60)
        )

    def _form(self) -> str:
        controls = _render_element("label", self._filler(1, 4)) + _render_element(
            "button", self._filler(1, 2)
        )
        return self._part(
            Role.FORM, self._some(0.6, lambda: self._prose(3, 40)) + controls
        )

    def _sidebar(self) -> str:
        heading = self._some(0.6, lambda: _render_element("h3", self._filler(1, 4)))
        write_item = self._pick(
            lambda: self._links(10), lambda: self._prose(5, 120), self._teaser
        )
        return self._part(Role.SIDEBAR, heading + self._repeat(1, 3, write_item))

    def _teasers(self) -> str:
        return self._part(Role.SIDEBAR, self._repeat(1, 4, self._teaser))

    def _teaser(self) -> str:
        inner = _render_element("h3", self._link(2, 10)) + self._prose(5, 30)
        return (
            self._part(Role.ARTICLE, inner)
            if self._chance(0.4)
            else _render_element("div", inner)
        )

    def _comments(self) -> str:
        tag = self._pick("div", "li", "article" if self._style == "tags" else "div")
        has_class = self._style != "none" and self._chance(0.7)

        def render_comment() -> str:
            author = self._some(
                0.7,
                lambda: _render_element("div", self._link(1, 2) + self._filler(1, 4)),
            )
            text = self._repeat(1, 2, lambda: self._prose(2, 200))
            inner = author + (
                self._part(Role.CONTENT, text) if self._chance(0.3) else text
            )
            return _render_element(
                tag, inner, self._name(Role.COMMENTS) if has_class else ""
            )

        thread = self._repeat(1, 8, render_comment)
        if has_class and self._chance(0.2):
            return thread
        heading = self._some(
            0.6, lambda: _render_element(self._pick("h2", "h3"), self._filler(1, 3))
        )
        return self._part(Role.COMMENTS, heading + thread + self._some(0.3, self._form))

    def _footer(self) -> str:
        return self._part(
            Role.FOOTER, self._some(0.4, lambda: self._links(3)) + self._prose(2, 70)
        )

    def _part(self, role: Role, inner: str) -> str:
        """Wrap `inner` in an element that indicates `role` in this page's markup style."""
        if self._chance(0.12):
            inner = _render_element("div", inner, self._pick(*_NEUTRAL_NAMES))
        if self._style == "none" or role in Role.STORY and self._chance(0.08):
            return _render_element("div", inner, self._pick(*_NEUTRAL_NAMES))
        css_class = self._name(role if role in TOKENS else Role.CONTENT)
        if self._style == "tags" and role in TAGS and self._chance(0.9):
            return _render_element(
                TAGS[role].split()[0], inner, css_class if self._chance(0.25) else ""
            )
        return _render_element(self._pick("div", "div", "section"), inner, css_class)

    def _wrapped(self, inner: str) -> str:
        while self._chance(0.25):
            css_classes = _NEUTRAL_NAMES if self._style == "none" else _WRAPPER_NAMES
            inner = _render_element("div", inner, self._pick(*css_classes))
        return (
            f"<table><tr><td>{inner}</td></tr></table>" if self._chance(0.03) else inner
        )

    def _name(self, role: Role) -> str:
        return self._pick(*TOKENS[role].split()) + self._pick(
            "", "", "", "", "-box", "-content"
        )

    def _links(self, max_words: int) -> str:
        if self._chance(0.3):
            return self._repeat(
                2, 7, lambda: self._link(1, max_words) + self._pick("", "|")
            )
        return _render_element(
            "ul",
            self._repeat(2, 7, lambda: _render_element("li", self._link(1, max_words))),
        )

    def _link(self, min_words: int, max_words: int) -> str:
        return f' <a href="/">{self._filler(min_words, max_words)}</a> '

    def _prose(self, min_words: int, max_words: int) -> str:
        text = self._filler(min_words, max_words) + self._some(
            0.2, lambda: self._link(1, 4)
        )
        return _render_element("p", text) if self._chance(0.55) else f" {text} "

    def _main(self, min_words: int, max_words: int) -> str:
        self._main_text.append(self._filler(min_words, max_words, letter="m"))
        return self._main_text[-1]

    def _filler(self, min_words: int, max_words: int, letter: str = "x") -> str:
        n_words = self._count(min_words, max_words)
        word_lengths = self._random.choices(range(1, 10), k=n_words)
        punctuation = self._random.choices(
            ["", ",", "."], weights=[12, 1, 1], k=n_words
        )
        return " ".join(
            letter * length + mark for length, mark in zip(word_lengths, punctuation)
        )

    def _some(self, probability: float, *writers: Callable[[], str]) -> str:
        return "".join(write() for write in writers if self._chance(probability))

    def _repeat(self, min_count: int, max_count: int, write: Callable[[], str]) -> str:
        return "".join(write() for _ in range(self._count(min_count, max_count)))

    def _count(self, min_count: int, max_count: int) -> int:
        """Sample an integer from a log-uniform distribution, which favours small values."""
        return int(min_count * ((max_count + 1) / min_count) ** self._random.random())

    def _pick[Option](self, *options: Option) -> Option:
        return self._random.choice(options)

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability


def _render_element(tag: str, inner: str, css_class: str = "") -> str:
    return (
        f'<{tag} class="{css_class}">{inner}</{tag}>'
        if css_class
        else f"<{tag}>{inner}</{tag}>"
    )
