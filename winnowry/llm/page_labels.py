"""Generate training data for the HTML block classifier without manual annotation.

Pages with semantic markup are labelled from their tags and class names. To cover pages without it, words from
the corpus are also used to generate synthetic pages with known labels, both with and without semantic markup.
"""

from __future__ import annotations

import html
import math
import random
from collections.abc import Callable, Sequence
from typing import NamedTuple

from winnowry.llm.html_blocks import Block, extract_blocks


class LabelledPage(NamedTuple):
    """A page's blocks and their labels: 1 for main text, 0 for boilerplate, NaN if unknown."""

    blocks: list[Block]
    labels: list[float]


class _SectionTemplate(NamedTuple):
    tags: str
    names: str
    phrases: str = ""


# Typical tags, class name tokens and stock phrases for each type of boilerplate section.
_BOILERPLATE_TEMPLATES = {
    "header": _SectionTemplate(
        "header",
        "header masthead banner topbar branding logo hdr",
        "Skip to content|Sign in|Welcome to",
    ),
    "menu": _SectionTemplate(
        "nav menu",
        "nav navbar navigation topnav subnav menu breadcrumb breadcrumbs crumbs pagination pager",
        "Home|About|Contact",
    ),
    "notice": _SectionTemplate(
        "dialog",
        "cookie consent gdpr notice notification announcement alert popup modal overlay dialog disclaimer paywall",
        "We use cookies to improve your experience.|This site uses cookies.|By continuing you agree|Accept all cookies",
    ),
    "advert": _SectionTemplate(
        "aside",
        "ad ads adv adbox adslot advert sponsor promo promoted promotion cta",
        "Advertisement|Sponsored",
    ),
    "sidebar": _SectionTemplate(
        "aside",
        "sidebar side aside widget widgets rail complementary popular trending",
        "Most read|Popular|Archives",
    ),
    "links": _SectionTemplate(
        "aside nav",
        "related recommended teaser share sharing social tags toolbar",
        "Share this|Related articles|Read more",
    ),
    "form": _SectionTemplate(
        "form",
        "form newsletter subscribe signup search login",
        "Subscribe to our newsletter|Your email",
    ),
    "comments": _SectionTemplate(
        "",
        "comment comments discussion replies reply respond responses thread",
        "Comments|Reply|wrote:|says:|days ago",
    ),
    "footer": _SectionTemplate(
        "footer",
        "footer foot ftr copyright colophon legal contentinfo",
        "©|©|Copyright|All rights reserved.|Privacy",
    ),
}
_ARTICLE_TEMPLATE = _SectionTemplate(
    "article article main", "article post entry story content text body prose main"
)
# Class name tokens that can appear in any section of a page.
_NEUTRAL_CLASS_NAMES = "container wrapper wrap inner row col box block item list page site section content text body".split()

_BOILERPLATE_FEATURES = frozenset(
    feature
    for template in _BOILERPLATE_TEMPLATES.values()
    for feature in [
        *(f"<{tag}>" for tag in template.tags.split()),
        *(f".{name}" for name in template.names.split()),
        "<button>",
    ]
)
_HEADER_FEATURES = frozenset(["<header>", ".header"])
# All markup features used by label_by_markup.
LABELLING_FEATURES = _BOILERPLATE_FEATURES | {"<article>", "<main>", "<h1>"}

# Sentinel character prepended to every generated block of main text.
_MAIN_TEXT_MARKER = "\N{OBJECT REPLACEMENT CHARACTER}"
_FILLER_WORDS = "lorem ipsum dolor sit amet, consectetur adipiscing elit. Sed do eiusmod tempor ut labore et magna.".split()


def label_by_markup(blocks: list[Block]) -> LabelledPage:
    """Label blocks from the page's tags and class names, using NaN where the markup is ambiguous."""
    has_article = any(
        "<article>" in block.path and not block.path & _BOILERPLATE_FEATURES
        for block in blocks
    )

    def label_block(block: Block) -> float:
        boilerplate_features = block.path & _BOILERPLATE_FEATURES
        if {"<article>", "<h1>"} <= block.path:
            boilerplate_features -= _HEADER_FEATURES
        if boilerplate_features:
            return 0.0
        if "<article>" in block.path:
            return 1.0 if block.link_share < 0.5 else math.nan
        return 0.0 if has_article and not block.path & {"<main>", "<h1>"} else math.nan

    return LabelledPage(blocks, [label_block(block) for block in blocks])


def generate_pages(
    words: Sequence[str], num_pages: int, seed: int = 0
) -> list[LabelledPage]:
    """Generate labelled pages with random layouts, filled with contiguous slices of ``words``."""
    escaped_words = [
        html.escape(word)
        for word in [*words, *_FILLER_WORDS * 20]
        if _MAIN_TEXT_MARKER not in word
    ]
    generator = _LayoutGenerator(escaped_words, random.Random(seed))
    pages = []
    for _ in range(num_pages):
        blocks = extract_blocks(generator.page())
        clean_blocks = [
            block._replace(text=block.text.replace(_MAIN_TEXT_MARKER, ""))
            for block in blocks
        ]
        pages.append(
            LabelledPage(
                clean_blocks,
                [float(_MAIN_TEXT_MARKER in block.text) for block in blocks],
            )
        )
    return pages


class _LayoutGenerator:
    def __init__(self, words: Sequence[str], rng: random.Random):
        self._words, self._dice = words, rng
        self._telling = 1.0

    def page(self) -> str:
        if self._chance(0.08):
            return self._repeat(self._fragment, 1, self._dice.choice([1, 3]))
        # Probability that each section of this page gets a semantic tag or class name.
        self._telling = self._dice.choice([1.0, 1.0, 0.7, 0.0, 0.0])
        section_probability = self._dice.choice([0.0, 0.2, 0.5, 0.5, 0.8, 0.8])

        def sample_sections(*sections: str) -> str:
            shuffled = self._dice.sample(sections, len(sections))
            return "".join(
                self._surrounding(section)
                for section in shuffled
                if self._chance(section_probability)
            )

        article = self._article() if self._telling < 1 or self._chance(0.9) else ""
        body = self._maybe_boxed(
            article + sample_sections("links", "comments", "form"), ["main", "div"]
        )
        body = self._maybe_boxed(
            (sample_sections("sidebar") if self._chance(0.4) else "")
            + body
            + sample_sections("sidebar", "advert")
        )
        return self._maybe_boxed(
            sample_sections("header", "menu", "notice", "advert")
            + body
            + sample_sections("footer")
            + sample_sections("notice")
        )

    def _chance(self, probability: float) -> bool:
        return self._dice.random() < probability

    def _repeat(self, build: Callable[[], str], min_count: int, max_count: int) -> str:
        return "".join(build() for _ in range(self._dice.randint(min_count, max_count)))

    def _prose(self, min_words: int, max_words: int) -> str:
        start = self._dice.randrange(len(self._words) - max_words)
        return " ".join(
            self._words[start : start + self._dice.randint(min_words, max_words)]
        )

    def _sentences(self, min_words: int, max_words: int) -> str:
        return self._prose(min_words, max_words) + "." * self._chance(0.8)

    def _element(
        self, tags: Sequence[str], content: str, class_names: Sequence[str] = ()
    ) -> str:
        tag = self._dice.choice(tags)
        class_names = [
            *class_names,
            *self._dice.sample(_NEUTRAL_CLASS_NAMES, self._chance(0.25)),
        ]
        return (
            f'<{tag} class="{"-".join(class_names)}">{content}</{tag}>'
            if class_names
            else f"<{tag}>{content}</{tag}>"
        )

    def _maybe_boxed(self, content: str, tags: Sequence[str] = ("div",)) -> str:
        if self._chance(0.04):
            return f"<table><tr><td>{content}</td></tr></table>"
        return (
            self._element(tags, content, ["main"] * self._chance(0.1))
            if self._chance(0.35)
            else content
        )

    def _wrap(self, template: _SectionTemplate, content: str, is_semantic: bool) -> str:
        if not is_semantic:
            return self._element(["div", "div", "div", "section", "td"], content)
        class_names = [self._dice.choice(template.names.split())]
        if template.tags and self._chance(0.4):
            return self._element(
                template.tags.split(), content, class_names * self._chance(0.3)
            )
        # Boilerplate class names can contain main-text tokens, as in post-footer and article-comments.
        class_names += self._dice.sample(
            _ARTICLE_TEMPLATE.names.split(), self._chance(0.1)
        )
        return self._element(
            ["div", "div", "div", "section"] + ["p"] * ("<" not in content),
            content,
            class_names,
        )

    def _fragment(self) -> str:
        """Generate a standalone text fragment, which counts as main text regardless of length."""
        text = _MAIN_TEXT_MARKER + self._prose(1, self._dice.choice([3, 12, 200]))
        return self._element(["p", "p", "div", "h1", "body", "span"], text)

    def _links(self, max_words: int) -> str:
        if self._chance(0.3):
            separator = self._dice.choice([" ", " | ", "<br>"])
            return self._repeat(
                lambda: f"<a>{self._prose(1, max_words)}</a>{separator}", 1, 6
            )
        tag = self._dice.choice(["li", "li", "li", "div", "p", "span"])
        links = self._repeat(
            lambda: f"<{tag}><a>{self._prose(1, max_words)}</a></{tag}> ", 2, 5
        )
        return self._element(["ul", "ul", "ol"] if tag == "li" else ["div"], links)

    def _surrounding(self, section: str, is_semantic: bool = False) -> str:
        template, is_semantic = _BOILERPLATE_TEMPLATES[
            section
        ], is_semantic or self._chance(self._telling)

        def build_stock_text(max_words: int) -> str:
            phrase = (
                self._dice.choice(template.phrases.split("|"))
                if self._chance(0.3 if is_semantic else 0.5)
                else ""
            )
            return (
                f"{phrase} {self._prose(0 if phrase else 1, max_words)}"
                + "." * self._chance(max_words / 30)
            )

        def build_paragraph(max_words: int) -> str:
            return self._element(["p", "p", "div"], self._sentences(3, max_words))

        def build_comment() -> str:
            author = self._element(
                ["div", "b", "span", "a", "h4", "p"], build_stock_text(2)
            ) * (not is_semantic or self._chance(0.5))
            reply = f"<a>{build_stock_text(1)}</a>" * self._chance(0.3)
            class_names = ["comment"] * (is_semantic and self._chance(0.5))
            return self._element(
                ["div", "div", "li"] + ["article"] * is_semantic,
                author + build_paragraph(70) + reply,
                class_names,
            )

        heading = (
            self._element(["h2", "h3", "h4"], build_stock_text(2))
            if self._chance(0.5)
            else ""
        )
        if is_semantic and self._chance(0.25):
            content = heading + self._repeat(lambda: build_paragraph(90), 1, 3)
        elif section == "header":
            content = self._element(
                ["h1", "div", "a"], build_stock_text(3)
            ) + self._repeat(lambda: self._links(2), 0, 1)
        elif section == "menu":
            content = self._links(2)
        elif section in ("sidebar", "links"):
            content = (
                heading
                + self._links(8)
                + self._repeat(
                    lambda: build_paragraph(30), 0, int(section == "sidebar")
                )
            )
        elif section == "comments":
            content = heading + self._repeat(build_comment, 1, 4)
        elif section == "form":
            content = f"{self._element(['label', 'p'], build_stock_text(10))}<input><button>{self._prose(1, 2)}</button>"
        else:
            content = (
                self._element(["p", "a", "small"], build_stock_text(20))
                if self._chance(0.5)
                else build_stock_text(20)
            )
            content += self._repeat(lambda: self._links(2), 0, int(section == "footer"))
        return self._wrap(template, self._maybe_boxed(content), is_semantic)

    def _article(self) -> str:
        paragraph_tag = self._dice.choice(["p", "p", "p", "div"])

        def build_main_text(min_words: int, max_words: int) -> str:
            return _MAIN_TEXT_MARKER + self._prose(min_words, max_words)

        def build_paragraph() -> str:
            content = _MAIN_TEXT_MARKER + self._sentences(
                1, self._dice.choice([4, 30, 80, 150])
            )
            if self._chance(0.2):
                content += f" <a>{self._prose(1, 4)}</a> {self._sentences(0, self._dice.choice([2, 30]))}"
            return self._element(
                [paragraph_tag],
                (
                    self._element(["b", "em", "span"], content)
                    if self._chance(0.1)
                    else content
                ),
            )

        def build_table_row() -> str:
            return f"<tr>{self._repeat(lambda: self._element(['td', 'td', 'th'], build_main_text(1, 6)), 1, 3)}</tr>"

        builder_weights = {
            build_paragraph: 20,
            lambda: self._element(["h2", "h3", "h4"], build_main_text(1, 8))
            + build_paragraph(): 2,
            lambda: self._element(
                ["ul", "ol"],
                self._repeat(lambda: f"<li>{build_main_text(1, 25)}", 1, 4),
            ): 1,
            lambda: self._element(
                ["blockquote", "pre", "figcaption", "dd", "dt"], build_main_text(2, 50)
            ): 1,
            lambda: self._element(
                ["blockquote", "section", "div", "figure"],
                self._repeat(build_paragraph, 1, 3),
            ): 1,
            lambda: f"<table>{self._repeat(build_table_row, 1, 2)}</table>": 0.5,
            lambda: self._surrounding(
                self._dice.choice(["advert", "advert", "form", "notice", "sidebar"]),
                True,
            ): 2,
            lambda: self._surrounding("links"): 0.6,
        }
        num_elements = self._dice.choice([0, 1, 2, 4, 6, 9, 14, 24])
        body = build_paragraph() + "".join(
            build()
            for build in self._dice.choices(
                list(builder_weights), builder_weights.values(), k=num_elements
            )
        )
        if self._chance(0.1):
            body = self._repeat(
                lambda: f"{_MAIN_TEXT_MARKER}{self._sentences(1, 120)}<br>", 1, 4
            )
        title = (
            self._element(["h1", "h1", "h1", "h2"], build_main_text(1, 12))
            if self._chance(0.75)
            else ""
        )
        trailing_sections = "".join(
            self._surrounding(section, True)
            for section in ("footer", "comments")
            if self._chance(0.1)
        )
        if title.startswith("<h1") and self._chance(0.15 * self._telling):
            return f"<article><header>{title}</header>{self._maybe_boxed(body)}{trailing_sections}</article>"
        content = title + self._maybe_boxed(body) + trailing_sections
        return (
            self._wrap(_ARTICLE_TEMPLATE, content, self._chance(self._telling))
            if self._chance(0.85)
            else content
        )
