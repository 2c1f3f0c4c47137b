"""Generate labelled HTML pages for training a main-content extractor without manual annotation.

Pages that mark up their article with semantic elements can be labelled automatically, but a model trained only on
those would overfit to that markup. Filler text is therefore also rendered into synthetic layouts whose labels are
known by construction: with semantic elements, descriptive class names, misleading class names, or no hints at all.
"""

import random
import re
from html import escape
from itertools import count, islice

from tripleshard.llm.html_blocks import FEATURE_BITS, Block
from tripleshard.llm.html_names import AMBIGUOUS_WORDS, CONTENT, HINT_WORDS

_ARTICLE_MASK = FEATURE_BITS["in article"] | FEATURE_BITS["in main"]
_HEADER_MASK = FEATURE_BITS["in header"] | FEATURE_BITS["in .header"]
_BOILERPLATE_MASK = FEATURE_BITS["in doubtful furniture"] | sum(
    FEATURE_BITS[f"in {name}"]
    for name in "aside button dialog footer form nav .advert .comments .footer .menu .notice .sharing .sidebar".split()
)

# The features depend on the length of a text rather than its vocabulary, so placeholder words are sufficient.
FILLER_WORDS = [
    letter * length for letter in "abcdefg" for length in (3, 7, 2, 5, 9, 4, 6)
]

_BOILERPLATE_WORDS = [
    word
    for category, words in HINT_WORDS.items()
    if category != CONTENT
    for word in words.split()
]

_SINGLE_ELEMENT_PATTERN = re.compile(r"<(p|ul)>(?:(?!</\1>).)*</\1>")
_SEMANTIC_TAGS = {
    "menu": "nav",
    "sidebar": "aside",
    "footer": "footer",
    "header": "header",
    "comments": "section",
}


def extract_semantic_main_text(blocks: list[Block]) -> str | None:
    """Return the article text marked by semantic elements, or None if it is at most a third of the page's text."""
    region_mask = (
        FEATURE_BITS["in article"]
        if any(block.features & FEATURE_BITS["in article"] for block in blocks)
        else _ARTICLE_MASK
    )
    text = "\n".join(
        block.text
        for block in blocks
        if block.features & region_mask and not block.features & _BOILERPLATE_MASK
        if block.features & FEATURE_BITS["in h1"] or not block.features & _HEADER_MASK
    )
    return text if 3 * len(text) > sum(len(block.text) for block in blocks) else None


class RandomLayout:
    """A synthetic page. ``html`` and ``main_text`` are deterministic for the given words and seed."""

    def __init__(self, words: list[str], seed: int):
        self._random = random.Random(seed)
        self._words = (
            words[index % len(words)]
            for index in count(self._random.randrange(len(words)))
        )
        self._style = self._random.choice(["semantic", "named", "named", "bare"])
        self._paragraph_tag = self._random.choice(["p"] * 8 + ["div", "section"])
        self._main_lines: list[str] = []
        self._misleads = self._chance(0.4)

        headline = self._phrase(2, 10)
        main_column = self._content(headline) + self._some(
            0.3, self._sharing, self._advert, self._sidebar, self._comments
        )
        if self._chance(0.5):
            main_column = (
                f"<main>{main_column}</main>"
                if self._style == "semantic"
                else self._box("content", main_column)
            )
        # Some sites mark up the article but not the surrounding boilerplate.
        if self._chance(0.2):
            self._style = "bare"
        columns = [
            self._some(0.3, self._sidebar),
            main_column,
            self._some(0.4, self._sidebar, self._comments),
        ]
        top = self._some(0.6, self._notice, self._header, self._menu, self._advert)
        bottom = (
            self._some(0.2, self._form)
            + self._some(0.85, self._footer)
            + self._some(0.2, self._notice)
        )
        body = top + "".join(columns) + bottom
        if self._style != "semantic" and self._chance(0.2):
            bottom = (
                bottom if self._chance(0.6) else f"&copy; {escape(self._phrase(1, 12))}"
            )
            body = f"<table><tr><td>{top}<tr><td>{'<td>'.join(columns)}<tr><td>{bottom}</table>"
        wrapper = self._random.choice(
            [
                "",
                "",
                "",
                "",
                "<div>",
                "<div>",
                "<form>",
                '<div class="page with-sidebar">',
            ]
        )
        title = self._random.choice(
            [headline, f"{headline} | {self._phrase(1, 2)}", self._phrase(1, 4)]
        )
        self.html = f"<html><head><title>{escape(title)}</title></head><body>{wrapper}{body}</body></html>"
        self.main_text = "\n".join(self._main_lines)

    def _content(self, headline: str) -> str:
        heading = (
            self._main_block(self._random.choice(["h1", "h1", "h1", "h2"]), headline)
            if self._chance(0.9)
            else ""
        )
        if self._style != "bare" and self._chance(0.2):
            heading = self._box("header", heading)
        builders = [self._paragraph] * 14 + [
            self._subheading,
            self._list,
            self._quotation,
            self._table,
            self._inset,
        ]
        builders += [self._topic] * 4 * self._misleads
        if self._chance(0.1):
            builders = [self._topic]
        if self._chance(0.12):
            builders = [lambda: self._main_block("span", self._prose()) + "<br>"]
        body = builders[0]() + "".join(
            self._random.choice(builders)() for _ in range(self._size(1, 20) - 1)
        )
        if self._chance(0.35):
            body = self._box("content", body)
        trailer_builders = (
            self._sharing,
            self._sidebar,
            self._footer,
            self._comments,
            self._menu,
        )
        trailer = self._some(0.12 * (self._style != "bare"), *trailer_builders)
        if self._style != "semantic":
            return (
                self._box("content", heading + body + trailer)
                if self._chance(0.9)
                else heading + body
            )
        tag = self._random.choice(["article", "article", "main"])
        return (
            f'<{tag} class="{self._misleading_name()}">{heading}{body}{trailer}</{tag}>'
        )

    def _misleading_name(self) -> str:
        if not self._misleads or self._chance(0.3):
            return ""
        template = self._random.choice(["{}", "has-{}", "tag-{}", "post {}-open"])
        return template.format(self._random.choice(_BOILERPLATE_WORDS))

    def _topic(self) -> str:
        """Generate an article section whose id or class may look like boilerplate."""
        word = self._random.choice(
            [word for word in _BOILERPLATE_WORDS if word not in HINT_WORDS["comments"]]
        )
        ambiguous_word = self._random.choice(sorted(AMBIGUOUS_WORDS))
        attrs = [
            "",
            f'id="{word}"',
            f'id="{ambiguous_word}"',
            f'class="{ambiguous_word}"',
            f'class="{word}-study"',
        ]
        attr = self._random.choice(attrs)
        heading_tag = self._random.choice(["h2", "h3", None])
        inner_html = (
            self._main_block(heading_tag, self._phrase(1, 4)) if heading_tag else ""
        )
        if heading_tag and self._chance(0.2):
            return inner_html.replace(">", f" {attr}>", 1) + self._paragraph()
        inner_html += "".join(self._paragraph() for _ in range(self._size(1, 5)))
        tag = "section" if attr == attrs[1] else self._random.choice(["section", "div"])
        return f"<{tag} {attr}>{inner_html}</{tag}>"

    def _main_block(self, tag: str, text: str) -> str:
        self._main_lines.append(text)
        return self._element(tag, text)

    def _element(self, tag: str, text: str) -> str:
        words = escape(text).split()
        if tag != "a" and len(words) > 3 and self._chance(0.25):
            link_index = self._random.randrange(len(words))
            words[link_index] = f'<a href="/">{words[link_index]}</a>'
        return f"<{tag}>{' '.join(words)}</{tag}>"

    def _paragraph(self) -> str:
        paragraph = self._main_block(
            "div" if self._paragraph_tag == "div" else "p", self._prose()
        )
        return (
            f"<section>{paragraph}</section>"
            if self._paragraph_tag == "section"
            else paragraph
        )

    def _subheading(self) -> str:
        section = (
            self._main_block(
                self._random.choice(["h2", "h3", "h4"]), self._phrase(1, 8)
            )
            + self._paragraph()
        )
        return f"<section>{section}</section>" if self._chance(0.3) else section

    def _list(self) -> str:
        items = "".join(
            self._main_block("li", self._phrase(1, 20)) for _ in range(self._size(2, 6))
        )
        return "<{0}>{1}</{0}>".format(self._random.choice(["ul", "ol"]), items)

    def _quotation(self) -> str:
        return self._main_block(
            self._random.choice(["blockquote", "pre", "figcaption", "dd"]),
            self._prose(),
        )

    def _table(self) -> str:
        rows = (
            "".join(self._main_block(tag, self._phrase(1, 6)) for _ in range(2))
            for tag in ("th", "td")
        )
        return f"<table><tr>{'<tr>'.join(rows)}</table>"

    def _inset(self) -> str:
        """Generate a boilerplate block to embed in the article body."""
        extra_builders = (
            [self._advert, self._advert, self._sidebar, self._notice]
            if self._style != "bare"
            else []
        )
        return self._random.choice([self._sharing, self._form, *extra_builders])()

    def _menu(self) -> str:
        return self._box("menu", self._links(1, 3))

    def _sharing(self) -> str:
        return self._box("sharing", self._links(1, 2))

    def _header(self) -> str:
        site_name = self._furniture(self._random.choice(["h1", "div", "a"]), 1, 3)
        return self._box(
            "header",
            site_name
            + self._furniture("p", 3, 12) * self._chance(0.4)
            + self._some(0.5, self._menu),
        )

    def _footer(self) -> str:
        prefix = self._random.choice(["&copy; ", "<p>&copy; ", "<p>", ""])
        return self._box(
            "footer",
            self._links(1, 3) * self._chance(0.4) + prefix + escape(self._prose(30)),
        )

    def _advert(self) -> str:
        return self._box(
            "advert", self._furniture(self._random.choice(["a", "p", "span"]), 2, 30)
        )

    def _notice(self) -> str:
        text = self._furniture(self._random.choice(["p", "span"]), 5, 50)
        return self._box(
            "notice", text + self._furniture("button", 1, 2) * self._chance(0.6)
        )

    def _form(self) -> str:
        intro = self._furniture(self._random.choice(["h3", "p"]), 2, 20) * self._chance(
            0.5
        )
        return f"<form>{intro}{self._furniture('label', 1, 5)}<input>{self._furniture('button', 1, 2)}</form>"

    def _sidebar(self) -> str:
        heading = self._furniture(
            self._random.choice(["h2", "h3", "h4"]), 1, 4
        ) * self._chance(0.7)
        teasers = "".join(
            self._furniture("p", 5, 70) for _ in range(self._size(1, 4) - 1)
        )
        return self._box(
            "sidebar",
            heading + teasers + self._links(2, 9) * (not teasers or self._chance(0.6)),
        )

    def _comments(self) -> str:
        def build_comment() -> str:
            author = self._furniture(
                self._random.choice(["a", "b", "div", "h4"]), 1, 3
            ) * self._chance(0.8)
            text = author + self._furniture(
                self._random.choice(["p", "p", "div"]), 3, 90
            )
            tag = self._random.choice(
                ["article" if self._style == "semantic" else "div", "li", None, None]
            )
            return f"<{tag}>{text}</{tag}>" if tag else self._box("comments", text)

        heading = self._furniture(
            self._random.choice(["h2", "h3"]), 1, 3
        ) * self._chance(0.7)
        comments = "".join(build_comment() for _ in range(self._size(1, 7)))
        if self._chance(0.3):
            comments = "<{0}>{1}</{0}>".format(
                self._random.choice(["ul", "ol"]), comments
            )
        return self._box("comments", heading + comments + self._some(0.3, self._form))

    def _links(self, min_words: int, max_words: int) -> str:
        links = [
            f'<a href="/">{escape(self._phrase(min_words, max_words))}</a>'
            for _ in range(self._size(2, 8))
        ]
        return (
            f"<ul><li>{'<li>'.join(links)}</ul>"
            if self._chance(0.6)
            else f"<div>{' | '.join(links)}</div>"
        )

    def _furniture(self, tag: str, min_words: int, max_words: int) -> str:
        punctuation = "." * (max_words > 10 and self._chance(0.8))
        return self._element(tag, self._phrase(min_words, max_words) + punctuation)

    def _box(self, category: str, inner_html: str) -> str:
        tag = (
            _SEMANTIC_TAGS.get(category, "div") if self._style == "semantic" else "div"
        )
        use_hint = self._style != "bare" and (
            tag in ("div", "section") or self._chance(0.3)
        )
        class_name = (
            self._random.choice(HINT_WORDS[category].split()) if use_hint else "box"
        )
        if category == CONTENT:
            class_name = f"{class_name} {self._misleading_name()}"
        elif use_hint and self._chance(0.15):
            class_name = f"theme-{class_name}"
        if (
            use_hint
            and category != "content"
            and _SINGLE_ELEMENT_PATTERN.fullmatch(inner_html)
            and self._chance(0.4)
        ):
            return inner_html.replace(">", f' class="{class_name}">', 1)
        return f'<{tag} class="{class_name}">{inner_html}</{tag}>'

    def _some(self, probability: float, *builders) -> str:
        return "".join(builder() for builder in builders if self._chance(probability))

    def _prose(self, max_words: int = 150) -> str:
        return self._phrase(
            1 if self._chance(0.2) else 10, max_words
        ) + "." * self._chance(0.9)

    def _phrase(self, min_words: int, max_words: int) -> str:
        text = " ".join(islice(self._words, self._size(min_words, max_words)))
        return text.rstrip(".!? ") or text

    def _size(self, min_size: int, max_size: int) -> int:
        """Sample a size from a log-uniform distribution, so small sizes are more likely."""
        return int(min_size * ((max_size + 1) / min_size) ** self._random.random())

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
