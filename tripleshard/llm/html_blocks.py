"""Split a web page into leaf blocks and extract features from each block's ancestors and text.

A block is the text between two block-level tags or line breaks. Its features are stored as an integer bitmask.

No class, id or role is decisive on its own. A region marked as boilerplate also gets features for the hint's
confidence, whether it wraps the article or is nested in it, and whether it contains only prose. The model weighs
these features together.
"""

import re
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import accumulate
from typing import NamedTuple, Self

from tripleshard.llm.html_names import CONTENT, HINT_WORDS, Hints, extract_hints

# HTML elements grouped by their role in a page.
_NON_RENDERED_TAGS = frozenset(
    "audio canvas iframe noscript object script select style svg template textarea title video".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_PARAGRAPH_TAGS = frozenset(
    "blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre summary ul".split()
)
_LANDMARK_TAGS = (
    "article",
    "aside",
    "dialog",
    "footer",
    "form",
    "header",
    "main",
    "nav",
)
_CONTAINER_TAGS = frozenset(
    "address body center details div fieldset menu section table td th tr".split()
) | {*_LANDMARK_TAGS}
_CONTROL_TAGS = frozenset(["button", "label", "legend"])
_BLOCK_BOUNDARY_TAGS = _PARAGRAPH_TAGS | _CONTAINER_TAGS | _CONTROL_TAGS | {"br", "hr"}

# Start tag -> (open sibling tags it implicitly closes, enclosing tags that limit the search for them).
_IMPLIED_END_TAGS = {
    "li": (("li",), ("menu", "ol", "ul")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
    "a": (("a",), ("table",)),
}

_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_TAG_START_PATTERN = re.compile("<[A-Za-z/!?]")

# Python rejects integers with thousands of digits. Eight digits already exceed the Unicode range, so truncating is safe.
_LONG_CHAR_REF_PATTERN = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

_WORD_COUNT_THRESHOLDS = (2, 4, 8, 16, 32, 64)
_LINK_DENSITY_THRESHOLDS = (0.001, 0.3, 0.8)
_REGIONS = [*_LANDMARK_TAGS, *(f".{hint}" for hint in HINT_WORDS)]
_TRUSTS = ("doubtful", "sure")
_PLACES = ("outside", "inside")
_KINDS = ("mixed", "prose")

FEATURES = [
    "always",
    *(
        f"in {name}"
        for name in dict.fromkeys(
            [*sorted(_BLOCK_BOUNDARY_TAGS - _VOID_TAGS - {"body"}), *_REGIONS]
        )
    ),
    *(f"nearest {name}" for name in _REGIONS),
    *(f"words {bucket}" for bucket in range(len(_WORD_COUNT_THRESHOLDS) + 1)),
    *(f"links {bucket}" for bucket in range(len(_LINK_DENSITY_THRESHOLDS) + 1)),
    *(
        "sentence",
        "copyright",
        "repeats title",
        "fullest container",
        "under fullest",
        "around fullest",
        "after h1",
    ),
    *(
        "in furniture",
        "outside named article",
        "in story",
        "like the lead",
        "under a wrapper",
        "in doubtful furniture",
    ),
    *(f"mentions .{hint}" for hint in HINT_WORDS if hint != CONTENT),
    *(
        f"{confidence} {position} {kind}"
        for confidence in _TRUSTS
        for position in _PLACES
        for kind in _KINDS
    ),
]
FEATURE_BITS = {name: 1 << index for index, name in enumerate(FEATURES)}

_SEMANTIC_ARTICLE_MASK = FEATURE_BITS["in article"] | FEATURE_BITS["in main"]
_HINTED_ARTICLE_MASK = _SEMANTIC_ARTICLE_MASK | FEATURE_BITS["in .content"]
_HEADING_MASK = sum(FEATURE_BITS[f"in h{level}"] for level in range(1, 7))
_NON_PROSE_MASK = (
    FEATURE_BITS["links 2"]
    | FEATURE_BITS["links 3"]
    | FEATURE_BITS["copyright"]
    | sum(FEATURE_BITS[f"in {tag}"] for tag in _CONTROL_TAGS)
)
_FEW_WORDS_MASK = (
    FEATURE_BITS["words 0"] | FEATURE_BITS["words 1"] | FEATURE_BITS["words 2"]
)


class Block(NamedTuple):
    text: str
    features: int
    joined: bool
    """Whether the block is in the same container as the previous block."""


@dataclass(slots=True, eq=False)
class _ElementSpan:
    """An element covering block indices ``[first, end)``. ``outer`` is its nearest ancestor of the same span type."""

    first: int
    outer: Self | None
    tag: str = ""
    end: float = float("inf")

    def holds(self, block_index: int | None) -> bool:
        return block_index is not None and self.first <= block_index < self.end

    def outwards(self) -> Iterator[Self]:
        span = self
        while span:
            yield span
            span = span.outer


@dataclass(slots=True, eq=False)
class _Container(_ElementSpan):
    """An element that groups paragraphs. A ``nameless`` div or section with a single block counts as a paragraph."""

    nameless: bool = False
    plain_chars: int = 0

    def grouping(self) -> "_Container":
        return next(
            span
            for span in self.outwards()
            if not span.nameless or span.end - span.first != 1
        )


@dataclass(slots=True, eq=False)
class _Region(_ElementSpan):
    """A landmark or hinted element. ``own`` features apply to its own blocks, ``inherited`` ones to all descendants."""

    hints: Hints = Hints()
    own: int = 0
    inherited: int = 0

    @property
    def names(self) -> set[str]:
        return {self.tag} & {*_LANDMARK_TAGS} | {f".{hint}" for hint in self.hints.sure}

    @property
    def furniture(self) -> set[str]:
        return self.names - {"article", "main", f".{CONTENT}"}


class _RawBlock(NamedTuple):
    text: str
    features: int
    tag: str
    container: _Container
    region: _Region


class _OpenElement(NamedTuple):
    tag: str
    block_tag: str
    ancestors: int
    container: _Container
    region: _Region
    shown: bool


def extract_leaf_blocks(html: str) -> list[Block]:
    """Return the visible blocks in document order, with character references decoded and whitespace collapsed."""
    parser = _BlockReader()
    parser.feed(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", _strip_truncated_tag(html)))
    parser.close()
    parser.end_block()
    return _PageContext(parser).blocks() if parser.found else []


class _PageContext:
    """Computes the block features that require the fully parsed page.

    ``_fullest`` is the container with the most non-link text. ``_lead`` is the index of the first prose block after
    the headline. ``_story`` is the lead's enclosing article element, or else the smallest container that includes
    both the headline and the lead.
    """

    def __init__(self, parser: "_BlockReader"):
        self._found = parser.found
        self._title = " ".join("".join(parser.title).split())
        self._containers = [block.container.grouping() for block in self._found]
        for block, container in zip(self._found, self._containers):
            container.plain_chars += block.container.plain_chars * (
                block.container is not container
            )
        self._fullest = max(
            self._containers, key=lambda container: container.plain_chars
        )
        self._heart = self._containers.index(self._fullest)
        self._lead, self._story = self._find_story(parser.regions)
        self._lead_tag = None if self._lead is None else self._found[self._lead].tag
        blocks_to_check = (
            self._found if self._lead is None else [self._found[self._lead]]
        )
        self._names_article = any(
            block.features & _HINTED_ARTICLE_MASK for block in blocks_to_check
        )
        self._others_before = [
            0,
            *accumulate(not self._is_prose(block) for block in self._found),
        ]
        for region in parser.regions:
            self._describe(region)

    def blocks(self) -> list[Block]:
        blocks = []
        prev_container = None
        seen_features = 0
        main_container = self._fullest
        for index, (block, container) in enumerate(zip(self._found, self._containers)):
            features = block.features | block.region.own | block.region.inherited
            if container is main_container:
                features |= FEATURE_BITS["fullest container"]
            elif main_container.holds(index):
                features |= FEATURE_BITS["under fullest"]
            elif container.holds(main_container.first):
                features |= FEATURE_BITS["around fullest"]
            if 2 * len(block.text) >= len(self._title) and block.text in self._title:
                features |= FEATURE_BITS["repeats title"]
            if self._names_article and not features & _HINTED_ARTICLE_MASK:
                features |= FEATURE_BITS["outside named article"]
            if self._story and self._story.holds(index):
                features |= FEATURE_BITS["in story"] | FEATURE_BITS["like the lead"] * (
                    block.tag == self._lead_tag
                )
            if seen_features & FEATURE_BITS["in h1"]:
                features |= FEATURE_BITS["after h1"]
            blocks.append(Block(block.text, features, container is prev_container))
            prev_container = container
            seen_features = seen_features | features
        return blocks

    def _find_story(
        self, regions: list[_Region]
    ) -> tuple[int | None, _ElementSpan | None]:
        excluded_regions = set()
        for region in regions:
            if (
                region.outer in excluded_regions
                or region.furniture
                and not region.holds(self._heart)
            ):
                excluded_regions.add(region)
        candidates = [
            (index, block.features)
            for index, block in enumerate(self._found)
            if block.region not in excluded_regions
        ]
        prose_indices = [
            index
            for index, features in [
                candidate
                for candidate in candidates
                if candidate[1] & _SEMANTIC_ARTICLE_MASK
            ]
            or candidates
            if not features & (_NON_PROSE_MASK | _HEADING_MASK)
            and (features & FEATURE_BITS["sentence"] or not features & _FEW_WORDS_MASK)
        ]
        if not prose_indices:
            return None, None
        body_index = next(
            (
                index
                for index in prose_indices
                if self._containers[index] is self._fullest
            ),
            prose_indices[0],
        )
        # Without a headline, a long text marked as boilerplate is the lead only if no other prose precedes it.
        fallback_index = (
            prose_indices[0]
            if any(
                region.furniture for region in self._found[body_index].region.outwards()
            )
            else body_index
        )
        headline_index = next(
            (
                index
                for index in reversed(range(body_index))
                if self._found[index].tag == "h1"
            ),
            fallback_index,
        )
        lead_index = next(index for index in prose_indices if index >= headline_index)
        articles = (
            span
            for span in self._found[lead_index].container.outwards()
            if span.tag == "article"
        )
        return lead_index, next(articles, None) or next(
            s
            for s in self._containers[lead_index].outwards()
            if s.holds(headline_index)
        )

    def _is_prose(self, block: _RawBlock) -> bool:
        """Return whether a block could be article text, as opposed to a link, a byline or a nested post."""
        if block.region.tag == "article" and not block.region.holds(self._lead):
            return False
        is_paragraph = block.tag in _PARAGRAPH_TAGS or block.tag in ("td", "th")
        resembles_lead = (
            block.tag == self._lead_tag and not block.features & _FEW_WORDS_MASK
        )
        return (is_paragraph or resembles_lead) and not block.features & _NON_PROSE_MASK

    def _describe(self, region: _Region) -> None:
        """Set the region's feature masks. Its parent region must be processed first."""
        names, boilerplate, weak_hints = (
            region.names,
            region.furniture,
            region.hints.doubtful,
        )
        region.own, region.inherited = region.outer.own, region.outer.inherited
        if (
            (boilerplate or weak_hints)
            and region.holds(self._lead)
            and region.holds(self._heart)
        ):
            names, boilerplate, weak_hints = names - boilerplate, set(), set()
            region.inherited |= FEATURE_BITS["under a wrapper"]
        if names:
            region.own = sum(FEATURE_BITS[f"nearest {name}"] for name in names)
            region.inherited |= sum(FEATURE_BITS[f"in {name}"] for name in names)
        if boilerplate or weak_hints:
            in_article = bool(self._story and self._story.holds(region.first))
            all_prose = (
                self._others_before[region.first]
                == self._others_before[min(region.end, len(self._found))]
            )
            region.own |= FEATURE_BITS[
                f"{_TRUSTS[bool(boilerplate)]} {_PLACES[in_article]} {_KINDS[all_prose]}"
            ]
            # All boilerplate shares one feature, so weights learned on common types generalize to rare ones.
            if boilerplate or not (in_article and all_prose):
                region.own |= FEATURE_BITS["in furniture"] | sum(
                    FEATURE_BITS[f"mentions .{hint}"] for hint in weak_hints
                )
                region.inherited |= FEATURE_BITS["in doubtful furniture"] * (
                    not boilerplate
                )


def _strip_truncated_tag(html: str) -> str:
    """Remove the incomplete trailing tag from a page that was truncated mid-tag."""
    tag_start = _TAG_START_PATTERN.search(html, html.rfind(">") + 1)
    return html[: tag_start.start()] if tag_start else html


class _BlockReader(HTMLParser):
    """Tracks open elements like a browser, in constant time per tag even for deeply nested or malformed HTML."""

    def __init__(self):
        super().__init__()
        self.found: list[_RawBlock] = []
        self.regions: list[_Region] = []
        self.title: list[str] = []
        self._open = [
            _OpenElement(
                "",
                "",
                FEATURE_BITS["always"],
                _Container(0, None),
                _Region(0, None),
                True,
            )
        ]
        self._depths: dict[str, list[int]] = {}
        self._pieces: list[str] = []
        self._link_chars = 0

    def handle_starttag(self, tag, attrs):
        if tag in _BLOCK_BOUNDARY_TAGS:
            self.end_block()
            if tag != "br" and tag not in _CONTROL_TAGS:
                self._close_from(self._depth("p"))
        if tag in _IMPLIED_END_TAGS:
            sibling_tags, enclosing_tags = _IMPLIED_END_TAGS[tag]
            if (depth := max(map(self._depth, sibling_tags))) and depth > max(
                map(self._depth, enclosing_tags)
            ):
                self._close_from(depth)
        if tag not in _VOID_TAGS:
            self._push(tag, {} if tag in ("html", "body") else dict(attrs))

    def handle_endtag(self, tag):
        if tag in _BLOCK_BOUNDARY_TAGS:
            self.end_block()
        self._close_from(self._depth(tag))

    def handle_data(self, data):
        if self._open[-1].shown:
            self._pieces.append(data)
            if self._depths.get("a"):
                self._link_chars += len(data.strip())
        elif self._open[-1].tag == "title" and not self.found:
            self.title.append(data)

    def parse_marked_section(self, i, report=1):
        """Skip ``<![...>`` as a comment, like browsers do. The base class may raise an error on it."""
        return self.parse_bogus_comment(i, report)

    def end_block(self):
        if self._pieces and (words := "".join(self._pieces).split()):
            text, parent = " ".join(words), self._open[-1]
            features = parent.ancestors | FEATURE_BITS["words 0"] << bisect_right(
                _WORD_COUNT_THRESHOLDS, len(words)
            )
            features |= FEATURE_BITS["links 0"] << bisect_right(
                _LINK_DENSITY_THRESHOLDS, self._link_chars / len(text)
            )
            features |= FEATURE_BITS["sentence"] * (text[-1] in ".!?。") | FEATURE_BITS[
                "copyright"
            ] * ("©" in text)
            parent.container.plain_chars += max(len(text) - self._link_chars, 0)
            self.found.append(
                _RawBlock(
                    text, features, parent.block_tag, parent.container, parent.region
                )
            )
        self._pieces, self._link_chars = [], 0

    def _depth(self, tag: str) -> int:
        """Return the stack depth of the innermost open element with this tag, or 0 if there is none."""
        depths = self._depths.get(tag)
        return depths[-1] if depths else 0

    def _push(self, tag: str, attributes: dict[str, str | None]) -> None:
        _, block_tag, ancestors, container, region, visible = self._open[-1]
        if tag in _BLOCK_BOUNDARY_TAGS:
            block_tag = tag
            hints = extract_hints(tag, attributes) if attributes else Hints()
            ancestors |= FEATURE_BITS.get(f"in {tag}", 0) | FEATURE_BITS[
                f"in .{CONTENT}"
            ] * (CONTENT in hints.sure)
            if tag in _LANDMARK_TAGS or any(hints):
                region = _Region(len(self.found), region, tag, hints=hints)
                self.regions.append(region)
            if tag in _CONTAINER_TAGS:
                is_generic = tag in ("div", "section") and not hints.sure
                container = _Container(
                    len(self.found), container, tag, nameless=is_generic
                )
        hidden = (
            tag in _NON_RENDERED_TAGS
            or "hidden" in attributes
            or _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
        )
        self._depths.setdefault(tag, []).append(len(self._open))
        self._open.append(
            _OpenElement(
                tag, block_tag, ancestors, container, region, visible and not hidden
            )
        )

    def _close_from(self, depth: int) -> None:
        while 0 < depth < len(self._open):
            if self._open[-1].tag in _BLOCK_BOUNDARY_TAGS:
                self.end_block()
            closed = self._open.pop()
            self._depths[closed.tag].pop()
            if closed.tag in _CONTAINER_TAGS:
                closed.container.end = len(self.found)
            if closed.region is not self._open[-1].region:
                closed.region.end = len(self.found)
