"""Infer an element's page section, with a confidence level, from its class, id and role attributes.

A name such as ``comment-list`` is a strong hint (``Hints.sure``). A name that only contains a hint word, such as
``has-comments`` or ``related-work``, is a weak hint (``Hints.doubtful``), as is a word that could be an article's topic.
"""

import re
from typing import NamedTuple

CONTENT = "content"

# Keywords that sites commonly use to name each page section.
HINT_WORDS = {
    "comments": "comment comments discussion disqus feedback replies reply respond responses",
    "advert": "ad ads adslot advert advertisement advertising promo sponsor sponsored",
    "notice": "alert consent cookie cookies gdpr login modal newsletter notice overlay popup search signup subscribe",
    "sharing": "share sharing social tags",
    "menu": "breadcrumb breadcrumbs crumbs menu nav navbar navigation pager pagination toolbar",
    "sidebar": "aside complementary popular rail recommended related side sidebar teaser trending widget",
    "footer": "bottom colophon contentinfo copyright foot footer legal",
    "header": "banner head header logo masthead top topbar",
    CONTENT: "article content entry main post prose story text",
}

# Hint words that can also refer to a topic or to a position within an article.
AMBIGUOUS_WORDS = frozenset(
    """alert bottom discussion feedback foot head legal popular rail recommended related responses search share sharing
    side social tags top trending""".split()
)

# Layout words that do not change the meaning of a name.
_NEUTRAL_WORDS = frozenset(
    """area bar block body box container inner item left links list page panel primary right section site slot wrap
    wrapper""".split()
)

# The id of these elements is usually generated from their heading text.
_ANCHOR_TARGET_TAGS = frozenset("h1 h2 h3 h4 h5 h6 section".split())

_HINT_BY_WORD = {
    word: hint for hint, words in HINT_WORDS.items() for word in words.split()
}
_NAME_WORD_PATTERN = re.compile(r"[A-Z]+(?![a-z])|[A-Za-z][a-z]*")


class Hints(NamedTuple):
    sure: frozenset[str] = frozenset()
    doubtful: frozenset[str] = frozenset()


def extract_hints(tag: str, attributes: dict[str, str | None]) -> Hints:
    """Return an element's page section hints. If any name marks it as content, all other hints are weak."""
    strong_hints, all_hints = set(), set()
    for key in ("class", "id", "role"):
        for name in (attributes.get(key) or "").split():
            words = [word.lower() for word in _NAME_WORD_PATTERN.findall(name)]
            words = {"".join(words)} & _HINT_BY_WORD.keys() or set(
                words
            ) - _NEUTRAL_WORDS
            hints = {_HINT_BY_WORD.get(word) for word in words}
            if hints == {CONTENT}:
                strong_hints.add(CONTENT)
            elif None not in hints:
                unambiguous_hints = {
                    _HINT_BY_WORD[word] for word in words - AMBIGUOUS_WORDS
                } - {CONTENT}
                strong_hints |= (
                    unambiguous_hints & {"comments"}
                    if key == "id" and tag in _ANCHOR_TARGET_TAGS
                    else unambiguous_hints
                )
            all_hints |= hints - {None, CONTENT}
    strong_hints = {CONTENT} if CONTENT in strong_hints else strong_hints
    return Hints(frozenset(strong_hints), frozenset(all_hints - strong_hints))
