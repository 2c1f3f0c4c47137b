"""Column expressions for parsing plain-text messages that mark quotes with one leading ``>`` per nesting level."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripleshard.llm.expressions import let

# Code blocks use Markdown fences. An unclosed block extends to the end of the message.
_FENCE = r"(?:`{3,}+(?!.*`)|~{3,}+)"
_CLOSING_FENCE = r"[ \t]*+\k<fence>[`~]*+[ \t]*+$"

# Prefix for the replacement patterns. It captures unquoted code blocks so that the replacement can preserve them.
_CODE_BLOCK_ALTERNATIVE = rf"(?md)(?<code>^[ \t]*+(?<fence>{_FENCE}).*+(?:\n(?!{_CLOSING_FENCE}).*+)*+(?:\n.*+)?+)|"

_QUOTE_MARKER = _CODE_BLOCK_ALTERNATIVE + r"(?:^|\G)[ \t]*+(?<marker>>)"
_ATTRIBUTION = (
    _CODE_BLOCK_ALTERNATIVE
    + r"^(>*+)[ \t]*+(?:On .*wrote|\S++ wrote):[ \t]*+\n(?:\3[ \t]*+\n)?+(?=\3>)"
)
_QUOTED_LINES = _CODE_BLOCK_ALTERNATIVE + r"^>.*+(?:\n[ \t]*+$)*+\n?"

_CODE_LINES = rf"(?<fence>{_FENCE}).*+(?:\n\1(?!{_CLOSING_FENCE}).*+)*+(?:\n\1.*+)?+"
_PROSE_LINES = rf"\S.*+(?:\n\1(?!>)[ \t]*+(?!{_FENCE})\S.*+)*+"
_PARAGRAPH = rf"(?md)^(>*+)[ \t]*+(?:{_CODE_LINES}|{_PROSE_LINES})"

# Both patterns start with a simple character match so the regex engine can skip ahead. Single spaces are not replaced.
_IRREGULAR_WHITESPACE = r"(?U)\s(?<! (?=\S))\s*+(?:(?<=\n)>++\s*+)?+"
_SENTENCE_BOUNDARY = " (?<=[.!?] )"


def normalize_message(text: Column) -> Column:
    """Convert line endings to LF, remove whitespace before quote markers, and drop "On ... wrote:" attributions."""
    lf_text = F.replace(
        F.replace(text, F.lit("\r\n"), F.lit("\n")), F.lit("\r"), F.lit("\n")
    )
    compacted_text = F.regexp_replace(lf_text, _QUOTE_MARKER, "${code}${marker}")
    return F.when(
        text.contains(">"), F.regexp_replace(compacted_text, _ATTRIBUTION, "${code}")
    ).otherwise(lf_text)


def strip_quotes(normalized_text: Column) -> Column:
    """Remove quoted lines and the blank lines that follow them, then trim surrounding whitespace."""
    unquoted = F.when(
        normalized_text.contains(">"),
        F.regexp_replace(normalized_text, _QUOTED_LINES, "${code}"),
    ).otherwise(normalized_text)
    return F.btrim(unquoted, F.lit(" \t\n"))


def extract_passages(normalized_text: Column) -> Column:
    """Return a (level, passage, length) struct for each sentence of a message. Level 0 is unquoted text.

    ``passage`` is a hash of the sentence that ignores case, spacing and line wrapping.
    """

    def split_sentences(paragraph: Column) -> Column:
        cleaned_text = F.trim(
            F.lower(
                F.regexp_replace(
                    F.concat(F.lit("\n"), paragraph), _IRREGULAR_WHITESPACE, " "
                )
            )
        )
        return let(
            F.length(F.regexp_extract(paragraph, "^>*+", 0)),
            lambda level: F.transform(
                F.split(cleaned_text, _SENTENCE_BOUNDARY),
                lambda sentence: F.struct(
                    level.alias("level"),
                    F.xxhash64(sentence).alias("passage"),
                    F.length(sentence).alias("length"),
                ),
            ),
        )

    passages = F.flatten(
        F.transform(
            F.regexp_extract_all(normalized_text, F.lit(_PARAGRAPH), 0), split_sentences
        )
    )
    return F.filter(passages, lambda passage: passage["length"] > 0)
