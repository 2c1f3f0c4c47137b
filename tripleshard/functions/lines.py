"""Line-based RDF text: lenient parsing and two lossless serializations (encoded terms and strict N-Triples)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripleshard.functions.terms import is_quoted

# ASCII control characters and the space (0x00 to 0x20).
_TRIM_CHARS = "".join(map(chr, range(0x21)))

_ENCODED_TERM_PREFIX = "<urn:x-encoded-term:"

# Term patterns from the W3C N-Triples grammar.
_UNICODE_ESCAPE = r"\\u\p{XDigit}{4}|\\U\p{XDigit}{8}"
_IRI = (
    r'<[A-Za-z][A-Za-z0-9+.-]*+:(?:[^\x00-\x20<>"{}|^`\\]++|' + _UNICODE_ESCAPE + ")*+>"
)
_BLANK_NODE = r"<_:\w[\w.-]*+(?<!\.)>"
_STRING = r""""(?:[^"\\\n\r]++|\\[tbnrf"'\\]|""" + _UNICODE_ESCAPE + ')*+"'
_LITERAL = rf"{_STRING}(?:@[A-Za-z]++(?:-[A-Za-z0-9]++)*+|\^\^{_IRI})?"


def trim(text: Column) -> Column:
    """Trim spaces and control characters. Already trimmed text, the usual case, needs only its end bytes checked."""
    is_trimmed = (text >= "!") & (
        F.substring(text.cast("binary"), -1, 1) >= F.lit(b"!")
    )
    return F.when(is_trimmed, text).otherwise(F.btrim(text, F.lit(_TRIM_CHARS)))


def is_comment(line: Column) -> Column:
    return line.startswith("#")


def strip_trailing_dot(trimmed: Column) -> Column:
    """Remove one trailing dot from a trimmed line. Slicing bytes avoids the cost of counting characters."""

    def drop_last_bytes(n_bytes: int) -> Column:
        return F.substring(
            trimmed.cast("binary"), 1, F.octet_length(trimmed) - n_bytes
        ).cast("string")

    return (
        F.when(trimmed.endswith(" ."), drop_last_bytes(2))
        .when(trimmed.endswith("."), drop_last_bytes(1))
        .otherwise(trimmed)
    )


def split_fields(body: Column) -> Column:
    """Split the output of ``strip_trailing_dot`` into at most three fields. The third holds the rest of the line."""
    return F.split(trim(body), r"\s+", 3)


def get_line_error(trimmed: Column, s: Column, p: Column, o: Column) -> Column:
    """Return the first reason why lenient parsing would drop or misparse the line, or null if there is none."""
    open_quote_pos = F.locate('"', o)
    return (
        F.when(is_comment(trimmed), "indented_comment")
        .when(o.isNull(), "too_few_fields")
        .when(is_quoted(s) | is_quoted(p), "misplaced_literal")
        .when(
            is_quoted(o),
            F.when(F.position(F.lit('"'), o, open_quote_pos + 1) == 0, "open_literal"),
        )
        .when(o.rlike(r"\s"), "space_in_iri")
    )


def format_line(s: Column, p: Column, o: Column) -> Column:
    """Format a triple as one line, leaving its terms unchanged."""
    return F.concat_ws(" ", s, p, o, F.lit("."))


def encode_term(term: Column) -> Column:
    """URL-encode a term into a placeholder IRI, unless lenient parsing preserves it in every position."""
    is_safe = term.rlike(r'\A(?:<[^\x00-\x20]*>|"[^\x00-\x20]*+)\z') & ~term.startswith(
        _ENCODED_TERM_PREFIX
    )
    return F.when(is_safe, term).otherwise(
        F.concat(F.lit(_ENCODED_TERM_PREFIX), F.url_encode(term), F.lit(">"))
    )


def decode_term(term: Column) -> Column:
    encoded = F.substring(
        term,
        len(_ENCODED_TERM_PREFIX) + 1,
        F.length(term) - len(_ENCODED_TERM_PREFIX) - 1,
    )
    return F.when(
        term.startswith(_ENCODED_TERM_PREFIX), F.url_decode(encoded)
    ).otherwise(term)


def strict_form(term: Column) -> Column:
    """Convert a term to N-Triples syntax by removing the angle brackets that parsing adds to blank nodes."""
    return F.when(
        term.startswith("<_:"), F.substring(term, 2, F.length(term) - 2)
    ).otherwise(term)


def get_strict_validation_error(s: Column, p: Column, o: Column) -> Column:
    """Return an error code for the first term that is not valid N-Triples, or null if the triple is valid."""

    def matches_any(term: Column, *patterns: str) -> Column:
        return F.coalesce(term.rlike(rf"\A(?:{'|'.join(patterns)})\z"), F.lit(False))

    return (
        F.when(~matches_any(s, _IRI, _BLANK_NODE), "invalid_subject")
        .when(~matches_any(p, _IRI), "invalid_predicate")
        .when(~matches_any(o, _IRI, _BLANK_NODE, _LITERAL), "invalid_object")
    )
