"""Turtle tokenization and conversion of tokens to the term format produced by the line-based reader."""

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripleshard.functions.lines import strict_form
from tripleshard.functions.terms import RDF_TYPE

RDF = "http://www.w3.org/1999/02/22-rdf-syntax-ns#"
XSD = "http://www.w3.org/2001/XMLSchema#"

# The base IRI is declared and looked up like a prefix, under a name that cannot collide with a real prefix.
BASE = "@base"

# Open delimiter at the start of a line, indexed by lexer state: none, or either kind of long-string quote.
LONG_STRING_OPENERS = ("", '"""', "'''")

# Terminals of the W3C Turtle grammar. Names may contain any character from U+00C0 upward.
_LETTER = r"A-Za-z\x{C0}-\x{10FFFF}"
_NAME_CHAR = rf"[{_LETTER}0-9_\xB7-]"
_NAME_REST = rf"(?:\.*+{_NAME_CHAR}++)*+"
_LOCAL_CHARS = rf"(?:{_NAME_CHAR}++|:|%\p{{XDigit}}{{2}}|\\[_~.!$&'()*+,;=/?#@%-])"
_PREFIX = rf"(?:[{_LETTER}]{_NAME_REST})?:"
_NAME = rf"{_PREFIX}(?:(?![.-])(?:\.*+{_LOCAL_CHARS})++)?"
_UNICODE_ESCAPE = r"\\u\p{XDigit}{4}|\\U\p{XDigit}{8}"
_IRI = r'<(?:[^\x00-\x20<>"{}|^`\\]++|' + _UNICODE_ESCAPE + ")*+>"
_LONG_STRING = "|".join(
    rf"{q}{{3}}(?:[^{q}\\]++|\\.|{q}(?!{q}{q}))*+{q}{{3}}" for q in "\"'"
)
_SHORT_STRING = "|".join(rf"{q}(?!{q}{q})(?:[^{q}\\\n]++|\\.)*+{q}" for q in "\"'")
_STRING = f"{_LONG_STRING}|{_SHORT_STRING}"
_LANGUAGE = "@[A-Za-z]++(?:-[A-Za-z0-9]++)*+"
_LITERAL = rf"({_STRING})(?:\s*+({_LANGUAGE})|\s*+\^\^\s*+({_IRI}|{_NAME}))?"
_BLANK_NODE = rf"_:[{_LETTER}0-9_]{_NAME_REST}"
_NUMBER = r"[+-]?(?:(?:\d++\.?\d*+|\.\d++)[eE][+-]?\d++|\d*+\.\d++|\d++)"
_COMMENT = r"#[^\n]*+"
_WORD = f"@?[{_LETTER}]{_NAME_CHAR}*+"

# Components of an RFC 3986 reference: scheme, authority, path, query and fragment.
_SCHEME = "[A-Za-z][A-Za-z0-9+.-]*+:"
_REFERENCE = rf"\A({_SCHEME})?(//[^/?#]*)?([^?#]*)(\?[^#]*)?(#.*)?"


def has_long_quote(line: Column) -> Column:
    """Check whether a line may open or close a long string. Other lines leave the lexer state unchanged."""
    return line.contains(LONG_STRING_OPENERS[1]) | line.contains(LONG_STRING_OPENERS[2])


def exit_states(line: Column) -> Column:
    """Return the lexer state at the end of a line for each possible start state."""
    long_quote = "|".join(LONG_STRING_OPENERS[1:])
    unclosed_pattern = (
        rf"(?s)\A(?:{_STRING}|{_IRI}|{_COMMENT}|\\.|(?!{long_quote}).)*+({long_quote})?"
    )
    open_quotes = (
        F.regexp_extract(F.concat(F.lit(opener), line), unclosed_pattern, 1)
        for opener in LONG_STRING_OPENERS
    )
    return F.array(
        [
            F.when(quote == "", 0).when(quote == LONG_STRING_OPENERS[1], 1).otherwise(2)
            for quote in open_quotes
        ]
    )


def split_tokens(line: Column) -> Column:
    """Tokenize a line with no unterminated strings, dropping comments. Each unrecognized character is its own token."""
    token_pattern = (
        rf"(?s){_IRI}|{_LITERAL}|{_BLANK_NODE}|{_NAME}|{_NUMBER}|{_COMMENT}|{_WORD}|\S"
    )
    return F.filter(
        F.regexp_extract_all(line, F.lit(token_pattern), 0),
        lambda token: ~token.startswith("#"),
    )


def token_kind(token: Column) -> Column:
    """Classify a token as ``iri``, ``literal``, ``blank`` or ``stray``. Punctuation and keywords are their own kind."""
    is_multibyte = F.octet_length(token) > 1
    return (
        F.when(token.isin(*".;,[]()", "a", "@prefix", "@base"), token)
        .when(is_multibyte & _is_string(token), "literal")
        .when(token.startswith("_:"), "blank")
        .when((is_multibyte & token.startswith("<")) | token.contains(":"), "iri")
        .when(token.rlike(rf"\A(?:{_NUMBER}|true|false)\z"), "literal")
        .when(token.rlike(r"(?i)\Aprefix\z"), "prefix")
        .when(token.rlike(r"(?i)\Abase\z"), "base")
        .otherwise("stray")
    )


def is_prefix(token: Column) -> Column:
    return token.rlike(rf"\A{_PREFIX}\z")


def has_invalid_escape(token: Column) -> Column:
    valid_pattern = rf"""\A(?:[^\\]++|\\[tbnrf"'\\]|{_UNICODE_ESCAPE})*+\z"""
    return (
        _is_string(token)
        & token.contains("\\")
        & ~_extract_literal_group(token, 1).rlike(valid_pattern)
    )


def extract_reference(token: Column, kind: Column) -> Column:
    """Extract the IRI or prefixed name from an IRI token or a literal's datatype. Return null if there is none."""
    is_typed = (kind == "literal") & token.contains("^^")
    return F.when(kind == "iri", token).when(
        is_typed, F.nullif(_extract_literal_group(token, 3), F.lit(""))
    )


def get_reference_scope(reference: Column) -> Column:
    """Return the declaration a reference depends on: its prefix with the colon, ``BASE``, or null if it is absolute."""
    prefix = F.concat(F.substring_index(reference, ":", 1), F.lit(":"))
    return F.when(~reference.startswith("<"), prefix).when(
        ~reference.rlike(rf"\A<{_SCHEME}"), BASE
    )


def expand_reference(
    reference: Column, scope: Column, declared_iri: Column, *, has_base: bool
) -> Column:
    """Expand a reference using the IRI declared for its scope. Without a base, relative IRIs are left unchanged."""
    full_iri = F.concat(
        declared_iri, F.replace(F.substr(reference, F.length(scope) + 1), F.lit("\\"))
    )
    if has_base:
        full_iri = F.when(
            scope == BASE, resolve(declared_iri, strip_delimiters(reference))
        ).otherwise(full_iri)
    return F.when(declared_iri.isNull(), reference).otherwise(
        F.concat(F.lit("<"), full_iri, F.lit(">"))
    )


def resolve(base: Column, relative: Column) -> Column:
    """Resolve a relative reference against a base IRI per RFC 3986. Both must be given without angle brackets."""
    scheme, base_authority, base_path, base_query = (
        F.regexp_extract(base, _REFERENCE, n) for n in range(1, 5)
    )
    authority, path, query, fragment = (
        F.regexp_extract(relative, _REFERENCE, n) for n in range(2, 6)
    )
    base_dir = F.when((base_authority != "") & (base_path == ""), "/").otherwise(
        F.regexp_replace(base_path, r"[^/]*\z", "")
    )
    merged_path = F.when((authority != "") | path.startswith("/"), path).otherwise(
        F.concat(base_dir, path)
    )
    same_document = F.concat(
        base_authority, base_path, F.when(query != "", query).otherwise(base_query)
    )
    other_document = F.concat(
        F.when(authority != "", authority).otherwise(base_authority),
        _remove_dot_segments(merged_path),
        query,
    )
    return F.concat(
        scheme,
        F.when((authority == "") & (path == ""), same_document).otherwise(
            other_document
        ),
        fragment,
    )


def token_to_term(token: Column, kind: Column, iri: Column) -> Column:
    """Convert a token to a term, given its expanded IRI. Punctuation yields null and escapes are preserved."""
    datatype = (
        F.when(token.isin("true", "false"), "boolean")
        .when(token.rlike("[eE]"), "double")
        .when(token.contains("."), "decimal")
        .otherwise("integer")
    )
    suffix = F.coalesce(F.concat(F.lit("^^"), iri), _extract_literal_group(token, 2))
    is_normalized = token.rlike(rf'\A"[^"\\\n]*+"(?:{_LANGUAGE})?\z')
    return (
        F.when(kind == "iri", iri)
        .when(kind == "a", RDF_TYPE)
        .when(kind == "blank", F.concat(F.lit("<"), token, F.lit(">")))
        .when(is_normalized, token)
        .when(
            (kind == "literal") & _is_string(token),
            F.concat(_to_double_quoted(_extract_literal_group(token, 1)), suffix),
        )
        .when(
            kind == "literal",
            F.concat(F.lit('"'), token, F.lit(f'"^^<{XSD}'), datatype, F.lit(">")),
        )
    )


def abbreviate(term: Column, prefixes: Mapping[str, str]) -> Column:
    """Convert a valid term to a token, using a prefixed name if it is a given namespace plus a simple local name."""
    token = strict_form(term)
    for prefix, namespace in prefixes.items():
        if not re.fullmatch(r"(?:[A-Za-z][A-Za-z0-9_-]*)?", prefix) or not re.match(
            _SCHEME, namespace
        ):
            raise ValueError(f"cannot declare the prefix {prefix!r} as {namespace!r}")
        local_name = F.regexp_extract(
            F.substr(term, F.lit(len(namespace) + 2)), r"\A(\w[\w-]*+)>\z", 1
        )
        can_abbreviate = term.startswith(f"<{namespace}") & (local_name != "")
        token = F.when(
            can_abbreviate, F.concat(F.lit(f"{prefix}:"), local_name)
        ).otherwise(token)
    return token


def strip_delimiters(text: Column) -> Column:
    """Remove the first and last character."""
    return F.substring(text, 2, F.length(text) - 2)


def _is_string(token: Column) -> Column:
    return token.startswith('"') | token.startswith("'")


def _extract_literal_group(token: Column, group: int) -> Column:
    return F.regexp_extract(token, rf"(?s)\A{_LITERAL}", group)


def _to_double_quoted(string: Column) -> Column:
    body = F.regexp_extract(string, r"""(?s)\A("{3}|'{3}|["'])(.*)\1\z""", 2)
    escaped = F.regexp_replace(body, r'(?s)\G((?:[^"\\]++|\\.)*+)"', r'$1\\"')
    return F.concat(
        F.lit('"'), F.replace(escaped, F.lit("\n"), F.lit(r"\n")), F.lit('"')
    )


def _remove_dot_segments(path: Column) -> Column:
    """Normalize a path by resolving its ``.`` and ``..`` segments."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.regexp_replace(acc, r"(?:[^/]+|(?<=/))/\z", "")
        resolved = F.when(segment.isin(".", "./"), acc).when(
            segment.isin("..", "../"), parent
        )
        return resolved.otherwise(F.concat(acc, segment))

    return F.aggregate(
        F.regexp_extract_all(path, F.lit("[^/]*/|[^/]+"), 0), F.lit(""), apply_segment
    )
