"""Tokenize Turtle lines, assigning each token its statement number and expanded IRI.

Three kinds of state carry across lines, however a file is split: an open long string, the statement count, and the
declarations. Each is propagated by a scan, a sliced window or a join, so no task has to process a whole file.
"""

from contextlib import ExitStack
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripleshard.execution.joins import lookup_join, with_join_hint, union_all
from tripleshard.execution.scans import with_entry_states
from tripleshard.execution.scratch import Measured, materialize, spill
from tripleshard.execution.windows import (
    Ordering,
    WindowFunction,
    lead_non_null,
    lag_non_null,
    running_total,
)
from tripleshard.functions import turtle
from tripleshard.functions.terms import TRIPLE_COLUMNS
from tripleshard.sources.turtle_lines import split_lines

STATEMENT_KEY = ["file_name", "statement"]
POSITION_COLUMNS = ["line_no", "position"]

# Use a lookup join if no file declares a prefix more than this many times. Otherwise use a window, which sorts the tokens.
_FEW_DECLARATIONS = 8

_POSITION_STRUCT = f"struct({', '.join(POSITION_COLUMNS)})"
_SCOPE_KEY = ["file_name", "scope"]
_TOKEN_COLUMNS = [*STATEMENT_KEY, *POSITION_COLUMNS, "token", "kind", "depth", "next"]


class StageCache(ExitStack):
    """Spills intermediate tables that are read more than once, and releases them when the ``with`` block exits."""

    def stored(self, df: DataFrame, **aggregates: Column) -> Measured:
        table = spill(df, **aggregates)
        self.callback(table.release)
        return table

    def windowed(
        self, ordering: Ordering, df: DataFrame, **functions: WindowFunction
    ) -> DataFrame:
        """Apply window functions, spilling the input first if the window is sliced.

        Sliced windows read their input twice, whereas unsliced windows chain within a single shuffle.
        """
        return ordering.apply(
            df if ordering.cuts is None else self.stored(df).df, **functions
        )


class TokenizeResult(NamedTuple):
    tokens: DataFrame
    """(file_name, statement, line_no, position, token, kind, depth, next, iri, fault) for each statement token.

    ``depth`` is the number of open brackets after the token, and ``next`` holds the next token's kind and position.
    Directive tokens are dropped unless they have a ``fault``.
    """
    plain: DataFrame | None
    """(file_name, statement, fault, s, p, o) for any plain statements, which skip parsing and so have no ``tokens``."""


def tokenize(lines: DataFrame, stages: StageCache) -> TokenizeResult:
    tokenized_lines = stages.stored(
        split_lines(_merge_multiline_strings(lines, stages)), n_plain=F.count("opened")
    )
    tokens = _assign_statement_numbers(tokenized_lines.df, stages)
    tokens = stages.stored(_mark_directives(tokens, stages)).df
    declarations = _resolve_declarations(
        tokens.where("declares IS NOT NULL AND fault IS NULL"), stages
    )
    tokens = _expand_iris(
        tokens.where("NOT in_directive OR fault IS NOT NULL"), declarations, stages
    )
    plain_triples = (
        _extract_plain_triples(tokenized_lines.df, declarations, stages)
        if tokenized_lines.observed["n_plain"]
        else None
    )
    return TokenizeResult(tokens.select(*_TOKEN_COLUMNS, "iri", "fault"), plain_triples)


def _extract_plain_triples(
    tokenized_lines: DataFrame, declarations: DataFrame, stages: StageCache
) -> DataFrame:
    """Convert the tokens of plain statements to terms. These statements get negative numbers to avoid collisions."""
    df = tokenized_lines.where("opened IS NOT NULL")
    df = df.selectExpr(
        "file_name", "-1 - opened AS statement", "line_no", *TRIPLE_COLUMNS
    )
    retained_columns = [*df.columns, "first_fault"]
    error = F.expr(
        f"nvl2(fault, struct({', '.join(POSITION_COLUMNS)}, fault AS reason, token), NULL)"
    )
    for position, name in enumerate(TRIPLE_COLUMNS):
        token_columns = {
            "token": F.col(name),
            "kind": turtle.token_kind(F.col(name)),
            "position": F.lit(position),
        }
        tokens = df.withColumns(token_columns).withColumn(
            "fault", F.lit(None).cast("string")
        )
        tokens = _expand_iris(tokens, declarations, stages)
        term = turtle.token_to_term(F.col("token"), F.col("kind"), F.col("iri"))
        first_error = F.coalesce("first_fault", error) if position else error
        df = tokens.withColumns({name: term, "first_fault": first_error}).select(
            retained_columns
        )
    return df.selectExpr(*STATEMENT_KEY, "first_fault AS fault", *TRIPLE_COLUMNS)


def _merge_multiline_strings(lines: DataFrame, stages: StageCache) -> DataFrame:
    """Append each line that starts inside a long string to the line that opened the string."""
    line = F.col("line")
    transitions = lines.where(turtle.has_long_quote(line)).select(
        "file_name", "line_no", turtle.exit_states(line)
    )
    transitions = materialize(
        transitions.toDF("key", "position", "exits"),
        spans_lines=F.expr("bool_or(exits[0] != 0)"),
    )
    if not transitions.observed["spans_lines"]:
        return lines
    states = with_entry_states(transitions.df, len(turtle.LONG_STRING_OPENERS))
    states = states.selectExpr(
        "key AS file_name", "position AS line_no", "state", "exits[state] AS exit"
    )
    opens_string_sql = "state = 0 AND exit != 0"
    marked = stages.windowed(
        Ordering(["file_name"], ["line_no"]).sliced_for(lines),
        lines.join(with_join_hint(states), ["file_name", "line_no"], "left"),
        inside=lag_non_null("exit != 0"),
        opened=lag_non_null(f"if({opens_string_sql}, line_no, NULL)"),
    )
    start_line_sql = f"CASE WHEN inside THEN opened WHEN {opens_string_sql} THEN line_no END AS start"
    marked = stages.stored(marked.selectExpr(*lines.columns, start_line_sql)).df
    text = F.expr(
        r"array_join(sort_array(collect_list(struct(line_no, line))).line, '\n')"
    )
    merged = marked.where("start IS NOT NULL").groupBy("file_name", "start").agg(text)
    return marked.where("start IS NULL").drop("start").union(merged)


def _assign_statement_numbers(lines: DataFrame, stages: StageCache) -> DataFrame:
    """Explode lines into tokens and set ``statement`` to the number of preceding dots in the file."""
    tokens = lines.select("file_name", "line_no", F.posexplode("tokens"))
    tokens = stages.stored(tokens.toDF("file_name", *POSITION_COLUMNS, "token")).df
    with_dot_counts = (
        Ordering(["file_name"], POSITION_COLUMNS)
        .sliced_for(tokens)
        .apply(tokens, dots=running_total("int(token = '.')"))
    )
    return stages.stored(
        with_dot_counts.selectExpr(
            *tokens.columns, "dots - int(token = '.') AS statement"
        )
    ).df


def _mark_directives(tokens: DataFrame, stages: StageCache) -> DataFrame:
    """Flag directive tokens with ``in_directive``, and set ``declares`` on each directive's IRI to the declared scope."""
    by_statement = Ordering(STATEMENT_KEY, POSITION_COLUMNS).sliced_for(tokens)
    tokens = stages.windowed(
        by_statement,
        tokens.withColumn("kind", turtle.token_kind(F.col("token"))),
        before=lag_non_null("kind"),
        next=lead_non_null(f"struct(kind, {', '.join(POSITION_COLUMNS)})"),
        depth=running_total(
            "CASE WHEN kind IN ('[', '(') THEN 1 WHEN kind IN (']', ')') THEN -1 END"
        ),
    )
    # Context passed to the next token: the scope it declares, and whether it must be followed by a dot.
    directive_context_sql = f"""CASE
        WHEN kind IN ('@base', 'base') THEN named_struct('scope', '{turtle.BASE}', 'dotted', kind = '@base')
        WHEN before IN ('@prefix', 'prefix') THEN named_struct('scope', token, 'dotted', before = '@prefix')
        ELSE named_struct('scope', string(NULL), 'dotted', false) END"""
    tokens = stages.windowed(
        by_statement, tokens, announced=lag_non_null(directive_context_sql)
    )

    is_keyword = F.expr("kind IN ('@prefix', 'prefix', '@base', 'base')")
    is_name = F.expr("(before IN ('@prefix', 'prefix')) IS TRUE")
    is_value = F.expr("announced.scope IS NOT NULL")
    has_valid_scope = (F.col("announced.scope") == turtle.BASE) | turtle.is_prefix(
        F.col("announced.scope")
    )
    is_terminated_iri = F.expr(
        "kind = 'iri' AND startswith(token, '<') AND announced.dotted = (next.kind <=> '.')"
    )
    is_valid = (
        F.when(is_value, has_valid_scope & is_terminated_iri)
        .when(is_name, F.expr("next IS NOT NULL"))
        .when(
            is_keyword,
            F.expr(
                "next IS NOT NULL AND depth = 0 AND coalesce(before, 'iri') = 'iri'"
            ),
        )
    )
    return tokens.select(
        *_TOKEN_COLUMNS,
        F.col("announced.scope").alias("declares"),
        (is_keyword | is_name | is_value).alias("in_directive"),
        F.when(~is_valid, "bad_directive").alias("fault"),
    )


def _resolve_declarations(iri_tokens: DataFrame, stages: StageCache) -> DataFrame:
    """Return (file_name, scope, line_no, position, declared), resolving relative IRIs against the preceding base."""
    is_relative = turtle.get_reference_scope(F.col("token")).isNotNull()
    iri_tokens = materialize(
        iri_tokens.withColumn("is_relative", is_relative),
        any_relative=F.bool_or("is_relative"),
    )

    def select_declarations(df: DataFrame, iri: Column) -> DataFrame:
        return df.select(
            "file_name",
            F.col("declares").alias("scope"),
            *POSITION_COLUMNS,
            iri.alias("declared"),
        )

    if not iri_tokens.observed["any_relative"]:
        return select_declarations(
            iri_tokens.df, turtle.strip_delimiters(F.col("token"))
        )
    # A base may be relative to the previous one, so resolve each chain starting from the most recent absolute base.
    is_base = F.col("declares") == turtle.BASE
    bases = iri_tokens.df.where(is_base)
    bases = (
        Ordering(["file_name"], POSITION_COLUMNS)
        .sliced_for(bases)
        .apply(bases, run=running_total("int(NOT is_relative)"))
    )
    base_chain = F.collect_list(turtle.strip_delimiters(F.col("token"))).over(
        Window.partitionBy("file_name", "run").orderBy(*POSITION_COLUMNS)
    )
    resolved_base = F.aggregate(
        F.expr("slice(chain, 2, size(chain))"), F.get("chain", 0), turtle.resolve
    )
    bases = materialize(
        select_declarations(bases.withColumn("chain", base_chain), resolved_base)
    ).df
    prefixes = select_declarations(
        _expand_iris(iri_tokens.df.where(~is_base), bases, stages),
        turtle.strip_delimiters(F.col("iri")),
    )
    return materialize(bases.union(prefixes)).df


def _expand_iris(
    tokens: DataFrame, declarations: DataFrame, stages: StageCache
) -> DataFrame:
    """Expand each token's reference to a full ``iri``, using the latest preceding declaration of its scope in the file."""
    tokens = tokens.withColumn(
        "reference", turtle.extract_reference(F.col("token"), F.col("kind"))
    )
    tokens = tokens.withColumn("scope", turtle.get_reference_scope(F.col("reference")))
    counts = declarations.groupBy(_SCOPE_KEY).count()
    max_count, has_base = counts.agg(
        F.max("count"), F.bool_or(F.col("scope") == turtle.BASE)
    ).first()
    if (max_count or 0) <= _FEW_DECLARATIONS:
        versions = F.expr(
            f"sort_array(collect_list(struct({_POSITION_STRUCT} AS place, declared)), false) AS versions"
        )
        tokens = lookup_join(
            tokens, declarations.groupBy(_SCOPE_KEY).agg(versions), _SCOPE_KEY, "left"
        )
        tokens = tokens.withColumn(
            "declared",
            F.expr(
                f"get(filter(versions, v -> v.place < {_POSITION_STRUCT}), 0).declared"
            ),
        )
    else:
        combined = stages.stored(
            union_all(tokens, declarations.withColumnRenamed("declared", "value"))
        ).df
        combined = (
            Ordering(_SCOPE_KEY, POSITION_COLUMNS)
            .sliced_for(combined)
            .apply(combined, declared=lag_non_null("value"))
        )
        tokens = combined.where("token IS NOT NULL")
    prefix_error_sql = (
        f"if(scope != '{turtle.BASE}' AND declared IS NULL, 'undeclared_prefix', NULL)"
    )
    iri = turtle.expand_reference(
        F.col("reference"), F.col("scope"), F.col("declared"), has_base=bool(has_base)
    )
    return tokens.withColumns(
        {"iri": iri, "fault": F.expr(f"coalesce(fault, {prefix_error_sql})")}
    )
