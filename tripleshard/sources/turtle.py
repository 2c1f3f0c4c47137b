"""Read and write Turtle files using only joins and window functions.

The reader supports prefix and base directives in both Turtle and SPARQL syntax, predicate and object lists, nested
blank nodes, collections, long strings, numbers and booleans. Terms have the same format as in ``read_ntriples``:
escapes are preserved, and blank node labels are shared across files. Anonymous nodes get a label derived from their
file and position.

Brackets are parsed without a stack. The tokens of one statement at one nesting level form a flat sequence, in which a
term's role is determined by the previous token, and an object uses the most recent subject and predicate.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripleshard.execution.joins import lookup_join
from tripleshard.execution.scratch import materialize, spill
from tripleshard.execution.windows import (
    Ordering,
    lead_non_null,
    lag_non_null,
    running_total,
)
from tripleshard.functions.lines import get_strict_validation_error
from tripleshard.functions.terms import RDF_TYPE, TRIPLE_COLUMNS
from tripleshard.functions.turtle import (
    RDF,
    abbreviate,
    token_to_term,
    has_invalid_escape,
)
from tripleshard.sources.ntriples import numbered_lines
from tripleshard.sources.turtle_tokens import (
    POSITION_COLUMNS,
    STATEMENT_KEY,
    StageCache,
    tokenize,
)

# A subject with more triples than this is split across multiple statements.
_TRIPLES_PER_STATEMENT = 1000

# Maps each role to the roles that may precede it at the same nesting level. A "described" subject is a blank node
# property list, which needs no further predicates. A leading dot is left over when a directive is removed.
_ALLOWED_PREVIOUS_ROLES = {
    "subject": ["start"],
    "described": ["start"],
    "predicate": ["subject", "described", "[", ";"],
    "object": ["predicate", ","],
    "item": ["(", "item"],
    ",": ["object"],
    ";": ["object", ";"],
    ".": ["object", ";", "described", "start"],
    "[": ["start", "]", ")"],
    "(": ["start", "]", ")"],
    "]": ["object", ";", "["],
    ")": ["item", "("],
}


class ParseResult(NamedTuple):
    triples: DataFrame
    """(s, p, o) from the valid statements, including duplicates."""
    faults: DataFrame
    """(file_name, line_no, reason, token): the first error in each invalid statement."""


@contextmanager
def parse_turtle(lines: DataFrame) -> Iterator[ParseResult]:
    """Parse (file_name, line_no, line) rows, one per input line. The result is released when the context exits.

    A statement extends to the next dot. An invalid statement yields no triples and does not affect others, unless it
    has an unterminated long string. Error reasons are stray_text, bad_escape, bad_directive, undeclared_prefix,
    unexpected_token and unfinished. A line break inside a long string becomes ``\\n``, and text after such a string
    is attributed to the string's first line. A language tag or datatype must start on the line where its string ends.
    """
    lines = lines.selectExpr(
        "file_name", "bigint(line_no) AS line_no", "coalesce(line, '') AS line"
    )
    with StageCache() as stages:
        tokens, plain_triples = tokenize(lines, stages)
        tokens = _assign_token_roles(_assign_nesting_levels(tokens), stages)
        parsed = tokens.select(
            *STATEMENT_KEY,
            *POSITION_COLUMNS,
            "token",
            _parse_error_column().alias("reason"),
            _emitted_triples_column().alias("stated"),
        )
        error_sql = f"nvl2(reason, struct({', '.join(POSITION_COLUMNS)}, reason, token), NULL) AS fault"
        parsed = parsed.selectExpr(
            *STATEMENT_KEY, error_sql, "inline_outer(stated)"
        ).where("fault IS NOT NULL OR p IS NOT NULL")
        parsed = spill(
            parsed if plain_triples is None else parsed.unionByName(plain_triples)
        )
    try:
        errors = materialize(
            parsed.df.where("fault IS NOT NULL")
            .groupBy(STATEMENT_KEY)
            .agg(F.min("fault").alias("fault"))
        )
        valid_df = (
            lookup_join(parsed.df, errors.select(*STATEMENT_KEY), STATEMENT_KEY, "anti")
            if errors.rows
            else parsed.df
        )
        error_report = errors.df.select(
            "file_name", "fault.line_no", "fault.reason", "fault.token"
        )
        yield ParseResult(valid_df.select(TRIPLE_COLUMNS), error_report)
    finally:
        parsed.release()


@contextmanager
def read_turtle(spark: SparkSession, path: str) -> Iterator[DataFrame]:
    """Yield the triples of a Turtle file or directory for use in a ``with`` block. Parse errors raise ``ValueError``."""
    with numbered_lines(spark, path) as lines, parse_turtle(lines) as parsed:
        first_error = parsed.faults.orderBy("file_name", "line_no").first()
        if first_error:
            location = f"{first_error.file_name}:{first_error.line_no}"
            raise ValueError(
                f"{parsed.faults.count()} faulty statements; the first is {first_error.reason} at {location}"
            )
        yield parsed.triples


def validate_turtle(
    lines: DataFrame, triples_path: str, quarantine_path: str
) -> DataFrame:
    """Write the triples of valid statements and the parse errors to new directories, and return the errors."""
    with parse_turtle(lines) as parsed:
        parsed.triples.write.parquet(triples_path)
        parsed.faults.write.parquet(quarantine_path)
        return lines.sparkSession.read.schema(parsed.faults.schema).parquet(
            quarantine_path
        )


def find_common_prefixes(triples: DataFrame, n_prefixes: int = 8) -> dict[str, str]:
    """Return a prefix-to-namespace mapping for the namespaces whose abbreviation saves the most characters."""
    namespace = F.regexp_extract(
        "term", r"\A<([A-Za-z][A-Za-z0-9+.-]*+:[\w./:~-]*[/#])\w[\w-]*+>\z", 1
    )
    counts = (
        triples.select(F.explode(F.array(*TRIPLE_COLUMNS)).alias("term"))
        .groupBy(namespace.alias("namespace"))
        .count()
    )
    ranked = counts.where("namespace != ''").orderBy(
        F.expr("count * length(namespace)").desc(), "namespace"
    )
    return {
        f"ns{index}": row.namespace for index, row in enumerate(ranked.take(n_prefixes))
    }


def export_turtle(
    triples: DataFrame, path: str, prefixes: Mapping[str, str]
) -> DataFrame:
    """Write triples to a new directory as Turtle, grouped by subject, and return the rejected rows.

    Each file declares the ``prefixes`` and is self-contained. Duplicates are kept. As in ``export_ntriples``, invalid
    terms are never repaired: their rows go to the Parquet table ``_quarantine`` with a ``reason``.
    """
    quarantine_path = f"{path}/_quarantine/triples"
    with StageCache() as stages:
        validated = stages.stored(
            triples.select(
                *TRIPLE_COLUMNS,
                get_strict_validation_error(*map(F.col, TRIPLE_COLUMNS)).alias(
                    "reason"
                ),
            )
        ).df
        header = "".join(
            f"@prefix {prefix}: <{namespace}> .\n"
            for prefix, namespace in prefixes.items()
        )
        is_first_in_partition = F.expr(
            "monotonically_increasing_id() = shiftleft(bigint(spark_partition_id()), 33)"
        )
        statements = _format_statements(
            validated.where("reason IS NULL").select(TRIPLE_COLUMNS), prefixes
        )
        text = statements.select(
            F.concat(F.when(is_first_in_partition, header).otherwise(""), "statement")
        )
        text.write.save(path, "text", maxRecordsPerFile=0)
        validated.where("reason IS NOT NULL").write.parquet(quarantine_path)
    return triples.sparkSession.read.schema(validated.schema).parquet(quarantine_path)


def _format_statements(triples: DataFrame, prefixes: Mapping[str, str]) -> DataFrame:
    by_subject = Ordering(["s"], ["p", "o"]).sliced_for(triples)
    numbered = by_subject.apply(
        triples, number=running_total("1"), last_p=lag_non_null("p")
    )
    s, p, o = (abbreviate(F.col(name), prefixes) for name in TRIPLE_COLUMNS)
    verb = F.when(F.col("p") == RDF_TYPE, "a").otherwise(p)
    leading_text = (
        F.when(
            (F.col("number") - 1) % _TRIPLES_PER_STATEMENT == 0,
            F.concat_ws(" ", s, verb),
        )
        .when(F.col("p") == F.col("last_p"), " ,\n       ")
        .otherwise(F.concat(F.lit(" ;\n    "), verb))
    )
    pieces = numbered.select(
        "s", "number", F.concat_ws(" ", leading_text, o).alias("piece")
    )
    statement = F.expr(
        "array_join(sort_array(collect_list(struct(number, piece))).piece, '') || ' .' AS statement"
    )
    return pieces.groupBy(
        "s", F.expr(f"(number - 1) div {_TRIPLES_PER_STATEMENT}")
    ).agg(statement)


def _assign_nesting_levels(tokens: DataFrame) -> DataFrame:
    """Add each token's ``term`` and ``level``. An opening bracket is emitted twice: as a node, and inside that node."""
    kind, token = F.col("kind"), F.col("token")
    node = F.when(kind == "[", _blank_node_column("node")).when(
        kind == "(", _next_cell_column()
    )
    error = (
        F.when(kind == "stray", "stray_text")
        .when(F.col("fault").isNotNull(), F.col("fault"))
        .when(has_invalid_escape(token), "bad_escape")
        .when(F.expr("next IS NULL AND kind != '.'"), "unfinished")
    )
    levels_sql = """inline(CASE WHEN kind IN ('[', '(') THEN array(
            named_struct('level', depth - 1, 'kind', if(kind = '[' AND next.kind != ']', 'described', 'blank')),
            named_struct('level', depth, 'kind', kind))
        ELSE array(named_struct('level', depth + int(kind IN (']', ')')), 'kind', kind)) END)"""
    tokens = tokens.withColumns(
        {
            "term": node.otherwise(token_to_term(token, kind, F.col("iri"))),
            "fault": error,
        }
    )
    return tokens.selectExpr(
        *STATEMENT_KEY, *POSITION_COLUMNS, "token", "term", "fault", levels_sql
    )


def _assign_token_roles(tokens: DataFrame, stages: StageCache) -> DataFrame:
    tokens = stages.stored(tokens).df
    by_level = Ordering([*STATEMENT_KEY, "level"], POSITION_COLUMNS).sliced_for(tokens)
    tokens = by_level.apply(
        tokens,
        number=running_total("1"),
        before=lag_non_null("kind"),
        bracket=lag_non_null("if(kind IN ('[', '('), kind, NULL)"),
        next=lead_non_null(f"struct(kind, {', '.join(POSITION_COLUMNS)})"),
    )
    role_sql = """CASE
        WHEN kind NOT IN ('iri', 'a', 'literal', 'blank', 'described') THEN kind
        WHEN bracket = '(' THEN 'item'
        WHEN level = 0 AND number = 1 THEN if(kind = 'described', kind, 'subject')
        WHEN level = 0 AND number = 2 OR before IN ('[', ';') THEN 'predicate'
        ELSE 'object' END"""
    return stages.windowed(
        by_level,
        tokens.withColumn("role", F.expr(role_sql)).drop("number", "before", "bracket"),
        role_before=lag_non_null("role"),
        subject=lag_non_null("if(role IN ('subject', 'described', '['), term, NULL)"),
        predicate=lag_non_null("if(role = 'predicate', term, NULL)"),
    )


def _parse_error_column() -> Column:
    transitions = [
        f"{previous} {role}"
        for role, previous_roles in _ALLOWED_PREVIOUS_ROLES.items()
        for previous in previous_roles
    ]
    is_valid_transition = F.expr("coalesce(role_before, 'start') || ' ' || role").isin(
        transitions
    )
    valid_for_role_sql = """CASE role WHEN 'subject' THEN kind IN ('iri', 'blank') WHEN 'predicate' THEN kind IN ('iri', 'a')
        WHEN '.' THEN level = 0 WHEN ']' THEN level > 0 ELSE kind != 'a' END"""
    return F.coalesce(
        "fault",
        F.when(~(is_valid_transition & F.expr(valid_for_role_sql)), "unexpected_token"),
    )


def _emitted_triples_column() -> Column:
    """Return the triples a token emits: one for an object, or rdf:first and rdf:rest for a collection item."""

    def build_triple(*terms: Column) -> Column:
        return F.struct([term.alias(name) for name, term in zip(TRIPLE_COLUMNS, terms)])

    rdf_first = build_triple(
        _blank_node_column("cell"), F.lit(f"<{RDF}first>"), F.col("term")
    )
    rdf_rest = build_triple(
        _blank_node_column("cell"), F.lit(f"<{RDF}rest>"), _next_cell_column()
    )
    object_triple = build_triple(F.col("subject"), F.col("predicate"), F.col("term"))
    return F.when(F.col("role") == "object", F.array(object_triple)).when(
        F.col("role") == "item", F.array(rdf_first, rdf_rest)
    )


def _next_cell_column() -> Column:
    return F.when(F.col("next.kind") == ")", f"<{RDF}nil>").otherwise(
        _blank_node_column("cell", of="next.")
    )


def _blank_node_column(label: str, of: str = "") -> Column:
    return F.expr(
        f"'<_:{label}-' || md5(file_name) || '-' || {of}line_no || '-' || {of}position || '>'"
    )
