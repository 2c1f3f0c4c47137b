"""Queries that clean triples and build, save and validate the schema and instance graphs."""

from pyspark.sql import DataFrame, SparkSession

from tripleshard.execution.scratch import new_scratch_path, spill
from tripleshard.functions.terms import RDF_TYPE
from tripleshard.operators.instance_graph import label_kinds, normalize_triples
from tripleshard.operators.property_graph import (
    get_attribute_triples,
    flatten_property_graph,
    get_links_with_attributes,
    build_property_edges,
    build_property_vertices,
)
from tripleshard.operators.schema_graph import encode_edges, assign_vertex_ids
from tripleshard.queries.inputs import (
    load_instance_graph,
    load_schema_graph,
    build_graph_ctes,
)
from tripleshard.sources.graph_tables import INSTANCE_GRAPH
from tripleshard.sources.ntriples import validate_lines
from tripleshard.sources.tables import read_table
from tripleshard.sources.turtle import find_common_prefixes, export_turtle, read_turtle


def ntriples_validate(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine and return the lines that lenient parsing would drop or misparse.

    Returns (file_name, line_no, reason, line). The reason is indented_comment, too_few_fields, misplaced_literal,
    open_literal or space_in_iri. Triples parsed from the valid lines are written alongside the quarantine.
    """
    output_dir = output or new_scratch_path(spark, "validated")
    return validate_lines(
        read_table(spark, data_dir, "instance_lines"),
        f"{output_dir}/triples",
        f"{output_dir}/quarantine",
    )


def build_trim_sql(text: str) -> str:
    return rf"regexp_replace({text}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def build_split_fields_sql(table: str) -> str:
    """Build SQL that adds ``trimmed`` and ``fields`` to non-comment lines. All fields are empty if any is missing."""
    body_sql = build_trim_sql(r"regexp_replace(trimmed, '\.$', '')")
    return rf"""
SELECT *, regexp_extract({body_sql}, '^([^ \t-\r]+)[ \t-\r]+([^ \t-\r]+)[ \t-\r]+(.+)$', ['s', 'p', 'o'], 's') AS fields
FROM (SELECT *, {build_trim_sql("line")} AS trimmed FROM {table} WHERE NOT starts_with(line, '#'))
"""


FAULTY_LINES_SQL = rf"""
SELECT file_name, line_no, CASE
        WHEN starts_with(trimmed, '#') THEN 'indented_comment'
        WHEN fields.o = '' THEN 'too_few_fields'
        WHEN contains(fields.s || fields.p, '"') THEN 'misplaced_literal'
        WHEN len(string_split(fields.o, '"')) = 2 THEN 'open_literal'
        WHEN NOT contains(fields.o, '"') AND regexp_matches({build_trim_sql("fields.o")}, '[ \t-\r]')
            THEN 'space_in_iri'
    END AS reason, line
FROM ({build_split_fields_sql("instance_lines")}) WHERE trimmed <> '' AND reason IS NOT NULL
"""


def normalize_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wrap every IRI in the triple table in angle brackets.

    Returns one (s, p, o) row per input row. Literals and nulls are unchanged, and whitespace is not trimmed.
    """
    return normalize_triples(read_table(spark, data_dir, "instance_triples"))


def build_bracketed_terms_sql(table: str) -> str:
    term_exprs = [
        f"""if(contains({term}, '"'), {term},
            if(starts_with({term}, '<'), '', '<') || {term} || if(ends_with({term}, '>'), '', '>')) AS {term}"""
        for term in "spo"
    ]
    return f"SELECT {', '.join(term_exprs)} FROM {table}"


NORMALIZED_TRIPLES_SQL = build_bracketed_terms_sql("instance_triples")


def classify_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each triple as a type, literal or link triple.

    Returns (s, p, o, kind) for every row with no null terms. The kind determines how a triple is routed.
    """
    return label_kinds(read_table(spark, data_dir, "instance_triples"))


TRIPLE_KINDS_SQL = f"""{build_graph_ctes()}
SELECT *, CASE WHEN p = '{RDF_TYPE}' THEN 'type' WHEN contains(o, '"') THEN 'literal' ELSE 'link' END AS kind
FROM triples
"""


def schema_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vertices of the schema graph with zero-based ids.

    Returns (id, uri) for every subject and object in the schema, including literals and blank nodes.
    """
    return assign_vertex_ids(load_schema_graph(spark, data_dir)).df


def schema_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct schema triples as edges with source and destination vertex ids.

    Returns (src, p, dst, src_id, dst_id, weight). The weight is 0, its initial value before profiling.
    """
    edges = load_schema_graph(spark, data_dir)
    return encode_edges(edges, assign_vertex_ids(edges))


def instance_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entity with its dense id, classes and literal values.

    Returns (id, uri, types, literals). Both arrays are sorted and keep duplicates, and ids are contiguous from 0.
    """
    return build_property_vertices(load_instance_graph(spark, data_dir)).df


def instance_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct links with the dense entity ids of both endpoints.

    Returns (src, p, dst, src_id, dst_id). Ids are assigned across all entities, so unlinked entities leave gaps.
    """
    return build_property_edges(load_instance_graph(spark, data_dir))


def edge_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct link with the classes and literal values of both endpoints.

    Returns (src, p, dst) with the sorted arrays src_types, dst_types, src_literals and dst_literals, which are empty
    for an endpoint with no attributes.
    """
    return get_links_with_attributes(load_instance_graph(spark, data_dir))


def graph_to_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the type and literal triples of entities that have at least one class and one link.

    Returns distinct (s, p, o) rows. These are the attribute triples that are eligible for placement by a plan.
    """
    return get_attribute_triples(load_instance_graph(spark, data_dir))


ATTRIBUTE_TRIPLES_SQL = f"""{build_graph_ctes()}
SELECT * FROM (FROM types UNION FROM literals)
WHERE s IN (SELECT s FROM types) AND s IN (SELECT uri FROM linked)
"""


def instance_graph_io(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the instance graph as vertex and edge tables, then read them back as triples.

    Returns (s, p, o). Links are deduplicated, while type and literal triples keep their duplicates.
    """
    graph = load_instance_graph(spark, data_dir)
    path = output or new_scratch_path(spark, "instance-graph")
    vertices = build_property_vertices(graph)
    INSTANCE_GRAPH.write(vertices.df, build_property_edges(graph, vertices), path)
    return flatten_property_graph(*INSTANCE_GRAPH.read(spark, path))


SAVED_GRAPH_TRIPLES_SQL = (
    f"{build_graph_ctes()} FROM links UNION ALL FROM types UNION ALL FROM literals"
)


def turtle_io(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the graph as Turtle files, with prefixes and grouped by subject, then read them back.

    Returns (s, p, o, reason): the reloaded triples, with a null reason, and the triples quarantined because a term
    is not valid RDF. Together they make up all of the graph's triples, including duplicates.
    """
    triples = load_instance_graph(spark, data_dir).triples
    path = output or new_scratch_path(spark, "turtle")
    quarantined_df = export_turtle(triples, path, find_common_prefixes(triples))
    with read_turtle(spark, path) as reloaded_df:
        return quarantined_df.unionByName(
            spill(reloaded_df).df, allowMissingColumns=True
        )
