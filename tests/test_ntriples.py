"""Tests for reading, validating and writing N-Triples. The malformed lines are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from tests import brute_force as brute
from tests.helpers import assert_same_rows, configured, leaving_no_scratch, table
from tripleshard.functions.terms import folder_key, predicate_key
from tripleshard.operators.instance_graph import normalize_triples
from tripleshard.queries.profiling import derive_schema
from tripleshard.sources.dump import Dump
from tripleshard.sources.ntriples import (
    export_ntriples,
    numbered_lines,
    parse_lines,
    read_ntriples,
    read_schema,
    validate_lines,
    write_schema,
)
from tripleshard.sources.tables import LINE_SCHEMA


@pytest.mark.parametrize(
    ("line", "triple"),
    [
        ("<a> <p> <b> .", ("<a>", "<p>", "<b>")),
        ("<a> <p> <b>", ("<a>", "<p>", "<b>")),
        ("<a> <p><b> .", None),
        ("# c o m", None),
        (" # c o m", ("<#>", "<c>", "<o m>")),
        ("", None),
        ("a b c", ("<a>", "<b>", "<c>")),
        ("<a <b> c>", ("<a>", "<b>", "<c>")),
        ("_:b1 <p> _:b2 .", ("<_:b1>", "<p>", "<_:b2>")),
        ('<a>\t<p>\t"x y."@en .\t', ("<a>", "<p>", '"x y."@en')),
        ('<a> <p> "1"^^<int> .', ("<a>", "<p>", '"1"^^<int>')),
        ("<a> <p> 3.", ("<a>", "<p>", "<3>")),
        ("<a> <p> <b> . # note", ("<a>", "<p>", "<b> . # note>")),
        ("<a> <p> <b> <g> .", ("<a>", "<p>", "<b> <g>")),
    ],
)
def test_read_ntriples_parses_lines_and_keeps_duplicates(spark, tmp_path, line, triple):
    (tmp_path / "part.nt").write_text(f"{line}\n" * 3)
    assert_same_rows(
        read_ntriples(spark, str(tmp_path)), [triple] * 3 if triple else []
    )


def test_parsing_and_validation_match_brute_force_on_random_lines(spark, tmp_path):
    rng = random.Random(3)
    lines = [
        "".join(
            rng.choices('ab<>"#..   \t\x0b\x00\x1f\x7f\xa0\x85é\U0001f600', k=n % 14)
        )
        for n in range(20_000)
    ]
    lines_df = table(
        spark, [("f", n, line) for n, line in enumerate(lines)], LINE_SCHEMA
    )
    assert_same_rows(parse_lines(lines_df), brute.parse_triples(lines))

    quarantine_df = validate_lines(lines_df, f"{tmp_path}/sound", f"{tmp_path}/faulty")
    assert_same_rows(
        quarantine_df,
        brute.drop_null_rows(
            ("f", n, brute.get_line_error(line), line) for n, line in enumerate(lines)
        ),
    )
    valid_lines = [line for line in lines if not brute.get_line_error(line)]
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/sound"), brute.parse_triples(valid_lines)
    )


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    lines_by_path = {
        tmp_path / name: [f"{name} {n}" * (n % 3) for n in range(size)]
        for name, size in (("a", 900), ("b", 5))
    }
    for path, lines in lines_by_path.items():
        path.write_text("\n".join(lines) + "\n")
    expected = [
        (f"file:{path}", n, line)
        for path, lines in lines_by_path.items()
        for n, line in enumerate(lines, start=1)
    ]
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": 1000,
        "spark.sql.files.openCostInBytes": 1,
    }
    with configured(spark, small_split_conf), leaving_no_scratch(spark), numbered_lines(
        spark, str(tmp_path)
    ) as numbered_df:
        assert_same_rows(numbered_df, expected)


def test_schema_round_trips_any_term_in_any_position(spark, tmp_path):
    terms = [
        "<a>",
        "<a b>",
        "<a",
        "a>",
        "",
        " ",
        "#x",
        "<a>.",
        '"x".',
        '"two\nlines"',
        "﻿<a>",
        "<a\\u0020b>",
    ]
    terms += ["<a+%>", "<urn:x-encoded-term:a>", "<é\u0085>\n", '"a b"@en']
    triples = [
        tuple(terms[(n + shift) % len(terms)] for shift in range(3))
        for n in range(len(terms))
    ]
    write_schema(table(spark, triples).repartition(3), str(tmp_path), "append")
    (tmp_path / "by_hand.nt").write_text("<urn:x-encoded-term:a+b> p <a> .\n")
    assert_same_rows(
        read_schema(spark, str(tmp_path)),
        [*triples, ("<urn:x-encoded-term:a+b>", "<p>", "<a>")],
    )
    assert read_ntriples(spark, str(tmp_path)).count() == len(triples) + 1


def test_derived_schema_round_trips(spark, data_root, tmp_path):
    edges_df = derive_schema(spark, f"{data_root}/sf0.01", f"{tmp_path}/schema")
    assert not edges_df.where("s LIKE '% %'").isEmpty()
    assert_same_rows(Dump(spark, "unused", f"{tmp_path}/schema").schema(), edges_df)


def test_export_writes_valid_triples_and_quarantines_invalid_ones(spark, tmp_path):
    long_literal = '"' + 'a\\"' * 50_000 + '"'
    valid_rows = [
        ("<x:a,b>", "<x:p>", '"x. \\u00e9"@en-GB'),
        ("<_:b1>", "<x:p>", "<_:b.2>"),
        ("<x:é>", "<x:p>", long_literal),
    ]
    invalid_rows = [
        ("<x:a b>", "<x:p>", "<x:o>", "invalid_subject"),
        ('"s"', "<x:p>", "<x:o>", "invalid_subject"),
        ("<x:s>", "<_:p>", "<x:o>", "invalid_predicate"),
        *(
            ("<x:s>", "<x:p>", o, "invalid_object")
            for o in ("<x:o> ", "x:o>", "<o>", "", None)
        ),
        *(
            ("<x:s>", "<x:p>", o, "invalid_object")
            for o in ('"a\nb"', '"a"b"', '"\\x"')
        ),
    ]
    quarantine_df = export_ntriples(
        table(spark, valid_rows + [row[:3] for row in invalid_rows]), f"{tmp_path}/text"
    )
    assert_same_rows(quarantine_df, invalid_rows)
    assert_same_rows(read_ntriples(spark, f"{tmp_path}/text"), valid_rows)
    assert any(
        "_:b1 <x:p> _:b.2 .\n" in part.read_text()
        for part in tmp_path.glob("text/*.txt")
    )


def test_normalization_preserves_nulls_and_is_idempotent(spark):
    normalized_df = normalize_triples(
        table(spark, [(None, "", "<a> "), ("<", ">", 'x"')])
    )
    for df in (normalized_df, normalize_triples(normalized_df)):
        assert_same_rows(df, [(None, "<>", "<a> >"), ("<>", "<>", 'x"')])


def test_predicate_keys_are_sanitized_per_code_point(spark):
    predicates = [
        "".join(map(chr, range(128))),
        "<Höhe/\U0001f600#İK9>",
        "",
        "é" * 200,
        "A/" * 100,
    ]
    keys_df = table(spark, zip(predicates), "p string").select(
        predicate_key(F.col("p")), folder_key(F.col("p"))
    )
    assert_same_rows(
        keys_df,
        [(brute.predicate_key(p), brute.predicate_key(p[:149])) for p in predicates],
    )
