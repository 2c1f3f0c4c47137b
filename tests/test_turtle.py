"""Tests for reading and writing Turtle. All documents, including the malformed ones, are synthetic."""

import random
from collections import defaultdict
from itertools import count
from urllib.parse import urljoin

import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    NO_BROADCAST_CONF,
    assert_same_rows,
    configured,
    leaving_no_scratch,
    collect_rows,
    table,
    work_done,
)
from tripleshard.execution.scans import with_entry_states
from tripleshard.functions.terms import RDF_TYPE
from tripleshard.functions.turtle import RDF, XSD, resolve
from tripleshard.sources.turtle import (
    find_common_prefixes,
    export_turtle,
    parse_turtle,
    read_turtle,
)

# Maps each Turtle literal token to its expected parsed term.
LITERALS = {
    '"a . b ; # c"': '"a . b ; # c"',
    "'it \"is\"'@en-GB": r'"it \"is\""@en-GB',
    '""': '""',
    '""""""': '""',
    r'"\\\"\u00e9"^^<http://t/x>': r'"\\\"\u00e9"^^<http://t/x>',
    '"""one .\n\n@prefix a: <http://no/> .\n\'\'\' "two" # three\n"""': (
        r'"one .\n\n@prefix a: <http://no/> .\n' + "'''" + r' \"two\" # three\n"'
    ),
    "'''x\n\"\"\"\ny'''@de": r'"x\n\"\"\"\ny"@de',
    "\"'''\"": "\"'''\"",
    "-12": f'"-12"^^<{XSD}integer>',
    ".5": f'".5"^^<{XSD}decimal>',
    "1.E3": f'"1.E3"^^<{XSD}double>',
    "true": f'"true"^^<{XSD}boolean>',
}
LOCAL_NAMES = {
    "x": "x",
    "": "",
    "a.b": "a.b",
    "1:2": "1:2",
    r"q\?\'r": "q?'r",
    "%20é": "%20é",
}
TOKEN_SEPARATORS = [" ", " ", "\t", "\n", "\n\n  ", ' # not a string: """ . [\n']


class RandomTurtleDocument:
    """A randomly generated Turtle document and the triples it should parse to."""

    _labels = count()

    def __init__(self, seed, n_statements):
        self.random = random.Random(seed)
        self.tokens = ["BASE", f"<http://h{seed}/a/b>"]
        self.triples = []
        self.base = f"http://h{seed}/a/b"
        self.prefixes = {}
        for prefix in ("", "a", "base"):
            self.declare(prefix)
        for _ in range(n_statements):
            if self.random.random() < 0.2:
                self.declare(self.random.choice([None, *self.prefixes]))
            self.properties(self.node(1), 0)
            self.tokens.append(".")
        self.text = "".join(
            token + self.random.choice(TOKEN_SEPARATORS) for token in self.tokens
        )

    def declare(self, prefix):
        iri = self.random.choice(["http://n/1/", "http://n/2/", "sub/", "../up/"])
        parts = (
            ["base", f"<{iri}>"]
            if prefix is None
            else ["prefix", f"{prefix}:", f"<{iri}>"]
        )
        self.tokens += self.random.choice(
            [[f"@{parts[0]}", *parts[1:], "."], [parts[0].title(), *parts[1:]]]
        )
        if prefix is None:
            self.base = urljoin(self.base, iri)
        else:
            self.prefixes[prefix] = urljoin(self.base, iri)

    def named(self):
        prefix = self.random.choice([*self.prefixes])
        local_name = self.random.choice([*LOCAL_NAMES])
        iri = self.random.choice(["http://full/x#y", "rel", "#part", "/top", ""])
        prefixed = (
            f"{prefix}:{local_name}",
            self.prefixes[prefix] + LOCAL_NAMES[local_name],
        )
        token, absolute_iri = self.random.choice(
            [prefixed, (f"<{iri}>", urljoin(self.base, iri))]
        )
        return token, f"<{absolute_iri}>"

    def write(self, token, term=None):
        self.tokens.append(token)
        return term

    def node(self, depth):
        kind = self.random.choice(
            ["named", "named", "label", *"[("] if depth < 3 else ["named"]
        )
        if kind == "[":
            node = self.write("[", f"<_:node-{next(self._labels)}>")
            if self.random.random() < 0.8:
                self.properties(node, depth + 1)
            return self.write("]", node)
        if kind == "(":
            rest = self.write("(", f"<{RDF}nil>")
            for item in reversed(
                [self.value(depth + 1) for _ in range(self.random.randrange(3))]
            ):
                cell = f"<_:cell-{next(self._labels)}>"
                self.triples += [
                    (cell, f"<{RDF}first>", item),
                    (cell, f"<{RDF}rest>", rest),
                ]
                rest = cell
            return self.write(")", rest)
        return (
            self.write(*self.named())
            if kind == "named"
            else self.write("_:b.1", "<_:b.1>")
        )

    def value(self, depth):
        if self.random.random() < 0.5:
            return self.node(depth)
        typed_literal = tuple(f'"7"^^{datatype}' for datatype in self.named())
        return self.write(
            *self.random.choice([*LITERALS.items(), typed_literal, typed_literal])
        )

    def properties(self, subject, depth):
        for predicate_index in range(self.random.randint(1, 2)):
            self.tokens += [";"] * predicate_index * self.random.randint(1, 2)
            predicate = self.write(*self.random.choice([self.named(), ("a", RDF_TYPE)]))
            for object_index in range(self.random.randint(1, 2)):
                self.tokens += [","] * object_index
                value = self.value(depth)
                self.triples.append((subject, predicate, value))
        self.tokens += [";"] * self.random.randrange(2)


def canonicalize_blank_nodes(triples):
    """Replace each anonymous blank node with its sorted properties. These nodes form trees, so the recursion ends."""
    properties_by_subject = defaultdict(list)
    for s, p, o in triples:
        properties_by_subject[s].append((p, o))

    def expand(term):
        is_anonymous = term.startswith(("<_:node-", "<_:cell-"))
        return (
            f"[{' '.join(sorted(f'{p} {expand(o)}' for p, o in properties_by_subject[term]))}]"
            if is_anonymous
            else term
        )

    return [tuple(map(expand, triple)) for triple in triples]


def parse_turtle_texts(spark, **texts):
    rows = [
        (name, n, line)
        for name, text in texts.items()
        for n, line in enumerate(text.split("\n"), 1)
    ]
    with parse_turtle(
        table(spark, rows, "file_name string, line_no long, line string")
    ) as result:
        return collect_rows(result.triples), collect_rows(result.faults)


@pytest.mark.parametrize("large", [False, True], ids=["plain", "sliced"])
def test_random_documents_parse_correctly_regardless_of_input_splits(
    spark, tmp_path, monkeypatch, large
):
    documents = [
        RandomTurtleDocument(seed, n_statements)
        for seed, n_statements in enumerate([0, 8, 40])
    ]
    for i, document in enumerate(documents):
        (tmp_path / f"{i}.ttl").write_text(document.text)
    monkeypatch.setattr(
        "tripleshard.sources.turtle_tokens._FEW_DECLARATIONS", 0 if large else 100
    )
    conf = (
        {"spark.sql.files.maxPartitionBytes": 4096, **NO_BROADCAST_CONF}
        if large
        else {}
    )
    with configured(spark, conf), leaving_no_scratch(spark), read_turtle(
        spark, str(tmp_path)
    ) as triples:
        actual = collect_rows(triples)
    assert_same_rows(
        canonicalize_blank_nodes(actual),
        canonicalize_blank_nodes(
            [triple for document in documents for triple in document.triples]
        ),
    )


def test_reports_malformed_statements_and_keeps_valid_ones(spark):
    malformed_cases = [
        (":s :p :o, ? .", "stray_text", "?"),
        (r':s :p "\q" .', "bad_escape", r'"\q"'),
        (":s :p :o; :q late:o .", "undeclared_prefix", "late:o"),
        ("@prefix late <http://l/> .", "bad_directive", "<http://l/>"),
        (":s :p :o :more .", "unexpected_token", ":more"),
        ('"s" :p :o .', "unexpected_token", '"s"'),
        (":s _:p :o .", "unexpected_token", "_:p"),
        (":s :p a .", "unexpected_token", "a"),
        (":s :p [ :q :o .", "unexpected_token", "."),
        (":s :p ( :o ] .", "unexpected_token", "]"),
        (":s :p :o ] .", "unexpected_token", "]"),
        (":s :p .", "unexpected_token", "."),
        ("[] .", "unexpected_token", "."),
    ]
    mixed_lines = [f"{text} :s :p 1." for text, *_ in malformed_cases]
    lines = [
        "@prefix : <http://e/>.",
        *mixed_lines,
        "PREFIX late: <http://l/>",
        ":s :p :o",
    ]
    triples, errors = parse_turtle_texts(
        spark, first="\n".join(lines), second=":s :p :o.[<p><o>]."
    )
    valid_triples = [("<http://e/s>", "<http://e/p>", f'"1"^^<{XSD}integer>')] * len(
        malformed_cases
    )
    assert_same_rows(
        canonicalize_blank_nodes(triples), [*valid_triples, ("[<p> <o>]", "<p>", "<o>")]
    )
    expected_errors = [
        ("first", n, reason, token)
        for n, (_, reason, token) in enumerate(malformed_cases, 2)
    ]
    expected_errors += [
        ("first", len(lines), "unfinished", ":o"),
        ("second", 1, "undeclared_prefix", ":s"),
    ]
    assert_same_rows(errors, expected_errors)


def test_one_triple_per_line_input_shuffles_each_line_once(spark):
    text = "@prefix : <http://e/> .\n" + "".join(
        f':s{n} a :C ;\n :p "{n}" ,\n :o{n} .\n' for n in range(1000)
    )
    with work_done(spark) as metrics:
        triples, errors = parse_turtle_texts(spark, dump=text)
    assert (
        len(set(triples)) == 3000
        and ("<http://e/s7>", "<http://e/p>", "<http://e/o7>") in triples
        and not errors
    )
    assert metrics["rows_shuffled"] < 3300


def test_line_based_fast_path_matches_full_parser(spark, monkeypatch):
    rng = random.Random(3)
    lines = ["@prefix : <http://e/> ."]
    names = [":a", ":b", "<http://e/c>", "<relative>", "late:d"]
    objects = [
        *names,
        *LITERALS,
        "_:x",
        '"x"@en',
        '"x" @en',
        '"1"^^late:t',
        r'"\q"',
        "[ :p :o ]",
        "a",
        "?",
        "",
    ]
    for n in range(400):
        line_start = f"{rng.choice([*names, '_:x', '1'])} {rng.choice([*names, 'a'])}"
        for terminator in [
            *rng.choices(";,", k=rng.randrange(4)),
            rng.choice([*"." * 12, ";", ""]),
        ]:
            lines.append(f"{line_start} {rng.choice(objects)} {terminator} # note")
            line_start = rng.choice([*names, "a", "_:x"]) if terminator == ";" else ""
        if n % 150 == 149:
            lines.append(
                f". @prefix late: <http://late/{n}/> . @base <http://base/{n}/> ."
            )
    results = []
    for block_lines in (64, 1):
        monkeypatch.setattr(
            "tripleshard.sources.turtle_lines._BLOCK_LINES", block_lines
        )
        results.append(parse_turtle_texts(spark, mixed="\n".join(lines)))
    for fast_path_rows, full_parser_rows in zip(*results):
        assert len(full_parser_rows) > 100
        assert_same_rows(fast_path_rows, full_parser_rows)


def test_empty_input_returns_no_triples_or_errors(spark):
    assert parse_turtle_texts(spark) == ([], [])


def test_relative_iri_resolution_matches_urljoin(spark):
    references = [
        "g",
        "./g",
        "g/",
        "/g",
        "//g",
        "?y",
        "g?y/../x",
        "#s",
        "",
        ".",
        "..",
        "../g",
        "../../../g",
        "g/../h",
    ]
    pairs = [
        (base, relative)
        for base in ("http://a/b/c/d;p?q", "http://a")
        for relative in references
    ]
    actual_df = table(spark, pairs, "base string, relative string").select(
        "*", resolve(F.col("base"), F.col("relative"))
    )
    assert_same_rows(actual_df, [(*pair, urljoin(*pair)) for pair in pairs])


def test_entry_states_propagate_across_multiple_block_levels(spark):
    rng, expected = random.Random(1), []
    for key in "ab":
        state = 0
        for position in sorted(rng.sample(range(100_000), 1000)):
            expected.append((key, position, rng.sample(range(3), 3), state))
            state = expected[-1][2][state]
    transitions_df = table(
        spark,
        [row[:3] for row in expected],
        "key string, position long, exits array<int>",
    )
    assert_same_rows(with_entry_states(transitions_df, 3), expected)


def test_export_splits_high_degree_subject_and_round_trips(spark, tmp_path):
    hub_triples = [
        ("<http://e/hub>", "<http://e/lists>", f"<http://e/{n % 2400}>")
        for n in range(2500)
    ]
    literal_triples = [("<_:b1>", "<http://e/a.b>", term) for term in LITERALS.values()]
    valid = [*hub_triples, *literal_triples, ("<http://e/>", RDF_TYPE, RDF_TYPE)]
    invalid = [("<http://e/s>", "<http://e/p>", '"open'), (None, RDF_TYPE, RDF_TYPE)]
    triples_df = table(spark, valid + invalid)
    assert_same_rows(
        export_turtle(
            triples_df, f"{tmp_path}/out", find_common_prefixes(triples_df)
        ).drop("reason"),
        invalid,
    )
    assert (
        sum(file.read_text().count("ns0:hub ") for file in tmp_path.glob("out/*.txt"))
        == 3
    )
    with read_turtle(spark, f"{tmp_path}/out") as actual_df:
        assert_same_rows(actual_df, valid)
