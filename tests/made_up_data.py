"""Small graphs and tables for tests. All data, including the corrupted lines, is synthetic."""

import random
from datetime import UTC, datetime, timedelta

import pyarrow.parquet as pq

from tests.brute_force import TYPE, drop_null_rows
from tests.helpers import to_arrow_table
from tripleshard.sources.tables import SCHEMAS

START_TIME = datetime(2025, 3, 1, tzinfo=UTC)


def iri(name):
    return f"<http://ex.org/{name}>"


def type_triple(entity, cls):
    return iri(entity), TYPE, iri(cls)


def link_triple(s, o, p="p"):
    return iri(s), iri(p), iri(o)


def change_record(change_id, op, triple, minute, published_minute=None):
    published = minute if published_minute is None else published_minute
    return (
        change_id,
        op,
        *triple,
        START_TIME + timedelta(minutes=minute),
        START_TIME + timedelta(minutes=published),
    )


def to_ntriples(triples):
    return "".join(f"{s} {p} {o} .\n" for s, p, o in triples)


# A chain of five classes with 1, 5, 1, 4 and 2 entities, small enough to compute expected results by hand.
CHAIN_SCHEMA = [link_triple(a, b) for a, b in ("AB", "BC", "CD", "DE")]
_BS = [f"b{n}" for n in range(1, 6)]
_DS = [f"d{n}" for n in range(1, 5)]
CHAIN_TRIPLES = [
    *(
        type_triple(entity, entity[0].upper())
        for entity in ["a1", *_BS, "c1", *_DS, "e1", "e2"]
    ),
    *(link_triple("a1", b) for b in _BS),
    *(link_triple(b, "c1") for b in _BS),
    *(link_triple("c1", d) for d in _DS),
    *(link_triple(d, e) for d, e in zip(_DS, ["e1", "e1", "e2", "e2"])),
]

EDGE_CASE_CLASSES = [
    iri("a,b"),
    iri("with space"),
    iri("Case"),
    iri("case"),
    iri("\uff21"),
    iri("\U0001f600"),
    "<urn:plain>",
    "<_:blank>",
    '"http, quoted"@en',
    " http://ex.org/padded ",
    "",
]
EDGE_CASE_PREDICATES = [
    iri("a#B"),
    iri("a/b"),
    iri("höhe\U0001f600"),
    iri("x" * 133),
    iri("y" * 134),
    "",
    "007",
]
EDGE_CASE_LINES = [
    "",
    " \t",
    ".",
    "# a b c",
    "  # an indented comment",
    "a b",
    "<a> <p><b> .",
    "a b c",
    "<a <b> c>",
    "_:b1 <p> _:b2 .",
    '<a>\t<p>\t"x y."@en .\t',
    "<a>\x0c<p>\x0b<b> .\x1a",
    "<a> \x01 <b> ..",
    "<a>\u00a0<p> <b> .",
    "<a> <p> <b> . # note",
    "<a> <p> <b> <g> .",
    "<a> <p> <b>.\u2028",
    '"s" <p> <b> .',
    '<a> <p> "cut off',
    '<a> <p> "a \\" b" .',
    "\ufeff<a> <p> <b> .",
    "@prefix ex: <http://ex.org/> .",
]


def generate_edge_case_tables(seed):
    """Generate every standard table with hub nodes, disconnected components, duplicates, nulls and edge-case terms."""
    rng = random.Random(seed)
    classes = [iri(f"C{n}") for n in range(12)] + EDGE_CASE_CLASSES
    predicates = [iri(f"p{n}") for n in range(4)] * 4 + EDGE_CASE_PREDICATES
    entities = [iri(f"e{n}") for n in range(90)] + [
        "",
        "bare",
        iri("\uff21"),
        iri("\U0001f600"),
        '"quoted subject"',
    ]
    literals = [
        '"1"',
        '"one"@en',
        '"a, b\tc"',
        'half"',
        '"quoted subject"',
        f'"{"long " * 3000}"',
    ]
    choice = rng.choice

    def add_nulls_and_duplicates(rows, nullable_indices):
        null_rows = [
            tuple(
                None if n == null_index else value
                for n, value in enumerate(choice(rows))
            )
            for null_index in nullable_indices
        ]
        rows = rows + null_rows + rng.choices(rows, k=len(rows) // 8)
        rng.shuffle(rows)
        return rows

    def generate_triple():
        s, p = choice(entities), choice(predicates)
        hub_link = choice([(s, p, entities[0]), (entities[0], p, s)])
        return choice(
            [
                (s, TYPE, choice(classes)),
                (s, p, choice(literals)),
                (s, p, choice(entities)),
                hub_link,
            ]
        )

    schema = [
        (choice(classes[3:]), choice(predicates), choice(classes[3:]))
        for _ in range(26)
    ]
    schema += [
        (classes[1], predicates[0], classes[2]),
        (classes[4], predicates[0], classes[4]),
        schema[0][::-1],
    ]
    schema += [
        link_triple("X", "Y"),
        link_triple("Y", "Z"),
        link_triple("Z", "X"),
        link_triple("X", "C5"),
    ]
    triples = [generate_triple() for _ in range(420)]
    triples += [
        type_triple("alone", "C5"),
        (iri("alone"), iri("p0"), '"1"'),
        type_triple("loop", "C6"),
        link_triple("loop", "loop"),
    ]
    triples += [link_triple(f"tail{n + 1}", f"tail{n}", "p0") for n in range(3)] + [
        link_triple("tail0", "e1", "p1")
    ]
    triples += [link_triple("island1", "island2"), link_triple("island3", "island2")]
    triples, schema = add_nulls_and_duplicates(
        triples, range(3)
    ), add_nulls_and_duplicates(schema, range(3))

    changed_triples = (
        [generate_triple() for _ in range(40)]
        + rng.sample(triples, 90)
        + [link_triple("loop", "loop"), link_triple("alone", "e2")]
    )
    ops = ["add", "delete", "delete"] * 4 + ["ADD", None]
    changes = [
        change_record(
            n, choice(ops), choice(changed_triples), rng.randrange(8), rng.randrange(99)
        )
        for n in range(300)
    ]
    plans = [
        (name, choice(fragment_ids), *choice(schema))
        for name, fragment_ids in (
            ("current", [0, 1, 5]),
            ("proposed", [0, 1, -3, 2**40]),
            ("coarse", [7]),
        )
        for _ in range(8)
    ]
    plans += [
        ("current", 9, *link_triple("Gone", "Gone")),
        ("idle", 0, *link_triple("X", "Y")),
        ("broken", None, *schema[0]),
    ]
    predicate_lists = [
        rng.choices(predicates, k=rng.randint(1, 3)) for _ in range(90)
    ] + [None, [], [None], [TYPE]] * 2

    def to_line_rows(rows):
        lines = to_ntriples(drop_null_rows(rows)).split("\n") + EDGE_CASE_LINES
        return [(f"part-{n % 4}.nt", n // 4 + 1, line) for n, line in enumerate(lines)]

    return {
        "instance_triples": triples,
        "schema_triples": schema,
        "instance_lines": to_line_rows(triples),
        "schema_lines": to_line_rows(schema),
        "triple_changes": add_nulls_and_duplicates(changes, []),
        "fragment_plans": add_nulls_and_duplicates(plans, range(1, 5)),
        "saved_patterns": [
            (
                n,
                choice(["scan", "star", "chain"] * 3 + ["Scan"]),
                choice([*classes, None]),
                pattern_predicates,
            )
            for n, pattern_predicates in enumerate(predicate_lists)
        ],
        "entity_lookups": [
            (
                n,
                START_TIME + timedelta(hours=rng.randrange(72)),
                choice([*entities[:30], None, iri("alone")]),
            )
            for n in range(150)
        ],
        "vocabulary_triples": add_nulls_and_duplicates(
            [
                (choice([1, 2, 3]), *link_triple(rng.randrange(14), rng.randrange(14)))
                for _ in range(50)
            ]
            + [(4, *link_triple("A", "A")), (5, *link_triple("A", "B"))],
            range(1, 4),
        ),
        "predicate_costs": add_nulls_and_duplicates(
            list(zip(predicates, [0.1, 0.2, 0.3, 0.0, 2.0, -1.0]))
            + list(
                zip(
                    EDGE_CASE_PREDICATES,
                    [float("nan"), float("inf"), -2.0, 1.0, 1.0, 0.0],
                )
            ),
            range(2),
        ),
        "landmarks": add_nulls_and_duplicates(
            [
                (entities[0],),
                (entities[1],),
                (entities[1],),
                (iri("island2"),),
                (iri("none"),),
            ],
            [0],
        ),
    }


def write_tables(data_dir, tables):
    for name, schema in SCHEMAS.items():
        pq.write_table(
            to_arrow_table(tables.get(name, []), schema), f"{data_dir}/{name}.parquet"
        )


def write_edge_case_tables(data_dir, seed):
    write_tables(data_dir, generate_edge_case_tables(seed))
