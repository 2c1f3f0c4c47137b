"""Small test corpora with edge-case rows. All text is synthetic."""

import random

import pyarrow.parquet as pq

from tests.helpers import to_arrow_table, collect_rows, table

DOCS_SCHEMA = "doc_id bigint, text string"

SCHEMAS = {
    "documents": f"{DOCS_SCHEMA}, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "doc row id group count content fingerprint score token_ids kept line label spans _hash _salt".split()

_SYLLABLES = (
    "an er on th re in ed nd ha at en es ou ti st ble ing tion ly wh sh é".split()
)


def generate_words(seed, n_words):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.choice([1, 2, 2, 3])))
        for _ in range(n_words)
    ]


def generate_prose(seed, n_words=60):
    return " ".join(generate_words(seed, n_words)).capitalize() + "."


def generate_low_quality_text(seed, n_words=60):
    """Generate deliberately low-quality text: all caps, symbol-heavy or repetitive, depending on the seed."""
    words = generate_words(seed, n_words)
    styles = [
        " ".join(f"{word.upper()}!!" for word in words),
        "### $$$ ".join(words),
        f"{words[0]} " * 2 * n_words,
    ]
    return styles[seed % 3]


EDGE_CASE_DOCS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\x0b\x0c"),
    (903, "Once"),
    (None, "A row without an id"),
    (None, None),
    (904, "The very same row comes three times"),
    (904, "The very same row comes three times"),
    (904, "The very same row comes three times"),
    (905, "One id"),
    (905, "with two texts"),
    (
        -7,
        "ÉCOLE école İ ΟΔΟΣ \U0001f600 no break\x85\x1c\x00 中文 it's <|endoftext|>x 12½",
    ),
    (2**62, generate_prose(77, 70_000)),
]


def create_docs_df(spark, rows, schema=DOCS_SCHEMA):
    """Create a multi-partition DataFrame with extra columns whose names or types could break an operator."""
    docs_df = table(spark, rows, schema).repartition(3)
    return docs_df.selectExpr(
        "*",
        *(f"'other' AS {name}" for name in CONFLICTING_COLUMN_NAMES),
        "map('a', 1) AS `odd.name`",
    )


def write_tables(data_dir, **tables):
    for name, schema in SCHEMAS.items():
        pq.write_table(
            to_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_rows(data_dir, name, *columns):
    return collect_rows(
        pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
    )


def id_order(doc_id):
    return (doc_id is None, doc_id or 0)
