"""Extract the main text of web pages with a conditional random field (CRF) over their leaf blocks.

The model is fitted on a bounded sample and has only a few hundred parameters. Extraction is a single map-only
pass over the pages, with no shuffle.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripleshard.execution.scratch import materialize
from tripleshard.execution.tasks import get_default_parallelism
from tripleshard.llm.batches import as_list
from tripleshard.llm.crf import LinearChain, ChainCrf
from tripleshard.llm.documents import map_texts, deterministic_sample, text_or_empty
from tripleshard.llm.html_blocks import FEATURES, Block, extract_leaf_blocks
from tripleshard.llm.page_layouts import (
    FILLER_WORDS,
    RandomLayout,
    extract_semantic_main_text,
)

# For training, long pages are split into chains of at most this many blocks.
_MAX_BLOCKS_PER_CHAIN = 128


def build_pseudo_labelled_pages(
    pages: DataFrame,
    *,
    html_col: str = "html",
    sample_pages: int = 400,
    layouts: int = 1600,
) -> DataFrame:
    """Build a training set (html, main_text) from at most ``sample_pages`` distinct unlabelled pages.

    The result contains, in full, the sampled pages whose semantic markup identifies the article, plus ``layouts``
    synthetic pages with other layouts. Hand-labelled pages can be added to it or used instead.
    """

    def label_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            extracted = (
                (html, extract_semantic_main_text(_parse_blocks(html)))
                for html in as_list(batch["html"])
            )
            if examples := [
                (html.decode(errors="replace"), text)
                for html, text in extracted
                if text
            ]:
                yield pa.record_batch(list(zip(*examples)), ["html", "main_text"])

    def generate_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            synthetic_pages = [
                RandomLayout(FILLER_WORDS, seed) for seed in batch["id"].to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(
                [
                    {"html": page.html, "main_text": page.main_text}
                    for page in synthetic_pages
                ]
            )

    spark = pages.sparkSession
    schema = "html string, main_text string"
    sample_df = deterministic_sample(
        pages.select(text_or_empty(html_col).cast("binary").alias("html")),
        F.col("html"),
        sample_pages,
    )
    labelled_df = (
        sample_df.distinct()
        .repartition(get_default_parallelism(spark))
        .mapInArrow(label_pages, schema)
    )
    return labelled_df.union(spark.range(layouts).mapInArrow(generate_pages, schema))


@dataclass(frozen=True)
class MainTextExtractor:
    model: ChainCrf

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        *,
        html_col: str = "html",
        text_col: str = "main_text",
        sample_chains: int = 2500,
    ) -> "MainTextExtractor":
        """Fit the model on pages labelled with their main text, one block per line. Rows with a null are ignored.

        Training uses at most ``sample_chains`` chains of up to 128 blocks; most pages fit in one chain. With no
        training data, the model classifies every visible block as main text.
        """

        def build_chains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if chains := [
                    chain
                    for page in zip(*map(as_list, batch.columns))
                    for chain in _build_labelled_chains(*page)
                ]:
                    yield pa.RecordBatch.from_pylist(chains)

        pages = labelled.select(
            F.col(html_col).cast("binary"), F.col(text_col).cast("binary")
        ).dropna()
        chains = pages.mapInArrow(
            build_chains,
            "features array<string>, joined array<boolean>, labels array<boolean>",
        )
        rows = deterministic_sample(
            materialize(chains).df, F.struct(*chains.columns), sample_chains
        ).collect()
        chains = [
            LinearChain(
                [int(hex_mask, 16) for hex_mask in row.features], row.joined, row.labels
            )
            for row in rows
        ]
        return cls(ChainCrf.fit(chains, len(FEATURES)))

    def main_text(self, html: Column | str) -> Column:
        """Return a column of the blocks classified as main text, in document order and joined by newlines.

        Each page is processed independently and in full, even if it is very long or malformed. Null pages and pages
        without an article yield an empty string. As a column expression, it does not affect duplicate rows, other
        columns or empty DataFrames.
        """
        model = self.model

        def extract(pages: pa.Array) -> pa.Array:
            return pa.array(
                [
                    _predict_main_text(model, _parse_blocks(html))
                    for html in as_list(pages)
                ],
                pa.string(),
            )

        return map_texts(html, extract, "string")


def _predict_main_text(model: ChainCrf, blocks: list[Block]) -> str:
    labels = model.viterbi(
        LinearChain(
            [block.features for block in blocks], [block.joined for block in blocks]
        )
    )
    return "\n".join(block.text for block in compress(blocks, labels))


def _parse_blocks(html: bytes) -> list[Block]:
    return extract_leaf_blocks(html.decode("utf-8-sig", errors="replace"))


def _build_labelled_chains(html: bytes, main_text: bytes) -> Iterator[dict[str, list]]:
    blocks = _parse_blocks(html)
    lines = [
        " ".join(line.split())
        for line in main_text.decode(errors="replace").split("\n")
    ]
    labels = _align_block_labels(
        [block.text for block in blocks], [line for line in lines if line]
    )
    for start in range(0, len(blocks), _MAX_BLOCKS_PER_CHAIN):
        chunk = slice(start, start + _MAX_BLOCKS_PER_CHAIN)
        yield {
            "features": [f"{block.features:x}" for block in blocks[chunk]],
            "joined": [block.joined for block in blocks[chunk]],
            "labels": labels[chunk],
        }


def _align_block_labels(block_texts: list[str], main_lines: list[str]) -> list[bool]:
    """Return whether each block is a line of the main text.

    Text that occurs more often in the page than in the main text must also have a matching adjacent block.
    """
    surplus_counts = Counter(block_texts) - Counter(main_lines)
    adjacent_pairs = set(pairwise(main_lines))
    main_line_set = set(main_lines)
    padded_texts = ["", *block_texts, ""]
    return [
        text in main_line_set
        and (
            text not in surplus_counts
            or (prev_text, text) in adjacent_pairs
            or (text, next_text) in adjacent_pairs
        )
        for prev_text, text, next_text in zip(
            padded_texts, block_texts, padded_texts[2:]
        )
    ]
