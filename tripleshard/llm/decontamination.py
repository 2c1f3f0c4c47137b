"""Detect and drop training documents that contain benchmark items, using a positional index.

A window is a word n-gram of an item, or the whole item if it is shorter. A word in a document is a hit if it falls
within a match of any window. A document is contaminated if its fraction of hit words reaches a threshold.

Null texts have no words, so they never match. Duplicate rows of a document get the same result. Rows with the same
item id count as one item, and an item with a null id produces hits but is not listed in ``item_ids``. An empty
benchmark flags no documents, and an empty corpus gives an empty result. Very long texts and items are matched
without truncation. Other columns of both tables are ignored, and filtering preserves all corpus columns.
"""

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripleshard.execution.joins import lookup_join
from tripleshard.llm.documents import drop_documents
from tripleshard.llm.positional_index import PositionalIndex

# Count the words covered by the union of the sorted spans.
_COVERED_WORDS_SQL = """
    aggregate(
        array_sort(collect_set(struct(start, end))),
        struct(0L AS words, 0L AS reach),
        (seen, span) -> struct(
            seen.words + greatest(0, span.end - greatest(span.start, seen.reach)) AS words,
            greatest(span.end, seen.reach) AS reach
        )
    ).words
"""


@dataclass(frozen=True)
class Benchmark:
    """Benchmark items and the criteria for flagging a document as contaminated.

    ``slop`` is the maximum number of inserted words allowed within a window match; those words count as hits.
    """

    items: DataFrame
    id_col: str = "item_id"
    text_col: str = "text"
    window: int = 13
    slop: int = 0
    least_share: float = 0.05

    def overlap(self, index: PositionalIndex, *, id_col: str = "doc_id") -> DataFrame:
        """Return (id, n_words, n_hit, item_ids, contaminated) for every indexed row."""
        return self._overlap(index).select(
            F.col("doc.id").alias(id_col),
            "n_words",
            "n_hit",
            "item_ids",
            "contaminated",
        )

    def drop_contaminated(
        self,
        docs: DataFrame,
        index: PositionalIndex,
        *,
        id_col: str = "doc_id",
        text_col: str = "text"
    ) -> DataFrame:
        """Return the uncontaminated rows of ``docs``, the table ``index`` was built from, with all columns.

        The index is read eagerly, before this method returns.
        """
        to_drop = (
            self._overlap(index)
            .where("contaminated")
            .selectExpr("doc", "false AS one_stays")
            .distinct()
        )
        return drop_documents(docs, to_drop, id_col, text_col)

    def _overlap(self, index: PositionalIndex) -> DataFrame:
        spans = index.search(
            self.items,
            id_col=self.id_col,
            text_col=self.text_col,
            window=self.window,
            slop=self.slop,
        )
        # Aggregation state per document is bounded by document length and benchmark size, not by corpus size.
        hits = spans.groupBy("doc").agg(
            F.expr(_COVERED_WORDS_SQL).alias("n_hit"),
            F.array_sort(F.collect_set("query_id")).alias("item_ids"),
        )
        df = lookup_join(index.documents(), hits, "doc", "left")
        df = df.withColumns(
            {
                "n_hit": F.expr("coalesce(n_hit, 0)"),
                "item_ids": F.coalesce("item_ids", F.array()),
            }
        )
        meets_threshold = F.col("n_hit") >= F.col("n_words") * F.lit(
            Decimal(str(self.least_share))
        )
        return df.withColumn("contaminated", (F.col("n_hit") > 0) & meets_threshold)
