"""Remove near-duplicate lines across a corpus with an exact set-similarity join, keeping the first occurrence.

1. Count token frequencies to order tokens by rarity. Any consistent order keeps the join exact.
2. Compute a sketch of each line. Group lines with the same set hash by their tokens, and keep the first of each group.
3. Shuffle the prefix tokens into posting lists, and apply the length, positional and bitmap filters within each. Long
   lists are split by the next token that two lines must share, so comparisons grow roughly linearly with line count.
4. Verify each candidate pair's Jaccard similarity on the actual tokens.

One verified match is enough to remove a line, so steps 3 and 4 start with one candidate per posting list. They then
repeat with a growing candidate limit for the unresolved lines until their lists are exhausted.
"""

import logging
from collections.abc import Iterator
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tripleshard.execution.joins import (
    PrecomputedHotKeys,
    HotKeys,
    lookup_join,
    matching,
    with_join_hint,
    without,
)
from tripleshard.execution.scratch import Measured, freeing_shuffles, materialize, spill
from tripleshard.execution.settings import (
    BROADCAST_BYTES,
    HOT_KEY_ROWS,
    MIB,
    get_shuffle_partitions,
)
from tripleshard.llm.batches import (
    as_list,
    broadcast_model,
    text_slices,
    rebatch_by_key,
)
from tripleshard.llm.documents import HotDocumentKeys, select_keyed_texts, map_texts
from tripleshard.llm.prefix_lists import CandidateSearch
from tripleshard.llm.prefix_postings import (
    PACK_SCHEMA,
    POSTING_SCHEMA,
    BucketPartitioner,
    pack_postings,
    generate_postings,
    unpack_postings,
)
from tripleshard.llm.set_filters import (
    MAX_SPLITS,
    PREFIX_TOKEN_DTYPE,
    SKETCH_SCHEMA,
    is_similar,
    sketch_lines,
    token_sets,
)
from tripleshard.llm.token_rarity import TokenRarity, count_tokens

logger = logging.getLogger(__name__)

_WIDENING = 64
_LEAST_TILE_ROWS = 100

# For a posting list just over the tile size: its expected row count in the sample, and how many tiles it is split into.
_SAMPLE_HITS = 100
_MIN_TILES = 8

# Each task searches one bucket of posting lists at a time, and is assigned several to balance the load.
_POSTINGS_PER_BUCKET = 1 << 17
_MIN_BUCKETS_PER_TASK = 4

# Bits of the global line id reserved for the line number within its document.
_LINE_NO_BITS = 31

# Total tail size is quadratic in a line's prefix length, so omit tails for lines that may miss more tokens than this.
_MOST_MISSED_WITH_TAILS = 64


def remove_repeated_lines(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    threshold: float = 0.8,
    n_counters: int | None = None,
) -> DataFrame:
    """Remove near-duplicate lines and return (id, text, n_lines, removed_lines) for every input row.

    The output has the remaining text and the zero-based numbers of the removed lines.

    Lines are split on line feeds and ordered by document id (nulls last), then by line number. A line's tokens
    are its distinct words, with A-Z lowercased. A line is removed if its Jaccard similarity with any earlier line,
    kept or not, is at least ``threshold``. Lines without words are always kept, and a null text counts as one such
    line. Very long texts and lines are compared in full. Duplicate rows of a document get the same result. Other
    columns are ignored, and empty input produces empty output.

    The number of token frequency counters scales with the token count, up to ``n_counters`` (by default, the
    broadcast limit). Too few counters slow the job down but do not change the result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    spark = docs.sparkSession
    min_similarity = Fraction(threshold).limit_denominator(10**6)
    texts = select_keyed_texts(docs, id_col, text_col)
    with freeing_shuffles(spark):
        similarity_join = _LineSimilarityJoin(
            texts,
            count_tokens(texts, n_counters or max(BROADCAST_BYTES.of(spark), MIB)),
            min_similarity,
        )
        removed = matching(
            similarity_join.lines.df,
            similarity_join.repeats.df.union(similarity_join.near_repeats()),
        )
        removed = materialize(
            removed.groupBy("doc").agg(
                F.expr("sort_array(collect_list(line_no)) AS removed")
            )
        )
    similarity_join.lines.release()

    # This table has a row for a large share of all documents, so use a shuffle join instead of broadcasting it.
    joined_df = lookup_join(
        texts,
        removed.always_shuffled(),
        "doc",
        "left",
        hot=similarity_join.repeated_docs,
    )
    joined_df = joined_df.selectExpr(
        "doc",
        "nvl(removed, array()) AS removed_lines",
        r"split(text, '\n', -1) AS lines",
    )
    kept_lines_sql = "array_except(sequence(0, size(lines) - 1), removed_lines)"
    return joined_df.select(
        F.col("doc.id").alias(id_col),
        F.expr(rf"array_join(transform({kept_lines_sql}, n -> lines[n]), '\n')").alias(
            text_col
        ),
        F.size("lines").cast("bigint").alias("n_lines"),
        "removed_lines",
    )


class _HotPostingLists(PrecomputedHotKeys):
    """Posting lists larger than one tile, estimated from the postings of a sampled ``fraction`` of the lines."""

    def __init__(self, sampled_postings: DataFrame, fraction: float, tile_rows: int):
        list_sizes = sampled_postings.groupBy("list").agg(
            (F.count("*") / fraction).alias("n_rows"), F.lit(1).alias("n_copies")
        )
        self.lists = materialize(list_sizes.where(f"n_rows >= {tile_rows}"))
        self._tile_rows = tile_rows
        super().__init__(self.lists.df, ["list"])

    def buckets(self, count: int) -> BucketPartitioner:
        """Return a partitioner that distributes all posting lists over ``count`` buckets.

        Only two numbers are collected per hot list, each of which has at least a full tile of postings.
        """
        n_tiles_sql = f"least(bigint({_MIN_TILES} * n_rows / {self._tile_rows}), {count}) AS n_tiles"
        tile_counts = self.lists.df.selectExpr("list", n_tiles_sql).toArrow()
        return BucketPartitioner(
            count, tile_counts["list"].to_numpy(), tile_counts["n_tiles"].to_numpy()
        )

    def _heat(self, hot_rows: int) -> DataFrame:
        return super()._heat(min(hot_rows, self._tile_rows))


class _LineSimilarityJoin:
    """Set-similarity self-join over the lines of a corpus.

    ``lines`` holds each line's sketch and an id, ``line``, that increases in corpus order. ``repeats`` holds the
    lines whose token set is identical to that of an earlier line.
    """

    def __init__(self, texts: DataFrame, rarity: TokenRarity, threshold: Fraction):
        self._texts = texts
        self._threshold = threshold
        self.repeated_docs = HotDocumentKeys(texts)
        self.lines = self._sketched(rarity)
        self.repeats = self._repeats()
        sketches = self.lines.df.where("length(prefix) > 0").drop(
            "doc", "line_no", "set_hash"
        )
        self._sets = without(sketches, self.repeats)
        self._longest = _MOST_MISSED_WITH_TAILS // (1 - threshold or 1)

    def postings(
        self, sketches: DataFrame | None = None, reach: Measured | None = None
    ) -> DataFrame:
        """Return (list, line, size, missed, low, high, tail) for each prefix token of a small set of ``sketches``.

        Defaults to all lines except exact duplicates. ``reach`` gives line id and size bounds per posting list. If it
        is small enough to broadcast, most postings outside those bounds are never generated.
        """
        threshold, max_size_with_tail, token_bounds = (
            self._threshold,
            self._longest,
            None,
        )
        if reach is not None and reach.broadcastable:
            bound_aggs = map(
                F.expr,
                [
                    "max(latest) AS latest",
                    "min(smallest) AS smallest",
                    "max(largest) AS largest",
                ],
            )
            token_bounds = (
                reach.df.groupBy(F.expr("int(list >> 1) AS token"))
                .agg(*bound_aggs)
                .toArrow()
                .combine_chunks()
            )
        # Materialize a small subset so that it runs in only a few tasks.
        sketches = self._sets if sketches is None else materialize(sketches).df
        return sketches.mapInArrow(
            lambda batches: generate_postings(
                batches, threshold, max_size_with_tail, token_bounds
            ),
            POSTING_SCHEMA,
        )

    def near_repeats(self) -> DataFrame:
        """Return the ids (line) of near-duplicates of earlier lines, excluding those already in ``repeats``."""
        tile_rows = _tile_rows(self.lines.spark, self.lines.observed["n_postings"])
        fraction = min(1.0, _SAMPLE_HITS / tile_rows)
        hot_lists = _HotPostingLists(
            self.postings(self._sets.sample(fraction=fraction, seed=1)),
            fraction,
            tile_rows,
        )

        # The first pass splits hot lists into disjoint tiles, so their lines stay unresolved unless matched in their own tile.
        packed_postings = self._all_packs(hot_lists)
        tiled_lists = hot_lists.lists.select("list")
        matched = unresolved = self.repeats.df.limit(0)
        if tiled_lists.rows:
            full_range = tiled_lists.select(
                "list",
                f"{2**63 - 1} AS latest",
                "0 AS smallest",
                f"{2**31 - 1} AS largest",
            )
            unresolved = matching(
                self.postings(reach=full_range), tiled_lists, hot_lists
            ).select("line")
        active_postings, max_candidates = None, 1
        while True:
            candidates = materialize(
                _find_candidate_pairs(packed_postings, self._threshold, max_candidates)
            )
            verified = materialize(self._verified(candidates))
            matched = matched.union(verified.df)
            unexhausted = unresolved.union(
                candidates.df.where("more").select("line")
            ).distinct()
            unresolved = materialize(without(unexhausted, verified))
            logger.info(
                "%d candidates settled %d lines; %d are open",
                candidates.rows,
                verified.rows,
                unresolved.rows,
            )
            if not unresolved.rows:
                return matched
            if active_postings is None:
                probes = materialize(self.postings(matching(self._sets, unresolved))).df
                members = None
            else:
                # The unresolved set only shrinks, so each pass needs only a subset of the previous pass's postings.
                probes = materialize(
                    matching(probes, unresolved).select(probes.columns)
                ).df
                members = active_postings.df.where("NOT probes").drop("probes")
            members = self._within_reach(members, hot_lists, probes).withColumn(
                "probes", F.lit(False)
            )
            active_postings = materialize(
                probes.withColumn("probes", F.lit(True)).union(members)
            )
            tile_rows = _tile_rows(active_postings.spark, active_postings.rows)
            packed_postings = _pack_tiles(
                _assign_tiles(self._shortened(active_postings.df, tile_rows), tile_rows)
            )
            unresolved = unresolved.df.limit(0)
            max_candidates = max_candidates * _WIDENING

    def _all_packs(self, hot_lists: _HotPostingLists) -> DataFrame:
        """Generate all postings as probes and pack them map-side, so they never become individual Spark rows."""
        threshold = self._threshold
        max_size_with_tail = self._longest
        partitioner = hot_lists.buckets(
            _choose_bucket_count(self.lines.spark, self.lines.observed["n_postings"])
        )

        def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for postings in generate_postings(batches, threshold, max_size_with_tail):
                yield pack_postings(
                    postings.append_column("probes", pa.repeat(True, len(postings))),
                    partitioner.of(postings),
                )

        return self._sets.mapInArrow(pack_batches, PACK_SCHEMA)

    def _sketched(self, rarity: TokenRarity) -> Measured:
        rarity_broadcast = broadcast_model(self._texts.sparkSession, rarity)
        threshold = self._threshold

        def sketch_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk in text_slices(batch["text"]):
                    doc_indices, sketches = sketch_lines(
                        batch["text"][chunk], rarity_broadcast.value, threshold
                    )
                    yield sketches.append_column(
                        "doc", batch["doc"][chunk].take(doc_indices)
                    )

        doc_type = self._texts.schema["doc"].dataType.simpleString()
        sketches = self._texts.mapInArrow(
            sketch_batches, f"{SKETCH_SCHEMA}, doc {doc_type}"
        )
        n_postings = F.expr(
            f"nvl(sum(length(prefix)), 0) DIV {PREFIX_TOKEN_DTYPE.itemsize}"
        )
        lines = spill(self._numbered(sketches), n_postings=n_postings)
        rarity_broadcast.unpersist()
        return lines

    def _numbered(self, sketches: DataFrame) -> DataFrame:
        """Deduplicate the sketches and assign each a global ``line`` id.

        The sort is skipped if the document ids are unique integers within a small enough range.
        """
        ids = self._texts.select("doc.id")
        if isinstance(ids.schema["id"].dataType, IntegralType):
            ids_unique, min_id, max_id = ids.selectExpr(
                "count(DISTINCT id) = count(*)", "min(id)", "max(id)"
            ).first()
            if (
                ids_unique
                and min_id is not None
                and max_id - min_id < 1 << 63 - _LINE_NO_BITS
            ):
                doc_offset = F.shiftleft(
                    F.col("doc.id").cast("bigint") - min_id, _LINE_NO_BITS
                )
                return sketches.withColumn("line", doc_offset + F.col("line_no"))
        sorted_df = sketches.distinct().orderBy(
            F.col("doc.id").asc_nulls_last(), "doc.text_hash", "line_no"
        )
        return sorted_df.withColumn("line", F.monotonically_increasing_id())

    def _repeats(self) -> Measured:
        lines = self.lines.df.select("set_hash", "line", "doc", "line_no")
        duplicate_hashes = (
            lines.groupBy("set_hash").count().where("count > 1").select("set_hash")
        )
        candidates = materialize(
            lookup_join(lines, duplicate_hashes, "set_hash", "semi")
        ).df
        tokens = map_texts("text", token_sets, "binary").alias("tokens")
        # Most candidates are verbatim copies, so deduplicate by text before tokenizing.
        distinct_texts = (
            self._read(candidates, many=True)
            .groupBy("text")
            .agg(F.min("line").alias("line"))
        )
        token_groups = distinct_texts.select("line", tokens).groupBy("tokens")
        return materialize(
            without(
                candidates.select("line"),
                token_groups.agg(F.min("line").alias("line")).select("line"),
            )
        )

    def _read(self, lines: DataFrame, *, many: bool = False) -> DataFrame:
        """Look up (line, text) for a subset of ``self.lines``. A line appears once per copy of its document."""
        lines_by_doc = materialize(
            lines.groupBy("doc").agg(
                F.collect_list(F.struct("line", "line_no")).alias("places")
            )
        )
        lines_by_doc = lines_by_doc.always_shuffled() if many else lines_by_doc
        texts = self._texts
        if not lines_by_doc.broadcastable:
            texts = matching(texts, lines_by_doc.df.select("doc"), self.repeated_docs)
        return lookup_join(
            texts, lines_by_doc, "doc", hot=self.repeated_docs
        ).selectExpr(
            r"""inline(transform(
                array(split(text, '\n', -1)),
                lines -> transform(places, place -> struct(place.line AS line, binary(lines[place.line_no]) AS text))
            )[0])"""
        )

    def _verified(self, candidates: Measured) -> DataFrame:
        """Return the lines with a verified match. Only lines in a candidate pair are re-read and tokenized."""
        if not candidates.rows:
            return candidates.df.select("line")
        line_ids = candidates.df.selectExpr(
            "explode(array(line, earlier)) AS line"
        ).distinct()
        lines = materialize(self._read(matching(self.lines.df, line_ids)).distinct())
        threshold = self._threshold

        @F.arrow_udf("boolean")
        def is_similar_udf(left: pa.Array, right: pa.Array) -> pa.Array:
            return pa.array(
                [
                    is_similar(*pair, threshold)
                    for pair in zip(as_list(left), as_list(right))
                ],
                pa.bool_(),
            )

        pairs = candidates.df.join(with_join_hint(lines), "line")
        hot_keys = HotKeys(candidates.df.select("earlier"))
        pairs = lookup_join(
            pairs, lines.select(earlier="line", other="text"), "earlier", hot=hot_keys
        )
        matches = pairs.groupBy("line").agg(
            F.max(is_similar_udf("text", "other")).alias("matches")
        )
        return matches.where("matches").select("line")

    def _within_reach(
        self, postings: DataFrame | None, hot_lists: HotKeys, probes: DataFrame
    ) -> DataFrame:
        """Return the ``postings`` (all if None) that pass the length and positional filters for their list's probes."""
        bounds = probes.groupBy("list").agg(
            F.max("line").alias("latest"),
            F.min("size").alias("smallest"),
            F.max("size").alias("largest"),
        )
        bounds = materialize(bounds)
        threshold = float(self._threshold)
        postings = self.postings(reach=bounds) if postings is None else postings
        length_filter = F.col("size").between(
            F.floor(F.col("smallest") * threshold), F.ceil(F.col("largest") / threshold)
        )
        positional_filter = F.expr("size - missed") >= F.floor(
            F.expr("size + smallest") * threshold / (1 + threshold)
        )
        joined_df = lookup_join(postings, bounds, "list", hot=hot_lists)
        return joined_df.where(
            F.expr("line < latest") & length_filter & positional_filter
        ).select(postings.columns)

    def _shortened(self, rows: DataFrame, tile_rows: int) -> DataFrame:
        """Split posting lists by their next token where that replicates fewer rows than tiling and prunes most pairs."""
        threshold = self._threshold
        fanout_sql = f"int(size * {threshold.denominator - threshold.numerator}L DIV {threshold.denominator}) - missed + 1"
        pair_count = F.expr("double(count_if(probes)) * count_if(NOT probes) AS pairs")
        for _ in range(MAX_SPLITS):
            list_stats = (
                rows.where("tail IS NOT NULL")
                .groupBy("list")
                .agg(pair_count, F.expr(f"sum({fanout_sql}) AS cost"))
            )
            skewed_lists = materialize(list_stats.where(f"pairs > cost * {tile_rows}"))
            if not skewed_lists.rows:
                break
            skips_sql = f"explode(sequence(0, {fanout_sql} - 1)) AS skips"
            split_df = (
                lookup_join(rows, skewed_lists.select("list", before="pairs"), "list")
                .selectExpr("*", skips_sql)
                .selectExpr(
                    *(
                        "list AS parent",
                        "before",
                        "line",
                        "size",
                        "missed + skips AS missed",
                        "low",
                        "high",
                        "probes",
                    ),
                    "xxhash64(list, substring(tail, 2 * skips + 1, 2)) AS list",
                    "substring(tail, 2 * skips + 3) AS tail",
                )
            )
            split_stats = (
                split_df.groupBy("parent", "before", "list")
                .agg(pair_count)
                .groupBy("parent", "before")
                .sum("pairs")
            )
            lists_to_split = materialize(
                split_stats.where(2 * F.col("sum(pairs)") < F.col("before")).select(
                    "parent"
                )
            )
            if not lists_to_split.rows:
                break
            unsplit_df = lookup_join(
                rows, lists_to_split.select(list="parent"), "list", "anti"
            )
            rows = materialize(
                unsplit_df.unionByName(
                    lookup_join(split_df, lists_to_split, "parent", "semi").select(
                        rows.columns
                    )
                )
            ).df
        return rows


def _tile_rows(spark: SparkSession, n_postings: int) -> int:
    """Return the row limit for each side of a tile: half the average task load, capped at the hot key threshold."""
    return min(
        HOT_KEY_ROWS.of(spark),
        max(n_postings // (2 * get_shuffle_partitions(spark)), _LEAST_TILE_ROWS),
    )


def _choose_bucket_count(spark: SparkSession, n_postings: int) -> int:
    return max(
        n_postings // _POSTINGS_PER_BUCKET,
        _MIN_BUCKETS_PER_TASK * get_shuffle_partitions(spark),
    )


def _assign_tiles(rows: DataFrame, tile_rows: int) -> DataFrame:
    """Shard each list's probes and members, and replicate them so that every pair of shards shares one ``tile``."""
    shard_counts = rows.groupBy("list").agg(
        F.expr(f"ceil(count_if(probes) / {tile_rows}) AS across"),
        F.expr(f"ceil(count_if(NOT probes) / {tile_rows}) AS down"),
    )
    joined_df = lookup_join(
        rows, shard_counts.where("greatest(across, down) > 1"), "list", "left"
    ).fillna(1, ["across", "down"])
    shard_sql = "pmod(hash(line), if(probes, across, down))"
    other_shards_sql = "sequence(0, if(probes, down, across) - 1)"
    replicated_df = joined_df.where("across * down > 0").withColumn(
        "other", F.explode(F.expr(other_shards_sql))
    )
    return replicated_df.withColumn(
        "tile",
        F.expr(
            f"if(probes, other * across + {shard_sql}, {shard_sql} * across + other)"
        ),
    )


def _pack_tiles(tiles: DataFrame) -> DataFrame:
    """Pack the postings by bucket, treating each tile as a separate posting list."""
    n_postings = tiles.count()
    n_buckets = _choose_bucket_count(tiles.sparkSession, n_postings)

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pack_postings(postings, postings["list"].to_numpy() % n_buckets)
            for postings in batches
        )

    postings_df = tiles.selectExpr(
        "xxhash64(list, tile) AS list",
        "line",
        "size",
        "missed",
        "low",
        "high",
        "probes",
        "tail",
    )
    return postings_df.coalesce(n_postings // _POSTINGS_PER_BUCKET + 1).mapInArrow(
        pack_batches, PACK_SCHEMA
    )


def _find_candidate_pairs(
    packed_postings: DataFrame, threshold: Fraction, max_candidates: int
) -> DataFrame:
    """Return the distinct candidate pairs as (line, earlier, more)."""

    def search_posting_lists(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            CandidateSearch(postings, threshold, max_candidates).candidates()
            for postings in unpack_postings(batches)
        )

    df = packed_postings.repartition("bucket").sortWithinPartitions("bucket")
    df = df.mapInArrow(
        search_posting_lists, "line bigint, earlier bigint, more boolean"
    )
    return df.groupBy("line", "earlier").agg(F.max("more").alias("more"))
