"""The instance graph: entities with their classes and literal values, and the links between them."""

from copy import copy
from typing import Self

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tripleshard.execution.concurrency import locked_cached_property
from tripleshard.execution.joins import HotKeys, lookup_join, matching
from tripleshard.execution.scratch import Measured, Table, materialize, spill
from tripleshard.functions.terms import (
    TRIPLE_COLUMNS,
    is_link,
    is_literal,
    is_type,
    all_not_null,
    normalize_term,
    triple_kind,
)

# IRIs share long prefixes, which makes them slow to sort. Sorting by their hash first reduces nearly
# every comparison to a single machine word.
ENTITY_KEY = ["uri_hash", "uri"]


def normalize_triples(triples: DataFrame) -> DataFrame:
    """Ensure every IRI is enclosed in angle brackets. Nulls and duplicates are preserved."""
    return triples.select(
        [normalize_term(F.col(name)).alias(name) for name in TRIPLE_COLUMNS]
    )


def label_kinds(triples: DataFrame) -> DataFrame:
    """Drop rows containing nulls and add a ``kind`` column: type, literal or link."""
    return triples.where(all_not_null(*TRIPLE_COLUMNS)).select(
        *TRIPLE_COLUMNS, triple_kind().alias("kind")
    )


def group_by_entity(df: DataFrame) -> GroupedData:
    """Group by ``uri``. Two results aggregated this way can be joined on ``ENTITY_KEY`` without another shuffle."""
    return df.groupBy(F.xxhash64("uri").alias("uri_hash"), "uri")


class InstanceGraph:
    """A graph view of a triples table (s, p, o). Rows containing nulls are ignored; duplicates are preserved.

    ``types``, ``literals`` and ``links`` hold the triples of each kind. ``attributes`` holds both type and
    literal triples.
    """

    def __init__(self, triples: DataFrame):
        self.spark = triples.sparkSession
        valid_triples = triples.where(all_not_null(*TRIPLE_COLUMNS))
        type_filter, literal_filter, link_filter = self._kind_conditions()
        self.triples = valid_triples.select(TRIPLE_COLUMNS)
        self.types = valid_triples.where(type_filter).select(TRIPLE_COLUMNS)
        self.literals = valid_triples.where(literal_filter).select(TRIPLE_COLUMNS)
        self.links = valid_triples.where(link_filter).select(TRIPLE_COLUMNS)
        self.attributes = valid_triples.where(~link_filter).select(TRIPLE_COLUMNS)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        """Release the staged copy of the triples, if there is one."""

    def _kind_conditions(self) -> list[Column]:
        return [is_type(), is_literal(), is_link()]

    @property
    def stated_classes(self) -> DataFrame:
        """One (uri, cls) row per type triple."""
        return self.types.selectExpr("s AS uri", "o AS cls")

    @property
    def linked(self) -> DataFrame:
        """The distinct ``ENTITY_KEY`` values of all link endpoints."""
        return self._link_ends.selectExpr("xxhash64(uri) AS uri_hash", "uri").distinct()

    @property
    def entities(self) -> DataFrame:
        """The distinct ``uri`` values of all subjects and link objects."""
        return self.mentions.select("uri").distinct()

    @property
    def mentions(self) -> DataFrame:
        """Each triple with its subject as ``uri``, plus a second row per link with its object as ``uri``."""
        entity_uris = F.when(is_link(), F.array("s", "o")).otherwise(F.array("s"))
        return self.triples.withColumn("uri", F.explode(entity_uris))

    @locked_cached_property
    def memberships(self) -> Measured:
        """The number of type triples per entity and class, as (uri, cls, n_stated)."""
        return materialize(
            self.stated_classes.groupBy("uri", "cls").agg(
                F.count("*").alias("n_stated")
            )
        )

    @locked_cached_property
    def hubs(self) -> HotKeys:
        """Hot keys for joins on link endpoints: entities with a very high degree."""
        return HotKeys(self._link_ends, ["uri"])

    @locked_cached_property
    def busy_subjects(self) -> HotKeys:
        """Hot keys for joins on attributes: subjects with a very large number of attribute triples."""
        return HotKeys(self.attributes, ["s"])

    def knowing(self, hubs: HotKeys, busy_subjects: HotKeys) -> Self:
        """Return a shallow copy of the graph that uses the given hot keys instead of detecting them."""
        graph = copy(self)
        graph.hubs, graph.busy_subjects = hubs, busy_subjects
        return graph

    def with_ends(self, lookup: Table, how: str = "inner") -> DataFrame:
        """Join both endpoints of each distinct link to ``lookup``, which is keyed by ``uri``.

        Each lookup column ``x`` is returned as ``s_x`` and ``o_x``.
        """
        lookup, links = materialize(lookup), self.links
        value_columns = [name for name in lookup.df.columns if name != "uri"]
        for endpoint in ("s", "o"):
            prefixed = lookup.select(
                **{endpoint: "uri"},
                **{f"{endpoint}_{name}": name for name in value_columns},
            )
            links = lookup_join(
                links, prefixed, endpoint, how, hot=self.hubs, distinct=endpoint == "s"
            )
        return links

    def encoded_links(self, entity_ids: Table) -> DataFrame:
        """Return the distinct links as (src, p, dst), with endpoints encoded using ``entity_ids`` (id, uri)."""
        return self.with_ends(entity_ids).selectExpr("s_id AS src", "p", "o_id AS dst")

    def mentioning(self, entities: Table) -> DataFrame:
        """Return the triples whose subject or link object is in ``entities`` (uri). May contain duplicates."""
        entities = materialize(entities)
        attributes = matching(
            self.attributes, entities.select(s="uri"), self.busy_subjects
        )
        return attributes.unionByName(
            matching(self._link_ends, entities, self.hubs).drop("uri")
        )

    @property
    def _link_ends(self) -> DataFrame:
        return self.links.selectExpr("*", "explode(array(s, o)) AS uri")


class StagedGraph(InstanceGraph):
    """A graph that stages expensive-to-compute triples once, partitioned by kind to allow partition pruning.

    The staged copy is released on exit from a ``with`` block.
    """

    def __init__(self, triples: DataFrame):
        self._copy = spill(label_kinds(triples), folders_by="kind")
        super().__init__(self._copy.df)

    def _kind_conditions(self) -> list[Column]:
        return [F.col("kind") == kind for kind in ("type", "literal", "link")]

    def __exit__(self, *_: object) -> None:
        self._copy.release()
