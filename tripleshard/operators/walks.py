"""Count walks through a fixed sequence of steps, and their distinct endpoints, without enumerating the walks.

Steps are processed in reverse, tracking the endpoints reachable from each term. Propagating a hub's endpoints to
all its predecessors would take quadratic space, so they are stored separately and a single placeholder token is
propagated instead. Tokens are resolved in tiers of similar size, largest first. Subjects with the same tokens down
to a given tier share that tier's computation, so the endpoints of common hubs are expanded once and then only probed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripleshard.execution.joins import lookup_join, union_all
from tripleshard.execution.scratch import Measured, materialize
from tripleshard.functions.terms import digest

# A term that reaches more items than this is propagated as a token.
_MOST_INLINE_ITEMS = 64

# The endpoint counts of tokens in the same tier differ by less than this factor.
_TIER_FACTOR = 8

# An item is either a final object or a token. A token represents a term as the subject of the step given by its level.
_FINAL_LEVEL = -1
_IS_TOKEN = f"level != {_FINAL_LEVEL}"

_START_KEY = ["pattern_id", "s"]
_ITEM_KEY = ["level", "item"]
_TOKEN_SET_KEY = ["pattern_id", "low", "high"]
_OWNER_KEY = ["pattern_id", "owner_level", "owner"]


def count_walks(steps: list[DataFrame]) -> DataFrame:
    """Return (pattern_id, s, n_walks, n_ends) for each subject of the first step that has a complete walk.

    Each step has distinct rows (pattern_id, s, o, last), where ``last`` marks the patterns that end at that
    step. All steps are read eagerly, before this function returns.
    """
    reach, hub_items = None, []
    for level in range(len(steps) - 1, 0, -1):
        reach = _propagate_walks_backward(steps[level], reach)
        hubs = materialize(
            _aggregate_walks(reach.df).where(F.col("n_ends") > _MOST_INLINE_ITEMS)
        )
        if hubs.rows:
            items = lookup_join(reach.df, hubs, _START_KEY, "semi")
            hub_items.insert(
                0,
                items.selectExpr(
                    "pattern_id", f"{level} AS owner_level", "s AS owner", *_ITEM_KEY
                ),
            )
            tokens = hubs.df.selectExpr(
                *_START_KEY, f"{level} AS level", "s AS item", "n_walks AS n"
            )
            reach = reach.view(
                lookup_join(reach.df, hubs, _START_KEY, "anti").unionByName(tokens)
            )
    reach = _propagate_walks_backward(steps[0], reach).df
    return (
        _aggregate_walks_with_tokens(reach, hub_items)
        if hub_items
        else _aggregate_walks(reach)
    )


def _propagate_walks_backward(step: DataFrame, onward: Measured | None) -> Measured:
    """Return (pattern_id, s, level, item, n): the number of walks from each subject of a step to each item."""
    edges = step.select(*_START_KEY, "o", "last")
    terminal_walks = edges.where("last").selectExpr(
        *_START_KEY, f"{_FINAL_LEVEL} AS level", "o AS item", "1L AS n"
    )
    if onward is None:
        return materialize(terminal_walks)
    extended_walks = lookup_join(
        edges.where("NOT last"),
        onward.select("pattern_id", *_ITEM_KEY, "n", o="s"),
        ["pattern_id", "o"],
    )
    return materialize(
        terminal_walks.union(
            extended_walks.groupBy(*_START_KEY, *_ITEM_KEY).agg(F.sum("n"))
        )
    )


def _aggregate_walks(reach: DataFrame) -> DataFrame:
    return reach.groupBy(_START_KEY).agg(
        F.sum("n").alias("n_walks"), F.count("*").alias("n_ends")
    )


def _aggregate_walks_with_tokens(
    reach: DataFrame, hub_items: list[DataFrame]
) -> DataFrame:
    """Count walks and distinct endpoints per subject, resolving tokens tier by tier.

    The endpoint count sums the endpoints each tier adds to the larger tiers and the inline endpoints found in no tier.
    """
    subjects = materialize(
        reach.groupBy(_START_KEY).agg(
            F.sum("n").alias("n_walks"), *_build_set_digest(_IS_TOKEN, _ITEM_KEY)
        )
    )
    reach = lookup_join(reach, subjects.select("s", *_TOKEN_SET_KEY), _START_KEY)
    tokens = _expand_nested_tokens(reach.where(_IS_TOKEN), hub_items)

    endpoints = materialize(
        union_all(*hub_items).where(f"NOT {_IS_TOKEN}").drop("level")
    )
    tier = F.floor(F.log(float(_TIER_FACTOR), F.count("*"))).alias("tier")
    tokens = materialize(
        lookup_join(tokens, endpoints.df.groupBy(_OWNER_KEY).agg(tier), _OWNER_KEY),
        tiers=F.collect_set("tier"),
    )
    tiers = {
        f"down_to_{tier}": tier
        for tier in sorted(tokens.observed["tiers"], reverse=True)
    }
    prefix_digests = [
        F.struct(_build_set_digest(f"tier >= {tier}", _OWNER_KEY)).alias(name)
        for name, tier in tiers.items()
    ]
    token_sets = materialize(
        tokens.df.groupBy(_TOKEN_SET_KEY)
        .agg(F.count("*"), *prefix_digests)
        .select(*_TOKEN_SET_KEY, *tiers)
    )
    seen_by_prefix: dict[str, Measured] = {}

    def exclude_seen_items(items: DataFrame) -> DataFrame:
        for prefix, seen_items in seen_by_prefix.items():
            items = lookup_join(items, seen_items, [prefix, "item"], "anti")
        return items

    for prefix, tier in tiers.items():
        owners = lookup_join(
            tokens.df.where(F.col("tier") == tier), token_sets, _TOKEN_SET_KEY
        ).select(*seen_by_prefix, prefix, *_OWNER_KEY)
        items = (
            lookup_join(endpoints.df, owners.distinct(), _OWNER_KEY)
            .select(*seen_by_prefix, prefix, "item")
            .distinct()
        )
        seen_by_prefix[prefix] = materialize(
            exclude_seen_items(items).select(prefix, "item")
        )

    set_counts = token_sets.df.withColumn("n_ends", F.lit(0))
    for prefix, seen_items in seen_by_prefix.items():
        set_counts = lookup_join(
            set_counts, seen_items.df.groupBy(prefix).count(), prefix, "left"
        )
        set_counts = set_counts.withColumn(
            "n_ends", F.expr("n_ends + coalesce(count, 0)")
        ).drop("count")
    token_counts = lookup_join(
        subjects.df,
        set_counts.select(*_TOKEN_SET_KEY, "n_ends"),
        _TOKEN_SET_KEY,
        "left",
    )
    inline_endpoints = exclude_seen_items(
        lookup_join(reach.where(f"NOT {_IS_TOKEN}"), token_sets, _TOKEN_SET_KEY, "left")
    )
    by_subject = union_all(
        token_counts, inline_endpoints.withColumn("n_ends", F.lit(1))
    ).groupBy(_START_KEY)
    return by_subject.agg(
        F.sum("n_walks").alias("n_walks"), F.sum("n_ends").alias("n_ends")
    )


def _build_set_digest(condition: str, columns: list[str]) -> list[Column]:
    """Fingerprint the set of rows in a group that match ``condition`` by XORing their digests, without collecting it."""
    halves = (
        F.bit_xor(F.when(F.expr(condition), half).otherwise(0))
        for half in digest(*columns)
    )
    return [half.alias(name) for half, name in zip(halves, ("low", "high"))]


def _expand_nested_tokens(
    direct_tokens: DataFrame, hub_items: list[DataFrame]
) -> DataFrame:
    """Pair each token set with the owners of its direct and nested tokens. ``hub_items`` must be in step order."""
    owner_exprs = [*_TOKEN_SET_KEY, "level AS owner_level", "item AS owner"]
    tokens = materialize(direct_tokens.selectExpr(*owner_exprs).distinct())
    for items in hub_items[:-1]:
        nested_tokens = lookup_join(
            items.where(_IS_TOKEN), tokens, _OWNER_KEY
        ).selectExpr(*owner_exprs)
        tokens = materialize(tokens.df.union(nested_tokens).distinct())
    return tokens.df
