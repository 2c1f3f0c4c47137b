"""Class prediction for untyped entities, using their outgoing and incoming predicates as features.

The model has one rule per predicate and direction: the most common class among the training entities with
that feature, and the rule's precision. Matching rules are treated as independent and combined by weighted vote,
so training and prediction each take one aggregation and one join and scale linearly with the graph.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripleshard.execution.concurrency import run_concurrently
from tripleshard.execution.joins import HotKeys, lookup_join, with_join_hint, union_all
from tripleshard.execution.scratch import Measured, materialize
from tripleshard.functions.terms import is_type
from tripleshard.operators.instance_graph import InstanceGraph, group_by_entity

# Hold out about one in this many typed entities from training, selected by the CRC32 of the URI.
HOLDOUT_MODULUS = 5

# Smoothing pseudo-count of misses added to each rule to down-weight rare features.
_PRIOR_MISSES = 2

_FEATURE_KEY = ["p", "incoming"]


class EvaluationMetrics(NamedTuple):
    """Hit rates on the holdout set for the model and for a majority-class baseline.

    A hit is a prediction that matches one of an entity's stated classes. The rates are None if the holdout set is empty.
    """

    n_held_out: int
    hit_rate: float | None
    commonest_class: str | None
    commonest_class_hit_rate: float | None


def predict_classes(graph: InstanceGraph) -> tuple[DataFrame, EvaluationMetrics]:
    """Return (uri, held_out, predicted_cls) for untyped and held-out entities, along with evaluation metrics.

    Held-out labels are used only for evaluation.
    """
    outgoing = graph.triples.where(~is_type()).selectExpr(
        "s AS uri", "p", "false AS incoming"
    )
    labels, features = run_concurrently(
        graph.spark,
        lambda: graph.memberships.select("uri", "cls"),
        lambda: materialize(
            outgoing.union(graph.links.selectExpr("o", "p", "true")).distinct()
        ).df,
    )
    is_held_out = F.crc32(F.col("uri").cast("binary")) % HOLDOUT_MODULUS == 0
    training = labels.where(~is_held_out)
    held_out = labels.df.where(is_held_out)
    hot_keys = HotKeys(features.select("uri"))
    rules, majority_class = run_concurrently(
        graph.spark,
        lambda: materialize(_learn_rules(features, training, hot_keys)),
        lambda: _get_majority_class(training.df),
    )
    inference_features = lookup_join(features, training, "uri", "anti", hot=hot_keys)
    predictions = materialize(
        _predict_by_vote(inference_features, rules, held_out, majority_class),
        n_held_out=F.count_if("held_out"),
    )
    return predictions.df, _evaluate_predictions(predictions, held_out, majority_class)


def _learn_rules(
    features: DataFrame, training: Measured, hot_keys: HotKeys
) -> DataFrame:
    """Return one rule (p, incoming, cls, evidence) for each feature in the training set."""
    class_counts = (
        lookup_join(features, training, "uri", hot=hot_keys)
        .groupBy(*_FEATURE_KEY, "cls")
        .agg(F.count("*").alias("n_hits"))
    )
    feature_counts = (
        lookup_join(features, training, "uri", "semi", hot=hot_keys)
        .groupBy(_FEATURE_KEY)
        .agg(F.count("*").alias("n_uses"))
    )
    per_feature = union_all(class_counts, feature_counts).groupBy(_FEATURE_KEY)
    rules = per_feature.agg(
        F.expr("min(if(cls IS NULL, NULL, struct(-n_hits, cls))).cls AS cls"),
        F.expr(f"max(n_hits) / (max(n_uses) + {_PRIOR_MISSES}) AS precision"),
    )
    # Store evidence as an integer so that sums do not depend on aggregation order.
    return rules.selectExpr(
        *_FEATURE_KEY, "cls", "bigint(-1e9 * log1p(-precision)) AS evidence"
    )


def _get_majority_class(training: DataFrame) -> str | None:
    top_row = training.groupBy("cls").count().orderBy(F.desc("count"), "cls").first()
    return None if top_row is None else top_row.cls


def _predict_by_vote(
    features: DataFrame, rules: Measured, held_out: DataFrame, fallback: str | None
) -> DataFrame:
    """Predict the class with the highest total evidence for each entity that has features or is held out."""
    votes = (
        lookup_join(features, rules, _FEATURE_KEY, "left")
        .groupBy("uri", "cls")
        .agg(F.sum("evidence").alias("evidence"))
    )
    top_class = F.expr("min(if(cls IS NULL, NULL, struct(-evidence, cls))).cls")
    per_entity = group_by_entity(
        union_all(votes, held_out.selectExpr("uri", "true AS held_out"))
    )
    return per_entity.agg(
        F.expr("bool_or(held_out IS NOT NULL) AS held_out"),
        F.coalesce(top_class, F.lit(fallback)).alias("predicted_cls"),
    ).drop("uri_hash")


def _evaluate_predictions(
    predictions: Measured, held_out: DataFrame, majority_class: str | None
) -> EvaluationMetrics:
    n_held_out = predictions.observed["n_held_out"]
    rates = (
        F.try_divide(F.count_if(F.col("cls") == predicted), F.lit(n_held_out))
        for predicted in (F.col("predicted_cls"), majority_class)
    )
    hit_rate, baseline_hit_rate = (
        held_out.join(with_join_hint(predictions), "uri").agg(*rates).first()
    )
    return EvaluationMetrics(n_held_out, hit_rate, majority_class, baseline_hit_rate)
