"""Tests for approximate queries and class prediction, on tables large enough to expose estimation error."""

import zlib

import pytest

from tests.brute_force import TYPE, drop_null_rows
from tests.checking import check_result
from tests.expected import ExpectedResults
from tests.helpers import assert_same_rows, configured, table, work_done
from tripleshard.execution.settings import BROADCAST_BYTES
from tripleshard.operators.class_prediction import predict_classes
from tripleshard.operators.instance_graph import InstanceGraph
from tripleshard.queries import entities, plan_reports, profiling


@pytest.mark.parametrize(
    "query",
    [
        profiling.approx_link_statistics,
        plan_reports.approx_partition_sizes,
        entities.predict_entity_classes,
    ],
)
def test_accuracy_on_sample_tables(spark, data_root, query, either_join):
    data_dir = f"{data_root}/sf0.01"
    check_result(query.__name__, query(spark, data_dir), ExpectedResults(data_dir))


def test_approx_link_statistics_shuffles_less_than_exact(spark, data_root):
    """The broadcast limit is high enough for class and predicate names, but too low for entity-level data."""
    shuffle_bytes = []
    for query in (profiling.link_statistics, profiling.approx_link_statistics):
        broadcast_conf = {
            BROADCAST_BYTES.key: 200_000,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
        with configured(spark, broadcast_conf), work_done(spark) as metrics:
            query(spark, f"{data_root}/sf0.1").collect()
        shuffle_bytes.append(metrics["bytes_shuffled"])
    assert shuffle_bytes[1] < 0.6 * shuffle_bytes[0]


def test_held_out_labels_affect_metrics_but_not_predictions(spark, odd):
    triples = drop_null_rows(odd.table("instance_triples"))
    relabeled = [
        (s, p, "<other>" if p == TYPE and zlib.crc32(s.encode()) % 5 == 0 else o)
        for s, p, o in triples
    ]
    (predictions, metrics), (relabeled_predictions, relabeled_metrics) = (
        predict_classes(InstanceGraph(table(spark, rows)))
        for rows in (triples, relabeled)
    )
    assert_same_rows(relabeled_predictions, predictions)
    hits = [
        row.predicted_cls in odd.graph.classes[row.uri]
        for row in predictions.where("held_out").collect()
    ]
    assert (metrics.n_held_out, metrics.hit_rate) == (len(hits), sum(hits) / len(hits))
    assert (relabeled_metrics.hit_rate, relabeled_metrics.commonest_class_hit_rate) == (
        0,
        0,
    )
