"""Validate query results against ``ExpectedResults``, with custom checks for approximate or nondeterministic output."""

import zlib
from bisect import bisect_left, bisect_right
from collections import Counter

from tests.helpers import assert_same_rows, collect_rows


def check_result(name, result, expected):
    if name in _CUSTOM_CHECKS:
        _CUSTOM_CHECKS[name](result, expected, name)
    else:
        assert_same_rows(result, getattr(expected, name)())


def _check_vertices(result, expected, name):
    rows = collect_rows(result)
    assert sorted(row[0] for row in rows) == list(range(len(rows)))
    assert_same_rows([row[1:] for row in rows], getattr(expected, name)())


def _check_edges(result, expected, name):
    rows = collect_rows(result)
    n_vertices = len(
        expected.graph.entities
        if name == "instance_edges"
        else expected.split.importance
    )
    term_ids = {(row[0], row[3]) for row in rows} | {(row[2], row[4]) for row in rows}
    assert (
        len(term_ids)
        == len({term for term, _ in term_ids})
        == len({vertex_id for _, vertex_id in term_ids})
    )
    assert all(0 <= vertex_id < n_vertices for _, vertex_id in term_ids)
    assert_same_rows([row[:3] + row[5:] for row in rows], getattr(expected, name)())


def _check_estimates(result, exact_rows, rel_tol, abs_tol):
    estimates, exact = (
        {row[:-1]: row[-1] for row in collect_rows(rows)}
        for rows in (result, exact_rows)
    )
    assert estimates.keys() == exact.keys()
    for key, value in exact.items():
        assert abs(estimates[key] - value) <= max(rel_tol * value, abs_tol), key
    return estimates


def _check_link_estimates(result, expected, _):
    estimates = _check_estimates(result, expected.link_statistics(), 0.10, 5)
    assert all(1 <= n_objects <= key[-1] for key, n_objects in estimates.items())


def _check_size_estimates(result, expected, _):
    _check_estimates(result, expected.exact_partition_sizes(), 0.05, 50)


def check_quantiles(rows, degrees_by_key):
    """Check (*key, count, sum, max, p50, p90, p99) rows against each key's sorted degrees, allowing 0.5% rank error."""
    rows = collect_rows(rows)
    exact_stats = [
        (*key, len(degrees), sum(degrees), degrees[-1])
        for key, degrees in degrees_by_key.items()
    ]
    assert_same_rows([row[:-3] for row in rows], exact_stats)
    for row in rows:
        degrees = degrees_by_key[row[:-6]]
        assert row[-3] <= row[-2] <= row[-1]
        for q, estimate in zip((0.5, 0.9, 0.99), row[-3:]):
            low_rank = bisect_left(degrees, estimate)
            high_rank = bisect_right(degrees, estimate)
            assert (
                low_rank < high_rank
                and low_rank / len(degrees) <= q + 0.005
                and high_rank / len(degrees) >= q - 0.005
            )


def _check_suggestions(result, expected, _):
    graph, rows = expected.graph, collect_rows(result)
    typed = {s for s, _, _ in graph.types}
    held_out = {uri for uri in typed if zlib.crc32(uri.encode()) % 5 == 0}
    assert_same_rows(
        [row[:2] for row in rows],
        [(uri, uri in held_out) for uri in graph.entities - typed | held_out],
    )
    train_class_counts = Counter(
        cls for uri in typed - held_out for cls in set(graph.classes[uri])
    )
    assert all(
        cls in train_class_counts if train_class_counts else cls is None
        for _, _, cls in rows
    )
    if train_class_counts and len(held_out) >= 50:
        n_correct = sum(cls in graph.classes[uri] for uri, _, cls in rows)
        n_baseline_correct = sum(
            train_class_counts.most_common(1)[0][0] in graph.classes[uri]
            for uri in held_out
        )
        assert n_correct - n_baseline_correct >= 0.15 * len(held_out)


_CUSTOM_CHECKS = {
    "schema_vertices": _check_vertices,
    "instance_vertices": _check_vertices,
    "schema_edges": _check_edges,
    "instance_edges": _check_edges,
    "approx_link_statistics": _check_link_estimates,
    "approx_partition_sizes": _check_size_estimates,
    "class_degree_quantiles": lambda result, expected, _: check_quantiles(
        result, expected.class_degrees()
    ),
    "predict_entity_classes": _check_suggestions,
}
