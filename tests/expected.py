"""Expected output rows of each predefined query and end-to-end job for a directory of input tables."""

import math
import zlib
from collections import Counter, defaultdict
from datetime import UTC, timedelta
from functools import cache, cached_property
from itertools import combinations, compress, product

import pyarrow.parquet as pq

from tests import brute_force as brute
from tests.brute_force import (
    TYPE,
    Graph,
    ReferencePartitioning,
    drop_null_rows,
    group_by_key,
    build_class_index,
    kind,
)
from tests.helpers import collect_rows


class ExpectedResults:
    """Reference results, with one method named after each query. IDs are omitted because their order is unspecified."""

    def __init__(self, data_dir):
        self.table = cache(
            lambda name: collect_rows(pq.read_table(f"{data_dir}/{name}.parquet"))
        )

    @cached_property
    def graph(self):
        return Graph(self.table("instance_triples"))

    @cached_property
    def edited(self):
        return Graph(
            brute.edited(self.table("instance_triples"), self.table("triple_changes"))
        )

    @cached_property
    def split(self):
        return ReferencePartitioning(self.graph, self.table("schema_triples"), 4)

    @cached_property
    def text_split(self):
        return ReferencePartitioning(
            Graph(self.ntriples_scan()),
            brute.parse_triples(row[2] for row in self.table("schema_lines")),
            4,
        )

    @cached_property
    def plans(self):
        fragments_by_plan = group_by_key(
            (row[0], row[1:]) for row in drop_null_rows(self.table("fragment_plans"))
        )
        return {
            name: dict(build_class_index(fragments))
            for name, fragments in fragments_by_plan.items()
        }

    @cached_property
    def index(self):
        return self.plans.get("current", {})

    @cached_property
    def placed(self):
        return self.graph.place(self.index)

    @cached_property
    def stored(self):
        return {row[2:] for row in brute.by_predicate(self.placed)}

    @cached_property
    def objects(self):
        return group_by_key(((s, p), o) for s, p, o in self.stored if p != TYPE)

    def partition_locality(self):
        return brute.by_predicate(self.text_split.place("locality"))

    def partition_balanced(self):
        return brute.by_predicate(self.text_split.place("balanced"))

    def graph_profile(self):
        partitioning = self.text_split
        graph = self.text_split.graph
        return [
            (
                cls,
                graph.counts[cls],
                graph.frequency[cls],
                partitioning.betweenness.get(cls),
                partitioning.importance.get(cls),
            )
            for cls in {*graph.counts, *partitioning.importance}
        ]

    def partition_resume(self):
        sizes = Counter(row[0] for row in self.text_split.place("locality"))
        keys = group_by_key(row[:2] for row in self.partition_locality())
        return [
            (n, c, sizes[n], len(keys[n]), len(set(keys[n])))
            for n, c in enumerate(self.text_split.centroids)
        ]

    def partition_single_home(self):
        return brute.by_predicate(
            self.text_split.graph.place(self.text_split.single_homes())
        )

    def partition_lossless(self):
        placed = self.text_split.place("locality")
        placed |= {
            (-1, *triple)
            for triple in set(self.ntriples_scan()) - {row[1:] for row in placed}
        }
        return [
            (partition, brute.predicate_key(p[:149]), s, p, o)
            for partition, s, p, o in placed
        ]

    def partition_derived_schema(self):
        graph = self.text_split.graph
        return brute.by_predicate(
            ReferencePartitioning(graph, graph.link_kinds, 4).place("balanced")
        )

    def partition_count_sweep(self):
        for k in (2, 4, 8, 16):
            partitioning = ReferencePartitioning(
                self.graph, self.table("schema_triples"), k
            )
            for mode in ("locality", "balanced"):
                index = build_class_index(partitioning.fragments(mode))
                class_counts = Counter(
                    partition
                    for partitions in index.values()
                    for partition in partitions
                )
                sizes = Counter(row[0] for row in self.graph.place(index))
                yield from (
                    (mode, k, n, c, class_counts[n], sizes[n])
                    for n, c in enumerate(partitioning.centroids)
                )

    def ntriples_scan(self):
        return brute.parse_triples(row[2] for row in self.table("instance_lines"))

    def ntriples_validate(self):
        return drop_null_rows(
            (name, n, brute.get_line_error(line), line)
            for name, n, line in self.table("instance_lines")
        )

    def normalize_terms(self):
        return [
            tuple(map(brute.bracketed, row)) for row in self.table("instance_triples")
        ]

    def schema_graph_io(self):
        return [(*edge, 0.0) for edge in self.text_split.edges]

    def instance_graph_io(self):
        return [*self.graph.links, *self.graph.types, *self.graph.literals]

    def metrics_io(self):
        metrics = {
            "count": self.graph.counts,
            "frequency": self.graph.frequency,
            "betweenness": self.split.betweenness,
            "importance": self.split.importance,
        }
        return [
            (name, cls, float(value))
            for name, values in metrics.items()
            for cls, value in values.items()
        ]

    def class_index_io(self):
        return [(cls, sorted(partitions)) for cls, partitions in self.index.items()]

    def write_partitions(self):
        return self.graph.place(self.plans.get("proposed", {}))

    def export_partitions(self):
        return [(*row, brute.get_export_error(*row[1:])) for row in self.placed]

    def turtle_io(self):
        return [
            (*row, brute.get_export_error(*row))
            for row in drop_null_rows(self.table("instance_triples"))
        ]

    def partition_given_plan(self):
        index = self.plans.get("proposed", {})
        placed = self.graph.place(index)
        nodes = {(s, o) for _, s, p, o in placed if p == TYPE}
        for partition, classes in group_by_key(
            (partition, cls) for cls in index for partition in index[cls]
        ).items():
            partition_rows = [row for row in placed if row[0] == partition]
            keys = [row[1] for row in brute.by_predicate(partition_rows)]
            entities = {uri for uri, cls in nodes if cls in classes}
            yield partition, len(classes), len(entities), len(partition_rows), len(
                keys
            ), len(set(keys))

    def inherit_classes(self):
        parents = group_by_key(
            (s, o)
            for s, p, o in drop_null_rows(self.table("schema_triples"))
            if p.endswith("#narrowerThan>")
        )
        for uri, frontier in group_by_key(
            (s, o) for s, p, o in self.graph.triples if p == TYPE
        ).items():
            hops = {}
            while frontier := {cls for cls in frontier if cls not in hops}:
                hops |= dict.fromkeys(frontier, max(hops.values(), default=-1) + 1)
                frontier = [parent for cls in frontier for parent in parents[cls]]
            yield from ((uri, *class_hops) for class_hops in hops.items())

    def characteristic_sets(self):
        predicate_counts = {
            s: Counter(predicates)
            for s, predicates in group_by_key(
                (s, p) for s, p, _ in set(self.graph.triples)
            ).items()
        }
        for predicate_set, subjects in group_by_key(
            (tuple(sorted(counts)), s) for s, counts in predicate_counts.items()
        ).items():
            yield min(subjects), predicate_set, len(subjects), [
                sum(predicate_counts[s][p] for s in subjects) for p in predicate_set
            ]

    def predicate_join_sizes(self):
        triples = {triple for triple in self.graph.triples if triple[1] != TYPE}
        by_subject = group_by_key((triple[0], triple) for triple in triples)
        stars = [
            ("star", left, right)
            for left in triples
            for right in by_subject[left[0]]
            if left[1] <= right[1]
        ]
        chains = [
            ("chain", left, right)
            for left in triples
            if kind(left) == "link"
            for right in by_subject[left[2]]
        ]
        joins = group_by_key(
            ((join_type, left[1], right[1]), (left, right))
            for join_type, left, right in stars + chains
        )
        for key, pairs in joins.items():
            yield *key, len(pairs), *(len(set(side)) for side in zip(*pairs))

    def write_predicate_partitions(self):
        return brute.by_predicate(self.placed)

    def classify_triples(self):
        return [(*triple, kind(triple)) for triple in self.graph.triples]

    def schema_vertices(self):
        return [(vertex,) for vertex in self.split.importance]

    def schema_edges(self):
        return [(*edge, 0.0) for edge in self.split.edges]

    def instance_vertices(self):
        return [
            (uri, self.graph.classes[uri], self.graph.values[uri])
            for uri in self.graph.entities
        ]

    def instance_edges(self):
        return self.graph.links

    def edge_triplets(self):
        classes = self.graph.classes
        values = self.graph.values
        return [
            (s, p, o, classes[s], classes[o], values[s], values[o])
            for s, p, o in self.graph.links
        ]

    def graph_to_triples(self):
        graph = self.graph
        return {
            t
            for t in graph.types + graph.literals
            if graph.classes[t[0]] and t[0] in graph.linked
        }

    def derive_schema(self):
        return list(self.graph.link_kinds)

    def schema_conformance(self):
        def classify_link(s, p, o):
            edges = set(product(self.graph.classes[s], [p], self.graph.classes[o]))
            return (
                "declared"
                if edges & self.split.edges
                else "undeclared" if edges else "untyped"
            )

        by_predicate = group_by_key(
            (link[1], classify_link(*link)) for link in self.graph.links
        )
        return [
            (
                p,
                len(statuses),
                *map(statuses.count, ("untyped", "declared", "undeclared")),
            )
            for p, statuses in by_predicate.items()
        ]

    def class_counts(self):
        return self.graph.counts.items()

    def class_frequency(self):
        return self.graph.frequency.items()

    def link_statistics(self):
        return [(*key, *counts) for key, counts in self.graph.link_kinds.items()]

    def betweenness(self):
        return self.split.betweenness.items()

    def class_importance(self):
        return self.split.importance.items()

    def top_centroids(self):
        return [
            (n, centroid, self.split.importance[centroid])
            for n, centroid in enumerate(self.split.centroids)
        ]

    def cardinality_closeness(self):
        return [(*edge, self.split.closeness(edge)) for edge in self.split.edges]

    def weighted_schema_graph(self):
        return [(*edge, weight) for edge, weight in self.split.weights.items()]

    def weighted_shortest_paths(self):
        return [
            (*pair, *shortest_path) for pair, shortest_path in self.split.paths.items()
        ]

    def all_pairs_schema_paths(self):
        return [
            (*pair, *shortest_path)
            for pair, shortest_path in self.split.paths_from(
                self.split.importance
            ).items()
        ]

    def schema_summary(self):
        partitioning = self.split
        path_edges = set().union(
            *(
                partitioning.path_edges(dict.fromkeys(partitioning.centroids, n))
                for n in range(len(partitioning.centroids))
            )
        )
        centroid_counts = Counter(row[1:] for row in path_edges)
        return [
            (*edge, n, self.graph.link_kinds.get(edge, [0])[0])
            for edge, n in centroid_counts.items()
        ]

    def centroid_dependence(self):
        return [
            (*pair, *self.split.paths[pair][:2], value)
            for pair, value in self.split.dependence.items()
        ]

    def assign_classes(self):
        centroids = self.split.centroids
        dependence = self.split.dependence
        return [
            (cls, centroids[n], n, dependence[centroids[n], cls])
            for cls, n in self.split.winners.items()
        ]

    def cluster_edges(self):
        return self.split.path_edges(self.split.winners)

    def expand_clusters(self):
        return {
            (name, partition, s, p, o)
            for (name, index), (s, p, o) in product(
                self.plans.items(), self.split.edges
            )
            for partition in {*index.get(s, ()), *index.get(o, ())}
        }

    def locality_fragments(self):
        return self.split.fragments("locality")

    def rank_candidates(self):
        return [
            (partition, centroid, cls, rank, self.split.dependence[centroid, cls])
            for partition, centroid in enumerate(self.split.centroids)
            for rank, cls in enumerate(self.split.ranked(centroid), start=1)
        ]

    def balanced_assignment(self):
        return [
            (cls, *assignment) for cls, assignment in self.split.balance()[0].items()
        ]

    def balanced_fragments(self):
        return self.split.fragments("balanced")

    def balanced_with_capacity(self):
        counts = self.graph.counts
        capacity = sum(counts[vertex] for vertex in self.split.importance) // 4
        assignments, members = self.split.balance(capacity)
        class_counts = Counter(partition for partition, _ in assignments.values())
        sizes = Counter(
            row[0]
            for row in self.graph.place(
                build_class_index(self.split.fragments("balanced", capacity))
            )
        )
        return [
            (
                n,
                centroid,
                class_counts[n],
                sum(counts[vertex] for vertex in members[n]),
                sizes[n],
            )
            for n, centroid in enumerate(self.split.centroids)
        ]

    def unreachable_classes(self):
        unreachable = self.graph.counts.keys() - {
            target for _, target in self.split.paths
        }
        reason = {True: "disconnected", False: "outside_schema"}
        return [
            (cls, reason[cls in self.split.importance], self.graph.counts[cls])
            for cls in unreachable
        ]

    def class_index(self):
        return [
            (name, cls, n)
            for name, index in self.plans.items()
            for cls in index
            for n in index[cls]
        ]

    def route_links(self):
        return [row for row in self.placed if kind(row[1:]) == "link"]

    def route_types(self):
        return [row for row in self.placed if kind(row[1:]) == "type"]

    def route_literals(self):
        return [row for row in self.placed if kind(row[1:]) == "literal"]

    def place_triples(self):
        return self.placed

    def node_index(self):
        return {(s, o) for _, s, _, o in self.route_types()}

    def node_index_io(self):
        return {(s, partition) for partition, s, _, _ in self.route_types()}

    def partition_stats(self):
        return Counter(row[0] for row in self.placed).items()

    def unplaced_triples(self):
        graph = self.graph
        for s, p, o in set(graph.triples) - {row[1:] for row in self.placed}:
            typed = graph.classes[s] or ((s, p, o) in graph.links and graph.classes[o])
            yield s, p, o, (
                "unlinked"
                if s not in graph.linked
                else "unindexed" if typed else "untyped"
            )

    def plan_quality(self):
        return self._quality(self.plans)

    def design_quality(self):
        plans = {
            mode: build_class_index(self.split.fragments(mode))
            for mode in ("locality", "balanced")
        }
        plans["single_home"] = self.split.single_homes()
        return self._quality({name: index for name, index in plans.items() if index})

    def hash_baseline(self):
        for k in (2, 4, 8, 16):
            partition_of = {
                entity: zlib.crc32(entity.encode()) % k
                for entity in self.graph.entities
            }
            if sizes := Counter(partition_of[s] for s, _, _ in set(self.graph.triples)):
                n_cut = sum(
                    partition_of[s] != partition_of[o] for s, _, o in self.graph.links
                )
                yield k, sizes.total(), max(sizes.values()) * len(
                    sizes
                ) / sizes.total(), len(self.graph.links), n_cut

    def replication_advice(self):
        """Simulate replicating each class to each partition and count the cut links that become local."""
        graph = self.graph
        entity_partitions = {
            entity: graph.homes(self.index, entity) for entity in graph.linked
        }
        cut_links = [
            (s, o)
            for s, _, o in graph.links
            if entity_partitions[s]
            and entity_partitions[o]
            and not entity_partitions[s] & entity_partitions[o]
        ]
        cuts_by_class = group_by_key(
            (cls, link)
            for link in cut_links
            for cls in {*graph.classes[link[0]], *graph.classes[link[1]]}
        )
        members = group_by_key((cls, uri) for uri, cls in self.node_index())
        for cls, partition in product(self.index, set().union(*self.index.values())):
            candidate_index = self.index | {cls: self.index[cls] | {partition}}
            if n_colocated := sum(
                1
                for s, o in cuts_by_class[cls]
                if graph.homes(candidate_index, s) & graph.homes(candidate_index, o)
            ):
                yield cls, partition, n_colocated, sum(
                    partition not in entity_partitions[uri] for uri in members[cls]
                )

    def pattern_read_cost(self):
        for name, index in self.plans.items():
            row_counts = Counter(
                row[:2] for row in brute.by_predicate(self.graph.place(index))
            )
            for pattern, shape, cls, predicates in self.table("saved_patterns"):
                if (
                    shape in ("scan", "star")
                    and cls in index
                    and predicates
                    and None not in predicates
                ):
                    keys = {brute.predicate_key(p[:149]) for p in (*predicates, TYPE)}
                    n_rows, partition = min(
                        (sum(row_counts[n, key] for key in keys), n) for n in index[cls]
                    )
                    yield name, pattern, partition, n_rows

    def _quality(self, plans):
        graph = self.graph
        for name, index in plans.items():
            replicas = graph.place(index)
            n_placed = len({row[1:] for row in replicas})
            sizes = Counter(row[0] for row in replicas)
            ratios = (None, None)
            if replicas:
                ratios = len(replicas) / n_placed, max(sizes.values()) / (
                    len(replicas) / len(sizes)
                )
            endpoint_partitions = [
                (graph.homes(index, s), graph.homes(index, o))
                for s, _, o in graph.links
            ]
            n_cut = sum(1 for a, b in endpoint_partitions if a and b and not a & b)
            yield name, n_placed, len(set(graph.triples)) - n_placed, len(
                replicas
            ), len(sizes), *ratios, n_cut

    def partition_overlap(self):
        for name, index in self.plans.items():
            by_partition = {
                n: set(rows)
                for n, rows in group_by_key(
                    (row[0], row[1:]) for row in self.graph.place(index)
                ).items()
            }
            for a, b in combinations(sorted(by_partition), 2):
                if shared := by_partition[a] & by_partition[b]:
                    yield name, a, b, len(shared), len(shared) / len(
                        by_partition[a] | by_partition[b]
                    )

    def two_hop_locality(self):
        out_links = group_by_key((link[0], link) for link in self.graph.links)
        walks = [
            (first, second)
            for first in self.graph.links
            for second in out_links[first[2]]
        ]
        for name, index in self.plans.items():
            targets = {
                link: self.graph.targets(index, link) for link in self.graph.links
            }
            n_local = sum(
                1 for first, second in walks if targets[first] & targets[second]
            )
            yield name, len(walks), n_local, n_local / len(walks) if walks else None

    def exact_partition_sizes(self):
        for name, index in self.plans.items():
            sizes = Counter(row[0] for row in self.graph.place(index))
            yield from (
                (name, partition, sizes[partition])
                for partition in set().union(*index.values())
            )

    def _subjects(self, target_shape):
        members = group_by_key((o, s) for s, p, o in self.stored if p == TYPE)
        for pattern, shape, cls, predicates in self.table("saved_patterns"):
            if shape == target_shape and predicates and None not in predicates:
                yield from ((pattern, predicates, s) for s in members[cls])

    def read_pruned(self):
        return {
            (n, s, p, o)
            for n, predicates, s in self._subjects("scan")
            for p in predicates
            for o in self.objects[s, p]
        }

    def star_patterns(self):
        for pattern, predicates, s in self._subjects("star"):
            if n_matches := math.prod(len(self.objects[s, p]) for p in set(predicates)):
                yield pattern, s, n_matches if n_matches < 2**63 else None

    def chain_patterns(self):
        for pattern, predicates, s in self._subjects("chain"):
            endpoints = [s]
            for p in predicates:
                endpoints = [o for term in endpoints for o in self.objects[term, p]]
            if endpoints:
                yield pattern, s, len(endpoints), len(set(endpoints))

    def describe_entities(self):
        indexed = {uri for uri, _ in self.node_index()}
        lookup_counts = Counter(
            uri for _, _, uri in self.table("entity_lookups") if uri in indexed
        )
        return [
            (s, p, o, lookup_counts[s]) for s, p, o in self.stored if s in lookup_counts
        ]

    def predicate_profile(self):
        by_predicate = group_by_key((p, (s, o)) for s, p, o in set(self.graph.triples))
        predicates_per_key = Counter(map(brute.predicate_key, by_predicate))
        for p, pairs in by_predicate.items():
            key, (subjects, objects) = brute.predicate_key(p), zip(*pairs)
            yield p, key, len(pairs), len(set(subjects)), len(
                set(objects)
            ), predicates_per_key[key], len(p) >= 150

    def hub_entities(self):
        remote_link_counts = Counter(
            (partition, entity)
            for s, _, o in self.graph.links
            for entity, neighbor in ((s, o), (o, s))
            for partition in self.graph.homes(self.index, entity)
            - self.graph.homes(self.index, neighbor)
        )
        for partition, candidates in group_by_key(
            (partition, (-n, uri)) for (partition, uri), n in remote_link_counts.items()
        ).items():
            yield from (
                (partition, rank, uri, -n)
                for rank, (n, uri) in enumerate(sorted(candidates)[:20], start=1)
            )

    def partition_contents(self):
        sizes = defaultdict(list)
        for (partition, s, p, o), grouping_mask in product(
            self.placed, product([False, True], repeat=3)
        ):
            dimensions = {
                "partition_id": [partition],
                "cls": set(self.graph.classes[s]) or [None],
                "p": [p],
            }
            for cell in product(
                *(
                    values if is_grouped else [None]
                    for values, is_grouped in zip(dimensions.values(), grouping_mask)
                )
            ):
                sizes[*cell, ",".join(compress(dimensions, grouping_mask))].append(
                    len((s + p + o).encode())
                )
        return [
            (*cell, len(byte_sizes), sum(byte_sizes))
            for cell, byte_sizes in sizes.items()
        ]

    def apply_changes(self):
        return self.edited.triples

    def store_audit(self):
        def count_differences(expected, actual):
            return (
                len(expected),
                len(actual),
                len(expected - actual),
                len(actual - expected),
            )

        snapshots = self.refresh_partitions(), self.placed
        yield "node_index", None, *count_differences(
            *({(s, o) for _, s, p, o in rows if p == TYPE} for rows in snapshots)
        )
        for partition in {row[0] for rows in snapshots for row in rows}:
            partition_snapshots = [
                {row for row in rows if row[0] == partition} for rows in snapshots
            ]
            yield "partitions", partition, *count_differences(*partition_snapshots)
            yield "partition_sizes", partition, *count_differences(
                *(set(range(len(rows))) for rows in partition_snapshots)
            )

    def refresh_partitions(self):
        return self.edited.place(self.index)

    def plan_migration(self):
        return [
            ("remove" if row in self.placed else "copy", *row)
            for row in self.placed ^ self.write_partitions()
        ]

    def importance_drift(self):
        snapshots = [
            ReferencePartitioning(g, self.table("schema_triples"), 4)
            for g in (Graph(set(self.graph.triples)), self.edited)
        ]
        ranks = [
            {centroid: n for n, centroid in enumerate(snapshot.centroids)}
            for snapshot in snapshots
        ]
        return [
            (
                cls,
                *(snapshot.importance[cls] for snapshot in snapshots),
                *(rank.get(cls) for rank in ranks),
            )
            for cls in snapshots[0].importance
        ]

    def triple_history(self):
        return brute.history(
            self.table("instance_triples"), self.table("triple_changes")
        )

    def route_lookups_as_of(self):
        @cache
        def get_graph_as_of(timestamp):
            changes = [
                change
                for change in self.table("triple_changes")
                if change[5] <= timestamp
            ]
            return Graph(brute.edited(self.table("instance_triples"), changes))

        for lookup_id, timestamp, uri in self.table("entity_lookups"):
            as_of_partitions, initial_partitions = (
                sorted(graph.homes(self.index, uri)) if uri in graph.linked else []
                for graph in (get_graph_as_of(timestamp), self.graph)
            )
            yield lookup_id, as_of_partitions, as_of_partitions != initial_partitions

    def partition_growth(self):
        valid_changes, previous = (
            list(filter(brute.is_valid, self.table("triple_changes"))),
            self.placed,
        )
        for day in sorted(
            {change[5].astimezone(UTC).date() for change in valid_changes}
        ):
            changes = [
                change
                for change in valid_changes
                if change[5].astimezone(UTC).date() <= day
            ]
            current = Graph(
                brute.edited(self.table("instance_triples"), changes)
            ).place(self.index)
            counts = [
                Counter(row[0] for row in rows)
                for rows in (current, current - previous, previous - current)
            ]
            yield from (
                (day, n, *(count[n] for count in counts))
                for n in set().union(*self.index.values())
            )
            previous = current

    def schema_history(self):
        """Recompute the full schema at every timestamp in the change feed."""
        change_feed, schema_changes, previous = (
            self.table("triple_changes"),
            [],
            set(self.graph.link_kinds),
        )
        for timestamp in sorted({change[5] for change in change_feed}):
            changes = [change for change in change_feed if change[5] <= timestamp]
            current = set(
                Graph(brute.edited(self.table("instance_triples"), changes)).link_kinds
            )
            schema_changes += [
                (0, "add" if edge in current else "delete", *edge, timestamp, timestamp)
                for edge in current ^ previous
            ]
            previous = current
        declared = set(self.table("schema_triples"))
        return [
            (*row, row[:3] in declared)
            for row in brute.history(list(self.graph.link_kinds), schema_changes)
        ]

    def peak_lookup_load(self):
        lookup_times = group_by_key(
            (partition, timestamp)
            for _, timestamp, uri in self.table("entity_lookups")
            if uri in self.graph.linked
            for partition in self.graph.homes(self.index, uri)
        )
        for partition, timestamps in lookup_times.items():
            load = {
                end: sum(
                    end - timedelta(hours=1) < timestamp <= end
                    for timestamp in timestamps
                )
                for end in set(timestamps)
            }
            for day, window_ends in group_by_key(
                (end.astimezone(UTC).date(), end) for end in load
            ).items():
                peak = max(sorted(window_ends), key=load.get)
                yield day, partition, peak, load[peak]

    def class_degrees(self):
        """Return the sorted entity degrees for each class and edge direction."""
        members = group_by_key((cls, uri) for uri, _, cls in set(self.graph.types))
        degrees = {
            direction: Counter(link[position] for link in self.graph.links)
            for direction, position in (("out", 0), ("in", 2))
        }
        return {
            (cls, direction): sorted(degrees[direction][uri] for uri in members[cls])
            for cls in members
            for direction in degrees
        }

    def stream_ntriples_ingest(self):
        return [(*triple, n) for triple, n in Counter(self.ntriples_scan()).items()]

    def stream_place_triples(self):
        return self.placed

    def stream_class_metrics(self):
        return [
            (cls, n, self.edited.frequency[cls])
            for cls, n in self.edited.counts.items()
        ]

    def stream_route_changes(self):
        valid_changes = filter(brute.is_valid, self.table("triple_changes"))
        return {
            (n, *change[:6])
            for change in valid_changes
            for n in self.graph.targets(self.index, change[2:5])
        }

    def stream_lookup_load(self):
        daily_lookups = group_by_key(
            ((timestamp.astimezone(UTC).date(), partition), uri)
            for _, timestamp, uri in self.table("entity_lookups")
            if uri in self.graph.linked
            for partition in self.graph.homes(self.index, uri)
        )
        return [
            (*key, len(uris), len(set(uris))) for key, uris in daily_lookups.items()
        ]

    def stream_lookup_sessions(self):
        sessions = []
        for uri, timestamp in sorted(
            (uri, timestamp)
            for _, timestamp, uri in drop_null_rows(self.table("entity_lookups"))
        ):
            if (
                sessions
                and sessions[-1][0] == uri
                and timestamp - sessions[-1][3] < timedelta(minutes=30)
            ):
                sessions[-1] = uri, sessions[-1][1] + 1, sessions[-1][2], timestamp
            else:
                sessions.append((uri, 1, timestamp, timestamp))
        return sessions

    def vocabulary_betweenness(self):
        schemas = group_by_key(
            (row[0], row[1:])
            for row in drop_null_rows(self.table("vocabulary_triples"))
        )
        return [
            (vocabulary_id, *score)
            for vocabulary_id, edges in schemas.items()
            for score in brute.betweenness(edges).items()
        ]

    def landmark_paths(self):
        return self.graph.landmark_routes(
            self.table("predicate_costs"), [uri for (uri,) in self.table("landmarks")]
        )

    def entity_components(self):
        return self.graph.components()

    def nearest_home_partition(self):
        return self.graph.nearest_homes(self.index)

    def sampled_entity_betweenness(self):
        return self.graph.sampled_betweenness(16)
