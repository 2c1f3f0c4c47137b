"""Brute-force reference implementations that compute each job's expected output in plain Python.

These deliberately share no code or algorithms with the library. They follow the definitions directly by
enumerating paths and pairs and iterating until convergence.
"""

import hashlib
import math
import re
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Context, Decimal
from functools import cached_property
from itertools import product

import numpy as np

TYPE = "<http://www.w3.org/1999/02/22-rdf-syntax-ns#type>"
CONTROLS = "".join(map(chr, range(0x21)))
WHITE_SPACE = "[ \t-\r]+"


def drop_null_rows(rows):
    return [row for row in rows if None not in row]


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def round_score(score):
    return float(
        Decimal(repr(float(score))).quantize(
            Decimal("1e-9"), context=Context(400, ROUND_HALF_UP)
        )
    )


def kind(triple):
    return "type" if triple[1] == TYPE else "literal" if '"' in triple[2] else "link"


def bracketed(term):
    if term is None or '"' in term:
        return term
    return "<" * (not term.startswith("<")) + term + ">" * (not term.endswith(">"))


def split_line_fields(line):
    body = line.strip(CONTROLS).removesuffix(".").strip(CONTROLS)
    return [field.strip(CONTROLS) for field in re.split(WHITE_SPACE, body, maxsplit=2)]


def parse_triples(lines):
    split_lines = (
        split_line_fields(line) for line in lines if not line.startswith("#")
    )
    return [tuple(map(bracketed, fields)) for fields in split_lines if len(fields) == 3]


def classify_term(term):
    """Classify a term as "iri", "blank" or "literal" per the N-Triples grammar, or return None if it is invalid."""
    text = re.sub(
        r"\\(u[0-9A-Fa-f]{4}|U[0-9A-Fa-f]{8})|(\\.)",
        lambda escape: escape[2] or "é",
        term,
    )
    if text.startswith('"'):
        content, end_quote, suffix = re.sub(
            r"""\\[tbnrf"'\\]""", " ", text[1:]
        ).partition('"')
        is_plain_or_tagged = re.fullmatch("(@[A-Za-z]+(-[A-Za-z0-9]+)*)?", suffix)
        is_typed = suffix.startswith("^^") and classify_term(suffix[2:]) == "iri"
        return (
            "literal"
            if end_quote
            and not set(content) & set("\\\n\r")
            and (is_plain_or_tagged or is_typed)
            else None
        )
    if re.fullmatch(r"<_:\w([\w.-]*[\w-])?>", text, re.ASCII):
        return "blank"
    is_well_formed = text.endswith(">") and not set(text[1:-1]) & set(
        CONTROLS + '<>"{}|^`\\'
    )
    return (
        "iri"
        if is_well_formed and re.match("<[A-Za-z][A-Za-z0-9+.-]*:", text)
        else None
    )


def get_export_error(*triple):
    allowed = {
        "subject": ("iri", "blank"),
        "predicate": ("iri",),
        "object": ("iri", "blank", "literal"),
    }
    invalid = [
        position
        for term, position in zip(triple, allowed)
        if classify_term(term) not in allowed[position]
    ]
    return f"invalid_{invalid[0]}" if invalid else None


def get_line_error(line):
    fields = split_line_fields(line)
    if line.startswith("#") or not line.strip(CONTROLS):
        return None
    if line.strip(CONTROLS).startswith("#"):
        return "indented_comment"
    if len(fields) < 3:
        return "too_few_fields"
    if '"' in fields[0] + fields[1]:
        return "misplaced_literal"
    if fields[2].count('"') == 1:
        return "open_literal"
    return (
        "space_in_iri"
        if '"' not in fields[2] and re.search(WHITE_SPACE, fields[2])
        else None
    )


def predicate_key(predicate):
    return re.sub("[^A-Za-z0-9]", "_", predicate).lower()


def by_predicate(partitioned_triples):
    return [
        (partition, predicate_key(p), s, p, o)
        for partition, s, p, o in partitioned_triples
        if len(p) < 150
    ]


def build_adjacency(triples):
    adjacency = defaultdict(set)
    for s, _, o in triples:
        adjacency[s] |= {o} - {s}
        adjacency[o] |= {s} - {o}
    return adjacency


def search(adjacency, source):
    """Run BFS from ``source`` and return each reachable vertex's distance and shortest-path count, nearest first."""
    distance = {source: 0}
    count = Counter({source: 1})
    queue = [source]
    for vertex in queue:
        for neighbor in adjacency[vertex]:
            if neighbor not in distance:
                distance[neighbor] = distance[vertex] + 1
                queue.append(neighbor)
            if distance[neighbor] == distance[vertex] + 1:
                count[neighbor] += count[vertex]
    return distance, count


def betweenness(triples):
    adjacency = build_adjacency(triples)
    vertices, n = list(adjacency), len(adjacency)
    bfs_results = [search(adjacency, source) for source in vertices]
    distance = np.array(
        [
            [distances.get(target, np.nan) for target in vertices]
            for distances, _ in bfs_results
        ]
    )
    count = np.array(
        [
            [path_counts[target] or 1 for target in vertices]
            for _, path_counts in bfs_results
        ],
        float,
    )
    scores = {}
    for v, vertex in enumerate(vertices):
        on_shortest_path = distance[v][:, None] + distance[v] == distance
        on_shortest_path[v] = on_shortest_path[:, v] = False
        path_fractions = (np.outer(count[v], count[v]) / count)[on_shortest_path]
        scores[vertex] = (
            math.fsum(path_fractions) / ((n - 1) * (n - 2)) if n > 2 else 0.0
        )
    return scores


def min_max_normalize(values):
    low = min(values.values(), default=0)
    high = max(values.values(), default=0)
    return {
        key: (value - low) / (high - low) if high > low else 0.0
        for key, value in values.items()
    }


def find_shortest_paths(weights, source):
    """Return shortest paths from ``source`` as {target: (cost, hops, path)}, given {(src, p, dst): weight}."""
    out_edges = group_by_key((edge[0], edge) for edge in weights)
    best, changed = {source: (0.0, 0, ())}, {source}
    while changed:
        frontier, changed = changed, set()
        for edge in (edge for vertex in frontier for edge in out_edges[vertex]):
            cost, hops, path = best[edge[0]]
            new = (cost + weights[edge], hops + 1, (*path, edge))
            old = best.get(edge[2])
            if old is None or (round_score(new[0]), *new[1:]) < (
                round_score(old[0]),
                *old[1:],
            ):
                best[edge[2]] = new
                changed.add(edge[2])
    return best


def assign_partitions(candidates, weights, threshold, k):
    """Return {cls: (partition, sweep)} and each partition's vertices, given {partition: [(cls, path vertices)]}."""
    slack = threshold // k
    sweep = 0
    assigned = {}
    members = defaultdict(set)
    while any(
        weights.get(cls) and cls not in assigned
        for ranked in candidates.values()
        for cls, _ in ranked
    ):
        sweep += 1
        for partition in sorted(candidates):
            for cls, vertices in candidates[partition]:
                new_vertices = vertices - members[partition]
                load, added = (
                    sum(weights.get(v, 0) for v in group)
                    for group in (members[partition], new_vertices)
                )
                if cls not in assigned and (
                    not new_vertices or load == 0 or load + added < threshold + slack
                ):
                    assigned[cls] = partition, sweep
                    members[partition] |= new_vertices
        slack += max(1, slack // k)
    return assigned, members


def build_class_index(fragments):
    index = defaultdict(set)
    for partition, src, _, dst in fragments:
        index[src].add(partition)
        index[dst].add(partition)
    return index


def is_valid(change):
    return change[1] in ("add", "delete") and None not in change


def edited(triples, changes):
    snapshot = set(drop_null_rows(triples))
    for change in sorted(
        filter(is_valid, changes), key=lambda change: (change[5], change[0])
    ):
        (snapshot.add if change[1] == "add" else snapshot.discard)(change[2:5])
    return snapshot


def history(triples, changes):
    """Return each triple's validity intervals by diffing full snapshots before and after each timestamp."""
    current = set(drop_null_rows(triples))
    intervals = defaultdict(list, {triple: [[None, None]] for triple in current})
    for timestamp, batch in sorted(
        group_by_key((change[5], change) for change in changes).items()
    ):
        previous, current = current, edited(current, batch)
        for triple in previous - current:
            intervals[triple][-1][1] = timestamp
        for triple in current - previous:
            intervals[triple].append([timestamp, None])
    return [
        (*triple, n, *span)
        for triple, spans in intervals.items()
        for n, span in enumerate(spans, start=1)
    ]


class Graph:
    def __init__(self, rows):
        self.triples = drop_null_rows(rows)
        by_kind = group_by_key((kind(triple), triple) for triple in self.triples)
        self.types = by_kind["type"]
        self.literals = by_kind["literal"]
        self.links = set(by_kind["link"])
        self.linked = {endpoint for s, _, o in self.links for endpoint in (s, o)}
        self.entities = self.linked | {s for s, _, _ in self.triples}
        self.classes = group_by_key((s, o) for s, _, o in sorted(self.types))
        self.values = group_by_key((s, (p, o)) for s, p, o in sorted(self.literals))
        self.counts = Counter(o for _, _, o in self.types)
        self.frequency = Counter(o for s, _, o in self.types if s in self.linked)

    @cached_property
    def link_kinds(self):
        objects_by_edge = group_by_key(
            ((a, p, b), o)
            for s, p, o in self.links
            for a, b in product(self.classes[s], self.classes[o])
        )
        return {
            edge: (len(objects), len(set(objects)))
            for edge, objects in objects_by_edge.items()
        }

    def homes(self, index, entity):
        return {
            partition
            for cls in self.classes[entity]
            for partition in index.get(cls, ())
        }

    def targets(self, index, triple):
        s, _, o = triple
        if kind(triple) == "type":
            return set(index.get(o, ()))
        return self.homes(index, s) | (
            self.homes(index, o) if kind(triple) == "link" else set()
        )

    def place(self, index):
        linked_triples = (triple for triple in self.triples if triple[0] in self.linked)
        return {
            (partition, *triple)
            for triple in linked_triples
            for partition in self.targets(index, triple)
        }

    def components(self):
        adjacency, rows = build_adjacency(self.links), {}
        for entity in sorted(self.entities):
            if entity not in rows:
                component = search(adjacency, entity)[0]
                rows.update(
                    {member: (member, entity, len(component)) for member in component}
                )
        return list(rows.values())

    def sampled_betweenness(self, n_sources):
        adjacency = build_adjacency(self.links)
        totals = Counter()
        sources = sorted(
            adjacency, key=lambda uri: hashlib.md5(uri.encode()).hexdigest()
        )[:n_sources]
        for source in sources:
            (distance, count), dependency = search(adjacency, source), Counter()
            for vertex in reversed(distance):
                successors = (
                    neighbor
                    for neighbor in adjacency[vertex]
                    if distance[neighbor] > distance[vertex]
                )
                dependency[vertex] = sum(
                    count[vertex] / count[succ] * (1 + dependency[succ])
                    for succ in successors
                )
            totals.update(
                {
                    vertex: value
                    for vertex, value in dependency.items()
                    if vertex != source
                }
            )
        n = len(adjacency)
        return [
            (
                uri,
                totals[uri] * n / (len(sources) * (n - 1) * (n - 2)) if n > 2 else 0.0,
            )
            for uri in adjacency
        ]

    def landmark_routes(self, costs, landmarks):
        min_cost = {
            p: min(values)
            for p, values in group_by_key(
                c for c in drop_null_rows(costs) if 0 <= c[1] < math.inf
            ).items()
        }
        in_edges = group_by_key((o, (s, p)) for s, p, o in self.links if p in min_cost)
        for landmark in set(landmarks) - {None}:
            best, changed = {landmark: (0.0, 0, "", "", 0.0)}, {landmark}
            while changed:
                frontier, changed = changed, set()
                for o, (s, p) in ((o, link) for o in frontier for link in in_edges[o]):
                    cost = best[o][4] + min_cost[p]
                    route = (round_score(cost), best[o][1] + 1, p, o, cost)
                    if s not in best or route[:4] < best[s][:4]:
                        best[s] = route
                        changed.add(s)
            yield from (
                (landmark, uri, route[4], *route[1:4])
                for uri, route in best.items()
                if uri != landmark
            )

    def nearest_homes(self, index):
        adjacency = build_adjacency(self.links)
        for entity in (
            entity for entity in self.linked if not self.homes(index, entity)
        ):
            visited, frontier, hops, partitions = {entity}, {entity}, 0, set()
            while frontier and not partitions:
                frontier, hops = {
                    neighbor for vertex in frontier for neighbor in adjacency[vertex]
                } - visited, hops + 1
                visited |= frontier
                partitions = {
                    partition
                    for vertex in frontier
                    for partition in self.homes(index, vertex)
                }
            yield (
                (entity, hops, min(partitions)) if partitions else (entity, None, None)
            )


class ReferencePartitioning:
    """Reference implementation of each partitioning step, from a graph and its schema to k partitions' fragments."""

    def __init__(self, graph, schema, k):
        self.graph = graph
        self.edges = set(drop_null_rows(schema))
        self.k = k
        self.betweenness = betweenness(self.edges)
        centrality = min_max_normalize(self.betweenness)
        frequency = min_max_normalize({v: graph.frequency[v] for v in self.betweenness})
        self.importance = {
            vertex: centrality[vertex] + frequency[vertex] for vertex in centrality
        }
        eligible = [vertex for vertex in centrality if "http" in vertex]
        self.centroids = sorted(
            eligible, key=lambda vertex: (-round_score(self.importance[vertex]), vertex)
        )[:k]

    def closeness(self, edge):
        n_links, n_objects = self.graph.link_kinds.get(
            edge
        ) or self.graph.link_kinds.get(edge[::-1], (1, 0))
        return (1 + len(self.importance)) / len(self.importance) + n_objects / n_links

    @cached_property
    def weights(self):
        bidirectional_edges = self.edges | {edge[::-1] for edge in self.edges}
        return {
            edge: self.importance[edge[2]] / self.closeness(edge)
            for edge in bidirectional_edges
        }

    def paths_from(self, sources):
        return {
            (s, target): best
            for s in sources
            for target, best in find_shortest_paths(self.weights, s).items()
        }

    @cached_property
    def paths(self):
        return self.paths_from(self.centroids)

    @cached_property
    def dependence(self):
        pairs = [pair for pair in self.paths if pair[1] not in self.centroids]
        affinity = min_max_normalize(
            {pair: self.importance[pair[0]] - self.paths[pair][0] for pair in pairs}
        )
        return {
            pair: round_score(affinity[pair] / self.paths[pair][1] ** 2)
            for pair in pairs
        }

    @cached_property
    def winners(self):
        scores_by_class = group_by_key(
            (cls, (-value, centroid))
            for (centroid, cls), value in self.dependence.items()
        )
        return {
            cls: self.centroids.index(min(scores)[1])
            for cls, scores in scores_by_class.items()
        }

    def ranked(self, centroid):
        return [
            cls
            for _, cls in sorted(
                (-v, cls) for (c, cls), v in self.dependence.items() if c == centroid
            )
        ]

    def path_edges(self, partition_by_class):
        return {
            (partition, *(edge if edge in self.edges else edge[::-1]))
            for cls, partition in partition_by_class.items()
            for edge in self.paths[self.centroids[partition], cls][2]
        }

    def balance(self, threshold=None, exclude=()):
        candidates = {
            partition: [
                (cls, {centroid, *(edge[2] for edge in self.paths[centroid, cls][2])})
                for cls in self.ranked(centroid)
                if cls not in exclude
            ]
            for partition, centroid in enumerate(self.centroids)
        }
        threshold = len(self.graph.links) // self.k if threshold is None else threshold
        return assign_partitions(candidates, self.graph.counts, threshold, self.k)

    def fragments(self, mode, threshold=None):
        if mode == "balanced":
            return self.path_edges(
                {
                    cls: partition
                    for cls, (partition, _) in self.balance(threshold)[0].items()
                }
            )
        core_index = build_class_index(
            [
                *self.path_edges(self.winners),
                *((n, c, None, c) for n, c in enumerate(self.centroids)),
            ]
        )
        return {
            (partition, s, p, o)
            for s, p, o in self.edges
            for partition in core_index[s] | core_index[o]
        }

    def single_homes(self):
        min_partition = {
            cls: {min(partitions)}
            for cls, partitions in build_class_index(self.fragments("locality")).items()
        }
        return min_partition | {
            centroid: {partition} for partition, centroid in enumerate(self.centroids)
        }

    def place(self, mode):
        return self.graph.place(build_class_index(self.fragments(mode)))
