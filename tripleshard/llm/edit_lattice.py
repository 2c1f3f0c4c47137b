"""Find the minimum-cost edits that give a conversation a valid role sequence, as a shortest-path problem.

A valid sequence is either empty or an optional system message followed by user/assistant pairs. A lattice node is a
pair of (messages consumed, last role emitted). Each message adds a column of arcs, one per allowed edit from each
state. The arc labels along a path form its audit string, which is the edit script.
"""

import math
from collections.abc import Iterator, Sequence
from heapq import heappop, heappush
from typing import NamedTuple

START, SYSTEM, USER, ASSISTANT, END = range(5)
ROLE_NAMES = {USER: "user", ASSISTANT: "assistant"}

BLANK, DUPLICATE, TRUNCATED = FAULTS = "blank", "duplicate", "truncated"

DELETE, INSERT, KEEP, REROLE = "DIKR"
_COSTS = {KEEP: 0, REROLE: 2, INSERT: 2, DELETE: 3}
_TRUNCATION_COST = 1

_NEXT_EXPECTED_ROLE = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
_STATE_BY_ROLE_INITIAL = {"s": SYSTEM, "u": USER, "a": ASSISTANT}


class Arc(NamedTuple):
    """A state transition. Every arc except an insertion advances to the next column."""

    source: int
    target: int
    cost: int
    label: str


Arcs = Sequence[Arc]
_Node = tuple[int, int]

_INSERTION_ARCS = [
    Arc(state, next_role, _COSTS[INSERT], INSERT)
    for state, next_role in _NEXT_EXPECTED_ROLE.items()
]

# The final column, which follows the last message.
CLOSING_ARCS = [*_INSERTION_ARCS, Arc(START, END, 0, ""), Arc(ASSISTANT, END, 0, "")]


def _generate_edit_arcs(role: int | None, fault: str | None) -> Iterator[Arc]:
    yield from _INSERTION_ARCS
    penalty = _TRUNCATION_COST * (fault == TRUNCATED)
    for state, next_role in _NEXT_EXPECTED_ROLE.items():
        yield Arc(state, state, _COSTS[DELETE], DELETE)
        if fault not in (BLANK, DUPLICATE):
            yield Arc(state, next_role, _COSTS[REROLE] + penalty, REROLE)
            if role == next_role or (state, role) == (START, SYSTEM):
                yield Arc(state, role, _COSTS[KEEP] + penalty, KEEP)


_ARCS_BY_ROLE_AND_FAULT = {
    (role, fault): list(_generate_edit_arcs(role, fault))
    for role in (SYSTEM, USER, ASSISTANT, None)
    for fault in (*FAULTS, None)
}


def get_message_arcs(role: str, fault: str | None) -> Arcs:
    """Return the arcs for a message. The role is identified by its first letter."""
    return _ARCS_BY_ROLE_AND_FAULT[_STATE_BY_ROLE_INITIAL.get(role[:1]), fault]


class _Search:
    """One side of a bidirectional Dijkstra search: ``direction`` is 1 for forward and -1 for backward.

    Cost ties are broken by distance from the origin, so all minimum-cost paths to a node are in the heap by the time
    it is settled, and it gets the lexicographically smallest audit string. That choice is final: of two equal-cost
    audit strings between the same nodes, neither is a prefix of the other, so extending both preserves their order.
    """

    def __init__(self, columns: Sequence[Arcs], origin: _Node, direction: int):
        self._columns = columns
        self._direction = direction
        self.heap = [(0, 0, "", origin)]
        self.settled: dict[_Node, tuple[int, str]] = {}

    def settle_next(self, opposite: "_Search") -> Iterator[tuple[int, str]]:
        """Settle the next node and yield the complete paths through its neighbours settled by the opposite search."""
        cost, _, audit, node = heappop(self.heap)
        if node in self.settled:
            return
        self.settled[node] = cost, audit
        for arc, neighbour in self._arcs_at(*node):
            new_cost = cost + arc.cost
            new_audit = self._joined(audit, arc.label)
            if neighbour not in self.settled:
                heappush(
                    self.heap,
                    (new_cost, neighbour[0] * self._direction, new_audit, neighbour),
                )
            if opposite_path := opposite.settled.get(neighbour):
                yield new_cost + opposite_path[0], self._joined(
                    new_audit, opposite_path[1]
                )

    def _joined(self, audit: str, extension: str) -> str:
        return audit + extension if self._direction > 0 else extension + audit

    def _arcs_at(self, col_idx: int, state: int) -> list[tuple[Arc, _Node]]:
        arcs = self._columns[col_idx] if col_idx < len(self._columns) else ()
        if self._direction > 0:
            return [
                (arc, (col_idx + (arc.label != INSERT), arc.target))
                for arc in arcs
                if arc.source == state
            ]
        prev_arcs = self._columns[col_idx - 1] if col_idx else ()
        insertions = [
            (arc, (col_idx, arc.source))
            for arc in arcs
            if arc.target == state and arc.label == INSERT
        ]
        advances = [
            (arc, (col_idx - 1, arc.source))
            for arc in prev_arcs
            if arc.target == state and arc.label != INSERT
        ]
        return insertions + advances


def find_min_cost_path(
    columns: Sequence[Arcs], source: int = START, target: int = END
) -> tuple[int, str] | None:
    """Return (cost, audit) of the minimum-cost path from ``source`` to ``target``, or None if there is no path.

    Ties go to the lexicographically smallest audit string. The forward and backward searches alternate for as long as
    they could still match the best cost, not just beat it, so every minimum-cost path is seen before the tie-break.
    """
    active = _Search(columns, (0, source), 1)
    opposite = _Search(columns, (len(columns), target), -1)
    best = math.inf, ""
    while (
        active.heap
        and opposite.heap
        and active.heap[0][0] + opposite.heap[0][0] <= best[0]
    ):
        best = min([best, *active.settle_next(opposite)])
        active, opposite = opposite, active
    return best if best[0] < math.inf else None


def condense_columns(columns: Sequence[Arcs]) -> list[Arc]:
    """Collapse several columns into one, with an arc for the best path between each pair of states.

    Each label is a single letter that sorts in the same order as the path's audit string, which preserves tie-breaking.
    """
    paths = sorted(
        (path[1], source, target, path[0])
        for source in _NEXT_EXPECTED_ROLE
        for target in {arc.target for arc in columns[-1] if arc.label != INSERT}
        if (path := find_min_cost_path(columns, source, target))
    )
    return [
        Arc(source, target, cost, chr(ord("a") + rank))
        for rank, (_, source, target, cost) in enumerate(paths)
    ]


def replay_audit(
    columns: Sequence[Arcs], source: int, audit: str
) -> Iterator[tuple[int, Arc]]:
    """Yield (column index, arc) for each label in ``audit``, starting from the ``source`` state."""
    col_idx, state = 0, source
    for label in audit:
        arc = next(
            arc
            for arc in columns[col_idx]
            if arc.source == state and arc.label == label
        )
        yield col_idx, arc
        col_idx, state = col_idx + (label != INSERT), arc.target
