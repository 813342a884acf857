"""Minimum-cost binary labelling of a small graph using an s-t cut (Greig, Porteous and Seheult, 1989)."""

from __future__ import annotations

from collections.abc import Iterable, Sequence


def source_side(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return a mask of the nodes on the source side of a minimum cut. Ties go to the smallest source side.

    A positive terminal capacity is an edge from the source to the node; a negative one is an edge to the sink.
    Each entry in ``edges`` is an undirected ``(u, v, capacity)`` tuple.

    Maximum flow is computed with shortest augmenting paths, starting from each node in turn. Once a node's excess
    can't reach the sink, all nodes reachable from it are fixed on the source side and skipped by later searches.
    """
    excess = list(terminal_capacities)
    on_source_side = [False] * len(terminal_capacities)
    residual: list[dict[int, int]] = [{} for _ in terminal_capacities]
    for u, v, capacity in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + capacity

    for start in range(len(excess)):
        while excess[start] > 0 and not on_source_side[start]:
            predecessors, queue = {start: start}, [start]
            for node in queue:
                if excess[node] < 0:
                    _augment(excess, residual, predecessors, node)
                    break
                for neighbour, capacity in residual[node].items():
                    if (
                        capacity
                        and neighbour not in predecessors
                        and not on_source_side[neighbour]
                    ):
                        predecessors[neighbour] = node
                        queue.append(neighbour)
            else:
                for node in queue:
                    on_source_side[node] = True
    return on_source_side


def _augment(
    excess: list[int],
    residual: list[dict[int, int]],
    predecessors: dict[int, int],
    end: int,
) -> None:
    path, node = [], end
    while predecessors[node] != node:
        path.append((predecessors[node], node))
        node = predecessors[node]
    flow = min(excess[node], -excess[end], *(residual[u][v] for u, v in path))
    excess[node] -= flow
    excess[end] += flow
    for u, v in path:
        residual[u][v] -= flow
        residual[v][u] += flow
