"""Minimum-cost binary labelling of a small graph using maximum flow (Greig et al., 1989)."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import pairwise


def find_source_side(
    terminals: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return whether each node is on the source side of a minimum cut.

    A positive value in `terminals` is the capacity from the source to that node, and a negative
    value is the capacity from the node to the sink. Edges are undirected `(u, v, capacity)` tuples.
    Ties are broken in favour of the smallest source side.

    Flow is pushed from each node along shortest augmenting paths to the nearest node with residual
    capacity to the sink. If there is none, every visited node is permanently on the source side and
    is skipped by later searches.
    """
    excess = list(terminals)
    residual: list[dict[int, int]] = [{} for _ in excess]
    for u, v, capacity in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + capacity

    is_source_side = [False] * len(excess)
    for start in range(len(excess)):
        while excess[start] > 0 and not is_source_side[start]:
            parents, visited = {start: start}, [start]
            for node in visited:
                if excess[node] < 0:
                    _augment_path(node, parents, excess, residual)
                    break
                for neighbour, remaining in residual[node].items():
                    if (
                        remaining
                        and neighbour not in parents
                        and not is_source_side[neighbour]
                    ):
                        parents[neighbour] = node
                        visited.append(neighbour)
            else:
                for node in visited:
                    is_source_side[node] = True
    return is_source_side


def _augment_path(
    end: int, parents: dict[int, int], excess: list[int], residual: list[dict[int, int]]
) -> None:
    path = [end]
    while parents[path[-1]] != path[-1]:
        path.append(parents[path[-1]])
    edges = list(pairwise(reversed(path)))
    flow = min(
        excess[path[-1]], -excess[end], *(residual[tail][head] for tail, head in edges)
    )
    excess[path[-1]] -= flow
    excess[end] += flow
    for tail, head in edges:
        residual[tail][head] -= flow
        residual[head][tail] += flow
