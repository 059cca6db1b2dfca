"""Minimum-cost binary labelling of graph nodes, using Dinic's max-flow algorithm."""

from collections import deque
from collections.abc import Iterable, Sequence
from itertools import pairwise

Capacities = list[dict[int, int]]


def find_min_cut_labels(
    gains: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return the minimum-cost labels, breaking ties in favour of the fewest true labels.

    A node costs ``abs(gain)`` if it is labelled false with a positive gain, or true with a negative
    gain. An edge ``(u, v, cost)`` adds its cost if its endpoints have different labels.
    """
    source, sink = len(gains), len(gains) + 1
    capacities: Capacities = [{} for _ in range(len(gains) + 2)]
    terminal_edges = (
        (source if gain > 0 else sink, node, abs(gain))
        for node, gain in enumerate(gains)
    )
    for u, v, cost in (*terminal_edges, *edges):
        capacities[u][v] = capacities[v][u] = capacities[u].get(v, 0) + cost

    while sink in (levels := _compute_bfs_levels(capacities, source)):
        _push_blocking_flow(capacities, levels, source, sink)
    return [node in levels for node in range(len(gains))]


def _compute_bfs_levels(capacities: Capacities, source: int) -> dict[int, int]:
    """Return the distance from ``source`` to each reachable node in the residual graph."""
    levels, queue = {source: 0}, deque([source])
    while queue:
        node = queue.popleft()
        for neighbor, capacity in capacities[node].items():
            if capacity and neighbor not in levels:
                levels[neighbor] = levels[node] + 1
                queue.append(neighbor)
    return levels


def _push_blocking_flow(
    capacities: Capacities, levels: dict[int, int], source: int, sink: int
) -> None:
    """Saturate all shortest augmenting paths using an iterative depth-first search."""
    level_graph = {
        node: [
            neighbor
            for neighbor in capacities[node]
            if levels.get(neighbor) == level + 1
        ]
        for node, level in levels.items()
    }
    path = [source]
    while path:
        node = path[-1]
        if node == sink:
            flow = min(capacities[u][v] for u, v in pairwise(path))
            for u, v in pairwise(path):
                capacities[u][v] -= flow
                capacities[v][u] += flow
            path = [source]
        elif not level_graph[node]:
            path.pop()
            if path:
                level_graph[path[-1]].pop()
        elif capacities[node][level_graph[node][-1]]:
            path.append(level_graph[node][-1])
        else:
            level_graph[node].pop()
