"""Minimum s-t cut for binary labeling of small graphs, computed via maximum flow."""

from collections.abc import Iterable, Sequence


def min_cut_source_side(
    gains: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return a mask of the smallest node set that maximizes total gain minus cut edge capacity.

    A positive gain is a node's capacity from the source, and a negative one its capacity to the
    sink. Edges are undirected (node, node, capacity) tuples. Each node's excess is pushed along
    shortest augmenting paths. When no such path remains, all nodes reachable from it are on the
    source side of the minimum cut, so later searches can skip them.
    """
    excess = list(gains)
    residual: list[dict[int, int]] = [{} for _ in gains]
    for left, right, capacity in edges:
        residual[left][right] = residual[right][left] = (
            residual[left].get(right, 0) + capacity
        )
    source_side = [False] * len(gains)

    def find_augmenting_path(start: int) -> tuple[dict[int, int], int | None]:
        parents, queue = {start: start}, [start]
        for node in queue:
            for neighbor, residual_capacity in residual[node].items():
                if (
                    residual_capacity
                    and neighbor not in parents
                    and not source_side[neighbor]
                ):
                    parents[neighbor] = node
                    if excess[neighbor] < 0:
                        return parents, neighbor
                    queue.append(neighbor)
        return parents, None

    for start in range(len(gains)):
        while excess[start] > 0 and not source_side[start]:
            parents, end = find_augmenting_path(start)
            if end is None:
                for node in parents:
                    source_side[node] = True
                break
            path, node = [], end
            while node != start:
                path.append((parents[node], node))
                node = parents[node]
            bottleneck = min(residual[tail][head] for tail, head in path)
            flow = min(excess[start], -excess[end], bottleneck)
            excess[start] -= flow
            excess[end] += flow
            for tail, head in path:
                residual[tail][head] -= flow
                residual[head][tail] += flow
    return source_side
