"""Allocate tokens from document groups to source quotas, minimising repetition by min-cost flow."""

from collections import deque
from collections.abc import Sequence

# Number of times a group's per-token cost increases within each epoch.
STEPS_PER_EPOCH = 16


def allocate_with_caps(
    total: float, weights: Sequence[float], caps: Sequence[float]
) -> list[float]:
    """Allocate `total` by weight, redistributing any excess over a cap to the others by weight."""
    allocations = [0.0] * len(weights)
    remaining_weight = sum(weights)
    active_indices = [index for index, weight in enumerate(weights) if weight > 0]
    for index in sorted(active_indices, key=lambda index: caps[index] / weights[index]):
        fair_share = total * weights[index] / max(remaining_weight, weights[index])
        allocations[index] = float(min(caps[index], fair_share))
        total = max(total - allocations[index], 0)
        remaining_weight = remaining_weight - weights[index]
    return allocations


def solve_min_cost_flow(
    sizes: Sequence[int],
    group_sources: Sequence[Sequence[int]],
    quotas: Sequence[int],
    max_epochs: int,
) -> list[dict[int, int]]:
    """Solve the min-cost max-flow problem and return each group's token allocation by source.

    Group `g` has `sizes[g]` tokens, which can be assigned to the sources in `group_sources[g]` and
    used up to `max_epochs` times in total. Repetition has a convex cost, modelled as parallel arcs
    of increasing cost into each group, one per epoch step. All other arcs have zero cost, so the
    successive shortest paths are all augmenting paths through the first step's arcs, then all
    through the second step's, and so on.
    """
    network = _FlowNetwork(group_sources, len(quotas))
    remaining_quotas = list(quotas)
    for step in range(1, max_epochs * STEPS_PER_EPOCH + 1):
        network.raise_capacities([size * step // STEPS_PER_EPOCH for size in sizes])
        for source in range(len(quotas)):
            while remaining_quotas[source] and source not in network.starved:
                remaining_quotas[source] -= network.augment(
                    source, remaining_quotas[source]
                )
    return network.flows


class _FlowNetwork:
    """Residual network tracking the current `flows` and `starved` sources (no augmenting path)."""

    def __init__(self, group_sources: Sequence[Sequence[int]], num_sources: int):
        self.flows = [dict.fromkeys(sources, 0) for sources in group_sources]
        self.starved: set[int] = set()
        self._spare = [0] * len(group_sources)
        self._groups_of: list[list[int]] = [[] for _ in range(num_sources)]
        for group, sources in enumerate(group_sources):
            for source in sources:
                self._groups_of[source].append(group)

    def raise_capacities(self, capacities: list[int]) -> None:
        self._spare = [
            capacity - sum(flow.values())
            for capacity, flow in zip(capacities, self.flows)
        ]
        self.starved.clear()

    def augment(self, target: int, demand: int) -> int:
        """Route up to `demand` tokens to the source `target` and return the number routed.

        Augmenting paths are found by a backward breadth-first search. Along a path, a group may
        reassign tokens from another source, which is then compensated by the next group.
        """
        paths: dict[int, list[tuple[dict, int, int]]] = {target: []}
        queue, routed = deque([target]), 0
        while queue and routed < demand:
            source = queue.popleft()
            for group in self._groups_of[source]:
                group_flow = self.flows[group]
                path_capacities = (
                    flow[from_source] for flow, from_source, _ in paths[source]
                )
                amount = min(demand - routed, self._spare[group], *path_capacities)
                group_flow[source] += amount
                self._spare[group] -= amount
                routed += amount
                for flow, from_source, to_source in paths[source]:
                    flow[from_source] -= amount
                    flow[to_source] += amount
                for neighbour, tokens in group_flow.items():
                    if (
                        tokens
                        and neighbour not in paths
                        and neighbour not in self.starved
                    ):
                        paths[neighbour] = [
                            *paths[source],
                            (group_flow, neighbour, source),
                        ]
                        queue.append(neighbour)
        if not routed:
            self.starved.update(paths)
        return routed
