"""Compute per-source quotas and fill them from shared pools using minimum-cost flow.

The network has one node per pool and per source, never per document. The cost of a pool's tokens
increases with each additional fraction of an epoch; assigning them to a source has zero cost.
"""

import math
from collections import deque
from collections.abc import Mapping
from fractions import Fraction
from itertools import count

Source = str | None
# The sources that every document in a pool belongs to.
Pattern = tuple[Source, ...]

# The convex repetition cost is piecewise linear, with this many segments per epoch.
_STEPS_PER_EPOCH = 16


def compute_capped_targets(
    weights: Mapping[Source, float], caps: Mapping[Source, float], total: float
) -> dict[Source, float]:
    """Allocate ``total`` by weight, redistributing any excess over a source's cap to the rest."""
    targets = dict.fromkeys(weights, 0.0)
    shares = {source: Fraction(weight) for source, weight in weights.items() if weight}
    remaining = Fraction(total)
    remaining_weight = sum(shares.values())
    for source in sorted(
        shares, key=lambda source: Fraction(caps[source]) / shares[source]
    ):
        target = min(
            Fraction(caps[source]), remaining * shares[source] / remaining_weight
        )
        targets[source] = float(target)
        remaining = remaining - target
        remaining_weight = remaining_weight - shares[source]
    return targets


def solve_min_cost_flow(
    pools: Mapping[Pattern, int], quotas: Mapping[Source, int], max_epochs: float
) -> dict[Source, dict[Pattern, int]]:
    """Return the tokens each source takes from each pool in a minimum-cost maximum flow.

    Uses successive shortest paths. Only arcs into the pools have a cost, so the shortest path
    always starts at the least repeated pool that can still reach an unfilled quota.
    """
    flow: dict[Source, dict[Pattern, int]] = {source: {} for source in quotas}
    demand = dict(quotas)
    used = {pool: 0 for pool, size in pools.items() if size}
    for step in count(1):
        epochs = min(Fraction(step, _STEPS_PER_EPOCH), Fraction(max_epochs))
        for pool in list(used):
            while (capacity := math.floor(epochs * pools[pool]) - used[pool]) > 0:
                sent = _augment_flow(flow, demand, pool, capacity)
                if not sent:
                    del used[pool]
                    break
                used[pool] += sent
        if not used or epochs == max_epochs:
            return flow


def _augment_flow(
    flow: dict[Source, dict[Pattern, int]],
    demand: dict[Source, int],
    start: Pattern,
    capacity: int,
) -> int:
    """Push up to ``capacity`` tokens to an unfilled quota, rerouting other pools' flow if needed."""
    queue = deque([(start, capacity, [])])
    visited = set()
    while queue:
        pool, amount, path = queue.popleft()
        for source in (source for source in pool if source not in visited):
            visited.add(source)
            arcs = [*path, (source, pool, 1)]
            if demand[source]:
                amount = min(amount, demand[source])
                demand[source] -= amount
                for consumer, supplier, direction in arcs:
                    flow[consumer][supplier] = (
                        flow[consumer].get(supplier, 0) + direction * amount
                    )
                return amount
            for other, allocated in flow[source].items():
                if allocated:
                    queue.append(
                        (other, min(amount, allocated), [*arcs, (source, other, -1)])
                    )
    return 0
