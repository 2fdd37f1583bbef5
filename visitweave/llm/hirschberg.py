"""Hirschberg's algorithm: the minimum-cost path through a sequence of stages, in linear space.

A *stage* lists the transitions from its input states to its output states. Transitions from the
same state are listed in priority order, and ties between equal-cost paths go to the one that first
takes a higher-priority transition. Consecutive stages can be composed into a single stage with the
same property, so the algorithm works on both single steps and blocks of steps.
"""

from collections.abc import Iterator, Sequence
from math import inf
from typing import NamedTuple


class Transition(NamedTuple):
    """A weighted edge from one of a stage's input states to one of its output states."""

    source: int
    target: int
    cost: int


Stage = Sequence[Transition]


def forward_costs(stages: Sequence[Stage], entry: int) -> dict[int, int]:
    """Return the minimum cost from `entry` to each reachable final state, in priority order."""
    costs = {entry: 0}
    for stage in stages:
        next_costs: dict[int, int] = {}
        for state, path_cost in costs.items():
            for source, target, cost in stage:
                if source == state and path_cost + cost < next_costs.get(target, inf):
                    # Paths are visited in priority order, so reinsert the target at the end.
                    next_costs.pop(target, None)
                    next_costs[target] = path_cost + cost
        costs = next_costs
    return costs


def backward_costs(stages: Sequence[Stage], goal: int) -> dict[int, int]:
    """Return the minimum cost to `goal` from each initial state that can reach it."""
    costs = {goal: 0}
    for stage in reversed(stages):
        prev_costs: dict[int, int] = {}
        for source, target, cost in stage:
            if target in costs and cost + costs[target] < prev_costs.get(source, inf):
                prev_costs[source] = cost + costs[target]
        costs = prev_costs
    return costs


def crossings(
    stages: Sequence[Stage], entry: int, goal: int
) -> Iterator[tuple[int, int]]:
    """Yield each stage's (source, target) states on the optimal path from `entry` to `goal`."""
    if len(stages) == 1:
        yield entry, goal
        return
    mid = len(stages) // 2
    forward = forward_costs(stages[:mid], entry)
    backward = backward_costs(stages[mid:], goal)
    mid_state = min(
        forward, key=lambda state: forward[state] + backward.get(state, inf)
    )
    yield from crossings(stages[:mid], entry, mid_state)
    yield from crossings(stages[mid:], mid_state, goal)


def as_one_stage(stages: Sequence[Stage]) -> list[Transition]:
    """Compose the stages into one whose transitions are the minimum-cost paths through them."""
    return [
        Transition(source, target, cost)
        for source in sorted({transition.source for transition in stages[0]})
        for target, cost in forward_costs(stages, source).items()
    ]
