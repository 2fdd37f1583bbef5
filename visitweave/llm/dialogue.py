"""A state machine for valid conversations, and minimum-cost edit scripts to repair invalid ones.

A valid conversation is either empty, or an optional system turn followed by one or more
user/assistant pairs. Roles are encoded by their first letter.
"""

from collections.abc import Iterator
from dataclasses import astuple, dataclass
from typing import NamedTuple

from visitweave.llm.hirschberg import Transition, crossings

_STATES = START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
# For each state, a mapping from each allowed role code to the next state.
_TRANSITIONS = (
    {"s": AFTER_SYSTEM, "u": AFTER_USER},
    {"u": AFTER_USER},
    {"a": AFTER_ASSISTANT},
    {"u": AFTER_USER},
)
_ACCEPTING_STATES = (START, AFTER_ASSISTANT)
# A third consecutive insertion would only return to the state reached after the first.
_MAX_INSERTIONS = 2

VALID_ROLE_PAIRS = ("su", "ua", "au")
DELETE, INSERT, KEEP, REROLE = "DIKR"

# Edits depend only on a turn's *kind*: its role code or `OTHER_ROLE`, uppercased if the turn is
# truncated, or `UNUSABLE` if it must be deleted. `END` is the end-of-conversation sentinel.
ROLE_CODES = ("s", "u", "a")
OTHER_ROLE, UNUSABLE, END = "o-$"


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit. Keeping a turn is free, but retaining a truncated one is penalised."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self) -> None:
        if min(astuple(self)) < 0 or not self.insert:
            raise ValueError(
                "Costs must not be negative, and an insertion must cost something."
            )


class Edit(NamedTuple):
    """An edit's operation code, the role it assigns (if any), and its cost."""

    edit: str
    new_role: str | None
    cost: int


class EditPlanner:
    """Finds minimum-cost edit scripts, breaking ties by the ASCII order of the operation codes."""

    def __init__(self, costs: EditCosts) -> None:
        self._costs = costs
        self._edits: dict[tuple[str, int, int], list[Edit]] = {}
        self._stages: dict[str, list[Transition]] = {}
        roles = "".join([*ROLE_CODES, OTHER_ROLE])
        for kind in roles + roles.upper() + UNUSABLE + END:
            self._stages[kind] = [
                move for state in _STATES for move in self._moves(kind, state)
            ]

    def stages(self, kinds: str) -> list[list[Transition]]:
        """Return one stage per turn. Each transition covers any insertions, then that turn."""
        return [self._stages[kind] for kind in kinds]

    def script(
        self, kinds: str, entry: int = START, goal: int = START
    ) -> list[tuple[int, Edit]]:
        """Return the edits in order, each with the index of the turn it applies to or precedes.

        A full conversation starts and ends in `START`, because `END` transitions back to it. For a
        block of turns within a conversation, `entry` and `goal` must be passed explicitly.
        """
        steps = enumerate(crossings(self.stages(kinds), entry, goal))
        return [
            (i, edit) for i, states in steps for edit in self._edits[kinds[i], *states]
        ]

    def _moves(self, kind: str, source: int) -> list[Transition]:
        def cost(edits: list[Edit]) -> int:
            return sum(edit.cost for edit in edits)

        def op_codes(edits: list[Edit]) -> str:
            return "".join(edit.edit for edit in edits)

        cheapest: dict[int, list[Edit]] = {}
        for target, edits in sorted(
            self._ways(kind, source), key=lambda x: (cost(x[1]), op_codes(x[1]))
        ):
            self._edits[kind, source, target] = cheapest.setdefault(target, edits)
        ranked_targets = sorted(cheapest, key=lambda target: op_codes(cheapest[target]))
        return [
            Transition(source, target, cost(cheapest[target]))
            for target in ranked_targets
        ]

    def _ways(self, kind: str, state: int) -> Iterator[tuple[int, list[Edit]]]:
        costs, insertions = self._costs, []
        penalty = costs.truncated if kind.isupper() else 0
        for _ in range(_MAX_INSERTIONS + 1):
            expected_role = "assistant" if state == AFTER_USER else "user"
            next_state = _TRANSITIONS[state][expected_role[0]]
            if kind != END:
                yield state, [*insertions, Edit(DELETE, None, costs.delete)]
            elif state in _ACCEPTING_STATES:
                yield START, insertions
            if kind.lower() in _TRANSITIONS[state]:
                yield _TRANSITIONS[state][kind.lower()], [
                    *insertions,
                    Edit(KEEP, None, penalty),
                ]
            if kind.isalpha():
                yield next_state, [
                    *insertions,
                    Edit(REROLE, expected_role, penalty + costs.rerole),
                ]
            state = next_state
            insertions = [*insertions, Edit(INSERT, expected_role, costs.insert)]
