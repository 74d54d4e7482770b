"""Find the minimum-cost edits that make a role sequence valid, using dynamic programming.

The automaton's state is the role of the last message. Each turn either starts a new message, after
inserting any empty messages required, or merges into the previous one. Turns are never deleted.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from typing import NamedTuple

START = ""


class TurnEdit(NamedTuple):
    """The edit for one turn: its resulting `role` and any empty messages inserted before it."""

    cost: int
    role: str
    inserted: tuple[str, ...] = ()
    merged: bool = False


@dataclass(frozen=True)
class TurnGrammar:
    """The allowed role transitions, final roles and edit costs for a conversation.

    By default, relabeling a turn costs more than a merge and an insertion combined.
    """

    follows: Mapping[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            START: ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user", "tool"),
            "tool": ("assistant",),
        }
    )
    final: tuple[str, ...] = ("assistant",)
    merge_cost: int = 2
    insert_cost: int = 3
    relabel_cost: int = 6

    def __post_init__(self):
        if any(self.closing(state) is None for state in self.states):
            raise ValueError("every role must be able to lead to a final one")

    @property
    def states(self) -> tuple[str, ...]:
        return tuple(self.follows)

    def closing(self, state: str) -> tuple[str, ...] | None:
        """Return the shortest sequence of empty messages needed to reach a final role, if any."""
        if state in self.final:
            return ()
        paths = (
            path for role, path in self._routes[state].items() if role in self.final
        )
        return min(paths, key=len, default=None)

    def closing_cost(self, state: str) -> int:
        return self.insert_cost * len(self.closing(state))

    def costs(self, roles: Sequence[str | None], start_state: str) -> list[float]:
        """Return the minimum cost of reaching each state from `start_state` over these turns."""
        costs, _ = self._table(roles, start_state)
        return [costs.get(state, math.inf) for state in self.states]

    def repair(
        self,
        roles: Sequence[str | None],
        start_state: str = START,
        end_state: str | None = None,
    ) -> list[TurnEdit]:
        """Return the minimum-cost edits from `start_state` to `end_state`.

        `end_state` defaults to the state with the lowest total cost, including `closing_cost`.
        """
        costs, backpointers = self._table(roles, start_state)
        state = end_state or min(
            costs, key=lambda last: costs[last] + self.closing_cost(last)
        )
        edits = []
        for predecessors in reversed(backpointers):
            state, edit = predecessors[state]
            edits.append(edit)
        return edits[::-1]

    def _table(self, roles: Sequence[str | None], start_state: str):
        costs, backpointers = {start_state: 0}, []
        for role in roles:
            edits = self._steps.get(role) or self._steps[None]
            next_costs = {}
            predecessors = {}
            for state, cost in costs.items():
                for edit in edits[state]:
                    if cost + edit.cost < next_costs.get(edit.role, math.inf):
                        next_costs[edit.role], predecessors[edit.role] = (
                            cost + edit.cost,
                            (state, edit),
                        )
            costs = next_costs
            backpointers.append(predecessors)
        return costs, backpointers

    @cached_property
    def _routes(self) -> dict[str, dict[str, tuple[str, ...]]]:
        """The shortest path of new messages from each state to each reachable role."""
        paths_by_state = {}
        for state in self.states:
            shortest_paths = {}
            queue = [(role,) for role in self.follows[state]]
            for path in queue:
                if path[-1] not in shortest_paths:
                    shortest_paths[path[-1]] = path
                    queue += [(*path, role) for role in self.follows[path[-1]]]
            paths_by_state[state] = shortest_paths
        return paths_by_state

    @cached_property
    def _steps(self) -> dict[str | None, dict[str, list[TurnEdit]]]:
        """Candidate edits, keyed by the turn's input role (None if unknown) and then by state."""

        def build_edits(input_role: str | None, state: str) -> list[TurnEdit]:
            edits = [
                TurnEdit(self.insert_cost * (len(path) - 1), role, path[:-1])
                for role, path in self._routes[state].items()
            ]
            edits += (
                [TurnEdit(self.merge_cost, state, merged=True)]
                if state != START
                else []
            )
            return [
                (
                    edit
                    if edit.role == input_role
                    else edit._replace(cost=edit.cost + self.relabel_cost)
                )
                for edit in edits
            ]

        input_roles = (None, *self.states)
        return {
            role: {state: build_edits(role, state) for state in self.states}
            for role in input_roles
        }
