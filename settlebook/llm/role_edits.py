"""Find minimum-cost edits that make conversation roles alternate, using dynamic programming over runs of turns.

A conversation is valid if it is empty, or has an optional system turn followed by one or more
user-assistant exchanges. This is a four-state automaton in which each turn is a symbol encoding its
role and defect. A symbol's minimum state-to-state costs form a matrix, and a run of n identical symbols
corresponds to its nth min-plus power, computed by repeated squaring from about log n cached matrices.

A backward pass over the runs computes the cost-to-go. A forward pass then reconstructs the edits,
breaking ties between minimum-cost choices lexicographically.
"""

from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from functools import cache
from itertools import groupby
from math import inf
from operator import add
from typing import NamedTuple

START, _AFTER_SYSTEM, _AFTER_USER, _AFTER_ASSISTANT = _STATES = range(4)

# Indexed by state: the expected role, the state it leads to, and the turns needed to reach a valid end.
_EXPECTED_ROLE = ("user", "user", "assistant", "user")
_NEXT_STATE = (_AFTER_USER, _AFTER_USER, _AFTER_ASSISTANT, _AFTER_USER)
_MISSING_TURNS = (0, 2, 1, 0)

# A turn is encoded as the first letter of its role (uppercase if truncated), or as one of these symbols.
OTHER_ROLE, UNUSABLE = "o", "x"

KEEP, REROLE, DELETE, INSERT = "KRDI"

# Minimum remaining cost from each state.
CostToGo = tuple[float, ...]


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit. Keeping a turn is free, but retaining a truncated turn adds the `truncated` penalty."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self) -> None:
        if min(astuple(self)) < 0 or not self.insert:
            raise ValueError(
                f"no edit may pay, and an insertion must cost something: {self}"
            )


class EditStep(NamedTuple):
    """An `edit` to the turn at index `at` (None for insertions), with the `role` it assigns, if any."""

    edit: str
    at: int | None
    role: str | None
    cost: int


class StateTransition(NamedTuple):
    """The minimum cost of moving from state `entry` to state `exit` over a segment of turns."""

    entry: int
    exit: int
    cost: int


class EditPlanner:
    """Finds minimum-cost edits, caching matrix powers and reconstructed runs across calls.

    Cost-to-go vectors are normalised by subtracting their minimum, so few are distinct and the caches stay small.
    """

    def __init__(self, costs: EditCosts) -> None:
        self.costs = costs
        self._closing = tuple(
            num_missing * costs.insert for num_missing in _MISSING_TURNS
        )
        self._power, self._before, self._unroll = map(
            cache, (self._power, self._before, self._unroll)
        )

    def steps(
        self, symbols: str, entry: int = START, exit: int | None = None
    ) -> list[EditStep]:
        """Return minimum-cost edits from `entry` to `exit` (any valid end if None), breaking ties in ASCII order."""
        _, edit_script, end_state = self._cheapest(
            _split_into_binary_runs(symbols),
            entry,
            self._closing if exit is None else _terminal_costs(exit),
        )
        steps = []
        index = 0
        edit_script = edit_script + INSERT * (
            _MISSING_TURNS[end_state] if exit is None else 0
        )
        for edit in edit_script:
            cost, next_state = self._apply(edit, symbols[index : index + 1], entry)
            role = _EXPECTED_ROLE[entry] if edit in (INSERT, REROLE) else None
            steps.append(EditStep(edit, None if edit == INSERT else index, role, cost))
            index = index + (edit != INSERT)
            entry = next_state
        return steps

    def crossings(self, symbols: str) -> list[StateTransition]:
        """Return a segment's feasible state transitions, sorted by edit script.

        These are the only information about the segment needed to plan the rest of the conversation.
        """
        runs = _split_into_binary_runs(symbols)
        best_paths = {
            (entry, exit): self._cheapest(runs, entry, _terminal_costs(exit))
            for entry in _STATES
            for exit in _STATES
        }
        feasible = [
            (edit_script, StateTransition(*states, cost))
            for states, (cost, edit_script, _) in best_paths.items()
            if cost < inf
        ]
        return [transition for _, transition in sorted(feasible)]

    def route(
        self, segments: Sequence[Sequence[StateTransition]]
    ) -> list[tuple[int, int | None]]:
        """Choose each segment's `entry` and `exit` so their combined `steps` match those of the whole conversation."""
        costs_to_go, states = [self._closing], [START]
        for transitions in reversed(segments[1:]):
            totals = [
                (transition.entry, transition.cost + costs_to_go[-1][transition.exit])
                for transition in transitions
            ]
            costs_to_go.append(
                tuple(
                    min(total for entry, total in totals if entry == state)
                    for state in _STATES
                )
            )
        for transitions, cost_to_go in zip(segments[:-1], reversed(costs_to_go)):
            candidates = [
                transition
                for transition in transitions
                if transition.entry == states[-1]
            ]
            states.append(
                min(
                    candidates,
                    key=lambda transition: transition.cost
                    + cost_to_go[transition.exit],
                ).exit
            )
        return list(zip(states, [*states[1:], None]))

    def _cheapest(
        self, runs: Sequence[tuple[str, int]], state: int, cost_to_go: CostToGo
    ) -> tuple[float, str, int]:
        """Return the cost, edit script and end state of the optimal path, given the terminal `cost_to_go`."""
        cost, cost_to_go_stack, run_edits = 0, [], []
        for run in reversed(runs):
            cost_to_go_stack.append(cost_to_go)
            min_cost, cost_to_go = self._before(*run, cost_to_go)
            cost += min_cost
        cost += cost_to_go[state]
        for run in runs:
            edits, state = self._unroll(*run, state, cost_to_go_stack.pop())
            run_edits.append(edits)
        return cost, "".join(run_edits), state

    def _unroll(
        self, symbol: str, level: int, state: int, cost_to_go: CostToGo
    ) -> tuple[str, int]:
        """Reconstruct the edit script and end state for 2 ** `level` identical turns."""
        if not level:
            return min(
                (cost + cost_to_go[end_state], edits, end_state)
                for edits, cost, end_state in self._moves(symbol, state)
            )[1:]
        first_half, state = self._unroll(
            symbol, level - 1, state, self._before(symbol, level - 1, cost_to_go)[1]
        )
        second_half, state = self._unroll(symbol, level - 1, state, cost_to_go)
        return first_half + second_half, state

    def _before(
        self, symbol: str, level: int, cost_to_go: CostToGo
    ) -> tuple[float, CostToGo]:
        """Return the cost-to-go before 2 ** `level` identical turns, as its minimum and per-state offsets."""
        costs = [min(map(add, row, cost_to_go)) for row in self._power(symbol, level)]
        return min(costs), tuple(cost - min(costs) for cost in costs)

    def _power(self, symbol: str, level: int) -> list[list[float]]:
        """Return the matrix of minimum state-to-state costs for 2 ** `level` identical turns."""
        if level:
            half = self._power(symbol, level - 1)
            return [
                [min(map(add, row, column)) for column in zip(*half)] for row in half
            ]
        matrix = [[inf] * len(_STATES) for _ in _STATES]
        for state, row in zip(_STATES, matrix):
            for _, cost, end_state in self._moves(symbol, state):
                row[end_state] = min(row[end_state], cost)
        return matrix

    def _moves(self, symbol: str, state: int) -> Iterator[tuple[str, int, int]]:
        """Yield (edits, cost, next state) for each way to consume one turn.

        At most two insertions are tried, since three reach the same state as one.
        """
        for num_inserts in range(3):
            can_keep = symbol.lower() == _EXPECTED_ROLE[state][0] or (
                symbol.lower(),
                state,
            ) == ("s", START)
            for edit in (
                DELETE if symbol == UNUSABLE else DELETE + REROLE + KEEP * can_keep
            ):
                cost, end_state = self._apply(edit, symbol, state)
                yield INSERT * num_inserts + edit, num_inserts * self.costs.insert + cost, end_state
            state = _NEXT_STATE[state]

    def _apply(self, edit: str, symbol: str, state: int) -> tuple[int, int]:
        """Return an edit's cost and the resulting state."""
        if edit == INSERT:
            return self.costs.insert, _NEXT_STATE[state]
        if edit == DELETE:
            return self.costs.delete, state
        truncation_penalty = self.costs.truncated * symbol.isupper()
        if edit == REROLE:
            return self.costs.rerole + truncation_penalty, _NEXT_STATE[state]
        return truncation_penalty, (
            _AFTER_SYSTEM if symbol.lower() == "s" else _NEXT_STATE[state]
        )


def _split_into_binary_runs(symbols: str) -> list[tuple[str, int]]:
    """Run-length encode the symbols and split each run into (symbol, level) runs of length 2 ** level."""
    runs = [(symbol, len(list(run))) for symbol, run in groupby(symbols)]
    return [
        (symbol, level)
        for symbol, size in runs
        for level in range(size.bit_length())
        if size >> level & 1
    ]


def _terminal_costs(exit: int) -> CostToGo:
    return tuple(0 if state == exit else inf for state in _STATES)
