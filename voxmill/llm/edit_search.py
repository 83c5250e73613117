"""Iterative-deepening A* search for the minimum-cost edits that make a conversation match ``(system? (user assistant)+)?``.

The search processes *steps* in order while tracking the state of that pattern's state machine. A step lists the moves
available in each state, in order of preference. It represents either a single row, whose moves are edits, or a merged
sequence of steps, whose moves are the optimal paths through them. The same search can therefore solve a short
conversation directly or combine the separately searched chunks of a long one.
"""

from collections.abc import Sequence
from functools import cache, lru_cache
from itertools import accumulate
from math import inf
from typing import NamedTuple

# States: no turns kept; system turn only; awaiting an assistant turn; after an assistant turn; end of conversation.
EMPTY, PRIMED, ASKED, ANSWERED, DONE = range(5)
DELETE, INSERT, KEEP, REROLE = "DIKR"
BLANK = "blank"
DUPLICATE = "duplicate"
TRUNCATED = "truncated"


class EditCosts(NamedTuple):
    """Cost of each edit. Keeping a row is free. ``truncated`` is an extra penalty for a truncated row that is not deleted."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


class Move(NamedTuple):
    """A state transition. Ties are broken by ascending ``label``. If ``advances`` is false, it stays at the same step."""

    label: str
    cost: int
    state: int
    advances: bool = True


Step = Sequence[Sequence[Move]]
# The search input for a sequence of rows: the first letter of each row's role, and its fault, if any.
Outline = tuple[tuple[str, str | None], ...]


def expected_role(state: int) -> str:
    return "assistant" if state == ASKED else "user"


def _advance_state(state: int) -> int:
    return ANSWERED if state == ASKED else ASKED


def _insertion_move(state: int, costs: EditCosts) -> Move:
    return Move(INSERT, costs.insert, _advance_state(state), advances=False)


@cache
def row_step(initial: str, fault: str | None, costs: EditCosts) -> Step:
    """Build the step for a row whose role starts with ``initial``. Edits are listed in ASCII order of their labels."""
    penalty = costs.truncated if fault == TRUNCATED else 0

    def get_moves(state: int) -> list[Move]:
        moves = [Move(DELETE, costs.delete, state), _insertion_move(state, costs)]
        if fault in (BLANK, DUPLICATE):
            return moves
        if initial == expected_role(state)[0]:
            return [*moves, Move(KEEP, penalty, _advance_state(state))]
        if initial == "s" and state == EMPTY:
            moves.append(Move(KEEP, penalty, PRIMED))
        return [*moves, Move(REROLE, costs.rerole + penalty, _advance_state(state))]

    return [get_moves(state) for state in range(DONE)]


@cache
def closing_step(costs: EditCosts) -> Step:
    """Build the step after the last row: finish if the pattern is complete, otherwise insert a turn."""
    return [
        [
            (
                Move("", 0, DONE)
                if state in (EMPTY, ANSWERED)
                else _insertion_move(state, costs)
            )
        ]
        for state in range(DONE)
    ]


def find_min_cost_path(
    steps: Sequence[Step], entry: int, goal: int
) -> list[Move] | None:
    """Return the minimum-cost path through all steps from ``entry`` to ``goal``, or None. Ties are broken by label order.

    Each iteration runs a depth-first search in move order, within a cost bound. The bound starts at an underestimate
    and rises to the lowest cost that exceeded it, so the first complete path is optimal. When the search fails at a
    node, a lower bound on its remaining cost is memoized, so the node is not revisited with a smaller budget.
    """
    min_step_costs = [
        min(move.cost for moves in step for move in moves if move.advances)
        for step in reversed(steps)
    ]
    # No transition leads back to the states before the first user turn.
    may_reach_goal = [state <= goal or goal >= ASKED for state in range(DONE + 1)]
    lower_bounds = [
        [cost if feasible else inf for feasible in may_reach_goal]
        for cost in accumulate(min_step_costs)
    ][::-1]
    lower_bounds.append([0 if state == goal else inf for state in range(DONE + 1)])

    while (bound := lower_bounds[0][entry]) < inf:
        stack = [(None, 0, entry, bound, iter(steps[0][entry]))]
        while stack:
            _, index, state, budget, remaining_moves = stack[-1]
            for move in remaining_moves:
                next_index = index + move.advances
                if move.cost + lower_bounds[next_index][move.state] <= budget:
                    if next_index == len(steps):
                        return [*(prev_move for prev_move, *_ in stack[1:]), move]
                    stack.append(
                        (
                            move,
                            next_index,
                            move.state,
                            budget - move.cost,
                            iter(steps[next_index][move.state]),
                        )
                    )
                    break
            else:
                lower_bounds[index][state] = min(
                    m.cost + lower_bounds[index + m.advances][m.state]
                    for m in steps[index][state]
                )
                stack.pop()
    return None


def build_outline_steps(outline: Outline, ends: bool, costs: EditCosts) -> list[Step]:
    steps = [row_step(initial, fault, costs) for initial, fault in outline]
    return [*steps, closing_step(costs)] if ends else steps


@lru_cache(maxsize=4096)
def cheapest_edits(
    outline: Outline, ends: bool, entry: int, goal: int, costs: EditCosts
) -> tuple[Move, ...]:
    """Run ``find_min_cost_path`` on an outline. Cached because most conversations share their outline with many others."""
    return tuple(
        find_min_cost_path(build_outline_steps(outline, ends, costs), entry, goal)
    )


def merge_steps(steps: Sequence[Step], goals: Sequence[int]) -> Step:
    """Merge consecutive steps into one whose moves are the optimal paths through them, ranked by label order."""

    def get_moves(entry: int) -> list[Move]:
        paths = sorted(
            filter(None, (find_min_cost_path(steps, entry, goal) for goal in goals))
        )
        return [
            Move(str(rank), sum(move.cost for move in path), path[-1].state)
            for rank, path in enumerate(paths)
        ]

    return [get_moves(entry) for entry in range(DONE)]
