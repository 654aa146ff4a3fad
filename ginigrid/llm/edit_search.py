"""Find the minimum-cost edits that fix a conversation's role order, by depth-first branch and bound.

A repair is a path through a state machine whose *states* determine which role may come next. A
*step* represents one turn, or a previously searched sequence of turns, and lists the *transitions*
out of each state. Ties on cost are broken by the smallest *audit* string (the sequence of edit
codes) in ASCII order. The audit strings of a step are prefix-free, so every subpath of the optimal
path is also optimal between its own start and end states.
"""

import math
import string
from collections.abc import Sequence
from functools import cache, lru_cache
from typing import NamedTuple

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT, DONE = STATES = range(5)

EDIT_COSTS = {"K": 0, "R": 3, "I": 3, "D": 4}
TRUNCATION_COST = 3

# A *shape* encodes each turn as one letter: its role's initial or OTHER_ROLE (uppercase if the turn
# is truncated), or DISCARDED if it must be deleted. CLOSE marks the end of the conversation.
OTHER_ROLE, DISCARDED, CLOSE = "x", "-", "$"


class Transition(NamedTuple):
    """A state transition within one step, with its audit string and cost."""

    audit: str
    cost: int
    target: int


class Path(NamedTuple):
    """A path through a sequence of steps, with the state before each step and the final state."""

    cost: int
    audit: str
    states: tuple[int, ...]


# Indexed by source state: the best transition to each reachable state, sorted by audit string.
Step = Sequence[Sequence[Transition]]


def expected_role(state: int) -> tuple[str, int]:
    """Return the role assigned to an inserted or relabelled turn in ``state``, and the next state."""
    return (
        ("assistant", AFTER_ASSISTANT) if state == AFTER_USER else ("user", AFTER_USER)
    )


def find_min_cost_path(steps: Sequence[Step], start: int, goal: int) -> Path | None:
    """Return the path from ``start`` to ``goal`` that minimises (cost, audit), or None if unreachable.

    Transitions are explored in audit order, so a prefix that reaches a node later has a greater
    audit string. It is pruned unless it is cheaper, which keeps the search polynomial.
    """
    viable_states = _find_viable_states(steps, goal)
    if start not in viable_states[0]:
        return None
    lower_bounds = _suffix_lower_bounds(steps)
    incumbent = _greedy_path(steps, start, viable_states)
    best_prefixes: list[dict[int, tuple[int, str]]] = [{} for _ in viable_states]
    stack = [(0, "", (start,))]
    while stack:
        cost, audit, states = stack.pop()
        depth, state = len(states) - 1, states[-1]
        if (cost + lower_bounds[depth], audit) >= incumbent[:2]:
            continue
        if (cost, audit) >= best_prefixes[depth].get(state, (math.inf, "")):
            continue
        best_prefixes[depth][state] = (cost, audit)
        if depth == len(steps):
            incumbent = Path(cost, audit, states)
            continue
        for edits, edit_cost, target in reversed(steps[depth][state]):
            if target in viable_states[depth + 1]:
                stack.append((cost + edit_cost, audit + edits, (*states, target)))
    return incumbent


@lru_cache(maxsize=1 << 14)
def cheapest_edits(shape: str, start: int = START, goal: int = DONE) -> Path | None:
    """Run :func:`find_min_cost_path` on a shape. Cached, as most conversations share a few shapes."""
    return find_min_cost_path(build_steps(shape), start, goal)


def build_steps(shape: str) -> list[Step]:
    """Build one step for each letter of a shape."""
    return [_build_step(letter) for letter in shape]


def merge_steps(steps: Sequence[Step]) -> Step:
    """Merge consecutive steps into one by finding the best path between every pair of states.

    Each audit string is replaced by a single letter that preserves its sort order.
    """
    merged_step = []
    for start in STATES:
        paths = filter(
            None, (find_min_cost_path(steps, start, goal) for goal in STATES)
        )
        ranked_paths = zip(
            string.ascii_uppercase, sorted(paths, key=lambda path: path.audit)
        )
        merged_step.append(
            [
                Transition(rank, path.cost, path.states[-1])
                for rank, path in ranked_paths
            ]
        )
    return merged_step


@cache
def _build_step(letter: str) -> Step:
    step = []
    for start in STATES:
        best_by_target: dict[int, Transition] = {}
        for transition in sorted(
            _moves(letter, start), key=lambda t: (t.cost, t.audit)
        ):
            best_by_target.setdefault(transition.target, transition)
        step.append(sorted(best_by_target.values()))
    return step


def _moves(letter: str, state: int) -> list[Transition]:
    """List a turn's transitions with up to two insertions before it; a third would repeat a state."""
    transitions = []
    for insertions in ("", "I", "II") if state != DONE else ():
        for edit, target in _allowed_edits(letter, state).items():
            cost = sum(EDIT_COSTS[op] for op in insertions + edit)
            stays_truncated = letter.isupper() and edit != "D"
            transitions.append(
                Transition(
                    insertions + edit, cost + TRUNCATION_COST * stays_truncated, target
                )
            )
        _, state = expected_role(state)
    return transitions


def _allowed_edits(letter: str, state: int) -> dict[str, int]:
    if letter == CLOSE:
        return {"": DONE} if state in (START, AFTER_ASSISTANT) else {}
    if letter == DISCARDED:
        return {"D": state}
    role, next_state = expected_role(state)
    edits = {"D": state, "R": next_state}
    if letter.lower() == role[0]:
        edits["K"] = next_state
    elif letter.lower() == "s" and state == START:
        edits["K"] = AFTER_SYSTEM
    return edits


def _find_viable_states(steps: Sequence[Step], goal: int) -> list[set[int]]:
    viable_states = [{goal}]
    for step in reversed(steps):
        next_states = viable_states[-1]
        viable_states.append(
            {
                state
                for state in STATES
                if any(dst in next_states for *_, dst in step[state])
            }
        )
    return viable_states[::-1]


def _suffix_lower_bounds(steps: Sequence[Step]) -> list[float]:
    """Compute a lower bound on the cost of each suffix of ``steps``.

    The bound relaxes the problem by letting every second step start from any state.
    """
    min_exit_costs = [
        [
            min((cost for _, cost, _ in transitions), default=math.inf)
            for transitions in step
        ]
        for step in steps
    ]
    min_step_costs = [min(costs) for costs in min_exit_costs]
    min_pair_costs = [
        min(
            cost + next_costs[target]
            for transitions in step
            for _, cost, target in transitions
        )
        for step, next_costs in zip(steps, min_exit_costs[1:])
    ]
    bounds = [0] * (len(steps) + 1)
    for i in reversed(range(len(steps))):
        pair_bound = min_pair_costs[i] + bounds[i + 2] if i < len(min_pair_costs) else 0
        bounds[i] = max(min_step_costs[i] + bounds[i + 1], pair_bound)
    return bounds


def _greedy_path(
    steps: Sequence[Step], start: int, viable_states: list[set[int]]
) -> Path:
    """Build the initial incumbent by taking the cheapest viable transition at every step."""
    path = Path(0, "", (start,))
    for step, next_states in zip(steps, viable_states[1:]):
        transitions = step[path.states[-1]]
        cost, edits, target = min(
            (cost, edits, dst) for edits, cost, dst in transitions if dst in next_states
        )
        path = Path(path.cost + cost, path.audit + edits, (*path.states, target))
    return path
