"""Find the minimum-cost edit script that gives a valid role order, as a shortest path over the (row, state) graph.

A script's weight is packed into one integer. The high bits hold the cost. The low bits are a fixed-width field with one
octal digit per edit, numbered in ASCII order of the edit codes and right-padded with zeros. The smallest integer is
therefore the cheapest script, with ties broken in ASCII order, so `min` is sufficient and no backtracking is needed.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

# States, by most recent message: none, system, user or assistant.
START, BRIEFED, ASKED, ANSWERED = STATES = range(4)
# Sentinel for the accepting states, `START` and `ANSWERED`.
FINISHED = len(STATES)

_TRANSITIONS = {
    (START, "s"): BRIEFED,
    (START, "u"): ASKED,
    (BRIEFED, "u"): ASKED,
    (ASKED, "a"): ANSWERED,
    (ANSWERED, "u"): ASKED,
}
_EDIT_CODES = "DIKR"
_DIGIT_BITS = 3
_EDIT_CODE_TO_DIGIT = {code: digit for digit, code in enumerate(_EDIT_CODES, 1)}
_DIGIT_TO_EDIT_CODE = str.maketrans(
    {"0": None, **{str(digit): code for code, digit in _EDIT_CODE_TO_DIGIT.items()}}
)

# The only row attributes the search needs: the first character of the role, and the fault, if any.
TurnShape = tuple[str, str | None]


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit. Keeping a row is free, but a truncated row that is not deleted adds the `truncated` penalty."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.truncated) < 0 or self.insert < 1:
            raise ValueError(
                "costs must not be negative, and an insert must cost something"
            )


class EditScript(NamedTuple):
    """A total cost and an ordered string of edit codes: D (delete), I (insert), K (keep) or R (reassign role)."""

    cost: int
    audit: str


def find_min_cost_scripts(
    rows: Sequence[TurnShape], goal: int, costs: EditCosts
) -> dict[int, EditScript]:
    """Return the minimum-cost script over `rows` for each start state from which the `goal` state is reachable.

    Inserts go before a row, or at the very end if the goal is `FINISHED`. More than two consecutive inserts would cycle.
    """
    max_edits = 3 * len(rows) + 2
    audit_bits = _DIGIT_BITS * max_edits
    audit_mask = (1 << audit_bits) - 1

    def prepend_edit(code: str, cost: int, suffix_weight: int) -> int:
        audit = (
            _EDIT_CODE_TO_DIGIT[code] << audit_bits | suffix_weight & audit_mask
        ) >> _DIGIT_BITS
        return ((suffix_weight >> audit_bits) + cost) << audit_bits | audit

    def relax_insert_edges(weights: dict[int, int]) -> dict[int, int]:
        for state in (ASKED, START, BRIEFED, ANSWERED):
            if (next_state := _state_after_expected_role(state)) in weights:
                weight = prepend_edit("I", costs.insert, weights[next_state])
                weights[state] = min(weight, weights.get(state, weight))
        return weights

    min_weights = (
        relax_insert_edges({START: 0, ANSWERED: 0}) if goal == FINISHED else {goal: 0}
    )
    for row in reversed(rows):
        candidates = {
            state: [
                prepend_edit(edit, cost, min_weights[next_state])
                for edit, cost, next_state in _iter_allowed_edits(state, row, costs)
                if next_state in min_weights
            ]
            for state in STATES
        }
        min_weights = relax_insert_edges(
            {state: min(weights) for state, weights in candidates.items() if weights}
        )
    return {
        state: EditScript(
            weight >> audit_bits,
            f"{weight & audit_mask:o}".translate(_DIGIT_TO_EDIT_CODE),
        )
        for state, weight in min_weights.items()
    }


def apply_script(audit: str, state: int, rows: Sequence[dict]) -> Iterator[dict]:
    """Apply a script from the `state` it was computed for, yielding each output row's `turn`, `role` and `text`."""
    row_iter = iter(rows)
    for edit in audit:
        row = {"turn": None, "text": ""} if edit == "I" else next(row_iter)
        if edit != "D":
            role = row["role"] if edit == "K" else _expected_role(state)
            state = _TRANSITIONS[state, role[0]]
            yield {"turn": row["turn"], "role": role, "text": row["text"]}


def _iter_allowed_edits(
    state: int, row: TurnShape, costs: EditCosts
) -> Iterator[tuple[str, int, int]]:
    """Yield the code, cost and next state of each edit allowed for a row."""
    initial, fault = row
    yield "D", costs.delete, state
    if fault in (None, "truncated"):
        penalty = costs.truncated if fault else 0
        yield "R", costs.rerole + penalty, _state_after_expected_role(state)
        if (state, initial) in _TRANSITIONS:
            yield "K", penalty, _TRANSITIONS[state, initial]


def _expected_role(state: int) -> str:
    return "assistant" if state == ASKED else "user"


def _state_after_expected_role(state: int) -> int:
    return ANSWERED if state == ASKED else ASKED
