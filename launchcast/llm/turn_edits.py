"""Find the edits that make a conversation's turns alternate.

A valid conversation is either empty, or an optional system turn followed by one or more user/assistant pairs.

The decoder represents a conversation as a pattern with one code per turn: the first letter of the role, or ``x`` if
that is not ``s``, ``u`` or ``a``. The code is uppercase if the turn is truncated, and ``-`` if it must be deleted.
"""

from collections.abc import Iterable
from typing import NamedTuple

from launchcast.llm.viterbi import Transition, Trellis

DELETE, INSERT, KEEP, REROLE = "DIKR"
ROLE_CODES, OTHER_ROLE, MUST_GO = "sua", "x", "-"

STATES = START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
END = len(STATES)

# Indexed by state: the next state for each allowed role code, the expected role, and the number of turns missing if
# the conversation ends in that state.
_TRANSITIONS = (
    {"s": AFTER_SYSTEM, "u": AFTER_USER},
    {"u": AFTER_USER},
    {"a": AFTER_ASSISTANT},
    {"u": AFTER_USER},
)
_EXPECTED_ROLE = ("user", "user", "assistant", "user")
_MISSING_TURN_COUNTS = (0, 2, 1, 0)


class EditCosts(NamedTuple):
    """The cost of each edit, and the penalty for a truncated turn that is not deleted. Keeping a turn is free."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1


class TurnEditor:
    """Finds the minimum-cost edit sequence, breaking ties by the lexicographic order of the edit codes."""

    def __init__(self, costs: EditCosts) -> None:
        if min(costs) < 0 or not costs.insert:
            raise ValueError(
                "No cost may be negative, and inserting must cost something."
            )
        codes = ROLE_CODES + OTHER_ROLE
        self._steps = {
            code: [_steps(state, code, costs) for state in STATES]
            for code in codes + codes.upper() + MUST_GO
        }
        self.closing = [
            [Transition(INSERT * n, costs.insert * n, END)]
            for n in _MISSING_TURN_COUNTS
        ]

    def edit(
        self, pattern: str, start_state: int = START, end_state: int = END
    ) -> dict:
        """Return the ``audit``, ``cost`` and ``plan`` of the best path through ``pattern`` between two states.

        The plan has one entry per repaired turn: its ``source`` index in the pattern (``None`` if inserted) and its new
        ``role`` (``None`` if unchanged).
        """
        final_stage = (
            self.closing
            if end_state == END
            else [[Transition("", 0, END)] * (state == end_state) for state in STATES]
        )
        trellis = Trellis(start_state)
        path = [
            step
            for stage in (*map(self._steps.get, pattern), final_stage)
            for step in trellis.advance(stage)
        ]
        audit = "".join(step.label for step in path)
        return {
            "audit": audit,
            "cost": sum(step.cost for step in path),
            "plan": list(_build_edit_plan(audit, pattern, start_state)),
        }

    def crossings(self, pattern: str) -> list[list[Transition]]:
        """Collapse a pattern into one trellis stage holding the best path from each state to each reachable state.

        Each transition is labelled with the lexicographic rank of its edit sequence.
        """
        trellises = [Trellis(state) for state in STATES]
        for code in pattern:
            for trellis in trellises:
                trellis.advance(self._steps[code])
        return [
            [
                Transition(rank, survivor.cost, survivor.state)
                for rank, survivor in enumerate(trellis.survivors)
            ]
            for trellis in trellises
        ]


def _steps(state: int, code: str, costs: EditCosts) -> list[Transition]:
    """Return the transitions that consume one turn after at most one insertion. A second would only form a cycle."""
    transitions = [Transition(DELETE, costs.delete, state)]
    for n_inserted in range(2 * (code != MUST_GO)):
        insertions = INSERT * n_inserted
        cost = costs.insert * n_inserted + costs.truncated * code.isupper()
        if code.lower() in _TRANSITIONS[state]:
            transitions.append(
                Transition(insertions + KEEP, cost, _TRANSITIONS[state][code.lower()])
            )
        state = _TRANSITIONS[state][_EXPECTED_ROLE[state][0]]
        transitions.append(Transition(insertions + REROLE, cost + costs.rerole, state))
    return transitions


def _build_edit_plan(audit: str, pattern: str, state: int) -> Iterable[dict]:
    source_indices = iter(range(len(pattern)))
    for edit in audit:
        source = None if edit == INSERT else next(source_indices)
        role = None if edit == KEEP else _EXPECTED_ROLE[state]
        if edit != DELETE:
            yield {"source": source, "role": role}
            state = _TRANSITIONS[state][(role or pattern[source].lower())[0]]
