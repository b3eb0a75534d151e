"""Edit operations that repair a message sequence into a well-formed conversation, modelled as a minimum-cost path.

A conversation is well formed if it is empty or its role initials match ``s?(ua)+``: an optional system message
followed by alternating user and assistant messages. The audit trail records each edit as one letter:

====  ==========================================================  ====
K     keep a message                                              0
R     reassign a message to the expected role (user/assistant)    3
D     delete a message (required if it is blank or a duplicate)   4
I     insert an empty message with the expected role              3
====  ==========================================================  ====

A truncated message costs an extra 3 unless it is deleted. The costs shown are the ``EditCosts`` defaults.
"""

from collections.abc import Sequence
from dataclasses import astuple, dataclass

from vigilist.llm.audit_trails import Transition, find_min_cost_paths

# States of the conversation state machine.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT, END = STATES = range(5)

# A step is encoded as the role's initial or OTHER_ROLE, in uppercase if the message is truncated.
OTHER_ROLE, DISPOSABLE, CLOSING = "o", "x", "$"

_EXPECTED_ROLE = {START: "u", AFTER_SYSTEM: "u", AFTER_USER: "a", AFTER_ASSISTANT: "u"}
_STATE_AFTER = {"s": AFTER_SYSTEM, "u": AFTER_USER, "a": AFTER_ASSISTANT}
_INSERTS_TO_CLOSE = {START: 0, AFTER_SYSTEM: 2, AFTER_USER: 1, AFTER_ASSISTANT: 0}


@dataclass(frozen=True)
class EditCosts:
    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self) -> None:
        if min(astuple(self)) < 0 or self.insert == 0:
            raise ValueError(
                "costs must not be negative, and an insert must cost something"
            )


def _message_transitions(
    step_code: str, source: int, costs: EditCosts
) -> list[Transition]:
    """Return the edit transitions for one message, each with and without a preceding insert.

    Two consecutive inserts would only cycle back to the same expected role.
    """
    transitions = []
    truncation_cost = costs.truncated * step_code.isupper()
    for state, insert_cost, prefix in (
        (source, 0, b""),
        (_STATE_AFTER[_EXPECTED_ROLE[source]], costs.insert, b"I"),
    ):
        transitions.append(
            Transition(source, state, insert_cost + costs.delete, prefix + b"D")
        )
        if step_code == DISPOSABLE:
            continue
        cost, edit = (
            (0, b"K")
            if step_code.lower() == _EXPECTED_ROLE[state]
            else (costs.rerole, b"R")
        )
        transitions.append(
            Transition(
                source,
                _STATE_AFTER[_EXPECTED_ROLE[state]],
                insert_cost + truncation_cost + cost,
                prefix + edit,
            )
        )
        if state == START and step_code.lower() == "s":
            transitions.append(Transition(source, AFTER_SYSTEM, truncation_cost, b"K"))
    return transitions


def build_step_transitions(costs: EditCosts) -> dict[str, list[Transition]]:
    """Build the transition table, keyed by step code."""
    roles = "sua" + OTHER_ROLE
    step_codes = roles + roles.upper() + DISPOSABLE
    closing = [
        Transition(state, END, count * costs.insert, b"I" * count)
        for state, count in _INSERTS_TO_CLOSE.items()
    ]
    transitions = {
        code: [
            transition
            for state in _EXPECTED_ROLE
            for transition in _message_transitions(code, state, costs)
        ]
        for code in step_codes
    }
    return transitions | {CLOSING: closing}


def compose_transitions(steps: Sequence[Sequence[Transition]]) -> list[Transition]:
    """Collapse the steps into one transition per minimum-cost path. The new symbols preserve lexicographic order."""
    transitions = []
    for source in _EXPECTED_ROLE:
        ranked_paths = sorted(
            find_min_cost_paths(source, steps).items(), key=lambda item: item[1].trail
        )
        for rank, (target, path) in enumerate(ranked_paths):
            transitions.append(
                Transition(source, target, path.cost, [rank * len(STATES) + target])
            )
    return transitions


def states_along(
    steps: Sequence[Sequence[Transition]], first: int, last: int
) -> list[int]:
    """Return the states, including endpoints, on the minimum-cost path through steps from ``compose_transitions``."""
    return [
        first,
        *(
            symbol % len(STATES)
            for symbol in find_min_cost_paths(first, steps)[last].trail.symbols()
        ),
    ]
