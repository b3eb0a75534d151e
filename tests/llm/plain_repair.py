"""Pure-Python reference implementation of conversation repair, used as a test oracle."""

import hashlib
import re
from itertools import pairwise

VALID_ROLE_SEQUENCE = re.compile("(s?(ua)+)?")
_VALID_ROLE_PREFIX = re.compile("s?(ua)*u?")


def sort_messages(messages: list[tuple]) -> list[tuple]:
    return sorted(
        messages, key=lambda message: [(value is not None, value) for value in message]
    )


def detect_faults(messages: list[tuple]) -> list[str | None]:
    faults, seen = [], set()
    for _, role, text in messages:
        stripped = re.sub(r"[\x20\x09-\x0D]", "", text or "")
        truncation_fault = None if stripped.endswith((".", "!", "?")) else "truncated"
        faults.append(
            "blank"
            if not stripped
            else "duplicate" if (role, text) in seen else truncation_fault
        )
        seen.add((role, text))
    return faults


def find_min_cost_repair(messages: list[tuple]) -> tuple[int, str, tuple[str, ...]]:
    """Return the cheapest repair as (cost, audit, lines), using backward dynamic programming over role prefixes."""
    faults, memo = detect_faults(messages), {}

    def repair_suffix(index: int, prefix: str, inserts: int) -> tuple:
        # Collapse repeated user/assistant exchanges: those after the first do not affect which roles can follow.
        state = index, re.sub("(ua)+", "ua", prefix), inserts
        if state not in memo:
            memo[state] = min(generate_candidates(*state), default=(10**9, "", ()))
        return memo[state]

    def generate_candidates(index: int, prefix: str, inserts: int):
        edits = [("I", 3, role, "") for role in ("user", "assistant") if inserts < 3]
        if index < len(messages):
            (_, original_role, text), penalty = messages[index], 3 * (
                faults[index] == "truncated"
            )
            edits.append(("D", 4, "", None))
            if faults[index] not in ("blank", "duplicate"):
                edits += [("K", penalty, original_role or "?", text)]
                edits += [
                    ("R", penalty + 3, role, text) for role in ("user", "assistant")
                ]
        elif VALID_ROLE_SEQUENCE.fullmatch(prefix):
            yield 0, "", ()
        for edit, edit_cost, role, text in edits:
            if _VALID_ROLE_PREFIX.fullmatch(prefix + role[:1]):
                cost, audit, lines = repair_suffix(
                    index + (edit != "I"),
                    prefix + role[:1],
                    inserts + 1 if edit == "I" else 0,
                )
                yield edit_cost + cost, edit + audit, (f"{role}:{text}",) * (
                    edit != "D"
                ) + lines

    for index in reversed(range(len(messages))):
        for prefix in ("", "s", "u", "su", "ua", "sua", "uau", "suau"):
            repair_suffix(index, prefix, 0)
    return repair_suffix(0, "", 0)


def reference_report(messages: list[tuple]) -> tuple:
    """Build the expected report for one conversation's (turn, role, text) messages.

    Returns (gaps, blank, duplicate, truncated, illegal, cost, audit, digest).
    """
    messages = sort_messages(messages)
    turns = {turn for turn, _, _ in messages} - {None}
    faults = detect_faults(messages)
    role_initials = [(role or "?")[0] for _, role, _ in messages]
    cost, audit, lines = find_min_cost_repair(messages)
    return (
        max(turns) - min(turns) + 1 - len(turns) if turns else 0,
        *map(faults.count, ("blank", "duplicate", "truncated")),
        sum(
            previous + current not in ("su", "ua", "au")
            for previous, current in pairwise(role_initials)
        ),
        cost,
        audit,
        hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )
