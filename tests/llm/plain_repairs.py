"""Pure-Python reference implementations of conversation repair."""

import re
from collections.abc import Iterator, Sequence
from hashlib import sha256
from itertools import pairwise

VALID_ROLE_SEQUENCE = re.compile("(s?(ua)+)?")
ROLES = ("user", "assistant")

type Turn = tuple[int | None, str, str]


def detect_faults(turns: Sequence[Turn]) -> list[str | None]:
    faults, seen = [], set()
    for _, role, text in turns:
        stripped = text.strip("\t\n\v\f\r ")
        checks = {
            "blank": not stripped,
            "duplicate": (role, text) in seen,
            "truncated": stripped[-1:] not in ".!?",
        }
        faults.append(
            next((name for name, detected in checks.items() if detected), None)
        )
        seen.add((role, text))
    return faults


def enumerate_repairs(
    turns: Sequence[Turn], faults: Sequence[str | None], max_cost: int
) -> Iterator[tuple[int, str, list]]:
    """Yield ``(cost, edit codes, messages)`` for every edit sequence within ``max_cost``, including invalid ones."""
    if not turns:
        yield 0, "", []
    for cost, edit, messages in _candidate_edits(
        turns[0] if turns else None, faults[0] if turns else None
    ):
        consumed = edit != "I"
        if cost <= max_cost:
            for suffix_cost, audit, suffix_messages in enumerate_repairs(
                turns[consumed:], faults[consumed:], max_cost - cost
            ):
                yield cost + suffix_cost, edit + audit, messages + suffix_messages


def exhaustive_repair(turns: Sequence[Turn]) -> tuple[int, str, list]:
    for max_cost in range(3 * len(turns) + 1):
        repairs = enumerate_repairs(turns, detect_faults(turns), max_cost)
        if valid_repairs := [
            repair
            for repair in repairs
            if VALID_ROLE_SEQUENCE.fullmatch(_role_initials(repair[2]))
        ]:
            return min(valid_repairs)


def backward_repair(turns: Sequence[Turn]) -> tuple[int, str, list]:
    """Compute the same result as ``exhaustive_repair`` using backward dynamic programming.

    Tracks the best suffix repair for each possible preceding role, breaking ties on the full edit string.
    """
    allowed_next_roles = {"": "su", "s": "u", "u": "a", "a": "u"}
    next_turn_best = {}
    for turn, fault in reversed(
        [*zip(turns, detect_faults(turns), strict=True), (None, None)]
    ):
        best = {} if turn else {"": (0, "", []), "a": (0, "", [])}
        for prev_role in [*allowed_next_roles] * 3:
            for cost, edit, messages in _candidate_edits(turn, fault):
                role = _role_initials(messages)
                suffix = (best if edit == "I" else next_turn_best).get(
                    role or prev_role
                )
                if suffix and role in allowed_next_roles[prev_role]:
                    repair = cost + suffix[0], edit + suffix[1], messages + suffix[2]
                    best[prev_role] = min(repair, best.get(prev_role, repair))
        next_turn_best = best
    return next_turn_best[""]


def reference_report(conv_id: int | None, turns: Sequence[Turn]) -> tuple:
    turns = sorted(
        turns, key=lambda turn: (turn[0] is not None, turn[0] or 0, *turn[1:])
    )
    turn_numbers = {turn[0] for turn in turns} - {None}
    faults = detect_faults(turns)
    n_gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    n_illegal = sum(
        a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairwise(turns)
    )
    cost, audit, messages = backward_repair(turns)
    digest = sha256("\n".join(map(":".join, messages)).encode()).hexdigest()
    return (
        conv_id,
        n_gaps,
        *map(faults.count, ("blank", "duplicate", "truncated")),
        n_illegal,
        cost,
        audit,
        digest,
    )


def _candidate_edits(
    turn: Turn | None, fault: str | None
) -> list[tuple[int, str, list]]:
    edits = [(2, "I", [(role, "")]) for role in ROLES] + [(3, "D", [])] * bool(turn)
    if turn and fault in (None, "truncated"):
        edits += [
            (bool(fault), "K", [turn[1:]]),
            *[(2 + bool(fault), "R", [(role, turn[2])]) for role in ROLES],
        ]
    return edits


def _role_initials(messages: Sequence[tuple[str, str]]) -> str:
    return "".join(role[:1] or "?" for role, _ in messages)
