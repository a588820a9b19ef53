"""Online Viterbi decoding that emits the minimum-cost path incrementally as input is consumed.

Each state has one survivor, the best path ending in it. The survivors' backpointers form a reference-counted tree, so a
branch is freed as soon as no survivor descends from it. Once all survivors share an ancestor, the transitions up to it
are final and are emitted and discarded. Memory scales with the unresolved path suffixes rather than the input length.
No transition is emitted before it is final, so the result is identical to decoding the whole input at once.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple


class Transition(NamedTuple):
    """A transition to the ``target`` state. Cost ties go to the path with the lexicographically smallest labels."""

    label: str | int
    cost: int
    target: int


@dataclass(eq=False)
class _Node:
    """A backpointer tree node. ``references`` is the number of children, plus one while a survivor ends here."""

    parent: "_Node | None" = None
    step: Transition | None = None
    references: int = 1
    children: list["_Node"] = field(default_factory=list)


class Survivor(NamedTuple):
    """The best path so far that ends in ``state``."""

    state: int
    cost: int
    end: _Node


class Trellis:
    """Tracks the ``survivors`` of paths from ``start_state``, in lexicographic order of their full unresolved suffixes.

    Maintaining this order across stages breaks ties in constant time, no matter how long ago the paths diverged.
    """

    def __init__(self, start_state: int) -> None:
        self._root = _Node()
        self.survivors = [Survivor(start_state, 0, self._root)]

    def advance(
        self, transitions_by_state: Sequence[Iterable[Transition]]
    ) -> list[Transition]:
        """Extend the survivors by one stage, given each state's transitions, and return the newly finalized ones."""
        best_by_state = {}
        for rank, survivor in enumerate(self.survivors):
            for transition in transitions_by_state[survivor.state]:
                candidate = survivor.cost + transition.cost, rank, transition
                best_by_state[transition.target] = min(
                    candidate, best_by_state.get(transition.target, candidate)
                )

        prev_survivors, self.survivors = self.survivors, []
        for cost, rank, transition in sorted(
            best_by_state.values(), key=lambda candidate: candidate[1:]
        ):
            parent = prev_survivors[rank].end
            parent.references += 1
            parent.children.append(_Node(parent, transition))
            self.survivors.append(
                Survivor(transition.target, cost, parent.children[-1])
            )
        for survivor in prev_survivors:
            _release(survivor.end)

        finalized = []
        while self._root.references == 1 and self._root.children:
            [self._root] = self._root.children
            self._root.parent = None
            finalized.append(self._root.step)
        return finalized


def _release(node: _Node) -> None:
    node.references -= 1
    while not node.references and node.parent:
        node.parent.children.remove(node)
        node = node.parent
        node.references -= 1
