"""The cheapest edits that put a run of turns into a legal order, for use inside a task.

The legal orders are an optional system turn and then pairs of user and assistant turns, or nothing
at all. A dynamic program keeps the best edits so far for each state of that pattern. Its candidates
share their common beginnings as linked nodes, so extending one copies nothing, and two that tie in
cost are compared in a logarithmic number of steps.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)
# Reached, without an edit, from the states in which a conversation may end.
END_STATE = 4

# A turn's *kind* is its role's initial, or OTHER, in upper case if the text is cut off.
OTHER, UNUSABLE = "o", "-"

_HASH_MODULUS = (1 << 61) - 1
_HASH_BASE = 1_000_003


class EditCosts(NamedTuple):
    """What each edit costs, and what it costs on top not to delete a truncated turn."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


class Transition(NamedTuple):
    """A way from one state to another, which adds ``symbol`` to the trail unless that is None."""

    source: int
    target: int
    cost: int
    symbol: int | None


class EditPath:
    """An immutable sequence of symbols that shares all but its last one with its parent.

    ``ancestors[k]`` is the trail without its last ``2 ** k`` symbols.
    """

    __slots__ = ("ancestors", "hash", "length", "symbol")

    def __init__(self, parent: EditPath | None = None, symbol: int = 0) -> None:
        self.symbol = symbol
        self.length = 0
        self.hash = 0
        self.ancestors = []
        if parent is not None:
            self.length = parent.length + 1
            self.hash = (parent.hash * _HASH_BASE + symbol + 1) % _HASH_MODULUS
            self.ancestors.append(parent)
            for level in range(self.length.bit_length() - 1):
                self.ancestors.append(self.ancestors[level].ancestors[level])

    def __lt__(self, other: EditPath) -> bool:
        """Compare the symbols that follow the longest common prefix."""
        shorter = min(self.length, other.length)
        own = self._prefix(shorter)
        rival = other._prefix(shorter)
        if own._equals(rival):
            return self.length < other.length
        for level in reversed(range(len(own.ancestors))):
            if own.length >> level and not own.ancestors[level]._equals(
                rival.ancestors[level]
            ):
                own = own.ancestors[level]
                rival = rival.ancestors[level]
        return own.symbol < rival.symbol

    def symbols(self) -> list[int]:
        """The whole sequence, from its first symbol on."""
        found, node = [], self
        while node.length:
            found.append(node.symbol)
            node = node.ancestors[0]
        return found[::-1]

    def _prefix(self, length: int) -> EditPath:
        node = self
        while node.length > length:
            node = node.ancestors[(node.length - length).bit_length() - 1]
        return node

    def _equals(self, other: EditPath) -> bool:
        """For trails of one length. Equal hashes are verified back to the first shared node."""
        node = self
        while node is not other and node.length:
            if node.hash != other.hash or node.symbol != other.symbol:
                return False
            node = node.ancestors[0]
            other = other.ancestors[0]
        return True


def find_min_cost_paths(
    steps: Iterable[Iterable[Transition]], start: int
) -> dict[int, tuple[int, EditPath]]:
    """Make one move per step. Returns each reachable state's lowest cost and its least trail."""
    best = {start: (0, EditPath())}
    for moves in steps:
        reached: dict[int, tuple[int, EditPath]] = {}
        for source, target, price, symbol in moves:
            if source not in best:
                continue
            (cost, trail), known = best[source], reached.get(target)
            if known is None or cost + price <= known[0]:
                candidate = cost + price, (
                    trail if symbol is None else EditPath(trail, symbol)
                )
                reached[target] = candidate if known is None else min(known, candidate)
        best = reached
    return best


def find_min_cost_edits(
    kinds: str, start: int, last: bool, costs: EditCosts
) -> dict[int, tuple[int, str]]:
    """The cost and the edits' initials for each state that these turns can be left in.

    The ``last`` turns of a conversation can only be left in ``END``.
    """
    # A third insert in a row would only lead back to where the first one led.
    inserts = [_insert_transitions(costs)] * 2
    moves = {kind: _turn_transitions(kind, costs) for kind in set(kinds)}
    steps = [step for kind in kinds for step in (*inserts, moves[kind])]
    if last:
        steps += [
            *inserts,
            [
                Transition(state, END_STATE, 0, None)
                for state in (START, AFTER_ASSISTANT)
            ],
        ]
    found = find_min_cost_paths(steps, start)
    return {
        end: (cost, bytes(trail.symbols()).decode())
        for end, (cost, trail) in found.items()
    }


def apply_edits(
    kinds: str, start: int, audit: str
) -> Iterator[tuple[int | None, bool | None]]:
    """Each turn after the edits: its index among ``kinds``, and whether it was made a user turn.

    An inserted turn has no index, and a turn that keeps its role has None.
    """
    state, index = start, 0
    for edit in audit:
        if edit != DELETE:
            opens = edit == KEEP and kinds[index].lower() == "s"
            state = AFTER_SYSTEM if opens else _after(state)
            yield None if edit == INSERT else index, (
                None if edit == KEEP else state == AFTER_USER
            )
        index += edit != INSERT


def _after(state: int) -> int:
    return AFTER_ASSISTANT if state == AFTER_USER else AFTER_USER


def _insert_transitions(costs: EditCosts) -> list[Transition]:
    stays = [Transition(state, state, 0, None) for state in STATES]
    return stays + [
        Transition(state, _after(state), costs.insert, ord(INSERT)) for state in STATES
    ]


def _turn_transitions(kind: str, costs: EditCosts) -> list[Transition]:
    moves = [Transition(state, state, costs.delete, ord(DELETE)) for state in STATES]
    if kind == UNUSABLE:
        return moves
    initial = kind.lower()
    penalty = costs.truncated * kind.isupper()
    if initial == "s":
        moves.append(Transition(START, AFTER_SYSTEM, penalty, ord(KEEP)))
    for state in STATES:
        fits = initial == ("a" if state == AFTER_USER else "u")
        edit, price = (KEEP, 0) if fits else (REROLE, costs.rerole)
        moves.append(Transition(state, _after(state), penalty + price, ord(edit)))
    return moves
