"""Probabilistic automata inferred from example strings by state merging.

The strings form a prefix tree whose states count how often they are reached,
left by each symbol, and final. Two states merge when a Hoeffding test finds no
difference between their frequencies, nor between those of the states below
them. Merging makes loops, so the automaton gives a likelihood to strings that
it never saw.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass, field

# Strings are read as classes of characters: which digit or letter it is does not matter.
CLASSES = {"0123456789": "0", "abcdef": "a", "ghijklmnopqrstuvwxyz": "g", "ABCDEF": "A",
           "GHIJKLMNOPQRSTUVWXYZ": "G"}
_TO_CLASS = str.maketrans({char: name for chars, name in CLASSES.items() for char in chars})
# The Hoeffding test's chance of keeping two equal states apart.
ALPHA = 0.05
# The probability of a symbol that a state never saw.
UNSEEN = 1e-4


@dataclass
class Automaton:
    """Counts by state: how often reached, final, and left by each symbol to which state."""

    reached: list[int] = field(default_factory=lambda: [0])
    final: list[int] = field(default_factory=lambda: [0])
    moves: list[dict[str, list[int]]] = field(default_factory=lambda: [{}])

    def add(self, text: str) -> None:
        at = 0
        self.reached[0] += 1
        for symbol in text.translate(_TO_CLASS):
            if symbol not in self.moves[at]:
                self.moves[at][symbol] = [len(self.reached), 0]
                self.reached.append(0)
                self.final.append(0)
                self.moves.append({})
            move = self.moves[at][symbol]
            move[1] += 1
            at = move[0]
            self.reached[at] += 1
        self.final[at] += 1

    def log_likelihood(self, text: str) -> float:
        """Mean log-probability of each character, without the string's end."""
        at, total = 0, 0.0
        for symbol in text.translate(_TO_CLASS):
            move = self.moves[at].get(symbol)
            seen = self.reached[at]
            total += math.log(max(UNSEEN, move[1] / seen if move and seen else 0.0))
            at = move[0] if move else 0
        return total / max(len(text), 1)


def _differ(n: int, of_n: int, m: int, of_m: int) -> bool:
    bound = math.sqrt(0.5 * math.log(2 / ALPHA)) * (1 / math.sqrt(n) + 1 / math.sqrt(m))
    return abs(of_n / n - of_m / m) > bound


def _compatible(tree: Automaton, a: int, b: int) -> bool:
    waiting = [(a, b)]
    while waiting:
        a, b = waiting.pop()
        n, m = tree.reached[a], tree.reached[b]
        if not n or not m:
            continue
        if _differ(n, tree.final[a], m, tree.final[b]):
            return False
        for symbol in tree.moves[a].keys() | tree.moves[b].keys():
            x, y = tree.moves[a].get(symbol, [-1, 0]), tree.moves[b].get(symbol, [-1, 0])
            if _differ(n, x[1], m, y[1]):
                return False
            if x[0] >= 0 and y[0] >= 0:
                waiting.append((x[0], y[0]))
    return True


def _fold(tree: Automaton, into: int, state: int) -> None:
    """Add the counts of ``state`` and of the tree below it to ``into``."""
    waiting = [(into, state)]
    while waiting:
        into, state = waiting.pop()
        tree.reached[into] += tree.reached[state]
        tree.final[into] += tree.final[state]
        for symbol, (target, count) in tree.moves[state].items():
            if symbol in tree.moves[into]:
                tree.moves[into][symbol][1] += count
                waiting.append((tree.moves[into][symbol][0], target))
            else:
                tree.moves[into][symbol] = [target, count]


def infer(strings: Iterable[str]) -> Automaton:
    """The automaton of the strings, after merging all compatible states."""
    tree = Automaton()
    for text in strings:
        tree.add(text)
    settled = [0]
    border = [(0, symbol) for symbol in sorted(tree.moves[0])]
    while border:
        # The most visited state next: its frequencies are the surest.
        border.sort(key=lambda edge: -tree.reached[tree.moves[edge[0]][edge[1]][0]])
        source, symbol = border.pop(0)
        state = tree.moves[source][symbol][0]
        for known in settled:
            if _compatible(tree, known, state):
                tree.moves[source][symbol][0] = known
                _fold(tree, known, state)
                break
        else:
            settled.append(state)
        inside = set(settled)
        border = [(s, c) for s in settled for c in sorted(tree.moves[s])
                  if tree.moves[s][c][0] not in inside]
    return tree
