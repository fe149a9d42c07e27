"""Regular expressions over bytes, compiled into the transition array of one minimal automaton.

A pattern may hold characters, escapes, classes, groups, ``(?i:...)``, ``|``, ``?``, ``*``, ``+`` and
``{m,n}``. Each character of a pattern is a position; the automaton's states are the sets of
positions that the text read so far can end at, joined where no later text tells them apart.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np

TOKEN = re.compile(r"\(\?i:|\\x[0-9A-Fa-f]{2}|\\.|\[\^?\]?(?:\\.|[^\]])*\]|\{\d+(?:,\d*)?\}|[^\[{]", re.S)
MAX_STATES = 20_000


def parse(pattern: str) -> tuple:
    """The pattern as a tree of ("set", bytes), ("any", parts), ("all", parts) and ("many", part)."""
    tokens = TOKEN.findall(pattern)
    if "".join(tokens) != pattern:
        raise ValueError(f"can't read the pattern {pattern!r}")
    tokens.reverse()

    def group(flags: int) -> tuple:
        options: list[list] = [[]]
        while tokens and tokens[-1] != ")":
            token = tokens.pop()
            if token == "|":
                options.append([])
            elif token in ("(", "(?i:"):
                options[-1].append(group(flags | (re.I if token != "(" else 0)))
                if not tokens:
                    raise ValueError(f"a group of {pattern!r} doesn't end")
                tokens.pop()
            elif token in "?*+" or token[0] == "{":
                low, high = {"?": (0, 1), "*": (0, None), "+": (1, None)}.get(token) or limits(token)
                part = options[-1].pop()
                rest = [("many", part)] if high is None else [("any", [part, ("all", [])])] * (high - low)
                options[-1].append(("all", [part] * low + rest))
            else:
                one = re.compile(token.encode("latin-1"), flags | re.S)
                options[-1].append(("set", frozenset(b for b in range(256) if one.fullmatch(bytes([b])))))
        return "any", [("all", parts) for parts in options]

    tree = group(0)
    if tokens:
        raise ValueError(f"{pattern!r} closes a group that it didn't open")
    return tree


def limits(token: str) -> tuple[int, int | None]:
    low, comma, high = token[1:-1].partition(",")
    return int(low), int(high) if high else None if comma else int(low)


class Positions:
    """The positions of several patterns: which bytes each takes, and which follow it."""

    def __init__(self, patterns: list[str]):
        self.takes: list[frozenset] = []
        self.follow: list[set[int]] = []
        self.first: dict[int, int] = {}  # positions that begin a match, with the pattern's bit
        self.last: dict[int, int] = {}
        for i, pattern in enumerate(patterns):
            empty, first, last = self._add(parse(pattern))
            if empty:
                raise ValueError(f"{pattern!r} matches an empty text")
            self.first |= dict.fromkeys(first, 1 << i)
            self.last |= dict.fromkeys(last, 1 << i)

    def _add(self, node: tuple) -> tuple[bool, set[int], set[int]]:
        """Whether the node matches nothing at all, and where its matches begin and end."""
        kind, parts = node
        if kind == "set":
            self.takes.append(parts)
            self.follow.append(set())
            return False, {len(self.takes) - 1}, {len(self.takes) - 1}
        if kind == "many":
            _, first, last = self._add(parts)
            for p in last:
                self.follow[p] |= first
            return True, first, last
        added = [self._add(p) for p in parts]
        if kind == "any":
            return any(e for e, _, _ in added), set().union(*(f for _, f, _ in added)), set().union(*(z for _, _, z in added))
        empty, first, last = True, set(), set()
        for e, f, z in added:
            for p in last:
                self.follow[p] |= f
            first = first | f if empty else first
            last = last | z if e else z
            empty = empty and e
        return empty, first, last

    def backwards(self) -> Positions:
        """The same patterns for texts that are read from their end."""
        other = object.__new__(Positions)
        other.takes, other.first, other.last = self.takes, self.last, self.first
        other.follow = [set() for _ in self.follow]
        for p, following in enumerate(self.follow):
            for q in following:
                other.follow[q].add(p)
        return other


@dataclass
class Automaton:
    """State 0 is the start. ``next[state, kind[byte]]`` is the next state.

    ``found[state]`` has a bit for each pattern of which a match ends here. Nothing leads out of
    the state ``dead``, if there is one.
    """

    kind: np.ndarray
    next: np.ndarray
    found: np.ndarray
    dead: int | None


def compile_patterns(positions: Positions, anywhere: bool) -> Automaton:
    """One automaton for all patterns; with ``anywhere``, matches may begin at each byte."""
    member = np.array([[b in taken for taken in positions.takes] for b in range(256)])
    groups, kind = np.unique(member, axis=0, return_inverse=True)
    taken = [frozenset(np.flatnonzero(g).tolist()) for g in groups]
    begin = frozenset(positions.first)
    states, queue = {None: 0}, [None]
    rows, found = [], []
    for state in queue:  # grows while it is read
        here = state or frozenset()
        reached = begin if state is None or anywhere else frozenset()
        reached = reached.union(*(positions.follow[p] for p in here))
        rows.append([])
        for t in taken:
            if (reached & t) not in states:
                states[reached & t] = len(queue)
                queue.append(reached & t)
            rows[-1].append(states[reached & t])
        found.append(sum({positions.last[p] for p in here & positions.last.keys()}))
        if len(queue) > MAX_STATES:
            raise ValueError("the patterns need too many states; use + with a least length in place of {m,}")
    return minimal(Automaton(kind.ravel().astype(np.uint8), np.array(rows), np.array(found), None))


def minimal(a: Automaton) -> Automaton:
    """The smallest automaton that finds the same: states are split until none differ in what follows."""
    _, group = np.unique(a.found, return_inverse=True)
    while True:
        _, first, finer = np.unique(np.column_stack([group, group[a.next]]), axis=0, return_index=True, return_inverse=True)
        finer = finer.ravel()
        if finer.max() == group.max():
            break
        group = finer
    # Numbered by their first state, so that the start stays 0.
    order = np.argsort(first)
    number = np.argsort(order)
    following, found = number[finer[a.next[first[order]]]], a.found[first[order]]
    ends = np.flatnonzero((following == np.arange(len(order))[:, None]).all(axis=1) & (found == 0))
    return Automaton(a.kind, following, found, int(ends[0]) if len(ends) else None)
