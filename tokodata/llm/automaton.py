"""One deterministic automaton for many regular expressions, and a parallel scan of bytes with it.

The expressions' syntax trees become one nondeterministic automaton; subset
construction makes it deterministic and partition refinement minimises it. The
result is an array of next states, so that a scan costs one lookup a byte,
however many expressions there are.
"""

from __future__ import annotations

from dataclasses import dataclass
from re import _constants as op
from re import _parser as parser

import numpy as np

LANE = 512  # bytes that a lane of the scan reads


@dataclass
class Automaton:
    """State 0 is the start, where no expression has begun to match; states from `first_accepting` on end a match."""

    classes: np.ndarray  # byte -> class
    table: np.ndarray  # state * number of classes + class -> next state * number of classes
    width: int
    first_accepting: int
    accepts: np.ndarray  # state -> bits of the expressions that end there


class _Nfa:
    def __init__(self) -> None:
        self.edges: list[list[tuple[frozenset[int], int]]] = []
        self.free: list[list[int]] = []

    def state(self) -> int:
        self.edges.append([])
        self.free.append([])
        return len(self.edges) - 1

    def add(self, tree, at: int, fold: bool) -> int:
        """Append a syntax tree after state `at`; returns its last state."""
        for kind, value in tree:
            if kind in (op.LITERAL, op.NOT_LITERAL, op.IN, op.ANY):
                nxt = self.state()
                self.edges[at].append((_bytes(kind, value, fold), nxt))
                at = nxt
            elif kind is op.SUBPATTERN:
                _, flags, _, inner = value
                at = self.add(inner, at, fold or bool(flags & op.SRE_FLAG_IGNORECASE))
            elif kind is op.BRANCH:
                end = self.state()
                for inner in value[1]:
                    begin = self.state()
                    self.free[at].append(begin)
                    self.free[self.add(inner, begin, fold)].append(end)
                at = end
            elif kind is op.MAX_REPEAT:
                least, most, inner = value
                for _ in range(least):
                    at = self.add(inner, at, fold)
                end = self.state()
                self.free[at].append(end)
                if most is op.MAXREPEAT:
                    loop = self.state()
                    self.free[at].append(loop)
                    last = self.add(inner, loop, fold)
                    self.free[last] += [loop, end]
                else:
                    for _ in range(most - least):
                        at = self.add(inner, at, fold)
                        self.free[at].append(end)
                at = end
            else:
                raise ValueError(f"unsupported in a combined automaton: {kind}")
        return at

    def closure(self, states) -> int:
        """The states reached without reading, as bits; only those that read on or end an expression count."""
        seen, todo = set(states), list(states)
        while todo:
            for x in self.free[todo.pop()]:
                if x not in seen:
                    seen.add(x)
                    todo.append(x)
        return sum(1 << s for s in seen if self.edges[s] or not self.free[s])


def _bytes(kind, value, fold: bool) -> frozenset[int]:
    if kind is op.ANY:
        return frozenset(range(256)) - {10}
    items = value if kind is op.IN else [(op.LITERAL, value)]
    out: set[int] = set()
    for what, x in items:
        if what is op.LITERAL:
            out.add(x)
        elif what is op.RANGE:
            out.update(range(x[0], x[1] + 1))
        elif what is not op.NEGATE:
            raise ValueError(f"unsupported in a combined automaton: {what}")
    if fold:
        out |= {ord(c) for x in list(out) if x < 128 for c in (chr(x).lower(), chr(x).upper())}
    if kind is op.NOT_LITERAL or items[0][0] is op.NEGATE:
        return frozenset(range(256)) - out
    return frozenset(out)


def compile_automaton(patterns: list[bytes]) -> Automaton:
    """Combine byte patterns (literals, sets, groups, alternatives, greedy repeats) into one minimal automaton."""
    nfa = _Nfa()
    start = nfa.state()
    ends = []
    for pattern in patterns:
        begin = nfa.state()
        nfa.free[start].append(begin)
        tree = parser.parse(pattern)
        ends.append(nfa.add(tree, begin, bool(tree.state.flags & op.SRE_FLAG_IGNORECASE)))
    sets = list({s for edges in nfa.edges for s, _ in edges})
    signature = [tuple(b in s for s in sets) for b in range(256)]
    names = {x: k for k, x in enumerate(dict.fromkeys(signature))}
    classes = np.array([names[x] for x in signature])
    examples = [int(np.flatnonzero(classes == k)[0]) for k in range(len(names))]
    # subset construction; every state also holds the start, as a match may begin anywhere
    first = nfa.closure([start])
    moves = [
        {1 << s: nfa.closure(to) for s, edges in enumerate(nfa.edges) if (to := [t for chars, t in edges if byte in chars])}
        for byte in examples
    ]
    readers = [sum(move) for move in moves]
    numbers, rows, todo = {first: 0}, [], [first]
    for state in todo:
        row = []
        for move, reader in zip(moves, readers, strict=True):
            reached, live = first, state & reader
            while live:
                reached |= move[bit := live & -live]
                live ^= bit
            if reached not in numbers:
                numbers[reached] = len(numbers)
                todo.append(reached)
            row.append(numbers[reached])
        rows.append(row)
    table = np.array(rows)
    accepts = np.array([sum(1 << i for i, e in enumerate(ends) if state >> e & 1) for state in todo], dtype=np.int64)
    # minimisation: split the states until equal ones also lead to equal ones
    part = np.unique(accepts, return_inverse=True)[1]
    salt = np.random.default_rng(1).integers(1, 2**63, len(examples) + 1) | 1
    while True:
        finer = np.unique(part * salt[-1] + part[table] @ salt[:-1], return_inverse=True)[1]
        if finer.max() == part.max():
            break
        part = finer
    chosen = np.unique(part, return_index=True)[1]
    order = sorted(range(len(chosen)), key=lambda p: (p != part[0], accepts[chosen[p]] != 0))
    rank = np.argsort(order)
    chosen = chosen[order]
    table, accepts = rank[part[table[chosen]]], accepts[chosen]
    return Automaton(classes.astype(np.uint8), (table * len(examples)).astype(np.int32).ravel(), len(examples), int((accepts == 0).sum()), accepts)


def scan(data: np.ndarray, dfa: Automaton) -> np.ndarray:
    """The automaton's state after each byte.

    The bytes are cut into lanes that advance side by side, each from the start
    state. Where the lane before it ended in another state, a lane is read again
    from there, until all lanes fit together.
    """
    lanes = -(-len(data) // LANE)
    padded = np.zeros(lanes * LANE, dtype=np.uint8)
    padded[: len(data)] = dfa.classes[data]
    columns = np.ascontiguousarray(padded.reshape(lanes, LANE).T).astype(np.int32)
    states = np.empty((LANE, lanes), dtype=np.int32)
    entry = np.zeros(lanes, dtype=np.int32)
    todo = np.arange(lanes)
    while len(todo):
        state, whole = entry[todo], len(todo) == lanes
        for t in range(LANE):
            state = dfa.table[state + (columns[t] if whole else columns[t, todo])]
            if whole:
                states[t] = state
            else:
                same = states[t, todo] == state
                states[t, todo] = state
                if same.all():  # from here on, all goes as before
                    break
        left = states[-1, :-1]
        todo = np.flatnonzero(left != entry[1:]) + 1
        entry[1:] = left
    return states.T.reshape(-1)[: len(data)] // dfa.width
