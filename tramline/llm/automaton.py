"""Regular expressions compiled into one minimal deterministic automaton.

Supported are literals, escapes, classes, groups, alternation and the
repetitions ``? * + {n}``, over Latin-1 characters.
"""

from __future__ import annotations

import string
from collections import defaultdict
from dataclasses import dataclass

#: A parsed expression: a set of characters, or a tuple of an operator and its parts.
Node = frozenset | tuple


def parse(pattern: str, ignore_case: bool = False) -> Node:
    """Syntax tree of a pattern: characters, ("seq", ...), ("any", ...), ("star", x)."""
    at = 0

    def char() -> str:
        nonlocal at
        c = pattern[at]
        at += 1
        if c == "\\":
            c = pattern[at]
            at += 1
            if c == "x":
                c = chr(int(pattern[at:at + 2], 16))
                at += 2
        return c

    def cased(chars: set[str]) -> frozenset:
        return frozenset(x for c in chars for x in ((c.lower(), c.upper()) if ignore_case and c in string.ascii_letters else (c,)))

    def characters() -> frozenset:
        nonlocal at
        chars: set[str] = set()
        while pattern[at] != "]":
            first = char()
            last = first
            if pattern[at] == "-" and pattern[at + 1] != "]":
                at += 1
                last = char()
            chars.update(map(chr, range(ord(first), ord(last) + 1)))
        at += 1
        return cased(chars)

    def sequence() -> Node:
        nonlocal at
        parts = []
        while at < len(pattern) and pattern[at] not in "|)":
            if pattern[at] == "(":
                at += 1
                item = alternatives()
                at += 1
            elif pattern[at] == "[":
                at += 1
                item = characters()
            else:
                item = cased({char()})
            mark = pattern[at] if at < len(pattern) else ""
            if mark and mark in "?*+{":
                at += 1
                if mark == "{":
                    end = pattern.index("}", at)
                    item = ("seq", *[item] * int(pattern[at:end]))
                    at = end + 1
                else:
                    item = {"?": ("any", item, ("seq",)), "*": ("star", item), "+": ("seq", item, ("star", item))}[mark]
            parts.append(item)
        return ("seq", *parts)

    def alternatives() -> Node:
        nonlocal at
        options = [sequence()]
        while at < len(pattern) and pattern[at] == "|":
            at += 1
            options.append(sequence())
        return ("any", *options)

    return alternatives()


def reverse(node: Node) -> Node:
    """The expression that matches the same texts backwards."""
    if isinstance(node, frozenset):
        return node
    parts = [reverse(x) for x in node[1:]]
    return (node[0], *(parts[::-1] if node[0] == "seq" else parts))


@dataclass
class Automaton:
    """Transition table over character classes; state 0 is the start.

    ``classes`` translates a Latin-1 byte to its class, ``rows[state][class]`` is
    the next state and ``accepts[state]`` lists the expressions that end there.
    """

    classes: bytes
    rows: list[list[int]]
    accepts: list[tuple[int, ...]]


def compile_all(nodes: list[Node], anywhere: bool) -> Automaton:
    """One automaton for all expressions, by subset construction and minimisation.

    With ``anywhere`` a match may begin at every character, so a single pass over a
    text meets the end of each match of each expression.
    """
    skips: list[list[int]] = []
    reads: list[tuple[frozenset, int] | None] = []

    def state() -> int:
        skips.append([])
        reads.append(None)
        return len(skips) - 1

    def build(node: Node, start: int) -> int:
        """Add the node's states after ``start``; returns the state in which it ends."""
        if isinstance(node, frozenset):
            end = state()
            reads[start] = (node, end)
            return end
        kind, *parts = node
        if kind == "seq":
            for part in parts:
                start = build(part, start)
                skips.append([])
                reads.append(None)
                skips[start].append(len(skips) - 1)
                start = len(skips) - 1
            return start
        end = state()
        for part in parts:
            enter = state()
            skips[start].append(enter)
            leave = build(part, enter)
            skips[leave].append(end)
            if kind == "star":
                skips[leave].append(enter)
        if kind == "star":
            skips[start].append(end)
        return end

    first = state()
    ends = {}
    for k, node in enumerate(nodes):
        enter = state()
        skips[first].append(enter)
        ends[build(node, enter)] = k

    def closure(states) -> frozenset[int]:
        seen, todo = set(states), list(states)
        while todo:
            for s in skips[todo.pop()]:
                if s not in seen:
                    seen.add(s)
                    todo.append(s)
        return frozenset(seen)

    groups = defaultdict(list)
    for b in range(256):
        groups[tuple(i for i, r in enumerate(reads) if r and chr(b) in r[0])].append(b)
    classes = bytearray(256)
    letters = []
    for number, group in enumerate(groups.values()):
        letters.append(chr(group[0]))
        for b in group:
            classes[b] = number

    begin = closure([first])
    numbers, subsets, rows = {begin: 0}, [begin], []
    for subset in subsets:
        row = []
        for letter in letters:
            after = closure([r[1] for s in subset if (r := reads[s]) and letter in r[0]] + [first] * anywhere)
            if after not in numbers:
                numbers[after] = len(subsets)
                subsets.append(after)
            row.append(numbers[after])
        rows.append(row)
    accepts = [tuple(sorted(ends[s] for s in subset if s in ends)) for subset in subsets]
    return minimise(Automaton(bytes(classes), rows, accepts))


def minimise(automaton: Automaton) -> Automaton:
    """Merge states that no text tells apart, by refining a partition until it is stable."""
    names = {a: i for i, a in enumerate(dict.fromkeys(automaton.accepts))}
    part = [names[a] for a in automaton.accepts]
    while True:
        keys = [(part[s], *[part[t] for t in row]) for s, row in enumerate(automaton.rows)]
        numbers = {key: i for i, key in enumerate(dict.fromkeys(keys))}
        refined = [numbers[key] for key in keys]
        if len(numbers) == len(set(part)):
            break
        part = refined
    chosen = {p: s for s, p in reversed(list(enumerate(refined)))}
    return Automaton(automaton.classes, [[refined[t] for t in automaton.rows[chosen[p]]] for p in range(len(chosen))],
                     [automaton.accepts[chosen[p]] for p in range(len(chosen))])
