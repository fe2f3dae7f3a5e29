"""Suffix arrays in linear time by grouping, and the repeated windows that they show."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np

SPREAD = np.uint64(0x9E3779B97F4A7C15)


def suffix_order(symbols: list[int]) -> list[int]:
    """Starts of all suffixes in ascending order; the last symbol must be the only smallest one.

    First the suffixes are grouped by their longest Lyndon prefix.  Groups are
    taken from the highest down: every suffix points to the nearest earlier one in
    a lower group, and the suffixes pointed to move up behind their old group, by
    how many pointers they got.  Then one pass over the growing result puts each
    group's suffixes in order along the same pointers, without naming anything anew.
    """
    n = len(symbols)
    order = sorted(range(n), key=symbols.__getitem__)
    place, group, size = [0] * n, [0] * n, [0] * n
    for k, i in enumerate(order):
        place[i] = k
        group[i] = group[order[k - 1]] if k and symbols[order[k - 1]] == symbols[i] else k
        size[group[i]] += 1
    lower = [-1] * n

    end = n
    while end:
        start = group[order[end - 1]]
        pointers: Counter[int] = Counter()
        for i in sorted(order[start:end]):
            j = i - 1
            while j >= 0 and group[j] >= start:
                j = lower[j]
            lower[i] = j
            if j >= 0:
                pointers[j] += 1
        end = start
        by_count = defaultdict(list)
        for j, count in pointers.items():
            by_count[count].append(j)
        for count in sorted(by_count, reverse=True):
            moved = by_count[count]
            for j in moved:
                old = group[j]
                size[old] -= 1
                last, at = old + size[old], place[j]
                other = order[last]
                order[at], order[last], place[other], place[j] = other, j, at, last
            for j, new in zip(moved, [group[j] + size[group[j]] for j in moved]):
                group[j] = new
                size[new] += 1

    free = list(range(n))
    result = [-1] * n
    result[0] = n - 1
    done = bytearray(n)
    done[n - 1] = 1
    for k in range(n):
        j = result[k] - 1
        while j >= 0 and not done[j]:
            result[free[group[j]]] = j
            free[group[j]] += 1
            done[j] = 1
            j = lower[j]
    return result


def repeated_windows(texts: list[bytes], width: int, every: bool = False) -> list[np.ndarray]:
    """For each text, which of its windows of ``width`` bytes start anywhere else in the texts too.

    The suffixes that start at a space are sorted, word by word.  Any window that
    holds a space starts a few bytes before such a suffix: it is repeated if
    another suffix shares the rest of the window and the bytes just before.
    Stretches without a space are treated alike with ``every`` byte as a start.
    """
    found = [np.zeros(max(0, len(t) - width + 1), bool) for t in texts]
    begins = np.cumsum([0] + [len(t) for t in texts])
    raw = np.frombuffer(b"".join(texts) + bytes(width), np.uint8)
    parts = [[t[i:i + 1] for i in range(len(t))] if every else t.split(b" ")[1:] for t in texts]
    ranks = {p: r for r, p in enumerate(sorted({p for ps in parts for p in ps}, key=lambda p: p + b" "), 2)}
    symbols, starts, gaps, rest = [], [], [], []
    for k, (text, words) in enumerate(zip(texts, parts)):
        symbols += map(ranks.__getitem__, words)
        symbols.append(1)
        at = np.arange(len(text)) if every else np.flatnonzero(raw[begins[k]:begins[k + 1]] == 32)
        starts.append(np.append(at + begins[k], -1))
        gaps.append(np.append(np.diff(at, prepend=-1), 0))
        rest.append(np.append(len(text) - at, 0))
        if not every:
            edges = np.concatenate([[-1], at, [len(text)]])
            wide = np.flatnonzero(np.diff(edges) > width)
            for i in wide.tolist():
                found[k][edges[i] + 1:edges[i + 1] - width + 1] = True  # judged below
    start, gap, left = map(np.concatenate, (starts, gaps, rest))
    order = np.array(suffix_order([*symbols, 0]), np.int64)[1:]
    order = order[left[order] + gap[order] > width] if len(start) else order[:0]

    if not every:
        stretches = [(k, a, b) for k, hit in enumerate(found) for a, b in _runs(hit)]
        if stretches:
            inner = repeated_windows([texts[k][a:b + width - 1] for k, a, b in stretches], width, every=True)
            for (k, a, b), hit in zip(stretches, inner):
                found[k][a:b] = hit
    if len(order) < 2:
        return found

    at, gap, left = start[order], gap[order], left[order]
    common = np.full(len(at) + 1, -1)
    windows = np.lib.stride_tricks.sliding_window_view(raw, width)
    for k in range(1, len(at), 20_000):
        a, b = at[k - 1:k + 19_999], at[k:k + 20_000]
        differ = windows[a[:len(b)]] != windows[b]
        common[k:k + len(b)] = np.where(differ.any(axis=1), differ.argmax(axis=1), width)
    common[1:-1] = np.minimum(common[1:-1], np.minimum(left[1:], left[:-1]))

    hits = []
    alive, before = np.arange(len(at)), np.zeros(len(at), np.uint64)
    for back in range(width):
        same = common >= width - back
        number = np.cumsum(~same[:-1]).astype(np.uint64)
        some = (same[:-1] | same[1:])[alive] & (left[alive] + back >= width)
        keys = (number[alive[some]] * SPREAD) ^ before[some]
        _, where, counts = np.unique(keys, return_inverse=True, return_counts=True)
        hits.append(at[alive[some][counts[where] > 1]] - back)
        more = gap[alive] > back + 1
        alive = alive[more]
        if not len(alive):
            break
        before = (before[more] + raw[at[alive] - back - 1] + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
    hits = np.concatenate(hits)
    owner = np.searchsorted(begins, hits, side="right") - 1
    for k in np.unique(owner).tolist():
        found[k][hits[owner == k] - begins[k]] = True
    return found


def _runs(hit: np.ndarray) -> list[tuple[int, int]]:
    """(start, end) of the runs of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], hit.astype(np.int8), [0]])))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist()))
