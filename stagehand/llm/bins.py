"""Bin completion: fill bins of one capacity with as few bins as possible.

Items are given as a histogram of whole sizes, so the work depends on the capacity and
not on how many items there are. Each step takes the largest item left, lists the
undominated fillings of the room beside it, and applies one to as many bins at once as
the histogram allows. A best-fit solution is the first incumbent; a branch ends when its
waste can no longer lead to fewer bins than the incumbent has.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import product

import numpy as np

#: A filling of one bin, largest size first, and the number of bins filled so.
Filling = tuple[tuple[int, ...], int]


def times(left: np.ndarray, sizes: tuple[int, ...]) -> int:
    """How many bins the items left can fill with ``sizes``."""
    return min(int(left[s]) // n for s, n in Counter(sizes).items())


def take(left: np.ndarray, sizes: tuple[int, ...], n: int) -> np.ndarray:
    left = left.copy()
    for s in sizes:
        left[s] -= n
    return left


def dominates(one: tuple[int, ...], other: tuple[int, ...]) -> bool:
    """Whether the items of ``other`` fit, in groups, into the places of the items of ``one``.

    With many items only the first place with room is tried for each, so a yes is always right.
    """
    if len(one) ** len(other) > 27:
        room = list(one)
        for size in other:
            place = next((i for i, r in enumerate(room) if r >= size), None)
            if place is None:
                return False
            room[place] -= size
        return True
    for places in product(range(len(one)), repeat=len(other)):
        room = list(one)
        for size, place in zip(other, places):
            room[place] -= size
        if min(room) >= 0:
            return True
    return False


def reachable(rest: np.ndarray, room: int) -> tuple[int, list[tuple[int, int]]]:
    """The sums up to ``room`` that items of ``rest`` make, as bits, and per size those of larger items alone."""
    sums, steps = 1, []
    for size in (np.flatnonzero(rest[1:room + 1])[::-1] + 1).tolist():
        steps.append((size, sums))
        left, n = min(int(rest[size]), room // size), 1
        while left:
            n = min(n, left)
            sums |= sums << n * size
            left, n = left - n, 2 * n
        sums &= (1 << room + 1) - 1
    return sums, steps


def items_of_sum(steps: list[tuple[int, int]], total: int) -> tuple[int, ...]:
    """Items that make ``total``, with as few small ones as possible."""
    items = []
    for size, larger in reversed(steps):
        while not larger >> total & 1:
            items.append(size)
            total -= size
    return tuple(reversed(items))


def fillings(left: np.ndarray, largest: int, capacity: int, width: int) -> Iterator[tuple[int, ...]]:
    """Up to ``width`` undominated fillings of a bin that holds ``largest``, least waste first."""
    rest = take(left, (largest,), 1)
    room = capacity - largest
    sizes = np.flatnonzero(rest[:room + 1])
    sums, steps = reachable(rest, room)
    found: list[tuple[int, ...]] = []
    combined = 0
    for total in range(room, 0, -1):
        if rest[total]:
            found.append((total,))
            break  # it dominates every filling that is not fuller
        if not sums >> total & 1:
            continue
        small = sizes[sizes <= total // 2]
        pairs = [(total - int(b), int(b)) for b in small[rest[total - small] > 0]
                 if total != 2 * b or rest[b] > 1]
        triples = []
        if not pairs and total <= 3 * sizes[-1]:
            for c in sizes[sizes <= total // 3][:32]:
                b = sizes[(sizes >= c) & (sizes <= (total - c) // 2)]
                b = b[rest[total - c - b] > 0][:1]
                triples += [(total - int(c) - int(x), int(x), int(c)) for x in b]
        more = [] if pairs or triples else [items_of_sum(steps, total)]
        new = [f for f in pairs + triples + more if times(rest, f) and not any(dominates(g, f) for g in found)]
        found += new[:width - len(found)]
        combined += len(more)  # less full ones of many items are nearly always dominated
        if len(found) >= width or combined >= 2 * width:
            break
    yield from ((largest, *f) for f in found or [()])


def best_fit(left: np.ndarray, capacity: int) -> list[Filling]:
    """Fill bins one kind at a time, always with the largest item that still fits."""
    plan = []
    while left.any():
        filling, rest, room = [], left.copy(), capacity
        while len(fitting := np.flatnonzero(rest[:room + 1])):
            filling.append(int(fitting[-1]))
            rest[fitting[-1]] -= 1
            room -= filling[-1]
        n = times(left, tuple(filling))
        plan.append((tuple(filling), n))
        left = take(left, tuple(filling), n)
    return plan


def least_bins(counts: np.ndarray, capacity: int) -> int:
    """A number of bins that no packing can beat.

    For each ``small``, items above half a bin need bins of their own, those above
    ``capacity - small`` leave no room for items of ``small`` or more, and what the other
    items from ``small`` up do not find room for needs further bins.
    """
    sizes = np.arange(capacity + 1)
    number, volume = np.r_[0, np.cumsum(counts)], np.r_[0, np.cumsum(counts * sizes)]
    half, most = capacity // 2, 0
    for small in range(half + 1):
        wide = int(number[-1] - number[half + 1])
        room = int((number[capacity - small + 1] - number[half + 1]) * capacity
                   - (volume[capacity - small + 1] - volume[half + 1]))
        most = max(most, wide - (min(0, room - int(volume[half + 1] - volume[small])) // capacity))
    return most


def pack_sizes(counts: np.ndarray, capacity: int, width: int = 4, effort: int = 1_000) -> list[Filling]:
    """Fillings that use up ``counts`` (items of size 0, 1, ... ``capacity``) in few bins.

    ``effort`` bounds the search nodes; the best solution found by then is returned, and
    it always places every item.
    """
    sizes = np.arange(capacity + 1)
    total = int(counts @ sizes)
    fewest = least_bins(counts, capacity)
    best = best_fit(counts, capacity)
    bins = sum(n for _, n in best)
    stack = [(counts, 0, 0, ())]  # items left, bins used, waste so far, linked fillings
    while stack and bins > fewest and effort > 0:
        left, used, waste, path = stack.pop()
        effort -= 1
        if waste > (bins - 1) * capacity - total:
            continue
        if not left.any():
            bins, best = used, []
            while path:
                path, step = path
                best.append(step)
            continue
        largest = int(np.flatnonzero(left)[-1])
        branches = []
        for filling in fillings(left, largest, capacity, width):
            most = times(left, filling)
            for n in (most, 1) if most > 1 else (1,):
                branches.append((take(left, filling, n), used + n, waste + n * (capacity - sum(filling)),
                                 (path, (filling, n))))
        stack.extend(reversed(branches))
    return best
