"""Packing lengths into as few bins of one capacity as possible, by completing one bin at a time.

The input is how many items there are of each length, never the items, so the work depends on the
capacity and not on the number of items.  A search node completes the bin of the largest length
left with each of its undominated fillings, fullest first.  Best-fit packings, of everything at
first and of what is left on the way down, are the incumbents; a node is given up when the waste it
cannot avoid leaves no better result.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter

import numpy as np

NODES = 2000    # search nodes before the best packing so far is taken
DESCENT = 50    # nodes between two packings of the rest by best fit
FILLINGS = 12   # fillings tried per node
Pattern = tuple[tuple[int, int], ...]  # (length, copies) in the order of the bin
Bins = list[tuple[int, Pattern]]       # how many bins have a pattern


def fewest(counts: dict[int, int], capacity: int) -> int:
    """A number of bins that no packing can go below: small items may at best fill what is free
    beside the large ones, for every border between small and large."""
    items = np.zeros(capacity + 1, np.int64)
    items[list(counts)] = list(counts.values())
    number, total = np.append(0, np.cumsum(items)), np.append(0, np.cumsum(items * np.arange(capacity + 1)))
    half = capacity // 2
    border = np.arange(0, half + 1)
    large = number[-1] - number[capacity - border + 1]             # longer than capacity - border
    medium = number[capacity - border + 1] - number[half + 1]      # longer than half, at most capacity - border
    free = medium * capacity - (total[capacity - border + 1] - total[half + 1])
    small = total[half + 1] - total[border]
    return int((large + medium + np.maximum(0, -(-(small - free) // capacity))).max())


def best_fit(counts: dict[int, int], capacity: int) -> Bins:
    """Longest lengths first, each item into the fullest bin that has room for it."""
    rooms: list[int] = []
    bins: dict[int, list[tuple[int, Pattern]]] = {}

    def keep(room: int, times: int, pattern: Pattern) -> None:
        if times:
            if not bins.get(room):
                bins[room] = []
                insort(rooms, room)
            bins[room].append((times, pattern))

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            place = bisect_left(rooms, length)
            room = rooms[place] if place < len(rooms) else capacity
            copies = room // length
            if place < len(rooms):
                times, pattern = bins[room].pop()
                if not bins[room]:
                    rooms.pop(place)
            else:
                times, pattern = -(-left // copies), ()
            full = min(times, left // copies)
            left -= full * copies
            keep(room - copies * length, full, (*pattern, (length, copies)))
            if full < times:
                rest = min(left, copies - 1)
                keep(room - rest * length, int(rest > 0), (*pattern, (length, rest)))
                keep(room, times - full - (rest > 0), pattern)
                left -= rest
    return [group for groups in bins.values() for group in groups]


def _dominated(filling: tuple[int, ...], slack: int, lengths: list[int], counts: dict[int, int]) -> bool:
    """Whether a longer item still unused could stand for none, one or two of the filling's."""
    used = Counter(filling)
    parts = {0, *filling} | {a + b for k, a in enumerate(filling) for b in filling[k + 1:]}
    return any(counts[x] > used[x] for part in parts
               for x in lengths[bisect_right(lengths, part):bisect_right(lengths, part + slack)])


def fillings(room: int, counts: dict[int, int], most: int = FILLINGS) -> list[tuple[int, ...]]:
    """Undominated sets of the items that fit into ``room``, fullest first; at most ``most``."""
    lengths = sorted(x for x, n in counts.items() if n and x <= room)
    found: dict[tuple[int, ...], int] = {}
    steps = 0

    def extend(chosen: tuple[int, ...], slack: int, top: int) -> None:
        nonlocal steps
        steps += 1
        last = bisect_right(lengths, min(slack, top)) - 1
        if last < 0 or not slack:
            if not _dominated(chosen, slack, lengths, counts):
                found[chosen] = slack
            return
        grown = False
        for k in range(last, -1, -1):
            x = lengths[k]
            if counts[x] > chosen.count(x):
                grown = True
                extend((*chosen, x), slack - x, x)
                if len(found) >= most or steps > 40 * most or 0 in found.values() and len(chosen) == 0:
                    return
        if not grown and not _dominated(chosen, slack, lengths, counts):
            found[chosen] = slack

    extend((), room, room)
    return sorted(found, key=lambda x: (found[x], len(x)))


def complete(counts: dict[int, int], capacity: int, nodes: int = NODES) -> Bins:
    """The packing with the fewest bins that the search finds within ``nodes`` nodes.

    Lengths lie between 1 and ``capacity``.  The result is the fewest possible whenever it equals
    ``fewest`` or the search ends before its last node.
    """
    best = best_fit({x: n for x, n in counts.items() if n}, capacity)
    size, least = sum(times for times, _ in best), fewest(counts, capacity)
    numbers = np.zeros(capacity + 1, np.int64)
    numbers[list(counts)] = list(counts.values())
    # A state shares the counts of the state it came from until its turn, and links to the bins closed so far.
    waiting: list[tuple[np.ndarray, tuple | None, int]] = [(numbers, None, 0)]
    node = 0
    while waiting and node < nodes and size > least:
        numbers, closed, used = waiting.pop()
        if closed:
            numbers = numbers.copy()
            for x, n in closed[1][1]:
                numbers[x] -= closed[1][0] * n
        left = {int(x): int(numbers[x]) for x in np.flatnonzero(numbers)}
        if used + fewest(left, capacity) >= size:
            continue
        node += 1
        if not left or node % DESCENT == 0:
            rest = best_fit(left, capacity)
            total = used + sum(times for times, _ in rest)
            if total < size:
                best, size = _unlinked(closed) + rest, total
            if not left:
                continue
        longest = max(left)
        others = {**left, longest: left[longest] - 1}
        for filling in reversed(fillings(capacity - longest, others)):
            pattern = Counter((longest, *filling))
            most = min(left[x] // n for x, n in pattern.items())
            for times in sorted({1, most}):
                waiting.append((numbers, (closed, (times, tuple(pattern.items()))), used + times))
    return best


def _unlinked(closed: tuple | None) -> Bins:
    bins = []
    while closed:
        closed, group = closed
        bins.append(group)
    return bins
