"""Edit distance within a small bound, by bit-parallel columns of a diagonal band."""

from __future__ import annotations

_WIDTH = 64
_FULL = (1 << _WIDTH) - 1


def _trimmed(a: str, b: str) -> tuple[str, str]:
    """Both strings without their common beginning and end, found by halving."""
    for back in (False, True):
        low, high = 0, min(len(a), len(b))
        while low < high:
            middle = (low + high + 1) // 2
            same = a[-middle:] == b[-middle:] if back else a[:middle] == b[:middle]
            low, high = (middle, high) if same else (low, middle - 1)
        if low:
            a, b = (a[:-low], b[:-low]) if back else (a[low:], b[low:])
    return a, b


def _table(a: str, b: str) -> int:
    """The distance by the usual table, for strings of a few characters."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        left, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            left, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, left + (x != y))
    return row[-1]


def within(a: str, b: str, bound: int) -> bool:
    """Whether ``a`` becomes ``b`` in at most ``bound`` insertions, deletions and replacements.

    Only a band of cells around the diagonal can hold distances up to the bound.  Its vertical
    differences are kept as bits of one word that slides down the diagonal, one column a step.
    """
    if abs(len(a) - len(b)) > bound:
        return False
    a, b = _trimmed(a, b)
    if len(a) < len(b):
        a, b = b, a
    if not b or len(a) <= 2 * bound + 1:
        return _table(a, b) <= bound
    places: dict[str, int] = {}
    for k, c in enumerate(a):
        places[c] = places.get(c, 0) | 1 << k
    up, down = (_FULL << (_WIDTH - bound - 1)) & _FULL, 0
    distance, at = bound, bound + 1 - _WIDTH
    edge = 1 << (_WIDTH - 2)
    most = 2 * bound + len(b) - len(a)
    for j, c in enumerate(b):
        match = places.get(c, 0)
        match = (match >> at if at >= 0 else match << -at) & _FULL
        flat = ((((match & up) + up) ^ up) | match | down) & _FULL
        rise, fall = (down | ~(flat | up)) & _FULL, flat & up
        if j < len(a) - bound:
            distance += not flat >> (_WIDTH - 1)
        else:
            distance += bool(rise & edge) - bool(fall & edge)
            edge >>= 1
        if distance > most:
            return False
        up, down = (fall | ~((flat >> 1) | rise)) & _FULL, (flat >> 1) & rise
        at += 1
    return distance <= bound
