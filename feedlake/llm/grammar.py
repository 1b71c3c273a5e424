"""Small weighted transducers over the words of a clause, composed into one.

A clause is read as a string of symbols, one per word that means something here.  Each transducer
follows one aspect (who is meant, negation, reported speech) and multiplies the weight of an
insult or threat by what it has read so far.  Composing them gives one machine whose states are
tuples of theirs.
"""

from __future__ import annotations

from dataclasses import dataclass, field

TARGET, NEGATION, REPORT, THREAT, END = "t", "n", "r", "h", "."
INSULTS = "123456789"  # by strength
HITS = frozenset(INSULTS + THREAT)


@dataclass(frozen=True)
class Transducer:
    """``arcs`` maps (state, symbol) to (next state, factor); a missing arc stays, with factor 1."""
    arcs: dict[tuple[object, str], tuple[object, float]] = field(default_factory=dict)
    start: object = 0

    def step(self, state: object, symbol: str) -> tuple[object, float]:
        return self.arcs.get((state, symbol), (state, 1.0))

    def __mul__(self, other: Transducer) -> Transducer:
        """Both at once: states are pairs, factors multiply."""
        symbols = {s for _, s in self.arcs} | {s for _, s in other.arcs}
        start = (self.start, other.start)
        arcs, waiting, seen = {}, [start], {start}
        while waiting:
            state = waiting.pop()
            for symbol in symbols:
                (a, x), (b, y) = self.step(state[0], symbol), other.step(state[1], symbol)
                arcs[state, symbol] = ((a, b), x * y)
                if (a, b) not in seen:
                    seen.add((a, b))
                    waiting.append((a, b))
        return Transducer(arcs, start)


def _on_hits(state: int, then: int, factor: float, symbols: str = INSULTS + THREAT) -> dict:
    return {(state, symbol): (then, factor) for symbol in symbols}


# An insult weighs more with someone it is aimed at.  A threat needs one, who may also follow it:
# its weight is held until the clause ends.
AIMED = Transducer({(0, TARGET): (1, 1.0), (0, THREAT): (0, 1.25), **_on_hits(1, 1, 1.25)})
# "not stupid" counts little; the negation is used up by what follows it.
NEGATED = Transducer({(0, NEGATION): (1, 1.0), **_on_hits(1, 0, 0.4)})
# What somebody else is said to have said counts less, to the end of the clause.
REPORTED = Transducer({(0, REPORT): (1, 1.0), **_on_hits(1, 1, 0.6)})
CLAUSE = AIMED * NEGATED * REPORTED


def clause_weight(symbols: str) -> float:
    """The summed weight of a clause's insults and threats, in tenths of the strongest insult."""
    state, total, held = CLAUSE.start, 0.0, 0.0
    for symbol in symbols:
        state, factor = CLAUSE.step(state, symbol)
        if symbol == THREAT:
            held += factor * 6
        elif symbol in INSULTS:
            total += factor * int(symbol)
    return (total + held if TARGET in symbols else total) / 10
