"""Names for stretches of a token sequence that do not depend on what surrounds them.

Recompression shortens a sequence in rounds.  One half of a round names runs
of equal tokens.  The other splits the tokens' names into two classes and
names each pair of a first-class token and a second-class one after it.
A name is a hash of its parts, so all tasks of a Spark job give the same
stretch the same name without exchanging a dictionary.

Whether tokens are joined depends on their neighbours, so near the ends of a
repeated passage the names differ from copy to copy.  Each name therefore
carries the range of tokens that decided it; within that range equal text has
equal names.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from claimflow.llm.text import mixed, window_hashes

_PARTS = np.array([0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB], np.uint64)


@dataclass
class Symbols:
    """Names in sequence order; token range ``low`` to ``high`` decided each of them."""

    name: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @staticmethod
    def of_tokens(tokens: np.ndarray) -> Symbols:
        place = np.arange(len(tokens))
        return Symbols(mixed(tokens), place, place + 1)

    def _seen_from(self, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ranges that decided the symbols ``first`` to ``last``; past the ends nothing can see."""
        low = np.concatenate([[self.low[0] - 1], self.low, [self.high[-1]]]) if len(self.low) else self.low
        high = np.concatenate([[self.low[0]], self.high, [self.high[-1] + 1]]) if len(self.low) else self.high
        return low[first + 1], high[last + 1]

    def runs_named(self) -> Symbols:
        """Each run of equal symbols as one."""
        if not len(self.name):
            return self
        starts = np.flatnonzero(np.concatenate([[True], self.name[1:] != self.name[:-1]]))
        ends = np.append(starts[1:], len(self.name))
        length = (ends - starts).astype(np.uint64)
        name = np.where(length == 1, self.name[starts], mixed(self.name[starts] + length * _PARTS[0]))
        return Symbols(name, *self._seen_from(starts - 1, ends))

    def pairs_named(self) -> Symbols:
        """Each first-class symbol and the second-class one after it as one."""
        if not len(self.name):
            return self
        second = (self.name & np.uint64(1)) == 1
        joined = np.append(~second[:-1] & second[1:], False)
        place = np.flatnonzero(~np.concatenate([[False], joined[:-1]]))
        pair = joined[place]
        after = np.minimum(place + 1, len(self.name) - 1)
        name = np.where(pair, mixed(self.name[place] * _PARTS[0] + self.name[after] * _PARTS[1]), self.name[place])
        return Symbols(name, *self._seen_from(place - second[place], place + ~second[place]))

    def with_neighbours(self) -> Symbols:
        """Each symbol named together with the ones before and after it."""
        place = np.arange(1, len(self.name) - 1)
        name = mixed(self.name[:-2] * _PARTS[0] + self.name[1:-1] * _PARTS[1] + self.name[2:] * _PARTS[2]) if len(place) else self.name[:0]
        return Symbols(name, *self._seen_from(place - 1, place + 1)) if len(place) else Symbols(name, place, place)


def window_symbols(tokens: np.ndarray, width: int, rounds: int) -> np.ndarray:
    """For each window of ``width`` tokens, one symbol that any equal window has too.

    It is the least name among those decided within the window alone.  A window
    without one, such as the middle of a long run, is named as a whole.
    """
    symbols = Symbols.of_tokens(tokens)
    for _ in range(rounds):
        symbols = symbols.runs_named().pairs_named()
    symbols = symbols.with_neighbours()
    whole = window_hashes(tokens, width)
    place = np.arange(len(whole))
    first = np.searchsorted(symbols.low, place, "left")
    last = np.searchsorted(symbols.high, place + width, "right")
    names = np.append(symbols.name, np.uint64(2**64 - 1))
    least = np.full(len(whole), np.uint64(2**64 - 1))
    for step in range(int((last - first).max(initial=0))):
        inside = first + step < last
        least = np.where(inside, np.minimum(least, names[np.where(inside, first + step, -1)]), least)
    return np.where(last > first, least, whole)
