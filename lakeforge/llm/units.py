"""Tokenizing texts word by word, with the results of earlier words at hand.

Tokenizers that split texts by the byte-level pattern treat a space and the word after
it alone: no token spans the place before a single space that precedes a visible
character.  A text may be cut at all these places, and each unit needs tokenizing once.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from itertools import islice

_CUT = re.compile(r"(?= \S)")


_made: dict = {}


def per_worker(key: tuple, make: Callable[[], object]):
    """An encoder made once in each Python worker and used by all of its later tasks."""
    if key not in _made:
        _made.clear()
        _made[key] = make()
    return _made[key]


def _space_run(unit: str) -> bool:
    return unit[:1] == " " and not unit[1:2].strip()


def cut_units(text: str) -> list[str]:
    return _CUT.split(text)


class UnitMemo:
    """Encodes texts through a bounded table of units already encoded.

    ``compute`` turns distinct units into their packed values, many at a time.  A full table
    keeps the half that it met first, which holds the most frequent units.
    """

    def __init__(self, compute: Callable[[list[str]], list[bytes]], limit: int = 1_000_000):
        self.compute = compute
        self.limit = limit
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The values of each text's units, one after another; NULL has none."""
        units = [cut_units(t) if "\0" in t else t.replace(" ", "\0 ").split("\0") for t in (x or "" for x in texts)]
        missing = {u for u in set().union(*units) if u not in self.known}
        runs = {u for u in missing if _space_run(u)}
        if runs:  # several spaces in a row belong together
            units = [u if runs.isdisjoint(u) else cut_units(t or "") for u, t in zip(units, texts, strict=True)]
        if runs or len(self.known) + len(missing) > self.limit:
            if len(self.known) + len(missing) > self.limit:
                self.known = dict(islice(self.known.items(), max(0, min(self.limit // 2, self.limit - len(missing)))))
            missing = {u for u in set().union(*units) if u not in self.known}
        new = list(missing)
        self.known.update(zip(new, self.compute(new), strict=True))
        found = [b"".join(map(self.known.__getitem__, u)) for u in units]
        for unit in new:
            if len(unit) > 64 or _space_run(unit):
                del self.known[unit]
        return found
