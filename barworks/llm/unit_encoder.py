"""Token ids of whole texts, put together from those of their units.

Most tokenizers never join tokens over certain places, such as a space after a
letter.  Texts are cut there, and each new unit is encoded once.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

import numpy as np

CACHE_BYTES = 48 << 20
UNIT_OVERHEAD = 250


class UnitEncoder:
    """``pattern`` finds the units, ``encode_units`` gives each one's ids as
    little-endian 32-bit integers.  Known units are kept until they take about
    ``CACHE_BYTES``."""

    def __init__(self, pattern: re.Pattern, encode_units: Callable[[list[str]], Iterable[bytes]]) -> None:
        self.pattern, self.encode_units = pattern, encode_units
        self.known: dict[str, bytes] = {}
        self.held = 0

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text starts (with the end as last entry)."""
        units = [self.pattern.findall(text) for text in texts]
        every = set().union(*units)
        new = every.difference(self.known)
        if self.held > CACHE_BYTES:
            self.known, self.held, new = {}, 0, every
        new = list(new)
        self.known.update(zip(new, self.encode_units(new)))
        self.held += sum(map(len, new)) + UNIT_OVERHEAD * len(new)
        parts = [b"".join(map(self.known.__getitem__, found)) for found in units]
        return np.frombuffer(b"".join(parts), "<i4"), np.cumsum([0, *map(len, parts)]) // 4
