"""Words of a UTF-8 text as byte spans with 64-bit hashes, computed with numpy.

Word separators are ASCII characters, so spans found on bytes are the spans
found on characters.  A word's hash is a polynomial over its bytes; capital
ASCII letters count as their small forms.  Everything wraps modulo 2**64.
"""

from __future__ import annotations

import numpy as np

U64 = np.uint64


def mixed(x: np.ndarray) -> np.ndarray:
    """Finaliser that spreads every input bit over all 64 output bits."""
    x = x ^ (x >> U64(30))
    x = x * U64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> U64(27))
    x = x * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=U64)
    out[0] = 1
    return np.multiply.accumulate(out)


class Words:
    """Splits texts at a given set of separator bytes.

    ``separators`` holds the ASCII codes that never belong to a word.
    """

    BASE = 0x9E3779B97F4A7C15
    INVERSE = pow(BASE, -1, 2**64)

    def __init__(self, separators):
        self.is_word = np.ones(256, dtype=bool)
        self.is_word[list(separators)] = False
        self.codes = mixed(np.arange(1, 257, dtype=U64) * U64(self.BASE))
        self.codes[65:91] = self.codes[97:123]
        self.up = _powers(self.BASE, 4096)
        self.down = _powers(self.INVERSE, 4096)

    def spans(self, data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(bytes as an array, starts, ends) of the words of ``data``."""
        raw = np.frombuffer(data, dtype=np.uint8)
        inside = np.zeros(len(raw) + 2, dtype=np.int8)
        inside[1:-1] = self.is_word[raw]
        edges = np.flatnonzero(np.diff(inside))
        return raw, edges[::2], edges[1::2]

    def hashes(self, data: bytes) -> np.ndarray:
        """One 64-bit hash per word, in text order."""
        raw, starts, ends = self.spans(data)
        if not len(starts):
            return np.empty(0, dtype=U64)
        if len(raw) > len(self.up):
            self.up = _powers(self.BASE, 2 * len(raw))
            self.down = _powers(self.INVERSE, 2 * len(raw))
        sums = np.zeros(len(raw) + 1, dtype=U64)
        np.cumsum(self.codes[raw] * self.up[: len(raw)], out=sums[1:])
        return mixed((sums[ends] - sums[starts]) * self.down[starts] + (ends - starts).astype(U64))


WHITE_SPACE = (0x20, *range(0x09, 0x0E))
NOT_ALPHANUMERIC = (*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80))


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash per run of ``width`` consecutive words; a shorter, non-empty
    text has one window holding all its words."""
    if not len(hashes):
        return hashes
    width = min(width, len(hashes))
    count = len(hashes) - width + 1
    out = np.full(count, width, dtype=U64)
    for i in range(width):
        out = out * U64(0xD6E8FEB86659FD93) + hashes[i : i + count]
    return mixed(out)
