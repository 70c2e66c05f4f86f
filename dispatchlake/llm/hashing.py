"""Fingerprints of byte strings, for all places of a text at once.

A text's fingerprint table holds running sums of ``code(byte) * BASE ** place``
modulo 2 to the power of 64.  The fingerprint of any substring then is a
difference of two sums, shifted back to place 0.
"""

from __future__ import annotations

import numpy as np

BASE = np.uint64(0x9E3779B97F4A7C15)
CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_powers = {}


def _power_table(base: int, length: int) -> np.ndarray:
    """``base`` to the powers 0 to ``length - 1``, modulo 2 to the power of 64."""
    known = _powers.get(base)
    if known is None or len(known) < length:
        table = np.full(1 << max(16, (length - 1).bit_length()), base, np.uint64)
        table[0] = 1
        known = _powers[base] = np.multiply.accumulate(table)
    return known[:length]


def mixed(x: np.ndarray) -> np.ndarray:
    """A well spread permutation of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Fingerprints:
    """Fingerprints of the substrings of one byte string."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(CODES[data] * _power_table(int(BASE), len(data)), out=self.sums[1:])
        self.back = _power_table(pow(int(BASE), -1, 1 << 64), len(data) + 1)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.back[starts])

    def of_length(self, length: int) -> np.ndarray:
        """Of every substring of a length, by its start."""
        n = len(self.sums) - length
        return mixed((self.sums[length:] - self.sums[:n]) * self.back[:n]) if n > 0 else self.sums[:0]
