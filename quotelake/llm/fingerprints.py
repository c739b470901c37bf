"""64-bit fingerprints of byte strings, computed for whole batches of text at once.

A prefix sum over the bytes gives the fingerprint of any substring in constant
time, so thousands of overlapping substrings cost one pass over the text.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.RandomState(7).randint(1, 2**63 - 1, 256, dtype=np.int64).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def _power(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept for the next call."""
    if len(_powers[base]) < n:
        steps = np.full(max(n, 1 << 16), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class Fingerprints:
    """Fingerprints of the substrings of one byte buffer."""

    def __init__(self, data: bytes | np.ndarray):
        self.data = np.frombuffer(data, np.uint8) if isinstance(data, bytes) else data
        n = len(self.data)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_BYTE_CODES[self.data] * _power(_BASE, n), out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Fingerprint of data[start:end] for each pair; the length takes part."""
        inverse = _power(_INVERSE, len(self.data) + 1)
        return mix((self.sums[end] - self.sums[start]) * inverse[start] + (end - start).astype(np.uint64))

    def windows(self, size: int) -> np.ndarray:
        """Fingerprints of all substrings of one size, by start."""
        count = max(0, len(self.data) - size + 1)
        inverse = _power(_INVERSE, len(self.data) + 1)[:count]
        return mix((self.sums[size : size + count] - self.sums[:count]) * inverse + np.uint64(size))
