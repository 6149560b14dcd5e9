"""64-bit hashes of many byte runs at once."""

from __future__ import annotations

import numpy as np

MIX1, MIX2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)  # splitmix64's multipliers
BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * MIX1
    x = (x ^ (x >> np.uint64(27))) * MIX2
    return x ^ (x >> np.uint64(31))


class RunHasher:
    """Hashes runs of one buffer: a running polynomial sum over the buffer gives each
    run's sum as a difference, and the run's place is divided out."""

    def __init__(self):
        self.powers = self.inverses = np.ones(1, np.uint64)

    def hash(self, data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """The hash of ``data[start:stop]`` for every run; data are bytes."""
        if len(self.powers) < len(data) + 1:
            self.powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(len(data) + 1, BASE)]))
            self.inverses = np.cumprod(np.concatenate([[np.uint64(1)], np.full(len(data) + 1, BASE_INVERSE)]))
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self.powers[:len(data)], out=sums[1:])
        return mix((sums[stops] - sums[starts]) * self.inverses[starts])
