"""Static binary-fuse filters: about 9 bits a key tell whether a key may be in a
fixed set. Members always answer yes, other keys in one of 256 cases."""

from __future__ import annotations

import math

import numpy as np

from dockflow.llm.hashing import mix


class FuseFilter:
    """A filter over distinct unsigned 64-bit keys."""

    def __init__(self, seed: int, segment: int, segments: int, prints: np.ndarray):
        self.seed, self.segment, self.segments, self.prints = seed, segment, segments, prints

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Three cells of each key, in neighbouring segments, and its fingerprint."""
        hashes = mix(keys + np.uint64(self.seed) * np.uint64(0x9E3779B97F4A7C15))
        first = ((hashes >> np.uint64(32)) * np.uint64(self.segments * self.segment)) >> np.uint64(32)
        inside = np.uint64(self.segment - 1)
        cells = np.stack([first,
                          (first + np.uint64(self.segment)) ^ ((hashes >> np.uint64(18)) & inside),
                          (first + np.uint64(2 * self.segment)) ^ (hashes & inside)]).astype(np.int64)
        return cells, ((hashes ^ (hashes >> np.uint64(32))) & np.uint64(0xFF)).astype(np.uint8)

    @classmethod
    def build(cls, keys: np.ndarray) -> "FuseFilter":
        keys = np.unique(keys)
        n = max(len(keys), 2)
        segment = min(1 << int(math.log(n) / math.log(3.33) + 2.25), 1 << 18)
        size = int(n * max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(n)))
        segments = max(1, -(-size // segment) - 2)
        for seed in range(1000):
            found = cls(seed, segment, segments, np.zeros((segments + 2) * segment, np.uint8))
            if found._fill(keys):
                return found
        raise RuntimeError("no seed separates the keys")

    def _fill(self, keys: np.ndarray) -> bool:
        """Take keys off that have a cell to themselves, layer by layer, then set
        those cells in reverse. False if some keys never get one."""
        cells, prints = self._places(keys)
        held = np.bincount(cells.ravel(), minlength=len(self.prints))
        names = np.zeros(len(self.prints), np.int64)  # sums of the keys' numbers
        np.add.at(names, cells.ravel(), np.tile(np.arange(len(keys)), 3))
        layers, left = [], len(keys)
        single = np.flatnonzero(held == 1)
        while len(single):
            members, first = np.unique(names[single], return_index=True)
            layers.append((members, single[first]))
            left -= len(members)
            touched = cells[:, members].ravel()
            np.subtract.at(held, touched, 1)
            np.subtract.at(names, touched, np.tile(members, 3))
            single = np.unique(touched[held[touched] == 1])
        for members, own in reversed(layers):
            self.prints[own] = 0
            values = self.prints[cells[:, members]]
            self.prints[own] = prints[members] ^ values[0] ^ values[1] ^ values[2]
        return left == 0

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        cells, prints = self._places(keys)
        values = self.prints[cells]
        return prints == values[0] ^ values[1] ^ values[2]
