"""A wavelet matrix: how often each class occurs before any place of a long sequence.

The classes are numbers of a few bits. Each level keeps one bit of every element,
with those that have a 0 in it moved to the front for the next level. A count
then takes one look at each level, and all places asked for are answered together.
"""

from __future__ import annotations

import numpy as np

WORD = 64


class ClassRanks:
    """Ranks of classes below ``1 << bits``; about an eighth of a byte for each element and bit, and as much for sums."""

    def __init__(self, classes: np.ndarray, bits: int):
        self.bits, self.levels = bits, []
        for bit in reversed(range(bits)):
            ones = (classes >> bit & 1).astype(bool)
            packed = np.zeros(len(ones) // WORD * 8 + 8, np.uint8)
            packed[:(len(ones) + 7) // 8] = np.packbits(ones, bitorder="little")
            words = packed.view("<u8")
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])
            self.levels.append((words, before, len(ones) - int(before[-1])))
            classes = np.concatenate([classes[~ones], classes[ones]])

    def rank(self, wanted: int, places: np.ndarray) -> np.ndarray:
        """Number of elements of the class before each place."""
        first, at = np.zeros(len(places), np.int64), places
        for level, (words, before, zeros) in enumerate(self.levels):
            ends = []
            for place in (first, at):
                mask = (np.uint64(1) << (place % WORD).astype(np.uint64)) - np.uint64(1)
                ones = before[place // WORD] + np.bitwise_count(words[place // WORD] & mask)
                ends.append(zeros + ones if wanted >> (self.bits - 1 - level) & 1 else place - ones)
            first, at = ends
        return at - first

    def count(self, wanted: tuple[int, ...], places: np.ndarray) -> np.ndarray:
        """Number of elements of any of the classes before each place."""
        return sum(self.rank(one, places) for one in wanted)

    def locate(self, wanted: tuple[int, ...], count: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The first place between ``low`` and ``high`` with ``count`` elements of the classes before it, by bisection; else ``high``."""
        low, high = low.copy(), high.copy()
        while (low < high).any():
            middle = (low + high) // 2
            enough = self.count(wanted, middle) >= count
            low, high = np.where(enough, low, np.minimum(middle + 1, high)), np.where(enough, middle, high)
        return high
