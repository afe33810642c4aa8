"""Content-defined phrases of a text, the parse that repeated passages are found by.

A rolling hash is taken of every GRAM bytes. In each window of PASSAGE bytes the
gram with the smallest hash, the rightmost on ties, is the trigger. Neighbouring
windows with the same trigger make up a phrase. Whatever surrounds it, an equal
window has an equal trigger at the same place, so windows need to be compared
only between phrases whose triggers are equal.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

PASSAGE = 50
GRAM = 16
STEP = 1 << 18

PLACES = np.uint64((1 << 20) - 1)
FACTOR = 0x9E3779B97F4A7C15
BYTE_VALUES = (np.arange(1, 257, dtype=np.uint64) * np.uint64(0xBF58476D1CE4E5B9)) ^ np.uint64(0x94D049BB133111EB)


class Phrases(NamedTuple):
    """First window, number of windows, place of the trigger from there, and hashes of trigger and bytes of each phrase."""

    first: np.ndarray
    windows: np.ndarray
    offset: np.ndarray
    trigger: np.ndarray
    key: np.ndarray


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(FACTOR)
    return hashes ^ (hashes >> np.uint64(29))


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """Rolling hash of the GRAM bytes from each place on, built up from shorter ones."""
    by_length, length = {1: BYTE_VALUES[data]}, 1
    while 2 * length <= GRAM:
        half = by_length[length]
        by_length[2 * length] = half[:-length] * np.uint64(pow(FACTOR, length, 1 << 64)) + half[length:]
        length *= 2
    hashes, covered = by_length[length], length
    for part in sorted(by_length, reverse=True):
        if covered + part <= GRAM:
            tail = by_length[part][covered:]
            hashes = hashes[:len(tail)] * np.uint64(pow(FACTOR, part, 1 << 64)) + tail[:len(hashes)]
            covered += part
    return _mixed(hashes)


def hash_at(data: np.ndarray, places: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` bytes from each of the places on; for GRAM bytes the same as the rolling one."""
    hashes = np.zeros(len(places), np.uint64)
    for at in range(length):
        hashes = hashes * np.uint64(FACTOR) + BYTE_VALUES[data[places + at]]
    return _mixed(hashes)


def _window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    reach = 1
    while 2 * reach <= width:
        values, reach = np.minimum(values[:-reach], values[reach:]), 2 * reach
    return np.minimum(values[:len(values) - (width - reach)], values[width - reach:]) if reach < width else values


# Powers of the factor and of its inverse, which turn a running sum into the hash of any stretch of bytes.
POWERS = np.cumprod(np.full(STEP + PASSAGE, FACTOR, np.uint64))
INVERSES = np.cumprod(np.full(STEP + PASSAGE, pow(FACTOR, -1, 1 << 64), np.uint64))


def parse(data: np.ndarray, ends: np.ndarray) -> Phrases:
    """Phrases of texts that lie one after the other in ``data`` and end at ``ends``. None crosses from text to text."""
    starts = np.concatenate([[0], ends[:-1]])
    found = []
    for at in range(0, len(data) - PASSAGE + 1, STEP):
        part = data[at:at + STEP + PASSAGE - 1]
        hashes = gram_hashes(part)
        ranked = (hashes & ~PLACES) | (PLACES - np.arange(len(hashes), dtype=np.uint64))
        place = (PLACES - (_window_minimum(ranked, PASSAGE - GRAM + 1) & PLACES)).astype(np.int64)
        # Windows that reach into the next text are set apart with a place that no trigger has.
        low, high = np.searchsorted(ends, [at, at + len(part)], side="right")
        for end, start in zip(ends[low:high + 1], starts[low:high + 1]):
            place[max(start, end - PASSAGE + 1, at) - at:max(0, end - at)] = -1
        breaks = np.flatnonzero(np.diff(place)) + 1
        first, last = np.concatenate([[0], breaks]), np.concatenate([breaks, [len(place)]]) - 1
        inside = place[first] >= 0
        first, last = first[inside], last[inside]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_VALUES[part] * POWERS[:len(part)])])
        windows = last - first + 1
        key = (sums[last + PASSAGE] - sums[first]) * INVERSES[first] * np.uint64(FACTOR) + windows.astype(np.uint64)
        found.append((first + at, windows, place[first] - first, hashes[place[first]], key ^ (key >> np.uint64(32))))
    if not found:
        return Phrases(*(np.empty(0, np.int64),) * 3, *(np.empty(0, np.uint64),) * 2)
    return Phrases(*map(np.concatenate, zip(*found)))
