"""Repeated substrings of a byte text, from its Burrows-Wheeler transform.

`repeat_classes` finds which positions start the same string of a given length. It extends strings
to the left, breadth first, over intervals of the transform: step n splits the sorted suffixes
wherever neighbours share exactly n bytes. It stops at the wanted length, so neighbours that were
never split share at least that many bytes.
"""

from __future__ import annotations

import numpy as np


def suffix_order(text: np.ndarray, length: int) -> np.ndarray:
    """Positions of `text` (uint8) sorted by at least their first `length` bytes."""
    n = len(text)
    padded = np.zeros(n + 8, dtype=np.uint64)
    padded[:n] = text
    keys = np.zeros(n, dtype=np.uint64)
    for i in range(8):
        keys = (keys << np.uint64(8)) | padded[i:n + i]
    order = np.argsort(keys)
    ranks = _ranks(order, keys[order])
    width = 8
    while width < length:
        after = np.zeros(n, dtype=np.uint64)
        after[:max(n - width, 0)] = ranks[width:] + np.uint64(1)
        # Only positions that still share their rank need another look.
        sorted_ranks = ranks[order]
        same = np.zeros(n + 1, dtype=bool)
        same[1:-1] = sorted_ranks[1:] == sorted_ranks[:-1]
        slots = np.flatnonzero(same[1:] | same[:-1])
        if not len(slots):
            break
        tied = order[slots]
        keys = (ranks[tied] << np.uint64(32)) | after[tied]
        by_key = np.argsort(keys)
        tied, keys = tied[by_key], keys[by_key]
        order[slots] = tied
        split = np.ones(len(tied), dtype=bool)
        split[1:] = keys[1:] != keys[:-1]
        ranks[tied] = slots[np.maximum.accumulate(np.where(split, np.arange(len(tied)), 0))]
        width *= 2
    return order


def _ranks(order: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """For each position the first place in the order that holds an equal key."""
    split = np.ones(len(order), dtype=bool)
    split[1:] = keys[1:] != keys[:-1]
    ranks = np.empty(len(order), dtype=np.uint64)
    ranks[order] = np.maximum.accumulate(np.where(split, np.arange(len(order)), 0)).astype(np.uint64)
    return ranks


def _neighbours(order: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each place's suffix lies once its preceding byte is put in front, and the places of the
    same preceding byte before and after it."""
    n = len(order)
    by_byte = np.argsort(last, kind="stable").astype(np.int32)
    image = np.empty(n, dtype=np.int32)
    image[by_byte] = np.arange(n, dtype=np.int32)
    first = np.ones(n, dtype=bool)
    first[1:] = last[by_byte[1:]] != last[by_byte[:-1]]
    before = np.empty(n, dtype=np.int32)
    before[by_byte] = np.where(first, -1, np.roll(by_byte, 1))
    after = np.empty(n, dtype=np.int32)
    after[by_byte] = np.where(np.roll(first, -1), n, np.roll(by_byte, -1))
    return image, before, after


def repeat_classes(text: np.ndarray, length: int) -> np.ndarray:
    """Return a class for each position of `text`, a uint8 array in which 0 only separates strings.

    Two positions whose next `length` bytes hold no separator share a class exactly if those bytes
    are equal.
    """
    text = np.append(text, np.uint8(0))
    n = len(text)
    order = suffix_order(text, length)
    image, before, after = _neighbours(order, text[order - 1])
    split = np.zeros(n + 1, dtype=bool)
    split[[0, n]] = True
    starts, stops = np.array([0]), np.array([n])
    for _ in range(length):
        sizes = stops - starts
        owner = np.repeat(np.arange(len(starts)), sizes)
        places = np.arange(len(owner)) + (starts - np.cumsum(sizes) + sizes)[owner]
        first = image[places[before[places] < starts[owner]]]
        last = image[places[after[places] >= stops[owner]]]
        first.sort()
        last.sort()
        fresh = ~split[first]
        starts, stops = first[fresh].astype(np.int64), last[fresh].astype(np.int64) + 1
        split[first] = True
        if not len(starts):
            break
    classes = np.empty(n, dtype=np.int64)
    classes[order] = np.cumsum(split[:n]) - 1
    return classes[:-1]
