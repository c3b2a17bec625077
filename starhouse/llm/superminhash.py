"""SuperMinHash signatures of sets of 64-bit hashes, for many sets at once.

Each element ranks the slots of the signature by a permutation of its own and offers
slot number j of that order the value j plus a fraction; a slot keeps the smallest
offer. One element thus never competes with itself, which makes the estimate of the
similarity less noisy than independent hash functions do. As offers only grow with j,
a set is done once its largest slot value is below the next j.
"""

from __future__ import annotations

import numpy as np

from starhouse.llm.words import mix

#: Bits of the fraction; the rank stands above them, so that a value is one integer.
FRACTION = 48


def signatures(elements: np.ndarray, bounds: np.ndarray, slots: int) -> np.ndarray:
    """One row of `slots` values for each set `elements[bounds[i]:bounds[i + 1]]`.

    `slots` is a power of two. Each element's order of the slots starts at a random
    slot and goes on with a random odd stride, which visits every slot once. Empty
    sets keep the largest value in every slot.
    """
    sets = len(bounds) - 1
    out = np.full(sets * slots, np.iinfo(np.uint64).max, dtype=np.uint64)
    row = np.repeat(np.arange(sets), np.diff(bounds))
    start, stride = elements.copy(), mix(elements + np.uint64(1)) | np.uint64(1)
    low, last = np.uint64(64 - FRACTION), np.uint64(slots - 1)
    for j in range(slots):
        offer = (mix(elements ^ mix(np.full(1, j + 7, dtype=np.uint64))) >> low) + (np.uint64(j) << np.uint64(FRACTION))
        np.minimum.at(out, row * slots + ((start + stride * np.uint64(j)) & last).astype(np.int64), offer)
        open_sets = out.reshape(sets, slots).max(axis=1) >= np.uint64(j + 1) << np.uint64(FRACTION)
        going = open_sets[row]
        if not going.any():
            break
        if not going.all():
            elements, row, start, stride = elements[going], row[going], start[going], stride[going]
    return out.reshape(sets, slots)
