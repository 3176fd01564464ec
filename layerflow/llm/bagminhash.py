"""BagMinHash signatures: minwise hashing for the weighted Jaccard similarity of multisets.

Every distinct element owns Poisson processes over a hierarchy of discretised
weight ranges, [0, 1), [1, 2), [2, 4), [4, 8) and so on. A point of a process has
an arrival time, a signature position and a weight level; an element of weight w
uses the points whose level lies below w. A signature position keeps the earliest
arrival over all elements, so two multisets agree on a position with a
probability equal to their weighted Jaccard similarity. Points come in order of
arrival, so an element stops as soon as its next point is later than everything
the signature still could take: a long text costs about one point per element.
"""

from __future__ import annotations

import numpy as np

from layerflow.llm.words import mix, next_state, uniform

_DOC_SALT = np.uint64(0xA24BAED4963EE407)


def element_weights(elements: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct elements of each text with their number of occurrences.

    ``doc`` holds text numbers below 65,536; elements keep the upper 48 bits of their hash.
    """
    keys = np.sort((doc.astype(np.uint64) << np.uint64(48)) | (elements >> np.uint64(16)))
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, dtype=np.int64)
    counts = np.diff(np.concatenate([first, [len(keys)]]))
    keys = keys[first]
    return keys & np.uint64(0xFFFFFFFFFFFF), (keys >> np.uint64(48)).astype(np.int64), counts


def signatures(elements: np.ndarray, doc: np.ndarray, weights: np.ndarray, count: int, size: int) -> np.ndarray:
    """Arrival times, one row of ``size`` positions for each of ``count`` texts.

    A text without elements keeps infinite times.
    """
    times = np.full(count * size, np.inf)
    low = np.zeros(len(elements))
    high = np.ones(len(elements))
    rank = np.zeros(len(elements), dtype=np.uint64)
    heavy = np.flatnonzero(weights > 1)
    parts = [(elements, doc, weights, low, high, rank)]
    level, bottom = 1, 1
    while len(heavy):
        parts.append(
            (
                elements[heavy],
                doc[heavy],
                weights[heavy],
                np.full(len(heavy), float(bottom)),
                np.full(len(heavy), float(2 * bottom)),
                np.full(len(heavy), level, dtype=np.uint64),
            )
        )
        level, bottom = level + 1, 2 * bottom
        heavy = heavy[weights[heavy] > bottom]
    elements, doc, weights, low, high, rank = (np.concatenate(x) for x in zip(*parts, strict=True))
    state = mix(elements * np.uint64(0x9E3779B97F4A7C15) + (rank + np.uint64(1)) * _DOC_SALT)
    width = high - low
    row = doc * size
    arrival = np.zeros(len(elements))
    turn = 0
    while len(state):
        state = next_state(state)
        bits = mix(state)
        arrival = arrival - np.log(uniform(bits)) / (size * width)
        turn += 1
        if turn <= 8 or turn % 8 == 0:  # points past the latest time change nothing, so a late look is safe
            latest = times.reshape(count, size).max(axis=1)
            alive = arrival < latest[row // size]
            if not alive.all():
                state, bits, arrival, width, low, weights, row = (
                    x[alive] for x in (state, bits, arrival, width, low, weights, row)
                )
        choice = mix(bits ^ _DOC_SALT)
        position = row + ((choice >> np.uint64(40)) * np.uint64(size) >> np.uint64(24)).astype(np.int64)
        reached = low + width * ((choice & np.uint64(0xFFFFFFFF)).astype(np.float64) / 4294967296.0) < weights
        if reached.all():
            np.minimum.at(times, position, arrival)
        else:
            np.minimum.at(times, position[reached], arrival[reached])
    return times.reshape(count, size)

