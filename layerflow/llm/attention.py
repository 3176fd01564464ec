"""A small causal self-attention model over subword ids, in numpy.

Every position attends to the positions before it in its text, within a window. Its
query and their keys are learnt vectors, one per frequent subword, with a learnt bias
for each distance. What a position offers as its value is a learnt distribution of the
subword to come, one for the last subword and another for earlier ones, so the attended
mixture is the distribution of the next subword.

Learning goes over texts in parts: ``learn`` turns a part into sums, and ``updated`` makes
the next model of the sums over all parts.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

CLASSES = 1024
STEP = 8
WINDOW = 16
WIDTH = 16
#: Subwords with a query and a key of their own, the last one shared by all others.
ATTENDING = 256
END_ID = 0
#: Windows worked on at once: their arrays stay in a processor's cache.
CHUNK = 512

_TABLE = CLASSES * CLASSES
_QUERY = np.arange(STEP)[:, None] + WINDOW - STEP
_KEY = np.arange(WINDOW)[None, :]
_DISTANCE = np.where(_QUERY >= _KEY, _QUERY - _KEY, WINDOW)
_EARLIER = np.where(_DISTANCE > 0, _TABLE, 0)


class AttentionModel(NamedTuple):
    """``kind`` maps ids to classes (the last holds all rare ids), ``share`` is an id's part of its class.

    ``values`` holds the chance of every class after every class: first for the last subword, then for earlier ones.
    """

    kind: np.ndarray
    share: np.ndarray
    values: np.ndarray
    query: np.ndarray
    key: np.ndarray
    bias: np.ndarray


class Stream(NamedTuple):
    """Texts end to end: the subword before each prediction, the predicted one, and where its text starts."""

    seen: np.ndarray
    next_ids: np.ndarray
    start: np.ndarray


def stream_of(ids: np.ndarray, bounds: np.ndarray) -> Stream:
    """Predictions for texts closed by the end id, which also opens them."""
    seen = np.concatenate([[END_ID], ids[:-1]]) if len(ids) else ids
    seen = seen.astype(np.int64)
    seen[bounds[:-1]] = END_ID
    return Stream(seen, ids.astype(np.int64), np.repeat(bounds[:-1], np.diff(bounds)))


def _windows(model: AttentionModel, affinity: np.ndarray, stream: Stream, first: int, last: int):
    """Attention of the predictions in windows ``first`` to ``last``.

    Returns weights, offered chances, and the places of both in ``affinity`` and ``model.values``.
    """
    at = np.arange(first * STEP, last * STEP)
    inside = np.minimum(at, len(stream.seen) - 1).reshape(-1, STEP)
    keys = (np.arange(first, last) * STEP)[:, None] + _KEY - (WINDOW - STEP)
    seen = model.kind[stream.seen[np.clip(keys, 0, len(stream.seen) - 1)]]
    own = seen[:, WINDOW - STEP :]
    target = model.kind[stream.next_ids[inside]]
    asking, asked = np.minimum(own, ATTENDING - 1), np.minimum(seen, ATTENDING - 1)
    pair = asking[:, :, None] * ATTENDING + asked[:, None, :]
    weight = np.take(affinity, pair)
    weight += model.bias[_DISTANCE]
    np.clip(weight, -30, 60, out=weight)  # numbers below normal floats would be slow
    np.exp(weight, out=weight)
    weight *= keys[:, None, :] >= stream.start[inside][:, :, None]
    weight /= weight.sum(axis=2, keepdims=True)
    cell = (seen * CLASSES)[:, None, :] + target[:, :, None]
    cell += _EARLIER
    return weight, np.take(model.values, cell), pair, cell


def log_chances(model: AttentionModel, stream: Stream) -> np.ndarray:
    """log10 of each predicted subword's probability; every one is scored once, in one window."""
    total = -(-len(stream.seen) // STEP)
    affinity = model.query @ model.key.T
    out = np.empty(total * STEP)
    for first in range(0, total, CHUNK):
        last = min(total, first + CHUNK)
        weight, offered, _, _ = _windows(model, affinity, stream, first, last)
        out[first * STEP : last * STEP] = np.einsum("wqk,wqk->wq", weight, offered).ravel()
    out = out[: len(stream.seen)]
    return np.log10(np.maximum(out * model.share[stream.next_ids], 1e-30))


def classes_of(counts: np.ndarray) -> np.ndarray:
    """The class of every subword: the most frequent have their own, the last holds the others."""
    kind = np.full(len(counts), CLASSES - 1, dtype=np.int64)
    frequent = np.argsort(-counts, kind="stable")[: CLASSES - 1]
    kind[frequent] = np.arange(len(frequent))
    return kind


def pair_counts(kind: np.ndarray, stream: Stream) -> np.ndarray:
    """How often each class follows each, directly and with one subword between."""
    seen, target = kind[stream.seen], kind[stream.next_ids]
    later = np.flatnonzero(np.arange(len(seen)) > stream.start)
    near = np.bincount(seen * CLASSES + target, minlength=_TABLE)
    return np.concatenate([near, np.bincount(seen[later - 1] * CLASSES + target[later], minlength=_TABLE)])


def _distributions(counts: np.ndarray, prior: np.ndarray) -> np.ndarray:
    rows = counts.reshape(-1, CLASSES)
    return ((rows + 30 * prior) / (rows.sum(axis=1, keepdims=True) + 30)).astype(np.float32).ravel()


def first_model(counts: np.ndarray, pairs: np.ndarray, seed: int = 0) -> AttentionModel:
    """Where learning starts: values from the ``pair_counts`` of a corpus, attention that falls with distance."""
    kind = classes_of(counts)
    counts = counts + 0.5
    mass = np.bincount(kind, weights=counts, minlength=CLASSES)
    rng = np.random.default_rng(seed)
    query, key = (rng.normal(size=(ATTENDING, WIDTH)).astype(np.float32) * 0.1 for _ in range(2))
    bias = -np.arange(WINDOW + 1, dtype=np.float32)
    bias[WINDOW] = -np.inf
    return AttentionModel(kind, counts / mass[kind], _distributions(pairs, mass / mass.sum()), query, key, bias)


def learn(model: AttentionModel, streams: Iterable[Stream], rate: float = 0.05, windows: int = 8192) -> np.ndarray:
    """Go once over some texts and return sums that add up with those of other texts.

    Gradient steps move queries, keys and biases; their results are weighted by the number of
    predictions. For the values, every prediction is shared out among the positions that made it likely.
    """
    query, key, bias = model.query.copy(), model.key.copy(), model.bias.copy()
    squares = [np.full_like(x, 1e-6) for x in (query, key, bias)]
    shared, predictions = np.zeros(2 * _TABLE), 0
    for stream in streams:
        total = -(-len(stream.seen) // STEP)
        for first in range(0, total, windows):
            last = min(total, first + windows)
            count = min(last * STEP, len(stream.seen)) - first * STEP
            now = model._replace(query=query, key=key, bias=bias)
            pull, nearness = _pull(now, stream, first, last, shared)
            pull /= count
            nearness /= count
            for value, slope, square in zip((query, key, bias), (pull @ key, pull.T @ query, nearness), squares, strict=True):
                square *= 0.95
                square += 0.05 * slope**2
                value += rate * slope / np.sqrt(square + 1e-12)
            predictions += count
    moved = np.concatenate([query.ravel(), key.ravel(), bias[:WINDOW]]).astype(np.float64)
    return np.concatenate([shared, moved * predictions, [predictions]])


def _pull(model: AttentionModel, stream: Stream, first: int, last: int, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How much more attention some windows want between each two classes and at each distance.

    Adds to ``shared`` what the windows expect of the values.
    """
    affinity = model.query @ model.key.T
    pull, nearness = np.zeros(ATTENDING * ATTENDING), np.zeros((STEP, WINDOW))
    for start in range(first, last, CHUNK):
        weight, part, pair, cell = _windows(model, affinity, stream, start, min(last, start + CHUNK))
        weight.reshape(-1, WINDOW)[len(stream.seen) - start * STEP :] = 0  # the last window may reach beyond the texts
        part *= weight
        part /= np.maximum(part.sum(axis=2, keepdims=True), 1e-30)
        np.add.at(shared, cell.ravel(), part.ravel().astype(np.float64))
        part -= weight
        np.add.at(pull, pair.ravel(), part.ravel().astype(np.float64))
        nearness += part.sum(axis=0)
    distances = np.bincount(_DISTANCE.ravel(), weights=nearness.ravel(), minlength=WINDOW + 1)
    distances[WINDOW] = 0
    return pull.reshape(ATTENDING, ATTENDING).astype(np.float32), distances.astype(np.float32)


#: Length of what ``learn`` returns.
SUMS = 2 * _TABLE + 2 * ATTENDING * WIDTH + WINDOW + 1


def updated(model: AttentionModel, sums: np.ndarray) -> AttentionModel:
    """The model after a pass over all texts, given the total of what ``learn`` returned for its parts."""
    if not sums[-1]:
        return model
    query, key, bias = np.split((sums[2 * _TABLE : -1] / sums[-1]).astype(np.float32), [ATTENDING * WIDTH, 2 * ATTENDING * WIDTH])
    seen_next = sums[: 2 * _TABLE].reshape(2, CLASSES, CLASSES).sum(axis=(0, 1))
    return model._replace(
        values=_distributions(sums[: 2 * _TABLE], seen_next / seen_next.sum()),
        query=query.reshape(ATTENDING, WIDTH),
        key=key.reshape(ATTENDING, WIDTH),
        bias=np.append(bias, np.float32(-np.inf)),
    )
