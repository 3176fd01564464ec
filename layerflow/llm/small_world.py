"""Hierarchical navigable small-world graphs in flat arrays, built and searched in lockstep.

Vectors are numbered by falling level, so layer l holds the first ``sizes[l]`` of
them. Each layer is one array of neighbour numbers, padded with -1. Many queries walk
the graph at once: every step expands the best open candidates of each.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class SmallWorld(NamedTuple):
    """``vectors`` in graph order, ``order`` their places in the input, ``layers`` from the bottom up."""

    vectors: np.ndarray
    order: np.ndarray
    layers: list[np.ndarray]


def _beam(vectors: np.ndarray, layer: np.ndarray, queries: np.ndarray, entries: np.ndarray, width: int, steps: int = 4):
    """The ``width`` best vectors found from each query's entries, best first: numbers and scores."""
    count = len(queries)
    rows = np.arange(count)[:, None]
    seen = np.zeros((count, len(layer) + 1), dtype=bool)
    seen[:, -1] = True  # where the padding -1 points
    seen[rows, entries] = True
    found = np.full((count, width), -1)
    score = np.full((count, width), -np.inf, dtype=np.float32)
    found[:, : entries.shape[1]] = entries
    score[:, : entries.shape[1]] = np.einsum("qed,qd->qe", vectors[entries], queries)
    score[found < 0] = -np.inf
    open_ = found >= 0
    active = np.arange(count)
    while len(active):
        ranked = np.where(open_[active], score[active], -np.inf)
        best = np.argpartition(-ranked, min(steps, width - 1), axis=1)[:, :steps]
        usable = np.take_along_axis(ranked, best, axis=1) > -np.inf
        going = usable.any(axis=1)
        active, best, usable = active[going], best[going], usable[going]
        if not len(active):
            break
        at = active[:, None]
        near = np.where(usable[:, :, None], layer[np.where(usable, found[at, best], 0)], -1).reshape(len(active), -1)
        open_[at, best] = False
        near = np.sort(near, axis=1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
        near[seen[at, near]] = -1
        seen[at, near] = True
        new = np.einsum("qed,qd->qe", vectors[near], queries[active], optimize=False)
        new[near < 0] = -np.inf
        all_scores = np.hstack([score[active], new])
        keep = np.argpartition(-all_scores, width - 1, axis=1)[:, :width]
        score[active] = np.take_along_axis(all_scores, keep, axis=1)
        found[active] = np.take_along_axis(np.hstack([found[active], near]), keep, axis=1)
        open_[active] = np.take_along_axis(np.hstack([open_[active], near >= 0]), keep, axis=1)
    rank = np.argsort(-score, axis=1, kind="stable")
    score = np.take_along_axis(score, rank, axis=1)
    return np.where(score > -np.inf, np.take_along_axis(found, rank, axis=1), -1), score


def _choose(vectors: np.ndarray, own: np.ndarray, near: np.ndarray, links: int) -> np.ndarray:
    """Up to ``links`` neighbours for each of ``own``: near ones first, passing over those closer to a chosen one.

    Passed-over candidates fill what places remain.
    """
    score = np.einsum("qed,qd->qe", vectors[near], vectors[own])
    score[(near < 0) | (near == own[:, None])] = -np.inf
    rank = np.argsort(-score, axis=1, kind="stable")
    near, score = np.take_along_axis(near, rank, axis=1), np.take_along_axis(score, rank, axis=1)
    same = np.matmul(vectors[near], vectors[near].transpose(0, 2, 1))
    chosen = np.zeros(near.shape, dtype=bool)
    for i in range(near.shape[1]):
        blocked = (chosen & (same[:, i] > score[:, i, None])).any(axis=1)
        chosen[:, i] = ~blocked & (score[:, i] > -np.inf) & (chosen.sum(axis=1) < links)
    first = np.argsort(~chosen, axis=1, kind="stable")[:, :links]
    out = np.take_along_axis(near, first, axis=1)
    out[np.take_along_axis(score, first, axis=1) == -np.inf] = -1
    return np.pad(out, ((0, 0), (0, links - out.shape[1])), constant_values=-1)


def _link_back(vectors: np.ndarray, layer: np.ndarray, new: np.ndarray) -> None:
    """Enter freshly linked vectors with their neighbours, choosing anew where a list is full."""
    source, slot = np.nonzero(layer[new] >= 0)
    target, source = layer[new][source, slot], new[source]
    order = np.argsort(target, kind="stable")
    target, source = target[order], source[order]
    owners, first, count = np.unique(target, return_index=True, return_counts=True)
    more = np.full((len(owners), count.max(initial=0)), -1)
    more[np.repeat(np.arange(len(owners)), count), np.arange(len(target)) - np.repeat(first, count)] = source
    wanted = np.hstack([layer[owners], more])
    for start in range(0, len(owners), 512):
        part = slice(start, start + 512)
        layer[owners[part]] = _choose(vectors, owners[part], wanted[part], layer.shape[1])


def build(vectors: np.ndarray, links: int = 16, beam: int = 64, batch: int = 256, seed: int = 0) -> SmallWorld:
    """A graph over the rows of ``vectors``, which should have equal length (see ``level_lengths``)."""
    count = len(vectors)
    levels = np.floor(-np.log(1 - np.random.default_rng(seed).random(count)) / np.log(links)).astype(int)
    order = np.argsort(-levels, kind="stable")
    vectors = np.ascontiguousarray(vectors[order], dtype=np.float32)
    sizes = [int((levels >= level).sum()) for level in range(int(levels.max(initial=0)) + 1)]
    layers: list[np.ndarray] = []
    for level in reversed(range(len(sizes))):
        size, above = sizes[level], sizes[level + 1] if level + 1 < len(sizes) else 0
        layer = np.full((size, links * (2 if level == 0 else 1)), -1)
        start = min(size, max(above, 64))
        everyone = np.arange(start)
        for i in range(0, start, 64):
            own = everyone[i : i + 64]
            layer[own] = _choose(vectors, own, np.tile(everyone, (len(own), 1)), layer.shape[1])
        while start < size:
            own = np.arange(start, min(size, start + min(batch, start)))
            near, _ = _beam(vectors, layer[:start], vectors[own], _entries(vectors, layers, vectors[own]), beam)
            layer[own] = _choose(vectors, own, np.hstack([near, np.tile(own[-32:], (len(own), 1))]), layer.shape[1])
            _link_back(vectors, layer, own)
            start += len(own)
        layers.insert(0, layer)
    return SmallWorld(vectors, order, layers)


def _entries(vectors: np.ndarray, layers: list[np.ndarray], queries: np.ndarray) -> np.ndarray:
    """Where each query enters the layer below ``layers``."""
    entries = np.zeros((len(queries), 1), dtype=np.int64)
    for layer in reversed(layers):
        found, _ = _beam(vectors, layer, queries, entries, 8)
        entries = found[:, :4]
    return entries


def search(graph: SmallWorld, queries: np.ndarray, count: int, beam: int = 128) -> np.ndarray:
    """Input places of about the ``count`` best vectors for each query, best first, padded with -1."""
    queries = np.ascontiguousarray(queries, dtype=np.float32)
    found, _ = _beam(graph.vectors, graph.layers[0], queries, _entries(graph.vectors, graph.layers[1:], queries), max(beam, count))
    return np.where(found >= 0, graph.order[found], -1)[:, :count]


def level_lengths(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Add a component that gives every vector length ``longest``; products with (query, 0) stay the same."""
    rest = np.sqrt(np.maximum(longest**2 - np.einsum("ij,ij->i", vectors, vectors), 0))
    return np.column_stack([vectors, rest])
