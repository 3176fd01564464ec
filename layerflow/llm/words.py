"""Vectorised word and shingle hashes over Arrow text columns.

Words are runs of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Texts are walked in slices of a few megabytes, so the
working memory of a task does not depend on the size of an Arrow batch; a single
text longer than a slice is handled whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SPACE_BYTES = b" \t\n\x0b\x0c\r"
SLICE_BYTES = 2_000_000

_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)
_STEP = np.uint64(0x9E3779B97F4A7C15)


class TextSlice(NamedTuple):
    """Some consecutive texts of a column: their bytes and where each one starts."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def count(self) -> int:
        return len(self.offsets) - 1


class Words(NamedTuple):
    """Hash, byte span and text number of every word, in reading order."""

    hashes: np.ndarray
    starts: np.ndarray
    doc: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit scramble, so that close inputs give unrelated outputs."""
    x = (x ^ (x >> np.uint64(30))) * _MIX_1
    x = (x ^ (x >> np.uint64(27))) * _MIX_2
    return x ^ (x >> np.uint64(31))


def next_state(state: np.ndarray) -> np.ndarray:
    """The following state of a counter-based random stream; read it through ``mix``."""
    return state + _STEP


def uniform(bits: np.ndarray) -> np.ndarray:
    """Doubles in (0, 1] from 64 random bits."""
    return ((bits >> np.uint64(11)).astype(np.float64) + 1.0) * (1.0 / 9007199254740992.0)


def text_slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Consecutive slices of a text column of about ``slice_bytes`` bytes; NULL reads as empty."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    column = column.fill_null("").cast(pa.large_string())
    if len(column) == 0:
        return
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offsets_buffer, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer is not None else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + slice_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(column), first + 60_000)
        yield TextSlice(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def _byte_codes(fold_case: bool) -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64) * _STEP)
    if fold_case:
        codes[65:91] = codes[97:123]
    codes[list(SPACE_BYTES)] = 0
    return codes


_CODES = {fold: _byte_codes(fold) for fold in (False, True)}
_IS_SPACE = np.isin(np.arange(256), list(SPACE_BYTES))
_POWERS = np.full(4096, np.uint64(0xD6E8FEB86659FD93), dtype=np.uint64).cumprod(dtype=np.uint64)


def byte_factors(place: np.ndarray, powers: np.ndarray) -> np.ndarray:
    """The factor of each byte by its place: ``powers`` over and over, scrambled anew in every round."""
    factors = powers[place % len(powers)]
    far = np.flatnonzero(place >= len(powers))
    factors[far] *= mix((place[far] // len(powers)).astype(np.uint64) * _STEP) | np.uint64(1)
    return factors


def words_of(texts: TextSlice, fold_case: bool = False) -> Words:
    """Every word of a slice; with ``fold_case`` the letters A-Z count as a-z.

    A word's hash adds up a random code for each byte times a factor for its place.
    """
    inside = ~_IS_SPACE[texts.data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    borders = texts.offsets[:-1][np.diff(texts.offsets) > 0]
    opens[borders] = inside[borders]
    starts = np.flatnonzero(opens)
    if len(starts) == 0:
        empty = np.zeros(0, dtype=np.int64)
        return Words(np.zeros(0, dtype=np.uint64), empty, empty)
    place = np.arange(len(texts.data)) - np.repeat(
        np.concatenate([[0], starts]), np.diff(np.concatenate([[0], starts, [len(texts.data)]]))
    )
    codes = _CODES[fold_case][texts.data] * byte_factors(place, _POWERS)
    hashes = mix(np.add.reduceat(codes, starts))
    return Words(hashes, starts, np.searchsorted(texts.offsets, starts, side="right") - 1)


def shingles_of(words: Words, count: int, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text number of every run of ``size`` words inside one text.

    A text of fewer words has one shingle of all its words; one without words has none.
    ``count`` is the number of texts in the slice.
    """
    per_doc = np.bincount(words.doc, minlength=count)
    padded = np.concatenate([words.hashes, np.zeros(size, dtype=np.uint64)])
    ends = np.cumsum(per_doc)[words.doc] if len(words.doc) else np.zeros(0, dtype=np.int64)
    position = np.arange(len(words.hashes))
    total = np.zeros(len(words.hashes), dtype=np.uint64)
    for i in range(size):
        part = padded[i : i + len(words.hashes)] * _POWERS[i]
        short = position + i >= ends
        total += np.where(short, np.uint64(0), part)
    opening = position == (ends - per_doc[words.doc] if len(words.doc) else ends)
    keep = (position + size <= ends) | (opening & (ends - position < size))
    return mix(total[keep]), words.doc[keep]
