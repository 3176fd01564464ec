"""Subword ids of whole texts, with repeated words encoded once.

The byte-level tokenizer splits text before it merges, and never merges across a
single space between two visible characters, from a letter to a punctuation mark
or across a line end. Texts are cut there, each distinct piece is encoded once per
worker and the ids are put back together, which gives exactly the ids of the whole
text. Special tokens spelled out in a text, such as ``<|endoftext|>``, keep their own id
and are pieces of their own.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from layerflow.llm.words import TextSlice, byte_factors, mix

TOKENIZER_FILE = "byte_bpe_50k.json"
CACHED_PIECES = 2_000_000

_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))
_POWERS = np.full(4096, np.uint64(0x9FB21C651E98DF25), dtype=np.uint64).cumprod(dtype=np.uint64)
_VISIBLE = np.zeros(256, dtype=bool)
_VISIBLE[0x21:0x7F] = True
_OPENS = _VISIBLE.copy()
_OPENS[0xC3:0xE1] = True  # first bytes of letters; white space beyond ASCII starts with C2, E1, E2 or E3
_OPENS[0xE4:] = True
_CLOSES = _VISIBLE.copy()
_CLOSES[0x80:] = True
_LETTER = np.isin(np.arange(256), list(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"))
_MARK = _VISIBLE & ~_LETTER & ~np.isin(np.arange(256), list(b"0123456789"))
_WIDE_SPACE_MIDDLE = np.isin(np.arange(256), [0xC2, 0x9A, 0x80, 0x81])  # the byte before the last of such a space


class PieceTokenizer:
    """Encodes text slices with a byte-level tokenizer file of the ``tokenizers`` library."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        special = [token.content.encode() for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile(b"|".join(re.escape(x) for x in sorted(special, key=len, reverse=True)) or b"(?!)")
        names = [self.tokenizer.id_to_token(i) for i in range(self.tokenizer.get_vocab_size())]
        self.opens = np.array([name.startswith("Ġ") for name in names])
        self.sizes = np.array([len(name) for name in names])  # one character of a name is one byte of text
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, dtype=np.uint64)
        self.start = np.zeros(0, dtype=np.int64)
        self.length = np.zeros(0, dtype=np.int64)
        self.ids = np.zeros(0, dtype=np.uint32)

    def _special_tokens(self, texts: TextSlice) -> np.ndarray:
        """Start and end of every special token spelled out inside one text."""
        spans = np.array([x.span() for x in self.special.finditer(texts.data)], dtype=np.int64).reshape(-1, 2)
        first, last = (np.searchsorted(texts.offsets, x, side="right") for x in (spans[:, 0], spans[:, 1] - 1))
        return spans[first == last]

    def encode(self, texts: TextSlice) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the slice end to end, and where each text's ids start and end."""
        data = texts.data
        filled = texts.offsets[:-1][np.diff(texts.offsets) > 0]
        if len(filled) == 0:
            return np.zeros(0, dtype=np.uint32), np.zeros(texts.count + 1, dtype=np.int64)
        cut = np.zeros(len(data), dtype=bool)
        if len(data) > 3:
            before, wide = data[1:-2], _WIDE_SPACE_MIDDLE[data[:-3]] & (data[1:-2] >= 0x80)
            cut[2:-1] = (data[2:-1] == 0x20) & _CLOSES[before] & ~wide & _OPENS[data[3:]]
            line_end = data == 0x0A
            cut[1:] |= _LETTER[data[:-1]] & _MARK[data[1:]] | _VISIBLE[data[:-1]] & line_end[1:]
            cut[2:] |= _VISIBLE[data[:-2]] & line_end[1:-1] & _LETTER[data[2:]]
        special = self._special_tokens(texts)
        for start, end in special:
            cut[start:end] = False
        borders = np.union1d(filled, special[special < len(data)])
        for near in (-1, 0, 1):  # the first characters after a border are never a cut, nor the last one before it
            cut[np.clip(borders + near, 0, len(data) - 1)] = False
        cut[borders] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))
        place = np.arange(len(data)) - np.repeat(starts, ends - starts)
        pieces = mix(np.add.reduceat(_CODES[data] * byte_factors(place, _POWERS), starts) + (ends - starts).astype(np.uint64))
        distinct, first, which = np.unique(pieces, return_index=True, return_inverse=True)
        self._learn(distinct, starts[first], ends[first], data, borders)
        slot = np.searchsorted(self.known, distinct)[which]
        lengths = self.length[slot]
        before = np.cumsum(lengths) - lengths
        ids = self.ids[np.arange(lengths.sum()) + np.repeat(self.start[slot] - before, lengths)]
        bounds = np.append(before, len(ids))
        return ids, bounds[np.searchsorted(starts, texts.offsets)]

    def _learn(self, pieces: np.ndarray, starts: np.ndarray, ends: np.ndarray, data: np.ndarray, borders: np.ndarray) -> None:
        """Encode the pieces not seen before."""
        if len(self.known) > CACHED_PIECES:
            self._forget()
        if len(self.known):
            slot = np.minimum(np.searchsorted(self.known, pieces), len(self.known) - 1)
            new = self.known[slot] != pieces
            pieces, starts, ends = pieces[new], starts[new], ends[new]
        if not len(pieces):
            return
        raw = data.tobytes()
        spaces = np.concatenate([[0], np.cumsum(data == 0x20)])
        edge = np.isin(starts, borders) | np.isin(ends, borders) | (ends == len(data)) | (data[starts] != 0x20) | (spaces[ends] - spaces[starts] != 1)
        alone, inner = np.flatnonzero(edge), np.flatnonzero(~edge)
        # The others start with their only space, so many are encoded as one text and told apart by it.
        joined = [b"".join(raw[starts[k] : ends[k]] for k in inner[i : i + 500]).decode() for i in range(0, len(inner), 500)]
        found = self.tokenizer.encode_batch_fast(
            [raw[starts[k] : ends[k]].decode() for k in alone] + joined, add_special_tokens=False
        )
        single = [x.ids for x in found[: len(alone)]]
        together = np.array([i for x in found[len(alone) :] for i in x.ids], dtype=np.uint32)
        lengths = np.zeros(len(pieces), dtype=np.int64)
        lengths[alone] = [len(x) for x in single]
        lengths[inner] = np.diff(np.append(np.flatnonzero(self.opens[together]), len(together)))
        order = np.concatenate([alone, inner])
        begin = np.zeros(len(pieces), dtype=np.int64)
        begin[order] = np.cumsum(lengths[order]) - lengths[order] + len(self.ids)
        self.ids = np.concatenate([self.ids, np.array([i for x in single for i in x], dtype=np.uint32), together])
        at = np.searchsorted(self.known, pieces)
        self.known = np.insert(self.known, at, pieces)
        self.start = np.insert(self.start, at, begin)
        self.length = np.insert(self.length, at, lengths)


@lru_cache(maxsize=2)
def piece_tokenizer(path: str | None = None) -> PieceTokenizer:
    """This worker's tokenizer; without a path, the byte-level file in the folder ``TOKENIZER_DIR`` names."""
    return PieceTokenizer(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


def ids_per_text(ids: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    """The ids of each text of an encoded slice."""
    return [ids[i:j] for i, j in pairwise(bounds.tolist())]


def with_end_ids(ids: np.ndarray, bounds: np.ndarray, end_id: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Close each text's ids with ``end_id``; returns the ids and the new bounds."""
    closed = np.full(len(ids) + len(bounds) - 1, end_id, dtype=np.uint32)
    closed[np.arange(len(ids)) + np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))] = ids
    return closed, bounds + np.arange(len(bounds))


def binary_column(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Consecutive stretches of an array as little-endian bytes, one binary value each."""
    values = np.ascontiguousarray(values)
    offsets = (bounds * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(values)])
