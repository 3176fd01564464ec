"""Token files and packed sequences give back exactly the ids of every document."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from layerflow.llm.elias_fano import Bounds
from layerflow.llm.packing import hilbert_keys, pack_documents
from layerflow.llm.token_files import read_token_files, token_file_documents, write_token_files

ROWS = [
    (3, "a short text", "x"),
    (1, None, "x"),
    (2, "", "x"),
    (5, "long words " * 4000, None),
    (5, "long words " * 4000, None),  # a repeated row
    (None, "no id", "x"),
    (9, "last  text\n", "x"),
]


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.mark.parametrize("numbers", [[], [0], [5], [0, 0, 0], [1, 1, 7, 900, 900, 100_000], list(range(3000))])
def test_elias_fano_round_trip(numbers):
    bounds = Bounds.encode(np.array(numbers, dtype=np.int64))
    assert bounds.decode().tolist() == numbers
    assert [bounds.select(i) for i in range(len(numbers))] == numbers


def test_elias_fano_is_small():
    numbers = np.cumsum(np.random.default_rng(1).integers(1, 2000, 50_000))
    bounds = Bounds.encode(numbers)
    assert len(bounds.low) + len(bounds.high) + len(bounds.samples) < 50_000 * 13 / 8


def test_token_files_round_trip(spark, scratch, encode):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, ids string")
    write_token_files(docs, scratch + "/files", shard_ids=5000)
    rows = sorted(read_token_files(spark, scratch + "/files").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, 1, 2, 3, 5, 5, 9]
    texts = {doc_id: text for doc_id, text, _ in ROWS}
    start = 0
    for r in rows:
        assert r.start == start
        assert np.frombuffer(r.ids, dtype="<u4").tolist() == encode(texts[r.doc_id])
        start += r.n_tokens


def test_hilbert_neighbours_touch():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij")).reshape(3, -1)
    keys = hilbert_keys(grid, 3)
    assert sorted(keys.tolist()) == list(range(512))
    steps = np.abs(np.diff(grid[:, np.argsort(keys)], axis=1)).sum(axis=0)
    assert (steps == 1).all()


def test_packing_keeps_every_id_once(spark, encode):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, place string")
    rows = pack_documents(docs, length=64).collect()
    texts = {doc_id: text for doc_id, text, _ in ROWS}
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        documents[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for doc_id, pieces in documents.items():
        ids = encode(texts[doc_id])
        copies = 2 if doc_id == 5 else 1
        assert sum(p.length for p in pieces) == copies * len(ids)
        for p in pieces:
            assert np.frombuffer(p.ids, dtype="<u4").tolist() == ids[p.start : p.start + p.length]
            assert p.doc_tokens == len(ids)
    for pieces in sequences.values():
        place = 0
        for p in sorted(pieces, key=lambda p: p.offset):
            assert p.offset == place
            place += p.length
        assert place <= 64
    assert pack_documents(docs.limit(0)).count() == 0


def test_checksums_of_stored_documents(spark, data_root, encode):
    found = {r.doc_id: r for r in token_file_documents(spark, f"{data_root}/sf0.001").collect()}
    start = 0
    for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").orderBy("doc_id").collect():
        ids = np.array(encode(r.text), dtype="<u4")
        assert found[r.doc_id][1:] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
