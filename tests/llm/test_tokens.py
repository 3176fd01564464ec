"""Piecewise encoding gives the ids of whole texts."""

import os
import random

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from layerflow.llm.tokens import TOKENIZER_FILE, PieceTokenizer, ids_per_text
from layerflow.llm.words import text_slices, words_of


def test_same_ids_as_whole_texts(data_root):
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    whole = Tokenizer.from_file(path)
    rng = random.Random(5)
    parts = [" ", "  ", "\n", " \n", "\t ", "a", "it's", "the", "é", "ß", "日本", "　", " ", " ", "0", "12", "!", "...", "🙂", "«", "<|endoftext|>", "\x85", "\x1c", "'", "à"]
    # All texts are made up for this test.
    texts = ["", " ", "  a", "a ", None, "a b", " a b ", "x <|endof", "text|> y", "a  <|endoftext|>\n b", "<|endoftext|><|endoftext|>'s"] + ["".join(rng.choices(parts, k=rng.randrange(1, 40))) for _ in range(3000)]
    texts += ["a" * 4096 + "b" * 4096, "b" * 4096 + "a" * 4096]  # long pieces of the same bytes
    pieces = PieceTokenizer(path)
    got = [x for s in text_slices(pa.array(texts), 5000) for x in ids_per_text(*pieces.encode(s))]
    assert len(got) == len(texts)
    for text, ids in zip(texts, got, strict=True):
        assert whole.encode(text or "", add_special_tokens=False).ids == np.asarray(ids).tolist(), repr(text)


def test_long_words_of_the_same_blocks_differ():
    a, b, c = "a" * 4096, "b" * 4096, "c" * 4096
    [texts] = text_slices(pa.array([f"{a}{b} {b}{a} {a}{b}{c} {c}{b}{a} {b}{a}{c}", f"{a}{b}"]))
    hashes = words_of(texts).hashes.tolist()
    assert len(set(hashes)) == 5 and hashes[0] == hashes[-1]
