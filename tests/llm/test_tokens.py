"""Piecewise encoding and counting against the tokenizer library on whole texts."""

from __future__ import annotations

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from learnrank.llm.token_counts import count_tokens
from learnrank.llm.tokens import Encoder, vocabulary_path
from tests.llm.samples import sample_texts


def odd_texts():
    """Made-up texts of white space, marks, special strings and rare characters in random order."""
    rnd = random.Random(5)
    parts = [" ", "  ", "\n", "\t", " \n", "\x1c", "\x85", " ", " ", "́", "a", "Don't", "the", " of", "12", "½", "é", "é", "İ", "ß", "Σ", "...", "—", "👍🏽", "漢字", "<|endoftext|>", "<|startoftext|>", "'s", "​", "\x00"]
    return ["".join(rnd.choice(parts) for _ in range(rnd.randint(0, 14))) for _ in range(3000)]


def latin_texts():
    """Made-up words of every printable Latin-1 character, alone, doubled and mixed."""
    rnd = random.Random(6)
    letters = [chr(k) for k in [*range(0x21, 0x7F), *range(0xA1, 0x100)]]
    words = [x * n for x in letters for n in (1, 2, 3)] + [x + y for x in letters for y in "a1.'\n"]
    common = "etaoinshrdlu.,'é\nTS"
    words += ["".join(rnd.choice(common if rnd.random() < 0.9 else letters) for _ in range(rnd.randint(1, 12))) for _ in range(60_000)]
    return [" ".join(["x", *words[k : k + 50]]) for k in range(0, len(words), 50)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_encode_like_whole_texts(name):
    path = vocabulary_path(name)
    whole = Tokenizer.from_file(path)
    encoder = Encoder(open(path, encoding="utf-8").read())
    texts = odd_texts() + latin_texts() + [t or "" for _, t in sample_texts()]
    expected = [x.ids for x in whole.encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(x, "<u4").tolist() for x in encoder.encode(texts)] == expected


def test_counts_equal_the_library(spark):
    path = vocabulary_path("byte_bpe_50k.json")
    rows = [*enumerate(odd_texts()[:800]), *[(10_000 + d, t) for d, t in sample_texts()]]
    docs = spark.createDataFrame([(d, t, "x") for d, t in rows], "doc_id long, text string, n_tokens string")
    whole = Tokenizer.from_file(path)
    expected = {d: len(whole.encode(t or "", add_special_tokens=False).ids) for d, t in rows}
    assert {r.doc_id: r.n_tokens for r in count_tokens(docs, path).collect()} == expected
    assert count_tokens(docs.limit(0), path).collect() == []
