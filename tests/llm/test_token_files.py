"""Token files and their planes as exact round trips."""

from __future__ import annotations

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from learnrank.llm import token_files
from learnrank.llm.planes import BIT_PLANES, BYTE_PLANES, decode_planes, encode_planes
from learnrank.llm.tokens import vocabulary_path
from tests.llm.samples import sample_texts

PATH = vocabulary_path("word_bpe_49k.json")


@pytest.mark.parametrize("kind", [BYTE_PLANES, BIT_PLANES])
@pytest.mark.parametrize("count", [0, 1, 7, 1000])
@pytest.mark.parametrize("kind_of_number", ["<u2", "<u4", "<u8"])
def test_planes_round_trip(kind, count, kind_of_number):
    values = np.random.default_rng(count).integers(0, 2**16, count).astype(kind_of_number)
    assert np.array_equal(decode_planes(encode_planes(values, kind)), values)


@pytest.mark.parametrize("planes", [BYTE_PLANES, BIT_PLANES])
def test_files_give_back_every_document_in_order(spark, scratch_dir, monkeypatch, planes):
    monkeypatch.setattr(token_files, "FILE_BYTES", 20_000)
    rows = [*sample_texts(), (None, "first \" of all"), (7, "same id b"), (7, "same id a")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, path int")
    folder = os.path.join(scratch_dir, "ids")
    token_files.write_token_files(docs, PATH, folder, chunk_ids=100, planes=planes)
    starts = {r.path: r.before for r in token_files.file_starts(spark, folder).collect()}
    assert len(starts) > 1
    found = sorted((starts[r.path] + r.in_file, r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in token_files.read_token_files(spark, folder).collect())
    whole, at = Tokenizer.from_file(PATH), 0
    for (start, doc_id, ids), (expected_id, text) in zip(found, sorted(rows, key=lambda r: (r[0] is not None, r[0], r[1] or "")), strict=True):
        assert (start, doc_id, ids) == (at, expected_id, whole.encode(text or "", add_special_tokens=False).ids + [1])
        at += len(ids)


def test_empty_input(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "none")
    token_files.write_token_files(spark.createDataFrame([], "doc_id long, text string"), PATH, folder)
    assert token_files.read_token_files(spark, folder).collect() == []
