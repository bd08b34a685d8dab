"""Token shards: exact round trips, and the wavelet matrix against plain lists."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from millwright.llm import wavelet
from millwright.llm.token_shards import open_shard, read_shards, write_shards


@settings(deadline=None)
@given(st.lists(st.integers(0, 37), max_size=60))
def test_wavelet_matrix_equals_a_list(tokens):
    before, wavelet.BLOCK_BITS = wavelet.BLOCK_BITS, 16
    try:
        file = wavelet.WaveletMatrix(wavelet.build(np.array(tokens, np.int64), {"a": np.array([3, 1])}, 6))
        assert file.tokens().tolist() == tokens == [file[i] for i in range(len(tokens))]
        assert file.rows["a"].tolist() == [3, 1]
        for t in {*tokens, 5}:
            places = [i for i, x in enumerate(tokens) if x == t]
            assert file.count(t) == len(places) and file.count(t, len(tokens) // 2) == sum(
                p < len(tokens) // 2 for p in places
            )
            assert [file.find(t, k) for k in range(len(places))] == places
    finally:
        wavelet.BLOCK_BITS = before


@pytest.fixture
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_files_hold_what_the_library_encodes(documents, tokenizer_file, tmp_path):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer_file)
    texts = ["Déjà vu, it's 42\n\tdays!", None, "", "  ", "word " * 30_000, "ΑΣ Σ İ", "é ́x a b　c", "same", "same"]
    rows = [(50 - 3 * i, t) for i, t in enumerate(texts)]
    folder = tmp_path.as_uri()
    shards = write_shards(documents(rows), folder, tokenizer_file, shard_bytes=40_000)
    got = [tuple(r) for r in read_shards(shards, folder).orderBy("doc_id").collect()]
    start, expected = 0, []
    for i, text in sorted(rows):
        ids = library.encode(text or "", add_special_tokens=False).ids + [1]
        expected.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4"))))
        start += len(ids)
    assert got == expected
    first = shards.orderBy("shard").first()
    assert open_shard(folder, first["path"]).count(1) >= 1


def test_no_documents_make_no_file(documents, tokenizer_file, tmp_path):
    shards = write_shards(documents([(1, "x")]).limit(0), tmp_path.as_uri(), tokenizer_file)
    assert read_shards(shards, tmp_path.as_uri()).count() == 0
