"""The prefix-table encoder against the sentencepiece library."""

from __future__ import annotations

import hashlib

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from millwright.llm.pieces import decode_ids, default_model, encode_pieces, encode_texts, round_trip


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=default_model())


def same_as_library(library, texts):
    ids, at = encode_texts(pa.array(texts, pa.string()), default_model())
    got = [ids[a:b].tolist() for a, b in zip(at[:-1], at[1:])]
    expected = library.encode([t or "" for t in texts])
    assert got == expected
    assert [bytes(t).decode() for t in decode_ids(ids, at, default_model())] == [library.decode(e) for e in expected]


@settings(deadline=None, max_examples=500)
@given(st.lists(st.one_of(st.text(max_size=20), st.text("aaabnetshing ▁\n.0é漢", max_size=40)), max_size=5))
def test_random_texts(library, texts):
    same_as_library(library, [t.replace("\0", "") for t in texts])


def test_real_texts(library, spark, sf001):
    rows = spark.read.parquet(f"{sf001}/documents.parquet").select("text").collect()
    same_as_library(library, [r["text"] for r in rows])


def test_rows_with_odd_texts(library, documents):
    texts = [None, "", " ", "a" * 50_000, "twice", "twice", "<s> </s> <0x41>"]
    docs = documents(texts)
    got = {r["doc_id"]: r for r in round_trip(docs, default_model()).collect()}
    lists = {r["doc_id"]: r["ids"] for r in encode_pieces(docs, default_model()).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "")
        assert lists[i] == ids and got[i]["n_tokens"] == len(ids)
        assert got[i]["ids_sha256"] == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert got[i]["decoded_sha256"] == hashlib.sha256(library.decode(ids).encode()).hexdigest()
    assert round_trip(docs.limit(0), default_model()).count() == 0
