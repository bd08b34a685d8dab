"""The vectorised word splitter against Python's regular expressions."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from millwright.llm.words import slices, split_words, window_hashes

WORD = re.compile(r"[^\x20\x09-\x0D]+")
texts = st.lists(st.one_of(st.none(), st.text("aB é\t\n\x0b 漢 ", max_size=30)), max_size=6)


@settings(deadline=None)
@given(texts)
def test_words_equal_the_regular_expression(rows):
    words = split_words(pa.array(rows, pa.string()))
    got = [x.as_py().decode() for x in words.pick(np.arange(len(words.start)))]
    per_row = [got[a:b] for a, b in zip(words.rows[:-1], words.rows[1:])]
    assert per_row == [WORD.findall(r or "") for r in rows]


@settings(deadline=None)
@given(texts)
def test_equal_windows_have_equal_hashes(rows):
    words = split_words(pa.array(rows, pa.string()), lower=True)
    hashes, at = window_hashes(words.hashes(), words.rows, 2)
    lists = [WORD.findall((r or "").replace("B", "b")) for r in rows]
    expected = [tuple(w[i : i + 2]) for w in lists for i in range(len(w) - 1)]
    assert len(hashes) == len(at) == len(expected)
    assert len(set(hashes.tolist())) == len(set(expected))
    assert len(set(zip(hashes.tolist(), expected))) == len(set(expected))


def test_long_words_and_slices():
    rows = ["x" * 3000 + "y", "x" * 3000 + "z", "x" * 3000 + "y", "", None]
    h = split_words(pa.array(rows)).hashes()
    assert h[0] == h[2] != h[1]
    batch = pa.record_batch({"text": pa.array(rows)})
    parts = list(slices(batch, "text", 4000))
    assert [len(p) for p in parts] == [1, 1, 3]
    assert pa.Table.from_batches(parts).to_pydict() == batch.to_pydict()
