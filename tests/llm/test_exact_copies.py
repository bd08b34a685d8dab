"""Exact duplicates against a plain grouping of normalised texts."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from millwright.llm.exact_copies import PatriciaTrie, exact_copies, merged, without_exact_copies


@settings(deadline=None)
@given(st.lists(st.binary(max_size=6)), st.sampled_from([4, 2_000, 1 << 20]))
def test_trie_keeps_every_key_in_any_budget(keys, budget):
    trie, expected = PatriciaTrie(budget), {}
    for i, key in enumerate(keys):
        trie.insert(key, (1, i % 3, i))
        expected[key] = merged(expected.get(key), (1, i % 3, i))
    assert dict(trie.items()) == expected


def test_trie_spills_texts_that_share_a_long_start():
    start = bytes(range(256)) * 40
    keys = [start[: 5_000 + 7 * i] for i in range(300)] + [start + str(i % 700).encode() for i in range(1_000)]
    trie, expected = PatriciaTrie(20_000), {}
    for i, key in enumerate(keys):
        trie.insert(key, (1, len(key), i))
        expected[key] = merged(expected.get(key), (1, len(key), i))
        assert trie.held < 60_000
    got = list(trie.items())
    assert dict(got) == expected and len(got) == len(expected)


def brute(rows):
    groups = defaultdict(list)
    for i, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), i))
    for key, members in groups.items():
        keep = min(members)[1]
        for _, i in members:
            yield i, keep, len(members), i == keep, hashlib.sha256(key.encode()).hexdigest()


def test_copies_equal_brute_force(documents):
    texts = [None, "", " \n", "a b", "ab", "a\x0bb ", "a b", "é" * 90_000, "é " * 90_000, "x"] + ["same text"] * 40
    rows = [(100 - i, t) for i, t in enumerate(texts)]
    got = exact_copies(documents(rows)).collect()
    assert sorted(map(tuple, got)) == sorted(brute(rows))


def test_filter_keeps_whole_rows_of_owners(documents):
    docs = documents([(1, "a  b"), (2, "ab"), (3, None), (4, "")])
    kept = without_exact_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 3]
    assert exact_copies(docs.limit(0)).count() == 0


def test_filter_keeps_one_of_repeated_rows(documents):
    rows = [(1, "a b"), (1, "a b"), (1, "ab"), (1, "another text"), (2, "ab"), (3, None), (3, None)]
    kept = without_exact_copies(documents(rows)).collect()
    assert sorted((r["doc_id"], r["text"] or "") for r in kept) == [(1, "a b"), (1, "another text"), (3, "")]
