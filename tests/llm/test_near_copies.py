"""Near duplicates against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa

from millwright.llm.groups import group_links
from millwright.llm.near_copies import near_copies, shingles, signatures, without_near_copies


def brute(rows, size):
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = {tuple(words[a : a + size]) for a in range(len(words) - size + 1)}
        sets[i] = runs or ({tuple(words)} if words else set())
    group = {i: i for i in sets}
    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                old, new = sorted((group[i], group[j]), reverse=True)
                group = {k: new if g == old else g for k, g in group.items()}
    return sorted((i, len(s), group[i], group[i] == i) for i, s in sets.items())


def varied(pick, words, changes):
    words = list(words)
    for at in pick.sample(range(len(words)), changes):
        words[at] = f"z{pick.randrange(10**6)}"
    return " ".join(words)


def test_groups_equal_brute_force(documents):
    pick, rows = random.Random(11), []
    for _ in range(12):
        text = [f"W{pick.randrange(3000)}" for _ in range(pick.choice([60, 120, 300]))]
        rows += [varied(pick, text, changes) for changes in (0, 0, 1, 2, 3, 4, 5, 8)]
    rows += [None, "", " ", "one two", "One two", "one two three", "x " * 60_000, "x " * 50_000]
    numbered = list(zip(pick.sample(range(10_000), len(rows)), rows))
    got = near_copies(documents(numbered), shingle_words=4).collect()
    assert sorted(map(tuple, got)) == brute(numbered, 4)


def test_signatures_estimate_likeness():
    pick = np.random.default_rng(1)
    errors = []
    for _ in range(200):
        common, own, other = (pick.integers(0, 1 << 63, n).astype(np.uint64) for n in (60, 20, 20))
        sets = np.concatenate([common, own, common, other])
        a, b = signatures(sets, np.array([0, 80, 160]))
        errors.append((a == b).mean() - 0.6)
    assert abs(np.mean(errors)) < 0.02 and np.std(errors) < 0.054


def test_shingles_of_short_texts():
    sets, rows = shingles(pa.array(["a b", "A b", "b a", "", None, "a b c d a b c d"]), 4)
    assert np.diff(rows).tolist() == [1, 1, 1, 0, 0, 4] and sets[0] == sets[1] != sets[2]


def test_links_form_groups(spark):
    chain = [(i + 1, i) for i in range(10, 60)] + [(5, 99), (99, 7), (3, 3)]
    groups = {r["node"]: r["group"] for r in group_links(spark.createDataFrame(chain, "node long, to long")).collect()}
    assert groups == {i: 10 for i in range(11, 61)} | {99: 5, 7: 5}


def test_filter_and_empty_table(documents):
    text = " ".join(map(str, range(100)))
    docs = documents([(4, text), (2, text + " end"), (7, "other"), (8, None)])
    kept = without_near_copies(docs)
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [2, 7, 8]
    assert near_copies(docs.limit(0)).count() == 0


def test_filter_with_repeated_ids(documents):
    text = " ".join(map(str, range(100)))
    rows = [(2, text), (2, text), (4, text + " end"), (4, "another text"), (7, "other"), (7, "other")]
    kept = without_near_copies(documents(rows)).collect()
    texts = [r["text"] for r in kept]
    assert len(kept) == 3 and {"another text", "other"} < set(texts)
