"""Repeated passages against a plain search for every run of words."""

from __future__ import annotations

import random
import re

from millwright.llm.passages import cut_repeated_passages


def brute(rows, size):
    words = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in rows]
    first = {}
    for i, w in words:
        for a in range(len(w) - size + 1):
            run = tuple(w[a : a + size])
            first[run] = min(i, first.get(run, i))
    for i, w in words:
        gone = {b for a in range(len(w) - size + 1) if first[tuple(w[a : a + size])] < i for b in range(a, a + size)}
        yield i, len(w), len(gone), " ".join(x for b, x in enumerate(w) if b not in gone)


def test_runs_equal_brute_force(documents):
    pick = random.Random(3)
    rows = [(i, " ".join(pick.choices("abc", k=pick.randrange(30)))) for i in pick.sample(range(1000), 60)]
    rows += [(2000, None), (2001, ""), (2002, "one two"), (5, "a b a b c"), (5, "a b a b c")]
    got = cut_repeated_passages(documents(rows), phrase_words=4, part_bytes=200).collect()
    assert sorted(map(tuple, got)) == sorted(brute(rows, 4))


def test_long_passages_in_long_texts(documents):
    pick = random.Random(5)
    passage = " ".join(f"w{pick.randrange(10**6)}" for _ in range(60))
    fill = [" ".join(f"x{pick.randrange(10**6)}" for _ in range(n)) for n in (5, 30_000, 40)]
    rows = [(i, f"{f}\n{passage}\t{f}") for i, f in enumerate(fill)] + [(9, passage.upper()), (10, passage)]
    got = cut_repeated_passages(documents(rows), part_bytes=100_000).collect()
    assert sorted(map(tuple, got)) == sorted(brute(rows, 13))
    assert [r["n_removed"] for r in sorted(got)][:5] == [0, 60, 60, 0, 60]


def test_repeated_text_of_more_words_than_letters(documents):
    text = " ".join(map(str, range(1_250_000)))
    got = cut_repeated_passages(documents([(1, text), (2, f"new {text} end")])).select("n_words", "n_removed", "text")
    assert got.filter("n_removed > 0").collect() == [(1_250_002, 1_250_000, "new end")]


def test_no_documents(documents):
    assert cut_repeated_passages(documents(["x"]).limit(0)).count() == 0
