"""Benchmark passages planted in made-up documents."""

from __future__ import annotations

import random
from itertools import combinations

from millwright.llm.decontamination import benchmark_overlaps, without_benchmark_text


def test_planted_passages_are_found_and_clean_texts_are_not(spark, documents):
    pick = random.Random(2)

    def word():
        return f"w{pick.randrange(5000)}"

    items = [(i, " ".join(word() for _ in range(n))) for i, n in enumerate([15, 40, 60, 13, 20, 5])]
    rows, expected = [], set()
    for doc_id in range(120):
        words = [word() for _ in range(pick.choice([0, 1, 30, 200]))]
        if doc_id % 2:
            i, text = items[doc_id % 5]
            passage = text.upper().split()
            for at in range(2, len(passage), 7):
                passage[at] = "changed"
            at = pick.randrange(len(words) + 1)
            words[at:at] = passage
            expected.add((doc_id, i, at))
        rows.append((doc_id, "\n".join(words)))
    rows += [(500, None), (501, ""), (502, items[1][1]), (502, items[1][1]), (503, "x " * 200_000 + items[2][1])]
    expected |= {(502, 1, 0), (503, 2, 200_000)}
    benchmark = spark.createDataFrame([*items, (None, "no id"), (9, None)], "item_id long, text string")
    docs = documents(rows)
    got = benchmark_overlaps(docs, benchmark).collect()
    assert {(r["doc_id"], r["item_id"], r["at"]) for r in got} == expected and len(got) == len(expected)
    assert benchmark_overlaps(docs, benchmark, most_seeds=0).count() == len(expected)
    clean = without_benchmark_text(docs, benchmark)
    assert clean.columns == docs.columns
    assert {r["doc_id"] for r in clean.collect()} == {r[0] for r in rows} - {e[0] for e in expected}
    assert benchmark_overlaps(docs.limit(0), benchmark).count() == 0
    assert benchmark_overlaps(docs, benchmark.limit(0)).count() == 0


def test_every_allowed_replacement_is_found(spark, documents):
    items, rows = [], []
    for n, replaced in ((10, 2), (11, 2), (12, 2), (13, 3)):
        words = [f"w{n}_{i}" for i in range(n)]
        items.append((n, " ".join(words)))
        for places in combinations(range(n), replaced):
            rows.append((len(rows), " ".join("other" if i in places else w for i, w in enumerate(["before", *words], -1))))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = benchmark_overlaps(documents(rows), benchmark).collect()
    assert sorted(r["doc_id"] for r in got) == [i for i, _ in rows] and {r["at"] for r in got} == {1}


def test_short_items_are_found_word_for_word(spark, documents):
    items = [(1, "Yes"), (2, " what is\tthe capital of France?\n"), (3, "a b c d e f g h i"), (4, " "), (5, "")]
    rows = ["no, yes and yes", "So what is the capital of france? Yes", "what is the capital of Spain?", "a b c d e f g h j", "", " "]
    rows.append("0 a b c d e f g h i")
    got = benchmark_overlaps(documents(rows), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted(map(tuple, got)) == [(0, 1, 1, 1), (1, 1, 7, 1), (1, 2, 1, 6), (6, 3, 1, 9)]


def test_one_word_repeated_all_through(spark, documents):
    benchmark = spark.createDataFrame([(1, "ha " * 15)], "item_id long, text string")
    got = benchmark_overlaps(documents(["ha " * 100_000, " \nso ha" + " ha" * 14]), benchmark).collect()
    assert sorted(map(tuple, got)) == [(0, 1, 0, 15), (1, 1, 1, 15)]
