"""The additive model on a made-up rule, and the quality scores on held-out labels."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa

from millwright.llm.additive import fit
from millwright.llm.quality import FEATURES, features, good_documents, learn_quality, quality_report, score_quality


def test_model_learns_single_features_and_a_pair():
    random = np.random.default_rng(7)
    rows = random.random((4000, 3))
    labels = ((rows[:, 0] > 0.6) ^ (rows[:, 1] > 0.5)).astype(int)
    model = fit(rows[:3000], labels[:3000])
    assert ((model.score(rows[3000:]) >= 0.5) == labels[3000:]).mean() > 0.93
    assert (0, 1) in model.pairs


def test_model_without_rows_or_with_one_label():
    assert fit(np.zeros((0, 2)), np.zeros(0)).score(np.ones((1, 2)))[0] == 0.5
    assert fit(np.random.rand(50, 2), np.ones(50)).score(np.ones((1, 2)))[0] > 0.9


def test_features_of_odd_texts():
    rows = features(pa.array([None, "", "Aa aa aa!\n1 | é", "x" * 100_000]))
    assert rows.shape == (4, len(FEATURES)) and not rows[:2].any()
    named = dict(zip(FEATURES, rows[2]))
    assert named["repeats_of_the_word_before"] == 0 and named["words_without_letters"] == 2 / 6
    assert named["words_per_line"] == 3 and named["distinct_words"] == 1
    assert rows[3][FEATURES.index("word_length")] == 100_000


def test_held_out_labels_are_met(spark, sf001):
    labels = {r["doc_id"]: r["quality"] for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    report = quality_report(spark, sf001).collect()
    assert len(report) == spark.read.parquet(f"{sf001}/documents.parquet").count()
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 3 == 1) for r in report)
    tested = [r for r in report if r["held_out"] and r["doc_id"] in labels]
    assert sum(r["predicted"] == labels[r["doc_id"]] for r in tested) / len(tested) > 0.95


def test_filter_returns_whole_rows(spark, documents):
    docs = documents(["good words here.", None, "bad ### &&&", "bad ### &&&"])
    labels = spark.createDataFrame([(i, 1, 0) for i in range(40)], "doc_id long, quality int, toxic int")
    model = learn_quality(docs, labels)
    assert good_documents(docs, model).collect() == docs.collect()
    assert score_quality(docs, model).count() == 4
    assert good_documents(docs.limit(0), model).count() == 0
