"""The sparse learner on a made-up rule, and toxicity scores on held-out labels and odd texts."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest

from millwright.llm.ftrl import FtrlLearner, SparseWeights
from millwright.llm.toxicity import learn_toxicity, score_toxicity, toxicity_report, word_features


def test_learner_finds_the_few_features_that_matter():
    random = np.random.default_rng(3)
    sets = [np.unique(random.integers(0, 500, 30)) for _ in range(4000)]
    labels = np.array([int(7 in s or 11 in s) for s in sets])
    model = FtrlLearner().fit(sets[:3000], labels[:3000], 500)
    assert {7, 11} <= set(model.features) and len(model.features) < 100
    rows = np.repeat(np.arange(1000), [len(s) for s in sets[3000:]])
    scores = model.score(np.concatenate(sets[3000:]), rows, 1000)
    assert ((scores >= 0.5) == labels[3000:]).mean() > 0.99


def test_learner_without_examples_or_with_one_label():
    none = np.zeros(0, np.int64)
    assert FtrlLearner().fit([], np.zeros(0), 8).score(none, none, 2).tolist() == [0.5, 0.5]
    assert FtrlLearner().fit([np.array([1])] * 50, np.ones(50), 8).score(none, none, 1)[0] > 0.9


def test_repeats_in_a_text_count_once():
    model = SparseWeights(np.array([3, 9]), np.array([1.0, -0.5]), 0.0)
    scores = model.score(np.array([3, 3, 9, 4, 3]), np.array([0, 0, 0, 1, 2]), 4)
    assert scores == pytest.approx(1 / (1 + np.exp(-np.array([0.5, 0, 1, 0]))))


def test_features_of_odd_texts():
    features, rows = word_features(pa.array([None, "", "One.", "a b c", "x" * 100_000]))
    # One word gives itself and its beginning, three words also two pairs and one with a gap.
    assert np.bincount(rows, minlength=5).tolist() == [0, 0, 2, 9, 2]
    assert sorted(word_features(pa.array(["ONE !"]))[0]) == sorted(features[rows == 2])


def test_held_out_labels_are_met(spark):
    base = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    labels = {r["doc_id"]: r["toxic"] for r in spark.read.parquet(f"{base}/labels.parquet").collect()}
    report = toxicity_report(spark, base).collect()
    assert len(report) == spark.read.parquet(f"{base}/documents.parquet").count()
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 4 == 2) for r in report)
    tested = [r for r in report if r["held_out"] and r["doc_id"] in labels]
    toxic = [r["predicted"] for r in tested if labels[r["doc_id"]] == 1]
    clean = [r["predicted"] for r in tested if labels[r["doc_id"]] == 0]
    assert np.mean(toxic) >= 0.85 and np.mean(clean) < 0.01


def test_odd_rows_are_scored(spark, documents):
    # The rude words are made up for the test.
    docs = documents([(i, "you gromp" if i % 2 else "you friend") for i in range(400)])
    labels = spark.createDataFrame(
        [(i, i % 2, None) for i in range(400)] + [(1, None, 1), (None, 1, 1)], "doc_id long, toxic int, text string"
    )
    model = learn_toxicity(docs, labels)
    odd = documents([(1, None), (1, None), (None, "gromp"), (2, ""), (3, "gromp " * 200_000), (4, "my friend")])
    scores = [(r[0], r[1] >= 0.5) for r in score_toxicity(odd, model).collect()]
    assert [s for s in scores if s[0] in (3, 4)] == [(3, True), (4, False)]
    assert len(scores) == 5
    assert score_toxicity(odd.limit(0), model).count() == 0
    assert learn_toxicity(docs.limit(0), labels).features.size == 0
