"""The boundary set against plain lists, and rearranged texts against a word-by-word version."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from millwright.llm.boundaries import ArrayContainer, BitmapContainer, BoundarySet, RunContainer
from millwright.llm.fill_middle import fill_in_middle, fill_in_middle_report, restored

UNITS = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


@pytest.mark.parametrize(
    "positions, kind",
    [
        (np.arange(0, 60_000, 97), ArrayContainer),
        (np.arange(0, 60_000, 2), BitmapContainer),
        (np.arange(5, 50_000), RunContainer),
        (np.array([65_535]), ArrayContainer),
    ],
)
def test_each_container_selects(positions, kind):
    known = BoundarySet(positions)
    assert isinstance(known.containers[0], kind)
    assert (known.select(np.arange(len(positions))) == positions).all()


def test_selection_over_many_containers():
    random = np.random.default_rng(5)
    far = np.unique(np.concatenate([random.integers(0, 1 << 22, 90_000), np.arange(300_000, 420_000)]))
    known = BoundarySet(far)
    asked = random.integers(0, len(far), 5000)
    assert len(known) == len(far) and (known.select(asked) == far[asked]).all()
    assert len(BoundarySet(np.zeros(0, np.int64))) == 0


def plainly(doc_id, text):
    """The same rearrangement, unit by unit."""
    units = UNITS.findall(text or "")
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    h = [int(digest[k : k + 8], 16) for k in (0, 8, 16, 24)]
    one, two = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:one]), "".join(units[one:two]), "".join(units[two:])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text or ""
    if h[3] % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_are_cut_at_words_and_turn_back(spark, documents):
    texts = [None, "", " ", "\n\n", "a", " a", "a ", "é ü\t ß x  ", "one two three", "no <P> here", "<M>", "日本 語 🙂 x"]
    docs = documents(texts * 12 + ["w  " * 150_000, "x" * 300_000])
    got = fill_in_middle(docs).withColumn("back", restored(F.col("output"), F.col("form")))
    given = {r["doc_id"]: r["text"] for r in docs.collect()}
    rows = got.collect()
    assert len(rows) == len(given) and {r["form"] for r in rows} == {"plain", "psm", "spm"}
    for r in rows:
        assert tuple(r)[1:6] == plainly(r["doc_id"], given[r["doc_id"]])
        assert r["back"] == (given[r["doc_id"]] or "")


def test_repeated_rows_missing_ids_and_empty_tables(documents):
    docs = documents([(5, "a b c"), (5, "a b c"), (None, "a"), (-3, "x y")])
    rows = sorted(tuple(r) for r in fill_in_middle(docs).fillna(-1).collect())
    assert len(rows) == 3 and rows[1] == rows[2]
    assert fill_in_middle(docs.limit(0)).count() == 0


def test_every_document_is_restored(spark, sf0001):
    docs = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    report = fill_in_middle_report(spark, sf0001).collect()
    assert len(report) == len(docs)
    for r in report:
        made = plainly(r["doc_id"], docs[r["doc_id"]])
        assert tuple(r)[1:5] == made[:4]
        assert r["output_sha256"] == hashlib.sha256(made[4].encode()).hexdigest()
        assert r["restored_sha256"] == hashlib.sha256((docs[r["doc_id"]] or "").encode()).hexdigest()
