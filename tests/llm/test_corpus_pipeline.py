"""The whole pipeline on the small tables."""

from __future__ import annotations

from corpus_pipeline import STAGES, run
from millwright.llm.tables import text_table
from millwright.session import cut_lineage


def test_pipeline_keeps_rows_of_the_input(spark, sf001):
    docs = text_table(spark, sf001, "documents")
    kept = docs
    for _, stage in STAGES[:-1]:
        before, kept = kept.count(), cut_lineage(stage(spark, kept, sf001))
        assert kept.columns == docs.columns and 0 < kept.count() <= before
    assert kept.exceptAll(docs).isEmpty()
    tokens = run(spark, sf001)
    assert tokens.count() == kept.count() and set(tokens.columns) == {"doc_id", "ids"}
