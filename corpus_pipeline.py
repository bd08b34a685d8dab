"""A training corpus from raw documents: five stages, each written before the next reads it.

Every stage is a function of (spark, docs, base), where ``base`` is the folder that also
holds the labels and the benchmark.  The first four keep or drop whole rows; the last
returns the tokens of what is left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millwright.llm.decontamination import without_benchmark_text
from millwright.llm.exact_copies import without_exact_copies
from millwright.llm.near_copies import without_near_copies
from millwright.llm.pieces import default_model, encode_pieces
from millwright.llm.quality import good_documents, learn_quality
from millwright.llm.tables import text_table
from millwright.session import scratch_path


def keep_good(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that the quality model, learned from the labelled ones, does not reject."""
    return good_documents(docs, learn_quality(docs, text_table(spark, base, "labels")))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group of equal texts."""
    return without_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group of near duplicates, by runs of five words."""
    return without_near_copies(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return without_benchmark_text(docs, text_table(spark, base, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Ids and tokens of the documents."""
    return encode_pieces(docs, default_model())


STAGES = [
    ("quality", keep_good),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark text", drop_benchmark_text),
    ("tokens", encode),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents of ``base``; each result is a table in the shared checkpoint folder."""
    docs = text_table(spark, base, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, base).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
