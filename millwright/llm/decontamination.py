"""Benchmark passages in training documents, found through spaced seeds.

A seed is a pattern over consecutive words that looks at five of them and ignores
the rest, so a passage is still found when some of its words were replaced.  The
seeds of the benchmark, hashed, are joined with those of every document.  Around each
hit the benchmark item is laid beside the document, and the passage counts when ten
of thirteen consecutive words agree.  Everything is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.llm.tables import text_table
from millwright.operators.joins import broadcast_if_small

#: The word positions each seed looks at.  However the words that may differ are spread, one of these lies between them.
SEEDS = ((0, 1, 2, 4, 5), (0, 1, 2, 8, 9), (0, 1, 3, 5, 6))
WINDOW, AGREEING = 13, 10
#: Shorter items must stand word for word.
SHORTEST_VARIED = 10


def _word_hashes(text: Column) -> Column:
    """Hashes of a text's words in lower case; a null or blank text has one empty word."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\x0b\x0c\r"))
    words = F.split(F.lower(trimmed), "[ \\t-\\r]+")
    return F.transform(words, lambda w: F.xxhash64(w))


def _total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda a, b: a + b)


def _seeded(texts: DataFrame, seeds: list[tuple[int, ...]]) -> DataFrame:
    """``id, n, place, number, seed``: the hash of every seed laid at every word of every text of ``n`` words."""
    # The outer forms keep Spark from testing the arrays' size below, where it would make them again word by word.
    placed = texts.select("id", "words", F.posexplode_outer("words").alias("place", "word"))
    hashes = [
        F.xxhash64(F.lit(number), *(F.get("words", F.col("place") + o) for o in looked_at))
        for number, looked_at in enumerate(seeds)
    ]
    return placed.select(
        "id", F.size("words").alias("n"), "place", F.posexplode_outer(F.array(*hashes)).alias("number", "seed")
    )


def benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    most_seeds: int = 2_000_000,
) -> DataFrame:
    """One row per document and benchmark item found in it: ``at`` and ``matching_words``.

    ``at`` is the word of the document that the item's first word falls on (it can lie
    before the first), ``matching_words`` how many of the item's words stand in their
    place.  A passage counts when 10 of 13 consecutive words agree, or as large a share
    of a shorter item; items of fewer than ten words count when all their words agree.
    Null and blank texts hold nothing, and rows without an id are left out.  The
    benchmark's seeds are broadcast only while there are at most ``most_seeds``; beyond
    that the join shuffles.
    """
    texts = docs.select(F.col(id_column).alias("id"), _word_hashes(F.col(text_column)).alias("words")).filter("id is not null")
    items = (
        benchmark.filter(F.col(item_text_column).rlike("[^ \\t-\\r]"))
        .select(F.col(item_column).alias("id"), _word_hashes(F.col(item_text_column)).alias("words"))
        .filter("id is not null")
    )
    # Every length of short items needs a seed of its own, which looks at all words.
    short = items.select(F.size("words").alias("n")).filter(F.col("n") < SHORTEST_VARIED).distinct().collect()
    seeds = [*SEEDS, *(tuple(range(n)) for n in sorted(r["n"] for r in short))]
    span = F.get(F.array(*(F.lit(looked_at[-1] + 1) for looked_at in seeds)), F.col("number"))
    fits = F.when(F.col("number") < len(SEEDS), F.col("n") >= SHORTEST_VARIED).otherwise(F.col("n") == span)
    sought = (
        _seeded(items, seeds)
        .filter(fits & (F.col("place") + span <= F.col("n")))
        .select(F.col("id").alias("item"), "seed", F.col("place").alias("item_at"), F.col("n").alias("item_n"))
        .distinct()
    )
    # A short item is the same wherever it stands, so its first place is enough.
    shift = F.col("place") - F.col("item_at")
    hits = (
        _seeded(texts, seeds)
        .select("id", "place", "seed")
        .join(broadcast_if_small(sought, most_seeds), "seed")
        .groupBy("id", "item", F.when(F.col("item_n") >= SHORTEST_VARIED, shift).alias("varied"))
        .agg(F.min(shift).alias("shift"), F.first("item_n").alias("item_n"))
        .drop("varied")
    )
    # A text can be hit at each of its words, so a hit carries only the words that the item covers.
    before = F.greatest(-F.col("shift"), F.lit(0))
    covered = F.slice("words", F.greatest("shift", F.lit(0)) + 1, F.col("item_n") - before)
    found = (
        texts.join(broadcast_if_small(hits, most_seeds), "id")
        .select("id", "item", "shift", before.alias("before"), covered.alias("covered"))
        .join(items.select(F.col("id").alias("item"), F.col("words").alias("item_words")), "item")
    )
    same = F.transform(
        "item_words",
        lambda w, i: F.when(
            (i >= F.col("before")) & (F.get(F.col("covered"), F.greatest(i - F.col("before"), F.lit(0))) == w), 1
        ).otherwise(0),
    )
    length = F.least(F.size("same"), F.lit(WINDOW))
    agreeing = F.when(length < SHORTEST_VARIED, length).otherwise(F.ceil(length * AGREEING / WINDOW))
    starts = F.sequence(F.lit(1), F.size("same") - length + 1)
    laid = found.select("id", "item", "shift", same.alias("same")).select(
        F.col("id").alias(id_column),
        F.col("item").alias(item_column),
        F.exists(starts, lambda s: _total(F.slice("same", s, length)) >= agreeing).alias("passes"),
        _total(F.col("same")).alias("matching_words"),
        (-F.col("shift")).alias("back"),
    )
    # Of several places where an item lies in a document, the fullest and then the first is told.
    best = laid.groupBy(id_column, item_column).agg(F.max(F.struct("passes", "matching_words", "back")).alias("best"))
    return best.filter("best.passes").select(
        id_column, item_column, (-F.col("best.back")).alias("at"), "best.matching_words"
    )


def benchmark_overlap_report(spark: SparkSession, base: str) -> DataFrame:
    """Every benchmark item that stands in a document."""
    return benchmark_overlaps(text_table(spark, base, "documents"), text_table(spark, base, "benchmark"))


def without_benchmark_text(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` that hold no benchmark passage."""
    leaking = benchmark_overlaps(docs, benchmark, id_column).select(id_column).distinct()
    return docs.join(leaking, id_column, "left_anti").select(docs.columns)
