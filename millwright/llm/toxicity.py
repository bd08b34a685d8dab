"""Toxicity of texts, scored by a sparse linear model over hashed runs of words.

The features of a text are its words, the beginnings of its words (which endings and
compounds share), its pairs of neighbouring words and its pairs with one word skipped,
each hashed to one of about a million numbers.  The model is learned from labelled
documents; its few weights go to the executors, where whole texts are scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.llm.ftrl import FtrlLearner, SparseWeights
from millwright.llm.tables import text_table, texts_by_id
from millwright.llm.words import mix, slices, span_hashes, split_words

#: Features are hashed to numbers below this.
HASH_SIZE = 1 << 20
#: Bytes of a word that count as its beginning.
STEM_BYTES = 5
#: A text is called toxic from this score on.
TOXIC_SCORE = 0.3
#: Text measured at once, which bounds a task's memory.
SLICE_BYTES = 1 << 20

#: Words are made of ASCII letters and digits, apostrophes and all characters beyond ASCII.
_APART = np.ones(256, bool)
_APART[[*range(48, 58), *range(65, 91), *range(97, 123), 39, *range(128, 256)]] = False
_SALT = np.uint64(0x9E3779B97F4A7C15)


def word_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of a text column and the row each belongs to, repeats included."""
    words = split_words(texts, lower=True, apart=_APART)
    hashes, rows = words.hashes(), words.row_of()
    stems = span_hashes(words.data, words.start, np.minimum(words.end, words.start + STEM_BYTES))
    parts, owners = [hashes, mix(stems + _SALT)], [rows, rows]
    for gap in (1, 2):
        together = rows[gap:] == rows[:-gap]
        parts.append(mix(hashes[:-gap] * _SALT + hashes[gap:] + np.uint64(gap))[together])
        owners.append(rows[gap:][together])
    return (np.concatenate(parts) % np.uint64(HASH_SIZE)).astype(np.int64), np.concatenate(owners)


def held_out(id_column: str = "doc_id") -> Column:
    """Whether a document's label is kept for testing: one id in four, by checksum."""
    return F.crc32(F.col(id_column).cast("string")) % 4 == 2


def learn_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    most_labels: int = 10_000,
    id_column: str = "doc_id",
    text_column: str = "text",
    learner: FtrlLearner = FtrlLearner(),
) -> SparseWeights:
    """Learn from at most ``most_labels`` labelled documents, chosen and ordered by a hash of their id.

    Held-out ids and null labels are never used.  Only the hashed features of the chosen
    documents leave the executors; the parameter bounds how many documents these are.
    """
    chosen = (
        labels.select(F.col(id_column).cast("long").alias("id"), F.col("toxic").cast("int").alias("toxic"))
        .filter(F.col("toxic").isin(0, 1) & ~held_out("id"))
        .orderBy(F.xxhash64("id"), "id", "toxic")
        .limit(most_labels)
    )
    texts = texts_by_id(docs, id_column, text_column).join(F.broadcast(chosen), "id")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                features, rows = word_features(part["text"])
                row, feature = np.divmod(np.unique(rows * HASH_SIZE + features), HASH_SIZE)
                at = np.searchsorted(row, np.arange(len(part) + 1))
                sets = pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(feature, pa.int32()))
                yield pa.record_batch({"id": part["id"], "toxic": part["toxic"], "features": sets})

    measured = texts.select("id", "toxic", "text").mapInArrow(measure, "id long, toxic int, features array<int>")
    table = measured.orderBy(F.xxhash64("id"), "id", "toxic", F.hash("features")).toArrow()
    sets = [s.values.to_numpy() for s in table["features"]]
    return learner.fit(sets, table["toxic"].to_numpy(), HASH_SIZE)


def score_toxicity(
    docs: DataFrame, model: SparseWeights, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per document: its id and ``score``, the chance between 0 and 1 that it is toxic.

    Null texts are scored as empty ones.  Rows without an id are left out, repeated
    rows are each scored, and no column but the text plays a part.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                yield pa.record_batch({"id": part["id"], "score": model.score(*word_features(part["text"]), len(part))})

    out = texts_by_id(docs, id_column, text_column).mapInArrow(score, "id long, score double")
    return out.withColumnRenamed("id", id_column)


def toxicity_report(spark: SparkSession, base: str) -> DataFrame:
    """Score and predicted label of every document, and whether its own label was held out."""
    docs = text_table(spark, base, "documents")
    scored = score_toxicity(docs, learn_toxicity(docs, text_table(spark, base, "labels")))
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted")
    )
