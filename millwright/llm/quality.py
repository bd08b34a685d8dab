"""Quality of texts, scored by an additive model over counts that any language has.

The features describe the shape of a text: how long its words are, how many repeat,
how much of it is capitals, digits or symbols.  They are counted over the whole text
with numpy.  The model is learned from labelled documents, then adds up table
entries for every document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.llm.additive import AdditiveModel, fit
from millwright.llm.tables import text_table, texts_by_id
from millwright.llm.words import bytes_of, distinct, mix, slices, split_words

#: Text measured at once; a task's arrays take about 50 times as much memory.
SLICE_BYTES = 1 << 20

FEATURES = (
    "log_words",
    "word_length",
    "capitals",
    "digits",
    "symbols",
    "other_scripts",
    "words_per_line",
    "repeats_of_the_word_before",
    "distinct_words",
    "words_without_letters",
    "words_ending_in_a_stop",
    "short_words",
)


def _table(chars: bytes) -> np.ndarray:
    out = np.zeros(256, bool)
    out[list(chars)] = True
    return out


_CAPITAL = _table(bytes(range(65, 91)))
_DIGIT = _table(b"0123456789")
_SYMBOL = _table(b"#$%&*+/<=>@[\\]^_`{|}~!")
_OTHER = _table(bytes(range(128, 256)))
_STOP = _table(b".!?")
_LETTER = _table(bytes([*range(65, 91), *range(97, 123), *range(128, 256)]))


def features(texts: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` per text; a null or empty text has zeros."""
    data, at = bytes_of(texts)
    words = split_words(texts)
    rows, n_rows = words.row_of(), len(texts)
    size = np.maximum(np.diff(at), 1)
    n = np.diff(words.rows)

    def per_byte(kind: np.ndarray) -> np.ndarray:
        places = np.flatnonzero(kind[data])
        return np.diff(np.searchsorted(places, at)) / size

    def per_word(hit: np.ndarray) -> np.ndarray:
        return np.bincount(rows[hit], minlength=n_rows) / np.maximum(n, 1)

    hashes = words.hashes()
    again = np.zeros(len(hashes), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (rows[1:] == rows[:-1])
    first = np.zeros(len(hashes), bool)
    first[distinct(mix(hashes + rows.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))[0]] = True
    letters = np.concatenate([[0], np.cumsum(_LETTER[data], dtype=np.int64)])
    length = words.end - words.start
    lines = np.diff(np.searchsorted(np.flatnonzero(data == 10), at)) + 1
    last = data[words.end - 1] if len(length) else np.zeros(0, np.uint8)
    return np.column_stack(
        [
            np.log1p(n),
            np.bincount(rows, length, n_rows) / np.maximum(n, 1),
            per_byte(_CAPITAL),
            per_byte(_DIGIT),
            per_byte(_SYMBOL),
            per_byte(_OTHER),
            n / lines,
            per_word(again),
            per_word(first),
            per_word(letters[words.end] == letters[words.start]),
            per_word(_STOP[last]),
            per_word(length <= 3),
        ]
    )


def held_out(id_column: str = "doc_id") -> Column:
    """Whether a document's label is kept for testing: one id in three, by checksum."""
    return F.crc32(F.col(id_column).cast("string")) % 3 == 1


def learn_quality(
    docs: DataFrame, labels: DataFrame, most_labels: int = 20_000, id_column: str = "doc_id", text_column: str = "text"
) -> AdditiveModel:
    """Fit the model on at most ``most_labels`` labelled documents, chosen by a hash of their id.

    Held-out ids and null labels are never used.  The chosen ids and their features
    are the only rows that leave the executors, and the parameter bounds them.
    """
    chosen = (
        labels.select(F.col(id_column).cast("long").alias("id"), F.col("quality").cast("int").alias("quality"))
        .filter(F.col("quality").isin(0, 1) & ~held_out("id"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(most_labels)
    )
    texts = texts_by_id(docs, id_column, text_column).join(F.broadcast(chosen), "id")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                values = pa.FixedSizeListArray.from_arrays(pa.array(features(part["text"]).ravel()), len(FEATURES))
                yield pa.record_batch({"quality": part["quality"], "features": values.cast(pa.list_(pa.float64()))})

    table = texts.select("quality", "text").mapInArrow(measure, "quality int, features array<double>").toArrow()
    rows = np.array(table["features"].to_pylist(), float).reshape(-1, len(FEATURES))
    return fit(rows, table["quality"].to_numpy())


def score_quality(
    docs: DataFrame, model: AdditiveModel, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per document: its id and ``score``, the chance between 0 and 1 that it is good.

    Null texts are scored as empty ones.  Rows without an id are left out, repeated
    rows are each scored, and no column but the text plays a part.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                yield pa.record_batch({"id": part["id"], "score": model.score(features(part["text"]))})

    out = texts_by_id(docs, id_column, text_column).mapInArrow(score, "id long, score double")
    return out.withColumnRenamed("id", id_column)


def quality_report(spark: SparkSession, base: str) -> DataFrame:
    """Score and predicted label of every document, and whether its own label was held out."""
    docs = text_table(spark, base, "documents")
    scored = score_quality(docs, learn_quality(docs, text_table(spark, base, "labels")))
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def good_documents(docs: DataFrame, model: AdditiveModel, text_column: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text the model finds good."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text_column, SLICE_BYTES):
                yield part.filter(pa.array(model.score(features(part[text_column])) >= 0.5))

    return docs.mapInArrow(keep, docs.schema)
