"""Rearranges texts so that a model learns to fill in a missing middle.

A text is cut at two of its word boundaries into prefix, middle and suffix, and the
middle is moved to the end behind markers.  The boundaries of all texts of a column
stand in one compressed set, which yields both cuts of every text by their rank.
Where the cuts lie and which form a text gets depend on its id alone, so a repeated
run makes the same output.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.llm.boundaries import BoundarySet
from millwright.llm.tables import text_table, texts_by_id
from millwright.llm.words import bytes_of, slices, split_words

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
#: Of 100 texts, so many are rearranged; of 100 rearranged ones, so many begin with the suffix.
REARRANGED, SUFFIX_FIRST = 50, 80
#: Text cut at once, which bounds a task's memory.
SLICE_BYTES = 4 << 20


def boundaries(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Byte positions in a text column where units end, and the ``n + 1`` offsets of the texts in them.

    A unit is a word with the white space before it, or the white space after the last word.
    """
    words = split_words(texts)
    _, at = bytes_of(texts)
    last = np.zeros(len(texts), np.int64)
    some = np.diff(words.rows) > 0
    last[some] = words.end[words.rows[1:][some] - 1]
    # White space at the end of a text is a unit of its own; without words it is the only one.
    tail = np.flatnonzero(np.where(some, last, at[:-1]) < at[1:])
    ends = np.insert(words.end, words.rows[tail + 1], at[tail + 1])
    rows = words.rows + np.searchsorted(tail, np.arange(len(at)))
    return ends, rows


def draws(doc_id: int, seed: int) -> list[int]:
    """Four numbers below 2**32 that an id and a seed stand for."""
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).digest()
    return [int.from_bytes(digest[k : k + 4]) for k in (0, 4, 8, 12)]


def _rearranged(part: pa.RecordBatch, seed: int) -> pa.RecordBatch:
    texts = part["text"]
    data, at = bytes_of(texts)
    ends, rows = boundaries(texts)
    units = np.diff(rows)
    drawn = np.array([draws(i, seed) for i in part["id"].to_pylist()], np.int64).reshape(-1, 4)
    ranks = np.sort(drawn[:, :2] % (units + 1)[:, None], axis=1)
    known = BoundarySet(ends)
    # A cut after no unit lies where the text begins; any other one behind the unit of that rank.
    cuts = np.repeat(at[:-1, None], 2, axis=1)
    inside = ranks > 0
    cuts[inside] = known.select((rows[:-1, None] + ranks - 1)[inside])
    letters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    whole, forms, out = data.tobytes(), [], []
    for begin, one, two, end, (_, _, share, order) in zip(at[:-1], cuts[:, 0], cuts[:, 1], at[1:], drawn):
        text = whole[begin:end]
        if not text or share % 100 >= REARRANGED or any(m in text for m in (PREFIX, SUFFIX, MIDDLE)):
            forms.append("plain")
            out.append(text)
            continue
        prefix, middle, suffix = PREFIX + whole[begin:one], MIDDLE + whole[one:two], SUFFIX + whole[two:end]
        spm = order % 100 < SUFFIX_FIRST
        forms.append("spm" if spm else "psm")
        out.append(suffix + prefix + middle if spm else prefix + suffix + middle)
    plain = np.array([f == "plain" for f in forms], bool)
    return pa.record_batch(
        {
            "id": part["id"],
            "n": pa.array(units, pa.int64()),
            "form": pa.array(forms, pa.string()),
            "prefix_chars": pa.array(letters[cuts[:, 0]] - letters[at[:-1]], pa.int64(), mask=plain),
            "middle_chars": pa.array(letters[cuts[:, 1]] - letters[cuts[:, 0]], pa.int64(), mask=plain),
            "output": pa.array(out, pa.binary()).cast(pa.string()),
        }
    )


def fill_in_middle(docs: DataFrame, seed: int = 42, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``n`` units, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    The form is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) or
    ``plain``, the text as it was.  A text that holds one of the markers stays plain, so
    every output can be turned back.  A null text counts as empty and stays plain.  Rows
    without an id are left out, rows that repeat an id get the same draws, and other
    columns are ignored.
    """

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                yield _rearranged(part, seed)

    out = texts_by_id(docs, id_column, text_column).mapInArrow(
        rearrange, "id long, n long, form string, prefix_chars long, middle_chars long, output string"
    )
    return out.withColumnRenamed("id", id_column)


def restored(output: Column, form: Column) -> Column:
    """The text that an output of :func:`fill_in_middle` was made from."""
    parts = F.split(output, "|".join(m.decode() for m in (PREFIX, SUFFIX, MIDDLE)), -1)
    return (
        F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(output)
    )


def fill_in_middle_report(spark: SparkSession, base: str) -> DataFrame:
    """Where every document is cut, and digests of its rearranged and its restored text."""
    return fill_in_middle(text_table(spark, base, "documents")).select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
