"""How the tokens of two tokenizers correspond, over a whole corpus.

Every document is cut into groups of tokens that cover the same bytes in both
vocabularies, and the tokens of a group are linked.  How many documents hold an id pair
linked tells a regular correspondence from a chance one.  Texts are encoded in units
between blanks, each distinct unit once per Python worker while it is remembered.

Encoding is the costly part, so it is done once and each document's linked pairs are kept
on disk: first they are counted over the corpus, then each document looks up its own.  The
counts of frequent pairs, up to a stated number, are sent to the executors; all other pairs
are joined with their counts.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.llm.pieces import default_model
from millwright.llm.tables import text_table, texts_by_id
from millwright.llm.token_spans import NUMBERS, TokenSpans, blank_units
from millwright.llm.words import UnitStore, bytes_of, slices, spans
from millwright.session import cut_lineage

#: Text aligned at once, which bounds a task's memory.
SLICE_BYTES = 1 << 20
_aligners: dict[tuple[str, str], TokenSpans] = {}
_stores: dict[tuple[str, str], UnitStore] = {}


def aligner(files: tuple[str, str]) -> TokenSpans:
    """This Python worker's pair of tokenizers."""
    if files not in _aligners:
        _aligners[files] = TokenSpans(*files)
    return _aligners[files]


def _store(files: tuple[str, str]) -> UnitStore:
    """This worker's memory of encoded units."""
    if files not in _stores:
        _stores.clear()
        _stores[files] = UnitStore(aligner(files).encode_units, 600_000)
    return _stores[files]


class _Slice:
    """The units of a text column: numbers and links of each distinct one, and which of them every text holds."""

    def __init__(self, texts: pa.Array, store: UnitStore):
        words = blank_units(texts)
        units, which = store.look_up(words)
        used, which = np.unique(which, return_inverse=True)
        self.data, at = bytes_of(units.take(pa.array(used)))
        row = words.row_of()
        head = at[:-1, None] + np.arange(8 * len(NUMBERS))
        self.numbers = np.ascontiguousarray(self.data[head]).view("<i8").reshape(-1, len(NUMBERS))
        self.links_at = at[:-1] + 8 * len(NUMBERS)
        self.text_at, self.text_end = self.links_at + 8 * self.numbers[:, -1], at[1:]
        # One unit that a tokenizer does not give back leaves its whole text without tokens.
        odd = np.zeros(len(texts), bool)
        odd[row[self.numbers[which, NUMBERS.index("n_groups")] == 0]] = True
        self.which, self.row = which[~odd[row]], row[~odd[row]]
        self.n_rows = len(texts)

    def totals(self) -> np.ndarray:
        """The numbers of each text."""
        out = np.zeros((self.n_rows, len(NUMBERS)), np.int64)
        np.add.at(out, self.row, self.numbers[self.which])
        return out

    def pairs(self, n_pairs: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The distinct linked pairs of each text, how often each is linked, and where the texts begin in them."""
        data, at = bytes_of(spans(self.data, self.links_at, self.text_at))
        places, owner = _expand(self.which, at // 8)
        found, times = np.unique(self.row[owner] * n_pairs + data.view("<i8")[places], return_counts=True)
        row, pair = np.divmod(found, n_pairs)
        return pair, times, np.searchsorted(row, np.arange(self.n_rows + 1))

    def digests(self) -> list[str]:
        """The hashed groups of each text; nothing for texts without tokens."""
        data, at = bytes_of(spans(self.data, self.text_at, self.text_end))
        data, rows, out = data.tobytes(), np.searchsorted(self.row, np.arange(self.n_rows + 1)), []
        begin, end, which = at[:-1].tolist(), at[1:].tolist(), self.which.tolist()
        for one, last in zip(rows[:-1], rows[1:]):
            text = b"".join([data[begin[u] : end[u]] for u in which[one:last]])
            out.append(hashlib.sha256(text[:-1]).hexdigest() if text else "")
        return out


def _expand(which: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For lists with offsets ``at``: places of all entries of the lists ``which``, and which one each came from."""
    size = (at[1:] - at[:-1])[which]
    owner = np.repeat(np.arange(len(which)), size)
    return np.arange(len(owner)) + np.repeat(at[:-1][which] - (np.cumsum(size) - size), size), owner


def linked_pairs(texts: DataFrame, files: tuple[str, str]) -> DataFrame:
    """Token numbers and hashed groups of each text (``id``, ``text``), with its distinct linked ``pairs`` and their ``times``."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                units = _Slice(part["text"], _store(files))
                pairs, times, begins = units.pairs(aligner(files).n_pairs)
                begins = pa.array(begins, pa.int32())
                columns = dict(zip(NUMBERS, units.totals().T)) | {"groups_sha256": units.digests()}
                columns |= {"pairs": pa.ListArray.from_arrays(begins, pa.array(pairs))}
                yield pa.record_batch({"id": part["id"]} | columns | {"times": pa.ListArray.from_arrays(begins, pa.array(times))})

    numbers = ", ".join(f"{n} long" for n in NUMBERS)
    return texts.mapInArrow(encode, f"id long, {numbers}, groups_sha256 string, pairs array<long>, times array<long>")


def count_pairs(linked: DataFrame, b_size: int) -> DataFrame:
    """Columns ``pair``, ``docs`` and ``best``: how many texts hold an id pair, and if no pair of its first id is in more."""
    counts = linked.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("docs"))
    counts = cut_lineage(counts.withColumn("a", F.expr(f"pair div {b_size}")), as_table=True)
    most = counts.groupBy("a").agg(F.max("docs").alias("most"))
    return counts.join(most, "a").select("pair", "docs", (F.col("docs") == F.col("most")).alias("best"))


@dataclass
class PairCounts:
    """Sorted id pairs with the documents that hold them linked, and whether that is the most for their first id."""

    pairs: np.ndarray
    docs: np.ndarray
    best: np.ndarray

    def look_up(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which of ``pairs`` are known here, their documents and whether they are best; 0 and false for others."""
        if not len(self.pairs):
            return np.zeros(len(pairs), bool), np.zeros(len(pairs), np.int64), np.zeros(len(pairs), bool)
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        known = self.pairs[at] == pairs
        return known, np.where(known, self.docs[at], 0), known & self.best[at]


def _frequent(counts: DataFrame, most: int) -> PairCounts:
    """The pairs in at least so many documents that no more than ``most`` of them are left."""
    sizes = counts.groupBy(F.floor(F.log2("docs")).alias("power")).count().orderBy(F.desc("power")).collect()
    total, least = 0, 64
    for power, n in sizes:
        total += n
        if total > most:
            break
        least = power
    table = counts.filter(F.col("docs") >= F.lit(2.0**least)).toArrow().sort_by("pair")
    return PairCounts(*[table[c].to_numpy() for c in ("pair", "docs", "best")])


def align_tokens(
    docs: DataFrame,
    a_file: str,
    b_file: str,
    most_sent: int = 2_000_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per document: how its tokens in two vocabularies group, and how regular their links are.

    ``a_file`` is a byte-level ``tokenizers`` file, which encodes a blank and the text;
    ``b_file`` a SentencePiece model that puts a blank before the text.  Returned are the
    tokens ``n_a`` and ``n_b``, ``n_groups``, ``n_links``, those links whose pair is the most
    widespread of its first id (``n_best``), the sum over links of the documents that hold
    their pair (``count_sum``), and ``groups_sha256`` of the groups' ids.

    Texts that are null or empty, or that a tokenizer does not give back, have zeros and an
    empty digest.  Rows without an id are left out, repeated rows count each, and other
    columns are ignored.  At most ``most_sent`` pair counts are sent to the executors.
    """
    files = a_file, b_file
    linked = cut_lineage(linked_pairs(texts_by_id(docs, id_column, text_column), files), as_table=True)
    counts = cut_lineage(count_pairs(linked, aligner(files).b_size), as_table=True)
    known = docs.sparkSession.sparkContext.broadcast(_frequent(counts, most_sent))
    kept = ("id", *NUMBERS, "groups_sha256")

    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs, times = (batch[c].flatten().to_numpy() for c in ("pairs", "times"))
            begins = np.append(0, np.cumsum(pc.list_value_length(batch["pairs"]).to_numpy()))
            sure, docs, best = known.value.look_up(pairs)

            def per_text(values: np.ndarray) -> np.ndarray:
                return np.diff(np.append(0, np.cumsum(values))[begins])

            rest_at = pa.array(np.append(0, np.cumsum(~sure))[begins], pa.int32())
            rest = {c: pa.ListArray.from_arrays(rest_at, pa.array(v[~sure])) for c, v in (("rest", pairs), ("rest_times", times))}
            sums = {"n_best": per_text(times * best), "count_sum": per_text(times * docs)}
            yield pa.record_batch({c: batch[c] for c in kept} | sums | rest)

    numbers = ", ".join(f"{n} long" for n in NUMBERS)
    schema = f"id long, {numbers}, groups_sha256 string, n_best long, count_sum long, rest array<long>, rest_times array<long>"
    found = linked.mapInArrow(sum_up, schema)
    found = cut_lineage(found.withColumn("row", F.monotonically_increasing_id()), as_table=True)
    rest = (
        found.select("row", F.explode(F.arrays_zip("rest", "rest_times")).alias("one"))
        .select("row", F.col("one.rest").alias("pair"), F.col("one.rest_times").alias("links"))
        .join(counts, "pair")
        .groupBy("row")
        .agg(F.sum(F.col("links") * F.col("best").cast("long")).alias("more_best"), F.sum(F.col("links") * F.col("docs")).alias("more"))
    )
    return found.join(rest, "row", "left").select(
        F.col("id").alias(id_column),
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more", F.lit(0))).alias("count_sum"),
        "groups_sha256",
    )


def alignment_report(spark: SparkSession, base: str, a_file: str | None = None, b_file: str | None = None) -> DataFrame:
    """Alignment of every document between a byte-level and a SentencePiece vocabulary.

    The files default to ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in the folder that
    the environment variable ``TOKENIZER_DIR`` names.
    """
    a_file = a_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return align_tokens(text_table(spark, base, "documents"), a_file, b_file or default_model())
