"""Documents as token ids in binary shard files, one wavelet matrix per shard.

Documents are dealt out by ranges of their id, so the shards in order hold the
documents in order.  A task encodes its range with the ``tokenizers`` library and
writes one file.  The tokenizer drops white space between words, which makes the
ids of a text those of its words in turn; each distinct word is encoded once.
Files appear under their final name only when complete, and a repeated task writes
the same bytes again, so lost executors do no harm.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millwright.llm.tables import parts_for, text_table, texts_by_id
from millwright.llm.wavelet import WaveletMatrix, build
from millwright.llm.words import UnitStore, gathered, slices, split_words
from millwright.session import cut_lineage, scratch_path

#: Written after the last token of every document.
END_ID = 1

_stores: dict[str, UnitStore] = {}


def word_store(tokenizer_file: str) -> UnitStore:
    """This Python worker's word encodings for a tokenizer: ids as little-endian 32-bit integers."""
    if tokenizer_file not in _stores:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(tokenizer_file)

        def encode(words: list[bytes]) -> pa.LargeBinaryArray:
            made = tokenizer.encode_batch_fast([w.decode() for w in words], add_special_tokens=False)
            ids = [e.ids for e in made]
            offsets = np.concatenate([[0], np.cumsum([len(i) for i in ids])]) * 4
            flat = np.fromiter((x for i in ids for x in i), "<u4", offsets[-1] // 4)
            return pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), len(ids), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(flat)]
            )

        _stores[tokenizer_file] = UnitStore(encode)
    return _stores[tokenizer_file]


def encode_texts(texts: pa.Array, tokenizer_file: str, end_id: int = END_ID) -> tuple[np.ndarray, np.ndarray]:
    """Ids of a column of texts end to end, an end id after each, and the number of ids of each."""
    words = split_words(texts)
    data, at = gathered(*word_store(tokenizer_file).look_up(words), words.rows)
    ids, at = np.frombuffer(data, "<u4"), at // 4
    return np.insert(ids[at[0] : at[-1]], at[1:] - at[0], end_id), np.diff(at) + 1


def write_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    end_id: int = END_ID,
    shard_bytes: int = 32 << 20,
) -> DataFrame:
    """Write all documents to ``folder`` and return one row per shard: ``shard, path, n_tokens, start``.

    A null text counts as empty and is written as its end id alone.  Rows without an
    id are left out; rows that share an id stand side by side.  An empty table makes
    no file.  ``start`` is the number of ids in all earlier shards; ``shard_bytes`` is about how much text goes into a file.
    The folder must be one that all executors and the reader share.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, sizes, names = [], [], []
        for batch in batches:
            for part in slices(batch, "text"):
                tokens, n = encode_texts(part["text"], tokenizer_file, end_id)
                ids.append(tokens.astype(np.uint16) if tokens.max(initial=0) < 1 << 16 else tokens)
                sizes.append(n)
                names.append(part["id"].to_numpy())
        if not ids:
            return
        tokens, shard = np.concatenate(ids), TaskContext.get().partitionId()
        bits = max(1, int(tokens.max()).bit_length())
        data = build(tokens, {"doc_id": np.concatenate(names), "n_tokens": np.concatenate(sizes)}, bits)
        store, root = fs.FileSystem.from_uri(folder)
        path = f"{root}/tokens-{shard:06d}.wm"
        store.create_dir(root, recursive=True)
        unfinished = f"{root}/.{uuid.uuid4().hex}"
        with store.open_output_stream(unfinished) as out:
            out.write(data)
        store.move(unfinished, path)
        yield pa.record_batch({"shard": [shard], "path": [os.path.basename(path)], "n_tokens": [len(tokens)]})

    texts = texts_by_id(docs, id_column, text_column)
    dealt = texts.repartitionByRange(parts_for(texts, "text", shard_bytes), "id").sortWithinPartitions("id")
    # One row per file: the running total over them is small whatever the corpus.
    shards = cut_lineage(dealt.mapInArrow(write, "shard long, path string, n_tokens long"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return shards.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def open_shard(folder: str, path: str) -> WaveletMatrix:
    """A shard file, for access by position, counting and occurrence lookup."""
    store, root = fs.FileSystem.from_uri(folder)
    with store.open_input_stream(f"{root}/{path}") as file:
        return WaveletMatrix(file.read())


def read_shards(shards: DataFrame, folder: str) -> DataFrame:
    """One row per document of the files: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist()):
                file = open_shard(folder, path)
                sizes = file.rows["n_tokens"]
                ends = np.cumsum(sizes)
                tokens = file.tokens()
                sums = [zlib.crc32(tokens[e - n : e].astype("<u4")) for n, e in zip(sizes, ends)]
                yield pa.record_batch(
                    {
                        "doc_id": file.rows["doc_id"],
                        "start": start + ends - sizes,
                        "n_tokens": sizes,
                        "ids_crc32": pa.array(sums, pa.int64()),
                    }
                )

    rows = shards.select("path", "start").repartition(max(1, shards.count()))
    return rows.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_shard_report(spark: SparkSession, base: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write every document as tokens to the shared folder and report what the files hold.

    ``tokenizer_file`` defaults to ``word_bpe_49k.json`` in the folder that the
    environment variable ``TOKENIZER_DIR`` names.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder = scratch_path(spark, "tokens")
    return read_shards(write_shards(text_table(spark, base, "documents"), folder, tokenizer_file), folder)
