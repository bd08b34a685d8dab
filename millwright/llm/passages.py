"""Passages that repeat across documents, located by Aho-Corasick automata and cut out.

A phrase is a run of 13 words.  The documents are dealt into parts of a few
megabytes.  Each part announces every distinct phrase once, by hash, with the
smallest document it starts in; sorting the announcements by hash tells each part
which of its phrases start in an earlier document elsewhere.  The part then joins the
phrases that recur into passages, compiles these, as sequences of words, into automata
and streams all of its documents through them to find every occurrence.  A phrase that a third of the corpus
shares is announced once per part, however many documents hold it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.llm.tables import parts_for, text_table, texts_by_id
from millwright.llm.words import Words, distinct, split_words, window_hashes

PHRASE_WORDS = 13
#: Words of passages per automaton; they fit the letters that a string can hold.
_AUTOMATON_WORDS = 500_000
_OTHER_WORD, _BREAK = 1, 2


class _Part:
    """The documents of a part by id, and their distinct phrases in the order of their hashes."""

    def __init__(self, table: pa.Table, size: int):
        self.table = table.sort_by("id").combine_chunks()
        texts = self.table["text"]
        self.words: Words = split_words(texts.chunk(0) if texts.num_chunks else pa.array([], pa.string()))
        ids = self.table["id"].to_numpy()
        # Rows that share an id share a rank, so none of them is earlier than another.
        self.rank = np.cumsum(np.concatenate([[0], ids[1:] != ids[:-1]])) if len(ids) else np.zeros(0, np.int64)
        self.word_hashes = self.words.hashes()
        hashes, self.at = window_hashes(self.word_hashes, self.words.rows, size)
        self.phrases, self.first, self.which = np.unique(hashes, return_index=True, return_inverse=True)
        self.word_row = self.words.row_of()
        self.phrase_rank = self.rank[self.word_row[self.at]] if len(self.at) else self.at
        self.ids = ids


def _pack(values: np.ndarray) -> bytes:
    """Eight-byte integers, compressed plane by plane of their bytes."""
    planes = np.ascontiguousarray(values.astype("<i8").view(np.uint8).reshape(-1, 8).T)
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def _unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view("<i8").ravel()


def _announce(part: _Part, number: int, buckets: int) -> pa.Table:
    """Per bucket of hashes: the part's phrases and the smallest document each starts in."""
    shift = np.uint64(64 - int(math.log2(buckets)))
    bucket = part.phrases >> shift if buckets > 1 else np.zeros(len(part.phrases), np.uint64)
    edges = np.searchsorted(bucket, np.arange(buckets + 1, dtype=np.uint64))
    rows = []
    for b in np.flatnonzero(np.diff(edges)):
        phrases = part.phrases[edges[b] : edges[b + 1]]
        owner = part.word_row[part.at[part.first[edges[b] : edges[b + 1]]]]
        documents, place = np.unique(owner, return_inverse=True)
        steps = np.diff(phrases.view(np.int64), prepend=0)
        rows.append((number, int(b), _pack(steps), _pack(part.ids[documents]), _pack(place)))
    columns = list(zip(*rows)) or [()] * 5
    names = ("part", "bucket", "phrases", "documents", "owners")
    types = (pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary())
    return pa.table({n: pa.array(c, t) for n, c, t in zip(names, columns, types)})


def _settle(table: pa.Table) -> pa.Table:
    """For every part in a bucket: which of its phrases start in a smaller document of another part."""
    rows = table.to_pylist()
    phrases = [np.cumsum(_unpack(r["phrases"])).view(np.uint64) for r in rows]
    owners = [_unpack(r["documents"])[_unpack(r["owners"])] for r in rows]
    every, owner = np.concatenate(phrases), np.concatenate(owners)
    order = np.argsort(every, kind="stable")
    begins = np.flatnonzero(np.concatenate([[True], every[order][1:] != every[order][:-1]]))
    smallest = np.minimum.reduceat(owner[order], begins)
    earlier = np.zeros(len(every), bool)
    earlier[order] = owner[order] > np.repeat(smallest, np.diff(begins, append=len(every)))
    ends = np.cumsum([len(p) for p in phrases])
    flags = [np.packbits(earlier[e - len(p) : e]).tobytes() for p, e in zip(phrases, ends)]
    return pa.table(
        {
            "part": table["part"],
            "bucket": table["bucket"],
            "n": pa.array([len(p) for p in phrases], pa.int64()),
            "earlier": pa.array(flags, pa.binary()),
        }
    )


def _letters(numbers: np.ndarray) -> np.ndarray:
    """Code points for word numbers, around the range that strings cannot hold."""
    letters = numbers + 3
    return np.where(letters >= 0xD800, letters + 0x800, letters).astype("<u4")


def _passages(part: _Part, shared: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Recurring phrases joined into passages: the first phrase place of each, and how many phrases it has.

    A phrase joins the next one when neither ever occurs in this part without the other
    and both have one owner.  So a passage occurs whole wherever one of its phrases does.
    """
    which, follows = part.which, np.diff(part.at) == 1
    after = np.append(np.where(follows, which[1:], -1), -1)
    before = np.insert(np.where(follows, which[:-1], -1), 0, -1)
    next_of, last_of = after[part.first], before[part.first]
    always_next, always_last = np.ones(len(part.first), bool), np.ones(len(part.first), bool)
    always_next[which[after != next_of[which]]] = False
    always_last[which[before != last_of[which]]] = False
    joined = shared & always_next & (next_of >= 0)
    joined &= shared[next_of] & always_last[next_of] & (owner[next_of] == owner)
    heads = shared.copy()
    heads[next_of[joined]] = False
    start = part.first[np.flatnonzero(heads)]
    ends = np.flatnonzero(~joined[which])
    return start, ends[np.searchsorted(ends, start)] - start + 1


def _split(start: np.ndarray, phrases: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Passages of more than ``most`` phrases as several, so that the words of each fit an automaton."""
    pieces = -(-phrases // most)
    before = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    return np.repeat(start, pieces) + before * most, np.minimum(np.repeat(phrases, pieces) - before * most, most)


def _occurrences(part: _Part, shared: np.ndarray, owner: np.ndarray, size: int) -> Iterator[tuple]:
    """First words and lengths of all occurrences of passages that have an owner before their document."""
    start, phrases = _split(*_passages(part, shared, owner), _AUTOMATON_WORDS - size + 1)
    lengths, row = phrases + size - 1, part.word_row
    words, word_number = distinct(part.word_hashes)
    place = np.arange(len(row)) + row
    totals = np.cumsum(lengths)
    begin = 0
    while begin < len(start):
        before = totals[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(totals, before + _AUTOMATON_WORDS, "right")))
        size_of, at = lengths[begin:end], part.at[start[begin:end]]
        offsets = np.cumsum(size_of) - size_of
        numbers = word_number[np.repeat(at - offsets, size_of) + np.arange(size_of.sum())]
        used = np.unique(numbers)
        letter = np.full(len(words), _OTHER_WORD, "<u4")
        letter[used] = _letters(np.arange(len(used)))
        keys = letter[numbers].tobytes().decode("utf-32-le")
        automaton = ahocorasick.Automaton()
        for i, (a, n) in enumerate(zip(offsets.tolist(), size_of.tolist())):
            automaton.add_word(keys[a : a + n], i)
        automaton.make_automaton()
        stream = np.full(len(row) + len(part.rank), _BREAK, "<u4")
        stream[place] = letter[word_number]
        hits = automaton.iter(stream.tobytes().decode("utf-32-le"))
        found = np.fromiter((x for hit in hits for x in hit), np.int64).reshape(-1, 2)
        first = np.searchsorted(place, found[:, 0]) - size_of[found[:, 1]] + 1
        late = owner[part.which[start[begin:end]]][found[:, 1]] < part.rank[row[first]]
        yield first[late], size_of[found[late, 1]]
        begin = end


def _cut(part: _Part, answers: pa.Table, size: int) -> pa.Table:
    """The part's documents without the words that earlier documents hold."""
    earlier = np.zeros(len(part.phrases), bool)
    done = 0
    for row in answers.sort_by("bucket").to_pylist():
        earlier[done : done + row["n"]] = np.unpackbits(np.frombuffer(row["earlier"], np.uint8), count=row["n"])
        done += row["n"]
    owner = np.where(earlier, -1, part.phrase_rank[part.first]) if len(part.first) else part.first
    shared = earlier.copy()
    shared[part.which[part.phrase_rank != owner[part.which]]] = True
    edges = np.zeros(len(part.word_row) + 1, np.int64)
    for at, length in _occurrences(part, shared, owner, size) if shared.any() else ():
        np.add.at(edges, at, 1)
        np.add.at(edges, at + length, -1)
    kept = np.flatnonzero(np.cumsum(edges[:-1]) == 0)
    offsets = np.searchsorted(kept, part.words.rows)
    lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), part.words.pick(kept).cast(pa.binary()))
    n = np.diff(part.words.rows)
    return pa.table(
        {
            "id": part.table["id"],
            "n_words": pa.array(n, pa.int64()),
            "n_removed": pa.array(n - np.diff(offsets), pa.int64()),
            "text": pc.binary_join(lists, b" ").cast(pa.string()),
        }
    )


def cut_repeated_passages(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    phrase_words: int = PHRASE_WORDS,
    part_bytes: int = 4 << 20,
) -> DataFrame:
    """One row per document: its id, ``n_words``, ``n_removed`` and ``text``, the kept words joined by one space.

    A word goes when it lies in a run of ``phrase_words`` words that also starts in a
    document with a smaller id; all runs are judged on the input.  A null or
    empty text has no words.  Rows that share an id do not count as earlier than each
    other, rows without an id are left out, other columns are ignored.
    """
    texts = texts_by_id(docs, id_column, text_column)
    parts = parts_for(texts, "text", part_bytes)
    buckets = 1 << max(0, math.ceil(math.log2(parts * part_bytes / (16 << 20))))
    dealt = texts.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts))).groupBy("part")

    def announce(key: tuple, table: pa.Table) -> pa.Table:
        return _announce(_Part(table, phrase_words), key[0].as_py(), buckets)

    def cut(documents: pa.Table, answers: pa.Table) -> pa.Table:
        return _cut(_Part(documents, phrase_words), answers, phrase_words)

    announced = dealt.applyInArrow(
        announce, "part long, bucket long, phrases binary, documents binary, owners binary"
    )
    settled = announced.groupBy("bucket").applyInArrow(_settle, "part long, bucket long, n long, earlier binary")
    out = dealt.cogroup(settled.groupBy("part")).applyInArrow(
        cut, "id long, n_words long, n_removed long, text string"
    )
    return out.withColumnRenamed("id", id_column)


def repeated_passages_report(spark: SparkSession, base: str) -> DataFrame:
    """How many words every document loses to earlier ones, and a digest of what it keeps."""
    cut = cut_repeated_passages(text_table(spark, base, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
