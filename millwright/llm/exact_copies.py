"""Exact duplicates, confirmed byte by byte in compressed radix tries.

Texts are compared without white space.  Every task first folds the copies it
sees itself, so a text that fills a third of the table travels once per slice of
input.  What is left is dealt out by length and content hash; each partition
inserts the full byte strings into a Patricia trie whose terminal nodes hold the
owner: the row with the longest original text, then the smallest id.  A trie
that outgrows its memory budget moves heavy subtrees to disk.
"""

from __future__ import annotations

import hashlib
import os
import pickle
import tempfile
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.llm.tables import text_table, texts_by_id
from millwright.llm.words import slices

SPACE = " \t\n\x0b\x0c\r"
_SPACE_BYTES = SPACE.encode()

#: Number of rows, length of the owner's original text, id of the owner.
Owner = tuple[int, int, int]


def merged(a: Owner | None, b: Owner) -> Owner:
    """Two groups of one text as one: the longer original stays, then the smaller id."""
    if a is None:
        return b
    return a[0] + b[0], *min(a[1:], b[1:], key=lambda o: (-o[0], o[1]))


def shared_prefix(a: bytes, b: bytes) -> int:
    """Length of the longest common prefix, by halving."""
    low, high = 0, min(len(a), len(b))
    if a[:high] == b[:high]:
        return high
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


#: What a node takes in memory besides its label, about.
_NODE_BYTES = 400


class _Node:
    __slots__ = ("label", "children", "owner", "file")

    def __init__(self, label: bytes):
        self.label, self.children, self.owner, self.file = label, {}, None, None


class PatriciaTrie:
    """Byte strings and the owner of each, in a radix trie with compressed edges.

    ``budget`` bounds the memory of nodes and labels.  Beyond it a heavy subtree goes to a
    temporary file, which holds what its keys have below the start they share; later keys
    of that subtree join the file.  ``items`` reads each file back into a trie of its own.
    """

    def __init__(self, budget: int = 256 << 20):
        self.budget = self._limit = budget
        self.held = 0
        self._root = _Node(b"")

    def insert(self, key: bytes, owner: Owner) -> None:
        """Add a group of rows whose text is ``key``."""
        node, at = self._root, 0
        while at < len(key) and not node.file:
            child = node.children.get(key[at])
            if child is None:
                child = node.children[key[at]] = _Node(key[at:])
                self.held += len(key) - at + _NODE_BYTES
            same = shared_prefix(child.label, key[at : at + len(child.label)])
            if same < len(child.label):
                upper = node.children[key[at]] = _Node(child.label[:same])
                child.label = child.label[same:]
                upper.children[child.label[0]] = child
                self.held += _NODE_BYTES
                child = upper
            node, at = child, at + same
        if node.file:
            pickle.dump((key[at:], owner), node.file)
            return
        node.owner = merged(node.owner, owner)
        if self.held > self._limit:
            self._spill()

    def _spill(self) -> None:
        """Move the heaviest subtree that holds at most half of the memory to a file."""
        nodes = [self._root]
        for node in nodes:
            nodes.extend(node.children.values())
        weight: dict[_Node, int] = {}
        for node in reversed(nodes):
            weight[node] = len(node.label) + _NODE_BYTES + sum(weight[c] for c in node.children.values())
        top = self._root
        while top and (top is self._root or 2 * weight[top] > self.held):
            top = max((c for c in top.children.values() if not c.file), key=weight.get, default=None)
        if top:
            file = tempfile.TemporaryFile()
            for key, node in _walk(top):
                if node.owner:
                    pickle.dump((key, node.owner), file)
                for below, owner in _stored(node.file):
                    pickle.dump((key + below, owner), file)
            self.held -= weight[top] - len(top.label) - _NODE_BYTES
            top.children, top.owner, top.file = {}, None, file
        # One text can outweigh the budget; looking for a subtree again pays off only once much has been added.
        self._limit = max(self.budget, self.held + self.budget // 8, self.held * 9 // 8)

    def items(self) -> Iterator[tuple[bytes, Owner]]:
        """Every distinct key with its owner; the trie is used up by this."""
        spilled = []
        trie, start = self, b""
        while True:
            for key, node in _walk(trie._root):
                if node.owner:
                    yield start + key, node.owner
                if node.file:
                    spilled.append((start + key, node.file))
            trie._root = _Node(b"")
            if not spilled:
                return
            start, file = spilled.pop()
            trie = PatriciaTrie(self.budget)
            for key, owner in _stored(file):
                trie.insert(key, owner)


def _walk(top: _Node) -> Iterator[tuple[bytes, _Node]]:
    """All nodes from ``top`` on, with the bytes between the end of its label and theirs."""
    stack = [(b"", top)]
    while stack:
        key, node = stack.pop()
        yield key, node
        stack.extend((key + child.label, child) for child in node.children.values())


def _stored(file) -> Iterator[tuple[bytes, Owner]]:
    """The entries of a spilled subtree, whose file is closed after the last; none without a file."""
    if file:
        end = file.tell()
        file.seek(0, os.SEEK_SET)
        while file.tell() < end:
            yield pickle.load(file)
        file.close()


def _fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fold the copies inside each slice of input."""
    for batch in batches:
        for part in slices(batch, "text"):
            groups: dict[bytes, Owner] = {}
            for i, text in zip(part["id"].to_pylist(), part["text"].to_pylist()):
                key = (text or "").encode().translate(None, _SPACE_BYTES)
                groups[key] = merged(groups.get(key), (1, len(text or ""), i))
            yield pa.record_batch(
                {
                    "length": pa.array(map(len, groups), pa.int64()),
                    "content": pa.array([xxhash.xxh3_64_intdigest(k) >> 1 for k in groups], pa.int64()),
                    "key": pa.array(groups, pa.binary()),
                    "n": pa.array([o[0] for o in groups.values()], pa.int64()),
                    "points": pa.array([o[1] for o in groups.values()], pa.int64()),
                    "owner": pa.array([o[2] for o in groups.values()], pa.int64()),
                }
            )


def text_owners(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", budget: int = 256 << 20):
    """One row per distinct text: ``text_sha256`` of its bytes without white space, ``keep_id``, ``keep_length``, ``group_size``."""

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = PatriciaTrie(budget)
        for batch in batches:
            columns = (batch[c].to_pylist() for c in ("key", "n", "points", "owner"))
            for key, *owner in zip(*columns):
                trie.insert(key, tuple(owner))
        rows: list[tuple] = []
        for key, (n, points, keep) in trie.items():
            rows.append((hashlib.sha256(key).hexdigest(), keep, points, n))
            if len(rows) == 10_000:
                yield _owners(rows)
                rows = []
        yield _owners(rows)

    folded = texts_by_id(docs, id_column, text_column).mapInArrow(
        _fold, "length long, content long, key binary, n long, points long, owner long"
    )
    return folded.repartition("length", "content").mapInArrow(
        own, "text_sha256 string, keep_id long, keep_length long, group_size long"
    )


def _owners(rows: list[tuple]) -> pa.RecordBatch:
    sha, keep, points, n = zip(*rows) if rows else ((), (), (), ())
    return pa.record_batch(
        {
            "text_sha256": pa.array(sha, pa.string()),
            "keep_id": pa.array(keep, pa.int64()),
            "keep_length": pa.array(points, pa.int64()),
            "group_size": pa.array(n, pa.int64()),
        }
    )


def _text_sha256(text_column: str) -> Column:
    text = F.coalesce(text_column, F.lit(""))
    for c in SPACE:
        text = F.replace(text, F.lit(c), F.lit(""))
    return F.sha2(text, 256)


def exact_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when they are identical without white space; a null counts as
    empty, so all empty and null texts form one group.  The row with the most
    code points stays, then the smallest id.  Ids must be whole numbers; a row
    that is repeated with its id is answered once for each time; a row without an id is
    left out.  Other columns are ignored.
    """
    rows = texts_by_id(docs, id_column, text_column).select(
        F.col("id").alias(id_column), _text_sha256("text").alias("text_sha256")
    )
    return rows.join(text_owners(docs, id_column, text_column), "text_sha256").select(
        id_column, "keep_id", "group_size", (F.col(id_column) == F.col("keep_id")).alias("kept"), "text_sha256"
    )


def exact_copies_report(spark: SparkSession, base: str) -> DataFrame:
    """Which document stands for every document among its exact copies."""
    return exact_copies(text_table(spark, base, "documents"))


def without_exact_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay when only one of each group of equal texts does, also when rows share an id."""
    owner = ["_owner", "_sha256", "_length"]
    owners = text_owners(docs, id_column, text_column).select("keep_id", "text_sha256", "keep_length").toDF(*owner)
    length = F.length(F.coalesce(text_column, F.lit(""))).cast("long")
    rows = docs.withColumns(dict(zip(owner, (F.col(id_column).cast("long"), _text_sha256(text_column), length))))
    return rows.join(owners, owner, "left_semi").dropDuplicates(owner).select(docs.columns)
