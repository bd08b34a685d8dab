"""Encoding and decoding with a merge-type SentencePiece model.

For every prefix of a text there is exactly one token that its encoding can end
with.  An automaton of all pieces names the tokens that end at a position; of these,
the right one is the one that can stand beside the last token of the prefix before
it, which is to say that merging the two together yields the same two again.  With
that table filled from left to right, the ids are read off backwards from the end of
the text.  No merge queue is needed, and the work is linear in the text.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.llm.tables import text_table, texts_by_id
from millwright.llm.words import UnitStore, Words, bytes_of, gathered, slices

_MARK = "▁"
#: Stands in the prefix table for a character that no piece holds and that no merge crosses.
_BYTES = -1


class PieceCodec:
    """The pieces of a model, their automaton, and what may stand side by side."""

    def __init__(self, model_file: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        everything = range(model.vocab_size())
        plain = [i for i in everything if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        self.ids = {model.id_to_piece(i): i for i in plain}
        self.text = {i: p for p, i in self.ids.items()}
        self.order = {i: -model.get_score(i) for i in plain}
        self.byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            self.automaton.add_word(piece, (i, len(piece)))
        self.automaton.make_automaton()
        self.parts: dict[int, tuple[int, int]] = {}
        self.whole = {i for p, i in self.ids.items() if self._merge(p, i)}
        self.starts = {i: self._edge(i, 0) for i in self.whole}
        self.ends = {i: self._edge(i, 1) for i in self.whole}
        self.pairs: dict[tuple[int, int], bool] = {(_BYTES, i): i in self.whole for i in plain}
        self.unheld = np.array([chr(b) not in self.ids and b < 128 and b != 32 for b in range(256)])
        raw = {i: p.replace(_MARK, " ").encode() for i, p in self.text.items()}
        raw |= {i: bytes([b]) for b, i in enumerate(self.byte_ids)}
        self.raw = pa.array([raw.get(i, b"") for i in everything], pa.large_binary())
        self.decimal = pa.array([b"%d," % i for i in everything], pa.large_binary())

    def _merge(self, piece: str, whole: int) -> bool:
        """Merge the characters of a piece; note its last two parts if it comes out whole."""
        left = [self.ids.get(c, _BYTES) for c in piece]
        while len(left) > 1:
            joined = [
                self.ids.get(self.text.get(a, "\0") + self.text.get(b, "\0")) for a, b in zip(left[:-1], left[1:])
            ]
            found = [(self.order[j], at) for at, j in enumerate(joined) if j is not None]
            if not found:
                return False
            _, at = min(found)
            if joined[at] == whole:
                self.parts[whole] = (left[at], left[at + 1])
                if any(len(self.text[p]) > 1 and self.order[p] > self.order[whole] for p in self.parts[whole]):
                    raise ValueError("the model's pieces were not learned by merging earlier ones")
            left[at : at + 2] = [joined[at]]
        return True

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """What stands at one side of a token while it is merged: each part and when it is merged away."""
        line, until = [], float("inf")
        while True:
            line.append((token, until))
            if token not in self.parts:
                return line[::-1]
            until, token = self.order[token], self.parts[token][side]

    def fits(self, a: int, b: int) -> bool:
        """Whether merging the characters of ``a`` and ``b`` together yields ``a, b`` again."""
        if b not in self.whole:
            return False
        left, right, i, j = self.ends[a], self.starts[b], 0, 0
        while True:
            (x, x_until), (y, y_until) = left[i], right[j]
            across = self.ids.get(self.text[x] + self.text[y])
            # Of equal merges the leftmost goes first: one inside a, one across, one inside b.
            if across is not None and self.order[across] < x_until and self.order[across] <= y_until:
                return False
            if x_until == y_until == float("inf"):
                return True
            if x_until <= y_until:
                i += 1
            else:
                j += 1

    def encode_unit(self, unit: str) -> list[int]:
        """Ids of a text in which blanks are already marks."""
        last: list[int | None] = [None] * (len(unit) + 1)
        last[0] = _BYTES
        filled, pairs = 0, self.pairs
        for end, (token, size) in self.automaton.iter(unit):
            end += 1
            if filled < end - 1:
                last[filled + 1 : end] = [_BYTES if t is None else t for t in last[filled + 1 : end]]
                filled = end - 1
            if last[end] is not None:
                continue
            before = last[end - size]
            ok = pairs.get((before, token))
            if ok is None:
                ok = pairs[before, token] = self.fits(before, token)
            if ok:
                last[end] = token
                filled = end
        ids, at = [], len(unit)
        while at:
            token = last[at]
            if token is None or token == _BYTES:
                ids.extend(self.byte_ids[b] for b in reversed(unit[at - 1].encode()))
                at -= 1
            else:
                ids.append(token)
                at -= len(self.text[token])
        return ids[::-1]

    def encode_units(self, units: list[bytes]) -> pa.LargeBinaryArray:
        """Ids of many units, each as little-endian 32-bit integers."""
        if len(self.pairs) > 4_000_000:
            self.pairs = {k: v for k, v in self.pairs.items() if k[0] == _BYTES}
        ids = [self.encode_unit(u.decode().replace(" ", _MARK)) for u in units]
        offsets = np.concatenate([[0], np.cumsum([len(i) for i in ids])]).astype(np.int64) * 4
        flat = np.fromiter((x for i in ids for x in i), "<u4", offsets[-1] // 4)
        return pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(ids), [None, pa.py_buffer(offsets), pa.py_buffer(flat)]
        )

    def units(self, texts: pa.Array) -> Words:
        """Cut texts where no merge can cross: before a run of blanks, and around characters without a piece."""
        texts = pc.replace_substring(texts.cast(pa.large_string()).fill_null(""), _MARK, " ")
        blank, nothing = pa.scalar(" ", texts.type), pa.scalar("", texts.type)
        texts = pc.if_else(pc.equal(texts, nothing), texts, pc.binary_join_element_wise(blank, texts, nothing))
        data, at = bytes_of(texts)
        blank, alone = data == 32, self.unheld[data]
        first = blank | alone
        first[1:] &= ~blank[:-1] | alone[1:]
        first[1:] |= alone[:-1]
        begins = at[:-1]
        first[begins[begins < at[1:]]] = True
        start = np.flatnonzero(first)
        return Words(data, start, np.append(start[1:], len(data))[: len(start)], np.searchsorted(start, at))


_codecs: dict[str, tuple[PieceCodec, UnitStore]] = {}


def codec(model_file: str) -> tuple[PieceCodec, UnitStore]:
    """This Python worker's codec of a model and the units it has encoded."""
    if model_file not in _codecs:
        made = PieceCodec(model_file)
        _codecs[model_file] = made, UnitStore(made.encode_units, 500_000)
    return _codecs[model_file]


def encode_texts(texts: pa.Array, model_file: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids of a column of texts end to end, and the ``n + 1`` offsets of the texts in them."""
    pieces, store = codec(model_file)
    words = pieces.units(texts)
    data, at = gathered(*store.look_up(words), words.rows)
    return np.frombuffer(data, "<u4")[: at[-1] // 4], at // 4


def decode_ids(ids: np.ndarray, rows: np.ndarray, model_file: str) -> list[bytes]:
    """The texts, as UTF-8, that rows of ids stand for; the blank put before each text goes again."""
    data, at = gathered(codec(model_file)[0].raw, ids, rows)
    texts = (data[a:b] for a, b in zip(at[:-1], at[1:]))
    return [t[1:] if t[:1] == b" " else t for t in texts]


def encode_pieces(
    docs: DataFrame, model_file: str, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per document: its id and ``ids``, an array of its tokens without begin or end marks.

    A null text counts as empty and has no ids.  Rows without an id are left out,
    repeated rows are each answered, other columns are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                ids, at = encode_texts(part["text"], model_file)
                lists = pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(ids.astype(np.int32)))
                yield pa.record_batch({"id": part["id"], "ids": lists})

    out = texts_by_id(docs, id_column, text_column).mapInArrow(encode, "id long, ids array<int>")
    return out.withColumnRenamed("id", id_column)


def round_trip(docs: DataFrame, model_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode and decode every document and return digests: ``n_tokens``, ``ids_sha256``, ``decoded_sha256``.

    The first digest is of the decimal ids joined by commas, the second of the
    decoded text.  Rows are treated as in ``encode_pieces``.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, _ = codec(model_file)
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                ids, rows = encode_texts(part["text"], model_file)
                data, at = gathered(pieces.decimal, ids, rows)
                listed = [hashlib.sha256(data[a : max(a, b - 1)]).hexdigest() for a, b in zip(at[:-1], at[1:])]
                decoded = [hashlib.sha256(t).hexdigest() for t in decode_ids(ids, rows, model_file)]
                yield pa.record_batch(
                    {"id": part["id"], "n_tokens": np.diff(rows), "ids_sha256": listed, "decoded_sha256": decoded}
                )

    out = texts_by_id(docs, id_column, text_column).mapInArrow(
        digest, "id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
    return out.withColumnRenamed("id", id_column)


def default_model() -> str:
    """``piece_bpe_32k.model`` in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def piece_report(spark: SparkSession, base: str, model_file: str | None = None) -> DataFrame:
    """Token counts and round-trip digests of every document."""
    return round_trip(text_table(spark, base, "documents"), model_file or default_model())
