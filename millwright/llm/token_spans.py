"""Where the tokens of two tokenizers lie in the same text, and which of them belong together.

The bytes of a text's tokens, laid end to end, are those of the text, or the text counts as
having no tokens; so the sizes of the tokens tell at which byte each one ends.  Both token
sequences are cut wherever a token of each ends at the same byte; tokens between two cuts
form a group.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from millwright.llm.words import Words, bytes_of

#: Text units that are encoded in one call.
_TOGETHER = 256
#: What is noted of a text unit before its links and listed groups.
NUMBERS = ("n_a", "n_b", "n_groups", "n_links")


def _letters_of_bytes() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary: itself if it prints, else one from 256 on."""
    prints = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in prints]
    return {chr(b): b for b in prints} | {chr(256 + k): b for k, b in enumerate(others)}


def _by_id(raw: dict[int, bytes]) -> pa.LargeBinaryArray:
    return pa.array([raw.get(i, b"") for i in range(max(raw) + 1)], pa.large_binary())


class TokenSpans:
    """A byte-level ``tokenizers`` file (A) beside a ``sentencepiece`` model with byte fallback (B)."""

    def __init__(self, a_file: str, b_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import sentencepiece
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(a_file)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_file=b_file)
        letters = _letters_of_bytes()
        plain = {i: t for t, i in self.a.get_vocab(with_added_tokens=False).items()}
        self.a_raw = _by_id({i: bytes(letters[c] for c in t) for i, t in plain.items()})
        pieces = [self.b.id_to_piece(i) for i in range(self.b.vocab_size())]
        if any("▁" in p.lstrip("▁") for p in pieces):
            raise ValueError("the model has pieces with a blank inside, so texts cannot be cut at blanks")
        self.b_raw = _by_id(
            {
                i: bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                for i, p in enumerate(pieces)
            }
        )
        self.b_size = len(pieces)
        self.n_pairs = len(self.a_raw) * self.b_size
        most = max(len(self.a_raw), len(self.b_raw))
        self.listed = pa.array([b"%d%s" % (i, s) for s in (b",", b"|", b";") for i in range(most)], pa.large_binary())
        self.most = most

    def encode_units(self, units: list[bytes]) -> pa.LargeBinaryArray:
        """The numbers of each unit, its links as id pairs, and its groups as text.

        A pair of ids a and b is the number a * (size of the second vocabulary) + b.
        """
        joined, alone = [], []
        for k, unit in enumerate(units):
            (joined if _cut_after(unit) else alone).append(k)
        out: list[bytes] = [b""] * len(units)
        for some in [joined[i : i + _TOGETHER] for i in range(0, len(joined), _TOGETHER)] + [[k] for k in alone]:
            for k, made in zip(some, self._encode([units[k] for k in some])):
                out[k] = made
        return pa.array(out, pa.large_binary())

    def _encode(self, units: list[bytes]) -> list[bytes]:
        whole = b"".join(units)
        text = whole.decode()
        a_ids = np.array(self.a.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.int64)
        # The model puts a blank before a text, which stands for the one that units begin with.
        b_ids = np.array(self.b.encode(text[1:]), np.int64)
        a_raw, b_raw = self.a_raw.take(pa.array(a_ids)), self.b_raw.take(pa.array(b_ids))
        if not (_same_bytes(a_raw, whole) and _same_bytes(b_raw, whole)):
            if len(units) == 1:
                return [np.zeros(len(NUMBERS), np.int64).tobytes()]
            half = len(units) // 2
            return self._encode(units[:half]) + self._encode(units[half:])
        a_ends, b_ends = (np.cumsum(pc.binary_length(raw).to_numpy()) for raw in (a_raw, b_raw))
        cuts = np.intersect1d(a_ends, b_ends, assume_unique=True)
        groups = np.searchsorted(cuts, a_ends), np.searchsorted(cuts, b_ends)
        unit_ends = np.cumsum([len(u) for u in units])
        return self._describe(a_ids, b_ids, *groups, len(cuts), np.searchsorted(cuts, unit_ends) + 1)

    def _describe(self, a_ids, b_ids, a_group, b_group, n_groups, unit_groups) -> list[bytes]:
        """Numbers, links and text of units, given the group of every token and how many groups end with each unit."""
        in_a, in_b = np.bincount(a_group, minlength=n_groups), np.bincount(b_group, minlength=n_groups)
        links = in_a * in_b
        group = np.repeat(np.arange(n_groups), links)
        k = np.arange(len(group)) - np.repeat(np.cumsum(links) - links, links)
        one = (np.cumsum(in_a) - in_a)[group] + k // in_b[group]
        other = (np.cumsum(in_b) - in_b)[group] + k % in_b[group]
        pairs = (a_ids[one] * self.b_size + b_ids[other]).tobytes()
        ends = [np.append(0, np.cumsum(n)[unit_groups - 1]) for n in (in_a, in_b, np.ones(n_groups, np.int64), links)]
        numbers = np.diff(np.stack(ends, axis=1), axis=0).astype(np.int64).tobytes()
        text, text_at = self._listed(a_ids, b_ids, a_group, b_group, unit_groups)
        size, pair_at, text_at = 8 * len(NUMBERS), (8 * ends[-1]).tolist(), text_at.tolist()
        return [
            numbers[size * u : size * (u + 1)] + pairs[pair_at[u] : pair_at[u + 1]] + text[text_at[u] : text_at[u + 1]]
            for u in range(len(unit_groups))
        ]

    def _listed(self, a_ids, b_ids, a_group, b_group, unit_groups) -> tuple[bytes, np.ndarray]:
        """Ids as ``a1,a2|b1;``, a group at a time, and the offsets of the units in that text."""
        side = np.concatenate([a_group * 2, b_group * 2 + 1])
        order = np.argsort(side, kind="stable")
        side = side[order]
        closes = np.append(side[1:] != side[:-1], True)
        mark = np.where(closes, 1 + side % 2, 0)
        tokens = self.listed.take(pa.array(np.concatenate([a_ids, b_ids])[order] + mark * self.most))
        data, at = bytes_of(tokens)
        return data.tobytes(), np.append(0, at[np.searchsorted(side, 2 * unit_groups)])


def _same_bytes(parts: pa.LargeBinaryArray, whole: bytes) -> bool:
    data, _ = bytes_of(parts)
    return len(data) == len(whole) and data.tobytes() == whole


def _cut_after(unit: bytes) -> bool:
    """Whether neither tokenizer can tell that a blank follows this unit."""
    return 32 < unit[-1] < 128 or (unit[-1] >= 128 and len(unit) > 1 and 0xC3 <= unit[-2] < 0xE0)


def blank_units(texts: pa.Array) -> Words:
    """Cut texts, each with a blank put before it, at blanks that no token reaches across.

    Tokens begin at a blank that follows a visible character.  ASCII and two-byte
    characters are known to be visible; behind others the text is left in one piece, as is
    a blank that ends a text.  Null and empty texts have no units.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    blank, nothing = pa.scalar(" ", texts.type), pa.scalar("", texts.type)
    texts = pc.if_else(pc.equal(texts, nothing), texts, pc.binary_join_element_wise(blank, texts, nothing))
    data, at = bytes_of(texts)
    first = np.zeros(len(data), bool)
    first[2:] = (data[1:-1] > 32) & (data[1:-1] < 128) | (data[1:-1] >= 128) & (data[:-2] >= 0xC3) & (data[:-2] < 0xE0)
    first[1:2] = data[:1] > 32
    first &= data == 32
    some = at[:-1] < at[1:]
    first[at[1:][some] - 1] = False
    first[at[:-1][some]] = True
    start = np.flatnonzero(first)
    return Words(data, start, np.append(start[1:], len(data))[: len(start)], np.searchsorted(start, at))
