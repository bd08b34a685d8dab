"""Token groups and links against a version that encodes whole texts and compares bytes one by one."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import pytest

from millwright.llm.alignment import align_tokens, alignment_report, count_pairs, linked_pairs
from millwright.llm.pieces import default_model
from millwright.llm.token_spans import _letters_of_bytes

A_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def plainly():
    """Aligns a dict of texts without cutting them into units."""
    import sentencepiece
    from tokenizers import Tokenizer

    a, b = Tokenizer.from_file(A_FILE), sentencepiece.SentencePieceProcessor(model_file=default_model())
    a.encode_special_tokens = True
    letters = _letters_of_bytes()

    def groups_of(text):
        if not text:
            return []
        one = [(i, bytes(letters[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids]
        two = [
            (i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode())
            for i in b.encode(text)
        ]
        if any(b"".join(t for _, t in side) != (" " + text).encode() for side in (one, two)):
            return []
        out, left, right, x, y = [], [], [], 0, 0
        while one or two:
            if x <= y:
                i, raw = one.pop(0)
                left.append(i)
                x += len(raw)
            else:
                i, raw = two.pop(0)
                right.append(i)
                y += len(raw)
            if x == y:
                out.append((left, right))
                left, right = [], []
        return out

    def align(texts):
        groups = [groups_of(t) for t in texts]
        links = [[(i, j) for left, right in g for i in left for j in right] for g in groups]
        docs = Counter(pair for one in links for pair in set(one))
        most = defaultdict(int)
        for (i, _), n in docs.items():
            most[i] = max(most[i], n)
        for g, one in zip(groups, links):
            listed = ";".join(",".join(map(str, left)) + "|" + ",".join(map(str, right)) for left, right in g)
            yield (
                sum(len(left) for left, _ in g),
                sum(len(right) for _, right in g),
                len(g),
                len(one),
                sum(docs[p] == most[p[0]] for p in one),
                sum(docs[p] for p in one),
                hashlib.sha256(listed.encode()).hexdigest() if g else "",
            )

    return align


ODD = [
    None,
    "",
    " ",
    "  ",
    "a ",
    "a  \n",
    "\n\na  b\t\tc \n d",
    "café au lait, naïve Łódź",
    "日本語 鿿 と カナ 🙂🙃 👩‍👩‍👧",
    "a b　 c   d\u0085 e",
    "a▁b stays out",
    "<|endoftext|> <s> </s> it's they'LL",
    "the the the cat",
    "́x é \x00 \x1f y",
    "x" * 3000 + " y",
]


@pytest.mark.parametrize("most_sent", [2_000_000, 40, 0])
def test_odd_texts_equal_the_plain_version(documents, plainly, most_sent):
    texts = ODD + ["the cat", "the cat", "the dog's café 🙂"]
    rows = sorted(align_tokens(documents(texts), A_FILE, default_model(), most_sent).collect())
    assert [tuple(r)[1:] for r in rows] == list(plainly(texts))


def test_real_texts_equal_the_plain_version(spark, sf0001, plainly):
    docs = sorted((r["doc_id"], r["text"]) for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect())
    rows = sorted(alignment_report(spark, sf0001).collect())
    assert [(r[0], tuple(r)[1:]) for r in rows] == [(i, n) for (i, _), n in zip(docs, plainly([t for _, t in docs]))]


def test_repeated_rows_missing_ids_and_empty_tables(documents):
    docs = documents([(5, "a b"), (5, "a b"), (None, "a b"), (6, None)])
    rows = sorted(align_tokens(docs, A_FILE, default_model()).collect())
    assert [r["doc_id"] for r in rows] == [5, 5, 6] and rows[0] == rows[1]
    # Two documents hold each pair.
    assert rows[0]["count_sum"] == 2 * rows[0]["n_links"] and rows[2]["groups_sha256"] == ""
    assert align_tokens(docs.limit(0), A_FILE, default_model()).count() == 0


def test_pairs_are_counted_from_the_first_encoding(spark, documents):
    linked = linked_pairs(documents(["the cat the cat", "the", None]).selectExpr("doc_id id", "text"), (A_FILE, default_model()))
    one, other, empty = (r.asDict() for r in linked.orderBy("id").collect())
    assert sum(one["times"]) == one["n_links"] and set(one["times"]) == {2} and empty["pairs"] == []
    assert set(other["pairs"]) < set(one["pairs"])
    # Counting takes the kept pairs alone, so that no text is encoded again.
    kept = spark.createDataFrame([([11, 12, 25],), ([11, 25],), ([13],)], "pairs array<long>")
    assert sorted(map(tuple, count_pairs(kept, 10).collect())) == [(11, 2, True), (12, 1, False), (13, 1, False), (25, 2, True)]
