"""Personal-data spans against plain regular expressions; all data here is made up for the tests."""

from __future__ import annotations

import hashlib
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from millwright.llm.personal_data import (
    find_personal_data,
    passes_luhn,
    passes_mod97,
    personal_data_report,
    spans_of,
)

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (
                kind == "email"
                or (kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")))
                or (kind == "card" and 16 <= len(digits) <= 19 and passes_luhn(digits))
                or (kind == "phone" and 8 <= len(digits) <= 15)
            ):
                yield kind, *m.span()


@settings(deadline=None, max_examples=400)
@given(st.lists(st.sampled_from(["a", "_", "@", ".", "b1", "-", "+4", "(", " ", "255", "0300", "41111111", "é"])))
def test_spans_equal_the_plain_expressions(parts):
    text = "".join(parts)
    assert [s for s in spans_of(text) if s[0] != "iban"] == list(plain_spans(text))


def test_checksums():
    assert passes_luhn("4111111111111111") and not passes_luhn("4111111111111112")
    assert passes_mod97("GB82WEST12345698765432") and not passes_mod97("GB82WEST12345698765433")


def test_account_numbers_end_where_their_country_says():
    # Example numbers, not real accounts.
    gb, de = "GB82WEST12345698765432", "DE89 3704 0044 0532 0130 00"
    for text in (f"{gb} BIC NWBKGB2L", f"{gb} A", f"{gb} 2024", f"{gb} {de} BIC X", f"AB12 {gb} {de}", f"{de} {gb}"):
        expected = sorted((text.index(n), text.index(n) + len(n)) for n in (gb, de) if n in text)
        assert [s[1:] for s in spans_of(text) if s[0] == "iban"] == expected


def test_context_decides_on_account_numbers(documents):
    # An example number, not a real account.
    number = "GB82WEST12345698765432"
    rows = [f"part {number} in stock", f"our bank: {number}", f"part {number} " + "word " * 20 + "bank"]
    got = {r["doc_id"]: r["spans"] for r in find_personal_data(documents(rows)).collect()}
    assert [len(got[i]) for i in range(3)] == [0, 1, 0]
    assert len(find_personal_data(documents(rows), iban_score=0.4).filter("size(spans) = 1").collect()) == 3


def test_documents_with_odd_rows(documents):
    long = "1" * 200_000 + " x" * 1000 + " mail a@b.example"
    rows = [None, "", "IBAN GB82 WEST 1234 5698 7654 32 now", long, "call +1 (389) 555-5010", "call +1 (389) 555-5010"]
    got = {r["doc_id"]: r["spans"] for r in find_personal_data(documents(rows)).collect()}
    assert got[0] == got[1] == []
    assert [(s["kind"], s["start"], s["end"]) for s in got[2]] == [("iban", 5, 32)]
    assert [s["kind"] for s in got[3]] == ["email"] and got[3][0]["end"] == len(long)
    assert got[4] == got[5] and got[4][0]["score"] > 0.6
    assert find_personal_data(documents([]).limit(0)).count() == 0


def test_report_lists_the_plain_spans(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    report = {r["doc_id"]: r for r in personal_data_report(spark, sf001).collect()}
    for doc_id, text in docs:
        found = list(plain_spans(text))
        listed = ",".join(f"{k}:{a}:{b}" for k, a, b in found)
        row = report.pop(doc_id)
        assert [row[f"n_{k}"] for k in PLAIN] == [sum(s[0] == k for s in found) for k in PLAIN]
        assert row["base_sha256"] == hashlib.sha256(listed.encode()).hexdigest()
        assert row["spans"].startswith(listed)
    assert not report
