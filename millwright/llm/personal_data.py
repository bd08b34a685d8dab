"""Personal data in texts: patterns propose spans, checksums confirm them, context rates them.

Every whole text is read once.  A regular expression proposes spans of each kind;
a validator then drops the ones that cannot be real (card numbers must pass the
Luhn test, IBANs the remainder test of 97, address parts may not exceed 255); and
words that stand near a span raise its score.  E-mail, network address, card and
phone spans are kept whatever their score.  One code in 97 passes for an IBAN by chance,
so these need a word nearby that speaks of accounts to reach ``iban_score``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.llm.tables import text_table
from millwright.llm.words import slices

KINDS = ("email", "ip", "card", "phone", "iban")
BASE_KINDS = KINDS[:4]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# The look-behind changes no match (a run of digits is always taken whole) but keeps long runs linear.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])")
#: Characters of an IBAN by country.
_IBAN_LENGTHS = {
    country: int(length)
    for length, countries in (
        line.split(":")
        for line in (
            "15:NO", "16:BE", "18:DK FI FK FO GL NL SD", "19:MK SI", "20:AT BA EE KZ LT LU MN XK", "21:CH HR LI LV",
            "22:BG BH CR DE GB GE IE ME RS VA", "23:AE GI IL IQ OM SO TL", "24:AD CZ ES MD PK RO SA SE SK TN VG",
            "25:AO CV GW LY MZ PT ST", "26:DZ IR IS TR", "27:BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
            "28:AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
            "29:BR EG PS QA UA", "30:JO KW MU YE", "31:MT SC", "32:LC", "33:RU",
        )
    )
    for country in countries.split()
}

#: Words of four languages that make a kind of personal data likelier when they stand near it.
CONTEXT = {
    "email": ("mail", "e-mail", "contact", "kontakt", "correo", "courriel"),
    "ip": ("ip", "address", "host", "server", "adresse", "dirección"),
    "card": ("card", "visa", "mastercard", "credit", "karte", "carte", "tarjeta"),
    "phone": ("phone", "tel", "call", "mobile", "telefon", "téléphone", "teléfono"),
    "iban": ("iban", "account", "bank", "konto", "compte", "cuenta"),
}
_NEAR = 40
_START_SCORE = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.6, "iban": 0.4}

SPANS = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])
)


def passes_luhn(digits: str) -> bool:
    """Whether a digit string carries a right Luhn check digit."""
    total = 0
    for i, c in enumerate(reversed(digits)):
        d = int(c) << (i & 1)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def passes_mod97(iban: str) -> bool:
    """Whether an account number, written without blanks, leaves the remainder 1."""
    return int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right, found from their @ so that long words cost nothing."""
    done, at = 0, text.find("@")
    while at >= 0:
        begin = at
        while begin > done and text[begin - 1] in _LOCAL:
            begin -= 1
        host = _DOMAIN.match(text, at + 1) if begin < at else None
        if host:
            done = host.end()
            yield begin, done
        at = text.find("@", max(done, at + 1))


def _ibans(text: str) -> Iterator[tuple[int, int]]:
    """Account numbers from left to right; capitals and digits that follow one, such as a bank code, are not part of it."""
    m = _IBAN.search(text)
    while m:
        end = m.end()
        while end > m.start():
            number = text[m.start() : end].replace(" ", "")
            if len(number) == _IBAN_LENGTHS.get(number[:2]) and passes_mod97(number):
                yield m.start(), end
                break
            end = max(m.start(), text.rfind(" ", m.start(), end))
        m = _IBAN.search(text, max(end, m.start() + 1))


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def spans_of(text: str) -> Iterator[tuple[str, int, int]]:
    """Confirmed spans of one text, by kind and then by start; offsets count code points."""
    for begin, end in _emails(text):
        yield "email", begin, end
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split(".")):
            yield "ip", *m.span()
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(d := _digits(m[0])) <= 19 and passes_luhn(d):
            yield "card", *m.span()
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 8 <= len(_digits(m[0])) <= 15:
                yield "phone", *m.span()
    for begin, end in _ibans(text):
        yield "iban", begin, end


def score(text: str, kind: str, begin: int, end: int) -> float:
    """How sure a span is, between 0 and 1: the kind's own score, raised by context words."""
    near = re.split(r"[^\w-]+", (text[max(0, begin - _NEAR) : begin] + " " + text[end : end + _NEAR]).lower())
    hits = sum(w in CONTEXT[kind] for w in near)
    return min(1.0, _START_SCORE[kind] + 0.1 * hits)


def find_personal_data(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", iban_score: float = 0.5
) -> DataFrame:
    """One row per document: its id and ``spans``, an array of (kind, start, end, score).

    Spans come by kind as in ``KINDS``, then by start.  A null or empty text has
    none; repeated rows are each answered; other columns are ignored.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = []
                for text in part["text"].to_pylist():
                    rated = [
                        {"kind": k, "start": a, "end": b, "score": score(text, k, a, b)}
                        for k, a, b in spans_of(text or "")
                    ]
                    found.append([s for s in rated if s["kind"] != "iban" or s["score"] >= iban_score])
                yield pa.record_batch({"id": part["id"], "spans": pa.array(found, SPANS)})

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    out = rows.mapInArrow(
        find, f"id {kind}, spans array<struct<kind:string,start:bigint,end:bigint,score:double>>"
    )
    return out.withColumnRenamed("id", id_column)


def personal_data_report(spark: SparkSession, base: str) -> DataFrame:
    """Personal data of every document: counts per kind, a digest of the base spans, and all spans and their scores as text."""
    found = find_personal_data(text_table(spark, base, "documents"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kind(*kinds):
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of_kind(k)).cast("long").alias(f"n_{k}") for k in BASE_KINDS]
    base_spans = of_kind(*BASE_KINDS)
    return found.select(
        "doc_id",
        *counts,
        F.sha2(listed(base_spans), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
        F.array_join(F.transform("spans", lambda s: F.format_number(s["score"], 1)), ",").alias("scores"),
    )
