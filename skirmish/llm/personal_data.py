"""Personal data in texts: patterns propose spans, checks confirm them, context scores them.

E-mail addresses, IP addresses, payment cards (16 to 19 digits, Luhn) and
international phone numbers are always reported when they pass their checks.
Two further kinds exist: bank accounts (IBAN, mod 97) and phone numbers
without a country code, which only count beside a word such as "phone".
Positions are code points; ends are exclusive.  Null and empty texts have no
spans; repeated rows give repeated results.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skirmish.llm.words import slices
from skirmish.sources.tables import table_path

KINDS = ("email", "ip", "card", "phone")
MORE_KINDS = ("iban", "local_phone")
# A proposed span starts at BASE_SCORE[kind] and gains CONTEXT_SCORE when one of its
# kind's words stands within CONTEXT_CHARS characters before or after it.
CONTEXT_CHARS = 40
CONTEXT_SCORE = 0.3
MIN_SCORE = 0.5
BASE_SCORE = {"email": 0.7, "ip": 0.6, "card": 0.7, "phone": 0.6, "iban": 0.7, "local_phone": 0.3}
CONTEXT = {
    "email": r"e-?mail|contact|write|adresse|correo|courriel",
    "ip": r"\bip\b|address|server|host|login",
    "card": r"card|visa|mastercard|credit|karte|carte|tarjeta",
    "phone": r"phone|call|tel\b|mobile|fax|telefon|t[ée]l[ée]phone|tel[ée]fono",
    "iban": r"iban|account|bank|konto|compte|cuenta",
    "local_phone": r"phone|call|tel\b|mobile|fax|telefon|t[ée]l[ée]phone|tel[ée]fono",
}
_CONTEXT = {k: re.compile(v, re.IGNORECASE) for k, v in CONTEXT.items()}

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# A run of digits is tried from its first digit only: later starts in it can't match either.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b")
_LOCAL_PHONE = re.compile(r"(?<![\w+.-])\(?0[0-9]{1,4}\)?(?:[ /-]?[0-9]{2,4}){2,4}(?![\w.-])")
_NOT_DIGITS = re.compile(r"[^0-9]+")


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float


def luhn(digits: str) -> bool:
    """Whether a digit string passes the Luhn check."""
    total = sum(int(c) for c in digits[-1::-2])
    return (total + sum(sum(divmod(2 * int(c), 10)) for c in digits[-2::-2])) % 10 == 0


def iban(account: str) -> bool:
    """Whether an account number's check digits are right (mod 97)."""
    account = account.replace(" ", "")
    return 15 <= len(account) <= 34 and int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right, found from their @ signs, so that a long
    run of letters is not tried from each of its positions."""
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(_LOCAL))
        free = at + 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            free = domain.end()
            yield start, free
        at = text.find("@", free)


def _proposed(text: str) -> Iterator[tuple[str, int, int]]:
    yield from (("email", a, b) for a, b in _emails(text))
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            yield "ip", *m.span()
    for m in _CARD.finditer(text):
        if len(m[0]) >= 16 and 16 <= len(digits := _NOT_DIGITS.sub("", m[0])) <= 19 and luhn(digits):
            yield "card", *m.span()
    for m in _PHONE.finditer(text):
        if 8 <= len(_NOT_DIGITS.sub("", m[0])) <= 15:
            yield "phone", *m.span()
    for m in _IBAN.finditer(text):
        if iban(m[0]):
            yield "iban", *m.span()
    for m in _LOCAL_PHONE.finditer(text):
        if 8 <= len(_NOT_DIGITS.sub("", m[0])) <= 15:
            yield "local_phone", *m.span()


def find_spans(text: str) -> list[Span]:
    """All confirmed spans of a text, by kind and then position."""
    found = []
    for kind, start, end in _proposed(text):
        near = text[max(0, start - CONTEXT_CHARS):start] + " " + text[end:end + CONTEXT_CHARS]
        score = BASE_SCORE[kind] + CONTEXT_SCORE * bool(_CONTEXT[kind].search(near))
        if score >= MIN_SCORE:
            found.append(Span(kind, start, end, round(score, 2)))
    return found


def personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id and ``found``, an array of (kind, start, end, score)."""
    kind = dict(docs.select(doc_id).dtypes)[doc_id]
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = [[s._asdict() for s in find_spans(t)] for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.list_(span))], ["doc_id", "found"])

    narrow = docs.select(docs[doc_id].alias("doc_id"), docs[text].alias("text"))
    return narrow.mapInArrow(scan, f"doc_id {kind}, found array<struct<kind:string,start:bigint,end:bigint,score:double>>")


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts, spans and a digest of the spans for every document of ``documents``."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    listed = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of_kinds = lambda *kinds: F.filter("found", lambda s: s["kind"].isin(*kinds))
    return personal_data(docs).select(
        "doc_id",
        *(F.size(of_kinds(k)).cast("long").alias(f"n_{k}") for k in KINDS),
        F.sha2(listed(of_kinds(*KINDS)), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"), "found")


__all__ = ["KINDS", "MORE_KINDS", "Span", "document_personal_data", "find_spans", "iban", "luhn",
           "personal_data"]
