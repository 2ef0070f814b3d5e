"""Personal data in texts: patterns propose spans, checksums confirm them, and nearby words adjust their score."""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metroframe.llm.tables import map_batches, read_documents

#: The kinds that every report counts, in order, then those that only add spans.
BASE_KINDS = ["email", "ip", "card", "phone"]
MORE_KINDS = ["iban", "secret"]

_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)(?![A-Za-z0-9])")
_SECRET = re.compile(r"(?<![A-Za-z0-9])(?:AKIA[0-9A-Z]{16}(?![A-Za-z0-9])|(?:password|passwd|secret|token|api_key|PASSWORD|PASSWD|SECRET|TOKEN|API_KEY)\s{0,3}[=:]\s{0,3}\"?([^\s\"]{8,}))")

#: Score of a span by itself, and words that raise it when they stand shortly before or after it.
PRIOR = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.9, "secret": 0.8}
CONTEXT = {
    "email": {"mail", "email", "contact", "write"},
    "ip": {"ip", "address", "host", "server", "client"},
    "card": {"card", "visa", "mastercard", "credit", "payment"},
    "phone": {"phone", "tel", "call", "mobile", "fax", "contact"},
    "iban": {"iban", "account", "bank", "transfer"},
    "secret": {"key", "login", "credentials", "aws", "user"},
}
CONTEXT_CHARS, CONTEXT_BONUS = 40, 0.1
_WORD = re.compile(r"[a-z]+")


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the Luhn check digit of those before it."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def passes_mod97(iban: str) -> bool:
    """Whether an account number without blanks leaves 1 modulo 97, letters read as 10 to 35."""
    return int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1


def _emails(text: str):
    done = 0
    for m in _AT_DOMAIN.finditer(text):
        start = m.start()
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            done = m.end()
            yield start, done


def _is_byte(digits: str) -> bool:
    """Whether digits, with any number of leading zeros, are at most 255."""
    digits = digits.lstrip("0") or "0"
    return len(digits) < 4 and int(digits) < 256


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def find_spans(text: str) -> list[tuple[str, int, int, float]]:
    """(kind, start, end, score) of each span, by kind in the order of the lists above, then by start.

    Matches of one kind never overlap; a match that fails its check is dropped and its text not searched again.
    """
    found = []
    if "@" in text:
        found += [("email", i, j) for i, j in _emails(text)]
    if _DIGIT.search(text):
        found += [("ip", *m.span()) for m in _IP.finditer(text) if all(_is_byte(p) for p in m[0].split("."))]
        found += [("card", *m.span()) for m in _CARD.finditer(text) if 13 <= len(d := _digits(m[0])) <= 19 and passes_luhn(d)]
        if "+" in text:
            found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
        found += [("iban", *m.span()) for m in _IBAN.finditer(text) if passes_mod97(m[0].replace(" ", ""))]
    found += [("secret", *m.span(1 if m[1] else 0)) for m in _SECRET.finditer(text)]
    return [(kind, i, j, _score(text, kind, i, j)) for kind, i, j in found]


_DIGIT = re.compile("[0-9]")


def _score(text: str, kind: str, start: int, end: int) -> float:
    near = f"{text[max(0, start - CONTEXT_CHARS) : start]} {text[end : end + CONTEXT_CHARS]}".lower()
    return round(min(1.0, PRIOR[kind] + CONTEXT_BONUS * len(CONTEXT[kind] & set(_WORD.findall(near)))), 2)


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))


def personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end, score; code points, end exclusive) of every document.

    Null and empty texts have no spans; every row gives one row.
    """

    def find(batch: pa.RecordBatch) -> pa.RecordBatch:
        spans = [[dict(zip(("kind", "start", "end", "score"), s)) for s in find_spans(t)] if t else [] for t in batch.column(1).to_pylist()]
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, _SPANS)], ["doc_id", "spans"])

    schema = "doc_id long, spans array<struct<kind:string,start:int,end:int,score:double>>"
    return map_batches(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), find, schema)


def redact(text: str | None) -> str | None:
    """The text with each span replaced by its kind, as in ``<EMAIL>``; overlapping spans become one."""
    if not text:
        return text
    out, done = [], 0
    for i, j, kind in sorted((i, j, kind) for kind, i, j, _ in find_spans(text)):
        if i >= done:
            out += [text[done:i], f"<{kind.upper()}>"]
        done = max(done, j)
    return "".join([*out, text[done:]])


def redacted(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data and secrets in ``text`` replaced; all other columns stay as they are."""

    def clean(batch: pa.RecordBatch) -> pa.RecordBatch:
        i = batch.schema.get_field_index("text")
        texts = pa.array([redact(t) for t in batch.column(i).to_pylist()], batch.schema.field(i).type)
        return batch.set_column(i, batch.schema.field(i), texts)

    return map_batches(docs, clean, docs.schema)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the personal data in every whole text of ``documents``."""
    found = personal_data(read_documents(spark, folder))
    of = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    return found.select(
        "doc_id",
        *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(_listed(of(*BASE_KINDS)), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["score"])), F.lit(0.0)).alias("score"),
    )
