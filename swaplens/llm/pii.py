"""Personal data in texts: patterns propose spans, checksums confirm them, context scores them.

1. A regular expression per kind proposes spans.
2. A validator drops proposals that cannot be real: digit counts, the Luhn sum of card
   numbers, the mod-97 remainder of bank accounts (IBAN), octets over 255.
3. Each span starts from its kind's score, and a hint word shortly before it raises the
   score. E-mail and IP addresses, cards and phone numbers are always reported. Bank
   accounts and US social security numbers are reported from ``MIN_SCORE`` on.

Offsets count code points; ends are exclusive. Null or empty text has no spans. Spans of
different kinds may overlap.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# In the order in which spans with the same start are listed.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "ssn")
MIN_SCORE = 0.6
SPANS_TYPE = "array<struct<kind:string,start:int,end:int,score:double>>"

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# The lookbehind starts a match only at the first digit of a run, which keeps long runs linear.
_IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# A lookahead, so that a rejected start does not hide an account that begins inside its match.
_IBAN = re.compile(r"\b(?=([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}))")
_SSN = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")

# Length of a bank account number by country, for all countries of the IBAN registry.
IBAN_LENGTHS = {
    "AD": 24, "AE": 23, "AL": 28, "AT": 20, "AZ": 28, "BA": 20, "BE": 16, "BG": 22, "BH": 22, "BI": 27,
    "BR": 29, "BY": 28, "CH": 21, "CR": 22, "CY": 28, "CZ": 24, "DE": 22, "DJ": 27, "DK": 18, "DO": 28,
    "EE": 20, "EG": 29, "ES": 24, "FI": 18, "FK": 18, "FO": 18, "FR": 27, "GB": 22, "GE": 22, "GI": 23,
    "GL": 18, "GR": 27, "GT": 28, "HN": 28, "HR": 21, "HU": 28, "IE": 22, "IL": 23, "IQ": 23, "IS": 26,
    "IT": 27, "JO": 30, "KW": 30, "KZ": 20, "LB": 28, "LC": 32, "LI": 21, "LT": 20, "LU": 20, "LV": 21,
    "LY": 25, "MC": 27, "MD": 24, "ME": 22, "MK": 19, "MN": 20, "MR": 27, "MT": 31, "MU": 30, "NI": 28,
    "NL": 18, "NO": 15, "OM": 23, "PK": 24, "PL": 28, "PS": 29, "PT": 25, "QA": 29, "RO": 24, "RS": 22,
    "RU": 33, "SA": 24, "SC": 31, "SD": 18, "SE": 24, "SI": 19, "SK": 24, "SM": 27, "SO": 23, "ST": 25,
    "SV": 28, "TL": 23, "TN": 24, "TR": 26, "UA": 29, "VA": 22, "VG": 24, "XK": 20, "YE": 30,
}

# What a span of each kind is worth by itself, and the words before it that raise that.
START_SCORES = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.8, "ssn": 0.4}
HINTS = {
    "email": ("mail", "contact", "write"),
    "ip": ("ip", "address", "server", "host"),
    "card": ("card", "visa", "credit", "payment", "karte", "carte", "tarjeta"),
    "phone": ("phone", "call", "tel", "mobile", "fax"),
    "iban": ("iban", "account", "bank", "konto", "compte", "cuenta"),
    "ssn": ("ssn", "social", "security"),
}
HINT_WINDOW = 40
HINT_SCORE = 0.3


def passes_luhn(digits: str) -> bool:
    """Luhn check: every second digit from the right counts double, with its digits summed."""
    doubled = "0246813579"
    total = sum(map(int, digits[-1::-2])) + sum(int(doubled[int(d)]) for d in digits[-2::-2])
    return total % 10 == 0


def passes_mod97(account: str) -> bool:
    """ISO 13616 check of a bank account number without blanks."""
    moved = account[4:] + account[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of local part, @ and dotted domain. Searching from each @ keeps this linear."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        found = _DOMAIN.match(text, at + 1) if start < at else None
        if found:
            yield start, found.end()
        done = found.end() if found else at + 1
        at = text.find("@", done)


def _octets_fit(ip: str) -> bool:
    parts = [p.lstrip("0") for p in ip.split(".")]
    return all(len(p) <= 3 and int(p or 0) <= 255 for p in parts)


def _digits(span: str) -> str:
    return "".join(filter(str.isdigit, span))


def _proposals(text: str) -> Iterator[tuple[str, int, int]]:
    """Confirmed spans of every kind."""
    for start, end in _emails(text):
        yield "email", start, end
    for m in _IP.finditer(text):
        if _octets_fit(m[0]):
            yield "ip", *m.span()
    for m in _CARD.finditer(text):
        if len(m[0]) >= 14 and 14 <= len(d := _digits(m[0])) <= 19 and passes_luhn(d):
            yield "card", *m.span()
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 10 <= len(_digits(m[0])) <= 15:
                yield "phone", *m.span()
    done = 0
    for m in _IBAN.finditer(text):
        size = IBAN_LENGTHS.get(m[1][:2], 0)
        kept = [i for i, c in enumerate(m[1]) if c != " "][:size]
        if m.start() >= done and size and len(kept) == size and passes_mod97("".join(m[1][i] for i in kept)):
            done = m.start() + kept[-1] + 1
            yield "iban", m.start(), done
    for m in _SSN.finditer(text):
        area, group, serial = m[0].split("-")
        if area not in ("000", "666") and area < "900" and group != "00" and serial != "0000":
            yield "ssn", *m.span()


def find_spans(text: str) -> list[dict]:
    """All reported spans of one text, by start and then in the order of ``KINDS``."""
    found = []
    for kind, start, end in _proposals(text):
        before = text[max(0, start - HINT_WINDOW):start].lower()
        hinted = any(w in before for w in HINTS[kind])
        score = min(1.0, START_SCORES[kind] + HINT_SCORE * hinted)
        if kind in BASE_KINDS or score >= MIN_SCORE:
            found.append({"kind": kind, "start": start, "end": end, "score": score})
    return sorted(found, key=lambda s: (s["start"], KINDS.index(s["kind"])))


def mask_spans(text: str) -> str:
    """The text with each span replaced by its kind in brackets; overlapping spans become one."""
    out, done = [], 0
    for s in find_spans(text):
        if s["start"] >= done:
            out += [text[done:s["start"]], f"[{s['kind'].upper()}]"]
        done = max(done, s["end"])
    return "".join([*out, text[done:]])


def pii_spans(text: Column) -> Column:
    """The spans of a text column, as ``SPANS_TYPE``."""
    @F.pandas_udf(SPANS_TYPE)
    def spans(values: pd.Series) -> pd.Series:
        return values.map(lambda t: find_spans(t or ""))

    return spans(text)


def find_pii(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id and its ``spans``. Other columns of ``docs`` are ignored."""
    return docs.select(F.col(id_col), pii_spans(F.col(text_col)).alias("spans"))


def mask_pii(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with personal data masked in ``text_col``. Null texts stay null."""
    @F.pandas_udf("string")
    def masked(values: pd.Series) -> pd.Series:
        return values.map(lambda t: t if t is None else mask_spans(t))

    return docs.withColumn(text_col, masked(F.col(text_col)))


def pii_report(docs: DataFrame) -> DataFrame:
    """Counts per kind, a digest of the always reported kinds and all spans as text."""
    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    spans = F.col("spans")
    base = F.filter(spans, lambda s: s.kind.isin(*BASE_KINDS))
    return find_pii(docs).select(
        "doc_id",
        *map(count, BASE_KINDS),
        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"),
        listed(spans).alias("spans"))
