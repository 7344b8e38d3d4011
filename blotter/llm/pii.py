"""Find and redact personal data in text.

Regular expressions propose spans, checksum validators confirm them (Luhn for
payment cards, mod 97 for IBANs) and words nearby adjust each span's score.

E-mail addresses, IP addresses, payment cards and international phone numbers
that pass their check always count.  Further kinds, which plain digits imitate
easily, count from a score of ``THRESHOLD``:

* ``iban``: an account number that passes mod 97,
* ``ssn``: ``nnn-nn-nnnn`` with a word such as "ssn" nearby,
* ``card_part``: a card hidden in a longer run of digits (two numbers written
  side by side), which needs a word such as "card" nearby.

Offsets count code points and ends are exclusive.  A null text has no spans.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.config import ship_package
from blotter.llm.batches import map_texts

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "card_part", "iban", "ssn")
THRESHOLD = 0.7
CONTEXT_CHARS = 48

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN_START = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?=(?: ?[A-Z0-9]){11})")
_IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}")
_IBAN_WORD_END = re.compile(r"(?<=[A-Z0-9])(?![A-Za-z0-9])")
#: Characters of an IBAN by country.
_IBAN_LENGTHS = {country: length for length, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU"}.items() for country in countries.split()}
_SSN = re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])")
_NOT_DIGIT = re.compile(r"[^0-9]")
_GROUP = re.compile(r"[0-9]+")
#: Issuers' prefixes with the lengths of their cards.
_ISSUED = re.compile("|".join((
    r"4(?:[0-9]{12}|[0-9]{15}|[0-9]{18})",  # Visa
    r"(?:5[1-5][0-9]{2}|222[1-9]|22[3-9][0-9]|2[3-6][0-9]{2}|27[01][0-9]|2720)[0-9]{12}",  # Mastercard
    r"3[47][0-9]{13}",  # American Express
    r"3(?:0[0-59]|[689][0-9])[0-9]{11,16}",  # Diners Club
    r"35(?:2[89]|[3-8][0-9])[0-9]{12,15}",  # JCB
    r"(?:5[06-9]|6[0-9])[0-9]{11,17}",  # Maestro, Discover, UnionPay, RuPay
    r"(?:220[0-4]|8[12][0-9]{2}|9792)[0-9]{12,15}",  # Mir, UnionPay, RuPay, Troy
)))

#: Words that make a kind likelier when they stand nearby.
_CONTEXT = {
    "card_part": re.compile(r"(?i)\b(?:card|credit|debit|visa|mastercard|amex|cvv)\b"),
    "iban": re.compile(r"(?i)\b(?:iban|account|bank|transfer|konto|compte|cuenta)\b"),
    "ssn": re.compile(r"(?i)\b(?:ssn|social security)\b"),
}
#: Score of a span that passed its check, and what a word nearby adds.
_SCORE = {"card_part": (0.5, 0.4), "iban": (0.8, 0.2), "ssn": (0.4, 0.5)}


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float


def luhn(digits: str) -> bool:
    """True when the digits pass the Luhn check."""
    odd = sum(map(int, digits[-1::-2]))
    even = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (odd + even) % 10 == 0


def mod97(account: str) -> bool:
    """True when an IBAN without spaces passes its check."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    # Each address holds exactly one @, so the text is read from @ to @; a
    # pattern tried at every letter would be slow on long runs of letters.
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        free = at + 1
        if domain:
            yield start, domain.end()
            free = domain.end()
        at = text.find("@", free)


def _ibans(text: str) -> Iterator[tuple[int, int]]:
    # Words in capitals and numbers may follow, so the country tells where the
    # account ends; of unknown countries the longest match is tried.
    free = 0
    for m in _IBAN_START.finditer(text):
        start = m.start()
        if start < free:
            continue
        length = _IBAN_LENGTHS.get(m[0][:2])
        ends = [end.start() for end in _IBAN_WORD_END.finditer(text, start, _IBAN.match(text, start).end() + 1)]
        accounts = [(end, text[start:end].replace(" ", "")) for end in ends]
        accounts = [(end, a) for end, a in accounts if (len(a) == length if length else 15 <= len(a) <= 34)]
        if accounts and mod97(accounts[-1][1]):
            free = accounts[-1][0]
            yield start, free


def _score(kind: str, text: str, start: int, end: int) -> float:
    score, nearby = _SCORE[kind]
    around = text[max(0, start - CONTEXT_CHARS):start] + "\n" + text[end:end + CONTEXT_CHARS]
    return score + nearby * bool(_CONTEXT[kind].search(around))


def _card_parts(run: re.Match) -> Iterator[tuple[int, int]]:
    # The longest card that starts at a group counts, so that none is cut short.
    text = run[0]
    groups = [g.span() for g in _GROUP.finditer(text)]
    first = 0
    while first < len(groups):
        digits, found = "", None
        for last in range(first, len(groups)):
            start, end = groups[last]
            digits += text[start:min(end, start + 20)]
            if len(digits) > 19:
                break
            if len(digits) >= 13 and _ISSUED.fullmatch(digits) and luhn(digits):
                found = last
        if found is not None:
            yield run.start() + groups[first][0], run.start() + groups[found][1]
            first = found
        first += 1


def find_spans(text: str) -> list[Span]:
    """All personal data in one text, by kind and then by start."""
    found = [Span("email", start, end, 1.0) for start, end in _emails(text)]
    more = []
    for m in _IP.finditer(text):
        parts = [p.lstrip("0") for p in m[0].split(".")]
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in parts):
            found.append(Span("ip", *m.span(), 1.0))
    for m in _CARD.finditer(text):
        digits = _NOT_DIGIT.sub("", m[0])
        if 13 <= len(digits) <= 19 and luhn(digits):
            found.append(Span("card", *m.span(), 1.0))
        elif len(digits) > 13:
            more += [("card_part", *part) for part in _card_parts(m)]
    for m in _PHONE.finditer(text):
        if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
            found.append(Span("phone", *m.span(), 1.0))
    more += [("iban", *span) for span in _ibans(text)]
    more += [("ssn", *m.span()) for m in _SSN.finditer(text)]
    scored = (Span(kind, start, end, _score(kind, text, start, end)) for kind, start, end in more)
    return found + [span for span in scored if span.score >= THRESHOLD]


def redact_text(text: str) -> str:
    """Replace each span by its kind in square brackets; spans that overlap become one."""
    out, free = [], 0
    for span in sorted(find_spans(text), key=lambda s: (s.start, -s.end)):
        if span.start >= free:
            out += [text[free:span.start], f"[{span.kind.removesuffix('_part').upper()}]"]
        free = max(free, span.end)
    return "".join(out) + text[free:]


_SPAN = T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
    T.StructField("end", T.IntegerType()), T.StructField("score", T.DoubleType())])


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``found``, an array of (kind, start, end, score), one row per input row."""
    def make():
        return lambda texts: [[[span._asdict() for span in find_spans(t)] for t in texts]]

    return map_texts(docs, [key], text, make, [T.StructField("found", T.ArrayType(_SPAN))])


@F.pandas_udf(T.StringType())
def _redacted(texts: pd.Series) -> pd.Series:
    return texts.map(redact_text, na_action="ignore")


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """The same rows and columns with personal data in ``text`` replaced; null stays null."""
    ship_package(docs.sparkSession)
    return docs.withColumn(text, _redacted(F.col(f"`{text}`")))


def span_report(found: DataFrame, key: str = "doc_id") -> DataFrame:
    """Counts per kind, the listed spans and a digest of those that need no score."""
    def of(kind: str) -> Column:
        return F.filter("found", lambda s: s["kind"] == kind)

    def listed(kinds: tuple[str, ...]) -> Column:
        spans = F.concat(*map(of, kinds))
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS]
    return found.select(key, *counts, F.sha2(listed(BASE_KINDS), 256).alias("base_sha256"),
                        listed(KINDS).alias("spans"))
