"""Judge web addresses by pattern rules, looked up by their rarest literal token.

A rule is written ``host`` or ``host/path``.  It fits its host and all
subdomains, and with a path only addresses whose path starts with it.  ``*``
stands for any characters, and ``^`` for the edge of a token, so
``*^casino^*`` fits ``www.my-casino.example``.

Tokens are runs of ASCII letters and digits.  Every rule is filed under the one
of its literal tokens that fewest addresses hold, counted over all of them.  An
address fetches only the rules filed under its own tokens, and only those run
their regular expressions.  Rules without a whole literal token are tried on
every address.

Of the rules that fit, the one with the greatest priority wins, then the longest,
then the first in the list.  The rules go to every task, so their total length is
limited to ``RULE_CHARS``; a longer list is refused.

An address is everything after the first ``://`` up to ``?`` or ``#``; upper-case
ASCII letters of its host are lowered.  A null address, or one without ``://``,
has an empty host and path.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.config import ship_package
from blotter.llm.batches import map_texts, slices

RULE_CHARS = 64_000_000
_TOKEN = re.compile(r"[A-Za-z0-9]+")
_AUTHORITY_END = re.compile(r"[/?#]")
_PATH_END = re.compile(r"[?#]")
_SPECIAL = {"*": ".*", "^": "(?:(?<![A-Za-z0-9])|(?![A-Za-z0-9]))"}

#: Words in host names of sites that are no use as training text.
UNWANTED_WORDS = (
    "ad ads adserver adservice adult affiliate banners bet bets betting bingo cams casino casinos cialis click clickbait "
    "clicks coupons doubleclick escort escorts gambling hentai jackpot keygen lottery nude pharma pharmacy pills poker porn "
    "porno roulette sex slots spam telemetry torrent torrents track tracker tracking viagra warez xxx").split()


class UrlRule(NamedTuple):
    pattern: str
    allow: bool = False
    priority: int = 0


def unwanted_sites() -> list[UrlRule]:
    """Rules against adverts and trackers, adult sites, gambling, pill shops, pirated files and spam."""
    return [UrlRule(f"*^{word}^*") for word in UNWANTED_WORDS]


def split_url(url: str) -> tuple[str, str]:
    """Host and path of an address."""
    _, found, rest = url.partition("://")
    if not found:
        return "", ""
    end = _AUTHORITY_END.search(rest)
    host, rest = (rest[:end.start()], rest[end.start():]) if end else (rest, "")
    return host.encode().lower().decode(), _PATH_END.split(rest, maxsplit=1)[0]


def expression(pattern: str) -> str:
    """The regular expression that finds a rule's addresses, from the start of the host."""
    host, slash, path = pattern.partition("/")
    inside = "".join(_SPECIAL.get(c, re.escape(c)) for c in host).replace(".*", "[^/]*")
    after = slash + "".join(_SPECIAL.get(c, re.escape(c)) for c in path) if slash else r"(?:/|\Z)"
    return r"(?s)(?:[^/]*\.)?" + inside + after


def literal_tokens(pattern: str) -> list[str]:
    """The whole tokens that every address of a rule holds."""
    host = pattern.partition("/")[0]
    found = []
    for m in _TOKEN.finditer(pattern):
        # The path goes on after the rule's, perhaps in the middle of a token; the host does not.
        open_end = m.end() == len(pattern) > len(host) or pattern[m.end():m.end() + 1] == "*"
        if not open_end and (m.start() == 0 or pattern[m.start() - 1] != "*"):
            found.append(m[0])
    return found


class RuleIndex:
    """Rules by their rarest token, best rules first."""

    def __init__(self, rules: Sequence[UrlRule], counts: dict[str, int]):
        self.rules = sorted(rules, key=lambda r: (-r.priority, -len(r.pattern)))
        self.filed: dict[str, list[int]] = {}
        self.always: list[int] = []
        self.compiled: dict[int, re.Pattern] = {}
        for i, rule in enumerate(self.rules):
            tokens = literal_tokens(rule.pattern)
            if tokens:
                self.filed.setdefault(min(tokens, key=lambda t: counts.get(t, 0)), []).append(i)
            else:
                self.always.append(i)

    def find(self, host: str, path: str) -> UrlRule | None:
        """The rule that decides about an address."""
        address = host + path
        candidates = set(self.always).union(*(self.filed.get(t, ()) for t in _TOKEN.findall(address)))
        for i in sorted(candidates):
            if i not in self.compiled:
                self.compiled[i] = re.compile(expression(self.rules[i].pattern))
            if self.compiled[i].match(address):
                return self.rules[i]
        return None


def count_tokens(pages: DataFrame, wanted: set[str], url: str) -> dict[str, int]:
    """How many addresses hold each of the rules' tokens."""
    known = pages.sparkSession.sparkContext.broadcast(wanted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for part in slices(batches, 4096):
            for address in part.column(0).to_pylist():
                counts.update(known.value.intersection(_TOKEN.findall("".join(split_url(address)))))
        yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())],
                                         ["token", "n"])

    addresses = pages.where(F.col(f"`{url}`").isNotNull()).select(F.col(f"`{url}`"))
    rows = addresses.mapInArrow(run, "token string, n long").groupBy("token").agg(F.sum("n").alias("n"))
    return {r["token"]: r["n"] for r in rows.collect()}  # one row per token of the rules at most


def judge(pages: DataFrame, rules: Sequence[UrlRule], keep: list[str], url: str = "url") -> DataFrame:
    """The columns to keep, ``host``, ``path``, and the deciding rule's ``pattern``, ``priority`` and ``allow``.

    One row per input row; the last three are null where no rule fits.
    """
    if sum(len(rule.pattern) for rule in rules) > RULE_CHARS:
        raise ValueError(f"the rules are longer than {RULE_CHARS} characters together")
    spark = pages.sparkSession
    ship_package(spark)
    wanted = {token for rule in rules for token in literal_tokens(rule.pattern)}
    index = spark.sparkContext.broadcast(RuleIndex(rules, count_tokens(pages, wanted, url)))

    def make():
        def decide(urls: list[str]) -> list[list]:
            split = [split_url(address) for address in urls]
            found = [index.value.find(*parts) or (None, None, None) for parts in split]
            return [[host for host, _ in split], [path for _, path in split],
                    [pattern for pattern, _, _ in found], [priority for _, _, priority in found],
                    [allow for _, allow, _ in found]]
        return decide

    return map_texts(pages, keep, url, make, [
        T.StructField("host", T.StringType()), T.StructField("path", T.StringType()),
        T.StructField("pattern", T.StringType()), T.StructField("priority", T.IntegerType()),
        T.StructField("allow", T.BooleanType())])
