"""Find and mask personal data: e-mail and network addresses, cards, phones, logins and accounts.

An Aho-Corasick automaton runs over each text once and stops at anchors: at-signs, plus
signs, digits, URL schemes and words that announce an identifier.  At each anchor a local
parser expands to the boundaries of the item and validates it, so text without anchors is
never scanned by a pattern, and no parser reads a stretch of text twice.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from culturelake.llm.text import append_columns

#: Kinds found by form alone, then those that a scheme or a word announces; spans that start together are in this order.
PLAIN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*PLAIN_KINDS, "login", "account")
#: Words that announce an identifier or a credential.
CUES = ("account", "acct", "api key", "api-key", "api_key", "apikey", "iban", "passport", "passwd", "password", "secret", "ssn", "token")

SPAN = StructType([StructField("kind", StringType()), StructField("start", LongType()), StructField("end", LongType())])
_ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

_MAILBOX = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_HOST = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_DOTTED = re.compile(r"[0-9]++(?:\.[0-9]++)*+")
_GROUPED = re.compile(r"[0-9](?:[ -]?[0-9])*+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]++")
_SCHEME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+.-")
_ADDRESS = re.compile(r"[^\s<>\"'`]++")
_IBAN = re.compile(r"[\s:=#]{0,4}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})")
_VALUE = re.compile(r"(?:[ _-]?(?:number|no|nr|id))?\.?[ \t]{0,8}[:=#][ \t]{0,8}[\"']?([A-Za-z0-9][A-Za-z0-9_+/=.-]++)")

Span = tuple[str, int, int]


def passes_luhn(digits: str) -> bool:
    """The check digit of card numbers is right."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def passes_mod97(iban: str) -> bool:
    """The check digits of an international bank account number are right."""
    return int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1


class Parsers:
    """Local parsers of one text; each remembers how far it has read."""

    def __init__(self, text: str) -> None:
        self.text = text
        self.read = dict.fromkeys(("email", "dotted", "grouped", "login", "account"), 0)

    def at_sign(self, at: int) -> Iterator[Span]:
        start = at
        while start > self.read["email"] and self.text[start - 1] in _MAILBOX:
            start -= 1
        if start < at and (host := _HOST.match(self.text, at + 1)):
            self.read["email"] = host.end()
            yield "email", start, host.end()

    def digit(self, at: int) -> Iterator[Span]:
        if at >= self.read["dotted"]:
            self.read["dotted"] = (found := _DOTTED.match(self.text, at)).end()
            parts, start = found[0].split("."), at
            for i in range(0, len(parts) - 3, 4):
                four = parts[i : i + 4]
                end = start + len(".".join(four))
                if all(len(n := p.lstrip("0")) < 4 and int(n or 0) <= 255 for p in four):
                    yield "ip", start, end
                start = end + 1
        if at >= self.read["grouped"]:
            self.read["grouped"] = (found := _GROUPED.match(self.text, at)).end()
            if found.end() - at >= 14:
                digits = found[0].replace(" ", "").replace("-", "")
                if 14 <= len(digits) <= 19 and passes_luhn(digits):
                    yield "card", at, found.end()

    def plus(self, at: int) -> Iterator[Span]:
        if found := _PHONE.match(self.text, at):
            number = found[0].rstrip(" ().-")
            if 10 <= sum(map(str.isdigit, number)) <= 15:
                yield "phone", at, at + len(number)

    def scheme(self, at: int) -> Iterator[Span]:
        """A web address that names a person's login or profile: one with an at-sign in it."""
        start = at
        while start > self.read["login"] and self.text[start - 1] in _SCHEME:
            start -= 1
        if start < at and at >= self.read["login"] and (rest := _ADDRESS.match(self.text, at + 3)):
            self.read["login"] = rest.end()
            address = rest[0].rstrip(".,;:!?)]}")
            if "@" in address:
                yield "login", start, at + 3 + len(address)

    def cue(self, start: int, end: int) -> Iterator[Span]:
        """The account number or credential after a word that announces one."""
        if start < self.read["account"] or start and self.text[start - 1].isalnum():
            return
        if self.text[start:end].lower() == "iban" and (found := _IBAN.match(self.text, end)):
            for stop in range(found.end(1), found.start(1) + 14, -1):
                number = self.text[found.start(1) : stop]
                if number[-1] != " " and passes_mod97(number.replace(" ", "")):
                    self.read["account"] = stop
                    yield "account", found.start(1), stop
                    return
        if found := _VALUE.match(self.text, end):
            self.read["account"] = found.end()
            value = found[1].rstrip(".=-/")
            if len(value) >= 6 and re.search("[0-9]", value):
                yield "account", found.start(1), found.start(1) + len(value)


def build_automaton():
    """All anchors, each with the parser that reads on from it and its length."""
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for anchor, parser in {"@": "at_sign", "+": "plus", "://": "scheme", **dict.fromkeys("0123456789", "digit"), **dict.fromkeys(CUES, "cue")}.items():
        automaton.add_word(anchor, (parser, len(anchor)))
    automaton.make_automaton()
    return automaton


def find_spans(automaton, text: bytes) -> list[Span]:
    """Kind, start and end (in characters, exclusive) of all personal data in a UTF-8 text, by start, then kind."""
    parsers, spans = Parsers(text.decode("utf-8", "replace")), []
    for last, (parser, length) in automaton.iter(text.lower().decode("utf-8", "replace")):  # bytes.lower() changes A to Z only
        start = last - length + 1
        spans += parsers.cue(start, last + 1) if parser == "cue" else getattr(parsers, parser)(start)
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def mask_spans(text: bytes, spans: list[Span]) -> str:
    """The text with each span replaced by its kind in brackets; overlapping spans become one mark, named for the first."""
    source, out, at = text.decode("utf-8", "replace"), [], 0
    for kind, start, end in spans:
        if start >= at:
            out += [source[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join([*out, source[at:]])


def find_personal_data(docs: DataFrame, text: str = "text", out: str = "spans") -> DataFrame:
    """Append the personal data of each whole text: an array of kind, start and end, by start.

    Kinds are those of ``KINDS``.  Items of one kind never overlap; items of different kinds may.
    Null and empty texts have no spans.  All rows and other columns stay; a column named ``out``
    is replaced.  Rows are read one by one without a shuffle.
    """

    def start() -> Callable[[list[bytes]], list[pa.Array]]:
        automaton = build_automaton()
        return lambda texts: [pa.array([[dict(zip(("kind", "start", "end"), s)) for s in find_spans(automaton, t)] for t in texts], _ARROW_SPANS)]

    return append_columns(docs, text, [StructField(out, ArrayType(SPAN))], start)


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace every item of personal data in the texts by its kind in brackets; null texts become empty."""

    def start() -> Callable[[list[bytes]], list[pa.Array]]:
        automaton = build_automaton()
        return lambda texts: [pa.array([mask_spans(t, find_spans(automaton, t)) for t in texts], pa.string())]

    masked = append_columns(docs, text, [StructField("_masked", StringType())], start)
    return masked.withColumn(text, F.col("_masked")).select(*docs.columns)


def of_kinds(*kinds: str) -> Column:
    """The row's spans of some kinds."""
    return F.filter("spans", lambda s: s.kind.isin(*kinds))


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document: counts of the plain kinds, a digest of their spans, and all spans."""
    found = find_personal_data(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")).drop("text")
    counts = [F.size(of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in PLAIN_KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(of_kinds(*PLAIN_KINDS)), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
