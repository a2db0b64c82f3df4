"""Personal data in texts: where e-mail and IP addresses, card and phone numbers, accounts and secrets stand.

One pass of an Aho-Corasick automaton finds the anchors: at-signs, plus signs,
digits, ``://`` and words such as "iban" or "token". From each anchor a parser of
its kind reads to the boundaries of what stands there and checks it. A parser
never returns to text that it has read, so time grows with the text's length only.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from textlens.session import ship_package

# In this order spans are listed. The first four need no cue in the text.
KINDS = ("email", "ip", "card", "phone", "handle", "login", "iban", "ssn", "account", "secret")

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
DIGITS = re.compile(r"[0-9]++")
IP = re.compile(r"[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]++")
HANDLE = re.compile(r"[A-Za-z0-9_]*+")
LOGIN = re.compile(r"[^\s/?#@:]++:[^\s/?#@]++(?=@)")

# Between a cue and its value: "IBAN: X", "account no. X", 'token = "X"'.
LINK = r"""\s*+(?:(?:number|no\.|nr\.|id|is)(?![A-Za-z]))?+\s*+[:=#]?+\s*+["']?+"""
ASSIGNED = r"""["']?+\s*+[:=]\s*+["']?+"""


def luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def valid_ip(found: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in found.split("."))


def valid_card(found: str) -> bool:
    digits = found.replace(" ", "").replace("-", "")
    return 16 <= len(digits) <= 19 and luhn(digits)


def valid_phone(found: str) -> bool:
    return 8 <= sum(c.isdigit() for c in found) <= 15


def valid_iban(found: str) -> bool:
    joined = found.replace(" ", "").upper()
    return int("".join(str(int(c, 36)) for c in joined[4:] + joined[:4])) % 97 == 1


def valid_account(found: str) -> bool:
    return len(found) <= 34 and sum(c.isdigit() for c in found) >= 6


def valid_secret(found: str) -> bool:
    return any(c.isdigit() for c in found) and any(c.isalpha() for c in found)


# Values that a cue announces: kind, cues in lower case, pattern from the cue's end, check.
ANNOUNCED: list[tuple[str, tuple[str, ...], re.Pattern, Callable[[str], bool]]] = [
    ("iban", ("iban",), re.compile(LINK + r"([A-Za-z]{2}[0-9]{2}(?: ?[A-Za-z0-9]{4}){2,7}(?: ?[A-Za-z0-9]{1,3})?)(?![A-Za-z0-9])"), valid_iban),
    ("ssn", ("ssn", "social security"),
     re.compile(LINK + r"((?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4})(?![0-9])"), bool),
    ("account", ("account", "acct", "konto", "compte", "cuenta", "passport"),
     re.compile(LINK + r"([A-Za-z0-9]++(?:-[A-Za-z0-9]++)*+)"), valid_account),
    ("secret", ("token", "secret", "password", "passwd", "api key", "api_key", "apikey", "access_key", "private_key"),
     re.compile(ASSIGNED + r"""([^\s"',;]{8,}+)"""), valid_secret),
]


@cache
def anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for sign in ("@", "+", "://", *"0123456789"):
        found.add_word(sign, (len(sign), "digit" if sign.isdigit() else sign))
    for rule, (_, cues, _, _) in enumerate(ANNOUNCED):
        for cue in cues:
            found.add_word(cue, (len(cue), rule))
    found.make_automaton()
    return found


class Parser:
    """Reads what stands at the anchors of one text, from left to right."""

    def __init__(self, text: str):
        self.text = text
        self.spans: set[tuple[int, int, int]] = set()
        self.free = dict.fromkeys(KINDS, 0)  # where the next span of a kind may begin
        self.digits_end = 0

    def add(self, kind: str, start: int, end: int, valid: bool = True) -> None:
        """Note a span. Text that failed a check is used up as well."""
        self.free[kind] = end
        if valid:
            self.spans.add((KINDS.index(kind), start, end))

    def at_digit(self, at: int) -> None:
        if at < self.digits_end:
            return
        self.digits_end = DIGITS.match(self.text, at).end()
        for kind, shape, valid in (("ip", IP, valid_ip), ("card", CARD, valid_card)):
            if at >= self.free[kind] and (found := shape.match(self.text, at)):
                self.add(kind, at, found.end(), valid(found[0]))

    def at_sign(self, at: int) -> None:
        start = at
        while start > self.free["email"] and self.text[start - 1] in LOCAL_PART:
            start -= 1
        if start < at and (domain := DOMAIN.match(self.text, at + 1)):
            self.add("email", start, domain.end())
        elif at == 0 or not (self.text[at - 1].isalnum() or self.text[at - 1] in "._%+-@/"):
            name = HANDLE.match(self.text, at + 1)
            self.add("handle", at, name.end(), 2 <= len(name[0]) <= 30 and not name[0].isdigit())

    def at_plus(self, at: int) -> None:
        if found := PHONE.match(self.text, at):
            number = found[0].rstrip(" ().-")
            # A plus sign, a digit, anything, a digit.
            if len(number) >= 4:
                self.add("phone", at, at + len(number), valid_phone(number))

    def at_scheme(self, end: int) -> None:
        if found := LOGIN.match(self.text, end):
            self.add("login", end, found.end())

    def at_cue(self, rule: int, start: int, end: int) -> None:
        kind, _, shape, valid = ANNOUNCED[rule]
        if start and self.text[start - 1].isalnum():
            return
        if found := shape.match(self.text, end):
            self.add(kind, *found.span(1), valid(found[1]))


def personal_spans(text: bytes | None) -> list[tuple[int, int, int]]:
    """Sorted (index in ``KINDS``, start, end) in characters, for a text in UTF-8."""
    raw = text or b""
    parser = Parser(raw.decode("utf-8", "replace"))
    # Lower-casing ASCII letters only keeps every character in its place.
    for last, (length, what) in anchors().iter(raw.lower().decode("utf-8", "replace")):
        start = last + 1 - length
        if what == "digit":
            parser.at_digit(start)
        elif what == "@":
            parser.at_sign(start)
        elif what == "+":
            parser.at_plus(start)
        elif what == "://":
            parser.at_scheme(last + 1)
        else:
            parser.at_cue(what, start, last + 1)
    return sorted(parser.spans)


def personal_data(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``doc_id`` and ``spans`` of every row: an array of (kind, start, end), by kind in the order of ``KINDS``, then by start.

    Positions count characters from 0, ``end`` is exclusive. Spans of one kind
    don't overlap, those of two kinds may. Null and empty texts have no spans.
    Rows are independent: repeated or missing ids change nothing, an empty table
    gives an empty result, and other columns are not carried over.
    """
    ship_package(docs.sparkSession)

    @arrow_udf("array<struct<kind:string,start:int,end:int>>")
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            offsets, rows = [0], []
            for text in batch.cast(pa.binary()):
                rows += personal_spans(text.as_py())
                offsets.append(len(rows))
            kinds, starts, ends = zip(*rows, strict=True) if rows else ((), (), ())
            columns = [pa.array([KINDS[k] for k in kinds], pa.string()), pa.array(starts, pa.int32()), pa.array(ends, pa.int32())]
            yield pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(columns, ["kind", "start", "end"]))

    return docs.select(F.col(doc_id).alias("doc_id"), search.asNondeterministic()(F.col(text)).alias("spans"))


def mask_spans(text: str, spans: str) -> F.Column:
    """The text in column ``text`` with each span of column ``spans`` replaced by its kind in brackets.

    Of overlapping spans the first counts, at equal starts the longest.
    """
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], -s["end"], s["kind"])))
    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))

    def replace(state, span):
        first, end = span["start"], -span["col2"]
        kept = F.substring(F.col(text), state["at"] + 1, first - state["at"])
        done = F.concat(state["done"], kept, F.lit("["), span["kind"], F.lit("]"))
        return F.when(first >= state["at"], F.struct(done.alias("done"), end.alias("at"))).otherwise(state)

    def finish(state):
        return F.concat(state["done"], F.substring(F.col(text), state["at"] + 1, F.char_length(text)))

    return F.aggregate(ordered, start, replace, finish)
