"""Personal data in texts: an automaton finds anchors, and a parser for each kind expands and checks them."""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterator
from itertools import product
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds in the order in which a document's spans are listed.
KINDS = ["email", "ip", "card", "phone", "account"]

SPANS = "array<struct<kind: string, start: int, end: int, plain: boolean>>"
_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("plain", pa.bool_())])

_LOCAL = frozenset(string.ascii_letters + string.digits + "._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_SPELT_DOMAIN = re.compile(r" ?[A-Za-z0-9-]+(?: ?(?:\.|\(dot\)|\[dot\]) ?[A-Za-z0-9-]+)+", re.I)
_LOGIN = re.compile(r"[^\s/@:]+:[^\s/@]+(?=@)")
_LOCAL_PHONE = re.compile(r"[ :.]{0,3}(\(?[0-9][ ().0-9-]{5,}[0-9])")
_NUMBER = re.compile(r"(?: (?:no|nr|number))?[ :.#]{1,3}([0-9](?:[ -]?[0-9]){5,16})(?![0-9])", re.I)
_SOCIAL = re.compile(r"[ :.#]{0,3}([0-9]{3}-[0-9]{2}-[0-9]{4})(?![0-9])")
_IBAN = re.compile(r"[ :.]{0,3}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})(?![A-Za-z0-9])")


class Span(NamedTuple):
    """Characters from `start` up to `end`; `valid` says whether their content passed its test."""

    start: int
    end: int
    valid: bool = True


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def luhn(digits: str) -> bool:
    """Whether a number's last digit fits the others, as on payment cards."""
    twice = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(twice)) % 10 == 0


def _email(text: str, at: int, free: int) -> Span | None:
    start = at
    while start > free and text[start - 1] in _LOCAL:
        start -= 1
    domain = _DOMAIN.match(text, at + 1)
    return Span(start, domain.end()) if domain and start < at else None


def _ip(text: str, at: int, free: int) -> Span | None:
    while at > free and "0" <= text[at - 1] <= "9":
        at -= 1
    found = _IP.match(text, at)
    parts = [part.lstrip("0") for part in found[0].split(".")] if found else []
    return Span(*found.span(), all(len(p) < 4 and int(p or 0) <= 255 for p in parts)) if found else None


def _card(text: str, at: int, free: int) -> Span | None:
    found = _CARD.match(text, at)
    digits = _digits(found[0])
    return Span(*found.span(), 16 <= len(digits) <= 19 and luhn(digits))


def _phone(text: str, at: int, free: int) -> Span | None:
    found = _PHONE.match(text, at)
    return Span(*found.span(), 8 <= len(_digits(found[0])) <= 15) if found else None


def _spelt_email(text: str, at: int, free: int) -> Span | None:
    """name (at) host (dot) net"""
    end = at - 1 if text[at - 1 : at] == " " else at
    start = end
    while start > free and text[start - 1] in _LOCAL:
        start -= 1
    domain = _SPELT_DOMAIN.match(text, at + 4)
    return Span(start, domain.end()) if domain and start < end else None


def _login(text: str, at: int, free: int) -> Span | None:
    """Name and password in an address with a scheme."""
    found = _LOGIN.match(text, at + 3)
    return Span(*found.span()) if found else None


def _after_cue(pattern: re.Pattern, length: int, valid: Callable[[str], bool]) -> Callable[[str, int, int], Span | None]:
    """A parser of what follows a cue of so many letters, unless the cue ends or begins another word."""

    def parse(text: str, at: int, free: int) -> Span | None:
        found = pattern.match(text, at + length) if at == 0 or not text[at - 1].isalnum() else None
        return Span(*found.span(1), valid(found[1])) if found else None

    return parse


def _iban(text: str) -> bool:
    whole = text.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in whole[4:] + whole[:4])) % 97 == 1


def anchors() -> dict[str, tuple[str, bool, Callable[[str, int, int], Span | None]]]:
    """What the automaton looks for, in lower case: kind, whether it is a plain form, and parser."""
    pairs = [*product(string.digits, repeat=2)]
    found = {"@": ("email", True, _email)}
    found |= {f"{a}.{b}": ("ip", True, _ip) for a, b in pairs}
    found |= {f"{a}{mark}{b}": ("card", True, _card) for a, b in pairs for mark in ("", " ", "-")}
    found |= {f"+{digit}": ("phone", True, _phone) for digit in string.digits}
    found |= {sign: ("email", False, _spelt_email) for sign in ("(at)", "[at]")}
    found["://"] = "account", False, _login
    for cue in ("tel", "phone", "telephone", "mobile"):
        found[cue] = "phone", False, _after_cue(_LOCAL_PHONE, len(cue), lambda x: 8 <= len(_digits(x)) <= 15)
    for cue in ("account", "acct", "konto", "cuenta", "compte"):
        found[cue] = "account", False, _after_cue(_NUMBER, len(cue), lambda x: True)
    found["ssn"] = "account", False, _after_cue(_SOCIAL, 3, lambda x: True)
    found["iban"] = "account", False, _after_cue(_IBAN, 4, _iban)
    return found


def personal_spans(automaton, text: str) -> list[tuple[str, int, int, bool]]:
    """(kind, start, end, plain) by kind, then start.

    Anchors come from left to right, and a kind's spans do not overlap: what one has taken, even if it
    failed its test, is not parsed again.  Spans in other than plain form that lie in a plain one are left out.
    """
    found: dict[bool, list[tuple[str, int, int, bool]]] = {True: [], False: []}
    taken: dict[tuple[str, bool], int] = {}
    # Bytes lower only A to Z, so that positions stay.
    for last, (size, kind, plain, parse) in automaton.iter(text.encode().lower().decode()):
        at, free = last - size + 1, taken.get((kind, plain), 0)
        if at >= free and (span := parse(text, at, free)):
            taken[kind, plain] = span.end
            if span.valid:
                found[plain].append((kind, span.start, span.end, plain))
    more = [x for x in found[False] if not any(a <= x[1] and x[2] <= b for _, a, b, _ in found[True])]
    return sorted(found[True] + more, key=lambda x: (KINDS.index(x[0]), x[1], x[2]))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """The documents with a column `spans`: kind, start and end of personal data in the whole `text`.

    Positions count characters from 0, the end excluded.  Plain forms are e-mail and IP addresses, payment
    card numbers that pass their check digit, and phone numbers with a country code; `plain` is false for
    what was found through other signs: addresses spelt out, logins in links, and phone, account, social
    security and bank numbers after a word that announces them.  NULL texts have no span.  All rows and
    columns stay, but a column `spans` is replaced.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import ahocorasick

        automaton = ahocorasick.Automaton()
        for anchor, what in anchors().items():
            automaton.add_word(anchor, (len(anchor), *what))
        automaton.make_automaton()
        names = ["kind", "start", "end", "plain"]
        for batch in batches:
            spans = [
                [dict(zip(names, span, strict=True)) for span in personal_spans(automaton, text.as_py())] if text.is_valid else []
                for text in batch["text"]
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(spans, pa.list_(_SPAN))], [*batch.schema.names, "spans"])

    docs = docs.drop("spans")
    return docs.mapInArrow(find, docs.select("*", F.lit(None).cast(SPANS).alias("spans")).schema)


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
