"""Personal data found from anchors against regular expressions over whole texts."""

from __future__ import annotations

import random
import re

import ahocorasick
from fleetlens.llm import personal_data


def digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda x: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda x: max(map(int, x.split("."))) <= 255),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda x: 16 <= len(digits(x)) <= 19 and personal_data.luhn(digits(x))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda x: 8 <= len(digits(x)) <= 15),
}


def by_expression(text: str) -> list[tuple[str, int, int]]:
    return [(k, *m.span()) for k, (p, ok) in PLAIN.items() for m in re.finditer(p, text) if ok(m[0])]


def test_plain_forms_equal_regular_expressions():
    automaton = ahocorasick.Automaton()
    for anchor, what in personal_data.anchors().items():
        automaton.add_word(anchor, (len(anchor), *what))
    automaton.make_automaton()
    parts = ["@", ".", "-", " ", "+", "(", ")", "a", "bZ", "é", "1", "2", "44", "300", "0", "5 5", "9", "%", "_", "tel ", "\n", "İ"]
    parts += ["4111 1111 1111 1111", "1.2.3.4", "x@y.z"]  # made up for the test
    drawn = random.Random(1)
    for _ in range(20_000):
        text = "".join(drawn.choices(parts, k=drawn.randrange(22)))
        assert [s[:3] for s in personal_data.personal_spans(automaton, text) if s[3]] == by_expression(text), text


def test_other_signs_and_odd_texts(spark):
    # All persons and numbers are made up for the test.
    expected = {
        "write jo.doe (at) mail (dot) example.org now": ("email", "jo.doe (at) mail (dot) example.org"),
        "see ftp://joe:secret@host/x": ("account", "joe:secret"),
        "IBAN: DE89 3704 0044 0532 0130 00.": ("account", "DE89 3704 0044 0532 0130 00"),
        "IBAN: DE88 3704 0044 0532 0130 00.": None,
        "Account no 12345678 is open": ("account", "12345678"),
        "accounts 12345678": None,
        "SSN 123-45-6789": ("account", "123-45-6789"),
        "Tel: (030) 1234-5678": ("phone", "(030) 1234-5678"),
        "": None,
        "9" * 30_000 + ".1.2.3": None,
    }
    rows = [*enumerate(expected), (98, None), (98, None)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, spans string")
    found = personal_data.find_personal_data(docs).collect()
    assert len(found) == len(rows)
    for row in found:
        own = [(s.kind, row.text[s.start : s.end]) for s in row.spans]
        assert own == ([expected[row.text]] if expected.get(row.text) else []), row.text
    assert personal_data.find_personal_data(docs.limit(0)).collect() == []
