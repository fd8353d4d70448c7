"""Spelling variants against a plain comparison of all words."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from fleetlens.llm import spelling


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    at = next((i for i in range(len(a)) if a[i] != b[i]), len(a))
    return a[at + (len(a) == len(b)) :] == b[at + 1 :]


def made_up_words() -> dict[str, int]:
    """Invented words with edits of each kind, and one family that differs in one letter only."""
    drawn = random.Random(5)
    words = {"".join(drawn.choices(["ba", "no", "ri", "é", "st"], k=5)): drawn.randrange(2, 4000) for _ in range(250)}
    for word in [*words]:
        at = drawn.randrange(len(word))
        for edited in (word[:at] + word[at + 1 :], word[:at] + "z" + word[at:], word[:at] + "ÿ" + word[at + 1 :]):
            words.setdefault(edited, drawn.randrange(2, 30))
    words |= {"stationarzz": 3, "stationarz": 40, "stationar": 4_000}
    return words | {f"comm{c}nity": 3 for c in "abcdefghijklmnopqrstuvwxyzàáâãäåæçèéêë"}


@pytest.mark.parametrize("most_compared", [2, 32])
def test_variants_equal_a_comparison_of_all_words(spark, monkeypatch, most_compared):
    monkeypatch.setattr(spelling, "MOST_COMPARED", most_compared)
    words = made_up_words()
    near = {a: [b for b in words if one_edit_apart(a, b)] for a in words}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda w: (-words[w], w), default=None)
        if best is not None and words[best] >= 10 * words[word]:
            forms[word] = best

    def root(word: str) -> str:
        return root(forms[word]) if word in forms else word

    expected = {(w, forms.get(w), root(w), n, len(near[w]), words.get(forms.get(w))) for w, n in words.items()}
    table = spark.createDataFrame([*words.items(), (None, 9)], "word string, n long")
    assert {tuple(row) for row in spelling.spelling_variants(table).collect()} == expected
    assert forms and any(forms[w] in forms for w in forms)


def test_words_are_whole_runs_of_letters(spark):
    texts = ["Community, COMMUNITY! communityé x1communal2 İcommunity", None, "", "short words", "a" * 50_000]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n int")
    expected = Counter({"community": 3, "communityé": 1, "communal": 1, "a" * 50_000: 1})
    assert dict(map(tuple, spelling.count_words(docs).collect())) == expected
    assert spelling.spelling_variants(spelling.count_words(docs.limit(0))).collect() == []
