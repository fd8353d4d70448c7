"""Toxicity of documents, scored after undoing leetspeak, spacing and repeated letters."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.tables import stored

#: Letters that a character may stand for.
LEET = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "€": "e", "£": "l", "(": "c",
}
#: Characters put between letters to hide a word.
SEPARATORS = " .-_*'~,"
#: Marks counts of three letters in a row among the counts of traces.
TRIPLE = "\x00"
#: Costs, in natural logarithms: a letter written as a sign, a repeated letter or a separator left out, a
#: space that stays.
SIGN, REPEATED, HIDDEN, SPACE = 0.5, 0.5, 0.2, 2.0

_SPACED = re.compile(r"(?<!\S)\S(?:[ ._*~-]+\S){2,}(?!\S)")
_EDGE = re.compile(r"^[^\w@$€£]+|[^\w]+$")
_DISGUISED = re.compile(r"[^\W\d_].*[\d@$!|+€£(*._~-].*[^\W_]|[\d@$€£!|+]+[^\W\d_]|[^\W\d_]\d+$|([^\W\d_])\1\1")


class CharacterModel:
    """Smoothed probabilities of a letter after the two before it; a word begins and ends with a space."""

    def __init__(self, triples: Counter[str]) -> None:
        self._triples = triples
        self._pairs: Counter[str] = Counter()
        self._singles: Counter[str] = Counter()
        for triple, count in self._triples.items():
            self._pairs[triple[:2]] += count
            self._singles[triple[2]] += count
        self._total = sum(self._singles.values())

    def cost(self, before: str, letter: str) -> float:
        single = (self._singles[letter] + 1) / (self._total + 200)
        return -math.log((self._triples[before + letter] + 2 * single) / (self._pairs[before] + 2))


def letter_triples(word: str) -> list[str]:
    framed = f"  {word} "
    return [framed[at : at + 3] for at in range(len(word) + 1)]


def restored(observed: str, model: CharacterModel) -> str:
    """The likeliest text behind an observed one, by Viterbi search over its lattice of characters.

    Every character may stand for itself or for the letters it resembles; one that repeats the letter
    before it and a separator may stand for nothing.  A state is the last two characters written.
    """
    states: dict[str, tuple[float, str]] = {"  ": (0.0, "")}
    for sign in observed.lower():
        following: dict[str, tuple[float, str]] = {}

        def reach(state: str, cost: float, text: str, following: dict = following) -> None:
            if state not in following or (cost, text) < following[state]:
                following[state] = cost, text

        letters = [(letter, SIGN) for letter in LEET.get(sign, "")]
        if sign == " ":
            letters.append((" ", SPACE))
        elif sign.isalpha() or not letters and sign not in SEPARATORS:
            letters.append((sign, 0.0))
        for state, (cost, text) in states.items():
            if sign in SEPARATORS:
                reach(state, cost + HIDDEN, text)
            for letter, extra in letters:
                reach(state[1] + letter, cost + extra + model.cost(state, letter), text + letter)
                if letter == state[1]:
                    reach(state, cost + REPEATED, text)
        states = following
    return min((cost + model.cost(state, " "), text) for state, (cost, text) in states.items())[1]


def plain_words(token: str, model: CharacterModel) -> list[str]:
    """The words behind a token between white space, in lower case and without punctuation around them."""
    word = _EDGE.sub("", token)
    if _DISGUISED.search(word) and not word.isdigit():
        return restored(word, model).split()
    word = word.lower()
    return [word] if word else []


def traces(word: str) -> list[str]:
    """What is counted of a word: all of it, and its beginnings of four to eight letters."""
    return [f"{word} ", *(word[:size] for size in range(4, min(8, len(word)) + 1))]


class ToxicityModel:
    """Log-odds of a text from those of its words, each by its most telling trace."""

    def __init__(self, model: CharacterModel, odds: dict[str, float], other: float, start: float) -> None:
        self._model, self._odds, self._other, self._start = model, odds, other, start

    def scorer(self):
        """A function from texts to chances, with a memory of recent tokens."""

        def weight(word: str) -> float:
            return max((self._odds[t] for t in traces(word) if t in self._odds), default=self._other)

        @lru_cache(maxsize=300_000)
        def token_weight(token: str) -> float:
            return sum(map(weight, plain_words(token, self._model)))

        def score(text: str | None) -> float:
            text = text or ""
            total = self._start + sum(map(token_weight, text.split()))
            for spaced in _SPACED.finditer(text):
                total += sum(max(0.0, weight(word)) for word in restored(spaced[0], self._model).split())
            return 1 / (1 + math.exp(-min(30.0, max(-30.0, total))))

        return score


#: A trace counts from so many toxic documents on.
LEAST_DOCS = 4


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model from documents (doc_id, text) and their labels (doc_id, label) of 0 and 1.

    All whole documents with a label are used.  A trace is kept if it is in several toxic documents and at
    least four times as frequent in them as in others.
    """
    texts = docs.where("text is not null").select("doc_id", "text")
    known = texts.select("doc_id").join(labels.where("label in (0, 1)").select("doc_id", "label"), "doc_id").distinct()
    sizes = {row.label: row["count"] for row in known.groupBy("label").count().collect()}
    lesson = texts.join(known, "doc_id").select("label", "text")

    def words_of(tokens: Iterable[str]) -> Iterator[tuple[str, str]]:
        named = ((token, _EDGE.sub("", token).lower()) for token in tokens)
        return ((token, word) for token, word in named if word.isalpha())

    def summed(tokens: tuple[Counter[str], Counter[str]], toxic_docs: Counter[str]) -> pa.RecordBatch:
        found: dict[str, list[int]] = {trace: [0, 0, docs] for trace, docs in toxic_docs.items()}
        for label, own in enumerate(tokens):
            for token, word in words_of(own):
                for trace in (*traces(word), *(TRIPLE + triple for triple in letter_triples(word)), TRIPLE):
                    found.setdefault(trace, [0, 0, 0])[label] += own[token]
        columns = [*zip(*found.values(), strict=True)] or [[], [], []]
        arrays = [pa.array([*found], pa.string()), *(pa.array(c, pa.int64()) for c in columns)]
        return pa.RecordBatch.from_arrays(arrays, ["trace", "clean", "toxic", "toxic_docs"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Tokens are counted first, so that each distinct one is taken apart once.
        tokens: tuple[Counter[str], Counter[str]] = Counter(), Counter()
        toxic_docs: Counter[str] = Counter()
        for batch in batches:
            for label, text in zip(batch["label"].to_pylist(), batch["text"].to_pylist(), strict=True):
                own = text.split()
                tokens[label].update(own)
                if label:
                    toxic_docs.update({trace for _, word in words_of(set(own)) for trace in traces(word)})
            if len(tokens[0]) + len(tokens[1]) > 200_000:
                yield summed(tokens, toxic_docs)
                for counts in (*tokens, toxic_docs):
                    counts.clear()
        yield summed(tokens, toxic_docs)

    counted = lesson.mapInArrow(count, "trace string, clean long, toxic long, toxic_docs long")
    every = counted.groupBy("trace").agg(*[F.sum(c).alias(c) for c in ("clean", "toxic", "toxic_docs")])
    # Most traces are rare, and the model has no use for those.
    sums = stored(every.where(F.col("trace").startswith(TRIPLE) | (F.col("toxic_docs") >= LEAST_DOCS)), "traces")
    marks = {row.trace[1:]: row for row in sums.where(F.col("trace").startswith(TRIPLE)).collect()}
    total = marks.pop("", None)
    clean, toxic = (total.clean + 1.0, total.toxic + 1.0) if total else (1.0, 1.0)
    ratio = ((F.col("toxic") + 0.1) / toxic) / ((F.col("clean") + 0.5) / clean)
    telling = sums.where(~F.col("trace").startswith(TRIPLE) & (ratio > 4))
    found = {row.trace: row for row in telling.withColumn("odds", F.log(ratio)).collect()}
    roots = [row for trace, row in found.items() if not any(trace[:size] in found for size in range(4, len(trace)))]
    others = [max(1.0, total - sum(row[c] for row in roots)) / total for c, total in (("toxic", toxic), ("clean", clean))]
    letters = CharacterModel(Counter({triple: row.clean + row.toxic for triple, row in marks.items()}))
    start = math.log((sizes.get(1, 0) + 0.5) / (sizes.get(0, 0) + 0.5))
    return ToxicityModel(letters, {t: row.odds for t, row in found.items()}, math.log(others[0] / others[1]), start)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The documents with `score` (0 to 1, higher if toxic) and `predicted` by their whole texts.

    An empty or missing text gets the share of toxic documents.  All other columns and rows stay.
    """

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = model.scorer()
        for batch in texts:
            yield pd.Series([scorer(text) for text in batch], dtype=float)

    return docs.withColumn("score", score("text")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
