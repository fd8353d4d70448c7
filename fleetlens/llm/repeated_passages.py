"""Passages that repeat across documents, found by collinear chaining of shared word runs."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.tables import stored
from fleetlens.llm.words import hashed_words, word_runs

#: Seeds are runs of so many words.
SEED_WORDS = 8
#: Among so many neighbouring runs at least one is a seed, so equal texts of 19 words share one.
SPACING = 12
#: Seeds further apart than this belong to different passages.
MAX_GAP = 48
#: Cost of a chain per word that two neighbouring seeds lie apart, in either document.
GAP_COST = 0.05


def seed_positions(runs: np.ndarray, spacing: int = SPACING) -> np.ndarray:
    """Positions of runs that are the smallest among some `spacing` neighbours.

    The choice depends on the neighbouring words alone, so that equal passages have equal seeds.  Within
    a stretch of equal runs only every `spacing`th is taken.
    """
    if len(runs) <= spacing:
        return np.array([runs.argmin()]) if len(runs) else np.empty(0, np.int64)
    lows = np.lib.stride_tricks.sliding_window_view(runs, spacing).min(axis=1)
    highest = np.concatenate([np.zeros(spacing - 1, np.uint64), lows, np.zeros(spacing - 1, np.uint64)])
    highest = np.lib.stride_tricks.sliding_window_view(highest, spacing).max(axis=1)
    fresh = np.flatnonzero(np.concatenate([[True], runs[1:] != runs[:-1]]))
    into = np.arange(len(runs)) - np.repeat(fresh, np.diff(np.append(fresh, len(runs))))
    return np.flatnonzero((highest == runs) & (into % spacing == 0))


class HighestUpTo:
    """Fenwick tree of the best (score, item) among keys up to a given one."""

    def __init__(self, keys: int) -> None:
        self._best: list[tuple[float, int]] = [(-1e18, -1)] * (keys + 1)

    def put(self, key: int, entry: tuple[float, int]) -> None:
        key += 1
        while key < len(self._best):
            if entry > self._best[key]:
                self._best[key] = entry
            key += key & -key

    def best(self, below: int) -> tuple[float, int]:
        """The best entry whose key is less than `below`."""
        found = self._best[0]
        while below:
            found = max(found, self._best[below])
            below -= below & -below
        return found


def chains(matches: list[tuple[int, int]]) -> Iterator[list[tuple[int, int]]]:
    """Collinear chains of matches (position here, position there), each match in one chain at most.

    A chain's score is the words of its seeds less the cost of the gaps between them.  The gap cost is
    linear, so the best predecessor is a maximum over a prefix of positions, kept in a Fenwick tree.
    Chains are taken from the highest score down and divided where a gap exceeds `MAX_GAP`.
    """
    matches = sorted(set(matches))
    ranks = {there: rank for rank, there in enumerate(sorted({m[1] for m in matches}))}
    tree, scores, before = HighestUpTo(len(ranks)), [], []
    waiting: list[int] = []
    for item, (here, there) in enumerate(matches):
        if waiting and matches[waiting[0]][0] != here:
            for other in waiting:
                tree.put(ranks[matches[other][1]], (scores[other] + GAP_COST * sum(matches[other]), other))
            waiting = []
        score, other = tree.best(ranks[there])
        score -= GAP_COST * (here + there)
        scores.append(SEED_WORDS + max(0.0, score))
        before.append(other if score > 0 else -1)
        waiting.append(item)
    used = [False] * len(matches)
    for end in sorted(range(len(matches)), key=lambda i: -scores[i]):
        chain: list[tuple[int, int]] = []
        item = end
        while item >= 0 and not used[item]:
            used[item] = True
            if chain and max(chain[-1][0] - matches[item][0], chain[-1][1] - matches[item][1]) > MAX_GAP:
                yield chain[::-1]
                chain = []
            chain.append(matches[item])
            item = before[item]
        if chain:
            yield chain[::-1]


def _reach(equal: np.ndarray) -> int:
    """How far a match goes on: to the highest score, at 1 a match and -3 a mismatch, before it falls by 12."""
    scores = np.cumsum(np.where(equal, 1, -3))
    fallen = np.flatnonzero(np.maximum.accumulate(np.maximum(scores, 0)) - scores > 12)
    scores = scores[: fallen[0]] if len(fallen) else scores
    return int(scores.argmax()) + 1 if len(scores) and scores.max() > 0 else 0


class Passage(NamedTuple):
    """Word positions, from and up to, here and there, and the share of words that agree."""

    start: int
    end: int
    there_start: int
    there_end: int
    agreement: float


def aligned(here: np.ndarray, there: np.ndarray, chain: list[tuple[int, int]]) -> Passage:
    """The passage around a chain: words are compared along its diagonals and beyond its ends.

    Between seeds on different diagonals, words were inserted or left out; the alignment changes
    diagonals where that leaves most words equal.
    """
    (x, y), (last_x, last_y) = chain[0], chain[-1]
    left = right = 0
    for size in (64, 1024, 1 << 30):
        n = min(x, y, size)
        left = _reach((here[x - n : x] == there[y - n : y])[::-1])
        if left < size // 2:
            break
    for size in (64, 1024, 1 << 30):
        n = min(len(here) - last_x, len(there) - last_y, size)
        right = _reach(here[last_x : last_x + n] == there[last_y : last_y + n])
        if right < size // 2:
            break
    equal = int((here[x - left : x] == there[y - left : y]).sum())
    equal += int((here[last_x : last_x + right] == there[last_y : last_y + right]).sum())
    for (a, b), (c, d) in zip(chain, chain[1:], strict=False):
        n = min(c - a, d - b)
        ahead = np.cumsum(np.concatenate([[0], here[a : a + n] == there[b : b + n]]))
        back = np.cumsum(np.concatenate([[0], (here[c - n : c] == there[d - n : d])[::-1]]))[::-1]
        equal += int((ahead + back).max()) if c - a != d - b else int(ahead[-1])
    start, end = x - left, last_x + right
    there_start, there_end = y - left, last_y + right
    return Passage(start, end, there_start, there_end, equal / max(end - start, there_end - there_start))


class Seeded:
    """A text's hashed words and its seeds."""

    def __init__(self, text: str) -> None:
        self.words = hashed_words(text)
        runs = word_runs(self.words, SEED_WORDS)
        self.positions = seed_positions(runs)
        self.seeds = runs[self.positions]


def shared_passages(here: Seeded, there: Seeded, min_words: int, min_agreement: float) -> Iterator[Passage]:
    """Passages of `here` of at least `min_words` words that `there` has too.

    A seed that occurs repeatedly is matched with its first occurrence there and with the one of the same
    turn, so repeated lines cost no more than others.
    """
    places: dict[int, list[int]] = defaultdict(list)
    for seed, position in zip(there.seeds.tolist(), there.positions.tolist(), strict=True):
        places[seed].append(position)
    matches, turns = [], defaultdict(int)
    for seed, position in zip(here.seeds.tolist(), here.positions.tolist(), strict=True):
        if at := places.get(seed):
            matches += [(position, at[0]), (position, at[min(turns[seed], len(at) - 1)])]
            turns[seed] += 1
    covered = 0
    found = (aligned(here.words, there.words, chain) for chain in chains(matches))
    for passage in sorted(p for p in found if p.end - p.start >= min_words and p.agreement >= min_agreement):
        if passage.end > covered:
            covered = passage.end
            yield passage


def _seeds(docs: DataFrame) -> DataFrame:
    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [Seeded(text.as_py() or "") for text in batch["text"]]
            ids = np.repeat(batch["doc_id"].to_numpy(zero_copy_only=False), [len(x.seeds) for x in texts])
            values = np.concatenate([*(x.seeds for x in texts), np.empty(0, np.uint64)]).view(np.int64)
            positions = np.concatenate([*(x.positions for x in texts), np.empty(0, np.int64)])
            yield pa.RecordBatch.from_arrays(
                [pa.array(values), pa.array(ids, pa.int64()), pa.array(positions, pa.int32())], ["seed", "doc_id", "at"]
            )

    return docs.mapInArrow(seeds, "seed long, doc_id long, at int")


def open_runs(key: int, at: np.ndarray, first: np.ndarray, first_at: np.ndarray, min_words: int) -> np.ndarray:
    """Starts of the runs of `min_words` words that another document may have and no known passage covers.

    `at` has the places of a document's repeated seeds in order, `first` and `first_at` the first document
    that has each, and where.  A run that another document has too is full of repeated seeds: they are
    `SPACING` apart, or up to twice that after a stretch of one word.  Seeds that follow each other in the
    first document as well continue its passage.  A run between two seeds of one passage needs no further
    look: the two documents are aligned in any case.  Where the document `key` is itself the first, its runs
    are kept, so that others find them here and not in a later copy.
    """
    reach, gap = min_words - SEED_WORDS, 2 * SPACING
    wanted = np.zeros(int(at[-1]) + 1, bool)
    apart = np.flatnonzero(np.diff(at) > gap)
    for start, end in zip(at[np.append(0, apart + 1)], at[np.append(apart, len(at) - 1)], strict=True):
        wanted[max(0, start - gap) : max(0, end - reach + gap)] = True
    breaks = (np.diff(first) != 0) | (np.diff(at - first_at) != 0) | (np.diff(at) > SPACING)
    starts, ends = np.concatenate([[0], np.flatnonzero(breaks) + 1]), np.concatenate([np.flatnonzero(breaks), [len(at) - 1]])
    later = first[starts] != key
    for start, end in zip(at[starts][later], at[ends][later] - reach, strict=True):
        wanted[start : max(start, end + 1)] = False
    return np.flatnonzero(wanted)


def _exact_pairs(named: DataFrame, repeated: DataFrame, min_words: int) -> DataFrame:
    """(doc_id, first_doc_id) for runs of `min_words` words and the first document that has each.

    Only runs that `open_runs` leaves are looked up, and only texts with such runs are read again.
    """
    places = repeated.groupBy("doc_id").agg(F.array_sort(F.collect_set(F.struct("at", "first_doc_id", "first_at"))).alias("places"))

    def left(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, starts = [], []
            for key, own in zip(batch["doc_id"].to_pylist(), batch["places"], strict=True):
                columns = (own.values.field(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(3))
                if len(found := open_runs(key, *columns, min_words)):
                    ids.append(key)
                    starts.append(found.astype(np.int32))
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(starts, pa.list_(pa.int32()))], ["doc_id", "starts"])

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text, starts in zip(*(batch[name] for name in ("doc_id", "text", "starts")), strict=True):
                found, starts = word_runs(hashed_words(text.as_py()), min_words), starts.values.to_numpy()
                own = np.unique(found[starts[starts < len(found)]]).view(np.int64)
                yield pa.RecordBatch.from_pydict({"run": own, "doc_id": np.full(len(own), key.as_py(), np.int64)})

    texts = named.join(places.mapInArrow(left, "doc_id long, starts array<int>"), "doc_id").select("doc_id", "text", "starts")
    found = stored(texts.mapInArrow(runs, "run long, doc_id long"), "runs")
    firsts = found.groupBy("run").agg(F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("last"))
    shared = found.join(firsts.where("first_doc_id < last"), "run").where("doc_id <> first_doc_id")
    return shared.select("doc_id", "first_doc_id")


def repeated_passages(docs: DataFrame, min_words: int = 50, min_agreement: float = 0.8) -> DataFrame:
    """Passages of at least `min_words` words that an earlier document has as well, exactly or nearly.

    Returns doc_id, start and end (characters of the text, from 0, end excluded), words, first_doc_id,
    first_start, first_end and agreement.  "Earlier" is the smaller doc_id: of all the documents that
    share a passage, the first is never listed for it, and each of the others is.  Words are compared
    without case and punctuation.  Repeats within one document do not count.

    Each seed is tied to the first document that has it, not to every other one, so the rows grow with
    the text even where thousands share a passage.  Two seeds near each other make a pair of documents
    worth aligning.  So does a run of `min_words` equal words with the first document that has all of it,
    as its parts may be known from other documents that share less.  NULL, empty and short texts have no passage; rows without doc_id are left out;
    doc_id has to name one text, though its row may be repeated.  Other columns are ignored.
    """
    named = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    seeds = stored(_seeds(named), "seeds")
    firsts = seeds.groupBy("seed").agg(F.min(F.struct("doc_id", "at")).alias("first"), F.max("doc_id").alias("last"))
    firsts = firsts.where("first.doc_id < last").select("seed", F.col("first.doc_id").alias("first_doc_id"), F.col("first.at").alias("first_at"))
    repeated = stored(seeds.join(firsts, "seed").drop("seed"), "repeated-seeds")
    shared = repeated.where("doc_id <> first_doc_id")
    places = shared.groupBy("doc_id", "first_doc_id").agg(F.sort_array(F.collect_set("at")).alias("at"))
    gaps = F.zip_with(F.slice("at", 2, F.size("at")), F.slice("at", 1, F.size("at") - 1), lambda a, b: a - b)
    near = places.where(F.exists(gaps, lambda gap: gap <= MAX_GAP)).select("doc_id", "first_doc_id")
    pairs = near.union(_exact_pairs(named, repeated, min_words)).distinct()
    # Both joins read the texts under the same names, so that Spark shuffles them once.
    later = pairs.join(named, "doc_id").toDF("later_id", "doc_id", "later_text")
    both = later.join(named, "doc_id").select("later_id", "later_text", "doc_id", "text")

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first, there = None, Seeded("")
        for batch in batches:
            rows = []
            for row in batch.itertuples():
                if row.first_doc_id != first:
                    first, there = row.first_doc_id, Seeded(row.first_text)
                passages = [*shared_passages(Seeded(row.text), there, min_words, min_agreement)]
                if passages:
                    spans, theirs = _word_spans(row.text), _word_spans(row.first_text)
                for p in passages:
                    at = spans[p.start][0], spans[p.end - 1][1]
                    first_at = theirs[p.there_start][0], theirs[p.there_end - 1][1]
                    rows.append((row.doc_id, *at, p.end - p.start, first, *first_at, p.agreement))
            yield pd.DataFrame(rows, columns=names)

    schema = (
        "doc_id long, start int, end int, words int, first_doc_id long, first_start int, first_end int, agreement double"
    )
    names = [column.split()[0] for column in schema.split(", ")]
    return both.toDF("doc_id", "text", "first_doc_id", "first_text").mapInPandas(align, schema).distinct()


def _word_spans(text: str) -> list[tuple[int, int]]:
    """First and last character of each word, as str.split() divides them."""
    return [match.span() for match in re.finditer(r"\S+", text)]


def without_repeats(docs: DataFrame, min_words: int = 50, min_agreement: float = 0.8) -> DataFrame:
    """The documents, with passages that an earlier document has cut from their texts.

    Every row and column stays; a column `n_chars`, if there is one, is counted anew where text was cut.
    """
    passages = repeated_passages(docs, min_words, min_agreement)
    cuts = passages.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("_cuts"))

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        kept = []
        for text, own in zip(texts, spans, strict=True):
            parts, at = [], 0
            for span in own if own is not None else ():
                if span["end"] > at:
                    parts.append(text[at : max(at, span["start"])])
                    at = span["end"]
            kept.append("".join([*parts, text[at:]]) if text is not None else None)
        return pd.Series(kept, dtype=object)

    joined = docs.join(cuts, "doc_id", "left")
    changed = {"text": F.when(F.col("_cuts").isNotNull(), cut("text", "_cuts")).otherwise(F.col("text"))}
    out = joined.withColumns(changed)
    if "n_chars" in docs.columns:
        counted = F.when(F.col("_cuts").isNotNull(), F.length("text").cast(docs.schema["n_chars"].dataType))
        out = out.withColumn("n_chars", counted.otherwise(F.col("n_chars")))
    return out.select(docs.columns)
