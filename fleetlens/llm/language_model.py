"""Scores of documents under a probabilistic suffix tree learned from the corpus."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.tables import stored

#: Bytes of the longest context.
DEPTH = 5
#: A text begins after these bytes, has a space between words and stops with `END`.
START, SPACE, END = bytes(DEPTH) + b" ", b" ", b"\n"
#: Bytes of text that are counted or scored at a time.
CHUNK = 4 << 20


def tokens(text: str | None) -> list[bytes]:
    """Words of a text in UTF-8, with A to Z in lower case, divided at ASCII white space."""
    return (text or "").encode("utf-8", "replace").lower().split()


def framed(words: list[bytes]) -> bytes:
    """A text's words as the model reads them."""
    return START + SPACE.join(words) + END


def chunks(texts: Iterator[bytes]) -> Iterator[list[bytes]]:
    """The texts in lists of about `CHUNK` bytes."""
    held, size = [], 0
    for text in texts:
        held.append(text)
        size += len(text)
        if size >= CHUNK:
            yield held
            held, size = [], 0
    if held:
        yield held


def spoken(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Where each of the joined framed texts begins, and which of all bytes come after its `START`."""
    sizes = np.array([len(text) for text in texts])
    starts = np.cumsum(sizes) - sizes
    after = np.ones(sizes.sum(), bool)
    after[(starts[:, None] + np.arange(len(START))).ravel()] = False
    return starts, after


def grams(texts: list[bytes]) -> np.ndarray:
    """For every byte of framed texts after their `START`: it and the `DEPTH` bytes before it, as a code."""
    every = np.frombuffer(b"".join(texts), np.uint8)
    codes = every.astype(np.uint64)
    for back in range(1, DEPTH + 1):
        codes[back:] |= every[:-back].astype(np.uint64) << np.uint64(8 * back)
    return codes[spoken(texts)[1]]


def shortened(codes: np.ndarray, context: int) -> np.ndarray:
    """The codes with at most `context` bytes before the last."""
    return codes & np.uint64((1 << 8 * (context + 1)) - 1)


class SuffixTree:
    """Distributions of the next byte after contexts of different lengths.

    `counts` has, for each context length, codes in order and how often each occurs.  A context is kept if
    its distribution diverges from that of the next shorter one by at least `divergence` nats in all, and by
    a share of `least_gain` nats for each byte of the corpus, or if a longer context that ends in it is kept.  Distributions give up `discount` of each count, and all of the
    counts that are not given, to the shorter context, at last to equal chances for all bytes, so that every
    text has a probability.
    """

    def __init__(self, counts: list[tuple[np.ndarray, np.ndarray]], divergence: float = 8.0, least_gain: float = 1e-6, discount: float = 0.5) -> None:
        self._discount = discount
        divergence = max(divergence, least_gain * counts[0][1].sum())
        self._levels: list[tuple[np.ndarray, ...]] = []
        gains = []
        for length, (codes, times) in enumerate(counts):
            contexts, starts = np.unique(codes >> np.uint64(8), return_index=True)
            sizes = np.diff(np.append(starts, len(codes)))
            sums = np.add.reduceat(times, starts) if len(times) else times
            given = sums - discount * sizes
            if length and len(counts[length - 1][0]):  # how often a context occurs, whatever follows it
                before, occurs = counts[length - 1]
                at = np.minimum(np.searchsorted(before, contexts), len(before) - 1)
                sums = np.maximum(sums, np.where(before[at] == contexts, occurs[at], 0))
            freed = sums - given
            shorter = self.chances(codes, np.full(len(codes), length - 1))
            self._levels.append((codes, times, contexts, sums, freed, sizes))
            longer = self.chances(codes, np.full(len(codes), length))
            gains.append(np.add.reduceat(times * np.log(longer / shorter), starts) if len(times) else times)
        needed = np.empty(0, np.uint64)
        for length in range(len(counts) - 1, -1, -1):
            codes, times, contexts, sums, freed, sizes = self._levels[length]
            kept = (gains[length] >= divergence) | np.isin(contexts, needed) | (length == 0)
            needed = np.unique(contexts[kept] & np.uint64((1 << 8 * max(0, length - 1)) - 1))
            rows = np.repeat(kept, sizes)
            self._levels[length] = codes[rows], times[rows], contexts[kept], sums[kept], freed[kept], sizes[kept]
        self.contexts = sum(len(level[2]) for level in self._levels)

    def chances(self, codes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Chance of each code's last byte after its longest kept context of at most the given length."""
        found = np.full(len(codes), 1 / 256)
        for length, (known, times, contexts, sums, freed, _) in enumerate(self._levels):
            if not len(contexts):
                continue
            own = shortened(codes, length)
            at = np.minimum(np.searchsorted(contexts, own >> np.uint64(8)), len(contexts) - 1)
            to = np.minimum(np.searchsorted(known, own), len(known) - 1)
            seen = np.where(known[to] == own, times[to] - self._discount, 0.0)
            mixed = (seen + freed[at] * found) / sums[at]
            found = np.where((lengths >= length) & (contexts[at] == own >> np.uint64(8)), mixed, found)
        return found

    def automaton(self) -> SuffixAutomaton:
        """The tree as states, each the longest known end of what was read, with all bytes that may follow."""
        known = [level[2] for level in self._levels]
        for length in range(len(known) - 1, 0, -1):  # a state is reached through those of its beginnings
            known[length - 1] = np.union1d(known[length - 1], known[length] >> np.uint64(8))
        firsts = np.cumsum([0, *(len(contexts) for contexts in known)])
        used = np.arange(256) == START[0]
        used[(self._levels[0][0] & np.uint64(255)).astype(np.int64)] = True
        letters = np.append(np.flatnonzero(used), np.flatnonzero(~used)[:1])  # one byte stands for all that are new
        classes = np.full(256, len(letters) - 1, np.uint8)
        classes[letters] = np.arange(len(letters))
        lengths = np.repeat(np.arange(len(known)), np.diff(firsts))
        codes = (np.concatenate(known)[:, None] << np.uint64(8) | letters.astype(np.uint64)).ravel()
        lengths = np.repeat(lengths, len(letters))
        following, open_ = np.zeros(len(codes), np.int32), np.ones(len(codes), bool)
        for length in range(len(known) - 1, 0, -1):
            if not len(known[length]):
                continue
            ends = codes & np.uint64((1 << 8 * length) - 1)
            at = np.minimum(np.searchsorted(known[length], ends), len(known[length]) - 1)
            found = open_ & (lengths + 1 >= length) & (known[length][at] == ends)
            following[found] = firsts[length] + at[found]
            open_ &= ~found
        log10 = np.log10(self.chances(codes, lengths)).astype(np.float32)
        return SuffixAutomaton(classes, len(letters), following, log10)


class SuffixAutomaton:
    """Scores texts under a suffix tree, one step a byte and many stretches of text at a time."""

    def __init__(self, classes: np.ndarray, letters: int, following: np.ndarray, log10: np.ndarray) -> None:
        self._classes, self._letters, self._following, self._log10 = classes, letters, following, log10

    def __call__(self, texts: list[bytes], width: int = 256) -> np.ndarray:
        """Log10 probability of each framed text, given its `START`."""
        every = np.frombuffer(b"".join(texts), np.uint8)
        rows = -(-len(every) // width)
        padded = np.full(DEPTH + rows * width, self._classes[START[0]], np.uint8)
        padded[DEPTH : DEPTH + len(every)] = self._classes[every]
        # The state depends on the last `DEPTH` bytes alone, so each stretch begins with those before it.
        steps = np.lib.stride_tricks.sliding_window_view(padded, DEPTH + width)[::width].T.astype(np.int64, order="C")
        state, found = np.zeros(rows, np.int64), np.empty((width, rows), np.float32)
        for step, letters in enumerate(steps):
            place = state * self._letters + letters
            if step >= DEPTH:
                found[step - DEPTH] = self._log10[place]
            state = self._following[place].astype(np.int64)
        chances = found.T.ravel()[: len(every)].astype(float)
        starts, after = spoken(texts)
        return np.add.reduceat(chances * after, starts)


def learn_suffix_tree(texts: DataFrame, least_share: float = 1e-5) -> SuffixTree:
    """A tree of the contexts in all texts of the column `text`, across words, as often as they occur.

    A context belongs to the tree from a share of `least_share` of all places on, with every byte that follows it,
    so the tree's size does not depend on that of the corpus.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held in chunks(framed(tokens(text.as_py())) for batch in batches for text in batch["text"]):
            found, times = np.unique(grams(held), return_counts=True)
            yield pa.RecordBatch.from_pydict({"code": found.view(np.int64), "times": times})

    counted = texts.select("text").mapInArrow(count, "code long, times long")
    full = counted.groupBy("code").agg(F.sum("times").alias("times"))
    kept = F.array(*[
        F.struct(F.lit(n).alias("length"), F.col("code").bitwiseAND((1 << 8 * (n + 1)) - 1).alias("code"))
        for n in range(DEPTH + 1)
    ])
    every = full.select(F.explode(kept).alias("gram"), "times").select("gram.*", "times").groupBy("length", "code").agg(F.sum("times").alias("times"))
    every = stored(every, "grams")
    total = every.where("length = 0").agg(F.sum("times")).first()[0] or 0
    context = Window.partitionBy("length", F.shiftright("code", 8))
    frequent = every.withColumn("places", F.sum("times").over(context)).where(F.col("places") >= least_share * total)
    frequent = stored(frequent.select("length", "code", "times"), "contexts")
    levels = []
    for length in range(DEPTH + 1):  # as columns and one length at a time: rows as objects would fill the driver
        own = frequent.where(F.col("length") == length).select("code", "times").toArrow()
        codes = own["code"].to_numpy().view(np.uint64)
        order = np.argsort(codes)
        levels.append((codes[order], own["times"].to_numpy().astype(float)[order]))
    return SuffixTree(levels)


def score_documents(docs: DataFrame, part_docs: int = 8_000) -> DataFrame:
    """(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score) for every document.

    `docs` has doc_id, text and held_out; the model and the counts come from all whole texts that are not
    held out.  `score` is the log10 probability of the text under a suffix tree: of each byte after those before it,
    across words, and of the text's end.  `base_score` is that under word counts with one added to each.  The end of a text counts as a token; a missing text is empty.
    Repeated rows are learned from and scored as often as they occur.

    Documents are divided into parts of about `part_docs`.  A part asks for its distinct words only, and
    gets their counts back, so neither the vocabulary nor a text's words meet in one task.
    """
    parts = docs.count() // part_docs + 1
    named = docs.select("doc_id", "text", "held_out", F.pmod(F.xxhash64("doc_id"), F.lit(parts)).cast("int").alias("part"))
    dealt = named.repartition("part")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        taught: dict[int, Counter[bytes]] = {}
        for batch in batches:
            columns = (batch[name].to_pylist() for name in ("part", "held_out", "text"))
            for part, held_out, text in zip(*columns, strict=True):
                known = taught.setdefault(part, Counter())
                if held_out:
                    known.update(dict.fromkeys(tokens(text), 0))
                else:
                    known.update(tokens(text))
        for part, known in taught.items():
            words, times = pa.array([*known], pa.binary()), pa.array([*known.values()], pa.int64())
            for at in range(0, len(words), 100_000):
                size = min(100_000, len(words) - at)
                columns = [pa.array(np.full(size, part, np.int32)), words[at : at + size], times[at : at + size]]
                yield pa.RecordBatch.from_arrays(columns, ["part", "word", "times"])

    asked = stored(dealt.mapInArrow(count, "part int, word binary, times long"), "words")
    vocabulary = stored(asked.groupBy("word").agg(F.sum("times").alias("times")), "vocabulary")
    texts = docs.where("not held_out").count()
    sums = vocabulary.agg(F.sum("times").alias("tokens"), F.count_if(F.col("times") > 0).alias("words")).first()
    total, distinct = (sums.tokens or 0) + texts, sums.words + (texts > 0)
    model = learn_suffix_tree(docs.where("not held_out")).automaton()
    scale = float(np.log10(total + distinct + 1))
    answers = asked.select("part", "word").join(vocabulary, "word")
    end_base = float(np.log10(texts + 1)) - scale

    def score(rows: pd.DataFrame, words: pd.DataFrame) -> pd.DataFrame:
        place = {bytes(word): at for at, word in enumerate(words["word"])}
        times = words["times"].to_numpy()
        base = np.log10(times + 1) - scale
        out, texts_read = [], []
        for row in rows.itertuples():
            own = tokens(row.text)
            at = np.array([place[word] for word in own], np.int64)
            known = int((times[at] > 0).sum()) + (texts > 0)
            out.append((row.doc_id, row.held_out, len(at) + 1, known, total, float(base[at].sum()) + end_base))
            texts_read.append(framed(own))
        scores = np.concatenate([model(held) for held in chunks(iter(texts_read))])
        return pd.DataFrame([(*row, score) for row, score in zip(out, scores, strict=True)], columns=names)

    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    names = [column.split()[0] for column in schema.split(", ")]
    return dealt.groupBy("part").cogroup(answers.groupBy("part")).applyInPandas(score, schema)
