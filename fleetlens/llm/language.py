"""Language identification by rank-order profiles of character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"


def letter_classes() -> np.ndarray:
    """For each code point of the basic plane, the code of its lower-case letter, or 0 for others."""
    points = [chr(i) for i in range(0x10000)]
    return np.array([ord(c.lower()[0]) & 0xFFFF if c.isalpha() else 0 for c in points], dtype=np.int64)


def ranked_ngrams(text: str, classes: np.ndarray, size: int) -> np.ndarray:
    """The `size` most frequent n-grams of one to three letters in a text, most frequent first.

    An n-gram may begin or end with a word's border, but holds none inside.  Equally frequent ones are
    ordered by their code.  Letters beyond the basic plane are folded into it.
    """
    points = np.frombuffer(text.encode("utf-32-le", "replace"), dtype="<u4")
    letters = classes[points & 0xFFFF]
    kept = letters.astype(bool)
    if not kept.any():
        return np.empty(0, dtype=np.int64)
    kept[1:] |= kept[:-1]  # one border after each word
    row = np.concatenate([[0], letters[kept], [0]])
    singles = row[row > 0]
    pairs = (row[:-1] << 16 | row[1:])[(row[:-1] > 0) | (row[1:] > 0)]
    triples = (row[:-2] << 32 | row[1:-1] << 16 | row[2:])[row[1:-1] > 0]
    codes = np.sort(np.concatenate([singles, pairs | 1 << 48, triples | 2 << 48]))
    starts = np.flatnonzero(np.concatenate([[True], codes[1:] != codes[:-1]]))
    counts = np.diff(np.append(starts, len(codes)))
    return codes[starts[np.argsort(-counts, kind="stable")[:size]]]


class Profiles(NamedTuple):
    """Ranks of n-grams in each language's profile; n-grams a profile lacks have rank `size`."""

    languages: list[str]
    codes: np.ndarray
    ranks: np.ndarray
    size: int

    def nearest(self, ngrams: np.ndarray) -> tuple[str, float]:
        """The language whose profile is least out of place, and 1 less its share of the worst distance."""
        if not len(ngrams) or not self.languages:
            return UNDETERMINED, 0.0
        at = np.minimum(np.searchsorted(self.codes, ngrams), len(self.codes) - 1)
        ranks = np.where((self.codes[at] == ngrams)[:, None], self.ranks[at], self.size)
        own = np.arange(len(ngrams))[:, None]
        distance = np.where(ranks == self.size, self.size, np.abs(ranks - own)).sum(axis=0)
        best = int(distance.argmin())
        return self.languages[best], 1.0 - float(distance[best]) / (self.size * len(ngrams))


def learn_profiles(labelled: DataFrame, size: int = 400, docs_per_language: int = 2_000) -> Profiles:
    """Profiles from (doc_id, text, lang) rows; rows without text or language teach nothing.

    About `docs_per_language` documents of each language are used, chosen by a hash of doc_id, whole
    texts each.  Per language, an n-gram's weight is the number of documents that rank it, so that no
    long document dominates.
    """
    known = labelled.where("lang is not null and text is not null")
    share = known.groupBy("lang").agg((F.lit(docs_per_language) / F.count("*")).alias("share"))
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003
    # A row for each language, as the profiles have; without the hint whole texts are shuffled by language.
    sample = known.join(F.broadcast(share), "lang").where(drawn < F.col("share")).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes = letter_classes()
        for batch in batches:
            ngrams = [ranked_ngrams(text.as_py(), classes, size) for text in batch["text"]]
            langs = np.repeat(np.array(batch["lang"].to_pylist(), dtype=object), [len(x) for x in ngrams])
            rows = pd.DataFrame({"lang": langs, "code": np.concatenate([*ngrams, np.empty(0, np.int64)])})
            rows["weight"] = np.concatenate([*(1 / (20.0 + np.arange(len(x))) for x in ngrams), np.empty(0)])
            yield pa.RecordBatch.from_pandas(
                rows.groupby(["lang", "code"], as_index=False)["weight"].sum(), preserve_index=False
            )

    counted = sample.mapInArrow(count, "lang string, code long, weight double")
    best = F.slice(F.sort_array(F.collect_list(F.struct((-F.col("weight")).alias("w"), "code"))), 1, size)
    totals = counted.groupBy("lang", "code").agg(F.round(F.sum("weight"), 6).alias("weight"))
    rows = sorted(totals.groupBy("lang").agg(best.getField("code").alias("codes")).collect())
    codes = np.unique(np.concatenate([*(np.array(r.codes, np.int64) for r in rows), np.empty(0, np.int64)]))
    ranks = np.full((len(codes), len(rows)), size)
    for language, row in enumerate(rows):
        ranks[np.searchsorted(codes, row.codes), language] = np.arange(len(row.codes))
    return Profiles([row.lang for row in rows], codes, ranks, size)


def identify_languages(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """The documents with `lang_pred` and `score` (0 to 1) by their whole texts.

    A text that is NULL or has no letter gets `und` and 0.  Columns named lang_pred or score are
    replaced; all others stay, and so do repeated rows.
    """

    @F.pandas_udf("lang_pred string, score double")
    def nearest(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        classes = letter_classes()
        for batch in texts:
            found = [profiles.nearest(ranked_ngrams(text or "", classes, profiles.size)) for text in batch]
            yield pd.DataFrame(found, columns=["lang_pred", "score"])

    found = docs.withColumn("_nearest", nearest(F.col("text")))
    return found.withColumns(
        {"lang_pred": F.col("_nearest.lang_pred"), "score": F.col("_nearest.score")}
    ).drop("_nearest")


def text_crc(column: str = "doc_id") -> Column:
    """CRC-32 of a column written as text."""
    return F.crc32(F.col(column).cast("string").cast("binary"))
