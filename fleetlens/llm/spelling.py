"""Spelling variants: words one edit apart, found through asymmetric chunks of their letters."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.tables import stored

#: Letters of Latin script; the two signs for multiplication and division in their range count as letters.
LETTERS = "A-Za-zÀ-ÿ"
#: Groups of words with equal chunks are compared up to this size; larger ones are divided again.
MOST_COMPARED = 32
#: Distinct words that a task counts before it hands them on.
HELD_WORDS = 500_000

MEMBER = "whole boolean, cut int, head int, tail int, below int"


def count_words(docs: DataFrame, min_length: int = 7) -> DataFrame:
    """(word, n) for each maximal run of at least `min_length` letters in the column `text`.

    Only A to Z are put in lower case.  NULL texts have no word; other columns are ignored.
    """
    runs = re.compile(f"[{LETTERS}]{{{min_length},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"]
            )

        for batch in batches:
            for text in batch["text"]:
                if text.is_valid:
                    # Bytes lower only A to Z, and faster than a table of letters.
                    found.update(runs.findall(text.as_py().encode().lower().decode()))
                if len(found) >= HELD_WORDS:
                    yield rows()
                    found.clear()
        yield rows()

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _divided(members: DataFrame) -> DataFrame:
    """Each member twice: with the first and with the last half of its open letters as one more chunk.

    A member's `head` and `tail` say how many letters at either end are chunks so far; the letters between
    are open.  One edit between them spares the first or the last half of a word that is `cut` letters
    long.  If both halves are spared the first counts: `below` tells the group of a last half that two of
    its words must differ in their first `below` letters, so that each pair meets in one group only.
    """
    half = ((F.col("cut") - F.col("head") - F.col("tail")) / 2).cast("int")
    middle = F.col("head") + half
    first = F.struct(middle.alias("head"), "tail", "below")
    last = F.struct("head", (F.col("tail") + half).alias("tail"), F.least("below", middle).alias("below"))
    parts = members.withColumn("part", F.explode(F.array(first, last)))
    return parts.select("word", "n", "whole", "cut", "part.*")


def _keyed(members: DataFrame) -> DataFrame:
    chunks = F.substring("word", F.lit(1), F.col("head")), F.right("word", F.col("tail"))
    return members.withColumn("key", F.xxhash64("cut", "head", "tail", "below", *chunks))


def _near(own: str, other: str) -> Column:
    """Whether two words of one group are a pair of this group and one edit apart."""
    below = F.col(f"{own}.below")
    starts = (F.substring(f"{word}.word", F.lit(1), below) for word in (own, other))
    shorter = F.length(f"{other}.word") < F.col(f"{own}.cut")
    once = shorter | (F.col(f"{own}.word") < F.col(f"{other}.word"))
    return once & ~F.equal_null(*starts) & (F.levenshtein(f"{own}.word", f"{other}.word", 1) == 1)


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, other, other_n) for all pairs one inserted, deleted or replaced letter apart, once each.

    `words` has distinct words of at least two letters in `word` and any number in `n`.  The longer word of
    a pair (of two equally long ones, either) contributes two disjoint chunks, its halves; the other
    contributes its letters at the same places, or one place earlier after the letter that it lacks.  One
    edit leaves a chunk as it is, so the words of each pair meet in a group, where edits are counted.

    A group with more than `MOST_COMPARED` members is not compared but divided: its words agree outside
    the letters still open, which are halved again in the same way.  At the end one letter is open, and
    such a group has no more words than there are letters, all of them near each other.
    """
    length = F.length("word")
    sides = [(True, length), (False, length), (False, length + 1)]
    options = [
        F.struct(F.lit(whole).alias("whole"), cut.cast("int").alias("cut"), F.lit(0).alias("head"), F.lit(0).alias("tail"),
                 (cut + 1).cast("int").alias("below"))
        for whole, cut in sides
    ]
    members = words.select("word", "n", F.inline(F.array(*options)))
    members, found = _divided(members), None
    while True:
        keyed = _keyed(_divided(members))
        sizes = keyed.groupBy("key").agg(
            F.count("*").alias("size"), F.count_if("whole").alias("wholes"), F.max(F.expr("cut - head - tail")).alias("open")
        )
        sizes = stored(sizes.where("wholes > 0 and size > wholes"), "chunk-groups")
        large = f"size > {MOST_COMPARED} and open > 1"
        compared = keyed.join(sizes.where(f"not ({large})").select("key"), "key", "left_semi")
        own, other = compared.where("whole").alias("own"), compared.where("not whole").alias("other")
        pairs = own.join(other, (F.col("own.key") == F.col("other.key")) & _near("own", "other")).select(
            "own.word", "own.n", F.col("other.word").alias("other"), F.col("other.n").alias("other_n")
        )
        pairs = stored(pairs, "near-words")
        found = pairs if found is None else found.union(pairs)
        rest = keyed.join(sizes.where(large).select("key"), "key", "left_semi").drop("key")
        if sizes.where(large).isEmpty():
            return found
        members = stored(rest, "open-words")


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): where following forms ends.  Each round follows twice as many forms as the last."""
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(onward, "root", "left_semi").isEmpty():
            return roots
        further = roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
        roots = stored(further, "roots")


def spelling_variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """Each word's likely intended form: the most frequent word one edit away, if much more frequent.

    `words` has one row per word with its number of occurrences `n`; NULL words are left out.  Returns
    word, form, root, n, n_near and form_n.  `form` is the near word of largest n (of equal ones, the
    first in code-point order) where that is at least `ratio` times the word's own n, else NULL; `root` is
    reached by following forms to the last, and is the word itself if it has no form; `n_near` counts near
    words.
    """
    words = stored(words.where("word is not null").select("word", "n"), "words")
    pairs = near_words(words)
    back = pairs.select(F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("other"), F.col("n").alias("other_n"))
    best = F.min(F.struct((-F.col("other_n")).alias("less"), "other"))
    near = pairs.union(back).groupBy("word", "n").agg(F.count("*").alias("n_near"), best.alias("best"))
    near = near.select(
        "word", "n_near", F.when(-F.col("best.less") >= ratio * F.col("n"), F.struct(F.col("best.other").alias("form"), (-F.col("best.less")).alias("form_n"))).alias("f")
    )
    near = stored(near.select("word", "n_near", "f.form", "f.form_n"), "near-counts")
    roots = _roots(near.where("form is not null").select("word", "form"))
    found = words.join(near, "word", "left").join(roots, "word", "left")
    return found.select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"
    )
