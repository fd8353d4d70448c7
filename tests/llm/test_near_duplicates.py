"""Classes of near duplicates against a comparison of all pairs."""

import random

import pytest

from fleetlens.llm import near_duplicates

from .test_operators import documents, prose


def reworded(text, share, seed):
    """The text with about this share of its words replaced."""
    drawn = random.Random(seed)
    return " ".join(f"new{drawn.random()}" if drawn.random() < share else word for word in text.split())


def linked(count, pairs):
    """The smallest member of each item's class."""
    first = [*range(count)]
    for a, b in pairs:
        low, high = sorted((first[a], first[b]))
        first = [low if x == high else x for x in first]
    return first


def test_classes_equal_those_of_all_pairs(spark):
    # Made-up families: copies of one text, copies of copies, and texts that only share a long form.
    texts, form = [], prose(1, 300)
    for family in range(25):
        origin = prose(100 + family, 250)
        texts += [origin, *(reworded(origin, share, family) for share in (0.004, 0.01, 0.02, 0.04))]
        texts.append(reworded(texts[-3], 0.01, 50 + family))
    texts += [f"{form} {prose(500 + i // 2, 90)} {prose(700 + i, 10)}" for i in range(50)]
    docs = documents(spark, texts)
    weights = near_duplicates.shingle_weights(docs)
    shingles = [near_duplicates.shingles(text) for text in texts]
    pairs = {
        (a, b)
        for b in range(len(texts))
        for a in range(b)
        if near_duplicates.weighted_jaccard(shingles[a], shingles[b], weights) >= 0.8
    }
    assert len(pairs) > 100
    found = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    together = [(a, b) for a, b in pairs if found[a] == found[b]]
    assert len(together) >= 0.97 * len(pairs)
    # No class joins documents that no chain of similar pairs links.
    whole = linked(len(texts), pairs)
    assert all(whole[doc] == whole[first] for doc, first in found.items())


def test_a_pair_is_found_among_hundreds_that_are_almost_as_alike(spark):
    # Made-up letters of one form: two are as alike as no others, some way below the threshold for the rest.
    form = prose(1, 400)
    texts = [reworded(form, 0.022, 1000 + letter) for letter in range(400)]
    texts += [reworded(text, 0.016, 5000 + letter) for letter, text in enumerate(texts[:100])]
    docs = documents(spark, texts)
    weights = near_duplicates.shingle_weights(docs)
    found = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    shingles = [near_duplicates.shingles(text) for text in texts]
    every = near_duplicates._similarities(shingles, shingles, weights)
    pairs = [(a, b) for a in range(len(texts)) for b in range(a) if every[a, b] >= 0.8]
    assert len(pairs) > 50
    assert sum(found[a] != found[b] for a, b in pairs) <= 0.01 * len(pairs)
    assert every[3, 7] == pytest.approx(near_duplicates.weighted_jaccard(shingles[3], shingles[7], weights), abs=1e-4)


def test_only_texts_to_compare_are_fetched(spark, monkeypatch):
    words = [f"word{i}" for i in range(400)]
    copies = [" ".join(words[:60] + words[100 + i : 103 + i]) for i in range(5)]
    texts = [*copies, *(" ".join(f"other{i}x{k}" for k in range(60)) for i in range(30))]
    docs, kept = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"), {}

    def store(frame, name, write=near_duplicates.stored):
        kept[name] = write(frame, name)
        return kept[name]

    monkeypatch.setattr(near_duplicates, "stored", store)
    near_duplicates.near_duplicate_classes(docs).collect()
    assert {row.doc_id for row in kept["compared"].collect()} <= set(range(5))
