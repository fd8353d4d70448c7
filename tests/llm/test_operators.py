"""The training-data operators against plain statements of their results, on made-up texts."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from fleetlens.llm import (
    decontamination,
    language,
    language_model,
    near_duplicates,
    packing,
    quality,
    repeated_passages,
    token_matrices,
    toxicity,
    vector_search,
    words,
)
from fleetlens.llm.tokenizing import WordTokenizer, byte_tokenizer, tokenizer_file

DOCS = "doc_id long, text string, lang string, source string, n_chars int"
#: Rows that every operator has to bear: missing, empty, blank and repeated texts, and a long one.
ODD = [None, "", " \n\t", "one", "one", "!!! ...", "word " * 30_000]


def prose(seed: int, words: int, vocabulary: int = 4_000) -> str:
    drawn = random.Random(seed)
    syllables = ["ba", "do", "ki", "lu", "me", "no", "ri", "su", "ta", "ve"]
    names = ["".join(random.Random(n).choices(syllables, k=3)) for n in range(vocabulary)]
    return " ".join(drawn.choice(names) for _ in range(words))


def documents(spark, texts):
    rows = [(i, text, "xx", "made up", len(text or "")) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def test_packing_keeps_every_id_once(spark):
    texts = [*ODD, *(prose(i, 40 * i) for i in range(40)), "İstanbul á! <|endoftext|>. I'll\x1cgo"]
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as file:
        tokenizer = WordTokenizer(file.read())
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in packing.pack_sequences(documents(spark, texts)).collect():
        pieces[row.doc_id].append(row)
        sequences[row.sequence_id].append(row)
    for key, text in enumerate(texts):
        whole = tokenizer._tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        at = 0
        for row in sorted(pieces[key], key=lambda r: r.start):
            own = np.array(whole[at : at + row.length], "<u4")
            assert (row.start, row.doc_tokens, row.ids_crc32) == (at, len(whole), zlib.crc32(own))
            at += row.length
        assert at == len(whole)
    for rows in sequences.values():
        at = 0
        for row in sorted(rows, key=lambda r: r.offset):
            assert row.offset == at
            at += row.length
        assert at <= 4096


def test_matrices_decode_to_the_texts(spark):
    texts = [*ODD, "naïve 東京\n\n  x", *(prose(i, 300) for i in range(9))]
    with open(tokenizer_file("byte_bpe_50k.tiktoken"), "rb") as file:
        tokenizer = byte_tokenizer(file.read())
    found = defaultdict(dict)
    for row in token_matrices.token_matrices(documents(spark, texts), capacity=128).collect():
        ids, positions = np.frombuffer(row.input_ids, "<u2"), np.frombuffer(row.position_ids, "<u2")
        assert len(ids) == len(positions) == 128
        for key, start, a, b in zip(row.doc_ids, row.doc_starts, row.cu_seqlens, row.cu_seqlens[1:], strict=False):
            assert positions[a:b].tolist() == list(range(b - a))
            found[key][start] = ids[a:b].tolist()
    for key, text in enumerate(texts):
        ids = [i for start in sorted(found[key]) for i in found[key][start]]
        assert ids.pop() == 50256
        assert tokenizer.decode(ids) == (text or "")


def test_exact_search_equals_brute_force(spark):
    drawn = np.random.default_rng(4)
    vectors = drawn.normal(size=(700, 12)).round(2).tolist()
    vectors[9], vectors[600] = vectors[8], vectors[8]
    odd = [None, [], [1.0, None], [float("nan")] * 12, [float("inf")] * 12]
    rows = [*enumerate(vectors), *enumerate(odd, 2_000)]
    table = vector_search.quantised_vectors(spark.createDataFrame(rows, "id long, v array<double>"), "id", "v")
    found = vector_search.top_k_by_inner_product(table.where("vec_id % 50 = 0"), table, query_rows=5)
    whole = np.floor(256 * np.array(vectors)).astype(int)
    expected = set()
    for query in range(0, 700, 50):
        scores = whole @ whole[query]
        best = [i for i in np.lexsort((np.arange(700), -scores)) if i != query][:5]
        expected |= {(query, rank, int(i), int(scores[i])) for rank, i in enumerate(best, 1)}
    assert {tuple(r) for r in found.collect()} == expected
    assert vector_search.top_k_by_inner_product(table.limit(0), table).count() == 0


def test_languages_held_out(spark):
    letters = {"aa": "aeioutn", "bb": "xyzkqwj"}
    rows = []
    for i in range(80):
        lang = ("aa", "bb")[i % 2]
        drawn = random.Random(i)
        text = " ".join("".join(drawn.choices(letters[lang], k=4)) for _ in range(40))
        rows.append((i, text, lang if i < 60 else None))
    rows += [(100 + i, text, None) for i, text in enumerate(ODD)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in language.identify_languages(docs, language.learn_profiles(docs)).collect()}
    assert all(found[i].lang_pred == ("aa", "bb")[i % 2] for i in range(80))
    assert [found[100 + i].lang_pred for i in (0, 1, 2, 5)] == ["und"] * 4
    nothing = language.learn_profiles(docs.limit(0))
    assert {r.lang_pred for r in language.identify_languages(docs, nothing).collect()} == {"und"}


def edited(text: str, every: int) -> str:
    return " ".join("changed" if i % every == every - 1 else w for i, w in enumerate(text.split()))


def test_near_duplicates_form_classes(spark):
    first, second = prose(1, 400), prose(2, 400)
    texts = [first, second, edited(first, 90), first, edited(first, 10), prose(3, 400), *ODD]
    found = {r.doc_id: (r.class_id, r.copies) for r in near_duplicates.near_duplicate_classes(documents(spark, texts)).collect()}
    assert found[0] == (0, 2) and found[2] == (0, 1) and found[3] == (0, 2)
    assert all(found[i][0] == i for i in (1, 4, 5, 6, 7, 8))
    assert found[10][0] == found[9][0] == 9
    assert near_duplicates.near_duplicate_classes(documents(spark, [])).count() == 0


def test_near_duplicates_on_one_template(spark):
    # Made-up forms: any two have a similarity of about 0.72, and each even one has a copy at 0.93 after it.
    form, texts = prose(1, 400), []
    for i in range(60):
        own = f"{form} {prose(100 + i, 70)}"
        texts += [own, f"{own[: own.rindex(' ', 0, -100)]} {prose(900 + i, 12)}"]
    found = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(documents(spark, texts)).collect()}
    assert found == {i: i - i % 2 for i in range(120)}


def test_repeated_passages_are_found_and_cut(spark):
    shared, short = prose(10, 80), prose(11, 25)
    texts = [f"{prose(i, 70)} {p} {prose(i + 50, 70)}" for i, p in ((1, shared), (2, edited(shared, 30)), (3, short), (4, short))]
    docs = documents(spark, [*texts, f"{shared}\n{prose(9, 20)}", *ODD])
    found = {r.doc_id: r for r in repeated_passages.repeated_passages(docs).collect()}
    assert set(found) == {1, 4} and found[1].first_doc_id == 0
    assert texts[0][found[1].first_start : found[1].first_end] == shared
    kept = {r.doc_id: r for r in repeated_passages.without_repeats(docs).collect()}
    assert kept[4].text.strip() == prose(9, 20) and kept[4].n_chars == len(kept[4].text)
    assert [kept[i].text for i in (0, 2, 3)] == [texts[0], *texts[2:4]]
    assert len(kept) == docs.count()


def test_repeated_passages_of_known_sentences(spark):
    # Made-up sentences: each occurs alone in an earlier text, and only the last two texts have them together.
    texts, pairs = [], {}
    for i in range(0, 80, 4):
        one, two = prose(200 + i, 30), prose(201 + i, 30)
        parts = enumerate((one, two, f"{one} {two}", f"{one} {two}"), 4 * i)
        texts += [f"{prose(1_000 + 2 * k, 40)} {part} {prose(1_001 + 2 * k, 40)}" for k, part in parts]
        pairs[i + 3] = i + 2
    found = repeated_passages.repeated_passages(documents(spark, texts)).collect()
    assert {r.doc_id: r.first_doc_id for r in found} == pairs


def test_chains_equal_the_quadratic_search():
    drawn = random.Random(8)
    for _ in range(50):
        matches = sorted({(drawn.randrange(60), drawn.randrange(60)) for _ in range(25)})
        scores = []
        for x, y in matches:
            before = [
                score - repeated_passages.GAP_COST * (x - a + y - b)
                for (a, b), score in zip(matches, scores, strict=False)
                if a < x and b < y
            ]
            scores.append(repeated_passages.SEED_WORDS + max([0.0, *before]))
        best = next(repeated_passages.chains(matches))
        gaps = sum(c - a + d - b for (a, b), (c, d) in zip(best, best[1:], strict=False))
        assert len(best) * repeated_passages.SEED_WORDS - repeated_passages.GAP_COST * gaps == pytest.approx(max(scores))


def test_benchmark_questions_with_other_parameters(spark):
    question = "a train leaves with 12 wagons and Anna counts 12 km until the next station where it stops again"
    changed = question.replace("12", "57").replace("Anna", "Peter")
    unlike = changed.replace("57", "58", 1)
    texts = [f"{prose(1, 50)} {q} {prose(2, 50)}" for q in (question, changed, unlike, "nothing here")]
    benchmark = spark.createDataFrame([(7, question), (8, None), (9, "too short")], "item_id long, text string")
    docs = documents(spark, [*texts, *ODD])
    found = {r.doc_id: r.changed_slots for r in decontamination.contaminated_documents(docs, benchmark).collect()}
    assert found == {0: 0, 1: 2}
    assert decontamination.without_contaminated(docs, benchmark).count() == docs.count() - 2
    assert decontamination.contaminated_documents(docs, benchmark.limit(0)).count() == 0


def test_benchmark_questions_beside_their_variants(spark):
    question = "a train leaves with 12 wagons and Anna counts 12 km until the next station where it stops again"
    variants = [question.replace("12", str(n)) for n in (57, 80)]
    docs = documents(spark, [f"{prose(1, 50)} {variants[0]}. {question}. {variants[1]}", ". ".join(variants)])
    benchmark = spark.createDataFrame([(7, question)], "item_id long, text string")
    found = {r.doc_id: r.changed_slots for r in decontamination.contaminated_documents(docs, benchmark).collect()}
    assert found == {0: 0, 1: 1}


def test_likelihood_counts_and_distribution(spark):
    texts = [*(prose(i, 60, 300) for i in range(30)), *ODD]
    rows = [(i, text, i % 7 == 2) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")
    taught = Counter()
    for _, text, held_out in rows:
        taught.update([] if held_out else [*language_model.tokens(text), None])
    total, distinct = sum(taught.values()), len(taught)
    for row in language_model.score_documents(docs, part_docs=10).collect():
        words = [*language_model.tokens(texts[row.doc_id]), None]
        base = sum(math.log10((taught[w] + 1) / (total + distinct + 1)) for w in words)
        assert (row.n_tokens, row.n_known) == (len(words), sum(taught[w] > 0 for w in words))
        assert row.train_tokens == total and row.base_score == pytest.approx(base) and row.score < 0
    tree = language_model.learn_suffix_tree(spark.createDataFrame([("abba",)] * 5 + [("ab",)] * 9, "text string"))
    following = np.array([int.from_bytes(b" ab" + bytes([byte])) for byte in range(256)], np.uint64)
    assert tree.chances(following, np.full(256, 3)).sum() == pytest.approx(1)


def test_likelihood_depends_on_the_order_of_words(spark):
    taught = ["the cat sat on the mat", "the cat ran to the mat", *(prose(i, 300, 90) for i in range(9))] * 20
    asked = ["the cat sat on the mat", "mat the on sat cat the", "東 ~", "", "abc " * 3_000, *taught[2:9]]
    rows = [*((i, text, False) for i, text in enumerate(taught)), *((1_000 + i, text, True) for i, text in enumerate(asked))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")
    found = {r.doc_id: r.score for r in language_model.score_documents(docs).where("held_out").collect()}
    assert found[1_000] > found[1_001] + 1
    tree = language_model.learn_suffix_tree(docs.where("not held_out"))
    for i, text in enumerate(asked):
        codes = language_model.grams([language_model.framed(language_model.tokens(text))])
        chances = tree.chances(codes, np.full(len(codes), language_model.DEPTH))
        assert found[1_000 + i] == pytest.approx(np.log10(chances).sum(), rel=1e-5)


def test_quality_held_out(spark):
    rows = [(i, prose(i, 80) if i % 2 else prose(i, 80).upper().replace(" ", "!! ")) for i in range(200)]
    docs = spark.createDataFrame([*rows, *enumerate(ODD, 1_000)], "doc_id long, text string")
    docs = docs.selectExpr("*", "doc_id as features", "'mine' as label")
    labels = spark.createDataFrame([(i, i % 2) for i in range(150)], "doc_id long, label int")
    found = {r.doc_id: r for r in quality.score_quality(docs, labels, learn="doc_id < 150").collect()}
    assert len(found) == 207 and all(found[i].predicted == i % 2 for i in range(150, 200))
    assert all(row.features == i and row.label == "mine" for i, row in found.items())
    assert {r.score for r in quality.score_quality(docs, labels.limit(0)).collect()} == {0.5}


def test_disguised_toxic_words_are_restored(spark):
    # The insults are made up for the test.
    rows = [(i, prose(i, 60) + (" you grobnik" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(120)]
    taught = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = toxicity.learn_toxicity(taught.drop("label"), taught.drop("text"))
    disguised = ["gr0bn1k", "g r o b n i k", "grooobnik!!", "g.r.o.b.n.i.k", "GROBNIK"]
    texts = [f"{prose(500 + i, 30)} {word} {prose(600 + i, 9)}" for i, word in enumerate(disguised)]
    found = {r.doc_id: r for r in toxicity.score_toxicity(documents(spark, [*texts, prose(700, 40), *ODD]), model).collect()}
    assert [found[i].predicted for i in range(len(disguised) + 1)] == [1] * len(disguised) + [0]
    assert len(found) == len(disguised) + 1 + len(ODD)


def test_words_hash_alike_without_case_and_punctuation(monkeypatch):
    drawn, known = random.Random(3), {}
    signs = ["a", "B", "é", "İ", "1", " ", "\n", "\x1c", ".", "!", "—", "東", "😀", "ß", "ab"]
    for turn in range(6_000):
        monkeypatch.setattr(words, "PART", 7 if turn % 2 else 1 << 20)  # long texts are hashed in parts
        text = "".join(drawn.choices(signs, k=drawn.randrange(25)))
        plain = ["".join(c for c in word if c.isalnum()) or word for word in text.lower().split()]
        for word, found in zip(plain, words.hashed_words(text).tolist(), strict=True):
            assert known.setdefault(word, found) == found
    assert len(set(known.values())) == len(known)


def test_toxic_words_are_learned_from_every_labelled_document(spark):
    # The insult is made up for the test; four of 20,000 toxic documents have it.
    rows = [(i, "bad" + " grobnik" * (i % 5_000 == 0), 1) for i in range(20_000)]
    rows += [(20_000 + i, prose(i, 200), 0) for i in range(100)]
    taught = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = toxicity.learn_toxicity(taught.drop("label"), taught.drop("text"))
    assert toxicity.score_toxicity(documents(spark, ["grobnik"]), model).first().score > model.scorer()("other")


def test_rare_traces_are_not_stored(spark, monkeypatch):
    # The insult is made up for the test.
    rows = [(i, prose(i, 60) + " grobnik" * (i % 2), i % 2) for i in range(40)]
    taught, kept = spark.createDataFrame(rows, "doc_id long, text string, label int"), []
    monkeypatch.setattr(toxicity, "stored", lambda frame, name, store=toxicity.stored: kept.append(store(frame, name)) or kept[-1])
    toxicity.learn_toxicity(taught.drop("label"), taught.drop("text"))
    [traces] = kept
    words = traces.where(~traces.trace.startswith(toxicity.TRIPLE))
    assert words.count() > 1 and words.where("toxic_docs < 4").count() == 0
