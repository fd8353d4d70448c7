"""Near-duplicate documents by consistent weighted sampling over TF-IDF word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.tables import stored
from fleetlens.llm.words import MIX, hashed_words, mixed, word_runs
from fleetlens.operators.graph import connected_components

#: Shingles are counted in so many buckets.  A bucket's chance share of documents depends on the length
#: of documents, not on their number, so frequent shingles stand out alike at every size.
BUCKETS = 1 << 20
#: Bands of `ROWS` samples each; documents at a similarity of 0.8 meet in one with a chance over 99 %.
BANDS, ROWS = 8, 3
#: Groups of a band are also divided by so many further samples, which gives more documents to compare with.
DEEPER = (2, 5)
#: About so many members of a group are compared with as many others of it at a time.
BLOCK = 512


def shingles(text: str, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed runs of `width` words and how often each occurs; a shorter text is one run."""
    words = hashed_words(text)
    return np.unique(word_runs(words, min(width, len(words))), return_counts=True)


class ShingleWeights:
    """Weight of a shingle in a document: its count times a damped inverse document frequency.

    The factor lies between 1 and 1 + `damping`.  It is damped because the shingles of a large family of
    copies are frequent through those copies; undamped, the family would no longer resemble itself.
    """

    def __init__(self, frequencies: np.ndarray, documents: int, damping: float = 0.25) -> None:
        scale = np.log(documents + 2.0)
        rarity = 1 - np.log(frequencies + 1.0) / scale
        self._factors = (1 + damping * np.clip(rarity, 0, 1)).astype(np.float32)

    def __call__(self, hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return counts * self._factors[(hashes % np.uint64(BUCKETS)).astype(np.int64)]


def weighted_jaccard(
    left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray], weights: ShingleWeights
) -> float:
    """Sum of the smaller weights over the sum of the larger ones; 0 if either document has no word."""
    if not len(left[0]) or not len(right[0]):
        return 0.0
    own, other = weights(*left), weights(*right)
    _, at, to = np.intersect1d(left[0], right[0], assume_unique=True, return_indices=True)
    shared = float(np.minimum(own[at], other[to]).sum())
    return shared / (float(own.sum()) + float(other.sum()) - shared)


class ConsistentSampler:
    """Improved consistent weighted sampling.

    Each sample draws, per shingle, two gamma variates and a uniform one that depend on the shingle and
    the sample's number alone.  Two documents draw equal samples with a chance equal to their weighted
    Jaccard similarity.  The variates come from tables indexed by bits of the shingle's hash.
    """

    def __init__(self, samples: int, seed: int = 1) -> None:
        drawn = np.random.default_rng(seed)
        self._rate = drawn.gamma(2, 1, 1 << 16).astype(np.float32)
        self._level = np.log(drawn.gamma(2, 1, 1 << 16)).astype(np.float32)
        self._shift = drawn.random(1 << 16, dtype=np.float32)
        self._keys = drawn.integers(1, 1 << 63, samples, dtype=np.uint64) | np.uint64(1)

    def __call__(self, hashes: np.ndarray, weights: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Samples (one row each) of the documents whose shingles begin at `starts`."""
        logs, low = np.log(weights.astype(np.float32)), np.uint64(0xFFFF)
        out = np.empty((len(self._keys), len(starts)), np.uint32)
        for row, key in enumerate(self._keys):
            bits = mixed(hashes * key)
            rate = self._rate[(bits & low).astype(np.int64)]
            shift = self._shift[(bits >> np.uint64(16) & low).astype(np.int64)]
            steps = np.floor(logs / rate + shift)
            value = self._level[(bits >> np.uint64(32) & low).astype(np.int64)] - rate * (steps - shift + 1)
            order = value.view(np.int32).astype(np.int64)
            order = np.where(order < 0, order ^ 0x7FFFFFFF, order) + (1 << 31)
            chosen = mixed(bits + steps.astype(np.int64).view(np.uint64)) & np.uint64(0xFFFFFFFF)
            out[row] = np.minimum.reduceat(order.view(np.uint64) << np.uint64(32) | chosen, starts).astype(np.uint32)
        return out


def shingle_weights(docs: DataFrame, damping: float = 0.25) -> ShingleWeights:
    """Weights by the document frequencies over all texts, summed on Spark in a table of fixed size."""
    parts, block = 64, BUCKETS // 64

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, documents = np.zeros(BUCKETS, np.uint32), 0
        for batch in batches:
            for text in batch["text"]:
                hashes, _ = shingles(text.as_py() or "")
                found[np.unique(hashes % np.uint64(BUCKETS)).astype(np.int64)] += 1
                documents += 1
        if documents:
            rows = [found[i * block : (i + 1) * block].astype("<u4").tobytes() for i in range(parts)]
            yield pa.RecordBatch.from_pydict(
                {"block": list(range(parts)), "counts": rows, "documents": [documents] * parts}
            )

    def total(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        documents: dict[int, int] = {}
        for batch in rows:
            for row in batch.itertuples():
                counts = np.frombuffer(row.counts, "<u4").astype("<i8")
                sums[row.block] = sums.get(row.block, 0) + counts
                documents[row.block] = documents.get(row.block, 0) + row.documents
        yield pd.DataFrame(
            {"block": [*sums], "counts": [x.tobytes() for x in sums.values()], "documents": [*documents.values()]}
        )

    schema = "block long, counts binary, documents long"
    counted = docs.select("text").mapInArrow(count, schema)
    rows = counted.repartition("block").mapInPandas(total, schema).collect()
    frequencies = np.zeros(BUCKETS, np.int64)
    for row in rows:
        frequencies[row.block * block : (row.block + 1) * block] = np.frombuffer(row.counts, "<i8")
    return ShingleWeights(frequencies, rows[0].documents if rows else 0, damping)


def _sketches(drawn: np.ndarray) -> list[np.ndarray]:
    """Four bits of each sample, packed into two 64-bit values a document."""
    packed = []
    for part in (drawn[:16], drawn[16:]):
        shifts = np.arange(len(part), dtype=np.uint64)[:, None] * np.uint64(4)
        packed.append(np.bitwise_or.reduce((part & np.uint64(15)) << shifts, axis=0).view(np.int64))
    return packed


#: The lowest of each group of four bits.
FOURTHS = 0x1111111111111111


def _unequal(left: Column, right: Column) -> Column:
    """How many groups of four bits differ between two 64-bit values."""
    differ = left.bitwiseXOR(right)
    differ = differ.bitwiseOR(F.shiftrightunsigned(differ, 1))
    differ = differ.bitwiseOR(F.shiftrightunsigned(differ, 2))
    return F.bit_count(differ.bitwiseAND(F.lit(FOURTHS)))


def _band_keys(texts: DataFrame, weights: ShingleWeights) -> DataFrame:
    """(doc_id, key, low, high) for each group a document belongs to, at each depth of each band.

    `low` and `high` hold bits of the document's samples in the rows of undivided groups, else NULL.
    """
    depths = [0, *DEEPER]
    samples = BANDS * ROWS + max(DEEPER)
    offsets = np.arange(BANDS * len(depths), dtype=np.uint64)

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = ConsistentSampler(samples)
        for batch in batches:
            ids, texts = batch["doc_id"].to_pylist(), batch["text"]
            for at in range(0, len(ids), 256):
                found = [shingles(text.as_py() or "") for text in texts[at : at + 256]]
                named = [(i, x) for i, x in zip(ids[at : at + 256], found, strict=True) if len(x[0])]
                if not named:
                    continue
                hashes, counts = (np.concatenate([x[k] for _, x in named]) for k in (0, 1))
                starts = np.cumsum([0, *(len(x[0]) for _, x in named[:-1])])
                drawn = sampler(hashes, weights(hashes, counts), starts).astype(np.uint64)
                out = []
                for band in range(BANDS):
                    key = np.full(len(named), band, np.uint64)
                    members = [*range(band * ROWS, band * ROWS + ROWS)]
                    others = [i % samples for i in range(band * ROWS + ROWS, band * ROWS + ROWS + max(DEEPER))]
                    for depth, member in enumerate([*members, *others], 1 - ROWS):
                        key = mixed(key * MIX + drawn[member])
                        if depth in depths:
                            out.append(key)
                rows = mixed(np.stack(out, axis=1) + offsets).view(np.int64)
                divided = np.tile(np.arange(rows.shape[1]) % len(depths) > 0, len(named))
                low, high = (pa.array(np.repeat(x, rows.shape[1]), mask=divided) for x in _sketches(drawn))
                ids_of_rows = np.repeat([i for i, _ in named], rows.shape[1])
                yield pa.RecordBatch.from_pydict({"doc_id": ids_of_rows, "key": rows.ravel(), "low": low, "high": high})

    return texts.mapInArrow(keys, "doc_id long, key long, low long, high long")


def _central_pairs(shared: DataFrame, sketches: DataFrame, most_unequal: int) -> DataFrame:
    """(doc_id, centre, unequal): each document with the most central document of each of its groups.

    A document is the more central, the larger its groups are together: the text that a family of copies
    was made from shares more groups with them than they share with each other.  The pairs grow with the
    documents, never with the square of a group.
    """
    central = shared.groupBy("doc_id").agg(F.sum("size").alias("links"))
    first = F.min(F.struct((-F.col("links")).alias("less"), "doc_id")).getField("doc_id")
    centres = shared.join(central, "doc_id").groupBy("key").agg(first.alias("centre"))
    pairs = shared.join(centres, "key").where("doc_id <> centre").select("doc_id", "centre").distinct()
    others = sketches.toDF("centre", "centre_low", "centre_high")
    unequal = _unequal(F.col("low"), F.col("centre_low")) + _unequal(F.col("high"), F.col("centre_high"))
    compared = pairs.join(sketches, "doc_id").join(others, "centre").withColumn("unequal", unequal)
    return compared.where(F.col("unequal") <= most_unequal).select("doc_id", "centre", "unequal")


def _most_unequal(threshold: float) -> int:
    """In how many samples documents of a group may differ that have this similarity.

    One pair in some ten thousand differs in more.
    """
    free, chance = BANDS * ROWS + max(DEEPER) - ROWS, (1 - threshold) * 15 / 16
    return int(free * chance + 4.5 * (free * chance * (1 - chance)) ** 0.5)


def _unlinked(members: DataFrame, block: int = BLOCK) -> DataFrame:
    """(key, own, other, first, doc_id, component): members to compare, as blocks of a group.

    `members` has the key, doc_id and component of each member of a group.  Those outside of the group's largest
    component are dealt into blocks, and so are all members.  Each block of the former, marked `first`, comes
    together with each block of the latter, so every pair that no link connects meets, but the members
    of the largest component are not compared with each other.
    """
    parts = members.groupBy("key", "component").agg(F.count("*").alias("n"))
    largest = F.max(F.struct("n", "component"))
    groups = parts.groupBy("key").agg(F.sum("n").alias("size"), largest.alias("largest")).where("largest.n < size")
    blocks = {"own": F.ceil((F.col("size") - F.col("largest.n")) / block), "other": F.ceil(F.col("size") / block)}
    placed = members.join(groups, "key")

    def dealt(rows: DataFrame, side: str) -> DataFrame:
        places = {name: F.explode(F.sequence(F.lit(1).cast("long"), count)) for name, count in blocks.items()}
        places[side] = F.pmod(F.xxhash64("doc_id"), blocks[side]) + 1
        columns = [place.alias(name) for name, place in places.items()]
        return rows.select("key", *columns, F.lit(side == "own").alias("first"), "doc_id", "component")

    return dealt(placed.where("component <> largest.component"), "own").union(dealt(placed, "other"))


def _similarities(left: list[tuple], right: list[tuple], weights: ShingleWeights) -> np.ndarray:
    """Weighted Jaccard similarity, but for rounding, of each document's shingles on the left with each on the right."""

    def occurrences(docs: list[tuple]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        hashes, counts = (np.concatenate([doc[k] for doc in docs]) for k in (0, 1))
        rows = np.repeat(np.arange(len(docs)), [int(doc[1].sum()) for doc in docs])
        # The second occurrence of a shingle is shared only with a second one.
        number = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        every = np.repeat(hashes, counts)
        return rows, mixed(every + number.astype(np.uint64) * MIX), weights(every, np.ones(len(every), np.float32))

    (own_rows, own, factors), (other_rows, other, _) = occurrences(left), occurrences(right)
    common, shared = np.intersect1d(own, other), np.zeros((len(left), len(right)), np.float32)
    for at in range(0, len(common), 4096):
        some = common[at : at + 4096]
        tables = []
        for rows, found, values, size in ((own_rows, own, factors, len(left)), (other_rows, other, 1, len(right))):
            to = np.minimum(np.searchsorted(some, found), len(some) - 1)
            known = some[to] == found
            table = np.zeros((size, len(some)), np.float32)
            table[rows[known], to[known]] = values if np.isscalar(values) else values[known]
            tables.append(table)
        shared += tables[0] @ tables[1].T
    totals = [np.array([weights(*doc).sum() for doc in docs], np.float32) for docs in (left, right)]
    return shared / (totals[0][:, None] + totals[1] - shared)


def _links_between(rows: list[tuple], weights: ShingleWeights, threshold: float) -> Iterator[tuple[int, int]]:
    """Links that join components of (first, doc_id, component, shingles) rows: those of a block with all others."""
    left, right = ([row for row in rows if row[0] == first] for first in (True, False))
    if not left or not right:
        return
    similar = _similarities([row[3] for row in left], [row[3] for row in right], weights)
    apart = np.array([row[2] for row in left])[:, None] != np.array([row[2] for row in right])
    at, to = np.nonzero((similar >= threshold - 1e-3) & apart)
    joined: dict[int, int] = {}

    def root(component: int) -> int:
        while component in joined:
            component = joined[component]
        return component

    for k in np.argsort(-similar[at, to], kind="stable"):
        own, other = left[at[k]], right[to[k]]
        a, b = root(own[2]), root(other[2])
        if a != b and weighted_jaccard(own[3], other[3], weights) >= threshold:
            joined[a] = b
            yield own[1], other[1]


def near_duplicate_classes(docs: DataFrame, threshold: float = 0.8, damping: float = 0.25) -> DataFrame:
    """(doc_id, class_id, copies) for every document with a doc_id.

    Documents are in one class if a chain of pairs links them whose weighted Jaccard similarity over
    five-word shingles is at least `threshold`, or whose texts are equal.  `class_id` is the smallest
    doc_id of the class and `copies` the number of documents with exactly the same text.  A text that is
    NULL or has no word is in a class of its own, as is a document without a relative.  A doc_id that is
    repeated joins all its texts in one class, in one row.  Other columns are ignored.

    Equal texts are compared once, through the smallest doc_id among them.  Documents with equal samples form
    groups.  Each document is first compared with the most alike of its groups' central members, which links
    most of a family of copies.  Then all members of a group that no link connects yet are compared with each other,
    block by block, however large the group is.  Only the groups are by chance: a pair at the threshold has no
    common one in one of 300 cases.
    """
    named = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    has_word = F.col("text").rlike(r"\S")
    texts = named.select(
        "doc_id", F.when(has_word, F.sha2("text", 256)).otherwise(F.col("doc_id").cast("string")).alias("digest")
    )
    groups = texts.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
    members = texts.join(groups, "digest").select("doc_id", "first", "copies")
    firsts = stored(groups.select(F.col("first").alias("doc_id")).distinct(), "first-copies")
    weights = shingle_weights(named, damping)
    keys = stored(_band_keys(named.where(has_word), weights), "band-keys").join(firsts, "doc_id", "left_semi")
    sizes = keys.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    shared = stored(keys.join(sizes, "key"), "shared-keys")
    sketches = shared.where("low is not null").select("doc_id", "low", "high").distinct()

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, centre = (np.empty(0, np.uint64), np.empty(0, np.int64)), None
        for batch in batches:
            kept = []
            for row in batch.itertuples():
                if row.centre_text != centre:
                    centre, held = row.centre_text, shingles(row.centre_text)
                kept.append(weighted_jaccard(shingles(row.text), held, weights) >= threshold)
            yield batch.loc[kept, ["doc_id", "centre"]]

    def similar(pairs: DataFrame) -> DataFrame:
        # Once written, the pairs have a known size, and few pairs fetch their texts without a shuffle of all texts.
        pairs = stored(pairs, "pairs")
        centres = named.select(F.col("doc_id").alias("centre"), F.col("text").alias("centre_text"))
        compared = pairs.join(named, "doc_id").join(centres.join(pairs, "centre", "left_semi"), "centre")
        found = compared.select("doc_id", "text", "centre", "centre_text").mapInPandas(verify, "doc_id long, centre long")
        return stored(found.select(F.col("doc_id").alias("a"), F.col("centre").alias("b")), "similar")

    central = _central_pairs(shared, sketches, _most_unequal(threshold))
    links = similar(central.groupBy("doc_id").agg(F.min(F.struct("unequal", "centre")).getField("centre").alias("centre")))
    components = stored(connected_components(links), "components").toDF("doc_id", "component")
    # Divided groups lie within undivided ones.
    grouped = shared.where("low is not null").select("key", "doc_id").join(components, "doc_id", "left")
    unlinked = stored(_unlinked(grouped.withColumn("component", F.coalesce("component", "doc_id"))), "unlinked")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, place = [], None
        for batch in batches:
            found = []
            for row in batch.itertuples():
                if (row.key, row.own, row.other) != place:
                    found += _links_between(rows, weights, threshold)
                    rows, place = [], (row.key, row.own, row.other)
                rows.append((row.first, row.doc_id, row.component, shingles(row.text)))
            yield pd.DataFrame(found, columns=["a", "b"])
        yield pd.DataFrame([*_links_between(rows, weights, threshold)], columns=["a", "b"])

    place = ["key", "own", "other"]
    # Only the texts to compare are shuffled, not all.
    asked = stored(unlinked.select("doc_id").distinct(), "compared")
    wanted = named.where(has_word).join(asked, "doc_id", "left_semi")
    blocks = unlinked.join(wanted, "doc_id").repartition(*place).sortWithinPartitions(*place)
    links = links.union(stored(blocks.mapInPandas(compare, "a long, b long"), "links"))
    same = members.where("doc_id <> first").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    classes = connected_components(links.union(same))
    return (
        members.groupBy("doc_id")
        .agg(F.max("copies").alias("copies"))
        .join(classes.select(F.col("node").alias("doc_id"), "component"), "doc_id", "left")
        .select("doc_id", F.coalesce("component", "doc_id").alias("class_id"), "copies")
    )
