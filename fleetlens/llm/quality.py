"""Document quality by a generalised additive model with pairwise interactions."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from fleetlens.llm.tables import stored

FEATURES = (
    "words", "word_length", "capitals", "digits", "symbols", "rare_symbols", "stops", "distinct_words",
    "repeated_words", "line_words", "repeated_lines", "letters_a_word",
)

#: Kinds of bytes counted in a text.
_KINDS = {"capital": rb"[A-Z]", "digit": rb"[0-9]", "stop": rb"[.,;:?'\"()-]", "symbol": rb"[!#$%&*+/<=>@\[\\\]^_`{|}~]"}
_KIND = np.zeros(256, np.int64)
for _number, _pattern in enumerate(_KINDS.values(), 1):
    _KIND[[byte for byte in range(256) if re.match(_pattern, bytes([byte]), re.DOTALL)]] = _number


def text_features(text: str | None) -> list[float]:
    """The values of `FEATURES` for a whole text; zeros for an empty one."""
    words = (text or "").split()
    if not words:
        return [0.0] * len(FEATURES)
    raw = text.encode("utf-8", "replace")
    _, capitals, digits, stops, symbols = np.bincount(_KIND[np.frombuffer(raw, np.uint8)], minlength=5).tolist()
    lines = [line for line in text.split("\n") if line]
    count, size = len(words), sum(map(len, words))
    return [
        float(np.log1p(count)),
        size / count,
        capitals / size,
        digits / size,
        symbols / size,
        symbols / (1 + stops),
        stops / count,
        len(set(words)) / count**0.9,
        sum(a == b for a, b in pairwise(words)) / count,
        float(np.log1p(count / max(1, len(lines)))),
        1 - len(set(lines)) / max(1, len(lines)),
        (size - stops - symbols - digits) / count,
    ]


class AdditiveModel:
    """Lookup tables of log-odds, one for each feature and for each of the best pairs of features.

    Features are boosted in turn, cycle after cycle, each by a shallow tree on that feature alone, so that
    correlated features share their effect.  Then pairs are boosted on what is left.  A tree adds its leaf
    values to its table, so a score is a sum of table entries and needs no tree.
    """

    def __init__(self, values: np.ndarray, labels: np.ndarray, cycles: int = 150, pairs: int = 6, rate: float = 0.1) -> None:
        share = np.clip(labels.mean() if len(labels) else 0.5, 1e-3, 1 - 1e-3)
        self.start = float(np.log(share / (1 - share)))
        features = range(values.shape[1])
        self.edges = [np.unique(np.quantile(values[:, f], np.linspace(0, 1, 33)[1:-1])) if len(values) else [] for f in features]
        self.tables = [np.zeros(len(edges) + 1) for edges in self.edges]
        self.pairs: dict[tuple[int, int], np.ndarray] = {}
        if 0 < labels.sum() < len(labels):
            self._boost(self.bins(values), labels.astype(float), cycles, pairs, rate)

    def bins(self, values: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, values[:, f], side="right") for f, e in enumerate(self.edges)], axis=1)

    def _boost(self, bins: np.ndarray, labels: np.ndarray, cycles: int, pairs: int, rate: float) -> None:
        margin = np.full(len(labels), self.start)

        def gradients() -> tuple[np.ndarray, np.ndarray]:
            chance = 1 / (1 + np.exp(-margin))
            return labels - chance, chance * (1 - chance)

        for _ in range(cycles):
            for feature, table in enumerate(self.tables):
                slope, weight = gradients()
                size = len(table)
                sums = [np.bincount(bins[:, feature], v, size) for v in (slope, weight)]
                change = rate * _tree(*sums)
                table += change
                margin += change[bins[:, feature]]
        slope, weight = gradients()
        gains = {}
        for a, b in combinations(range(bins.shape[1]), 2):
            gains[a, b] = _quadrants(*self._grid(bins, a, b, slope, weight))[1]
        for a, b in sorted(gains, key=lambda pair: -gains[pair])[:pairs]:
            self.pairs[a, b] = np.zeros((len(self.tables[a]), len(self.tables[b])))
        for _ in range(cycles // 3):
            for (a, b), table in self.pairs.items():
                change = rate * _quadrants(*self._grid(bins, a, b, *gradients()))[0]
                table += change
                margin += change[bins[:, a], bins[:, b]]

    def _grid(self, bins: np.ndarray, a: int, b: int, *values: np.ndarray) -> list[np.ndarray]:
        shape = len(self.tables[a]), len(self.tables[b])
        cells = bins[:, a] * shape[1] + bins[:, b]
        return [np.bincount(cells, v, shape[0] * shape[1]).reshape(shape) for v in values]

    def score(self, values: np.ndarray) -> np.ndarray:
        """Chance of label 1 for each row of feature values."""
        bins = self.bins(values)
        margin = np.full(len(values), self.start)
        for feature, table in enumerate(self.tables):
            margin += table[bins[:, feature]]
        for (a, b), table in self.pairs.items():
            margin += table[bins[:, a], bins[:, b]]
        return 1 / (1 + np.exp(-margin))


def _gain(slope: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return slope**2 / (weight + 1)


def _tree(slope: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """Leaf value of each bin, in the best tree of a depth over ordered bins."""
    leaf = np.full(len(slope), slope.sum() / (weight.sum() + 1))
    if depth == 0 or len(slope) < 2:
        return leaf
    left, weights = slope.cumsum()[:-1], weight.cumsum()[:-1]
    cut = int((_gain(left, weights) + _gain(slope.sum() - left, weight.sum() - weights)).argmax()) + 1
    return np.concatenate([_tree(slope[:cut], weight[:cut], depth - 1), _tree(slope[cut:], weight[cut:], depth - 1)])


def _quadrants(slope: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """Leaf values and gain of the best pair of cuts, one on either axis of a grid."""
    if min(slope.shape) < 2:
        return np.zeros(slope.shape), 0.0
    s, w = (np.pad(x.cumsum(0).cumsum(1), ((1, 0), (1, 0))) for x in (slope, weight))

    def corners(x: np.ndarray) -> list[np.ndarray]:
        inner, top, side = x[1:-1, 1:-1], x[1:-1, -1:], x[-1:, 1:-1]
        return [inner, top - inner, side - inner, x[-1, -1] - top - side + inner]

    leaves = [*zip(corners(s), corners(w), strict=True)]
    gain = sum(_gain(a, b) for a, b in leaves)
    row, column = np.unravel_index(gain.argmax(), gain.shape)
    values = [a[row, column] / (b[row, column] + 1) for a, b in leaves]
    out = np.empty(slope.shape)
    out[: row + 1, : column + 1], out[: row + 1, column + 1 :] = values[0], values[1]
    out[row + 1 :, : column + 1], out[row + 1 :, column + 1 :] = values[2], values[3]
    return out, float(gain[row, column])


def document_features(docs: DataFrame, name: str = "features") -> DataFrame:
    """The rows' columns but the text, with the features of the whole text in a new column of this name."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text_features(text.as_py()) for text in batch["text"]]
            columns = [batch[column] for column in rest]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(found, pa.list_(pa.float64()))], [*rest, name])

    rest = [column for column in docs.columns if column != "text"]
    schema = docs.select(rest).schema.add(name, ArrayType(DoubleType()))
    return docs.select(*rest, "text").mapInArrow(measure, schema)


def score_quality(docs: DataFrame, labels: DataFrame, learn: str = "true", labelled_docs: int = 20_000) -> DataFrame:
    """The documents' columns but the text, with `score` (0 to 1, higher for label 1) and `predicted`.

    `labels` has doc_id and a column label of 0 and 1; others and NULLs are left out.  The model learns from
    about `labelled_docs` labelled documents, chosen by a hash of doc_id among those for which the SQL
    condition `learn` holds.  Only the text is scored; an empty or missing one has features of 0.  Without
    labels of both kinds every score is the share of label 1, or 0.5.  Every row is kept, repeated ones too.
    Columns named score or predicted are replaced; all others stay, whatever their names.
    """
    # Longer than every other column's name, so none has it.
    own = "features".ljust(max(map(len, docs.columns)) + 1, "_")
    measured = stored(document_features(docs, own), "features")
    known = labels.where("label in (0, 1)").select("doc_id", F.col("label").cast("int").alias("label"))
    lesson = measured.where(learn).select("doc_id", F.col(own).alias("features")).join(known, "doc_id")
    share = labelled_docs / max(1, lesson.count())
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003 < share
    rows = lesson.where(drawn).orderBy("doc_id", "label").select("features", "label").toPandas()
    values = np.array(rows["features"].tolist(), dtype=float).reshape(-1, len(FEATURES))
    model = AdditiveModel(values, rows["label"].to_numpy(dtype=int))

    @F.pandas_udf("double")
    def score(features: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.array(features.tolist(), dtype=float).reshape(-1, len(FEATURES))))

    scored = measured.withColumn("score", score(own)).drop(own)
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
