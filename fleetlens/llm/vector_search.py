"""Exact top-k search by inner product over vector-approximation files."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Width of a cell of the approximation; a power of two.
CELL = 16
#: Stands for a score that is not there yet.
NONE = -np.iinfo(np.int64).max


def quantised_vectors(vectors: DataFrame, id_column: str, vector_column: str, scale: int = 256) -> DataFrame:
    """(vec_id, vector) with each component x as floor(scale * x).

    Vectors that are NULL or empty, or hold a NULL or non-finite component, are left out.
    """
    vector = F.col(vector_column).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col(vector_column).isNotNull() & (F.size(vector_column) > 0) & finite).select(
        F.col(id_column).cast("long").alias("vec_id"),
        F.transform(vector, lambda x: F.floor(x * scale).cast("long")).alias("vector"),
    )


def _matrices(vectors: DataFrame) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Ids and matrix of the vectors of each length."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, group in batch.groupby(batch["vector"].map(len)):
                matrix = np.stack(group["vector"].to_numpy()).astype("<i8")
                ids = group["vec_id"].to_numpy("<i8")
                yield pd.DataFrame({"length": [length], "ids": [ids.tobytes()], "matrix": [matrix.tobytes()]})

    found: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
    for row in vectors.mapInPandas(pack, "length int, ids binary, matrix binary").collect():
        matrix = np.frombuffer(row.matrix, "<i8").reshape(-1, row.length)
        found.setdefault(row.length, []).append((np.frombuffer(row.ids, "<i8"), matrix))
    return {length: tuple(map(np.concatenate, zip(*parts, strict=True))) for length, parts in found.items()}


class Best:
    """The k highest inner products of each query among the vectors seen so far."""

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> None:
        self.query_ids, self.queries, self.k = query_ids, queries, k
        self.reach = np.abs(queries).sum(axis=1).astype(float) * (CELL / 2) + 1
        self.scores = np.full((len(queries), k), NONE)
        self.ids = np.zeros((len(queries), k), np.int64)

    def see(self, ids: np.ndarray, vectors: np.ndarray, rows: int = 1_024) -> None:
        """Take in a block of vectors, for `rows` queries at a time.

        First only the cells are scanned: a score lies within half a cell times the query's absolute sum of
        the score of the cells' centres.  Exact vectors are then read from the highest upper bound down,
        until the kth best exact score exceeds the next upper bound.
        """
        centres = (vectors // CELL * CELL + CELL / 2).astype(float).T
        for first in range(0, len(self.queries), rows):
            part = slice(first, first + rows)
            bounds = self.queries[part].astype(float) @ centres
            slack = self.reach[part] + np.abs(bounds).max(axis=1, initial=0) * 1e-12
            bounds += slack[:, None]
            for row in np.flatnonzero(bounds.max(axis=1, initial=-np.inf) >= self.scores[part, -1]):
                self._read(first + row, bounds[row], slack[row], ids, vectors)

    def _read(self, row: int, upper: np.ndarray, slack: float, ids: np.ndarray, vectors: np.ndarray) -> None:
        found_ids, scores, k = self.ids[row], self.scores[row], self.k
        left = np.flatnonzero((upper >= scores[-1]) & (ids != self.query_ids[row]))
        if len(left) > 4 * k:  # k lower bounds are known: what cannot reach the kth needs no order
            kth = np.partition(upper[left], len(left) - k)[len(left) - k] - 2 * slack
            left = left[upper[left] >= kth]
        order = left[np.argsort(-upper[left], kind="stable")]
        at, step = 0, 4 * k
        while at < len(order) and scores[-1] <= upper[order[at]]:
            read = order[at : at + step]
            at, step = at + step, 2 * step
            found_ids = np.concatenate([found_ids, ids[read]])
            scores = np.concatenate([scores, vectors[read] @ self.queries[row]])
            best = np.lexsort((found_ids, -scores))[:k]
            found_ids, scores = found_ids[best], scores[best]
        self.ids[row], self.scores[row] = found_ids, scores

    def table(self) -> pd.DataFrame:
        row, place = np.nonzero(self.scores > NONE)
        columns = self.query_ids[row], self.ids[row, place], self.scores[row, place]
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))


def top_k_by_inner_product(queries: DataFrame, vectors: DataFrame, k: int = 5, query_rows: int = 200_000) -> DataFrame:
    """Each query's k highest inner products among all vectors but its own: query_id, rank, vec_id, score.

    Both tables are (vec_id, vector) with whole-number components.  About `query_rows` queries at a time are
    sent to all tasks, each of which passes its own vectors once and returns k rows a query; so the vectors
    are never shuffled, and more queries mean more passes, not more memory.  Only vectors of equal length are
    compared.  Equal scores are ranked by the smaller vec_id.  With fewer than k vectors all are given.
    Repeated queries count once, repeated vectors as often as they occur.
    """
    session = vectors.sparkSession
    asked = queries.select("vec_id", "vector").distinct()
    passes = asked.count() // query_rows + 1

    def search_for(number: int) -> DataFrame:
        chosen = F.pmod(F.xxhash64("vec_id"), F.lit(passes)) == number
        shared = session.sparkContext.broadcast(_matrices(asked.where(chosen)))

        def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            best = {length: Best(*query, k) for length, query in shared.value.items()}
            for batch in batches:
                for length, group in batch.groupby(batch["vector"].map(len)):
                    if length in best:
                        best[length].see(group["vec_id"].to_numpy(), np.stack(group["vector"].to_numpy()))
            for found in best.values():
                yield found.table()

        return vectors.select("vec_id", "vector").mapInPandas(search, "query_id long, vec_id long, score long")

    found = reduce(DataFrame.union, map(search_for, range(passes)))
    best = F.slice(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("less"), "vec_id"))), 1, k)
    ranked = found.groupBy("query_id").agg(best.alias("best")).select("query_id", F.posexplode("best"))
    return ranked.select(
        "query_id", (F.col("pos") + 1).alias("rank"), "col.vec_id", (-F.col("col.less")).alias("score")
    )
