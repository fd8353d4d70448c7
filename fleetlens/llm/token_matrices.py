"""Packed token-id matrices for training, with segment lengths and position resets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.packing import sequence_numbers
from fleetlens.llm.tokenizing import byte_tokenizer, tokenizer_file
from fleetlens.llm.windows import pack_documents

MATRIX_SCHEMA = (
    "sequence_id long, input_ids binary, cu_seqlens array<int>, position_ids binary,"
    " doc_ids array<long>, doc_starts array<long>"
)


def token_matrices(
    docs: DataFrame, tokenizer_folder: str | None = None, capacity: int = 2048, end_id: int = 50256
) -> DataFrame:
    """One row per sequence: a matrix row of `capacity` ids, and where its documents lie in it.

    `input_ids` and `position_ids` are little-endian unsigned 16-bit rows, so that the files' columns
    are the matrices themselves.  `cu_seqlens` has the cumulative segment lengths from 0; the positions
    of each segment restart at 0.  `doc_ids` and `doc_starts` name each segment's document and the ids
    of it that precede the segment.  Ids beyond the last segment are `end_id`, at position 0.

    The tokenizer is byte-level, so a document's segments in the order of their starts decode to its
    exact text.  A NULL text counts as empty and gives a lone `end_id`.  Repeated rows are packed as
    often as they occur; columns other than doc_id and text are ignored.
    """
    if not 0 < capacity <= 1 << 16 or not 0 <= end_id < 1 << 16:
        raise ValueError("capacity and end_id have to fit in 16 bits")
    with open(tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_folder), "rb") as file:
        ranks = file.read()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = byte_tokenizer(ranks)
        numbers = sequence_numbers()
        documents = (
            (key, np.array([*tokenizer.encode_ordinary(text.as_py() or ""), end_id], dtype="<u2"))
            for batch in batches
            for key, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True)
        )
        rows: list[tuple] = []
        for window in pack_documents(documents, capacity):
            lengths = [len(piece.ids) for piece in window]
            ids, positions = np.full(capacity, end_id, "<u2"), np.zeros(capacity, "<u2")
            ends = np.cumsum([0, *lengths])
            ids[: ends[-1]] = np.concatenate([piece.ids for piece in window])
            positions[: ends[-1]] = np.arange(ends[-1]) - np.repeat(ends[:-1], lengths)
            rows.append(
                (next(numbers), ids.tobytes(), ends, positions.tobytes(), [p.key for p in window], [p.start for p in window])
            )
            if len(rows) >= 1_000:
                yield _matrix(rows)
                rows = []
        yield _matrix(rows)

    wanted = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return wanted.mapInArrow(pack, MATRIX_SCHEMA)


def _matrix(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {
        "sequence_id": pa.int64(),
        "input_ids": pa.binary(),
        "cu_seqlens": pa.list_(pa.int32()),
        "position_ids": pa.binary(),
        "doc_ids": pa.list_(pa.int64()),
        "doc_starts": pa.list_(pa.int64()),
    }
    columns = zip(*rows, strict=True) if rows else [[] for _ in kinds]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values(), strict=True)], [*kinds])
