"""Pack tokenised documents into training sequences."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.tokenizing import WordTokenizer, tokenizer_file
from fleetlens.llm.windows import pack_documents

PIECE_SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
)


def sequence_numbers() -> Iterator[int]:
    """Numbers that no other task of the job gives out, the same again if the task is repeated."""
    first = TaskContext.get().partitionId() << 33
    return iter(range(first, first + (1 << 33)))


def pack_sequences(
    docs: DataFrame, tokenizer_folder: str | None = None, capacity: int = 4096, end_id: int = 2
) -> DataFrame:
    """One row per piece of a document, with its place in a sequence of at most `capacity` tokens.

    A document's ids are those of its whole text followed by `end_id`; a NULL text counts as empty.
    Each task packs the documents of its own partition by best fit decreasing, so nothing is shuffled
    and memory is bounded by a pool of pieces.  Sequences are full but for those under 0.5 % short and
    the last ids of each task, whose sequences have powers of two as lengths.  Rows repeated in the
    input are packed as often as they occur; columns other than doc_id and text are ignored.
    """
    with open(tokenizer_file("word_bpe_49k.json", tokenizer_folder), encoding="utf-8") as file:
        definition = file.read()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(definition)
        end = np.array([end_id], dtype="<u4")
        numbers = sequence_numbers()
        documents = (
            (key, np.concatenate([tokenizer.encode(text.as_py()), end]))
            for batch in batches
            for key, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True)
        )
        rows: list[tuple] = []
        for window in pack_documents(documents, capacity, binary_tail=True):
            number, offset = next(numbers), 0
            for piece in window:
                length = len(piece.ids)
                rows.append(
                    (piece.key, piece.start, length, zlib.crc32(piece.ids), piece.total, number, offset)
                )
                offset += length
            if len(rows) >= 10_000:
                yield _table(rows)
                rows = []
        yield _table(rows)

    wanted = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return wanted.mapInArrow(pack, PIECE_SCHEMA)


def _table(rows: list[tuple]) -> pa.RecordBatch:
    names = [column.split()[0] for column in PIECE_SCHEMA.split(", ")]
    columns = zip(*rows, strict=True) if rows else [[] for _ in names]
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)
