"""Small helpers shared by the text operators: passing Arrow batches in
bounded pieces, and reading one-off tables back from the shared folder."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from viewpulse.session import run_folder

PIECE_BYTES = 4 << 20


def pieces(batches: Iterator[pa.RecordBatch], text: int = 1,
           size: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that one piece holds about ``size`` bytes of the column
    at position ``text``; a longer text makes a piece of its own."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        group = (np.cumsum(lengths, dtype=np.int64) - 1).clip(0) // size
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the offsets of its rows (null: empty)."""
    column = pc.fill_null(column, "") if column.null_count else column
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64 if wide else np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = column.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new shared folder and read it back.

    Later steps then start from files that outlive any executor, and what
    several of them need is computed once.
    """
    spark: SparkSession = df.sparkSession
    path = run_folder(spark, job)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
