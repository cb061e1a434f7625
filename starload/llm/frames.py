"""Helpers for moving data between Spark DataFrames and the Arrow and NumPy arrays used in tasks."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, octet_length
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from starload.llm.arrays import Ragged, change_mask
from starload.session import session_settings
from starload.storage.scratch import scratch_root

# Small enough that the arrays built from one chunk of text fit in the CPU cache.
CHUNK_BYTES = 1 << 20

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a DDL string to the Arrow schema that Spark expects for a task's output."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared checkpoint directory and clean up its upstream shuffle files."""
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(scratch_root(spark))
    with session_settings(spark, _SHUFFLE_CLEANUP_CONF):
        # This setting is read when a DataFrame is created, so create a new one with select("*").
        return df.select("*").checkpoint()


def release_memory() -> None:
    """Return unused Arrow memory to the OS. Otherwise a reused worker stays at its peak memory usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_texts(
    text: Column,
    func: Callable[[Ragged], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to the UTF-8 bytes of ``text`` as an Arrow UDF, in chunks of about ``chunk_bytes``."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def map_text_batch(texts: pa.Array) -> pa.Array:
        results = map(func, Ragged.from_binary(texts).portions(chunk_bytes))
        return pa.concat_arrays([result.cast(arrow_type) for result in results])

    return arrow_udf(map_text_batch, return_type)(text.cast("binary"))


def map_vectors(
    vector: Column, width: int, func: Callable[[np.ndarray], np.ndarray]
) -> Column:
    """Map each array of ``width`` doubles to a scalar. ``func`` receives a matrix with one array per row."""

    def map_vector_batch(vectors: pa.Array) -> pa.Array:
        return pa.array(
            func(vectors.flatten().to_numpy().reshape(-1, width)), pa.float64()
        )

    return arrow_udf(map_vector_batch, "double")(vector)


def total_text_bytes(docs: DataFrame, text_col: str) -> int:
    """Return the total size of the text column in bytes."""
    return docs.agg(F.sum(octet_length(text_col))).first()[0] or 0


def columns_to_numpy(table: pa.Table | pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Convert the named columns, which must not contain nulls, to NumPy arrays."""
    return [table[name].to_numpy(zero_copy_only=False) for name in names]


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key_cols: Sequence[str]
) -> Iterator[pa.Table]:
    """Rebatch rows sorted by ``key_cols`` so that no key spans two tables. Group sizes must be bounded."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        last_group_start = np.flatnonzero(
            change_mask(*columns_to_numpy(batch, *key_cols))
        ).max(initial=0)
        if last_group_start:
            yield pa.Table.from_batches([*pending, batch.slice(0, last_group_start)])
            pending = []
        pending.append(batch.slice(last_group_start))
    if any(map(len, pending)):
        yield pa.Table.from_batches(pending)
