"""Compressed document blocks for operators that make multiple passes over the text.

A block is one DataFrame row holding a few megabytes of documents with all their columns. Between
passes, Spark joins each block with results computed from the rest of the corpus. Documents are identified
by their position in a block, so ids may be null or duplicated and column names cannot collide.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftleft, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from starload.functions.frames import union_by_name
from starload.llm.arrays import Ragged, portions
from starload.llm.frames import (
    arrow_schema,
    checkpoint,
    release_memory,
    total_text_bytes,
)

BLOCK_BYTES = 4 << 20
POSITION_BITS = 32
"""Number of low bits of a corpus position that hold the offset in the block. The high bits hold the block id."""

# Per-row overhead added to the text size, so that blocks of empty texts are also bounded.
_ROW_BYTES = 64
_PACKED_SCHEMA = "task bigint, nth bigint, size bigint, content binary"


class Block(NamedTuple):
    """A block deserialized inside a task."""

    number: int
    rows: pa.Table
    """The document columns in their original order, with positional names (``c0``, ``c1``, ...)."""
    texts: Ragged

    @property
    def origin(self) -> int:
        """The base offset to add to a position in this block to get its corpus position."""
        return self.number << POSITION_BITS


class Blocks:
    """A DataFrame of documents split into blocks."""

    def __init__(self, docs: DataFrame, text: str, packed: DataFrame, size: int):
        self._fields = docs.schema.fields
        self._text = self.column_number(text)
        self._packed = packed
        self._size = size

    @classmethod
    def stored(cls, docs: DataFrame, text: str, block_bytes: int = BLOCK_BYTES) -> Self:
        """Write blocks to the shared checkpoint directory for reuse across Spark jobs."""
        packed = checkpoint(_pack_blocks(docs, text, block_bytes))
        size, max_partition_id = packed.agg(F.sum("size"), F.max("task")).first()
        block_id = col("nth") * ((max_partition_id or 0) + 1) + col("task")
        return cls(
            docs, text, packed.select(block_id.alias("block"), "content"), size or 0
        )

    @classmethod
    def shuffled(
        cls, docs: DataFrame, text: str, block_bytes: int = BLOCK_BYTES
    ) -> Self:
        """Build blocks for a single query, stored only as one shuffle output that every pass reuses.

        This uses half the disk space, but the blocks have no valid ``origin``. Partitions are sorted first
        so that a retried task produces the same blocks.
        """
        packed = _pack_blocks(
            docs.sortWithinPartitions(xxhash64(text)), text, block_bytes
        )
        packed_with_ids = packed.select(
            (shiftleft("task", 32) + col("nth")).alias("block"), "content"
        )
        return cls(
            docs,
            text,
            packed_with_ids.repartition("block"),
            total_text_bytes(docs, text),
        )

    def column_number(self, name: str) -> int:
        """Return the index of the named column in ``Block.rows``."""
        return _column_index(self._fields, name)

    def shards(self, bytes_per_shard: int) -> int:
        """Return the number of shards needed for each to cover about ``bytes_per_shard`` of corpus text."""
        return self._size // bytes_per_shard + 1

    def map(
        self, func: Callable[..., Sequence], schema: str, *inputs: DataFrame
    ) -> DataFrame:
        """Apply ``func(block, *tables)`` to each block and build a DataFrame from the columns it returns.

        All inputs must have the same columns, including ``block``. Each table holds one input's rows for the block.
        """
        return self._map(func, StructType.fromDDL(schema), inputs)

    def annotate(
        self, func: Callable[..., Sequence], schema: str, *inputs: DataFrame
    ) -> DataFrame:
        """Return the documents with the columns from ``func(block, *tables)`` appended."""
        added_schema = StructType.fromDDL(schema)
        replaced_names = {name.lower() for name in added_schema.names}
        passthrough_indices = [
            i
            for i, field in enumerate(self._fields)
            if field.name.lower() not in replaced_names
        ]
        fields = [*(self._fields[i] for i in passthrough_indices), *added_schema.fields]
        positional_schema = StructType(
            [StructField(f"c{i}", field.dataType) for i, field in enumerate(fields)]
        )

        def append_columns(block: Block, *tables: pa.Table) -> list:
            return [
                *block.rows.select(passthrough_indices).columns,
                *func(block, *tables),
            ]

        return self._map(append_columns, positional_schema, inputs).toDF(
            *(field.name for field in fields)
        )

    def _map(
        self, func: Callable, schema: StructType, inputs: Sequence[DataFrame]
    ) -> DataFrame:
        pa_schema = to_arrow_schema(schema)
        text_index = self._text
        num_inputs = len(inputs)

        def process_block(
            packed: pa.Table | pa.RecordBatch, *tables: pa.Table
        ) -> pa.Table:
            rows = pa.ipc.open_stream(packed["content"][0].as_buffer()).read_all()
            block = Block(
                packed["block"][0].as_py(),
                rows,
                Ragged.from_binary(rows.column(text_index)),
            )
            result = pa.table(list(func(block, *tables)), schema=pa_schema)
            release_memory()
            return result

        def process_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_index in range(len(batch)):
                    yield from process_block(batch.slice(row_index, 1)).to_batches()

        def process_cogroup(packed: pa.Table, input_rows: pa.Table) -> pa.Table:
            input_indices = input_rows["input"].to_numpy()
            return process_block(
                packed,
                *(input_rows.filter(input_indices == i) for i in range(num_inputs)),
            )

        if not inputs:
            return self._packed.mapInArrow(process_batches, schema)
        tagged = union_by_name(
            df.withColumn("input", lit(i)) for i, df in enumerate(inputs)
        )
        return (
            self._packed.groupBy("block")
            .cogroup(tagged.groupBy("block"))
            .applyInArrow(process_cogroup, schema)
        )


def _column_index(fields: Sequence[StructField], name: str) -> int:
    matches = [
        i for i, field in enumerate(fields) if field.name.lower() == name.lower()
    ]
    if len(matches) != 1:
        raise ValueError(f"the documents need exactly one column named {name}")
    return matches[0]


def _pack_blocks(docs: DataFrame, text: str, block_bytes: int) -> DataFrame:
    text_index = _column_index(docs.schema.fields, text)
    schema = arrow_schema(_PACKED_SCHEMA)

    def split_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[pa.RecordBatch, np.integer]]:
        for batch in batches:
            sizes = Ragged.from_binary(batch.column(text_index)).lengths + _ROW_BYTES
            for start, end in portions(sizes, block_bytes):
                yield batch.slice(start, end - start), sizes[start:end].sum()

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        options = pa.ipc.IpcWriteOptions(
            compression=pa.Codec("zstd", 3), use_threads=False
        )
        for index, (rows, size) in enumerate(split_batches(batches)):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
                writer.write_batch(rows)
            yield pa.record_batch(
                [[partition_id], [index], [size], [sink.getvalue().to_pybytes()]],
                schema=schema,
            )

    return docs.toDF(*(f"c{i}" for i in range(len(docs.columns)))).mapInArrow(
        serialize_blocks, _PACKED_SCHEMA
    )
