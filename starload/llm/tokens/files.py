"""Compressed binary token files with random access to individual documents.

A folder of token files contains:

``data/*.zst``
    Seekable Zstandard files with one frame per document, holding its token ids as little-endian uint16,
    or uint32 for a large vocabulary. A footer frame stores that width and the document ids as JSON, so
    each file is self-contained.
``index``
    A Parquet table mapping each document to its ``file`` and ``frame``.
``manifest``
    A Parquet table mapping each ``file`` to its ``start`` offset, the number of tokens in preceding files.

Every task attempt writes its own file, and only attempts that Spark commits are added to the index.
Orphaned files from a lost executor are therefore never read. The manifest is written last.
"""

import io
import json
import uuid
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, sort_array, xxhash64

from starload.jvm import qualified_uri
from starload.llm.arrays import Ragged, lengths_to_offsets, portions
from starload.llm.frames import CHUNK_BYTES, arrow_schema, total_text_bytes
from starload.llm.tokens.library import LibraryEncoder
from starload.llm.tokens.outputs import IDS, OutputColumn, outputs_ddl, build_outputs
from starload.llm.tokens.seekable import FrameReader, FrameWriter
from starload.operators.joins import salted_join
from starload.operators.ordered import OrderedGroups, running_total
from starload.session import get_shuffle_partitions
from starload.storage.files import resolve_arrow_uri

_INDEX_SCHEMA = "doc_id bigint, file string, frame bigint, n_tokens bigint"
_MANIFEST_SCHEMA = "file string, n_tokens bigint, start bigint"


def write_token_files(
    docs: DataFrame,
    folder: str,
    definition_file: str,
    eos_id: int,
    text_col: str = "text",
    id_col: str = "doc_id",
    text_bytes_per_file: int = 64 << 20,
) -> None:
    """Encode each text with a ``tokenizers`` definition, append ``eos_id``, and write to a new folder.

    Documents are sorted by ascending id across all files, nulls first, with ties broken deterministically
    by text hash. A null or empty text is stored as just ``eos_id``.
    """
    spark = docs.sparkSession
    folder = qualified_uri(spark, folder)
    data_uri = resolve_arrow_uri(spark, f"{folder}/data")
    schema = arrow_schema(_INDEX_SCHEMA)
    encoder = LibraryEncoder(definition_file)
    id_type = np.dtype("<u2" if max(encoder.largest_id, eos_id) < 1 << 16 else "<u4")
    eos_bytes = np.array([eos_id], id_type).tobytes()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        file_name = (
            f"tokens-{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}.zst"
        )
        encode, doc_ids, counts = encoder.load(), [], []
        fs, path = FileSystem.from_uri(data_uri)
        fs.create_dir(path)
        with fs.open_output_stream(f"{path}/{file_name}", None, CHUNK_BYTES) as stream:
            writer = FrameWriter(stream)
            for batch in chain([first_batch], batches):
                doc_ids += batch["doc_id"].to_pylist()
                for ids in encode(Ragged.from_binary(batch["text"])):
                    counts += (ids.lengths + 1).tolist()
                    for content in ids.astype(id_type).as_bytes():
                        writer.add(content + eos_bytes)
            writer.add(
                json.dumps({"id_bytes": id_type.itemsize, "doc_ids": doc_ids}).encode()
            )
            writer.finish()
        yield pa.record_batch(
            [doc_ids, [file_name] * len(counts), np.arange(len(counts)), counts],
            schema=schema,
        )

    texts = docs.select(
        col(id_col).cast("bigint").alias("doc_id"), col(text_col).alias("text")
    )
    sort_keys = [col("doc_id"), xxhash64("text")]
    ordered = texts.repartitionByRange(
        total_text_bytes(docs, text_col) // text_bytes_per_file + 1, *sort_keys
    )
    ordered.sortWithinPartitions(*sort_keys).mapInArrow(
        write_partition, _INDEX_SCHEMA
    ).write.parquet(f"{folder}/index")
    _build_manifest(
        spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")
    ).write.parquet(f"{folder}/manifest")


def _build_manifest(index: DataFrame) -> DataFrame:
    files = index.groupBy("file").agg(F.sum("n_tokens").alias("n_tokens"))
    totals = OrderedGroups(files, [], ["file"]).calculate(
        files, end=running_total(col("n_tokens"))
    )
    return totals.selectExpr("file", "n_tokens", "end - n_tokens AS start")


def read_token_files(
    spark: SparkSession,
    folder: str,
    doc_ids_df: DataFrame | None = None,
    outputs: Sequence[OutputColumn] = (IDS,),
) -> DataFrame:
    """Read each stored document's ``doc_id``, ``start`` (global token offset) and token ids.

    If ``doc_ids_df`` is given, only the frames for its ``doc_id`` values are read; unknown ids are
    ignored. A frame that fails its checksum raises ``CorruptFileError``.
    """
    schema_ddl = f"doc_id bigint, start bigint, {outputs_ddl(outputs)}"
    data_uri = resolve_arrow_uri(spark, f"{folder}/data")
    schema = arrow_schema(schema_ddl)
    files = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    buffer_size = CHUNK_BYTES if doc_ids_df is None else 1
    if doc_ids_df is not None:
        index = spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")
        locations = salted_join(
            index, doc_ids_df.select("doc_id").distinct(), ["doc_id"]
        )
        frames_by_file = locations.groupBy("file").agg(
            sort_array(collect_list("frame")).alias("frames")
        )
        files = files.join(frames_by_file, "file")

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = FileSystem.from_uri(data_uri)
        for file in chain.from_iterable(batch.to_pylist() for batch in batches):
            with io.BufferedReader(
                fs.open_input_file(f"{path}/{file['file']}"), buffer_size
            ) as stream:
                for *metadata, ids in _read_documents(
                    FrameReader(stream), file["start"], file.get("frames")
                ):
                    yield from pa.table(
                        [*metadata, *build_outputs(outputs, [ids])], schema=schema
                    ).to_batches()

    return files.repartition(get_shuffle_partitions(spark)).mapInArrow(
        read_files, schema_ddl
    )


def _read_documents(
    reader: FrameReader, base_offset: int, frames: Iterable[int] | None
) -> Iterator[list]:
    footer = json.loads(reader.frame(len(reader.sizes) - 1))
    doc_ids = pa.array(footer["doc_ids"], pa.int64())
    id_bytes = footer["id_bytes"]
    token_offsets = base_offset + lengths_to_offsets(reader.sizes // id_bytes)
    frames = np.arange(len(doc_ids)) if frames is None else np.array(frames)
    for first, end in portions(reader.sizes[frames], CHUNK_BYTES):
        chunk_frames = frames[first:end]
        ids = Ragged.from_bytes(
            [reader.frame(frame_index) for frame_index in chunk_frames], f"<u{id_bytes}"
        )
        yield [doc_ids.take(chunk_frames), token_offsets[chunk_frames], ids]
