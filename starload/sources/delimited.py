"""Readers for delimited text feeds with a header line.

Files are UTF-8. Blank lines are skipped, and the first non-blank line of a file is its header. A field may
be quoted with ``"``, inside which the delimiter is literal and ``\\"`` is an escaped quote. Empty fields are
null, whitespace is preserved, short records are padded with nulls and extra fields are dropped.

Spark's CSV reader either ignores headers, which silently misaligns reordered columns, or fails the whole
read on the first mismatch. This module first extracts every file's header with an aggregation, then
validates or aligns each file individually. Large files stay splittable throughout.
"""

import re
from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat,
    first,
    from_csv,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from starload.functions.text import folded, is_blank, quoted
from starload.jvm import is_broadcastable, reads_same_files
from starload.operators.joins import salted_join
from starload.sources.origin import FILE_NAME, FILE_PATH, with_source_file
from starload.storage.scratch import materialize

_QUOTED_FIELD = r'"(?:[^"\\]++|\\.)*+"'
# With Spark's default of 20,480, a single malformed line could fail the whole load.
_MAX_FIELDS = "1000000"


class ValidatedFeed(NamedTuple):
    """The records of the accepted files, and the path, name and header of each rejected file."""

    records: DataFrame
    rejected: DataFrame


def field_count(line: Column, delimiter: str) -> Column:
    """Count the fields in a line, including empty ones."""
    stripped = when(
        line.contains('"'), regexp_replace(line, f"(?s){_QUOTED_FIELD}", "")
    ).otherwise(line)
    delimiter_bytes = octet_length(stripped) - octet_length(
        replace(stripped, lit(delimiter))
    )
    return (delimiter_bytes / len(delimiter.encode())).cast("int") + 1


def split_fields(line: Column, delimiter: str) -> Column:
    """Split a line with any number of fields into an array of unquoted values."""
    field_pattern = f"(?s)({_QUOTED_FIELD}|.*?){re.escape(delimiter)}"

    def unquote(field: Column) -> Column:
        inner = field.substr(lit(2), length(field) - 2)
        return when(field.like('"%"'), replace(inner, lit('\\"'), lit('"'))).otherwise(
            field
        )

    return transform(
        regexp_extract_all(concat(line, lit(delimiter)), lit(field_pattern)), unquote
    )


def parse_header_names(header: Column, delimiter: str) -> Column:
    """Parse a header line into trimmed, lowercase column names. Blank names become null."""
    return transform(split_fields(header, delimiter), folded)


class DelimitedFeed(ABC):
    """A set of delimited files, each with its own header."""

    def __init__(self, lines: DataFrame, delimiter: str):
        self.lines = lines
        self.delimiter = delimiter
        self._csv_options = {"sep": delimiter, "maxColumns": _MAX_FIELDS}

    @abstractmethod
    def records(self, columns: Sequence[str]) -> DataFrame:
        """Return the file path, file name and leading fields of every record, regardless of its file's header."""

    @cached_property
    def headers(self) -> DataFrame:
        """Each file's ``header`` line and its ``position``; both are null if all lines are blank."""
        candidate = when(
            ~is_blank("line"), struct("position", col("line").alias("header"))
        )
        first_df = (
            self._possible_headers(candidate)
            .groupBy(FILE_PATH, FILE_NAME)
            .agg(F.min("text").alias("first"))
        )
        return materialize(first_df.select(FILE_PATH, FILE_NAME, "first.*"))

    def _possible_headers(self, candidate: Column) -> DataFrame:
        """Return header candidates in a ``text`` column, including at least each file's first non-blank line."""
        return self.lines.withColumn("text", candidate)

    def _of_files(self, records_df: DataFrame, condition: Column) -> DataFrame:
        """Keep records from files whose header meets ``condition``, using an anti join on the excluded paths."""
        excluded_df = self.headers.filter(~condition).select(FILE_PATH)
        # Materializing the filtered paths gives the optimizer an accurate size estimate.
        paths_df = (
            excluded_df if is_broadcastable(excluded_df) else materialize(excluded_df)
        )
        return salted_join(records_df, paths_df, [FILE_PATH], "left_anti")

    def accept(self, columns: Sequence[str] | None = None) -> ValidatedFeed:
        """Accept files whose header matches ``columns`` exactly and reject all other files in full.

        If ``columns`` is omitted, the expected header is taken from the first file by name.
        """
        header, columns = (
            (self.delimiter.join(columns), columns) if columns else self._first_header()
        )
        header_matches = col("header").eqNullSafe(header)
        records_df = self._of_files(self.records(columns), header_matches)
        rejected_df = self.headers.filter(~header_matches).select(
            FILE_PATH, FILE_NAME, "header"
        )
        return ValidatedFeed(
            records_df.drop(FILE_PATH),
            rejected_df.toDF("file_path", "file_name", "header"),
        )

    def align(self) -> DataFrame:
        """Read each file using its own header and align the records to the union of all columns.

        Names are trimmed and lowercased. Blank names are ignored, and duplicates use the first occurrence.
        """
        names_df = self.headers.select(
            FILE_PATH, parse_header_names(col("header"), self.delimiter).alias("names")
        )
        # This collects only one row per output column, regardless of the number of files.
        column_stats = (
            names_df.select(posexplode("names").alias("place", "name"))
            .filter(col("name").isNotNull())
            .groupBy("name")
            .agg(
                F.min("place").alias("first_place"), F.max("place").alias("last_place")
            )
            .collect()
        )
        columns = [
            row.name
            for row in sorted(column_stats, key=lambda row: (row.first_place, row.name))
        ]
        num_fields = 1 + max((row.last_place for row in column_stats), default=0)
        field_names = [f"field_{index}" for index in range(num_fields)]

        positions = array(
            *((array_position("names", name) - 1).cast("int") for name in columns)
        )
        positions_df = names_df.select(FILE_PATH, positions.alias("places"))
        joined_df = salted_join(self.records(field_names), positions_df, [FILE_PATH])
        value_exprs = (f"get(fields, places[{index}])" for index in range(len(columns)))
        aligned_df = joined_df.withColumn("fields", array(*field_names)).selectExpr(
            FILE_NAME, *value_exprs
        )
        return aligned_df.toDF(*_disambiguate_names([FILE_NAME, *columns]))

    def _first_header(self) -> tuple[str, list[str]]:
        first_row = (
            self.headers.filter(col("header").isNotNull())
            .orderBy(FILE_NAME, FILE_PATH)
            .select(
                "header", split_fields(col("header"), self.delimiter).alias("names")
            )
            .first()
        )
        return (
            (first_row.header, _disambiguate_names(first_row.names))
            if first_row
            else ("", [])
        )


class FeedFiles(DelimitedFeed):
    """A feed read from ``path``: a file, a folder or a glob pattern on any Hadoop file system."""

    def __init__(self, spark: SparkSession, path: str, delimiter: str = "|"):
        super().__init__(
            with_line_position(with_source_block(spark.read.text(path))), delimiter
        )
        self.spark = spark
        self.path = path

    def records(self, columns: Sequence[str]) -> DataFrame:
        df = self.spark.read.csv(
            self.path, _text_schema(columns), header=True, **self._csv_options
        )
        return with_source_file(df).select(FILE_PATH, FILE_NAME, *map(quoted, columns))

    def _possible_headers(self, candidate: Column) -> DataFrame:
        # A single task reads each split in order, so first() finds its first non-blank line without comparisons.
        lines_by_split = self.lines.groupBy(FILE_PATH, FILE_NAME, "position.block")
        return lines_by_split.agg(first(candidate, ignorenulls=True).alias("text"))

    def _of_files(self, records_df: DataFrame, condition: Column) -> DataFrame:
        if reads_same_files(records_df, self.lines):
            return super()._of_files(records_df, condition)
        # New files have arrived since the headers were read. A semi join on the accepted paths excludes them.
        return salted_join(
            records_df,
            self.headers.filter(condition).select(FILE_PATH),
            [FILE_PATH],
            "left_semi",
        )


class FeedLines(DelimitedFeed):
    """A feed backed by a DataFrame of file path, file name, ``position`` and ``line``."""

    def __init__(self, lines: DataFrame, delimiter: str = "|"):
        super().__init__(lines, delimiter)

    @classmethod
    def from_table(cls, lines: DataFrame, delimiter: str = "|") -> "FeedLines":
        """Create a feed from a table with ``file_name``, ``line_no`` and ``line`` columns."""
        df = lines.select("file_name", "file_name", "line_no", "line")
        return cls(df.toDF(FILE_PATH, FILE_NAME, "position", "line"), delimiter)

    def records(self, columns: Sequence[str]) -> DataFrame:
        join_keys = [FILE_PATH, "position"]
        data_df = self.lines.filter(~is_blank("line")).join(
            self.headers.select(*join_keys), join_keys, "left_anti"
        )
        fields = from_csv("line", _text_schema(columns).toDDL(), self._csv_options)
        parsed_df = data_df.select(FILE_PATH, FILE_NAME, fields.alias("fields"))
        return parsed_df.select(
            FILE_PATH, FILE_NAME, *(f"fields.{quoted(name)}" for name in columns)
        )


def with_source_block(text_df: DataFrame) -> DataFrame:
    """Add the source file and block offset to each line of a batch or streaming text scan."""
    lines = with_source_file(text_df)
    return lines.selectExpr(
        FILE_PATH, FILE_NAME, "input_file_block_start() AS block", "value AS line"
    )


def with_line_position(lines: DataFrame) -> DataFrame:
    """Add a ``position`` that orders lines within their file, without a shuffle. Apply directly after the scan."""
    position = struct("block", monotonically_increasing_id().alias("row"))
    return lines.select(FILE_PATH, FILE_NAME, position.alias("position"), "line")


def _text_schema(columns: Sequence[str]) -> StructType:
    return StructType(
        [StructField(name, StringType()) for name in columns or ["unused"]]
    )


def _disambiguate_names(names: Sequence[str]) -> list[str]:
    """Make blank and duplicate header names unique using their column index."""
    unique_names: dict[str, str] = {}
    for index, name in enumerate(names):
        name = name if name.strip() else f"_c{index}"
        while name.lower() in unique_names:
            name = f"{name}_{index}"
        unique_names[name.lower()] = name
    return list(unique_names.values())
