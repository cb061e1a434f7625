"""Helpers for controlling the number of output files per write."""

import math

from pyspark.sql import DataFrame


def repartition_for_write(df: DataFrame, num_files: int = 1) -> DataFrame:
    """Distribute rows evenly across ``num_files`` partitions.

    The shuffle is intentional: ``coalesce`` would also reduce the parallelism of upstream work.
    """
    return df.repartition(num_files)


def required_file_count(row_count: int, rows_per_file: int) -> int:
    """Return the number of files needed at about ``rows_per_file`` rows each, with a minimum of one."""
    return max(1, math.ceil(row_count / rows_per_file))


def write_compacted(df: DataFrame, path: str, num_files: int = 1) -> DataFrame:
    """Write ``df`` as ``num_files`` Parquet files and return a DataFrame that reads them back.

    Existing data at ``path`` is overwritten. The default of one file is only suitable for small results.
    """
    repartition_for_write(df, num_files).write.parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)
