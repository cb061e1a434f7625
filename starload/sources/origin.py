"""Source file metadata columns, named to avoid collisions with data columns."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, input_file_name

FILE_PATH = "_file_path"
FILE_NAME = "_file_name"


def with_source_file(df: DataFrame) -> DataFrame:
    """Add the source file URI and decoded file name to each row of a batch or streaming file scan.

    The ``_metadata`` column also provides both, but for text formats it requires copying every row.
    """
    name_sql = f"substring_index({FILE_PATH}, '/', -1)"
    # The URI is percent-encoded except for plus signs, which url_decode would turn into spaces.
    decoded_sql = f"IF(contains({name_sql}, '%'), url_decode(replace({name_sql}, '+', '%2B')), {name_sql})"
    return df.withColumn(FILE_PATH, input_file_name()).withColumn(
        FILE_NAME, expr(decoded_sql)
    )
