"""Whole-file JSON reader. Each file holds one record or an array of records; corrupt files do not fail the read."""

from collections.abc import Mapping, Sequence
from itertools import chain, count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    forall,
    from_json,
    isnotnull,
    lit,
    ltrim,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from starload.functions.text import quoted
from starload.jvm import infer_json_schema
from starload.session import get_shuffle_partitions
from starload.sources.origin import FILE_NAME, with_source_file

CORRUPT_RECORD_COLUMN = "_corrupt_record"

_BYTE_ORDER_MARK = "\ufeff"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def read_json(
    spark: SparkSession,
    path: str,
    multi_line: bool = True,
    values_as_text: bool = False,
    compressed: bool = False,
    fallback: Mapping[str, DataType] | None = None,
) -> DataFrame:
    """Read the JSON records at ``path`` with an inferred nested schema, adding the source file name.

    A corrupt file yields one row with its raw text in ``CORRUPT_RECORD_COLUMN``. If ``multi_line`` is false,
    each line is a separate document. With ``values_as_text``, primitives are read as strings. Multi-line
    files are decompressed by extension only if ``compressed`` is set, which makes opening them slower.

    Schema inference drops fields that only contain empty objects; ``fallback`` supplies types for them.
    When field names differ only by case, one keeps its name, preferably the lowercase one. The others
    get a numeric suffix, as in ``Tags_2``.

    The files are read as text first, because Spark's multi-line JSON reader uses very few tasks to
    infer the schema of many small files.
    """
    if multi_line and not compressed:
        raw_df = spark.read.load(path, "binaryFile").withColumn(
            "value", col("content").cast("string")
        )
    else:
        raw_df = spark.read.text(path, wholetext=multi_line)
    files_df = with_source_file(raw_df).select(
        FILE_NAME, ltrim("value", lit(_BYTE_ORDER_MARK)).alias("body")
    )
    if multi_line:
        # Spark creates one task per 32 small files. Coalesce to avoid writing that many small output files.
        files_df = files_df.coalesce(
            max(get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism)
        )

    options = {
        "primitivesAsString": values_as_text,
        "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
    }
    inferred_schema = infer_json_schema(
        files_df.select("body"), options | _STRICT_JSON_OPTIONS
    )
    types = dict(fallback or {}) | {
        field.name: field.dataType for field in inferred_schema
    }
    schema = StructType(
        [
            StructField(*field)
            for field in types.items()
            if field[0] != CORRUPT_RECORD_COLUMN
        ]
    )
    parsed_df = parse_documents(files_df, schema)

    renamed = col("records").cast(
        ArrayType(_disambiguate_field_names(schema, [CORRUPT_RECORD_COLUMN, FILE_NAME]))
    )
    records = when(col("broken"), array(lit(None))).otherwise(renamed)
    corrupt_text = when(col("broken"), col("body"))
    # Drop the body before exploding, or every record would carry a copy of the whole file.
    records_df = parsed_df.select(
        records.alias("records"), corrupt_text.alias(CORRUPT_RECORD_COLUMN), FILE_NAME
    )
    return records_df.withColumn("record", explode("records")).select(
        "record.*", CORRUPT_RECORD_COLUMN, FILE_NAME
    )


def _disambiguate_field_names(
    data_type: DataType, reserved: Sequence[str] = ()
) -> DataType:
    """Recursively rename struct fields so that their names are unique regardless of case."""
    if isinstance(data_type, ArrayType):
        return ArrayType(_disambiguate_field_names(data_type.elementType))
    if not isinstance(data_type, StructType):
        return data_type
    used_names = {name.lower() for name in reserved}
    renames = {}
    for name in sorted(data_type.names, key=lambda name: name != name.lower()):
        suffixed = (f"{name}_{suffix}" for suffix in count(2))
        renames[name] = next(
            candidate
            for candidate in chain([name], suffixed)
            if candidate.lower() not in used_names
        )
        used_names.add(renames[name].lower())
    return StructType(
        [
            StructField(renames[f.name], _disambiguate_field_names(f.dataType))
            for f in data_type
        ]
    )


def parse_documents(files_df: DataFrame, record_schema: StructType | str) -> DataFrame:
    """Parse the JSON file in each row's ``body``, adding ``records`` and ``broken`` columns.

    ``records`` is null for blank or corrupt files, so a truncated file never yields partial records.
    """
    schema = (
        StructType.fromDDL(record_schema)
        if isinstance(record_schema, str)
        else record_schema
    )
    # Spark returns a partial record when it hits a syntax error inside a requested field,
    # so validate each file by parsing it with an empty schema.
    syntax_check = from_json("body", ArrayType(StructType()), _STRICT_JSON_OPTIONS)
    validated_df = files_df.withColumn(
        "sound", coalesce(forall(syntax_check, isnotnull), lit(False))
    )
    is_valid = col("sound")
    has_text = col("body").rlike(r"[^ \t\r\n]")
    records = when(is_valid, from_json("body", ArrayType(schema), _STRICT_JSON_OPTIONS))
    return validated_df.withColumns(
        {"records": records, "broken": ~is_valid & has_text}
    ).drop("sound")


def extract_field(
    df: DataFrame, path: str, target_type: DataType = StringType()
) -> Column:
    """Extract the field at a dotted ``path`` of an inferred schema and cast it to ``target_type``.

    Schema inference omits fields that no record has, and falls back to raw JSON strings where records
    have conflicting types. The result is null where the field is missing or has an incompatible structure.
    """
    value, data_type = None, df.schema
    for name in path.split("."):
        if isinstance(data_type, StringType):
            data_type = StructType([StructField(name, StringType())])
            value = from_json(value, data_type)
        if not isinstance(data_type, StructType) or name not in data_type.names:
            return lit(None).cast(target_type)
        value = col(quoted(name)) if value is None else value[name]
        data_type = data_type[name].dataType
    if not isinstance(target_type, ArrayType) or isinstance(data_type, ArrayType):
        return value.try_cast(target_type)
    return (
        from_json(value, target_type)
        if isinstance(data_type, StringType)
        else lit(None).cast(target_type)
    )
