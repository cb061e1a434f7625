"""Wrappers for the few Spark and Hadoop JVM APIs that PySpark does not expose.

All Py4J access in the package is in this module, so check it after a Spark upgrade.
It requires a classic session; Spark Connect has no JVM on the client.
"""

from collections.abc import Mapping

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _jvm_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, class_name)


def hadoop_path(spark: SparkSession, uri: str) -> JavaObject:
    """Create a Hadoop ``Path`` from a URI."""
    return _jvm_class(spark, "org.apache.hadoop.fs.Path")(uri)


def file_system(spark: SparkSession, path: JavaObject) -> JavaObject:
    """Return the Hadoop ``FileSystem`` for a path, using the session's credentials and configuration."""
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())


def qualified_uri(spark: SparkSession, uri: str) -> str:
    """Return the fully qualified URI, using Spark's default scheme and authority if they are missing."""
    path = hadoop_path(spark, uri)
    return file_system(spark, path).makeQualified(path).toString()


def is_broadcastable(frame: DataFrame) -> bool:
    """Whether Spark's estimate of the frame is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        frame.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(frame) <= threshold


def estimated_bytes(frame: DataFrame) -> int:
    """Return the optimizer's size estimate for the DataFrame. For a file scan, this is the total file size."""
    return frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def setting_in_bytes(spark: SparkSession, key: str) -> int:
    """Parse a session config value such as ``64m`` into a number of bytes."""
    return _jvm_class(
        spark, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes(spark.conf.get(key))


def reads_same_files(left: DataFrame, right: DataFrame) -> bool:
    """Return whether two scans have the same input files. The paths are compared inside the JVM."""
    wrap_array = _jvm_class(left.sparkSession, "scala.Predef").genericWrapArray
    return (
        wrap_array(left._jdf.inputFiles())
        .toSet()
        .equals(wrap_array(right._jdf.inputFiles()).toSet())
    )


def infer_json_schema(
    json_df: DataFrame, options: Mapping[str, str | bool]
) -> StructType:
    """Run Spark's distributed JSON schema inference on a DataFrame with a single string column.

    Inference runs in a case-sensitive clone of the session, because JSON keys are case-sensitive.
    """
    spark = json_df.sparkSession
    cloned_session = spark._jsparkSession.cloneSession()
    cloned_session.conf().set("spark.sql.caseSensitive", "true")
    jdf = _jvm_class(spark, "org.apache.spark.sql.classic.Dataset").ofRows(
        cloned_session, json_df._jdf.logicalPlan()
    )
    json_strings = getattr(jdf, "as")(
        _jvm_class(spark, "org.apache.spark.sql.Encoders").STRING()
    )
    reader = cloned_session.read().options(
        {name: str(value) for name, value in options.items()}
    )
    set_active_session = _jvm_class(
        spark, "org.apache.spark.sql.classic.SparkSession"
    ).setActiveSession
    set_active_session(cloned_session)
    try:
        return DataFrame(reader.json(json_strings), spark).schema
    finally:
        set_active_session(spark._jsparkSession)


def jdbc_connection(
    spark: SparkSession, url: str, properties: Mapping[str, str]
) -> JavaObject:
    """Open a ``java.sql.Connection`` through Spark's connection factory, so drivers added with --jars are found."""
    parameters = _jvm_class(spark, "PythonUtils").toScalaMap(
        {**properties, "url": url, "dbtable": "unused"}
    )
    options = _jvm_class(
        spark, "org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions"
    )(parameters)
    return _jdbc_dialect(spark, url).createConnectionFactory(options).apply(-1)


def jdbc_identifier(spark: SparkSession, url: str, name: str) -> str:
    """Quote an identifier using the JDBC dialect for ``url``."""
    return _jdbc_dialect(spark, url).quoteIdentifier(name)


def _jdbc_dialect(spark: SparkSession, url: str) -> JavaObject:
    return _jvm_class(spark, "org.apache.spark.sql.jdbc.JdbcDialects").get(url)


def set_system_property(spark: SparkSession, name: str, value: str) -> None:
    """Set a system property on the driver JVM. It is not propagated to executors."""
    _jvm_class(spark, "java.lang.System").setProperty(name, value)
