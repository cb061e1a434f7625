"""Temporary views and functions available to configured SQL queries.

``FN_UUID()`` generates a random UUID for each row. ``AS_ID``, ``AS_INT``, ``AS_AMOUNT``, ``AS_DATE`` and
``AS_TIME`` parse feed text strictly. They are SQL UDFs, which Spark inlines into generated code.
"""

import threading
from collections.abc import Mapping
from weakref import WeakSet

from pyspark.sql import DataFrame, SparkSession

from starload.functions.text import quoted
from starload.functions.typed import TYPE_FORMATS

_registered_sessions: WeakSet[SparkSession] = WeakSet()
_view_lock = threading.Lock()


def register_functions(spark: SparkSession) -> None:
    """Register the SQL UDFs once per session."""
    if spark in _registered_sessions:
        return
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION FN_UUID() RETURNS STRING RETURN uuid()"
    )
    for type_format in TYPE_FORMATS:
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION AS_{type_format.name.upper()}(feed_text STRING) "
            f"RETURNS {type_format.sql_type} RETURN {type_format.sql('feed_text')}"
        )
    _registered_sessions.add(spark)


def run_sql(
    spark: SparkSession, query: str, views: Mapping[str, DataFrame]
) -> DataFrame:
    """Resolve ``query``, unmodified, with ``views`` registered as temporary views.

    The views exist only while the query is resolved, so one load cannot depend on another's inputs.
    Any existing temporary view with the same name is restored afterwards.
    """
    register_functions(spark)
    catalog = spark.catalog
    with _view_lock:
        shadowed_views = {
            name: spark.table(name)
            for name in map(quoted, views)
            if catalog.tableExists(name) and catalog.getTable(name).isTemporary
        }
        try:
            for name, df in views.items():
                df.createOrReplaceTempView(quoted(name))
            return spark.sql(query)
        finally:
            for name in views:
                catalog.dropTempView(name)
            for name, df in shadowed_views.items():
                df.createOrReplaceTempView(name)
