"""JDBC access to relational databases."""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager, suppress
from dataclasses import dataclass, field
from itertools import pairwise

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from starload.jvm import jdbc_connection, jdbc_identifier, set_system_property

# Many JDBC drivers transfer one row at a time by default.
_DEFAULT_OPTIONS = {
    "fetchsize": "10000",
    "batchsize": "10000",
    "preferTimestampNTZ": "true",
}


@dataclass(frozen=True)
class RangeSplit:
    """Range partitioning for a parallel JDBC read. These settings never change which rows are returned.

    The interval from ``lower`` to ``upper`` is split into ``ranges`` equal-width partitions. The first and
    last are open-ended, and the first includes nulls. ``measure_bounds`` queries the database for the bounds.
    For skewed keys, set ``cut_points`` instead: the values at which each new partition starts.
    """

    column: str
    lower: int | str = 1
    upper: int | str = 100
    ranges: int = 2
    measure_bounds: bool = False
    cut_points: Sequence[int] = ()

    def __post_init__(self):
        if self.ranges < 1:
            raise ValueError("an extract needs at least one range")


@dataclass(frozen=True)
class Database:
    """JDBC connection settings. Any field may contain a secret, so all are excluded from ``repr``."""

    url: str = field(repr=False)
    user: str | None = field(default=None, repr=False)
    password: str | None = field(default=None, repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    @property
    def properties(self) -> dict[str, str]:
        settings = {
            **_DEFAULT_OPTIONS,
            "user": self.user,
            "password": self.password,
            **self.options,
        }
        return {
            name: str(value) for name, value in settings.items() if value is not None
        }

    def read_table(
        self, spark: SparkSession, table: str, split: RangeSplit | None = None
    ) -> DataFrame:
        """Read a full table with the database's column types, using one connection per partition."""
        if split is None:
            return spark.read.jdbc(self.url, table, properties=self.properties)
        if split.cut_points:
            predicates = _range_predicates(
                self._column(spark, table, split.column), split.cut_points
            )
            return spark.read.jdbc(
                self.url, table, predicates=predicates, properties=self.properties
            )
        lower, upper = split.lower, split.upper
        if split.measure_bounds:
            column = self._column(spark, table, split.column)
            bounds_query = (
                f"SELECT MIN({column}) AS lowest, MAX({column}) AS highest FROM {table}"
            )
            lower, upper = self.read_query(spark, bounds_query).first()
            if lower is None:
                return self.read_table(spark, table)
        reader = spark.read.format("jdbc").options(**self.properties)
        return reader.load(
            url=self.url,
            dbtable=table,
            partitionColumn=split.column,
            lowerBound=str(lower),
            upperBound=str(upper),
            numPartitions=split.ranges,
        )

    def read_query(
        self, spark: SparkSession, query: str, split: RangeSplit | None = None
    ) -> DataFrame:
        """Push down a query written in the database's SQL dialect and return the result."""
        return self.read_table(
            spark, f"({query.strip().rstrip(';')}\n) query_result", split
        )

    def has_table(self, spark: SparkSession, table: str) -> bool:
        """Return whether the table can be queried. Raises if the database is unreachable."""
        with closing(jdbc_connection(spark, self.url, self.properties)) as connection:
            try:
                with closing(connection.createStatement()) as statement:
                    statement.executeQuery(f"SELECT 1 FROM {table} WHERE 1 = 0")
            except Py4JJavaError:
                return False
        return True

    def execute(self, spark: SparkSession, *statements: str) -> None:
        """Run statements in one transaction, where the database supports that for the statement type."""
        with closing(jdbc_connection(spark, self.url, self.properties)) as connection:
            connection.setAutoCommit(False)
            try:
                for sql in statements:
                    with closing(connection.createStatement()) as statement:
                        statement.executeUpdate(sql)
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    def _column(self, spark: SparkSession, table: str, name: str) -> str:
        """Resolve a column name case-insensitively and return its quoted database identifier."""
        columns_by_name = {
            column.lower(): column for column in self.read_table(spark, table).columns
        }
        if name.lower() not in columns_by_name:
            raise ValueError(f"there is no column {name!r} to split on")
        return jdbc_identifier(spark, self.url, columns_by_name[name.lower()])


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[Database]:
    """Yield an empty in-memory Derby database for trial runs, and drop it on exit.

    It runs in-process without a server, so executors on a cluster cannot connect to it.
    """
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            "an embedded database is seen only by its own process; configure a real one"
        )
    set_system_property(
        spark, "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:trial_{uuid.uuid4().hex}"
    jdbc_connection(spark, f"{url};create=true", {}).close()
    try:
        yield Database(url)
    finally:
        # Derby reports a successful drop by raising an exception.
        with suppress(Py4JJavaError):
            jdbc_connection(spark, f"{url};drop=true", {})


def _range_predicates(column: str, cut_points: Sequence[int]) -> list[str]:
    boundaries = sorted({int(point) for point in cut_points})
    inner_predicates = [
        f"{column} >= {start} AND {column} < {end}"
        for start, end in pairwise(boundaries)
    ]
    return [
        f"({column} < {boundaries[0]} OR {column} IS NULL)",
        *inner_predicates,
        f"{column} >= {boundaries[-1]}",
    ]
