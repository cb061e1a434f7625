from datetime import date, datetime
from decimal import Decimal

import pytest
from py4j.protocol import Py4JJavaError

from starload.sources.database import Database, RangeSplit, embedded_database
from starload.storage.warehouse import DatabaseWarehouse
from tests.support import assert_rows, get_executed_plan, make_raw_df

ROWS = [
    {
        "txn_id": -5,
        "memo": "",
        "auth_code": b"",
        "created_at": datetime(2023, 3, 12, 2, 30, 0, 1),
    },
    {
        "txn_id": 50,
        "consumer_id": 3,
        "memo": 'a\n|"\\🍼' * 9000,
        "auth_code": b"\x00\xff",
        "promo": False,
    },
    {
        "txn_id": 2**62,
        "consumer_id": 900,
        "amount": Decimal("-0.01"),
        "txn_date": date(2024, 2, 29),
    },
]


@pytest.fixture(scope="module")
def database(spark):
    with embedded_database(spark) as db:
        DatabaseWarehouse(spark, db, connections=2).replace(
            "SB", make_raw_df(spark, "sb_txns", ROWS)
        )
        yield db


@pytest.mark.parametrize(
    ("split", "connections"),
    [
        (None, 1),
        (RangeSplit("txn_id"), 2),
        (RangeSplit("consumer_id", lower=10, upper=50, ranges=4), 4),
        (RangeSplit("CONSUMER_ID", ranges=3, measure_bounds=True), 3),
        (RangeSplit("quantity", ranges=3, measure_bounds=True), 1),
        (RangeSplit("consumer_id", cut_points=[900, 3]), 3),
    ],
)
def test_partitioned_read_preserves_rows_and_types(spark, database, split, connections):
    actual_df = database.read_table(spark, "SB", split)
    expected_df = make_raw_df(spark, "sb_txns", ROWS)
    assert actual_df.dtypes == expected_df.dtypes
    assert actual_df.rdd.getNumPartitions() == connections
    assert_rows(actual_df, expected_df.collect())


def test_query_is_pushed_down_to_database(spark, database):
    result_df = database.read_query(
        spark,
        'SELECT COUNT(*) AS "n", MAX("amount") AS "top" FROM SB WHERE "txn_id" > 0;',
    )
    assert_rows(result_df, [(2, Decimal("-0.01"))])
    assert "Aggregate" not in get_executed_plan(result_df)


def test_load_with_duplicate_inserts_is_not_published(spark, database):
    class DuplicatingWarehouse(DatabaseWarehouse):
        faulty_loads = 1

        def _load(self, table, df):
            self.faulty_loads -= 1
            return super()._load(table, df.union(df) if self.faulty_loads >= 0 else df)

    warehouse = DuplicatingWarehouse(spark, database, connections=2)
    warehouse.replace("NUMBERS", spark.range(3))
    warehouse.faulty_loads = warehouse.load_attempts
    with pytest.raises(RuntimeError, match="NUMBERS was not replaced"):
        warehouse.replace("NUMBERS", spark.range(9))
    assert_rows(warehouse.read("NUMBERS"), [(0,), (1,), (2,)])
    assert_rows(
        warehouse.query(
            "SELECT TABLENAME FROM SYS.SYSTABLES WHERE TABLENAME LIKE 'NUM%'"
        ),
        [("NUMBERS",)],
    )


def test_failed_table_swap_preserves_both_tables(spark):
    with embedded_database(spark) as database:
        warehouse = DatabaseWarehouse(spark, database, connections=1)
        warehouse.replace("T", spark.range(1))
        database.execute(spark, "CREATE VIEW DEPENDENT AS SELECT * FROM T")
        with pytest.raises(Py4JJavaError, match="DEPENDENT"):
            warehouse.replace("T", spark.range(5))
        tables = warehouse.query(
            "SELECT TABLENAME FROM SYS.SYSTABLES WHERE TABLETYPE = 'T'"
        ).collect()
        assert [warehouse.read(name).count() for (name,) in sorted(tables)] == [1, 5]


def test_warehouse_table_is_read_over_parallel_connections(spark, database):
    assert (
        DatabaseWarehouse(spark, database, connections=3)
        .read("SB")
        .rdd.getNumPartitions()
        == 3
    )


def test_credentials_are_passed_as_properties_and_hidden_from_repr():
    # These are dummy credentials.
    database = Database(
        "jdbc:example://host/db?token=open-sesame", "ali", "open-sesame"
    )
    assert database.properties["password"] == "open-sesame"
    assert "sesame" not in repr(database)
