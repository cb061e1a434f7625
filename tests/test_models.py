"""Tests for the models against simple baselines on held-out data, and on inputs too small to train on."""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import col

from starload.functions.frames import create_local_df
from starload.models import recommendations
from starload.models.chargebacks import chargeback_risk_model
from starload.models.forecast import merchant_revenue_forecast
from starload.models.logistic import LogisticModel
from starload.models.repeat_purchase import repeat_purchase_model
from starload.models.rushes import with_baseline_share
from starload.models.segments import consumer_spend_clusters
from tests.support import assert_rows, data_dir, connect_duckdb, write_tables

SALES = "SELECT merchant_id, txn_date, amount FROM sb_txns"
PURCHASES = "sb_txns WHERE consumer_id IS NOT NULL AND amount > 0"


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


@pytest.fixture(scope="module")
def fetch(folder):
    with connect_duckdb(folder) as connection:
        yield lambda sql: connection.sql(sql).fetchall()


def write_modified_dataset(folder: str, output_dir, **queries: str) -> str:
    with connect_duckdb(folder) as connection:
        for table, query in queries.items():
            connection.sql(f"COPY ({query}) TO '{output_dir}/{table}.parquet'")
    return str(output_dir)


def roc_auc(labels, scores) -> float:
    labels = np.array(labels)
    scores = np.array(scores, dtype=float)
    return (np.sign(scores[labels, None] - scores[~labels]).mean() + 1) / 2


def test_repeat_purchase_model_beats_recency_baseline_without_leakage(
    spark, folder, fetch, tmp_path
):
    buyers = fetch(
        f"""SELECT consumer_id, bool_or(txn_date BETWEEN '2023-11-01' AND '2024-01-31'),
                   max(txn_date) FILTER (txn_date < '2023-11-01') AS latest
            FROM {PURCHASES} GROUP BY 1 HAVING latest IS NOT NULL ORDER BY 1"""
    )
    rows = sorted(repeat_purchase_model(spark, folder).collect())
    assert [row[:2] for row in rows] == [buyer[:2] for buyer in buyers]
    _, labels, scores = zip(*rows)
    assert roc_auc(labels, scores) > roc_auc(
        labels, [buyer[2].toordinal() for buyer in buyers]
    )
    assert abs(np.mean(scores) - np.mean(labels)) < 0.05

    pre_cutoff_dir = write_modified_dataset(
        folder, tmp_path, sb_txns="FROM sb_txns WHERE txn_date < '2023-11-01'"
    )
    rescored_df = repeat_purchase_model(spark, pre_cutoff_dir)
    assert [row.score for row in sorted(rescored_df.collect())] == pytest.approx(scores)


def test_chargeback_model_beats_amount_baseline_without_label_leakage(
    spark, folder, fetch, tmp_path
):
    holdout_filter = "posted_at >= '2023-10-01' AND status IN ('SETTLED', 'CHARGEBACK')"
    postings = fetch(
        f"""SELECT DISTINCT id, status = 'CHARGEBACK', coalesce(amount, -1e9)
            FROM txn_fct WHERE {holdout_filter} ORDER BY 1"""
    )
    rows = sorted(chargeback_risk_model(spark, folder).collect())
    assert [row[:2] for row in rows] == [posting[:2] for posting in postings]
    _, labels, scores = zip(*rows)
    assert roc_auc(labels, scores) > roc_auc(
        labels, [posting[2] for posting in postings]
    )
    assert abs(np.mean(scores) - np.mean(labels)) < 0.01

    relabel_sql = f"SELECT * REPLACE (IF({holdout_filter}, 'CHARGEBACK', status) AS status) FROM txn_fct"
    rescored_df = chargeback_risk_model(
        spark,
        write_modified_dataset(
            folder, tmp_path, txn_fct=relabel_sql, sb_txns="FROM sb_txns"
        ),
    )
    assert [row.score for row in sorted(rescored_df.collect())] == pytest.approx(scores)


def test_reloaded_model_matches_fitted_model_on_separable_data(spark, warehouse):
    train_df = spark.range(40).selectExpr("nullif(id, 7) AS x", "id > 19 AS y")
    model = LogisticModel.fit(train_df, {"x": "x", "constant": "1", "twin": "x"}, "y")
    warehouse.replace("MODEL", model.to_frame(spark))
    reloaded_model = LogisticModel.from_frame(warehouse.read("MODEL"))
    assert_rows(
        train_df.select("x", reloaded_model.probability),
        train_df.select("x", model.probability).collect(),
    )
    assert train_df.filter((model.probability > 0.5) != train_df.y).isEmpty()


def test_spend_clusters_are_compact_and_converged(spark, folder, fetch):
    spending = defaultdict(Counter)
    for consumer_id, category, amount in fetch(f"""SELECT consumer_id, category, amount
            FROM products, {PURCHASES} AND id = product_id AND category IS NOT NULL"""):
        spending[consumer_id][category] += amount
    rows = consumer_spend_clusters(spark, folder).collect()
    assert {row.consumer_id: row.spend for row in rows} == {
        consumer_id: category_spend.total()
        for consumer_id, category_spend in spending.items()
    }

    categories = sorted(set().union(*spending.values()))
    features = np.array(
        [
            [
                float(spending[row.consumer_id][category] / row.spend)
                for category in categories
            ]
            for row in rows
        ]
    )
    cluster_ids = np.array([row.cluster_no - 1 for row in rows])
    assert set(cluster_ids) == set(range(6))
    centroids = [
        features[cluster_ids == cluster_id].mean(axis=0) for cluster_id in range(6)
    ]
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert [row.distance for row in rows] == pytest.approx(
        distances[np.arange(len(rows)), cluster_ids]
    )
    assert (distances.argmin(axis=1) == cluster_ids).mean() > 0.98
    assert (
        sum(row.distance for row in rows)
        < 0.55 * ((features - features.mean(axis=0)) ** 2).sum()
    )


def test_recommendations_exclude_past_purchases_and_beat_popularity_baseline(
    spark, folder, fetch, monkeypatch
):
    history, holdout = defaultdict(set), set()
    for consumer_id, product_id, txn_date in fetch(f"""SELECT consumer_id, id, txn_date
            FROM products, {PURCHASES} AND id = product_id AND txn_date IS NOT NULL"""):
        if txn_date < date(2023, 11, 1):
            history[consumer_id].add(product_id)
        else:
            holdout.add((consumer_id, product_id))
    buyer_counts = Counter(
        product_id for purchased in history.values() for product_id in purchased
    )
    bestsellers = sorted(
        buyer_counts, key=lambda product_id: (-buyer_counts[product_id], product_id)
    )
    baseline = {
        (consumer_id, product_id)
        for consumer_id, purchased in history.items()
        for product_id in [
            candidate for candidate in bestsellers if candidate not in purchased
        ][:10]
    }

    rows = sorted(recommendations.product_recommendations(spark, folder).collect())
    scores_by_consumer = defaultdict(list)
    for row in rows:
        assert (
            row.product_id in buyer_counts
            and row.product_id not in history[row.consumer_id]
        )
        assert row.place == len(scores_by_consumer[row.consumer_id]) + 1 and all(
            row.score <= s for s in scores_by_consumer[row.consumer_id]
        )
        scores_by_consumer[row.consumer_id].append(row.score)
    recommended = {(row.consumer_id, row.product_id) for row in rows}
    assert Counter(consumer_id for consumer_id, _ in recommended) == Counter(
        consumer_id for consumer_id, _ in baseline
    )
    assert len(recommended & holdout) > 1.8 * len(baseline & holdout)

    monkeypatch.setattr(recommendations, "PRODUCTS_PER_PART", 250)
    assert_rows(recommendations.product_recommendations(spark, folder), rows)


def test_recommends_only_products_consumer_has_not_purchased(spark):
    history_df = create_local_df(
        spark,
        [(1, 10), (1, 11), (2, 10), (2, 10), (3, 99)],
        "consumer_id bigint, product_id bigint",
    )
    products_df = create_local_df(
        spark,
        [(product_id, None, None) for product_id in (10, 11, 12)],
        "id bigint, category string, brand string",
    )
    assert_rows(
        recommendations.recommend(history_df, products_df, 10).drop("score"),
        [(2, 1, 11)],
    )


def revenue_by_day(sales) -> dict:
    revenue = defaultdict(Decimal)
    for merchant_id, day, amount in sales:
        if None not in (merchant_id, day, amount):
            revenue[merchant_id, day] += amount
    return revenue


def squared_errors(rows, revenue: dict, start: date = date(2024, 1, 1)) -> np.ndarray:
    """Assert the forecast is complete, then return its SSE and those of the last-week and 28-day mean baselines."""
    merchant_ids = {merchant_id for merchant_id, day in revenue if day < start}
    assert sorted(row[:2] for row in rows) == sorted(
        (m, start + timedelta(d)) for m in merchant_ids for d in range(28)
    )
    errors = np.zeros(3)
    for merchant_id, day, actual, forecast in rows:
        assert actual == revenue[merchant_id, day]
        seasonal_naive = revenue[
            merchant_id, start + timedelta((day - start).days % 7 - 7)
        ]
        trailing_mean = (
            sum(revenue[merchant_id, start - timedelta(lag)] for lag in range(1, 29))
            / 28
        )
        errors += (
            np.array([forecast, seasonal_naive, trailing_mean], dtype=float)
            - float(actual)
        ) ** 2
    return errors


def test_forecast_beats_naive_baselines_without_leakage(spark, folder, fetch, tmp_path):
    rows = merchant_revenue_forecast(spark, folder).collect()
    assert squared_errors(rows, revenue_by_day(fetch(SALES))).argmin() == 0

    pre_cutoff_dir = write_modified_dataset(
        folder, tmp_path, sb_txns="FROM sb_txns WHERE txn_date < '2024-01-01'"
    )
    assert_rows(
        merchant_revenue_forecast(spark, pre_cutoff_dir).drop("actual"),
        [(*row[:2], row.forecast) for row in rows],
    )


SALES_SPIKE_DATES = {
    "earlier rush": "DATE '2023-06-05'",
    "recent rush": "DATE '2023-09-05'",
    "rush on the last three days": "DATE '2023-10-29' + (txn_id % 3)::INT",
}


def write_irregular_sales(scenario: str, output_dir) -> str:
    if scenario == "growth":
        growth_sql = "FROM sb_txns WHERE txn_date >= '2023-06-01' OR txn_id % 20 = 0"
        return write_modified_dataset(data_dir("sf0.1"), output_dir, sb_txns=growth_sql)
    spike_date_expr = f"{SALES_SPIKE_DATES[scenario]} AS txn_date"
    return write_modified_dataset(
        data_dir("sf0.01"),
        output_dir,
        sb_txns=f"""FROM sb_txns UNION ALL SELECT * REPLACE ({spike_date_expr}) FROM sb_txns UNION ALL
                    SELECT * REPLACE ({spike_date_expr}, -1 AS consumer_id, -1 AS merchant_id) FROM sb_txns""",
    )


@pytest.mark.parametrize("kind", ["growth", *SALES_SPIKE_DATES])
def test_models_keep_accuracy_and_coverage_on_irregular_sales(spark, tmp_path, kind):
    dataset_dir = write_irregular_sales(kind, tmp_path)
    with connect_duckdb(dataset_dir) as connection:
        last_purchase_sql = f"SELECT consumer_id, max(txn_date) FROM {PURCHASES} AND txn_date < '2023-11-01' GROUP BY 1"
        last_purchase_dates = dict(connection.sql(last_purchase_sql).fetchall())
        revenue = revenue_by_day(connection.sql(SALES).fetchall())

    consumer_ids, labels, scores = zip(
        *repeat_purchase_model(spark, dataset_dir).collect()
    )
    assert set(consumer_ids) == last_purchase_dates.keys()
    recency_auc = roc_auc(
        labels,
        [last_purchase_dates[consumer_id].toordinal() for consumer_id in consumer_ids],
    )
    assert roc_auc(labels, scores) > recency_auc
    assert abs(np.mean(scores) - np.mean(labels)) < 0.1

    model_sse, seasonal_naive_sse, trailing_mean_sse = squared_errors(
        merchant_revenue_forecast(spark, dataset_dir).collect(), revenue
    )
    assert model_sse <= min(seasonal_naive_sse, 1.05 * trailing_mean_sse)


def test_downweights_spikes_but_not_sustained_growth(spark):
    daily_df = spark.range(200).selectExpr(
        "id",
        "date_add(DATE '2023-01-01', int(id)) AS txn_date",
        "CASE WHEN id = 40 THEN 1000 WHEN id < 100 THEN 10 WHEN id < 199 THEN 500 END AS txns",
    )
    shares_df = with_baseline_share(daily_df, col("txns")).select("id", "habitual")
    assert_rows(
        shares_df, [(day, {40: 0.01, 199: None}.get(day, 1.0)) for day in range(200)]
    )


def test_models_handle_minimal_data(spark, tmp_path):
    sale = {
        "txn_id": 1,
        "consumer_id": 1,
        "merchant_id": 1,
        "product_id": 1,
        "amount": Decimal(7),
    }
    dataset_dir = write_tables(
        spark,
        tmp_path,
        sb_txns=[sale | {"txn_date": date(2023, 10, 31)}, {"txn_id": 2}],
        txn_fct=[{"id": 5, "posted_at": datetime(2023, 10, 1), "status": "SETTLED"}]
        * 2,
        products=[{"id": 1, "category": "toys"}],
    )
    assert_rows(repeat_purchase_model(spark, dataset_dir), [(1, False, 0.5)])
    assert_rows(chargeback_risk_model(spark, dataset_dir), [(5, False, 0.5)])
    assert_rows(consumer_spend_clusters(spark, dataset_dir), [(1, 7, 1, 0.0)])
    assert recommendations.product_recommendations(spark, dataset_dir).isEmpty()
    assert (
        merchant_revenue_forecast(spark, dataset_dir)
        .filter("forecast BETWEEN 0 AND 7")
        .count()
        == 28
    )
