"""Tests that models avoid data leakage and that models and estimates are deterministic."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordertide import schemas
from ordertide.functions.clock import DAY, WEEK, utc
from ordertide.models import (
    anomalies,
    customer_behaviour,
    forecasting,
    industry_inference,
)
from ordertide.models.recommendation import fit_latent_factors, recommend
from ordertide.operators import estimates
from ordertide.operators.customers import build_customer_profiles
from ordertide.operators.orders import get_distinct_purchases
from ordertide.operators.rollups import build_daily_rollup
from ordertide.operators.similarity import similar_ranges
from ordertide.plans.run import REPORT_WINDOWS, QueryRun
from tests import odd_rows
from tests.checking import check
from tests.support import assert_same_rows, create_df, collect_records, collect_tuples

CUTOFF = utc("2024-05-18")


@pytest.fixture
def data(spark, sample_dir):
    return QueryRun(spark, sample_dir)


def inflate_amounts_from_cutoff(orders):
    factor = F.when(orders.timestamp >= CUTOFF, 9).otherwise(1)
    return orders.withColumn("amount", orders.amount * factor)


def test_prediction_ignores_customers_own_labels(data):
    purchases = get_distinct_purchases(data.table("order_history"))
    vocabulary = data.table("industries")
    names = [name for (name,) in collect_tuples(vocabulary)]
    top_customer = (
        purchases.groupBy("customer_id").count().sort(F.desc("count")).first()
    )
    is_top_customer = F.col("customer_id") == top_customer.customer_id

    def predict_with_labels(labels):
        labels_col = F.lit(labels).cast("array<string>")
        relabelled = F.when(is_top_customer, labels_col).otherwise(F.col("industries"))
        profiles = data.profiles().withColumn("industries", relabelled)
        predictions = industry_inference.predict_industries(
            purchases, profiles, vocabulary
        )
        return collect_tuples(
            predictions.filter(is_top_customer), "predicted_industry", "confidence"
        )

    assert (
        predict_with_labels([])
        == predict_with_labels(names[:1])
        == predict_with_labels(names[3:])
    )


@pytest.mark.parametrize(
    "name",
    [
        "industry_label_check",
        "predict_customer_industries",
        "propagate_customer_industries",
    ],
)
def test_supports_large_industry_vocabulary(spark, tmp_path, name):
    tables = odd_rows.generate_tables()
    tables["industries"] += [(f"Trade {i}",) for i in range(1500)]
    tables["customer_list"] += [("K7", None, "Trade 1499;Trde 1498")]
    check(spark, name, odd_rows.write_tables(tmp_path, tables))


def test_recommends_highest_scoring_unpurchased_products(data):
    purchases = get_distinct_purchases(data.table("order_history"))
    customer_factors, product_factors = fit_latent_factors(purchases)
    products, product_vectors = zip(*collect_tuples(product_factors))
    purchased_pairs = set(collect_tuples(purchases))
    score_totals = Counter()
    customer_vectors = dict(collect_tuples(customer_factors, "customer_id", "mix"))
    scores = {
        customer: dict(zip(products, np.array(product_vectors) @ vector))
        for customer, vector in customer_vectors.items()
    }
    for customer, _, product in collect_tuples(recommend(purchases)):
        score_totals[customer] += scores[customer][product]
    for customer, product_scores in scores.items():
        candidate_scores = sorted(
            score
            for product, score in product_scores.items()
            if (customer, product) not in purchased_pairs
        )
        assert score_totals[customer] == pytest.approx(
            sum(candidate_scores[-10:]), rel=1e-6
        )


def test_unrelated_customers_do_not_affect_similar_pairs(spark, data):
    purchases = get_distinct_purchases(data.table("order_history"))
    unrelated_purchases = spark.range(8 * 6000).selectExpr(
        "concat('new ', id div 8)", "concat('own ', id)"
    )
    expected, actual = (
        similar_ranges(df, miss_rate=0.5)
        for df in (purchases, purchases.union(unrelated_purchases))
    )
    assert_same_rows(actual, expected)


def test_forecast_trains_on_full_history(spark):
    daily_rows = [
        (CUTOFF.date() - age * DAY, "Food", 10.0 if age <= 49 else 30.0)
        for age in range(1, 210)
    ]
    rollup = create_df(
        spark, daily_rows, "date date, industry string, amount_total double"
    )
    industries = rollup.select("industry").distinct()
    for half_life, expected in ((WEEK, 10.0), (100 * WEEK, 30.0)):
        forecast = forecasting.forecast_turnover(
            rollup, industries, CUTOFF.date(), half_life
        )
        assert collect_tuples(forecast, "forecast") == [(expected,)] * 7


def test_future_orders_do_not_leak_into_forecast(data):
    def run_forecast(orders):
        industries = data.table("industries")
        result = forecasting.forecast_turnover(
            build_daily_rollup(orders), industries, CUTOFF.date()
        )
        return collect_tuples(result.drop("actual", "flat_baseline"))

    orders = data.table("industry_orders")
    assert run_forecast(orders) == run_forecast(inflate_amounts_from_cutoff(orders))


def test_future_orders_do_not_leak_into_expected_amounts(data):
    def predict_amounts(history):
        return collect_tuples(
            forecasting.expected_amounts(history, data.profiles(), CUTOFF).drop(
                "amount"
            )
        )

    history = data.table("order_history")
    assert predict_amounts(history) == predict_amounts(
        inflate_amounts_from_cutoff(history)
    )


def test_future_orders_do_not_leak_into_lapse_risk(data):
    def predict_risks(history):
        return collect_tuples(
            customer_behaviour.lapse_risk(history, CUTOFF).drop("lapsed")
        )

    history = data.table("order_history")
    assert predict_risks(history) == predict_risks(
        history.filter(history.timestamp < CUTOFF).repartition(5)
    )


def test_lapse_risk_decreases_with_activity_without_training_history(spark):
    rows = [(f"o{n}", "busy" if n else "quiet", CUTOFF - DAY) for n in range(5)]
    history = create_df(
        spark, rows, "order_id string, customer_id string, timestamp timestamp"
    )
    risks = dict(
        collect_tuples(
            customer_behaviour.lapse_risk(history, CUTOFF), "customer_id", "risk"
        )
    )
    assert 0 < risks["busy"] < risks["quiet"] < 1


@pytest.mark.parametrize(
    "table, model",
    [
        (
            "order_history",
            lambda history: customer_behaviour.segment_customers(history, CUTOFF),
        ),
        ("order_history", lambda history: recommend(get_distinct_purchases(history))),
        (
            "industry_orders",
            lambda enriched: estimates.estimate_change_from_sample(
                enriched, REPORT_WINDOWS, size=50
            ),
        ),
    ],
    ids=["segments", "recommendations", "sample"],
)
def test_results_are_independent_of_row_order(data, table, model):
    df = data.table(table)
    assert_same_rows(model(df), model(df.repartition(5).sortWithinPartitions("amount")))


def test_flags_each_anomaly_type_with_its_reason(spark):
    def make_order(
        order_id, product="usual", amount=100.0, timestamp=utc("2024-05-06 10:00")
    ):
        return (
            order_id,
            "c1",
            [{"product_id": product, "volume": 1, "price": amount}],
            amount,
            timestamp,
        )

    normal_orders = [
        make_order(f"o{n}", timestamp=utc("2024-05-06 10:00") - n * WEEK)
        for n in range(60)
    ]
    anomalous_orders = [
        make_order("basket", product="rare"),
        make_order("amount", amount=90_000.0),
        make_order("time", timestamp=utc("2024-05-05 03:00")),
    ]
    profiles = build_customer_profiles(
        create_df(spark, [("c1", "A", "Food")], schemas.CUSTOMER)
    )
    scores = anomalies.anomaly_scores(
        create_df(spark, normal_orders + anomalous_orders, schemas.ORDER), profiles
    )
    flagged = collect_tuples(scores.filter("score > 3"), "order_id", "main_reason")
    assert flagged == [(facet, facet) for facet in sorted(anomalies.FACETS)]


def test_anomaly_score_increases_with_amount_deviation(spark):
    amounts = [*(120.0 + n % 8 for n in range(60)), 129.0, 400.0, 1e9]
    rows = [
        (f"o{n}", "c1", [], amount, CUTOFF - n * WEEK)
        for n, amount in enumerate(amounts)
    ]
    profiles = build_customer_profiles(
        create_df(spark, [("c1", "A", "Food")], schemas.CUSTOMER)
    )
    scores = anomalies.anomaly_scores(create_df(spark, rows, schemas.ORDER), profiles)
    inlier_score, outlier_score, extreme_score = (
        dict(collect_tuples(scores, "order_id", "score"))[f"o{n}"] for n in (60, 61, 62)
    )
    assert inlier_score < 0.5 < outlier_score < extreme_score / 2


def test_duplicate_rows_are_sampled_independently(spark):
    """Half of each industry's rows are duplicates with amount 0; the rest are just above 1."""
    enriched = spark.range(20 * 2000).select(
        (F.col("id") % 20).cast("string").alias("industry"),
        F.when(F.col("id") < 20_000, 0.0)
        .otherwise(1 + F.col("id") * 1e-9)
        .alias("amount"),
        F.lit(REPORT_WINDOWS.as_of).alias("timestamp"),
        F.lit(REPORT_WINDOWS.as_of.date()).alias("date"),
    )
    means = [
        row["recent_avg"]
        for row in collect_records(
            estimates.estimate_change_from_sample(enriched, REPORT_WINDOWS, 400)
        )
    ]
    assert means == pytest.approx([0.5] * 20, abs=0.1)
    assert sum(means) / 20 == pytest.approx(0.5, abs=0.02)


def test_frequency_summary_respects_size_and_error_bounds(spark):
    schema = "total_orders bigint, counters array<struct<customer_id: string, orders: bigint>>"
    summary = create_df(spark, [], schema)
    exact_counts = Counter()
    for batch in range(4):
        infrequent_customers = [f"{batch}/{n // 2}" for n in range(130)]
        customers = ["steady"] * 30 + [f"burst{batch}"] * 40 + infrequent_customers
        exact_counts.update(customers)
        orders = create_df(
            spark, [(customer,) for customer in customers], "customer_id string"
        )
        [(total, counters)] = collect_tuples(
            estimates.merge_frequent_customers(summary, orders, 19)
        )
        summary = create_df(spark, [(total, counters)], schema)

        approx_counts = Counter(
            {counter["customer_id"]: counter["orders"] for counter in counters}
        )
        assert total == exact_counts.total() and len(approx_counts) <= 19
        assert all(
            0 <= exact_counts[customer] - approx_counts[customer] <= total / 20
            for customer in exact_counts
        )
