"""Test anomaly scoring for large baskets and customers with many distinct products."""

import random

from ordertide import schemas
from ordertide.functions.clock import HOUR, utc
from ordertide.models.anomalies import anomaly_scores
from ordertide.operators.customers import build_customer_profiles
from tests.support import assert_same_rows, create_df, collect_with_shuffle_bytes

START = utc("2024-05-06 10:00")


def make_orders_and_profiles(spark, orders: int, products: int, id_bytes: int):
    rng, rows = random.Random(2), []
    for n in range(orders):
        basket = rng.sample(range(products + 5 * (n % 10)), products if n % 17 else 0)
        lines = [
            {"product_id": f"p{product}", "volume": 1, "price": 1.0}
            for product in basket
        ]
        customer_id = f"c{n % 10}" if n % 10 else None
        amount = rng.uniform(1, 99) if n % 19 else None
        event_time = START + n * HOUR if n % 23 else None
        rows.append(
            (rng.randbytes(id_bytes // 2).hex(), customer_id, lines, amount, event_time)
        )
    customers = [("c1", "A", "Food"), ("c2", "B", None), ("c9", "C", "Food")]
    profiles_df = build_customer_profiles(create_df(spark, customers, schemas.CUSTOMER))
    return create_df(spark, rows, schemas.ORDER), profiles_df


def test_orders_are_not_shuffled_once_per_product(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    tables = make_orders_and_profiles(spark, orders=1000, products=30, id_bytes=2000)
    scores, shuffle_bytes = collect_with_shuffle_bytes(
        spark, lambda: anomaly_scores(*tables)
    )
    assert len(scores) == 1000
    assert shuffle_bytes < 6 * 1000 * 2000


def test_high_cardinality_customer_path_produces_same_scores(spark, monkeypatch):
    tables = make_orders_and_profiles(spark, orders=300, products=3, id_bytes=16)
    expected_df = anomaly_scores(*tables)
    monkeypatch.setattr("ordertide.models.anomalies._MOST_GATHERED", 30)
    assert_same_rows(anomaly_scores(*tables), expected_df)
