"""Tests for product set similarity search with many false-positive candidate pairs."""

import random
from itertools import combinations

from ordertide.operators.similarity import similar_ranges
from tests.support import assert_same_rows, create_df, collect_with_shuffle_bytes


def make_purchases(spark, product_sets: dict[str, set[int]]):
    rows = [
        (customer, f"p{product}")
        for customer, products in product_sets.items()
        for product in products
    ]
    return create_df(spark, rows, "customer_id string, product_id string")


def brute_force_similar_pairs(product_sets: dict[str, set[int]]) -> list[tuple]:
    pairs = (
        (
            a,
            b,
            len(product_sets[a] & product_sets[b]),
            len(product_sets[a] | product_sets[b]),
        )
        for a, b in combinations(sorted(product_sets), 2)
    )
    return [
        (a, b, overlap, overlap / union_size)
        for a, b, overlap, union_size in pairs
        if 5 * overlap >= 2 * union_size
    ]


def test_false_positive_pairs_of_large_sets_are_not_shuffled(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = random.Random(1)
    product_sets = {f"c{n}": set(rng.sample(range(1200), 400)) for n in range(150)}
    product_sets |= {
        "near": set(sorted(product_sets["c0"])[:300]),
        "equal": product_sets["c0"],
    }
    purchases = make_purchases(spark, product_sets)
    pairs, shuffle_bytes = collect_with_shuffle_bytes(
        spark, lambda: similar_ranges(purchases)
    )
    assert_same_rows(pairs, brute_force_similar_pairs(product_sets))
    assert shuffle_bytes < 100 * purchases.count()


def test_finds_all_pairs_with_tiling_and_long_product_codes(spark, monkeypatch):
    monkeypatch.setattr("ordertide.operators.similarity._TILE_WEIGHT", 400)
    product_sets = {f"c{n}": {*range(10), 100 + n % 35, 200 + n % 7} for n in range(40)}
    product_sets |= {"at": set(range(300, 314)), "threshold": set(range(306, 320))}
    product_sets |= {
        f"wide{n}": set(range(1000 + 100 * n, 1100 + 100 * n)) for n in range(330)
    }
    assert_same_rows(
        similar_ranges(make_purchases(spark, product_sets)),
        brute_force_similar_pairs(product_sets),
    )
