"""Small test cases with hand-computed expected results."""

from datetime import date

from ordertide import schemas
from ordertide.functions.clock import MINUTE, utc
from ordertide.operators import deliveries, products, robust, spells
from ordertide.operators.baskets import frequent_sets
from ordertide.operators.customers import build_customer_profiles
from tests.support import assert_same_rows, create_df

APRIL, MAY, JUNE = (utc(f"2024-0{month}-01") for month in (4, 5, 6))


def history(spark, orders):
    """Build one customer's order history from ``(timestamp, [(product, volume, price)])`` pairs."""
    rows = [
        (f"o{n}", "c1", lines, 0.0, ts, ts.date())
        for n, (ts, lines) in enumerate(orders)
    ]
    return create_df(spark, rows, f"{schemas.ORDER}, date date")


def test_cusum_drift_accumulates_and_is_floored_at_zero(spark):
    """March has mean 10 and standard deviation 2, so April's z-scores are 2, 4.5, -10 and 0."""
    days = ["03-01", "03-02", "04-01", "04-02", "04-03", "04-05"]
    timestamps = [utc(f"2024-{day}") for day in days]
    amounts = [8.0, 12.0, 14.0, 19.0, -10.0, 10.0]
    rows = [
        ("o", "c1", amount, ts, ts.date(), "Food")
        for amount, ts in zip(amounts, timestamps)
    ]
    enriched_df = create_df(spark, rows, schemas.ENRICHED_ORDER)
    drift_df = robust.compute_drift_alarms(enriched_df, date(2024, 3, 1), APRIL.date())
    expected = [
        (2.0, 1.5, 0.0, False),
        (4.5, 5.5, 0.0, True),
        (-10.0, 0.0, 9.5, True),
        (0.0, 0.0, 9.0, True),
    ]
    assert_same_rows(drift_df.select("z", "rise", "fall", "alarm"), expected)


def test_revenue_decomposes_into_price_volume_and_assortment(spark):
    """Revenue from A and B is 40 in April and 80 in May; May's volumes at April's prices give 50."""
    april_lines = [("A", 10, 2.0), ("B", 4, 5.0), ("lost", 1, 7.0)]
    may_lines = [("A", 20, 3.0), ("B", 2, 10.0), ("new", 3, 3.0)]
    profiles_df = build_customer_profiles(
        create_df(spark, [("c1", "A", "Food")], schemas.CUSTOMER)
    )
    orders_df = history(spark, [(APRIL, april_lines), (MAY, may_lines)])
    index_df = products.compute_price_volume_index(
        orders_df, profiles_df, APRIL, MAY, JUNE
    )
    assert_same_rows(index_df, [("Food", 80 / 50, 50 / 40, 9.0, 7.0)])


def test_finds_frequent_itemsets_of_every_size(spark):
    baskets = ["ABCD", "ABCDE", "AE", "BC", "F"]
    orders_df = history(
        spark, [(MAY, [(item, 1, 1.0) for item in basket]) for basket in baskets]
    )
    itemsets_seen_twice = [
        "AB",
        "AC",
        "AD",
        "AE",
        "BD",
        "CD",
        "ABC",
        "ABD",
        "ACD",
        "BCD",
        "ABCD",
    ]
    expected = [
        (["B", "C"], 3, 0.6),
        *((list(itemset), 2, 0.4) for itemset in itemsets_seen_twice),
    ]
    assert_same_rows(frequent_sets(orders_df, min_orders=2), expected)


def test_enriches_with_industries_as_of_order_time(spark):
    initial_df = create_df(spark, [("c1", "A", "Food")], schemas.CUSTOMER)
    versions = [("c1", "A", "Paper", MAY), ("c1", "A", "Food;Paper", JUNE)]
    orders_df = history(spark, [(ts, []) for ts in (MAY - MINUTE, MAY, JUNE)])
    versions_df = create_df(spark, versions, schemas.DELIVERED_CUSTOMER)
    enriched_df = deliveries.enrich_as_of_order(orders_df, initial_df, versions_df)
    expected = [
        ("o0", "Food", None, MAY),
        ("o1", "Paper", MAY, None),
        ("o2", "Paper", MAY, None),
        ("o2", "Food", JUNE, None),
    ]
    assert_same_rows(
        enriched_df.select("order_id", "industry", "valid_from", "valid_to"), expected
    )


def test_nested_interval_does_not_end_session(spark):
    minutes = [(0, 200), (10, 10), (230, 230), (261, 270)]
    rows = [
        ("c1", MAY + start * MINUTE, MAY + end * MINUTE, 1, 1.0)
        for start, end in minutes
    ]
    interval_schema = "customer_id string, first_ts timestamp, last_ts timestamp"
    intervals_df = create_df(
        spark, rows, f"{interval_schema}, order_count bigint, amount_total double"
    )
    expected = [("c1", MAY, MAY + 230 * MINUTE, 3, 3.0), rows[3]]
    assert_same_rows(spells.sessionize(intervals_df, 30 * MINUTE), expected)
