"""Tests for the top movers report, using a dataset small enough to verify by hand."""

from datetime import date

import pytest

from ordertide import schemas
from ordertide.functions.clock import HOUR, ReportWindows, utc, utc_date
from ordertide.jobs.maintenance import register_orders
from ordertide.jobs.reporting import report_top_movers
from ordertide.operators import industries, movers, robust, rollups
from ordertide.operators.customers import build_customer_profiles
from ordertide.operators.enrichment import enrich, match_orders, unmatched
from ordertide.sources.dataset import Dataset
from ordertide.sources.tables import mark_as_historical, open_order_table
from tests.support import assert_same_rows, create_df, get_physical_plan, collect_tuples

WINDOWS = ReportWindows(utc("2024-01-31 12:00"))
CUSTOMERS = [
    ("c1", "Alpha", "Food;Cosmetics"),
    ("c2", "Beta", "Food"),
    ("c2", "Beta", "Food; Food;;"),
    ("c3", "Gamma", "Polymer"),
    ("c4", "Delta", None),
    ("c5", "Epsilon", "Oil&Gas"),
    ("c6", "Zeta", "Cleaning"),
]
ORDERS = [
    ("o1", "c1", 100.0, utc("2024-01-01 00:00:00")),
    ("o2", "c1", 300.0, utc("2024-01-30 12:00:00")),
    ("o3", "c2", 50.0, utc("2024-01-15 08:00:00")),
    ("o4", "c2", 150.0, utc("2024-01-31 09:00:00")),
    ("o5", "c3", 400.0, utc("2024-01-10 10:00:00")),
    ("o6", "c3", 100.0, utc("2024-01-31 10:00:00")),
    ("o7", "c5", 900.0, utc("2024-01-30 11:59:59")),
    ("o8", "c4", 70.0, utc("2024-01-31 08:00:00")),
    ("o9", "c9", 80.0, utc("2024-01-31 08:30:00")),
    ("o10", "c1", 9999.0, utc("2023-12-31 23:59:59")),
    ("o11", "c6", 60.0, utc("2024-01-31 11:00:00")),
    ("o12", "c6", 7777.0, utc("2024-01-31 12:00:01")),
]
TOP_THREE = [
    ("Polymer", 250.0, 100.0, 150.0),
    ("Cosmetics", 200.0, 300.0, 100.0),
    ("Food", 150.0, 225.0, 75.0),
]


@pytest.fixture(scope="module")
def inputs(spark):
    orders = create_df(spark, ORDERS, schemas.ORDER_HEADER).withColumn(
        "date", utc_date("timestamp")
    )
    return orders, build_customer_profiles(
        create_df(spark, CUSTOMERS, schemas.CUSTOMER)
    )


@pytest.fixture(scope="module")
def folder(spark, inputs, tmp_path_factory):
    table = open_order_table(spark, str(tmp_path_factory.mktemp("orders")))
    table.append(mark_as_historical(enrich(*inputs)))
    return table.path


def test_returns_top_three_movers_in_order(spark, folder):
    assert report_top_movers(spark, folder, WINDOWS.as_of).collect() == TOP_THREE


def test_windows_and_count_are_configurable(spark, folder):
    report = report_top_movers(
        spark, folder, WINDOWS.as_of, history_days=1, recent_hours=3, count=2
    )
    assert report.collect() == [
        ("Food", 225.0, 150.0, 75.0),
        ("Cleaning", 60.0, 60.0, 0.0),
    ]


def test_missing_input_path_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        report_top_movers(spark, str(tmp_path / "nowhere"))


def test_unmatched_orders_include_reason(inputs):
    reasons = collect_tuples(unmatched(match_orders(*inputs)), "order_id", "reason")
    assert reasons == [("o8", "no_industry"), ("o9", "unknown_customer")]


def test_industry_without_recent_orders_has_null_change(inputs):
    inactive_industries = movers.compute_mean_change(enrich(*inputs), WINDOWS).filter(
        "recent_count = 0"
    )
    assert collect_tuples(inactive_industries) == [
        ("Oil&Gas", 1, 900.0, 0, None, None, None, None)
    ]


def test_report_plan_has_one_pruned_scan_and_one_shuffle(spark, folder):
    register_orders(spark, "hand_made_orders", folder)
    report = report_top_movers(spark, "hand_made_orders", WINDOWS.as_of)
    assert report.collect() == TOP_THREE
    plan = get_physical_plan(report)
    assert plan.count("FileScan") == plan.count("Exchange") == 1
    assert "PartitionFilters: [isnotnull(date" in plan
    assert (
        "ReadSchema: struct<amount:double,timestamp:timestamp,industry:string>" in plan
    )
    assert "TakeOrderedAndProject" in plan


def test_values_exactly_at_threshold_do_not_exceed_it(spark):
    def make_orders(amounts_by_industry):
        rows = [
            ("o", f"c{i}", amount, WINDOWS.as_of, WINDOWS.as_of.date(), industry)
            for industry, amounts in amounts_by_industry.items()
            for i, amount in enumerate(amounts)
        ]
        return create_df(spark, rows, schemas.ENRICHED_ORDER)

    # With 16 equal amounts, a single outlier is exactly four standard deviations from the mean.
    skewed_orders = make_orders(
        {f"i{n}": [0.1 * n] * 16 + [7.3 * n] for n in range(1, 20)}
    )
    assert set(
        collect_tuples(robust.clipped_average(skewed_orders, WINDOWS), "kept_count")
    ) == {(17,)}

    uniform_orders = make_orders({f"i{n}": [0.1 * n] * 10 for n in range(1, 20)})
    concentration = industries.compute_customer_concentration(uniform_orders, WINDOWS)
    assert set(collect_tuples(concentration, "customers_for_80")) == {(8,)}


def test_windows_use_utc_dates():
    windows = ReportWindows(
        utc("2024-02-01T01:00+02:00"), history_days=2, recent_hours=1
    )
    assert windows.dates == [date(2024, 1, 29), date(2024, 1, 30), date(2024, 1, 31)]
    assert windows.history_length == 71
    with pytest.raises(ValueError):
        ReportWindows(windows.as_of, recent_hours=0)


@pytest.mark.parametrize("days, hours", [(2, 3), (1, 60)])
def test_replay_matches_individual_reports_for_custom_windows(
    spark, sample_dir, days, hours
):
    enriched = Dataset(spark, sample_dir).table("industry_orders")
    report_times = [utc("2024-05-20 23:00") + offset * HOUR for offset in range(3)]
    expected = [
        (as_of, *row)
        for as_of in report_times
        for row in collect_tuples(
            movers.get_top_movers(enriched, ReportWindows(as_of, days, hours))
        )
    ]
    replay = rollups.replay_hourly_top_movers(
        enriched, ReportWindows(report_times[0], days, hours), report_times[-1]
    )
    assert_same_rows(replay, expected)
