"""Tests for batch jobs: rejected records, idempotent reruns and crash recovery."""

from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from ordertide import schemas
from ordertide.functions.clock import DAY, ReportWindows, utc
from ordertide.jobs import loading, maintenance, publishing, reporting
from ordertide.operators.customers import build_customer_profiles
from ordertide.operators.generation import generate_orders
from ordertide.sources.dataset import Dataset
from ordertide.sources.tables import (
    DatedTable,
    SnapshotTable,
    mark_as_historical,
    open_order_table,
)
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    crash,
    list_data_files,
    create_df,
    in_process_table,
    payload,
    measure_row_counts,
    collect_tuples,
)

NOON = utc("2024-05-31 12:00")


@pytest.fixture
def data(spark, odd_dir):
    return Dataset(spark, odd_dir)


@pytest.fixture
def orders(spark, data, tmp_path):
    table = open_order_table(spark, str(tmp_path / "orders"))
    table.append(mark_as_historical(data.table("industry_orders")))
    return table


@pytest.mark.parametrize(
    "load, source, reasons",
    [
        (
            loading.load_customers,
            "customer_csv",
            {"bad_quoting": 3, "wrong_field_count": 3, "no_id": 2},
        ),
        (
            loading.load_products,
            "product_csv",
            {"bad_price": 9, "bad_quoting": 1, "wrong_field_count": 1, "no_id": 1},
        ),
        (
            loading.load_orders,
            "history_jsonl",
            {
                "not_an_order": 11,
                "bad_order_id": 3,
                "bad_customer_id": 1,
                "bad_amount": 3,
                "bad_timestamp": 3,
            },
        ),
    ],
)
def test_load_quarantines_invalid_lines_and_is_idempotent(
    data, tmp_path, load, source, reasons
):
    lines = data.table(source)
    target = str(tmp_path / "table")
    rejects_path = str(tmp_path / "rejects")
    first_run = collect_tuples(load(lines, target, rejects_path).drop("action"))
    assert_same_rows(load(lines, target, rejects_path).drop("action"), first_run)

    rejected = collect_tuples(loading.rejected_lines(data.spark, rejects_path).read())
    assert Counter(reason for *_, reason in rejected) == reasons
    assert {row[:2] for row in rejected} <= set(
        collect_tuples(lines, "file_name", "line_text")
    )


def test_customer_merge_is_idempotent(data, tmp_path):
    customers = data.table("customer_list")
    loading.merge_customers(customers, str(tmp_path))
    rows = [("001", "New name", "Food"), ("new", None, None)]
    snapshot = create_df(data.spark, rows, schemas.CUSTOMER)
    first_run = collect_tuples(loading.merge_customers(snapshot, str(tmp_path)))
    second_run = collect_tuples(loading.merge_customers(snapshot, str(tmp_path)))
    assert [row[:3] for row in first_run] == [row[:3] for row in second_run]
    assert {row[3] for row in first_run} == {"inserted", "updated", "retired"}
    assert {row[3] for row in second_run} == {"unchanged", "retired"}


def test_backfill_completes_interrupted_run_and_preserves_other_orders(spark, tmp_path):
    order_time = utc("2024-05-30 10:00")
    (tmp_path / "history").mkdir()
    (tmp_path / "history" / "1.json").write_bytes(
        payload() + b"\nping\n" + payload("o2", "nobody")
    )
    (tmp_path / "history" / "2.json").write_bytes(payload(amount=99))
    header = ",".join(schemas.CUSTOMER_COLUMNS)
    (tmp_path / "customers.csv").write_text(f"{header}\nc1,A,Food;Paper")
    table = open_order_table(spark, str(tmp_path / "orders"))
    rows = [
        (order_id, "c1", 10.0, order_time, order_time.date(), industry)
        for order_id, industry in [("live", "Food"), ("o1", "Food"), ("o1", "Paper")]
    ]
    table.append(mark_as_historical(create_df(spark, rows[:2], schemas.ENRICHED_ORDER)))

    paths = [
        str(tmp_path / name) for name in ("history", "customers.csv", "orders", "aside")
    ]
    for _ in range(2):
        assert_same_rows(loading.backfill(spark, *paths), rows)
    unmatched_table = SnapshotTable(
        spark, f"{paths[3]}/orders", "order_id string, reason string"
    )
    assert collect_tuples(unmatched_table.read()) == [("o2", "unknown_customer")]
    rejected = loading.rejected_lines(spark, f"{paths[3]}/lines").read()
    assert collect_tuples(rejected, "line_text") == [("ping",)]


def test_rollup_rerun_overwrites_only_requested_dates(data, tmp_path):
    enriched = data.table("industry_orders")
    today = NOON.date()
    yesterday = NOON.date() - DAY
    before = collect_tuples(reporting.store_rollup(enriched, str(tmp_path)))
    duplicated = enriched.union(enriched).filter(enriched.date != yesterday)
    after = reporting.store_rollup(duplicated, str(tmp_path), [yesterday, today])
    expected = [
        (day, industry, count * (1 + (day == today)), total * (1 + (day == today)))
        for day, industry, count, total in before
        if day != yesterday
    ]
    assert_same_rows(after, expected)


def test_baseline_run_with_empty_input_clears_its_date(data, tmp_path):
    enriched = data.table("industry_orders")
    target = str(tmp_path)
    previous_baseline = collect_tuples(
        reporting.store_baseline(enriched, NOON - DAY, target)
    )
    reporting.store_baseline(enriched, NOON, target)
    assert_same_rows(
        reporting.read_latest_baseline(data.spark, target, NOON - DAY / 4),
        previous_baseline,
    )
    assert_same_rows(
        reporting.store_baseline(enriched.limit(0), NOON, target), previous_baseline
    )


def test_missing_baseline_raises_and_preserves_existing_report(data, tmp_path):
    enriched = data.table("industry_orders")
    windows = ReportWindows(NOON)
    baseline_path = str(tmp_path / "baselines")
    target = str(tmp_path / "reports")
    reporting.store_baseline(enriched, NOON, baseline_path)
    assert (
        reporting.store_daily_report(enriched, windows, baseline_path, target).count()
        == 3
    )
    files = list_data_files(target)
    with pytest.raises(FileNotFoundError):
        reporting.store_daily_report(
            enriched, windows, f"{baseline_path}-mistyped", target
        )
    assert list_data_files(target) == files


def test_reports_match_across_database_and_file_targets(data, tmp_path):
    enriched = data.table("industry_orders")
    windows = ReportWindows(NOON)

    def run_reports(make_target):
        return [
            reporting.store_rollup(enriched, make_target("rollups")),
            reporting.report_from_rollup(enriched, make_target("rollups"), windows),
            reporting.store_baseline(enriched, NOON, make_target("baselines")),
            reporting.read_latest_baseline(data.spark, make_target("baselines"), NOON),
            reporting.store_daily_report(
                enriched, windows, make_target("baselines"), make_target("movers")
            ),
        ]

    for database_result, file_result in zip(
        run_reports(in_process_table), run_reports(lambda n: f"{tmp_path}/{n}")
    ):
        assert_same_rows(database_result, file_result)


def test_external_table_discovers_new_partitions_and_keeps_data_on_drop(spark, orders):
    count = maintenance.register_orders(spark, "followed", orders.path).count()
    late_rows = [("late", "c1", 1.0, utc("2020-01-01"), date(2020, 1, 1), "Food")]
    orders.append(
        mark_as_historical(create_df(spark, late_rows, schemas.ENRICHED_ORDER))
    )
    by_name, by_path = (
        reporting.report_top_movers(spark, source, late_rows[0][3])
        for source in ("followed", orders.path)
    )
    assert (
        collect_tuples(by_name) == collect_tuples(by_path) == [("Food", 1.0, 1.0, 0.0)]
    )
    assert (
        maintenance.register_orders(spark, "followed", orders.path).count() == count + 1
    )
    spark.sql("DROP TABLE followed")
    assert orders.read().count() == count + 1


def test_compaction_writes_one_file_per_date_and_recovers_from_crash(
    spark, orders, monkeypatch
):
    orders_with_id = orders.read().filter("order_id is not null")
    expected = collect_tuples(
        orders_with_id.distinct().union(orders.read().filter("order_id is null"))
    )
    orders.append(orders_with_id)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(DatedTable, "_publish", crash)
        maintenance.compact_orders(spark, orders.path)

    maintenance.compact_orders(spark, orders.path)
    assert_same_rows(orders.read(), expected)
    assert len(list_data_files(orders.path)) == len(orders.dates())


def test_compaction_splits_partition_by_target_file_size(spark, orders):
    files_before = list_data_files(orders.path)
    maintenance.compact_orders(spark, orders.path, file_bytes=1000, dates=[NOON.date()])
    new_files = list_data_files(orders.path) - files_before
    assert 1 < len(new_files) < 6
    assert all(str(NOON.date()) in name for name in new_files)


def test_compaction_plans_files_without_scanning_orders(spark, data, tmp_path):
    table = open_order_table(spark, str(tmp_path))
    table.append(
        mark_as_historical(data.table("industry_orders").filter("order_id is not null"))
    )
    stored_count = table.read().count()
    row_counts = measure_row_counts(
        spark, lambda: maintenance.compact_orders(spark, table.path)
    )
    staged_count = table.read().count()
    planning_count = 1 + len(table.dates())
    assert row_counts["read"] == stored_count + staged_count + planning_count


def test_compaction_preserves_null_ids_and_edge_case_dates(spark, tmp_path):
    def replicate_across_dates(rows):
        days = ["0000-12-31", "2024-05-31", "+10000-01-01", None]
        schema = (
            f"{schemas.ORDER_HEADER}, industry string, message_id bigint, date string"
        )
        df = create_df(spark, [(*row, day) for row in rows for day in days], schema)
        return df.withColumn("date", F.col("date").cast("date")).select(table.columns)

    def cast_date_to_string(df):
        return df.withColumn("date", F.col("date").cast("string"))

    table = open_order_table(spark, str(tmp_path))
    null_id_rows = [
        (None, "c1", 1.0, NOON, "Food", message_id) for message_id in (7, 7, 8, None)
    ]
    id_only_row = ("o1", None, None, None, None)
    complete_row = ("o1", "c1", 1.0, NOON, "Food")
    table.replace_dates(table.read(), [date(2024, 1, 1)])
    maintenance.compact_orders(spark, table.path)
    for message_id in (2, 1):
        table.append(
            replicate_across_dates(
                [*null_id_rows, (*id_only_row, None), (*complete_row, message_id)]
            )
        )
    expected = replicate_across_dates(
        [*null_id_rows, *null_id_rows, (*id_only_row, None), (*complete_row, 1)]
    )
    for _ in range(2):
        maintenance.compact_orders(spark, table.path)
        assert_same_rows(
            cast_date_to_string(table.read()), cast_date_to_string(expected)
        )
        assert len(list_data_files(table.path)) == len(table.dates()) == 5


def test_archiving_recovers_from_crash_and_appends_late_rows(
    spark, orders, tmp_path, monkeypatch
):
    archive = maintenance.archive_table(spark, str(tmp_path / "archive"))
    args = spark, orders.path, archive.path, NOON.date()
    is_expired = F.coalesce(F.col("date") < date(2024, 5, 1), F.lit(False))
    expired = collect_tuples(orders.read().filter(is_expired))
    retained = collect_tuples(orders.read().filter(~is_expired))
    retained_files = {
        name for name in list_data_files(orders.path) if name >= "date=2024-05-01"
    }
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="nothing was removed"
    ):
        original_append = DatedTable.append
        patch.setattr(
            DatedTable, "append", lambda table, df: original_append(table, df.limit(20))
        )
        maintenance.archive_orders(*args)
    maintenance.archive_orders(*args)

    files = list_data_files(orders.path), list_data_files(archive.path)
    maintenance.archive_orders(*args)
    assert (
        list_data_files(orders.path),
        list_data_files(archive.path),
    ) == files and retained_files <= files[0]
    orders.append(create_df(spark, expired[:1], orders.schema.toDDL()))
    maintenance.archive_orders(*args)
    assert_same_rows(archive.read().select(orders.columns), expired + expired[:1])
    assert_same_rows(orders.read(), retained)


def test_restatement_can_be_rerun_after_crash(data, orders, tmp_path, monkeypatch):
    profiles = build_customer_profiles(data.table("customer_list"))
    log_path = str(tmp_path / "changes")
    current_industries = dict(collect_tuples(profiles, "customer_id", "industries"))
    expected = Counter()
    for *order, industry in collect_tuples(
        orders.read(), *schemas.HEADER_COLUMNS, "industry"
    ):
        expected[repr([*order, industry])] += industry in (
            current_industries.get(order[1]) or [industry]
        )
    for order in collect_tuples(orders.read(), *schemas.HEADER_COLUMNS):
        expected |= Counter(
            repr([*order, industry])
            for industry in current_industries.get(order[1], [])
        )

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(DatedTable, "_publish", crash)
        maintenance.restate_orders(profiles, orders.path, log_path)
    assert maintenance.restate_orders(profiles, orders.path, log_path).isEmpty()
    stored = collect_tuples(orders.read(), *schemas.HEADER_COLUMNS, "industry")
    assert Counter(repr(list(row)) for row in stored) == expected


def test_export_overwrites_only_previous_export(data, tmp_path):
    history = data.table("order_history")
    (tmp_path / "notes.txt").write_text("mine")
    publishing.export_history(history, str(tmp_path))
    single_order = history.filter("order_id = 'twin0'")
    assert publishing.export_history(single_order, str(tmp_path)).count() == 1
    text = "".join(path.read_text() for path in tmp_path.glob("jsonl/*.json"))
    assert text.endswith('"timestamp":"2024-04-01T00:00:00.000000+00:00"}\n')

    (tmp_path / "jsonl" / "notes.txt").write_text("mine too")
    with pytest.raises(FileExistsError):
        publishing.export_history(history, str(tmp_path))
    assert len(list(tmp_path.glob("**/notes.txt"))) == 2


def test_order_generation_is_deterministic_for_given_seed(data, settings):
    customers = data.table("customer_list")
    products = data.table("products")
    day = NOON.date()
    first_run = collect_tuples(
        generate_orders(customers, products, day, day, 20, seed=1)
    )
    assert (
        collect_tuples(generate_orders(customers, products, day, day, 20, seed=2))
        != first_run
    )

    settings(
        {"spark.sql.shuffle.partitions": "3", "spark.sql.adaptive.enabled": "false"}
    )
    repartitioned = customers.repartition(5), products.repartition(4)
    two_day_orders = generate_orders(*repartitioned, day - DAY, day, 20, seed=1)
    assert (
        collect_tuples(
            two_day_orders.filter(two_day_orders.timestamp >= utc("2024-05-31"))
        )
        == first_run
    )
    assert generate_orders(customers, products.limit(0), day, day).isEmpty()
