"""Test that streaming results are independent of batch boundaries, read order and crashes."""

import threading
from concurrent.futures import ThreadPoolExecutor
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from ordertide import schemas
from ordertide.functions.clock import DAY, HOUR, MINUTE, utc
from ordertide.jobs.reporting import store_baseline
from ordertide.operators.customers import build_customer_profiles
from ordertide.plans.run import REPORT_WINDOWS, QueryRun
from ordertide.session import tuned
from ordertide.sources.database import open_snapshot_target
from ordertide.sources.deliveries import DeliveryFolder
from ordertide.sources.messages import MessageFolder
from ordertide.sources.scratch import materialize
from ordertide.sources.tables import DatedTable, SnapshotTable, open_order_table
from ordertide.streaming import monitors, totals, upserts
from ordertide.streaming.customers import PendingOrderBuffer
from ordertide.streaming.dashboard import Dashboard
from ordertide.streaming.enrichment import (
    open_quarantine_table,
    requeue,
    start_enrichment,
    start_refreshed_enrichment,
)
from ordertide.streaming.live_report import LIVE_REPORT_SCHEMA, start_live_report
from ordertide.streaming.profiles import CustomerFile
from ordertide.streaming.runner import ZERO_INTERVAL, await_all
from ordertide.streaming.warehouse import Warehouse
from tests.checking import check
from tests.support import (
    SimulatedCrash,
    crash,
    list_data_files,
    create_df,
    payload,
    measure_row_counts,
    collect_tuples,
)

NOON = REPORT_WINDOWS.as_of
RESTART_AT = utc("2024-05-28 12:00")


class CrashInjector:
    """Crashes a job during its first write, then during its second write on restart, and so on.

    Once a run succeeds, its checkpoint commit is deleted so the whole batch is replayed too.
    """

    def __init__(self, monkeypatch):
        self._writes_left: dict[str, int] = {}
        append = DatedTable.append
        publish = DatedTable._publish

        def append_partially_and_crash(table, rows):
            append(table, rows.filter(F.hash(*table.columns) % 2 == 0))
            crash()

        monkeypatch.setattr(
            DatedTable, "append", self._guarded(append, append_partially_and_crash)
        )
        monkeypatch.setattr(DatedTable, "_publish", self._guarded(publish, crash))
        monkeypatch.setattr(
            SnapshotTable, "replace", self._guarded(SnapshotTable.replace, crash)
        )

    def run(self, start_job, folder: str) -> None:
        """Run the job, injecting crashes into writes to the tables under ``folder``."""
        for self._writes_left[folder] in count():
            allowed_writes = self._writes_left[folder]
            try:
                await_all(start_job())
                break
            except StreamingQueryException as error:
                assert "made-up failure" in str(error)
        self._writes_left[folder] = -1
        commit_files = [
            path for path in Path(folder).glob("**/commits/*") if "1" in path.name
        ]
        assert allowed_writes and commit_files
        for commit_file in commit_files:
            commit_file.unlink()
        await_all(start_job())

    def _guarded(self, write, failing_write):
        def wrapper(table, *args):
            for folder in list(self._writes_left):
                if table.path.startswith(folder):
                    self._writes_left[folder] -= 1
                    if self._writes_left[folder] == -1:
                        failing_write(table, *args)
            write(table, *args)

        return wrapper


@pytest.fixture(scope="module")
def sabotaged_checks(request, spark, odd_dir):
    """Check the selected queries concurrently with crash injection; return futures by name."""
    thread_state = threading.local()
    is_early_message = F.hash("message_id") > 0
    is_early_part = F.when(
        F.col("delivered_at") == RESTART_AT, F.hash("company_name") > 0
    )
    is_early_delivery = is_early_part.otherwise(F.col("delivered_at") < RESTART_AT)

    def replay(run, start, deliveries=False):
        def write_inputs(early: bool) -> None:
            if deliveries:
                is_early = is_early_delivery | F.lit(thread_state.filed_in_time)
                customers_df = run.table("customer_deliveries").filter(
                    is_early == early
                )
                delivery_df = customers_df.withColumn(
                    "delivery", F.unix_micros("delivered_at")
                )
                delivery_df.write.parquet(run.deliveries.path, "append", "delivery")
            run.feed.add(run.table("order_messages").filter(is_early_message == early))

        write_inputs(early=True)
        await_all(start(run.feed.stream(spark)))
        write_inputs(early=False)
        injector.run(lambda: start(run.feed.stream(spark)), run.path(""))

    def check_with_crashes(name: str) -> None:
        # A message cannot join to a delivery that is not written yet, unless the query buffers it.
        # For queries that do, one delivery is also split into two parts.
        thread_state.filed_in_time = name.endswith("refresh")
        check(spark, name, odd_dir)

    selected = [
        item
        for item in request.session.items
        if "sabotaged_checks" in item.fixturenames
    ]
    with (
        pytest.MonkeyPatch.context() as patch,
        tuned(spark, {"spark.sql.shuffle.partitions": "2"}),
        ThreadPoolExecutor(5) as pool,
    ):
        injector = CrashInjector(patch)
        patch.setattr(
            QueryRun, "feed", property(lambda run: MessageFolder(run.path("inbox")))
        )
        patch.setattr(QueryRun, "replay", replay)
        names = [item.callspec.params["name"] for item in selected]
        return {name: pool.submit(check_with_crashes, name) for name in names}


@pytest.mark.parametrize(
    "name",
    [
        "scheduled_top_movers",
        "stream_top_movers_change_feed",
        "enrich_order_stream",
        "quarantine_unmatched_orders",
        "enrich_with_customer_refresh",
        "monitor_industries_with_refresh",
        "stream_dedupe_orders",
        "merge_live_orders_into_history",
        "stream_retry_unmatched_orders",
        "stream_current_customers",
        "live_top_movers",
        "repair_late_rollup_days",
        "stream_hourly_industry_totals",
        "stream_sliding_industry_average",
        "stream_product_demand",
        "stream_customer_sessions",
        "stream_large_order_alerts",
        "stream_industry_silences",
        "approx_heavy_customers",
    ],
)
def test_result_survives_out_of_order_input_and_crashes(sabotaged_checks, name):
    sabotaged_checks[name].result()


@pytest.mark.parametrize(
    "name",
    [
        "stream_dedupe_orders",
        "merge_live_orders_into_history",
        "orders_to_top_movers",
        "stream_retry_unmatched_orders",
        "stream_sliding_industry_average",
    ],
)
def test_result_survives_cache_loss(spark, odd_dir, monkeypatch, name):
    """A lost executor's cached rows are recomputed, possibly after a source table has changed."""
    monkeypatch.setattr(type(spark.range(0)), "persist", lambda df: df)
    check(spark, name, odd_dir)


class StreamInputs:
    """A message folder and a customer CSV file that tests populate to drive streaming queries."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self._ids = count(100)
        self.inbox = MessageFolder(self.path("inbox"))
        self.profiles = build_customer_profiles(
            create_df(spark, [("c1", "A", "Food")], schemas.CUSTOMER)
        )

    def path(self, name: str) -> str:
        return str(self.folder / name)

    def send(self, *payloads, ids=None, at=NOON) -> None:
        rows = [
            (message_id, at, content)
            for content, message_id in zip(payloads, ids or self._ids)
        ]
        self.inbox.add(create_df(self.spark, rows, schemas.MESSAGE))

    def list_customers(self, lines: str) -> CustomerFile:
        (self.folder / "c.csv").write_text(
            f"{','.join(schemas.CUSTOMER_COLUMNS)}\n{lines}"
        )
        return CustomerFile(self.spark, self.path("c.csv"))

    def enrich(self, customer_lines: str, **options) -> None:
        self.list_customers(customer_lines)
        paths = map(self.path, ("c.csv", "orders", "quarantine", "checkpoint"))
        await_all(
            start_enrichment(
                self.spark, self.inbox.path, *paths, interval=None, **options
            )
        )

    def merge(self) -> None:
        paths = self.path("orders"), self.path("checkpoint")
        await_all(
            upserts.start_order_merge(self.inbox.stream(self.spark), *paths, None)
        )

    def orders(self) -> list[tuple]:
        return collect_tuples(
            open_order_table(self.spark, self.path("orders")).read(),
            "order_id",
            "industry",
        )

    def quarantine(self) -> list[tuple]:
        quarantine_df = open_quarantine_table(
            self.spark, self.path("quarantine")
        ).read()
        return collect_tuples(quarantine_df, "reason", "payload")


@pytest.fixture
def feed(spark, tmp_path):
    return StreamInputs(spark, tmp_path)


def materialize_history(spark, orders):
    dated_orders = [(*order, order[3] and order[3].date()) for order in orders]
    return materialize(
        create_df(spark, dated_orders, f"{schemas.ORDER_HEADER}, date date")
    )


def test_enrichment_respects_starting_position_and_reloads_customer_file(feed):
    feed.send(payload("too early"), at=NOON - MINUTE)
    feed.send(payload("o1"), b"ping")
    feed.enrich("c1,A,Food", starting_position=NOON)
    feed.send(payload("o2"))
    feed.enrich("c1,A,Paper")
    assert feed.orders() == [("o1", "Food"), ("o2", "Paper")]
    assert feed.quarantine() == [("malformed", b"ping")]


def test_running_streams_reload_customer_file_only_when_changed(spark, feed):
    def create_lookup() -> CustomerFile:
        return CustomerFile(spark, feed.path("c.csv"))

    def send_and_wait(order_id: str) -> list[Path]:
        feed.send(payload(order_id, "c2", timestamp=NOON))
        for query in queries:
            query.processAllAvailable()
        return list(feed.folder.glob("monitor/checkpoint/customers/*"))

    feed.list_customers("c1,A,Food")
    stream = feed.inbox.stream(spark)
    thresholds_df = create_df(
        spark, [("Paper", 1.0)], "industry string, threshold double"
    )
    monitor = monitors.IndustryMonitor(spark, feed.path("monitor"))
    warehouse = Warehouse(spark, feed.path("warehouse"))
    hourly_paths = [feed.path(name) for name in ("hours", "untimely", "checkpoint")]
    queries = [
        monitor.start(stream, create_lookup(), thresholds_df, ZERO_INTERVAL),
        totals.start_hourly_totals(
            stream, create_lookup(), *hourly_paths, interval=ZERO_INTERVAL
        ),
        *warehouse.start_stream(stream, create_lookup(), ZERO_INTERVAL),
    ]
    try:
        assert send_and_wait("o1") == (snapshot_paths := send_and_wait("o2"))
        feed.list_customers("c1,A,Food\nc2,B,Paper")
        assert send_and_wait("o3") != snapshot_paths
    finally:
        for query in queries:
            query.stop()
    tables = [monitor.hours, monitor.days, monitor.alerts, warehouse.orders]
    tables.append(totals.open_hourly_table(spark, hourly_paths[0]))
    assert [collect_tuples(table.read(), "industry") for table in tables] == [
        [("Paper",)]
    ] * len(tables)
    assert (
        collect_tuples(monitor.windows.read(), "industry", "order_count")
        == [("Paper", 1)] * 24
    )


def test_replay_uses_customer_file_from_first_attempt(spark, feed, monkeypatch):
    feed.send(payload("o1"))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr("ordertide.streaming.enrichment.send_to_quarantine", crash)
        feed.enrich('c1,A,Food\nc2,"B,Food')
    feed.enrich("c1,A,Paper")
    assert feed.orders() == [("o1", "Food")]
    rejected_table = SnapshotTable(
        spark, feed.path("quarantine/_customer_lines"), schemas.REJECTED_LINE
    )
    assert collect_tuples(rejected_table.read(), "line_text", "reason") == [
        ('c2,"B,Food', "bad_quoting")
    ]


def test_replay_ignores_late_arriving_delivery(spark, feed, monkeypatch):
    def enrich(industry: str, delivered_at) -> None:
        deliveries = DeliveryFolder(feed.path("deliveries"))
        deliveries.add(
            create_df(
                spark, [("c1", "A", industry, delivered_at)], schemas.DELIVERED_CUSTOMER
            )
        )
        paths = map(feed.path, ("orders", "quarantine", "checkpoint"))
        await_all(
            start_refreshed_enrichment(
                feed.inbox.stream(spark), deliveries, *paths, None
            )
        )

    feed.send(payload("o1"))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr("ordertide.streaming.enrichment.send_to_quarantine", crash)
        enrich("Food", NOON - DAY)
    enrich("Paper", NOON - HOUR)
    assert feed.orders() == [("o1", "Food")]


@pytest.mark.parametrize("files_per_batch", ["1", "3"])
def test_pending_orders_match_complete_deliveries_when_files_interleave(
    spark, feed, files_per_batch
):
    deliveries = DeliveryFolder(
        feed.path("deliveries"), {"maxFilesPerTrigger": files_per_batch}
    )
    before, after = NOON - HOUR, NOON + HOUR
    for customer_id, delivered_at in [
        ("c9", before),
        ("c2", after),
        ("c3", NOON + 3 * DAY),
        ("c1", before),
    ]:
        customers_df = create_df(
            spark,
            [(customer_id, "A", "Food", delivered_at)],
            schemas.DELIVERED_CUSTOMER,
        )
        delivery_df = customers_df.withColumn("delivery", F.unix_micros("delivered_at"))
        delivery_df.write.parquet(deliveries.path, "append", "delivery")
    feed.send(payload("known"), payload("soon", "c2"), payload("too late", "c3"))
    buffer = PendingOrderBuffer(spark, feed.path("room"))
    await_all(buffer.start(feed.inbox.stream(spark), deliveries, None))
    match_results = collect_tuples(
        buffer.read(), "order_id", "matched_at", "industries"
    )
    assert match_results == [("soon", after, ["Food"]), ("too late", None, [])]


def test_live_report_expires_old_orders_without_new_messages(spark, feed):
    def run_report_at(as_of) -> list[tuple]:
        paths = feed.path("baselines"), feed.path("report"), feed.path("checkpoint")
        await_all(
            start_live_report(
                feed.inbox.stream(spark),
                feed.profiles,
                *paths,
                lambda: as_of,
                interval=None,
            )
        )
        return collect_tuples(
            open_snapshot_target(spark, paths[1], LIVE_REPORT_SCHEMA).read()
        )

    history_df = create_df(
        spark, [("h", "c1", 4.0, NOON, NOON.date(), "Food")], schemas.ENRICHED_ORDER
    )
    store_baseline(history_df, NOON, feed.path("baselines"))
    feed.send(payload(timestamp=NOON))
    assert run_report_at(NOON) == [("Food", 4.0, 10.0, 6.0, NOON)]
    assert run_report_at(NOON + 9 * DAY) == []


def test_dashboard_catches_up_on_missed_refreshes_and_requires_baseline(spark, feed):
    def run_until(now) -> None:
        await_all(
            dashboard.start(feed.inbox.stream(spark), feed.profiles, lambda: now, None)
        )

    dashboard = Dashboard(spark, feed.path("board"), NOON, HOUR, recent=2 * HOUR)
    placed_at = NOON - 3 * DAY
    dashboard.seed(
        create_df(
            spark,
            [("h", "c1", 4.0, placed_at, placed_at.date(), "Food")],
            schemas.ENRICHED_ORDER,
        )
    )
    feed.send(payload(timestamp=NOON), at=NOON + MINUTE)
    run_until(NOON + HOUR)
    run_until(NOON + 3 * HOUR + MINUTE)
    differences = [
        (NOON + hours * HOUR, diff) for hours, diff in enumerate([None, 6.0, 6.0, None])
    ]
    assert (
        collect_tuples(dashboard.reports.read(), "as_of", "difference") == differences
    )
    notices = collect_tuples(dashboard.notices.read(), "refreshed_at", "movement")
    assert notices == [(NOON + HOUR, "entered"), (NOON + 3 * HOUR, "left")]

    dashboard.baselines.path = feed.path("mistyped")
    with pytest.raises(StreamingQueryException, match="no baseline"):
        run_until(NOON + 4 * HOUR)
    assert (
        collect_tuples(dashboard.reports.read(), "as_of", "difference") == differences
    )


def test_merge_reads_only_affected_partitions_and_supports_arrival_order(
    spark, feed, monkeypatch
):
    timestamps = [NOON - age * DAY for age in range(20)]
    history_rows = [
        (f"o{age}", "c1", 1.0, ts, ts.date()) for age, ts in enumerate(timestamps)
    ]
    upserts.seed_order_merge(
        create_df(spark, history_rows, f"{schemas.ORDER_HEADER}, date date"),
        feed.path("orders"),
    )
    # Simulate a topic whose second partition has lower offsets.
    feed.send(payload("o7", amount=2.0, timestamp=NOON), ids=[900], at=NOON)
    feed.send(
        payload("o7", amount=3.0, timestamp=NOON),
        payload("new"),
        ids=[5, 6],
        at=NOON + HOUR,
    )

    requested_dates = []
    original_read = DatedTable.read
    monkeypatch.setattr(
        DatedTable,
        "read",
        lambda table, dates: requested_dates.extend(dates)
        or original_read(table, dates),
    )
    paths = feed.path("orders"), feed.path("checkpoint")
    await_all(
        upserts.start_order_merge(
            feed.inbox.stream(spark), *paths, None, by_arrival=True
        )
    )
    assert set(requested_dates) == {str(timestamps[7].date()), str(NOON.date())}
    stored_df = original_read(upserts.unique_order_table(spark, paths[0]))
    assert stored_df.count() == 21
    assert collect_tuples(stored_df.filter("order_id = 'o7'"), "amount", "date") == [
        (3.0, NOON.date())
    ]


def test_merge_writes_new_orders_once_when_partition_is_rewritten(spark, feed):
    history_rows = [(order_id, "c1", 1.0, NOON) for order_id in ("kept", "corrected")]
    upserts.seed_order_merge(
        materialize_history(spark, history_rows), feed.path("orders")
    )
    incoming_ids = ["corrected", *(f"new{i}" for i in range(500))]
    feed.send(*(payload(order_id, timestamp=NOON) for order_id in incoming_ids))
    row_counts = measure_row_counts(spark, feed.merge)
    assert len(incoming_ids) <= row_counts["written"] < 1.1 * len(incoming_ids)
    assert row_counts["read"] < 1.5 * len(incoming_ids)
    assert row_counts["fetched"] <= row_counts["shuffled"]
    stored_df = upserts.unique_order_table(spark, feed.path("orders")).read()
    expected = sorted([("kept", 1.0), *((order_id, 10.0) for order_id in incoming_ids)])
    assert collect_tuples(stored_df, "order_id", "amount") == expected


@pytest.mark.parametrize("dies_before_appending", [False, True])
def test_merge_handles_null_duplicate_and_new_orders(
    spark, feed, monkeypatch, dies_before_appending
):
    history_rows = [
        ("blank", None, None, None),
        ("undated", "c1", 1.0, None),
        ("moved", "c1", 1.0, NOON),
    ]
    upserts.seed_order_merge(
        materialize_history(spark, 2 * history_rows), feed.path("orders")
    )
    today_payloads = [
        payload(order_id, timestamp=NOON)
        for order_id in ("undated", "new", "twice", "twice")
    ]
    # The last three are synthetic invalid messages.
    feed.send(
        *today_payloads,
        payload("moved", timestamp=NOON - DAY),
        payload(None),
        b"",
        None,
    )
    if dies_before_appending:
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(DatedTable, "append", crash)
            feed.merge()
    feed.merge()
    stored_df = upserts.unique_order_table(spark, feed.path("orders")).read()
    assert collect_tuples(stored_df, "order_id", "date", "message_id") == [
        ("blank", None, None),
        ("moved", (NOON - DAY).date(), 104),
        ("new", NOON.date(), 101),
        ("twice", NOON.date(), 103),
        ("undated", NOON.date(), 100),
    ]


def test_orders_and_quarantine_stay_disjoint_when_customers_change_before_replay(
    feed, monkeypatch
):
    feed.send(payload("o1"), payload("o2", "nobody"))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr("ordertide.streaming.enrichment.send_to_quarantine", crash)
        feed.enrich("c1,A,Food")
    feed.enrich("other,B,Food")
    assert feed.orders() == [("o1", "Food")]
    assert feed.quarantine() == [("unknown_customer", payload("o2", "nobody"))]


def test_requeue_moves_order_exactly_once_even_if_interrupted(feed, monkeypatch):
    feed.send(payload("o1"), b"ping")
    feed.enrich("c1,A,")
    args = feed.profiles, feed.path("orders"), feed.path("quarantine")
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(DatedTable, "swap", crash)
        requeue(*args)
    assert [requeue(*args).count() for _ in range(2)] == [1, 0]
    assert feed.orders() == [("o1", "Food")]
    assert feed.quarantine() == [("malformed", b"ping")]


def test_warehouse_keeps_highest_priority_version_of_each_order(
    spark, feed, monkeypatch
):
    def update():
        return warehouse.update(
            history_df, feed.inbox.stream(spark), feed.profiles, REPORT_WINDOWS
        )

    warehouse = Warehouse(spark, feed.path("warehouse"))
    history_rows = [
        ("h1", "c1", 100.0, NOON - 9 * DAY),
        ("h2", "nobody", 1.0, NOON),
        ("h3", "c1", None, NOON),
    ]
    history_df = create_df(
        spark,
        [(*r, r[3].date()) for r in history_rows],
        f"{schemas.ORDER_HEADER}, date date",
    )
    feed.send(
        *(payload(order_id) for order_id in ("h1", "h2", "h3", "m1")),
        payload("m2", "nobody"),
        b"",
    )
    update()
    feed.send(payload("m1", "nobody"), payload("m2", "c1", 40.0, NOON), ids=[1, 2])
    CrashInjector(monkeypatch).run(
        lambda: warehouse.start_stream(feed.inbox.stream(spark), feed.profiles, None),
        feed.path(""),
    )

    files_before = list_data_files(warehouse.orders.path)
    assert collect_tuples(update()) == [("Food", 50.0, 40.0, 10.0)]
    assert list_data_files(warehouse.orders.path) == files_before
    assert collect_tuples(warehouse.orders.read(), "order_id") == [
        ("h1",),
        ("h3",),
        ("m2",),
    ]
    assert collect_tuples(warehouse.unmatched.read(), "order_id") == [("h2",), ("m1",)]
    assert collect_tuples(warehouse.invalid_history.read(), "order_id") == [("h3",)]
    assert collect_tuples(warehouse.quarantine.read(), "reason", "payload") == [
        ("malformed", b"")
    ]


def test_backfill_and_rerun_each_scan_history_once(spark, feed):
    orders = [(f"o{i}", "c1", 1.0 if i % 10 else None, NOON) for i in range(1000)]
    history_df = materialize_history(spark, orders)
    warehouse = Warehouse(spark, feed.path("warehouse"))
    first_counts, rerun_counts = (
        measure_row_counts(spark, lambda: warehouse.backfill(history_df, feed.profiles))
        for _ in range(2)
    )
    assert len(orders) <= first_counts["read"] < 1.1 * len(orders)
    assert (rerun_counts["read"], rerun_counts["written"]) == (len(orders), 0)
    assert (
        warehouse.orders.read().count(),
        warehouse.invalid_history.read().count(),
    ) == (900, 100)


def test_backfill_separates_valid_and_invalid_versions_of_an_order(spark, feed):
    valid = [("o1", "c1", 1.0, NOON), ("o2", "nobody", 2.0, NOON)]
    invalid = [
        ("o1", "c1", None, NOON),
        ("o2", None, 2.0, None),
        (None, "c1", 3.0, NOON),
    ]
    warehouse = Warehouse(spark, feed.path("warehouse"))
    for new_orders in ([], [("o3", "c1", 4.0, NOON)]):
        warehouse.backfill(
            materialize_history(spark, 2 * (invalid + valid) + new_orders),
            feed.profiles,
        )
        assert (
            collect_tuples(warehouse.orders.read(), *schemas.HEADER_COLUMNS)
            == valid[:1] + new_orders
        )
        assert (
            collect_tuples(warehouse.unmatched.read(), *schemas.HEADER_COLUMNS)
            == valid[1:]
        )
        assert (
            collect_tuples(warehouse.invalid_history.read(), *schemas.HEADER_COLUMNS)
            == invalid
        )


@pytest.mark.parametrize(
    "orders", [[], [(None, None, None, None)], [("o1", "c1", 1.0, NOON)]]
)
def test_backfill_rerun_is_noop_when_history_lacks_valid_or_invalid_orders(
    spark, feed, orders
):
    history_df = materialize_history(spark, orders)
    warehouse = Warehouse(spark, feed.path("warehouse"))
    warehouse.backfill(history_df, feed.profiles)
    assert (
        warehouse.orders.read().count() + warehouse.invalid_history.read().count()
        == len(orders)
    )
    assert not measure_row_counts(
        spark, lambda: warehouse.backfill(history_df, feed.profiles)
    )["written"]
    assert len(list(Path(warehouse.invalid_history.path).iterdir())) == 1


def test_duplicate_order_does_not_change_stored_industries(spark, feed):
    warehouse = Warehouse(spark, feed.path("warehouse"))
    for industry in ("Food", "Paper"):
        feed.send(payload("o1"))
        customers = feed.list_customers(f"c1,A,{industry}")
        await_all(warehouse.start_stream(feed.inbox.stream(spark), customers, None))
    assert collect_tuples(warehouse.orders.read(), "order_id", "industry") == [
        ("o1", "Food")
    ]


def test_rollup_repair_rewrites_only_affected_partitions(spark, feed, odd_dir):
    output_path = feed.path("rollup")
    totals.seed_rollup_repair(
        QueryRun(spark, odd_dir).table("industry_orders"), output_path
    )
    files_before = list_data_files(output_path)
    feed.send(payload(timestamp="2024-05-01T10:00:00"))
    stream = feed.inbox.stream(spark)
    await_all(
        totals.start_rollup_repair(
            stream, feed.profiles, output_path, feed.path("state"), None
        )
    )
    assert {
        name.split("/")[0] for name in files_before ^ list_data_files(output_path)
    } == {"date=2024-05-01"}


def test_future_dated_order_is_quarantined_without_advancing_watermark(spark, feed):
    paths = [feed.path(name) for name in ("hours", "untimely", "checkpoint")]
    for orders in ([("ahead", NOON + DAY)], [("late", NOON - DAY), ("fine", NOON)]):
        feed.send(
            *(payload(order_id, timestamp=placed_at) for order_id, placed_at in orders)
        )
        stream = feed.inbox.stream(spark)
        await_all(
            totals.start_hourly_totals(stream, feed.profiles, *paths, interval=None)
        )
    hourly_df = totals.open_hourly_table(spark, paths[0]).read()
    assert collect_tuples(hourly_df, "hour_start", "order_count") == [(NOON, 1)]
    rejected_orders = collect_tuples(spark.read.parquet(paths[1]), "order_id", "reason")
    assert rejected_orders == [("ahead", "ahead"), ("late", "late")]
