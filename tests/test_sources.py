"""Tests for table crash recovery, database targets, file sources and message channels."""

import shutil
from datetime import date
from itertools import product
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from ordertide import schemas
from ordertide.functions.clock import utc
from ordertide.sources import files
from ordertide.sources.database import open_dated_target, open_snapshot_target
from ordertide.sources.deliveries import get_effective_delivery_times
from ordertide.sources.folders import ManagedFolder
from ordertide.sources.messages import MessageFolder, Topic, open_channel
from ordertide.sources.scratch import get_checkpoint_dir
from ordertide.sources.tables import DatedTable, SnapshotTable
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    crash,
    list_data_files,
    create_df,
    in_process_table,
    collect_tuples,
)

SCHEMA = "name string, amount int, date date"
MONDAY, TUESDAY, WEDNESDAY = (date(2024, 5, day) for day in (27, 28, 29))
ROWS = [("a", 1, MONDAY), ("b", None, MONDAY), ("c", 3, TUESDAY), ("d", 4, None)]


@pytest.fixture
def table(spark, tmp_path):
    dated_table = DatedTable(spark, str(tmp_path), SCHEMA)
    dated_table.append(create_df(spark, ROWS, SCHEMA))
    return dated_table


def test_append_missing_inserts_only_new_rows(spark, table):
    expected = [*ROWS, ("e", 5, MONDAY)]
    table.append_missing(create_df(spark, expected, SCHEMA), ["name"])
    assert_same_rows(table.read(), expected)


def test_append_ignores_temporary_files_from_killed_job(spark, table, tmp_path):
    stale_task_dir = tmp_path / "_temporary" / "0" / "task_202405270000_0000_m_000000"
    shutil.copytree(tmp_path / f"date={MONDAY}", stale_task_dir / f"date={WEDNESDAY}")
    table.append(create_df(spark, [("e", 5, MONDAY)], SCHEMA))
    assert table.read().count() == len(ROWS) + 1


def test_swap_rewrites_only_partitions_with_removed_rows(spark, table):
    files_before = list_data_files(table.path)
    new_rows = [("b", None, MONDAY), ("c", 30, WEDNESDAY), ("d", 4, MONDAY)]
    with table.matching(
        create_df(spark, new_rows, SCHEMA).select("name")
    ) as existing_df:
        table.swap(existing_df, create_df(spark, new_rows, SCHEMA))
    assert_same_rows(table.read(), [ROWS[0], *new_rows])
    assert files_before & list_data_files(table.path) == {
        name for name in files_before if str(MONDAY) in name
    }


def test_next_write_completes_interrupted_partition_replacement(
    spark, table, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(DatedTable, "_publish", crash)
        table.replace_dates(
            table.read([MONDAY]).withColumn("amount", F.lit(9)), [TUESDAY]
        )
    # Simulate the worst-case crash: the old partition is deleted but the new one is not published.
    shutil.rmtree(tmp_path / f"date={MONDAY}")

    for name in "ef":
        DatedTable(spark, table.path, SCHEMA).append(
            create_df(spark, [(name, 9, MONDAY)], SCHEMA)
        )
    assert_same_rows(table.read(), [*((name, 9, MONDAY) for name in "abef"), ROWS[3]])


def test_staging_failure_leaves_table_unchanged(table):
    with pytest.raises(Exception, match="made-up failure"):
        table.replace_dates(
            table.read().filter(F.raise_error("made-up failure").isNull())
        )
    table.recover()
    assert_same_rows(table.read(), ROWS)


def test_upsert_handles_boundary_dates(spark, tmp_path):
    days = ["0000-12-31", "0001-01-01", "9999-12-31", "+10000-01-01"]
    dated_table = DatedTable(spark, str(tmp_path), SCHEMA)
    for amount in (1, 2):
        df = create_df(
            spark, [(day, amount) for day in days], "name string, amount int"
        )
        dated_table.upsert(df.withColumn("date", F.col("name").cast("date")), ["name"])
    result_df = dated_table.read().select("amount", F.col("date").cast("string"))
    assert_same_rows(result_df, [(2, day) for day in days])


def test_snapshot_is_not_visible_until_committed(spark, tmp_path, monkeypatch):
    snapshots = SnapshotTable(spark, str(tmp_path), SCHEMA)
    assert snapshots.read().isEmpty()
    snapshots.replace(create_df(spark, ROWS, SCHEMA))
    monkeypatch.setattr(ManagedFolder, "seal", crash)
    with pytest.raises(SimulatedCrash):
        snapshots.replace(create_df(spark, ROWS[:1], SCHEMA))
    assert_same_rows(snapshots.read(), ROWS)


def test_snapshot_table_expires_only_versions_from_current_run(spark, tmp_path):
    SnapshotTable(spark, str(tmp_path), "id bigint").replace(spark.range(0, 1))
    snapshots = SnapshotTable(spark, str(tmp_path), "id bigint")
    for version in range(1, 6):
        snapshots.replace(spark.range(version, version + 1))
    assert sorted(int(path.name.split("-")[1]) for path in tmp_path.iterdir()) == [
        0,
        3,
        4,
        5,
    ]
    assert (
        collect_tuples(snapshots.read()),
        collect_tuples(snapshots.read(before=5)),
    ) == ([(5,)], [(4,)])


def test_database_target_replaces_dates(spark):
    target = open_dated_target(spark, in_process_table("daily"), SCHEMA)
    target.replace_dates(create_df(spark, [*ROWS[:3], ("e", 5, WEDNESDAY)], SCHEMA))
    target.replace_dates(create_df(spark, [("z", 9, MONDAY)], SCHEMA), [WEDNESDAY])
    assert_same_rows(target.read(), [("z", 9, MONDAY), ROWS[2]])
    assert_same_rows(target.read([TUESDAY]), [ROWS[2]])


def test_database_snapshot_is_replaced_atomically(spark):
    target = open_snapshot_target(spark, in_process_table("live"), SCHEMA)
    target.replace(create_df(spark, ROWS, SCHEMA))
    target.replace(create_df(spark, ROWS[:2], SCHEMA))
    with pytest.raises(Exception, match="truncation"):
        target.replace(create_df(spark, [("too long" * 500, 1, MONDAY)], SCHEMA))
    assert_same_rows(target.read(), ROWS[:2])


def test_csv_columns_are_resolved_by_name_and_ids_stay_strings(spark, tmp_path):
    path = tmp_path / "customers.csv"
    path.write_text(
        "city,specialized_industries,customer_id,company_name\r\nUlm,Food,007,\r\n"
    )
    assert collect_tuples(files.read_customers(spark, str(path))) == [
        ("007", None, "Food")
    ]
    assert files.read_csv(spark, str(path), infer_types=True).first().customer_id == 7


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    tokens = ["", "a", " ", ",", '"', "\\", "#", "\n", "\r", "\t", "é", "\ufeff"]
    texts = [None, *("".join(combination) for combination in product(tokens, repeat=3))]
    rows = [(text, "name", text) for text in texts]
    files.write_csv(
        create_df(spark, rows, schemas.CUSTOMER), str(tmp_path / "customers")
    )
    multiline_csv = files.CsvFiles(str(tmp_path / "customers"), multi_line=True)
    assert_same_rows(files.read_customers(spark, multiline_csv), rows)

    single_line_rows = [row for row in rows if not {"\n", "\r"} & set(row[0] or "")]
    files.write_csv(
        create_df(spark, single_line_rows, schemas.CUSTOMER), str(tmp_path / "lines")
    )
    assert_same_rows(
        files.read_customers(spark, str(tmp_path / "lines")), single_line_rows
    )


@pytest.mark.parametrize(
    "read, columns",
    [
        (files.read_customers, schemas.CUSTOMER_COLUMNS),
        (files.read_products, schemas.PRODUCT_COLUMNS),
    ],
)
def test_unclosed_quote_rejects_only_one_line_in_multi_partition_read(
    spark, tmp_path, settings, read, columns
):
    lines = [f"{number},Name,1" for number in range(1000)]
    path = tmp_path / "list.csv"
    lines[3] = '3,"Name,1'
    path.write_text("\n".join([",".join(columns), *lines]))
    settings({"spark.sql.files.maxPartitionBytes": "2000"})
    assert read(spark, str(path)).count() == 999
    assert read(spark, str(path)).select(F.spark_partition_id()).distinct().count() > 3
    rejected_df = files.CsvFiles(str(path)).rejected_lines(spark)
    assert collect_tuples(rejected_df, "line_text", "reason") == [
        (lines[3], "bad_quoting")
    ]


def test_rejects_csv_files_with_mismatched_column_order(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x,y\n1,2")
    (tmp_path / "b.csv").write_text("y,x\n2,1")
    with pytest.raises(Exception, match="another order"):
        files.read_csv(spark, str(tmp_path)).collect()


def test_line_order_is_preserved_across_files_and_splits(spark, tmp_path, settings):
    (tmp_path / "a.txt").write_text("".join(f"{number}\n" for number in range(50)))
    (tmp_path / "b.txt").write_text("".join(f"{number}\n" for number in range(50, 400)))
    settings({"spark.sql.files.maxPartitionBytes": "100"})
    lines_df = files.read_lines(spark, str(tmp_path)).orderBy("line_id")
    assert [int(row.line_text) for row in lines_df.collect()] == list(range(400))


def test_parses_channel_addresses_and_starting_positions():
    topic = open_channel(
        "kafka://one:9092,two:9092/orders", {"maxOffsetsPerTrigger": "5"}
    )
    assert topic.subscription("latest") == {
        "maxOffsetsPerTrigger": "5",
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "subscribe": "orders",
        "startingOffsets": "latest",
    }
    assert topic.subscription("1970-01-01 00:00:02")["startingTimestamp"] == "2000"
    assert open_channel("/data/inbox") == MessageFolder("/data/inbox")
    with pytest.raises(ValueError):
        open_channel("kafka://one:9092")


def test_kafka_records_convert_to_messages_with_unique_ids(spark):
    arrival_time = utc("2024-05-27")
    kafka_rows = [
        (partition, offset, arrival_time, b"{}")
        for partition in (0, 1)
        for offset in (0, 1)
    ]
    schema = "partition int, offset bigint, timestamp timestamp, value binary"
    messages_df = Topic.as_messages(create_df(spark, kafka_rows, schema))
    assert messages_df.dtypes == create_df(spark, [], schemas.MESSAGE).dtypes
    assert messages_df.select("message_id").distinct().count() == 4


def test_republishing_assigns_new_message_ids(spark, tmp_path):
    folder = MessageFolder(str(tmp_path))
    for _ in range(2):
        folder.publish(create_df(spark, [(b"a",), (b"b",)], "payload binary"))
    assert folder.read(spark).select("message_id").distinct().count() == 4


def test_get_effective_delivery_times():
    assert get_effective_delivery_times([10, 20, 30, 40], 20, 39) == [20, 30]
    assert get_effective_delivery_times([10, 20], 0, 9) == []
    assert get_effective_delivery_times([10, 20], 25, 99) == [20]


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
