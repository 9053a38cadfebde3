"""End-to-end tests that set up and run a fresh installation using only the CLI."""

import pytest

from ordertide import cli
from ordertide.functions.clock import MINUTE, now, utc
from ordertide.sources.database import Database
from tests.support import assert_same_rows, payload, collect_tuples

CUSTOMERS_CSV = """customer_id,company_name,specialized_industries
01,"Alpha, Inc.",Food;Cosmetics
02,Beta,Polymer
03,Gamma,Cleaning;Food
04,Delta,
"""
PRODUCTS_CSV = """product_id,product_name,price
P1,Wax,2.5
P2,Salt,0.75
"""


@pytest.fixture
def run(spark, tmp_path):
    (tmp_path / "customers.csv").write_text(CUSTOMERS_CSV)
    (tmp_path / "products.csv").write_text(PRODUCTS_CSV)

    def run_command(command: str):
        args = cli.build_parser().parse_args(
            command.replace("@", f"{tmp_path}/").split()
        )
        return args.run(spark, args)

    run_command(
        "generate --customers @customers.csv --products @products.csv --output @history"
        " --first-date 2024-01-28 --last-date 2024-01-31 --max-per-day 40"
    )
    return run_command


def test_stream_backfill_and_dashboard_reports_match(spark, run, tmp_path):
    as_of_arg = "--as-of 2024-01-31T12:00"
    customers_arg = "--customers @customers.csv"
    run("publish --history @history --channel @feed")
    run(
        f"enrich --channel @feed {customers_arg} --output @streamed --set-aside @quarantine"
        " --checkpoint @checkpoint --interval once --channel-option maxFilesPerTrigger=1"
    )
    report = collect_tuples(run(f"report --orders @streamed {as_of_arg}"))
    assert len(report) == 3

    run(
        f"backfill --files @history {customers_arg} --output @orders --set-aside @aside"
    )
    run("compact --orders @orders")
    assert run(
        f"restate --orders @orders {customers_arg} --set-aside @changes"
    ).isEmpty()
    run("register --orders @orders --table backfilled")
    assert_same_rows(run(f"report --orders backfilled {as_of_arg}"), report)

    run(f"baseline --orders backfilled --baselines @baselines {as_of_arg}")
    run(
        f"dashboard --orders @orders --baselines @baselines --target @daily {as_of_arg}"
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/daily").drop("rank", "report_date"), report
    )

    run("rollup --orders @orders --target @rollup --date 2024-01-30")
    assert spark.read.parquet(f"{tmp_path}/rollup").count() == 4
    combined_report_df = run(
        f"update --history @history --channel @feed {customers_arg} --output @warehouse {as_of_arg}"
    )
    assert_same_rows(combined_report_df, report)


def test_schedule_monitor_and_archive(spark, run, tmp_path):
    def read_table(name: str):
        return spark.read.parquet(f"{tmp_path}/{name}")

    input_args = (
        "--channel @feed --customers @customers.csv --orders @orders --interval once"
    )
    run("publish --history @history --channel @feed")
    run(
        "backfill --files @history --customers @customers.csv --output @orders --set-aside @aside"
    )
    row_count = read_table("orders").count()
    run(
        f"schedule {input_args} --output @board --since {(now() - 10 * MINUTE).isoformat()}"
    )
    assert read_table("board/reports").count() >= 5
    run(f"monitor {input_args} --output @live --as-of 2024-02-01")
    assert read_table("live/days").groupBy().sum("order_count").first()[0] == row_count
    run("archive --orders @orders --output @old --as-of 2024-01-31 --days 1")
    assert (
        0
        < read_table("old").count()
        == row_count - read_table("orders").count()
        < row_count
    )


def test_enrichment_uses_only_currently_effective_delivery(spark, run, tmp_path):
    for day in ("2020-01-01", "2021-01-01", "2999-01-01"):
        run(
            f"deliver --customers @customers.csv --deliveries @deliveries --as-of {day}"
        )
    run("publish --history @history --channel @feed")
    run(
        "enrich-by-delivery --channel @feed --deliveries @deliveries --output @orders"
        " --set-aside @quarantine --checkpoint @checkpoint --interval once"
    )
    delivery_times_df = (
        spark.read.parquet(f"{tmp_path}/orders").select("delivered_at").distinct()
    )
    assert collect_tuples(delivery_times_df) == [(utc("2021-01-01"),)]


def test_publishes_and_loads_history_file_with_invalid_and_duplicate_records(
    spark, run, tmp_path
):
    orders = [
        payload("late", "02", 30, "2024-05-31T10:00"),
        b"ping",
        payload("early", "02", 10),
    ]
    (tmp_path / "orders.json").write_bytes(
        b"\n".join([*orders, payload("late", "02", 99)])
    )
    outcomes_df = run(
        "publish --history @orders.json --channel @feed --rejects @rejects"
    )
    assert collect_tuples(outcomes_df) == [
        ("invalid", 1),
        ("published", 2),
        ("repeated", 1),
    ]
    messages = spark.read.parquet(f"{tmp_path}/feed").orderBy("message_id").collect()
    assert [b"early" in message.payload for message in messages] == [True, False]
    report_df = run(
        "update --history @orders.json --channel @feed --customers @customers.csv"
        " --output @warehouse --as-of 2024-05-31T12:00"
    )
    assert collect_tuples(report_df) == [("Polymer", 20.0, 30.0, 10.0)]


def test_history_round_trips_through_load_and_export(spark, run, tmp_path):
    run("load-orders --files @history --output @nested --set-aside @rejects")
    run("export --orders @nested --output @export")
    original_df, exported_df = (
        spark.read.text(f"{tmp_path}/{name}/jsonl") for name in ("history", "export")
    )
    assert_same_rows(exported_df, original_df)


def test_main_prints_named_query_result(spark, odd_dir, capsys):
    cli.main(["query", "--name", "industry_average_24_hours", "--data", odd_dir])
    assert "Oil&Gas" in capsys.readouterr().out


def test_parses_path_and_jdbc_targets():
    assert cli.target("s3a://bucket/report") == "s3a://bucket/report"
    assert cli.target("jdbc:mariadb://db/sales#top") == Database(
        "jdbc:mariadb://db/sales", "top"
    )
    assert cli.target("jdbc:mariadb://db/sales#top:TEXT").text_type == "TEXT"
