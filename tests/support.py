"""Helpers for building small inputs and comparing results."""

import json
import math
from collections import Counter
from collections.abc import Callable
from contextlib import suppress
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ordertide.functions.clock import utc
from ordertide.sources.database import Database
from ordertide.sources.dataset import TABLE_SCHEMAS


def create_arrow_table(rows, schema: str) -> pa.Table:
    """Build an Arrow table from tuples and a Spark DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, rows, schema: str) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, schema))


def payload(
    order_id="o1",
    customer_id="c1",
    amount=10.0,
    timestamp="2024-05-30T10:00:00",
    **extra_fields,
):
    """Serialize an order message to JSON bytes."""
    if isinstance(timestamp, datetime):
        timestamp = utc(timestamp).replace(tzinfo=None).isoformat()
    order = {"order_id": order_id, "customer_id": customer_id, "amount": amount}
    return json.dumps({**order, "timestamp": timestamp, **extra_fields}).encode()


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. With AQE, it is final only after ``df`` has been collected."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def collect_with_shuffle_bytes(
    spark: SparkSession, job: Callable[[], DataFrame]
) -> tuple[list, int]:
    """Return a job's rows as tuples and the byte size of the shuffle files it leaves on disk."""
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().getLocalDiskDirs()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    shuffle_bytes = 0
    rows = collect_tuples(job())
    for file in list_shuffle_files() - existing_files:
        with suppress(FileNotFoundError):
            shuffle_bytes += file.stat().st_size
    return rows, shuffle_bytes


def measure_row_counts(spark: SparkSession, job: Callable[[], object]) -> Counter:
    """Run a job and return its ``read``, ``shuffled``, ``fetched`` and ``written`` row counts."""
    context = spark.sparkContext._jsc.sc()
    first_stage_id = context.dagScheduler().nextStageId()
    job()
    context.listenerBus().waitUntilEmpty()
    row_counts = Counter()
    for stage_id in range(first_stage_id, context.dagScheduler().nextStageId()):
        stage = context.statusStore().lastStageAttempt(stage_id)
        row_counts["read"] += stage.inputRecords()
        row_counts["shuffled"] += stage.shuffleWriteRecords()
        row_counts["fetched"] += stage.shuffleReadRecords()
        row_counts["written"] += stage.outputRecords()
    return row_counts


def list_data_files(table_dir) -> set[str]:
    """Return the Parquet file paths of a date-partitioned table, relative to its root."""
    return {
        str(path.relative_to(table_dir))
        for path in Path(table_dir).glob("*=*/*.parquet")
    }


class SimulatedCrash(Exception):
    """Raised to simulate a job failure."""


def crash(*_):
    raise SimulatedCrash("made-up failure")


def in_process_table(name: str) -> Database:
    """Return an in-memory Derby target. Derby ships with Spark and needs no server or port."""
    return Database("jdbc:derby:memory:reports;create=true", name)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def collect_records(result) -> list[dict]:
    """Collect a Spark or DuckDB result as dictionaries, with timestamps normalized to UTC."""
    table = (
        result.toArrow() if isinstance(result, DataFrame) else result.to_arrow_table()
    )
    return [
        {name: utc(v) if isinstance(v, datetime) else v for name, v in row.items()}
        for row in table.to_pylist()
    ]


def collect_tuples(result, *columns: str) -> list[tuple]:
    """Collect a result as tuples in a deterministic order."""
    rows = collect_records(result.select(*columns) if columns else result)
    return sorted((tuple(row.values()) for row in rows), key=_sort_key)


def assert_same_rows(actual, expected) -> None:
    """Assert that both results have the same rows in any order, within floating-point tolerance."""
    if not isinstance(actual, list) and not isinstance(expected, list):
        assert list(actual.columns) == list(expected.columns)
    actual_rows, expected_rows = (
        sorted(rows, key=_sort_key) if isinstance(rows, list) else collect_tuples(rows)
        for rows in (actual, expected)
    )
    for row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(
            row, expected_row
        ), f"{row} != {expected_row} ({len(actual_rows)}/{len(expected_rows)} rows)"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def _sort_key(row: tuple):
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    floats = [value for value in row if isinstance(value, float)]
    return exact_values, [
        (math.isnan(value), 0 if math.isnan(value) else value) for value in floats
    ]


def _is_close(first, second) -> bool:
    if isinstance(first, float) and isinstance(second, float):
        both_nan = math.isnan(first) and math.isnan(second)
        return both_nan or math.isclose(first, second, rel_tol=1e-9, abs_tol=1e-7)
    if isinstance(first, dict) and isinstance(second, dict):
        return _is_close(list(first.items()), list(second.items()))
    if isinstance(first, list | tuple) and isinstance(second, list | tuple):
        return len(first) == len(second) and all(map(_is_close, first, second))
    return type(first) is type(second) and first == second
