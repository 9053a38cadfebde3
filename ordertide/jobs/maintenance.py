"""Maintenance jobs for the enriched order table.

Pause the stream that writes to the table while a date partition is being rewritten.
"""

import json
import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide import schemas
from ordertide.functions.clock import DAY
from ordertide.functions.draws import random_int_below
from ordertide.schemas import ENRICHED_COLUMNS, HEADER_COLUMNS
from ordertide.sources import folders
from ordertide.sources.scratch import materialize
from ordertide.sources.tables import (
    DatedTable,
    Dates,
    SnapshotTable,
    open_existing_order_table,
    open_order_table,
)

DEFAULT_FILE_BYTES = 256 * 2**20

_FILE_ALLOCATION_SCHEMA = "array<struct<day: string, first_file: int, files: int>>"


def register_orders(spark: SparkSession, name: str, folder: str) -> DataFrame:
    """Register an external table over the order folder.

    The reports discover new date partitions automatically; other readers need a call to
    ``refresh_orders``. An existing table keeps its location, and dropping the table does not
    delete its files.
    """
    folders.make_folder(spark, folder)
    location = (
        folders.qualify_path(spark, folder).replace("\\", "\\\\").replace("'", "\\'")
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({schemas.ENRICHED_ORDER}) "
        f"USING parquet PARTITIONED BY (date) LOCATION '{location}'",
        {"name": name},
    )
    return refresh_orders(spark, name)


def refresh_orders(
    spark: SparkSession, name: str, dates: Dates | None = None
) -> DataFrame:
    """Refresh and return a table, picking up new files and any new partitions among ``dates``."""
    args = {"name": name}
    metadata = json.loads(
        spark.sql("DESCRIBE EXTENDED IDENTIFIER(:name) AS JSON", args).first()[0]
    )
    if metadata.get("provider") == "parquet" and metadata.get("partition_columns") == [
        "date"
    ]:
        partitions = spark.sql("SHOW PARTITIONS IDENTIFIER(:name)", args).collect()
        registered_dates = {row[0].removeprefix("date=") for row in partitions}
        if (
            open_order_table(spark, metadata["location"]).dates(dates)
            - registered_dates
        ):
            spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)
    return spark.table(name)


def describe_dates(enriched: DataFrame) -> DataFrame:
    """Return summary statistics for each date partition of the order table."""
    return enriched.groupBy("date").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("order_id").alias("order_count"),
        F.count_distinct("industry").alias("industry_count"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )


def compact_orders(
    spark: SparkSession,
    folder: str,
    file_bytes: int = DEFAULT_FILE_BYTES,
    dates: Dates | None = None,
) -> None:
    """Deduplicate and compact ``dates`` (default: all) into files of about ``file_bytes``.

    Rows with a null order id are not deduplicated, since identical rows may be different orders.
    """
    table = open_existing_order_table(spark, folder)
    table.recover()
    partition_sizes = table.sizes(dates)
    if not partition_sizes:
        return
    orders = table.read(dates)

    # One entry per date, so the plan is small enough to build on the driver and broadcast.
    file_plan, total_files = [], 0
    for day, size in partition_sizes.items():
        num_files = max(1, math.ceil(size / file_bytes))
        file_plan.append({"day": day, "first_file": total_files, "files": num_files})
        total_files += num_files
    entries = F.from_json(F.lit(json.dumps(file_plan)), _FILE_ALLOCATION_SCHEMA)
    allocations = materialize(spark.range(1, numPartitions=1).select(F.inline(entries)))

    def repartition_by_output_file(compacted: DataFrame) -> DataFrame:
        same_day = F.col("date").eqNullSafe(F.col("day").try_cast("date"))
        allocated = compacted.join(F.broadcast(allocations), same_day)
        file_id = F.col("first_file") + random_int_below(
            F.col("files"), 0, "file", *HEADER_COLUMNS
        )
        return allocated.repartitionById(total_files, file_id.cast("int")).select(
            table.columns
        )

    has_id = F.col("order_id").isNotNull()
    min_message_id = F.min("message_id").alias("message_id")
    deduped = orders.filter(has_id).groupBy(*ENRICHED_COLUMNS).agg(min_message_id)
    table.replace_dates(
        deduped.unionByName(orders.filter(~has_id)), layout=repartition_by_output_file
    )


def archive_table(spark: SparkSession, path: str) -> DatedTable:
    """Open the order archive, which also records each row's source file and row index."""
    lineage_ddl = "source_file string, source_row bigint"
    return DatedTable(
        spark, path, f"{schemas.ENRICHED_ORDER}, message_id bigint, {lineage_ddl}"
    )


def archive_orders(
    spark: SparkSession,
    folder: str,
    archive: str,
    today: date,
    retention_days: int = 30,
) -> None:
    """Move orders dated more than ``retention_days`` before ``today`` to the archive.

    Rows are keyed by source file and row index, so identical rows are preserved, late-arriving
    rows are appended to their partition, and an interrupted run is safe to retry. A partition is
    cleared only after all of its rows are in the archive.
    """
    table = open_existing_order_table(spark, folder)
    target = archive_table(spark, archive)
    table.recover()
    expired = table.dates_in(
        table.read().filter(F.col("date") < today - retention_days * DAY)
    )
    if not expired:
        return
    lineage_columns = {
        "source_file": F.col("_metadata.file_name"),
        "source_row": F.col("_metadata.row_index"),
    }
    orders = table.read(expired).withColumns(lineage_columns)
    key_columns = ["date", *lineage_columns]
    target.append_missing(
        orders, key_columns, among=F.col("date").cast("string").isin(list(expired))
    )
    if not orders.join(target.read(expired), key_columns, "left_anti").isEmpty():
        raise OSError(
            f"{archive} lacks rows that were just written to it; nothing was removed"
        )
    table.replace_dates(orders.limit(0), expired)


def restate_orders(profiles: DataFrame, folder: str, change_log: str) -> DataFrame:
    """Restate stored orders with their customers' current industries, and return the changes.

    Orders of customers with no current industry are left unchanged. Changes are logged before
    they are applied, and only the affected date partitions are rewritten.
    """
    spark = profiles.sparkSession
    table = open_existing_order_table(spark, folder)
    table.recover()
    log_table = SnapshotTable(
        spark, change_log, f"{table.schema.toDDL()}, action string"
    )
    with_industries = profiles.filter(F.size("industries") > 0)
    current_industries = materialize(
        with_industries.select("customer_id", "industries")
    )
    log_table.replace(_get_industry_changes(table.read(), current_industries))
    changes = log_table.read()

    should_retain = F.col("industries").isNull() | F.array_contains(
        "industries", F.col("industry")
    )
    affected = table.read(table.dates_in(changes))
    retained = affected.join(current_industries, "customer_id", "left").filter(
        should_retain
    )
    inserts = changes.filter("action = 'insert'")
    table.replace_dates(
        retained.select(table.columns).union(inserts.select(table.columns))
    )
    return changes.select(*HEADER_COLUMNS, "industry", "action")


def _get_industry_changes(
    enriched: DataFrame, current_industries: DataFrame
) -> DataFrame:
    orders = enriched.groupBy(*HEADER_COLUMNS, "date").agg(
        F.collect_set("industry").alias("stored"),
        F.min("message_id").alias("message_id"),
    )
    industries_by_action = F.create_map(
        *(F.lit("insert"), F.array_except("industries", "stored")),
        *(F.lit("delete"), F.array_except("stored", "industries")),
    )
    return (
        orders.join(current_industries, "customer_id")
        .select("*", F.explode(industries_by_action).alias("action", "affected"))
        .withColumn("industry", F.explode("affected"))
    )
