"""A dashboard refreshed on a schedule: daily baselines, reports and rank change notifications."""

from collections.abc import Callable
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordertide import schemas
from ordertide.functions.clock import (
    DAY,
    EPOCH,
    HOUR,
    date_range,
    ceil_time_bucket_index,
    now,
    time_bucket_start,
    utc,
    utc_date,
)
from ordertide.operators import refreshes
from ordertide.operators.decoding import decode_valid_orders
from ordertide.operators.enrichment import explode_industries
from ordertide.operators.movers import order_by_difference, filter_reportable
from ordertide.operators.ranking import get_top_n_per_group
from ordertide.sources import folders
from ordertide.sources.scratch import cached
from ordertide.sources.tables import DatedTable, mark_as_historical, open_order_table
from ordertide.streaming.profiles import CustomerLookup, as_customer_lookup
from ordertide.streaming.runner import (
    DEFAULT_INTERVAL,
    MicroBatch,
    TriggerInterval,
    for_each_batch,
    force_empty_batches,
)

_SPANS_SCHEMA = (
    "batch bigint, industry string, first bigint, last bigint, order_count bigint, "
    "amount_total double, date date"
)
_NOTIFICATION_SCHEMA = (
    "refreshed_at timestamp, industry string, movement string, previous_rank int, rank int, "
    "difference double"
)


class Dashboard:
    """Maintains the dashboard tables in one folder, reporting at each multiple of ``refresh_interval``.

    * ``orders``: the enriched orders.
    * ``baselines``: each industry's mean over the ``history`` window ending at each midnight.
    * ``reports``: the top movers in the ``recent`` window against that day's baseline, or a
      placeholder row with only ``as_of`` if there are none.
    * ``notices``: industries that ``entered``, ``left``, ``rose`` or ``fell`` between stored reports.

    Metrics are point-in-time correct: each includes only orders received by its own timestamp.
    Catching up after downtime therefore gives the same results as running continuously, and an
    out-of-order message corrects the reports and notifications from its arrival time onward.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        since: datetime,
        refresh_interval: timedelta = DEFAULT_INTERVAL,
        history: timedelta = 30 * DAY,
        recent: timedelta = 24 * HOUR,
        count: int = 3,
    ):
        def open_summary_table(name: str, schema: str) -> DatedTable:
            return DatedTable(spark, f"{folder}/{name}", schema, summary=True)

        self._spark = spark
        self._folder = folder
        self._every = refresh_interval
        self._count = count
        self._first_tick = -((EPOCH - utc(since)) // refresh_interval)
        self.orders = open_order_table(spark, f"{folder}/orders")
        self.baselines = open_summary_table(
            "baselines", "industry string, history_avg double, date date"
        )
        self.reports = open_summary_table(
            "reports", f"as_of timestamp, rank int, {schemas.MOVER}, date date"
        )
        self.notices = open_summary_table(
            "notices", f"{_NOTIFICATION_SCHEMA}, date date"
        )
        self._history = _SpanStore(
            open_summary_table("totals/history", _SPANS_SCHEMA), DAY, history
        )
        self._recent = _SpanStore(
            open_summary_table("totals/recent", _SPANS_SCHEMA), refresh_interval, recent
        )

    def seed(self, enriched_df: DataFrame) -> None:
        """Backfill historical orders before starting the stream. Subsequent calls are no-ops."""
        marker_path = f"{self._folder}/_SEEDED"
        if folders.exists(self._spark, marker_path):
            return
        historical_df = mark_as_historical(filter_reportable(enriched_df)).withColumn(
            "received_at", F.lit(None).cast("timestamp")
        )
        self.orders.replace_dates(historical_df)
        for store in (self._history, self._recent):
            store.table.replace_dates(
                store.of(historical_df, self._first_day).withColumn(
                    "batch", F.lit(-1).cast("bigint")
                )
            )
        folders.write_text_file(self._spark, marker_path)

    def start(
        self,
        messages: DataFrame,
        customers: CustomerLookup | DataFrame,
        clock: Callable[[], datetime] = now,
        interval: TriggerInterval = DEFAULT_INTERVAL,
    ) -> StreamingQuery:
        """Ingest orders and write each refresh due according to ``clock``, even with no new orders."""
        customers = as_customer_lookup(customers)

        def process_batch(batch: MicroBatch) -> None:
            first_tick, last_tick, reuse_first_baseline = batch.settled(
                "refreshes", lambda: self._due(batch, clock())
            )
            matched_df = customers.match(batch, decode_valid_orders(batch.rows))
            with cached(
                explode_industries(matched_df).select(
                    *self.orders.columns, "received_at"
                )
            ) as enriched_df:
                batch.append_once(self.orders, enriched_df, ["message_id", "industry"])
                for store in (self._history, self._recent):
                    batch_totals = store.of(enriched_df, self._first_day)
                    batch.append_totals(
                        store.table, batch_totals, ["industry", "first", "last"]
                    )
            if first_tick <= last_tick:
                self._renew_baselines(
                    self._days(first_tick, last_tick), reuse_first_baseline
                )
                self._store_reports(first_tick, last_tick)
                self._store_notices(first_tick, last_tick)

        return for_each_batch(
            force_empty_batches(messages),
            process_batch,
            f"{self._folder}/checkpoint",
            interval,
        )

    @property
    def _first_day(self) -> date:
        return self._instant(self._first_tick).date()

    def _instant(self, tick: int) -> datetime:
        return EPOCH + tick * self._every

    def _days(self, first_tick: int, last_tick: int) -> list[date]:
        return date_range(
            self._instant(first_tick).date(), self._instant(last_tick).date()
        )

    def _due(self, batch: MicroBatch, current_time: datetime) -> tuple[int, int, bool]:
        """Return the first and last ticks to refresh, and whether the first baseline is reusable."""
        latest_reports = self.reports.read(sorted(self.reports.dates())[-1:])
        max_stored_tick = latest_reports.agg(
            F.max(ceil_time_bucket_index("as_of", self._every))
        ).first()[0]
        completed_tick = (
            self._first_tick - 1 if max_stored_tick is None else max_stored_tick
        )
        min_arrival_tick = batch.rows.agg(
            F.min(ceil_time_bucket_index("received_at", self._every))
        ).first()[0]
        first_tick = (
            completed_tick + 1
            if min_arrival_tick is None
            else max(min(min_arrival_tick, completed_tick + 1), self._first_tick)
        )
        reuse_first_baseline = (
            first_tick > self._first_tick
            and len(self._days(first_tick - 1, first_tick)) == 1
        )
        return (
            first_tick,
            max(completed_tick, (utc(current_time) - EPOCH) // self._every),
            reuse_first_baseline,
        )

    def _renew_baselines(self, days: list[date], reuse_first_baseline: bool) -> None:
        if reuse_first_baseline and not self.baselines.dates(days[:1]):
            raise FileNotFoundError(
                f"There is no baseline for {days[0]} at {self.baselines.path}"
            )
        if days_to_refresh := days[reuse_first_baseline:]:
            first_tick, last_tick = (
                (day - EPOCH.date()).days
                for day in (days_to_refresh[0], days_to_refresh[-1])
            )
            means = self._history.means(first_tick, last_tick).withColumnRenamed(
                "amount_avg", "history_avg"
            )
            self.baselines.replace_dates(means, days_to_refresh)

    def _store_reports(self, first_tick: int, last_tick: int) -> None:
        recent = self._recent.means(first_tick, last_tick).withColumnRenamed(
            "amount_avg", "recent_avg"
        )
        joined_df = recent.join(
            self.baselines.read(self._days(first_tick, last_tick)), ["date", "industry"]
        )
        changes = joined_df.withColumn(
            "difference", F.abs(F.col("recent_avg") - F.col("history_avg"))
        )
        top_movers = get_top_n_per_group(
            changes.drop("date"), "tick", order_by_difference(), self._count
        )
        ticks = self._spark.range(first_tick, last_tick + 1).toDF("tick")
        movers_by_tick = ticks.join(top_movers, "tick", "left")
        reports = movers_by_tick.withColumn(
            "as_of", time_bucket_start("tick", self._every)
        )
        self._replace(self.reports, "as_of", reports, first_tick, last_tick)

    def _store_notices(self, first_tick: int, last_tick: int) -> None:
        notifications = refreshes.compute_rank_changes(
            self.reports.read(self._days(first_tick - 1, last_tick)), self._every
        )
        self._replace(
            self.notices, "refreshed_at", notifications, first_tick, last_tick
        )

    def _replace(
        self,
        table: DatedTable,
        time_column: str,
        df: DataFrame,
        first_tick: int,
        last_tick: int,
    ) -> None:
        """Overwrite the table's rows in the inclusive tick range with those from ``df``."""
        days = self._days(first_tick, last_tick)
        in_range = F.col(time_column).between(
            self._instant(first_tick), self._instant(last_tick)
        )
        table.recover()
        replacements = (
            df.filter(in_range)
            .withColumn("date", utc_date(time_column))
            .select(table.columns)
        )
        table.replace_dates(
            table.read(days).filter(~in_range).union(replacements), days
        )


class _SpanStore:
    """Stores partial aggregates for means over a window of ``length`` that slides by ``step``."""

    def __init__(self, table: DatedTable, step: timedelta, length: timedelta):
        self.table = table
        self._step = step
        self._length = length

    def of(self, enriched_df: DataFrame, since: date) -> DataFrame:
        """Aggregate orders into span totals, dated by the last tick they contribute to."""
        spans = refreshes.build_tick_spans(enriched_df, self._step, self._length)
        dated_spans = spans.withColumn(
            "date", utc_date(time_bucket_start("last", self._step))
        )
        return dated_spans.filter(F.col("date") >= since)

    def means(self, first_tick: int, last_tick: int) -> DataFrame:
        start = EPOCH + first_tick * self._step
        end = EPOCH + last_tick * self._step + self._length
        means = refreshes.compute_means_per_tick(
            self.table.read(date_range(start.date(), end.date())), first_tick, last_tick
        )
        return means.withColumn("date", utc_date(time_bucket_start("tick", self._step)))
