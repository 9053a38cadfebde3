"""Shared context for the named queries: reference timestamps, inputs and output paths."""

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordertide.functions.clock import ReportWindows, utc
from ordertide.operators.customers import build_customer_profiles
from ordertide.sources.dataset import Dataset
from ordertide.sources.deliveries import DeliveryFolder
from ordertide.sources.files import CsvFiles, write_csv
from ordertide.sources.messages import MessageFolder
from ordertide.sources.scratch import create_scratch_folder
from ordertide.sources.tables import DatedTable, mark_as_historical, open_order_table
from ordertide.streaming.runner import await_all

REPORT_WINDOWS = ReportWindows(utc("2024-05-31 12:00"))
LIVE_SINCE = utc("2024-05-25")

StreamingJob = Callable[[DataFrame], StreamingQuery | Sequence[StreamingQuery]]


class QueryRun(Dataset):
    """Context for one run of a named query: its input tables and a scratch output directory."""

    @cached_property
    def _workspace(self) -> str:
        return create_scratch_folder(self.spark, "run").path

    @property
    def id(self) -> str:
        """The unique alphanumeric ID of this run."""
        return self._workspace.rpartition("-")[2]

    def path(self, name: str) -> str:
        return f"{self._workspace}/{name}"

    @property
    def checkpoint(self) -> str:
        return self.path("checkpoint")

    @property
    def feed(self) -> MessageFolder:
        """A message source that reads the recorded order messages in place."""
        return MessageFolder(self.stream_path("order_messages"))

    @property
    def deliveries(self) -> DeliveryFolder:
        """The folder where recorded customer deliveries are staged for replay."""
        return DeliveryFolder(self.path("deliveries"))

    def profiles(self) -> DataFrame:
        return build_customer_profiles(self.table("customer_list"))

    def csv_file(self, table_name: str) -> CsvFiles:
        """Export a table to CSV, its source format, and return the files."""
        df = self.table(table_name)
        observation = Observation()
        multiline_count = F.count_if(
            F.concat_ws("", *df.columns).rlike("[\r\n]")
        ).alias("broken")
        write_csv(df.observe(observation, multiline_count), self.path(table_name))
        return CsvFiles(self.path(table_name), multi_line=observation.get["broken"] > 0)

    def stored_orders(self) -> DatedTable:
        """Write ``industry_orders`` to a date-partitioned order table and return the table."""
        table = open_order_table(self.spark, self.path("orders"))
        table.append(mark_as_historical(self.table("industry_orders")))
        return table

    def replay(self, start_job: StreamingJob, deliveries: bool = False) -> None:
        """Stream all recorded messages through a job, optionally staging ``deliveries`` first."""
        if deliveries:
            self.deliveries.add(self.table("customer_deliveries"))
        await_all(start_job(self.feed.stream(self.spark)))
