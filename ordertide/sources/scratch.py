"""Persist intermediate results to shared storage so they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from ordertide.sources.folders import ManagedFolder

_application_folders: dict[tuple[str, str], ManagedFolder] = {}
_intermediates: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "intermediates", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if context.master != "local" and not context.master.startswith("local["):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="ordertide-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def create_scratch_folder(spark: SparkSession, label: str) -> ManagedFolder:
    """Create an empty folder on shared storage that is removed no later than application exit."""
    checkpoint_dir = get_checkpoint_dir(spark)
    key = (spark.sparkContext.applicationId, checkpoint_dir)
    if key not in _application_folders:
        folder = ManagedFolder(spark, checkpoint_dir, "ordertide")
        folder.remove_at_exit()
        _application_folders[key] = folder
    folder = ManagedFolder(spark, _application_folders[key].path, label)
    if (tracked_folders := _intermediates.get()) is not None:
        tracked_folders.append(folder)
    return folder


def keeps_only_result(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate an operator to materialize its result and remove the scratch folders it created.

    Cleanup also runs on failure. Folders created by the caller or other threads are unaffected.
    """

    @wraps(operator)
    def wrapper(*args, **kwargs) -> DataFrame:
        tracked_folders: list[ManagedFolder] = []
        token = _intermediates.set(tracked_folders)
        try:
            try:
                result = operator(*args, **kwargs)
            finally:
                _intermediates.reset(token)
            return materialize(result)
        finally:
            for folder in tracked_folders:
                folder.remove()

    return wrapper


def pin(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` so later changes to the source do not affect the result."""
    get_checkpoint_dir(rows.sparkSession)
    # toDF assigns new expression IDs, so joining the copy back to its source is not ambiguous.
    return rows.toDF(*rows.columns).checkpoint()


def materialize(rows: DataFrame, folder: ManagedFolder | None = None) -> DataFrame:
    """Write ``rows`` as Parquet and read them back.

    This truncates the lineage and gives Spark accurate size statistics for deciding whether to
    broadcast the result in later joins.
    """
    spark = rows.sparkSession
    path = (folder or create_scratch_folder(spark, "rows")).path
    rows.write.mode("append").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


class IterationCheckpointer:
    """Checkpoints each iteration's state, deleting the previous one after the write succeeds."""

    def __init__(self, label: str):
        self._label = label
        self._folder = None

    def advance(self, state: DataFrame) -> DataFrame:
        previous, self._folder = self._folder, create_scratch_folder(
            state.sparkSession, self._label
        )
        materialized_df = materialize(state, self._folder)
        if previous:
            previous.remove()
        return materialized_df


class MaterializedCache:
    """A materialized copy of slowly changing data that a stream needs in every micro-batch."""

    def __init__(self, label: str):
        self._copies = IterationCheckpointer(label)
        self._version = self._rows = None

    def at(self, version: object, build: Callable[[], DataFrame]) -> DataFrame:
        """Return the cached DataFrame, rebuilding it if ``version`` changed since the last call."""
        if self._rows is None or version != self._version:
            self._rows, self._version = self._copies.advance(build()), version
        return self._rows


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return spark.range(0).select(F.inline(F.array().cast(ArrayType(schema)))).limit(0)
