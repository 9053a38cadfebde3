"""Access to a corpus folder, where each table is stored as ``<name>.parquet``."""

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout set, which is never used for training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def vocabulary_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@dataclass
class Corpus:
    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    def documents(self) -> DataFrame:
        """Read the documents, repartitioning if there are too few partitions for the cores."""
        docs = self.table("documents")
        parallelism = self.spark.sparkContext.defaultParallelism
        has_enough_partitions = 2 * docs.rdd.getNumPartitions() > parallelism
        return (
            docs if has_enough_partitions else docs.repartition(parallelism, "doc_id")
        )

    def training_labels(self, column: str) -> DataFrame:
        """Return ``column`` of the ``labels`` table as ``label``, excluding the holdout set."""
        return (
            self.table("labels")
            .filter(~held_out())
            .select("doc_id", F.col(column).alias("label"))
        )
