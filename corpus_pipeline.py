"""Corpus preprocessing pipeline: remove toxic, duplicate and contaminated text, then tokenize.

Each stage consumes the output of the previous one. All stages except the last preserve the input
columns, regardless of their names, and empty input produces empty output. Text is never truncated,
and null text is treated as empty. From the second stage on, rows with a null ``doc_id`` are
dropped, and rows that share a ``doc_id`` are treated as one document, using the maximum ``text``
value.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.llm.corpus import Corpus
from ordertide.llm.decontamination import drop_contaminated
from ordertide.llm.near_duplicates import drop_near_duplicates
from ordertide.llm.queries import TOXICITY_THRESHOLD, encode_with_digests
from ordertide.llm.repeats import remove_repeats
from ordertide.llm.toxicity import fit_toxicity
from ordertide.llm.workspace import Workspace, checkpoint_to_storage


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in ``sf_dir``."""
    corpus = Corpus(spark, sf_dir)
    model = fit_toxicity(corpus.table("documents"), corpus.training_labels("toxic"))
    return docs.filter(model.score("text") < TOXICITY_THRESHOLD)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest ``doc_id`` in each group."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all occurrences of repeated passages of 200 bytes or more and update ``n_chars``."""
    cleaned_df = remove_repeats(docs)
    if "n_chars" not in cleaned_df.columns:
        return cleaned_df
    return cleaned_df.withColumn(
        "n_chars", F.length("text").cast(cleaned_df.schema["n_chars"].dataType)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least half of any benchmark item in ``sf_dir``."""
    return drop_contaminated(docs, Corpus(spark, sf_dir).table("benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token IDs, with digests of the IDs and of the decoded text."""
    return encode_with_digests(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_per_group),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` in ``sf_dir``, storing each result as Parquet."""
    docs = Corpus(spark, sf_dir).documents()
    *filter_stages, (_, encode) = STAGES
    with Workspace(spark, "pipeline") as workspace:
        for _, stage in filter_stages:
            docs = workspace.store(stage(spark, docs, sf_dir), replacing=docs)
        return checkpoint_to_storage(encode(spark, docs, sf_dir))
