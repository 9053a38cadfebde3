"""Shared document helpers: deduplication, label sampling and metadata joins."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Keep the row with the greatest ``content_col`` for each ``key``, dropping null keys.

    Keys are checked for duplicates first, to avoid shuffling the content when there are none.
    """
    keyed = df.filter(F.col(key).isNotNull())
    if keyed.select(key).groupBy(key).count().filter("count > 1").isEmpty():
        return keyed
    max_row = F.max_by(F.struct("*"), F.struct(content_col))
    return keyed.groupBy(key).agg(max_row.alias("chosen")).select("chosen.*")


def select_unique_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, one row per non-null id, treating null text as empty."""
    docs = deduplicate_by_key(docs.select(F.col("doc_id").cast("long"), "text"))
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))


def utf8_bytes(text_col: str = "text") -> Column:
    return F.coalesce(text_col, F.lit("")).cast("binary")


def join_doc_metadata(
    docs: DataFrame, metadata: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join documents to much smaller metadata, using a shuffle hash join to avoid sorting texts."""
    return docs.join(metadata.hint("shuffle_hash"), "doc_id", how)


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` documents by id hash; return distinct ``text``, ``label`` pairs.

    ``labels`` has ``doc_id`` and ``label``. Labels other than 0 and 1 are ignored, and 1 takes
    precedence if a document has both.
    """
    valid = (
        labels.select("doc_id", F.col("label").cast("int"))
        .filter("label in (0, 1)")
        .dropna()
    )
    deduped = valid.groupBy("doc_id").agg(F.max("label").alias("label"))
    sampled = deduped.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.join(F.broadcast(sampled), "doc_id").select("text", "label").distinct()
