"""Queries that run each operator on its full table in a corpus folder, with production settings."""

import hashlib
import zlib
from functools import partial
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.llm import arrays
from ordertide.llm.bpe import ByteBpe
from ordertide.llm.corpus import Corpus, held_out, vocabulary_file
from ordertide.llm.decontamination import build_contamination_report
from ordertide.llm.documents import select_unique_texts, utf8_bytes
from ordertide.llm.near_duplicates import cluster_near_duplicates
from ordertide.llm.neighbours import find_nearest_neighbours
from ordertide.llm.quality import fit_quality
from ordertide.llm.repeats import remove_spans, find_repeats
from ordertide.llm.sharding import assign_balanced_shards, build_group_links
from ordertide.llm.tasks import Batches, make_arrow_udf, map_batches
from ordertide.llm.token_files import read_token_files, write_token_files
from ordertide.llm.toxicity import fit_toxicity
from ordertide.llm.url_rules import apply_url_rules
from ordertide.llm.workspace import Workspace, checkpoint_to_storage
from ordertide.sources.scratch import create_scratch_folder

TOXICITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.3
NUM_NEIGHBOURS = 20
QUERY_STRIDE = 20
EOS_TOKEN_ID = 2
NUM_SHARDS = 40
RECORD_OVERHEAD_BYTES = 16

# Each rule is (verdict, host, path).
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents whose matching tiles cover half of any benchmark item."""
    corpus = Corpus(spark, sf_dir)
    return build_contamination_report(corpus.documents(), corpus.table("benchmark"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    corpus = Corpus(spark, sf_dir)
    model = fit_toxicity(corpus.table("documents"), corpus.training_labels("toxic"))
    return _predict_labels(corpus.documents(), model.score("text"), TOXICITY_THRESHOLD)


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every 20th embedding, excluding itself."""
    vectors = Corpus(spark, sf_dir).table("embeddings")
    queries = vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0)
    return find_nearest_neighbours(vectors, queries, NUM_NEIGHBOURS)


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's bytes in repeats of at least 200 bytes, and hash the remaining bytes."""
    docs = Corpus(spark, sf_dir).table("documents")
    return remove_spans(docs, find_repeats(docs)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents and flag all but each cluster's representative."""
    clusters = cluster_near_duplicates(Corpus(spark, sf_dir).documents())
    return clusters.withColumn("is_duplicate", F.col("doc_id") != F.col("class_id"))


def token_file_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all token ids to ORC, then read them back to summarise and checksum each document."""
    folder = create_scratch_folder(spark, "tokens").path
    docs = Corpus(spark, sf_dir).table("documents")
    write_token_files(docs, folder, vocabulary_file("byte_bpe_50k.json"), EOS_TOKEN_ID)
    checksum = make_arrow_udf(_crc32_of_ids, "long")("ids").alias("ids_crc32")
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", checksum
    )


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded text."""
    return encode_with_digests(Corpus(spark, sf_dir).documents()).drop("ids")


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page using the longest rule that matches its URL."""
    rules = spark.range(1).select(
        F.explode(F.lit([list(rule) for rule in URL_RULES])).alias("rule")
    )
    rules = rules.select(*(F.col("rule")[index] for index in range(3)))
    return apply_url_rules(
        Corpus(spark, sf_dir).table("pages"), rules.toDF("verdict", "host", "path")
    )


URL_VERDICTS_SQL = f"""
WITH rules(verdict, host, path) AS (VALUES {", ".join(map(str, URL_RULES))}),
located AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     '{ascii_uppercase}', '{ascii_lowercase}') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, page.host, page.path, rules.host || rules.path AS rule,
       coalesce(verdict, 'allow') AS verdict
FROM located AS page
LEFT JOIN rules
  ON ends_with('.' || page.host, '.' || rules.host) AND starts_with(page.path, rules.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out labels."""
    corpus = Corpus(spark, sf_dir)
    model = fit_quality(corpus.table("documents"), corpus.training_labels("quality"))
    return _predict_labels(corpus.documents(), model.score("text"), QUALITY_THRESHOLD)


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign documents to 40 byte-balanced shards, co-locating identical texts where they fit."""
    with Workspace(spark, "shards") as workspace:
        metadata = select_unique_texts(Corpus(spark, sf_dir).table("documents")).select(
            "doc_id",
            (F.octet_length("text").cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
            F.crc32(utf8_bytes()).alias("text_crc32"),
            F.unhex(F.md5(utf8_bytes())).alias("digest"),
        )
        metadata = workspace.store(metadata)
        assignments = assign_balanced_shards(
            metadata, build_group_links(metadata, "digest"), NUM_SHARDS
        )
        report = assignments.join(
            metadata.select("doc_id", "text_crc32"), "doc_id"
        ).select(
            "doc_id",
            "size",
            "text_crc32",
            F.lit("bytes").alias("law"),
            "shard",
            "slot",
            F.lit(None).cast("int").alias("grown_shard"),
        )
        return checkpoint_to_storage(report)


def encode_with_digests(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``n_tokens``, ``ids_sha256``, ``decoded_sha256`` and ``ids``."""
    tokenizer = ByteBpe.from_rank_file(vocabulary_file("byte_bpe_50k.tiktoken"))
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)
    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string, ids array<int>"
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return map_batches(texts, partial(_round_trip_batches, broadcast_tokenizer), schema)


def _predict_labels(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored = docs.select("doc_id", held_out().alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _crc32_of_ids(lists: pa.Array) -> pa.Array:
    """Compute the CRC-32 of each list, encoded as little-endian 32-bit integers."""
    ids, offsets = arrays.flatten_lists(lists)
    ids = ids.astype("<i4", copy=False)
    checksums = [zlib.crc32(ids[start:end]) for start, end in zip(offsets, offsets[1:])]
    return pa.array(checksums, pa.int64())


def _round_trip_batches(vocabulary: Broadcast, batches: Batches) -> Batches:
    """Encode and decode in one pass, since each extra pass would need its own Python worker.

    Token ids are hashed as space-separated decimal numbers.
    """
    id_strings = pa.array(
        [b" %d" % token_id for token_id in range(len(vocabulary.value))]
    )
    for batch in batches:
        for chunk in arrays.text_slices(batch["text"]):
            id_lists = vocabulary.value.encode_texts(batch["text"][chunk])
            ids, offsets = arrays.flatten_lists(id_lists)
            id_bytes, id_offsets = arrays.flatten_bytes(id_strings.take(ids))
            decoded, decoded_offsets = arrays.flatten_bytes(
                vocabulary.value.decode_lists(id_lists)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][chunk],
                    "n_tokens": np.diff(offsets),
                    "ids_sha256": _sha256_spans(
                        id_bytes, id_offsets[offsets[:-1]] + 1, id_offsets[offsets[1:]]
                    ),
                    "decoded_sha256": _sha256_spans(
                        decoded, decoded_offsets[:-1], decoded_offsets[1:]
                    ),
                    "ids": id_lists,
                }
            )


def _sha256_spans(
    content: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> list[str]:
    return [
        hashlib.sha256(content[start:end]).hexdigest()
        for start, end in zip(starts, ends)
    ]
