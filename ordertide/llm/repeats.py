"""Exact substring deduplication: remove every long passage that occurs more than once in a corpus.

The suffix index returns contexts whose suffixes share a prefix. A context that occurs more than once
is repeated in full, so all its copies are marked without rereading the text. Only where contexts
differ, at the boundaries of a repeat, is one copy of each fetched and compared byte by byte.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.llm import arrays
from ordertide.llm.documents import (
    join_doc_metadata,
    deduplicate_by_key,
    select_unique_texts,
    utf8_bytes,
)
from ordertide.llm.suffix_index import SuffixIndex
from ordertide.llm.tasks import Batches, make_arrow_udf, map_batches, map_sorted_groups
from ordertide.llm.workspace import Workspace, checkpoint_to_storage
from ordertide.operators.joins import lookup

MIN_LENGTH = 200

# Skew threshold: a suffix with more distinct contexts than this is not compared in a single task.
_CROWD = 512
_SPANS_SCHEMA = "array<struct<start: int, end: int>>"
_DOC_SPAN_SCHEMA = "doc_id long, start int, end int"
_PASSAGES_PER_PARTITION = 10_000
_WINDOW_DTYPE = np.dtype([("digest", "<u8", 2), ("doc_id", "<i8"), ("start", "<i4")])
_PASSAGE_SCHEMA = (
    "seed long, crowded boolean, start int, lead int, doc_id long, passage binary"
)


def find_repeats(
    docs: DataFrame, min_length: int = MIN_LENGTH, batches: int = 3
) -> DataFrame:
    """Index all documents in ``batches`` batches and return the result of ``find_repeated_spans``.

    The result does not depend on the number of batches.
    """
    texts = select_unique_texts(docs)
    batch_col = F.pmod(F.xxhash64("doc_id"), F.lit(batches))
    with Workspace(docs.sparkSession, "repeats") as workspace:
        folder = workspace.folder("index")
        index = SuffixIndex(docs.sparkSession, folder.path, min_length)
        for batch_id in range(batches):
            index.add(texts.filter(batch_col == batch_id))
        matches = workspace.store(index.matches())
        folder.remove()
        return find_repeated_spans(texts, matches, min_length)


def find_repeated_spans(
    docs: DataFrame, matches: DataFrame, min_length: int
) -> DataFrame:
    """Return ``spans`` for each ``doc_id`` with repeats, given ``matches`` from an index of ``docs``.

    A span is a maximal run of UTF-8 bytes, each covered by a substring of ``min_length`` bytes that
    also occurs elsewhere, in the same document or another. All occurrences count, including the
    first. Null or shorter texts have no spans. Rows with a null id are ignored, and rows with the
    same id are treated as one document, so they do not match each other. Long texts are searched in
    full, other columns are ignored, and empty input gives empty output.
    """
    with Workspace(docs.sparkSession, "spans") as workspace:
        min_copies = F.when(
            F.col("end") - F.col("start") > F.col("length"), 2
        ).otherwise(1)
        contexts = matches.groupBy("seed", "context").agg(
            F.sum(min_copies).alias("copies"),
            F.min(F.struct("doc_id", "start", "lead", "length")).alias("first"),
        )
        contexts = workspace.store(contexts)
        passages = workspace.store(
            _get_candidate_passages(select_unique_texts(docs), contexts)
        )
        duplicate_contexts = contexts.filter("copies > 1").select("seed", "context")
        full_matches = lookup(
            matches, duplicate_contexts, ["seed", "context"], "left_semi"
        )
        compare = partial(_find_shared_windows, min_length)
        partial_matches = map_sorted_groups(
            passages.filter("not crowded"), "seed", compare, _DOC_SPAN_SCHEMA
        )
        digest_matches = _find_shared_windows_by_digest(
            passages.filter("crowded"), min_length, workspace
        )
        all_spans = (
            full_matches.select(partial_matches.columns)
            .union(partial_matches)
            .union(digest_matches)
        )
        spans_by_doc = all_spans.groupBy("doc_id").agg(
            F.collect_list(F.struct("start", "end")).alias("spans")
        )
        return checkpoint_to_storage(
            spans_by_doc.withColumn(
                "spans", make_arrow_udf(_merge_spans, _SPANS_SCHEMA)("spans")
            )
        )


def remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Return each document's ``doc_id``, ``n_bytes``, ``spans`` and remaining bytes (``kept``)."""
    with_spans = join_doc_metadata(
        select_unique_texts(docs).select("doc_id", utf8_bytes().alias("content")),
        spans,
        "left",
    )
    content_to_strip = F.when(F.col("spans").isNotNull(), F.col("content"))
    remaining = make_arrow_udf(partial(_strip_spans, False), "binary")(
        content_to_strip, "spans"
    )
    return with_spans.select(
        "doc_id",
        F.length("content").cast("long").alias("n_bytes"),
        F.coalesce("spans", F.array().cast(_SPANS_SCHEMA)).alias("spans"),
        F.coalesce(remaining, "content").alias("kept"),
    )


def remove_repeats(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Deduplicate documents by id and remove their repeated spans, preserving all columns.

    Characters partly covered by a span are also removed. A text may become empty; nulls stay null.
    """
    docs = deduplicate_by_key(docs)
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    with_spans = join_doc_metadata(rows, find_repeats(docs, min_length), "left")
    content_to_strip = F.when(F.col("spans").isNotNull(), utf8_bytes("row.text"))
    remaining = make_arrow_udf(partial(_strip_spans, True), "binary")(
        content_to_strip, "spans"
    )
    stripped = with_spans.select(
        "row", F.coalesce(remaining.cast("string"), "row.text").alias("rest")
    )
    return stripped.select(
        F.col("row").withField("text", F.col("rest")).alias("row")
    ).select("row.*")


def _get_candidate_passages(texts: DataFrame, contexts: DataFrame) -> DataFrame:
    """Fetch the bytes of one copy of each context that may partially match another."""
    seeds = contexts.groupBy("seed").agg(
        F.count("*").alias("n"), F.min("copies").alias("fewest")
    )
    unresolved_seeds = seeds.filter("n > 1 and fewest = 1").select(
        "seed", (F.col("n") > _CROWD).alias("crowded")
    )
    candidates = lookup(contexts, unresolved_seeds, "seed").select(
        "seed", "crowded", "first.*"
    )
    location = F.struct("seed", "crowded", "start", "lead", "length")
    locations_by_doc = candidates.groupBy("doc_id").agg(
        F.collect_list(location).alias("places")
    )
    return map_batches(
        join_doc_metadata(texts, locations_by_doc), _fetch_passages, _PASSAGE_SCHEMA
    )


def _fetch_passages(batches: Batches) -> Batches:
    for batch in batches:
        for chunk in arrays.text_slices(batch["text"], 2**18):
            content, offsets = arrays.flatten_bytes(batch["text"][chunk])
            locations = batch["places"][chunk]
            row_ids = arrays.offsets_to_row_ids(locations.offsets.to_numpy())
            seed, is_skewed, start, lead, length = locations.flatten().flatten()
            byte_indices = arrays.concat_ranges(
                offsets[row_ids] + start.to_numpy(), length.to_numpy()
            )
            passages = arrays.binary_array(
                content[byte_indices], arrays.lengths_to_offsets(length.to_numpy())
            )
            columns = [
                seed,
                is_skewed,
                start,
                lead,
                batch["doc_id"][chunk].take(row_ids),
                passages,
            ]
            yield pa.record_batch(
                columns, ["seed", "crowded", "start", "lead", "doc_id", "passage"]
            )


def _find_shared_windows(min_length: int, passages: pa.RecordBatch) -> pa.RecordBatch:
    """Find the runs of windows that occur in at least two passages.

    Equal windows have their indexed suffix at the same offset, so the passages are aligned on it and
    sorted twice: by the bytes reading forward from there, and by those reading backward. Two windows
    are equal if their passages share a longest-common-prefix (LCP) interval in both sort orders.
    """
    content, offsets = arrays.flatten_bytes(passages["passage"])
    leads = passages["lead"].to_numpy()
    lengths = np.diff(offsets)
    num_passages = len(passages)
    aligned = np.zeros((num_passages, 2 * min_length), np.uint8)
    aligned_starts = np.arange(num_passages) * 2 * min_length + min_length - leads
    aligned.ravel()[arrays.concat_ranges(aligned_starts, lengths)] = content
    forward_ranks, forward_lcp = _rank_with_lcp(aligned[:, min_length:])
    backward_ranks, backward_lcp = _rank_with_lcp(aligned[:, min_length - 1 :: -1])

    is_shared = np.zeros((num_passages, min_length + 1), dtype=bool)
    min_lookback = min_length - lengths + leads
    for lookback in range(leads.max() + 1):
        rows = np.flatnonzero((min_lookback <= lookback) & (lookback <= leads))
        forward_intervals = np.cumsum(forward_lcp < min_length - lookback)[
            forward_ranks[rows]
        ]
        backward_intervals = np.cumsum(backward_lcp < lookback)[backward_ranks[rows]]
        _, group_ids, group_sizes = np.unique(
            forward_intervals << 32 | backward_intervals,
            return_inverse=True,
            return_counts=True,
        )
        rows = rows[group_sizes[group_ids] > 1]
        is_shared[rows, leads[rows] - lookback] = True

    rows, edges = np.nonzero(np.diff(is_shared, prepend=False))
    bounds = (passages["start"].to_numpy()[rows] + edges).astype(np.int32)
    doc_ids = passages["doc_id"].take(rows[::2])
    return pa.record_batch(
        {"doc_id": doc_ids, "start": bounds[::2], "end": bounds[1::2] + min_length - 1}
    )


def _rank_with_lcp(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's sort rank and, for each rank, the LCP length with the previous one."""
    rows = np.ascontiguousarray(rows)
    order = np.argsort(rows.view(f"S{rows.shape[1]}").ravel())
    mismatches = np.ones((len(rows), rows.shape[1] + 1), dtype=bool)
    mismatches[1:, :-1] = rows[order[1:]] != rows[order[:-1]]
    return np.argsort(order), mismatches.argmax(axis=1)


def _find_shared_windows_by_digest(
    passages: DataFrame, min_length: int, workspace: Workspace
) -> DataFrame:
    """Find shared windows in skewed groups of any size by partitioning on 128-bit window digests.

    Most of these windows already repeat within a task, which marks them and shuffles only one copy.
    """
    # Use several partitions per task to reduce skew from hashing them to tasks.
    min_partitions = 4 * int(workspace.spark.conf.get("spark.sql.shuffle.partitions"))
    deduplicate = partial(
        _deduplicate_windows_locally,
        min_length,
        max(passages.count() // _PASSAGES_PER_PARTITION, min_partitions),
    )
    deduplicated = workspace.store(
        map_batches(
            passages, deduplicate, f"{_DOC_SPAN_SCHEMA}, part int, windows binary"
        )
    )
    packed_windows = deduplicated.select("part", "windows").dropna()
    cross_task_spans = map_sorted_groups(
        packed_windows,
        "part",
        partial(_find_repeats_in_packed_windows, min_length),
        _DOC_SPAN_SCHEMA,
    )
    return (
        deduplicated.select(cross_task_spans.columns).dropna().union(cross_task_spans)
    )


def _deduplicate_windows_locally(
    min_length: int, parts: int, batches: Batches
) -> Batches:
    """Yield two kinds of rows: locally repeated spans, and distinct windows packed by ``part``."""
    for batch in batches:
        for chunk in arrays.text_slices(batch["passage"]):
            content, offsets = arrays.flatten_bytes(batch["passage"][chunk])
            counts, raw = np.diff(offsets) - min_length + 1, content.tobytes()
            starts = arrays.concat_ranges(offsets[:-1], counts).tolist()
            digests = b"".join(
                [
                    xxhash.xxh3_128_digest(raw[start : start + min_length])
                    for start in starts
                ]
            )
            windows = np.empty(len(starts), _WINDOW_DTYPE)
            windows["digest"] = np.frombuffer(digests, np.uint64).reshape(-1, 2)
            windows["doc_id"] = np.repeat(batch["doc_id"][chunk].to_numpy(), counts)
            windows["start"] = arrays.concat_ranges(
                batch["start"][chunk].to_numpy(), counts
            )

            distinct, spans = _split_distinct_and_repeated(windows, min_length)
            partition_ids = (distinct["digest"][:, 0] % parts).astype(np.int32)
            order = np.argsort(partition_ids)
            bounds = arrays.run_offsets(partition_ids[order])
            packed_windows = {
                "part": partition_ids[order[bounds[:-1]]],
                "windows": arrays.binary_array(distinct[order], bounds),
            }
            combined = pa.concat_tables(
                [pa.table(spans), pa.table(packed_windows)], promote_options="default"
            )
            yield from combined.to_batches()


def _find_repeats_in_packed_windows(
    min_length: int, packs: pa.RecordBatch
) -> pa.RecordBatch:
    content, _ = arrays.flatten_bytes(packs["windows"])
    return _split_distinct_and_repeated(content.view(_WINDOW_DTYPE), min_length)[1]


def _split_distinct_and_repeated(
    windows: np.ndarray, min_length: int
) -> tuple[np.ndarray, pa.RecordBatch]:
    """Return one window per digest, and the spans of all windows with a duplicate digest."""
    order = np.lexsort(windows["digest"].T)
    runs = arrays.run_offsets(*windows["digest"][order].T)
    repeated = windows[np.sort(order[np.repeat(np.diff(runs) > 1, np.diff(runs))])]
    doc_ids = repeated["doc_id"]
    starts = repeated["start"]
    bounds = arrays.run_offsets(doc_ids, starts - np.arange(len(starts)))
    first, last = bounds[:-1], bounds[1:] - 1
    spans = {
        "doc_id": doc_ids[first],
        "start": starts[first],
        "end": starts[last] + min_length,
    }
    return windows[order[runs[:-1]]], pa.record_batch(spans)


def _merge_spans(lists: pa.Array) -> pa.Array:
    """Sort each list of spans and merge overlapping or adjacent ones."""
    row_prefixes = arrays.offsets_to_row_ids(lists.offsets.to_numpy()) << 32
    starts, ends = (
        np.sort(row_prefixes + field.to_numpy()) for field in lists.flatten().flatten()
    )
    is_new_span = np.ones(len(starts), dtype=bool)
    is_new_span[1:] = starts[1:] > ends[:-1]
    bounds = [
        starts[is_new_span].astype(np.int32),
        ends[np.roll(is_new_span, -1)].astype(np.int32),
    ]
    spans = pa.StructArray.from_arrays(bounds, ["start", "end"])
    return arrays.list_array(
        spans, arrays.row_ids_to_offsets(starts[is_new_span] >> 32, len(lists))
    )


def _strip_spans(
    whole_characters: bool, contents: pa.Array, lists: pa.Array
) -> pa.Array:
    def strip_row(content: bytes, spans: list[dict]) -> bytes:
        parts, prev_end = [], 0
        for span in spans:
            start, end = span["start"], span["end"]
            while whole_characters and start > 0 and content[start] & 0xC0 == 0x80:
                start -= 1
            while (
                whole_characters and end < len(content) and content[end] & 0xC0 == 0x80
            ):
                end += 1
            parts.append(content[prev_end:start])
            prev_end = end
        return b"".join([*parts, content[prev_end:]])

    rows = zip(contents, lists.to_pylist())
    return pa.array(
        [spans and strip_row(content.as_py(), spans) for content, spans in rows],
        pa.binary(),
    )
