"""Finding documents that contain much of a benchmark item, even cut up and in another order.

Runs of ``min_match`` words are the seeds. A join on them names the pairs of document and item that
could reach the coverage threshold, and greedy string tiling then measures each such pair. Words are
compared without case or punctuation.
"""

from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.llm import arrays
from ordertide.llm.documents import (
    join_doc_metadata,
    deduplicate_by_key,
    select_unique_texts,
)
from ordertide.llm.tasks import ChunkedFunction, make_arrow_udf
from ordertide.llm.tiling import find_greedy_tiles
from ordertide.llm.words import hash_ngrams, split_words
from ordertide.llm.workspace import Workspace, checkpoint_to_storage
from ordertide.operators.joins import lookup

MIN_MATCH = 4
MIN_COVERAGE = 0.5

# A seed that appears in more items than this is treated as part of a question template.
_TEMPLATE_ITEM_THRESHOLD = 16
_MAX_FILTER_CELLS = 2**22
_TILES_SCHEMA = "array<struct<item_start: int, doc_start: int, length: int>>"
_TILE_ARROW_TYPE = pa.struct(
    {"item_start": pa.int32(), "doc_start": pa.int32(), "length": pa.int32()}
)


def find_leaked_items(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Return ``doc_id``, ``item_id``, ``coverage``, ``tiles`` for pairs reaching ``min_coverage``.

    ``benchmark`` has ``item_id`` and ``text``. Coverage is the fraction of the item's words that
    fall in tiles of at least ``min_match`` words, so shorter or null texts never match. Both inputs
    are deduplicated by id, and rows with a null id are dropped. Texts are never truncated, other
    columns are ignored, and the result is empty if either input is empty.
    """
    texts = select_unique_texts(docs)
    items = deduplicate_by_key(benchmark.select("item_id", "text"), "item_id").toDF(
        "item_id", "item_text"
    )
    with Workspace(docs.sparkSession, "decontamination") as workspace:
        pairs = workspace.store(
            _find_candidate_pairs(texts, items, min_match, min_coverage, workspace)
        )
        pair_texts = join_doc_metadata(texts, lookup(pairs, items, "item_id"))
        tiles = make_arrow_udf(partial(_tile_pairs, min_match), _TILES_SCHEMA)(
            "item_text", "text"
        )
        tiled = pair_texts.select(
            "doc_id", "item_id", "item_words", tiles.alias("tiles")
        )
        covered_words = F.aggregate(
            "tiles", F.lit(0), lambda acc, tile: acc + tile["length"]
        )
        coverage = (covered_words / F.col("item_words")).alias("coverage")
        scored = tiled.select("doc_id", "item_id", coverage, "tiles")
        return checkpoint_to_storage(scored.filter(F.col("coverage") >= min_coverage))


def build_contamination_report(
    docs: DataFrame, benchmark: DataFrame, **kwargs
) -> DataFrame:
    """Return one row per ``doc_id`` with a ``contaminated`` flag and a count of leaked ``items``.

    ``item_id``, ``coverage`` and ``n_tiles`` describe the item with the highest coverage, with ties
    broken by the smallest id, and are null for clean documents. ``kwargs`` are passed to
    ``find_leaked_items``.
    """
    leaks = find_leaked_items(docs, benchmark, **kwargs)
    best = F.min(
        F.struct(-F.col("coverage"), "item_id", "coverage", F.size("tiles").alias("n"))
    )
    leak_stats = leaks.groupBy("doc_id").agg(
        F.count("*").alias("items"), best.alias("best")
    )
    return join_doc_metadata(
        docs.select("doc_id").dropna().distinct(), leak_stats, "left"
    ).select(
        "doc_id",
        F.col("items").isNotNull().alias("contaminated"),
        F.coalesce("items", F.lit(0)).alias("items"),
        "best.item_id",
        "best.coverage",
        F.col("best.n").alias("n_tiles"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **kwargs) -> DataFrame:
    """Return the uncontaminated documents with all their columns, deduplicated by id."""
    contaminated_ids = (
        find_leaked_items(docs, benchmark, **kwargs).select("doc_id").distinct()
    )
    return join_doc_metadata(deduplicate_by_key(docs), contaminated_ids, "left_anti")


@dataclass(frozen=True)
class _SeedBloomFilter:
    """A Bloom filter of at most 32 MB that prunes nearly all corpus seeds before the join.

    A larger benchmark only raises the false positive rate; there are no false negatives.
    """

    cells: np.ndarray

    @classmethod
    def of(cls, seeds: DataFrame) -> Self:
        num_cells = min(2 ** seeds.count().bit_length(), _MAX_FILTER_CELLS)
        bitmask = F.expr(
            "shiftleft(1L, int(seed & 63)) | shiftleft(1L, int((seed >> 6) & 63))"
        )
        cell_index = F.shiftrightunsigned("seed", 12) % num_cells
        indices, values = (
            seeds.groupBy(cell_index).agg(F.bit_or(bitmask)).toArrow().columns
        )
        cells = np.zeros(num_cells, np.int64)
        cells[indices.to_numpy()] = values.to_numpy()
        return cls(cells.view(np.uint64))

    def admits(self, seeds: np.ndarray) -> np.ndarray:
        cells = self.cells[((seeds >> 12) & (len(self.cells) - 1)).view(np.int64)]
        return (cells >> (seeds & 63)) & (cells >> ((seeds >> 6) & 63)) & 1 == 1


def _find_candidate_pairs(
    texts: DataFrame,
    items: DataFrame,
    min_match: int,
    min_coverage: float,
    workspace: Workspace,
) -> DataFrame:
    """Return pairs whose seed coverage, an upper bound on tile coverage, meets the threshold."""
    seeds_udf = make_arrow_udf(
        ChunkedFunction(partial(_extract_seeds, min_match, None)), "array<long>"
    )
    item_seeds = items.select("item_id", seeds_udf("item_text").alias("seeds"))
    exploded = item_seeds.select(
        "item_id",
        (F.size("seeds") + min_match - 1).alias("item_words"),
        F.posexplode("seeds").alias("start", "seed"),
    )
    span = F.sequence("start", F.col("start") + min_match - 1)
    seeds = workspace.store(exploded.withColumn("span", span).drop("start"))
    covered_words = F.size(F.array_distinct(F.flatten(F.collect_list("span"))))

    def meets_min_coverage(word_count: Column) -> Column:
        return word_count / F.col("item_words") >= min_coverage

    # Template seeds would join every document containing them to every item. If they cannot reach
    # the threshold alone, exclude them from the join and credit their words to each pair instead.
    item_counts = seeds.groupBy("seed").agg(F.countDistinct("item_id").alias("sharers"))
    seeds = lookup(seeds, item_counts, "seed").withColumn(
        "common", F.col("sharers") > _TEMPLATE_ITEM_THRESHOLD
    )
    templates = (
        seeds.filter("common")
        .groupBy("item_id", "item_words")
        .agg(covered_words.alias("granted"))
    )
    template_credits = templates.filter(~meets_min_coverage(F.col("granted"))).drop(
        "item_words"
    )
    seeds = seeds.join(template_credits, "item_id", "left").fillna({"granted": 0})
    seeds = workspace.store(seeds.filter("granted = 0 or not common"))

    extract_filtered_seeds = ChunkedFunction(
        partial(_extract_seeds, min_match, _SeedBloomFilter.of(seeds))
    )
    doc_seeds = texts.select(
        "doc_id",
        make_arrow_udf(extract_filtered_seeds, "array<long>")("text").alias("seeds"),
    )
    matches = lookup(
        doc_seeds.select("doc_id", F.explode("seeds").alias("seed")), seeds, "seed"
    )
    pairs = matches.groupBy("doc_id", "item_id", "item_words", "granted").agg(
        covered_words.alias("words")
    )
    return pairs.filter(meets_min_coverage(F.col("words") + F.col("granted"))).drop(
        "words", "granted"
    )


def _extract_seeds(
    min_match: int, wanted: _SeedBloomFilter | None, texts: pa.Array
) -> pa.Array:
    """Return each text's seeds in order or, given a Bloom filter, the distinct seeds that pass."""
    seeds, offsets = hash_ngrams(split_words(texts), min_match)
    if wanted:
        indices = np.flatnonzero(wanted.admits(seeds))
        row_ids = np.searchsorted(offsets, indices, "right") - 1
        seeds = seeds[indices][np.lexsort((seeds[indices], row_ids))]
        is_first = arrays.run_start_mask(row_ids, seeds)
        seeds = seeds[is_first]
        offsets = arrays.row_ids_to_offsets(row_ids[is_first], len(texts))
    return arrays.list_array(seeds.view(np.int64), offsets)


def _tile_pairs(min_match: int, items: pa.Array, texts: pa.Array) -> pa.Array:
    tiles = []
    for chunk in arrays.text_slices(texts):
        item_words = split_words(items[chunk])
        doc_words = split_words(texts[chunk])
        for row in range(chunk.stop - chunk.start):
            tiles.append(
                find_greedy_tiles(item_words.row(row), doc_words.row(row), min_match)
            )
    return pa.array(tiles, pa.list_(_TILE_ARROW_TYPE))
