"""Approximate maximum inner product search on a k-NN graph built with NN-descent.

NN-descent (Dong et al., "Efficient K-Nearest Neighbor Graph Construction for Generic Similarity
Measures", 2011) starts from random neighbours. Each iteration compares nodes that share a neighbour
(the hub) and keeps the best matches. Queries use greedy beam search: they track the best nodes seen
so far and expand their neighbours until the beam stops improving.

Nodes are hash-partitioned into blocks of bounded size. Edges never cross blocks, so traversal needs
no shuffle: each node is shuffled to its block, each query is replicated to every block, and the
per-block results are merged. If the graph cannot reach the target recall, the search falls back to
a full scan.
"""

import logging
from collections.abc import Callable
from functools import partial
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from ordertide.llm import graph_blocks
from ordertide.llm.documents import deduplicate_by_key
from ordertide.llm.graph_blocks import LINKED_NODE_SCHEMA, NEIGHBOUR_LIST_SCHEMA
from ordertide.llm.tasks import Batches, make_arrow_udf, map_batches, map_sorted_groups
from ordertide.llm.workspace import Workspace, checkpoint_to_storage
from ordertide.operators.joins import lookup, repartition_for_fanout
from ordertide.operators.ranking import get_top_n_per_group

# Upper bounds on a block's average node count and vector bytes, and the minimum nodes per task.
_BLOCK_NODES = graph_blocks.MAX_BLOCK_NODES // 2
_BLOCK_BYTES = 32 * 2**20
_MIN_NODES = 256
_VISITS_PER_BLOCK = 8192
_RECALL_QUERIES = 256
# Keep doubling the beam only while it recovers more than this fraction of the missed neighbours.
_MIN_IMPROVEMENT = 0.25
# Average vector bytes on each side of a full-scan tile.
_TILE_BYTES = 16 * 2**20

_log = logging.getLogger(__name__)


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``embedding`` for finite, non-zero vectors with no null elements.

    Rows with a null id are dropped. For duplicate ids, the greatest vector is kept.
    """
    typed_df = df.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    valid_df = typed_df.filter(
        is_finite & F.exists("embedding", lambda value: value != 0)
    )
    return deduplicate_by_key(valid_df, "vec_id", "embedding")


def find_nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int
) -> DataFrame:
    """Build a ``NeighbourGraph`` of ``vectors`` and search it once with a target recall of 0.95."""
    with Workspace(vectors.sparkSession, "neighbours") as workspace:
        return NeighbourGraph(vectors, workspace).search(queries, k)


class NeighbourGraph:
    """A k-NN graph index that can be searched while its workspace is open.

    Only vectors that pass ``filter_valid_vectors`` are indexed. Identical vectors share one node so
    that duplicates cannot fill each other's neighbour lists. Each node keeps its top ``degree``
    neighbours within its block, and NN-descent iterates until the fraction of updated neighbours is
    at most ``settled``. Shorter vectors are zero-padded, and other columns are ignored.
    """

    def __init__(
        self,
        vectors: DataFrame,
        workspace: Workspace,
        degree: int = 32,
        settled: float = 0.2,
    ):
        self._work, self._degree = workspace, degree
        points = filter_valid_vectors(vectors)
        node_ids = points.groupBy("embedding").agg(F.min("vec_id").alias("node"))
        self._points = workspace.store(lookup(points, node_ids, "embedding"))

        distinct_points = self._points.filter("vec_id = node")
        max_abs = F.greatest(F.array_max("embedding"), -F.array_min("embedding"))
        stats = distinct_points.agg(
            F.count("*"), F.max(F.size("embedding")), F.max(max_abs)
        )
        num_nodes, dimension, scale = stats.first()
        self._size = num_nodes
        self._dimension = dimension or 1
        self._nodes = workspace.store(
            distinct_points.select("node", self._packed(scale).alias("vector"))
        )
        nodes_per_block = min(_BLOCK_NODES, ceil(_BLOCK_BYTES / (4 * self._dimension)))
        parallelism = workspace.spark.sparkContext.defaultParallelism
        self._blocks = max(
            ceil(num_nodes / nodes_per_block),
            min(parallelism, num_nodes // _MIN_NODES),
            1,
        )

        nodes_with_block = self._nodes.select(
            _hash_partition_id("node", self._blocks).alias("block"), "node", "vector"
        )
        build_graph = partial(graph_blocks.link_nodes, degree, settled)
        self._index = workspace.store(
            _apply_per_group(
                nodes_with_block, "block", self._blocks, build_graph, LINKED_NODE_SCHEMA
            )
        )
        self.measured_recall: float | None = None

    def search(
        self, queries: DataFrame, k: int, beam_width: int = 96, min_recall: float = 0.95
    ) -> DataFrame:
        """Return approximate top-``k`` neighbours per valid query, excluding its own ``vec_id``.

        The result has ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact inner product as
        ``score``. Ties go to the smaller id, and queries without candidates produce no rows.

        A sample of up to 256 queries is answered by brute force as ground truth. The beam width is
        doubled until the sample's ``measured_recall`` reaches ``min_recall``, and only then are all
        queries run. The search falls back to a full scan if recall stalls or if the next beam
        search would score as many vectors as the index holds.
        """
        queries = filter_valid_vectors(queries).toDF("owner", "embedding")
        beam_width = max(beam_width, k + 1)
        # A single block may hold all the neighbours, and the blocks together must fill the beam.
        results_per_block = max(k + 1, ceil(beam_width / self._blocks))
        query_columns = {
            "vector": self._packed(None),
            "wanted": F.lit(results_per_block),
        }
        queries = self._work.store(queries.withColumns(query_columns))
        sample = self._work.store(
            queries.orderBy(F.xxhash64("owner")).limit(_RECALL_QUERIES)
        )
        ground_truth = self._work.store(self._exact_sample(sample, k + 1))
        seeds = self._work.store(self._starts(queries))
        current_width, previous_recall = beam_width, None
        while True:
            recall = _compute_recall(
                self._walk(sample, seeds, current_width), ground_truth
            )
            _log.info("A beam of %d has a recall of %s", current_width, recall)
            if recall is None or recall >= min_recall:
                beams = self._work.store(self._walk(queries, seeds, current_width))
                break
            stalled = (
                previous_recall is not None
                and recall - previous_recall <= _MIN_IMPROVEMENT * (1 - previous_recall)
            )
            current_width = 2 * current_width
            previous_recall = recall
            if stalled or current_width * 2 * self._degree * self._blocks >= self._size:
                beams = self._work.store(self._full_scan(queries, beam_width))
                recall = _compute_recall(beams, ground_truth)
                _log.warning(
                    "The graph's recall was %.3f; a full scan gave %.3f",
                    previous_recall,
                    recall,
                )
                break
        self.measured_recall = recall
        return checkpoint_to_storage(self._ranked(queries, beams, k))

    def _packed(self, scale: float | None) -> Column:
        pack_udf = make_arrow_udf(
            partial(graph_blocks.pack_vectors, self._dimension, scale), "binary"
        )
        return pack_udf(F.slice("embedding", 1, self._dimension))

    def _starts(self, queries: DataFrame) -> DataFrame:
        """Find the node identical to each query, if any, to use as an extra entry point."""
        distinct_points = self._points.filter("vec_id = node").select(
            "embedding", "node"
        )
        seed_nodes = F.array_compact(F.array("node")).alias("nodes")
        return queries.join(distinct_points, "embedding", "left").select(
            "owner", seed_nodes
        )

    def _walk(self, queries: DataFrame, seeds: DataFrame, beam_width: int) -> DataFrame:
        """Search every block and merge the results, replicating blocks for large query sets."""
        queries_per_task = min(
            _VISITS_PER_BLOCK, ceil(_BLOCK_BYTES / (4 * self._dimension))
        )
        num_replicas = max(ceil(queries.count() / queries_per_task), 1)
        query_rows = queries.select("owner", "vector", "wanted").join(seeds, "owner")
        query_rows = query_rows.withColumn(
            "copy", _hash_partition_id("owner", num_replicas)
        )
        task_rows = query_rows.withColumn(
            "block", _explode_range(self._blocks)
        ).unionByName(
            self._index.withColumn("copy", _explode_range(num_replicas)),
            allowMissingColumns=True,
        )
        task_rows = task_rows.withColumn(
            "task", F.col("block") * num_replicas + F.col("copy")
        )
        search_block = partial(graph_blocks.walk_block, beam_width)
        return _merge_neighbour_lists(
            _apply_per_group(
                task_rows,
                "task",
                self._blocks * num_replicas,
                search_block,
                NEIGHBOUR_LIST_SCHEMA,
            ),
            beam_width,
        )

    def _exact_sample(self, queries: DataFrame, k: int) -> DataFrame:
        sample = queries.select("owner", "vector").toArrow()

        def scan_partition(batches: Batches) -> Batches:
            for nodes in batches:
                if len(sample) and len(nodes):
                    yield from graph_blocks.brute_force_top_k(
                        k, sample, nodes
                    ).to_batches()

        return _merge_neighbour_lists(
            map_batches(self._nodes, scan_partition, NEIGHBOUR_LIST_SCHEMA), k
        )

    def _full_scan(self, queries: DataFrame, k: int) -> DataFrame:
        """Return each query's top ``k`` nodes by cross-joining query tiles with node tiles."""
        rows_per_tile = ceil(_TILE_BYTES / (4 * max(self._dimension, 64)))
        parallelism = self._work.spark.sparkContext.defaultParallelism
        num_tiles = {
            "owner": ceil(queries.count() / rows_per_tile),
            "node": max(ceil(self._size / rows_per_tile), parallelism),
        }
        tile_keys = "owner_tile", "node_tile"

        def group_by_tile(df: DataFrame, side: str, other_side: str) -> GroupedData:
            tile_id = _hash_partition_id(side, num_tiles[side])
            other_tile_id = _explode_range(num_tiles[other_side])
            df = df.select(side, "vector", tile_id.alias(f"{side}_tile"))
            return repartition_for_fanout(
                df.withColumn(f"{other_side}_tile", other_tile_id), *tile_keys
            ).groupBy(*tile_keys)

        cogrouped = group_by_tile(queries, "owner", "node").cogroup(
            group_by_tile(self._nodes, "node", "owner")
        )
        scan = partial(graph_blocks.scan_tile, k)
        neighbour_lists = cogrouped.applyInArrow(
            lambda query_tile, node_tile: scan(query_tile, node_tile),
            NEIGHBOUR_LIST_SCHEMA,
        )
        return _merge_neighbour_lists(neighbour_lists, k)

    def _ranked(self, queries: DataFrame, beams: DataFrame, k: int) -> DataFrame:
        """Expand each node to its first ``k + 1`` vector ids and rerank in double precision."""
        node_vectors = get_top_n_per_group(
            self._points, "node", ["vec_id"], k + 1
        ).drop("rank")
        query_nodes = beams.join(queries, "owner").select(
            "owner", "embedding", F.explode("nodes")
        )
        candidates = lookup(
            query_nodes.toDF("query_id", "query", "node"), node_vectors, "node"
        )
        products = F.array_compact(F.zip_with("query", "embedding", lambda x, y: x * y))
        score = F.aggregate(
            products, F.lit(0.0), lambda total, product: total + product
        )
        scored = candidates.filter("vec_id != query_id").withColumn("score", score)
        ranked = get_top_n_per_group(scored, "query_id", [F.desc("score"), "vec_id"], k)
        return ranked.select("query_id", "rank", "vec_id", "score")


def _hash_partition_id(key: str, num_partitions: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(num_partitions)).cast("int")


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))


def _apply_per_group(
    df: DataFrame,
    key: str,
    num_partitions: int,
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    groups = df.repartitionById(num_partitions, key).groupBy(key)
    return groups.applyInArrow(lambda group: func(group), schema)


def _merge_neighbour_lists(neighbour_lists: DataFrame, k: int) -> DataFrame:
    return map_sorted_groups(
        neighbour_lists,
        "owner",
        partial(graph_blocks.merge_lists, k),
        NEIGHBOUR_LIST_SCHEMA,
    )


def _compute_recall(beams: DataFrame, ground_truth: DataFrame) -> float | None:
    """Return the fraction of ``ground_truth`` nodes found in the beams, excluding self-matches."""
    expected = ground_truth.select(
        "owner", F.array_except("nodes", F.array("owner")).alias("truth")
    )
    num_hits = F.sum(F.size(F.array_intersect("nodes", "truth")))
    return (
        beams.join(expected, "owner")
        .agg(F.try_divide(num_hits, F.sum(F.size("truth"))))
        .first()[0]
    )
