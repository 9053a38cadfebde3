"""Size-balanced sharding that co-locates linked documents, using balanced label propagation.

Based on Ugander and Backstrom, "Balanced Label Propagation for Partitioning Massive Graphs" (2013).
Linked documents start evenly distributed. In each pass they propose a move to the shard with most of
their neighbours, and each shard accepts moves up to its quota. Unlinked documents do not affect the
edge cut, so they are assigned last to balance the shards.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordertide.llm.workspace import Workspace, checkpoint_to_storage
from ordertide.operators.joins import lookup

# Prefix sums are computed in this many independent slices.
_NUM_SLICES = 2048


def assign_balanced_shards(
    sizes: DataFrame,
    links: DataFrame,
    num_shards: int,
    slack: float = 0.03,
    max_passes: int = 20,
) -> DataFrame:
    """Return each ``doc_id`` in ``sizes`` with its ``size``, ``shard`` and dense, 0-based ``slot``.

    ``links`` holds undirected ``doc_id`` and ``neighbour`` pairs. Shard sizes differ from the mean
    by about one document, plus ``slack`` if nearly all documents are linked. A linked group too
    large for one shard is split. The result does not depend on the input partitioning.

    Rows with a null id are ignored, a duplicate id takes its largest size, and a size that is null
    or below 1 counts as 1. Duplicate links, self-loops and links to unknown documents have no
    effect. Ties go to the shard with more free capacity, other columns are ignored, and empty input
    gives empty output.
    """
    with Workspace(sizes.sparkSession, "sharding") as workspace:
        size = F.greatest(F.max("size"), F.lit(1)).cast("long").alias("size")
        nodes = workspace.store(
            sizes.filter(F.col("doc_id").isNotNull()).groupBy("doc_id").agg(size)
        )
        edges = workspace.store(_build_undirected_edges(links, nodes))
        degrees = edges.groupBy("doc_id").agg(F.count("*").alias("degree"))
        nodes = workspace.store(nodes.join(degrees, "doc_id", "left"), replacing=nodes)
        is_linked = F.col("degree").isNotNull()
        totals = nodes.agg(
            F.sum("size"), F.sum(F.when(is_linked, F.col("size")))
        ).first()
        mean_load, mean_linked_load = ((total or 0) / num_shards for total in totals)

        capacity = max(mean_load, (1 + slack) * mean_linked_load)
        min_load = (1 - slack) * mean_linked_load if capacity > mean_load else 0
        assignments = workspace.store(
            _assign_randomly_by_capacity(
                nodes.filter(is_linked), [mean_linked_load] * num_shards
            )
        )
        loads = _get_shard_loads(assignments, num_shards)
        for _ in range(max_passes):
            free_capacity = [capacity - load for load in loads]
            proposals = workspace.store(
                _propose_moves(assignments, edges, free_capacity)
            )
            if proposals.isEmpty():
                break
            moves = workspace.store(
                _resolve_swap_conflicts(proposals, edges), replacing=proposals
            )
            if min_load:
                outflow_quotas = [load - min_load for load in loads]
                moves = workspace.store(
                    _filter_moves_by_quota(moves, "shard", outflow_quotas),
                    replacing=moves,
                )
            moves = workspace.store(
                _filter_moves_by_quota(moves, "target", free_capacity), replacing=moves
            )
            if moves.isEmpty():
                break
            updated = assignments.join(
                moves.select("doc_id", "target"), "doc_id", "left"
            )
            updated = updated.withColumn("shard", F.coalesce("target", "shard")).drop(
                "target"
            )
            assignments = workspace.store(updated, replacing=assignments)
            loads = _get_shard_loads(assignments, num_shards)
            workspace.release(moves)

        # Assign small documents last to correct the imbalance left by large ones.
        is_large = F.col("size") > mean_load / 20
        for size_filter in (is_large, ~is_large):
            fill_amounts = _compute_fill_amounts(
                _get_shard_loads(assignments, num_shards), mean_load * num_shards
            )
            unlinked = nodes.filter(~is_linked & size_filter)
            fill_ratio = (unlinked.agg(F.sum("size")).first()[0] or 0) / (
                sum(fill_amounts) or 1
            )
            new_assignments = _assign_randomly_by_capacity(
                unlinked, [fill_ratio * amount for amount in fill_amounts]
            )
            assignments = assignments.unionByName(workspace.store(new_assignments))
        with_slots = _with_exclusive_prefix_sum(
            assignments.drop("degree"), ["shard"], F.lit(1)
        )
        return checkpoint_to_storage(
            with_slots.select("doc_id", "size", "shard", F.col("before").alias("slot"))
        )


def build_group_links(members: DataFrame, group_col: str) -> DataFrame:
    """Link each ``doc_id`` to the smallest id in its group, using at most one link per member."""
    members = members.select("doc_id", group_col)
    representatives = members.groupBy(group_col).agg(
        F.min("doc_id").alias("neighbour"), F.count("*").alias("n")
    )
    linked = lookup(members, representatives.filter("n > 1"), group_col)
    return linked.filter("doc_id != neighbour").select("doc_id", "neighbour")


def _build_undirected_edges(links: DataFrame, nodes: DataFrame) -> DataFrame:
    valid_links = links.select("doc_id", "neighbour").filter("doc_id != neighbour")
    for endpoint in ("doc_id", "neighbour"):
        valid_links = valid_links.join(
            nodes.select(F.col("doc_id").alias(endpoint)), endpoint, "left_semi"
        )
    both_directions = F.stack(F.lit(2), "doc_id", "neighbour", "neighbour", "doc_id")
    return valid_links.select(both_directions.alias("doc_id", "neighbour")).distinct()


def _get_shard_loads(assignments: DataFrame, num_shards: int) -> list[int]:
    loads = dict(assignments.groupBy("shard").agg(F.sum("size")).collect())
    return [loads.get(shard, 0) for shard in range(num_shards)]


def _propose_moves(
    assignments: DataFrame, edges: DataFrame, free_capacity: Sequence[float]
) -> DataFrame:
    """Return documents that would have more neighbours in a ``target`` shard with enough capacity.

    ``crowd`` is the minimum degree among those neighbours.
    """
    neighbour_shards = assignments.select("doc_id", "shard", "degree").toDF(
        "neighbour", "target", "crowd"
    )
    neighbour_counts = edges.join(neighbour_shards, "neighbour").groupBy(
        "doc_id", "target"
    )
    neighbour_counts = neighbour_counts.agg(
        F.count("*").alias("count"), F.min("crowd").alias("crowd")
    )
    is_current_shard = F.col("target") == F.col("shard")
    available = F.lit(free_capacity)[F.col("target")]
    candidate = F.when(
        ~is_current_shard & (available >= F.col("size")),
        F.struct("count", available, "target", "crowd"),
    )
    best_moves = neighbour_counts.join(assignments, "doc_id").groupBy(
        *assignments.columns
    )
    best_moves = best_moves.agg(
        F.max(candidate).alias("best"),
        F.sum(F.when(is_current_shard, F.col("count"))).alias("own"),
    )
    gain = (F.col("best.count") - F.coalesce("own", F.lit(0))).alias("gain")
    return best_moves.select(
        *assignments.columns, "best.target", "best.crowd", gain
    ).filter("gain > 0")


def _resolve_swap_conflicts(proposals: DataFrame, edges: DataFrame) -> DataFrame:
    """When two neighbours would swap shards, keep only the move of the lower-degree one."""
    priority = F.struct("degree", F.xxhash64("doc_id").alias("draw"), "doc_id")
    moves = proposals.select("doc_id", "shard", "target", priority.alias("turn"))
    neighbour_moves = moves.toDF(
        "neighbour", "their_shard", "their_target", "their_turn"
    )
    pairs = edges.join(moves, "doc_id").join(neighbour_moves, "neighbour")
    rejected = pairs.filter(
        "target = their_shard and shard = their_target and their_turn < turn"
    )
    return proposals.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti")


def _filter_moves_by_quota(
    moves: DataFrame, shard_col: str, quotas: Sequence[float]
) -> DataFrame:
    """Keep the moves that fit within each shard's quota.

    Moves that consolidate small groups take priority, since a very large group must be split anyway,
    followed by those with higher gain per byte.
    """
    log_bytes_per_link = F.floor(F.log2(F.col("size") / F.col("gain")))
    priority = 128 * F.floor(F.log2("crowd")) + log_bytes_per_link
    cumulative = _with_exclusive_prefix_sum(
        moves, [shard_col], F.col("size"), first_by=priority
    )
    within_quota = F.col("before") + F.col("size") <= F.lit(quotas)[F.col(shard_col)]
    return cumulative.filter(within_quota).drop("before")


def _assign_randomly_by_capacity(
    nodes: DataFrame, capacities: Sequence[float]
) -> DataFrame:
    """Order documents pseudo-randomly and split them into shards of the given capacities."""
    upper_bounds = F.lit([float(bound) for bound in accumulate(capacities)])
    midpoint = F.col("before") + F.col("size") / 2
    shard = F.least(
        F.size(F.filter(upper_bounds, lambda bound: bound <= midpoint)),
        F.lit(len(capacities) - 1),
    )
    return (
        _with_exclusive_prefix_sum(nodes, [], F.col("size"))
        .withColumn("shard", shard)
        .drop("before")
    )


def _compute_fill_amounts(loads: Sequence[int], total: float) -> list[float]:
    """Return how much to add to each load so they sum to ``total``, water-filling from the lowest."""
    lowest_loads = sorted(loads)
    while len(lowest_loads) > 1 and lowest_loads[-1] * len(lowest_loads) > total:
        total -= lowest_loads.pop()
    return [max(total / len(lowest_loads) - load, 0) for load in loads]


def _with_exclusive_prefix_sum(
    df: DataFrame, group_cols: list[str], weight: Column, first_by: Column | int = 0
) -> DataFrame:
    """Add ``before``: the weight of preceding rows in the group, by ``first_by`` then id hash."""
    sliced = df.withColumn(
        "slice",
        F.lit(first_by) * _NUM_SLICES
        + F.pmod(F.xxhash64("doc_id"), F.lit(_NUM_SLICES)),
    )
    slice_keys = [*group_cols, "slice"]
    totals = sliced.groupBy(slice_keys).agg(F.sum(weight).alias("weight"))
    slice_cumsum = F.sum("weight").over(
        Window.partitionBy(*group_cols).orderBy("slice")
    )
    offsets = totals.select(
        *slice_keys, (slice_cumsum - F.col("weight")).alias("before")
    )
    row_cumsum = F.sum(weight).over(Window.partitionBy(*slice_keys).orderBy("doc_id"))
    result = sliced.join(offsets, slice_keys).withColumn(
        "before", F.col("before") + row_cumsum - weight
    )
    return result.drop("slice")
