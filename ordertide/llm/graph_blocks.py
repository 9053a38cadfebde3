"""Per-task operations on the blocks of a k-NN graph and on partial top-k neighbour lists.

A block has one row per node: the ``node`` id, its packed ``vector``, its ``links`` as indices into
the block's sorted nodes, and an ``entry`` flag that marks search entry points.
"""

from collections.abc import Iterable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa

from ordertide.llm import arrays

# The nearest neighbours found so far for an ``owner``, in descending score order.
NEIGHBOUR_LIST_SCHEMA = "owner long, nodes array<long>, scores array<float>"
LINKED_NODE_SCHEMA = "block int, node long, vector binary, links binary, entry boolean"
# Block indices are limited to 16 bits so that two indices and a score fit in one 64-bit sort key.
MAX_BLOCK_NODES = 2**16

_HUB_BATCH_SIZE = 32
_CANDIDATE_BATCH_SIZE = 2**20
_BEAM_SLOT_BATCH_SIZE = 2**20
_QUERY_BATCH_SIZE = 2**13
# Maximum fraction of the beam expanded in one search step.
_STEP_FRACTION = 1 / 3
_QUERIES_PER_GROUP = 8
_SCORE_BATCH_SIZE = 2**21

# Parallel arrays of owner indices, candidate node indices and scores.
Candidates = tuple[np.ndarray, np.ndarray, np.ndarray]


def pack_vectors(dimension: int, scale: float | None, vectors: pa.Array) -> pa.Array:
    """Pack vectors as zero-padded float32, divided by ``scale`` or their max absolute value."""
    values, offsets = arrays.flatten_lists(vectors)
    matrix = np.zeros((len(vectors), dimension))
    matrix.ravel()[
        arrays.concat_ranges(np.arange(len(vectors)) * dimension, np.diff(offsets))
    ] = values
    matrix /= scale or np.abs(matrix).max(axis=1, keepdims=True, initial=1e-300)
    return arrays.binary_array(
        matrix.astype(np.float32), np.arange(len(vectors) + 1) * dimension
    )


def link_nodes(degree: int, settled: float, block: pa.Table) -> pa.Table:
    """Run NN-descent from random neighbours until the update rate is at most ``settled``."""
    if len(block) > MAX_BLOCK_NODES:
        raise ValueError(
            f"A block holds at most {MAX_BLOCK_NODES} nodes, not {len(block)}"
        )
    block = block.sort_by("node")
    vectors = _column_to_matrix(block)
    node_idx = np.arange(len(block))
    shifts = 1 + np.random.default_rng(0).permutation(len(node_idx) - 1)[:degree]
    nodes = (node_idx[:, None] + shifts) % len(node_idx)
    scores = np.empty(nodes.shape, np.float32)
    is_new = np.ones(nodes.shape, bool)
    for slot in range(len(shifts)):
        scores[:, slot] = np.vecdot(vectors, vectors[nodes[:, slot]])
    while is_new.any():
        previous_nodes = nodes.copy()
        thresholds = _get_score_thresholds(scores)
        candidates = _local_join(
            vectors, thresholds, *_build_neighbourhoods(nodes, scores, is_new)
        )
        _apply_candidates(nodes, scores, thresholds, candidates)
        is_new = (nodes[:, :, None] != previous_nodes[:, None, :]).all(axis=2)
        if is_new.mean() <= settled:
            break

    links = _build_neighbourhoods(nodes, scores, is_new)[0][:, 1:].astype(np.int32)
    packed_links = arrays.binary_array(
        links.ravel(), np.arange(len(node_idx) + 1) * links.shape[1]
    )
    # Every connected component gets an entry point, since one of its nodes has the lowest hash.
    hashes = arrays.mix(block["node"].to_numpy())
    is_entry = (hashes[:, None] < hashes[nodes]).all(axis=1)
    return block.append_column("links", packed_links).append_column(
        "entry", pa.array(is_entry)
    )


def walk_block(beam: int, rows: pa.Table) -> pa.Table:
    """Run a beam search over one block and return the top ``wanted`` nodes for each query.

    Query rows are those with an ``owner``. Each search starts from the block's highest-scoring
    entry points and from any of the query's seed ``nodes`` that are in this block.
    """
    query_rows, block = (
        rows.filter(rows[key].is_valid()).sort_by(key) for key in ("owner", "node")
    )
    if not len(query_rows) or not len(block):
        return _empty_neighbour_lists()
    node_ids = block["node"].to_numpy()
    vectors = _column_to_matrix(block)
    links = _column_to_matrix(block, "links", np.int32)
    beam = min(beam, len(block))
    entry_points = np.union1d(
        np.flatnonzero(block["entry"].to_numpy()), np.arange(beam)
    )
    num_batches = ceil(
        len(query_rows) / min(_QUERY_BATCH_SIZE, _BEAM_SLOT_BATCH_SIZE // beam)
    )
    results = []
    batch_size = ceil(len(query_rows) / num_batches)
    for start in range(0, len(query_rows), batch_size):
        batch = query_rows.slice(start, batch_size)
        queries = _column_to_matrix(batch)
        seed_ids, offsets = arrays.flatten_lists(batch["nodes"])
        in_block = np.isin(seed_ids, node_ids)
        query_idx = arrays.offsets_to_row_ids(offsets)[in_block]
        seed_idx = np.searchsorted(node_ids, seed_ids[in_block])
        seeds = query_idx, seed_idx, np.vecdot(queries[query_idx], vectors[seed_idx])
        nodes, scores = _init_beams(vectors, entry_points, queries, beam)
        _apply_candidates(nodes, scores, _get_score_thresholds(scores), [seeds])
        _beam_search(vectors, links, queries, nodes, scores)
        top_idx = np.nonzero(np.arange(beam) < batch["wanted"].to_numpy()[:, None])
        results.append(
            _build_neighbour_lists(
                batch["owner"].to_numpy(),
                top_idx[0],
                node_ids[nodes[top_idx]],
                scores[top_idx],
            )
        )
    return pa.Table.from_batches(results)


def brute_force_top_k(
    count: int, queries: pa.Table, nodes: pa.RecordBatch | pa.Table
) -> pa.Table:
    """Score every query against every node and return the top ``count`` nodes per query."""
    scores = _column_to_matrix(queries) @ _column_to_matrix(pa.table(nodes)).T
    query_idx, node_idx = np.nonzero(
        scores >= np.sort(scores)[:, -min(count, len(nodes)), None]
    )
    owners = queries["owner"].to_numpy()
    node_ids = nodes["node"].to_numpy()[node_idx]
    return pa.table(
        _select_top_k(owners, query_idx, node_ids, scores[query_idx, node_idx], count)
    )


def scan_tile(count: int, queries: pa.Table, nodes: pa.Table) -> pa.Table:
    """Run ``brute_force_top_k`` on batches of queries to bound the size of the score matrix."""
    if not len(queries) or not len(nodes):
        return _empty_neighbour_lists()
    batch_size = max(_SCORE_BATCH_SIZE // len(nodes), 1)
    batches = (
        queries.slice(start, batch_size) for start in range(0, len(queries), batch_size)
    )
    return pa.concat_tables(
        [brute_force_top_k(count, batch, nodes) for batch in batches]
    )


def merge_lists(count: int, lists: pa.RecordBatch) -> pa.RecordBatch:
    """Merge each owner's disjoint neighbour lists and keep the top ``count`` nodes."""
    owners, owner_idx = np.unique(lists["owner"].to_numpy(), return_inverse=True)
    nodes, offsets = arrays.flatten_lists(lists["nodes"])
    scores = arrays.flatten_lists(lists["scores"])[0]
    return _select_top_k(
        owners, np.repeat(owner_idx, np.diff(offsets)), nodes, scores, count
    )


def _column_to_matrix(
    rows: pa.Table, column: str = "vector", dtype: type = np.float32
) -> np.ndarray:
    data, _ = arrays.flatten_bytes(rows[column].combine_chunks())
    return data.view(dtype).reshape(len(rows), -1)


def _build_neighbourhoods(
    nodes: np.ndarray, scores: np.ndarray, is_new: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's neighbourhood, padded with -1, and a mask of its new members.

    A neighbourhood holds the node itself (the hub), its neighbours and its top reverse neighbours.
    """
    node_idx = np.arange(len(nodes))
    degree = nodes.shape[1]
    members = np.column_stack([node_idx, nodes, np.full(nodes.shape, -1)])
    is_new_member = np.pad(is_new, ((0, 0), (1, degree)))
    is_one_way = np.ones(nodes.shape, bool)
    neighbours = nodes.astype(np.uint16)
    for slot in range(degree):
        is_one_way[:, slot] = (
            neighbours[nodes[:, slot]] != node_idx.astype(np.uint16)[:, None]
        ).all(axis=1)
    sources = np.nonzero(is_one_way)[0]
    hubs = nodes[is_one_way]
    order = np.argsort(
        hubs << 32 | _flip_float_sort_order(scores[is_one_way].view(np.uint32))
    )
    ranks = arrays.positions_in_runs(hubs[order])
    top_idx = order[ranks < degree]
    ranks = ranks[ranks < degree]
    reverse_slots = hubs[top_idx], 1 + degree + ranks
    members[reverse_slots], is_new_member[reverse_slots] = (
        sources[top_idx],
        is_new[is_one_way][top_idx],
    )
    return members, is_new_member


def _local_join(
    vectors: np.ndarray, thresholds: np.ndarray, members: np.ndarray, is_new: np.ndarray
) -> Iterator[Candidates]:
    """Yield candidate pairs of nodes that share a neighbourhood (the NN-descent local join).

    A pair is emitted only if at least one node is new and the score exceeds the owner's threshold,
    the lowest score in its neighbour list.
    """
    width = members.shape[1]
    for start in range(0, len(members), _HUB_BATCH_SIZE):
        batch = members[start : start + _HUB_BATCH_SIZE]
        batch_is_new = is_new[start : start + _HUB_BATCH_SIZE]
        member_vectors = vectors.take(batch, axis=0)
        scores = member_vectors @ member_vectors.transpose(0, 2, 1).copy()
        flat_idx = np.flatnonzero(scores > thresholds[batch][:, :, None])
        left = flat_idx // width
        right = flat_idx // width**2 * width + flat_idx % width
        owner_idx = batch.take(left)
        node_idx = batch.take(right)
        is_valid = (
            (node_idx >= 0)
            & (owner_idx != node_idx)
            & (batch_is_new.take(left) | batch_is_new.take(right))
        )
        yield owner_idx[is_valid], node_idx[is_valid], scores.take(flat_idx[is_valid])


def _init_beams(
    vectors: np.ndarray, entry_points: np.ndarray, queries: np.ndarray, beam: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's top ``beam`` entry points and their scores, highest score first."""
    nodes = []
    scores = []
    entry_vectors = vectors[entry_points].T
    for batch in np.array_split(
        queries, ceil(len(queries) * len(entry_points) / _SCORE_BATCH_SIZE)
    ):
        batch_scores = batch @ entry_vectors
        keys = _flip_float_sort_order(batch_scores.view(np.uint32)).astype(
            np.int64
        ) << 16 | np.arange(len(entry_points))
        keys.partition(beam - 1)
        top_idx = np.sort(keys[:, :beam]) & 0xFFFF
        nodes.append(entry_points[top_idx])
        scores.append(np.take_along_axis(batch_scores, top_idx, 1))
    return np.concatenate(nodes), np.concatenate(scores)


def _beam_search(
    vectors: np.ndarray,
    links: np.ndarray,
    queries: np.ndarray,
    nodes: np.ndarray,
    scores: np.ndarray,
) -> None:
    """Update each beam in place, expanding its nodes best-first until all have been visited."""
    beam = nodes.shape[1]
    stride = len(vectors) // 8 + 1
    # Bitset with one bit per (query, node) pair.
    visited = np.zeros(len(queries) * stride, np.uint8)
    thresholds = _get_score_thresholds(scores)
    max_step_size = ceil(_STEP_FRACTION * beam)
    step_size = 4
    active_queries = np.arange(len(queries))
    while len(active_queries):
        beams = nodes[active_queries]
        byte_idx = active_queries[:, None] * stride + (beams >> 3)
        bit_masks = 1 << (beams.astype(np.uint8) & 7)
        unvisited = np.flatnonzero(visited.take(byte_idx) & bit_masks == 0)
        # Expand few nodes at first, since early results replace most of the beam.
        step_size = min(4 * step_size, max_step_size)
        frontier = unvisited[arrays.positions_in_runs(unvisited // beam) < step_size]
        query_idx = active_queries[frontier // beam]
        hubs = beams.take(frontier)
        np.add.at(visited, byte_idx.take(frontier), bit_masks.take(frontier))
        candidates = _expand_hubs(vectors, links, queries, thresholds, query_idx, hubs)
        _apply_candidates(nodes, scores, thresholds, candidates)
        active_queries = query_idx[arrays.run_start_mask(query_idx)]


def _expand_hubs(
    vectors: np.ndarray,
    links: np.ndarray,
    queries: np.ndarray,
    thresholds: np.ndarray,
    query_idx: np.ndarray,
    hubs: np.ndarray,
) -> Iterator[Candidates]:
    """For each (query, hub) pair, yield the hub's neighbours that meet the query's threshold.

    Queries on the same hub are batched into groups, padded with -1, so that the neighbour vectors
    are fetched once per group.
    """
    order = np.argsort(hubs.astype(np.uint16), kind="stable")
    slots = arrays.positions_in_runs(hubs[order]) % _QUERIES_PER_GROUP
    group_hubs = hubs[order][slots == 0]
    width = links.shape[1]
    query_groups = np.full((len(group_hubs), _QUERIES_PER_GROUP), -1, np.int32)
    query_groups[np.cumsum(slots == 0) - 1, slots] = query_idx[order]
    for start in range(0, len(group_hubs), _HUB_BATCH_SIZE):
        batch = slice(start, start + _HUB_BATCH_SIZE)
        batch_links = links[group_hubs[batch]]
        batch_groups = query_groups[batch]
        scores = vectors.take(batch_links, axis=0) @ queries.take(
            batch_groups, axis=0
        ).transpose(0, 2, 1)
        flat_idx = np.flatnonzero(scores >= thresholds.take(batch_groups)[:, None, :])
        link_idx = flat_idx // _QUERIES_PER_GROUP
        owner_idx = batch_groups[link_idx // width, flat_idx % _QUERIES_PER_GROUP]
        node_idx = batch_links.take(link_idx)
        is_valid = node_idx >= 0
        yield owner_idx[is_valid], node_idx[is_valid], scores.take(flat_idx[is_valid])


def _apply_candidates(
    nodes: np.ndarray,
    scores: np.ndarray,
    thresholds: np.ndarray,
    candidates: Iterable[Candidates],
) -> None:
    """Merge candidates into the neighbour lists in bounded batches, updating ``thresholds``."""
    pending_keys, num_pending = [], 0
    for batch in candidates:
        pending_keys.append(_encode_sort_keys(*batch))
        num_pending += len(pending_keys[-1])
        if num_pending >= _CANDIDATE_BATCH_SIZE:
            _update_neighbour_lists(
                nodes, scores, thresholds, np.concatenate(pending_keys)
            )
            pending_keys, num_pending = [], 0
    if num_pending:
        _update_neighbour_lists(nodes, scores, thresholds, np.concatenate(pending_keys))


def _update_neighbour_lists(
    nodes: np.ndarray, scores: np.ndarray, thresholds: np.ndarray, keys: np.ndarray
) -> None:
    """Merge candidate ``keys`` in place, keeping each list's top distinct nodes in score order."""
    owners = np.flatnonzero(np.bincount((keys >> 48).astype(np.int64)))
    width = nodes.shape[1]
    keys = np.append(
        keys, _encode_sort_keys(owners[:, None], nodes[owners], scores[owners])
    )
    keys.sort()
    keys = keys[arrays.run_start_mask(keys >> 32)]
    # Swap the node and score fields so that each owner's keys sort by descending score.
    keys = keys >> 48 << 48 | (keys & 0xFFFFFFFF) << 16 | keys >> 32 & 0xFFFF
    keys.sort()
    top_keys = keys[
        keys.searchsorted(owners.astype(np.uint64) << 48)[:, None] + np.arange(width)
    ]
    nodes[owners] = top_keys.astype(np.uint16)
    scores[owners] = _flip_float_sort_order((top_keys >> 16).astype(np.uint32)).view(
        np.float32
    )
    thresholds[owners] = scores[owners, -1]


def _get_score_thresholds(scores: np.ndarray) -> np.ndarray:
    """Return each list's minimum score, plus an infinite sentinel that rejects padding (-1)."""
    return np.append(scores.min(axis=1), np.float32(np.inf))


def _encode_sort_keys(
    owner_idx: np.ndarray, node_idx: np.ndarray, scores: np.ndarray
) -> np.ndarray:
    """Pack candidates into uint64 keys that sort by owner, node and descending score."""
    pairs = owner_idx.astype(np.uint64) << 16 | node_idx.astype(np.uint64)
    return pairs << 32 | _flip_float_sort_order(scores.view(np.uint32))


def _flip_float_sort_order(bits: np.ndarray) -> np.ndarray:
    """Flip the non-sign bits of positive floats to get descending sort keys. Self-inverse."""
    return bits ^ ((bits >> 31) - np.uint32(1)) >> 1


def _select_top_k(
    owners: np.ndarray,
    owner_idx: np.ndarray,
    nodes: np.ndarray,
    scores: np.ndarray,
    count: int,
) -> pa.RecordBatch:
    """Select the top ``count`` of each owner's already distinct nodes. Smaller ids win ties."""
    order = np.lexsort((nodes, -scores, owner_idx))
    top_idx = order[arrays.positions_in_runs(owner_idx[order]) < count]
    return _build_neighbour_lists(
        owners, owner_idx[top_idx], nodes[top_idx], scores[top_idx]
    )


def _build_neighbour_lists(
    owners: np.ndarray, owner_idx: np.ndarray, nodes: np.ndarray, scores: np.ndarray
) -> pa.RecordBatch:
    """Group nodes and scores into one row per owner. Inputs must be sorted by ``owner_idx``."""
    offsets = arrays.run_offsets(owner_idx)
    lists = [arrays.list_array(column, offsets) for column in (nodes, scores)]
    return pa.record_batch(
        [owners[owner_idx[offsets[:-1]]], *lists], ["owner", "nodes", "scores"]
    )


def _empty_neighbour_lists() -> pa.Table:
    empty = np.zeros(0, np.int64)
    return pa.table(
        _build_neighbour_lists(empty, empty, empty, np.zeros(0, np.float32))
    )
