"""Test graph-based nearest neighbour search against a brute-force search."""

from math import inf, nan
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ordertide.llm import queries
from ordertide.llm.corpus import Corpus
from ordertide.llm.neighbours import NeighbourGraph, find_nearest_neighbours
from ordertide.llm.workspace import Workspace
from tests.support import assert_same_rows, create_df, collect_tuples

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


def recall(
    results: list[tuple], vectors: dict[int, list], query_ids: list[int], k: int
) -> float:
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), np.float32).astype(float)
    hits = 0
    for query_id in query_ids:
        scores = dict(zip(ids.tolist(), matrix @ matrix[ids == query_id][0]))
        neighbours = sorted(row[1:] for row in results if row[0] == query_id)
        assert [rank for rank, *_ in neighbours] == list(range(1, k + 1))
        assert neighbours == sorted(neighbours, key=lambda row: (-row[2], row[1]))
        assert all(
            score == pytest.approx(scores[vec_id], abs=1e-12)
            for _, vec_id, score in neighbours
        )
        exact_ranking = sorted(
            set(scores) - {query_id},
            key=lambda vec_id: (-round(scores[vec_id], 12), vec_id),
        )
        hits += len(set(exact_ranking[:k]) & {vec_id for _, vec_id, _ in neighbours})
    return hits / (k * len(query_ids))


def test_recall_with_clusters_varying_norms_and_duplicates(spark, monkeypatch):
    monkeypatch.setattr("ordertide.llm.neighbours._VISITS_PER_BLOCK", 400)
    rng = np.random.default_rng(4)
    centroids = rng.normal(size=(12, 24))
    points = centroids[rng.integers(12, size=1500)] + rng.normal(size=(1500, 24))
    points *= rng.uniform(0.5, 1.5, (1500, 1))
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    vectors_df = create_df(spark, list(vectors.items()), VECTOR_SCHEMA)
    with Workspace(spark, "test") as workspace:
        graph = NeighbourGraph(vectors_df, workspace, degree=16)
        results = collect_tuples(graph.search(vectors_df.filter("vec_id % 20 = 0"), 10))
    assert graph.measured_recall >= 0.95
    assert recall(results, vectors, list(range(0, 1500, 20)), 10) >= 0.95


def test_blocks_store_each_vector_once_and_search_reaches_all_clusters(
    spark, monkeypatch, caplog
):
    monkeypatch.setattr("ordertide.llm.neighbours._BLOCK_NODES", 700, raising=False)
    rng = np.random.default_rng(6)
    centroids = rng.normal(size=(50, 32))
    points = centroids[rng.integers(50, size=8000)] + 0.1 * rng.normal(size=(8000, 32))
    vectors = dict(enumerate(points.tolist()))
    vectors_df = create_df(spark, list(vectors.items()), VECTOR_SCHEMA)
    with Workspace(spark, "test") as workspace:
        graph = NeighbourGraph(vectors_df, workspace, degree=8)
        for folder in Path(workspace.folder("empty").path).parent.iterdir():
            assert (
                sum(
                    pq.read_metadata(file).num_rows for file in folder.glob("*.parquet")
                )
                <= 8000
            )
        results = collect_tuples(
            graph.search(vectors_df.filter("vec_id % 200 = 0"), 10)
        )
    assert "full scan" not in caplog.text
    assert recall(results, vectors, list(range(0, 8000, 200)), 10) >= 0.95


def test_low_quality_graph_still_meets_recall_target(spark):
    vectors = dict(enumerate(np.random.default_rng(5).normal(size=(2000, 48)).tolist()))
    vectors_df = create_df(spark, list(vectors.items()), VECTOR_SCHEMA)
    with Workspace(spark, "test") as workspace:
        graph = NeighbourGraph(vectors_df, workspace, degree=1, settled=1.0)
        results = collect_tuples(
            graph.search(vectors_df.filter("vec_id % 100 = 0"), 10)
        )
    assert recall(results, vectors, list(range(0, 2000, 100)), 10) >= 0.95
    assert graph.measured_recall >= 0.95


def test_stalled_search_falls_back_to_full_scan_and_breaks_ties_by_id(
    spark, monkeypatch, caplog
):
    monkeypatch.setattr(
        NeighbourGraph, "_walk", lambda self, queries, beams, beam: beams
    )
    monkeypatch.setattr("ordertide.llm.neighbours._TILE_BYTES", 2**16, raising=False)
    # All vectors are distinct, but hundreds of them tie on score for each query.
    points = np.column_stack([np.arange(900) % 2 + 1, np.arange(900)]).astype(float)
    vectors_df = create_df(spark, list(enumerate(points.tolist())), VECTOR_SCHEMA)
    signs = {query_id: (-1.0) ** query_id for query_id in range(1000, 1300)}
    queries_df = create_df(
        spark,
        [(query_id, [sign, 0.0]) for query_id, sign in signs.items()],
        VECTOR_SCHEMA,
    )
    expected = [
        (query_id, rank, int(vec_id), float(sign * points[vec_id, 0]))
        for query_id, sign in signs.items()
        for rank, vec_id in enumerate(
            np.argsort(-sign * points[:, 0], kind="stable")[:5], 1
        )
    ]
    assert_same_rows(find_nearest_neighbours(vectors_df, queries_df, 5), expected)
    assert "a full scan gave 1.000" in caplog.text


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [nan, 1.0],
        [inf, 1.0],
        [1.0, -inf],
    ]
    rows = [
        *enumerate(invalid_vectors, 10),
        (None, [9.0, 9.0]),
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
    ]
    rows += [
        (2, [2.0, 0.0]),
        (1, [2.0, 5.0]),
        (3, [2.0, 0.0]),
        (4, [-1.0]),
        (5, [2.0**100, 0.0, 1.0]),
    ]
    vectors_df = create_df(spark, rows, VECTOR_SCHEMA).withColumns(
        dict.fromkeys(("node", "score", "rank"), F.lit("x"))
    )
    result_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 0 or vec_id >= 10"), 20
    )
    expected = [(5, 2.0**100), (1, 2.0), (2, 2.0), (3, 2.0), (4, -1.0)]
    assert_same_rows(
        result_df, [(0, rank, *row) for rank, row in enumerate(expected, 1)]
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_rows_without_candidates(spark, rows):
    vectors_df = create_df(spark, rows, VECTOR_SCHEMA)
    assert find_nearest_neighbours(vectors_df, vectors_df, 3).isEmpty()


def test_embedding_neighbours_query_meets_recall_target(spark, sample_dir):
    vectors = dict(
        collect_tuples(
            Corpus(spark, sample_dir).table("embeddings"), "vec_id", "embedding"
        )
    )
    result_df = queries.embedding_neighbours(spark, sample_dir)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    query_ids = [vec_id for vec_id in vectors if vec_id % 20 == 0]
    assert recall(collect_tuples(result_df), vectors, query_ids, 20) >= 0.95
