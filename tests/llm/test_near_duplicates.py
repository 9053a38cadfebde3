"""Test near-duplicate clustering against brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from ordertide.llm.alignment import banded_edit_distance
from ordertide.llm.near_duplicates import SimilarityCriteria, cluster_near_duplicates
from ordertide.llm.order_minhash import (
    hash_shingles_with_occurrence,
    compute_order_sketches,
)
from ordertide.llm.words import split_words
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    tokenize_words,
    generate_text,
    words,
)
from tests.support import collect_tuples


def edit_distance(left: list, right: list) -> int:
    row = list(range(len(right) + 1))
    for i, left_token in enumerate(left):
        prev_row, row = row, [i + 1]
        for j, right_token in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_token != right_token),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def brute_force_clusters(texts: list[str]) -> dict[int, int]:
    doc_tokens = [tokenize_words(text) for text in texts]
    shingles = [
        Counter(zip(*(tokens[offset:] for offset in range(5)))) for tokens in doc_tokens
    ]
    cluster_ids = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        intersection_size = (shingles[a] & shingles[b]).total()
        union_size = (shingles[a] | shingles[b]).total()
        if cluster_ids[a] != cluster_ids[b] and 5 * intersection_size >= 4 * union_size:
            if 5 * edit_distance(doc_tokens[a], doc_tokens[b]) <= max(
                len(doc_tokens[a]), len(doc_tokens[b])
            ):
                min_id, max_id = sorted([cluster_ids[a], cluster_ids[b]])
                cluster_ids = [
                    min_id if cluster_id == max_id else cluster_id
                    for cluster_id in cluster_ids
                ]
    return dict(enumerate(cluster_ids))


def apply_random_edits(
    tokens: list[str], edit_count: int, rng: random.Random
) -> list[str]:
    edited = list(tokens)
    for _ in range(edit_count):
        position = rng.randrange(len(edited))
        edited[position : position + rng.randint(0, 1)] = words(
            rng.randint(0, 1), rng.random()
        )
    return edited


def sketch_similarity(left: str, right: str) -> float:
    sketches = compute_order_sketches(
        hash_shingles_with_occurrence(split_words(pa.array([left, right])), 5), 600, 3
    )
    return (sketches.row(0) == sketches.row(1)).mean()


@settings(deadline=None, max_examples=400)
@given(*[st.lists(st.integers(0, 2), max_size=25)] * 2, st.integers(0, 12))
def test_banded_edit_distance_is_exact_within_limit(left, right, limit):
    distance = edit_distance(left, right)
    actual = banded_edit_distance(np.array(left), np.array(right), limit)
    assert actual == (distance if distance <= limit else None)


def test_sketches_are_sensitive_to_order_and_repetition():
    first = generate_text(300, 1)
    second = generate_text(300, 2)
    assert sketch_similarity(f"{first} {second}", f"{first.upper()}, {second}!") == 1
    assert 0.15 < sketch_similarity(f"{first} {second}", f"{second} {first}") < 0.35
    assert sketch_similarity("ba " * 20, "ba " * 200) < 0.02


def test_clusters_match_brute_force(spark):
    rng = random.Random(3)
    base = words(100, "base")
    passage = words(60, "passage")
    base_variants = [
        apply_random_edits(base, rng.randint(0, 4), rng) for _ in range(60)
    ]
    shared_prefix_docs = [passage + words(rng.randint(2, 40), i) for i in range(60)]
    near_duplicates = [
        apply_random_edits(tokens, 1, rng) for tokens in shared_prefix_docs[:15]
    ]
    edit_chain = [words(80, "chain")]
    for _ in range(25):
        edit_chain.append(apply_random_edits(edit_chain[-1], 1, rng))
    rotations = [base[offset:] + base[:offset] for offset in range(5, 100, 12)]
    texts = [
        " ".join(tokens)
        for tokens in base_variants
        + shared_prefix_docs
        + near_duplicates
        + edit_chain
        + rotations
    ]
    rng.shuffle(texts)
    clusters_df = cluster_near_duplicates(
        documents(spark, texts), SimilarityCriteria(pivots=1)
    )
    assert dict(collect_tuples(clusters_df)) == brute_force_clusters(texts)


def test_detects_difference_at_end_of_long_text(spark):
    prefix = generate_text(30_000, "start")
    texts = [
        f"{prefix} {generate_text(9000, 1)}",
        f"{prefix} {generate_text(9000, 2)}",
        f"ba {prefix} {generate_text(8990, 1)}",
    ]
    assert collect_tuples(cluster_near_duplicates(documents(spark, texts))) == [
        (0, 0),
        (1, 1),
        (2, 0),
    ]


def test_handles_edge_case_rows(spark):
    cluster_ids = dict(
        collect_tuples(cluster_near_duplicates(make_edge_case_documents(spark)))
    )
    assert cluster_ids == {
        1: 1,
        2: 1,
        3: 3,
        4: 4,
        5: 5,
        6: 6,
        7: -8,
        -8: -8,
        2**62: 2**62,
    }
