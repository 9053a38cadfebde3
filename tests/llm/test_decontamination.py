"""Test greedy string tiling and benchmark contamination detection against a brute-force search."""

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from ordertide.llm import arrays
from ordertide.llm.decontamination import build_contamination_report, find_leaked_items
from ordertide.llm.tiling import find_greedy_tiles
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    make_edge_case_rows,
    tokenize_words,
    generate_text,
    words,
)
from tests.support import assert_same_rows, create_df, collect_tuples

ITEM_SCHEMA = "item_id long, text string"


def brute_force_tiles(item: list, doc: list, min_match: int) -> list[tuple]:
    item, doc, tiles = list(item), list(doc), []
    while True:
        longest_match = (0, 0, 0)
        for i in range(len(item)):
            for j in range(len(doc)):
                length = 0
                while (
                    item[i + length : i + length + 1]
                    == doc[j + length : j + length + 1]
                    != []
                ):
                    length += 1
                longest_match = (
                    (i, j, length) if length > longest_match[2] else longest_match
                )
        i, j, length = longest_match
        if length < min_match:
            return tiles
        tiles.append(longest_match)
        item[i : i + length], doc[j : j + length] = ["<item>"] * length, [
            "<doc>"
        ] * length


@settings(deadline=None, max_examples=300)
@given(*[st.lists(st.integers(1, 3), max_size=45)] * 2, st.integers(1, 5))
def test_running_karp_rabin_tiles_match_brute_force(item, doc, min_match):
    tiles = find_greedy_tiles(
        arrays.mix(np.array(item)), arrays.mix(np.array(doc)), min_match
    )
    assert tiles == brute_force_tiles(item, doc, min_match)


def test_leaked_items_match_brute_force(spark):
    rng = random.Random(2)
    template = words(6, "template")
    items = [template + words(rng.randint(2, 24), i) for i in range(24)]
    texts = []
    for i in range(40):
        item, chunk_size = rng.choice(items), rng.randint(3, 9)
        chunks = [
            item[start : start + chunk_size]
            for start in range(0, len(item), chunk_size)
        ]
        chunks = rng.sample(chunks, rng.randint(1, len(chunks)))
        texts.append(
            f" {generate_text(3, f'filler {i}')}. ".join(
                " ".join(chunk).upper() for chunk in chunks
            )
        )

    expected = []
    for doc_id, text in enumerate(texts):
        for item_id, item in enumerate(items):
            matched_length = sum(
                length
                for *_, length in brute_force_tiles(item, tokenize_words(text), 4)
            )
            if matched_length / len(item) >= 0.5:
                expected.append((doc_id, item_id, matched_length / len(item)))
    benchmark_df = create_df(
        spark,
        [(item_id, " ".join(item)) for item_id, item in enumerate(items)],
        ITEM_SCHEMA,
    )
    assert 10 < len({doc_id for doc_id, *_ in expected}) < len(texts)
    assert_same_rows(
        find_leaked_items(documents(spark, texts), benchmark_df).drop("tiles"), expected
    )


def test_detects_reordered_item_at_end_of_long_text_among_edge_cases(spark):
    tail_words = dict(make_edge_case_rows())[4].split()[-30:]
    reordered = " ".join(tail_words[20:] + tail_words[10:20] + tail_words[:10])
    rows = [
        (2, reordered),
        (1, reordered),
        (1, reordered),
        (None, generate_text(60, "tie")),
        (3, None),
        (4, "a"),
    ]
    report_df = build_contamination_report(
        make_edge_case_documents(spark), create_df(spark, rows, ITEM_SCHEMA)
    )
    clean_rows = [
        (doc_id, False, 0, None, None, None) for doc_id in (1, 2, 3, 5, 6, 7, -8, 2**62)
    ]
    assert_same_rows(report_df, [*clean_rows, (4, True, 2, 1, 1.0, 3)])


def test_reports_no_contamination_for_empty_tables(spark):
    docs_df = documents(spark, [generate_text(9, 0)])
    benchmark_df = create_df(spark, [(0, generate_text(9, 0))], ITEM_SCHEMA)
    assert collect_tuples(
        build_contamination_report(docs_df, benchmark_df.limit(0)), "contaminated"
    ) == [(False,)]
    assert build_contamination_report(docs_df.limit(0), benchmark_df).isEmpty()
