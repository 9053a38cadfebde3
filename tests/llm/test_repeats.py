"""Test repeated span detection against a brute-force sliding window count."""

import hashlib
import random
from collections import Counter

import pytest

from ordertide.llm import queries
from ordertide.llm.corpus import Corpus
from ordertide.llm.repeats import (
    remove_spans,
    find_repeats,
    remove_repeats,
    find_repeated_spans,
)
from ordertide.llm.suffix_index import SuffixIndex
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    make_edge_case_rows,
    deduplicate_by_id,
    generate_text,
)
from tests.support import SimulatedCrash, assert_same_rows, crash, collect_tuples


def brute_force_repeats(texts: dict[int, str], length: int) -> list[tuple]:
    """Return each document's ID, byte size, repeated spans and bytes left after removing them."""
    contents = {doc_id: text.encode() for doc_id, text in texts.items()}

    def hash_windows(content: bytes):
        return (
            hash(content[start : start + length])
            for start in range(len(content) - length + 1)
        )

    counts = Counter(
        window for content in contents.values() for window in hash_windows(content)
    )
    rows = []
    for doc_id, content in contents.items():
        spans = []
        for start, window in enumerate(hash_windows(content)):
            if counts[window] > 1:
                span_start = (
                    spans.pop()["start"]
                    if spans and spans[-1]["end"] >= start
                    else start
                )
                spans.append({"start": span_start, "end": start + length})
        bounds = [
            0,
            *(offset for span in spans for offset in span.values()),
            len(content),
        ]
        remaining = b"".join(
            content[start:end] for start, end in zip(bounds[::2], bounds[1::2])
        )
        rows.append((doc_id, len(content), spans, remaining))
    return rows


def generate_repetitive_texts(count: int, length: int) -> list[str]:
    """Generate texts mixing random words with excerpts and periodic runs about ``length`` long."""
    rng = random.Random(length)
    source = generate_text(8 * length, "source")

    def generate_fragment() -> str:
        size = rng.randint(length // 2, 3 * length // 2)
        start = rng.randrange(len(source))
        periodic = (
            rng.choice(["a", "ab", "\x00", "der ", generate_text(2, start)]) * size
        )[:size]
        return rng.choices(
            [source[start : start + size], periodic, generate_text(3, start)], [5, 1, 2]
        )[0]

    return [
        "".join(generate_fragment() for _ in range(rng.randint(0, 5)))
        for _ in range(count)
    ]


@pytest.mark.parametrize("length, crowd", [(200, 512), (24, 2)])
def test_repeated_spans_match_brute_force(spark, monkeypatch, length, crowd):
    monkeypatch.setattr("ordertide.llm.repeats._CROWD", crowd)
    digits = "".join(map(str, range(1000)))
    boundary_texts = [
        f"<{digits[:length]}>",
        f"[{digits[:length]}]",
        f"({digits[500:499 + length]})",
    ]
    partial_matches = [
        digits[500 : 499 + length],
        digits[1000 : 1000 + length],
        digits[1000:1010],
        digits[1010:1300],
    ]
    texts = [*generate_repetitive_texts(150, length), *boundary_texts, *partial_matches]
    docs_df = documents(spark, texts)
    result_df = remove_spans(docs_df, find_repeats(docs_df, length))
    assert_same_rows(result_df, brute_force_repeats(dict(enumerate(texts)), length))


def test_index_merges_equal_size_levels_across_restarts_and_failed_batch(
    spark, tmp_path, monkeypatch
):
    texts = generate_repetitive_texts(100, 40)
    docs_df, level_sizes = documents(spark, texts), []
    for batch_id in range(5):
        batch_df = docs_df.filter(
            docs_df.doc_id.between(20 * batch_id, 20 * batch_id + 19)
        )
        if batch_id == 1:
            with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
                patch.setattr(SuffixIndex, "_commit", crash)
                SuffixIndex(spark, str(tmp_path)).add(batch_df)
        index = SuffixIndex(spark, str(tmp_path), 40, buckets=3)
        index.add(batch_df)
        level_sizes.append(index.level_sizes)
    assert level_sizes == [[1], [2], [2, 1], [4], [4, 1]]
    result_df = remove_spans(docs_df, find_repeated_spans(docs_df, index.matches(), 40))
    assert_same_rows(result_df, brute_force_repeats(dict(enumerate(texts)), 40))


def test_handles_edge_case_rows(spark):
    docs_df = make_edge_case_documents(spark)
    result_df = remove_spans(docs_df, find_repeats(docs_df, batches=1))
    assert_same_rows(
        result_df, brute_force_repeats(deduplicate_by_id(make_edge_case_rows()), 200)
    )


def test_remove_repeats_drops_partial_utf8_characters(spark):
    shared = generate_text(40, "shared")
    docs_df = documents(spark, [f"one ä{shared}é two", f"three Ĥ{shared}è four", None])
    assert collect_tuples(remove_repeats(docs_df)) == [
        (0, "one  two"),
        (1, "three  four"),
        (2, None),
    ]


def test_repeated_passages_query_matches_brute_force(spark, small_dir):
    texts = deduplicate_by_id(
        collect_tuples(Corpus(spark, small_dir).table("documents"), "doc_id", "text")
    )
    expected = [
        (
            doc_id,
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, size, spans, remaining in brute_force_repeats(texts, 200)
    ]
    assert_same_rows(queries.repeated_passages(spark, small_dir), expected)
