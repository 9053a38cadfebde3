"""Test shard balance, contiguous slot numbering and co-location of linked documents."""

import random
import zlib
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from ordertide.llm import queries
from ordertide.llm.sharding import assign_balanced_shards, build_group_links
from tests.llm.support import (
    make_edge_case_documents,
    make_edge_case_rows,
    deduplicate_by_id,
)
from tests.support import create_df, collect_tuples

SIZE = "doc_id long, size long"
LINK = "doc_id long, neighbour long"


def validate_and_summarize_shards(sharded_df) -> tuple[dict[int, int], Counter]:
    """Assert unique IDs and contiguous slots; return each document's shard and each shard's size."""
    shard_by_doc = {}
    shard_sizes = Counter()
    shard_slots = defaultdict(list)
    for doc_id, size, shard, slot in collect_tuples(
        sharded_df, "doc_id", "size", "shard", "slot"
    ):
        assert doc_id not in shard_by_doc
        shard_by_doc[doc_id] = shard
        shard_sizes[shard] += size
        shard_slots[shard].append(slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in shard_slots.values()
    )
    return shard_by_doc, shard_sizes


def test_colocates_groups_that_fit_in_one_shard(spark):
    rng = random.Random(5)
    groups = [0 if doc < 500 else doc // 4 if doc < 700 else doc for doc in range(1500)]
    rows = [(doc, rng.randint(10, 100), group) for doc, group in enumerate(groups)]
    docs_df = create_df(spark, rows, f"{SIZE}, family long")
    shard_by_doc, shard_sizes = validate_and_summarize_shards(
        assign_balanced_shards(docs_df, build_group_links(docs_df, "family"), 8)
    )
    assert len(shard_by_doc) == 1500 and sorted(shard_sizes) == list(range(8))
    assert all(
        abs(size - shard_sizes.total() / 8) <= 100 for size in shard_sizes.values()
    )
    colocated = [
        len({shard_by_doc[doc] for doc in range(start, start + 4)}) == 1
        for start in range(500, 700, 4)
    ]
    assert all(colocated)


def test_label_propagation_keeps_edge_cut_low_when_all_documents_are_linked(spark):
    rng = random.Random(6)
    links = [
        (doc, doc // 10 * 10 + rng.randrange(10))
        for doc in range(800)
        for _ in range(3)
    ]
    sizes_df = create_df(spark, [(doc, 5) for doc in range(800)], SIZE)
    sharded_df = assign_balanced_shards(
        sizes_df, create_df(spark, links, LINK), 4, slack=0.2, max_passes=5
    )
    shard_by_doc, shard_sizes = validate_and_summarize_shards(sharded_df)
    assert all(800 <= size <= 1200 for size in shard_sizes.values())
    # Random assignment would cut about two thirds of the edges.
    assert sum(
        shard_by_doc[src] != shard_by_doc[dst] for src, dst in links
    ) < 0.2 * len(links)


def test_handles_edge_case_sizes_and_links(spark):
    sizes_df = create_df(
        spark, [(1, None), (2, 0), (3, 7), (3, 9), (None, 4), (4, 9)], SIZE
    )
    sizes_df = sizes_df.withColumns(
        dict.fromkeys(("shard", "slot", "degree"), F.lit("x"))
    )
    links_df = create_df(
        spark, [(1, 2), (2, 1), (1, 2), (3, 3), (4, None), (None, 4), (4, 99)], LINK
    )
    sharded_df = assign_balanced_shards(sizes_df, links_df, 2)
    shard_by_doc, _ = validate_and_summarize_shards(sharded_df)
    assert collect_tuples(sharded_df, "doc_id", "size") == [
        (1, 1),
        (2, 1),
        (3, 9),
        (4, 9),
    ]
    assert shard_by_doc[1] == shard_by_doc[2] and shard_by_doc[3] != shard_by_doc[4]
    assert assign_balanced_shards(sizes_df.limit(0), links_df, 2).isEmpty()


def test_document_shards_query_handles_edge_case_documents(spark, tmp_path):
    make_edge_case_documents(spark).write.parquet(str(tmp_path / "documents.parquet"))
    sharded_df = queries.document_shards(spark, str(tmp_path))
    shard_by_doc, _ = validate_and_summarize_shards(sharded_df)
    contents = {
        doc: text.encode()
        for doc, text in deduplicate_by_id(make_edge_case_rows()).items()
    }
    expected = {
        (doc, len(text) + 16, zlib.crc32(text), "bytes", None)
        for doc, text in contents.items()
    }
    assert (
        set(
            collect_tuples(
                sharded_df, "doc_id", "size", "text_crc32", "law", "grown_shard"
            )
        )
        == expected
    )
    assert shard_by_doc[7] == shard_by_doc[-8]
