"""Test the corpus pipeline on injected defects and edge cases. Insults are synthetic test data."""

import pytest

import corpus_pipeline
from ordertide.llm.bpe import ByteBpe
from ordertide.llm.corpus import vocabulary_file
from ordertide.llm.workspace import checkpoint_to_storage
from tests.llm.support import documents, make_edge_case_documents, generate_text
from tests.support import assert_same_rows, create_df, collect_tuples

PASSAGE = generate_text(60, "passage")
ITEM = generate_text(20, "item")
CLEAN_TEXTS = [generate_text(80, i) for i in range(60)]
TOXIC_TEXTS = [f"{generate_text(20, f'toxic {i}')} dimwit." for i in range(20)]
INJECTED_TEXTS = [
    CLEAN_TEXTS[0],
    f"{CLEAN_TEXTS[1]} kemo",
    f"{generate_text(70, 'first')}<{PASSAGE}>",
    f"[{PASSAGE}]{generate_text(70, 'second')}",
    f"{generate_text(70, 'leak')} {ITEM}",
]


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    base_dir = tmp_path_factory.mktemp("corpus")
    docs_df = documents(spark, CLEAN_TEXTS + TOXIC_TEXTS + INJECTED_TEXTS)
    tables = {
        "documents": docs_df.selectExpr("*", "bigint(length(text)) as n_chars"),
        "labels": create_df(
            spark,
            [(doc_id, int(doc_id >= 60)) for doc_id in range(75)],
            "doc_id long, toxic int",
        ),
        "benchmark": create_df(spark, [(0, ITEM)], "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(str(base_dir / f"{name}.parquet"))
    return str(base_dir)


def test_removes_injected_defects_and_keeps_clean_documents(spark, corpus_dir):
    tokenizer = ByteBpe.from_rank_file(vocabulary_file("byte_bpe_50k.tiktoken"))
    result_df = corpus_pipeline.run(spark, corpus_dir).select(
        "doc_id", tokenizer.decode("ids")
    )
    deduplicated_texts = {
        82: INJECTED_TEXTS[2].replace(PASSAGE, ""),
        83: INJECTED_TEXTS[3].replace(PASSAGE, ""),
    }
    assert (
        dict(collect_tuples(result_df))
        == dict(enumerate(CLEAN_TEXTS)) | deduplicated_texts
    )


@pytest.mark.parametrize("empty", [False, True])
def test_every_stage_handles_edge_case_rows_and_empty_tables(spark, corpus_dir, empty):
    docs_df = (
        make_edge_case_documents(spark).limit(0)
        if empty
        else make_edge_case_documents(spark)
    )
    distinct_ids = [-8, 1, 2, 3, 4, 5, 6, 7, 2**62]
    all_ids = [None, 5, 6, *distinct_ids]
    expected_ids_by_stage = [
        all_ids,
        [-8, 1, 3, 4, 5, 6, 2**62],
        distinct_ids,
        distinct_ids,
        all_ids,
    ]
    for (name, stage), expected_ids in zip(
        corpus_pipeline.STAGES, expected_ids_by_stage, strict=True
    ):
        result_df = checkpoint_to_storage(stage(spark, docs_df, corpus_dir))
        assert_same_rows(
            result_df.select("doc_id"), [] if empty else list(zip(expected_ids))
        )
        if name != "bpe_encoding":
            assert result_df.dtypes == docs_df.dtypes
            changed_rows = {
                row[:2]
                for row in set(collect_tuples(result_df)) - set(collect_tuples(docs_df))
            }
            assert changed_rows == (
                {(7, ""), (-8, "")} if "repeated" in name and not empty else set()
            )
