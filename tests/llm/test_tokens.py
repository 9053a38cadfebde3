"""Test encoding parity with reference tokenizers, decoding, and token file storage."""

import hashlib
import random
import zlib
from base64 import b64decode
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ordertide.llm import queries
from ordertide.llm.bpe import SPLIT_PATTERN, ByteBpe
from ordertide.llm.corpus import Corpus, vocabulary_file
from ordertide.llm.token_files import TextEncoder, read_token_files, write_token_files
from ordertide.llm.transducer import START_STATE, MergeTransducer
from ordertide.llm.utf8 import Utf8StreamDecoder
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    make_edge_case_rows,
    deduplicate_by_id,
    generate_text,
)
from tests.support import assert_same_rows, create_df, get_physical_plan, collect_tuples

EDGE_CASE_FRAGMENTS = [
    *"  \n\r\t\x0b\x1c\x00\x85\xa0\u2003\u3000'.,_1²éß日🙂",
    "s",
    "ll",
    "the",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=40).map("".join), max_size=8
)


@cache
def ranks(name: str) -> dict[bytes, int]:
    lines = map(
        bytes.split, Path(vocabulary_file(f"{name}.tiktoken")).read_bytes().splitlines()
    )
    return {b64decode(token): int(rank) for token, rank in lines}


@cache
def encoders(name: str = "byte_bpe_50k") -> tuple[ByteBpe, tiktoken.Encoding]:
    reference = tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks(name), special_tokens={}
    )
    return ByteBpe(ranks(name)), reference


@cache
def tokenizers(name: str = "byte_bpe_50k") -> tuple[TextEncoder, Tokenizer]:
    reference = Tokenizer.from_file(vocabulary_file(f"{name}.json"))
    reference.encode_special_tokens = True
    return TextEncoder(reference.to_str()), reference


def encode_with_reference_tokenizer(text: str, name: str = "byte_bpe_50k") -> list[int]:
    return tokenizers(name)[1].encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["byte_bpe_50k", "byte_bpe_multi_50k"])
@settings(deadline=None, max_examples=150)
@given(TEXTS)
def test_transducer_matches_tiktoken_and_round_trips(name, texts):
    encoder, reference = encoders(name)
    ids = encoder.encode_texts(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [reference.encode_ordinary(text) for text in texts]
    assert encoder.decode_lists(ids).to_pylist() == texts


@pytest.mark.parametrize("name", ["byte_bpe_50k", "word_bpe_49k"])
@settings(deadline=None, max_examples=100)
@given(TEXTS)
def test_piecewise_encoding_matches_full_text_encoding(name, texts):
    ids = tokenizers(name)[0](pa.array(texts, pa.string()))
    assert ids.to_pylist() == [
        encode_with_reference_tokenizer(text, name) for text in texts
    ]


@pytest.mark.parametrize("slot_bits", [4, 10])
def test_token_ids_are_correct_after_cache_overflow(monkeypatch, slot_bits):
    monkeypatch.setattr("ordertide.llm.bpe._PIECE_SLOT_BITS", slot_bits)
    encoder = ByteBpe(ranks("byte_bpe_50k"))
    reference = encoders()[1]
    small_cache_transducer = MergeTransducer(ranks("byte_bpe_50k"), max_moves=7)
    for seed in range(30):
        text = generate_text(200, seed % 10) + " " + "ab" * seed
        assert encoder.encode_texts(pa.array([text])).to_pylist() == [
            reference.encode_ordinary(text)
        ]
        word = text.replace(" ", "")
        ids = np.frombuffer(small_cache_transducer.encode(word.encode()), np.int32)
        assert ids.tolist() == reference.encode_ordinary(word)


@pytest.mark.parametrize(
    "word", ["a" * 3000, "=" * 3000, generate_text(500, 0).replace(" ", "")]
)
def test_transducer_emits_tokens_with_bounded_lookahead(word):
    transducer = MergeTransducer(ranks("byte_bpe_50k"))
    state = START_STATE
    for byte in word.encode():
        state, _ = transducer.determinise(state, byte)
        assert len(transducer.final_output(state)) <= 4 * 8


@given(
    st.lists(
        st.lists(st.sampled_from(list("aé日🙂".encode() + b"\xed\xa0\xe0\xff"))).map(
            bytes
        )
    )
)
def test_streaming_decode_matches_decoding_concatenated_chunks(chunks):
    decoder = Utf8StreamDecoder()
    text = "".join(map(decoder.feed, chunks)) + decoder.finish()
    assert text == b"".join(chunks).decode(errors="replace")


def test_decode_stream_emits_character_on_its_final_token():
    encoder, reference = encoders()
    ids = reference.encode_ordinary("a🙂")
    texts = list(encoder.decode_stream([token_id] for token_id in ids))
    assert texts == ["a", *[""] * (len(ids) - 2), "🙂", ""]


def test_column_encoding_round_trips_edge_case_rows(spark):
    encoder, reference = encoders()
    encoded_df = make_edge_case_documents(spark).withColumn(
        "ids", encoder.encode("text")
    )
    result_df = encoded_df.select("doc_id", "ids", encoder.decode("ids").alias("text"))
    expected = [
        (doc_id, reference.encode_ordinary(text or ""), text or "")
        for doc_id, text in make_edge_case_rows()
    ]
    assert_same_rows(result_df, expected)
    invalid_df = create_df(
        spark, [(None,), ([64, None, -1, 10**6, 8582],)], "ids array<int>"
    )
    assert collect_tuples(invalid_df.select(encoder.decode("ids"))) == [
        ("",),
        ("a" + "\ufffd" * 4,),
    ]


def test_round_trip_query_digests_match_tiktoken(spark, sample_dir):
    def sha256(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    expected = []
    for doc_id, text in collect_tuples(
        Corpus(spark, sample_dir).table("documents"), "doc_id", "text"
    ):
        ids = encoders()[1].encode_ordinary(text or "")
        expected.append(
            (doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(text or ""))
        )
    assert_same_rows(queries.bpe_round_trip(spark, sample_dir), expected)


def to_storage_rows(texts: dict[int, str]) -> list[tuple]:
    sequences = [[*encode_with_reference_tokenizer(text), 2] for text in texts.values()]
    return list(
        zip(
            texts,
            accumulate(map(len, sequences), initial=0),
            map(len, sequences),
            sequences,
        )
    )


def test_edge_case_rows_are_stored_in_doc_id_order(spark, tmp_path, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    write_args = str(tmp_path), vocabulary_file("byte_bpe_50k.json"), 2
    write_token_files(make_edge_case_documents(spark), *write_args)
    assert len(list(tmp_path.glob("stripes/*.orc"))) > 2
    assert_same_rows(
        read_token_files(spark, str(tmp_path)),
        to_storage_rows(deduplicate_by_id(make_edge_case_rows())),
    )
    with pytest.raises(AnalysisException):
        write_token_files(make_edge_case_documents(spark), *write_args)


def test_empty_input_writes_empty_token_store(spark, tmp_path):
    write_token_files(
        documents(spark, []), str(tmp_path), vocabulary_file("byte_bpe_50k.json"), 2
    )
    assert read_token_files(spark, str(tmp_path)).isEmpty()


def test_orc_stripes_support_parallel_reads_and_predicate_pushdown(
    spark, tmp_path, settings
):
    rng = random.Random(0)
    texts = [" ".join(str(rng.randrange(500)) for _ in range(200)) for _ in range(3000)]
    docs_df = documents(spark, texts).withColumn("doc_id", 2 * F.col("doc_id"))
    settings(
        {
            "spark.sql.shuffle.partitions": "1",
            "spark.sql.files.maxPartitionBytes": "64k",
        }
    )
    write_token_files(
        docs_df, str(tmp_path), vocabulary_file("byte_bpe_50k.json"), 2, 2**16, 1000
    )
    (path,) = tmp_path.glob("stripes/*.orc")
    assert orc.ORCFile(path).nstripes > 2
    tokens_df = read_token_files(spark, str(tmp_path))
    assert tokens_df.select(F.spark_partition_id()).distinct().count() > 2

    def count_scanned_rows(doc_id: int) -> int:
        filtered_df = spark.read.orc(str(path)).filter(F.col("doc_id") == doc_id)
        assert len(filtered_df.collect()) == 1 - doc_id % 2
        scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    assert 0 < count_scanned_rows(3000) <= 1000
    # Odd IDs fall within the min/max statistics, so only a Bloom filter can rule them out.
    assert min(count_scanned_rows(doc_id) for doc_id in (3011, 3013, 3015)) == 0
    assert "EqualTo(doc_id,8)" in get_physical_plan(tokens_df.filter("doc_id = 8"))


def test_token_file_digests_match_reference_tokenizer(spark, sample_dir):
    texts = deduplicate_by_id(
        collect_tuples(Corpus(spark, sample_dir).table("documents"), "doc_id", "text")
    )
    expected = [
        (*row, zlib.crc32(np.array(ids, "<u4"))) for *row, ids in to_storage_rows(texts)
    ]
    assert_same_rows(queries.token_file_digests(spark, sample_dir), expected)
