"""Tests for the toxicity and quality classifiers. The insults are synthetic test data."""

import random
from collections import Counter
from itertools import combinations
from math import exp, sqrt

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordertide.llm import queries
from ordertide.llm.corpus import Corpus, held_out
from ordertide.llm.quality import Ftrl, fit_quality
from ordertide.llm.string_kernel import GAP_DECAY, MAX_GAPS, SubsequenceKernel
from ordertide.llm.toxicity import fit_toxicity
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import create_df, collect_tuples

LABEL_SCHEMA = "doc_id long, label int"
INSULTS = ("dimwit", "blockhead", "numbskull")


def score_texts(spark, model, texts) -> list[float]:
    scored_df = documents(spark, texts).select("doc_id", model.score("text"))
    return [score for _, score in sorted(collect_tuples(scored_df))]


def test_kernel_matches_brute_force_subsequence_counts():
    def subsequence_weights(word: str) -> Counter:
        padded, weights = f"^{word}$", Counter()
        for i, j, k in combinations(range(len(padded)), 3):
            if k - i - 2 <= MAX_GAPS:
                weights[padded[i] + padded[j] + padded[k]] += GAP_DECAY ** (k - i - 2)
        return weights

    def dot_product(left: str, right: str) -> float:
        return sum(
            weight * subsequence_weights(right)[subseq]
            for subseq, weight in subsequence_weights(left).items()
        )

    tokens = ["dimwit", "dimxwit", "banana", "bananana", "a", "日本語"]
    cosines = np.array(
        [
            [
                dot_product(a, b) / sqrt(dot_product(a, a) * dot_product(b, b))
                for b in tokens
            ]
            for a in tokens
        ]
    )
    assert np.allclose(
        SubsequenceKernel(tokens).matrices(tokens), [cosines**4, cosines**32], atol=1e-5
    )


def test_toxicity_model_detects_obfuscated_insults(spark):
    rng = random.Random(7)
    labels = [(doc_id, int(doc_id % 3 == 0)) for doc_id in range(450)]
    benign_words = ("block", "number", "skill", "with", "head")
    texts = [
        f"{generate_text(4, doc_id)} {rng.choice(INSULTS if label else benign_words)} ba."
        for doc_id, label in labels
    ]
    model = fit_toxicity(
        documents(spark, texts), create_df(spark, labels, LABEL_SCHEMA)
    )
    obfuscated_insults = [
        "DIMWIT",
        "dimmwit",
        "bloc7khead",
        "numbxskuull",
        "d.i.m.w.i.t",
        "b l o c k h e a d",
    ]
    assert (
        min(
            score_texts(
                spark, model, [f"kemo {word} rase" for word in obfuscated_insults]
            )
        )
        > 0.5
    )
    clean_texts = [
        *benign_words,
        "dim",
        "a b c d e",
        "",
        None,
        generate_text(50_000, 0),
    ]
    assert max(score_texts(spark, model, clean_texts)) < 0.5
    assert score_texts(spark, model, [f"{generate_text(50_000, 0)} dimwit"])[0] > 0.5


def test_toxicity_model_generalizes_from_rare_insult_variants(spark):
    suffixes = [consonant + vowel for consonant in "bdfgklmn" for vowel in "aeiou"]
    train_suffixes = suffixes[:34]
    holdout_suffixes = suffixes[34:]
    texts = [
        f"{generate_text(6, suffix)} dunderpat{suffix}." for suffix in train_suffixes
    ]
    texts += [f"{generate_text(6, i)} dunkelrot{suffixes[i % 40]}." for i in range(200)]
    labels = [
        (doc_id, int(doc_id < len(train_suffixes))) for doc_id in range(len(texts))
    ]
    model = fit_toxicity(
        documents(spark, texts), create_df(spark, labels, LABEL_SCHEMA)
    )
    assert (
        min(
            score_texts(
                spark,
                model,
                [f"kemo dunderpat{suffix} rase" for suffix in holdout_suffixes],
            )
        )
        > 0.5
    )
    clean_texts = [f"kemo dunkelrot{suffix} rase" for suffix in holdout_suffixes] + [
        generate_text(5_000, "other")
    ]
    assert max(score_texts(spark, model, clean_texts)) < 0.5


def test_toxicity_model_learns_all_insults_when_they_outnumber_landmarks(spark):
    # Use random letters for the synthetic insults so that no two are similar.
    rng = random.Random(3)
    insults = ["".join(rng.choices("bcdfghjklmnpqrstvwxz", k=8)) for _ in range(300)]
    occurrences = (insults + insults[:170]) * 18
    texts = [
        f"{generate_text(4, doc_id)} {word}." for doc_id, word in enumerate(occurrences)
    ]
    labels = [(doc_id, int(doc_id < len(texts))) for doc_id in range(2 * len(texts))]
    texts += [f"{generate_text(5, i)}." for i in range(len(texts))]
    docs_df = documents(spark, texts)
    labels = create_df(spark, labels, LABEL_SCHEMA)
    # A sample this small misses some of the rarer insults.
    model = fit_toxicity(docs_df, labels, max_sentences=1_500)
    assert len(model.kernel.landmarks) <= 256
    scores = score_texts(spark, model, [f"kemo {word} rase" for word in insults])
    assert sum(score > 0.5 for score in scores) == len(insults)
    assert (
        max(
            score_texts(
                spark,
                model,
                ["kemo rase", "kemo xqzvbnmk", generate_text(5_000, "other")],
            )
        )
        < 0.5
    )


def test_ftrl_update_matches_hand_computed_values():
    optimizer = Ftrl(alpha=0.5, beta=1.0, l1=0.1, l2=1.0)
    state = np.zeros((2, 3))
    optimizer.learn(state, np.array([0, 2]), np.array([2.0, 0.1]), 1)
    assert optimizer.weights(state) == pytest.approx([0.9 / 5, 0, 0])
    optimizer.learn(state, np.array([0]), np.array([1.0]), 0)
    gradient = 1 / (1 + exp(-0.18))
    sigma = (sqrt(1 + gradient**2) - 1) / 0.5
    assert state[:, 0] == pytest.approx([-1 + gradient - sigma * 0.18, 1 + gradient**2])


@pytest.mark.parametrize("fit", [fit_toxicity, fit_quality])
@pytest.mark.parametrize(
    "labels",
    [[], [(1, 1), (2, 0), (4, 0), (5, 1), (5, 0), (6, None), (None, 1), (7, 3)]],
)
def test_handles_edge_case_rows_and_labels(spark, fit, labels):
    docs_df = make_edge_case_documents(spark)
    model = fit(docs_df, create_df(spark, labels, LABEL_SCHEMA))
    scored_rows = collect_tuples(docs_df.select("doc_id", model.score("text")))
    assert len(scored_rows) == len(make_edge_case_rows())
    assert all(0 <= score <= 1 for _, score in scored_rows)
    assert (
        dict(scored_rows)[1] == dict(scored_rows)[2]
        and dict(scored_rows)[7] == dict(scored_rows)[-8]
    )
    assert docs_df.limit(0).select(model.score("text")).collect() == []


@pytest.mark.parametrize(
    "query, label, accuracy",
    [
        (queries.toxicity_scores, "toxic", 0.92),
        (queries.quality_scores, "quality", 0.95),
    ],
)
def test_meets_holdout_accuracy_without_label_leakage(
    spark, sample_dir, tmp_path, query, label, accuracy
):
    corpus = Corpus(spark, sample_dir)
    flipped_label = F.when(held_out(), 1 - F.col(label)).otherwise(F.col(label))
    corpus.table("labels").withColumn(label, flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    text_only_df = corpus.table("documents").select("doc_id", "text").repartition(3)
    text_only_df.write.parquet(str(tmp_path / "documents.parquet"))

    scored_df = query(spark, sample_dir)
    flipped_label_scores = dict(
        collect_tuples(query(spark, str(tmp_path)), "doc_id", "score")
    )
    assert dict(collect_tuples(scored_df, "doc_id", "score")) == pytest.approx(
        flipped_label_scores, abs=1e-4
    )
    predictions = collect_tuples(
        scored_df.filter("held_out").join(corpus.table("labels"), "doc_id"),
        "predicted",
        label,
    )
    assert (
        np.mean([predicted == true_label for predicted, true_label in predictions])
        >= accuracy
    )
