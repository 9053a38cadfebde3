"""Toxicity classification with a sentence-level string-kernel support vector machine (SVM).

The kernel between two sentences is the sum of the subsequence kernel over their word pairs. It is
approximated with the Nystroem method, using single-word sentences as landmarks. A sentence's margin
is then a sum over its words, so each distinct word in a corpus is compared with the landmarks only
once. Toxic words that are not landmarks get individual weights. A document's score is pooled from
the margins of all its sentences.
"""

import random
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property, partial
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.llm import arrays
from ordertide.llm.documents import sample_labelled_docs
from ordertide.llm.sentences import split_sentences
from ordertide.llm.string_kernel import NUM_KERNEL_PARTS, SubsequenceKernel
from ordertide.llm.tasks import (
    Batches,
    ChunkedFunction,
    BatchCache,
    make_arrow_udf,
    map_batches,
)
from ordertide.llm.workspace import Workspace
from ordertide.operators.joins import lookup

Sentence = list[str]

_CHUNK_BYTES = 2 * 2**20
# Fixed rather than learned, so words that resemble no landmark can never make a sentence toxic.
_EMPTY_TEXT_MARGIN = -1.1
# Maps margins of -1 and 1 to scores of about 0.05 and 0.95.
_SIGMOID_SLOPE = 3.0
# Sample weight of an obfuscated copy of a toxic sentence, relative to an observed sentence.
_OBFUSCATION_WEIGHT = 0.1
# Rounds of alternating optimization between the landmark weights and the per-word weights.
_NUM_ROUNDS = 3
# Prefix lengths to try as candidate stems.
_STEM_LENGTHS = range(3, 9)
# Maximum fraction of clean texts among those containing a candidate, relative to the base rate.
_WORD_UNCERTAINTY = 0.5
_STEM_UNCERTAINTY = 0.35
_TEXT_SIGNALS_SCHEMA = "struct<signs: array<double>, worst: array<string>>"
_FILLER_CHARACTERS = "abcdefghijklmnopqrstuvwxyz0123456789"


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier whose sentence margin has one weight per kernel part and landmark.

    ``pooling`` weights the text-level signals from ``signs``. By default, only the most toxic
    sentence counts. ``own_weights`` holds per-word weights added on top of the kernel contribution.
    """

    kernel: SubsequenceKernel
    weights: np.ndarray
    pooling: tuple[float, ...] = (1.0, 0.0, 0.0)
    own_weights: Mapping[str, float] = field(default_factory=dict)

    def __reduce__(self):
        return type(self), (self.kernel, self.weights, self.pooling, self.own_weights)

    def score(self, text: Column | str) -> Column:
        """Return a toxicity score from 0 to 1, where 0.5 or higher means toxic.

        The score depends only on the full, untruncated text. Duplicate rows get the same score,
        other columns are ignored, and empty input produces empty output. A null text is scored as
        an empty string.
        """
        return make_arrow_udf(
            ChunkedFunction(self.text_scores, _CHUNK_BYTES), "double"
        )(text)

    def text_scores(self, texts: pa.Array) -> pa.Array:
        sentences = split_sentences(texts)
        contributions = np.array(self.pulls(sentences.vocabulary))[sentences.words]
        margins = (
            np.add.reduceat(contributions, sentences.offsets[:-1]) + _EMPTY_TEXT_MARGIN
        )
        signals = self.signs(margins, sentences.texts, len(texts))
        return pa.array(
            arrays.sigmoid(_SIGMOID_SLOPE * (signals * self.pooling).sum(axis=1))
        )

    def sentence_margins(self, sentences: pa.Array) -> np.ndarray:
        words = sentences.flatten().dictionary_encode()
        contributions = np.array(
            self.pulls(words.dictionary.to_numpy(zero_copy_only=False).tolist())
        )
        sentence_ids = pc.list_parent_indices(sentences).to_numpy()
        sums = np.bincount(
            sentence_ids, contributions[words.indices.to_numpy()], len(sentences)
        )
        return sums + _EMPTY_TEXT_MARGIN

    @staticmethod
    def signs(margins: np.ndarray, row_ids: np.ndarray, texts: int) -> np.ndarray:
        """Return each text's signals: clipped max margin, log total toxicity and a bias term."""
        max_margins = np.full(texts, -1.0)
        np.maximum.at(max_margins, row_ids, np.minimum(margins, 1))
        total_toxicity = np.bincount(
            row_ids, np.where(margins > 0, margins + 1, 0), texts
        )
        return np.column_stack([max_margins, np.log1p(total_toxicity), np.ones(texts)])

    @cached_property
    def pulls(self) -> BatchCache:
        """A cached function that maps words to their contributions to the sentence margin."""
        kernel = self.kernel
        weights = self.weights
        word_weights = self.own_weights

        def compute_contributions(words: list[str]) -> list[float]:
            contributions = [
                np.einsum("pwl,pl->w", block, weights) for block in kernel.blocks(words)
            ]
            return (
                np.concatenate(contributions)
                + [word_weights.get(word, 0.0) for word in words]
            ).tolist()

        return BatchCache(compute_contributions)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_sentences: int = 4_000,
    landmarks: int = 256,
    cost: float = 10.0,
) -> ToxicityModel:
    """Train a model on up to ``max_examples`` texts that have a ``label`` of 0 or 1 in ``labels``.

    The texts may be single sentences or whole documents. Every sentence in a clean text is treated
    as clean. A sentence in a toxic text is treated as toxic if it contains a toxic word, i.e. one
    that discriminates toxic texts from clean ones.

    The most frequent toxic words fill up to two thirds of the ``landmarks``. Each remaining toxic
    word gets an individual weight and adds one of its sentences to the sample. The SVM is fitted on
    ``max_sentences`` sampled from each class, then refitted with up to as many hard negatives,
    whose highest-scoring words become the remaining landmarks. Finally, the pooling weights are
    fitted on the text-level labels. Duplicate texts count once. If no toxic words are found, for
    example when a class has no examples, the model classifies every text as clean.
    """
    with Workspace(docs.sparkSession, "toxicity") as workspace:
        sentences_col = make_arrow_udf(
            ChunkedFunction(_split_into_sentence_lists), "array<array<string>>"
        )("text")
        examples = sample_labelled_docs(docs, labels, max_examples)
        texts = examples.select(
            F.xxhash64("text").alias("id"), "label", sentences_col.alias("parts")
        )
        texts = workspace.store(texts)
        toxic_words_df = _find_toxic_words(texts, workspace)
        ranked = toxic_words_df.toArrow().sort_by(
            [("toxic", "descending"), ("word", "ascending")]
        )
        toxic_words = ranked["word"].to_pylist()
        if not toxic_words:
            return ToxicityModel(SubsequenceKernel([]), np.zeros((NUM_KERNEL_PARTS, 0)))
        common_words = toxic_words[: max(2 * landmarks // 3, 1)]
        rare_words = toxic_words[len(common_words) :]

        toxic_sentences_df = workspace.store(
            _find_toxic_sentences(texts, toxic_words_df)
        )
        toxic = _sample_sentences(toxic_sentences_df, max_sentences)
        toxic += (
            _sample_sentence_per_toxic_word(toxic_sentences_df, common_words, toxic)
            if rare_words
            else []
        )
        clean_sentences_df = texts.filter("label = 0").select(
            F.explode("parts").alias("words")
        )
        clean = _sample_sentences(clean_sentences_df, max_sentences)
        obfuscated = _obfuscate_toxic_words(toxic, set(common_words))
        model = fit_sentence_model(
            common_words, toxic, clean, obfuscated, cost, rare_words
        )

        hard_negatives = _mine_hard_negatives(
            model, texts.filter("label = 0"), max_sentences
        )
        hard_negative_words = (
            words[np.argmax(model.pulls(words))]
            for words in hard_negatives[: 4 * landmarks]
        )
        landmark_words = list(dict.fromkeys([*common_words, *hard_negative_words]))[
            :landmarks
        ]
        model = fit_sentence_model(
            landmark_words, toxic, clean + hard_negatives, obfuscated, cost, rare_words
        )

        signals_table = (
            _extract_text_signals(model, texts).drop("worst").toArrow().sort_by("id")
        )
        signals = arrays.flatten_lists(signals_table["signs"])[0].reshape(
            len(signals_table), -1
        )
        targets = 2.0 * signals_table["label"].to_numpy() - 1
        return replace(
            model,
            pooling=tuple(_fit_linear_svm(signals, targets, np.ones(len(targets)))),
        )


def fit_sentence_model(
    landmarks: Sequence[str],
    toxic: list[Sentence],
    clean: list[Sentence],
    obfuscated: list[Sentence],
    cost: float,
    rare_words: Sequence[str] = (),
) -> ToxicityModel:
    """Fit an SVM in the Nystroem feature space spanned by the landmarks.

    That space may not represent ``rare_words`` well, so each of them gets its own feature.
    """
    kernel = SubsequenceKernel(landmarks)
    eigenvalues, eigenvectors = np.linalg.eigh(
        kernel.matrices(kernel.landmarks).astype(np.float64)
    )
    whitening = eigenvectors / np.sqrt(np.maximum(eigenvalues, 1e-3))[:, None, :]

    sentences = [*toxic, *obfuscated, *clean]
    features = np.empty((len(sentences), NUM_KERNEL_PARTS * len(landmarks)), np.float32)
    for start in range(0, len(sentences), 256):
        batch = sentences[start : start + 256]
        kernel_values = kernel.matrices([word for words in batch for word in words])
        starts = arrays.lengths_to_offsets([len(words) for words in batch])[:-1]
        features[start : start + 256] = np.hstack(
            np.add.reduceat(kernel_values, starts, 1) @ whitening
        )
    counts = [len(toxic), len(obfuscated), len(clean)]
    costs = cost * np.repeat([1, _OBFUSCATION_WEIGHT, 1], counts)
    targets = np.repeat([1.0, 1.0, -1.0], counts)

    rows_by_word = {word: [] for word in rare_words}
    for row, words in enumerate(sentences):
        for word in rows_by_word.keys() & words:
            rows_by_word[word].append(row)
    # Initialize rare words to fully explain their sentences, so they don't skew landmark weights.
    word_weights = dict.fromkeys(rare_words, 1 - _EMPTY_TEXT_MARGIN)
    for _ in range(_NUM_ROUNDS if rare_words else 1):
        rare_contributions = np.array(
            [sum(word_weights.get(word, 0.0) for word in words) for words in sentences]
        )
        coef = _fit_linear_svm(
            features, targets, costs, rare_contributions + _EMPTY_TEXT_MARGIN
        )
        margins = (
            features @ coef.astype(np.float32) + rare_contributions + _EMPTY_TEXT_MARGIN
        )
        for word, rows in rows_by_word.items():
            base_margins = margins[rows] - word_weights[word]
            indicator = np.ones((len(rows), 1))
            word_weights[word] = _fit_linear_svm(
                indicator, targets[rows], costs[rows], base_margins
            ).item()
            margins[rows] = base_margins + word_weights[word]
    weights = (whitening @ coef.reshape(NUM_KERNEL_PARTS, -1, 1))[:, :, 0]
    return ToxicityModel(kernel, weights.astype(np.float32), own_weights=word_weights)


def _fit_linear_svm(
    features: np.ndarray,
    targets: np.ndarray,
    costs: np.ndarray,
    bias: np.ndarray | float = 0.0,
) -> np.ndarray:
    """Minimize the regularized squared hinge loss with Newton steps over the support vectors."""
    bias = np.broadcast_to(bias, len(features))

    def compute_margins(coef: np.ndarray) -> np.ndarray:
        return targets * (features @ coef.astype(features.dtype) + bias)

    def compute_loss(coef: np.ndarray) -> float:
        return coef @ coef + costs @ np.maximum(1 - compute_margins(coef), 0) ** 2

    coef = np.zeros(features.shape[1])
    for _ in range(50):
        support_indices = np.flatnonzero(compute_margins(coef) < 1)
        hessian = np.eye(len(coef))
        rhs = np.zeros(len(coef))
        for rows in np.array_split(support_indices, len(support_indices) // 1024 + 1):
            scale = np.sqrt(costs[rows])
            scaled = features[rows] * scale[:, None]
            hessian += scaled.T @ scaled
            rhs += scaled.T @ (scale * (targets[rows] - bias[rows]))
        step = np.linalg.solve(hessian, rhs) - coef
        current_loss = compute_loss(coef)
        while compute_loss(coef + step) > current_loss and np.abs(step).max() > 1e-6:
            step /= 2
        coef += step
        if np.abs(step).max() < 1e-4:
            break
    return coef


def _find_toxic_words(texts: DataFrame, workspace: Workspace) -> DataFrame:
    """Return each ``word`` that predicts toxicity, with the number of ``toxic`` texts containing it.

    Each toxic text is attributed to its highest-purity candidate. A cue that never ranks first is
    kept only if it co-occurs with at least three distinct top candidates, since it may otherwise
    just appear next to one toxic word in a heavily duplicated text.
    """
    class_counts = dict(texts.groupBy("label").count().collect())
    if len(class_counts) < 2:
        return workspace.spark.createDataFrame([], "word string, toxic long")
    word_counts = map_batches(texts, _count_words, "word string, toxic long, seen long")
    word_counts = workspace.store(
        word_counts.groupBy("word").agg(*_sums("toxic", "seen"))
    )
    candidates = workspace.store(
        _find_candidate_toxic_words(
            word_counts, class_counts[1], class_counts[0] + class_counts[1]
        ),
        replacing=word_counts,
    )

    words = F.explode(F.array_distinct(F.flatten("parts"))).alias("word")
    occurrences = lookup(
        texts.filter("label = 1").select("id", words), candidates, "word"
    )
    attributions = occurrences.groupBy("id").agg(
        F.max(F.struct("purity", "word", "cue")).alias("blamed"),
        F.collect_set("cue").alias("present"),
    )
    cue_stats = (
        attributions.select("blamed", F.explode("present").alias("cue"))
        .groupBy("cue")
        .agg(
            F.count_if(F.expr("cue = blamed.cue")).alias("texts"),
            F.countDistinct("blamed.word").alias("company"),
        )
    )
    toxic_words_df = lookup(
        candidates, cue_stats.filter("texts > 0 or company >= 3"), "cue"
    )
    return workspace.store(toxic_words_df.select("word", "toxic"), replacing=candidates)


def _find_toxic_sentences(texts: DataFrame, toxic_words_df: DataFrame) -> DataFrame:
    """Return the sentences (``words``) of toxic texts that contain toxic words (``insults``)."""
    sentences = texts.filter("label = 1").select(
        "id", F.posexplode("parts").alias("place", "words")
    )
    words = sentences.select("id", "place", F.explode("words").alias("word"))
    occurrences = lookup(words, toxic_words_df, "word")
    matches_by_sentence = occurrences.groupBy("id", "place").agg(
        F.collect_list("word").alias("insults")
    )
    return sentences.join(matches_by_sentence, ["id", "place"]).select(
        "words", "insults"
    )


def _sample_sentence_per_toxic_word(
    toxic_sentences_df: DataFrame,
    common_words: list[str],
    already_sampled: list[Sentence],
) -> list[Sentence]:
    """Sample one sentence per toxic word not in ``common_words``, dropping any already sampled."""
    occurrences = toxic_sentences_df.select(
        "words", F.explode(F.array_except("insults", F.lit(common_words)))
    )
    samples = occurrences.groupBy("col").agg(
        F.min_by("words", F.xxhash64("words")).alias("words")
    )
    new_sentences = set(map(tuple, samples.toArrow()["words"].to_pylist())) - set(
        map(tuple, already_sampled)
    )
    return [list(words) for words in sorted(new_sentences)]


def _find_candidate_toxic_words(
    word_counts: DataFrame, num_toxic_texts: int, num_texts: int
) -> DataFrame:
    """Return each candidate toxic ``word``, its supporting ``cue`` and that cue's ``purity``.

    A cue must be significantly associated with toxic texts under a log-likelihood ratio test. It
    is either the word itself or its stem, since individual inflected forms may be too rare to be
    significant. In both cases, the word itself must occur disproportionately in toxic texts.
    """
    prior = num_toxic_texts / num_texts
    toxic_count = F.col("toxic")
    total_count = F.col("seen")

    def llr_term(count: Column, expected_rate: float) -> Column:
        return F.when(
            count > 0, count * F.log(count / total_count / expected_rate)
        ).otherwise(0.0)

    def skews_toxic(max_clean_ratio: float) -> Column:
        return (total_count - toxic_count) / total_count < max_clean_ratio * (1 - prior)

    is_significant = llr_term(toxic_count, prior) + llr_term(
        total_count - toxic_count, 1 - prior
    ) > log(10 * num_texts)
    purity = (toxic_count / (toxic_count + 3 * (total_count - toxic_count + 1))).alias(
        "purity"
    )
    word_candidates = word_counts.filter(
        skews_toxic(_WORD_UNCERTAINTY) & is_significant
    )

    stems = (
        F.when(
            F.length("word") > stem_length,
            F.concat(F.substring("word", 1, stem_length), F.lit("-")),
        )
        for stem_length in _STEM_LENGTHS
    )
    word_stems = word_counts.withColumn("cue", F.explode(F.array(*stems))).dropna()
    stem_counts = word_stems.groupBy("cue").agg(
        *_sums("toxic", "seen"), F.max("toxic").alias("top")
    )
    # Discount the top form, since one word is not evidence about others with the same prefix.
    stem_counts = stem_counts.withColumns(
        {"toxic": toxic_count - F.col("top"), "seen": total_count - F.col("top")}
    )
    stem_counts = stem_counts.filter(
        F.when(toxic_count > 0, skews_toxic(_STEM_UNCERTAINTY) & is_significant)
    )
    rare_forms = word_stems.filter(skews_toxic(_WORD_UNCERTAINTY) & ~is_significant)
    stem_candidates = lookup(
        rare_forms, stem_counts.select("cue", purity), "cue"
    ).groupBy("word", "toxic")
    stem_candidates = stem_candidates.agg(
        F.max(F.struct("purity", "cue")).alias("best")
    )
    return stem_candidates.select("word", "toxic", "best.*").union(
        word_candidates.select("word", "toxic", purity, F.col("word").alias("cue"))
    )


def _sums(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def _count_words(batches: Batches) -> Batches:
    """Yield each word's document frequency per batch, in toxic texts and overall."""
    for batch in batches:
        sentences = batch["parts"].flatten()
        words = sentences.flatten().dictionary_encode()
        row_ids = pc.list_parent_indices(batch["parts"]).take(
            pc.list_parent_indices(sentences)
        )
        packed_keys = np.sort(row_ids.to_numpy() << 32 | words.indices.to_numpy())
        row_ids, word_ids = np.divmod(
            packed_keys[arrays.run_start_mask(packed_keys)], 2**32
        )
        is_toxic = batch["label"].to_numpy()[row_ids] == 1
        counts = [
            np.bincount(ids, minlength=len(words.dictionary))
            for ids in (word_ids[is_toxic], word_ids)
        ]
        yield pa.record_batch([words.dictionary, *counts], ["word", "toxic", "seen"])


def _extract_text_signals(model: ToxicityModel, texts: DataFrame) -> DataFrame:
    """Return each text's ``id``, ``label``, ``signs`` and most toxic sentence (``worst``), if any."""
    signals_col = make_arrow_udf(
        partial(_compute_signals, model), _TEXT_SIGNALS_SCHEMA
    )("parts").alias("review")
    return texts.select("id", "label", signals_col).select("id", "label", "review.*")


def _compute_signals(model: ToxicityModel, parts: pa.Array) -> pa.Array:
    sentences = parts.flatten()
    row_ids = pc.list_parent_indices(parts).to_numpy()
    margins = model.sentence_margins(sentences)
    signals = model.signs(margins, row_ids, len(parts))
    most_toxic_indices = np.full(len(parts), -1)
    sort_order = np.argsort(margins, kind="stable")
    most_toxic_indices[row_ids[sort_order]] = sort_order
    fields = [
        arrays.list_array(
            signals.ravel(), np.arange(len(parts) + 1) * signals.shape[1]
        ),
        sentences.take(pa.array(most_toxic_indices, mask=most_toxic_indices < 0)),
    ]
    return pa.StructArray.from_arrays(fields, ["signs", "worst"])


def _mine_hard_negatives(
    model: ToxicityModel, clean_texts: DataFrame, count: int
) -> list[Sentence]:
    signals_df = _extract_text_signals(model, clean_texts).filter(
        F.col("worst").isNotNull()
    )
    ranked = signals_df.orderBy(F.col("signs")[0].desc(), "id").limit(count)
    return ranked.toArrow()["worst"].to_pylist()


def _sample_sentences(sentences: DataFrame, count: int) -> list[Sentence]:
    sampled = (
        sentences.withColumn("draw", F.xxhash64("words")).orderBy("draw").limit(count)
    )
    return sampled.toArrow()["words"].to_pylist()


def _obfuscate_toxic_words(
    sentences: list[Sentence], toxic_words: set[str]
) -> list[Sentence]:
    """Randomly duplicate or insert characters in each toxic word, with more edits in longer words."""
    rng = random.Random(0)

    def obfuscate(word: str) -> str:
        for _ in range(rng.randint(1, max(len(word) - 3, 2) // 2)):
            position = rng.randrange(1, max(len(word), 2))
            word = (
                word[:position]
                + rng.choice(
                    [word[position - 1 : position], rng.choice(_FILLER_CHARACTERS)]
                )
                + word[position:]
            )
        return word

    return [
        [obfuscate(word) if word in toxic_words else word for word in words]
        for words in sentences
    ]


def _split_into_sentence_lists(texts: pa.Array) -> pa.Array:
    sentences = split_sentences(texts)
    offsets = arrays.row_ids_to_offsets(sentences.texts, len(texts))
    return arrays.list_array(sentences.as_lists(), offsets)
