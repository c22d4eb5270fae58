"""A quality classifier: regularised quadratic discriminant analysis (Friedman 1989) over document statistics.

Each class is modelled as a Gaussian over the transformed statistics. Its covariance is shrunk towards the pooled
covariance and towards the diagonal. This keeps it invertible and prevents clean but unusual documents from being
misclassified just because the low-quality class has higher variance. The model is fitted from sufficient statistics
aggregated over all labelled rows, so no sampling is needed.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchmill.llm.arrays import (
    WHITESPACE,
    changes,
    distinct,
    to_list_array,
    mixed,
    split_batches_by_size,
    split_words,
    to_byte_buffer,
)
from matchmill.llm.frames import select_keyed_texts, map_texts, stage
from matchmill.operators.joins import skew_join
from matchmill.operators.sieve import split_by_bloom_filter

STATISTICS = (
    "log words",
    "log word length",
    "log words per line",
    "short words",
    "words that end a clause",
    "words with inner capitals",
    "words with digits",
    "words with symbols",
    "words with exclamation marks",
    "words without letters or digits",
    "words said twice running",
    "repeated words",
    "repeated word pairs",
)
POOLING, DIAGONAL = 0.25, 0.05
MIN_SCORE = 0.3
NUM_FOLDS = 5
# Smoothing term added to the word count in ratios, so that one unusual word cannot dominate a short text's score.
_DAMPING = 4
_LETTER, _INNER_CAPITAL, _DIGIT, _CLAUSE_END, _EXCLAMATION, _SYMBOL = (
    1 << bit for bit in range(6)
)
_BYTE_CLASSES = {
    _LETTER: b"abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256)),
    _LETTER | _INNER_CAPITAL: b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    _DIGIT: b"0123456789",
    _CLAUSE_END: b".,;:?",
    _EXCLAMATION: b"!",
    _SYMBOL: b"#$%&*<=>[\\]^_`{|}~",
}
_BYTE_CLASS_LOOKUP = bytes(
    sum(flag for flag, members in _BYTE_CLASSES.items() if byte in members)
    for byte in range(256)
)


class Gaussian(NamedTuple):
    """The distribution of one class. ``whitener`` is its covariance's inverse Cholesky factor, computed at fit time."""

    mean: np.ndarray
    whitener: np.ndarray
    log_prior: float

    def log_density(self, statistics: np.ndarray) -> np.ndarray:
        """Return the log prior plus log density of each row, up to a constant shared by all classes."""
        mahalanobis = np.square((statistics - self.mean) @ self.whitener.T).sum(axis=1)
        return self.log_prior + np.log(self.whitener.diagonal()).sum() - mahalanobis / 2


class QualityModel(NamedTuple):
    """The Gaussians for label 0 (low quality) and label 1 (high quality)."""

    junk: Gaussian
    good: Gaussian

    def scores(self, statistics: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row."""
        return np.exp(
            -np.logaddexp(
                0, self.junk.log_density(statistics) - self.good.log_density(statistics)
            )
        )


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the 20% holdout set reserved for evaluation. Null ids are never held out."""
    return (F.crc32(doc_id.cast("string").cast("binary")) % NUM_FOLDS).eqNullSafe(0)


def compute_document_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id, text_hash, statistics`` with the `STATISTICS` of each full text. Ratios are sqrt-transformed."""
    return map_texts(
        select_keyed_texts(docs), _compute_batch_statistics, "statistics array<double>"
    )


def fit_quality_model(
    statistics: DataFrame,
    labels: DataFrame,
    pooling: float = POOLING,
    diagonal: float = DIAGONAL,
) -> QualityModel:
    """Fit on the documents that ``labels`` (``doc_id, quality``) marks 0 or 1. Null and conflicting labels are ignored.

    If either class is missing from the training data, the model scores every text 0.5.
    """
    if not (0 <= pooling <= 1 and 0 < diagonal <= 1):
        raise ValueError("pooling must be in [0, 1] and diagonal in (0, 1]")
    quality = F.col("quality").cast("int")
    n_features = len(STATISTICS)
    consistent_labels = (
        labels.filter(quality.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(quality).alias("label"), F.max(quality).alias("highest"))
        .filter(F.col("label") == F.col("highest"))
    )

    def accumulate_moments(batches):
        sums = np.zeros((2, n_features + 1, n_features + 1))
        for batch in batches:
            design_matrix = np.column_stack(
                [np.ones(len(batch)), _to_feature_matrix(batch["statistics"])]
            )
            for label in (0, 1):
                class_rows = design_matrix[batch["label"].to_numpy() == label]
                sums[label] += class_rows.T @ class_rows
        yield pa.record_batch({"cell": np.arange(sums.size), "total": sums.ravel()})

    labelled = skew_join(statistics, consistent_labels, "doc_id").select(
        "label", "statistics"
    )
    partial_sums = labelled.mapInArrow(accumulate_moments, "cell long, total double")
    moments = np.zeros((2, n_features + 1, n_features + 1))
    for cell, total in partial_sums.groupBy("cell").sum("total").collect():
        moments.flat[cell] = total
    return _build_model_from_moments(moments, pooling, diagonal)


def apply_quality_model(statistics: DataFrame, model: QualityModel) -> DataFrame:
    """Score the output of `compute_document_statistics`, returning ``doc_id, text_hash, score``."""

    def score_batches(batches):
        for batch in batches:
            scores = pa.array(model.scores(_to_feature_matrix(batch["statistics"])))
            yield batch.select(["doc_id", "text_hash"]).append_column("score", scores)

    return statistics.mapInArrow(
        score_batches, "doc_id long, text_hash long, score double"
    )


def quality_scores(
    docs: DataFrame, labels: DataFrame, labelled_docs: DataFrame | None = None
) -> DataFrame:
    """Fit a model on the labels outside the holdout set and return ``doc_id, text_hash, score`` for each input row.

    The labels refer to ``labelled_docs``, which defaults to ``docs``. Scores depend only on the text, so identical
    texts and duplicate rows get the same score, with or without an id. A null text is treated as empty, and long texts
    are not truncated. Other columns are ignored, regardless of name. Empty input produces empty output.
    """
    if labelled_docs is not None:
        return apply_quality_model(
            compute_document_statistics(docs),
            _fit_on_labelled_docs(labelled_docs, labels),
        )
    statistics = stage(compute_document_statistics(docs))
    return apply_quality_model(
        statistics, fit_quality_model(statistics, _select_training_labels(labels))
    )


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    labelled_docs: DataFrame | None = None,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Keep documents whose `quality_scores` are at least ``min_score``, with all columns. No text is shuffled."""
    model = _fit_on_labelled_docs(
        docs if labelled_docs is None else labelled_docs, labels
    )

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        statistics = (
            _compute_batch_statistics(batch["text"])
            for batch in split_batches_by_size([pa.record_batch({"text": texts})])
        )
        return pa.array(
            np.concatenate(
                [
                    model.scores(_to_feature_matrix(batch_stats["statistics"]))
                    for batch_stats in statistics
                ]
            )
        )

    return docs.filter(score(F.col("text").cast("string")) >= min_score)


def _select_training_labels(labels: DataFrame) -> DataFrame:
    return labels.select(F.col("doc_id").cast("long"), "quality").filter(
        ~is_held_out(F.col("doc_id"))
    )


def _fit_on_labelled_docs(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit the model without scoring, using a Bloom filter to skip documents that have no training label."""
    labelled, _ = split_by_bloom_filter(
        select_keyed_texts(docs), _select_training_labels(labels), ["doc_id"]
    )
    return fit_quality_model(
        stage(compute_document_statistics(labelled)), _select_training_labels(labels)
    )


def _to_feature_matrix(statistics: pa.Array) -> np.ndarray:
    return statistics.flatten().to_numpy().reshape(-1, len(STATISTICS))


def _build_model_from_moments(
    moments: np.ndarray, pooling: float, diagonal: float
) -> QualityModel:
    counts = moments[:, 0, 0]
    n_features = len(STATISTICS)
    if not counts.all():
        return QualityModel(
            *[Gaussian(np.zeros(n_features), np.eye(n_features), 0.0)] * 2
        )

    def compute_covariance(sums: np.ndarray) -> np.ndarray:
        return (
            sums[1:, 1:] / sums[0, 0]
            - np.outer(sums[0, 1:], sums[0, 1:]) / sums[0, 0] ** 2
        )

    pooled_cov = (
        sum(count * compute_covariance(sums) for count, sums in zip(counts, moments))
        / counts.sum()
    )
    # The variance floor prevents a feature that was constant in training from dominating the score.
    variances = np.diag(
        np.maximum(compute_covariance(moments.sum(axis=0)).diagonal(), 1e-2)
    )
    gaussians = []
    for count, sums in zip(counts, moments):
        # Classes with few rows are shrunk further towards the pooled covariance.
        class_weight = (1 - pooling) * count / (count + n_features)
        shrunk_cov = (
            class_weight * compute_covariance(sums) + (1 - class_weight) * pooled_cov
        )
        factor = np.linalg.cholesky((1 - diagonal) * shrunk_cov + diagonal * variances)
        gaussians.append(
            Gaussian(
                sums[0, 1:] / count,
                np.tril(np.linalg.pinv(factor)),
                np.log(count / counts.sum()),
            )
        )
    return QualityModel(*gaussians)


def _compute_batch_statistics(texts: pa.Array) -> dict:
    words = split_words(texts, WHITESPACE)
    n_words = np.diff(words.bounds)
    text_indices = np.repeat(np.arange(len(texts)), n_words)
    (data, text_offsets), (_, word_offsets) = to_byte_buffer(texts), to_byte_buffer(
        words.values
    )
    byte_flags = np.frombuffer(
        bytearray(data).translate(_BYTE_CLASS_LOOKUP, WHITESPACE), np.uint8
    )
    byte_flags[word_offsets[:-1]] &= 255 - _INNER_CAPITAL
    word_flags = np.bitwise_or.reduceat(byte_flags, word_offsets[:-1])
    n_lines = (
        np.diff(np.searchsorted(np.flatnonzero(data == ord("\n")), text_offsets)) + 1
    )

    def count_words(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), words.bounds))

    def count_duplicates(values: np.ndarray, row_indices: np.ndarray) -> np.ndarray:
        value_bits = np.uint64(64 - len(texts).bit_length())
        distinct_keys = distinct(
            row_indices.view(np.uint64) << value_bits
            | mixed(values.view(np.uint64)) >> (64 - value_bits)
        )
        n_distinct = np.bincount(
            (distinct_keys >> value_bits).view(np.int64), minlength=len(texts)
        )
        return np.bincount(row_indices, minlength=len(texts)) - n_distinct

    codes = words.values.dictionary_encode().indices.to_numpy().astype(np.int64)
    has_previous = ~changes(text_indices)
    feature_counts = [
        count_words(np.diff(word_offsets) <= 3),
        *(
            count_words(word_flags & flag)
            for flag in (_CLAUSE_END, _INNER_CAPITAL, _DIGIT, _SYMBOL, _EXCLAMATION)
        ),
        count_words(word_flags & (_LETTER | _DIGIT) == 0),
        count_words(~changes(codes) & has_previous),
        count_duplicates(codes, text_indices),
        count_duplicates(
            (np.roll(codes, 1) << 32 | codes)[has_previous], text_indices[has_previous]
        ),
    ]
    mean_word_length = (np.diff(word_offsets[words.bounds]) + 5 * _DAMPING) / (
        n_words + _DAMPING
    )
    length_features = [
        np.log1p(n_words),
        np.log(mean_word_length),
        np.log1p(n_words / n_lines),
    ]
    features = np.column_stack(
        [*length_features, *np.sqrt(np.array(feature_counts) / (n_words + _DAMPING))]
    )
    return {
        "statistics": to_list_array(
            np.arange(len(texts) + 1) * len(STATISTICS), features.ravel()
        )
    }
