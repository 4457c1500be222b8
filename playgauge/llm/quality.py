"""Score document quality with regularised quadratic discriminant analysis (Friedman, 1989).

Each text is reduced to a few language-agnostic features, transformed to be approximately normal.
Good and bad documents are each modelled as one Gaussian with its own covariance: prose clusters
tightly, while low-quality text deviates in many directions, so no linear boundary separates them.
"""

from __future__ import annotations

import math
import sys
import unicodedata
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    broadcast,
    col,
    covar_pop,
    explode,
    get,
    lit,
)
from xxhash import xxh3_64_intdigest

from playgauge.llm.tasks import map_texts, iter_text_chunks
from playgauge.plans.joins import MAX_BROADCAST_ROWS, skew_safe_join
from playgauge.plans.scratch import materialize

KEEP_THRESHOLD = 0.3

_LOWER, _UPPER, _DIGIT, _SPACE, _PUNCTUATION, _SYMBOL = range(6)
# Sentence terminators and other prose punctuation. All remaining punctuation counts as symbols.
_SENTENCE_ENDS = ".?!…。？！؟।"
_PROSE_PUNCTUATION = _SENTENCE_ENDS + ",;:'\"()-–—‘’“”„«»¿¡、，；：「」،"


class TextFeatures(NamedTuple):
    """Model features: log-scaled word count and length, and arcsine-square-root ratios."""

    word_count: float
    word_length: float
    capitals: float
    digits: float
    punctuation: float
    symbols: float
    short_words: float
    commonest_word: float
    doubled_words: float
    repeated_pairs: float
    repeated_lines: float
    unfinished_lines: float


_NUM_FEATURES = len(TextFeatures._fields)


def text_statistics(text: str) -> TextFeatures:
    """Compute the transformed features of a full text."""
    chunk_class_counts, short_word_counts, chunk_hashes = zip(
        *map(_scan_text, iter_text_chunks(text))
    )
    class_counts = sum(chunk_class_counts).tolist()
    word_hashes = np.concatenate(chunk_hashes)
    non_space_count = len(text) - class_counts[_SPACE]
    lines = list(filter(None, map(str.strip, text.splitlines())))
    return TextFeatures(
        word_count=math.log1p(len(word_hashes)),
        word_length=math.log1p(non_space_count / max(len(word_hashes), 1)),
        capitals=_smoothed_ratio(
            class_counts[_UPPER], class_counts[_UPPER] + class_counts[_LOWER]
        ),
        digits=_smoothed_ratio(class_counts[_DIGIT], non_space_count),
        punctuation=_smoothed_ratio(class_counts[_PUNCTUATION], non_space_count),
        symbols=_smoothed_ratio(class_counts[_SYMBOL], non_space_count),
        short_words=_smoothed_ratio(sum(short_word_counts), len(word_hashes)),
        commonest_word=_smoothed_ratio(
            _count_repeats(word_hashes).max(), len(word_hashes)
        ),
        doubled_words=_smoothed_ratio(
            np.count_nonzero(word_hashes[1:] == word_hashes[:-1]), len(word_hashes)
        ),
        repeated_pairs=_smoothed_ratio(
            _count_repeats(3 * word_hashes[1:] + word_hashes[:-1]).sum(),
            len(word_hashes),
        ),
        repeated_lines=_smoothed_ratio(len(lines) - len(set(lines)), len(lines)),
        unfinished_lines=_smoothed_ratio(
            sum(line[-1] not in _SENTENCE_ENDS for line in lines), len(lines)
        ),
    )


class Moments(NamedTuple):
    """Sample size, mean and covariance of one class."""

    size: int
    mean: np.ndarray
    covariance: np.ndarray


@dataclass(frozen=True)
class Gaussian:
    """A multivariate normal, stored as its mean and its covariance's precomputed Cholesky factor."""

    mean: np.ndarray
    factor: np.ndarray

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the log density of each row, up to a constant shared by all Gaussians."""
        squared_distances = np.square(
            np.linalg.solve(self.factor, (features - self.mean).T)
        ).sum(0)
        return -squared_distances / 2 - np.log(self.factor.diagonal()).sum()


@dataclass(frozen=True)
class QualityModel:
    """Class-conditional densities of bad and good documents, and the prior log odds of good."""

    bad: Gaussian
    good: Gaussian
    log_odds: float

    @classmethod
    def from_moments(
        cls, bad: Moments, good: Moments, pooling: float, ridge: float
    ) -> QualityModel:
        """Build a model from per-class moments, using only the prior if either class is empty.

        Each covariance is shrunk by ``pooling`` towards the pooled covariance, and then by
        ``ridge`` towards the diagonal matrix of overall variances.
        """
        log_odds = math.log((good.size + 1) / (bad.size + 1))
        if not (bad.size and good.size):
            standard_normal = Gaussian(np.zeros(_NUM_FEATURES), np.eye(_NUM_FEATURES))
            return cls(standard_normal, standard_normal, log_odds)
        good_fraction = good.size / (bad.size + good.size)
        pooled_cov = (
            good_fraction * good.covariance + (1 - good_fraction) * bad.covariance
        )
        between_class_var = (
            good_fraction * (1 - good_fraction) * np.square(good.mean - bad.mean)
        )
        # The variance floor stops a feature that is near-constant in training from dominating.
        ridge_target = np.diag(
            np.maximum(pooled_cov.diagonal() + between_class_var, 0.05)
        )

        def regularize(moments: Moments) -> Gaussian:
            blended_cov = (1 - pooling) * moments.covariance + pooling * pooled_cov
            return Gaussian(
                moments.mean,
                np.linalg.cholesky((1 - ridge) * blended_cov + ridge * ridge_target),
            )

        return cls(regularize(bad), regularize(good), log_odds)

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return each feature row's probability of being good, or 0 if its text has no words."""
        log_odds = (
            self.log_odds
            + self.good.log_density(features)
            - self.bad.log_density(features)
        )
        has_words = TextFeatures(*features.T).word_count > 0
        return np.where(has_words, np.exp(-np.logaddexp(0, -log_odds)), 0)

    def score(self, features_col: Column | str) -> Column:
        """Apply ``probabilities`` to a column of feature arrays."""

        def score_batch(batch: pa.Array) -> pa.Array:
            return pa.array(
                self.probabilities(
                    batch.flatten().to_numpy().reshape(-1, _NUM_FEATURES)
                )
            )

        return arrow_udf(score_batch, "double")(features_col)


def extract_document_features(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and its feature array as ``statistics``."""
    return docs.select(
        "doc_id", _build_feature_column(docs.sparkSession).alias("statistics")
    )


def train_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Extract features from ``docs`` and call ``fit_quality_model``.

    If the labels are small enough to broadcast, feature extraction skips unlabelled documents.
    """
    labelled_ids_df = labels.select("doc_id")
    if labelled_ids_df.count() <= MAX_BROADCAST_ROWS:
        docs = docs.join(broadcast(labelled_ids_df), "doc_id", "left_semi")
    return fit_quality_model(extract_document_features(docs), labels)


def fit_quality_model(
    features_df: DataFrame, labels: DataFrame, pooling: float = 0.05, ridge: float = 0.1
) -> QualityModel:
    """Fit a model on all ``extract_document_features`` rows with a ``quality`` label of 0 or 1.

    Other labels and null ids are ignored. Labels are deduplicated, and a ``doc_id`` with both
    labels counts towards both classes. Only the per-class moments are collected to the driver.
    """
    if not (0 <= pooling <= 1 and 0 < ridge <= 1):
        raise ValueError("pooling must be in [0, 1] and ridge in (0, 1]")
    valid_labels_df = (
        labels.select("doc_id", "quality").filter(col("quality").isin(0, 1)).distinct()
    )
    # Grouping by class and covariance matrix row keeps the aggregate small enough for codegen.
    feature_cols = [col("statistics")[index] for index in range(_NUM_FEATURES)]
    matrix_rows = (
        skew_safe_join(
            features_df.select("doc_id", "statistics"), valid_labels_df, ["doc_id"]
        )
        .withColumn("index", explode(lit(list(range(_NUM_FEATURES)))))
        .withColumn("value", get("statistics", "index"))
        .groupBy("quality", "index")
        .agg(
            F.count("*").alias("size"),
            avg("value").alias("mean"),
            array(*(covar_pop("value", feature) for feature in feature_cols)).alias(
                "covariances"
            ),
        )
        .collect()
    )

    def get_class_moments(quality: int) -> Moments:
        class_rows = sorted(row for row in matrix_rows if row.quality == quality)
        mean = [row.mean for row in class_rows]
        covariance = [row.covariances for row in class_rows]
        return Moments(
            class_rows[0].size if class_rows else 0,
            np.array(mean),
            np.array(covariance),
        )

    return QualityModel.from_moments(
        get_class_moments(0), get_class_moments(1), pooling, ridge
    )


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit a model and return each row's ``doc_id`` and ``score`` in [0, 1], scanning texts once.

    The score depends only on the text, and is 0 for null or blank text. If either class has no
    examples, all other texts get the smoothed fraction of good labels (0.5 without any labels).
    """
    features_df = materialize(extract_document_features(docs), "statistics")
    model = fit_quality_model(features_df, labels)
    return features_df.select("doc_id", model.score("statistics").alias("score"))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = KEEP_THRESHOLD
) -> DataFrame:
    """Return the rows whose text scores at least ``threshold``, unchanged and without a shuffle."""
    return docs.filter(
        model.score(_build_feature_column(docs.sparkSession)) >= threshold
    )


def _build_feature_column(spark: SparkSession) -> Column:
    return map_texts(spark, text_statistics, "array<double>")


def _scan_text(text: str) -> tuple[np.ndarray, int, np.ndarray]:
    """Return character class counts, the count of words of up to three letters, and word hashes."""
    char_classes = _build_character_class_table().take(
        np.frombuffer(text.encode("utf-32-le"), "<u4")
    )
    words = text.lower().split()
    short_word_count = sum(map(str.isalpha, [word for word in words if len(word) <= 3]))
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, map(str.encode, words)), np.uint64, len(words)
    )
    return (
        np.bincount(char_classes, minlength=_SYMBOL + 1),
        short_word_count,
        word_hashes,
    )


def _count_repeats(values: np.ndarray) -> np.ndarray:
    """Count each distinct value's occurrences after the first. Return a single 0 for empty input."""
    return np.unique_counts(values).counts - 1 if len(values) else np.zeros(1)


def _smoothed_ratio(count: int, total: int) -> float:
    """Return the arcsine square root of a ratio, with a pseudocount of 3 to damp very short texts."""
    return math.asin(math.sqrt(count / (total + 3)))


@cache
def _build_character_class_table() -> np.ndarray:
    def classify(character: str) -> int:
        category = unicodedata.category(character)
        if category[0] in "LM":
            return _UPPER if category == "Lu" else _LOWER
        if character in _PROSE_PUNCTUATION:
            return _PUNCTUATION
        return (
            _DIGIT if category[0] == "N" else _SPACE if character.isspace() else _SYMBOL
        )

    return np.fromiter(map(classify, map(chr, range(sys.maxunicode + 1))), np.uint8)
