"""A compression-based quality classifier: good text compresses better with a dictionary trained on good text.

Two zstandard dictionaries are trained, one on good and one on bad documents. A text's margin is the
difference between its two compressed sizes divided by their sum. A logistic regression, fitted on documents
held out from both dictionaries, converts the margin to a probability. Overall space saving is a second
feature, because repetitive text compresses well without either dictionary and its margin is then just noise.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    exp,
    greatest,
    length,
    lit,
    pmod,
    substring,
    xxhash64,
)

from tallyworks.llm.arrays import limit_arrow_batch_size, encode_utf8
from tallyworks.llm.tables import DOCUMENTS, LABELS, in_fold, sample_per_label
from tallyworks.sources.workspace import materialize

DOCUMENTS_PER_CLASS = 6000
DICTIONARY_BYTES = 64 << 10
# Long text quickly acts as its own dictionary, so compress every text in chunks of about this size.
CHUNK_BYTES = 1024

_LEVEL = 3
_MIN_TRAINING_CHUNKS = 16
_NEWTON_STEPS = 30


class QualityModel(NamedTuple):
    """The two compression dictionaries and the logistic regression weights (margin, shrinkage, intercept)."""

    bad_dictionary: bytes
    good_dictionary: bytes
    weights: tuple[float, float, float] = (0.0, 0.0, 0.0)

    def evidence(self, text: Column | str) -> Column:
        """Return a feature struct of ``margin`` and ``shrinkage``, the fraction of bytes saved by compression."""

        @arrow_udf("margin double, shrinkage double")
        def extract_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            bad_compressor = _compressor(self.bad_dictionary)
            good_compressor = _compressor(self.good_dictionary)
            for texts in batches:
                features = np.reshape(
                    [
                        _compute_compression_features(
                            text.as_py(), bad_compressor, good_compressor
                        )
                        for text in texts
                    ],
                    (-1, 2),
                )
                yield pa.StructArray.from_arrays(
                    list(features.T), ["margin", "shrinkage"]
                )

        return extract_features(encode_utf8(text))

    def score(self, text: Column | str) -> Column:
        """Return the probability that the text is of good quality."""
        features, (margin_weight, shrinkage_weight, intercept) = (
            self.evidence(text),
            self.weights,
        )
        return 1 / (
            1
            + exp(
                -(
                    margin_weight * features["margin"]
                    + shrinkage_weight * features["shrinkage"]
                    + intercept
                )
            )
        )


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_per_class: int = DOCUMENTS_PER_CLASS
) -> QualityModel:
    """Fit on up to ``max_per_class`` documents per class. ``labels`` maps ``doc_id`` to ``quality`` (0 or 1).

    Two thirds of the sample each contribute one chunk to their class's dictionary, and the rest are used for
    calibration. Duplicate texts count once and fall on the same side of the split. Null and other labels are
    ignored. With fewer than two classes, every text scores the smoothed fraction of good labels.
    """
    valid_labels = labels.select("doc_id", col("quality").alias("label")).filter(
        col("label").isin(0, 1)
    )
    label_counts = dict(valid_labels.groupBy("label").count().collect())
    # The sample has at most ``2 * max_per_class`` ids, so it can be broadcast.
    sample = docs.select("doc_id", encode_utf8()).join(
        broadcast(sample_per_label(valid_labels, max_per_class)), "doc_id"
    )
    sample = materialize(
        sample.groupBy("label", "text").agg(F.min("doc_id").alias("doc_id")), "labelled"
    )
    is_calibration = pmod(xxhash64("text"), lit(3)) == 0

    start = pmod(
        xxhash64("doc_id"), greatest(length("text") - CHUNK_BYTES, lit(0)) + 1
    ).cast("int")
    chunks = sample.filter(~is_calibration).select(
        "label", substring("text", start + 1, CHUNK_BYTES).alias("chunk")
    )
    chunks = (
        chunks.orderBy(xxhash64("chunk"), "label").limit(2 * max_per_class).collect()
    )
    model = QualityModel(
        *(
            _train_dictionary([bytes(c) for label, c in chunks if label == k])
            for k in (0, 1)
        )
    )

    calibration_set = (
        sample.filter(is_calibration)
        .withColumn("evidence", model.evidence("text"))
        .select("label", "evidence.*")
    )
    calibration_set = (
        calibration_set.orderBy(xxhash64("margin", "shrinkage"), "label")
        .limit(2 * max_per_class)
        .toArrow()
    )
    label, *features = (column.to_numpy() for column in calibration_set.columns)
    good_fraction = (label_counts.get(1, 0) + 1) / (sum(label_counts.values()) + 2)
    return model._replace(
        weights=_calibrate(np.column_stack(features), label == 1, good_fraction)
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if the score is at least 0.5), based only on ``text``.

    Texts are never truncated. Null or empty text has a margin of 0 and a shrinkage of 1. Identical texts
    get the same score, every row is kept, and existing columns with these two names are replaced.
    """
    scored = limit_arrow_batch_size(docs).withColumn("score", model.score("text"))
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document, holding out one third of the labels from training."""
    docs = DOCUMENTS.load(spark, data_dir)
    held_out = in_fold(1, 3)
    model = fit_quality_model(docs, LABELS.load(spark, data_dir).filter(~held_out))
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def _train_dictionary(chunks: list[bytes]) -> bytes:
    """Train a zstandard dictionary, falling back to the concatenated chunks if there is too little data."""
    raw_content = b"".join(chunks)
    if (
        len(chunks) < _MIN_TRAINING_CHUNKS
        or len(raw_content) < _MIN_TRAINING_CHUNKS * CHUNK_BYTES // 4
    ):
        return raw_content
    return zstandard.train_dictionary(
        DICTIONARY_BYTES, chunks, k=200, d=8, split_point=1.0, level=_LEVEL
    ).as_bytes()


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    compression_dict = zstandard.ZstdCompressionDict(dictionary)
    return zstandard.ZstdCompressor(
        _LEVEL, compression_dict, write_content_size=False, write_dict_id=False
    )


def _compute_compression_features(
    text: bytes,
    bad_compressor: zstandard.ZstdCompressor,
    good_compressor: zstandard.ZstdCompressor,
) -> tuple[float, float]:
    if not text:
        return 0.0, 1.0
    chunk_size = math.ceil(len(text) / math.ceil(len(text) / CHUNK_BYTES))
    chunks = [
        text[start : start + chunk_size] for start in range(0, len(text), chunk_size)
    ]
    bad_size, good_size = (
        sum(len(compressor.compress(chunk)) for chunk in chunks)
        for compressor in (bad_compressor, good_compressor)
    )
    return (bad_size - good_size) / (bad_size + good_size), max(
        1 - max(bad_size, good_size) / len(text), 0.0
    )


def _calibrate(
    features: np.ndarray, is_good: np.ndarray, good_fraction: float
) -> tuple[float, float, float]:
    """Fit the weights by Platt scaling, correcting the intercept from the sample's class prior to the true one."""
    prior_log_odds = math.log(good_fraction / (1 - good_fraction))
    n_good = int(is_good.sum())
    n_bad = int((~is_good).sum())
    if min(n_good, n_bad) == 0:
        return 0.0, 0.0, prior_log_odds
    # Label smoothing keeps the weights finite when the classes are perfectly separable.
    targets = np.where(is_good, (n_good + 1) / (n_good + 2), 1 / (n_bad + 2))
    design_matrix = np.column_stack([features, np.ones(len(features))])
    weights = _fit_logistic_regression(design_matrix, targets)
    if weights[0] < 0:
        # With few labels the fit can penalize similarity to good text. Treat the margin as uninformative and refit.
        weights = np.append(
            0.0, _fit_logistic_regression(design_matrix[:, 1:], targets)
        )
    return (
        float(weights[0]),
        float(weights[1]),
        float(weights[2]) - math.log(n_good / n_bad) + prior_log_odds,
    )


def _fit_logistic_regression(
    design_matrix: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    def log_loss(candidate: np.ndarray) -> float:
        logits = design_matrix @ candidate
        return (np.logaddexp(0, logits) - targets * logits).sum()

    weights = np.zeros(design_matrix.shape[1])
    for _ in range(_NEWTON_STEPS):
        probabilities = 0.5 + 0.5 * np.tanh(design_matrix @ weights / 2)
        hessian = design_matrix.T @ (
            design_matrix * (probabilities * (1 - probabilities))[:, None]
        )
        step = np.linalg.lstsq(hessian, design_matrix.T @ (targets - probabilities))[0]
        weights = min(
            (weights + step / 2**n_halvings for n_halvings in range(8)), key=log_loss
        )
    return weights
