"""Toxicity scoring with a sparse logistic regression trained by FTRL-proximal.

The features are hashed unigrams, word stems, bigrams and skip-grams. Training follows
McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013): learning rates are
per-coordinate, and an L1 penalty keeps nearly all weights at zero. Only the non-zero weights are
broadcast, and scoring takes a single pass without a shuffle.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, xxhash64

from tillhouse.llm.batches import (
    to_lowercase_code_points,
    lengths_to_offsets,
    split_batches_by_bytes,
)
from tillhouse.llm.columns import sanitize_utf8_text, row_to_struct
from tillhouse.llm.samples import sample_texts, text_key

HASH_BITS = 23
STEM_LENGTHS = (4, 6)
# Distances between paired words: 1 for bigrams, 2 for skip-grams.
PAIR_DISTANCES = (1, 2)

_BIAS_INDEX = 2**HASH_BITS
_SHORT_WORDS, _USUAL_WORDS = 20, 256
_SLICE_BYTES = 2**18
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class FtrlParams:
    """FTRL hyperparameters. The learning rate is `alpha / (beta + sqrt(sum of squared gradients))`.

    The L1 penalty grows by `l1` per epoch to scale with the accumulated gradients. A feature must
    occur in at least `min_texts` texts to be used. Toxic texts are upweighted to balance the
    classes, by a factor of at most `max_boost`.
    """

    alpha: float = 0.4
    beta: float = 1.0
    l1: float = 1.5
    l2: float = 0.1
    epochs: int = 10
    min_texts: int = 3
    max_boost: float = 4.0

    def weights(
        self, grad_sums: np.ndarray, grad_norms: np.ndarray, epochs: float
    ) -> np.ndarray:
        """Compute closed-form weights from each feature's adjusted gradient sum and gradient norm."""
        l1_threshold = self.l1 * max(epochs, 1)
        thresholded = np.clip(grad_sums, -l1_threshold, l1_threshold) - grad_sums
        thresholded[-1] = -grad_sums[-1]
        return thresholded / ((self.beta + grad_norms) / self.alpha + self.l2)


class ToxicityModel(NamedTuple):
    """Sparse model: the hash `buckets` with a non-zero weight, their `weights`, and the `bias`."""

    buckets: np.ndarray
    weights: np.ndarray
    bias: float


def _hash_to_bucket(hashes: np.ndarray, family: int) -> np.ndarray:
    mixed = (hashes ^ (hashes >> np.uint64(29))) * np.uint64(
        _HASH_MULTIPLIER * (2 * family + 1) % 2**64
    )
    return (mixed >> np.uint64(64 - HASH_BITS)).view(np.int64)


def _hash_ngrams(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row index and bucket of every occurrence, per feature family, unigrams first."""
    code_points = to_lowercase_code_points("\n".join(texts), "LMN")
    boundaries = np.flatnonzero(np.diff(code_points != 0, prepend=False, append=False))
    starts, ends = boundaries[::2], boundaries[1::2]
    word_offsets = np.searchsorted(
        starts, lengths_to_offsets([len(text) + 1 for text in texts])
    )
    rows = np.repeat(np.arange(len(texts)), np.diff(word_offsets))

    # Polynomial prefix hashes give the hash of any substring with a single subtraction.
    powers = np.cumprod(np.full(len(code_points), _HASH_MULTIPLIER, np.uint64))
    prefix_hashes = np.concatenate(
        [np.zeros(1, np.uint64), np.cumsum(code_points * powers)]
    )
    inverse_powers = powers[::-1][starts] * np.uint64(
        pow(_HASH_MULTIPLIER, -len(code_points), 2**64)
    )
    word_hashes = (prefix_hashes[ends] - prefix_hashes[starts]) * inverse_powers
    yield rows, _hash_to_bucket(word_hashes, 0)
    for length in STEM_LENGTHS:
        long_idx = np.flatnonzero(ends - starts > length)
        stem_hashes = (
            prefix_hashes[starts[long_idx] + length] - prefix_hashes[starts[long_idx]]
        ) * inverse_powers[long_idx]
        yield rows[long_idx], _hash_to_bucket(stem_hashes, 1)
    for distance in PAIR_DISTANCES:
        same_text = rows[distance:] == rows[:-distance]
        pair_hashes = (word_hashes[:-distance] >> np.uint64(7)) * np.uint64(
            _HASH_MULTIPLIER
        ) + word_hashes[distance:]
        yield rows[distance:][same_text], _hash_to_bucket(
            pair_hashes[same_text], 1 + distance
        )


def _extract_features(
    texts: pa.Array, bucket_mask: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse (row, bucket, value) arrays sorted by row, filtered by `bucket_mask` if given.

    Counts are log-scaled and normalised by the fourth root of the text length, so that neither a
    repeated word nor incidental matches in a long text dominate the score.
    """
    ngrams = list(_hash_ngrams(texts.to_pylist()))
    word_counts = np.bincount(ngrams[0][0], minlength=len(texts))
    if bucket_mask is not None:
        masks = [bucket_mask[buckets] for _, buckets in ngrams]
        ngrams = [
            (rows[mask], buckets[mask]) for (rows, buckets), mask in zip(ngrams, masks)
        ]
    packed_keys = np.concatenate(
        [rows << HASH_BITS | buckets for rows, buckets in ngrams]
    )
    packed_keys, counts = np.unique(packed_keys, return_counts=True)
    rows = packed_keys >> HASH_BITS
    buckets = packed_keys % 2**HASH_BITS
    scale = (np.maximum(word_counts, _SHORT_WORDS) / _USUAL_WORDS) ** -0.25
    return rows, buckets, (1 + np.log(counts)) * scale[rows]


def _sigmoid(margin: np.ndarray | float) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margin)


def _iter_training_examples(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each text's label, buckets and values, with the bias as the last feature."""
    for batch in split_batches_by_bytes(batches, _SLICE_BYTES):
        rows, buckets, values = _extract_features(batch["text"])
        ends = np.searchsorted(rows, np.arange(1, batch.num_rows))
        for label, row_buckets, row_values in zip(
            batch["label"].to_pylist(), np.split(buckets, ends), np.split(values, ends)
        ):
            yield label, np.append(row_buckets, _BIAS_INDEX).astype(
                np.int32
            ), np.append(row_values, 1).astype("f4")


def _learn(
    batches: Iterable[pa.RecordBatch], ftrl: FtrlParams
) -> tuple[np.ndarray, np.ndarray]:
    """Train with FTRL and return the included buckets and weights, with the unpenalised bias last."""
    examples = list(_iter_training_examples(batches))
    doc_freq = np.zeros(_BIAS_INDEX + 1, np.int32)
    doc_freq[_BIAS_INDEX] = ftrl.min_texts
    for _, buckets, _ in examples:
        doc_freq[buckets] += 1
    included = doc_freq >= ftrl.min_texts
    bucket_to_index = np.cumsum(included, dtype=np.int32) - 1
    for i, (label, buckets, values) in enumerate(examples):
        examples[i] = (
            label,
            bucket_to_index[buckets[included[buckets]]],
            values[included[buckets]],
        )

    num_toxic = sum(label for label, _, _ in examples)
    pos_weight = np.clip(
        (len(examples) - num_toxic) / max(num_toxic, 1), 1, ftrl.max_boost
    )
    grad_sums, grad_norms = np.zeros((2, bucket_to_index[-1] + 1))
    for step, (label, indices, values) in enumerate(examples * ftrl.epochs, 1):
        prev_sums = grad_sums[indices]
        prev_norms = grad_norms[indices]
        weights = ftrl.weights(prev_sums, prev_norms, step / len(examples))
        gradient = (
            (_sigmoid(weights @ values) - label) * (pos_weight if label else 1) * values
        )
        new_norms = np.sqrt(prev_norms**2 + gradient**2)
        grad_sums[indices] = (
            prev_sums + gradient - (new_norms - prev_norms) / ftrl.alpha * weights
        )
        grad_norms[indices] = new_norms
    return np.flatnonzero(included), ftrl.weights(grad_sums, grad_norms, ftrl.epochs)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    ftrl: FtrlParams = FtrlParams(),
    max_rows: int = 10_000,
    max_bytes: int = 32 * 2**20,
) -> ToxicityModel:
    """Fit a model to the binary `toxic` column of `labels`, joined to `docs` on `doc_id`.

    Training runs in a single task on a deduplicated sample capped at `max_rows` texts and
    `max_bytes`. Null labels, null ids and labels without a matching document are ignored. With no
    training data, every score is 0.5.
    """
    labels = labels.select(
        "doc_id", (col("toxic").cast("int") != 0).cast("int").alias("label")
    )
    labelled = docs.select("doc_id", text_key()).join(labels.distinct(), "doc_id")
    sample = sample_texts(docs, labelled, max_rows, max_bytes)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets, weights = _learn(batches, ftrl)
        yield pa.record_batch(
            {"bucket": buckets[weights != 0], "weight": weights[weights != 0]}
        )

    ordered_sample = sample.coalesce(1).sortWithinPartitions(xxhash64("turn"))
    coefficients = dict(
        ordered_sample.mapInArrow(
            train_partition, "bucket long, weight double"
        ).collect()
    )
    bias = coefficients.pop(_BIAS_INDEX, 0.0)
    return ToxicityModel(
        np.array(list(coefficients), np.int64),
        np.array(list(coefficients.values())),
        bias,
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score`, the probability that the full text is toxic, and `predicted` (1 if score >= 0.5).

    Null and empty texts are scored on the bias alone. Identical texts get the same score, duplicate
    rows are preserved, and empty input returns no rows.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    @arrow_udf("double")
    def score(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        buckets, weights, bias = broadcast_model.value
        bucket_mask = np.zeros(2**HASH_BITS, bool)
        bucket_mask[buckets] = True

        def compute_margins(texts: pa.Array) -> np.ndarray:
            rows, matched_buckets, values = _extract_features(texts, bucket_mask)
            terms = values * weights[np.searchsorted(buckets, matched_buckets)]
            return bias + np.bincount(rows, terms, minlength=len(texts))

        for texts in text_batches:
            slices = split_batches_by_bytes(
                [pa.record_batch({"text": texts})], _SLICE_BYTES
            )
            yield pa.array(
                _sigmoid(
                    np.concatenate([[], *(compute_margins(s["text"]) for s in slices)])
                )
            )

    row = row_to_struct(docs, "score", "predicted").alias("row")
    scored = docs.select(row, score(sanitize_utf8_text()).alias("score"))
    return scored.select(
        "row.*", "score", (col("score") >= 0.5).cast("int").alias("predicted")
    )
