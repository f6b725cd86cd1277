"""Language identification by kernel ridge regression on a string kernel.

Uses the blended spectrum presence kernel: the number of distinct character n-grams, of all lengths
up to `MAX_NGRAM_LENGTH`, that two passages share, normalized to 1 for identical passages. Each
language has a one-vs-rest regression restricted to the span of a few landmark passages (the
Nystroem method), so the normal equations are small sums that can be aggregated across tasks.
Texts are scored passage by passage, with one matrix product per batch and no shuffle.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    greatest,
    inline,
    length,
    lit,
    substring,
    when,
)

from tillhouse.llm.batches import to_lowercase_code_points, lengths_to_offsets
from tillhouse.llm.columns import sanitize_utf8_text, row_to_struct
from tillhouse.llm.samples import sample_texts, text_key

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
HASH_BITS = 15
# N-gram presence is less informative in long texts, so they are split into passages.
PASSAGE_CHARACTERS = 2048

_SNIPPET_CHARACTERS = (12, 48)
_PASSAGES_PER_BATCH = 32
_FIT_TASKS = 8
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class LanguageModel(NamedTuple):
    """A fitted model: the `languages` and one column of n-gram `weights` per language.

    The weights are the landmarks' presence vectors times the dual coefficients. Multiplying by
    them is equivalent to evaluating the kernel against every landmark first, but cheaper.
    """

    languages: list[str]
    weights: np.ndarray


def build_presence_vectors(passages: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return each passage's L2-normalized n-gram presence vector and its letter count.

    Inner products of the vectors give the kernel. Text is lowercased, and any character other
    than a letter or a mark is treated as a space.
    """
    padding = " " * (MAX_NGRAM_LENGTH - 1)
    code_points = to_lowercase_code_points(padding.join(["", *passages, ""]), "LM")
    lengths = [len(padding) + len(passage) for passage in passages]
    row_starts = np.repeat(np.arange(len(passages)) << HASH_BITS, lengths)
    presence = np.zeros((len(passages), 2**HASH_BITS), bool)
    hashes = np.ones(len(row_starts), np.uint32)
    for offset in range(MAX_NGRAM_LENGTH):
        hashes = (
            hashes + code_points[offset : offset + len(hashes)]
        ) * _HASH_MULTIPLIER
        presence.ravel()[row_starts + (hashes >> np.uint32(32 - HASH_BITS))] = True
    scale = np.array([np.count_nonzero(row) for row in presence], np.float32) ** -0.5
    letter_counts = np.add.reduceat(
        code_points != 0, lengths_to_offsets(lengths)[:-1], dtype=np.int64
    )
    return presence * scale[:, None], letter_counts


def _split_passages(text: str) -> Iterator[str]:
    """Split a text into the fewest near-equal passages of at most `PASSAGE_CHARACTERS`."""
    num_passages = -(-len(text) // PASSAGE_CHARACTERS)
    return (
        text[len(text) * i // num_passages : len(text) * (i + 1) // num_passages]
        for i in range(num_passages)
    )


def _vectorize_in_batches(
    indexed_passages: Iterable[tuple[int, str]],
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield indices, presence vectors and letter counts for each batch of (index, passage) pairs."""
    indexed_passages = iter(indexed_passages)
    while batch := list(islice(indexed_passages, _PASSAGES_PER_BATCH)):
        indices, passages = zip(*batch)
        yield np.array(indices), *build_presence_vectors(passages)


def _build_training_passages(text: str) -> list[str]:
    """Return a text's passages, augmented with snippets so the model handles very short texts."""
    midpoint = len(text) // 2
    return [
        *_split_passages(text),
        *(text[midpoint : midpoint + size] for size in _SNIPPET_CHARACTERS),
    ]


def _compute_normal_equations(
    sample: DataFrame, landmarks: list[str], languages: list[str]
) -> np.ndarray:
    """Compute K'[K Y] over the sample, for the landmark kernel matrix K and one-hot targets Y."""
    language_to_index = {language: index for index, language in enumerate(languages)}
    shape = (len(landmarks), len(landmarks) + len(languages))

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        basis = build_presence_vectors(landmarks)[0]
        sums = np.zeros(shape)
        active_features = np.flatnonzero(basis.any(axis=0))
        basis = basis[:, active_features]
        labelled_passages = (
            (language_to_index[row["label"]], passage)
            for batch in batches
            for row in batch.to_pylist()
            for passage in _build_training_passages(row["text"])
        )
        for labels, vectors, letter_counts in _vectorize_in_batches(labelled_passages):
            kernel = (vectors.take(active_features, axis=1) @ basis.T).astype(
                np.float64
            )[letter_counts > 0]
            sums += kernel.T @ np.hstack(
                [kernel, np.eye(len(languages))[labels[letter_counts > 0]]]
            )
        yield pa.record_batch({"sums": [sums.tobytes()]})

    partial_sums = (
        sample.repartition(_FIT_TASKS)
        .mapInArrow(sum_partition, "sums binary")
        .collect()
    )
    return sum(np.frombuffer(row.sums).reshape(shape) for row in partial_sums)


def fit_language_model(
    docs: DataFrame,
    num_landmarks: int = 512,
    ridge: float = 0.1,
    max_rows: int = 4_000,
    max_bytes: int = 32 * 2**20,
) -> LanguageModel:
    """Fit a model that predicts `lang`, on a sample of at most `max_rows` texts and `max_bytes`.

    Rows with a null language or no letters are ignored, and duplicates count once. If no rows
    remain, the model always predicts `und`. Set `num_landmarks` to a few dozen per language.
    """
    docs = docs.filter(col("text").rlike(r"\p{L}"))
    labelled_keys = docs.select(text_key(), col("lang").cast("string").alias("label"))
    sample = sample_texts(docs, labelled_keys, max_rows, max_bytes)
    languages = sorted(row.label for row in sample.select("label").distinct().collect())
    if not languages:
        return LanguageModel([UNDETERMINED], np.zeros((2**HASH_BITS, 1), np.float32))

    passage_start = greatest(lit(1), (length("text") - PASSAGE_CHARACTERS) / 2).cast(
        "int"
    )
    candidates = sample.select(
        "turn", substring("text", passage_start, PASSAGE_CHARACTERS)
    )
    landmarks = [
        passage
        for _, passage in candidates.orderBy("turn").limit(num_landmarks).collect()
    ]
    gram, moments = np.hsplit(
        _compute_normal_equations(sample, landmarks, languages), [len(landmarks)]
    )
    basis = build_presence_vectors(landmarks)[0]
    # Diagonal jitter keeps the system non-singular when two landmarks have the same n-grams.
    penalty = ridge * (basis @ basis.T) + 1e-4 * np.eye(len(landmarks))
    coefficients = np.linalg.solve(gram + penalty, moments)
    return LanguageModel(languages, basis.T @ coefficients.astype(np.float32))


def _predict(
    texts: pa.Array, languages: list[str], weights: np.ndarray
) -> pa.StructArray:
    raw_scores = np.zeros((len(texts), len(languages)))
    has_letters = np.zeros(len(texts), bool)
    indexed_texts = ((row_idx, text.as_py()) for row_idx, text in enumerate(texts))
    passages = (
        (row_idx, passage)
        for row_idx, text in indexed_texts
        if any(map(str.isalpha, text))
        for passage in _split_passages(text)
    )
    for row_indices, vectors, letter_counts in _vectorize_in_batches(passages):
        np.add.at(raw_scores, row_indices, (vectors @ weights) * letter_counts[:, None])
        has_letters[row_indices] = True
    positive_scores = np.maximum(raw_scores, 0)
    scores = positive_scores.max(axis=1) / np.maximum(
        positive_scores.sum(axis=1), np.finfo(float).tiny
    )
    best_indices = np.where(has_letters, raw_scores.argmax(axis=1), len(languages))
    predictions = pa.array([*languages, UNDETERMINED]).take(best_indices)
    return pa.StructArray.from_arrays(
        [predictions, pa.array(scores.round(4))], ["lang_pred", "score"]
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and `score`, the predicted language's share of the positive model outputs.

    Every passage of a text is scored and weighted by its letter count. Ties go to the first
    language by code point. Null, empty and letterless texts get `und` with score 0, as do all
    texts if the model had no training data. Rows are scored independently, so duplicates are kept.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    @arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        return _predict(texts, *broadcast_model.value)

    row_struct = row_to_struct(docs, "lang_pred", "score").alias("row")
    return docs.select(row_struct, predict(sanitize_utf8_text()).alias("guess")).select(
        "row.*", "guess.*"
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the input rows, unchanged, that score at least `min_score` for a known language."""
    predictions = identify_languages(
        docs.select(row_to_struct(docs).alias("original"), "text"), model
    )
    is_confident = (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    # A plain filter would be pushed down into the scan's projection and evaluate the UDF twice.
    return predictions.select(inline(when(is_confident, array("original"))))
