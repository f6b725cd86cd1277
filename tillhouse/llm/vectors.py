"""Shared vector utilities for the embedding operators."""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    coalesce,
    exists,
    greatest,
    lit,
    sqrt,
    transform,
    zip_with,
)

from tillhouse.llm.batches import get_bytes_and_offsets
from tillhouse.llm.columns import let


def _max_abs(vector: Column) -> Column:
    return greatest(array_max(vector), -array_min(vector)).cast("double")


def is_valid_vector(vector: Column) -> Column:
    """Check that a vector is non-null and non-zero, and that all its elements are finite."""
    # Spark orders NaN above infinity, so checking the largest magnitude catches both.
    max_abs = _max_abs(vector)
    is_valid = (
        (max_abs > 0) & (max_abs < math.inf) & ~exists(vector, lambda x: x.isNull())
    )
    return coalesce(is_valid, lit(False))


def cosine_similarity(left: Column, right: Column) -> Column:
    """Compute the double-precision cosine similarity of two valid vectors of equal dimension."""

    def rescale(vector: Column) -> Column:
        return let(
            _max_abs(vector), lambda max_abs: transform(vector, lambda x: x / max_abs)
        )

    def dot(u: Column, v: Column) -> Column:
        products = zip_with(u, v, lambda x, y: x * y)
        return aggregate(products, lit(0.0), lambda acc, x: acc + x)

    return let(
        rescale(left),
        lambda a: let(
            rescale(right), lambda b: dot(a, b) / sqrt(dot(a, a) * dot(b, b))
        ),
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack one or more valid vectors of equal dimension as the rows of a float64 matrix."""
    return np.asarray(pc.list_flatten(vectors), np.float64).reshape(len(vectors), -1)


def to_normalized_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the vectors as L2-normalised rows, rescaling first so that squaring cannot overflow."""
    matrix = to_matrix(vectors)
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return _l2_normalize(matrix)


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def split_by_dimension(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split each batch by the dimension of the vectors or quantized codes in `column`."""
    for batch in batches:
        length_fn = (
            pc.list_value_length if batch[column].type.num_fields else pc.binary_length
        )
        dimensions = length_fn(batch[column]).to_numpy()
        for dimension in np.unique(dimensions):
            yield batch.filter(dimensions == dimension)


def encode(nodes: DataFrame) -> DataFrame:
    """Quantize each embedding's direction to an int8 `code`, keeping its `node` and `block`.

    `error` is the angle between the code and the original vector. The angle between two codes
    differs from the true angle by at most the sum of their errors.
    """

    def quantize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_by_dimension(batches, "embedding"):
            unit_vectors = to_normalized_matrix(batch["embedding"])
            codes = np.rint(
                127 * unit_vectors / np.abs(unit_vectors).max(axis=1, keepdims=True)
            )
            chord_lengths = np.linalg.norm(unit_vectors - _l2_normalize(codes), axis=1)
            yield (
                batch.drop_columns("embedding")
                .append_column(
                    "code", pa.array(map(bytes, codes.astype(np.int8)), pa.binary())
                )
                .append_column("error", pa.array(2 * np.arcsin(chord_lengths / 2)))
            )

    schema = "node long, block long, code binary, error double"
    return nodes.select("node", "block", "embedding").mapInArrow(quantize, schema)


def decode_vectors(codes: pa.Array) -> np.ndarray:
    """Decode one or more int8 codes of equal dimension into L2-normalised rows."""
    components = get_bytes_and_offsets(codes)[0].view(np.int8)
    return _l2_normalize(components.reshape(len(codes), -1).astype(np.float64))
