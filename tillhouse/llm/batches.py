"""Helpers for tasks that work on Arrow batches."""

import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices whose `text` size exceeds `target_bytes` by at most one row."""
    for batch in batches:
        sizes = (
            pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64) + 1
        )
        starts = np.flatnonzero(
            np.diff(lengths_to_offsets(sizes)[:-1] // target_bytes, prepend=-1)
        )
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(start, end - start)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array that has no nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_lowercase_code_points(text: str, categories: str) -> np.ndarray:
    """Convert text to lowercase code points, using 0 outside the given major Unicode categories."""
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.intp)
    lookup = np.zeros(code_points.max(initial=0) + 1, np.uint32)
    lookup[code_points] = 1
    for code_point in np.flatnonzero(lookup).tolist():
        is_allowed = unicodedata.category(chr(code_point))[0] in categories
        lookup[code_point] = ord(chr(code_point).lower()[0]) if is_allowed else 0
    return lookup[code_points]
