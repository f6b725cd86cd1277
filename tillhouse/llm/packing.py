"""Harmonic bin packing of tokenised documents into training sequences.

A piece is in size class j if j pieces of its length fit in a sequence and j + 1 do not. Each class
fills its own bins with exactly j pieces each. This needs one open bin per class and no coordination
between tasks, so every partition is packed in a single streaming pass without a shuffle.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, count, islice
from pathlib import Path
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, spark_partition_id, substring
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.llm.batches import split_batches_by_bytes
from tillhouse.llm.columns import sanitize_utf8_text
from tillhouse.llm.tokenizing import TOKEN_DTYPE, WordCachingEncoder

_SLICE_BYTES = 4 * 2**20
_TOKENS_PER_BATCH = 2**20
_SEQUENCE_BITS = 32


class Piece(NamedTuple):
    """A contiguous run of token `ids` at offset `start` in a document of `doc_tokens` tokens."""

    doc_id: Any
    start: int
    doc_tokens: int
    ids: np.ndarray

    def split(self, length: int) -> tuple["Piece", "Piece"]:
        return (
            Piece(self.doc_id, self.start, self.doc_tokens, self.ids[:length]),
            Piece(self.doc_id, self.start + length, self.doc_tokens, self.ids[length:]),
        )


@dataclass(frozen=True)
class HarmonicBinPacker:
    """Packs document pieces into sequences of `capacity` tokens.

    A piece that would leave more than the fraction `max_padding` of its slot empty is split to fill
    a slot of the next size class exactly, and the remainder is reclassified. A `max_padding` of 0.5
    disables these splits. Pieces that fit `classes` or more times have no size class: they are
    concatenated and split at sequence boundaries, as are the pieces in bins still open at the end.
    """

    capacity: int = 2048
    classes: int = 32
    max_padding: float = 0.05

    def __post_init__(self) -> None:
        if self.capacity < 1 or self.classes < 2 or not 0 <= self.max_padding < 1:
            raise ValueError(
                "capacity must be 1 or more, classes 2 or more, max_padding below 1"
            )

    def _cut(self, remainder: Piece) -> Iterator[Piece]:
        while length := len(remainder.ids):
            per_bin = self.capacity // length
            within_padding_limit = (
                per_bin * length >= (1 - self.max_padding) * self.capacity
            )
            if not within_padding_limit and per_bin < self.classes:
                length = self.capacity // (per_bin + 1)
            piece, remainder = remainder.split(length)
            yield piece

    def fill(self, documents: Iterable[Piece]) -> Iterator[list[Piece]]:
        """Yield the pieces of each sequence. Only the last sequence can be heavily underfilled."""
        open_bins: dict[int, list[Piece]] = defaultdict(list)
        shared_bin: list[Piece] = []
        remaining_capacity = self.capacity

        def append_to_shared_bin(remainder: Piece) -> Iterator[list[Piece]]:
            nonlocal shared_bin, remaining_capacity
            while len(remainder.ids):
                piece, remainder = remainder.split(remaining_capacity)
                shared_bin.append(piece)
                remaining_capacity -= len(piece.ids)
                if not remaining_capacity:
                    yield shared_bin
                    shared_bin, remaining_capacity = [], self.capacity

        for piece in chain.from_iterable(map(self._cut, documents)):
            per_bin = self.capacity // len(piece.ids)
            if per_bin >= self.classes:
                yield from append_to_shared_bin(piece)
                continue
            open_bins[per_bin].append(piece)
            if len(open_bins[per_bin]) == per_bin:
                yield open_bins.pop(per_bin)
        for piece in chain.from_iterable(open_bins.values()):
            yield from append_to_shared_bin(piece)
        if shared_bin:
            yield shared_bin

    def padded_length(self, length: int) -> int:
        """Return `length` if it is a power of two, which batches well, otherwise the capacity."""
        return length if length.bit_count() == 1 else self.capacity


def _build_sequence_row(
    sequence_id: int, pieces: list[Piece], bins: HarmonicBinPacker, pad_id: int
) -> dict:
    layout, length = [], 0
    for piece in pieces:
        layout.append(
            (piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, length)
        )
        length += len(piece.ids)
    padding = np.full(bins.padded_length(length) - length, pad_id, TOKEN_DTYPE)
    ids = np.concatenate([*(piece.ids for piece in pieces), padding])
    return {
        "sequence_id": sequence_id,
        "tokens": length,
        "ids": ids.tobytes(),
        "pieces": layout,
    }


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    pad_id: int = 0,
    bins: HarmonicBinPacker = HarmonicBinPacker(),
) -> DataFrame:
    """Tokenise each text, append `end_id`, and pack the token IDs into sequences.

    Each row has a unique `sequence_id`, its padded `ids` as little-endian unsigned 32-bit integers,
    the count of non-padding `tokens`, and its `pieces`, each with `doc_id`, `start`, `length`,
    `doc_tokens` and `offset` in the sequence. `tokenizer_file` is a `tokenizers` JSON file on the
    driver. The output depends on input partitioning and row order, so materialise an input with
    non-deterministic order before packing it.

    A null or empty text yields only `end_id`. A long text fills whole sequences first. Every row
    is packed, including duplicates and rows with a null ID. Empty input yields no sequences.
    """
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text("utf-8")
    )
    texts = docs.select(
        "doc_id", sanitize_utf8_text(), spark_partition_id().alias("partition")
    )
    schema = StructType.fromDDL(
        "sequence_id bigint, tokens int, ids binary, pieces array<struct<"
        f"doc_id:{texts.dtypes[0][1]},start:bigint,length:bigint,doc_tokens:bigint,offset:bigint>>"
    )
    arrow_schema = to_arrow_schema(schema)

    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[Piece]:
        encoder = WordCachingEncoder(tokenizer_json.value)
        eos = np.array([end_id], TOKEN_DTYPE)
        for batch in split_batches_by_bytes(batches, _SLICE_BYTES):
            for doc_id, ids in zip(
                batch["doc_id"].to_pylist(), encoder.encode(batch["text"])
            ):
                yield Piece(doc_id, 0, len(ids) + 1, np.concatenate([ids, eos]))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next((batch for batch in batches if batch.num_rows), None)
        if first_batch is None:
            return
        seq_ids = count(first_batch["partition"][0].as_py() << _SEQUENCE_BITS)
        packed = zip(seq_ids, bins.fill(tokenize(chain([first_batch], batches))))
        sequences = (
            _build_sequence_row(seq_id, pieces, bins, pad_id)
            for seq_id, pieces in packed
        )
        while batch_rows := list(
            islice(sequences, _TOKENS_PER_BATCH // bins.capacity + 1)
        ):
            yield pa.RecordBatch.from_pylist(batch_rows, arrow_schema)

    return texts.mapInArrow(pack_partition, schema)


def unpack_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with that piece's token `ids`."""
    width = TOKEN_DTYPE.itemsize
    start = col("offset").cast("int") * width + 1
    size = col("length").cast("int") * width
    pieces = sequences.select("sequence_id", "ids", inline("pieces"))
    return pieces.withColumn("ids", substring("ids", start, size))
