import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    get_physical_plan,
    records,
    read_sample_table,
)
from tests.support import get_dataset_dir
from tillhouse.llm import queries
from tillhouse.llm.packing import (
    HarmonicBinPacker,
    Piece,
    pack_documents,
    unpack_pieces,
)
from tillhouse.llm.tokenizing import TOKEN_DTYPE, WordCachingEncoder

BYTE_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TOKENIZER = Tokenizer.from_file(BYTE_BPE)
ENCODER = WordCachingEncoder(Path(BYTE_BPE).read_text("utf-8"))
FRAGMENTS = [*" \n\t\x1c\x85\u00a0\u1680\u2003\u3000'.1aZé漢😀"]
FRAGMENTS += ["'s", "ll", "<|endoftext|>", " the"]


def plain_ids(text):
    return TOKENIZER.encode(text or "", add_special_tokens=False).ids


def get_packed_lengths(packer, lengths):
    pieces = (Piece(n, 0, length, np.zeros(length)) for n, length in enumerate(lengths))
    return [[len(piece.ids) for piece in sequence] for sequence in packer.fill(pieces)]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), min_size=1)
)
def test_per_word_encoding_matches_full_text_encoding(texts):
    assert [ids.tolist() for ids in ENCODER.encode(pa.array(texts))] == list(
        map(plain_ids, texts)
    )


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    tokenizer_json = Path(BYTE_BPE).with_name("word_bpe_49k.json").read_text("utf-8")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in EDGE_CASE_TEXTS
    ]
    encoded = WordCachingEncoder(tokenizer_json).encode(pa.array(EDGE_CASE_TEXTS))
    assert [ids.tolist() for ids in encoded] == expected


def test_packs_fixed_count_per_size_class_and_concatenates_remainder():
    packer = HarmonicBinPacker(capacity=12, classes=4, max_padding=0.5)
    sequences = get_packed_lengths(packer, [7, 5, 4, 6, 4, 3, 4, 6, 2, 4])
    assert sequences == [[7], [5, 6], [4, 4, 4], [3, 2, 6, 1], [3]]


def test_piece_exceeding_max_padding_is_split_for_next_size_class():
    packer = HarmonicBinPacker(capacity=12, classes=4, max_padding=0.1)
    assert get_packed_lengths(packer, [22, 10, 11, 4]) == [
        [12],
        [6, 6],
        [11],
        [4, 4, 4],
    ]


def test_sample_documents_are_packed_losslessly_with_low_padding(spark):
    ids_by_doc = {
        doc["doc_id"]: [*plain_ids(doc["text"]), 1]
        for doc in read_sample_table("documents")
    }
    result_df = queries.packed_pieces(spark, get_dataset_dir("sf0.01"))
    assert "Exchange" not in get_physical_plan(result_df)
    pieces = records(result_df)
    doc_lengths = Counter()
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        token_ids, start = ids_by_doc[piece["doc_id"]], doc_lengths[piece["doc_id"]]
        assert (piece["start"], piece["doc_tokens"]) == (start, len(token_ids))
        assert piece["ids_crc32"] == zlib.crc32(
            np.array(token_ids[start:][: piece["length"]], TOKEN_DTYPE)
        )
        doc_lengths[piece["doc_id"]] += piece["length"]
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert doc_lengths == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert max(
        sequence_lengths.values()
    ) <= 2048 and sequence_lengths.total() > 0.99 * 2048 * len(sequence_lengths)


def test_edge_case_rows_round_trip_across_partitions(spark):
    docs = documents(spark, make_edge_case_rows()).repartition(3, "text")
    packed_df = pack_documents(
        docs, BYTE_BPE, end_id=1, pad_id=7, bins=HarmonicBinPacker(capacity=96)
    )
    sequences = records(packed_df)
    assert len({sequence["sequence_id"] for sequence in sequences}) == len(sequences)
    for sequence in sequences:
        num_tokens = sequence["tokens"]
        padding = np.frombuffer(sequence["ids"], TOKEN_DTYPE)[num_tokens:].tolist()
        assert padding == (
            [] if num_tokens in (1, 2, 4, 8, 16, 32, 64) else [7] * (96 - num_tokens)
        )

    actual = defaultdict(Counter)
    expected = defaultdict(Counter)
    for piece in records(unpack_pieces(packed_df)):
        ids = np.frombuffer(piece["ids"], TOKEN_DTYPE).tolist()
        actual[piece["doc_id"]].update(enumerate(ids, piece["start"]))
    for row in make_edge_case_rows():
        expected[row["doc_id"]].update(enumerate([*plain_ids(row["text"]), 1]))
    assert actual == expected


def test_empty_input_returns_no_sequences(spark):
    assert pack_documents(documents(spark, []), BYTE_BPE, end_id=1).count() == 0
