import zlib
from collections import Counter, defaultdict

import pytest

from tests.llm.corpus import (
    assert_no_python_udfs,
    documents,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    records,
    read_sample_table,
)
from tests.support import get_dataset_dir
from tillhouse.llm import queries
from tillhouse.llm.sharding import assign_shards, write_shards


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row["shard"]].append(row["slot"])
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_sample_shards_are_balanced_by_byte_size(spark):
    texts = {
        doc["doc_id"]: doc["text"].encode()
        for doc in read_sample_table("documents", "sf0.1")
    }
    result_df = queries.balanced_shards(spark, get_dataset_dir("sf0.1"))
    assert_no_python_udfs(result_df)
    rows, shard_sizes = records(result_df), Counter()
    for row in rows:
        text = texts.pop(row["doc_id"])
        assert (row["size"], row["text_crc32"]) == (len(text) + 1, zlib.crc32(text))
        shard_sizes[row["shard"]] += row["size"]
    assert not texts
    assert_contiguous_slots(rows)
    assert [shard_sizes[n] for n in range(8)] == pytest.approx(
        [shard_sizes.total() / 8] * 8, rel=0.04
    )


def test_only_hot_key_is_split_across_shards_regardless_of_partitioning(spark):
    texts = ["hot " * 30] * 2000 + [generate_text(n // 2, 20) for n in range(4000)]
    docs = documents(spark, make_document_rows(texts)).select("doc_id", "text")
    rows, repartitioned_rows = (
        records(assign_shards(df, 8)) for df in (docs, docs.repartition(5))
    )
    assert sorted(map(str, rows)) == sorted(map(str, repartitioned_rows))
    assert_contiguous_slots(rows)
    shard_sizes = Counter()
    shards_by_text = defaultdict(set)
    for row in rows:
        shard_sizes[row["shard"]] += len(row["text"]) + 1
        shards_by_text[row["text"]].add(row["shard"])
    assert [shard_sizes[n] for n in range(8)] == pytest.approx(
        [shard_sizes.total() / 8] * 8, rel=0.04
    )
    assert len(shards_by_text.pop(texts[0])) >= 3 and all(
        len(shards) == 1 for shards in shards_by_text.values()
    )


def test_edge_case_rows_round_trip_through_written_shards(spark, tmp_path):
    write_shards(
        assign_shards(documents(spark, make_edge_case_rows()), 3),
        str(tmp_path / "shards"),
    )
    rows = records(spark.read.parquet(str(tmp_path / "shards")))
    assert_contiguous_slots(rows)
    assert Counter(
        (r["doc_id"], r["text"], r["range"], r["c`d"]) for r in rows
    ) == Counter((r["doc_id"], r["text"], "own", "own") for r in make_edge_case_rows())


@pytest.mark.parametrize("copies", [0, 1, 40])
def test_slots_are_contiguous_for_empty_input_or_identical_rows(spark, copies):
    rows = records(
        assign_shards(documents(spark, make_document_rows(["only"]) * copies), 8)
    )
    assert sorted(row["slot"] for row in rows) == list(range(copies))
