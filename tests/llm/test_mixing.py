import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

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
from tillhouse.llm import queries, splitting_tree
from tillhouse.llm.mixing import mix_sources
from tillhouse.llm.splitting_tree import sample_hypergeometric, split_quotas


def count_words(text):
    return len((text or "").encode().split())


def reference_targets(sizes, weights, budget, max_epochs):
    """Compute source targets by repeatedly applying caps and redistributing the leftover budget."""
    capped = {}
    while True:
        uncapped = [source for source in sizes if source not in capped]
        scale = (budget * sum(sizes.values()) - sum(capped.values())) / sum(
            weights[s] for s in uncapped
        )
        caps = {source: max_epochs * sizes[source] for source in uncapped}
        newly_capped = {
            source: cap for source, cap in caps.items() if weights[source] * scale > cap
        }
        if not newly_capped:
            return capped | {source: weights[source] * scale for source in uncapped}
        capped |= newly_capped


def create_weights_df(spark, weights):
    return spark.createDataFrame(list(weights.items()), "source string, weight double")


def test_hypergeometric_samples_match_expected_distribution(spark):
    params = [lit(n).cast("long") for n in (20, 7, 12)]
    counts_df = (
        spark.range(20_000).groupBy(sample_hypergeometric(*params, col("id"))).count()
    )
    observed_counts = dict(counts_df.collect())
    for k in range(8):
        probability = math.comb(7, k) * math.comb(13, 12 - k) / math.comb(20, 12)
        assert observed_counts.pop(k, 0) / 20_000 == pytest.approx(
            probability, abs=0.01
        )
    assert not observed_counts


@pytest.mark.parametrize("group_sources", [128, 2])
def test_split_quotas_is_exact_with_balanced_shards_and_disjoint_ranges(
    spark, monkeypatch, group_sources
):
    monkeypatch.setattr(splitting_tree, "GROUP_SOURCES", group_sources)
    quotas = [6000, 0, 1, 2500, 503]
    quotas_df = spark.createDataFrame(
        list(enumerate(quotas)), "source_number int, quota long"
    )
    ranks, shard_sizes = defaultdict(list), Counter()
    for leaf in records(split_quotas(quotas_df, shards=11)):
        ranks[leaf["source_number"]] += range(
            leaf["first"], leaf["first"] + leaf["blocks"]
        )
        shard_sizes[leaf["shard"]] += leaf["blocks"]
        assert leaf["blocks"] == pytest.approx(
            quotas[leaf["source_number"]] / 11, abs=60
        )
    assert [sorted(ranks[n]) for n in range(5)] == [
        list(range(quota)) for quota in quotas
    ]
    assert sorted(shard_sizes) == list(range(11)) and set(shard_sizes.values()) == {
        818,
        819,
    }


def test_sample_mix_meets_source_targets(spark):
    docs = {doc["doc_id"]: doc for doc in read_sample_table("documents")}
    sizes = Counter()
    max_doc_sizes = Counter()
    sampled_sizes = Counter()
    for doc in docs.values():
        sizes[doc["source"]] += count_words(doc["text"])
        max_doc_sizes[doc["source"]] = max(
            max_doc_sizes[doc["source"]], count_words(doc["text"])
        )
    weights = {source: (3, 1, 2)[n % 3] for n, source in enumerate(sorted(sizes))}
    targets = reference_targets(sizes, weights, 1.5, 2)

    result_df = queries.source_mix(spark, get_dataset_dir("sf0.01"))
    assert_no_python_udfs(result_df)
    for row in records(result_df):
        doc = docs.pop(row["doc_id"])
        assert (row["size"], row["source_size"]) == (
            count_words(doc["text"]),
            sizes[doc["source"]],
        )
        assert row["target"] == pytest.approx(targets[doc["source"]], rel=1e-12)
        assert row["taken"] in (0, row["size"], 2 * row["size"])
        sampled_sizes[doc["source"]] += row["taken"]
    assert not docs
    assert all(
        abs(sampled_sizes[s] - targets[s]) <= max_doc_sizes[s] / 2 + 1 for s in sizes
    )


def test_mix_is_independent_of_partitioning_and_spreads_sources_across_shards(spark):
    rows = make_document_rows(
        (generate_text(n, 10) for n in range(900)), source="large"
    )
    rows += make_document_rows(
        (generate_text(n, 10) for n in range(100)), first=900, source="small"
    )
    docs = documents(spark, rows)
    weights_df = create_weights_df(spark, {"large": 1.0, "small": 1.0})
    baseline, repartitioned = (
        records(
            mix_sources(df, weights_df, budget=0.5, max_epochs=3, shards=4).documents
        )
        for df in (docs, docs.repartition(3))
    )
    assert sorted(baseline, key=lambda r: r["shard"]) == sorted(
        repartitioned, key=lambda r: r["shard"]
    )
    epoch_counts = Counter((row["source"], row["epoch"]) for row in baseline)
    assert epoch_counts == {
        ("large", 0): 250,
        ("small", 0): 100,
        ("small", 1): 100,
        ("small", 2): 50,
    }
    assert len({(row["doc_id"], row["epoch"]) for row in baseline}) == 500
    assert all(
        35 < n < 90
        for n in Counter((r["shard"], r["source"]) for r in baseline).values()
    )


def test_mix_includes_thousands_of_small_sources_despite_skew(spark):
    rows = [
        {"doc_id": n, "text": "a b", "source": f"site {min(n, 2000)}"}
        for n in range(3000)
    ]
    weights_df = create_weights_df(spark, {f"site {n}": 1.0 for n in range(2001)})
    sampled_rows = records(
        mix_sources(documents(spark, rows), weights_df, 2, 2, shards=6).documents
    )
    assert Counter(row["doc_id"] for row in sampled_rows) == dict.fromkeys(
        range(3000), 2
    )
    hot_source_counts = Counter(
        row["shard"] for row in sampled_rows if row["source"] == "site 2000"
    )
    assert len(hot_source_counts) == 6 and all(
        200 < n < 470 for n in hot_source_counts.values()
    )


def test_mix_handles_edge_case_rows_and_sources(spark):
    rows = (
        make_edge_case_rows()
        + make_document_rows(["", None], 50, source="blank")
        + make_document_rows(["a"], 60, source="")
    )
    weights_df = create_weights_df(
        spark, {None: 1.0, "blank": 1.0, "": math.nan, "absent": 9.0}
    )
    mix = mix_sources(
        documents(spark, rows), weights_df, budget=5, max_epochs=2, shards=1
    )
    total_words = sum(count_words(row["text"]) for row in make_edge_case_rows())
    targets = {row["source"]: row["target"] for row in records(mix.targets)}
    assert targets == {None: 2 * total_words, "blank": 0, "": 0}
    sampled_rows = records(mix.documents)
    assert Counter((r["doc_id"], r["text"]) for r in sampled_rows) == Counter(
        (r["doc_id"], r["text"]) for r in make_edge_case_rows() * 2
    )
    assert {(row["shard"], row["rank"], row["a.b"]) for row in sampled_rows} == {
        (0, "own", "own")
    }


def test_empty_input_returns_empty_mix(spark):
    assert queries.build_training_mix(documents(spark, [])).documents.count() == 0
