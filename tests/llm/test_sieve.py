from collections import Counter

import pytest
from pyspark.sql.functions import col

from tillhouse.llm.sieve import split_by_bloom_filter


@pytest.mark.parametrize(("word_bits", "most_strays"), [(20, 2), (6, 400), (1, 9_500)])
def test_bloom_filter_has_no_false_negatives_at_any_saturation(
    spark, word_bits, most_strays
):
    df = spark.range(10_000)
    splits = split_by_bloom_filter(df, df.filter(col("id") % 20 == 0), "id", word_bits)
    candidate_ids, unmatched_ids = (
        [row.id for row in split_df.collect()] for split_df in splits
    )
    assert sorted(candidate_ids + unmatched_ids) == list(range(10_000))
    assert set(range(0, 10_000, 20)) <= set(candidate_ids)
    assert len(candidate_ids) <= 500 + most_strays


def test_handles_null_keys_duplicate_rows_and_conflicting_column_names(spark):
    rows = [
        (None, "a", 1, 2, 3),
        (7, "b", None, 2, 3),
        (7, "b", None, 2, 3),
        (8, "c", 1, 2, 3),
    ]
    df = spark.createDataFrame(
        rows, "word long, row string, mask int, bits int, `a.b` int"
    )
    candidates_df, unmatched_df = split_by_bloom_filter(
        df, df.filter("word IS DISTINCT FROM 8"), "word"
    )
    assert candidates_df.dtypes == unmatched_df.dtypes == df.dtypes
    assert Counter(map(tuple, candidates_df.collect())) == Counter(rows[:3])
    assert list(map(tuple, unmatched_df.collect())) == rows[3:]


def test_empty_bloom_filter_returns_no_candidates(spark):
    candidates_df, unmatched_df = split_by_bloom_filter(
        spark.range(5), spark.range(0), "id"
    )
    assert (candidates_df.count(), unmatched_df.count()) == (0, 5)
