"""Every query with reference SQL matches its result on sample, edge-case and empty inputs."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_matches_sql, get_dataset_dir
from tillhouse.queries.catalog import named_queries, sql_of

QUERIES = {name: query for name, query in named_queries().items() if sql_of(query)}

RUN_TIMESTAMP_COLUMNS = {
    "bronze_ingest_job": "date_ingestion",
    "stream_bronze_ingest": "date_ingestion",
    "silver_build_job": "processed_at",
    "stream_silver_clean": "processed_at",
    "monthly_summary_table": "processed_at",
}


@pytest.fixture(scope="module")
def comparisons(request, spark, odd_dir, empty_dir):
    """Run the selected comparisons concurrently, since small queries are mostly latency-bound."""
    dataset_dirs = {
        "sample": get_dataset_dir("sf0.01"),
        "odd": odd_dir,
        "empty": empty_dir,
    }

    def compare(name, inputs):
        query = QUERIES[name]
        dataset_dir = dataset_dirs[inputs]
        assert_matches_sql(
            query(spark, dataset_dir),
            sql_of(query),
            dataset_dir,
            RUN_TIMESTAMP_COLUMNS.get(name),
        )

    pool = ThreadPoolExecutor(max_workers=6)
    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [item.callspec.params for item in selected_tests]
    yield {
        (case["name"], case["inputs"]): pool.submit(compare, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("inputs", ["sample", "odd", "empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(comparisons, name, inputs):
    comparisons[name, inputs].result()
