"""Test the physical plan properties and session settings that queries rely on to scale."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    floor,
    grouping_id,
    lit,
    make_date,
    nullif,
    when,
)

from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    get_dataset_dir,
    collect_sorted_rows,
)
from tillhouse.operators.cleaning import clean_sales, filter_dated_sales
from tillhouse.operators.lookups import check_foreign_key
from tillhouse.operators.messages import parse_messages
from tillhouse.operators.summaries import CUBE_DIMENSIONS, sales_cube
from tillhouse.queries import log, trends
from tillhouse.queries.catalog import named_queries
from tillhouse.session import configure_session, new_work_path
from tillhouse.sources.inputs import Inputs
from tillhouse.sources.tables import Table

SINGLE_SCAN_QUERIES = [
    "approx_active_customers",
    "cohort_retention",
    "customer_sessions",
    "daily_trend_chart",
    "dedupe_resent_sales",
    "hourly_anomalies",
    "product_rank_movement",
    "purchase_bursts",
    "rejection_report",
    "schema_inference",
    "top_product_insights",
    "year_over_year_growth",
]


def executed_plan(df) -> str:
    """Run the query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@pytest.mark.parametrize("name", SINGLE_SCAN_QUERIES)
def test_plan_scans_and_parses_once_without_python_udfs_or_cross_joins(spark, name):
    plan = executed_plan(named_queries()[name](spark, get_dataset_dir("sf0.001")))
    assert plan.count("FileScan") == 1
    assert plan.count("from_json(") <= 1 and plan.count("RLIKE(timestamp") <= 1
    assert not re.search("Python|Pandas|Cartesian|NestedLoop", plan)


def test_filters_do_not_reparse_messages(spark):
    messages = Inputs(spark, get_dataset_dir("sf0.001")).log.read()
    plan = executed_plan(filter_dated_sales(clean_sales(parse_messages(messages))))
    # One JSON parse for all messages, plus a fallback parse for those with a field type mismatch.
    assert plan.count("from_json(") == 2 and plan.count("RLIKE(timestamp") == 1


def test_replay_pushes_down_offset_filters(spark):
    plan = executed_plan(log.offset_range_replay(spark, get_dataset_dir("sf0.001")))
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(offset", plan)


def test_cube_does_not_shuffle_by_level_and_customer(spark):
    plan = executed_plan(sales_cube(Inputs(spark, get_dataset_dir("sf0.001")).silver()))
    shuffles = re.findall(r"Exchange hashpartitioning\((.*)", plan)
    assert shuffles and not any(
        "level" in keys and "client_id" in keys for keys in shuffles
    )


def generate_sales(spark, num_rows: int):
    """Sales made up for the tests, with guests, one hot customer and null labels."""
    row_id = col("id")
    customer_id = when(row_id % 10 == 1, 0).when(row_id % 10 > 1, floor(row_id / 7))

    def make_dimension(cardinality: int):
        return nullif(row_id % cardinality, lit(0)).cast("string")

    return spark.range(num_rows).select(
        customer_id.alias("client_id"),
        make_dimension(3).alias("categorie"),
        make_dimension(5).alias("pays"),
        make_dimension(2).alias("segment"),
        lit(2025).alias("annee"),
        make_dimension(4).cast("int").alias("mois"),
        (row_id % 9 + 0.25).alias("montant"),
    )


@pytest.mark.parametrize("sales", [5_000_000, 50_000_000])
def test_cube_partition_count_scales_with_input_size(spark, sales):
    plan = (
        sales_cube(generate_sales(spark, sales))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    [(num_partitions, shuffle_origin)] = re.findall(
        r"hashpartitioning\(client_id#\w+, (\d+)\), (\w+)", plan
    )
    assert sales / int(num_partitions) <= 125_000
    # AQE would coalesce the partitions of any other kind of shuffle.
    assert shuffle_origin == "REPARTITION_BY_NUM"


def test_cube_counts_distinct_customers_across_partitions(spark):
    sales = generate_sales(spark, 1_000)
    sales_with_month = sales.withColumn("month", make_date("annee", "mois", lit(1)))
    expected = sales_with_month.cube(*CUBE_DIMENSIONS).agg(
        grouping_id().alias("level"),
        count("*").alias("nombre_ventes"),
        F.sum("montant").alias("chiffre_affaires"),
        count_distinct("client_id").alias("clients_uniques"),
    )
    cube = sales_cube(sales, rows_per_task=300)
    assert_rows_equal(
        collect_sorted_rows(cube), collect_sorted_rows(expected, *cube.columns)
    )


def test_uses_skew_join_when_lookup_is_too_large_to_broadcast(spark):
    session = configure_session(spark.newSession())
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    customer_id = when(col("id") % 3 == 0, 1).otherwise(col("id"))
    sales = session.range(0, 90_000, numPartitions=8).withColumn(
        "client_id", customer_id
    )
    checked_df = check_foreign_key(sales, session.range(50_000), "client_id")
    assert "skew=true" in executed_plan(
        checked_df.groupBy("client_id", "status").agg(F.sum("id"))
    )


def test_skewed_date_partition_is_written_by_multiple_tasks(spark, tmp_path):
    session = configure_session(spark.newSession())
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k")
    day = when(col("id") % 3 == 0, 0).otherwise(col("id") % 10)
    table = Table(session, str(tmp_path), partition_by="day")
    table.overwrite(
        table.clustered(session.range(0, 300_000, 1, 8).withColumn("day", day))
    )
    assert len(list(tmp_path.glob("day=0/part-*"))) >= 4


def test_results_are_independent_of_initial_session_time_zone(spark, odd_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    assert_matches_sql(
        trends.daily_trend(session, odd_dir), trends.DAILY_TREND_SQL, odd_dir
    )


def test_cluster_requires_shared_checkpoint_dir():
    def make_stub_session(settings):
        context = SimpleNamespace(
            master="yarn",
            getCheckpointDir=lambda: None,
            setCheckpointDir=lambda path: None,
        )
        return SimpleNamespace(conf=settings, sparkContext=context)

    configured_session = make_stub_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert new_work_path(configured_session, "step").startswith(
        "hdfs:///shared/tillhouse/step-"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_work_path(make_stub_session({}), "step")
