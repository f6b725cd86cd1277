"""Small documents and embeddings, all made up for the tests."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import get_dataset_dir

DOCUMENT = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Column names the operators use internally, plus two that require quoting.
CONFLICTING_COLUMNS = (
    "row key size range shard slot epoch rank first blocks target weight identity blob path due "
    "spans version clean candidates score predicted lang_pred guess original label turn partition "
    "ids offset fingerprint component_id count node block copies dimension a.b c`d"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "x",
    "Two Words",
    "12345 !!! 678",
    "\ufeffÉCOLE İstanbul ǅ 漢字\u3000かな 😀😀\u00a0no\u2003break \x00 \x1f é",
    "it's  they'LL\n\n  <|endoftext|> tail  ",
    "same text in three rows",
    "same text in three rows",
    "same text in three rows",
]


def generate_text(
    seed: int,
    num_words: int,
    syllables: Sequence[str] = ("ba", "ko", "mi", "tu", "ren"),
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_document_rows(
    texts: Iterable[str | None], first: int = 0, **fields
) -> list[dict]:
    return [
        {"doc_id": doc_id, "text": text} | fields
        for doc_id, text in enumerate(texts, first)
    ]


def make_edge_case_rows() -> list[dict]:
    """Return rows for edge-case texts, a very long text, a duplicate, a null ID and all nulls."""
    rows = make_document_rows([*EDGE_CASE_TEXTS, generate_text(1, 70_000)], first=-3)
    return [
        *rows,
        rows[4],
        *({"doc_id": None, "text": text} for text in ("without an id", None)),
    ]


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = [
        lit("own").alias(name) for name in CONFLICTING_COLUMNS if name not in df.columns
    ]
    return df.select("*", *extra_columns)


def documents(spark: SparkSession, rows: Sequence[dict]) -> DataFrame:
    """Create a documents DataFrame with all the conflicting columns added."""
    return add_conflicting_columns(
        spark.createDataFrame(pa.Table.from_pylist(list(rows), DOCUMENT))
    )


def create_embeddings_df(
    spark: SparkSession, rows: Sequence[tuple], element_type=pa.float32()
) -> DataFrame:
    """Create a DataFrame from (id, vector, label) rows with all the conflicting columns added."""
    schema = pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(element_type), "label": pa.int32()}
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return add_conflicting_columns(spark.createDataFrame(table))


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def read_sample_table(name: str, scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(f"{get_dataset_dir(scale)}/{name}.parquet").to_pylist()


def reference_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_no_python_udfs(df: DataFrame) -> None:
    assert not any(
        keyword in get_physical_plan(df) for keyword in ("Python", "Pandas", "Arrow")
    )
