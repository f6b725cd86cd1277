"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's full output and is materialized before the next starts.
Run it with `spark-submit corpus_pipeline.py DATA OUTPUT`, where DATA contains `documents.parquet`
and OUTPUT is a new directory. Set `TOKENIZER_DIR` to the directory containing the tokenizer file.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm import language, queries, secret_scan, simhash
from tillhouse.llm.columns import row_to_struct
from tillhouse.session import build_session, materialize, configure_session


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no letters or no dominant language according to the trained model."""
    configure_session(spark)
    return language.filter_by_language_score(docs, queries.train_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the lowest ID per cluster linked by Hamming distance <= 2."""
    configure_session(spark)
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update `n_chars` to match the new text. No documents are dropped."""
    configure_session(spark)
    return secret_scan.redact_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight, then shuffle the documents."""
    configure_session(spark)
    nested_df = docs.select(
        "doc_id", "source", "text", row_to_struct(docs, "text").alias("rest")
    )
    mixed_df = queries.build_training_mix(nested_df).documents.select("rest.*", "text")
    return mixed_df.select(row_to_struct(docs).alias("row")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2,048-token sequences and return each piece with its position and IDs."""
    configure_session(spark)
    return queries.build_training_pieces(docs)


STAGES = [
    ("language_id", identify_language),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `sf_dir`, materializing each as Parquet in the shared work directory."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data")
    parser.add_argument("output")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.data).write.parquet(
        arguments.output
    )
