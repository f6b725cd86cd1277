"""Named queries that each apply one operator to a full table and report the results.

The data directory contains `documents`, `labels` and `embeddings`, each as `<name>.parquet`.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
)

from tillhouse.llm import (
    embedding_dedup,
    language,
    mixing,
    nearest,
    packing,
    pii,
    secret_scan,
    sharding,
    simhash,
    toxicity,
)
from tillhouse.llm.neighbour_descent import Descent
from tillhouse.llm.spans import format_spans
from tillhouse.session import materialize, configure_session


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return configure_session(spark).read.parquet(
        f"{str(data_dir).rstrip('/')}/{name}.parquet"
    )


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a document is in `fold`, based on the CRC-32 of its id as a string."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def train_language_model(docs: DataFrame) -> language.LanguageModel:
    """Train a language identification model on the documents, holding out fold 2 of 4."""
    return language.fit_language_model(docs.filter(~in_fold(2, 4)))


def build_training_mix(docs: DataFrame) -> mixing.Mixture:
    """Build a mix of 150% of the corpus, with cyclic source weights 3, 1, 2 and up to 2 epochs."""
    weights = mixing.assign_cyclic_weights(docs, (3, 1, 2))
    return mixing.mix_sources(docs, weights, budget=1.5, max_epochs=2)


def build_training_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences; return each piece's position, checksum and ids."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )
    pieces = packing.unpack_pieces(
        packing.pack_documents(docs, tokenizer_file, end_id=1)
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def _build_span_report(
    findings: DataFrame, base_spans: Column, kinds: list[str]
) -> DataFrame:
    """Report each document's `base_spans` counts and hash, along with all its formatted spans."""

    def count_spans(kind: str) -> Column:
        return size(F.filter("base", lambda span: span["kind"] == kind)).cast("long")

    return findings.withColumn("base", base_spans).select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(col("base")), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words the training mix takes from each document, and its source's target."""
    mix = build_training_mix(read_table(spark, data_dir, "documents"))
    epoch_counts = mix.documents.groupBy("doc_id").agg(
        count_distinct("epoch").alias("times")
    )
    words_taken = (col("size") * coalesce("times", lit(0))).alias("taken")
    sizes = mixing.join_by_source(mix.sizes, mix.targets).join(
        epoch_counts, "doc_id", "left"
    )
    return sizes.select(
        "doc_id", "size", "source_size", "target", words_taken, "source"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII detected in each document."""
    findings, model = pii.find_pii(read_table(spark, data_dir, "documents"))
    kinds = [kind.name for kind in model.kinds if kind.certain]
    return _build_span_report(
        findings, F.filter("spans", lambda span: span["certain"]), kinds
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a fifth of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(0, 5)
    model = toxicity.fit_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = toxicity.score_toxicity(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    predictions = language.identify_languages(
        docs.select("doc_id", "text"), train_language_model(docs)
    )
    return predictions.select(
        "doc_id", in_fold(2, 4).alias("held_out"), "lang_pred", "score"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences and return one row per piece."""
    return build_training_pieces(read_table(spark, data_dir, "documents")).drop("ids")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links and group at cosine similarity 0.98, with any audited recall."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors, recall = embedding_dedup.embedding_groups(
        embeddings, Descent(threshold=0.98)
    )
    return vectors.withColumn("audited_recall", lit(recall).cast("double"))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours of every twentieth vector, with the audited recall."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(col("vec_id") % 20 == 0)
    neighbours = materialize(
        nearest.search(nearest.build_index(embeddings), queries, k=20), "nearest"
    )
    recall = nearest.measure_recall(neighbours, embeddings, queries, k=20)
    return neighbours.withColumn("audited_recall", lit(recall))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot across eight shards of nearly equal byte size."""
    sharded = sharding.assign_shards(read_table(spark, data_dir, "documents"), shards=8)
    return sharded.select(
        "doc_id",
        sharding.record_size().alias("size"),
        crc32(coalesce("text", lit("")).cast("binary")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash (three-word shingles) and group (Hamming distance <= 2)."""
    docs = read_table(spark, data_dir, "documents")
    groups = simhash.find_simhash_groups(docs, shingle_words=3, max_distance=2)
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the secrets detected in each document."""
    findings = secret_scan.find_secrets(read_table(spark, data_dir, "documents"))
    kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    return _build_span_report(
        findings, F.filter("spans", lambda span: span["kind"].isin(kinds)), kinds
    )
