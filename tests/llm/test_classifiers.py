"""The toxicity and language classifiers. The insults and languages are made up for the tests."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tests.llm.corpus import (
    documents,
    make_document_rows,
    make_edge_case_rows,
    get_physical_plan,
    generate_text,
    records,
    read_sample_table,
)
from tests.support import get_dataset_dir
from tillhouse.llm import language, queries, toxicity
from tillhouse.llm.samples import sample_texts, text_key

SYLLABLES = {
    "aa": ("ba", "ko", "mi", "tu", "ren"),
    "bb": ("sch", "ö", "pf", "ein"),
    "cc": "дома",
}


def create_labels_df(spark, pairs):
    return spark.createDataFrame(pairs, "doc_id long, toxic int")


def test_sampling_respects_limits_and_favours_rare_label(spark):
    rows = make_document_rows((generate_text(n, 20) for n in range(500)), lang="common")
    rows += make_document_rows(
        (generate_text(n, 21) for n in [*range(10)] * 5), first=500, lang="rare"
    )
    docs = documents(spark, rows + make_document_rows(["unlabelled"], first=900))
    labels_df = docs.select(text_key(), col("lang").alias("label"))
    row_limited = records(sample_texts(docs, labels_df, max_rows=50, max_bytes=10**6))
    assert Counter(row["label"] for row in row_limited) == {"common": 40, "rare": 10}
    byte_limited = records(sample_texts(docs, labels_df, max_rows=50, max_bytes=1000))
    assert 800 < sum(len(row["text"]) for row in byte_limited) <= 1000


def test_detects_held_out_toxicity_without_label_leakage(spark, tmp_path):
    true_labels = {row["doc_id"]: row["toxic"] for row in read_sample_table("labels")}
    rows = records(queries.toxicity_scores(spark, get_dataset_dir("sf0.01")))
    assert all(
        0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5) for r in rows
    )
    confusion = Counter(
        (true_labels.get(r["doc_id"]), r["predicted"]) for r in rows if r["held_out"]
    )
    assert (
        confusion[1, 1] >= 2 * confusion[1, 0]
        and confusion[0, 1] <= 0.03 * confusion[0, 0]
    )

    labels_df = queries.read_table(spark, get_dataset_dir("sf0.01"), "labels")
    flipped_label = when(queries.in_fold(0, 5), 1 - col("toxic")).otherwise(
        col("toxic")
    )
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    docs = queries.read_table(spark, get_dataset_dir("sf0.01"), "documents")
    docs.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    rerun_rows = records(queries.toxicity_scores(spark, str(tmp_path)))
    assert sorted(map(str, rerun_rows)) == sorted(map(str, rows))


def test_sparse_model_learns_skip_gram_and_detects_it_at_end_of_long_text(spark):
    def make_text(n):
        phrase = f"you w{n} zork" if n % 2 else f"zork w{n} you"
        return f"{generate_text(n, 15)} {phrase} {generate_text(-n, 15)}"

    docs = documents(spark, make_document_rows(map(make_text, range(600))))
    model = toxicity.fit_toxicity(
        docs, create_labels_df(spark, [(n, n % 2) for n in range(400)])
    )
    assert len(model.buckets) < 100
    scored_df = toxicity.score_toxicity(docs, model)
    assert "Exchange" not in get_physical_plan(scored_df)
    assert all(row["predicted"] == row["doc_id"] % 2 for row in records(scored_df))

    long_text = generate_text(0, 80_000)
    long_docs = documents(
        spark,
        make_document_rows([f"{long_text} zork é you", f"{long_text} YOU é ZORK"]),
    )
    clean_score, toxic_score = (
        row["score"] for row in records(toxicity.score_toxicity(long_docs, model))
    )
    assert toxic_score > clean_score


def test_toxicity_scoring_handles_edge_case_rows_and_labels(spark):
    docs = documents(spark, make_edge_case_rows())
    labels_df = create_labels_df(
        spark, [(-3, 0), (-2, None), (None, 1), (1, 1), (1, 1), (8, 0), (77, 1)]
    )
    rows = records(
        toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels_df))
    )
    assert [row["text"] for row in rows] == [
        row["text"] for row in make_edge_case_rows()
    ]
    assert all(0 <= row["score"] <= 1 and row["a.b"] == "own" for row in rows)
    assert len({row["score"] for row in rows if not row["text"]}) == 1


def test_toxicity_score_defaults_to_half_without_labels(spark):
    model = toxicity.fit_toxicity(documents(spark, []), create_labels_df(spark, []))
    assert records(toxicity.score_toxicity(documents(spark, []), model)) == []
    scored_df = toxicity.score_toxicity(documents(spark, make_edge_case_rows()), model)
    assert {row["score"] for row in records(scored_df)} == {0.5}


def test_presence_vectors_reproduce_blended_spectrum_kernel():
    def extract_ngrams(text):
        padded = f"   {text.lower()}   "
        return {padded[i : i + n] for i in range(len(text) + 3) for n in range(1, 5)}

    texts = ["Banana bread", "bandana", "дома"]
    vectors, letter_counts = language.build_presence_vectors(texts)
    ngram_sets = list(map(extract_ngrams, texts))
    expected = [
        [len(a & b) / (len(a) * len(b)) ** 0.5 for b in ngram_sets] for a in ngram_sets
    ]
    assert vectors @ vectors.T == pytest.approx(np.array(expected), abs=1e-6)
    assert letter_counts.tolist() == [11, 7, 4]


def test_held_out_language_predictions_are_accurate(spark):
    true_langs = {doc["doc_id"]: doc["lang"] for doc in read_sample_table("documents")}
    rows = records(queries.language_predictions(spark, get_dataset_dir("sf0.01")))
    assert len(rows) == len(true_langs) and all(0 <= row["score"] <= 1 for row in rows)
    assert (
        np.mean(
            [r["lang_pred"] == true_langs[r["doc_id"]] for r in rows if r["held_out"]]
        )
        > 0.98
    )


def test_language_id_handles_edge_cases_and_uses_full_text(spark):
    rows = [
        row
        for lang, syllables in SYLLABLES.items()
        for row in make_document_rows(
            (generate_text(n, 30, syllables) for n in range(20)), lang=lang
        )
    ]
    model = language.fit_language_model(
        documents(
            spark, rows + make_edge_case_rows() + make_document_rows(["1"], lang="x")
        )
    )
    assert model.languages == ["aa", "bb", "cc"]

    bilingual_text = (
        f"{generate_text(1, 2000)} {generate_text(1, 9000, SYLLABLES['bb'])}"
    )
    docs = documents(
        spark,
        make_edge_case_rows() + make_document_rows([bilingual_text, "МАДО"], first=100),
    )
    predictions = {
        row["text"]: row for row in records(language.identify_languages(docs, model))
    }
    assert (
        predictions[bilingual_text]["lang_pred"],
        predictions["МАДО"]["lang_pred"],
    ) == ("bb", "cc")
    for text, row in predictions.items():
        assert (row["lang_pred"] == "und") == (not any(map(str.isalpha, text or "")))
        assert 0 <= row["score"] <= (row["lang_pred"] != "und")

    filtered_df = language.filter_by_language_score(docs, model)
    assert (
        filtered_df.dtypes == docs.dtypes
        and get_physical_plan(filtered_df).count("ArrowEvalPython") == 1
    )
    assert records(filtered_df) == [
        row for row in records(docs) if predictions[row["text"]]["score"] >= 0.5
    ]


def test_language_is_undetermined_without_training_data(spark):
    model = language.fit_language_model(documents(spark, []))
    assert records(language.identify_languages(documents(spark, []), model)) == []
    predictions = records(
        language.identify_languages(documents(spark, make_edge_case_rows()), model)
    )
    assert {(row["lang_pred"], row["score"]) for row in predictions} == {("und", 0.0)}
