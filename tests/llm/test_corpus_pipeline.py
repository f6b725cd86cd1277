from collections import Counter

import corpus_pipeline
from tests.llm.corpus import (
    documents,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    records,
)
from tillhouse.llm import toxicity
from tillhouse.session import materialize


def test_each_stage_processes_previous_stage_output(spark):
    clean_rows = make_document_rows(
        (generate_text(n, 40) for n in range(60)), 100, lang="aa", source="large"
    )
    clean_rows += make_document_rows(
        (generate_text(n, 40, "дома") for n in range(20)),
        200,
        lang="cc",
        source="small",
    )
    # The token is a fake test credential.
    dirty_texts = [
        clean_rows[0]["text"].upper(),
        "123 456",
        f"{generate_text(99, 40)} token=madeupmadeup1",
    ]
    docs = documents(
        spark,
        clean_rows
        + make_document_rows(dirty_texts, 300, source="large")
        + make_edge_case_rows(),
    )

    stage_outputs, expected_dtypes = {}, docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == expected_dtypes
        docs = materialize(stage(spark, docs, "unused"), name)
        stage_outputs[name] = records(docs)

    def count_doc_ids(name):
        return Counter(row["doc_id"] for row in stage_outputs[name])

    assert (
        count_doc_ids("language_id")[300] == 1
        and count_doc_ids("language_id")[301] == 0
    )
    assert count_doc_ids("simhash_near_dedup")[300] == 0
    assert count_doc_ids("secret_scan") == count_doc_ids("simhash_near_dedup")
    texts = {row["doc_id"]: row["text"] for row in stage_outputs["secret_scan"]}
    assert texts[302] == f"{generate_text(99, 40)} [REDACTED]"
    assert all(texts[row["doc_id"]] == row["text"] for row in clean_rows)
    assert all(
        row in stage_outputs["secret_scan"] for row in stage_outputs["source_mixing"]
    )
    assert {count_doc_ids("source_mixing")[row["doc_id"]] for row in clean_rows} == {2}
    first_piece_counts = Counter(
        piece["doc_id"] for piece in stage_outputs["packing"] if piece["start"] == 0
    )
    assert first_piece_counts == count_doc_ids("source_mixing")


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_handles_invalid_utf8(spark, tmp_path):
    # The corrupted text and its token are synthetic test data.
    text_expr = "concat('caf', string(X'E9'), ' token=madeupmadeup1 tail')"
    docs = spark.range(1).selectExpr(
        "id doc_id", f"{text_expr} text", "'fr' lang", "'web' source"
    )
    model = toxicity.fit_toxicity(docs, docs.selectExpr("doc_id", "0 AS toxic"))
    assert toxicity.score_toxicity(docs, model).select("predicted").collect() == [(0,)]

    docs.write.parquet(str(tmp_path / "documents.parquet"))
    sanitized_docs = documents(spark, make_document_rows(["caf\ufffd [REDACTED] tail"]))
    expected = (
        corpus_pipeline.pack_sequences(spark, sanitized_docs, "unused")
        .select("ids")
        .collect()
    )
    # A 1.5x mixing budget on a single document rounds to two copies.
    assert (
        corpus_pipeline.run(spark, str(tmp_path)).select("ids").collect()
        == expected * 2
    )
