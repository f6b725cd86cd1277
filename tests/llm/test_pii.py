"""Every name, address and number in this file is made up for the tests."""

import hashlib
import math
import random
import re
from collections import Counter
from itertools import product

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
from tillhouse.llm.pii import find_pii, redact_pii
from tillhouse.llm.weak_supervision import Reliability, estimate_reliabilities


def extract_digits(value):
    return [int(char) for char in value if char.isdigit()]


def passes_luhn(value):
    weighted_digits = (
        digit * (1 + i % 2) for i, digit in enumerate(reversed(extract_digits(value)))
    )
    return sum(sum(divmod(weighted, 10)) for weighted in weighted_digits) % 10 == 0


REFERENCE_PII_KINDS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda v: 16 <= len(extract_digits(v)) <= 19 and passes_luhn(v),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}
FRAGMENTS = [
    "a@b.c",
    "_",
    "@",
    ".",
    "1.2",
    ".0255",
    ".256",
    "+4",
    "4111 1111",
    "-",
    " ",
    "(",
    "😀",
]


def reference_spans(text):
    return ",".join(
        f"{kind}:{match.start()}:{match.end()}"
        for kind, (pattern, is_valid) in REFERENCE_PII_KINDS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )


def plain_report(doc):
    spans = reference_spans(doc["text"])
    counts = (spans.count(f"{kind}:") for kind in REFERENCE_PII_KINDS)
    return doc["doc_id"], *counts, hashlib.sha256(spans.encode()).hexdigest()


def get_detected_values(spark, texts):
    rows = records(find_pii(documents(spark, make_document_rows(texts))).documents)
    return {
        (span["kind"], texts[row["doc_id"]][span["start"] : span["end"]])
        for row in rows
        for span in row["spans"]
    }


def test_base_spans_match_reference_and_are_all_retained(spark, tmp_path):
    fuzzed_texts = (
        "".join(random.Random(n).choices(FRAGMENTS, k=50)) for n in range(400)
    )
    texts = [
        *fuzzed_texts,
        "a@b.c_d@e.f",
        "order 4111-1111-1111-1111x, version 1.2.3.4.5 300.1.2.3.4",
    ]
    rows = make_edge_case_rows() + make_document_rows(texts, first=100)
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    result = queries.personal_data(spark, str(tmp_path)).collect()
    assert Counter(tuple(row)[:-1] for row in result) == Counter(
        map(plain_report, rows)
    )
    spans = {row.doc_id: {"", *row.spans.split(",")} for row in result}
    assert all(
        set(reference_spans(row["text"]).split(",")) <= spans[row["doc_id"]]
        for row in rows
    )


def test_no_false_positives_in_sample_documents(spark):
    result_df = queries.personal_data(spark, get_dataset_dir("sf0.01"))
    assert_no_python_udfs(result_df)
    expected = {
        doc["doc_id"]: reference_spans(doc["text"])
        for doc in read_sample_table("documents")
    }
    assert dict(result_df.select("doc_id", "spans").collect()) == expected


def test_labeler_votes_add_spans_and_reject_false_positives(spark):
    texts = [
        "a note from Maria Invented to Dr. Nobody, who lives at 12 Imaginary Street",
        "ssn 123-45-6789, call (212) 555-0100, iban GB82 WEST 1234 5698 7654 32",
        "the Quick Start guide, order 000-12-3456, serial 4111111111111112, sku 123-456-7890",
        "+1 (212) 555-0199",
    ]
    assert get_detected_values(spark, texts) == {
        ("name", "Maria Invented"),
        ("name", "Dr. Nobody"),
        ("address", "12 Imaginary Street"),
        ("national_id", "123-45-6789"),
        ("local_phone", "(212) 555-0100"),
        ("bank_account", "GB82 WEST 1234 5698 7654 32"),
        ("phone", "+1 (212) 555-0199"),
    }


def test_classifier_learns_context_features_not_used_by_labelers(spark):
    texts = [f"patient Maria X{generate_text(n, 1)} recovered" for n in range(200)]
    texts += [
        f"chapter Y{generate_text(n, 1)} X{generate_text(n, 1)} begins"
        for n in range(200)
    ]
    detected = get_detected_values(spark, [*texts, "patient Zuzu Unlisted recovered"])
    assert {value.split()[0] for _, value in detected} == {"Maria", "Zuzu"}


def test_expectation_maximisation_distinguishes_accurate_labelers_from_random():
    accuracies = (0.95, 0.85, 0.75, 0.5)

    def likelihood(votes, true_label):
        return math.prod(
            a if vote == true_label else 1 - a for a, vote in zip(accuracies, votes)
        )

    pattern_counts = {
        votes: round(1e6 * (0.3 * likelihood(votes, 2) + 0.7 * likelihood(votes, 0)))
        for votes in product((0, 2), repeat=4)
    }
    prior = Reliability(0.8, 0.8)
    model = estimate_reliabilities(pattern_counts, [prior] * 4)
    assert model.share == pytest.approx(0.3, abs=0.05)
    assert [labeler.sensitivity for labeler in model.labelers] == pytest.approx(
        accuracies, abs=0.08
    )
    assert [labeler.specificity for labeler in model.labelers] == pytest.approx(
        accuracies, abs=0.08
    )


def test_detects_pii_after_long_repetitive_prefixes(spark):
    prefixes = [
        "a" * 200_000,
        "7" * 200_000,
        "1 " * 100_000,
        "x@" + "y." * 50_000,
        "+1" + "." * 99_999,
    ]
    detected = get_detected_values(
        spark, [f"{prefix}; n{n}@example.com" for n, prefix in enumerate(prefixes)]
    )
    assert detected >= {("email", f"n{n}@example.com") for n in range(5)}


def test_model_trained_on_empty_input_still_redacts(spark):
    result_df, model = find_pii(documents(spark, []))
    assert result_df.count() == 0
    docs = documents(
        spark, make_document_rows([None, "plain", "é 10.0.0.1 and me@example.com."])
    )
    texts = [row["text"] for row in records(redact_pii(docs, model))]
    assert texts == [None, "plain", "é [PERSONAL] and [PERSONAL]."]
