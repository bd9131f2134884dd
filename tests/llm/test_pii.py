"""All addresses, numbers and credentials in this file are synthetic test data."""

import time
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from eventmart.llm import queries
from eventmart.llm.boosting import BoostedTrees, Calibration, threshold_for_precision
from eventmart.llm.pii import default_span_model, fit_span_model, redact_pii
from eventmart.llm.pii_examples import generate_example_lines
from eventmart.llm.pii_patterns import BASE_KINDS, find_validated_spans, span_order
from tests.compare import assert_same_rows
from tests.llm.brute_force import find_pii_spans
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, table

FRAGMENTS = [
    *"a@._-+ ()\né0",
    "a.b",
    "@c.d",
    "1.2",
    ".255",
    ".256",
    "+1 ",
    "4111",
    "1111",
    "0000",
]


def find_pii_matches(text: str) -> list[tuple[str, str]]:
    return [
        (span.kind, text[span.start : span.end])
        for span, _ in default_span_model().find(text)
    ]


@settings(deadline=None, database=None, max_examples=1500)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=4).map("".join))
def test_validated_spans_match_reference_patterns(text):
    assert sorted(find_validated_spans(text), key=span_order) == find_pii_spans(text)


def test_counts_and_digests_match_reference_patterns(spark, odd_dir, odd_rows):
    def build_expected_row(doc_id, text) -> tuple:
        spans = find_pii_spans(text)
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in BASE_KINDS)
        return doc_id, *counts, sha256(serialized.encode()).hexdigest()

    rows = queries.personal_data(spark, odd_dir).collect()
    assert_same_rows(
        [row[:6] for row in rows], [build_expected_row(*row) for row in odd_rows]
    )
    assert all(row.spans.count(":") >= 2 * sum(row[1:5]) for row in rows)


@pytest.mark.parametrize(
    "kind, before, value",
    [
        ("email", "Questions go to ", "jo.roe [at] example [dot] org"),
        ("phone", "The desk answers on ", "(202) 555-0143"),
        ("phone", "My mobile is ", "2025550143"),
        ("card", "The card reads ", "1234 5678 9012 3456"),
        ("card", "Seen at 10.0.0.17 ", "4111111111111111"),
        ("ip", "It came from ", "2001:db8::8a2e:73"),
        ("national_id", "Form lists ", "000-12-3456"),
        ("account", "Pay into ", "DE00 1234 5678 9012 3456 78"),
        ("birth_date", "Kim was born on ", "17.03.1984"),
        ("secret", "access token = ", "0f9e8d7c6b5a49382716f5e4d3c2b1a00f9e8d7c"),
    ],
)
def test_model_detects_pii_missed_by_patterns(kind, before, value):
    assert (kind, value) in find_pii_matches(f"{before}{value} as of today")


@pytest.mark.parametrize(
    "text",
    [
        "Your order 2025550143 has shipped",
        "A total of 1234567890123456 grains",
        "See commit 0f9e8d7c6b5a49382716f5e4d3c2b1a00f9e8d7c for details",
        "The meeting on 2024-03-17 starts at 10:30:00",
        "Look at this. It rose from 1914-1918 to 3.141592",
    ],
)
def test_ignores_non_pii_numbers(text):
    assert find_pii_matches(text) == []


def test_precision_and_recall_on_unseen_examples():
    examples = generate_example_lines(1500, seed=99)
    model = default_span_model()
    true_spans = {(line, *span[1:]) for line, spans in examples for span in spans}
    detected_spans = {
        (line, *span[1:]): is_validated
        for line, _ in examples
        for span, is_validated in model.find(line)
    }
    model_only_spans = {
        span for span, is_validated in detected_spans.items() if not is_validated
    }
    assert len(true_spans & detected_spans.keys()) > 0.93 * len(true_spans)
    assert len(true_spans & model_only_spans) > 0.95 * len(model_only_spans)


def test_boosted_trees_learn_feature_interaction_with_calibrated_scores():
    rng = np.random.default_rng(0)
    features = rng.random((9000, 3))
    probabilities = np.where((features[:, 0] > 0.3) ^ (features[:, 1] > 0.6), 0.9, 0.2)
    labels = rng.random(9000) < probabilities
    margins = BoostedTrees.fit(
        features[:6000], labels[:6000], trees=10, depth=3
    ).margins(features[6000:])
    calibrated = Calibration.fit(margins, labels[6000:])(margins)
    assert np.abs(calibrated - probabilities[6000:]).mean() < 0.05
    assert (
        threshold_for_precision(np.array([0.6, 0.7, 0.9]), np.array([0, 1, 1]), 0.9)
        == 0.7
    )


def test_fits_span_model_on_annotated_texts(spark):
    spans = [{"kind": "account", "start": 8, "end": 16}]
    annotated_rows = [(f"invoice {i:08d}", spans) for i in range(80)]
    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    model = fit_span_model(table(spark, schema, annotated_rows))
    assert model.find("invoice 00000456") == [(("account", 8, 16), False)]


def test_adversarial_inputs_take_linear_time():
    model = default_span_model()
    start_time = time.process_time()
    for fragment in ("a", "7", "a.", "a-", "a/", "@a", "+"):
        model.find(fragment * 100_000 + " @1")
    assert time.process_time() - start_time < 20


def test_redaction_replaces_only_detected_pii(spark):
    texts = [
        "é jo@example.org,\n+4111111111111111 or +1 (202) 555-0143.",
        *EDGE_CASE_TEXTS[:-1],
    ]
    rows = sorted(redact_pii(make_documents_df(spark, texts)).collect())
    assert [row.text for row in rows] == ["é [EMAIL],\n+[CARD] or [PHONE].", *texts[1:]]


def test_empty_corpus_returns_no_findings(spark, empty_dir):
    assert queries.personal_data(spark, empty_dir).collect() == []
