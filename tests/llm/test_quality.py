import zlib
from itertools import combinations, pairwise, product

import numpy as np
import pytest

from eventmart.llm import queries
from eventmart.llm.arrays import lengths_to_offsets
from eventmart.llm.crf import ChainCrf
from eventmart.llm.factorisation import FactorisationMachine, SparseRows
from eventmart.llm.quality_rules import fit_line_model, apply_quality_rules
from tests.brute_force import area_under_roc
from tests.compare import assert_same_rows
from tests.llm.brute_force import compute_text_metrics
from tests.llm.corpus import make_documents_df, generate_text, read_dataset_rows, table

MENU = "Home | Shop | About | Contact"


def test_text_metrics_match_brute_force(spark, odd_dir, odd_rows):
    rows = queries.quality_verdicts(spark, odd_dir).collect()
    expected = [(doc_id, *compute_text_metrics(text)) for doc_id, text in odd_rows]
    assert_same_rows([row[:7] for row in rows], expected)
    assert not any(row.kept for row in rows if row.base_failed)


def test_viterbi_finds_highest_scoring_label_sequence():
    rng = np.random.default_rng(1)
    offsets = lengths_to_offsets(np.array([4, 0, 1, 6, 2]))
    features = rng.normal(size=(offsets[-1], 2))
    model = ChainCrf(rng.normal(size=(2, 3)), rng.normal(size=(3, 3)))

    def find_best_labels(scores: np.ndarray) -> tuple:
        def score_labels(labels: tuple) -> float:
            transition_score = sum(model.transition[pair] for pair in pairwise(labels))
            return transition_score + sum(scores[index] for index in enumerate(labels))

        return max(product(range(3), repeat=len(scores)), key=score_labels)

    sequence_scores = np.split(model.scores(features), offsets[1:-1])
    assert model.decode(features, offsets).tolist() == [
        label for scores in sequence_scores for label in find_best_labels(scores)
    ]


def test_crf_infers_label_from_neighbours_when_features_are_zero():
    labels = np.repeat(np.arange(40) % 2, 3)
    features = ((2.0 * labels - 1) * np.tile([1, 0, 1], 40))[:, None]
    offsets = np.arange(0, 121, 3)
    assert np.array_equal(
        ChainCrf.fit(features, offsets, labels).decode(features, offsets), labels
    )


def test_content_ratio_determines_whether_document_is_kept(spark):
    article = "The river rose by 2 metres in May, and the council closed the old bridge for a week."
    boilerplate = [
        MENU,
        "BUY NOW!!! BEST DEALS!!!",
        '<a href="/x">more</a>',
        "News > World > Europe",
    ]
    texts = [f"{MENU}\n\n{article}\nIt is open again."]
    texts.append("\n".join([*boilerplate, "It is open again today."]))
    article_row, boilerplate_row = sorted(
        apply_quality_rules(make_documents_df(spark, texts)).collect()
    )
    assert (article_row.boilerplate_lines, article_row.kept) == ([0], True)
    assert boilerplate_row.boilerplate_lines[:4] == [0, 1, 2, 3]
    assert not boilerplate_row.kept and not boilerplate_row.base_failed


def test_fits_line_model_on_custom_labels(spark):
    pages = [
        (f"{MENU}\n{' '.join(generate_text(12, seed).split())}", [True, False])
        for seed in range(30)
    ]
    model = fit_line_model(
        table(spark, "text string, is_content array<boolean>", pages)
    )
    assert apply_quality_rules(
        make_documents_df(spark, [pages[0][0]]), model
    ).first().boilerplate_lines == [1]


def test_verdicts_agree_with_unseen_labels(spark, corpus_dir):
    quality_by_id = dict(read_dataset_rows(corpus_dir, "labels", "doc_id", "quality"))
    rows = (
        queries.quality_verdicts(spark, corpus_dir).filter("NOT base_failed").collect()
    )
    assert all(row.kept for row in rows if quality_by_id.get(row.doc_id) == 1)
    assert (
        np.mean([row.kept for row in rows if quality_by_id.get(row.doc_id) == 0]) < 0.1
    )


def test_linear_time_score_matches_pairwise_sum():
    rng = np.random.default_rng(2)
    model = FactorisationMachine(rng.normal(size=9), rng.normal(size=(3, 9)))
    row = {1: 0.5, 4: -2.0, 5: 1.0, 8: 3.0}
    v = model.factors.T
    expected = sum(model.weights[i] * x for i, x in row.items())
    expected += sum(
        np.sum(v[i] * v[j]) * row[i] * row[j] for i, j in combinations(row, 2)
    )
    rows = SparseRows(
        np.array([0, 0, 4]), np.array(list(row)), np.array(list(row.values()))
    )
    assert model.margins(rows) == pytest.approx([0, expected])


def test_factorisation_machine_learns_xor_interaction():
    rows = SparseRows(
        np.arange(0, 9, 2), np.array([0, 2, 0, 3, 1, 2, 1, 3]), np.ones(8)
    )
    labels = np.array([0, 1, 1, 0])
    model = FactorisationMachine.fit(rows, labels, np.zeros(4), rank=2)
    assert (model.margins(rows) * (2 * labels - 1) > 2).all()


def test_scores_predict_held_out_labels(spark, corpus_dir):
    quality_by_id = dict(read_dataset_rows(corpus_dir, "labels", "doc_id", "quality"))
    rows = queries.quality_scores(spark, corpus_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    held_out_rows = [
        row for row in rows if row.held_out and row.doc_id in quality_by_id
    ]
    true_labels = [quality_by_id[row.doc_id] == 1 for row in held_out_rows]
    assert area_under_roc([row.score for row in held_out_rows], true_labels) > 0.97
    assert (
        np.mean(
            [row.predicted == label for row, label in zip(held_out_rows, true_labels)]
        )
        > 0.97
    )


def test_scores_edge_case_rows_without_label_leakage(
    spark, odd_dir, odd_rows, monkeypatch
):
    rows = queries.quality_scores(spark, odd_dir).collect()
    assert len(rows) == len(odd_rows)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )

    held_out_ids = {row.doc_id for row in rows if row.held_out}
    labels = read_dataset_rows(odd_dir, "labels", "doc_id", "quality")
    corrupted_labels = [
        (doc_id, 0 if doc_id in held_out_ids else label) for doc_id, label in labels
    ]
    monkeypatch.setattr(
        queries.datasets,
        "labels",
        lambda *_: table(spark, "doc_id long, quality int", corrupted_labels),
    )
    assert_same_rows(queries.quality_scores(spark, odd_dir).collect(), rows)


def test_empty_corpus_returns_no_verdicts_or_scores(spark, empty_dir):
    assert queries.quality_verdicts(spark, empty_dir).collect() == []
    assert queries.quality_scores(spark, empty_dir).collect() == []
