from itertools import combinations, groupby

import numpy as np
import pytest

from eventmart.llm import queries
from eventmart.llm.language import LanguageModel, build_codewords, fit_language_model
from tests.llm.corpus import make_documents_df, generate_text, read_dataset_rows, table

TO_GREEK = str.maketrans("abdefghiklmnoprstuvwz", "αβδεφγηικλμνοπρστυθωζ")


@pytest.mark.parametrize("languages", [4, 6, 7, 40])
def test_decoding_corrects_bit_errors(languages):
    codewords = build_codewords(languages)
    correctable_bits = (
        min(np.sum(a != b) for a, b in combinations(codewords, 2)) - 1
    ) // 2
    assert correctable_bits >= 1
    model = LanguageModel(
        [], codewords, np.zeros(0), np.full(codewords.shape, 1 / codewords.shape[1])
    )
    margins = (
        2.0
        * codewords
        * np.where(np.arange(codewords.shape[1]) < correctable_bits, -1, 1)
    )
    assert model.decode(margins).argmax(axis=1).tolist() == list(range(languages))


def test_identifies_language_of_held_out_documents(spark, corpus_dir):
    lang_by_id = dict(read_dataset_rows(corpus_dir, "documents", "doc_id", "lang"))
    rows = queries.languages(spark, corpus_dir).filter("held_out").collect()
    assert np.mean([row.lang_pred == lang_by_id[row.doc_id] for row in rows]) > 0.98


def test_only_texts_without_letters_are_undetermined(spark, odd_dir, odd_rows):
    rows = queries.languages(spark, odd_dir).collect()
    assert len(rows) == len(odd_rows) and all(0 <= row.score <= 1 for row in rows)
    expected_ids = {
        doc_id for doc_id, text in odd_rows if not any(map(str.isalpha, text or ""))
    }
    assert {row.doc_id for row in rows if row.lang_pred == "und"} == expected_ids


def test_evenly_mixed_languages_are_ambiguous(spark):
    latin = [generate_text(80, seed) for seed in range(41)]
    greek = [text.translate(TO_GREEK) for text in latin]
    examples = [(text, "la") for text in latin[1:]] + [
        (text, "el") for text in greek[1:]
    ]
    model = fit_language_model(table(spark, "text string, lang string", examples))
    texts = [
        f"{latin[0][offset:]} {greek[0][:offset]}"
        for offset in range(0, len(latin[0]), 10)
    ]
    rows = sorted(model.identify(make_documents_df(spark, texts)).collect())
    prediction_runs = [
        key for key, _ in groupby((row.lang_pred, row.ambiguous) for row in rows)
    ]
    assert prediction_runs == [("la", False), ("la", True), ("el", True), ("el", False)]


@pytest.mark.parametrize("lang, predicted", [(None, "und"), ("xx", "xx")])
def test_fits_with_zero_or_one_language(spark, lang, predicted):
    model = fit_language_model(
        table(spark, "text string, lang string", [("some words", lang)])
    )
    assert (
        model.identify(make_documents_df(spark, ["others"])).first().lang_pred
        == predicted
    )


def test_empty_corpus_returns_no_languages(spark, empty_dir):
    assert queries.languages(spark, empty_dir).collect() == []
