import pytest
from pyspark.sql.functions import col, lit

from eventmart.llm import licenses, queries
from eventmart.llm.license_texts import NOTICES, Template
from eventmart.llm.licenses import scan_licenses
from eventmart.sources.scratch import materialize
from tests.compare import assert_same_rows
from tests.llm.brute_force import find_license_phrases, split_words
from tests.llm.corpus import make_documents_df, generate_text
from tests.rows import get_physical_plan

BSD_NOTICE = next(template.text for template in NOTICES if template.label == "bsd")


def test_license_phrases_match_brute_force(spark, odd_dir, odd_rows):
    def build_expected_row(doc_id, text) -> tuple:
        label_by_position = dict(find_license_phrases(text))
        position_bounds = min(label_by_position, default=None), max(
            label_by_position, default=None
        )
        labels = ",".join(sorted(set(label_by_position.values())))
        return (
            doc_id,
            len(split_words(text)),
            len(label_by_position),
            *position_bounds,
            labels,
        )

    rows = queries.license_labels(spark, odd_dir).collect()
    assert_same_rows(
        [row[:6] for row in rows], [build_expected_row(*row) for row in odd_rows]
    )
    for row in rows:
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert 0 <= row.score <= 1 and (row.score > 0) == bool(row.labels)


def test_detects_edited_notices_and_distinguishes_similar_licenses(spark):
    # Deliberately alter the notice with word insertions, deletions and substitutions.
    altered = BSD_NOTICE.replace("and use", "and any further use").replace(
        " or without", ""
    )
    altered = altered.replace("following", "next")
    cases = {
        f"{generate_text(20, 1)}\n{notice.text}\n{generate_text(20, 2)}": {notice.label}
        for notice in NOTICES
    }
    cases |= {
        f"one two {altered}": {"bsd"},
        BSD_NOTICE[:60]: set(),
        " ".join(reversed(BSD_NOTICE.split(","))): set(),
        "under the MIT or the MIT license": set(),
        "GNU General Public License, version 4": set(),
        "All rights reserved. All rights reserved.": {"all-rights-reserved"},
    }
    rows = sorted(scan_licenses(make_documents_df(spark, cases)).collect())
    assert [{notice.label for notice in row.notices} for row in rows] == list(
        cases.values()
    )
    (merged,) = rows[len(NOTICES)].notices
    assert (merged.first_word, merged.end_word) == (2, 2 + len(split_words(altered)))
    assert 0.75 < merged.similarity < 1
    assert [notice.first_word for notice in rows[-1].notices] == [0, 3]


def test_texts_are_tokenized_once_without_regexp_functions(spark):
    _, ngrams_df = licenses._build_template_tables(spark, NOTICES)
    plan = get_physical_plan(
        licenses._match_ngrams(
            materialize(make_documents_df(spark, [BSD_NOTICE])), ngrams_df
        )
    )
    assert "regexp" not in plan and plan.count("translate(") == 1


def test_splits_words_only_on_non_alphanumeric_ascii(spark):
    # The garbled texts and invalid UTF-8 are synthetic test inputs.
    texts = [f"{chr(code)}Aa{chr(code) * 2}9Z{chr(code)}" for code in range(0x180)]
    texts += [None, "", " ", "-- ..\n", "\u212a\u2028ΟΔΟΣ’s 😀,中文"]
    rows = (
        make_documents_df(spark, texts)
        .select("text", licenses._words(col("text")))
        .collect()
    )
    assert {text: words or [] for text, words in rows} == {
        t: split_words(t) for t in texts
    }
    invalid_utf8_words = licenses._words(lit(b"A\xff,\xe2\x82 B").cast("string"))
    assert spark.range(1).select(invalid_utf8_words).first()[0] == [
        "a\ufffd",
        "\ufffd",
        "b",
    ]


def test_rejects_template_too_short_to_hash(spark):
    with pytest.raises(ValueError, match="at least 3 words"):
        scan_licenses(
            make_documents_df(spark, []), [Template("short", "public domain")]
        )


def test_empty_corpus_returns_no_licenses(spark, empty_dir):
    assert queries.license_labels(spark, empty_dir).collect() == []
