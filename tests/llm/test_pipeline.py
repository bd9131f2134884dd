"""The documents and the email address in this file are synthetic test data."""

import pytest

import corpus_pipeline
from eventmart.llm import datasets, queries
from eventmart.sources.scratch import materialize
from tests.compare import assert_same_rows
from tests.llm.brute_force import serialize_token_ids, compute_text_metrics, encode_text
from tests.llm.corpus import (
    BENCHMARK_ITEM,
    EDGE_CASE_ROWS,
    replace_words,
    generate_text,
    table,
)

STORY, LETTER = generate_text(200, 1), generate_text(50, 2) + " Write to {} soon."
SAMPLE_DOCUMENTS = [
    (1, STORY),
    (2, STORY),
    (3, replace_words(STORY, 50)),
    (None, STORY),
    (4, " | ".join(generate_text(80, 3).split())),
    (5, f"{generate_text(50, 4)} {BENCHMARK_ITEM}"),
    (6, LETTER.format("jo.roe@example.org")),
]


def test_each_stage_transforms_target_rows_and_preserves_other_data(spark, odd_dir):
    clashing_columns = [
        "row",
        "kept",
        "spans",
        "n_words",
        "fingerprint",
        "keeper",
        "length",
        "`a.b`",
    ]
    schema = "doc_id long, text string, n_chars long, " + ", ".join(
        f"{c} int" for c in clashing_columns
    )
    rows = [
        (doc_id, text, None, *range(len(clashing_columns)))
        for doc_id, text in (*SAMPLE_DOCUMENTS, *EDGE_CASE_ROWS)
    ]
    docs_df, stages = table(spark, schema, rows), dict(corpus_pipeline.STAGES)

    def run_and_check_stage(name: str, expected: list[tuple]) -> None:
        nonlocal docs_df
        result_df = materialize(stages[name](spark, docs_df, odd_dir))
        assert result_df.dtypes == docs_df.dtypes
        assert_same_rows(result_df.collect(), expected)
        docs_df = result_df

    rows = [row for row in rows if row[0] != 4 and not compute_text_metrics(row[1])[-1]]
    run_and_check_stage("quality_rules", rows)
    rows = list(dict.fromkeys(rows[:1] + rows[4:]))
    run_and_check_stage("near_duplicates", rows)
    rows = [row for row in rows if row[0] not in (5, 10_009)]
    run_and_check_stage("decontamination", rows)
    redacted = LETTER.format("[EMAIL]")
    rows[1] = (6, redacted, len(redacted), *rows[1][3:])
    run_and_check_stage("personal_data", rows)

    chunks = (
        stages["packing"](spark, docs_df, odd_dir)
        .select("doc_id", "start", "ids")
        .collect()
    )
    encoded = [
        (row[0], encode_text(row[1], queries.PACKING_VOCABULARY, 0)) for row in rows
    ]
    expected = [
        (doc_id, start, serialize_token_ids(ids[start : start + 2048]))
        for doc_id, ids in encoded
        for start in range(0, len(ids), 2048)
    ]
    assert_same_rows(chunks, expected)


def test_downstream_stages_handle_rows_normally_filtered_upstream(spark, odd_dir):
    docs_df = datasets.documents(spark, odd_dir).filter(
        "text IS NULL OR length(text) < 9"
    )
    for stage in (corpus_pipeline.decontamination, corpus_pipeline.personal_data):
        no_words_df = docs_df.filter("NOT text <=> 'one'")
        assert_same_rows(
            stage(spark, no_words_df, odd_dir).collect(), no_words_df.collect()
        )


def test_empty_corpus_passes_through_all_stages(spark, empty_dir):
    chunks_df = corpus_pipeline.run(spark, empty_dir)
    assert "sequence_id" in chunks_df.columns and chunks_df.collect() == []


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, odd_dir, odd_rows, empty_dir, tmp_path, monkeypatch, capsys
):
    def drop_null_texts(spark, docs_df, sf_dir):
        return docs_df.dropna(subset="text")

    def drop_null_ids(spark, docs_df, sf_dir):
        return docs_df.dropna(subset="doc_id")

    def interrupt_run(spark, docs_df, sf_dir):
        raise InterruptedError

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", drop_null_texts), ("second", interrupt_run)],
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.run_pipeline(spark, odd_dir, str(tmp_path))

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", interrupt_run), ("second", drop_null_ids)]
    )
    corpus_pipeline.main([odd_dir, str(tmp_path)])
    stage_name, row_count, path = capsys.readouterr().out.splitlines()[-1].split("\t")
    expected = [row for row in odd_rows if None not in row]
    assert (stage_name, int(row_count)) == ("second", len(expected))
    assert_same_rows(
        spark.read.parquet(path).select("doc_id", "text").collect(), expected
    )

    with pytest.raises(ValueError, match="already holds"):
        corpus_pipeline.run_pipeline(spark, empty_dir, str(tmp_path))
