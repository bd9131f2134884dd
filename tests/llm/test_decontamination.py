import random
from hashlib import sha256

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from eventmart.llm import queries
from eventmart.llm.decontamination import find_contamination, remove_spans
from eventmart.llm.fm_index import FmIndex, suffix_array
from eventmart.session import session_settings
from tests.compare import assert_same_rows
from tests.llm.brute_force import (
    index_benchmark_ngrams,
    measure_contamination,
    split_words,
)
from tests.llm.corpus import make_documents_df, generate_text, read_dataset_rows, table
from tests.rows import get_physical_plan

SYMBOLS = st.sampled_from([1, 2, 3, 255, 256, 299])


@settings(deadline=None, database=None)
@given(st.lists(SYMBOLS), st.integers(1, 9))
def test_suffixes_are_sorted(segment, repeats):
    symbols = [*segment * repeats, 0]
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert suffix_array(np.array(symbols)).tolist() == expected


@settings(deadline=None, database=None)
@given(
    st.lists(SYMBOLS), st.lists(st.lists(SYMBOLS, min_size=1, max_size=3), min_size=1)
)
def test_fm_index_finds_all_occurrences(segment, phrases):
    symbols = segment * 7
    padded = np.array([phrase + [0] * (3 - len(phrase)) for phrase in phrases])
    matches = FmIndex(np.array(symbols, np.int64), alphabet=300).find(padded)
    assert sorted(zip(*matches)) == [
        (phrase_index, start)
        for phrase_index, phrase in enumerate(phrases)
        for start in range(len(symbols))
        if symbols[start : start + len(phrase)] == phrase
    ]


def test_overlap_matches_brute_force_ngram_lookup(spark, odd_dir, odd_rows):
    ngram_index = index_benchmark_ngrams(
        read_dataset_rows(odd_dir, "benchmark", "item_id", "text")
    )

    def build_expected_row(doc_id, text) -> tuple:
        n_words, hit_positions, item_ids = measure_contamination(text, ngram_index)
        digest = sha256(",".join(item_ids).encode()).hexdigest()
        return (
            doc_id,
            n_words,
            len(hit_positions),
            len(item_ids),
            digest,
            bool(hit_positions),
        )

    overlap_df = queries.benchmark_overlap(spark, odd_dir)
    assert get_physical_plan(overlap_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(overlap_df)
    assert_same_rows(
        overlap_df.collect(), [build_expected_row(*row) for row in odd_rows]
    )


def test_spans_merge_across_shards_and_blocks_and_can_be_removed(spark):
    rng = random.Random(4)

    def make_random_text(n_words: int) -> str:
        return "".join(
            rng.choice("abCé😀") + rng.choice([" ", ", "]) for _ in range(n_words)
        )

    items = [
        (i % 11 or None, make_random_text(rng.choice([0, 3, 4, 9]))) for i in range(16)
    ]
    texts = [
        None,
        *(make_random_text(rng.randrange(80)) for _ in range(60)),
        *(text for _, text in items),
    ]
    benchmark_df = table(spark, "item_id long, text string", items)
    docs_df = make_documents_df(spark, texts)
    result_df = find_contamination(
        docs_df, benchmark_df, 4, shard_bytes=500, block_bytes=150
    )
    rows = result_df.withColumn(
        "rest", remove_spans(col("text"), col("spans"))
    ).collect()
    assert len(rows) == len(texts)
    for row in rows:
        _, hit_positions, item_ids = measure_contamination(
            row.text, index_benchmark_ngrams(items, 4)
        )
        assert [i for span in row.spans for i in range(*span[:2])] == sorted(
            hit_positions
        )
        assert all(a.end_word < b.first_word for a, b in zip(row.spans, row.spans[1:]))
        assert (row.n_hit, row.item_ids) == (len(hit_positions), item_ids)
        remaining_words = [
            word
            for i, word in enumerate(split_words(row.text))
            if i not in hit_positions
        ]
        assert split_words(row.rest) == remaining_words
        assert hit_positions or row.rest == row.text


def test_multiple_benchmark_blocks_leave_one_corpus_checkpoint(spark, tmp_path):
    items = [(i, generate_text(12, i)) for i in range(8)]
    benchmark_df = table(spark, "item_id long, text string", items)
    docs_df = make_documents_df(spark, [text for _, text in items])
    with session_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with session_settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            result_df = find_contamination(docs_df, benchmark_df, block_bytes=150)
    assert sorted(result_df.select("doc_id", "item_ids").collect()) == [
        (i, [str(i)]) for i, _ in items
    ]
    assert len(list(tmp_path.glob("contamination-*/*/_SUCCESS"))) == 1


def test_handles_empty_corpus_or_benchmark(spark, empty_dir):
    assert queries.benchmark_overlap(spark, empty_dir).collect() == []
    empty_benchmark_df = table(spark, "item_id long, text string", [])
    (row,) = find_contamination(
        make_documents_df(spark, ["two words"]), empty_benchmark_df
    ).collect()
    assert (row.n_words, row.contaminated) == (2, False)
