import random

import pytest
from pyspark.sql.functions import col

from eventmart.llm import queries
from eventmart.llm.bitmaps import BITMAP_WORDS
from eventmart.llm.jaccard_join import drop_near_duplicates, similarity_classes
from eventmart.llm.lsh_forest import FULL_DEPTH, LshForest
from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpus import make_documents_df, replace_words, generate_text


def test_clusters_and_edges_match_brute_force(spark, odd_dir, odd_rows):
    clusters = queries.near_duplicate_classes(spark, odd_dir).collect()
    assert_same_rows(clusters, brute_force.cluster_near_duplicates(odd_rows))


def test_dense_clusters_chains_and_borderline_pairs_are_exact_across_blocks(spark):
    rng = random.Random(7)
    cluster_base = generate_text(150, 1)
    chain_base = generate_text(200, 2)
    dense_cluster = [
        replace_words(cluster_base, *rng.sample(range(150), i % 3), mark=str(i))
        for i in range(150)
    ]
    chain = [
        replace_words(chain_base, *range(0, 6 * n_edits, 6))
        for n_edits in range(0, 30, 3)
    ]
    # The truncated texts share 80 or 79 of 100 shingles: at or just below the Jaccard threshold.
    word_lists = [generate_text(104, seed).split() for seed in range(10, 50)]
    borderline = [
        " ".join(words[:n])
        for i, words in enumerate(word_lists)
        for n in (104, 84 - i % 2)
    ]
    overlapping = [
        f"{generate_text(40, seed)} {chain_base[:500]}" for seed in range(100, 160)
    ]
    texts = [
        *dense_cluster,
        *chain,
        *borderline,
        *overlapping,
        cluster_base.upper(),
        "la " * 9,
        "la " * 50,
        "a b",
        "A  b",
    ]
    clusters = similarity_classes(
        make_documents_df(spark, texts), block_size=16
    ).collect()
    assert_same_rows(
        clusters, brute_force.cluster_near_duplicates(list(enumerate(texts)))
    )


@pytest.mark.parametrize("bitmap_words", [1, BITMAP_WORDS])
def test_keeps_one_row_per_cluster_regardless_of_bitmap_saturation(spark, bitmap_words):
    originals = [(i, generate_text(120, i), f"key {i}", i) for i in range(90)]
    expected = [
        *originals,
        (None, generate_text(120, 500), None, 1),
        (7, None, "", 2),
        (200, "", "", 3),
    ]
    duplicates = [
        (i + 100, replace_words(text, *range(i % 2)), "", 0)
        for i, text, *_ in originals[:40]
    ]
    rows = [*expected, *duplicates, *expected[-5:], (None, originals[50][1], "", 0)]
    docs_df = spark.createDataFrame(
        rows, "doc_id long, text string, key string, `row.count` int"
    )
    result_df = drop_near_duplicates(docs_df, bitmap_words=bitmap_words)
    assert result_df.columns == docs_df.columns
    assert_same_rows(result_df.collect(), expected)


def test_prefix_depth_decreases_only_for_borderline_pairs(spark):
    def compute_depth(n_edits: int) -> int:
        originals = [generate_text(400, seed) for seed in range(20)]
        near_duplicates = [
            replace_words(text, *range(10, 10 + 10 * n_edits, 10)) for text in originals
        ]
        signatures_df = LshForest().sign(
            make_documents_df(spark, originals + near_duplicates)
        )
        texts_df = (
            signatures_df.withColumn("text_id", col("doc_id")).coalesce(1).cache()
        )
        return LshForest().matching_depth(texts_df, LshForest().tries(texts_df))

    assert compute_depth(n_edits=8) < compute_depth(n_edits=1) == FULL_DEPTH


def test_rejects_unreachable_recall():
    with pytest.raises(ValueError, match="cannot reach"):
        LshForest(threshold=0.4)


def test_empty_corpus_returns_no_clusters(spark, empty_dir):
    assert queries.near_duplicate_classes(spark, empty_dir).collect() == []
