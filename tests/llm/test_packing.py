import logging
import random
from itertools import accumulate, permutations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from eventmart.llm import queries
from eventmart.llm.bins import best_fit_decreasing, lower_bound
from eventmart.llm.packing import assemble_sequences, tokenize_and_chunk, pack_pieces
from eventmart.llm.tokens import vocabulary_path
from tests.brute_force import group_by_key
from tests.compare import assert_same_rows
from tests.llm.brute_force import checksum, serialize_token_ids, encode_text
from tests.llm.corpus import make_documents_df, generate_text, table


def validate_and_count_sequences(chunks, capacity: int) -> int:
    sequences = group_by_key(
        (chunk.sequence_id, (chunk.offset, chunk.length)) for chunk in chunks
    )
    for placements in sequences.values():
        offsets, lengths = zip(*sorted(placements))
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= capacity
    return len(sequences)


def min_bin_count(lengths: list[int], capacity: int) -> int:
    def count_next_fit_bins(ordered_lengths) -> int:
        bins = remaining = 0
        for length in ordered_lengths:
            bins, remaining = (
                (bins, remaining - length)
                if length <= remaining
                else (bins + 1, capacity - length)
            )
        return bins

    return min(map(count_next_fit_bins, set(permutations(lengths))))


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.integers(1, 20), max_size=6), st.integers(20, 24))
def test_optimal_bin_count_is_between_lower_bound_and_best_fit(lengths, capacity):
    items = np.array(lengths, np.int64)
    bound = lower_bound(np.bincount(items, minlength=capacity + 1))
    bins = len(set(best_fit_decreasing(items, capacity)[0]))
    assert sum(lengths) / capacity <= bound <= min_bin_count(lengths, capacity) <= bins


@pytest.mark.parametrize(
    "lengths, bins", [([34] * 9, 5), ([70] * 4 + [31] * 4, 6), ([51] * 7, 7)]
)
def test_lower_bound_is_tighter_than_volume_bound(lengths, bins):
    assert (
        lower_bound(np.bincount(lengths, minlength=101))
        == bins
        > -(-sum(lengths) // 100)
    )


def test_best_fit_selects_fullest_bin_with_enough_capacity():
    bin_ids, offsets = best_fit_decreasing(np.array([1, 4, 5, 7]), 10)
    assert (bin_ids.tolist(), offsets.tolist()) == ([2, 2, 2, 3], [9, 5, 0, 0])


def test_every_row_is_chunked_and_packed(spark, odd_dir, odd_rows):
    chunks = queries.packed_pieces(spark, odd_dir).collect()
    encoded = [
        (doc_id, encode_text(text, queries.PACKING_VOCABULARY, 0))
        for doc_id, text in odd_rows
    ]
    expected = [
        (
            doc_id,
            i,
            start,
            len(ids[start : start + 2048]),
            checksum(ids[start : start + 2048]),
        )
        for doc_id, ids in encoded
        for i, start in enumerate(range(0, len(ids), 2048))
    ]
    assert_same_rows([chunk[:5] for chunk in chunks], expected)
    assert (
        validate_and_count_sequences(chunks, 2048)
        < sum(chunk.length for chunk in chunks) / 2048 + 2
    )


def test_repacking_across_partitions_reduces_sequence_count(spark, caplog):
    rng = random.Random(3)
    rows = [(i, rng.randint(10, 70), "theirs") for i in range(1500)]
    with caplog.at_level(logging.INFO, "eventmart.llm.packing"):
        packing = pack_pieces(
            table(spark, "item long, length long, offset string", rows), 100, 100
        )
    chunks = packing.pieces.collect()
    assert sorted(chunk[:2] for chunk in chunks) == [row[:2] for row in rows]
    assert validate_and_count_sequences(chunks, 100) == packing.n_sequences
    initial_gap = caplog.records[0].args[0] - packing.lower_bound
    assert 0 <= packing.n_sequences - packing.lower_bound < 0.7 * initial_gap


def test_rejects_oversized_or_null_length_chunks(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(table(spark, "length long", [(5,), (11,), (None,)]), capacity=10)


def test_sequences_concatenate_document_token_ids(spark):
    texts = [generate_text(5 + seed, seed) for seed in range(12)]
    vocabulary = queries.PACKING_VOCABULARY
    chunks_df = tokenize_and_chunk(
        make_documents_df(spark, texts), vocabulary_path(vocabulary), 0, capacity=128
    )
    sequences = assemble_sequences(pack_pieces(chunks_df, 128).pieces).collect()
    assert sorted(doc_id for row in sequences for doc_id in row.doc_ids) == list(
        range(12)
    )
    for row in sequences:
        assert row.ids == b"".join(
            serialize_token_ids(encode_text(texts[doc_id], vocabulary, 0))
            for doc_id in row.doc_ids
        )


def test_empty_corpus_returns_no_chunks(spark, empty_dir):
    assert queries.packed_pieces(spark, empty_dir).collect() == []
