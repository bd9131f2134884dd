import json
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from eventmart.llm import pfor, queries, tokens
from eventmart.llm.token_files import read_token_files, write_token_files
from eventmart.llm.tokens import Encoder, vocabulary_path
from eventmart.session import session_settings
from tests.compare import assert_same_rows
from tests.llm.brute_force import checksum, serialize_token_ids, encode_text
from tests.llm.corpus import make_documents_df, generate_text

VOCABULARIES = (queries.PACKING_VOCABULARY, queries.STREAM_VOCABULARY)
EDGE_CASE_FRAGMENTS = [
    *"aZ9'.,! \n\t\r\x00\x1c\x85\xa0é×Σİ\u0301\u2003\u2029漢😀",
    "'s",
    "'ll",
    "  ",
    "word" * 7,
]


@cache
def encoder(name: str) -> Encoder:
    return Encoder(Path(vocabulary_path(name)).read_text())


def encode_to_lists(encoder: Encoder, texts: list) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts, pa.string()), 2)
    return [row.tolist() for row in np.split(ids, offsets[1:-1])]


@pytest.mark.parametrize("name", VOCABULARIES)
@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(
        st.none()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join)
        | st.text(),
        min_size=1,
    )
)
def test_cached_encoding_matches_reference_tokenizer(name, texts):
    assert encode_to_lists(encoder(name), texts) == [
        encode_text(text, name, 2) for text in texts
    ]


def test_cache_collisions_do_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "_SLOTS", 7)
    small_cache_encoder = Encoder(Path(vocabulary_path(VOCABULARIES[0])).read_text())
    for text in (generate_text(300, seed) for seed in range(5)):
        assert encode_to_lists(small_cache_encoder, [text]) == [
            encode_text(text, VOCABULARIES[0], 2)
        ]


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding():
    config = json.loads(Path(vocabulary_path(VOCABULARIES[1])).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    text = generate_text(100, 1)
    config = json.dumps(config)
    expected = Tokenizer.from_str(config).encode(text, add_special_tokens=False).ids
    assert encode_to_lists(Encoder(config), [text, None]) == [[*expected, 2], [2]]


@settings(deadline=None, database=None)
@given(st.integers(0, 700), st.integers(0, 32), st.integers(0, 32), st.integers(1, 100))
def test_pfor_blocks_round_trip(count, typical_bits, outlier_bits, percentile):
    rng = np.random.default_rng(count)
    values = rng.integers(
        1 << np.where(rng.random(count) < 0.9, typical_bits, outlier_bits)
    )
    encoded, block_offsets = pfor.encode(values, percentile)
    assert np.array_equal(pfor.decode(encoded, block_offsets)[:count], values)
    assert np.array_equal(
        pfor.decode(encoded, block_offsets[2:3])[: len(values[256:])], values[256:384]
    )


def test_outliers_and_high_minimum_do_not_increase_bit_width():
    values = 1_000_000 + np.arange(128) % 8
    values[[5, 77]] += 1 << 18
    header_bytes = 7
    bit_plane_bytes = 3 * 16
    exception_bytes = 2 * (1 + 2)
    assert (
        len(pfor.encode(values)[0]) == header_bytes + bit_plane_bytes + exception_bytes
    )


def test_token_stream_contains_all_rows_ordered_by_doc_id(spark, odd_dir, odd_rows):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        rows = sorted(
            queries.token_stream(spark, odd_dir).collect(), key=lambda row: row.start
        )
    encoded = [
        (doc_id, encode_text(text, queries.STREAM_VOCABULARY, 2))
        for doc_id, text in odd_rows
    ]
    expected = [
        (doc_id, len(token_ids), checksum(token_ids)) for doc_id, token_ids in encoded
    ]
    assert_same_rows(
        [(row.doc_id, row.n_tokens, row.ids_crc32) for row in rows], expected
    )
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows[:-1]),
    ]
    doc_ids = [row.doc_id for row in rows]
    assert doc_ids == [None, None, *sorted(doc_ids[2:])]


def test_reads_document_range_using_block_index(spark, tmp_path):
    texts = [generate_text(90, seed) for seed in range(40)]
    path = str(tmp_path / "tokens")
    write_token_files(
        make_documents_df(spark, texts), path, vocabulary_path(VOCABULARIES[1]), 2
    )
    ids = [encode_text(text, VOCABULARIES[1], 2) for text in texts]
    expected = [
        (i, sum(map(len, ids[:i])), len(ids[i]), serialize_token_ids(ids[i]))
        for i in range(17, 20)
    ]
    assert sorted(read_token_files(spark, path, (17, 19)).collect()) == expected
    assert read_token_files(spark, path, (50, 60)).isEmpty()


def test_empty_corpus_returns_empty_stream(spark, empty_dir):
    assert queries.token_stream(spark, empty_dir).collect() == []
