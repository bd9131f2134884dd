"""Detect and remove benchmark contamination in training documents.

Each task splits its documents into shards and builds a word-level FM-index per shard. It finds the
benchmark's windows by backward search, locates the matches and merges them into spans. The corpus
is never shuffled, and words are compared as strings, so the result is exact.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    char_length,
    col,
    concat_ws,
    lit,
    octet_length,
    pmod,
    substring,
    when,
    xxhash64,
    zip_with,
)

from eventmart.llm.arrays import merge_intervals, lengths_to_offsets, ranges, row_sums
from eventmart.llm.columns import filter_by_text
from eventmart.llm.fm_index import END, FmIndex
from eventmart.llm.tasks import with_arrow_columns
from eventmart.llm.texts import ALPHANUMERIC, Spans, TextBatch
from eventmart.sources.scratch import Scratch

_SPANS_TYPE = "array<struct<first_word: long, end_word: long, start: long, end: long>>"
_FINDINGS_SCHEMA = (
    f"n_words long, n_hit long, spans {_SPANS_TYPE}, item_ids array<string>"
)

# Encodes every word outside the benchmark vocabulary, and also serves as the document separator.
_OOV_SYMBOL = END + 1
_FIRST_WORD_SYMBOL = END + 2


@dataclass(frozen=True)
class _Windows:
    """Distinct benchmark windows encoded as rows of symbols, each mapped to its source items."""

    vocabulary: pa.Array
    phrases: np.ndarray
    source_offsets: np.ndarray
    sources: np.ndarray
    item_ids: list[str | None]

    @classmethod
    def of(cls, items: pa.Table, window_size: int) -> "_Windows":
        words = TextBatch(items["text"].combine_chunks(), lower=True).words(
            ALPHANUMERIC
        )
        encoded = pc.dictionary_encode(words.strings())
        symbols = np.pad(
            encoded.indices.to_numpy() + _FIRST_WORD_SYMBOL, (0, window_size)
        )
        word_counts = np.diff(words.offsets)
        window_counts = np.maximum(word_counts - window_size + 1, word_counts > 0)
        item_idx = np.repeat(np.arange(len(word_counts)), window_counts)
        col_idx = np.arange(window_size)
        windows = symbols[ranges(words.offsets[:-1], window_counts)[:, None] + col_idx]
        windows[col_idx >= word_counts[item_idx, None]] = END
        phrases, inverse, phrase_counts = np.unique(
            windows, axis=0, return_inverse=True, return_counts=True
        )
        sources = item_idx[np.argsort(inverse)]
        item_ids = items["item_id"].to_pylist()
        return cls(
            encoded.dictionary,
            phrases,
            lengths_to_offsets(phrase_counts),
            sources,
            item_ids,
        )

    def occurrences(self, words: Spans) -> tuple[np.ndarray, np.ndarray]:
        """Index a shard and return the window index and first word index of each match."""
        vocab_idx = pc.index_in(words.strings(), self.vocabulary)
        symbols = (
            pc.add(vocab_idx, _FIRST_WORD_SYMBOL).fill_null(_OOV_SYMBOL).to_numpy()
        )
        doc_ends = words.offsets[1:]
        index = FmIndex(
            np.insert(symbols, doc_ends, _OOV_SYMBOL),
            _FIRST_WORD_SYMBOL + len(self.vocabulary),
        )
        window_idx, positions = index.find(self.phrases)
        separator_positions = doc_ends + np.arange(len(doc_ends))
        return window_idx, positions - separator_positions.searchsorted(positions)

    def items_by_document(
        self, match_docs: np.ndarray, match_windows: np.ndarray
    ) -> list[list[int]]:
        """Return the distinct (document, item) index pairs for the given matches."""
        doc_idx, window_idx = np.unique([match_docs, match_windows], axis=1)
        starts = self.source_offsets[window_idx]
        ends = self.source_offsets[window_idx + 1]
        pairs = [
            np.repeat(doc_idx, ends - starts),
            self.sources[ranges(starts, ends - starts)],
        ]
        return np.unique(pairs, axis=1).T.tolist()


def _merge_spans(words: Spans, starts: np.ndarray, ends: np.ndarray) -> dict:
    """Merge a shard's word intervals into per-document `spans` and count the words they cover."""
    # Pad each document by one position so that spans cannot merge across document boundaries.
    padded_offsets = words.offsets + np.arange(len(words.offsets))
    starts, ends = merge_intervals(
        starts + words.owners[starts], ends + words.owners[starts]
    )
    doc_idx = padded_offsets.searchsorted(starts, "right") - 1
    span_offsets = starts.searchsorted(padded_offsets)
    starts = starts - doc_idx
    ends = ends - doc_idx
    byte_bounds = np.stack([words.starts[starts], words.ends[ends - 1]])
    char_starts, char_ends = words.texts.code_points_before(byte_bounds, doc_idx)
    doc_starts = words.offsets[doc_idx]
    spans = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts, char_starts, char_ends],
        ["first_word", "end_word", "start", "end"],
    )
    return {
        "spans": pa.ListArray.from_arrays(span_offsets, spans),
        "n_hit": row_sums(ends - starts, span_offsets),
    }


def _search_shard(
    windows: _Windows, texts: pa.Array, spans: pa.Array, item_ids: pa.Array
) -> dict:
    """Search a shard for `windows` and merge the matches with previously found spans and item ids."""
    words = TextBatch(texts, lower=True).words(ALPHANUMERIC)
    window_idx, starts = windows.occurrences(words)
    ends = starts + np.sum(windows.phrases[window_idx] != END, axis=1)

    matched_ids = [set(ids) for ids in item_ids.to_pylist()]
    for doc_idx, item_idx in windows.items_by_document(
        words.owners[starts], window_idx
    ):
        matched_ids[doc_idx].add(windows.item_ids[item_idx])

    doc_starts = np.repeat(words.offsets[:-1], spans.value_lengths().to_numpy())
    starts = np.r_[starts, doc_starts + spans.flatten().field("first_word").to_numpy()]
    ends = np.r_[ends, doc_starts + spans.flatten().field("end_word").to_numpy()]
    return _merge_spans(words, starts, ends) | {
        "n_words": np.diff(words.offsets),
        "item_ids": [sorted(ids - {None}) for ids in matched_ids],
    }


def _search(docs: DataFrame, windows_bc: Broadcast, shard_bytes: int) -> DataFrame:
    def search(*columns: pa.Array) -> dict:
        return _search_shard(windows_bc.value, *columns)

    return with_arrow_columns(
        docs,
        search,
        _FINDINGS_SCHEMA,
        "text",
        "spans",
        "item_ids",
        max_bytes=shard_bytes,
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shard_bytes: int = 2 << 20,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Flag the spans of each `text` that match a window of a benchmark item (`item_id`, `text`).

    A window is `window` consecutive words of an item, or the whole item if it is shorter. Matching
    ignores ASCII case and punctuation. Adds `n_words`, `n_hit`, `contaminated`, `item_ids` (sorted
    strings) and the merged `spans` (end-exclusive word and code point offsets).

    Null text in either input is treated as empty. Item ids are deduplicated; an item with a null id
    still matches but is omitted from `item_ids`. An empty benchmark flags nothing.

    The benchmark is broadcast in blocks of about `block_bytes`, with one pass over the documents
    per block. Each completed pass releases its block and the previous pass's output, so memory
    and scratch space do not grow with the benchmark size.
    """
    items = benchmark.select(col("item_id").cast("string"), "text")
    items = items.dropna(subset="text").distinct()
    total_bytes = items.agg(
        F.sum(octet_length(concat_ws(" ", "item_id", "text")))
    ).first()[0]
    n_blocks = math.ceil((total_bytes or 1) / block_bytes)

    spark, prev_scratch = docs.sparkSession, None
    empty_findings = {
        "spans": array().cast(_SPANS_TYPE),
        "item_ids": array().cast("array<string>"),
    }
    docs = docs.withColumns(empty_findings)
    for block in range(n_blocks):
        block_items = items.filter(
            pmod(xxhash64("item_id", "text"), n_blocks) == block
        ).toArrow()
        windows_bc = spark.sparkContext.broadcast(_Windows.of(block_items, window))
        docs = _search(docs, windows_bc, shard_bytes)
        if block + 1 < n_blocks:
            scratch = Scratch(spark, "contamination")
            docs = scratch.store(docs)
            windows_bc.destroy()
            if prev_scratch:
                prev_scratch.remove()
            prev_scratch = scratch
    return docs.withColumn("contaminated", col("n_hit") > 0)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **kwargs) -> DataFrame:
    """Drop the rows flagged by `find_contamination`, returning only the original columns."""

    def keep_uncontaminated(df: DataFrame) -> DataFrame:
        return find_contamination(df, benchmark, **kwargs).filter("NOT contaminated")

    return filter_by_text(docs, keep_uncontaminated)


def remove_spans(text: Column, spans: Column) -> Column:
    """Remove the `spans` found by `find_contamination` from the text. Null text stays null."""
    starts = array_prepend(spans["end"], lit(0).cast("long"))
    ends = array_append(spans["start"], char_length(text).cast("long"))
    clean_segments = zip_with(
        starts, ends, lambda start, end: substring(text, start + 1, end - start)
    )
    return when(text.isNotNull(), array_join(clean_segments, ""))
