"""Pack documents into training sequences, splitting only those that exceed the sequence length.

Pieces are distributed across partitions of bounded size and packed with best-fit decreasing. Each
partition is then checked against a lower bound on its sequence count. Partitions that exceed their
bound reshuffle the pieces of their underfilled sequences for repacking.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from eventmart.llm.arrays import ranges
from eventmart.llm.bins import best_fit_decreasing, lower_bound
from eventmart.llm.tasks import iter_slices, ship_library
from eventmart.llm.tokens import encoder_for, serialize_ids, broadcast_vocabulary
from eventmart.sources.scratch import Scratch

log = logging.getLogger(__name__)

CAPACITY = 2048


@dataclass(frozen=True)
class PackingResult:
    """Packed pieces, their sequence count, and a `lower_bound` on that count for any packing."""

    pieces: DataFrame
    n_sequences: int
    lower_bound: int


def tokenize_and_chunk(
    docs: DataFrame, vocabulary: str, end_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize each `text`, append `end_id`, and split it into pieces of at most `capacity` tokens.

    Returns `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length` and
    `ids` (little-endian uint32). A null or empty text produces one piece containing only `end_id`.
    Rows with a null or duplicate ID are processed like any other row.
    """
    ship_library(docs.sparkSession)
    vocab_broadcast = broadcast_vocabulary(docs.sparkSession, vocabulary)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[part] for batch in batches for part in iter_slices(batch["text"])
        ):
            ids, offsets = encoder_for(vocab_broadcast.value).encode(
                rows["text"], end_id
            )
            counts = -(-np.diff(offsets) // capacity)
            row_idx = np.repeat(np.arange(len(rows)), counts)
            piece_idx = ranges(0, counts)
            bounds = np.r_[offsets[row_idx] + piece_idx * capacity, len(ids)]
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"].take(row_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_idx * capacity,
                    "length": np.diff(bounds),
                    "ids": serialize_ids(ids, bounds),
                }
            )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return docs.select(col("doc_id").cast("long"), "text").mapInArrow(
        chunk_batches, schema
    )


def _repack(partition: pa.Table, capacity: int) -> pa.Table:
    """Repack a partition unless that adds sequences, and flag pieces to reshuffle as `offered`."""
    partition = partition.sort_by("item")
    lengths = partition["length"].to_numpy()
    items = partition["item"].to_numpy()
    sequence_ids = partition["sequence_id"].to_numpy()
    offsets = partition["offset"].to_numpy()
    first_item_idx, new_offsets = best_fit_decreasing(lengths, capacity)
    if np.sum(new_offsets == 0) <= np.sum(offsets == 0):
        sequence_ids = items[first_item_idx]
        offsets = new_offsets

    sequence_idx = np.unique(sequence_ids, return_inverse=True)[1]
    sequence_lengths = np.bincount(sequence_idx, lengths)
    needs_repack = sequence_lengths < capacity
    if len(sequence_lengths) == lower_bound(
        np.bincount(lengths, minlength=capacity + 1)
    ):
        # The bound is rounded up, so even an optimal partition reshuffles one underfilled sequence.
        needs_repack &= np.arange(len(sequence_lengths)) == sequence_lengths.argmin()
    assignments = {
        "sequence_id": sequence_ids,
        "offset": offsets,
        "offered": needs_repack[sequence_idx],
    }
    return pa.table({"length": lengths, "item": items, **assignments})


def _shuffle_sequences(
    pending_df: DataFrame, n_partitions: int, seed: int, capacity: int
) -> DataFrame:
    """Hash-partition whole sequences and repack, so each partition can fall back to its input."""

    def repack(partition: pa.Table) -> pa.Table:
        return _repack(partition, capacity)

    partitioned_df = pending_df.withColumn(
        "partition", pmod(xxhash64("sequence_id", lit(seed)), n_partitions)
    )
    return partitioned_df.groupBy("partition").applyInArrow(repack, pending_df.schema)


def _length_counts(pieces: DataFrame, capacity: int) -> np.ndarray:
    counts = np.zeros(capacity + 1, np.int64)
    valid_length = when(col("length").between(1, capacity), col("length"))
    for length, n_pieces in pieces.groupBy(valid_length).count().collect():
        if length is None:
            raise ValueError(
                f"{n_pieces} pieces do not have a length from 1 to {capacity}"
            )
        counts[length] = n_pieces
    return counts


def _pack_items(
    items: DataFrame,
    capacity: int,
    partition_size: int,
    min_saving: float,
    scratch: Scratch,
) -> PackingResult:
    """Pack rows with a unique `item` ID and a `length` into sequences."""
    counts = _length_counts(items, capacity)
    min_sequences = lower_bound(counts)
    n_sequences = int(counts.sum())

    # Start with one sequence per piece.
    needs_repack = col("offered")
    is_sequence_start = col("offset") == 0
    packed_df = items.selectExpr(
        "*", "item AS sequence_id", "0L AS offset", f"length < {capacity} AS offered"
    )
    n_pending_pieces = n_pending_sequences = int(counts[:-1].sum())
    finalized_dfs = []
    for iteration in count():
        if n_sequences == min_sequences or not n_pending_pieces:
            break
        n_partitions = math.ceil(n_pending_pieces / partition_size)
        finalized_dfs.append(packed_df.filter(~needs_repack))
        packed_df, metrics = scratch.store_measured(
            _shuffle_sequences(
                packed_df.filter(needs_repack), n_partitions, iteration, capacity
            ),
            sequences=count_if(is_sequence_start),
            pool_pieces=count_if(needs_repack),
            pool_sequences=count_if(needs_repack & is_sequence_start),
        )
        n_saved = n_pending_sequences - metrics["sequences"]
        n_sequences -= n_saved
        n_pending_pieces = metrics["pool_pieces"]
        n_pending_sequences = metrics["pool_sequences"]
        log.info(
            "%d sequences after exchange %d; %d at best",
            n_sequences,
            iteration,
            min_sequences,
        )
        if n_partitions == 1 or n_saved <= min_saving * n_sequences:
            break
    result_df = reduce(DataFrame.unionByName, finalized_dfs, packed_df)
    return PackingResult(
        result_df.select("item", "sequence_id", "offset"), n_sequences, min_sequences
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = CAPACITY,
    partition_size: int = 20_000,
    min_saving: float = 1e-6,
) -> PackingResult:
    """Pack rows by `length`, assigning each a `sequence_id` and an `offset` that leaves no gaps.

    Every row is assigned exactly once, including duplicates. Repacking shuffles lengths rather than
    full rows, about `partition_size` per task. It stops when the global lower bound is reached,
    when all pending pieces were repacked in a single partition, or when an iteration reduces the
    sequence count by a fraction of at most `min_saving`.
    """
    ship_library(pieces.sparkSession)
    scratch = Scratch(pieces.sparkSession, "packing")
    # Materialize the rows so that their generated IDs stay stable if tasks are rerun.
    indexed_df = scratch.store(
        pieces.drop("sequence_id", "offset").select(
            struct("*").alias("row"),
            col("length").cast("long"),
            monotonically_increasing_id().alias("item"),
        )
    )
    plan = _pack_items(
        indexed_df.drop("row"), capacity, partition_size, min_saving, scratch
    )
    is_full = col("length") == capacity
    full_df = indexed_df.filter(is_full).selectExpr(
        "row.*", "item AS sequence_id", "0L AS offset"
    )
    partial_df = indexed_df.filter(~is_full).join(plan.pieces, "item")
    return replace(
        plan, pieces=full_df.union(partial_df.select("row.*", "sequence_id", "offset"))
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per `sequence_id` with `ids`, `doc_ids` and `offsets`."""
    members = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "members"
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(members)
        .select(
            "sequence_id",
            aggregate("members.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            col("members.doc_id").alias("doc_ids"),
            col("members.offset").alias("offsets"),
        )
    )
