"""A MinHash LSH forest over word shingles (Bawa, Condie and Ganesan, WWW 2005).

Each text has a label of eight MinHash values per tree. Sorted labels form a prefix trie in which
the texts under a node are contiguous. Two texts with similarity `s` share `d` values in a tree with
probability `s ** d`, so shorter prefixes increase both recall and false positives. The forest
starts with full labels and shortens them until the estimated recall on the corpus meets the target.

Prefixes have at least four values, so the first four are hashed together into the label's `root`.
Each remaining value is stored as one byte of its `tail`.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    col,
    inline,
    lit,
    shiftright,
    try_add,
    xxhash64,
    zip_with,
)

from eventmart.llm.arrays import (
    splitmix64,
    lengths_to_offsets,
    ranges,
    row_sums,
    window_hashes,
)
from eventmart.llm.tasks import with_arrow_columns
from eventmart.llm.texts import NON_SPACE, TextBatch
from eventmart.sources.scratch import Scratch

log = logging.getLogger(__name__)

ROOT_DEPTH = 4
FULL_DEPTH = 8
_TAIL_VALUES = FULL_DEPTH - ROOT_DEPTH
_SIGNATURE_SCHEMA = (
    "fingerprint binary, n_shingles long, roots array<long>, tails array<int>"
)


def hash_shingles(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit hashes of each text's word shingles, including duplicates, and their offsets.

    Texts are split on ASCII whitespace and ASCII-lowercased. A text with at least one word but
    fewer than `shingle_words` produces a single shingle.
    """
    words = TextBatch(texts, lower=True).words(NON_SPACE)
    sizes = np.diff(words.offsets)
    counts = np.maximum(sizes - shingle_words + 1, sizes > 0)
    starts = lengths_to_offsets(sizes + shingle_words)
    padded = np.zeros(starts[-1], np.uint64)
    padded[ranges(starts[:-1], sizes)] = words.hashes
    return splitmix64(
        window_hashes(padded, shingle_words)[ranges(starts[:-1], counts)]
    ), lengths_to_offsets(counts)


def _filter_shared_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep sorted labels that may share a root, adding that root's previous text ID as `before`."""
    for batch in filter(len, batches):
        roots = batch["root"].to_numpy()
        text_ids = batch["text_id"].to_numpy()
        same_root = roots[1:] == roots[:-1]
        prev_ids = pa.array(np.roll(text_ids, 1), mask=~np.r_[False, same_root])
        # Always keep the first and last labels, which may share a root with an adjacent batch.
        yield batch.append_column("before", prev_ids).filter(
            np.r_[True, same_root] | np.r_[same_root, True]
        )


def _count_equal_bytes(a: Column, b: Column) -> Column:
    differences = (shiftright(a.bitwiseXOR(b), 8 * i) for i in range(_TAIL_VALUES))
    return sum(
        (difference.bitwiseAND(0xFF) == 0).cast("int") for difference in differences
    )


@dataclass(frozen=True)
class LshForest:
    """Near-duplicate candidate search for a given similarity threshold and target recall."""

    shingle_words: int = 5
    threshold: float = 0.8
    trees: int = 32
    target_recall: float = 0.999999

    def __post_init__(self) -> None:
        if self.recall(self.threshold, ROOT_DEPTH) < self.target_recall:
            raise ValueError(
                f"{self.trees} trees cannot reach that recall at this threshold"
            )

    def recall(self, similarity: float | np.ndarray, depth: int) -> float | np.ndarray:
        """Return the probability that two texts share a prefix of `depth` values in any tree."""
        return 1 - (1 - similarity**depth) ** self.trees

    def sign(self, docs: DataFrame) -> DataFrame:
        """Add each `text`'s MinHash labels and a 128-bit `fingerprint` of its shingles, if any."""
        return with_arrow_columns(docs, self._signatures, _SIGNATURE_SCHEMA, "text")

    def _signatures(self, texts: pa.Array) -> dict:
        hashes, offsets = hash_shingles(texts, self.shingle_words)
        has_shingles = np.diff(offsets) > 0
        starts = offsets[:-1][has_shingles]
        keys = hashes.astype(np.uint32) | 1
        # Multiplying by an odd number permutes the odd 32-bit integers.
        factors = (
            splitmix64(np.arange(self.trees * FULL_DEPTH) + 1).astype(np.uint32) | 1
        )
        minhashes = np.stack(
            [np.minimum.reduceat(keys * factor, starts) for factor in factors], 1
        )
        values = splitmix64(minhashes).reshape(-1, FULL_DEPTH)

        roots = np.tile(np.arange(self.trees, dtype=np.uint64), len(starts))
        for value in values.T[:ROOT_DEPTH]:
            roots = splitmix64(roots + value)
        tails = (
            values[:, ROOT_DEPTH:].astype(np.uint8).ravel().view(">i4").astype(np.int32)
        )
        sums = np.column_stack(
            [row_sums(hashes, offsets), row_sums(splitmix64(hashes), offsets)]
        )
        label_offsets = lengths_to_offsets(has_shingles * self.trees)
        return {
            "fingerprint": [
                row.tobytes() if nonempty else None
                for row, nonempty in zip(sums, has_shingles)
            ],
            "n_shingles": np.diff(offsets),
            "roots": pa.ListArray.from_arrays(label_offsets, roots.view(np.int64)),
            "tails": pa.ListArray.from_arrays(label_offsets, tails),
        }

    def tries(self, signatures: DataFrame) -> DataFrame:
        """Sort the labels of `signatures` (keyed by `text_id`) and prune those with a unique root.

        The sort uses range partitioning, so a skewed node is spread across as many tasks as needed.
        """
        labels = signatures.select("text_id", inline(arrays_zip("roots", "tails")))
        sorted_labels = labels.toDF("text_id", "root", "tail").orderBy(
            "root", "tail", "text_id"
        )
        return sorted_labels.mapInArrow(
            _filter_shared_roots, "text_id long, root long, tail int, before long"
        )

    def matching_depth(self, signatures: DataFrame, tries: DataFrame) -> int:
        """Return the longest prefix length that meets the target recall on this corpus.

        Adjacent texts in each trie are a proxy for the near-duplicate pairs, with similarity
        estimated from their tails. Estimates up to three standard errors below the threshold are
        clamped to it. Near-identical pairs allow long prefixes; borderline pairs need shorter ones.
        """
        tails = signatures.select("text_id", "tails")
        match_count = aggregate(
            zip_with("tails", "other", _count_equal_bytes), lit(0), try_add
        )
        histogram = (
            tries.select("text_id", "before")
            .dropna()
            .distinct()
            .join(tails, "text_id")
            .join(tails.toDF("before", "other"), "before")
            .select(match_count.alias("agreeing"))
            .groupBy("agreeing")
            .count()
            .collect()
        )
        n_compared = self.trees * _TAIL_VALUES
        n_matches, pair_counts = np.array(histogram, np.int64).reshape(-1, 2).T
        std_error = np.sqrt(self.threshold * (1 - self.threshold) / n_compared)
        duplicate_counts = pair_counts * (
            n_matches / n_compared >= self.threshold - 3 * std_error
        )
        similarity = np.maximum(n_matches / n_compared - std_error, self.threshold)
        for depth in range(FULL_DEPTH, ROOT_DEPTH, -1):
            if (
                np.sum(duplicate_counts * self.recall(similarity, depth))
                >= self.target_recall * duplicate_counts.sum()
            ):
                return depth
        return ROOT_DEPTH

    def nodes(self, signatures: DataFrame, scratch: Scratch) -> DataFrame:
        """Return each `text_id`'s `node` per tree. Texts sharing a node are candidate pairs."""
        tries = scratch.store(self.tries(signatures))
        depth = self.matching_depth(signatures, tries)
        log.info(
            "prefixes of %d values reach a recall of %g", depth, self.target_recall
        )
        prefix = shiftright(col("tail") + (1 << 31), 8 * (FULL_DEPTH - depth))
        return tries.select("text_id", xxhash64("root", prefix).alias("node"))
