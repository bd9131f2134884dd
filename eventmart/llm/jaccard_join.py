"""A self-join of documents on the Jaccard similarity of their word shingles.

Exact duplicates are collapsed first. An LSH forest generates candidates among the distinct texts,
and their shingle sets are compared exactly. Pairs are never materialised as rows: candidates are
grouped into blocks of bounded size, and two blocks form a *tile* if they share a forest node. Each
tile emits only a link count per text and enough edges to keep its clusters connected.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    first,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from eventmart.llm.arrays import owners
from eventmart.llm.bitmaps import BITMAP_WORDS, KeyBitmap
from eventmart.llm.columns import document_key
from eventmart.llm.lsh_forest import LshForest, hash_shingles
from eventmart.operators.graphs import connected_components
from eventmart.operators.joins import join_on
from eventmart.sources.scratch import Scratch, materialize

# A text uses one slot in a block per this many shingles, with a minimum of one slot.
_SHINGLES_PER_PLACE = 512
# Set intersections are computed by matrix multiplication, in chunks of this many columns.
_COLUMNS = 4096


def _jaccard_matrix(
    texts: pa.Array, left: slice, right: slice, shingle_size: int
) -> np.ndarray:
    """Compute the exact pairwise Jaccard similarity between the `left` and `right` texts."""
    hashes, offsets = hash_shingles(texts, shingle_size)
    flat_idx = np.sort(
        np.unique(hashes, return_inverse=True)[1] * len(texts) + owners(offsets)
    )
    shingle_idx, text_idx = np.divmod(
        flat_idx[np.diff(flat_idx, prepend=-1) > 0], len(texts)
    )
    set_sizes = np.bincount(text_idx, minlength=len(texts))

    shared = np.bincount(shingle_idx) > 1
    col_idx = (np.cumsum(shared) - 1)[shingle_idx[shared[shingle_idx]]]
    text_idx = text_idx[shared[shingle_idx]]
    intersections = np.zeros((len(set_sizes[left]), len(set_sizes[right])))
    for start in range(0, shared.sum(), _COLUMNS):
        chunk = slice(*col_idx.searchsorted([start, start + _COLUMNS]))
        incidence = np.zeros((len(texts), col_idx[chunk][-1] - start + 1), np.float32)
        incidence[text_idx[chunk], col_idx[chunk] - start] = 1
        intersections += incidence[left] @ incidence[right].T
    return intersections / (set_sizes[left, None] + set_sizes[right] - intersections)


def _propagate_min_ids(adjacency: np.ndarray, ids: np.ndarray) -> np.ndarray:
    while True:
        min_ids = np.where(adjacency, ids, ids[:, None]).min(axis=1)
        if np.array_equal(min_ids, ids):
            return ids
        ids = min_ids


def _verify_tile(tile: pa.Table, forest: LshForest) -> pa.Table:
    """For each linked text in the tile, return its linked document count and its component's lowest id."""
    tile = tile.sort_by("block")
    left_size = int(np.sum(tile["block"].to_numpy() == tile["low_block"][0].as_py()))
    is_diagonal = tile["low_block"][0] == tile["high_block"][0]
    left = slice(left_size)
    right = slice(0 if is_diagonal else left_size, None)

    similarity = _jaccard_matrix(
        tile["text"].combine_chunks(), left, right, forest.shingle_words
    )
    adjacency = np.zeros((len(tile), len(tile)), bool)
    adjacency[left, right] = similarity >= forest.threshold
    adjacency |= adjacency.T
    np.fill_diagonal(adjacency, False)
    ids = tile["text_id"].to_numpy()
    link_counts = (adjacency * tile["copies"].to_numpy()).sum(axis=1)
    columns = {
        "text_id": ids,
        "links": link_counts,
        "lowest": _propagate_min_ids(adjacency, ids),
    }
    return pa.table({name: values[link_counts > 0] for name, values in columns.items()})


def _assign_blocks(
    members: DataFrame, texts: DataFrame, block_size: int, scratch: Scratch
) -> DataFrame:
    """Group candidates by `leader` (the lowest text id in their nodes) and split each group into blocks."""
    leaders = members.groupBy("text_id").agg(F.min("leader").alias("leader"))
    candidates = scratch.store(
        leaders.join(texts.drop("fingerprint", "roots", "tails"), "text_id")
    )
    slots = greatest(col("n_shingles") / _SHINGLES_PER_PLACE, lit(1))
    block_counts = candidates.groupBy("leader").agg(
        ceil(F.sum(slots) / block_size).alias("blocks")
    )
    block_id = xxhash64("leader", pmod(xxhash64("document"), col("blocks")))
    with_block = join_on(candidates, block_counts, ["leader"]).withColumn(
        "block", block_id
    )
    return scratch.store(with_block.select("text_id", "document", "copies", "block"))


def _join_candidate_texts(
    candidates: DataFrame, docs: DataFrame, scratch: Scratch
) -> DataFrame:
    """Join candidates to their texts, prefiltering documents with a bitmap to reduce the shuffle."""
    prefiltered = KeyBitmap.of(candidates, "document", scratch).marked(docs, "document")
    return (
        join_on(prefiltered, candidates, ["document"])
        .drop("document")
        .dropDuplicates(["text_id"])
    )


def _verify_candidates(
    docs: DataFrame,
    texts: DataFrame,
    forest: LshForest,
    block_size: int,
    scratch: Scratch,
) -> DataFrame:
    """Verify candidates per tile. Each pair is compared in at most one tile, so link counts can be summed."""
    nodes = forest.nodes(texts, scratch)
    node_stats = nodes.groupBy("node").agg(
        F.min("text_id").alias("leader"), count("*").alias("n")
    )
    members = scratch.store(
        join_on(nodes, node_stats.filter("n > 1").drop("n"), ["node"])
    )
    candidates = _assign_blocks(members, texts, block_size, scratch)

    node_blocks = (
        members.join(candidates, "text_id")
        .selectExpr("node", "block AS other")
        .distinct()
    )
    target_blocks = (
        join_on(members, node_blocks, ["node"]).select("text_id", "other").distinct()
    )
    with_text = _join_candidate_texts(candidates, docs, scratch)

    def verify(tile: pa.Table) -> pa.Table:
        return _verify_tile(tile, forest)

    tile_keys = {
        "low_block": least("block", "other"),
        "high_block": greatest("block", "other"),
    }
    tiles = (
        with_text.join(target_blocks, "text_id")
        .withColumns(tile_keys)
        .groupBy(*tile_keys)
    )
    return scratch.store(
        tiles.applyInArrow(verify, "text_id long, links long, lowest long")
    )


def _cluster_documents(
    docs: DataFrame, forest: LshForest, block_size: int, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Return each document's `fingerprint`, and each fingerprint's canonical key (`keeper`) and `n_links`."""
    # The leading flag sorts documents with a null id last.
    document = struct(isnull("doc_id").alias("nameless"), document_key().alias("key"))
    docs = docs.select(document.alias("document"), "text")
    fingerprint = coalesce("fingerprint", to_json("document").cast("binary"))
    signatures = scratch.store(
        forest.sign(docs).drop("text").withColumn("fingerprint", fingerprint)
    )
    # Materialise the texts so the generated ids stay stable if tasks are retried or recomputed.
    texts = scratch.store(
        signatures.groupBy("fingerprint")
        .agg(
            F.min("document").alias("document"),
            count("*").alias("copies"),
            *(first(name).alias(name) for name in ("n_shingles", "roots", "tails")),
        )
        .withColumn("text_id", monotonically_increasing_id())
    )

    tile_results = _verify_candidates(docs, texts, forest, block_size, scratch)
    edges = tile_results.filter("lowest < text_id").selectExpr(
        "text_id AS high", "lowest AS low"
    )
    components = connected_components(edges, scratch).toDF("text_id", "root")
    linked_texts = scratch.store(
        tile_results.groupBy("text_id")
        .agg(F.sum("links").alias("links"))
        .join(texts.select("text_id", "fingerprint", "document"), "text_id")
        .join(components, "text_id", "left")
        .select(
            "fingerprint",
            "document",
            "links",
            coalesce("root", "text_id").alias("root"),
        )
    )
    canonical_docs = linked_texts.groupBy("root").agg(F.min("document").alias("keeper"))
    clustered = join_on(linked_texts.drop("document"), canonical_docs, ["root"])
    return signatures, texts.join(clustered, "fingerprint", "left").select(
        "fingerprint",
        coalesce("keeper", "document")["key"].alias("keeper"),
        (col("copies") - 1 + coalesce("links", lit(0))).alias("n_links"),
    )


def similarity_classes(
    docs: DataFrame, forest: LshForest = LshForest(), block_size: int = 512
) -> DataFrame:
    """Cluster (`doc_id`, `text`) rows, returning only `doc_id`, `class_id` and `n_links` for each.

    Two rows are linked if their similarity is at least the forest's threshold. Each cluster is a
    connected component, and `class_id` is its lowest id. Exact duplicate texts and duplicate rows
    are linked to each other. A row whose text is null or has no words links only to duplicates of
    that row. Rows with null or duplicate ids are treated like any other.

    Each task compares two blocks of about `block_size` texts. Exact duplicates take linear time;
    counting the links in a group of distinct near-duplicates requires comparing all of its tiles.
    """
    with Scratch(docs.sparkSession, "jaccard-join") as scratch:
        signatures, clusters = _cluster_documents(docs, forest, block_size, scratch)
        clustered = join_on(
            signatures.select("fingerprint", "document"), clusters, ["fingerprint"]
        )
        class_id = col("keeper.doc_id").alias("class_id")
        return materialize(clustered.select("document.key.doc_id", class_id, "n_links"))


def drop_near_duplicates(
    docs: DataFrame,
    forest: LshForest = LshForest(),
    block_size: int = 512,
    bitmap_words: int = BITMAP_WORDS,
) -> DataFrame:
    """Keep one canonical row, the one with the lowest id, per `similarity_classes` cluster.

    Two bitmaps of size `bitmap_words` resolve most rows without a shuffle. The first holds the keys
    of rows to drop, so any row it does not match is kept. The second holds the canonical keys that
    also match the first, and only its matches are shuffled for an exact check. The bitmap size does
    not affect the result.
    """
    result_scratch = Scratch(docs.sparkSession, "near-duplicates")
    with Scratch(docs.sparkSession, "jaccard-join") as scratch:
        signatures, clusters = _cluster_documents(docs, forest, block_size, scratch)
        key_counts = signatures.groupBy(
            "fingerprint", col("document.key").alias("key")
        ).count()
        key_flags = scratch.store(
            join_on(key_counts, clusters, ["fingerprint"]).selectExpr(
                "key", "key = keeper AS stays", "count > 1 AS repeated"
            )
        )
        duplicate_bitmap = KeyBitmap.of(
            key_flags.filter("repeated OR NOT stays"),
            "key",
            result_scratch,
            bitmap_words,
        )
        canonical_keys = result_scratch.store(
            duplicate_bitmap.marked(key_flags.filter("stays").select("key"), "key")
        )

    keyed_docs = docs.select(document_key().alias("key"), struct("*").alias("row"))
    candidates = KeyBitmap.of(
        canonical_keys, "key", result_scratch, bitmap_words
    ).marked(keyed_docs, "key")
    canonical_docs = candidates.dropDuplicates(["key"]).join(canonical_keys, "key")
    return (
        duplicate_bitmap.unmarked(keyed_docs, "key")
        .union(canonical_docs)
        .select("row.*")
    )
