"""Read and write a corpus as one stream of token ids in patched frame-of-reference (PFOR) blocks.

The stream is sorted by ascending `doc_id`. Each task writes one partition (a *part*) as a series
of *segments*, each holding a few hundred kilobytes of whole documents:

    <path>/segments   one row per segment: its documents, blocks (see `pfor`) and block index
    <path>/parts      one row per part: its starting token offset; written last

Uncompressed Parquet is only the container format. Using it lets Spark's committer discard the
output of failed tasks, works on any file system, and lets readers skip segments by `doc_id` range.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from eventmart.llm import pfor
from eventmart.llm.arrays import lengths_to_offsets
from eventmart.llm.tasks import iter_slices, ship_library
from eventmart.llm.tokens import encoder_for, serialize_ids, broadcast_vocabulary

_SEGMENTS_SCHEMA = """
    part int, start_in_part long, n_tokens long, first_doc_id long, last_doc_id long,
    doc_ids array<long>, doc_lengths array<long>, block_starts array<int>, blocks binary
"""
_PARTS_SCHEMA = "part int, part_start long"
_DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


def write_token_files(
    docs: DataFrame, path: str, vocabulary: str, end_id: int, percentile: float = 90
) -> None:
    """Tokenize each `text` with the `vocabulary` file, append `end_id`, and write to `path`.

    The path must not already exist. Null or empty text is encoded as just `end_id`. Null `doc_id`s
    sort first, ties are broken by a hash of the text, and duplicate rows are preserved. Empty input
    produces files that read back as an empty DataFrame.
    """
    if not 0 < percentile <= 100:
        raise ValueError("the percentile must be above 0 and at most 100")
    spark = docs.sparkSession
    ship_library(spark)
    vocab_broadcast = broadcast_vocabulary(spark, vocabulary)
    arrow_schema = to_arrow_schema(StructType.fromDDL(_SEGMENTS_SCHEMA))

    def encode_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for rows in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_slices(batch["text"])
        ):
            token_ids, offsets = encoder_for(vocab_broadcast.value).encode(
                rows["text"], end_id
            )
            blocks, block_starts = pfor.encode(token_ids, percentile)
            id_range = pc.min_max(rows["doc_id"]).as_py()
            segment = {
                "part": TaskContext.get().partitionId(),
                "start_in_part": tokens_written,
                "n_tokens": len(token_ids),
                "first_doc_id": id_range["min"],
                "last_doc_id": id_range["max"],
                "doc_ids": rows["doc_id"].to_pylist(),
                "doc_lengths": np.diff(offsets),
                "block_starts": block_starts.astype(np.int32),
                "blocks": blocks,
            }
            yield pa.RecordBatch.from_pylist([segment], arrow_schema)
            tokens_written += len(token_ids)

    (
        docs.select(col("doc_id").cast("long"), "text", xxhash64("text").alias("tie"))
        .orderBy("doc_id", "tie")
        .mapInArrow(encode_segments, _SEGMENTS_SCHEMA)
        .write.options(
            **{"parquet.enable.dictionary": "false", "parquet.block.size": 16 << 20}
        )
        .parquet(f"{path}/segments", compression="none")
    )
    # An unpartitioned window is safe here because there is only one row per write task.
    preceding = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    (
        spark.read.schema(_SEGMENTS_SCHEMA)
        .parquet(f"{path}/segments")
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("n_tokens"))
        .select(
            "part",
            coalesce(F.sum("n_tokens").over(preceding), lit(0)).alias("part_start"),
        )
        .write.parquet(f"{path}/parts")
    )


def _decode_segment(
    segment: pa.StructScalar, id_range: tuple[int, int] | None
) -> pa.RecordBatch:
    """Return a segment's documents in `id_range`, decoding only the blocks that contain them."""
    doc_ids = segment["doc_ids"].values
    start, stop = 0, len(doc_ids)
    if id_range:
        non_null_ids = doc_ids.drop_null().to_numpy()
        start = doc_ids.null_count + non_null_ids.searchsorted(id_range[0], "left")
        stop = max(
            start, doc_ids.null_count + non_null_ids.searchsorted(id_range[1], "right")
        )
    offsets = lengths_to_offsets(segment["doc_lengths"].values.to_numpy())[
        start : stop + 1
    ]
    block_slice = slice(offsets[0] // pfor.BLOCK, -(-offsets[-1] // pfor.BLOCK))
    block_starts = segment["block_starts"].values.to_numpy()
    token_ids = pfor.decode(segment["blocks"].as_buffer(), block_starts[block_slice])
    return pa.record_batch(
        {
            "doc_id": doc_ids[start:stop],
            "start": segment["start"].as_py() + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "ids": serialize_ids(token_ids, offsets - block_slice.start * pfor.BLOCK),
        }
    )


def read_token_files(
    spark: SparkSession, path: str, id_range: tuple[int, int] | None = None
) -> DataFrame:
    """Read all stored documents, or only those with a `doc_id` in the inclusive `id_range`.

    `start` is the document's token offset in the stream, `n_tokens` includes the end token, and
    `ids` holds the token ids as little-endian uint32 values.
    """
    ship_library(spark)
    segments = spark.read.schema(_SEGMENTS_SCHEMA).parquet(f"{path}/segments")
    if id_range:
        low, high = id_range
        segments = segments.where(
            (col("last_doc_id") >= low) & (col("first_doc_id") <= high)
        )

    def decode_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for segment in batch.to_struct_array():
                yield _decode_segment(segment, id_range)

    # Small enough to broadcast: at most one row per shuffle partition of the write job.
    parts = broadcast(spark.read.schema(_PARTS_SCHEMA).parquet(f"{path}/parts"))
    return (
        segments.join(parts, "part")
        .withColumn("start", col("part_start") + col("start_in_part"))
        .select("start", "doc_ids", "doc_lengths", "block_starts", "blocks")
        .mapInArrow(decode_segments, _DOCUMENTS_SCHEMA)
    )
