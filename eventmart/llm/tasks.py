"""Helpers for running vectorised code on slices of a text column inside Spark tasks."""

import io
import zipfile
from collections.abc import Callable, Iterator, Mapping
from pathlib import Path
from typing import Any
from uuid import uuid4
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import eventmart
from eventmart.llm.arrays import lengths_to_offsets
from eventmart.llm.columns import expand_struct
from eventmart.sources.scratch import get_scratch_root

# Sized so that the intermediate arrays for a slice fit in the CPU cache.
SLICE_BYTES = 1 << 19

_shipped_to = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Ship this package to the executors so they can import it without having it installed."""
    sc = spark.sparkContext
    package_dir = Path(eventmart.__file__).parent
    # A package imported from an archive was already distributed through `--py-files`.
    if sc in _shipped_to or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    zip_path = (
        get_scratch_root(spark) / f"{package_dir.name}-{uuid4().hex}.zip"
    ).qualified()
    zip_path.write_bytes(buffer.getvalue())
    sc.addPyFile(zip_path.hadoop_path.toUri().toString())
    _shipped_to.add(sc)


def _raise_mmap_threshold() -> None:
    """Allocate and free a large block so glibc reuses heap memory for smaller ones, avoiding mmap."""
    np.empty(30 << 20, np.uint8)


def iter_slices(
    texts: pa.Array, max_bytes: int = SLICE_BYTES, max_rows: int | None = None
) -> Iterator[slice]:
    """Split a batch into slices of whole rows. A text over `max_bytes` gets its own slice."""
    _raise_mmap_threshold()
    offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        max_stop = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        )
        stop = max(start + 1, min(max_stop, start + (max_rows or len(texts))))
        yield slice(start, stop)
        start = stop


def with_arrow_columns(
    df: DataFrame,
    compute: Callable[..., Mapping[str, Any]],
    schema: str,
    *inputs: Column | str,
    max_bytes: int = SLICE_BYTES,
    max_rows: int | None = None,
) -> DataFrame:
    """Add the columns in `schema` by applying `compute` to Arrow slices of `inputs`.

    The first input is the text column used to size the slices. Only the input columns leave the
    JVM, and there is no shuffle.
    """
    ship_library(df.sparkSession)
    return_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(return_type)

    @arrow_udf(return_type)
    def compute_udf(*columns: pa.Array) -> pa.Array:
        batches = [
            pa.RecordBatch.from_pydict(
                compute(*(col[row_slice] for col in columns)), arrow_schema
            )
            for row_slice in iter_slices(columns[0], max_bytes, max_rows)
        ]
        return pa.concat_batches(batches).to_struct_array()

    return expand_struct(df, compute_udf(*inputs))
