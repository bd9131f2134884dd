"""Vectorised word and line splitting over the UTF-8 bytes of a batch of texts."""

import re
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from eventmart.llm.arrays import (
    splitmix64,
    lengths_to_offsets,
    owners,
    ranges,
    row_sums,
)

# Word character classes: any byte except ASCII whitespace, or except ASCII non-alphanumerics.
NON_SPACE = r"[^\x20\x09-\x0D]"
ALPHANUMERIC = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@cache
def _class_table(patterns: tuple[str, ...]) -> bytes:
    def get_class_id(char: str) -> int:
        return next(
            (n for n, pattern in enumerate(patterns, 1) if re.match(pattern, char)), 0
        )

    return bytes(get_class_id(chr(byte)) for byte in range(256))


def string_array(raw: bytes, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow array from the concatenated strings in `raw`."""
    offsets_buffer = pa.py_buffer(np.ascontiguousarray(offsets, np.int64))
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, offsets_buffer, pa.py_buffer(raw)
    )


class TextBatch:
    """Texts concatenated in one buffer, each followed by `terminator`. Nulls are treated as empty.

    If `lower` is set, only the ASCII letters A to Z are lowercased.
    """

    def __init__(self, texts: pa.Array, lower: bool = False, terminator: str = "\n"):
        texts = texts.cast(pa.string()).fill_null("")
        terminated = pc.binary_join_element_wise(texts, "", terminator)
        self.offsets = lengths_to_offsets(pc.binary_length(terminated).to_numpy())
        size = int(self.offsets[-1])
        raw = terminated.buffers()[2][:size].to_pybytes() if size else b""
        self.raw = raw.lower() if lower else raw
        self.bytes = np.frombuffer(self.raw, np.uint8)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def classes(self, *patterns: str) -> np.ndarray:
        """Return the 1-based index of the first pattern matching each byte, or 0 if none match."""
        return np.frombuffer(self.raw.translate(_class_table(patterns)), np.uint8)

    def words(self, char_class: str) -> "Spans":
        """Return the maximal runs of `char_class`, which must not match the terminator."""
        boundaries = np.flatnonzero(
            np.diff(self.classes(char_class).view(bool), prepend=False)
        )
        return Spans(self, boundaries[0::2].copy(), boundaries[1::2].copy())

    def lines(self) -> "Spans":
        """Split the texts on line feeds. Every text has at least one line."""
        ends = np.flatnonzero(self.bytes == ord("\n"))
        return Spans(self, np.r_[0, ends + 1][:-1], ends)

    @cached_property
    def _lanes(self) -> np.ndarray:
        return np.ndarray(len(self.raw) + 1, "<u8", self.raw + bytes(8), strides=(1,))

    def load(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Read the first eight bytes of each span as a zero-padded little-endian uint64."""
        return self._lanes[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")

    def code_points_before(
        self, positions: np.ndarray, text_idx: np.ndarray
    ) -> np.ndarray:
        """Convert byte positions to code point offsets within the texts indexed by `text_idx`."""
        continuations = np.flatnonzero((self.bytes & 0xC0) == 0x80)
        starts = self.offsets[text_idx]
        return (
            positions
            - starts
            - (
                continuations.searchsorted(positions)
                - continuations.searchsorted(starts)
            )
        )


@dataclass(frozen=True)
class Spans:
    """Sorted, non-overlapping byte ranges within a `TextBatch`."""

    texts: TextBatch
    starts: np.ndarray
    ends: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def lengths(self) -> np.ndarray:
        return self.ends - self.starts

    @cached_property
    def offsets(self) -> np.ndarray:
        """The number of spans before each text, followed by the total span count."""
        return self.starts.searchsorted(self.texts.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        return owners(self.offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each span's full contents, regardless of length."""
        hashes = splitmix64(
            self.texts.load(self.starts, self.lengths)
        ) + self.lengths.view(np.uint64)
        long_idx = np.flatnonzero(self.lengths > 8)
        n_chunks = (self.lengths[long_idx] - 1) // 8
        span_idx = np.repeat(long_idx, n_chunks)
        byte_offsets = 8 * ranges(1, n_chunks)
        chunks = self.texts.load(
            self.starts[span_idx] + byte_offsets, self.lengths[span_idx] - byte_offsets
        )
        hashes[long_idx] += row_sums(
            splitmix64(chunks + splitmix64(byte_offsets)), lengths_to_offsets(n_chunks)
        )
        return hashes

    def strings(self) -> pa.Array:
        boundaries = np.r_[0, np.column_stack([self.starts, self.ends]).ravel()]
        return string_array(self.texts.raw, boundaries).take(
            np.arange(1, 2 * len(self), 2)
        )
