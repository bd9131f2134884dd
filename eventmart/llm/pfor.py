"""Patched frame-of-reference (PFOR) encoding of uint32 values (Zukowski et al., ICDE 2006).

Values are encoded in blocks of 128. The last block is padded with its final value. Block layout:

    minimum      4 bytes, little-endian: subtracted from every value to give its delta
    width        1 byte: number of bits packed per delta
    exceptions   1 byte: number of deltas that need more than `width` bits
    high_bytes   1 byte: number of bytes used for each exception's high bits
    packed bits  `width` bit planes of 16 bytes; plane `b` holds bit `b` of all 128 deltas
    positions    1 byte per exception
    high bits    `high_bytes` bytes per exception, little-endian

Given the index of block offsets, each block can be decoded independently.
"""

import math

import numpy as np

from eventmart.llm.arrays import lengths_to_offsets, ranges

BLOCK = 128

_PLANE_BYTES = BLOCK // 8
_HEADER = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("high_bytes", "u1")]
)


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1]


def _section_sizes(headers: np.ndarray) -> np.ndarray:
    """Return the byte sizes of each block's header, packed bits, positions and high bits."""
    width, exceptions, high_bytes = (
        headers[name].astype(np.int64) for name in _HEADER.names[1:]
    )
    header_sizes = np.full(len(headers), _HEADER.itemsize)
    return np.stack(
        [header_sizes, width * _PLANE_BYTES, exceptions, exceptions * high_bytes]
    )


def _section_indices(headers: np.ndarray, block_starts: np.ndarray) -> list[np.ndarray]:
    sizes = _section_sizes(headers)
    return list(map(ranges, block_starts + sizes.cumsum(axis=0) - sizes, sizes))


def _used_planes(headers: np.ndarray) -> np.ndarray:
    return np.arange(headers["width"].max(initial=0)) < headers["width"][:, None]


def _used_high_bytes(headers: np.ndarray) -> np.ndarray:
    return (
        np.arange(4) < np.repeat(headers["high_bytes"], headers["exceptions"])[:, None]
    )


def encode(values: np.ndarray, percentile: float = 90) -> tuple[bytes, np.ndarray]:
    """Return encoded blocks and byte offsets. A block's width fits `percentile`% of its values."""
    if not len(values):
        return b"", np.zeros(0, np.int64)
    blocks = np.pad(values.astype("<u4"), (0, -len(values) % BLOCK), "edge").reshape(
        -1, BLOCK
    )
    sorted_blocks = np.sort(blocks, axis=1)
    minimum = sorted_blocks[:, 0]
    cutoff = sorted_blocks[:, math.ceil(BLOCK * percentile / 100) - 1]
    deltas = blocks - minimum[:, None]

    headers = np.zeros(len(blocks), _HEADER)
    headers["minimum"], headers["width"] = minimum, _bit_lengths(cutoff - minimum)
    high_bits = (deltas >> headers["width"][:, None]).ravel()
    exception_idx = np.flatnonzero(high_bits > 0)
    headers["exceptions"] = np.bincount(exception_idx // BLOCK, minlength=len(blocks))
    headers["high_bytes"] = (
        _bit_lengths(sorted_blocks[:, -1] - minimum) - headers["width"] + 7
    ) // 8

    plane_mask = _used_planes(headers)
    planes = np.zeros((*plane_mask.shape, _PLANE_BYTES), np.uint8)
    for bit in range(plane_mask.shape[1]):
        if bit % 8 == 0:
            byte = (deltas >> bit).astype(np.uint8)
        planes[:, bit] = np.packbits(byte & (1 << bit % 8)).reshape(-1, _PLANE_BYTES)

    sections = (
        headers.view(np.uint8),
        planes[plane_mask].ravel(),
        exception_idx % BLOCK,
        high_bits[exception_idx]
        .view(np.uint8)
        .reshape(-1, 4)[_used_high_bytes(headers)],
    )
    offsets = lengths_to_offsets(_section_sizes(headers).sum(axis=0))
    encoded = np.empty(offsets[-1], np.uint8)
    for indices, section in zip(_section_indices(headers, offsets[:-1]), sections):
        encoded[indices] = section
    return encoded.tobytes(), offsets[:-1]


def decode(encoded: bytes, block_starts: np.ndarray) -> np.ndarray:
    """Decode the blocks at the given byte offsets, returning 128 values per block."""
    data = np.frombuffer(encoded, np.uint8)
    block_starts = block_starts.astype(np.int64)
    headers = (
        data[block_starts[:, None] + np.arange(_HEADER.itemsize)].ravel().view(_HEADER)
    )
    _, packed, positions, high_bits = map(
        data.take, _section_indices(headers, block_starts)
    )

    plane_mask = _used_planes(headers)
    planes = np.zeros((*plane_mask.shape, _PLANE_BYTES), np.uint8)
    planes[plane_mask] = packed.reshape(-1, _PLANE_BYTES)
    values = np.repeat(headers["minimum"], BLOCK)
    for start_bit in range(0, plane_mask.shape[1], 8):
        byte = np.zeros(len(values), np.uint8)
        for bit in range(start_bit, min(start_bit + 8, plane_mask.shape[1])):
            byte |= np.unpackbits(planes[:, bit]) * np.uint8(1 << bit - start_bit)
        values += byte.astype(np.uint32) << start_bit

    patches = np.zeros((len(positions), 4), np.uint8)
    patches[_used_high_bytes(headers)] = high_bits
    block_idx = np.repeat(np.arange(len(headers)), headers["exceptions"])
    values[block_idx * BLOCK + positions] += (
        patches.ravel().view("<u4") << headers["width"][block_idx]
    )
    return values
