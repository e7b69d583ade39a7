"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers, in independently decodable blocks.

Each block of 128 values has this little-endian layout:

    base u32 | width u8 | exceptions u8 | high_bytes u8 | 128 x `width` bits | exceptions x (position u8, high bits)

`base` is the block's minimum and is subtracted from every value. `width` is the bit width needed for a chosen
percentile of the block. Larger values store their low bits in the packed array and their high bits in the exception list.
"""

from __future__ import annotations

import math

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from loomcast.llm.arrays import lengths_to_offsets, is_run_start, concat_ranges

BLOCK_VALUES = 128
PERCENTILE = 90

_HEADER_DTYPE = np.dtype(
    [("base", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("high_bytes", "u1")]
)
_BYTES_PER_BIT = BLOCK_VALUES // 8


def encode(
    values: np.ndarray, percentile: float = PERCENTILE
) -> tuple[bytes, np.ndarray]:
    """Return the encoded blocks and the byte offset of each. The last block is padded with its own minimum."""
    if not len(values):
        return b"", np.zeros(0, np.int64)
    padding = np.full(
        -len(values) % BLOCK_VALUES,
        values[(len(values) - 1) // BLOCK_VALUES * BLOCK_VALUES :].min(),
    )
    blocks = (
        np.concatenate([values, padding]).astype(np.uint32).reshape(-1, BLOCK_VALUES)
    )
    headers = np.zeros(len(blocks), _HEADER_DTYPE)
    sorted_blocks = np.sort(blocks, axis=1)
    headers["base"] = bases = sorted_blocks[:, 0]
    headers["width"] = widths = _bit_lengths(
        sorted_blocks[:, math.ceil((BLOCK_VALUES - 1) * percentile / 100)] - bases
    )
    headers["high_bytes"] = high_bytes = (
        _bit_lengths(sorted_blocks[:, -1] - bases) - widths + 7
    ) // 8
    residuals = (blocks - bases[:, None]).astype(np.uint64)
    high_bits = residuals >> widths[:, None].astype(np.uint64)
    block_idx, positions = np.nonzero(high_bits)
    headers["exceptions"] = exception_counts = np.bincount(
        block_idx, minlength=len(blocks)
    )

    offsets = lengths_to_offsets(
        _HEADER_DTYPE.itemsize
        + _BYTES_PER_BIT * widths
        + exception_counts * (1 + high_bytes)
    )
    data = np.zeros(offsets[-1], np.uint8)
    starts = offsets[:-1]
    _sliding_byte_windows(data, _HEADER_DTYPE.itemsize)[starts] = headers.view(
        np.uint8
    ).reshape(len(blocks), -1)
    for width in np.unique(widths[widths > 0]).tolist():
        mask = widths == width
        _sliding_byte_windows(data, _BYTES_PER_BIT * width)[
            starts[mask] + _HEADER_DTYPE.itemsize
        ] = _pack_bits(residuals[mask], width)
    _, exception_offsets = _locate_exceptions(headers, starts)
    data[exception_offsets] = positions
    for byte in range(high_bytes.max()):
        mask = high_bytes[block_idx] > byte
        data[exception_offsets[mask] + 1 + byte] = (
            high_bits[block_idx[mask], positions[mask]] >> 8 * byte & 0xFF
        )
    return data.tobytes(), starts


def decode(blocks: bytes, block_starts: np.ndarray, start: int, end: int) -> np.ndarray:
    """Decode the values in the index range [`start`, `end`), reading only the blocks that contain them."""
    if end <= start:
        return np.zeros(0, np.uint32)
    data = np.frombuffer(blocks, np.uint8)
    starts = block_starts[start // BLOCK_VALUES : -(-end // BLOCK_VALUES)]
    headers = (
        _sliding_byte_windows(data, _HEADER_DTYPE.itemsize)[starts]
        .view(_HEADER_DTYPE)
        .ravel()
    )
    widths = headers["width"]
    values = np.zeros((len(starts), BLOCK_VALUES), np.uint32)
    for width in np.unique(widths[widths > 0]).tolist():
        mask = widths == width
        values[mask] = _unpack_bits(
            _sliding_byte_windows(data, _BYTES_PER_BIT * width)[
                starts[mask] + _HEADER_DTYPE.itemsize
            ],
            width,
        )
    block_idx, exception_offsets = _locate_exceptions(headers, starts)
    for byte in range(headers["high_bytes"].max()):
        mask = headers["high_bytes"][block_idx] > byte
        patch_blocks = block_idx[mask]
        patch_offsets = exception_offsets[mask]
        values[patch_blocks, data[patch_offsets]] |= (
            data[patch_offsets + 1 + byte].astype(np.uint32)
            << widths[patch_blocks] + 8 * byte
        )
    values += headers["base"][:, None]
    return values.ravel()[start % BLOCK_VALUES :][: end - start]


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1].astype(np.int64)


def _sliding_byte_windows(data: np.ndarray, length: int) -> np.ndarray:
    """Return a view whose row i is the `length` bytes starting at offset i."""
    return sliding_window_view(data, length, writeable=data.flags.writeable)


def _locate_exceptions(
    headers: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the block index and byte offset of each exception entry."""
    widths, counts, high_bytes = (
        headers[name].astype(np.int64) for name in ("width", "exceptions", "high_bytes")
    )
    block_idx = np.repeat(np.arange(len(starts)), counts)
    list_offsets = starts + _HEADER_DTYPE.itemsize + _BYTES_PER_BIT * widths
    return block_idx, list_offsets[block_idx] + concat_ranges(
        np.zeros_like(counts), counts
    ) * (1 + high_bytes[block_idx])


def _layout(width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each block value's 64-bit word index and bit offset, and the indices of values straddling two words."""
    word_idx, shift = np.divmod(np.arange(BLOCK_VALUES) * width, 64)
    return word_idx, shift.astype(np.uint64), np.flatnonzero(shift + width > 64)


def _pack_bits(values: np.ndarray, width: int) -> np.ndarray:
    word_idx, shift, straddling = _layout(width)
    low_bits = values & 2**width - 1
    words = np.bitwise_or.reduceat(
        low_bits << shift, np.flatnonzero(is_run_start(word_idx)), axis=1
    )
    words[:, word_idx[straddling] + 1] |= (
        low_bits[:, straddling] >> 64 - shift[straddling]
    )
    return words.astype("<u8", order="C", copy=False).view(np.uint8)


def _unpack_bits(packed: np.ndarray, width: int) -> np.ndarray:
    word_idx, shift, straddling = _layout(width)
    words = packed.view("<u8")
    values = words.take(word_idx, axis=1) >> shift
    values[:, straddling] |= (
        words[:, word_idx[straddling] + 1] << 64 - shift[straddling]
    )
    return values & 2**width - 1
