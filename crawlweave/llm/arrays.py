"""NumPy helpers for ragged arrays: variable-length segments stored contiguously in one flat array."""

import numpy as np
import pyarrow as pa

# SplitMix64 constants: the state increment and the two finalizer multipliers.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to uint64 values. The mapping is bijective and platform-independent."""
    values = values ^ (values >> 30)
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def random_uint64(seeds: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return the pseudorandom uint64 at each index of the corresponding seed's SplitMix64 stream."""
    return mix64(seeds + (indices + 1).astype(np.uint64) * GOLDEN_GAMMA)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def owners(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each value in the flat array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first value in each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 data buffer and offsets of a string array. The array must not contain nulls."""
    _, offsets, data = (binary_array := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(
        offsets, np.int64, len(binary_array) + 1, 8 * binary_array.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one entry per segment, holding the segment's raw bytes."""
    buffers = [
        None,
        pa.py_buffer(offsets * values.itemsize),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def read_uint64_prefixes(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Read the first eight bytes of each span as a little-endian uint64, zero-padding shorter spans."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    sliding_windows = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    return sliding_windows[starts] & _LOW_BYTE_MASKS[np.minimum(ends - starts, 8)]


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all the bytes of each span."""
    hashes = random_uint64(
        mix64(read_uint64_prefixes(data, starts, ends)), ends - starts
    )
    long_spans = np.flatnonzero(ends - starts > 8)
    if len(long_spans):
        extra_block_counts = (ends[long_spans] - starts[long_spans] - 1) // 8
        span_idx = np.repeat(long_spans, extra_block_counts)
        block_idx = concat_ranges(1, extra_block_counts)
        block_hashes = random_uint64(
            mix64(
                read_uint64_prefixes(
                    data, starts[span_idx] + 8 * block_idx, ends[span_idx]
                )
            ),
            -block_idx,
        )
        hashes[long_spans] += np.add.reduceat(
            block_hashes, lengths_to_offsets(extra_block_counts)[:-1]
        )
    return hashes


def find_token_spans(
    is_word_byte: np.ndarray,
    offsets: np.ndarray,
    is_standalone: np.ndarray | bool = False,
) -> tuple[np.ndarray, ...]:
    """Return the token start offsets, token end offsets and token count per text.

    A token is a run of bytes flagged in ``is_word_byte``, or a single byte flagged in ``is_standalone``.
    """
    continues_token = np.zeros(len(is_word_byte) + 1, bool)
    np.logical_and(is_word_byte[1:], is_word_byte[:-1], out=continues_token[1:-1])
    continues_token[offsets] = False
    is_token_byte = is_word_byte | is_standalone
    starts = np.flatnonzero(is_token_byte & ~continues_token[:-1])
    return (
        starts,
        np.flatnonzero(is_token_byte & ~continues_token[1:]) + 1,
        np.diff(np.searchsorted(starts, offsets)),
    )
