"""Word boundaries and 64-bit word hashes of many texts at once, with NumPy.

Used inside Arrow batches; no Python object is made per word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BLANK = np.zeros(256, bool)
_BLANK[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
#: A random number for each byte value at each place modulo 64, drawn from a fixed seed.
_TABLE = np.random.Generator(np.random.PCG64(20_24)).integers(0, 2**64, (64, 256), np.uint64).ravel()
_BLOCK = 1 << 18


def mix(a: np.ndarray, b: np.ndarray | np.uint64) -> np.ndarray:
    """A well-spread hash of ordered pairs of 64-bit values."""
    with np.errstate(over="ignore"):
        x = a * np.uint64(0x9E3779B97F4A7C15) + (b ^ np.uint64(0xD6E8FEB86659FD93)) * np.uint64(0xC2B2AE3D27D4EB4F)
        x ^= x >> np.uint64(32)
        x *= np.uint64(0xD6E8FEB86659FD93)
        x ^= x >> np.uint64(29)
    return x


def text_chunks(texts: pa.Array, most_bytes: int = 1 << 19) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets) of consecutive rows with at most ``most_bytes``
    of text together, or a single longer text.  NULL counts as empty.  Chunks this small
    keep the arrays made from them in the processor's cache."""
    texts = pa.compute.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        end = int(np.searchsorted(offsets, offsets[first] + most_bytes, "right")) - 1
        end = min(max(end, first + 1), len(texts))
        at = offsets[first:end + 1]
        yield first, end, data[at[0]:at[-1]], at - at[0]
        first = end


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte starts and ends of the words of all texts, and where each text's words
    begin (one more entry than texts)."""
    solid = ~_BLANK[data]
    before, after = np.empty_like(solid), np.empty_like(solid)
    if len(data):
        before[0], after[-1] = False, False
        before[1:], after[:-1] = solid[:-1], solid[1:]
        inner = offsets[(offsets > 0) & (offsets < len(data))]
        before[inner], after[inner - 1] = False, False
    starts, ends = np.flatnonzero(solid & ~before), np.flatnonzero(solid & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes: the sum of a random number per byte and place."""
    out = np.empty(len(starts), np.uint64)
    first = 0
    with np.errstate(over="ignore"):
        while first < len(starts):  # in blocks, so that memory follows the block, not the text
            end = max(int(np.searchsorted(ends, starts[first] + _BLOCK, "right")), first + 1)
            lengths = ends[first:end] - starts[first:end]
            at = np.cumsum(lengths) - lengths
            place = np.arange(int(lengths.sum())) - np.repeat(at, lengths)
            byte = data[place + np.repeat(starts[first:end], lengths)]
            value = _TABLE[((place & 63) << 8) | byte]
            far = np.flatnonzero(place > 63)
            value[far] = mix(value[far], (place[far] >> 6).astype(np.uint64))
            out[first:end] = mix(np.add.reduceat(value, at), lengths.astype(np.uint64))
            first = end
    return out
