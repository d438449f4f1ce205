"""Words as all corpus operators see them: runs of bytes between ASCII blanks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_BLANK = np.zeros(256, dtype=bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True

_SLICE_BYTES = 4 << 20


def slices(batch: pa.RecordBatch, texts: pa.Array) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of a batch whose ``texts`` hold about 4 MB, or one longer text."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // _SLICE_BYTES
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for start, end in zip(edges, edges[1:]):
        if end > start:
            yield batch.slice(start, end - start)


def utf8(column) -> list[bytes]:
    """The UTF-8 bytes of an Arrow text column; null texts count as empty."""
    return [b"" if x is None else x for x in column.cast("binary").to_pylist()]


def split_words(raw: bytes) -> list[bytes]:
    """Words ``[^\\x20\\x09-\\x0D]+`` in order (what ``bytes.split`` splits on)."""
    return raw.split()


def word_spans(raw: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Byte positions at which the words of :func:`split_words` start and end."""
    inside = np.concatenate(([False], ~_BLANK[np.frombuffer(raw, np.uint8)], [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def hash_words(words: list[bytes], seed: int = 0) -> np.ndarray:
    """One 64-bit hash for each word."""
    return np.fromiter((xxhash.xxh3_64_intdigest(w, seed) for w in words), np.uint64, len(words))
