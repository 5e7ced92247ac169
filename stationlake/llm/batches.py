"""Executor-side helpers for processing Arrow batches of text."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to offsets: the start of each segment, followed by the end of the last one."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def chunk_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Split ``weights`` into consecutive slices totalling at most ``max_weight``. An oversized element gets its own."""
    offsets, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_weight, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def chunk_by_bytes(
    texts: pa.Array, max_bytes: int, bytes_per_row: int = 0
) -> Iterator[slice]:
    """Split ``texts`` into slices of about ``max_bytes`` to bound task memory regardless of batch size."""
    return chunk_by_weight(
        pc.binary_length(texts).to_numpy() + bytes_per_row, max_bytes
    )


def flatten_binary_array(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of all ``texts``, and each text's offsets into it."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of :func:`flatten_binary_array`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def split_words(
    texts: pa.Array, separators: bytes
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split binary ``texts`` into ASCII-lowercased words. Return the words and each text's offsets into them."""
    padded = b" ".join([b"", *texts.to_pylist(), b""]).lower()
    in_word = np.frombuffer(
        padded.translate(bytes(code not in separators for code in range(256))), np.bool_
    )
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    word_bytes = np.frombuffer(padded.translate(None, separators), np.uint8)
    words = to_binary_array(
        word_bytes, lengths_to_offsets(boundaries[1::2] - boundaries[::2])
    )
    text_starts = lengths_to_offsets(pc.binary_length(texts).to_numpy() + 1)
    return words.dictionary_encode(), np.searchsorted(boundaries[::2], text_starts)
