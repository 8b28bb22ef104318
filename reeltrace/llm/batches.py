"""Array helpers for tasks that process text in Arrow batches."""

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 512 * 1024
CHUNK_ROWS = 256


class TokenizedTexts(NamedTuple):
    """Flattened, dictionary-encoded tokens for a batch of texts. Text ``i`` has ``codes[bounds[i]:bounds[i + 1]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose ``sizes`` sum to at most ``limit``. An oversized element gets its own slice."""
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(ends, ends[start] - sizes[start] + limit, "right")),
        )
        yield slice(start, stop)
        start = stop


def pieces(
    texts: pa.Array, max_bytes: int = CHUNK_BYTES, max_rows: int = CHUNK_ROWS
) -> Iterator[slice]:
    """Return slices that chunk ``texts`` on row boundaries, to limit the memory used by per-character arrays."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    return slice_by_size(np.maximum(sizes, max(1, max_bytes // max_rows)), max_bytes)


def rebatch(
    batches: Iterator[pa.RecordBatch], max_bytes: int, max_rows: int
) -> Iterator[pa.RecordBatch]:
    """Regroup ``batches`` of any size into full chunks, sized by applying ``pieces`` to the ``text`` column."""
    pending = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        *full_batches, remainder = (
            combined[chunk] for chunk in pieces(combined["text"], max_bytes, max_rows)
        )
        pending = [remainder]
        yield from full_batches
    yield from pending
    # Python workers are reused across tasks and would otherwise retain this memory while idle.
    pa.default_memory_pool().release_unused()


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment ``sizes`` to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def bounds_to_parent_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment offsets in ``bounds``."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``sizes``."""
    bounds = sizes_to_bounds(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash each unsigned 64-bit value with the SplitMix64 finalizer."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def decode_texts(texts: pa.Array) -> list[str]:
    """Decode ``texts`` to strings. Nulls become empty strings, and invalid UTF-8 becomes replacement characters."""
    return [
        (raw or b"").decode(errors="replace")
        for raw in texts.cast(pa.large_binary()).to_pylist()
    ]


def map_characters(
    texts: list[str], encode_char: Callable[[str], int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return every character's code and the text offsets, calling ``encode_char`` once per distinct character."""
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(
        np.intp
    )
    lookup_table = np.bincount(code_points)
    distinct_code_points = np.flatnonzero(lookup_table)
    lookup_table[distinct_code_points] = [
        encode_char(chr(code_point)) for code_point in distinct_code_points
    ]
    return lookup_table[code_points], sizes_to_bounds(
        np.fromiter(map(len, texts), np.int64, len(texts))
    )


def build_word_byte_mask(word_pattern: str) -> np.ndarray:
    """Build a mask of the byte values that belong to words. The pattern's delimiters must all be ASCII."""
    return np.array(
        [bool(re.fullmatch(word_pattern, chr(value))) for value in range(256)]
    )


def split_words(texts: pa.Array, word_byte_mask: np.ndarray) -> TokenizedTexts:
    """Tokenize ``texts`` into ASCII-lowercased runs of ``word_byte_mask`` bytes. Each distinct word gets a unique code."""
    lowered = pc.ascii_lower(texts.fill_null("")).cast(pa.large_binary())
    _, offset_buffer, data_buffer = lowered.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        lowered.offset : lowered.offset + len(lowered) + 1
    ]
    data = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]

    is_word_byte = word_byte_mask[data]
    is_word_start = is_word_byte.copy()
    is_word_start[1:] &= ~is_word_byte[:-1]
    text_starts = offsets[offsets < len(data)]
    is_word_start[text_starts] = is_word_byte[text_starts]

    word_bytes = data[is_word_byte]
    word_offsets = np.append(
        np.flatnonzero(is_word_start[is_word_byte]), len(word_bytes)
    )
    words = pa.Array.from_buffers(
        pa.large_binary(),
        len(word_offsets) - 1,
        [None, pa.py_buffer(word_offsets), pa.py_buffer(word_bytes)],
    )
    encoded = words.dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.int64)
    return TokenizedTexts(
        encoded.dictionary,
        codes,
        np.searchsorted(np.flatnonzero(is_word_start), offsets),
    )
