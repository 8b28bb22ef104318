"""Word shingle sets for a batch of texts, hashed for sketching or dictionary-encoded for exact comparison."""

import hashlib
import itertools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from reeltrace.llm.batches import (
    TokenizedTexts,
    sizes_to_bounds,
    bounds_to_parent_indices,
    concat_ranges,
    splitmix64,
    split_words,
    build_word_byte_mask,
)

WORD = r"[^\x20\x09-\x0D]+"

_WORD_BYTE_MASK = build_word_byte_mask(WORD)


class Sets(NamedTuple):
    """Sets stored in one flat array. Set ``i`` is ``elements[bounds[i]:bounds[i + 1]]``, in ascending order."""

    elements: np.ndarray
    bounds: np.ndarray

    def digests(self) -> list[bytes]:
        """Return a 128-bit fingerprint of each set."""
        return [
            hashlib.sha256(self.elements[low:high]).digest()[:16]
            for low, high in itertools.pairwise(self.bounds)
        ]

    def parities(self) -> list[bytes]:
        """Return a parity bitmap for each set of hashes, in which every element flips one bit.

        The length is a power of two, with two to four bits per element and a minimum of 64. XORing the two halves of a
        bitmap gives the half-length bitmap of the same set.
        """
        widths = 1 << np.ceil(np.log2(np.maximum(2 * np.diff(self.bounds), 64))).astype(
            np.int64
        )
        starts = sizes_to_bounds(widths)
        set_ids = bounds_to_parent_indices(self.bounds)
        bit_indices = starts[set_ids] + (
            self.elements.view(np.int64) & (widths[set_ids] - 1)
        )
        bits = np.packbits(np.bincount(bit_indices, minlength=starts[-1]) & 1)
        return [
            bits[low:high].tobytes() for low, high in itertools.pairwise(starts // 8)
        ]

    def overlaps(self, set_id: int, other_ids: np.ndarray) -> np.ndarray:
        """Return the intersection size of set ``set_id`` with each set in ``other_ids``, which must be non-empty."""
        sizes = self.bounds[other_ids + 1] - self.bounds[other_ids]
        set_elements = self.elements[self.bounds[set_id] : self.bounds[set_id + 1]]
        is_shared = np.isin(
            self.elements[concat_ranges(self.bounds[other_ids], sizes)],
            set_elements,
            kind="table",
        )
        return np.add.reduceat(is_shared, sizes_to_bounds(sizes)[:-1], dtype=np.int64)


def hashed_shingles(texts: pa.Array, width: int) -> Sets:
    """Return each text's ``width``-word shingles as 64-bit hashes that are stable across batches."""
    words = split_words(texts, _WORD_BYTE_MASK)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, [*words.vocabulary.to_pylist(), b""]), np.uint64
    )
    counts = _shingle_counts(words, width)
    hashes = np.zeros(counts.sum(), np.uint64)
    for codes in _columns(words, counts, width):
        hashes = splitmix64(hashes + word_hashes[codes])
    return _build_distinct_sets(hashes, counts)


def numbered_shingles(texts: pa.Array, width: int) -> Sets:
    """Dictionary-encode each text's ``width``-word shingles as ids that are collision-free within the batch."""
    words = split_words(texts, _WORD_BYTE_MASK)
    counts = _shingle_counts(words, width)
    shingle_ids = np.zeros(counts.sum(), np.int64)
    for codes in _columns(words, counts, width):
        shingle_ids = (
            pa.array(shingle_ids << 32 | codes)
            .dictionary_encode()
            .indices.to_numpy()
            .astype(np.int64)
        )
    return _build_distinct_sets(shingle_ids, counts)


def have_equal_shingles(
    texts: pa.Array, other_texts: pa.Array, width: int
) -> np.ndarray:
    """Check element-wise whether ``texts`` and ``other_texts`` have identical shingle sets."""
    sets = numbered_shingles(pa.concat_arrays([texts, other_texts]), width)
    shingles = np.split(sets.elements, sets.bounds[1:-1])
    return np.fromiter(
        map(np.array_equal, shingles[: len(texts)], shingles[len(texts) :]),
        bool,
        len(texts),
    )


def _shingle_counts(words: TokenizedTexts, width: int) -> np.ndarray:
    lengths = np.diff(words.bounds)
    return np.maximum(lengths - width + 1, np.minimum(lengths, 1))


def _columns(
    words: TokenizedTexts, counts: np.ndarray, width: int
) -> Iterator[np.ndarray]:
    """Yield the word codes at each shingle position, padding short texts with an out-of-vocabulary code."""
    starts = concat_ranges(words.bounds[:-1], counts)
    ends = np.repeat(words.bounds[1:], counts)
    for offset in range(width):
        yield np.where(
            starts + offset < ends,
            words.codes.take(starts + offset, mode="clip"),
            len(words.vocabulary),
        )


def _build_distinct_sets(values: np.ndarray, counts: np.ndarray) -> Sets:
    bounds = sizes_to_bounds(counts)
    for low, high in itertools.pairwise(bounds):
        values[low:high].sort()
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    is_first[bounds[bounds < len(values)]] = True
    return Sets(values[is_first], np.searchsorted(np.flatnonzero(is_first), bounds))
