"""Tokenization and n-gram hashing for batches of texts, using flat arrays. Runs on executors."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Per-word and per-character arrays are much larger than the text, so batches are processed in chunks of this size.
PART_BYTES = 1 << 20


def chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into consecutive slices. Each slice's total size, excluding its last item, is below `limit`."""
    chunk_ids = (np.cumsum(sizes) - sizes) // limit
    bounds = [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(sizes)]
    return (slice(start, stop) for start, stop in pairwise(bounds))


def text_chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Return slices of about `PART_BYTES` each, without splitting any text."""
    return chunk_slices(pc.binary_length(texts).fill_null(0).to_numpy(), PART_BYTES)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the half-open ranges `[start, start + size)`."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def lists(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build a list array from flat `values`, with one list per pair of adjacent offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Much faster than `np.unique` for hashes."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def combine_hashes(columns: Sequence[np.ndarray], seed: int) -> np.ndarray:
    """Combine several hash columns into one 64-bit hash per row. The result depends on column order."""
    state = np.uint64(seed)
    for column in columns:
        state = (state ^ column) * np.uint64(0x9E3779B97F4A7C15)
        state ^= state >> np.uint64(29)
    return state


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded tokenized texts. The words of text `i` are `vocabulary[codes[offsets[i]:offsets[i + 1]]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize on ASCII whitespace. Null texts are treated as empty."""
        words = pc.ascii_split_whitespace(texts.fill_null(""))
        encoded = words.flatten().dictionary_encode()
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), words.offsets.to_numpy()
        ).spelled(encoded.dictionary)

    def spelled(self, vocabulary: pa.Array) -> "Words":
        """Return a copy with each word replaced by its entry in `vocabulary`, dropping words that become empty."""
        is_nonempty = (pc.binary_length(vocabulary).to_numpy() > 0)[self.codes]
        return Words(
            vocabulary,
            self.codes[is_nonempty],
            sizes_to_offsets(is_nonempty)[self.offsets],
        )

    def stems(self, length: int) -> "Words":
        """Return a copy with each word truncated to its first `length` code points."""
        encoded = pc.utf8_slice_codeunits(
            self.vocabulary, 0, length
        ).dictionary_encode()
        return Words(
            encoded.dictionary, encoded.indices.to_numpy()[self.codes], self.offsets
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for each word of each text."""
        vocab_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )[self.codes]

    def grams(
        self, hashes: np.ndarray, word_offsets: Sequence[int]
    ) -> list[np.ndarray]:
        """Return each text's n-gram hashes, combining the words at `word_offsets` from every start position that fits.

        For example, `(0, 1, 2)` gives trigrams and `(0, 2)` gives bigrams that skip one word.
        """
        max_offset = word_offsets[-1]
        count = max(len(hashes) - max_offset, 0)
        ngram_hashes = combine_hashes(
            [hashes[offset : offset + count] for offset in word_offsets],
            seed=max_offset,
        )
        return [
            ngram_hashes[start : max(start, stop - max_offset)]
            for start, stop in pairwise(self.offsets.tolist())
        ]
