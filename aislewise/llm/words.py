"""Vectorised word tokenization and hashing for batches of texts.

A word is a run of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_extract_all

from aislewise.llm.batches import (
    sliding_uint64,
    lengths_to_offsets,
    concat_ranges,
    splitmix64,
)
from aislewise.llm.expressions import ascii_lower

_SPACE = ord(" ")
_NORMALISATION_TABLE = bytes(
    c if c > 127 or chr(c).isalnum() else _SPACE for c in range(256)
).lower()
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(9)], dtype=np.uint64
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def word_array(text: Column) -> Column:
    """Split text into an array of words, using the same tokenization as `HashedWords`."""
    return regexp_extract_all(
        ascii_lower(text), lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), 0
    )


@dataclass(frozen=True)
class HashedWords:
    """Word hashes for a batch of texts. Text `i` spans `hashes[offsets[i]:offsets[i + 1]]`."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes], stem_bytes: int | None = None) -> Self:
        """Tokenize UTF-8 texts and hash each word, truncated to `stem_bytes` bytes if given."""
        data = b" ".join([b"", *texts, b""]).translate(_NORMALISATION_TABLE)
        is_word_byte = np.frombuffer(data, np.uint8) != _SPACE
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        starts = boundaries[::2]
        lengths = boundaries[1::2] - boundaries[::2]
        if stem_bytes:
            lengths = np.minimum(lengths, stem_bytes)

        blocks = sliding_uint64(data)
        hashes = splitmix64(blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        long_word_idx = np.flatnonzero(lengths > 8)
        tail_block_counts = (lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, tail_block_counts)
        byte_offsets = 8 * concat_ranges(1, tail_block_counts)
        tail_blocks = (
            blocks[starts[word_idx] + byte_offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - byte_offsets, 8)]
        )
        np.add.at(
            hashes,
            word_idx,
            splitmix64(tail_blocks + byte_offsets.astype(np.uint64) * _HASH_MULTIPLIER),
        )
        return cls(
            hashes,
            np.searchsorted(
                starts, lengths_to_offsets([len(text) + 1 for text in texts])
            ),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)

    def shingles(self, size: int) -> Self:
        """Return a rolling hash for every `size` consecutive words of each text, in order."""
        num_windows = max(len(self.hashes) - size + 1, 0)
        rolling_hashes = self.hashes[:num_windows]
        for shift in range(1, size):
            rolling_hashes = (
                rolling_hashes * _HASH_MULTIPLIER
                + self.hashes[shift : shift + num_windows]
            )
        counts = np.maximum(self.counts - size + 1, 0)
        return type(self)(
            rolling_hashes[concat_ranges(self.offsets[:-1], counts)],
            lengths_to_offsets(counts),
        )

    def slots(self, num_features: int) -> np.ndarray:
        """Return each word's index in a hashed feature vector of length `num_features`."""
        return ((self.hashes >> 32) * np.uint64(num_features) >> 32).astype(np.int64)
