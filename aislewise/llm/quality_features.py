"""Fixed-width feature vectors of byte, word and repetition statistics for each text."""

import numpy as np

from aislewise.llm.words import HashedWords

_WORD_SLOTS = 512

# Character classes that are counted in addition to the individual bytes.
_BYTE_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b"#*$%&|<>@^_~=+{}[]\\/",
    b"!?",
    b".,;:",
    b" \t\r\n",
)

# Sparse features are mostly noise, so they are scaled down relative to the summary features.
_WORD_SCALE = 0.5
_SUMMARY_SCALE = 2.0


def quality_features(texts: list[bytes]) -> np.ndarray:
    """Return one feature row per text. Frequencies are square-rooted to stabilise their variance."""
    byte_counts = np.array(
        [np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in texts]
    )
    byte_freqs = _normalise_rows(byte_counts)
    words = HashedWords.of(texts)
    flat_indices = words.owners * _WORD_SLOTS + words.slots(_WORD_SLOTS)
    word_counts = np.bincount(flat_indices, minlength=len(texts) * _WORD_SLOTS).reshape(
        len(texts), -1
    )
    summaries = [
        *(
            np.sqrt(byte_freqs[:, list(byte_class)].sum(axis=1))
            for byte_class in _BYTE_CLASSES
        ),
        *(_repeated_token_ratio(words.shingles(size)) for size in (1, 2, 4)),
        _consecutive_repeat_ratio(words),
        np.log1p(words.counts) / 20,
    ]
    columns = [
        _SUMMARY_SCALE * np.column_stack(summaries),
        np.sqrt(byte_freqs),
        _WORD_SCALE * np.sqrt(_normalise_rows(word_counts)),
    ]
    return np.hstack(columns, dtype=np.float32)


def _normalise_rows(counts: np.ndarray) -> np.ndarray:
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def _repeated_token_ratio(tokens: HashedWords) -> np.ndarray:
    """Return the fraction of each text's tokens that also occur earlier in that text."""
    keys = np.sort(tokens.owners << 32 | (tokens.hashes >> 32).astype(np.int64))
    repeats = keys[1:][keys[1:] == keys[:-1]] >> 32
    return np.bincount(repeats, minlength=len(tokens.counts)) / np.maximum(
        tokens.counts, 1
    )


def _consecutive_repeat_ratio(words: HashedWords) -> np.ndarray:
    """Return the fraction of each text's words that equal the preceding word."""
    text_ids = words.owners
    repeats = text_ids[1:][
        (words.hashes[1:] == words.hashes[:-1]) & (text_ids[1:] == text_ids[:-1])
    ]
    return np.bincount(repeats, minlength=len(words.counts)) / np.maximum(
        words.counts, 1
    )
