"""Assign an anchor to every byte window, so that equal windows can be shuffled to the same task.

A window's anchor is its minimum-hash substring, the leftmost on a tie. Equal windows have equal
anchors, and adjacent windows usually share one, so a whole run of them is shuffled as one row.
See Schleimer, Wilkerson and Aiken, "Winnowing: local algorithms for document fingerprinting", 2003.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from aislewise.llm.batches import sliding_uint64, lengths_to_offsets

# Windows are hashed in chunks that fit in the CPU cache.
_CHUNK_SIZE = 1 << 15
_POSITION_MASK = np.uint64((1 << 24) - 1)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows that share an anchor, stored as parallel arrays.

    A run covers `count` windows from byte `start` of the text at index `owner`. Its anchor begins
    `offset` bytes after `start` and hashes to `bucket`. `echo` flags runs already known to
    duplicate earlier windows of the same text; their `bucket` and `offset` should be ignored.
    """

    owner: np.ndarray
    start: np.ndarray
    count: np.ndarray
    offset: np.ndarray
    bucket: np.ndarray
    echo: np.ndarray


def anchor_runs(
    texts: list[bytes], window_size: int, anchor_size: int
) -> Iterator[AnchorRuns]:
    """Group all sliding windows of the texts into runs by anchor. Both sizes are in bytes."""
    words = sliding_uint64(b"".join(texts))
    offsets = lengths_to_offsets([len(text) for text in texts])
    boundaries = np.concatenate([offsets, offsets - window_size + 1])
    for begin in range(0, len(words) - window_size + 1, _CHUNK_SIZE):
        end = min(begin + _CHUNK_SIZE + window_size - 1, len(words))
        hashes = _substring_hashes(words[begin : end - 7], anchor_size)
        argmins = _sliding_argmin(hashes, window_size - anchor_size + 1)
        is_start = np.concatenate([[True], argmins[1:] != argmins[:-1]])
        is_start[
            boundaries[(boundaries >= begin) & (boundaries < begin + len(argmins))]
            - begin
        ] = True
        starts = np.flatnonzero(is_start)
        counts = np.diff(starts, append=len(argmins))
        text_indices = np.searchsorted(offsets, starts + begin, side="right") - 1
        in_bounds = starts + begin + window_size <= offsets[text_indices + 1]
        starts = starts[in_bounds]
        counts = counts[in_bounds]
        text_indices = text_indices[in_bounds]
        if not len(starts):
            continue

        anchors = argmins[starts]
        is_repeat = _find_repeated_runs(
            words,
            starts + begin,
            counts + window_size - 1,
            text_indices,
            hashes[anchors],
        )
        run_indices = np.flatnonzero(~(is_repeat & np.roll(is_repeat, 1)))
        yield AnchorRuns(
            text_indices[run_indices],
            (starts + begin - offsets[text_indices])[run_indices],
            np.add.reduceat(counts, run_indices),
            (anchors - starts)[run_indices],
            hashes[anchors[run_indices]].view(np.int64),
            is_repeat[run_indices],
        )


def _substring_hashes(words: np.ndarray, length: int) -> np.ndarray:
    hashes, covered = words * _HASH_MULTIPLIER, 8
    while covered < length:
        step = min(covered, length - covered)
        hashes ^= hashes >> 29
        hashes = (hashes[:-step] * _HASH_MULTIPLIER + hashes[step:]) * _HASH_MULTIPLIER
        covered += step
    return hashes


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    minima = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step
    return (minima & _POSITION_MASK).view(np.int64)


def _find_repeated_runs(
    words: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    text_indices: np.ndarray,
    hashes: np.ndarray,
) -> np.ndarray:
    """Flag runs whose bytes also occur at the start of the previous run.

    Periodic text produces one run per period.
    """
    matches = (
        np.flatnonzero(
            (hashes[1:] == hashes[:-1]) & (text_indices[1:] == text_indices[:-1])
        )
        + 1
    )
    for step in range(0, lengths[matches].max(initial=0), 8):
        offset = np.minimum(step, lengths[matches] - 8)
        matches = matches[
            words[starts[matches] + offset] == words[starts[matches - 1] + offset]
        ]
    is_repeat = np.zeros(len(starts), dtype=bool)
    is_repeat[matches] = True
    return is_repeat
