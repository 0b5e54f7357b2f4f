"""A minimal acyclic transducer from words to token ids, stored as one flat array.

Each id is emitted on the first arc that determines it. States with identical arcs are then merged,
so words share suffixes as well as prefixes. See Mihov and Maurel, "Direct construction of minimal
acyclic subsequential transducers", 2001.
"""

from collections.abc import Mapping, Sequence
from itertools import groupby
from os.path import commonprefix
from typing import Self

import numpy as np
import pyarrow as pa

from aislewise.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    pack_texts,
    concat_ranges,
)

# Every word ends with this byte, which UTF-8 never uses, so no word is a prefix of another.
_END_MARKER = b"\xff"
_ACCEPT_STATE = 0


def compile_transducer(lexicon: Mapping[bytes, Sequence[int]]) -> np.ndarray:
    """Compile to a flat array: start state, arc count, arc keys, targets, output offsets, ids."""
    states = {(): _ACCEPT_STATE}

    def build_state(
        entries: list[tuple[bytes, tuple]], depth: int, n_emitted: int
    ) -> int:
        if depth == len(entries[0][0]):
            return _ACCEPT_STATE
        arcs = []
        for label, branch in groupby(entries, lambda entry: entry[0][depth]):
            branch = list(branch)
            prefix = (
                branch[0][1]
                if len(branch) == 1
                else commonprefix([ids for _, ids in branch])
            )
            arcs.append(
                (label, prefix[n_emitted:], build_state(branch, depth + 1, len(prefix)))
            )
        return states.setdefault(tuple(arcs), len(states))

    entries = sorted((word + _END_MARKER, tuple(ids)) for word, ids in lexicon.items())
    start = build_state(entries, 0, 0) if entries else _ACCEPT_STATE
    keys = [
        state << 8 | label for arcs, state in states.items() for label, _, _ in arcs
    ]
    targets = [target for arcs in states for _, _, target in arcs]
    outputs = [output for arcs in states for _, output, _ in arcs]
    offsets = lengths_to_offsets([len(output) for output in outputs]).tolist()
    ids = [token for output in outputs for token in output]
    return np.array([start, len(keys), *keys, *targets, *offsets, *ids], np.int64)


class Transducer:
    """A view over a compiled array. When memory-mapped, all tasks on a machine share one copy."""

    def __init__(self, compiled: np.ndarray):
        self._start, n_arcs = compiled[:2]
        self._keys, self._targets, self._offsets, self._ids = np.split(
            np.asarray(compiled[2:]), [n_arcs, 2 * n_arcs, 3 * n_arcs + 1]
        )

    @classmethod
    def memory_map(cls, path: str) -> Self:
        """Memory-map a compiled array written by `numpy.save`."""
        return cls(np.load(path, mmap_mode="r"))

    @property
    def states(self) -> int:
        """The number of states. The start state has the highest index."""
        return int(self._start) + 1

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        """Look up a batch of words, returning a mask of the known words and their token ids."""
        data, lengths = pack_texts(words)
        labels = np.insert(data, lengths_to_offsets(lengths)[1:], ord(_END_MARKER))
        starts = lengths_to_offsets(lengths + 1)
        matched_arcs = np.full(len(labels), -1)
        positions = starts[:-1] if len(self._keys) else starts[:0]
        states = np.full(len(positions), self._start)
        while len(positions):
            keys = states << 8 | labels[positions]
            arcs = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
            has_arc = self._keys[arcs] == keys
            matched_arcs[positions[has_arc]] = arcs[has_arc]
            is_active = has_arc & (self._targets[arcs] != _ACCEPT_STATE)
            positions = positions[is_active] + 1
            states = self._targets[arcs[is_active]]

        is_known = matched_arcs[starts[1:] - 1] >= 0
        path_lengths = lengths[is_known] + 1
        arcs = matched_arcs[concat_ranges(starts[:-1][is_known], path_lengths)]
        output_lengths = self._offsets[arcs + 1] - self._offsets[arcs]
        ids = self._ids[concat_ranges(self._offsets[arcs], output_lengths)]
        return is_known, to_list_array(
            lengths_to_offsets(output_lengths)[lengths_to_offsets(path_lengths)],
            ids.astype(np.int32),
        )
