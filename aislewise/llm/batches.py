"""Array helpers for the work inside a task, and ways to read its rows in bounded pieces."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]

# What a row costs besides its text, so that a slice of empty texts is bounded too.
_ROW_BYTES = 256


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int = 1 << 20
) -> Batches:
    """The rows in slices of `size` bytes of `column`, or more by one row; no text is cut."""
    for batch in batches:
        lengths = (
            pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64)
        )
        starts = run_starts(np.cumsum(lengths + _ROW_BYTES) // size)
        for start, stop in pairwise([*starts, len(batch)]):
            yield batch.slice(start, stop - start)


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Batches:
    """Recut batches that are sorted by `key`, so that no group spans two. Groups must be small."""
    held = None
    for batch in filter(len, batches):
        rows = batch if held is None else pa.concat_batches([held, batch])
        last = run_starts(rows[key].to_numpy())[-1]
        if last:
            yield rows.slice(0, last)
        held = rows.slice(last)
    if held is not None:
        yield held


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """The texts as bytes; null is empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def pack_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of texts that are not null, end to end, and the length of each."""
    [joined] = pc.binary_join(
        to_list_array([0, len(texts)], texts.cast(pa.binary())), b""
    )
    lengths = pc.binary_length(texts).to_numpy().astype(np.int64)
    return np.frombuffer(joined.as_py(), np.uint8), lengths


def interleave_by_mask(
    chosen: np.ndarray, ones: pa.Array, others: pa.Array
) -> pa.Array:
    """One column from the values for the `chosen` rows and those for all other rows."""
    sources = np.where(chosen, np.cumsum(chosen), len(ones) + np.cumsum(~chosen)) - 1
    return pa.concat_arrays([ones, others]).take(sources)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Where each run of equal rows begins."""
    opens = np.ones(len(columns[0]), dtype=bool)
    opens[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return np.flatnonzero(opens)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Where pieces of these lengths begin when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """All of `range(start, start + length)`, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """An Arrow column with the values between each two offsets as one list."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def sliding_uint64(data: bytes, byte_order: str = "<") -> np.ndarray:
    """At every position of `data`, the next eight bytes as one number; zeros follow the end."""
    return np.ndarray(len(data), f"{byte_order}u8", data + bytes(8), strides=(1,))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit numbers one to one, with the finaliser of SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
