"""A fixed-size Bloom filter for dropping tokens that cannot match before a shuffle."""

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, shiftright, shiftrightunsigned

from aislewise.llm.expressions import bit

# A token's high bits select one of 2 ** 21 longs (16 MB); three 6-bit fields each select a bit in it.
_CELL_BITS = 21
_FIELD_SHIFTS = (24, 30, 36)


def broadcast_bloom_filter(tokens: DataFrame) -> Broadcast:
    """Build and broadcast a filter of `token` hashes. More tokens only raise the false positive rate."""
    first, second, third = (
        bit(shiftright("token", shift).bitwiseAND(63)) for shift in _FIELD_SHIFTS
    )
    nonzero_cells = (
        tokens.groupBy(shiftrightunsigned("token", 64 - _CELL_BITS).alias("cell"))
        .agg(bit_or(first.bitwiseOR(second).bitwiseOR(third)).alias("bits"))
        .toArrow()
    )
    cells = np.zeros(1 << _CELL_BITS, np.int64)
    cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return tokens.sparkSession.sparkContext.broadcast(cells.view(np.uint64))


def probe_bloom_filter(bloom_filter: Broadcast, tokens: np.ndarray) -> np.ndarray:
    """Return the indices of the unsigned `tokens` that may be in the filter."""
    cells = bloom_filter.value[(tokens >> (64 - _CELL_BITS)).view(np.int64)]
    candidates = np.flatnonzero(cells)
    for shift in _FIELD_SHIFTS:
        candidates = candidates[
            (cells[candidates] >> (tokens[candidates] >> shift & 63) & 1).astype(bool)
        ]
    return candidates
