"""Similarity join of 64-bit fingerprints by Hamming distance, using pivot distance tables.

Each fingerprint gets a row of distances to fixed reference fingerprints, the pivots. By the
triangle inequality, a pair whose rows differ by more than the threshold in any column cannot
match. The remaining candidate pairs are verified by computing the exact Hamming distance.

Pivot distances concentrate around 32, so they make poor partition keys. Fingerprints are bucketed
by blocks of bits instead: close fingerprints agree on all but a few blocks, so they share at least
one bucket. Oversized buckets are split recursively on their varying bits. No matches are lost.
"""

from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_and,
    bit_or,
    col,
    count,
    explode,
    getbit,
    lit,
    xxhash64,
)

from aislewise.llm.batches import Batches, run_starts, splitmix64, rebatch_by_key
from aislewise.llm.expressions import bit
from aislewise.operators.components import find_min_reachable_nodes
from aislewise.rows import union_all
from aislewise.sources.scratch import Scratch

FINGERPRINT_BITS = 64

# With max_distance=3 this gives 20 buckets per fingerprint, each keyed on about 32 bits.
_MATCHING_BLOCKS = 3


def find_hamming_edges(
    fingerprints: DataFrame,
    max_distance: int,
    pivots: int,
    bucket_size: int,
    scratch: Scratch,
) -> DataFrame:
    """Return edges (`a`, `b`) linking distinct `fingerprint` values into near-duplicate clusters.

    The connected components are the same as for all pairs within `max_distance`. Each task returns
    a spanning forest of the pairs it finds, so dense clusters produce few edges.
    """
    if not 0 <= max_distance < bucket_size.bit_length() or pivots < 1:
        raise ValueError(
            "needs a pivot, and buckets of at least 2 ** max_distance fingerprints"
        )
    num_blocks = max_distance + _MATCHING_BLOCKS
    block_masks = [
        sum(1 << pos for pos in range(block, FINGERPRINT_BITS, num_blocks))
        for block in range(num_blocks)
    ]
    masks = np.array(
        [sum(subset) for subset in combinations(block_masks, _MATCHING_BLOCKS)],
        np.uint64,
    )
    entries = _split_buckets(
        fingerprints.withColumn("bucket", lit(0)), lit(masks.view(np.int64).tolist())
    )

    searchable = []
    while not (
        oversized := scratch.stage(
            _find_oversized_buckets(entries, max_distance, bucket_size)
        )
    ).isEmpty():
        searchable.append(entries.join(oversized, "bucket", "left_anti"))
        entries = scratch.stage(
            _split_buckets(entries.join(oversized, "bucket"), col("masks"))
        )
    search = partial(
        _search_buckets,
        max_distance,
        splitmix64(np.arange(1, pivots + 1, dtype=np.uint64)),
    )
    return (
        union_all([*searchable, entries])
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(search, "a long, b long")
    )


def find_close_pairs(
    buckets: np.ndarray, fingerprints: np.ndarray, pivots: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return a (2, n) array of all fingerprint pairs within `max_distance` that share a bucket.

    The scan is sorted by distance to the first pivot, so pairs it rules out are never generated.
    """
    distances = np.bitwise_count(fingerprints[:, None] ^ pivots).astype(np.int8)
    order = np.lexsort([distances[:, 0], buckets])
    buckets = buckets[order]
    fingerprints = fingerprints[order]
    distances = distances[order]
    pairs = [np.empty((2, 0), np.uint64)]
    left, gap = np.arange(len(order)), 0
    while len(left):
        gap += 1
        left = left[left + gap < len(order)]
        in_range = distances[left + gap, 0] - distances[left, 0] <= max_distance
        left = left[in_range & (buckets[left + gap] == buckets[left])]
        candidates = left[
            np.abs(distances[left + gap] - distances[left]).max(axis=1) <= max_distance
        ]
        endpoints = fingerprints[np.stack([candidates, candidates + gap])]
        pairs.append(
            endpoints[:, np.bitwise_count(endpoints[0] ^ endpoints[1]) <= max_distance]
        )
    return np.concatenate(pairs, axis=1)


def _split_buckets(entries: DataFrame, masks: Column) -> DataFrame:
    """Assign each fingerprint in a bucket to one sub-bucket per mask."""
    masked_bits = col("fingerprint").bitwiseAND(col("mask"))
    return entries.select("bucket", "fingerprint", explode(masks).alias("mask")).select(
        xxhash64("bucket", "mask", masked_bits).alias("bucket"), "fingerprint"
    )


def _find_oversized_buckets(
    entries: DataFrame, max_distance: int, bucket_size: int
) -> DataFrame:
    """Return the oversized buckets, with `masks` that partition their varying bits evenly."""
    num_blocks = max_distance + 1
    varying_bits = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
    positions = F.filter(
        lit(list(range(FINGERPRINT_BITS))), lambda pos: getbit("varying", pos) == 1
    )

    def build_mask(block: int) -> Column:
        block_positions = F.filter(
            positions, lambda _, index: index % num_blocks == block
        )
        return aggregate(
            block_positions,
            lit(0).cast("long"),
            lambda acc, pos: acc.bitwiseOR(bit(pos)),
        )

    return (
        entries.groupBy("bucket")
        .agg(count("*").alias("size"), varying_bits.alias("varying"))
        .filter(col("size") > bucket_size)
        .select("bucket", array(*map(build_mask, range(num_blocks))).alias("masks"))
    )


def _search_buckets(max_distance: int, pivots: np.ndarray, batches: Batches) -> Batches:
    for batch in rebatch_by_key(batches, "bucket"):
        buckets = batch["bucket"].to_numpy()
        fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
        sizes = np.diff(run_starts(buckets), append=len(buckets))
        shares_bucket = np.repeat(sizes > 1, sizes)
        pairs = find_close_pairs(
            buckets[shares_bucket], fingerprints[shares_bucket], pivots, max_distance
        )
        nodes, endpoints = np.unique(pairs.ravel().view(np.int64), return_inverse=True)
        roots = nodes[find_min_reachable_nodes(*np.split(endpoints, 2), len(nodes))]
        yield pa.record_batch({"a": roots[roots != nodes], "b": nodes[roots != nodes]})
