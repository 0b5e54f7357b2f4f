"""Group near-duplicate documents by their SimHash fingerprints."""

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct

from aislewise.llm.batches import (
    Batches,
    lengths_to_offsets,
    concat_ranges,
    slice_batches,
    to_utf8_bytes,
)
from aislewise.llm.documents import DOC_KEY, key_columns, with_doc_key, text_or_empty
from aislewise.llm.hamming_join import FINGERPRINT_BITS, find_hamming_edges
from aislewise.llm.hashing import xxh64
from aislewise.llm.staging import scratch_space
from aislewise.operators.components import component_roots
from aislewise.rows import join_skewed_to_summary
from aislewise.sources.scratch import stage

_SEED = 42
_SPACE = ord(" ")
_NORMALISATION_TABLE = bytes.maketrans(b"\t\n\x0b\x0c\r", b"     ").lower()

# Small enough for each slice's arrays to fit in the CPU cache.
_SLICE_BYTES = 1 << 18

# Small enough for the bit counts to fit in 16-bit counters, which are the fastest to sum.
_SHINGLE_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class SimHashSettings:
    """The shingle size (`shingle_words`) and maximum Hamming distance for a match (`max_distance`).

    The number of `pivots` and the `bucket_size` affect only performance, not the result.
    """

    shingle_words: int = 3
    max_distance: int = 3
    pivots: int = 32
    bucket_size: int = 1024


def fingerprints(texts: list[bytes], shingle_words: int) -> np.ndarray:
    """Return each text's unsigned SimHash: the bits set in over half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and A-Z is lowercased. A text shorter than `shingle_words`
    words forms a single shingle, and a text with no words has fingerprint zero.
    """
    raw = np.frombuffer(
        b" ".join([*texts, b""]).translate(_NORMALISATION_TABLE), np.uint8
    )
    in_word = raw != _SPACE
    follows_word = np.roll(in_word, 1)
    normalised = raw[in_word | follows_word]
    word_ends = np.flatnonzero(normalised == _SPACE)
    word_starts = np.append(0, word_ends + 1)
    text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
    word_offsets = np.searchsorted(np.flatnonzero(follows_word & ~in_word), text_starts)

    word_counts = np.diff(word_offsets)
    shingle_sizes = np.clip(word_counts, 1, shingle_words)
    shingle_counts = word_counts - shingle_sizes + 1
    first_words = concat_ranges(word_offsets[:-1], shingle_counts)
    last_words = first_words + np.repeat(shingle_sizes - 1, shingle_counts)
    hashes = xxh64(
        normalised.tobytes(), word_starts[first_words], word_ends[last_words], _SEED
    )
    bit_counts = np.array(
        [
            _count_set_bits(hashes[a:b])
            for a, b in pairwise(lengths_to_offsets(shingle_counts))
        ]
    )
    return np.packbits(2 * bit_counts > shingle_counts[:, None]).view(np.uint64)


def near_duplicate_groups(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` (as a long) and `component_id`.

    `component_id` is the lowest id in the document's connected component, including its own.
    Null and empty texts have fingerprint zero and match like any other; long texts are not
    truncated. Rows with a null id are matched too, and a group with only null ids has a null
    `component_id`. Duplicate rows are preserved, other columns are ignored, and empty input gives
    empty output.
    """
    groups = _with_representatives(docs, settings)
    return groups.select(
        "doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep one row, with all columns, for the first document of each of the `near_duplicate_groups`."""
    is_representative = struct(*DOC_KEY, "doc_id") == col("leader")
    representatives = (
        _with_representatives(docs, settings)
        .filter(is_representative)
        .select(*DOC_KEY)
        .distinct()
    )
    return (
        with_doc_key(docs)
        .dropDuplicates(DOC_KEY)
        .join(representatives, DOC_KEY)
        .select("row.*")
    )


def _with_representatives(docs: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Return each row's key, id, fingerprint and `leader` (key and id of its group's first document)."""
    texts = docs.select(
        *key_columns(), col("doc_id").cast("long"), text_or_empty().alias("text")
    )
    doc_fingerprints = stage(
        texts.mapInArrow(
            partial(_with_fingerprints, settings.shingle_words),
            "doc_order long, doc_hash long, doc_id long, fingerprint long",
        )
    )
    with scratch_space(docs.sparkSession) as scratch:
        nodes = scratch.stage(
            doc_fingerprints.groupBy("fingerprint").agg(
                F.min(struct(*DOC_KEY, "doc_id")).alias("first")
            )
        )
        edges = find_hamming_edges(
            nodes.select("fingerprint"),
            settings.max_distance,
            settings.pivots,
            settings.bucket_size,
            scratch,
        )
        roots = component_roots(edges, scratch).withColumnRenamed("node", "fingerprint")
        components = nodes.join(roots, "fingerprint", "left").withColumn(
            "root", coalesce("root", "fingerprint")
        )
        first_docs = components.groupBy("root").agg(F.min("first").alias("leader"))
        lookup = stage(
            join_skewed_to_summary(components, first_docs, "root", "inner").select(
                "fingerprint", "leader"
            )
        )
    return doc_fingerprints.join(lookup, "fingerprint")


def _with_fingerprints(shingle_words: int, batches: Batches) -> Batches:
    for batch in slice_batches(batches, "text", _SLICE_BYTES):
        signed_fingerprints = fingerprints(
            to_utf8_bytes(batch["text"]), shingle_words
        ).view(np.int64)
        yield batch.drop_columns("text").append_column(
            "fingerprint", pa.array(signed_fingerprints)
        )


def _count_set_bits(hashes: np.ndarray) -> np.ndarray:
    """For each bit position, count the hashes that have that bit set."""
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return bit_counts
