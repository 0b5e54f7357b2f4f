"""Remove long substrings that occur earlier in the corpus, using a partitioned suffix array.

Suffixes are partitioned by the anchor of their first window and shuffled as text fragments. If an
anchor occurs only once, its windows must be unique, so only repeated text is shuffled. Each task
runs a deep-shallow suffix sort and keeps the first occurrence in each group of equal suffixes.
Hashes are only used for partitioning; duplicates are verified byte by byte before removal.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    flatten,
    greatest,
    inline_outer,
    least,
    lit,
    posexplode,
    sort_array,
    struct,
    substring,
    transform,
    xxhash64,
)

from aislewise.llm.anchors import AnchorRuns, anchor_runs
from aislewise.llm.batches import (
    Batches,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    slice_batches,
    to_utf8_bytes,
    rebatch_by_key,
)
from aislewise.llm.documents import DOC_KEY, key_columns, text_or_empty
from aislewise.llm.staging import scratch_space
from aislewise.llm.suffix_sort import sort_suffixes
from aislewise.rows import union_all
from aislewise.sources.scratch import Scratch, stage

_RUNS_SCHEMA = "doc_order long, doc_hash long, start long, count long, offset long, bucket long, echo boolean"
_FIRST_OCCURRENCES_SCHEMA = "doc_order long, doc_hash long, ends array<long>"
_RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"


def remove_repeated_passages(
    docs: DataFrame, window: int = 100, anchor: int = 32, bucket_size: int = 2048
) -> DataFrame:
    """Return `doc_id`, `n_bytes`, the maximal removed `spans` and the `kept` bytes for each row.

    A byte of the UTF-8 text is removed if it lies in a substring of `window` bytes that also starts
    in an earlier document or at an earlier offset in the same one. Substrings may overlap, never
    cross documents, and are matched against the original input. A removal can split a multi-byte
    character, so `kept` is binary. `anchor` (in bytes) and `bucket_size` only affect performance.

    Null text is treated as empty, and long texts are not truncated. Null ids sort last, different
    texts with the same id are ordered by hash, and rows with the same id and text get the same
    result. Extra columns are ignored, and empty input produces empty output.
    """
    if not 8 <= anchor <= window:
        raise ValueError("an anchor needs at least 8 bytes and must fit the window")
    texts = docs.select(
        *key_columns(),
        col("doc_id").cast("long"),
        text_or_empty().cast("binary").alias("text"),
    )
    with scratch_space(docs.sparkSession) as scratch:
        candidates = _find_candidate_runs(texts, window, anchor, bucket_size, scratch)
        fragments = scratch.stage(_extract_fragments(texts, candidates, window))
        balanced = _split_skewed_buckets(
            fragments, window, anchor, bucket_size, scratch
        )
        first_occurrences = (
            _deduplicate_fragments(balanced.repartition("bucket"))
            .sortWithinPartitions("bucket")
            .mapInArrow(
                partial(_find_first_occurrences, window), _FIRST_OCCURRENCES_SCHEMA
            )
            .groupBy(DOC_KEY)
            .agg(flatten(collect_list("ends")).alias("first_ends"))
        )
        bounds = transform(
            "runs", lambda run: array(run["start"], run["start"] + run["count"])
        )
        bounds_by_doc = stage(
            candidates.select(*DOC_KEY, flatten(bounds).alias("suspect_ends")).join(
                first_occurrences, DOC_KEY, "left"
            )
        )
    bound_cols = (
        coalesce(name, array()).alias(name) for name in ("suspect_ends", "first_ends")
    )
    return (
        texts.join(bounds_by_doc, DOC_KEY, "left")
        .select("doc_id", "text", *bound_cols)
        .mapInArrow(partial(_remove_duplicate_spans, window), _RESULT_SCHEMA)
    )


def _find_candidate_runs(
    texts: DataFrame, window: int, anchor: int, bucket_size: int, scratch: Scratch
) -> DataFrame:
    """Return the `runs` of potentially duplicated windows for each document."""
    runs = texts.select(*DOC_KEY, "text").mapInArrow(
        partial(_compute_anchor_runs, window, anchor), _RUNS_SCHEMA
    )
    shared_buckets = scratch.stage(
        runs.filter(~col("echo"))
        .groupBy("bucket")
        .agg(F.count("*").alias("size"))
        .filter(col("size") > 1)
        .select("bucket", (col("size") > bucket_size).alias("crowded"))
    )
    run = struct("start", "count", "offset", "bucket", "echo", "crowded")
    return scratch.stage(
        runs.join(shared_buckets, "bucket", "left")
        .filter(col("echo") | col("crowded").isNotNull())
        .groupBy(DOC_KEY)
        .agg(sort_array(collect_set(run)).alias("runs"))
    )


def _extract_fragments(
    texts: DataFrame, candidates: DataFrame, window: int
) -> DataFrame:
    return (
        texts.join(candidates, DOC_KEY)
        .select("*", inline_outer("runs"))
        .filter(~col("echo"))
        .select(
            "bucket",
            "crowded",
            "offset",
            _slice_bytes("text", col("start"), col("count") + window - 1).alias(
                "bytes"
            ),
            struct(*DOC_KEY, "start").alias("place"),
        )
    )


def _slice_bytes(column: str, start: Column, length: Column | int) -> Column:
    return substring(column, (start + 1).cast("int"), lit(length).cast("int"))


def _deduplicate_fragments(fragments: DataFrame) -> DataFrame:
    """Keep each fragment's earliest copy, as no other can contain a window's first occurrence."""
    return fragments.groupBy("bucket", "offset", "bytes").agg(
        F.min("place").alias("place")
    )


def _split_skewed_buckets(
    fragments: DataFrame, window: int, anchor: int, bucket_size: int, scratch: Scratch
) -> DataFrame:
    """Limit bucket sizes by repeatedly extending anchors that are too frequent."""
    balanced_parts = [fragments.filter(~col("crowded")).drop("crowded")]
    pending = fragments.filter("crowded")
    while True:
        deduplicated = scratch.stage(_deduplicate_fragments(pending))
        sizes = deduplicated.groupBy("bucket").count()
        skewed_buckets = scratch.stage(
            sizes.filter(col("count") > bucket_size).select("bucket")
        )
        if anchor == window or skewed_buckets.isEmpty():
            return union_all([*balanced_parts, deduplicated])
        balanced_parts.append(deduplicated.join(skewed_buckets, "bucket", "left_anti"))
        extension = (window - anchor + 1) // 2
        anchor += extension
        pending = _extend_anchors(
            deduplicated.join(skewed_buckets, "bucket"), window, anchor, extension
        )


def _extend_anchors(
    fragments: DataFrame, window: int, anchor: int, extension: int
) -> DataFrame:
    """Split each fragment in two: windows whose anchor can extend to the left, and the rest."""
    n_windows = F.length("bytes") - window + 1
    offset = col("offset")
    n_left = greatest(least(offset - extension + 1, n_windows), lit(0))

    def split_struct(skip: Column, count: Column, new_offset: Column) -> Column:
        return struct(
            skip.alias("skip"), count.alias("count"), new_offset.alias("offset")
        )

    splits = array(
        split_struct(lit(0), n_left, offset - extension),
        split_struct(n_left, n_windows - n_left, offset - n_left),
    )
    skip = col("half.skip")
    count = col("half.count")
    offset = col("half.offset")
    return (
        fragments.select("*", posexplode(splits).alias("side", "half"))
        .filter(count > 0)
        .select(
            xxhash64(
                "bucket", "side", _slice_bytes("bytes", skip + offset, anchor)
            ).alias("bucket"),
            offset.alias("offset"),
            _slice_bytes("bytes", skip, count + window - 1).alias("bytes"),
            col("place").withField("start", col("place.start") + skip).alias("place"),
        )
    )


def _compute_anchor_runs(window: int, anchor: int, batches: Batches) -> Batches:
    for docs in slice_batches(batches, "text"):
        if chunks := list(anchor_runs(to_utf8_bytes(docs["text"]), window, anchor)):
            doc_indices, *columns = map(np.concatenate, zip(*chunks))
            keys = docs.select(DOC_KEY).take(doc_indices).columns
            yield pa.record_batch(
                [*keys, *columns], [*DOC_KEY, *AnchorRuns._fields[1:]]
            )


def _find_first_occurrences(window: int, batches: Batches) -> Batches:
    """Yield the start and end offsets (`ends`) of each run of first-occurrence windows."""
    for fragments in rebatch_by_key(batches, "bucket"):
        fragments = fragments.sort_by("place")
        doc_order, doc_hash, starts = (
            field.to_numpy() for field in fragments["place"].flatten()
        )
        fragment_bytes = fragments["bytes"].to_pylist()
        offsets = lengths_to_offsets([len(fragment) for fragment in fragment_bytes])
        window_counts = np.diff(offsets) - window + 1
        suffixes = concat_ranges(offsets[:-1], window_counts)

        # Identical windows have the same anchor at the same relative offset.
        _, buckets = np.unique(fragments["bucket"].to_numpy(), return_inverse=True)
        anchor_offsets = offsets[:-1] + fragments["offset"].to_numpy()
        groups = np.repeat(buckets * window - anchor_offsets, window_counts) + suffixes
        suffix_array, group_starts = sort_suffixes(
            b"".join(fragment_bytes), suffixes, groups, window
        )

        first_offsets = np.sort(np.minimum.reduceat(suffix_array, group_starts))
        runs = run_starts(first_offsets - np.arange(len(first_offsets)))
        fragment_ids = np.searchsorted(offsets, first_offsets[runs], side="right") - 1
        doc_offsets = starts[fragment_ids] + first_offsets[runs] - offsets[fragment_ids]
        bounds = np.column_stack(
            [doc_offsets, doc_offsets + np.diff(runs, append=len(first_offsets))]
        ).ravel()
        columns = [
            doc_order[fragment_ids],
            doc_hash[fragment_ids],
            to_list_array(np.arange(0, len(bounds) + 1, 2), bounds),
        ]
        yield pa.record_batch(columns, [*DOC_KEY, "ends"])


def _remove_duplicate_spans(window: int, batches: Batches) -> Batches:
    for docs in slice_batches(batches, "text"):
        texts = to_utf8_bytes(docs["text"])
        spans = [
            _find_duplicate_spans(
                candidate_bounds.values.to_numpy(),
                first_bounds.values.to_numpy(),
                window,
            )
            for candidate_bounds, first_bounds in zip(
                docs["suspect_ends"], docs["first_ends"]
            )
        ]
        span_structs = pa.StructArray.from_arrays(
            list(np.concatenate(spans, axis=1)), ["start", "end"]
        )
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"],
                "n_bytes": [len(text) for text in texts],
                "spans": to_list_array(
                    lengths_to_offsets([doc_spans.shape[1] for doc_spans in spans]),
                    span_structs,
                ),
                "kept": pa.array(map(_strip_spans, texts, spans), pa.binary()),
            }
        )


def _find_duplicate_spans(
    candidate_bounds: np.ndarray, first_bounds: np.ndarray, window: int
) -> np.ndarray:
    """Merge candidate windows, excluding first occurrences, and return the span starts and ends."""
    bounds = np.sort(np.concatenate([candidate_bounds, first_bounds]))

    def in_any_run(run_bounds: np.ndarray) -> np.ndarray:
        n_started, n_ended = (
            np.searchsorted(np.sort(run_bounds[n::2]), bounds, "right") for n in (0, 1)
        )
        return n_started > n_ended

    duplicates = np.flatnonzero(
        in_any_run(candidate_bounds) & ~in_any_run(first_bounds)
    )
    starts = bounds[duplicates]
    stops = bounds[duplicates + 1] + window - 1
    mergeable = np.flatnonzero(starts[1:] <= stops[:-1])
    return np.stack([np.delete(starts, mergeable + 1), np.delete(stops, mergeable)])


def _strip_spans(text: bytes, spans: np.ndarray) -> bytes:
    starts, ends = spans.tolist()
    return b"".join(
        text[start:end] for start, end in zip([0, *ends], [*starts, len(text)])
    )
