"""Find benchmark passages in documents using a prefix-filtered set join.

Each window of a benchmark item is a set of positional shingles, ordered by ascending corpus
frequency. A matching document must contain all of them, so the prefix filter needs only the rarest
one. That token is the join key between documents and windows. Its position determines a candidate
span, which is bounds-checked and then verified by exact word comparison. See
Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate detection", 2008.

The benchmark stays distributed and can be any size. Only a Bloom filter of its tokens is broadcast.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    greatest,
    inline,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    when,
)

from aislewise.llm.batches import (
    Batches,
    to_list_array,
    concat_ranges,
    slice_batches,
    to_utf8_bytes,
)
from aislewise.llm.documents import DOC_KEY, key_columns, with_doc_key, text_or_empty
from aislewise.llm.sieve import broadcast_bloom_filter, probe_bloom_filter
from aislewise.llm.staging import scratch_space
from aislewise.llm.words import HashedWords, word_array
from aislewise.rows import join_skewed_to_summary, union_all
from aislewise.sources.scratch import Scratch, stage

_PROBED_SCHEMA = (
    "doc_order long, doc_hash long, doc_id long, text string, n_words long, "
    "probes array<struct<position: long, token: long>>"
)


class _SearchResult(NamedTuple):
    """The benchmark `windows`, all `probed` rows with word counts, and verified `occurrences`."""

    windows: DataFrame
    probed: DataFrame
    occurrences: DataFrame


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 3,
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit`, `spans` and `item_ids` for each row of `docs`.

    A window is `window_words` consecutive words of a `benchmark` item (`item_id`, `text`), or the
    whole item if it is shorter. `spans` holds the word positions of each window match, `n_hit`
    counts the words covered by any match, and `item_ids` lists the matched items in sorted order.
    `shingle_words` affects only performance, never the result.

    Null and empty texts in either input have no words, and long texts are not truncated. Items with
    a null id count towards matches but are not listed; duplicate item ids are listed once.
    Duplicate rows are preserved, other columns are ignored, and an empty benchmark matches nothing.
    """
    with scratch_space(docs.sparkSession) as scratch:
        search = _search_benchmark_windows(
            docs, benchmark, window_words, shingle_words, scratch
        )
        hits = _aggregate_hits(scratch.stage(search.occurrences), search.windows)
        spans = coalesce("spans", array())
        return stage(
            join_skewed_to_summary(search.probed, hits, DOC_KEY).select(
                "doc_id",
                "n_words",
                _count_covered_words(spans).alias("n_hit"),
                spans.alias("spans"),
                coalesce("item_ids", array()).alias("item_ids"),
            )
        )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 3,
) -> DataFrame:
    """Drop rows in which `find_contamination` finds a match, preserving all columns."""
    with scratch_space(docs.sparkSession) as scratch:
        search = _search_benchmark_windows(
            docs, benchmark, window_words, shingle_words, scratch
        )
        contaminated = stage(search.occurrences.select(DOC_KEY).distinct())
    return with_doc_key(docs).join(contaminated, DOC_KEY, "left_anti").select("row.*")


def _search_benchmark_windows(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int,
    shingle_words: int,
    scratch: Scratch,
) -> _SearchResult:
    if min(window_words, shingle_words) < 1:
        raise ValueError("windows and shingles need at least one word")
    texts = docs.select(
        *key_columns(), col("doc_id").cast("long"), text_or_empty().alias("text")
    )
    windows = scratch.stage(_build_benchmark_windows(benchmark, window_words))
    size = least("length", lit(shingle_words)).alias("size")
    sizes = sorted(
        row["size"] for row in windows.select(size).distinct().collect()
    ) or [1]
    shingles = scratch.stage(
        windows.select("window", "length", size)
        .distinct()
        .mapInArrow(
            _window_shingles, "window string, length int, offset long, token long"
        )
    )
    prefixes = scratch.stage(_rarest_shingles(shingles, texts, sizes))
    probe = partial(_probe_documents, broadcast_bloom_filter(prefixes), sizes)
    probed = scratch.stage(texts.mapInArrow(probe, _PROBED_SCHEMA))
    return _SearchResult(
        windows, probed, _find_occurrences(probed, prefixes, window_words)
    )


def _aggregate_hits(occurrences: DataFrame, windows: DataFrame) -> DataFrame:
    """Aggregate `spans` and `item_ids` for each document with a match.

    Many items may share a window, such as an instruction, so occurrences are deduplicated by
    document and window before they are joined to the items.
    """
    items = occurrences.select(*DOC_KEY, "window").distinct().join(windows, "window")
    return (
        union_all(
            [occurrences.select(*DOC_KEY, "span"), items.select(*DOC_KEY, "item_id")]
        )
        .groupBy(DOC_KEY)
        .agg(
            sort_array(collect_set("span")).alias("spans"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
    )


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    word_count = F.size("words")
    starts = sequence(lit(1), greatest(word_count - window_words + 1, lit(1)))
    return (
        benchmark.select("item_id", word_array(text_or_empty()).alias("words"))
        .filter(word_count > 0)
        .select("*", explode(starts).alias("start"))
        .select(
            "item_id",
            concat_ws(" ", F.slice("words", col("start"), window_words)).alias(
                "window"
            ),
            least(word_count, lit(window_words)).alias("length"),
        )
        .distinct()
    )


def _rarest_shingles(
    shingles: DataFrame, texts: DataFrame, sizes: list[int]
) -> DataFrame:
    """Return each window with the `token` and `offset` of its rarest shingle in the corpus."""
    count_tokens = partial(_count_tokens, broadcast_bloom_filter(shingles), sizes)
    frequencies = (
        texts.select("text")
        .mapInArrow(count_tokens, "token long, frequency long")
        .groupBy("token")
        .agg(F.sum("frequency").alias("frequency"))
    )
    sort_key = struct(coalesce("frequency", lit(0)), "token", "offset")
    return (
        join_skewed_to_summary(shingles, frequencies, "token")
        .groupBy("window", "length")
        .agg(F.min(sort_key).alias("rarest"))
        .select("window", "length", "rarest.token", "rarest.offset")
    )


def _find_occurrences(
    probed: DataFrame, prefixes: DataFrame, window_words: int
) -> DataFrame:
    """Return the verified `span` of each `window` match in each document.

    Each probe carries only its surrounding words into the join.
    """
    context_start = greatest(col("position") - window_words + 1, lit(0))
    context = F.slice("words", (context_start + 1).cast("int"), 2 * window_words - 1)
    probes = (
        probed.filter(col("text").isNotNull())
        .select(*DOC_KEY, "n_words", "probes", word_array(col("text")).alias("words"))
        .select("*", inline("probes"))
        .select(*DOC_KEY, "n_words", "position", "token", context.alias("context"))
    )
    start = col("position") - col("offset")
    end = start + col("length")
    candidate_words = F.slice(
        "context", (start - context_start + 1).cast("int"), col("length")
    )
    in_bounds = (start >= 0) & (end <= col("n_words"))
    return (
        probes.join(prefixes, "token")
        .filter(when(in_bounds, concat_ws(" ", candidate_words)) == col("window"))
        .select(
            *DOC_KEY,
            "window",
            struct(start.alias("start"), end.alias("end")).alias("span")
        )
    )


def _count_covered_words(spans: Column) -> Column:
    def make_state(covered: Column, max_end: Column) -> Column:
        return struct(covered.alias("covered"), max_end.alias("reach"))

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc["reach"], span["end"])
        return make_state(
            acc["covered"] + max_end - greatest(acc["reach"], span["start"]), max_end
        )

    zero = lit(0).cast("long")
    return aggregate(spans, make_state(zero, zero), merge_span)["covered"]


def _window_shingles(batches: Batches) -> Batches:
    for batch in slice_batches(batches, "window"):
        for size in batch["size"].unique().to_pylist():
            windows = batch.filter(pc.equal(batch["size"], size)).drop_columns("size")
            shingles = HashedWords.of(to_utf8_bytes(windows["window"])).shingles(size)
            yield (
                windows.take(shingles.owners)
                .append_column("offset", pa.array(concat_ranges(0, shingles.counts)))
                .append_column("token", pa.array(shingles.hashes.view(np.int64)))
            )


def _filter_shingles(
    words: HashedWords, sieve: Broadcast, sizes: list[int]
) -> np.ndarray:
    """Return the shingles that pass the Bloom filter `sieve`, sorted by text index.

    The result has three rows: text index, position and token.
    """
    matches_by_size = []
    for shingles in map(words.shingles, sizes):
        hit_indices = probe_bloom_filter(sieve, shingles.hashes)
        text_indices = np.searchsorted(shingles.offsets, hit_indices, side="right") - 1
        tokens = shingles.hashes[hit_indices].view(np.int64)
        matches_by_size.append(
            np.stack(
                [text_indices, hit_indices - shingles.offsets[text_indices], tokens]
            )
        )
    matches = np.concatenate(matches_by_size, axis=1)
    return matches[:, np.argsort(matches[0], kind="stable")]


def _count_tokens(sieve: Broadcast, sizes: list[int], batches: Batches) -> Batches:
    for docs in slice_batches(batches, "text"):
        _, _, tokens = _filter_shingles(
            HashedWords.of(to_utf8_bytes(docs["text"])), sieve, sizes
        )
        yield pa.record_batch(
            list(np.unique(tokens, return_counts=True)), ["token", "frequency"]
        )


def _probe_documents(sieve: Broadcast, sizes: list[int], batches: Batches) -> Batches:
    """Find each document's candidate prefix tokens, setting its text to null if there are none."""
    for docs in slice_batches(batches, "text"):
        words = HashedWords.of(to_utf8_bytes(docs["text"]))
        text_indices, positions, tokens = _filter_shingles(words, sieve, sizes)
        offsets = np.searchsorted(text_indices, np.arange(len(docs) + 1))
        probes = pa.StructArray.from_arrays([positions, tokens], ["position", "token"])
        candidate_indices = pa.array(np.arange(len(docs)), mask=np.diff(offsets) == 0)
        yield (
            docs.drop_columns("text")
            .append_column("text", docs["text"].take(candidate_indices))
            .append_column("n_words", pa.array(words.counts))
            .append_column("probes", to_list_array(offsets, probes))
        )
