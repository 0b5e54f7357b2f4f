"""Edit-distance self-join of lines using segment partitioning.

If a line is split into `max_edits + 1` disjoint segments, any line within `max_edits` edits
contains one of them unchanged, near its original position. Each line is therefore indexed by its
segments, and probes the index with the few substrings that could be a segment of a line of equal
or slightly shorter length. See Li, Deng, Wang and Feng, "Pass-Join: a partition-based method for
similarity joins", 2011.

Removing a shared segment preserves the distance between two lines. Oversized buckets are therefore
joined again on the remainder of their lines, until every bucket is small enough to search.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_count,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    inline,
    inline_outer,
    least,
    lit,
    log2,
    overlay,
    posexplode,
    reverse,
    struct,
    substring,
    when,
    xxhash64,
)

from aislewise.llm.edit_distance import (
    character_sketch,
    common_prefix_length,
    within_edit_distance,
)
from aislewise.llm.expressions import bit
from aislewise.rows import join_skewed_to_summary, union_all
from aislewise.sources.scratch import Scratch

# Segment widths keep this many leading bits, so that lines of similar length share their probes.
_WIDTH_BITS = 4


def find_candidate_lines(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return the `line_hash` of every `line` that is duplicated or may have a near-duplicate.

    Only hashes are shuffled, and the index is pre-aggregated to one row per bucket.
    """
    parts = lines.select(xxhash64("line").alias("part"), *_initial_part_columns())
    index = (
        _explode_segments(parts, max_edits, probing=False)
        .groupBy("bucket")
        .agg(when(count("*") == 1, F.min("part")).alias("only"))
    )
    matches = join_skewed_to_summary(
        _explode_segments(parts, max_edits).select("bucket", "part"),
        index,
        "bucket",
        "inner",
    )
    hash_pair = array("part", coalesce("only", "part"))
    non_self_matches = matches.filter(~col("only").eqNullSafe(col("part")))
    return non_self_matches.select(explode(hash_pair).alias("line_hash")).distinct()


def find_lines_with_earlier_match(
    lines: DataFrame, max_edits: int, max_bucket_size: int, scratch: Scratch
) -> DataFrame:
    """Return the `place` of each distinct `line` within `max_edits` of one with a lower `place`.

    The result may contain duplicates. Pairs are never materialised: the semi join stops searching
    a bucket at a line's first verified match.
    """
    parts = lines.select("place", "line", *_initial_part_columns())
    matches = []
    while True:
        entries = scratch.stage(
            _candidate_bucket_entries(parts, max_edits, max_bucket_size)
        )
        matches.append(
            scratch.stage(
                _match_within_buckets(entries.filter(~col("crowded")), max_edits)
            )
        )
        oversized_entries = entries.filter("crowded")
        if oversized_entries.isEmpty():
            return union_all(matches)
        parts = scratch.stage(_strip_common_affixes(oversized_entries))
        scratch.release(entries)


def _initial_part_columns() -> list[Column]:
    """Build the columns that initialise a whole line as a part.

    `rest` is the text still to be matched, and `scope` identifies the segments matched so far.
    """
    return [
        lit(0).cast("long").alias("scope"),
        col("line").alias("rest"),
        lit(True).alias("indexed"),
    ]


def _segment_width(length: Column, max_edits: int) -> Column:
    base_width = floor(greatest(length, lit(0)) / (max_edits + 1))
    step = bit(greatest(floor(log2(base_width)) + 1 - _WIDTH_BITS, lit(0)))
    return (base_width - base_width % step).cast("int")


def _explode_segments(
    parts: DataFrame, max_edits: int, probing: bool = True
) -> DataFrame:
    """Emit a row with `bucket`, `start` and `width` for each segment and, if `probing`, each probe.

    Some unchanged segment `i` has at most `i` edits before it and `max_edits - i` after it, which
    bounds its shift. The first and last segments can only match at the ends of the line.
    """
    length = col("length")
    width = col("width")
    max_shift = max_edits if probing else 0

    def make_entry(segment: int, shift: int) -> Column:
        start = (
            length - width if segment == max_edits else segment * width + shift
        ) + 1
        bucket = xxhash64("scope", width, lit(segment), substring("rest", start, width))
        return struct(
            bucket.alias("bucket"),
            start.alias("start"),
            lit(shift == 0).alias("unmoved"),
        )

    entries = [
        make_entry(segment, shift)
        for segment in range(max_edits)
        for shift in range(
            -min(segment, max_edits - segment, max_shift), min(segment, max_shift) + 1
        )
    ]
    widths = array(
        *(
            _segment_width(length - length_diff, max_edits)
            for length_diff in range(max_shift + 1)
        )
    )
    return (
        parts.withColumn("length", F.length("rest"))
        .select("*", posexplode(array_distinct(widths)).alias("narrower", "width"))
        .select("*", inline(array(*entries, make_entry(max_edits, 0))))
        .withColumn("indexed", col("indexed") & col("unmoved") & (col("narrower") == 0))
        .select("part", "bucket", "start", "width", "indexed")
    )


def _candidate_bucket_entries(
    parts: DataFrame, max_edits: int, max_bucket_size: int
) -> DataFrame:
    """Return the lines of each bucket in which a probe matches an indexed segment.

    The line text is joined back only for these entries.
    """
    parts = parts.withColumn("part", xxhash64("scope", "place", "rest"))
    substrings = _explode_segments(parts, max_edits)
    # At width zero only a few characters differ, so the alphabet size bounds the bucket size.
    is_oversized = (count("*") > max_bucket_size) & (F.min("width") > 0)
    is_shared = (count("*") > 1) & bool_or("indexed")
    buckets = substrings.groupBy("bucket").agg(
        is_oversized.alias("crowded"), is_shared.alias("shared")
    )
    entries = join_skewed_to_summary(
        substrings, buckets.filter("shared"), "bucket", "inner"
    )
    entries_by_part = entries.groupBy("part").agg(
        collect_list(struct("bucket", "start", "width", "indexed", "crowded")).alias(
            "entries"
        )
    )
    without_segment = overlay("rest", lit(""), col("start"), col("width"))
    return (
        parts.join(entries_by_part, "part")
        .select(
            "place",
            "line",
            "rest",
            "entries",
            character_sketch(col("line")).alias("sketch"),
        )
        .select("*", F.length("line").alias("length"), inline_outer("entries"))
        .withColumn("rest", when(col("crowded"), without_segment))
        .drop("entries", "start", "width")
    )


def _match_within_buckets(entries: DataFrame, max_edits: int) -> DataFrame:
    other_entries = entries.toDF(*(f"other_{name}" for name in entries.columns))
    hamming_distance = bit_count(col("sketch").bitwiseXOR(col("other_sketch")))
    is_candidate = (
        (hamming_distance + F.abs(col("length") - col("other_length")) <= 2 * max_edits)
        & (col("indexed") | col("other_indexed"))
        & (col("other_place") < col("place"))
    )
    is_match = when(
        is_candidate, within_edit_distance(col("line"), col("other_line"), max_edits)
    )
    same_bucket = col("bucket") == col("other_bucket")
    return entries.join(other_entries, same_bucket & is_match, "left_semi").select(
        "place"
    )


def _strip_common_affixes(oversized_entries: DataFrame) -> DataFrame:
    """Build the next iteration's parts by stripping each bucket's common prefix and suffix."""
    rest = col("rest")
    reversed_rest = reverse("rest")
    prefix_length = common_prefix_length(col("least"), col("greatest"))
    suffix_length = common_prefix_length(col("least_end"), col("greatest_end"))
    affix_lengths = (
        oversized_entries.groupBy("bucket")
        .agg(
            F.min(rest).alias("least"),
            F.max(rest).alias("greatest"),
            F.min(reversed_rest).alias("least_end"),
            F.max(reversed_rest).alias("greatest_end"),
            F.min(F.length(rest)).alias("shortest"),
        )
        .withColumn("head", prefix_length)
        .select(
            "bucket",
            "head",
            least(col("head") + suffix_length, "shortest").alias("common"),
        )
    )
    trimmed_rest = substring(rest, col("head") + 1, F.length(rest) - col("common"))
    return (
        join_skewed_to_summary(oversized_entries, affix_lengths, "bucket", "inner")
        .groupBy(
            col("bucket").alias("scope"), "place", "line", trimmed_rest.alias("rest")
        )
        .agg(bool_or("indexed").alias("indexed"))
    )
