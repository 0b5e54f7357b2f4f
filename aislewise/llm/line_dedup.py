"""Deduplicate lines across a corpus by exact match or small edit distance."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_set,
    concat_ws,
    length,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from aislewise.functions.binding import let
from aislewise.llm.documents import DOC_KEY, key_columns, with_doc_key
from aislewise.llm.edit_distance import MAX_SUPPORTED_EDITS
from aislewise.llm.edit_join import find_candidate_lines, find_lines_with_earlier_match
from aislewise.llm.expressions import has_word
from aislewise.llm.staging import scratch_space
from aislewise.sources.scratch import stage


def dedup_lines(
    docs: DataFrame,
    max_edits: int = 2,
    min_chars: int = 20,
    bucket_size: int = 2048,
    removed_column: str | None = None,
) -> DataFrame:
    """Return every row of `docs`, with duplicates of earlier lines removed from `text`.

    Lines are split on line feeds and ordered by document and position. A line is removed if any
    earlier line, kept or not, is identical, or is within `max_edits` edits and both have at least
    `min_chars` characters. `removed_column` names an optional output column for the zero-based
    indices of the removed lines. `bucket_size` limits how many lines are searched together and
    never affects the result.

    Blank lines are kept, null and empty texts are unchanged, and lines are compared in full
    regardless of length. Null ids sort last, rows with the same id and text get the same result,
    and all other columns pass through. Empty input produces empty output.
    """
    deduplicated = _remove_duplicate_lines(docs, max_edits, min_chars, bucket_size)
    row = col("row")
    if removed_column:
        row = row.withField(removed_column, col("removed"))
    return deduplicated.select(row.alias("row")).select("row.*")


def drop_repeated_lines(
    docs: DataFrame, max_edits: int = 2, min_chars: int = 20, bucket_size: int = 2048
) -> DataFrame:
    """Deduplicate as in `dedup_lines`, and drop rows that lose all of their non-blank lines."""
    all_lines_removed = (size("removed") > 0) & ~has_word(col("row.text"))
    return (
        _remove_duplicate_lines(docs, max_edits, min_chars, bucket_size)
        .filter(~all_lines_removed)
        .select("row.*")
    )


def _remove_duplicate_lines(
    docs: DataFrame, max_edits: int, min_chars: int, bucket_size: int
) -> DataFrame:
    """Return each document as a deduplicated `row` struct, with its `removed` line indices."""
    if not 0 <= max_edits <= MAX_SUPPORTED_EDITS:
        raise ValueError(f"max_edits must lie between 0 and {MAX_SUPPORTED_EDITS}")
    removals = _find_lines_to_remove(docs, max_edits, min_chars, bucket_size)
    removed = col("removed")
    text = col("row.text")
    deduplicated_text = when(removed.isNull(), text).otherwise(
        _without_lines(text, removed)
    )
    return (
        with_doc_key(docs)
        .join(removals, DOC_KEY, "left")
        .select(
            col("row").withField("text", deduplicated_text).alias("row"),
            coalesce(removed, array()).alias("removed"),
        )
    )


def _find_lines_to_remove(
    docs: DataFrame, max_edits: int, min_chars: int, bucket_size: int
) -> DataFrame:
    """Return the key of each document that has duplicate lines, with their indices as `removed`."""
    lines = (
        docs.select(*key_columns(), "text")
        .select(*DOC_KEY, posexplode(split("text", "\n")).alias("number", "line"))
        .filter(has_word(col("line")))
    )
    is_long = length("line") >= min_chars
    with scratch_space(docs.sparkSession) as scratch:
        candidate_hashes = scratch.stage(
            find_candidate_lines(lines.filter(is_long), max_edits)
        )
        candidates = scratch.stage(
            lines.join(candidate_hashes, xxhash64("line") == col("line_hash"), "left")
            .filter(col("line_hash").isNotNull() | ~is_long)
            .select(struct(*DOC_KEY, "number").alias("place"), "line")
        )
        first_occurrences = scratch.stage(
            candidates.groupBy("line").agg(F.min("place").alias("place"))
        )
        near_duplicates = find_lines_with_earlier_match(
            first_occurrences.filter(is_long), max_edits, bucket_size, scratch
        )
        exact_duplicates = candidates.select("place").join(
            first_occurrences, "place", "left_anti"
        )
        return stage(
            exact_duplicates.union(near_duplicates)
            .select("place.*")
            .groupBy(*DOC_KEY)
            .agg(sort_array(collect_set("number")).alias("removed"))
        )


def _without_lines(text: Column, removed_indices: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), removed_indices
        )
        return concat_ws("\n", transform(remaining_indices, lambda index: lines[index]))

    return let(split(text, "\n"), join_remaining_lines)
