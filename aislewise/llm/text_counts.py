"""Text statistics used by the quality rules, computed as a single column expression."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    concat_ws,
    get,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from aislewise.functions.binding import let
from aislewise.llm.expressions import has_word

# In Java regexes, whitespace is the space and U+0009 to U+000D; the predefined class is fastest.
_WORD = r"\S+"
_SYMBOL = "[#*$%&|<>]"
_NO_CAPITALS = r"\P{Lu}+"

# Matches the bulk of typical prose, but no symbols or uppercase letters.
_PLAIN = "[a-z ]+"

_WINDOW_WORDS = 5
_START_BITS = 31


def text_counts(text: Column) -> Column:
    """Return a struct of counts over the full text, which must not be null.

    Words are separated by ASCII whitespace, and lines without words are ignored. `n_dup_lines`
    counts duplicates of an earlier line, `n_repeat_words` counts words covered by a 5-gram that
    occurs more than once in the text, and `n_stutters` counts words equal to the previous word.
    """

    def build_counts(parts: Column) -> Column:
        words = parts["words"]
        lines = parts["lines"]
        special_chars = parts["marks"]
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(special_chars, lit(_SYMBOL)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": let(words, _count_repeated_ngram_words),
            "n_lines": size(lines),
            "n_capitals": length(regexp_replace(special_chars, _NO_CAPITALS, "")),
            "n_stutters": let(words, _count_consecutive_repeats),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    parts = struct(
        regexp_extract_all(text, lit(_WORD), 0).alias("words"),
        F.filter(split(text, "\n"), has_word).alias("lines"),
        regexp_replace(text, _PLAIN, "").alias("marks"),
    )
    return let(parts, build_counts)


def _count_consecutive_repeats(words: Column) -> Column:
    return size(F.filter(words, lambda word, i: word == get(words, i - 1)))


def _count_repeated_ngram_words(words: Column) -> Column:
    """Count words in repeated n-grams, comparing only those with equal hashes (usually none)."""
    n_ngrams = size(words) - (_WINDOW_WORDS - 1)

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(_WINDOW_WORDS)]

    def pack(ngram_hash: Column, start: Column) -> Column:
        return shiftleft(ngram_hash, _START_BITS).bitwiseOR(start)

    def unpack_hash(packed: Column) -> Column:
        return shiftright(packed, _START_BITS)

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND((1 << _START_BITS) - 1).cast("int")
        text = concat_ws(" ", *get_ngram(start))
        return struct(
            unpack_hash(packed).alias("hash"), text.alias("text"), start.alias("start")
        )

    def count_repeats(hashes: Column) -> Column:
        candidates = _find_duplicates_by_key(transform(hashes, pack), unpack_hash)
        duplicates = _find_duplicates_by_key(
            transform(candidates, unpack_ngram), lambda entry: entry["text"]
        )
        exact_count = let(sort_array(duplicates["start"]), _count_covered_words)
        return when(size(array_distinct(hashes)) == n_ngrams, 0).otherwise(exact_count)

    hashes = transform(
        sequence(lit(0), n_ngrams - 1), lambda i: xxhash64(*get_ngram(i))
    )
    return when(n_ngrams > 1, let(hashes, count_repeats)).otherwise(0)


def _find_duplicates_by_key(entries: Column, key: Callable[[Column], Column]) -> Column:
    """Return all entries with a duplicate `key`. Sorting entries must make equal keys adjacent."""

    def filter_duplicates(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            prev_entry = get(sorted_entries, i - 1)
            next_entry = get(sorted_entries, i + 1)
            return (key(entry) == key(prev_entry)) | (key(entry) == key(next_entry))

        return F.filter(sorted_entries, is_duplicate)

    return let(sort_array(entries), filter_duplicates)


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the n-grams at `starts`, which must be in ascending order."""

    def count_new_words(start: Column, i: Column) -> Column:
        return least(start - get(starts, i - 1), lit(_WINDOW_WORDS))

    return aggregate(transform(starts, count_new_words), lit(0), lambda acc, n: acc + n)
