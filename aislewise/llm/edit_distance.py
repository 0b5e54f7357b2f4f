"""Bounded Levenshtein distance over code points, as column expressions.

The distance is computed by the bit-vector algorithm of Myers on a diagonal band, as in Hyyrö,
"A bit-vector algorithm for computing Levenshtein and Damerau edit distances", 2003.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    get,
    getbit,
    least,
    length,
    lit,
    log2,
    reverse,
    sequence,
    shiftleft,
    shiftright,
    size,
    split,
    struct,
    substr,
    transform,
    when,
)

from aislewise.functions.binding import let
from aislewise.llm.expressions import bit

# The band of 2 * max_edits + 1 diagonals must fit in a long, with room for a carry bit.
MAX_SUPPORTED_EDITS = 30

_LOW_BIT_OF_EACH_PAIR = 0x5555555555555555


def within_edit_distance(a: Column, b: Column, max_edits: int) -> Column:
    """Check whether the Levenshtein distance between `a` and `b` is at most `max_edits`."""

    def compute_distance(trimmed_pair: Column) -> Column:
        # Splitting an empty string gives one element, so prepend the same sentinel to both.
        characters = [
            split(concat(lit("^"), trimmed_pair[side]), "") for side in (0, 1)
        ]
        return let(
            array(*characters),
            lambda pair: _banded_edit_distance(pair[0], pair[1], max_edits),
        )

    # The common prefix and suffix do not affect the distance and make up most of two similar lines.
    trimmed_pair = let(let(array(a, b), _reversed_suffixes), _reversed_suffixes)
    has_similar_length = F.abs(length(a) - length(b)) <= max_edits
    return when(
        has_similar_length, let(trimmed_pair, compute_distance) <= max_edits
    ).otherwise(False)


def common_prefix_length(a: Column, b: Column) -> Column:
    """Find the length of the common prefix of two strings by binary search."""

    def binary_search(min_length: Column) -> Column:
        def extend_prefix(prefix_length: Column, power: Column) -> Column:
            candidate = (prefix_length + bit(power)).cast("int")
            is_match = (candidate <= min_length) & (
                F.left(a, candidate) == F.left(b, candidate)
            )
            return when(is_match, candidate).otherwise(prefix_length)

        return aggregate(
            sequence(log2(min_length + 1).cast("int"), lit(0)), lit(0), extend_prefix
        )

    return let(least(length(a), length(b)), binary_search)


def character_sketch(text: Column) -> Column:
    """Pack the counts of 32 character classes, modulo four and Gray-coded, into one long.

    Adding or removing a character flips exactly one bit, so an edit flips at most two.
    """

    def increment(counters: Column, mask: Column) -> Column:
        return counters.bitwiseXOR(mask).bitwiseXOR(
            shiftleft(counters.bitwiseAND(mask), 1)
        )

    def to_gray_code(counters: Column) -> Column:
        return counters.bitwiseXOR(
            shiftright(counters, 1).bitwiseAND(_LOW_BIT_OF_EACH_PAIR)
        )

    masks = transform(split(text, ""), lambda c: bit(F.ascii(c).bitwiseAND(31) * 2))
    return aggregate(masks, lit(0).cast("long"), increment, to_gray_code)


def _reversed_suffixes(pair: Column) -> Column:
    """Strip the common prefix from both strings and reverse the remainders."""
    return let(
        common_prefix_length(pair[0], pair[1]),
        lambda prefix_length: transform(
            pair, lambda text: reverse(substr(text, prefix_length + 1))
        ),
    )


def _banded_edit_distance(
    row_chars: Column, column_chars: Column, max_edits: int
) -> Column:
    """Compute the edit distance between two character arrays, exact up to `max_edits`.

    Larger distances return some value above `max_edits`.

    Bit `t` of a vector represents the diagonal `t - max_edits`. The `up` and `down` state fields
    mark a column's vertical deltas of +1 and -1, and `edits` tracks the distance along the diagonal
    that ends in the last cell.
    """
    diagonals = 2 * max_edits + 1
    band_mask = (1 << diagonals) - 1
    above_first_row = (1 << max_edits) - 1
    length_diff = size(row_chars) - size(column_chars)

    def make_state(vert_pos: Column, vert_neg: Column, edits: Column) -> Column:
        return struct(
            vert_pos.cast("long").alias("up"),
            vert_neg.cast("long").alias("down"),
            edits.alias("edits"),
        )

    def bitwise_nor(left: Column, right: Column) -> Column:
        return left.bitwiseOR(right).bitwiseXOR(band_mask)

    def advance(state: Column, column: Column) -> Column:
        vert_pos, vert_neg = state["up"], state["down"]

        def compute_diag_zero(match_mask: Column) -> Column:
            carried = (match_mask.bitwiseAND(vert_pos) + vert_pos).bitwiseXOR(vert_pos)
            return (
                carried.bitwiseOR(match_mask).bitwiseOR(vert_neg).bitwiseAND(band_mask)
            )

        def compute_next_state(diag_zero: Column) -> Column:
            horiz_pos = vert_neg.bitwiseOR(bitwise_nor(diag_zero, vert_pos))
            horiz_neg = diag_zero.bitwiseAND(vert_pos)
            diag_zero_below = shiftright(diag_zero, 1)
            return make_state(
                horiz_neg.bitwiseOR(bitwise_nor(diag_zero_below, horiz_pos)),
                diag_zero_below.bitwiseAND(horiz_pos),
                state["edits"] + 1 - getbit(diag_zero, length_diff + max_edits),
            )

        match_bits = (
            when(
                get(row_chars, column + (t - max_edits)) == column_chars[column], 1 << t
            ).otherwise(0)
            for t in range(diagonals)
        )
        next_state = let(
            let(sum(match_bits).cast("long"), compute_diag_zero), compute_next_state
        )
        return when(state["edits"] > max_edits, state).otherwise(next_state)

    initial_state = make_state(
        lit(band_mask - above_first_row), lit(above_first_row), F.abs(length_diff)
    )
    return aggregate(sequence(lit(0), size(column_chars) - 1), initial_state, advance)[
        "edits"
    ]
