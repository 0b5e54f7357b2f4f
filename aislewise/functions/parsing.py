"""Parse prices, review counts and ratings from scraped text.

Malformed input never raises an error. Each field has one expression for its value and one for its
parse status, which records how the value was parsed or why parsing failed.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    floor,
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    translate,
    when,
)
from pyspark.sql.types import DecimalType

from aislewise.functions.text import WHITE_SPACE
from aislewise.schemas import PRICE, RATING

# Currency symbols and the thousands separator, which may appear anywhere in a price.
_PRICE_FORMATTING_CHARS = "$€£,"

# Number patterns. Bounds are checked in the regex, which is exact for numbers of any length and
# requires only one cast per value.
_ANY_NUMBER = r"\d++\.?+\d*+|\.\d++"
_ABOVE_0_BELOW_A_MILLION = r"(?=[0.]*+[1-9])0*+\d{0,6}+(?:\.\d*+)?+"
_FROM_0_TO_5 = r"(?=\.?\d)0*+(?:5(?:\.0*+)?+|[1-4]?+(?:\.\d*+)?+)"

# A range has exactly one hyphen, with a number on each side.
_RANGE_SIDE = rf"[^\d.-]*+(?:{_ANY_NUMBER})(?!\.)[^-]*+"
_RANGE = rf"\A{_RANGE_SIDE}-{_RANGE_SIDE}\z"

# Decimal type used to sum the two bounds of a range.
_RANGE_SUM_TYPE = DecimalType(37, 27)


def price(text: Column) -> Column:
    """Parse a dollar price: the midpoint of a range like '$50-$100', or the first number if valid."""
    single_price = _extract_first_number(
        _strip_price_formatting(text), _ABOVE_0_BELOW_A_MILLION
    )
    return when(_is_range(text), _range_midpoint(text)).otherwise(
        single_price.cast(PRICE)
    )


def price_overflows(text: Column) -> Column:
    """Return whether the text is a range whose midpoint overflows the price type."""
    return _is_range(text) & _range_midpoint(text).isNull()


def price_parse_status(text: Column, parsed: Column) -> Column:
    """Classify a `price` result as 'range', 'single', 'overflow', 'missing' or 'invalid'."""
    return (
        when(_is_range(text), when(parsed.isNull(), "overflow").otherwise("range"))
        .when(parsed.isNotNull(), "single")
        .otherwise(_missing_or_invalid(text))
    )


def parse_review_count(text: Column) -> Column:
    """Reviews as in '1,234 ratings' or '1.2K': 0 if unreadable, null if too large to store."""
    return coalesce(_scaled_review_count(text), lit(0.0)).try_cast("int")


def review_count_parse_status(text: Column, parsed: Column) -> Column:
    """Classify a `parse_review_count` result as 'parsed', 'overflow', 'missing' or 'invalid'."""
    return (
        when(parsed.isNull(), "overflow")
        .when((parsed > 0) | _scaled_review_count(text).isNotNull(), "parsed")
        .otherwise(_missing_or_invalid(text))
    )


def has_spurious_multiplier(text: Column) -> Column:
    """Return whether `parse_review_count` scales by a 'k' or 'm' that isn't the number's suffix."""
    number_pattern = rf"(?i)\A[^\d.]*+[\d.,]++[{WHITE_SPACE}+]*+"
    is_thousands = text.rlike(number_pattern + r"k(?!\p{L})")
    is_millions = text.rlike(number_pattern + r"m(illions?)?(?!\p{L})")
    return ~when(_has_letter(text, "k"), is_thousands).when(
        _has_letter(text, "m"), is_millions
    )


def parse_rating(text: Column) -> Column:
    """Parse the first number in text like '4.5 out of 5'; return null if it is outside 0-5."""
    return _extract_first_number(text, _FROM_0_TO_5).cast(RATING)


def rating_parse_status(text: Column, parsed: Column) -> Column:
    """Classify a `parse_rating` result as 'parsed', 'missing' or 'invalid'."""
    return when(parsed.isNotNull(), "parsed").otherwise(_missing_or_invalid(text))


def _strip_price_formatting(text: Column) -> Column:
    return translate(text, _PRICE_FORMATTING_CHARS, "")


def _is_range(text: Column) -> Column:
    return text.contains("-") & _strip_price_formatting(text).rlike(_RANGE)


def _range_midpoint(text: Column) -> Column:
    """Return the midpoint of a range, or null if it overflows the price type.

    Using `F.aggregate` also keeps the cleaning stage fast. Spark compiles a stage containing a
    lambda into many small methods; otherwise it generates one method too large to JIT-compile.
    """

    def add_bound(acc: Column, bound: Column) -> Column:
        return (
            acc + _cast_range_bound(_extract_first_number(bound, _ANY_NUMBER))
        ).try_cast(_RANGE_SUM_TYPE)

    total = aggregate(
        split(_strip_price_formatting(text), "-"),
        lit(0).cast(_RANGE_SUM_TYPE),
        add_bound,
    )
    # Dropping fractional cents from the sum does not affect the rounded midpoint.
    return (floor(total, 2) / 2).try_cast(PRICE)


def _cast_range_bound(number: Column) -> Column:
    """Cast to `_RANGE_SUM_TYPE`, truncating excess decimals because rounding could add a cent."""
    return regexp_replace(
        number, rf"(\.\d{{{_RANGE_SUM_TYPE.scale}}})\d+", "$1"
    ).try_cast(_RANGE_SUM_TYPE)


def _scaled_review_count(text: Column) -> Column:
    """Parse the count as a double; a 'k' anywhere means thousands, else an 'm' means millions."""
    without_commas = replace(text, lit(","))
    number = _extract_first_number(without_commas, _ANY_NUMBER).cast("double")
    return (
        when(_has_letter(text, "k"), number * 1_000)
        .when(_has_letter(text, "m"), number * 1_000_000)
        .otherwise(
            _regexp_extract_or_null(without_commas, r"\A\D*+(\d++)").cast("double")
        )
    )


def _has_letter(text: Column, letter: str) -> Column:
    return text.contains(letter) | text.contains(letter.upper())


def _extract_first_number(text: Column, pattern: str) -> Column:
    """Extract the first run of digits and dots, or null unless it fully matches `pattern`."""
    return _regexp_extract_or_null(text, rf"\A[^\d.]*+({pattern})(?![\d.])")


def _regexp_extract_or_null(text: Column, pattern: str) -> Column:
    """Extract the first capture group, or null if there is no match (`regexp_extract` gives '')."""
    return get(regexp_extract_all(text, lit(pattern)), 0)


def _missing_or_invalid(text: Column) -> Column:
    return when(text.isNull() | (text == ""), "missing").otherwise("invalid")
