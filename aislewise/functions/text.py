"""Text expressions for whitespace cleaning, brand inference, name matching and truncation."""

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    length,
    lit,
    lower,
    octet_length,
    regexp_replace,
    substring,
    substring_index,
    translate,
    trim,
    when,
)

from aislewise import rules

# Unicode whitespace plus the four ASCII separators, for use inside a regex character class.
WHITE_SPACE = r"\p{IsWhite_Space}\x1c-\x1f"

# Matches text whose only whitespace is the plain space. Printable ASCII is consumed in one run.
_ONLY_PLAIN_SPACES = rf"\A(?:[ -~]++|[^{WHITE_SPACE}])*+\z"

# Characters treated as accents: the combining diacritical marks and the two kana voicing marks.
_ACCENTS = "".join(map(chr, [*range(0x0300, 0x0370), 0x3099, 0x309A]))


def clean_text(text: Column) -> Column:
    """Trim text and collapse each run of whitespace to a single space; null becomes ''.

    Most values only need trimming, and checking for that is much cheaper than a regex replace.
    """
    only_needs_trim = ~text.contains("  ") & text.rlike(_ONLY_PLAIN_SPACES)
    return coalesce(
        when(only_needs_trim, trim(text)).otherwise(_normalise_whitespace(text)),
        lit(""),
    )


def is_blank(text: Column) -> Column:
    """Return whether `clean_text` would give '', stopping at the first non-whitespace character."""
    starts_with_visible_ascii = text.between("!", "~")
    return text.isNull() | ~(
        starts_with_visible_ascii | text.rlike(f"[^{WHITE_SPACE}]")
    )


def exceeds_cleaned_length(text: Column, limit: int) -> Column:
    """Return whether the cleaned text exceeds `limit` code points; short values skip cleaning."""
    return (octet_length(text) > limit) & (length(_normalise_whitespace(text)) > limit)


def strip_text(text: Column) -> Column:
    """Remove only leading and trailing whitespace, preserving nulls."""
    whitespace = f"[{WHITE_SPACE}]"
    return regexp_replace(
        text, rf"\A{whitespace}++|(?<!{whitespace}){whitespace}++\z", ""
    )


def infer_brand(title: Column) -> Column:
    """Infer the brand from the leading words of a title, up to its first hyphen or comma."""
    prefix = substring_index(substring_index(title, "-", 1), ",", 1)
    brand = substring_index(clean_text(prefix), " ", rules.BRAND_WORDS)
    return when(is_blank(prefix), rules.PLACEHOLDER_COMPANY).otherwise(brand)


def normalised_name_key(name: Column) -> Column:
    """Build a case- and accent-insensitive key, handling both composed and decomposed accents.

    The key is a plain string because Spark only supports sort-based operations on collated keys,
    which rules out hash aggregation, broadcast joins and sketches.
    """
    lowered = lower(name)
    is_ascii = octet_length(name) == length(name)
    return when(is_ascii, lowered).otherwise(
        translate(lowered, *_build_accent_translation())
    )


def truncate_with_ellipsis(text: Column, longest: int, keep: int) -> Column:
    """Truncate text longer than `longest` code points to its first `keep`, plus an ellipsis."""
    truncated = concat(substring(text, 1, keep), lit("..."))
    return when(length(text) > longest, truncated).otherwise(text)


def _normalise_whitespace(text: Column) -> Column:
    return trim(regexp_replace(text, f"[{WHITE_SPACE}]+", " "))


@cache
def _build_accent_translation() -> tuple[str, str]:
    """Build `translate` arguments to map accented letters to their base and drop combining marks."""
    base_letters = {"ς": "σ"}
    for letter in map(chr, range(0x80, 0x3100)):
        base = unicodedata.normalize("NFD", letter).rstrip(_ACCENTS)
        if (
            letter.isalpha()
            and letter == letter.lower()
            and len(base) == 1
            and base != letter
        ):
            base_letters[letter] = base
    return "".join(base_letters) + _ACCENTS, "".join(base_letters.values())
