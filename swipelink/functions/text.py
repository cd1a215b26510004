"""Normalized comparison keys for person names, site names and card numbers."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    arrow_udf,
    coalesce,
    concat,
    concat_ws,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sort_array,
    split,
    translate,
    trim,
    when,
)
from pyspark.sql.types import StringType

# Unicode White_Space characters plus the four information separators.
_WHITESPACE_CHARS = r"\p{IsWhite_Space}\x1c-\x1f"
# The lookbehind avoids rescanning a long run of inner whitespace from each of its characters.
_TRIM_PATTERN = rf"\A[{_WHITESPACE_CHARS}]++|[{_WHITESPACE_CHARS}](?<![{_WHITESPACE_CHARS}]{{2}})[{_WHITESPACE_CHARS}]*+\z"
# Fast path: most values are already clean, and matching is several times cheaper than replacing.
_CLEAN_SITE_PATTERN = r"(?s)\A[!-~].*[!-~]\z"
_CLEAN_NAME_PATTERN = r"\A[A-Z/]++(?: [A-Z/]++)*+\z"

# Titles to strip from names, and placeholders that desk staff enter when the name is unknown.
TITLES = ["DR", "MISS", "MR", "MRS", "MS", "MX", "PROF"]
PLACEHOLDER_NAMES = ["CARDHOLDER", "GUEST", "NO NAME", "UNKNOWN", "WALK IN"]


def site_key(site: Column) -> Column:
    """Lowercase and trim a site name. Null becomes ''."""
    text = coalesce(site.cast("string"), lit(""))
    return lower(
        when(text.rlike(_CLEAN_SITE_PATTERN), text).otherwise(
            regexp_replace(text, _TRIM_PATTERN, "")
        )
    )


def person_key(name: Column) -> Column:
    """Normalize a name to uppercase A-Z words, reordering ``LAST/FIRST`` to ``FIRST LAST``. Null becomes ''.

    Accented and non-Latin letters are removed, titles are kept, and ``A//B`` produces two spaces.
    """
    return _name_key(name, letters="A-Z")


def unicode_person_key(name: Column) -> Column:
    """Normalize a name like :func:`person_key`, but strip diacritics and keep letters from any script."""
    return _name_key(_normalize_nfkd(name), letters=r"\p{L}")


def _name_key(name: Column, letters: str) -> Column:
    upper = F.upper(name)
    stripped = regexp_replace(
        upper, rf"{_TRIM_PATTERN}|[^{letters}/{_WHITESPACE_CHARS}]+", ""
    )
    normalized = when(upper.rlike(_CLEAN_NAME_PATTERN), upper).otherwise(
        regexp_replace(stripped, rf"[{_WHITESPACE_CHARS}]+", " ")
    )
    return trim(concat_ws(" ", reverse(split(normalized, "/"))))


def _normalize_nfkd(text: Column) -> Column:
    """Apply Unicode NFKD normalization in a UDF, since Spark has no built-in for it."""

    def normalize_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                value and unicodedata.normalize("NFKD", value)
                for value in texts.to_pylist()
            ],
            pa.string(),
        )

    return arrow_udf(normalize_batch, StringType())(text)


def split_words(text: Column) -> Column:
    """Split text on whitespace into non-empty tokens, preserving order."""
    return regexp_extract_all(text, lit(rf"[^{_WHITESPACE_CHARS}]+"), 0)


def sort_words(text: Column) -> Column:
    """Sort words by code point and join them with single spaces, keeping duplicates."""
    return array_join(sort_array(split_words(text)), " ")


def plain_name(name: Column) -> Column:
    """Return the Unicode name key without titles or duplicate words, or '' for a placeholder name.

    Hyphens are treated as word separators, as they are in some logs.
    """
    name_words = array_except(
        split_words(unicode_person_key(translate(name, "-", " "))), lit(TITLES)
    )
    return regexp_replace(
        array_join(name_words, " "), rf"\A(?:{'|'.join(PLACEHOLDER_NAMES)})\z", ""
    )


def char_bigrams(text: Column) -> Column:
    """Return the character bigrams of the text, padded with one space at each end."""
    return regexp_extract_all(concat(lit(" "), text, lit(" ")), lit("(?s)(?=(..))."), 1)


def is_null_or_empty(text: Column) -> Column:
    """Return true for null or ''. Whitespace-only strings are not considered empty."""
    return text.isNull() | (text == "")


def is_usable_card(card: Column) -> Column:
    """Return false if the card number is null, empty or all zeros. The result is never null."""
    return coalesce(card.cast("string").rlike("[^0]"), lit(False))
