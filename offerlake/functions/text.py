"""Parsing and normalization for raw string columns."""

import re
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    col,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    split,
    transform,
    translate,
    trim,
    when,
)

# Spark's cast also accepts Java literals such as "1.5f" and "0x1p3", which must be rejected here.
_DOUBLE_PATTERN = (
    r"(?i)^\s*[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:e[+-]?\d++)?|nan|inf(?:inity)?)\s*$"
)
_INTEGER_PATTERN = r"^ *([+-]?\d+)(?:\.0+)? *\z"
# Unicode blocks of combining accents. Other combining marks, such as vowel signs, distinguish words.
_ACCENT_PATTERN = r"[\u0300-\u036f\u1ab0-\u1aff\u1dc0-\u1dff\ufe20-\ufe2f]"


def as_column(column: Column | str) -> Column:
    """Convert a column name to a ``Column``, returning an existing ``Column`` unchanged."""
    return col(column) if isinstance(column, str) else column


def is_non_empty(text: Column | str) -> Column:
    """Return true if the string is neither null nor empty. The result is never null."""
    text = as_column(text)
    return text.isNotNull() & (text != "")


def blank_to_null(text: Column | str) -> Column:
    """Replace empty strings with null. Other values, including spaces and "nan", are unchanged."""
    return nullif(text, lit(""))


def parse_double(text: Column | str) -> Column:
    """Parse decimal or scientific notation, NaN or infinity, allowing padding; null if invalid."""
    text = as_column(text)
    return when(text.rlike(_DOUBLE_PATTERN), text.try_cast("double"))


def parse_whole_number(text: Column | str) -> Column:
    """Parse a 32-bit integer such as 25 or 25.0, allowing a sign and padding; null if invalid."""
    return regexp_extract(text, _INTEGER_PATTERN, 1).try_cast("int")


def join_domain_list(domains: Column | str) -> Column:
    """Serialize a domain array in the campaign storage format: comma-separated, or '' if empty."""
    return array_join(domains, ",")


def split_domain_list(text: Column | str) -> Column:
    """Split a comma-separated list into distinct, trimmed, non-empty entries."""
    entries = transform(split(text, ","), lambda entry: trim(entry))
    return array_distinct(array_remove(entries, ""))


def ignoring_case_and_accents(text: Column | str) -> Column:
    """Return a case- and accent-insensitive comparison key.

    Spark's ``UNICODE_CI_AI`` collation is too broad: it also equates ligatures, space variants, etc.
    """
    return regexp_replace(
        translate(lower(text), *_build_letter_translation()), _ACCENT_PATTERN, ""
    )


@cache
def _build_letter_translation() -> tuple[str, str]:
    """Return accented letters and lowercase variants (e.g. final sigma), and their base letters."""
    base_by_letter = {}
    for letter in filter(str.isalpha, map(chr, range(0x10000))):
        base = re.sub(
            _ACCENT_PATTERN, "", unicodedata.normalize("NFD", letter)
        ).casefold()
        if len(base) == 1 and base != letter:
            base_by_letter[letter] = base
    return "".join(base_by_letter), "".join(base_by_letter.values())
