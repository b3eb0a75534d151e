"""Text comparison and conversion helpers. Lengths are in code points, and only U+0020 counts as a space."""

import operator
import unicodedata
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    lower,
    regexp_extract_all,
    replace,
    rtrim,
    substr,
    substring,
    translate,
    trim,
    when,
)

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. Returns false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def normalize_text(text: ColumnOrName) -> Column:
    """Lowercase text and trim trailing spaces. All text comparisons use this normalization."""
    return lower(rtrim(text))


def normalize_literal(text: str) -> str:
    """Normalize a Python string the same way as ``normalize_text``."""
    return text.rstrip(" ").lower()


def is_one_of(text: ColumnOrName, *values: str) -> Column:
    """Check whether the text equals any value after normalizing both. Returns null for null text."""
    return normalize_text(text).isin([normalize_literal(value) for value in values])


def is_blank(text: ColumnOrName) -> Column:
    """Check whether the text is null, empty or only spaces."""
    return coalesce(rtrim(text) == "", lit(True))


def has_digit(text: ColumnOrName) -> Column:
    """Check for a digit, to distinguish numbers and street addresses from placeholders like 'N/A' or 'Unknown'."""
    return as_column(text).rlike("[0-9]")


def contains_any(text: ColumnOrName, keywords: Iterable[str]) -> Column:
    """Check whether the text contains any keyword, ignoring case. Wildcards are not supported."""
    lowered = lower(text)
    return any_of(lowered.contains(keyword.lower()) for keyword in keywords)


def occurrences(text: ColumnOrName, keyword: ColumnOrName) -> Column:
    """Count case-sensitive, non-overlapping occurrences of a non-empty keyword."""
    removed_chars = length(text) - length(replace(text, keyword))
    return (removed_chars / length(keyword)).cast("int")


def trimmed_length(text: ColumnOrName) -> Column:
    """Return the length of the text, excluding trailing spaces."""
    return length(rtrim(text))


def null_if_too_long(text: ColumnOrName, width: int) -> Column:
    """Return the text, or null if it exceeds ``width`` characters."""
    return when(length(text) <= width, as_column(text))


def truncate_to_width(text: ColumnOrName, width: int) -> Column:
    """Truncate the text to at most ``width`` characters."""
    return substring(text, 1, width)


def drop_leading(text: ColumnOrName, num_chars: int) -> Column:
    """Remove the first ``num_chars`` characters. Returns null for empty input."""
    return when(as_column(text) != "", substr(text, lit(num_chars + 1)))


def code_if_not_blank(text: ColumnOrName, code: str | None) -> Column:
    """Return ``code`` for non-blank text, otherwise null."""
    return when(~is_blank(text), lit(code).cast("string"))


def map_values(text: ColumnOrName, mapping: Mapping[str, str]) -> Column:
    """Look up normalized text in a small mapping. Unmapped values become null."""
    normalized = normalize_text(text)
    cases = [
        when(normalized == normalize_literal(key), value)
        for key, value in mapping.items()
    ]
    return coalesce(*cases, lit(None).cast("string"))


def parse_integer(text: ColumnOrName) -> Column:
    """Parse digits with an optional sign and surrounding spaces as a bigint. Returns null for other text."""
    return when(
        as_column(text).rlike(r"\A *[+-]?[0-9]+ *\z"), trim(text).try_cast("bigint")
    )


def has_non_latin_letter(text: ColumnOrName) -> Column:
    """Check whether the text contains a letter from a non-Latin script."""
    return as_column(text).rlike(r"[\p{L}&&[^\p{IsLatin}\p{IsCommon}]]")


def strip_accents(text: ColumnOrName) -> Column:
    """Replace accented Latin letters with their base letters."""
    latin_letters = map(chr, range(0x00C0, 0x0250))
    base_letters = {
        letter: unicodedata.normalize("NFD", letter)[0] for letter in latin_letters
    }
    replacements = {
        letter: base for letter, base in base_letters.items() if base.isascii()
    }
    return translate(text, "".join(replacements), "".join(replacements.values()))


def words(text: ColumnOrName) -> Column:
    """Tokenize text into lowercase words, removing accents and punctuation."""
    return regexp_extract_all(strip_accents(lower(text)), lit(r"[\p{L}\p{N}]+"), 0)
