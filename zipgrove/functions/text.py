"""Format house labels and normalize names and house numbers for comparison."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maximum number of consecutive spaces collapsed into a single space in a label.
SPACES_PER_SPACE = 16


def or_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def format_house_label(*parts: Column | str) -> Column:
    """Join parts with single spaces. Null parts become empty strings and keep their separator."""
    return F.concat_ws(" ", *map(or_empty, parts))


def squeeze_spaces(text: Column | str) -> Column:
    """Collapse each run of n spaces to ceil(n / 16) spaces, without trimming."""
    return F.regexp_replace(text, f" {{2,{SPACES_PER_SPACE}}}", " ")


def tidy_separators(text: Column | str) -> Column:
    """Replace each space-comma in a joined list with comma-space, in a single pass."""
    return F.replace(text, F.lit(" ,"), F.lit(", "))


def code_to_text(code: Column) -> Column:
    """Cast a numeric code to a decimal string. Lost leading zeros are not restored."""
    return code.cast("string")


def join_non_empty(separator: str, parts: Column) -> Column:
    """Join an array of strings, skipping null and empty elements."""
    return F.array_join(F.array_remove(parts, ""), separator)


def is_digits(text: Column, quantifier: str = "1,") -> Column:
    """Check whether text is all ASCII digits; `quantifier` is a regex repetition, e.g. ``1,18``."""
    return text.rlike(rf"\A[0-9]{{{quantifier}}}\z")


def is_well_formed_zip(text: Column) -> Column:
    return is_digits(text, "6")


def fold_name(name: Column | str) -> Column:
    """Lowercase a name, replace ё with е, and normalize and trim spaces."""
    normalized = F.translate(F.lower(name), "ё\N{NO-BREAK SPACE}", "е ")
    return F.trim(F.regexp_replace(normalized, " {2,}", " "))


def fold_number(number: Column | str) -> Column:
    """Lowercase a house number and remove its spaces; null becomes an empty string."""
    return F.replace(F.lower(or_empty(number)), F.lit(" "), F.lit(""))


def leading_number(housenum: Column | str) -> Column:
    """Extract a house number's leading integer; null if it is missing or exceeds nine digits."""
    return F.regexp_extract(housenum, r"\A *([0-9]{1,9})(?![0-9])", 1).try_cast(
        "bigint"
    )
