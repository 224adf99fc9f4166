"""Normalize GUIDs to canonical strings, since Spark has no UUID type."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_HEX_DIGITS_PATTERN = "[0-9a-fA-F]{4}(?:-?[0-9a-fA-F]{4}){7}"
_GUID_PATTERN = rf"\A(?:{_HEX_DIGITS_PATTERN}|\{{{_HEX_DIGITS_PATTERN}\}})\z"

# Start position and length of each of the five groups in the 8-4-4-4-12 format.
_GROUP_SPANS = ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))


def canonical_uuid(guid: Column, strict: bool = False) -> Column:
    """Normalize a GUID to the lowercase 8-4-4-4-12 format.

    Accepts 32 hex digits in any case, with optional hyphens between groups of four and optional
    enclosing braces. Malformed input returns null, or fails the job if `strict`.
    """
    digits = F.translate(guid, "ABCDEF-{}", "abcdef")
    groups = [F.substring(digits, start, length) for start, length in _GROUP_SPANS]
    canonical = F.when(guid.rlike(_GUID_PATTERN), F.concat_ws("-", *groups))
    if strict:
        error = F.raise_error(F.concat(F.lit("Malformed GUID: "), guid))
        return canonical.when(guid.isNotNull(), error)
    return canonical
