"""Convert between XML attribute strings and typed values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField

from zipgrove.functions.binding import let
from zipgrove.functions.text import is_digits

WHITESPACE = " \t\r\n"
MAX_DIGITS = 18

# Numeric columns that also accept the literals true and false.
FLAG_COLUMNS = ("isactive", "isactual")

# Escape the ampersand first to avoid double escaping. Tabs and line breaks are escaped because
# parsers normalize literal ones to spaces.
_ESCAPES = {
    "&": "&amp;",
    "<": "&lt;",
    ">": "&gt;",
    '"': "&quot;",
    "\t": "&#9;",
    "\n": "&#10;",
    "\r": "&#13;",
}
_INVALID_XML_CHAR_PATTERN = r"[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}]"

_ENTITIES = {"amp": "&", "lt": "<", "gt": ">", "quot": '"', "apos": "'"}
_UTF32_BOM = "0000FEFF"

# Captures the next attribute's name and value, or consumes a malformed remainder with both groups
# left empty.
_ATTRIBUTE_PATTERN = (
    r"\G(?:\A<[^\s/]++)?+(?!\s*+/>\z)"
    r"""(?:\s++([^\s="']++)\s*+=\s*+["']((?<=")[^"]*+(?=")|(?<=')[^']*+(?='))["']|(?s:.+))"""
)
# Fast path: nearly all elements have this form, need no unescaping and can be split on quotes.
_PLAIN_ELEMENT_PATTERN = r'\A<\w++(?: \w++="[^"&\t\n\r]*+")++ />\z'


def parse_attributes(element: Column) -> Column:
    """Parse a self-closing XML element's attributes into a map of unescaped, untrimmed strings.

    Parsing does not depend on element length. Returns null if the element is malformed, has a
    duplicate attribute, or contains an undefined entity or invalid character reference.
    """

    def build_map(attributes: Column) -> Column:
        keys = attributes["keys"]
        values = attributes["values"]
        is_valid = F.size(F.array_except(keys, F.lit([""]))) == F.size(values)
        return F.when(is_valid, F.map_from_arrays(keys, values))

    def extract_keys_and_values(text: Column) -> Column:
        keys, values = (
            F.regexp_extract_all(text, F.lit(_ATTRIBUTE_PATTERN), group)
            for group in (1, 2)
        )
        values = F.array_compact(F.transform(values, _unescape))
        fast_path = F.when(
            text.rlike(_PLAIN_ELEMENT_PATTERN),
            let(F.split(text, '"'), _parse_plain_attributes),
        )
        return fast_path.otherwise(F.struct(keys.alias("keys"), values.alias("values")))

    return let(let(element, extract_keys_and_values), build_map)


def _parse_plain_attributes(pieces: Column) -> Column:
    """Return the attribute keys and values of a plain element that was split on double quotes."""

    def extract_key(index: Column) -> Column:
        return F.substring_index(F.substring_index(pieces[index - 1], "=", 1), " ", -1)

    value_indices = F.sequence(F.lit(1), F.size(pieces) - 1, F.lit(2))
    values = F.transform(value_indices, lambda index: pieces[index])
    return F.struct(
        F.transform(value_indices, extract_key).alias("keys"), values.alias("values")
    )


def _unescape(value: Column) -> Column:
    """Resolve XML references and replace each literal tab or line break with a space."""

    def unescape_segment(segment: Column) -> Column:
        name = F.regexp_extract(segment, r"\A&([^;]*+);", 1)
        suffix = F.substr(segment, F.length(name) + 3)
        return F.when(
            segment.startswith("&"), F.concat(let(name, _resolve_reference), suffix)
        ).otherwise(segment)

    def join_segments(pieces: Column) -> Column:
        return F.when(
            F.forall(pieces, lambda segment: segment.isNotNull()),
            F.array_join(pieces, ""),
        )

    normalized = F.regexp_replace(value, r"\r\n|[\t\n\r]", " ")
    return let(
        F.transform(F.split(normalized, "(?=&)"), unescape_segment), join_segments
    )


def _resolve_reference(reference: Column) -> Column:
    """Resolve a reference such as ``lt``, ``#60`` or ``#x3C`` to its character; null if invalid."""

    def decode_code_point(code_point: Column) -> Column:
        is_allowed = code_point.isin(9, 10, 13) | code_point.between(0x20, 0xD7FF)
        is_allowed |= code_point.between(0xE000, 0xFFFD) | code_point.between(
            0x10000, 0x10FFFF
        )
        encoded = F.unhex(
            F.concat(F.lit(_UTF32_BOM), F.lpad(F.hex(code_point), 8, "0"))
        )
        return F.when(is_allowed, F.decode(encoded, "UTF-32"))

    decimal = F.regexp_extract(reference, r"\A#0*([0-9]{1,7})\z", 1)
    hexadecimal = F.conv(
        F.regexp_extract(reference, r"\A#x0*([0-9A-Fa-f]{1,6})\z", 1), 16, 10
    )
    entities = F.create_map(
        *[F.lit(item) for pair in _ENTITIES.items() for item in pair]
    )
    code_point = F.coalesce(decimal.try_cast("int"), hexadecimal.try_cast("int"))
    return F.coalesce(entities[reference], let(code_point, decode_code_point))


def parse_typed_value(text: Column, field: StructField) -> Column:
    """Parse an attribute value as the field's type; null unless it matches the exact format.

    A plain cast would also accept signs, spaces, fractions and dates without a day.
    """
    if isinstance(field.dataType, StringType):
        return text
    if isinstance(field.dataType, DateType):
        is_iso_date = text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
        return F.when(is_iso_date, text.try_cast("date"))
    number = F.when(is_digits(text, f"1,{MAX_DIGITS}"), text.try_cast("bigint"))
    if field.name in FLAG_COLUMNS:
        return number.when(text == "true", 1).when(text == "false", 0)
    return number


def is_writable(field: StructField) -> Column:
    """Check whether a column's value can round-trip through an XML attribute."""
    value = F.col(field.name)
    if isinstance(field.dataType, StringType):
        is_valid = ~value.rlike(_INVALID_XML_CHAR_PATTERN)
    elif isinstance(field.dataType, DateType):
        is_valid = F.year(value).between(1, 9999)
    else:
        is_valid = value.between(0, 10**MAX_DIGITS - 1)
    return value.isNull() | is_valid


def format_attribute_value(field: StructField) -> Column:
    """Serialize and escape a column's value for use in a double-quoted XML attribute."""
    text = F.col(field.name).cast("string")
    if isinstance(field.dataType, StringType):
        for character, escape in _ESCAPES.items():
            text = F.replace(text, F.lit(character), F.lit(escape))
    return text
