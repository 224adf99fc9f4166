"""Normalize and tokenize free-text addresses, names and house numbers for matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from zipgrove.functions.binding import let
from zipgrove.functions.text import is_well_formed_zip, or_empty

# ё, plus the Latin homoglyphs of Cyrillic letters.
_HOMOGLYPHS = "ёaceopx"
_HOMOGLYPH_REPLACEMENTS = "еасеорх"

# Words that only indicate the type of the following address component.
ADDRESS_STOP_WORDS = (
    "россия г город д деревня с село п поселок х хутор снт гск мкр тер ул улица пер переулок "
    "пр проезд ш шоссе наб набережная дом к корп корпус стр"
).split()
_APARTMENT_MARKER = "кв"

# Maps the registry's abbreviation for each place type to its aliases.
PLACE_TYPES = {
    "респ": ["республика"],
    "край": [],
    "обл": ["область"],
    "р-н": ["район"],
    "г": ["гор", "город"],
    "п": ["пос", "поселок"],
    "с": ["село"],
    "д": ["дер", "деревня"],
    "х": ["хут", "хутор"],
    "мкр": ["мкрн", "микрорайон"],
    "тер": ["территория"],
    "снт": [],
    "гск": [],
    "ул": ["улица"],
    "пер": ["переулок"],
    "пр-д": ["проезд"],
    "пр-кт": ["пр-т", "просп", "проспект"],
    "б-р": ["бульвар"],
    "пл": ["площадь"],
    "ш": ["шоссе"],
    "наб": ["набережная"],
}
_PLACE_TYPE_BY_ALIAS = {
    alias: place_type
    for place_type, aliases in PLACE_TYPES.items()
    for alias in [place_type, *aliases]
}
PLACE_TYPE_WORDS = [alias for alias in _PLACE_TYPE_BY_ALIAS if "-" not in alias]
_HYPHENATED_TYPES_PATTERN = "|".join(
    alias for alias in _PLACE_TYPE_BY_ALIAS if "-" in alias
)

# An abbreviated name must retain a token with at least this many letters.
_MIN_KEPT_LETTERS = 4


def _normalize_text(text: Column | str) -> Column:
    """Lowercase text, strip diacritics (except in й) and map homoglyphs to Cyrillic."""
    composed = F.replace(
        F.lower(or_empty(text)), F.lit("и\N{COMBINING BREVE}"), F.lit("й")
    )
    return F.translate(
        F.regexp_replace(composed, r"\p{M}", ""), _HOMOGLYPHS, _HOMOGLYPH_REPLACEMENTS
    )


def tokenize_address(text: Column | str) -> Column:
    """Split text into letter and digit tokens, dropping stop words: ``д.12А`` gives 12 and а."""
    normalized = F.regexp_replace(
        _normalize_text(text), rf"(?U)\b(?:{_HYPHENATED_TYPES_PATTERN})\b", " "
    )
    tokens = F.regexp_extract_all(normalized, F.lit(r"\p{L}+|[0-9]+"), 0)
    return F.filter(tokens, lambda token: ~token.isin(ADDRESS_STOP_WORDS))


def join_tokens(tokens: Column | str) -> Column:
    return F.array_join(tokens, " ")


def extract_place_types(text: Column | str) -> Column:
    """Return the place types mentioned in the text as registry abbreviations."""
    type_by_alias = F.create_map(
        *[F.lit(item) for pair in _PLACE_TYPE_BY_ALIAS.items() for item in pair]
    )
    tokens = F.regexp_extract_all(_normalize_text(text), F.lit(r"\p{L}[\p{L}-]*"), 0)
    return F.array_compact(F.transform(tokens, lambda token: type_by_alias[token]))


def typed_zip(tokens: Column) -> Column:
    """Return the first address token if it is a six-digit zip code, otherwise null."""
    return F.when(is_well_formed_zip(F.get(tokens, 0)), F.get(tokens, 0))


def remove_zip_and_apartment(tokens: Column) -> Column:
    stripped = F.regexp_replace(
        join_tokens(tokens), rf"\A[0-9]{{6}}(?: |\z)| {_APARTMENT_MARKER} \S+", ""
    )
    return F.array_remove(F.split(stripped, " "), "")


def abbreviations(name: Column) -> Column:
    """Return all variants of a name with one alphabetic token truncated or dropped.

    `name` is a `join_tokens` result. Variants must retain a token of at least `_MIN_KEPT_LETTERS`
    letters.
    """

    def build_variants(tokens: Column) -> Column:
        def abbreviate_token(token: Column, index: Column) -> Column:
            def truncate_to(length: Column) -> Column:
                before = F.slice(tokens, 1, index)
                after = F.slice(tokens, index + 2, F.size(tokens))
                return F.concat_ws(
                    " ", before, F.when(length > 0, F.left(token, length)), after
                )

            lengths = F.when(
                token.rlike(r"\p{L}"), F.sequence(F.lit(0), F.length(token) - 1)
            )
            return F.transform(lengths, truncate_to)

        return F.flatten(F.array_compact(F.transform(tokens, abbreviate_token)))

    variants = let(F.split(name, " "), build_variants)
    return F.filter(
        variants, lambda variant: variant.rlike(rf"\p{{L}}{{{_MIN_KEPT_LETTERS}}}")
    )


def word_prefixes(tokens: Column) -> Column:
    """Return the distinct prefixes of the tokens, from one character to the full token."""

    def build_prefixes(token: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(1), F.length(token)), lambda n: F.left(token, n)
        )

    return F.array_distinct(F.flatten(F.transform(tokens, build_prefixes)))


def adjacent_transpositions(token: Column) -> Column:
    """Return every adjacent-character transposition of a token of at least two characters."""

    def transpose_at(position: Column) -> Column:
        return F.overlay(token, F.reverse(F.substring(token, position, 2)), position, 2)

    return F.transform(F.sequence(F.lit(1), F.length(token) - 1), transpose_at)
