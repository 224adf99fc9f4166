"""Generate a synthetic free-text address for every active house.

A hash of the house key determines the variations applied: abbreviated place types, letter case,
component order, a misspelled, abbreviated or former street name, an apartment number, or an omitted
region and district.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zipgrove.codes import CITY, OBJECT_KEY
from zipgrove.functions.addresses import PLACE_TYPES
from zipgrove.operators.aggregates import get_current_rows
from zipgrove.operators.joins import join_objects, join_parent
from zipgrove.plans.trees import build_place_paths
from zipgrove.registry import Registry


def typed_addresses(registry: Registry) -> DataFrame:
    """Return ``request_id`` (the expected house as ``region/objectid``) and the address ``text``."""
    original_names_df = registry.addressobjects.groupBy(*OBJECT_KEY).agg(
        F.min_by("name", "id").alias("first_name")
    )
    houses_df = join_objects(
        get_current_rows(registry.houses, "housenum", "addnum1", "addnum2"),
        get_current_rows(registry.adm_hierarchy, "parentobjid"),
    )
    houses_df = join_parent(
        houses_df, join_objects(build_place_paths(registry), original_names_df)
    )

    street = F.get("path", 0)
    name = F.when(_sample_one_in(4, "former"), F.col("first_name")).otherwise(
        street["name"]
    )
    houses_df = houses_df.withColumn("street", name)
    abbreviated_name = F.regexp_replace("street", r"(\p{L}{6})\p{L}+\z", "$1.")
    name = F.when(_sample_one_in(3, "typo"), _add_typo(F.col("street")))
    name = name.when(_sample_one_in(4, "abbreviation"), abbreviated_name).otherwise(
        F.col("street")
    )
    ancestors = F.filter(
        F.reverse(F.slice("path", 2, F.size("path"))),
        lambda place: (place.level >= CITY) | ~_sample_one_in(3, "short"),
    )
    ancestors_text = F.concat_ws(
        ", ", F.transform(ancestors, lambda place: _format_place(place, place["name"]))
    )
    street_address = F.concat_ws(
        " ",
        F.concat(_format_place(street, name), F.lit(",")),
        F.when(_sample_one_in(2, "house word"), "д."),
        "housenum",
        F.concat(F.lit("корп. "), "addnum1"),
        F.concat(F.lit("стр."), "addnum2"),
        F.when(_sample_one_in(5, "flat"), "кв. 17"),
    )
    text = F.when(
        _sample_one_in(4, "order"), F.concat_ws(", ", street_address, ancestors_text)
    )
    houses_df = houses_df.withColumn(
        "text", text.otherwise(F.concat_ws(", ", ancestors_text, street_address))
    )
    return houses_df.select(
        F.concat_ws("/", "region", "objectid").alias("request_id"),
        F.when(_sample_one_in(4, "case"), F.lower("text"))
        .otherwise(F.col("text"))
        .alias("text"),
    )


def _hash_bucket(num_buckets: Column | int, salt: str) -> Column:
    return F.pmod(F.xxhash64(F.lit(salt), *OBJECT_KEY), F.lit(num_buckets)).cast("int")


def _sample_one_in(n: int, salt: str) -> Column:
    return _hash_bucket(n, salt) == 0


def _format_place(place: Column, name: Column) -> Column:
    pairs = [
        (abbreviation, words[-1])
        for abbreviation, words in PLACE_TYPES.items()
        if words
    ]
    full_type = F.create_map(*[F.lit(item) for pair in pairs for item in pair])[
        place.typename
    ]
    place_type = F.coalesce(
        F.when(_sample_one_in(3, "kind in full"), full_type), place.typename
    )
    return F.concat_ws(" ", F.when(~_sample_one_in(6, "no kind"), place_type), name)


def _add_typo(name: Column) -> Column:
    """Apply one character deletion, substitution or transposition."""
    pos = _hash_bucket(F.greatest(F.length(name) - 1, F.lit(1)), "place") + 1
    bigram = F.substring(name, pos, 2)
    first_char = F.left(bigram, F.lit(1))
    typo_variants = F.array(
        first_char, F.concat(first_char, F.lit("о")), F.reverse(bigram)
    )
    return F.overlay(name, F.get(typo_variants, _hash_bucket(3, "slip")), pos, 2)
