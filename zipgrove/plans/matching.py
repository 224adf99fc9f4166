"""Fuzzy matching of free-text addresses to houses in the registry.

Token spans from each request are looked up among the spelling variants of all current and former
names: in full, abbreviated, or with one typo corrected. A name adjacent to a house number is
parsed as the street, and a name in the remaining tokens as the settlement.

An abbreviation matches more names as the registry grows, so requests are never joined directly to
names. Instead, houses are indexed by the spellings that occur in requests and pre-aggregated by
address key. Texts and spellings are referenced by surrogate ids, so a long text is not duplicated
for each of its candidate parses.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zipgrove.codes import CITY, OBJECT_KEY, SETTLEMENT
from zipgrove.functions import addresses
from zipgrove.functions.addresses import (
    PLACE_TYPE_WORDS,
    join_tokens,
    extract_place_types,
    tokenize_address,
)
from zipgrove.operators.aggregates import (
    get_current_rows,
    select_distinct_keys,
    top_row_by_group,
)
from zipgrove.operators.filters import filter_by_levels
from zipgrove.operators.joins import (
    join_skewed_lookup,
    join_objects,
    join_parent,
    semi_join_objects,
    semi_join,
)
from zipgrove.operators.similarity import find_similar_pairs
from zipgrove.plans.trees import resolve_street_settlements
from zipgrove.plans.zips import get_non_null_zips
from zipgrove.registry import Registry
from zipgrove.staging import run_concurrently, stage, stage_all

# Minimum number of letters a word needs to be eligible for typo correction.
MIN_TYPO_LETTERS = 5

# Score multipliers. Each penalty outweighs all of the following ones combined.
LEADING_ZEROS_PENALTY = 0.7
FUZZY_NAME_PENALTY = 0.85
ZIP_MISMATCH_PENALTY = 0.95
MISSING_ADDITIONS_PENALTY = 0.98
KIND_MISMATCH_PENALTY = 0.99
FORMER_NAME_PENALTY = 0.995

# Wildcard index keys for requests that omit the settlement or zip.
_ANY_PLACE = -1
_ANY_ZIP = ""
_NAME_COLUMNS = ["street", "settlement"]
_PLACE_KEY = [*_NAME_COLUMNS, "with_area"]
_ADDRESS_KEY = [*_PLACE_KEY, "number", "zip"]


def match_addresses(requests: DataFrame, registry: Registry, day: date) -> DataFrame:
    """Return one row per request (request_id, text) with its best-matching active house.

    A request contains a street followed by a house number, with or without additional numbers. It
    may start with a zip and include an apartment, the settlement, and the street's parent areas.
    A name may be a former name, and may contain one abbreviated word or one typo. Candidates with
    fewer such fuzzy name matches rank higher, with an omitted settlement counting as one; the
    input zip breaks ties.

    score ranges from 0 to 1. status is 'matched', 'ambiguous' if several houses tie (the first is
    returned), or 'unmatched' with null region, objectid and zip_code.
    """
    normalized_names = registry.addressobjects.select(
        *OBJECT_KEY, join_tokens(tokenize_address("name")).alias("name")
    )
    normalized_names = normalized_names.filter(F.col("name") != "").distinct()
    (names, houses, texts), streets = run_concurrently(
        requests.sparkSession,
        lambda: stage_all(
            normalized_names,
            _build_house_number_variants(registry, day),
            _parse_requests(requests),
        ),
        lambda: stage(_get_streets_with_context(registry)),
    )
    name_variants = stage(_build_name_variants(names, registry))
    spellings = name_variants.groupBy("spelling", "cuts").agg(
        F.max("of_settlement").alias("of_settlement")
    )
    spellings, number_matches = stage_all(
        _with_unique_id(spellings, "spelling_id"), _match_house_numbers(texts, houses)
    )
    name_matches = stage(_match_names(texts, spellings))
    used_spellings = semi_join(
        spellings, _hint_shuffle_join(name_matches), ["spelling_id"]
    )
    used_spellings = join_skewed_lookup(
        name_variants, _hint_shuffle_join(used_spellings), ["spelling", "cuts"]
    ).select("name", "spelling_id")
    places = _build_place_variants(
        streets,
        stage(join_skewed_lookup(names, _hint_shuffle_join(used_spellings), ["name"])),
    )
    candidates = semi_join(
        _build_candidate_parses(name_matches, number_matches),
        _hint_shuffle_join(places),
        _NAME_COLUMNS,
    )
    parses = stage(_add_parse_context(candidates, texts))
    index = _build_address_index(houses, streets, places, parses)

    unmatched_tokens = F.array_except("others", F.coalesce("area", F.array()))
    is_valid_match = (F.size(unmatched_tokens) == 0) & (
        F.col("is_settlement") | ~F.col("street_last")
    )
    omits_settlement = (F.col("settlement") == _ANY_PLACE) & ~F.col("is_settlement")
    score = (
        F.col("fit")
        * F.pow(FUZZY_NAME_PENALTY, F.col("loose") + omits_settlement.cast("int"))
        * _penalty_if(F.col("zip") != F.col("typed_zip"), ZIP_MISMATCH_PENALTY)
        * _penalty_if(~F.arrays_overlap("kind", "kinds"), KIND_MISMATCH_PENALTY)
    )
    matches_by_score = (
        join_skewed_lookup(
            _explode_zip_with_wildcard(parses, "typed_zip"),
            _hint_shuffle_join(index),
            _ADDRESS_KEY,
        )
        .filter(is_valid_match)
        .groupBy("text_id", F.round(score, 6).alias("score"))
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
    )
    best_matches = top_row_by_group(matches_by_score, ["text_id"], ["score"])
    best_matches = _hint_shuffle_join(
        best_matches.join(
            _hint_shuffle_join(texts.select("text_id", "text")), "text_id"
        )
    )
    is_unique = F.col("first") == F.col("last")
    status = (
        F.when(is_unique, "matched")
        .when(~is_unique, "ambiguous")
        .otherwise("unmatched")
    )
    return join_skewed_lookup(
        requests.select("request_id", "text"), best_matches, ["text"], "left"
    ).select("request_id", "text", status.alias("status"), "first.*", "score")


def _hint_shuffle_join(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join. These rows compress so well that Spark underestimates their size."""
    return rows.hint("merge")


def _penalty_if(condition: Column, factor: float) -> Column:
    return F.when(condition, factor).otherwise(1.0)


def _slice_words(words: Column | str, start: Column, end: Column) -> Column:
    return F.slice(words, start + 1, end - start)


def _with_unique_id(rows: DataFrame, name: str) -> DataFrame:
    """Add a unique, non-negative id column. The ids are stable only after the rows are staged."""
    return rows.withColumn(name, F.monotonically_increasing_id())


def _explode_zip_with_wildcard(rows: DataFrame, column: str) -> DataFrame:
    return rows.withColumn(
        "zip", F.explode(F.array_compact(F.array(F.lit(_ANY_ZIP), column)))
    )


def _parse_requests(requests: DataFrame) -> DataFrame:
    """Parse each distinct text into its `typed_zip`, place types (`kinds`) and tokens (`words`)."""
    words = F.col("words")
    return (
        select_distinct_keys(requests, ["text"])
        .withColumn("words", tokenize_address("text"))
        .select(
            "text",
            addresses.typed_zip(words).alias("typed_zip"),
            extract_place_types("text").alias("kinds"),
            addresses.remove_zip_and_apartment(words).alias("words"),
        )
        .transform(_with_unique_id, "text_id")
    )


def _build_house_number_variants(registry: Registry, day: date) -> DataFrame:
    """Return a row per active house and `number` variant, with parent, zip and score (`fit`)."""
    houses = get_current_rows(registry.houses, "housenum", "addnum1", "addnum2")
    houses = join_objects(
        houses, get_current_rows(registry.adm_hierarchy, "parentobjid")
    )
    houses = join_objects(
        houses, get_non_null_zips(registry.houses_params, day), "left"
    )
    raw_number = F.concat_ws(" ", "housenum", "addnum1", "addnum2").alias("written")
    houses = stage(
        houses.select(*OBJECT_KEY, "parentobjid", "zip_code", "housenum", raw_number)
    )
    distinct_numbers = select_distinct_keys(
        houses, ["written", "housenum"]
    ).withColumns(
        {
            "bare": join_tokens(tokenize_address("housenum")),
            "full": join_tokens(tokenize_address("written")),
        }
    )
    full_number = F.col("full")
    base_number = F.col("bare")
    short_forms = {
        MISSING_ADDITIONS_PENALTY: base_number,
        LEADING_ZEROS_PENALTY: F.regexp_replace(full_number, r"\A0+(?=[0-9])", ""),
    }
    numbers_by_score = {1.0: full_number} | {
        score: F.nullif(number, full_number) for score, number in short_forms.items()
    }
    variant_structs = [
        F.struct(numbers_by_score[score].alias("number"), F.lit(score).alias("fit"))
        for score in numbers_by_score
    ]
    variants = stage(distinct_numbers).filter(base_number != "")
    variants = variants.select(
        "written", "housenum", F.inline(F.array(*variant_structs))
    ).dropna(subset="number")
    return join_skewed_lookup(houses, variants, ["written", "housenum"]).drop(
        "written", "housenum"
    )


def _get_streets_with_context(registry: Registry) -> DataFrame:
    """Return each house parent with its settlement, type (`kind`) and ancestor tokens (`area`)."""
    is_settlement = F.col("settlement_objectid").eqNullSafe(F.col("objectid"))
    return resolve_street_settlements(registry).select(
        *OBJECT_KEY,
        is_settlement.alias("is_settlement"),
        F.when(~is_settlement, F.col("settlement_objectid")).alias(
            "settlement_objectid"
        ),
        join_tokens(tokenize_address(F.get("path.name", 0))).alias("current_name"),
        extract_place_types(F.get("path.typename", 0)).alias("kind"),
        tokenize_address(join_tokens(F.slice("path.name", 2, F.size("path")))).alias(
            "area"
        ),
    )


def _build_name_variants(names: DataFrame, registry: Registry) -> DataFrame:
    """Expand each name into its full and abbreviated `spelling` variants.

    `cuts` is the number of abbreviated words, and `of_settlement` flags settlement names.
    """
    settlements = filter_by_levels(registry.addressobjects, [CITY, SETTLEMENT])
    name = F.col("name")
    is_settlement_name = F.col("of_settlement")
    flagged_names = names.select(name, F.lit(False).alias("of_settlement"))
    flagged_names = flagged_names.union(
        semi_join_objects(names, _hint_shuffle_join(settlements)).select(
            name, F.lit(True)
        )
    )
    distinct_names = flagged_names.groupBy(name).agg(
        F.max(is_settlement_name).alias("of_settlement")
    )
    abbreviation = F.explode_outer(F.array_distinct(addresses.abbreviations(name)))
    full_spellings = distinct_names.select(
        name, is_settlement_name, name.alias("spelling"), F.lit(0).alias("cuts")
    )
    return full_spellings.union(
        distinct_names.select(name, is_settlement_name, abbreviation, F.lit(1))
    ).dropna()


def _find_typo_corrections(texts: DataFrame, names: DataFrame) -> DataFrame:
    """Pair input words (`typed`) with name words (`meant`) one edit or transposition away."""

    def select_long_words(
        rows: DataFrame, words: Column, min_letters: int
    ) -> DataFrame:
        tokens = rows.select(F.explode(words).alias("text"))
        return tokens.filter(
            F.col("text").rlike(rf"\p{{L}}{{{min_letters}}}")
        ).distinct()

    input_words, vocabulary = stage_all(
        select_long_words(texts, F.col("words"), MIN_TYPO_LETTERS - 1),
        select_long_words(names, F.split("name", " "), MIN_TYPO_LETTERS),
    )
    edit_pairs = find_similar_pairs(input_words, vocabulary, [], max_edits=1).select(
        "left_text", "right_text"
    )
    transpositions = F.explode(addresses.adjacent_transpositions(F.col("text"))).alias(
        "text"
    )
    transposition_pairs = semi_join(
        input_words.select(F.col("text").alias("typed"), transpositions),
        vocabulary,
        ["text"],
    )
    return edit_pairs.union(transposition_pairs).toDF("typed", "meant")


def _get_phrase_starts(phrases: DataFrame, column: str) -> DataFrame:
    """Return the first `word` of each phrase and the phrase's `length` in words."""
    words = F.split(column, " ")
    return phrases.select(words[0].alias("word"), F.size(words).alias("length"))


def _find_candidate_spans(texts: DataFrame, phrase_starts: DataFrame) -> DataFrame:
    """Return token spans (`stretch`, `start`, `end`) matching a phrase's first word and length."""
    start, end = F.col("start"), F.col("end")
    lengths_by_word = phrase_starts.groupBy("word").agg(
        F.collect_set("length").alias("lengths")
    )
    words = texts.select("text_id", F.posexplode("words").alias("start", "word"))
    return (
        join_skewed_lookup(words, _hint_shuffle_join(lengths_by_word), ["word"])
        .join(_hint_shuffle_join(texts), "text_id")
        .withColumn(
            "end", F.explode(F.transform("lengths", lambda length: start + length))
        )
        .filter(end <= F.size("words"))
        .select(
            *["text_id", start, end],
            (end == F.size("words")).alias("is_last"),
            join_tokens(_slice_words("words", start, end)).alias("stretch"),
        )
    )


def _match_house_numbers(texts: DataFrame, houses: DataFrame) -> DataFrame:
    """Return the token spans (`number_start`, `number_end`) that match a known house `number`."""
    known_numbers = stage(select_distinct_keys(houses, ["number"]))
    spans = _find_candidate_spans(
        texts, _get_phrase_starts(known_numbers, "number")
    ).drop("is_last")
    spans = spans.toDF("text_id", "number_start", "number_end", "number")
    return semi_join(spans, known_numbers, ["number"])


def _match_names(texts: DataFrame, spellings: DataFrame) -> DataFrame:
    """Match token spans (`start`, `end`) to spelling ids; `loose` is 1 for a fuzzy match."""
    names = spellings.filter(F.col("cuts") == 0).select(F.col("spelling").alias("name"))
    corrections = stage(_find_typo_corrections(texts, names))
    name_starts = _get_phrase_starts(names, "name").toDF("meant", "length").distinct()
    misspelled_starts = join_skewed_lookup(
        corrections, _hint_shuffle_join(name_starts), ["meant"]
    ).select("typed", "length")
    spans = stage(
        _find_candidate_spans(
            texts, _get_phrase_starts(spellings, "spelling").union(misspelled_starts)
        )
    )

    span = F.col("stretch")
    position = F.col("place")
    correction = F.col("meant")
    distinct_spans = select_distinct_keys(spans, ["stretch"])
    words = F.split(span, " ")
    span_words = distinct_spans.select(
        span, F.posexplode(words).alias("place", "typed")
    )
    corrected_words = F.transform(
        words, lambda word, i: F.when(i == position, correction).otherwise(word)
    )
    span_corrections = join_skewed_lookup(
        span_words, _hint_shuffle_join(corrections), ["typed"]
    )
    candidates = distinct_spans.select(
        span, span.alias("spelling"), F.lit(0).alias("typos")
    )
    candidates = candidates.union(
        span_corrections.select(span, join_tokens(corrected_words), F.lit(1))
    )
    matches = (
        join_skewed_lookup(candidates, _hint_shuffle_join(spellings), ["spelling"])
        .withColumn("loose", F.col("typos") + F.col("cuts"))
        .filter(F.col("loose") <= 1)
        .select(span, "spelling_id", "of_settlement", "loose")
    )
    return join_skewed_lookup(spans, _hint_shuffle_join(matches), ["stretch"]).drop(
        "stretch"
    )


def _build_candidate_parses(
    name_matches: DataFrame, number_matches: DataFrame
) -> DataFrame:
    """Combine each `street` match and adjacent `number` with each `settlement` and the wildcard.

    The street and number span `since` to `until`, and the settlement spans `start` to `end`.
    """
    since, until, start, end = map(F.col, ["since", "until", "start", "end"])
    is_number_first = (
        F.col("is_last") & (F.col("number_start") == 0) & (F.col("number_end") == start)
    )
    street_parses = name_matches.join(_hint_shuffle_join(number_matches), "text_id")
    street_parses = street_parses.filter(
        is_number_first | (F.col("number_start") == end)
    ).select(
        *["text_id", "number", "loose", "of_settlement"],
        F.col("spelling_id").alias("street"),
        F.col("is_last").alias("street_last"),
        F.least(start, "number_start").alias("since"),
        F.greatest(end, "number_end").alias("until"),
    )
    place_matches = name_matches.withColumnsRenamed(
        {"spelling_id": "settlement", "loose": "loose_place"}
    )
    with_settlement = street_parses.join(
        _hint_shuffle_join(place_matches.filter("of_settlement").drop("of_settlement")),
        "text_id",
    )
    with_settlement = with_settlement.filter((end <= since) | (start >= until))
    with_settlement = with_settlement.withColumn(
        "loose", F.col("loose") + F.col("loose_place")
    )
    without_settlement = street_parses.withColumns(
        {"settlement": F.lit(_ANY_PLACE), "start": since, "end": since}
    )
    return with_settlement.select(without_settlement.columns).union(without_settlement)


def _add_parse_context(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Add the text's `typed_zip`, `kinds` and leftover tokens (`others`) to each candidate parse.

    Leftover tokens can only name an area, so a parse that has any requires a settlement.
    """
    since, until, start, end = map(F.col, ["since", "until", "start", "end"])

    def is_leftover(_: Column, position: Column) -> Column:
        return ~position.between(since, until - 1) & ~position.between(start, end - 1)

    may_have_settlement = F.col("of_settlement") | (F.col("settlement") != _ANY_PLACE)
    return (
        join_skewed_lookup(candidates, _hint_shuffle_join(texts), ["text_id"])
        .withColumn(
            "others",
            F.array_except(F.filter("words", is_leftover), F.lit(PLACE_TYPE_WORDS)),
        )
        .withColumn("with_area", F.size("others") > 0)
        .filter(may_have_settlement | ~F.col("with_area"))
        .drop("text", "words", "since", "until", "start", "end", "of_settlement")
    )


def _build_place_variants(streets: DataFrame, names: DataFrame) -> DataFrame:
    """Pair each spelling of a street with each spelling of its `settlement` and the wildcard."""
    street_variants = join_objects(streets, _hint_shuffle_join(names)).select(
        *[*OBJECT_KEY, "is_settlement", "settlement_objectid"],
        F.col("spelling_id").alias("street"),
        (F.col("name") != F.col("current_name")).alias("is_former"),
    )
    settlements = names.select(*OBJECT_KEY, "spelling_id")
    settlements = settlements.toDF("settlement_objectid", "region", "settlement")
    with_settlement = join_skewed_lookup(
        street_variants,
        _hint_shuffle_join(settlements),
        ["settlement_objectid", "region"],
    )
    without_settlement = street_variants.withColumn("settlement", F.lit(_ANY_PLACE))
    return with_settlement.unionByName(without_settlement).drop("settlement_objectid")


def _build_address_index(
    houses: DataFrame, streets: DataFrame, places: DataFrame, parses: DataFrame
) -> DataFrame:
    """Index the `first` and `last` house of each parsed address, along with the scoring columns.

    A street's `area` tokens are kept only for addresses that include a settlement.
    """
    has_settlement = F.col("is_settlement") | (F.col("settlement") != _ANY_PLACE)
    with_area = F.explode(F.array_distinct(F.array(F.lit(False), has_settlement)))
    places = places.withColumn("with_area", with_area).drop("is_settlement")
    candidate_houses = join_parent(
        _hint_shuffle_join(houses),
        semi_join(places, _hint_shuffle_join(parses), _PLACE_KEY),
    )
    candidate_houses = semi_join(
        candidate_houses, _hint_shuffle_join(parses), [*_PLACE_KEY, "number"]
    )
    house = F.struct("region", "objectid", "zip_code")
    return (
        join_parent(candidate_houses, _hint_shuffle_join(streets))
        .transform(_explode_zip_with_wildcard, "zip_code")
        .withColumn("area", F.when(F.col("with_area"), F.col("area")))
        .withColumn(
            "fit", F.col("fit") * _penalty_if(F.col("is_former"), FORMER_NAME_PENALTY)
        )
        .groupBy(*_ADDRESS_KEY, "area", "kind", "is_settlement", "fit")
        .agg(F.min(house).alias("first"), F.max(house).alias("last"))
    )
