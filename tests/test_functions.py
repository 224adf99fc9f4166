from datetime import UTC, date, datetime
from functools import partial

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from zipgrove.functions import addresses, dates, text
from zipgrove.functions.guids import canonical_uuid
from zipgrove.functions.xml import parse_attributes, parse_typed_value
from zipgrove.tables import HOUSES

# Synthetic GUID for these tests.
GUID = "a0eebc99-9c0b-4ef8-bb6d-6bb9bd380a11"


@pytest.fixture
def check(spark):
    """Assert that a column function maps each key of a dict to its value."""

    def assert_cases(func, cases, data_type="string"):
        df = spark.createDataFrame([(value,) for value in cases], f"given {data_type}")
        results = [row[0] for row in df.select(func(F.col("given"))).collect()]
        assert dict(zip(cases, results, strict=True)) == cases

    return assert_cases


def test_format_house_label_keeps_space_for_null_part(check):
    check(
        lambda part: text.format_house_label(F.lit("1"), part, F.lit("А")),
        {None: "1  А", "к": "1 к А"},
    )


def test_squeeze_spaces_collapses_up_to_16_spaces_into_one(check):
    lengths = {1: 1, 2: 1, 16: 1, 17: 2, 18: 2, 32: 2, 33: 3}
    check(
        text.squeeze_spaces,
        {f"a{' ' * n}": f"a{' ' * remaining}" for n, remaining in lengths.items()},
    )


def test_separators_are_normalized_in_one_pass(check):
    check(text.tidy_separators, {"1 ,2,3 , ,": "1, 2,3, , ", "1  ,2": "1 , 2"})


def test_folding_keeps_homoglyphs_distinct(check):
    cases = {" ЁЛКИ\N{NO-BREAK SPACE} Mира ": "елки mира", "a\tb": "a\tb", None: None}
    check(text.fold_name, cases)
    check(text.fold_number, {" 12 А": "12а", "12A": "12a", None: ""})


def test_leading_number(check):
    cases = {
        "12А": 12,
        "  007/1": 7,
        "9" * 9: 999_999_999,
        "1" * 10: None,
        "№1": None,
        "": None,
    }
    check(text.leading_number, cases)


def test_guids_are_canonical_or_null(check):
    well_formed = [
        GUID.upper(),
        f"{{{GUID}}}",
        GUID.replace("-", ""),
        f"a0ee-{GUID[4:]}",
    ]
    malformed = [
        f"{{{GUID}",
        f"{GUID}\n",
        f" {GUID}",
        f"a-{GUID[1:]}",
        GUID[1:],
        "",
        None,
    ]
    check(canonical_uuid, dict.fromkeys(well_formed, GUID) | dict.fromkeys(malformed))


def test_malformed_guid_raises_in_strict_mode(check):
    check(lambda guid: canonical_uuid(guid, strict=True), {None: None, GUID: GUID})
    with pytest.raises(PySparkException, match="Malformed GUID: xyz"):
        check(lambda guid: canonical_uuid(guid, strict=True), {"xyz": None})


def test_parse_typed_value_accepts_only_exact_formats(check):
    def make_parser(column):
        return lambda value: parse_typed_value(value, HOUSES.schema[column])

    invalid_numbers = dict.fromkeys(
        ["", "-1", "+1", " 1", "1\n", "1.0", "1" * 19, "١", "true"]
    )
    check(make_parser("id"), {"007": 7, "9" * 18: 10**18 - 1} | invalid_numbers)
    check(make_parser("isactive"), {"true": 1, "false": 0, "2": 2, "TRUE": None})
    invalid_dates = dict.fromkeys(
        ["2023-02-29", "2024-2-01", "2024-02", "2024-02-01T00", "0000-01-01"]
    )
    check(make_parser("startdate"), {"2024-02-29": date(2024, 2, 29)} | invalid_dates)


def test_attributes_of_any_length_are_unescaped_and_not_trimmed(check):
    cases = {
        '<P VALUE=" &lt;a&gt; &#8470;&#10;" />': " <a> №\n",
        '<P VALUE="" />': "",
        '<P NOTE=" VALUE=" ID="1" />': None,
        f'<P VALUE=" {"x" * 600_000}&amp;" />': f" {'x' * 600_000}&",
        f"<P NOTE='{'x' * 600_000}' VALUE = '' />": "",
        f"<P NOTE='{'x' * 600_000}' VALUE=' ' />": " ",
    }
    check(lambda element: parse_attributes(element)["VALUE"], cases)


@pytest.mark.parametrize("padding", [0, 1 << 20])
def test_attribute_parsing_is_independent_of_element_length(check, padding):
    def parse_padded_element(raw_attribute):
        note = F.repeat(F.lit("x"), padding)
        element = F.concat(
            F.lit('<P NOTE="'), note, F.lit('" ID="1" '), raw_attribute, F.lit(" />")
        )
        attributes = parse_attributes(element)
        return F.struct(attributes["ID"], attributes["VALUE"])

    well_formed = {
        'VALUE="a]]>b"': "a]]>b",
        'VALUE="a\tb\r\nc\n"': "a b c ",
        'VALUE="&#9;&#x1F600;&#xFEFF;&amp;lt;&apos;"': "\t😀\N{ZERO WIDTH NO-BREAK SPACE}&lt;'",
        """VALUE='say "ID=2"/>'""": 'say "ID=2"/>',
    }
    # These attributes are intentionally malformed.
    malformed = ['VALUE="a & b"', 'VALUE="&#0;"', 'VALUE="open', "VALUE=bare", 'ID="2"']
    cases = {
        raw_attribute: ("1", value) for raw_attribute, value in well_formed.items()
    }
    check(parse_padded_element, cases | dict.fromkeys(malformed, (None, None)))


def test_date_and_hour_truncation_use_utc(check):
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 999_999, tzinfo=UTC)
    check(dates.utc_date, {before_epoch: date(1969, 12, 31)}, "timestamp")
    floor_to_hour = partial(dates.floor_time, micros=dates.HOUR_MICROS)
    check(
        lambda timestamp: F.unix_seconds(floor_to_hour(timestamp)),
        {before_epoch: -3600},
        "timestamp",
    )


def test_as_of_date_defaults_to_today():
    assert dates.resolve_as_of_date("2024-10-30") == date(2024, 10, 30)
    assert date.today() <= dates.resolve_as_of_date() <= date.today()


def test_free_text_addresses_are_split_into_zip_and_tokens(check):
    def parse_address(address):
        tokens = addresses.tokenize_address(address)
        remainder = addresses.join_tokens(addresses.remove_zip_and_apartment(tokens))
        return F.struct(addresses.typed_zip(tokens), remainder)

    # Synthetic addresses.
    cases = {
        "310102, с. Луговка, ул.Мира, д.12А, кв. 5": ("310102", "луговка мира 12 а"),
        "9-я Парковая 07/2 г Светлыи\N{COMBINING BREVE}": (
            None,
            "9 я парковая 07 2 светлый",
        ),
        "улица 8 Марта 8к2 стр. Б": (None, "8 марта 8 2 б"),
        "Миpa 3 г. Ёлкино": (None, "мира 3 елкино"),
        "Мира": (None, "мира"),
        None: (None, ""),
    }
    check(parse_address, cases)


def test_abbreviations_keep_a_word_of_at_least_four_letters(check):
    cases = {"8 марта": ["8 март"], "им мира": ["мира", "и мира"], "мир": []}
    check(addresses.abbreviations, cases)
