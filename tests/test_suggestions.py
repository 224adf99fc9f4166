"""Tests for type-ahead suggestions on a small set of synthetic streets."""

import pytest

from tests.support import to_multiset, edges, get_executed_plan, make_registry
from zipgrove.plans.suggestions import build_street_suggestions


@pytest.fixture(scope="module")
def town(spark):
    names = {
        11: "Садовая",
        12: "Большая Садовая",
        13: "ул. Светлая",
        14: "Ёлочная",
        15: None,
    }
    streets = [
        {"objectid": objectid, "name": name, "level": 8}
        for objectid, name in names.items()
    ]
    inactive_version = {"objectid": 14, "name": "Старая", "level": 8, "isactive": 0}
    street_by_house = {101: 12, 102: 12, 103: 13, 104: 11}
    houses = [
        {"objectid": house, "isactive": int(house != 104)}
        for house in [*street_by_house, 103]
    ]
    return make_registry(
        spark,
        addressobjects=[
            {"objectid": 1, "name": "Сосновка", "level": 6},
            *streets,
            inactive_version,
        ],
        houses=houses,
        adm_hierarchy=edges(
            [(1, 0), *((street, 1) for street in names), *street_by_house.items()]
        ),
    )


def test_suggests_largest_streets_by_prefix_of_any_word_in_current_name(town):
    suggestions_df = build_street_suggestions(town, count=2).filter(
        "typed IN ('с', 'сад', 'ел', 'ст', 'ул')"
    )
    assert to_multiset(
        suggestions_df.select("typed", "rank_no", "objectid", "house_count")
    ) == to_multiset(
        [
            ("с", 1, 12, 2),
            ("с", 2, 13, 1),
            ("сад", 1, 12, 2),
            ("сад", 2, 11, 0),
            ("ел", 1, 14, 0),
        ]
    )


def test_top_n_limit_is_applied_before_shuffle(town):
    plan = get_executed_plan(build_street_suggestions(town)).splitlines()
    assert any("WindowGroupLimit" in line and "Partial" in line for line in plan)
