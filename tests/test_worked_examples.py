"""Test audit, history and hierarchy queries on small synthetic inputs with hand-computed results.

By default, each row is in region 1, is active and valid on all dates, and has its 1-based position
in the list as its id.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from tests.support import to_multiset, edges, write_snapshot, zips
from zipgrove.cli import get_snapshot_queries

GUID = "a0eebc99-9c0b-4ef8-bb6d-6bb9bd380a11"
OTHER_GUID = GUID.replace("a", "f")
ADM, MUN = "adm_hierarchy", "mun_hierarchy"


def rows(columns, *values, **common_fields):
    return [
        dict(zip(columns.split(), row, strict=True)) | common_fields for row in values
    ]


def jan(day):
    return date(2020, 1, day)


def validity_period(start_day, end_day):
    return {"startdate": jan(start_day), "enddate": jan(end_day)}


EXAMPLES = {
    "unique_key_violations": (
        {
            "houses": rows("id objectid region", (1, 5, 1), (1, 5, 1), (1, 5, 2)),
            "houses_params": [
                *zips({5: "a"}),
                *zips({5: "b"}),
                *zips({5: "c"}, **validity_period(1, 2)),
            ],
            "city_indexes": rows(
                "code city_name", (7, "А"), (7, "Б"), (None, "В"), (None, "В")
            ),
        },
        [
            ("house_version", "1/1", 2, 1),
            ("house_zip", "1/5", 2, 2),
            ("city_code", "7", 2, 2),
        ],
    ),
    "guid_audit": (
        {
            "houses": rows(
                "objectid objectguid", (1, None), (2, f" {GUID}"), (3, GUID)
            ),
            "addressobjects": rows(
                "objectid objectguid",
                (4, f"{{{GUID}}}"),
                (5, "old"),
                (5, OTHER_GUID.upper()),
            ),
        },
        [
            ("houses", 1, 1, None, None, "missing"),
            ("houses", 1, 2, f" {GUID}", None, "malformed"),
            ("houses", 1, 3, GUID, GUID, "shared"),
            ("addressobjects", 1, 4, f"{{{GUID}}}", GUID, "shared"),
            ("addressobjects", 1, 5, OTHER_GUID.upper(), OTHER_GUID, "reformatted"),
        ],
    ),
    "dangling_references": (
        {
            "houses": rows("objectid housetype addtype1", (5, 2, 2)),
            "housetypes": [{"id": 2}],
            "houses_params": [*zips({5: "a"}), *zips({5: "a"}, region=2) * 2],
            ADM: edges([(5, 0), (5, None), (5, 5)]),
        },
        [
            ("houses", "addtype1", 1, 2, 1),
            ("houses_params", "objectid", 2, 5, 2),
            (ADM, "parentobjid", 1, 5, 1),
        ],
    ),
    "param_interval_audit": (
        {
            "houses_params": [
                {"objectid": 5, "typeid": 6, **period}
                for period in [
                    validity_period(1, 10),
                    validity_period(3, 4),
                    validity_period(11, 12),
                    validity_period(16, 20),
                ]
                + [validity_period(9, 8), {"enddate": None}]
            ]
        },
        [
            (1, 2, 5, 6, "overlap", 2),
            (1, 4, 5, 6, "gap", 3),
            (1, 5, 5, 6, "backwards", None),
            (1, 6, 5, 6, "null_bound", None),
        ],
    ),
    "version_chain_audit": (
        {
            "houses": rows(
                "objectid previd nextid", (5, 0, 2), (5, 1, 3), (5, None, 4), (6, 9, 0)
            )
        },
        [
            ("houses", 1, 2, "nextid", 3, "one_way"),
            ("houses", 1, 3, "nextid", 4, "other_object"),
            ("houses", 1, 4, "previd", 9, "missing"),
        ],
    ),
    "code_format_audit": (
        {
            "houses_params": zips(
                dict(enumerate([None, "", "12345 ", "123", "000000", "012300"]))
            )
        },
        [
            ("houses_params", 1, 5, "missing", 2, ""),
            ("houses_params", 1, 5, "not_digits", 1, "12345 "),
            ("houses_params", 1, 5, "wrong_length", 1, "123"),
            ("houses_params", 1, 5, "all_zeros", 1, "000000"),
            ("houses_params", 1, 5, "ok", 1, "012300"),
        ],
    ),
    "hierarchy_disagreements": (
        {
            "houses": [{"objectid": house} for house in range(1, 6)],
            ADM: edges([(1, 8), (1, 7), (2, 7), (3, 7)]),
            MUN: edges([(1, 7), (2, None), (4, 8)]) + edges([(5, 8)], isactive=0),
        },
        [
            (1, 2, 7, None, "different"),
            (1, 3, 7, None, "adm_only"),
            (1, 4, None, 8, "mun_only"),
            (1, 5, None, None, "neither"),
        ],
    ),
    "oktmo_mismatches": (
        {
            "houses_params": zips(
                {1: "01601000101", 2: "0160", 3: "0160", 4: "0160"}, typeid=7
            ),
            MUN: rows(
                "objectid oktmo",
                *enumerate(["01601000", "0161", "0160", None], 1),
                parentobjid=9,
            ),
        },
        [(1, 1, 9, "01601000101", "01601000", True), (1, 2, 9, "0160", "0161", False)],
    ),
    "declared_zip_check": (
        {
            "addr_obj_params": zips({8: "200002", 9: "200003"}),
            "houses_params": zips({1: "200001", 2: "200002", 3: None}),
            ADM: edges([(1, 8), (2, 8), (2, 8), (3, 8)]) + edges([(1, 9)], isactive=0),
        },
        [(1, 8, "200002", 2, 1, "200001"), (1, 9, "200003", 0, 0, None)],
    ),
    "duplicate_addresses": (
        {
            # The third house number ends in a Latin letter rather than a Cyrillic one.
            "houses": rows(
                "objectid housenum", *enumerate(["12А", "12 а", "12A", " ", None], 1)
            ),
            MUN: edges((house, 8) for house in range(1, 6)),
        },
        [(1, 1, 8, 1, 2), (1, 2, 8, 1, 2)],
    ),
    "zip_migrations": (
        {
            "houses_params": [
                *zips({1: "a", 2: "a", 3: "a"}),
                *zips({4: "a", 5: "a"}, enddate=jan(1)),
                *zips({4: "b", 6: "b"}, startdate=jan(2)),
            ]
        },
        [(1, "a", "b", 1, 0.25)],
    ),
    "house_zip_periods": (
        {
            "houses_params": [
                {"objectid": 5, "typeid": 5, "value": "a", **validity_period(*days)}
                for days in [(1, 9), (2, 3), (10, 12), (14, 15), (13, 12)]
            ]
        },
        [(1, 5, "a", jan(1), jan(12), 3), (1, 5, "a", jan(14), jan(15), 1)],
    ),
    "house_address_history": (
        {
            "houses_params": zips({5: "a"}, **validity_period(3, 10)),
            MUN: edges([(5, 8)], isactive=0, **validity_period(4, 30)),
            "addressobjects": [
                {"objectid": 8, "name": name, **validity_period(*days)}
                for name, days in {
                    "Старая": (1, 9),
                    "Новая": (10, 20),
                    "Поздняя": (21, 30),
                }.items()
            ],
        },
        [
            (1, 1, 1, 1, 5, "a", 8, None, "Старая", jan(4), jan(9)),
            (1, 1, 1, 2, 5, "a", 8, None, "Новая", jan(10), jan(10)),
        ],
    ),
    "object_renames": (
        {
            "addressobjects": rows(
                "startdate typename name isactive",
                (jan(9), "пер", "Мира", 1),
                (None, "ул", "мира", 0),
                (jan(2), "ул", "Мира", 0),
                (jan(5), "ул", "Мира", 0),
                objectid=8,
            )
        },
        [
            (1, 3, 8, jan(2), "ул", "мира", "ул", "Мира", "Мира"),
            (1, 1, 8, jan(9), "ул", "Мира", "пер", "Мира", "Мира"),
        ],
    ),
    "house_stock_by_month": (
        {
            "houses": rows(
                "objectid startdate enddate isactive",
                (1, jan(5), jan(6), 1),
                (2, jan(9), date(2020, 3, 9), 0),
                (3, jan(9), date(2019, 1, 1), 0),
                (4, None, jan(1), 1),
            )
        },
        [(1, jan(1), 3, 1, 2), (1, date(2020, 3, 1), 0, 1, 1)],
    ),
    "version_chain_origins": (
        {
            "houses": rows(
                "objectid previd isactive",
                *[(5, 0, 0), (5, 1, 0), (5, 2, 1), (6, 1, 1), (7, 6, 1), (7, 5, 0)],
                startdate=jan(1),
            )
        },
        [
            (1, 3, 5, 1, jan(1), 3, "complete"),
            (1, 4, 6, 4, jan(1), 1, "broken"),
            (1, 5, 7, 6, jan(1), 2, "loop"),
        ],
    ),
    "hierarchy_closure": (
        {ADM: edges([(1, 2), (2, 1), (3, 2), (4, 3), (4, 1), (5, 99)])},
        [(1, 1, 2, 1), (1, 2, 1, 1), (1, 3, 2, 1), (1, 3, 1, 2)]
        + [(1, 4, 3, 1), (1, 4, 1, 1), (1, 4, 2, 2)],
    ),
    "full_addresses": (
        {
            "addressobjects": rows(
                "objectid typename name level",
                (1, "обл", "Южная", 1),
                (2, None, "Мира", 8),
            )
            + rows("objectid typename name level", (3, "ул", "Ничья", 8)),
            "houses": rows("objectid housenum", (5, "1"), (6, "2"), (7, None)),
            ADM: edges([(1, 0), (2, 1), (5, 2), (6, 3)]),
        },
        [(1, 5, "обл Южная, Мира, 1", 2, True), (1, 6, "ул Ничья, 2", 1, False)]
        + [(1, 7, "", 0, False)],
    ),
    "stored_path_audit": (
        {
            MUN: rows(
                "objectid parentobjid path",
                (1, 0, "1"),
                (2, 1, "1.2"),
                (3, 2, "1.3"),
                (4, 4, None),
            )
        },
        [(MUN, 1, 3, "1.3", "1.2.3"), (MUN, 1, 4, None, "4")],
    ),
    "hierarchy_loops": (
        {
            ADM: edges([(2, 3), (3, 2), (1, 2)]) + edges([(3, 1)], isactive=0),
            MUN: edges([(4, 4), (2, 3)]) + edges([(3, 2)], region=2),
        },
        [(ADM, 1, 2, 2, 2), (ADM, 1, 3, 2, 2), (MUN, 1, 4, 4, 1)],
    ),
    "blocked_houses": (
        {
            "addressobjects": rows("objectid isactive", (1, 1), (2, 0), (3, 1)),
            "houses_params": zips({5: "b", 6: "a", 7: "c", 8: None}),
            ADM: edges([(1, 2), (2, 0), (5, 1), (6, 2), (6, 3), (7, 99), (8, 99)]),
        },
        [
            (1, 2, "inactive", 2, "a"),
            (1, 3, "no_edge", 1, "a"),
            (1, 99, "unknown", 1, "c"),
        ],
    ),
    "inherited_attributes": (
        {
            "houses": [{"objectid": 500}],
            "houses_params": zips({500: "own"}, typeid=7),
            "addr_obj_params": zips({1: "top", 3: "nearer", 200: None}),
            ADM: edges([(500, 300), *[(place + 1, place) for place in range(300)]]),
        },
        [(1, 500, 5, "nearer", 3, 298), (1, 500, 6, None, None, None)],
    ),
    "postal_zones": (
        {
            "houses_params": zips({1: "c", 2: "b", 3: "b", 4: "a", 5: "d", 6: "a"}),
            MUN: edges([(1, 8), (2, 8), (3, 9), (4, 9), (5, 0), (6, 0)]),
        },
        [(1, "a", "a", 3), (1, "b", "a", 3), (1, "c", "a", 3), (1, "d", "d", 1)],
    ),
    "settlement_zip_origins": (
        {
            "addressobjects": rows("objectid level", (1, 1), (2, 6)),
            "houses_params": zips({5: "200002", 6: "200002", 7: "1"}),
            ADM: edges([(1, 0), (2, 1), (6, 2), (5, 2), (7, 1)]),
        },
        [(1, 1, "1", 7, "200002"), (1, 2, "200002", 5, "200002")],
    ),
}


@pytest.fixture(scope="module")
def outcomes(spark, tmp_path_factory):
    """Run all examples concurrently, since running one at a time would leave most cores idle."""
    queries = get_snapshot_queries()

    def run_example(name, snapshot_dir):
        return to_multiset(
            queries[name](spark, write_snapshot(snapshot_dir, EXAMPLES[name][0]))
        )

    pool = ThreadPoolExecutor(6)
    yield {
        name: pool.submit(run_example, name, tmp_path_factory.mktemp(name))
        for name in EXAMPLES
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_result(outcomes, name):
    assert outcomes[name].result() == to_multiset(EXAMPLES[name][1])
