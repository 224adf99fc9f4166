from itertools import product

from pyspark.sql import functions as F

from tests.support import AS_OF_DATE, to_multiset, edges, make_registry, zips
from tests.typed import typed_addresses
from zipgrove import Registry
from zipgrove.plans.matching import match_addresses
from zipgrove.queries.lookups import match_free_text_addresses
from zipgrove.staging import stage

# (objectid, parent ID, level, type name, name). All places and addresses here are synthetic.
PLACES = [
    (1, 0, 1, "обл", "Северная"),
    (2, 1, 2, "р-н", "Озёрный"),
    (3, 1, 2, "р-н", "Горный"),
    (4, 2, 6, "с", "Луговка"),
    (5, 3, 6, "с", "Луговка"),
    (6, 4, 8, "ул.", "Парковая"),
    (7, 4, 8, "ул", "9-я Парковая"),
    (8, 4, 8, "пер", "Парковая"),
    (9, 5, 8, "ул", "Парковая"),
    (10, 10, 8, None, None),
    (11, 4, 8, "ул", "Карла Маркса"),
    (12, 5, 8, "ул", "Большая Садовая"),
]
# (objectid, parent ID, house number, additional number).
HOUSES = [
    (101, 6, "1", None),
    (102, 6, "12 A", None),
    (103, 6, "12А", "2"),
    (104, 7, "1", None),
    (105, 8, "1", None),
    (106, 9, "1", None),
    (107, 4, "007", None),
    (108, 10, None, None),
    (109, 11, "5", None),
    (110, 12, "3", None),
]
REQUESTS = {
    "Северная обл., Озерный район, село Луговка, улица Парковая, д. 1": (
        "matched",
        101,
    ),
    "горный р-н луговка ул парковая 1 кв 3": ("matched", 106),
    "Луговка, ул. Парковая, 1": ("ambiguous", 101),
    "Луговка, переулок Парковая, 1": ("matched", 105),
    "ул. 9-я Парковая 1, Луговка": ("matched", 104),
    "Лугвка, Пакровая 12а": ("matched", 102),
    "Луговка, Парковая 12а корп.2": ("matched", 103),
    "Луговка, ул. Колхозная, 12А": ("matched", 102),
    "с. Луговка, дом 7": ("matched", 107),
    "д. 007, с. Луговка": ("matched", 107),
    "ул. К. Маркса, 5": ("matched", 109),
    "Луговка, ул. Маркса, 5": ("matched", 109),
    "Лугов., ул. Б. Садовая, 3": ("matched", 110),
    "310106, Луговка, ул. Парковая, 1": ("matched", 106),
    "999999, Луговка, ул. Парковая, 1": ("ambiguous", 101),
    "Луговка, ул. Б. Сад., 3": ("unmatched", None),
    "Горный район, Луговка, ул. Маркса, 5": ("unmatched", None),
    "Луговка, ул. Парковая, 1Б": ("unmatched", None),
    "Луговка, ул. Парковая, 7": ("unmatched", None),
    "Луговка, ул. Заводская, 1": ("unmatched", None),
    "": ("unmatched", None),
    None: ("unmatched", None),
}


def test_free_text_addresses_match_expected_houses(spark):
    inactive_street = {
        "objectid": 6,
        "level": 8,
        "typename": "ул",
        "name": "Колхозная",
        "isactive": 0,
    }
    places = [
        dict(zip(["objectid", "_", "level", "typename", "name"], place))
        for place in PLACES
    ]
    registry = make_registry(
        spark,
        addressobjects=[inactive_street, *places],
        houses=[
            dict(zip(["objectid", "_", "housenum", "addnum1"], house))
            for house in HOUSES
        ],
        adm_hierarchy=edges(row[:2] for row in PLACES + HOUSES),
        houses_params=zips({house[0]: f"310{house[0]}" for house in HOUSES}),
    )
    duplicated_requests = list(enumerate([*REQUESTS] * 2))
    requests_df = spark.createDataFrame(
        duplicated_requests, "request_id int, text string"
    )

    rows = match_addresses(requests_df, registry, AS_OF_DATE).collect()
    assert len(rows) == 2 * len(REQUESTS)
    assert {row.text: (row.status, row.objectid) for row in rows} == REQUESTS
    assert all(row.zip_code == (row.objectid and f"310{row.objectid}") for row in rows)


def test_ambiguous_abbreviation_does_not_cause_join_explosion(spark, staged):
    # Synthetic streets with a common prefix, each with a house number 1.
    names = dict(enumerate(map("".join, product(["Садов"], *["бвгджз"] * 3)), 1))
    registry = make_registry(
        spark,
        addressobjects=[
            {"objectid": n, "level": 8, "name": name} for n, name in names.items()
        ],
        houses=[{"objectid": 1000 + n, "housenum": "1"} for n in names],
        adm_hierarchy=edges((1000 + n, n) for n in names),
    )
    requests = [
        (apartment, f"ул. Садов., 1, кв. {apartment}") for apartment in range(200)
    ]
    requests_df = spark.createDataFrame(requests, "request_id int, text string")

    matches_df = match_addresses(requests_df, registry, AS_OF_DATE)
    assert to_multiset(matches_df.select("status", "objectid")) == {
        ("ambiguous", 1001): len(requests)
    }
    assert max(count for _, count in staged) < 10 * (len(names) + len(requests))


def test_synthetic_addresses_match_their_source_houses(spark, data_dir):
    registry = Registry.from_parquet(spark, f"{data_dir}/sf0.1")
    matches_df = match_addresses(stage(typed_addresses(registry)), registry, AS_OF_DATE)
    is_correct = F.concat_ws("/", "region", "objectid") == F.col("request_id")
    counts = to_multiset(matches_df.select("status", is_correct))
    assert counts["matched", True] > 0.9 * counts.total()
    assert counts["matched", False] < 0.01 * counts.total()


def test_most_customer_addresses_are_matched(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    counts = to_multiset(match_free_text_addresses(spark, folder).select("status"))
    assert (
        counts.total()
        == spark.read.parquet(f"{folder}/typed_addresses.parquet").count()
    )
    assert 0.1 < counts["unmatched",] / counts.total() < 0.25
