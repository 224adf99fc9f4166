"""Synthetic golden registry in which each house tests one rule. Region 77 reuses object ids."""

from datetime import date

from tests.support import AS_OF_DATE, edges, write_snapshot, zips

GUID = "A0EEBC99-9C0B-4EF8-BB6D-6BB9BD380A11"


def _address_object_row(objectid, typename, name, level, **columns):
    return {
        "objectid": objectid,
        "typename": typename,
        "name": name,
        "level": level,
        **columns,
    }


def _house_row(objectid, housenum, housetype=2, **columns):
    return {
        "objectid": objectid,
        "housenum": housenum,
        "housetype": housetype,
        **columns,
    }


def _hierarchy_rows(district):
    place_edges = [(1, 0), (district, 1), (4, district), (5, 1), (6, 4), (7, 4), (8, 4)]
    house_edges = [
        (101, 6),
        (102, 6),
        (103, 6),
        (104, 7),
        (105, 5),
        (106, 8),
        (107, 6),
        (108, 7),
    ]
    return [
        *edges(place_edges + house_edges),
        *edges([(105, 6)], isactive=0),
        *edges([(1, 0), (6, 1), (101, 6)], region=77),
    ]


ROWS = {
    "addressobjects": [
        _address_object_row(1, "Респ", "Северная", 1),
        _address_object_row(2, "р-н", "Озёрный", 2),
        _address_object_row(3, "с.п.", "Луговое", 4),
        _address_object_row(4, "с", "Луговка", 6, objectguid=GUID),
        _address_object_row(4, "с", "Старая Луговка", 6, isactive=0),
        _address_object_row(5, "г", "Светлый", 5),
        _address_object_row(6, "ул", "Мира", 8),
        _address_object_row(7, "пер", "Мира", 8),
        _address_object_row(8, "ул", "Закрытая", 8, isactive=0),
        _address_object_row(1, "г", "Столица", 1, region=77),
        _address_object_row(6, "ул", "Новая", 8, region=77),
    ],
    "adm_hierarchy": _hierarchy_rows(district=2),
    "mun_hierarchy": _hierarchy_rows(district=3),
    "houses": [
        _house_row(101, "2", id=1),
        _house_row(101, "2", id=1),
        _house_row(102, "10", addtype1=1, addnum1="А", addtype2=2, addnum2="3"),
        _house_row(103, None, housetype=4),
        _house_row(104, "5", housetype=99),
        _house_row(105, "1"),
        _house_row(106, "7"),
        _house_row(107, "1"),
        _house_row(108, "9", isactive=0),
        _house_row(101, "1", region=77),
    ],
    "houses_params": [
        *zips({101: "310102"}, startdate=AS_OF_DATE),
        *zips({101: "310000"}, enddate=date(2024, 10, 29)),
        *zips({102: "310102"}, enddate=AS_OF_DATE),
        *zips({103: "310102", 104: "310102", 105: "310050"}),
        *zips({106: "310001", 107: "310102", 108: "310101"}),
        *zips({107: "000"}, typeid=6),
        *zips({101: "770001"}, region=77),
    ],
    "addr_obj_params": [
        {"objectid": 4, "typeid": 6, "value": "01202", "startdate": date(2020, 1, 1)},
        {"objectid": 4, "typeid": 6, "value": "01201"},
        {"objectid": 4, "typeid": 7, "value": "01601", "enddate": date(2019, 12, 31)},
        {"objectid": 4, "typeid": 10, "value": "0100100"},
    ],
    "housetypes": [
        {"id": 2, "descr": "Дом"},
        {"id": 4, "descr": "Гараж", "isactive": 0},
    ],
    "addhousetypes": [{"id": 1, "descr": "Корпус"}, {"id": 2, "descr": "Строение"}],
    "city_indexes": [
        {"code": 310102, "city_name": "Луговка"},
        {"code": 770001, "city_name": "Столица"},
    ],
}


def write(output_dir):
    return write_snapshot(output_dir, ROWS)
