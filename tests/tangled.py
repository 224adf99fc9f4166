"""Generate a synthetic snapshot full of edge cases, including deliberately malformed XML.

Ids are drawn from small ranges and values from short lists of edge cases, so cycles, multiple
parents, ties, duplicates and nulls are common. Only key columns are never null.
"""

import random
from datetime import UTC, date, datetime, timedelta

from pyspark.sql.types import StringType

from tests.support import write_snapshot, build_dump_xml
from zipgrove import tables
from zipgrove.tables import xml_attribute

REGIONS = [1, 18, 19, 77]
PLACE_IDS = range(1, 31)
HOUSES = range(10**10, 10**10 + 70)

_BOUNDARY_DATES = [
    date(2019, 12, 31),
    date(2020, 1, 1),
    date(2024, 10, 29),
    date(2024, 10, 30),
]
_BOUNDARY_DATES += [date(2024, 10, 31), date(2024, 11, 30), date(1500, 2, 28), None]
_LONG_NAME = "Длинная улица " * 5
_COLUMN_VALUES = {
    "startdate": [date(1900, 1, 1)] * 12 + _BOUNDARY_DATES,
    "enddate": [date(2079, 6, 6)] * 12 + _BOUNDARY_DATES,
    "updatedate": [date(2015, 5, 5), date(2024, 11, 1), None],
    "isactive": [1] * 9 + [0, 2, None],
    "level": [1, 2, 4, 5, 5, 6, 6, 7, 8, 8, 8, 8, 8, 8, 9, 0, None],
    "typeid": [5] * 7 + [6, 7, 7, 8, 10, 1, None],
    "name": [
        "Мира",
        "мира ",
        " Мира\N{NO-BREAK SPACE} ",
        "Мирная",
        "Mира",
        "Ёлки",
        "елка",
        "",
        " ",
    ]
    + [
        "Я",
        'A & "B" <c>, №1',
        "😀x",
        "\N{REPLACEMENT CHARACTER}",
        _LONG_NAME,
        f"Не{_LONG_NAME}",
        None,
    ],
    "typename": ["ул", "ул.", "г", "", None],
    "value": [f"1000{n:02}" for n in range(14)]
    + [
        "012300",
        "000000",
        "12300",
        " 100001",
        "100001\n",
        "10000a",
        "",
        "0",
        None,
        None,
    ]
    + [
        "77000001101",
        "77000001102",
        "1234567890123",
        "😀",
        "\N{REPLACEMENT CHARACTER}",
    ],
    "oktmo": ["77000001101", "77000002101", "100001", "", None],
    "housenum": [
        *map(str, range(1, 9)),
        "10",
        "007",
        " 2",
        "2А",
        "2 а",
        "2A",
        "3/1",
        "",
        " ",
        None,
    ]
    + ["1" * 10, "б/н ,", "4" + " " * 17 + "Б", "5\t"],
    "addnum1": [None, None, None, "", "А", "1"],
    "addnum2": [None, None, None, "2"],
    "housetype": [1, 1, 2, 2, 3, 99, None],
    "addtype1": [None, None, None, 1, 9],
    "addtype2": [None, None, None, 2, 0],
    "objectguid": [
        "a0eebc99-9c0b-4ef8-bb6d-6bb9bd380a11",
        "{A0EEBC999C0B4EF8BB6D6BB9BD380A11}",
    ]
    + [
        "a0eebc99-9c0b-4ef8-bb6d-6bb9bd380a11\n",
        "{a0eebc999c0b4ef8bb6d6bb9bd380a11",
        "",
        None,
    ],
}
_MALFORMED_VALUES = [
    "",
    "-1",
    " 1",
    "1.0",
    "1" * 19,
    "true",
    "2024-02-30",
    "2024-1-01",
    "0000-01-01",
    "x",
]


def write(folder, seed):
    rng = random.Random(seed)
    rows = {
        table.name: _generate_regional_rows(rng, table)
        for table in tables.REGIONAL_TABLES
    }
    for table in (tables.HOUSES_PARAMS, tables.ADM_HIERARCHY):
        rows[f"{table.name}_delta"] = _deliveries(rng, table, rows[table.name])
    house_types = [
        {"id": 1, "descr": "Дом"},
        {"id": 2, "descr": "Дом"},
        {"id": 3, "descr": None},
    ]
    rows["housetypes"] = rows["addhousetypes"] = house_types + house_types[:1]
    rows["city_indexes"] = [
        {
            "code": rng.choice([None, 12300, 0, *range(100000, 100010)]),
            "zip_code": rng.choice(_COLUMN_VALUES["value"]),
            "city_name": rng.choice(["Тверь", "тверь", "", None]),
        }
        for _ in range(22)
    ]
    rows["dump_files"] = _generate_dump_files(rng)
    return write_snapshot(folder, rows)


def _get_object_ids(table):
    if "hierarchy" in table.name:
        return [*PLACE_IDS, *HOUSES]
    return (
        [*HOUSES, *PLACE_IDS[-2:]]
        if table.name.startswith("houses")
        else list(PLACE_IDS)
    )


def _size(table):
    return len(_get_object_ids(table)) * (7 if table.name.endswith("params") else 2)


def _generate_row(rng, table, region, row_id):
    default_values = {
        f.name: [None, "0" if f.dataType == StringType() else 1] for f in table.schema
    }
    row = {
        column: rng.choice(_COLUMN_VALUES.get(column, default_values[column]))
        for column in table.columns
    }
    objectid = rng.choice(_get_object_ids(table))
    # A place's parent usually has a slightly lower id, which produces deep hierarchies, and a
    # house's parent is usually any place. The remaining parents are arbitrary and may be invalid.
    parent_candidates = (
        PLACE_IDS if objectid in HOUSES else range(max(objectid - 4, 0), objectid)
    )
    parent = rng.choice(
        parent_candidates
        if rng.random() < 0.85
        else [*PLACE_IDS, 0, None, 999, objectid]
    )
    if rng.random() < 0.6:
        hex_groups = [f"{rng.getrandbits(16):04X}" for _ in range(8)]
        row["objectguid"] = rng.choice(["-", ""]).join(hex_groups)
    path = rng.choice([f"{parent}.{objectid}", str(objectid), None])
    hierarchy_fields = {"parentobjid": parent, "path": path}
    return {
        **row,
        **hierarchy_fields,
        "region": region,
        "id": row_id,
        "objectid": objectid,
    }


def _generate_regional_rows(rng, table, regions=REGIONS):
    rows = []
    for region in regions:
        region_rows = [
            _generate_row(rng, table, region, row_id) for row_id in range(_size(table))
        ]
        for row in region_rows:
            version_ids = [
                other["id"]
                for other in region_rows
                if other["objectid"] == row["objectid"]
            ]
            for link_column in ("previd", "nextid"):
                row[link_column] = rng.choice(
                    [*version_ids, *version_ids, 0, None, 3, 10**12]
                )
        rows += region_rows + rng.sample(region_rows, len(region_rows) // 8)
    return rows


def _deliveries(rng, table, base_rows):
    rows = []
    for i in range(700):
        if rows and rng.random() < 0.15:
            row = rng.choice(rows)
        else:
            new_row = _generate_row(
                rng,
                table,
                rng.choice(REGIONS[1:]),
                rng.randrange(0, _size(table) + 90, 3),
            )
            row = (
                rng.choice(base_rows[len(base_rows) // 2 :])
                if rng.random() < 0.1
                else new_row
            )
            row = {**row, "dump_date": date(2024, 11, rng.choice([1, 2, 5]))}
        # 30-minute steps put many deliveries exactly on session and join window boundaries.
        delay = timedelta(
            minutes=30 * rng.randrange(200), microseconds=rng.choice([0, 0, 0, 1])
        )
        received_at = datetime(2024, 11, 1, tzinfo=UTC) + delay
        rows.append({**row, "delivery_id": i * 37 % 701, "received_at": received_at})
    return rows


def _to_xml_record(table, row):
    """Convert a row to XML attributes, injecting a malformed value into about 10% of records.

    The RNG is seeded from the record, so duplicate rows produce identical output.
    """
    non_null_columns = [
        field.name for field in table.record_fields if row[field.name] is not None
    ]
    record = {xml_attribute(column): row[column] for column in non_null_columns}
    rng = random.Random(repr(record))
    if "ISACTIVE" in record and rng.random() < 0.3:
        record["ISACTIVE"] = rng.choice(["true", "true", "false"])
    if rng.random() < 0.1:
        record[rng.choice([*record, "HOUSETYPE", "OBJECTID", "OTHER"])] = rng.choice(
            _MALFORMED_VALUES
        )
    return record


def _generate_dump_files(rng):
    def render_xml(table, rows):
        records = [_to_xml_record(table, row) for row in rows]
        text = build_dump_xml(table, records, rng.choice(["", "\n", "\r\n  "]))
        return (
            rng.choice(["", "\N{ZERO WIDTH NO-BREAK SPACE}"])
            + text
            + rng.choice(["", "\r\n"])
        )

    files = {
        "full_20241029/version.txt": "2024",
        "readme.txt": "",
        "full_20241029/_hidden": "x",
    }
    for table in tables.DICTIONARIES[:-1]:
        rows = [_generate_row(rng, table, None, rng.randrange(9)) for _ in range(12)]
        files[f"full_20241029/{table.prefix}_20241029.xml"] = render_xml(table, rows)
        files[f"full_20241029/77/{table.prefix}_20241029.xml"] = render_xml(table, rows)
    for table in tables.REGIONAL_TABLES:
        name = f"{table.prefix}_20241029"
        for region in (0, 19, 77):
            rows = _generate_regional_rows(rng, table, [region])
            files[f"full_20241029/{region:02}/{name}_a.XML"] = render_xml(
                table, rows[::2]
            )
            files[f"full_20241029/{region:02}/{name}_б +%20.xMl"] = render_xml(
                table, rows[1::2]
            )
        for dump in ("delta_20241101", "delta_20241105"):
            rows = [
                _generate_row(rng, table, 77, rng.randrange(30) * 20) for _ in range(30)
            ]
            files[f"{dump}/77/{name}.xml"] = complete_xml = render_xml(table, rows)
        for path in ("77_old/{}.xml", "77/{}.xml.bak", "77/old/{}.xml", "{}.xml"):
            files[f"full_20241029/{path.format(name)}"] = complete_xml
        files[f"other/77/{name}.xml"] = files[
            f"full_20241029/77/{name.lower()}.xml"
        ] = complete_xml
        truncated_xml = rng.choice(
            [complete_xml[:-1], complete_xml[:900], complete_xml + "<"]
        )
        files[f"full_20241029/77/{name}_cut.xml"] = truncated_xml
        files[f"full_20241029/40/{name}_empty.xml"] = rng.choice(
            ["", "\n", f"<{table.root} />"]
        )
    start = datetime(2024, 10, 29, tzinfo=UTC)
    return [
        {
            "path": path,
            "content": text,
            "received_at": start + timedelta(hours=rng.randrange(99)),
        }
        for path, text in files.items()
    ]
