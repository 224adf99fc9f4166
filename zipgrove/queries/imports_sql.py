"""SQL for the import queries. Parses the XML in ``dump_files`` with regular expressions."""

from __future__ import annotations

from zipgrove import tables
from zipgrove.jobs import directories, settlements
from zipgrove.queries.directories_sql import HOUSE_DIRECTORY, HOUSES_BY_STREET
from zipgrove.queries.settlements_sql import SETTLEMENT_EXPORT, min_zip_rollup_sql
from zipgrove.queries.snapshot import POST_DELTA_DATE, FULL_DUMP_NAME, REPORTING_DATE
from zipgrove.queries.snapshot_sql import active, all_zips_sql, attribute_sql
from zipgrove.tables import DumpTable, xml_attribute


def _table_layout_sql(table: DumpTable) -> str:
    def get_attributes(data_type: str) -> list[str]:
        fields = [
            field
            for field in table.record_fields
            if field.dataType.simpleString() == data_type
        ]
        return [xml_attribute(field.name) for field in fields]

    required = [xml_attribute(column) for column in table.required]
    metadata = (table.name, table.prefix, table.root, table.record, table.regional)
    return repr((*metadata, required, get_attributes("bigint"), get_attributes("date")))


_RECORDS_CTE = rf"""
    WITH layout(table_name, prefix, root, element, regional, required, numbers, dates) AS (
        VALUES {", ".join(map(_table_layout_sql, tables.DUMP_TABLES))}
    ), files AS (
        SELECT *, split_part(path, '/', 1) AS dump,
            try_strptime(dump[-8:], '%Y%m%d')::DATE AS dump_date,
            if(regional, split_part(path, '/', 2), '') AS folder,
            TRY_CAST(folder AS BIGINT) AS region,
            NOT regexp_matches(content, '(</' || root || '\s*|<' || root || '\s*/)>\s*$') AS cut_off
        FROM dump_files JOIN layout ON regexp_full_match(
            path,
            '(full|delta)_\d{{8}}/' || if(regional, '\d\d/', '') || prefix || '_20[^/]*\.(?i:xml)'
        )
    ), elements AS (
        SELECT * EXCLUDE (content),
            unnest(regexp_extract_all(content, '<' || element || '[\s/][^<]*')) AS xml
        FROM files WHERE NOT cut_off
    ), attributes AS (
        SELECT *, map(
            regexp_extract_all(xml, '(\w+)="([^"]*)"', 1),
            regexp_extract_all(xml, '(\w+)="([^"]*)"', 2).list_transform(lambda text: coalesce(
                regexp_extract_all(text, '&[^;]+;|[^&]+').list_transform(lambda piece: CASE
                    WHEN piece LIKE '&#x%' THEN chr(('0' || piece[3:-2])::INTEGER)
                    WHEN piece LIKE '&#%' THEN chr(piece[3:-2]::INTEGER)
                    ELSE coalesce(MAP {{
                        '&amp;': '&', '&lt;': '<', '&gt;': '>', '&quot;': '"', '&apos;': ''''
                    }}[piece], piece) END
                ).array_to_string(''), ''
            ))
        ) AS raw FROM elements
    ), records AS MATERIALIZED (
        SELECT *, list_sort(list_filter(numbers || dates, lambda name: CASE
            WHEN coalesce(raw[name], '') = '' THEN name IN required
            WHEN name IN dates THEN NOT regexp_full_match(raw[name], '\d{{4}}-\d\d-\d\d')
                OR raw[name] LIKE '0000%' OR TRY_CAST(raw[name] AS DATE) IS NULL
            WHEN name IN ('ISACTIVE', 'ISACTUAL') AND raw[name] IN ('true', 'false') THEN false
            ELSE NOT regexp_full_match(raw[name], '\d{{1,18}}') END
        )) AS faults FROM attributes
    )
"""


def _valid_rows_sql(
    table: DumpTable,
    source_sql: str = f"(FROM records WHERE dump = '{FULL_DUMP_NAME}')",
) -> str:
    """Build a subquery that casts a table's valid records to its schema.

    Records are read from `source_sql`, which defaults to the full dump.
    """
    columns = ["region"] if table.regional else []
    for field in table.record_fields:
        raw_expr = f"raw['{xml_attribute(field.name)}']"
        data_type = field.dataType.simpleString()
        if data_type == "bigint":
            raw_expr = f"replace(replace({raw_expr}, 'true', '1'), 'false', '0')"
        columns.append(f"TRY_CAST({raw_expr} AS {data_type}) AS {field.name}")
    return f"""(
        SELECT {", ".join(columns)} FROM {source_sql}
        WHERE table_name = '{table.name}' AND faults = []
    )"""


DUMP_FILE_INVENTORY = f"""{_RECORDS_CTE}
    SELECT path, strlen(d.content) AS size_bytes, table_name, dump_date, region, cut_off
    FROM dump_files d LEFT JOIN files USING (path)
"""

REJECTED_RECORDS = f"""{_RECORDS_CTE}
    SELECT path, table_name, raw['ID'] AS raw_id, raw['OBJECTID'] AS raw_objectid,
        array_to_string(faults, ',') AS bad_attributes
    FROM records WHERE faults != []
"""

IMPORT_FULL_DUMP = f"""{_RECORDS_CTE}
    SELECT f.table_name, f.folder, count(DISTINCT path) AS files,
        count(DISTINCT path) FILTER (f.cut_off) AS files_cut_off,
        count(xml) AS rows_read, count(*) FILTER (faults = []) AS rows_loaded
    FROM files f LEFT JOIN records USING (path) WHERE f.dump = '{FULL_DUMP_NAME}' GROUP BY ALL
"""

_DICTIONARY_ROWS = " UNION ALL BY NAME ".join(
    f"SELECT '{table.name}' AS dictionary, * FROM {_valid_rows_sql(table)}"
    for table in tables.DICTIONARIES
)
IMPORT_DICTIONARIES = f"""{_RECORDS_CTE}
    SELECT dictionary, id, level, name, shortname, code, descr, updatedate, startdate, enddate,
        isactive
    FROM ({_DICTIONARY_ROWS})
"""

IMPORT_REGION_SHARDS = (
    f"{_RECORDS_CTE} SELECT * FROM {_valid_rows_sql(tables.ADDRESSOBJECTS)}"
)

IMPORT_HOUSES = f"{_RECORDS_CTE} SELECT * FROM {_valid_rows_sql(tables.HOUSES)}"

IMPORT_RESUME_AFTER_STOP = (
    f"{_RECORDS_CTE} SELECT * FROM {_valid_rows_sql(tables.HOUSES_PARAMS)}"
)

IMPORT_DELTA_DUMPS = f"""{_RECORDS_CTE}
    SELECT table_name, region, raw['ID']::BIGINT AS id, raw['OBJECTID']::BIGINT AS objectid,
        TRY_CAST(raw['UPDATEDATE'] AS DATE) AS updatedate,
        TRY_CAST(raw['ENDDATE'] AS DATE) AS enddate, dump_date
    FROM records WHERE regional AND faults = []
    QUALIFY row_number() OVER (
        PARTITION BY table_name, region, id
        ORDER BY dump_date DESC, updatedate DESC NULLS LAST, enddate DESC NULLS LAST, objectid DESC
    ) = 1
"""

_SETTLEMENT_ZIPS = min_zip_rollup_sql(
    all_zips_sql(_valid_rows_sql(tables.HOUSES_PARAMS)),
    active(_valid_rows_sql(tables.ADM_HIERARCHY)),
    active(_valid_rows_sql(tables.ADDRESSOBJECTS)),
)
DUMP_TO_SETTLEMENT_ZIPS = f"""{_RECORDS_CTE}, params AS {_valid_rows_sql(tables.ADDR_OBJ_PARAMS)}
    SELECT * FROM ({_SETTLEMENT_ZIPS})
    LEFT JOIN {attribute_sql("params", 6, "okato")} USING (region, objectid)
    LEFT JOIN {attribute_sql("params", 7, "oktmo")} USING (region, objectid)
    LEFT JOIN {attribute_sql("params", 10, "kladr")} USING (region, objectid)
"""

DUMP_TO_DIRECTORIES = f"""{_RECORDS_CTE},
    {", ".join(f"{table.name} AS {_valid_rows_sql(table)}" for table in directories.RECIPE_TABLES)},
    counts AS (
        SELECT (region, zip_code, typename, name) AS street, count(DISTINCT h_objectid) AS houses
        FROM ({HOUSE_DIRECTORY}) GROUP BY ALL
    )
    SELECT lists.*, counts.houses AS house_count FROM ({HOUSES_BY_STREET}) lists
    JOIN counts ON street IS NOT DISTINCT FROM (region, zip_code, typename, name)
"""

# Encode the run number in the region key (100 * run + region) so that the table snapshots
# after each run stay separate within a single relation.
UPDATE_FROM_DELTA_FOLDER = f"""{_RECORDS_CTE}, runs AS (
        SELECT *, row_number() OVER (ORDER BY dump != '{FULL_DUMP_NAME}', dump_date) AS run
        FROM (SELECT DISTINCT dump, dump_date FROM files)
        WHERE dump = '{FULL_DUMP_NAME}' OR dump LIKE 'delta%'
    ), stored AS MATERIALIZED (
        SELECT table_name, 100 * upto.run + r.region AS region, raw, faults
        FROM records r JOIN runs own USING (dump) JOIN runs upto ON upto.run >= own.run
        WHERE regional AND faults = []
        QUALIFY row_number() OVER (
            PARTITION BY upto.run, table_name, r.region, raw['ID']::BIGINT
            ORDER BY own.run DESC, TRY_CAST(raw['UPDATEDATE'] AS DATE) DESC NULLS LAST,
                TRY_CAST(raw['ENDDATE'] AS DATE) DESC NULLS LAST, raw['OBJECTID']::BIGINT DESC
        ) = 1
    ), {", ".join(f"{t.name} AS {_valid_rows_sql(t, 'stored')}" for t in settlements.RECIPE_TABLES)},
    exports AS MATERIALIZED (
        SELECT region // 100 AS run, * REPLACE (region % 100 AS region)
        FROM ({SETTLEMENT_EXPORT.replace(str(REPORTING_DATE), str(POST_DELTA_DATE))})
    ), changes AS (
        SELECT region, objectid, arg_max(dump_date, run) AS changed_on
        FROM (FROM exports EXCEPT SELECT * REPLACE (run + 1 AS run) FROM exports)
        JOIN runs USING (run) GROUP BY ALL
    )
    SELECT * EXCLUDE (run) FROM exports JOIN changes USING (region, objectid)
    WHERE run = (SELECT max(run) FROM runs)
"""
