"""SQL for the directory queries."""

from __future__ import annotations

from zipgrove.queries.snapshot import POST_DELTA_DATE
from zipgrove.queries.snapshot_sql import active, apply_deltas_sql, all_zips_sql

_ACTIVE_EDGES = active("mun_hierarchy")
_PARENTS = f"""(
    SELECT region, objectid AS parentobjid, level, typename, name
    FROM {active("addressobjects")} SEMI JOIN {_ACTIVE_EDGES} USING (region, objectid)
)"""
_CITY_LOOKUP = """(
    SELECT coalesce(code::VARCHAR, zip_code) AS zip_code, count(DISTINCT city_name) AS names,
        CASE WHEN names = 1 THEN min(city_name) END AS city_name
    FROM city_indexes GROUP BY 1
)"""


def _house_directory_sql(zips_sql: str) -> str:
    return f"""
        SELECT DISTINCT region, objectid AS h_objectid, parentobjid AS addr_objectid, level,
            zip_code, typename, parent.name, kind.descr AS housetype, housenum,
            kind1.descr AS addtype1, addnum1, kind2.descr AS addtype2, addnum2
        FROM {active("houses")} house
        JOIN {zips_sql} USING (region, objectid)
        JOIN {_ACTIVE_EDGES} USING (region, objectid)
        JOIN {_PARENTS} parent USING (region, parentobjid)
        LEFT JOIN housetypes kind ON kind.id = house.housetype
        LEFT JOIN addhousetypes kind1 ON kind1.id = house.addtype1
        LEFT JOIN addhousetypes kind2 ON kind2.id = house.addtype2
    """


HOUSE_DIRECTORY = _house_directory_sql(all_zips_sql())

HOUSE_DIRECTORY_CITIES = f"""
    SELECT d.*, city_name FROM ({HOUSE_DIRECTORY}) d LEFT JOIN {_CITY_LOOKUP} USING (zip_code)
"""

DIRECTORY_REGION_BATCHES = f"""
    SELECT region, count(*) AS row_count,
        count(city_name) FILTER (region BETWEEN 1 AND 18) AS rows_with_city
    FROM ({HOUSE_DIRECTORY_CITIES}) GROUP BY ALL
"""

STREET_ZIPS = f"""
    SELECT DISTINCT region, level, zip_code, typename, name, city_name AS city
    FROM ({HOUSE_DIRECTORY_CITIES})
"""

STREET_ZIPS_BY_OBJECT = f"""
    SELECT DISTINCT region, addr_objectid, level, zip_code, typename, name FROM ({HOUSE_DIRECTORY})
"""

STREETS_BY_ZIP = f"""
    SELECT region, city AS city_name, zip_code, string_agg(name, ', ' ORDER BY name) AS name
    FROM ({STREET_ZIPS}) GROUP BY ALL
"""

HOUSES_BY_STREET = f"""
    WITH labelled AS (
        SELECT *, [housenum, housetype, addtype1, addnum1, addtype2, addnum2]
            .list_transform(lambda part: coalesce(part, ''))
            .array_to_string(' ')
            .regexp_replace(' {{1,16}}', ' ', 'g') AS label
        FROM ({HOUSE_DIRECTORY_CITIES})
    )
    SELECT region, city_name, zip_code, typename, name,
        replace(string_agg(label, ',' ORDER BY housenum NULLS LAST, label), ' ,', ', ') AS housenum
    FROM labelled GROUP BY ALL
"""

REBUILD_DIRECTORIES = f"""
    SELECT 'house_directory_cities' AS table_name, count(*) AS row_count FROM ({HOUSE_DIRECTORY})
    UNION ALL SELECT 'street_zips', count(*) FROM ({STREET_ZIPS})
    UNION ALL SELECT 'streets_by_zip', count(*) FROM ({STREETS_BY_ZIP})
    UNION ALL SELECT 'houses_by_street', count(*) FROM ({HOUSES_BY_STREET})
"""

REFRESH_HOUSE_DIRECTORY = f"""
    WITH earlier AS ({HOUSE_DIRECTORY}),
    later AS ({_house_directory_sql(all_zips_sql(apply_deltas_sql("houses_params"), POST_DELTA_DATE))})
    SELECT 'removed' AS status, * FROM (FROM earlier EXCEPT FROM later)
    UNION ALL SELECT 'added', * FROM (FROM later EXCEPT FROM earlier)
"""

HOUSE_CARDS = f"""
    SELECT * FROM ({HOUSE_DIRECTORY}) d
    SEMI JOIN houses_params_delta r ON r.region = d.region AND r.objectid = d.h_objectid
"""

HOUSE_NUMBER_RANGES = f"""
    WITH digits AS (
        SELECT *, regexp_extract(housenum, '^ *([0-9]+)', 1) AS digits FROM ({HOUSE_DIRECTORY})
    ), numbers AS (
        SELECT region, addr_objectid, digits::BIGINT AS number, min(zip_code) AS zip_code
        FROM digits WHERE length(digits) BETWEEN 1 AND 9 AND zip_code IS NOT NULL GROUP BY ALL
    ), runs AS (
        SELECT *, if(number % 2 = 1, 'odd', 'even') AS side,
            row_number() OVER (PARTITION BY region, addr_objectid, side ORDER BY number)
            - row_number() OVER (PARTITION BY region, addr_objectid, side, zip_code ORDER BY number)
            AS run
        FROM numbers
    )
    SELECT region, addr_objectid, side, min(number) AS first_number, max(number) AS last_number,
        zip_code, count(*) AS number_count
    FROM runs GROUP BY region, addr_objectid, side, zip_code, run
"""

DIRECTORY_DROPOUTS = f"""
    WITH edge AS {_ACTIVE_EDGES}, judged AS (
        SELECT DISTINCT region, objectid, CASE
            WHEN (region, objectid) NOT IN (SELECT (region, objectid) FROM {all_zips_sql()})
                THEN 'no_zip'
            WHEN (region, objectid) NOT IN (SELECT (region, objectid) FROM edge) THEN 'no_edge'
            WHEN (region, objectid) NOT IN (
                SELECT (e.region, e.objectid)
                FROM edge e JOIN edge p ON p.region = e.region AND p.objectid = e.parentobjid
            ) THEN 'parent_without_edge'
            WHEN (region, objectid) NOT IN (
                SELECT (region, objectid) FROM edge JOIN {_PARENTS} USING (region, parentobjid)
            ) THEN 'parent_inactive' END AS reason
        FROM {active("houses")}
    )
    SELECT * FROM judged WHERE reason IS NOT NULL
"""

CITY_LOOKUP_GAPS = f"""
    SELECT zip_code,
        CASE WHEN names > 1 THEN 'ambiguous' WHEN names = 0 THEN 'unnamed'
             WHEN zip_code IN (
                 SELECT lpad(code::VARCHAR, 6, '0') FROM city_indexes
                 WHERE length(code::VARCHAR) <= 6
             ) THEN 'leading_zero' ELSE 'unlisted' END AS problem,
        count(DISTINCT (region, objectid)) AS house_count
    FROM {all_zips_sql()} LEFT JOIN {_CITY_LOOKUP} USING (zip_code)
    WHERE zip_code IS NOT NULL AND city_name IS NULL GROUP BY zip_code, names
"""
