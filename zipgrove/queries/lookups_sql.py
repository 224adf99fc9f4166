"""SQL for the lookup queries."""

from __future__ import annotations

from zipgrove.functions.addresses import ADDRESS_STOP_WORDS
from zipgrove.queries.snapshot_sql import (
    active,
    attribute_sql,
    latest_active_sql,
    valid_on_sql,
)

OBJECT_EDGE_LOOKUP = """
    SELECT * FROM adm_hierarchy SEMI JOIN adm_hierarchy_delta USING (region, objectid)
"""

OBJECT_LINEAGE = f"""
    WITH RECURSIVE visit(region, start_objectid, depth, edge_id, objectid, parentobjid) AS (
        SELECT region, objectid, 1::BIGINT, id, objectid, parentobjid FROM ({OBJECT_EDGE_LOOKUP})
        UNION
        SELECT v.region, start_objectid, depth + 1, e.id, e.objectid, e.parentobjid
        FROM visit v JOIN adm_hierarchy e ON (e.region, e.objectid) = (v.region, v.parentobjid)
        WHERE depth < 32
    )
    SELECT DISTINCT visit.*, id AS version_id, typename, name, level
    FROM visit LEFT JOIN addressobjects USING (region, objectid)
"""

OBJECT_CODES = f"""
    SELECT region, objectid, typename, name, typeid, value
    FROM {active("addressobjects")} JOIN {valid_on_sql("addr_obj_params")} USING (region, objectid)
    WHERE level IN (1, 4, 5, 6) AND typeid IN (6, 10)
"""

OBJECT_CODES_PREVIEW = f"""
    SELECT row_number() OVER (
            ORDER BY typename NULLS LAST, name NULLS LAST, typeid, value NULLS LAST
        ) AS row_no, typename, name, typeid, value
    FROM ({OBJECT_CODES}) QUALIFY row_no <= 50
"""

HOUSE_ATTRIBUTES_WIDE = f"""
    SELECT * FROM (SELECT DISTINCT region, objectid FROM {active("houses")})
    LEFT JOIN {attribute_sql("houses_params", 5, "zip_code")} USING (region, objectid)
    LEFT JOIN {attribute_sql("houses_params", 6, "okato")} USING (region, objectid)
    LEFT JOIN {attribute_sql("houses_params", 7, "oktmo")} USING (region, objectid)
    LEFT JOIN {attribute_sql("houses_params", 8, "cadastral")} USING (region, objectid)
    LEFT JOIN {attribute_sql("houses_params", 10, "kladr")} USING (region, objectid)
"""

STREET_SUGGESTIONS = rf"""
    WITH size AS (
        SELECT region, parentobjid AS objectid, count(*) AS houses
        FROM {latest_active_sql("adm_hierarchy")} SEMI JOIN {active("houses")} USING (region, objectid)
        GROUP BY region, parentobjid
    ), street AS (
        SELECT region, objectid, parentobjid, typename, name, coalesce(houses, 0) AS house_count,
            regexp_replace(replace(lower(name), 'и' || chr(774), 'й'), '\pM', '', 'g')
                .translate('ёaceopx', 'еасеорх')
                .regexp_replace('(^|\PL)(р-н|пр-д|пр-кт|пр-т|б-р)(\PL|$)', ' ', 'g')
                .regexp_extract_all('\pL+|[0-9]+') AS words
        FROM {latest_active_sql("addressobjects")} JOIN {latest_active_sql("adm_hierarchy")} USING (region, objectid)
        LEFT JOIN size USING (region, objectid)
        WHERE level = 8
    ), offer AS (
        SELECT DISTINCT street.*, left(word, letters) AS typed
        FROM street, unnest(words) AS w(word), unnest(range(1, length(word) + 1)) AS n(letters)
        WHERE word NOT IN {tuple(ADDRESS_STOP_WORDS)}
    )
    SELECT region, parentobjid, typed,
        row_number() OVER (
            PARTITION BY region, parentobjid, typed ORDER BY house_count DESC, objectid
        ) AS rank_no,
        objectid, typename, name, house_count
    FROM offer QUALIFY rank_no <= 10
"""
