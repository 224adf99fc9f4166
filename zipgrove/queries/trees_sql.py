"""SQL for the hierarchy queries. Recursive CTEs traverse from every object, one edge at a time."""

from __future__ import annotations

from zipgrove.queries.snapshot_sql import (
    active,
    all_zips_sql,
    latest_active_sql,
    min_zips_sql,
    union_tables_sql,
    valid_on_sql,
)

_ACTIVE_EDGES = (
    f"(SELECT DISTINCT region, objectid, parentobjid FROM {active('adm_hierarchy')})"
)
_ALL_HIERARCHY_EDGES = active(union_tables_sql("adm_hierarchy", "mun_hierarchy"))

_REACHABLE_NODES = f"""(
    WITH RECURSIVE edge AS {_ACTIVE_EDGES}, walk(region, objectid, visited) AS (
        SELECT DISTINCT region, objectid, [objectid] FROM edge
        UNION ALL
        SELECT w.region, w.objectid, list_append(visited, parentobjid)
        FROM walk w JOIN edge e ON e.region = w.region AND e.objectid = visited[-1]
        WHERE NOT list_contains(visited, parentobjid)
    )
    SELECT region, objectid, visited[-1] AS ancestor_objectid, min(len(visited)) - 1 AS distance
    FROM walk WHERE len(visited) > 1 GROUP BY ALL
)"""

HIERARCHY_CLOSURE = f"""
    SELECT * FROM {_REACHABLE_NODES} r
    SEMI JOIN {_ACTIVE_EDGES} e ON e.region = r.region AND e.objectid = r.ancestor_objectid
"""

FULL_ADDRESSES = f"""
    WITH RECURSIVE edge AS {latest_active_sql("adm_hierarchy")}, place AS {latest_active_sql("addressobjects")},
    walk(region, objectid, visited, pieces, level) AS (
        SELECT region, objectid, [objectid], [housenum], NULL::BIGINT FROM {latest_active_sql("houses")}
        UNION ALL
        SELECT w.region, w.objectid, list_append(visited, p.objectid),
            list_prepend(concat_ws(' ', nullif(typename, ''), nullif(name, '')), pieces), p.level
        FROM walk w
        JOIN edge e ON e.region = w.region AND e.objectid = visited[-1]
        JOIN place p ON p.region = e.region AND p.objectid = e.parentobjid
        WHERE NOT list_contains(visited, p.objectid)
    )
    SELECT region, objectid,
        coalesce(list_filter(pieces, lambda text: text != '').array_to_string(', '), '') AS address,
        len(visited) - 1 AS depth, coalesce(level = 1, false) AS complete
    FROM walk QUALIFY depth = max(depth) OVER (PARTITION BY region, objectid)
"""

STORED_PATH_AUDIT = f"""
    WITH RECURSIVE edge AS (
        FROM {_ALL_HIERARCHY_EDGES}
        QUALIFY row_number() OVER (PARTITION BY table_name, region, objectid ORDER BY id DESC) = 1
    ), walk(table_name, region, objectid, stored_path, visited, parentobjid) AS (
        SELECT table_name, region, objectid, path, [objectid], parentobjid FROM edge
        UNION ALL
        SELECT w.table_name, w.region, w.objectid, stored_path, list_prepend(e.objectid, visited),
            e.parentobjid
        FROM walk w JOIN edge e
        ON e.table_name = w.table_name AND e.region = w.region AND e.objectid = w.parentobjid
        WHERE NOT list_contains(visited, e.objectid)
    )
    SELECT table_name, region, objectid, stored_path,
        array_to_string(arg_max(visited, len(visited)), '.') AS rebuilt_path
    FROM walk GROUP BY ALL HAVING stored_path IS DISTINCT FROM rebuilt_path
"""

HIERARCHY_LOOPS = f"""
    WITH RECURSIVE edge AS {_ALL_HIERARCHY_EDGES}, reach(table_name, region, objectid, other) AS (
        SELECT table_name, region, objectid, parentobjid FROM edge
        UNION
        SELECT r.table_name, r.region, r.objectid, parentobjid
        FROM reach r JOIN edge e
        ON e.table_name = r.table_name AND e.region = r.region AND e.objectid = r.other
    )
    SELECT table_name, region, a.objectid, min(a.other) AS loop_id, count(*) AS loop_size
    FROM reach a JOIN reach b USING (table_name, region)
    WHERE a.other = b.objectid AND b.other = a.objectid GROUP BY ALL
"""

BLOCKED_HOUSES = f"""
    WITH RECURSIVE passable AS (
        FROM {_ACTIVE_EDGES} SEMI JOIN {active("addressobjects")} USING (region, objectid)
    ), climb(region, house, zip_code, objectid) AS (
        SELECT region, objectid, zip_code, parentobjid
        FROM {min_zips_sql()} JOIN {_ACTIVE_EDGES} USING (region, objectid) WHERE parentobjid != 0
        UNION
        SELECT region, house, zip_code, parentobjid
        FROM climb JOIN passable USING (region, objectid) WHERE parentobjid != 0
    )
    SELECT region, objectid,
        CASE WHEN count(id) = 0 THEN 'unknown' WHEN bool_or(isactive = 1) THEN 'no_edge'
             ELSE 'inactive' END AS reason,
        count(DISTINCT house) AS house_count, min(zip_code) AS min_zip
    FROM (FROM climb ANTI JOIN passable USING (region, objectid))
    LEFT JOIN addressobjects USING (region, objectid) GROUP BY ALL
"""

INHERITED_ATTRIBUTES = f"""
    WITH lacking AS (
        SELECT region, objectid, unnest([5, 6, 7])::BIGINT AS typeid FROM {active("houses")}
        EXCEPT
        SELECT region, objectid, typeid FROM {valid_on_sql("houses_params")} WHERE value IS NOT NULL
    ), offer AS (
        SELECT r.*, typeid, value, startdate, id FROM {_REACHABLE_NODES} r
        JOIN {valid_on_sql("addr_obj_params")} p ON p.region = r.region AND p.objectid = ancestor_objectid
        WHERE value IS NOT NULL
    )
    SELECT lacking.*, value, ancestor_objectid AS source_objectid, distance
    FROM lacking LEFT JOIN offer USING (region, objectid, typeid)
    QUALIFY row_number() OVER (
        PARTITION BY region, objectid, typeid
        ORDER BY distance, source_objectid, startdate DESC, id DESC
    ) = 1
"""

POSTAL_ZONES = f"""
    WITH RECURSIVE used AS (FROM {all_zips_sql()} WHERE zip_code IS NOT NULL), touch AS (
        SELECT DISTINCT region, parentobjid, zip_code
        FROM used JOIN {active("mun_hierarchy")} USING (region, objectid) WHERE parentobjid != 0
    ), link AS (
        SELECT DISTINCT region, a.zip_code AS other, b.zip_code AS further
        FROM touch a JOIN touch b USING (region, parentobjid)
    ), zone(region, zip_code, other) AS (
        SELECT region, zip_code, zip_code FROM used
        UNION
        SELECT region, zip_code, further FROM zone JOIN link USING (region, other)
    )
    SELECT region, zip_code, min(other) AS zone_zip, count(*) AS zone_size FROM zone GROUP BY ALL
"""
