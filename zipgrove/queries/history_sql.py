"""SQL for the history queries."""

from __future__ import annotations

from zipgrove.queries.snapshot import HISTORICAL_DATE
from zipgrove.queries.snapshot_sql import latest_active_sql, min_zips_sql

ZIP_MIGRATIONS = f"""
    SELECT region, o.zip_code AS old_zip, n.zip_code AS new_zip, count(*) AS house_count,
        house_count / sum(house_count) OVER (PARTITION BY region, old_zip) AS share
    FROM {min_zips_sql(day=HISTORICAL_DATE)} o JOIN {min_zips_sql()} n USING (region, objectid)
    GROUP BY region, old_zip, new_zip QUALIFY old_zip != new_zip
"""

HOUSE_ZIP_PERIODS = """
    WITH period AS (
        SELECT DISTINCT region, objectid, value AS zip_code, id, startdate, enddate
        FROM houses_params WHERE typeid = 5 AND value IS NOT NULL AND startdate <= enddate
    ), opening AS (
        SELECT DISTINCT region, objectid, zip_code, startdate AS valid_from FROM period p
        WHERE NOT EXISTS (
            FROM period q
            WHERE (q.region, q.objectid, q.zip_code) = (p.region, p.objectid, p.zip_code)
              AND p.startdate - 1 BETWEEN q.startdate AND q.enddate
        )
    )
    SELECT o.*, max(enddate) AS valid_to, count(*) AS versions
    FROM period p ASOF JOIN opening o
    ON p.region = o.region AND p.objectid = o.objectid AND p.zip_code = o.zip_code
        AND p.startdate >= o.valid_from
    GROUP BY ALL
"""

HOUSE_ADDRESS_HISTORY = """
    SELECT DISTINCT p.region, p.id AS param_id, e.id AS edge_id, v.id AS version_id,
        p.objectid AS h_objectid, value AS zip_code, v.objectid AS addr_objectid, typename, name,
        greatest(p.startdate, e.startdate, v.startdate) AS valid_from,
        least(p.enddate, e.enddate, v.enddate) AS valid_to
    FROM houses_params p
    JOIN mun_hierarchy e USING (region, objectid)
    JOIN addressobjects v ON v.region = e.region AND v.objectid = e.parentobjid
    WHERE typeid = 5 AND valid_from <= valid_to
      AND list_count([p.startdate, e.startdate, v.startdate, p.enddate, e.enddate, v.enddate]) = 6
"""

OBJECT_RENAMES = f"""
    WITH numbered AS (
        SELECT *, row_number() OVER (
            PARTITION BY region, objectid ORDER BY startdate NULLS FIRST, id
        ) AS place
        FROM (SELECT DISTINCT * FROM addressobjects)
    )
    SELECT region, n.id, objectid, n.startdate AS renamed_on, o.typename AS old_typename,
        o.name AS old_name, n.typename AS new_typename, n.name AS new_name, c.name AS current_name
    FROM numbered n
    JOIN numbered o USING (region, objectid)
    LEFT JOIN {latest_active_sql("addressobjects")} c USING (region, objectid)
    WHERE n.place = o.place + 1
      AND (n.name IS DISTINCT FROM o.name OR n.typename IS DISTINCT FROM o.typename)
"""

HOUSE_STOCK_BY_MONTH = """
    WITH life AS (
        SELECT region, min(startdate) AS first_day, max(enddate) AS last_day,
            count(*) FILTER (isactive = 1) = 0 AS gone
        FROM houses WHERE startdate IS NOT NULL AND enddate IS NOT NULL GROUP BY region, objectid
    ), event(region, day, change) AS (
        SELECT region, first_day, 1 FROM life
        UNION ALL SELECT region, greatest(first_day, last_day), -1 FROM life WHERE gone
    )
    SELECT region, date_trunc('month', day)::DATE AS month_start,
        count(*) FILTER (change = 1) AS opened, count(*) FILTER (change = -1) AS closed,
        (sum(sum(change)) OVER (PARTITION BY region ORDER BY month_start))::BIGINT AS stock
    FROM event GROUP BY region, month_start
"""

VERSION_CHAIN_ORIGINS = """
    WITH RECURSIVE version AS (SELECT DISTINCT * FROM houses),
    walk(region, id, objectid, visited, startdate, previd) AS (
        SELECT region, id, objectid, [id], startdate, previd FROM version WHERE isactive = 1
        UNION ALL
        SELECT w.region, w.id, w.objectid, list_append(visited, v.id), v.startdate, v.previd
        FROM walk w JOIN version v
        ON v.region = w.region AND v.objectid = w.objectid AND v.id = w.previd
        WHERE w.previd != 0 AND NOT list_contains(visited, v.id)
    )
    SELECT region, id, objectid, visited[-1] AS origin_id, startdate AS origin_startdate,
        len(visited) AS versions,
        CASE WHEN coalesce(previd, 0) = 0 THEN 'complete'
             WHEN list_contains(visited, previd) THEN 'loop' ELSE 'broken' END AS ending
    FROM walk QUALIFY versions = max(versions) OVER (PARTITION BY region, id)
"""
