"""Reference SQL for the audit queries."""

from __future__ import annotations

from zipgrove.queries.settlements_sql import CANONICAL_GUID
from zipgrove.queries.snapshot_sql import (
    active,
    attribute_sql,
    latest_active_sql,
    min_zips_sql,
    union_tables_sql,
    valid_on_sql,
)

_UNIQUE_KEYS = [
    ("house_version", "houses", "region || '/' || id"),
    (
        "house_zip",
        f"(FROM {valid_on_sql('houses_params')} WHERE typeid = 5)",
        "region || '/' || objectid",
    ),
    ("active_object", active("addressobjects"), "region || '/' || objectid"),
    ("housetype", "housetypes", "id::VARCHAR"),
    ("addhousetype", "addhousetypes", "id::VARCHAR"),
    ("city_code", "city_indexes", "code::VARCHAR"),
]
UNIQUE_KEY_VIOLATIONS = " UNION ALL ".join(f"""
    SELECT '{rule}' AS rule_name, {key} AS key_text, count(*) AS row_count,
        count(DISTINCT whole_row) AS variants
    FROM {relation} whole_row WHERE key_text IS NOT NULL GROUP BY key_text HAVING row_count > 1
    """ for rule, relation, key in _UNIQUE_KEYS)

GUID_AUDIT = f"""
    WITH taken AS (
        SELECT table_name, region, objectid, objectguid, {CANONICAL_GUID} AS canonical
        FROM {active(union_tables_sql("addressobjects", "houses"))}
        QUALIFY row_number() OVER (PARTITION BY table_name, region, objectid ORDER BY id DESC) = 1
    )
    SELECT *, CASE WHEN objectguid IS NULL THEN 'missing' WHEN canonical IS NULL THEN 'malformed'
        WHEN count(*) OVER (PARTITION BY canonical) > 1 THEN 'shared'
        WHEN canonical != objectguid THEN 'reformatted' END AS problem
    FROM taken QUALIFY problem IS NOT NULL
"""

_PLACE_IDS_SQL = "SELECT objectid FROM addressobjects WHERE region = r.region"
_HOUSE_IDS_SQL = "SELECT objectid FROM houses WHERE region = r.region"
_FOREIGN_KEYS = [
    ("houses_params", "objectid", _HOUSE_IDS_SQL),
    ("addr_obj_params", "objectid", _PLACE_IDS_SQL),
    ("adm_hierarchy", "objectid", f"{_PLACE_IDS_SQL} UNION {_HOUSE_IDS_SQL}"),
    ("mun_hierarchy", "objectid", f"{_PLACE_IDS_SQL} UNION {_HOUSE_IDS_SQL}"),
    ("adm_hierarchy", "parentobjid", f"{_PLACE_IDS_SQL} UNION SELECT 0"),
    ("mun_hierarchy", "parentobjid", f"{_PLACE_IDS_SQL} UNION SELECT 0"),
    ("houses", "housetype", "SELECT id FROM housetypes"),
    ("houses", "addtype1", "SELECT id FROM addhousetypes"),
    ("houses", "addtype2", "SELECT id FROM addhousetypes"),
]
DANGLING_REFERENCES = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, region, {column} AS missing_value,
        count(*) AS row_count
    FROM {table} r WHERE r.{column} IS NOT NULL AND r.{column} NOT IN ({valid_ids_sql}) GROUP BY ALL
    """ for table, column, valid_ids_sql in _FOREIGN_KEYS)

PARAM_INTERVAL_AUDIT = """
    WITH param AS (SELECT DISTINCT * FROM houses_params), following AS (
        SELECT p.region, p.id, max(q.enddate) AS covered
        FROM param p JOIN param q USING (region, objectid)
        WHERE p.typeid IS NOT DISTINCT FROM q.typeid
          AND p.startdate <= p.enddate AND q.startdate <= q.enddate
          AND (q.startdate, q.enddate, q.id) < (p.startdate, p.enddate, p.id)
        GROUP BY ALL
    )
    SELECT region, id, objectid, typeid,
        CASE WHEN startdate IS NULL OR enddate IS NULL THEN 'null_bound'
             WHEN startdate > enddate THEN 'backwards' WHEN startdate <= covered THEN 'overlap'
             WHEN startdate > covered + 1 THEN 'gap' END AS problem,
        CASE problem WHEN 'overlap' THEN least(covered, enddate) - startdate + 1
             WHEN 'gap' THEN startdate - covered - 1 END AS day_count
    FROM param LEFT JOIN following USING (region, id) WHERE problem IS NOT NULL
"""

VERSION_CHAIN_AUDIT = f"""
    WITH version AS {union_tables_sql("addressobjects", "houses", "adm_hierarchy", "mun_hierarchy")},
    link AS (
        SELECT *, unnest(['previd', 'nextid']) AS link_name, unnest([previd, nextid]) AS target_id
        FROM version
    )
    SELECT DISTINCT l.table_name, l.region, l.id, link_name, target_id,
        CASE WHEN t.id IS NULL THEN 'missing' WHEN t.objectid != l.objectid THEN 'other_object'
             WHEN if(link_name = 'previd', t.nextid, t.previd) IS DISTINCT FROM l.id THEN 'one_way'
        END AS problem
    FROM link l LEFT JOIN version t
    ON t.table_name = l.table_name AND t.region = l.region AND t.id = target_id
    WHERE target_id != 0 AND problem IS NOT NULL
"""

CODE_FORMAT_AUDIT = f"""
    SELECT table_name, region, typeid,
        CASE WHEN coalesce(value, '') = '' THEN 'missing'
             WHEN regexp_matches(value, '[^0-9]') THEN 'not_digits'
             WHEN (typeid, length(value)) NOT IN ((5, 6), (6, 11), (7, 11), (10, 13), (10, 17))
                 THEN 'wrong_length'
             WHEN regexp_full_match(value, '0+') THEN 'all_zeros' ELSE 'ok' END AS verdict,
        count(DISTINCT id) AS row_count, min(value) AS example
    FROM {valid_on_sql(union_tables_sql("houses_params", "addr_obj_params"))}
    WHERE typeid IN (5, 6, 7, 10) GROUP BY ALL
"""

HIERARCHY_DISAGREEMENTS = f"""
    SELECT region, objectid, a.parentobjid AS adm_parent, m.parentobjid AS mun_parent,
        CASE WHEN a.id IS NULL AND m.id IS NULL THEN 'neither' WHEN m.id IS NULL THEN 'adm_only'
             WHEN a.id IS NULL THEN 'mun_only'
             WHEN adm_parent IS DISTINCT FROM mun_parent THEN 'different' END AS problem
    FROM {latest_active_sql("houses")}
    LEFT JOIN {latest_active_sql("adm_hierarchy")} a USING (region, objectid)
    LEFT JOIN {latest_active_sql("mun_hierarchy")} m USING (region, objectid)
    WHERE problem IS NOT NULL
"""

OKTMO_MISMATCHES = f"""
    SELECT region, objectid, parentobjid, param_oktmo, oktmo AS edge_oktmo,
        least(length(param_oktmo), length(oktmo)) >= 8 AND param_oktmo[:8] = oktmo[:8]
            AS same_municipality
    FROM {attribute_sql("houses_params", 7, "param_oktmo")}
    JOIN {latest_active_sql("mun_hierarchy")} USING (region, objectid)
    WHERE param_oktmo != oktmo
"""

DECLARED_ZIP_CHECK = f"""
    SELECT d.region, d.objectid, d.zip_code AS declared_zip,
        count(DISTINCT h.objectid) AS house_count,
        count(DISTINCT h.objectid) FILTER (h.zip_code = d.zip_code) AS agreeing,
        min(h.zip_code) AS min_house_zip
    FROM {min_zips_sql("addr_obj_params")} d
    LEFT JOIN (FROM {min_zips_sql()} JOIN {active("adm_hierarchy")} USING (region, objectid)) h
    ON h.region = d.region AND h.parentobjid = d.objectid
    GROUP BY ALL
"""

DUPLICATE_ADDRESSES = f"""
    WITH placed AS (
        SELECT *, list_transform(
            [housenum, addnum1, addnum2], lambda text: replace(lower(coalesce(text, '')), ' ', '')
        ) AS folded
        FROM {latest_active_sql("houses")} JOIN {latest_active_sql("mun_hierarchy")} USING (region, objectid)
    )
    SELECT region, objectid, parentobjid, min(objectid) OVER address AS first_objectid,
        count(*) OVER address AS group_size
    FROM placed WHERE parentobjid IS NOT NULL AND folded[1] != ''
    WINDOW address AS (PARTITION BY region, parentobjid, folded, housetype, addtype1, addtype2)
    QUALIFY group_size > 1
"""

STREET_NAMES = rf"""(
    SELECT region, objectid, regexp_replace(
        regexp_replace(replace(lower(name), 'ё', 'е'), '[ \xA0]+', ' ', 'g'), '^ | $', '', 'g'
    ) AS folded
    FROM {latest_active_sql("addressobjects")} WHERE level = 8 AND folded != ''
)"""

# DuckDB computes edit distance in bytes, so first map each pair's characters to single bytes.
SIMILAR_STREET_NAMES = f"""
    WITH street AS (
        SELECT DISTINCT region, parentobjid, folded
        FROM {STREET_NAMES} JOIN {latest_active_sql("adm_hierarchy")} USING (region, objectid)
    ), pair AS (
        SELECT region, parentobjid, a.folded AS name_a, b.folded AS name_b,
            regexp_extract_all(name_a || name_b, '(?s).')
                .list_distinct().array_to_string('') AS letters,
            range(1, 128)
                .list_transform(lambda code: chr(code::INTEGER)).array_to_string('') AS bytes
        FROM street a JOIN street b USING (region, parentobjid) WHERE name_a < name_b
    )
    SELECT region, parentobjid, name_a, name_b,
        levenshtein(translate(name_a, letters, bytes), translate(name_b, letters, bytes))
            AS distance
    FROM pair WHERE distance <= 2
"""
