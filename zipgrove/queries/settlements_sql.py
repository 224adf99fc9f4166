"""SQL for the settlement queries. Joins each house to all of its ancestors before aggregating."""

from __future__ import annotations

from zipgrove.queries.snapshot import POST_DELTA_DATE, HISTORICAL_DATE
from zipgrove.queries.snapshot_sql import (
    active,
    apply_deltas_sql,
    all_zips_sql,
    attribute_sql,
    latest_active_sql,
    min_zips_sql,
    valid_on_sql,
)

_ACTIVE_EDGES = active("adm_hierarchy")
_ACTIVE_OBJECTS = active("addressobjects")

_UUID_PATTERN = "[0-9a-fA-F]{4}(-?[0-9a-fA-F]{4}){7}"
CANONICAL_GUID = rf"""
    CASE WHEN regexp_full_match(objectguid, '{_UUID_PATTERN}|\{{{_UUID_PATTERN}\}}')
    THEN TRY_CAST(regexp_replace(objectguid, '[-{{}}]', '', 'g') AS UUID)::VARCHAR END
"""


def _propagated_zips_sql(
    zips: str, edges: str = _ACTIVE_EDGES, objects: str = _ACTIVE_OBJECTS
) -> str:
    """Build SQL that emits each `zips` row once per reachable ancestor, with that ancestor's objectid."""
    return f"""(
        WITH RECURSIVE link AS {edges},
        passable AS (FROM link SEMI JOIN {objects} USING (region, objectid)),
        step AS (
            FROM link SEMI JOIN passable p
            ON p.region = link.region AND p.objectid = link.parentobjid
        ),
        beneath(region, objectid, above) AS (
            SELECT region, objectid, parentobjid FROM step
            UNION
            SELECT b.region, b.objectid, step.parentobjid
            FROM beneath b JOIN step ON step.region = b.region AND step.objectid = b.above
        )
        SELECT z.* REPLACE (above AS objectid) FROM {zips} z JOIN beneath USING (region, objectid)
    )"""


def _latest_objects_sql(objects: str = _ACTIVE_OBJECTS, levels: str = "1 AND 6") -> str:
    return f"""(
        FROM {objects} WHERE level BETWEEN {levels}
        QUALIFY row_number() OVER (PARTITION BY region, objectid ORDER BY id DESC) = 1
    )"""


def min_zip_rollup_sql(
    zips: str = all_zips_sql(),
    edges: str = _ACTIVE_EDGES,
    objects: str = _ACTIVE_OBJECTS,
    levels: str = "1 AND 6",
) -> str:
    return f"""
        SELECT region, min(zip_code) AS zip_code, typename, name, level, objectid
        FROM {_propagated_zips_sql(zips, edges, objects)}
        JOIN {_latest_objects_sql(objects, levels)} USING (region, objectid)
        GROUP BY ALL
    """


HOUSE_ZIPS = f"""
    SELECT region, objectid, min(zip_code) AS value, count(DISTINCT zip_code) AS zip_count
    FROM {all_zips_sql()} GROUP BY ALL
"""

SETTLEMENT_ZIPS = min_zip_rollup_sql()

LOCALITY_ZIPS = min_zip_rollup_sql(
    objects=f"(FROM {_ACTIVE_OBJECTS} WHERE level > 5)", levels="6 AND 6"
)

SETTLEMENT_EXPORT = f"""
    SELECT s.*, {CANONICAL_GUID} AS objectguid, okato, kladr, oktmo
    FROM ({SETTLEMENT_ZIPS}) s
    JOIN {_latest_objects_sql()} USING (region, objectid)
    LEFT JOIN {attribute_sql("addr_obj_params", 6, "okato")} USING (region, objectid)
    LEFT JOIN {attribute_sql("addr_obj_params", 10, "kladr")} USING (region, objectid)
    LEFT JOIN {attribute_sql("addr_obj_params", 7, "oktmo")} USING (region, objectid)
"""

_REFRESHED_SETTLEMENT_ZIPS = min_zip_rollup_sql(
    all_zips_sql(apply_deltas_sql("houses_params"), POST_DELTA_DATE),
    active(apply_deltas_sql("adm_hierarchy")),
)
REFRESH_SETTLEMENT_ZIPS = f"""
    SELECT region, objectid, o.zip_code AS old_zip, n.zip_code AS new_zip,
        CASE WHEN o.level IS NULL THEN 'added' WHEN n.level IS NULL THEN 'removed'
             WHEN old_zip IS NOT DISTINCT FROM new_zip THEN 'same' ELSE 'changed' END AS status
    FROM ({SETTLEMENT_ZIPS}) o FULL JOIN ({_REFRESHED_SETTLEMENT_ZIPS}) n USING (region, objectid)
"""

SETTLEMENT_ZIPS_MUNICIPAL = f"""
    SELECT s.*, oktmo FROM ({min_zip_rollup_sql(edges=active("mun_hierarchy"))}) s
    JOIN {latest_active_sql("mun_hierarchy")} USING (region, objectid)
"""

SETTLEMENT_ZIPS_PAST_TREE = min_zip_rollup_sql(
    all_zips_sql(day=HISTORICAL_DATE),
    valid_on_sql("adm_hierarchy", HISTORICAL_DATE),
    valid_on_sql("addressobjects", HISTORICAL_DATE),
)

_YEARLY_ZIPS = """(
    SELECT make_date(y, 12, 31) AS as_of, region, objectid, value
    FROM houses_params JOIN range(2015, 2025) years(y)
    ON typeid = 5 AND make_date(y, 12, 31) BETWEEN startdate AND enddate
)"""
SETTLEMENT_ZIPS_BY_YEAR = f"""
    SELECT as_of, region, objectid, min(value) AS zip_code
    FROM {_propagated_zips_sql(_YEARLY_ZIPS)} JOIN {_latest_objects_sql()} USING (region, objectid) GROUP BY ALL
"""

_HOUSE_ZIPS = (
    f"(SELECT *, objectid AS house FROM {all_zips_sql()} WHERE zip_code IS NOT NULL)"
)
SETTLEMENT_ZIP_ORIGINS = f"""
    SELECT region, objectid, min(zip_code) AS zip_code,
        first(house ORDER BY zip_code, house) AS house_objectid,
        min(zip_code) FILTER (regexp_full_match(zip_code, '[0-9]{{6}}')) AS well_formed_zip
    FROM {_propagated_zips_sql(_HOUSE_ZIPS)} JOIN {_latest_objects_sql()} USING (region, objectid) GROUP BY ALL
"""

_HOUSES_PER_ZIP = f"""(
    SELECT region, objectid, zip_code, count(*) AS houses
    FROM {_propagated_zips_sql(min_zips_sql())} GROUP BY ALL
)"""
SETTLEMENT_ZIP_PROFILE = f"""
    SELECT region, objectid, sum(houses)::BIGINT AS house_count, count(*) AS zip_count,
        min(zip_code) AS min_zip, max(zip_code) AS max_zip,
        first(zip_code ORDER BY houses DESC, zip_code) AS top_zip,
        max(houses) / sum(houses) AS top_share
    FROM {_HOUSES_PER_ZIP} JOIN {_latest_objects_sql()} USING (region, objectid) GROUP BY ALL
"""

ZIP_TO_SETTLEMENT = f"""
    SELECT region, zip_code, objectid, typename, name, houses AS house_count,
        count(*) OVER (PARTITION BY region, zip_code) AS place_count
    FROM {_HOUSES_PER_ZIP} JOIN {_latest_objects_sql(levels="5 AND 6")} USING (region, objectid)
    QUALIFY row_number() OVER (PARTITION BY region, zip_code ORDER BY houses DESC, objectid) = 1
"""
