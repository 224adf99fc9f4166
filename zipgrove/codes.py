"""Registry code constants and key columns."""

# Attribute types: `typeid` values in the two attribute tables.
ZIP = 5
OKATO = 6
OKTMO = 7
CADASTRAL = 8
KLADR = 10

# Address object levels; a smaller number is higher in the hierarchy.
REGION = 1
DISTRICT = 2
MUNICIPAL_DISTRICT = 3
MUNICIPALITY = 4
CITY = 5
SETTLEMENT = 6
PLANNING_AREA = 7
STREET = 8

# Levels whose zip code is derived from their descendant houses.
SETTLEMENT_LEVELS = (
    REGION,
    DISTRICT,
    MUNICIPAL_DISTRICT,
    MUNICIPALITY,
    CITY,
    SETTLEMENT,
)

REGION_CODES = range(1, 100)

# Sentinel value equivalent to null in `parentobjid`, `previd` and `nextid`.
NO_LINK = 0

# IDs are not unique across regions, so every key includes the region. The ID comes first because
# Spark sorts much faster when the leading column has high cardinality.
OBJECT_KEY = ["objectid", "region"]
PARENT_KEY = ["parentobjid", "region"]
VERSION_KEY = ["id", "region"]
