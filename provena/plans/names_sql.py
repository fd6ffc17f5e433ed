"""DuckDB SQL stating the result of the name query."""

_STRIP = r"regexp_replace(value, '^\s+|\s+$', '', 'g')"
_DIRECTORY = " UNION ALL ".join(
    f"SELECT '{c}' AS field, {c} AS value FROM (SELECT DISTINCT * FROM facility_directory)"
    for c in ("address_city", "address_state", "address_country", "facility_type"))

STANDARDIZE_NAMES = f"""
WITH v AS (
  {_DIRECTORY}
  UNION ALL SELECT 'equipment_name', equipment_name FROM facility_equipment
  UNION ALL SELECT 'specialty_name', specialty_name FROM facility_specialties
),
s AS (SELECT field, value, {_STRIP} AS spelling FROM v WHERE {_STRIP} <> ''),
n AS (SELECT field, spelling, count(*) AS n FROM s GROUP BY ALL),
b AS (SELECT field, lower(spelling) AS name, first(spelling ORDER BY n DESC, spelling) AS standard FROM n GROUP BY ALL)
SELECT s.field, s.value, b.standard, count(*) AS rows
FROM s JOIN b ON b.field = s.field AND b.name = lower(s.spelling) GROUP BY ALL
"""
