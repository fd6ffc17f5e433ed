"""DuckDB SQL stating the results of the search queries at their default parameters."""

from provena.plans.overrides_sql import EFFECTIVE

SEARCH_TEXT = """
WITH fac AS (SELECT DISTINCT * FROM facility_directory)
SELECT facility_id, name, address_city, address_state FROM fac
WHERE coalesce(contains(lower(name), 'clinic') OR contains(lower(address_city), 'clinic')
  OR contains(lower(address_state), 'clinic'), false)
"""

SEARCH_STATE = """
WITH fac AS (SELECT DISTINCT * FROM facility_directory),
top AS (
  SELECT address_state FROM fac WHERE address_state IS NOT NULL
  GROUP BY address_state ORDER BY count(*) DESC, address_state ASC LIMIT 1
)
SELECT facility_id, name, address_state FROM fac WHERE address_state = (SELECT address_state FROM top)
"""

SEARCH_SPECIALTY = """
WITH fac AS (SELECT DISTINCT facility_id FROM facility_directory),
hits AS (
  SELECT facility_id, count(*) AS matching_rows FROM facility_specialties
  WHERE facility_id IS NOT NULL AND contains(lower(specialty_name), 'cardiology')
  GROUP BY facility_id
)
SELECT f.facility_id, h.matching_rows FROM fac f JOIN hits h ON h.facility_id = f.facility_id
"""

SEARCH_HAS_EQUIPMENT = """
WITH fac AS (SELECT DISTINCT facility_id FROM facility_directory),
c AS (SELECT facility_id, count(*) AS equipment_count FROM facility_equipment WHERE facility_id IS NOT NULL GROUP BY facility_id)
SELECT f.facility_id, c.equipment_count FROM fac f JOIN c ON c.facility_id = f.facility_id
"""

def _sql_text(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


def matches_condition(q=None, state=None, specialty=None, has_equipment=False) -> str:
    """SQL condition over eff2/fac rows for the search form; None, '' and 'All' mean no filter."""
    parts = ["true"]
    if q not in (None, "", "All"):
        t = _sql_text(q.lower())
        parts.append(f"coalesce(contains(lower(name), {t}) OR contains(lower(address_city), {t})"
                     f" OR contains(lower(address_state), {t}), false)")
    if state not in (None, "", "All"):
        parts.append(f"address_state = {_sql_text(state)}")
    if specialty not in (None, "", "All"):
        parts.append("facility_id IN (SELECT facility_id FROM facility_specialties"
                     f" WHERE contains(lower(specialty_name), {_sql_text(specialty.lower())}))")
    if has_equipment:
        parts.append("facility_id IN (SELECT facility_id FROM facility_equipment)")
    return " AND ".join(parts)


def search_page_sql(q="clinic", state=None, specialty=None, has_equipment=False, page=1) -> str:
    """One 20-row page of the search form's matches with effective score and band."""
    return EFFECTIVE + f""",
matches AS (SELECT * FROM eff2 WHERE {matches_condition(q, state, specialty, has_equipment)}),
ranked AS (
  SELECT *, CAST(row_number() OVER (ORDER BY name ASC NULLS FIRST, facility_id ASC) AS INTEGER) AS row_pos FROM matches
)
SELECT row_pos, facility_id, name, address_city, address_state, capacity_beds, number_doctors,
  equipment_count, specialty_count, effective_score, effective_band
FROM ranked WHERE row_pos BETWEEN {(page - 1) * 20 + 1} AND {page * 20}
"""


def search_total_sql(q="clinic", state=None, specialty=None, has_equipment=False, page=1) -> str:
    """Matches of the search form, pages and next/previous flags."""
    return f"""
WITH fac AS (SELECT DISTINCT * FROM facility_directory),
m AS (SELECT count(*) AS total FROM fac WHERE {matches_condition(q, state, specialty, has_equipment)})
SELECT total, CAST(greatest(1, ceil(total / 20.0)) AS BIGINT) AS pages,
  {page} < greatest(1, ceil(total / 20.0)) AS has_next, {page} > 1 AS has_previous
FROM m
"""


SEARCH_PAGE = search_page_sql()

SEARCH_TOTAL = search_total_sql()

SEARCH_SCORE_RANGE = EFFECTIVE + """
SELECT facility_id, effective_score, effective_band, score_source FROM eff2
WHERE effective_score >= 5.0 AND effective_score <= 7.9
"""

SEARCH_TOKENS = """
WITH fac AS (SELECT DISTINCT * FROM facility_directory),
spec AS (
  SELECT facility_id, string_agg(lower(specialty_name), ' ') AS names
  FROM facility_specialties WHERE facility_id IS NOT NULL AND specialty_name IS NOT NULL GROUP BY facility_id
),
txt AS (
  SELECT f.facility_id, f.name,
    concat_ws(' ', lower(f.name), lower(f.address_city), lower(f.address_state), s.names) AS t
  FROM fac f LEFT JOIN spec s ON s.facility_id = f.facility_id
)
SELECT facility_id, name, 2 AS matched_tokens FROM txt
WHERE contains(t, 'cardiology') AND contains(t, 'hospital')
"""

STATE_LIST = """
WITH s AS (
  SELECT DISTINCT address_state FROM facility_directory WHERE address_state IS NOT NULL AND address_state <> ''
)
SELECT CAST(row_number() OVER (ORDER BY address_state) AS INTEGER) AS state_pos, address_state FROM s
"""

PAGE_COUNT = """
WITH fac AS (SELECT DISTINCT * FROM facility_directory),
per AS (
  SELECT address_state, count(*) AS total FROM fac WHERE address_state IS NOT NULL GROUP BY address_state
  UNION ALL
  SELECT NULL, count(*) FROM fac
)
SELECT address_state, total, CAST(greatest(1, ceil(total / 20.0)) AS BIGINT) AS pages,
  total - 20 * (CAST(greatest(1, ceil(total / 20.0)) AS BIGINT) - 1) AS last_page_rows
FROM per
"""

FACILITY_CARD = EFFECTIVE + """
SELECT facility_id, name,
  concat(coalesce(address_city, ''), ', ', coalesce(address_state, '')) AS location,
  concat(coalesce(CAST(capacity_beds AS VARCHAR), 'N/A'), ' beds') AS beds_text,
  concat(coalesce(CAST(number_doctors AS VARCHAR), 'N/A'), ' doctors') AS doctors_text,
  concat(printf('%.1f', effective_score), '/10', CASE WHEN score_source = 'override' THEN ' (Override)' ELSE '' END) AS score_text,
  effective_band
FROM eff2
"""

