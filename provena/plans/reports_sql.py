"""DuckDB SQL stating the results of the exact reports.

The sketch-based reports (approximate distinct counts and percentiles) have
no exact statement here; their tests check them against exact counts within
the stated error instead.
"""

from provena.plans.curation_sql import CURRENT_CTE
from provena.plans.detail_sql import MISSING_CTE
from provena.plans.overrides_sql import EFFECTIVE
from provena.plans.scorecard_sql import SCORED

KEY = r"lower(regexp_replace({c}, '^\s+|\s+$', '', 'g'))"

CONFLICT_REPORT = SCORED + """
SELECT facility_id, name, address_state, capacity_beds,
  CASE WHEN contains(lower(description), 'small') AND contains(lower(description), 'clinic') THEN 'both'
       WHEN contains(lower(description), 'small') THEN 'small' ELSE 'clinic' END AS trigger
FROM scored2 WHERE conflict
"""

BAND_COUNTS_BY_STATE = SCORED + """
SELECT address_state, count(*) AS facilities,
  count(CASE WHEN trust_band = 'HIGH' THEN 1 END) AS high,
  count(CASE WHEN trust_band = 'MODERATE' THEN 1 END) AS moderate,
  count(CASE WHEN trust_band = 'LOW' THEN 1 END) AS low,
  avg(trust_score) AS mean_score
FROM scored2 GROUP BY address_state
"""

MISSING_FIELD_RATES_BY_STATE = EFFECTIVE + "," + MISSING_CTE + """
SELECT address_state, count(*) AS facilities,
  avg((capacity_beds IS NULL)::INT) AS share_beds,
  avg((number_doctors IS NULL)::INT) AS share_doctors,
  avg((NOT has_phone)::INT) AS share_phone,
  avg((NOT email_ok)::INT) AS share_email,
  avg((equipment_count = 0)::INT) AS share_equipment,
  avg((specialty_count = 0)::INT) AS share_specialties,
  avg((NOT has_website)::INT) AS share_website,
  avg((NOT has_update_date)::INT) AS share_update
FROM miss GROUP BY address_state
"""

ORPHAN_ROWS = "WITH ids AS (SELECT DISTINCT facility_id FROM facility_directory)\n" + "UNION ALL\n".join(
    f"SELECT '{t}' AS source_table, facility_id, count(*) AS rows FROM {t} x "
    f"WHERE NOT EXISTS (SELECT 1 FROM ids WHERE ids.facility_id = x.facility_id) GROUP BY facility_id\n"
    for t in ["facility_equipment", "facility_specialties", "user_notes", "trust_score_overrides", "shortlists",
              "review_decisions"]
)

DUPLICATE_NAMES = """
WITH fac AS (SELECT DISTINCT facility_id, name, address_city FROM facility_directory WHERE name IS NOT NULL),
k AS (SELECT facility_id, """ + KEY.format(c="name") + " AS name_key, " + KEY.format(c="address_city") + """ AS city_key FROM fac)
SELECT name_key, city_key, count(*) AS facilities, list_sort(list(facility_id)) AS facility_ids
FROM k GROUP BY name_key, city_key HAVING count(*) >= 2
"""

CHILD_NAME_VARIANTS = """
WITH n AS (
  SELECT 'equipment' AS kind, equipment_name AS stored FROM facility_equipment
  UNION ALL SELECT 'specialty', specialty_name FROM facility_specialties
),
k AS (SELECT kind, stored, """ + KEY.format(c="stored") + """ AS name_key FROM n)
SELECT kind, name_key, list_sort(list(DISTINCT stored)) AS variants, count(*) AS rows
FROM k WHERE name_key IS NOT NULL AND name_key <> ''
GROUP BY kind, name_key HAVING count(DISTINCT stored) >= 2
"""


def _catalog(table: str, column: str, out: str) -> str:
    return (
        f"WITH k AS (SELECT facility_id, {KEY.format(c=column)} AS {out} FROM {table}\n"
        f"  WHERE facility_id IN (SELECT facility_id FROM facility_directory))\n"
        f"SELECT {out}, count(DISTINCT facility_id) AS facilities, count(*) AS claim_rows FROM k\n"
        f"WHERE {out} IS NOT NULL AND {out} <> '' GROUP BY {out}\n"
    )


EQUIPMENT_CATALOG = _catalog("facility_equipment", "equipment_name", "equipment")
SPECIALTY_CATALOG = _catalog("facility_specialties", "specialty_name", "specialty")

UPDATE_AGE_REPORT = """
WITH fac AS (SELECT DISTINCT facility_id, recency_of_page_update AS r FROM facility_directory),
d AS (
  SELECT facility_id,
    CASE WHEN regexp_matches(r, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(r, '%Y-%m-%d') AS DATE) END AS update_date,
    (r IS NOT NULL AND r <> '') AS has_date_text
  FROM fac
)
SELECT facility_id, update_date, CAST(DATE '2027-01-01' - update_date AS INTEGER) AS age_days,
  CASE WHEN update_date IS NULL THEN 'unknown' WHEN DATE '2027-01-01' - update_date <= 365 THEN 'current'
       ELSE 'outdated' END AS age_class,
  has_date_text
FROM d
"""

REVIEW_CANDIDATES = EFFECTIVE + "," + MISSING_CTE + "," + CURRENT_CTE + """,
c AS (
  SELECT facility_id, effective_score, conflict, missing_count,
    concat_ws(', ', CASE WHEN effective_band = 'LOW' THEN 'low_score' END, CASE WHEN conflict THEN 'conflict' END,
              CASE WHEN missing_count >= 3 THEN 'missing_data' END) AS reasons
  FROM miss
  WHERE (effective_band = 'LOW' OR conflict OR missing_count >= 3)
    AND facility_id NOT IN (SELECT facility_id FROM dc WHERE coalesce(status_norm <> 'Completed', true))
)
SELECT CAST(row_number() OVER (ORDER BY effective_score ASC, missing_count DESC, facility_id ASC) AS INTEGER) AS priority,
  facility_id, effective_score, conflict, missing_count, reasons
FROM c
"""

SPECIALTY_COVERAGE = EFFECTIVE + """,
sp AS (SELECT DISTINCT facility_id, """ + KEY.format(c="specialty_name") + """ AS specialty FROM facility_specialties),
st AS (SELECT facility_id, effective_score, effective_band, """ + KEY.format(c="address_state") + """ AS state FROM eff2)
SELECT state, specialty, count(*) AS facilities, count(CASE WHEN effective_band = 'HIGH' THEN 1 END) AS high_confidence,
  first(facility_id ORDER BY effective_score DESC, facility_id) AS best_facility_id, max(effective_score) AS best_score
FROM sp JOIN st USING (facility_id) WHERE specialty <> '' AND state <> '' GROUP BY state, specialty
"""
