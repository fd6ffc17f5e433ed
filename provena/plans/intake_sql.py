"""DuckDB SQL stating the results of the intake queries."""

NEWEST_CTE = """
newest AS (
  SELECT * FROM facility_intake
  QUALIFY row_number() OVER (PARTITION BY unique_id ORDER BY ingested_at DESC, name DESC NULLS LAST,
                                           description DESC NULLS LAST) = 1
),
norm AS (
  SELECT unique_id AS facility_id, name, address_city, address_stateOrRegion AS address_state, address_country,
    facilityTypeId AS facility_type, capacity AS capacity_beds, numberDoctors AS number_doctors, phone_numbers, email,
    websites AS official_website, recency_of_page_update, engagement_metrics_n_followers AS follower_count,
    post_metrics_post_count AS post_count, description, ingested_at AS loaded_at
  FROM newest
)"""

CHILDREN_CTE = r"""
kids AS (
  SELECT unique_id AS facility_id, 'equipment' AS kind, regexp_replace(e, '^\s+|\s+$', '', 'g') AS child_name
  FROM (SELECT unique_id, unnest(equipment) AS e FROM newest)
  UNION ALL
  SELECT unique_id, 'specialty', regexp_replace(e, '^\s+|\s+$', '', 'g')
  FROM (SELECT unique_id, unnest(specialties) AS e FROM newest)
),
kids2 AS (SELECT * FROM kids WHERE child_name IS NOT NULL AND child_name <> '')"""

NORMALIZE_INTAKE = "WITH " + NEWEST_CTE.strip() + "\nSELECT * FROM norm\n"

NORMALIZE_CHILDREN = "WITH " + NEWEST_CTE.strip() + "," + CHILDREN_CTE + "\nSELECT facility_id, kind, child_name FROM kids2\n"

UPSERT_DIRECTORY = "WITH " + NEWEST_CTE.strip() + """
SELECT * FROM (SELECT DISTINCT * FROM facility_directory) d WHERE d.facility_id NOT IN (SELECT facility_id FROM norm)
UNION ALL
SELECT * FROM norm
"""

RESCORE_CHANGED_FACILITIES = "WITH " + NEWEST_CTE.strip() + "," + CHILDREN_CTE + """,
fac AS (
  SELECT * FROM (SELECT DISTINCT * FROM facility_directory) d WHERE d.facility_id NOT IN (SELECT facility_id FROM norm)
  UNION ALL SELECT * FROM norm
),
eq_rows AS (
  SELECT facility_id FROM facility_equipment WHERE facility_id NOT IN (SELECT facility_id FROM norm)
  UNION ALL SELECT facility_id FROM kids2 WHERE kind = 'equipment'
),
sp_rows AS (
  SELECT facility_id FROM facility_specialties WHERE facility_id NOT IN (SELECT facility_id FROM norm)
  UNION ALL SELECT facility_id FROM kids2 WHERE kind = 'specialty'
),
eqc AS (SELECT facility_id, count(*) AS n FROM eq_rows WHERE facility_id IS NOT NULL GROUP BY facility_id),
spc AS (SELECT facility_id, count(*) AS n FROM sp_rows WHERE facility_id IS NOT NULL GROUP BY facility_id),
f AS (
  SELECT f.*, coalesce(e.n, 0) AS equipment_count, coalesce(s.n, 0) AS specialty_count,
    (f.official_website IS NOT NULL AND f.official_website <> '')::INT AS web,
    (f.phone_numbers IS NOT NULL AND len(f.phone_numbers) > 0)::INT AS phone,
    (f.recency_of_page_update IS NOT NULL AND f.recency_of_page_update <> '')::INT AS dt,
    coalesce(f.capacity_beds > 200 AND (contains(lower(f.description), 'small') OR contains(lower(f.description), 'clinic')), false) AS conflict,
    (f.follower_count IS NOT NULL AND f.follower_count <> 0)::INT AS foll,
    (f.post_count IS NOT NULL AND f.post_count <> 0)::INT AS posts,
    CAST((f.capacity_beds IS NOT NULL)::INT + (f.number_doctors IS NOT NULL)::INT + 2
      + (f.phone_numbers IS NOT NULL AND len(f.phone_numbers) > 0)::INT
      + (f.email IS NOT NULL AND f.email NOT IN ('', 'null', 'None'))::INT AS INTEGER) AS filled_fields
  FROM fac f LEFT JOIN eqc e ON e.facility_id = f.facility_id LEFT JOIN spc s ON s.facility_id = f.facility_id
),
g AS (
  SELECT *, (2 * (20 * filled_fields + 36 * web + 27 * phone + 27 * dt + CASE WHEN conflict THEN 42 ELSE 60 END
    + 15 * foll + 15 * posts) + 3) // 6 AS tenths FROM f
)
SELECT facility_id, name, address_state, equipment_count, specialty_count, filled_fields, conflict,
  tenths / 10.0 AS trust_score,
  CASE WHEN tenths >= 80 THEN 'HIGH' WHEN tenths >= 50 THEN 'MODERATE' ELSE 'LOW' END AS trust_band
FROM g
"""

_TXT = "CAST({c} AS VARCHAR)"
_ARR = "CASE WHEN {c} IS NOT NULL THEN concat('[', array_to_string({c}, '|'), ']') END"
_FIELDS = ["name", "address_city", "address_state", "address_country", "facility_type", "capacity_beds",
           "number_doctors", "phone_numbers", "email", "official_website", "recency_of_page_update",
           "follower_count", "post_count", "description"]

INTAKE_FIELD_CHANGES = "WITH " + NEWEST_CTE.strip() + """,
old AS (SELECT DISTINCT * FROM facility_directory),
pairs AS (SELECT o.facility_id, """ + ", ".join(
    f"o.{c} AS o_{c}, n.{c} AS n_{c}" for c in _FIELDS) + """
  FROM old o JOIN norm n ON n.facility_id = o.facility_id),
long AS (
""" + "\n  UNION ALL\n".join(
    f"  SELECT facility_id, '{c}' AS field, o_{c} IS DISTINCT FROM n_{c} AS differs, "
    + (_ARR if c == "phone_numbers" else _TXT).format(c=f"o_{c}") + " AS old_value, "
    + (_ARR if c == "phone_numbers" else _TXT).format(c=f"n_{c}") + " AS new_value FROM pairs"
    for c in _FIELDS) + """
)
SELECT facility_id, field, old_value, new_value FROM long WHERE differs
"""

INTAKE_QUALITY_FLAGS = r"""
WITH m AS (
  SELECT i.*, max(ingested_at) OVER (PARTITION BY unique_id) AS newest_at FROM facility_intake i
),
f AS (
  SELECT unique_id, ingested_at, 'missing_name' AS flag FROM m WHERE name IS NULL OR regexp_matches(name, '^\s*$')
  UNION ALL
  SELECT unique_id, ingested_at, 'negative_count' FROM m
  WHERE coalesce(capacity < 0, false) OR coalesce(numberDoctors < 0, false)
    OR coalesce(engagement_metrics_n_followers < 0, false) OR coalesce(post_metrics_post_count < 0, false)
  UNION ALL
  SELECT unique_id, ingested_at, 'bad_update_date' FROM m
  WHERE recency_of_page_update IS NOT NULL AND recency_of_page_update <> ''
    AND NOT (regexp_matches(recency_of_page_update, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
             AND try_strptime(recency_of_page_update, '%Y-%m-%d') IS NOT NULL)
  UNION ALL
  SELECT unique_id, ingested_at, 'superseded' FROM m WHERE ingested_at < newest_at
),
tot AS (SELECT unique_id, ingested_at, count(*) AS n FROM facility_intake GROUP BY ALL),
dis AS (SELECT unique_id, ingested_at, count(*) AS n FROM (SELECT DISTINCT * FROM facility_intake) GROUP BY ALL)
SELECT unique_id, ingested_at, flag, count(*) AS rows FROM f GROUP BY ALL
UNION ALL
SELECT t.unique_id, t.ingested_at, 'repeated_delivery', t.n - d.n FROM tot t JOIN dis d USING (unique_id, ingested_at)
WHERE t.n > d.n
"""
