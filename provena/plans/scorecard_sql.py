"""DuckDB SQL stating the results of the scoring queries, used to test them.

Each constant is a complete query over tables registered under their own names
(facility_directory, facility_equipment, ...).  ``SCORED`` is the shared common
table expression: one row per facility with counts, flags and the score.
"""

FACILITIES = "fac AS (SELECT DISTINCT * FROM facility_directory)"

SCORED_BODY = """
eqc AS (SELECT facility_id, count(*) AS n FROM facility_equipment WHERE facility_id IS NOT NULL GROUP BY facility_id),
spc AS (SELECT facility_id, count(*) AS n FROM facility_specialties WHERE facility_id IS NOT NULL GROUP BY facility_id),
flags AS (
  SELECT f.*,
    coalesce(e.n, 0) AS equipment_count,
    coalesce(s.n, 0) AS specialty_count,
    (f.official_website IS NOT NULL AND f.official_website <> '') AS has_website,
    (f.phone_numbers IS NOT NULL AND len(f.phone_numbers) > 0) AS has_phone,
    (f.recency_of_page_update IS NOT NULL AND f.recency_of_page_update <> '') AS has_update_date,
    coalesce(f.capacity_beds > 200 AND (contains(lower(f.description), 'small') OR contains(lower(f.description), 'clinic')), false) AS conflict,
    (f.follower_count IS NOT NULL AND f.follower_count <> 0) AS has_followers,
    (f.post_count IS NOT NULL AND f.post_count <> 0) AS has_posts,
    (f.email IS NOT NULL AND f.email NOT IN ('', 'null', 'None')) AS email_ok
  FROM fac f LEFT JOIN eqc e ON e.facility_id = f.facility_id LEFT JOIN spc s ON s.facility_id = f.facility_id
),
k AS (
  SELECT *,
    CAST((capacity_beds IS NOT NULL)::INT + (number_doctors IS NOT NULL)::INT + 2 + has_phone::INT + email_ok::INT AS INTEGER) AS filled_fields
  FROM flags
),
scored AS (
  SELECT *,
    CAST((2 * (20 * filled_fields + 36 * has_website::INT + 27 * has_phone::INT + 27 * has_update_date::INT
         + CASE WHEN conflict THEN 42 ELSE 60 END + 15 * has_followers::INT + 15 * has_posts::INT) + 3) // 6 AS INTEGER) AS score_tenths
  FROM k
),
scored2 AS (
  SELECT *, score_tenths / 10.0 AS trust_score,
    CASE WHEN score_tenths >= 80 THEN 'HIGH' WHEN score_tenths >= 50 THEN 'MODERATE' ELSE 'LOW' END AS trust_band
  FROM scored
)"""

SCORED = "WITH " + FACILITIES + "," + SCORED_BODY

EQUIPMENT_COUNTS = """
SELECT facility_id, count(*) AS equipment_count FROM facility_equipment
WHERE facility_id IS NOT NULL GROUP BY facility_id
"""

SPECIALTY_COUNTS = """
SELECT facility_id, count(*) AS specialty_count FROM facility_specialties
WHERE facility_id IS NOT NULL GROUP BY facility_id
"""

ENRICHED_FACILITIES = SCORED + """
SELECT facility_id, name, address_city, address_state, address_country, facility_type, capacity_beds,
  number_doctors, phone_numbers, email, official_website, recency_of_page_update, follower_count, post_count,
  description, loaded_at, equipment_count, specialty_count
FROM scored2
"""

TRUST_SCORE = SCORED + "\nSELECT facility_id, score_tenths, CAST(trust_score AS DOUBLE) AS trust_score FROM scored2"

TRUST_BAND = SCORED + "\nSELECT facility_id, CAST(trust_score AS DOUBLE) AS trust_score, trust_band FROM scored2"

SCORE_COMPLETENESS = SCORED + """
SELECT facility_id, filled_fields, 4.0 * filled_fields / 6.0 AS completeness_points FROM scored2
"""

SCORE_VERIFICATION = SCORED + """
SELECT facility_id, has_website, has_phone, has_update_date,
  CAST(3.0 * (0.4 * has_website::INT + 0.3 * has_phone::INT + 0.3 * has_update_date::INT) AS DOUBLE) AS verification_points
FROM scored2
"""

SCORE_CONSISTENCY = SCORED + """
SELECT facility_id, conflict, CAST(CASE WHEN conflict THEN 1.4 ELSE 2.0 END AS DOUBLE) AS consistency_points FROM scored2
"""

SCORE_DIGITAL = SCORED + """
SELECT facility_id, has_followers, has_posts, CAST(0.5 * has_followers::INT + 0.5 * has_posts::INT AS DOUBLE) AS digital_points
FROM scored2
"""

TRUST_SCORE_TRUTHY = """
WITH fac AS (SELECT DISTINCT * FROM facility_directory),
eqc AS (SELECT facility_id, count(*) AS n FROM facility_equipment WHERE facility_id IS NOT NULL GROUP BY facility_id),
spc AS (SELECT facility_id, count(*) AS n FROM facility_specialties WHERE facility_id IS NOT NULL GROUP BY facility_id),
t AS (
  SELECT f.facility_id,
    CAST((f.capacity_beds IS NOT NULL AND f.capacity_beds <> 0)::INT + (f.number_doctors IS NOT NULL AND f.number_doctors <> 0)::INT
      + (coalesce(e.n, 0) > 0)::INT + (coalesce(s.n, 0) > 0)::INT
      + (f.phone_numbers IS NOT NULL AND len(f.phone_numbers) > 0)::INT
      + (f.email IS NOT NULL AND f.email <> '')::INT AS INTEGER) AS filled_fields,
    (f.official_website IS NOT NULL AND f.official_website <> '')::INT AS web,
    (f.phone_numbers IS NOT NULL AND len(f.phone_numbers) > 0)::INT AS phone,
    (f.recency_of_page_update IS NOT NULL AND f.recency_of_page_update <> '')::INT AS dt,
    coalesce(f.capacity_beds > 200 AND (contains(lower(f.description), 'small') OR contains(lower(f.description), 'clinic')), false) AS conflict,
    (f.follower_count IS NOT NULL AND f.follower_count <> 0)::INT AS foll,
    (f.post_count IS NOT NULL AND f.post_count <> 0)::INT AS posts
  FROM fac f LEFT JOIN eqc e ON e.facility_id = f.facility_id LEFT JOIN spc s ON s.facility_id = f.facility_id
),
s AS (
  SELECT facility_id, filled_fields,
    (2 * (20 * filled_fields + 36 * web + 27 * phone + 27 * dt + CASE WHEN conflict THEN 42 ELSE 60 END
      + 15 * foll + 15 * posts) + 3) // 6 AS tenths
  FROM t
)
SELECT facility_id, filled_fields, tenths / 10.0 AS trust_score,
  CASE WHEN tenths >= 80 THEN 'HIGH' WHEN tenths >= 50 THEN 'MODERATE' ELSE 'LOW' END AS trust_band
FROM s
"""

SCORE_BREAKDOWN = SCORED + """
SELECT facility_id,
  10.0 * filled_fields / 6.0 AS completeness_10,
  CAST(10.0 * (0.4 * has_website::INT + 0.3 * has_phone::INT + 0.3 * has_update_date::INT) AS DOUBLE) AS verification_10,
  CAST(CASE WHEN conflict THEN 7.0 ELSE 10.0 END AS DOUBLE) AS consistency_10,
  CAST(5.0 * has_followers::INT + 5.0 * has_posts::INT AS DOUBLE) AS digital_10,
  40 AS completeness_weight, 30 AS verification_weight, 20 AS consistency_weight, 10 AS digital_weight,
  trust_score
FROM scored2
"""

SCORE_DIRECTORY = SCORED + """
SELECT facility_id, name, address_state, equipment_count, specialty_count, filled_fields, conflict,
  trust_score, trust_band
FROM scored2
"""
