"""DuckDB SQL stating the results of the detail, claim and comparison queries."""

from provena.plans.overrides_sql import EFFECTIVE

LISTS_CTE = """
eql AS (SELECT facility_id, list_sort(list(equipment_name) FILTER (WHERE equipment_name IS NOT NULL)) AS equipment_list
        FROM facility_equipment WHERE facility_id IS NOT NULL GROUP BY facility_id),
spl AS (SELECT facility_id, list_sort(list(specialty_name) FILTER (WHERE specialty_name IS NOT NULL)) AS specialty_list
        FROM facility_specialties WHERE facility_id IS NOT NULL GROUP BY facility_id)"""

NOTES_CTE = """
nst AS (SELECT facility_id, count(DISTINCT note_id) AS note_count, max(created_at) AS last_note_at
        FROM user_notes GROUP BY facility_id)"""

FACILITY_LISTS = "WITH fac AS (SELECT DISTINCT facility_id FROM facility_directory)," + LISTS_CTE + """,
eqc AS (SELECT facility_id, count(*) AS n FROM facility_equipment WHERE facility_id IS NOT NULL GROUP BY facility_id),
spc AS (SELECT facility_id, count(*) AS n FROM facility_specialties WHERE facility_id IS NOT NULL GROUP BY facility_id)
SELECT f.facility_id,
  coalesce(e.equipment_list, []::VARCHAR[]) AS equipment_list,
  coalesce(s.specialty_list, []::VARCHAR[]) AS specialty_list,
  coalesce(ec.n, 0) AS equipment_count, coalesce(sc.n, 0) AS specialty_count
FROM fac f
LEFT JOIN eql e ON e.facility_id = f.facility_id LEFT JOIN spl s ON s.facility_id = f.facility_id
LEFT JOIN eqc ec ON ec.facility_id = f.facility_id LEFT JOIN spc sc ON sc.facility_id = f.facility_id
"""

PREVIEW_CTE = """
pv AS (
  SELECT f.facility_id, f.capacity_beds, f.number_doctors,
    CASE WHEN f.phone_numbers IS NOT NULL AND len(f.phone_numbers) > 0 THEN array_to_string(f.phone_numbers[1:2], ', ') END AS phones_preview,
    CASE WHEN len(coalesce(e.equipment_list, [])) > 0 THEN array_to_string(e.equipment_list[1:5], ', ') END AS equipment_preview,
    CAST(greatest(0, len(coalesce(e.equipment_list, [])) - 5) AS INTEGER) AS equipment_more,
    CASE WHEN len(coalesce(s.specialty_list, [])) > 0 THEN array_to_string(s.specialty_list[1:5], ', ') END AS specialty_preview,
    CAST(greatest(0, len(coalesce(s.specialty_list, [])) - 5) AS INTEGER) AS specialty_more
  FROM fac f LEFT JOIN eql e ON e.facility_id = f.facility_id LEFT JOIN spl s ON s.facility_id = f.facility_id
)"""

LIST_PREVIEW = "WITH fac AS (SELECT DISTINCT * FROM facility_directory)," + LISTS_CTE + "," + PREVIEW_CTE + """
SELECT facility_id, phones_preview, equipment_preview, equipment_more, specialty_preview, specialty_more FROM pv
"""

CLAIMS_CTE = """
claims AS (
  SELECT facility_id, 'capacity' AS claim_type, concat(coalesce(CAST(capacity_beds AS VARCHAR), 'N/A'), ' beds') AS claim_text,
    'facility_directory.capacity_beds' AS source, 'Self-reported, unverified' AS uncertainty_note FROM pv
  UNION ALL
  SELECT facility_id, 'staff', concat(coalesce(CAST(number_doctors AS VARCHAR), 'N/A'), ' doctors'),
    'facility_directory.number_doctors', 'May include visiting consultants' FROM pv
  UNION ALL
  SELECT facility_id, 'equipment',
    CASE WHEN equipment_preview IS NULL THEN 'No equipment data'
      ELSE concat(equipment_preview, CASE WHEN equipment_more > 0 THEN concat(' ...and ', equipment_more, ' more') ELSE '' END) END,
    'facility_equipment', 'Equipment may be out of service or under maintenance' FROM pv
  UNION ALL
  SELECT facility_id, 'specialties',
    CASE WHEN specialty_preview IS NULL THEN 'No specialty data'
      ELSE concat(specialty_preview, CASE WHEN specialty_more > 0 THEN concat(' ...and ', specialty_more, ' more') ELSE '' END) END,
    'facility_specialties', 'Specialties may be claimed but not currently available' FROM pv
)"""

CLAIMS_LONG = "WITH fac AS (SELECT DISTINCT * FROM facility_directory)," + LISTS_CTE + "," + PREVIEW_CTE + "," + CLAIMS_CTE + """
SELECT facility_id, claim_type, claim_text, source, 'self-reported, unverified' AS verification, 'LOW' AS confidence,
  uncertainty_note
FROM claims
"""

CLAIMS_WITH_NOTES = ("WITH fac AS (SELECT DISTINCT * FROM facility_directory)," + LISTS_CTE + "," + PREVIEW_CTE + ","
                     + CLAIMS_CTE + "," + NOTES_CTE + """
SELECT c.facility_id, c.claim_type, c.claim_text, c.source, c.uncertainty_note,
  coalesce(n.note_count, 0) AS note_count, n.last_note_at
FROM claims c LEFT JOIN nst n ON n.facility_id = c.facility_id
""")

CONTACT_STATUS = """
WITH fac AS (SELECT DISTINCT * FROM facility_directory)
SELECT facility_id,
  (official_website IS NOT NULL AND official_website <> '') AS website_available,
  (phone_numbers IS NOT NULL AND len(phone_numbers) > 0) AS phone_available,
  (email IS NOT NULL AND email NOT IN ('', 'null', 'None')) AS email_available,
  CASE (follower_count IS NOT NULL AND follower_count <> 0)::INT + (post_count IS NOT NULL AND post_count <> 0)::INT
    WHEN 2 THEN 'Strong' WHEN 1 THEN 'Partial' ELSE 'None' END AS digital_presence,
  CASE WHEN recency_of_page_update IS NOT NULL AND recency_of_page_update <> '' THEN recency_of_page_update ELSE 'Unknown' END AS last_update
FROM fac
"""

MISSING_CTE = """
miss AS (
  SELECT *,
    concat_ws(', ',
      CASE WHEN capacity_beds IS NULL THEN 'capacity_beds' END,
      CASE WHEN number_doctors IS NULL THEN 'number_doctors' END,
      CASE WHEN NOT has_phone THEN 'phone_numbers' END,
      CASE WHEN NOT email_ok THEN 'email' END,
      CASE WHEN equipment_count = 0 THEN 'equipment' END,
      CASE WHEN specialty_count = 0 THEN 'specialties' END,
      CASE WHEN NOT has_website THEN 'official_website' END,
      CASE WHEN NOT has_update_date THEN 'recency_of_page_update' END) AS missing,
    CAST((capacity_beds IS NULL)::INT + (number_doctors IS NULL)::INT + (NOT has_phone)::INT + (NOT email_ok)::INT
      + (equipment_count = 0)::INT + (specialty_count = 0)::INT + (NOT has_website)::INT + (NOT has_update_date)::INT AS INTEGER) AS missing_count
  FROM eff2
)"""

MISSING_FIELDS = EFFECTIVE + "," + MISSING_CTE + """
SELECT facility_id, missing, missing_count, conflict FROM miss
"""

FACILITY_DETAIL = EFFECTIVE + "," + LISTS_CTE + "," + NOTES_CTE + """
SELECT d.facility_id, d.name, d.address_city, d.address_state, d.address_country, d.facility_type, d.capacity_beds,
  d.number_doctors, d.phone_numbers, d.email, d.official_website, d.recency_of_page_update, d.follower_count,
  d.post_count, d.description,
  coalesce(e.equipment_list, []::VARCHAR[]) AS equipment_list, coalesce(s.specialty_list, []::VARCHAR[]) AS specialty_list,
  d.equipment_count, d.specialty_count, CAST(d.trust_score AS DOUBLE) AS trust_score, d.effective_score,
  d.effective_band, d.score_source, d.override_reason, coalesce(n.note_count, 0) AS note_count
FROM eff2 d LEFT JOIN eql e ON e.facility_id = d.facility_id LEFT JOIN spl s ON s.facility_id = d.facility_id
LEFT JOIN nst n ON n.facility_id = d.facility_id
"""

LOOKUP_FACILITIES = EFFECTIVE + "," + LISTS_CTE + "," + NOTES_CTE + """
SELECT d.facility_id, d.name, d.capacity_beds, d.number_doctors,
  coalesce(e.equipment_list, []::VARCHAR[]) AS equipment_list, coalesce(s.specialty_list, []::VARCHAR[]) AS specialty_list,
  d.equipment_count, d.specialty_count, CAST(d.trust_score AS DOUBLE) AS trust_score, d.effective_score,
  d.effective_band, coalesce(n.note_count, 0) AS note_count
FROM eff2 d LEFT JOIN eql e ON e.facility_id = d.facility_id LEFT JOIN spl s ON s.facility_id = d.facility_id
LEFT JOIN nst n ON n.facility_id = d.facility_id
WHERE d.facility_id IN (SELECT facility_id FROM shortlists)
"""

COMPARE_FACILITIES = EFFECTIVE + """,
chosen AS (SELECT facility_id, CAST(row_number() OVER (ORDER BY facility_id) AS INTEGER) AS pos
           FROM (SELECT facility_id FROM eff2 ORDER BY facility_id LIMIT 5)),
c AS (
  SELECT ch.pos, e.* FROM chosen ch JOIN eff2 e ON e.facility_id = ch.facility_id
),
m AS (
  SELECT pos, 1 AS metric_pos, 'capacity_beds' AS metric, coalesce(CAST(capacity_beds AS VARCHAR), 'N/A') AS v FROM c
  UNION ALL SELECT pos, 2, 'number_doctors', coalesce(CAST(number_doctors AS VARCHAR), 'N/A') FROM c
  UNION ALL SELECT pos, 3, 'equipment_count', CAST(equipment_count AS VARCHAR) FROM c
  UNION ALL SELECT pos, 4, 'specialty_count', CAST(specialty_count AS VARCHAR) FROM c
  UNION ALL SELECT pos, 5, 'completeness', printf('%.1f', 10.0 * filled_fields / 6.0) FROM c
  UNION ALL SELECT pos, 6, 'verification', printf('%.1f', 10.0 * (0.4 * has_website::INT + 0.3 * has_phone::INT + 0.3 * has_update_date::INT)) FROM c
  UNION ALL SELECT pos, 7, 'consistency', printf('%.1f', CASE WHEN conflict THEN 7.0 ELSE 10.0 END) FROM c
  UNION ALL SELECT pos, 8, 'digital', printf('%.1f', 5.0 * has_followers::INT + 5.0 * has_posts::INT) FROM c
  UNION ALL SELECT pos, 9, 'effective_score', printf('%.1f', effective_score) FROM c
)
SELECT CAST(metric_pos AS INTEGER) AS metric_pos, metric,
  max(CASE WHEN pos = 1 THEN v END) AS f1, max(CASE WHEN pos = 2 THEN v END) AS f2,
  max(CASE WHEN pos = 3 THEN v END) AS f3, max(CASE WHEN pos = 4 THEN v END) AS f4,
  max(CASE WHEN pos = 5 THEN v END) AS f5
FROM m GROUP BY metric_pos, metric
"""

