"""DuckDB SQL stating the results of the history queries, by comparing every row with all others of its facility."""

from provena.plans.overrides_sql import EFFECTIVE
from provena.plans.submissions_sql import SUBMISSION_VERDICTS

SHORTLIST_SCORE_CHANGES = EFFECTIVE + """,
first AS (
  SELECT * FROM shortlists
  QUALIFY row_number() OVER (PARTITION BY user_email, shortlist_name, facility_id ORDER BY added_at ASC, shortlist_id ASC) = 1
),
o AS (SELECT DISTINCT override_id, facility_id, created_at, round(CAST(override_score AS DOUBLE), 1) AS score FROM trust_score_overrides),
c AS (
  SELECT s.user_email, s.shortlist_name, s.facility_id, s.added_at, e.effective_score, e.effective_band,
    coalesce((SELECT o.score FROM o WHERE o.facility_id = s.facility_id AND o.created_at <= s.added_at
      ORDER BY o.created_at DESC, o.override_id DESC LIMIT 1), e.trust_score) AS before,
    (SELECT count(*) FROM o WHERE o.facility_id = s.facility_id AND o.created_at > s.added_at) AS since
  FROM first s JOIN eff2 e ON e.facility_id = s.facility_id
)
SELECT user_email, shortlist_name, facility_id, added_at, before AS score_when_added,
  CASE WHEN before >= 8.0 THEN 'HIGH' WHEN before >= 5.0 THEN 'MODERATE' ELSE 'LOW' END AS band_when_added,
  effective_score, effective_band, round(effective_score - before, 1) AS change, since AS overrides_since
FROM c
"""

OVERRIDE_USER_AGREEMENT = """
WITH o AS (
  SELECT DISTINCT override_id, facility_id, user_email, created_at,
    round(round(CAST(override_score AS DOUBLE), 1) - round(CAST(original_score AS DOUBLE), 1), 1) AS delta
  FROM trust_score_overrides
),
m AS (SELECT *, delta > 0 AS up FROM o WHERE delta <> 0),
p AS (
  SELECT a.user_email, count(*) AS later_moves, count(CASE WHEN a.up = b.up THEN 1 END) AS same_direction
  FROM m a JOIN m b ON a.facility_id = b.facility_id AND a.user_email <> b.user_email
    AND (b.created_at, b.override_id) > (a.created_at, a.override_id)
  GROUP BY a.user_email
),
n AS (SELECT user_email, count(*) AS moves FROM m GROUP BY user_email)
SELECT u.user_email, coalesce(n.moves, 0) AS moves, coalesce(p.later_moves, 0) AS later_moves,
  coalesce(p.same_direction, 0) AS same_direction, p.same_direction / p.later_moves AS agreement
FROM (SELECT DISTINCT user_email FROM trust_score_overrides) u
LEFT JOIN n ON n.user_email = u.user_email LEFT JOIN p ON p.user_email = u.user_email
"""

SHORTLIST_CHANGES_BY_DAY = "WITH v AS (" + SUBMISSION_VERDICTS + """),
s AS (SELECT DISTINCT * FROM desk_submissions WHERE submission_id IN (SELECT submission_id FROM v WHERE verdict <> 'rejected')),
e AS (
  SELECT user_email, shortlist_name, facility_id, added_at AS ts, 1 AS listed FROM shortlists
  UNION SELECT user_email, shortlist_name, facility_id, submitted_at, 1 FROM s
    WHERE kind = 'shortlist_add' AND submission_id NOT IN (SELECT shortlist_id FROM shortlists)
  UNION SELECT user_email, shortlist_name, facility_id, submitted_at, 0 FROM s WHERE kind = 'shortlist_remove'
),
w AS (
  SELECT *, lag(listed, 1, 0) OVER (PARTITION BY user_email, shortlist_name, facility_id ORDER BY ts, listed DESC) AS before
  FROM e
)
SELECT user_email, shortlist_name, CAST(timezone('UTC', ts) AS DATE) AS day,
  CAST(sum(listed) AS BIGINT) AS added, CAST(sum(1 - listed) AS BIGINT) AS removed
FROM w WHERE listed <> before GROUP BY ALL
"""

_FIELDS = ["name", "address_city", "address_state", "address_country", "facility_type", "capacity_beds", "number_doctors",
           "phone_numbers", "email", "official_website", "recency_of_page_update", "follower_count", "post_count",
           "description"]
_PREVIOUS = ", ".join(f"lag({c}) OVER w AS old_{c}" for c in _FIELDS)
_CHANGED = ", ".join(f"CASE WHEN {c} IS DISTINCT FROM old_{c} THEN '{c}' END" for c in _FIELDS)

RECORD_SCORE_HISTORY = """
WITH i AS (
  SELECT * FROM facility_intake
  QUALIFY row_number() OVER (PARTITION BY unique_id, ingested_at ORDER BY name DESC NULLS LAST, description DESC NULLS LAST) = 1
),
v AS (
  SELECT DISTINCT 'directory' AS source, * FROM facility_directory
  UNION ALL SELECT 'intake', unique_id, name, address_city, address_stateOrRegion, address_country, facilityTypeId, capacity,
    numberDoctors, phone_numbers, email, websites, recency_of_page_update, engagement_metrics_n_followers,
    post_metrics_post_count, description, ingested_at FROM i
),
s AS (
  SELECT *, (2 * (20 * ((capacity_beds IS NOT NULL)::INT + (number_doctors IS NOT NULL)::INT + 2
      + (phone_numbers IS NOT NULL AND len(phone_numbers) > 0)::INT
      + (email IS NOT NULL AND email NOT IN ('', 'null', 'None'))::INT)
    + 36 * (official_website IS NOT NULL AND official_website <> '')::INT
    + 27 * (phone_numbers IS NOT NULL AND len(phone_numbers) > 0)::INT
    + 27 * (recency_of_page_update IS NOT NULL AND recency_of_page_update <> '')::INT
    + CASE WHEN coalesce(capacity_beds > 200 AND (contains(lower(description), 'small') OR contains(lower(description), 'clinic')), false) THEN 42 ELSE 60 END
    + 15 * (follower_count IS NOT NULL AND follower_count <> 0)::INT
    + 15 * (post_count IS NOT NULL AND post_count <> 0)::INT) + 3) // 6 AS tenths
  FROM v
),
p AS (
  SELECT *, row_number() OVER w AS version, lag(tenths) OVER w AS old_tenths, """ + _PREVIOUS + """
  FROM s WINDOW w AS (PARTITION BY facility_id ORDER BY source, loaded_at)
)
SELECT facility_id, CAST(version AS INTEGER) AS version, source, loaded_at AS recorded_at, tenths / 10.0 AS trust_score,
  CASE WHEN tenths >= 80 THEN 'HIGH' WHEN tenths >= 50 THEN 'MODERATE' ELSE 'LOW' END AS trust_band,
  CASE WHEN version > 1 THEN list_filter([""" + _CHANGED + """], lambda c: c IS NOT NULL) END AS changed_fields,
  (tenths - old_tenths) / 10.0 AS score_change
FROM p
"""
