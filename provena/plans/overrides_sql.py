"""DuckDB SQL stating the results of the override queries, used to test them."""

from provena.plans.scorecard_sql import FACILITIES, SCORED_BODY

LATEST_CTE = """
latest AS (
  SELECT * FROM trust_score_overrides
  QUALIFY row_number() OVER (PARTITION BY facility_id ORDER BY created_at DESC, override_id DESC) = 1
)"""

EFFECTIVE_BODY = SCORED_BODY + "," + LATEST_CTE + """,
eff AS (
  SELECT s.*,
    CASE WHEN o.override_id IS NOT NULL THEN round(CAST(o.override_score AS DOUBLE), 1) + 0.0 ELSE CAST(s.trust_score AS DOUBLE) END AS effective_score,
    CASE WHEN o.override_id IS NOT NULL THEN 'override' ELSE 'computed' END AS score_source,
    o.reason AS override_reason, o.user_email AS override_by, o.created_at AS override_at
  FROM scored2 s LEFT JOIN latest o ON o.facility_id = s.facility_id
),
eff2 AS (
  SELECT *, CASE WHEN effective_score >= 8.0 THEN 'HIGH' WHEN effective_score >= 5.0 THEN 'MODERATE' ELSE 'LOW' END AS effective_band
  FROM eff
)"""

EFFECTIVE = "WITH " + FACILITIES + "," + EFFECTIVE_BODY

LATEST_OVERRIDE = "WITH " + LATEST_CTE.strip() + """
SELECT facility_id, override_id, round(CAST(original_score AS DOUBLE), 1) AS original_score,
  round(CAST(override_score AS DOUBLE), 1) AS override_score, reason, user_email, created_at
FROM latest
"""

EFFECTIVE_SCORES = EFFECTIVE + """
SELECT facility_id, CAST(trust_score AS DOUBLE) AS trust_score, effective_score, effective_band, score_source,
  override_reason, override_by, override_at
FROM eff2
"""

OVERRIDE_HISTORY = """
WITH o AS (SELECT DISTINCT * FROM trust_score_overrides),
r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY facility_id ORDER BY created_at DESC, override_id DESC) AS INTEGER) AS override_rank
  FROM o
)
SELECT override_id, facility_id, override_rank, override_rank = 1 AS in_force,
  round(CAST(original_score AS DOUBLE), 1) AS original_score,
  round(CAST(override_score AS DOUBLE), 1) AS override_score,
  round(round(CAST(override_score AS DOUBLE), 1) - round(CAST(original_score AS DOUBLE), 1), 1) AS delta,
  user_email, created_at
FROM r
"""

OVERRIDE_BAND_SHIFT = EFFECTIVE + """
SELECT trust_band AS from_band, effective_band AS to_band, count(*) AS facilities,
  avg(effective_score - trust_score) AS mean_change
FROM eff2 WHERE score_source = 'override'
GROUP BY trust_band, effective_band
"""

SCORE_HISTOGRAM = EFFECTIVE + """,
v AS (
  SELECT score_tenths AS t, 1 AS c, 0 AS e FROM eff2
  UNION ALL
  SELECT CAST(round(effective_score * 10) AS INTEGER), 0, 1 FROM eff2
)
SELECT t / 10.0 AS score, CAST(sum(c) AS BIGINT) AS computed, CAST(sum(e) AS BIGINT) AS effective
FROM v GROUP BY t
"""

STALE_OVERRIDES = EFFECTIVE + """,
l2 AS (
  SELECT facility_id, override_id, round(CAST(original_score AS DOUBLE), 1) + 0.0 AS original_score,
    round(CAST(override_score AS DOUBLE), 1) + 0.0 AS override_score, created_at AS override_at
  FROM latest
)
SELECT s.facility_id, l2.override_id, l2.original_score, CAST(s.trust_score AS DOUBLE) AS trust_score, l2.override_score,
  round(s.trust_score - l2.original_score, 1) AS score_drift, l2.override_at
FROM scored2 s JOIN l2 ON l2.facility_id = s.facility_id
WHERE l2.original_score <> s.trust_score
"""
