"""DuckDB SQL stating the verdicts of desk submissions and the rows each apply job appends."""

from provena.plans.scorecard_sql import SCORED

VERDICTS_CTE = r"""
subs AS (SELECT DISTINCT * FROM desk_submissions),
dirids AS (SELECT DISTINCT facility_id FROM facility_directory),
r AS (
  SELECT s.*,
    CASE
      WHEN s.kind IS NULL OR s.kind NOT IN ('note', 'override', 'shortlist_add', 'shortlist_remove', 'decision') THEN 'unknown_kind'
      WHEN s.user_email IS NULL OR regexp_matches(s.user_email, '^\s*$') THEN 'missing_user'
      WHEN s.facility_id IS NULL THEN 'missing_facility'
      WHEN d.facility_id IS NULL THEN 'unknown_facility'
      WHEN s.kind = 'note' AND (s.text IS NULL OR regexp_matches(s.text, '^\s*$')) THEN 'blank_text'
      WHEN s.kind = 'override' AND (s.text IS NULL OR regexp_matches(s.text, '^\s*$')) THEN 'blank_reason'
      WHEN s.kind = 'override' AND (s.score IS NULL OR s.score < 0 OR s.score > 10) THEN 'bad_score'
      WHEN s.kind IN ('shortlist_add', 'shortlist_remove') AND (s.shortlist_name IS NULL OR regexp_matches(s.shortlist_name, '^\s*$')) THEN 'blank_list_name'
      WHEN s.kind = 'decision' AND (s.decision IS NULL OR regexp_matches(s.decision, '^\s*$')) THEN 'blank_decision'
      WHEN s.kind = 'decision' AND (s.status IS NULL OR s.status NOT IN ('Pending', 'In Progress', 'Completed')) THEN 'bad_status'
    END AS rule
  FROM subs s LEFT JOIN dirids d ON d.facility_id = s.facility_id
),
adds AS (
  SELECT submission_id,
    row_number() OVER (PARTITION BY facility_id, shortlist_name, user_email ORDER BY submitted_at, submission_id) AS k
  FROM r WHERE rule IS NULL AND kind = 'shortlist_add'
),
stored AS (SELECT DISTINCT facility_id, shortlist_name, user_email FROM shortlists),
dup AS (
  SELECT a.submission_id FROM adds a JOIN r USING (submission_id)
  WHERE a.k > 1 OR EXISTS (SELECT 1 FROM stored t WHERE t.facility_id = r.facility_id
                           AND t.shortlist_name = r.shortlist_name AND t.user_email = r.user_email)
),
v AS (
  SELECT r.*,
    CASE WHEN rule IS NOT NULL THEN 'rejected' WHEN submission_id IN (SELECT submission_id FROM dup) THEN 'skipped' ELSE 'accepted' END AS verdict,
    CASE WHEN rule IS NOT NULL THEN rule WHEN submission_id IN (SELECT submission_id FROM dup) THEN 'already_listed' END AS reason
  FROM r
)"""

SUBMISSION_VERDICTS = "WITH " + VERDICTS_CTE.strip() + """
SELECT submission_id, kind, verdict, reason FROM v
"""

APPLY_NOTE_SUBMISSIONS = "WITH " + VERDICTS_CTE.strip() + """
SELECT submission_id AS note_id, facility_id, user_email, text AS note_text, submitted_at AS created_at,
  submitted_at AS updated_at
FROM v WHERE verdict = 'accepted' AND kind = 'note' AND submission_id NOT IN (SELECT note_id FROM user_notes)
"""

APPLY_OVERRIDE_SUBMISSIONS = SCORED + "," + VERDICTS_CTE + """
SELECT v.submission_id AS override_id, v.facility_id, CAST(s.trust_score AS FLOAT) AS original_score,
  CAST(round(v.score, 1) AS FLOAT) AS override_score, v.text AS reason, v.user_email, v.submitted_at AS created_at
FROM v JOIN scored2 s ON s.facility_id = v.facility_id
WHERE v.verdict = 'accepted' AND v.kind = 'override'
  AND v.submission_id NOT IN (SELECT override_id FROM trust_score_overrides)
"""

APPLY_SHORTLIST_ADDS = "WITH " + VERDICTS_CTE.strip() + """
SELECT submission_id AS shortlist_id, shortlist_name, facility_id, user_email, submitted_at AS added_at,
  CASE WHEN text IS NULL OR text = '' THEN NULL ELSE text END AS notes
FROM v WHERE verdict = 'accepted' AND kind = 'shortlist_add'
  AND submission_id NOT IN (SELECT shortlist_id FROM shortlists)
"""

APPLY_SHORTLIST_REMOVALS = "WITH " + VERDICTS_CTE.strip() + """,
rm AS (
  SELECT facility_id, shortlist_name, user_email, max(submitted_at) AS removed_at FROM v
  WHERE verdict = 'accepted' AND kind = 'shortlist_remove' GROUP BY ALL
)
SELECT s.shortlist_id, s.shortlist_name, s.facility_id, s.user_email, s.added_at, s.notes
FROM shortlists s LEFT JOIN rm ON rm.facility_id = s.facility_id AND rm.shortlist_name = s.shortlist_name
  AND rm.user_email = s.user_email
WHERE rm.removed_at IS NULL OR rm.removed_at < s.added_at
"""

APPLY_DECISION_SUBMISSIONS = "WITH " + VERDICTS_CTE.strip() + """
SELECT submission_id AS decision_id, facility_id, decision, assigned_to, due_date, status,
  user_email AS created_by, submitted_at AS created_at
FROM v WHERE verdict = 'accepted' AND kind = 'decision'
  AND submission_id NOT IN (SELECT decision_id FROM review_decisions)
"""
