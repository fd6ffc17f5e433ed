"""DuckDB SQL stating the results of the curation-log queries at their default parameters."""

from provena.plans.overrides_sql import EFFECTIVE

NOTES_BY_FACILITY = """
WITH n AS (SELECT DISTINCT * FROM user_notes WHERE facility_id IN (SELECT facility_id FROM facility_directory))
SELECT facility_id,
  CAST(row_number() OVER (PARTITION BY facility_id ORDER BY created_at DESC, note_id ASC) AS INTEGER) AS note_rank,
  note_id, user_email, note_text, created_at, updated_at
FROM n
"""

NOTE_COUNTS = """
WITH fac AS (SELECT DISTINCT facility_id FROM facility_directory),
c AS (SELECT facility_id, count(DISTINCT note_id) AS n FROM user_notes GROUP BY facility_id)
SELECT f.facility_id, coalesce(c.n, 0) AS note_count FROM fac f LEFT JOIN c ON c.facility_id = f.facility_id
"""

SHORTLIST_NAMES = """
WITH s AS (SELECT DISTINCT user_email, shortlist_name FROM shortlists)
SELECT user_email, CAST(row_number() OVER (PARTITION BY user_email ORDER BY shortlist_name) AS INTEGER) AS name_pos,
  shortlist_name
FROM s
"""

SHORTLIST_FACILITIES = """
WITH fac AS (SELECT DISTINCT facility_id, name, address_city, address_state FROM facility_directory),
s AS (SELECT DISTINCT * FROM shortlists)
SELECT s.shortlist_id, s.user_email, s.shortlist_name,
  CAST(row_number() OVER (PARTITION BY s.user_email, s.shortlist_name ORDER BY s.added_at DESC, s.shortlist_id ASC) AS INTEGER) AS item_rank,
  s.facility_id, s.added_at, s.notes AS list_notes, f.name, f.address_city, f.address_state
FROM s JOIN fac f ON f.facility_id = s.facility_id
"""

SHORTLIST_SCORED = EFFECTIVE + """,
first AS (
  SELECT * FROM shortlists
  QUALIFY row_number() OVER (PARTITION BY user_email, shortlist_name, facility_id ORDER BY added_at ASC, shortlist_id ASC) = 1
)
SELECT s.user_email, s.shortlist_name, s.facility_id,
  CAST(row_number() OVER (PARTITION BY s.user_email, s.shortlist_name ORDER BY s.added_at DESC, s.facility_id ASC) AS INTEGER) AS item_rank,
  s.added_at, CASE WHEN s.notes IS NULL OR s.notes = '' THEN NULL ELSE s.notes END AS list_notes,
  e.name, e.address_city, e.address_state, e.capacity_beds, e.number_doctors, e.effective_score, e.effective_band
FROM first s JOIN eff2 e ON e.facility_id = s.facility_id
"""

SHORTLIST_MEMBERSHIP = """
WITH fac AS (SELECT DISTINCT facility_id FROM facility_directory),
u AS (SELECT user_email FROM shortlists GROUP BY user_email ORDER BY count(*) DESC, user_email ASC LIMIT 1),
l AS (
  SELECT facility_id, list_sort(list(DISTINCT shortlist_name)) AS lists FROM shortlists
  WHERE user_email = (SELECT user_email FROM u) GROUP BY facility_id
)
SELECT f.facility_id, coalesce(l.lists, []::VARCHAR[]) AS lists, l.lists IS NOT NULL AS in_any_list
FROM fac f LEFT JOIN l ON l.facility_id = f.facility_id
"""

SHORTLIST_OVERVIEW = EFFECTIVE + """,
items AS (SELECT user_email, shortlist_name, facility_id, max(added_at) AS last FROM shortlists GROUP BY ALL)
SELECT i.user_email, i.shortlist_name, count(*) AS items, count(e.facility_id) AS in_directory,
  avg(e.effective_score) AS avg_effective_score, count(CASE WHEN e.effective_band = 'HIGH' THEN 1 END) AS high_items,
  max(i.last) AS last_added_at
FROM items i LEFT JOIN eff2 e ON e.facility_id = i.facility_id
GROUP BY i.user_email, i.shortlist_name
"""

CURRENT_CTE = r"""
cur AS (
  SELECT facility_id, decision,
    CASE lower(regexp_replace(status, '^\s+|\s+$', '', 'g'))
      WHEN 'pending' THEN 'Pending' WHEN 'in progress' THEN 'In Progress' WHEN 'completed' THEN 'Completed' END AS status_norm,
    assigned_to, due_date, created_at AS last_update_at
  FROM review_decisions
  QUALIFY row_number() OVER (PARTITION BY facility_id, decision ORDER BY created_at DESC, decision_id DESC) = 1
),
cnt AS (SELECT facility_id, decision, count(DISTINCT decision_id) AS update_count FROM review_decisions GROUP BY ALL),
dc AS (SELECT c.*, n.update_count FROM cur c JOIN cnt n USING (facility_id, decision))"""

DECISIONS_CURRENT = "WITH " + CURRENT_CTE.strip() + """
SELECT facility_id, decision, status_norm, assigned_to, due_date, last_update_at, update_count FROM dc
"""

DECISIONS_OPEN_BY_ASSIGNEE = "WITH " + CURRENT_CTE.strip() + """
SELECT assigned_to,
  count(CASE WHEN coalesce(status_norm <> 'Completed', true) THEN 1 END) AS open_count,
  count(CASE WHEN coalesce(status_norm <> 'Completed', true) AND due_date < DATE '2026-07-01' THEN 1 END) AS overdue_count,
  min(CASE WHEN coalesce(status_norm <> 'Completed', true) THEN due_date END) AS earliest_due
FROM dc GROUP BY assigned_to
"""

DECISIONS_OVERDUE = "WITH " + CURRENT_CTE.strip() + """
SELECT facility_id, decision, assigned_to, due_date, status_norm,
  CAST(DATE '2026-07-01' - due_date AS INTEGER) AS days_overdue
FROM dc WHERE coalesce(status_norm <> 'Completed', true) AND due_date < DATE '2026-07-01'
"""

ACTION_SUMMARY = EFFECTIVE + "," + CURRENT_CTE + """,
nc AS (SELECT facility_id, count(DISTINCT note_id) AS n FROM user_notes GROUP BY facility_id),
sc AS (SELECT facility_id, count(*) AS n FROM (SELECT DISTINCT facility_id, user_email, shortlist_name FROM shortlists) GROUP BY facility_id),
od AS (SELECT facility_id, count(*) AS n FROM dc WHERE coalesce(status_norm <> 'Completed', true) GROUP BY facility_id)
SELECT e.facility_id, coalesce(nc.n, 0) AS note_count, e.effective_score, e.score_source,
  coalesce(sc.n, 0) AS shortlist_count, coalesce(od.n, 0) AS open_decisions
FROM eff2 e LEFT JOIN nc ON nc.facility_id = e.facility_id LEFT JOIN sc ON sc.facility_id = e.facility_id
LEFT JOIN od ON od.facility_id = e.facility_id
"""

USER_ACTIVITY = """
WITH a AS (
  SELECT user_email AS u, 'note' AS kind, note_id AS id, created_at AS ts FROM user_notes
  UNION ALL SELECT user_email, 'override', override_id, created_at FROM trust_score_overrides
  UNION ALL SELECT user_email, 'shortlist', shortlist_id, added_at FROM shortlists
  UNION ALL SELECT created_by, 'decision', decision_id, created_at FROM review_decisions
)
SELECT u AS user_email,
  count(DISTINCT CASE WHEN kind = 'note' THEN id END) AS notes,
  count(DISTINCT CASE WHEN kind = 'override' THEN id END) AS overrides,
  count(DISTINCT CASE WHEN kind = 'shortlist' THEN id END) AS shortlist_items,
  count(DISTINCT CASE WHEN kind = 'decision' THEN id END) AS decisions,
  min(ts) AS first_action_at, max(ts) AS last_action_at
FROM a WHERE u IS NOT NULL GROUP BY u
"""

FACILITY_ACTIVITY_FEED = """
WITH e AS (
  SELECT DISTINCT facility_id, 'note' AS event_type, note_id AS event_id, created_at AS event_at, user_email AS actor,
    note_text AS detail FROM user_notes
  UNION ALL SELECT DISTINCT facility_id, 'override', override_id, created_at, user_email,
    printf('%.1f', round(CAST(override_score AS DOUBLE), 1) + 0.0) FROM trust_score_overrides
  UNION ALL SELECT DISTINCT facility_id, 'shortlist', shortlist_id, added_at, user_email, shortlist_name FROM shortlists
  UNION ALL SELECT DISTINCT facility_id, 'decision', decision_id, created_at, created_by, decision FROM review_decisions
)
SELECT facility_id,
  CAST(row_number() OVER (PARTITION BY facility_id ORDER BY event_at DESC, event_type ASC, event_id ASC) AS INTEGER) AS seq,
  event_type, event_id, event_at, actor, detail
FROM e WHERE facility_id IN (SELECT facility_id FROM facility_directory)
"""

NOTE_ACTIVITY = """
SELECT facility_id, count(DISTINCT note_id) AS note_count, max(created_at) AS last_note_at,
  count(DISTINCT user_email) AS authors
FROM user_notes GROUP BY facility_id
"""

OPEN_SHORTLIST = "WITH scored AS (" + SHORTLIST_SCORED + """),
top AS (SELECT user_email, shortlist_name FROM shortlists GROUP BY ALL ORDER BY count(DISTINCT facility_id) DESC, user_email, shortlist_name LIMIT 1)
SELECT item_rank, facility_id, added_at, list_notes, name, address_city, address_state, capacity_beds, number_doctors,
  effective_score, effective_band
FROM scored SEMI JOIN top USING (user_email, shortlist_name)
"""

LOOKUP_DESK_ENTRIES = """
WITH ids AS (SELECT DISTINCT facility_id FROM shortlists),
n AS (SELECT DISTINCT * FROM user_notes SEMI JOIN ids USING (facility_id)),
o AS (
  SELECT * FROM trust_score_overrides SEMI JOIN ids USING (facility_id)
  QUALIFY row_number() OVER (PARTITION BY facility_id ORDER BY created_at DESC, override_id DESC) = 1
)
SELECT facility_id, 'note' AS entry_type,
  CAST(row_number() OVER (PARTITION BY facility_id ORDER BY created_at DESC, note_id) AS INTEGER) AS entry_rank,
  note_id AS entry_id, user_email, created_at, note_text AS text, CAST(NULL AS DOUBLE) AS original_score,
  CAST(NULL AS DOUBLE) AS override_score FROM n
UNION ALL SELECT facility_id, 'override', 1, override_id, user_email, created_at, reason,
  round(CAST(original_score AS DOUBLE), 1), round(CAST(override_score AS DOUBLE), 1) FROM o
"""
