"""DuckDB SQL stating the results of the merging queries at their default parameters."""

_KEY = r"lower(regexp_replace({c}, '^\s+|\s+$', '', 'g'))"


def _text(c: str) -> str:
    key = _KEY.format(c=c)
    return f"CASE WHEN {key} NOT IN ('', 'null', 'none') THEN {key} END"


_FIELDS = {"address_state": _text("address_state"), "address_country": _text("address_country"),
           "facility_type": _text("facility_type"), "capacity_beds": "capacity_beds",
           "number_doctors": "number_doctors", "official_website": _text("official_website")}

_BODY = r"""
rec AS (
  SELECT DISTINCT 0 AS src, facility_id AS id, * EXCLUDE (facility_id) FROM facility_directory
  UNION ALL BY NAME SELECT DISTINCT 1 AS src, listing_id AS id, * EXCLUDE (listing_id, listed_at), listed_at AS loaded_at
  FROM facility_listings
),
k AS (
  SELECT src, id, """ + _KEY.format(c="name") + " AS nk, " + _KEY.format(c="address_city") + r""" AS ck,
    list_filter(list_transform(coalesce(phone_numbers, []), lambda p: regexp_replace(p, '^\s+|\s+$', '', 'g')),
      lambda p: p IS NOT NULL AND p <> '') AS phones,
    """ + _text("email") + " AS mail, " + ", ".join(f"{e} AS {c}" for c, e in _FIELDS.items()) + """
  FROM rec
),
links AS (
  SELECT a.id AS record_id, b.id AS merge_into, b.src AS bsrc, list_has_any(a.phones, b.phones) AS shared_phone,
    coalesce(a.mail = b.mail, false) AS shared_email,
    """ + " + ".join(f"CAST(a.{c} IS NOT NULL AND b.{c} IS NOT NULL AS INTEGER)" for c in _FIELDS) + """ AS compared_fields,
    """ + " + ".join(f"CAST(coalesce(a.{c} = b.{c}, false) AS INTEGER)" for c in _FIELDS) + """ AS agreeing_fields
  FROM k a JOIN k b ON a.nk = b.nk AND a.ck IS NOT DISTINCT FROM b.ck AND a.nk <> '' AND (b.src, b.id) < (a.src, a.id)
  WHERE list_has_any(a.phones, b.phones) OR coalesce(a.mail = b.mail, false)
),
cand AS (
  SELECT record_id, merge_into, shared_phone, shared_email, compared_fields, agreeing_fields,
    CAST(agreeing_fields AS DOUBLE) / nullif(compared_fields, 0) AS agreement
  FROM links QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY bsrc, merge_into) = 1
)"""

FACILITY_MERGE_CANDIDATES = "WITH " + _BODY.strip() + " SELECT * FROM cand"

_VALUES = ["name", "address_city", "address_state", "address_country", "facility_type", "capacity_beds",
           "number_doctors", "phone_numbers", "email", "official_website", "recency_of_page_update", "follower_count",
           "post_count", "description", "loaded_at"]

MERGE_FACILITIES = "WITH RECURSIVE " + _BODY.strip() + """,
walk AS (
  SELECT id AS record_id, id AS cur FROM rec
  UNION ALL SELECT w.record_id, c.merge_into FROM walk w JOIN cand c ON c.record_id = w.cur AND c.agreement >= 0.5
),
ends AS (SELECT record_id, cur FROM walk WHERE cur NOT IN (SELECT record_id FROM cand WHERE agreement >= 0.5))
SELECT e.cur AS facility_id,
  """ + ",\n  ".join(f"first({c} ORDER BY src, id) FILTER (WHERE {c} IS NOT NULL) AS {c}" for c in _VALUES) + """,
  coalesce(list(id ORDER BY id) FILTER (WHERE id <> e.cur), []) AS merged_ids
FROM ends e JOIN rec ON rec.id = e.record_id GROUP BY e.cur
"""
