"""Names of the library's queries, their functions of ``(spark, folder)`` and their SQL statements.

Used by the command line (``python -m provena``) and by the test suite, which
runs every query that has a SQL statement against DuckDB over the same tables.
"""

from __future__ import annotations

from provena.streaming import jobs as streams

from provena.plans import clusters, history, history_sql, merging, merging_sql, model, names, names_sql, refresh, replay, reports, reports_sql, intake, intake_sql, submissions, submissions_sql, curation, curation_sql, detail, detail_sql, overrides, overrides_sql, scorecard, scorecard_sql, search, search_sql

QUERIES = {
    "equipment_counts": (scorecard.equipment_counts, scorecard_sql.EQUIPMENT_COUNTS),
    "specialty_counts": (scorecard.specialty_counts, scorecard_sql.SPECIALTY_COUNTS),
    "enriched_facilities": (scorecard.enriched_facilities, scorecard_sql.ENRICHED_FACILITIES),
    "trust_score": (scorecard.trust_score, scorecard_sql.TRUST_SCORE),
    "trust_band": (scorecard.trust_band, scorecard_sql.TRUST_BAND),
    "score_completeness": (scorecard.score_completeness, scorecard_sql.SCORE_COMPLETENESS),
    "score_verification": (scorecard.score_verification, scorecard_sql.SCORE_VERIFICATION),
    "score_consistency": (scorecard.score_consistency, scorecard_sql.SCORE_CONSISTENCY),
    "score_digital": (scorecard.score_digital, scorecard_sql.SCORE_DIGITAL),
    "trust_score_truthy": (scorecard.trust_score_truthy, scorecard_sql.TRUST_SCORE_TRUTHY),
    "score_breakdown": (scorecard.score_breakdown, scorecard_sql.SCORE_BREAKDOWN),
    "score_directory": (scorecard.score_directory, scorecard_sql.SCORE_DIRECTORY),
    "latest_override": (overrides.latest_override, overrides_sql.LATEST_OVERRIDE),
    "effective_scores": (overrides.effective_scores, overrides_sql.EFFECTIVE_SCORES),
    "override_history": (overrides.override_history, overrides_sql.OVERRIDE_HISTORY),
    "override_band_shift": (overrides.override_band_shift, overrides_sql.OVERRIDE_BAND_SHIFT),
    "score_histogram": (overrides.score_histogram, overrides_sql.SCORE_HISTOGRAM),
    "search_text": (search.search_text, search_sql.SEARCH_TEXT),
    "search_state": (search.search_state, search_sql.SEARCH_STATE),
    "search_specialty": (search.search_specialty, search_sql.SEARCH_SPECIALTY),
    "search_has_equipment": (search.search_has_equipment, search_sql.SEARCH_HAS_EQUIPMENT),
    "search_page": (search.search_page, search_sql.SEARCH_PAGE),
    "search_total": (search.search_total, search_sql.SEARCH_TOTAL),
    "search_score_range": (search.search_score_range, search_sql.SEARCH_SCORE_RANGE),
    "search_tokens": (search.search_tokens, search_sql.SEARCH_TOKENS),
    "state_list": (search.state_list, search_sql.STATE_LIST),
    "page_count": (search.page_count, search_sql.PAGE_COUNT),
    "facility_card": (search.facility_card, search_sql.FACILITY_CARD),
    "facility_lists": (detail.facility_lists, detail_sql.FACILITY_LISTS),
    "list_preview": (detail.list_preview, detail_sql.LIST_PREVIEW),
    "claims_long": (detail.claims_long, detail_sql.CLAIMS_LONG),
    "claims_with_notes": (detail.claims_with_notes, detail_sql.CLAIMS_WITH_NOTES),
    "contact_status": (detail.contact_status, detail_sql.CONTACT_STATUS),
    "missing_fields": (detail.missing_fields, detail_sql.MISSING_FIELDS),
    "facility_detail": (detail.facility_detail, detail_sql.FACILITY_DETAIL),
    "lookup_facilities": (detail.lookup_facilities, detail_sql.LOOKUP_FACILITIES),
    "compare_facilities": (detail.compare_facilities, detail_sql.COMPARE_FACILITIES),
    "notes_by_facility": (curation.notes_by_facility, curation_sql.NOTES_BY_FACILITY),
    "note_counts": (curation.note_counts, curation_sql.NOTE_COUNTS),
    "shortlist_names": (curation.shortlist_names, curation_sql.SHORTLIST_NAMES),
    "shortlist_facilities": (curation.shortlist_facilities, curation_sql.SHORTLIST_FACILITIES),
    "shortlist_scored": (curation.shortlist_scored, curation_sql.SHORTLIST_SCORED),
    "shortlist_membership": (curation.shortlist_membership, curation_sql.SHORTLIST_MEMBERSHIP),
    "shortlist_overview": (curation.shortlist_overview, curation_sql.SHORTLIST_OVERVIEW),
    "decisions_current": (curation.decisions_current, curation_sql.DECISIONS_CURRENT),
    "decisions_open_by_assignee": (curation.decisions_open_by_assignee, curation_sql.DECISIONS_OPEN_BY_ASSIGNEE),
    "decisions_overdue": (curation.decisions_overdue, curation_sql.DECISIONS_OVERDUE),
    "action_summary": (curation.action_summary, curation_sql.ACTION_SUMMARY),
    "user_activity": (curation.user_activity, curation_sql.USER_ACTIVITY),
    "facility_activity_feed": (curation.facility_activity_feed, curation_sql.FACILITY_ACTIVITY_FEED),
    "submission_verdicts": (submissions.submission_verdicts, submissions_sql.SUBMISSION_VERDICTS),
    "apply_note_submissions": (submissions.apply_note_submissions, submissions_sql.APPLY_NOTE_SUBMISSIONS),
    "apply_override_submissions": (submissions.apply_override_submissions, submissions_sql.APPLY_OVERRIDE_SUBMISSIONS),
    "apply_shortlist_adds": (submissions.apply_shortlist_adds, submissions_sql.APPLY_SHORTLIST_ADDS),
    "apply_shortlist_removals": (submissions.apply_shortlist_removals, submissions_sql.APPLY_SHORTLIST_REMOVALS),
    "apply_decision_submissions": (submissions.apply_decision_submissions, submissions_sql.APPLY_DECISION_SUBMISSIONS),
    "normalize_intake": (intake.normalize_intake, intake_sql.NORMALIZE_INTAKE),
    "normalize_children": (intake.normalize_children, intake_sql.NORMALIZE_CHILDREN),
    "upsert_directory": (intake.upsert_directory, intake_sql.UPSERT_DIRECTORY),
    "rescore_changed_facilities": (intake.rescore_changed_facilities, intake_sql.RESCORE_CHANGED_FACILITIES),
    "intake_field_changes": (intake.intake_field_changes, intake_sql.INTAKE_FIELD_CHANGES),
    "intake_quality_flags": (intake.intake_quality_flags, intake_sql.INTAKE_QUALITY_FLAGS),
    "conflict_report": (reports.conflict_report, reports_sql.CONFLICT_REPORT),
    "band_counts_by_state": (reports.band_counts_by_state, reports_sql.BAND_COUNTS_BY_STATE),
    "missing_field_rates_by_state": (reports.missing_field_rates_by_state, reports_sql.MISSING_FIELD_RATES_BY_STATE),
    "orphan_rows": (reports.orphan_rows, reports_sql.ORPHAN_ROWS),
    "duplicate_names": (reports.duplicate_names, reports_sql.DUPLICATE_NAMES),
    "child_name_variants": (reports.child_name_variants, reports_sql.CHILD_NAME_VARIANTS),
    "equipment_catalog": (reports.equipment_catalog, reports_sql.EQUIPMENT_CATALOG),
    "specialty_catalog": (reports.specialty_catalog, reports_sql.SPECIALTY_CATALOG),
    "update_age_report": (reports.update_age_report, reports_sql.UPDATE_AGE_REPORT),
    "review_candidates": (reports.review_candidates, reports_sql.REVIEW_CANDIDATES),
    "approx_facilities_per_specialty": (reports.approx_facilities_per_specialty, None),
    "approx_active_users_by_month": (reports.approx_active_users_by_month, None),
    "score_quantiles_by_state": (reports.score_quantiles_by_state, None),
    "shared_contact_clusters": (clusters.shared_contact_clusters, None),
    "override_direction_model": (model.override_direction_model, None),
    "stream_latest_overrides": (streams.stream_latest_overrides, overrides_sql.LATEST_OVERRIDE),
    "stream_effective_scores": (streams.stream_effective_scores, overrides_sql.EFFECTIVE_SCORES),
    "stream_note_counts": (streams.stream_note_counts, curation_sql.NOTE_ACTIVITY),
    "stream_decision_status": (streams.stream_decision_status, curation_sql.DECISIONS_CURRENT),
    "stream_submission_verdicts": (streams.stream_submission_verdicts, submissions_sql.SUBMISSION_VERDICTS),
    "desk_session_replay": (replay.desk_session_replay, None),
    "facility_merge_candidates": (merging.facility_merge_candidates, merging_sql.FACILITY_MERGE_CANDIDATES),
    "merge_facilities": (merging.merge_facilities, merging_sql.MERGE_FACILITIES),
    "shortlist_score_changes": (history.shortlist_score_changes, history_sql.SHORTLIST_SCORE_CHANGES),
    "shortlist_changes_by_day": (history.shortlist_changes_by_day, history_sql.SHORTLIST_CHANGES_BY_DAY),
    "override_user_agreement": (history.override_user_agreement, history_sql.OVERRIDE_USER_AGREEMENT),
    "open_shortlist": (curation.open_shortlist, curation_sql.OPEN_SHORTLIST),
    "lookup_desk_entries": (curation.lookup_desk_entries, curation_sql.LOOKUP_DESK_ENTRIES),
    "record_score_history": (history.record_score_history, history_sql.RECORD_SCORE_HISTORY),
    "specialty_coverage": (reports.specialty_coverage, reports_sql.SPECIALTY_COVERAGE),
    "standardize_names": (names.standardize_names, names_sql.STANDARDIZE_NAMES),
    "refresh_desk": (refresh.refresh_desk, None),
    "stale_overrides": (overrides.stale_overrides, overrides_sql.STALE_OVERRIDES),
}
