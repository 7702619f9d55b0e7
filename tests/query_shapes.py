"""Output schema contract for each query: its key columns and ordered column types."""

SHAPES = {
    "advisor_at_movement": (
        "lead_id step",
        "bigint int timestamp_ntz string string timestamp_ntz",
    ),
    "advisor_effectiveness": (
        "advisor",
        "string int bigint bigint bigint bigint bigint bigint bigint bigint bigint bigint"
        " double double boolean decimal(28,2)",
    ),
    "advisor_leads_cutoff": ("advisor lead_id", "string bigint string"),
    "advisor_leads_live": ("advisor lead_id", "string bigint string"),
    "advisor_reports_from_saved_history": (
        "file_id advisor lead_id",
        "bigint string bigint bigint string string timestamp_ntz string timestamp_ntz double"
        " string string",
    ),
    "advisor_tag_dates": ("lead_id advisor", "bigint string timestamp_ntz"),
    "advisor_worklist": (
        "advisor lead_id",
        "string bigint bigint string string double string",
    ),
    "amount_by_advisor": ("advisor", "string int bigint decimal(28,2) double"),
    "anomaly_digest": ("section_no line_no", "int bigint string"),
    "anomaly_report": ("lead_id kind", "bigint string string string date"),
    "build_cohort": ("lead_id", "bigint timestamp_ntz string"),
    "build_history": (
        "lead_id step",
        "bigint int timestamp_ntz string string string double timestamp_ntz string string"
        " string date string decimal(18,2) string string",
    ),
    "build_reports_cutoff": (
        "advisor",
        "string int bigint bigint bigint bigint bigint bigint bigint bigint bigint bigint"
        " double double boolean",
    ),
    "build_reports_live": (
        "advisor",
        "string int bigint bigint bigint bigint bigint bigint bigint bigint bigint bigint"
        " double double boolean",
    ),
    "card_fields": ("lead_id field", "bigint string string"),
    "card_upsert": (
        "lead_id",
        "bigint timestamp_ntz bigint bigint string string string string date string"
        " decimal(18,2) string timestamp_ntz string",
    ),
    "card_versions": (
        "lead_id version_no",
        "bigint int timestamp_ntz timestamp_ntz bigint bigint string string decimal(18,2)"
        " string",
    ),
    "catalog_refresh": (
        "funnel_id status_id",
        "bigint bigint int string string int string string string string bigint",
    ),
    "category_summary": ("advisor category", "string string bigint double double"),
    "clean_events": (
        "event_id",
        "string bigint int string timestamp_ntz bigint bigint bigint bigint array<string>",
    ),
    "cohort_summary": ("origin", "string bigint date date bigint bigint bigint"),
    "consolidate_saved_reports": (
        "folder advisor",
        "string string int bigint bigint bigint double double decimal(28,2)",
    ),
    "custom_advisor_selection": (
        "advisor lead_id step",
        "string bigint int timestamp_ntz string string",
    ),
    "daily_sales": (
        "place",
        "bigint string bigint bigint timestamp_ntz string string string decimal(28,2)",
    ),
    "effectiveness_by_segment": (
        "advisor origin status",
        "string string string bigint bigint bigint double double decimal(28,2)",
    ),
    "effectiveness_daily_backfill": (
        "report_day advisor",
        "date string int bigint bigint bigint double double",
    ),
    "event_page_ingest": (
        "event_id",
        "string string bigint timestamp_ntz bigint bigint bigint bigint bigint int bigint"
        " boolean",
    ),
    "filtered_history_at_cutoff": (
        "lead_id step",
        "bigint int timestamp_ntz string string string",
    ),
    "fold_tags": ("tag_key", "string bigint bigint string"),
    "funnel_changes": ("lead_id", "bigint string bigint string"),
    "history_consistency": ("lead_id", "bigint bigint int boolean boolean boolean"),
    "history_incremental_refresh": (
        "lead_id step",
        "bigint int int timestamp_ntz string string string string",
    ),
    "intake_date_warnings": ("file_id reason", "bigint string string bigint string"),
    "intake_extract": (
        "file_id row_no",
        "bigint bigint string date bigint array<string>",
    ),
    "intake_filter_counts": (
        "origin",
        "string bigint bigint bigint bigint bigint bigint",
    ),
    "intake_rows": (
        "file_id row_no",
        "bigint bigint string string bigint string timestamp_ntz date boolean string",
    ),
    "intake_week_conversion": (
        "origin intake_week age_days",
        "string date int bigint bigint double",
    ),
    "lead_cards": (
        "lead_id",
        "bigint timestamp_ntz bigint bigint string string string string date string"
        " decimal(18,2) string",
    ),
    "lead_detail": (
        "advisor lead_id",
        "string bigint int bigint string string boolean string timestamp_ntz string date string"
        " timestamp_ntz string bigint string string string decimal(18,2)",
    ),
    "lead_movements": (
        "lead_id step",
        "bigint int int timestamp_ntz string string string string",
    ),
    "lead_owner": ("lead_id", "bigint string string string string"),
    "lead_owners_at_cutoff": ("lead_id", "bigint string int string"),
    "lead_report_trace": (
        "lead_id",
        "bigint string string bigint string timestamp_ntz decimal(18,2)",
    ),
    "lead_route": ("lead_id", "bigint bigint string"),
    "lead_route_parts": ("lead_id part_no", "bigint bigint bigint string"),
    "lead_state": (
        "lead_id",
        "bigint string string timestamp_ntz bigint string boolean boolean timestamp_ntz double"
        " string timestamp_ntz string string string date decimal(18,2) string",
    ),
    "lead_state_at_cutoff": (
        "lead_id",
        "bigint string string timestamp_ntz bigint string boolean boolean timestamp_ntz double"
        " string timestamp_ntz string string string date decimal(18,2) string",
    ),
    "lead_timeline": (
        "lead_id step",
        "bigint int timestamp_ntz string string double double boolean string",
    ),
    "leads_to_review": ("lead_id", "bigint string int string"),
    "live_cutoff_drift": ("advisor lead_id", "string bigint string string string"),
    "loss_reasons": ("advisor reason", "string string bigint bigint double int"),
    "mailbox_refresh": ("lead_id", "bigint bigint string string boolean"),
    "missing_history": ("lead_id", "bigint string string"),
    "ordered_conversion": ("origin level", "string int string bigint double"),
    "page_validation": ("page_id", "bigint string string int boolean"),
    "pull_reconciliation": (
        "lead_id",
        "bigint boolean bigint bigint bigint bigint bigint",
    ),
    "report_keys": ("advisor report_day", "string date bigint string string string"),
    "report_package_rerun": ("prefix advisor", "string string bigint bigint"),
    "reversed_wins": (
        "lead_id",
        "bigint timestamp_ntz string decimal(18,2) bigint timestamp_ntz string bigint",
    ),
    "run_team_statement": (
        "file_id advisor",
        "bigint string bigint bigint bigint bigint bigint double double",
    ),
    "sales_calendar": (
        "advisor sale_day",
        "string date bigint decimal(28,2) decimal(28,2) bigint",
    ),
    "saved_audit_load": (
        "folder kind lead_id advisor",
        "string string bigint string timestamp_ntz string",
    ),
    "saved_history_load": (
        "file_id row_no",
        "bigint bigint bigint timestamp_ntz string string timestamp_ntz string string string"
        " string date decimal(18,2) string",
    ),
    "saved_package_sales": (
        "folder place",
        "string bigint date string bigint bigint timestamp_ntz string string string"
        " decimal(28,2)",
    ),
    "saved_states_union": (
        "file_id row_no",
        "bigint bigint string string bigint string decimal(18,2) string boolean",
    ),
    "shared_leads": ("lead_id", "bigint int string string"),
    "sheet_date_cells": (
        "file_id row_no col_no",
        "bigint bigint int timestamp_ntz date",
    ),
    "sheet_to_table": (
        "file_id row_no col_no",
        "bigint bigint int string string string",
    ),
    "sheet_validation": ("file_id", "bigint string string string bigint"),
    "stage_catalog": ("catalog_pos", "int bigint bigint string int string int"),
    "stage_categories": ("stage", "string int string boolean boolean bigint"),
    "stage_first_entries": (
        "lead_id stage_column",
        "bigint string timestamp_ntz bigint",
    ),
    "stage_occupancy_daily": ("snapshot_day stage_label", "date string bigint bigint"),
    "stage_transitions": (
        "from_label to_label",
        "string string bigint bigint double double bigint bigint",
    ),
    "stream_advisor_scoreboard": (
        "advisor",
        "string bigint bigint bigint double double",
    ),
    "stream_current_stage": (
        "lead_id",
        "bigint timestamp_ntz string string string bigint",
    ),
    "stream_daily_first_wins": ("sale_day", "date bigint decimal(28,2)"),
    "stream_event_landing": (
        "event_id",
        "string bigint string timestamp_ntz date bigint bigint",
    ),
    "stream_hourly_stage_entries": (
        "hour_start stage_label",
        "timestamp_ntz string bigint",
    ),
    "stream_idle_alerts": (
        "event_id",
        "string bigint string timestamp_ntz timestamp_ntz",
    ),
    "stream_tag_response": (
        "event_id advisor",
        "string string bigint timestamp_ntz timestamp_ntz bigint",
    ),
    "stream_work_sessions": (
        "lead_id start_ts",
        "bigint timestamp_ntz timestamp_ntz bigint bigint",
    ),
    "tag_rule_disagreements": (
        "lead_id advisor",
        "bigint string boolean boolean boolean",
    ),
    "tag_search": ("lead_id step", "bigint int timestamp_ntz string string string"),
    "time_to_win_survival": (
        "origin age_days",
        "string int bigint bigint bigint double",
    ),
    "unlisted_statuses": ("status", "string bigint"),
    "workbook_refresh": (
        "file_name",
        "string bigint bigint bigint string bigint boolean",
    ),
}
