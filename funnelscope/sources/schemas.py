"""Schema definitions for the input tables."""

_CELLS_SCHEMA = "array<struct<kind:string,text:string>>"

CUSTOM_FIELDS_SCHEMA = (
    "array<struct<field_name:string,field_type:string,field_values:array<string>>>"
)

STATUSES_SCHEMA = "array<struct<status_id:long,stage_name:string,sort_no:int>>"

_PAGES_SCHEMA = "page_id long, fetched_at timestamp_ntz, entity string, http_status int, body string"

_SAVED_SHEETS_SCHEMA = f"""
    file_id long, folder string, file_name string, sheet string, row_no long, cells {_CELLS_SCHEMA}"""

TABLE_SCHEMAS = {
    # Transactional tables, which grow with business volume.
    "crm_events": """
        event_id string, feed_no long, event_type string, entity_id long, created_at long,
        value_before string, value_after string""",
    "crm_leads": f"""
        lead_id long, fetched_at timestamp_ntz, created_at long, responsible_user_id long,
        pipeline_id long, status_id long, custom_fields_values {CUSTOM_FIELDS_SCHEMA},
        tags array<string>""",
    "crm_pages": _PAGES_SCHEMA,
    "sheet_rows": f"file_id long, origin string, row_no long, cells {_CELLS_SCHEMA}",
    "workbook_files": """
        download_id long, file_name string, origin string, fetched_at timestamp_ntz,
        http_status int, payload binary""",
    "saved_sheets": _SAVED_SHEETS_SCHEMA,
    "saved_packages": _SAVED_SHEETS_SCHEMA,
    "saved_audits": "audit_id long, folder string, saved_at timestamp_ntz, body string",
    # Reference and configuration tables.
    "crm_catalog_pages": _PAGES_SCHEMA,
    "crm_users": "user_id long, user_name string",
    "crm_funnels": f"pipeline_id long, catalog_no int, funnel_name string, statuses {STATUSES_SCHEMA}",
    "funnel_aliases": "alias_no int, funnel_alias string, pipeline_id long",
    "advisors": "advisor string, advisor_no int",
    "business_statuses": "status_no int, business_status string",
    "intake_sources": """
        origin string, source_no int, sheet string, status_header string,
        kept_statuses array<string>, lead_header string, excluded_leads array<string>,
        date_header string, fallback_header string, intake_header string,
        output_headers array<string>""",
}
