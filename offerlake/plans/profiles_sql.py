"""DuckDB reference queries for the profile jobs."""

UPSERT_CRM_PROFILES = """
SELECT msisdn, age, gender, address, update_id, batch_no
FROM (SELECT * FROM crm_data UNION ALL BY NAME SELECT * FROM crm_updates)
QUALIFY row_number() OVER (
    PARTITION BY msisdn ORDER BY batch_no DESC NULLS LAST, updated_at DESC, update_id DESC) = 1
"""

ENRICH_EVENTS_AS_OF = """
SELECT event_id, msisdn, age, gender, update_id
FROM dpi_events
JOIN (SELECT * FROM crm_data UNION ALL BY NAME SELECT * FROM crm_updates) USING (msisdn)
WHERE updated_at IS NULL OR updated_at <= coalesce(event_time, received_at)
QUALIFY row_number() OVER (
    PARTITION BY event_id ORDER BY updated_at DESC NULLS LAST, update_id DESC) = 1
"""
