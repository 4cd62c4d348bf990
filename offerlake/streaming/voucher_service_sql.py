"""DuckDB SQL for the output of the voucher service."""

from offerlake.plans.events_sql import PARSED_MESSAGES
from offerlake.targeting.rules_sql import VOUCHER_RECORDS, WINNERS_FROM_ENRICHED

_DEFAULT_CUTOFF_TIME = "TIMESTAMPTZ '2024-01-16 00:00:00+00'"

STREAM_VOUCHERS = f"""
WITH {PARSED_MESSAGES},
enriched AS (
    SELECT message_id AS event_id, unpacked.*, age, gender
    FROM unpacked JOIN crm_data USING (msisdn) WHERE age IS NOT NULL
),
{WINNERS_FROM_ENRICHED}
{VOUCHER_RECORDS}
"""

RESUME_VOUCHER_STREAM = f"""
SELECT id AS message_id, msisdn, store_id, type_ad,
    CASE WHEN created_at < {_DEFAULT_CUTOFF_TIME} THEN 1 ELSE 2 END AS run_no
FROM ({STREAM_VOUCHERS})
"""

STREAM_PROFILE_REFRESH = f"""
WITH profiles AS (SELECT * FROM crm_data UNION ALL BY NAME SELECT * FROM crm_updates),
enriched AS (
    SELECT e.*, age, gender FROM dpi_events e JOIN profiles USING (msisdn)
    WHERE update_id IS NULL OR received_at >= {_DEFAULT_CUTOFF_TIME}
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY update_id DESC NULLS LAST) = 1
        AND age IS NOT NULL
),
{WINNERS_FROM_ENRICHED}
SELECT event_id, nullif(msisdn, '') AS msisdn, age, store_id, type_ad FROM winners
"""
