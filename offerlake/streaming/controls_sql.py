"""DuckDB SQL reference queries for the delivery controls."""

from offerlake.schemas import EVENT_FIELDS
from offerlake.targeting.rules_sql import DISTANCE_KM, LOCATED_EVENTS

STREAM_DROP_RESENT_EVENTS = f"""
WITH copies AS (
    SELECT *, epoch_us(received_at) - lag(epoch_us(received_at)) OVER (
        PARTITION BY event_time, {", ".join(EVENT_FIELDS)} ORDER BY received_at, event_id) AS pause
    FROM dpi_events
)
SELECT event_id, msisdn, domain, event_time, received_at FROM copies
WHERE event_time IS NULL OR pause IS NULL OR pause > 3600000000
"""

STREAM_FREQUENCY_CAP = """
WITH RECURSIVE deliveries AS (
    SELECT id, msisdn, store_id, created_at FROM log_voucher
    QUALIFY row_number() OVER (PARTITION BY msisdn, store_id ORDER BY created_at, id) = 1
    UNION ALL
    SELECT l.id, msisdn, store_id, l.created_at
    FROM deliveries d JOIN log_voucher l USING (msisdn, store_id)
    WHERE epoch_us(l.created_at) >= epoch_us(d.created_at) + 86400000000
    QUALIFY row_number() OVER (PARTITION BY d.id ORDER BY l.created_at, l.id) = 1
)
SELECT l.id, l.msisdn, l.store_id, nullif(d.id, l.id) IS NULL AS delivered,
    nullif(d.id, l.id) AS blocked_by
FROM log_voucher l ASOF LEFT JOIN deliveries d
    ON l.msisdn = d.msisdn AND l.store_id = d.store_id AND l.created_at >= d.created_at
"""

STREAM_GEOFENCE_ENTRIES = f"""
WITH {LOCATED_EVENTS},
fixes AS (
    SELECT *, row_number() OVER (PARTITION BY msisdn ORDER BY received_at, event_id) AS n
    FROM located WHERE msisdn <> ''
),
inside AS (
    SELECT event_id, store_id, msisdn, received_at, {DISTANCE_KM} AS distance_km, n
    FROM fixes e JOIN ads_config a ON NOT isnan(target_radius)
    WHERE distance_km <= target_radius
)
SELECT * EXCLUDE (n) FROM inside i
WHERE NOT EXISTS (
    SELECT 1 FROM inside p WHERE p.msisdn = i.msisdn AND p.store_id = i.store_id AND p.n = i.n - 1)
"""
