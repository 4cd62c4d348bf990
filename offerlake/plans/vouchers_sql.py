"""DuckDB reference queries for the batch targeting jobs."""

from offerlake.targeting.rules_sql import (
    DISTANCE_KM,
    ELIGIBLE_EVENTS,
    ENRICHED_EVENTS,
    VOUCHER_RECORDS,
    WINNERS,
    WINNERS_FROM_ELIGIBLE,
)

ENRICH_EVENTS = f"""
WITH {ENRICHED_EVENTS}
SELECT event_id, msisdn, latitude, longitude, domain, new_category, age, gender FROM enriched
"""

MATCH_BY_LOCATION = f"""
WITH {ELIGIBLE_EVENTS}
SELECT event_id, store_id, age, {DISTANCE_KM} / 100 AS distance
FROM eligible e JOIN ads_config a ON age BETWEEN min_age AND max_age
WHERE distance <= target_radius AND NOT isnan(target_radius)
"""

MATCH_BY_DOMAIN = f"""
WITH {ELIGIBLE_EVENTS}
SELECT DISTINCT event_id, store_id, domain, age
FROM eligible JOIN store_target_domains USING (domain)
WHERE domain <> '' AND store_id IS NOT NULL
"""

MATCH_BY_CATEGORY = f"""
WITH {ELIGIBLE_EVENTS}
SELECT event_id, store_id, new_category, age
FROM eligible JOIN ads_config ON new_category IS NOT DISTINCT FROM target_category
WHERE age BETWEEN min_age AND max_age
"""

ASSIGN_VOUCHERS = f"WITH {WINNERS} {VOUCHER_RECORDS}"

ASSIGN_VOUCHERS_TRUE_KM = f"""
WITH {ELIGIBLE_EVENTS},
campaigns AS (SELECT *, store_id AS slot, 1 AS divisor FROM ads_config),
{WINNERS_FROM_ELIGIBLE}
SELECT event_id, msisdn, store_id, type_ad, CASE WHEN type_ad = 1 THEN km END AS distance_km
FROM winners
"""

ASSIGN_VOUCHERS_SHADOWED = f"""
WITH {ELIGIBLE_EVENTS},
slots AS (
    SELECT store_id AS slot,
        max(store_id) OVER (PARTITION BY target_radius, target_category) AS stand_in
    FROM ads_config
),
campaigns AS (
    SELECT ads_config.*, slot, 100 AS divisor FROM slots JOIN ads_config ON store_id = stand_in
),
{WINNERS_FROM_ELIGIBLE}
SELECT event_id, slot AS slot_store_id, store_id, type_ad FROM winners
"""

APPEND_VOUCHER_LOG = f"""
WITH {WINNERS}
SELECT (SELECT coalesce(max(id), 0) FROM log_voucher)
        + row_number() OVER (ORDER BY received_at, event_id) AS id,
    event_id, nullif(msisdn, '') AS msisdn, store_id, type_ad, received_at AS created_at
FROM winners
"""

EVENTS_TO_TOP_DOMAINS = f"""
SELECT new_category, domain, count(*) AS access_count,
    rank() OVER (PARTITION BY new_category ORDER BY count(*) DESC)::INT AS rank
FROM ({ASSIGN_VOUCHERS})
GROUP BY new_category, domain
QUALIFY rank <= 5
"""
