"""DuckDB reference queries for the data quality reports."""

from offerlake.targeting.rules_sql import POSITION

_MSISDN_SUFFIX = (
    r"nullif(regexp_extract(regexp_replace(msisdn, '\D', '', 'g'), '\d{9}$'), '')"
)
_NORMALIZED_HOST = r"regexp_replace(lower(trim(domain, ' ')), '^www\.', '')"

EVENT_QUALITY_REPORT = f"""
WITH parsed AS (
    SELECT *, {POSITION}, (NOT isinf(lat) AND NOT isinf(lon)) IS TRUE AS readable,
        epoch_us(received_at) - epoch_us(event_time) AS delay
    FROM dpi_events
)
SELECT timezone('UTC', received_at)::DATE AS received_date, nullif(province_id, '') AS province_id,
    count(*) AS events,
    count(*) - count(nullif(msisdn, '')) AS no_number,
    count(*) - count(nullif(domain, '')) AS no_domain,
    count(*) - count(nullif(new_category, '')) AS no_category,
    count(*) FILTER (NOT readable) AS unreadable_position,
    count(*) FILTER (readable AND (abs(lat) > 90 OR abs(lon) > 180)) AS off_the_map,
    count(*) - count(event_time) AS no_time,
    count(*) FILTER (delay < 0) AS from_the_future,
    count(*) FILTER (delay > 3600000000) AS over_an_hour_late
FROM parsed GROUP BY 1, 2
"""

RECOVERABLE_SUBSCRIBERS = f"""
WITH owners AS (
    SELECT msisdn AS crm_msisdn, {_MSISDN_SUFFIX} AS ending FROM crm_data
    QUALIFY count(*) OVER (PARTITION BY ending) = 1
)
SELECT msisdn, crm_msisdn, count(*) AS events
FROM dpi_events ANTI JOIN crm_data USING (msisdn) JOIN owners ON ending = {_MSISDN_SUFFIX}
GROUP BY ALL
"""

NEAR_MISS_DOMAINS = f"""
WITH visited AS (
    SELECT domain, {_NORMALIZED_HOST} AS host, count(*) AS visits FROM dpi_events WHERE domain <> ''
    GROUP BY domain
),
targets AS (
    SELECT store_id, domain AS target_domain, {_NORMALIZED_HOST} AS host FROM store_target_domains
    WHERE store_id IS NOT NULL AND domain <> ''
)
SELECT store_id, domain, min(target_domain) AS target_domain, visits
FROM visited JOIN targets USING (host)
GROUP BY store_id, domain, visits HAVING NOT bool_or(targets.target_domain = domain)
"""
