"""DuckDB reference queries for the traffic reports."""

TOP_VISITED_DOMAINS = """
WITH traffic AS (
    SELECT domain, nullif(category, '') AS category, count(*) AS visits,
        count(DISTINCT nullif(msisdn, '')) AS visitors
    FROM dpi_events LEFT JOIN domain_data USING (domain) WHERE domain <> '' GROUP BY 1, 2
)
SELECT *, rank() OVER (PARTITION BY category ORDER BY visits DESC)::INT AS rank,
    (SELECT count(DISTINCT store_id) FROM store_target_domains t WHERE t.domain = traffic.domain)
        AS targeting_stores
FROM traffic QUALIFY rank <= 5
"""

CATALOG_GAPS = """
WITH usual AS (
    SELECT domain, new_category AS usual_category FROM dpi_events WHERE new_category <> ''
    GROUP BY domain, new_category
    QUALIFY row_number() OVER (PARTITION BY domain ORDER BY count(*) DESC, new_category) = 1
)
SELECT v.domain, visits, usual_category, nullif(category, '') AS catalog_category,
    CASE
        WHEN d.domain IS NULL THEN 'missing'
        WHEN catalog_category IS NULL THEN 'unlabelled'
        WHEN usual_category <> catalog_category THEN 'conflict'
        ELSE 'ok'
    END AS status
FROM (SELECT domain, count(*) AS visits FROM dpi_events WHERE domain <> '' GROUP BY domain) v
LEFT JOIN usual ON usual.domain = v.domain
LEFT JOIN domain_data d ON d.domain = v.domain
"""

SUBSCRIBER_INTERESTS = """
WITH activity AS (
    SELECT msisdn, count(*) AS events, count(DISTINCT nullif(domain, '')) AS domains,
        max(event_time) AS last_seen
    FROM dpi_events WHERE msisdn <> '' GROUP BY msisdn
),
categories AS (
    SELECT msisdn, new_category AS top_category,
        count(*) / sum(count(*)) OVER (PARTITION BY msisdn) AS top_share
    FROM dpi_events WHERE new_category <> '' GROUP BY msisdn, new_category
    QUALIFY row_number() OVER (PARTITION BY msisdn ORDER BY count(*) DESC, new_category) = 1
),
favourites AS (
    SELECT msisdn, list(domain ORDER BY n DESC, domain)[1:5] AS top_domains
    FROM (SELECT msisdn, domain, count(*) AS n FROM dpi_events WHERE domain <> '' GROUP BY ALL)
    GROUP BY msisdn
)
SELECT msisdn, age, gender, events, domains, top_category, top_share,
    coalesce(top_domains, []) AS top_domains, last_seen
FROM activity
LEFT JOIN categories USING (msisdn)
LEFT JOIN favourites USING (msisdn)
LEFT JOIN crm_data USING (msisdn)
"""

SESSIONS_FROM_TIMED = """
gaps AS (
    SELECT *, epoch_us(event_time) - lag(epoch_us(event_time))
        OVER (PARTITION BY msisdn ORDER BY event_time, event_id) AS gap
    FROM timed
),
numbered AS (
    SELECT *, count(*) FILTER (gap IS NULL OR gap > 1800000000)
        OVER (PARTITION BY msisdn ORDER BY event_time, event_id) AS session_no
    FROM gaps
),
sessions AS (
    SELECT msisdn, session_no, min(event_time) AS session_start, max(event_time) AS session_end,
        count(*) AS events, count(DISTINCT nullif(domain, '')) AS domains,
        first(domain ORDER BY event_time, event_id) FILTER (domain <> '') AS entry_domain,
        last(domain ORDER BY event_time, event_id) FILTER (domain <> '') AS exit_domain
    FROM numbered GROUP BY msisdn, session_no
)"""

BROWSING_SESSIONS = f"""
WITH timed AS (SELECT * FROM dpi_events WHERE msisdn <> '' AND event_time IS NOT NULL),
{SESSIONS_FROM_TIMED}
SELECT * FROM sessions
"""
