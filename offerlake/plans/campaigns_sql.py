"""DuckDB reference queries for the campaign configuration reports."""

CAMPAIGN_RULE_TABLE = """
SELECT store_id, row_number() OVER (ORDER BY store_id)::INT AS position, store_name, latitude,
    longitude, target_radius, min_age, max_age, target_category,
    coalesce((
        SELECT list(DISTINCT domain ORDER BY domain) FROM store_target_domains t
        WHERE t.store_id = a.store_id AND domain <> ''
    ), []) AS domains,
    max(store_id) OVER (PARTITION BY target_radius, target_category) AS stand_in_store_id
FROM ads_config a
"""

CAMPAIGN_CANDIDATE_DOMAINS = """
SELECT store_id, d.domain, target_category, count(event_id) AS visits,
    count(DISTINCT nullif(msisdn, '')) AS visitors
FROM ads_config
LEFT JOIN domain_data d ON category = target_category AND category <> ''
LEFT JOIN dpi_events e ON e.domain = d.domain
GROUP BY ALL
"""

TARGET_LIST_DRIFT = """
WITH listed AS (
    SELECT store_id, trim(unnest(string_split(target_domains, ',')), ' ') AS domain,
        'configured_only' AS source
    FROM ads_config
    UNION
    SELECT store_id, domain, 'used_only' FROM store_target_domains JOIN ads_config USING (store_id)
)
SELECT store_id, domain, CASE WHEN count(*) = 2 THEN 'both' ELSE min(source) END AS status,
    (SELECT count(*) FROM dpi_events e WHERE e.domain = listed.domain) AS visits
FROM listed WHERE domain <> '' GROUP BY store_id, domain
"""
