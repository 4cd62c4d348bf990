"""DuckDB reference queries for the targeting diagnostics."""

from offerlake.targeting.rules_sql import WINNERS

TARGETING_FUNNEL = f"""
WITH {WINNERS}
SELECT timezone('UTC', e.received_at)::DATE AS received_date,
    CASE
        WHEN c.msisdn IS NULL THEN 'unknown_subscriber'
        WHEN c.age IS NULL THEN 'no_age'
        WHEN eligible.event_id IS NULL THEN 'bad_coordinates'
        ELSE coalesce(['location', 'category', 'domain'][type_ad], 'no_match')
    END AS outcome,
    count(*) AS events
FROM dpi_events e
LEFT JOIN crm_data c ON c.msisdn = e.msisdn
LEFT JOIN eligible ON eligible.event_id = e.event_id
LEFT JOIN winners ON winners.event_id = e.event_id
GROUP BY ALL
"""

CAMPAIGN_WIN_RATES = f"""
WITH {WINNERS},
contests AS (
    SELECT m.store_id, m.msisdn, w.store_id AS winner FROM matches m JOIN winners w USING (event_id)
),
rivals AS (
    SELECT store_id, winner AS top_rival FROM contests WHERE winner <> store_id
    GROUP BY store_id, winner
    QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY count(*) DESC, winner) = 1
)
SELECT store_id, count(winner) AS matched, count(DISTINCT msisdn) AS audience,
    count(*) FILTER (winner = store_id) AS won, top_rival
FROM ads_config LEFT JOIN contests USING (store_id) LEFT JOIN rivals USING (store_id)
GROUP BY store_id, top_rival
"""

RULE_ORDER_IMPACT = f"""
WITH {WINNERS},
outcomes AS (
    SELECT store_id,
        row_number() OVER (PARTITION BY event_id ORDER BY store_id) = 1 AS wins_today,
        row_number() OVER (
            PARTITION BY event_id ORDER BY list_position([1, 3, 2], type_ad), store_id
        ) = 1 AS wins_instead
    FROM matches
)
SELECT store_id, count(*) FILTER (wins_today) AS won_today,
    count(*) FILTER (wins_instead) AS won_alternative,
    count(*) FILTER (wins_today AND wins_instead) AS won_both
FROM ads_config LEFT JOIN outcomes USING (store_id)
GROUP BY store_id
"""

AUDIT_VOUCHER_LOG = """
WITH checked AS (
    SELECT l.id, l.store_id, type_ad,
        CASE
            WHEN c.msisdn IS NULL THEN 'unknown_subscriber'
            WHEN a.store_id IS NULL THEN 'unknown_store'
            WHEN (type_ad IN (1, 2, 3)) IS NOT TRUE THEN 'bad_type'
            WHEN type_ad < 3 AND (l.age BETWEEN min_age AND max_age) IS NOT TRUE
                THEN 'outside_age_band'
            WHEN type_ad = 2 AND coalesce(new_category, '') <> coalesce(target_category, '')
                THEN 'category_differs'
            WHEN type_ad = 3 AND NOT EXISTS (
                SELECT 1 FROM store_target_domains t
                WHERE t.store_id = l.store_id AND t.domain = l.domain AND t.domain <> ''
            ) THEN 'domain_not_targeted'
        END AS finding
    FROM log_voucher l
    LEFT JOIN crm_data c ON c.msisdn = l.msisdn
    LEFT JOIN ads_config a ON a.store_id = l.store_id
)
SELECT * FROM checked WHERE finding IS NOT NULL
"""
