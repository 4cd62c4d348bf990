"""DuckDB reference queries for the domain rankings."""

AGE_DECADE = "CASE WHEN age BETWEEN 1 AND 120 THEN (age // 10 * 10)::INT END"

TOP_DOMAINS = """
SELECT new_category, domain, count(*) AS access_count,
    rank() OVER (PARTITION BY new_category ORDER BY count(*) DESC)::INT AS rank,
    count(*) / sum(count(*)) OVER (PARTITION BY new_category) AS share
FROM log_voucher
GROUP BY new_category, domain
QUALIFY rank <= 5
"""

DOMAIN_ACCESS_COUNTS = """
SELECT new_category, domain, count(*) AS access_count,
    rank() OVER (PARTITION BY new_category ORDER BY count(*) DESC)::INT AS rank
FROM log_voucher
GROUP BY new_category, domain
"""

BACKFILL_DAILY_TOP_DOMAINS = """
WITH dated AS (SELECT *, timezone('UTC', created_at)::DATE AS log_date FROM log_voucher)
SELECT run_date, new_category, domain, count(*) AS access_count,
    rank() OVER (PARTITION BY run_date, new_category ORDER BY count(*) DESC)::INT AS rank
FROM (SELECT DISTINCT log_date AS run_date FROM dated) JOIN dated ON log_date <= run_date
GROUP BY run_date, new_category, domain
QUALIFY rank <= 5
"""

TOP_DOMAINS_BY_AUDIENCE = f"""
WITH counts AS (
    SELECT province_id, gender, {AGE_DECADE} AS age_decade, domain,
        count(*) AS vouchers, count(DISTINCT msisdn) AS subscribers
    FROM log_voucher WHERE domain IS NOT NULL GROUP BY ALL
)
SELECT *,
    rank() OVER (PARTITION BY province_id, gender, age_decade ORDER BY vouchers DESC)::INT AS rank
FROM counts QUALIFY rank <= 5
"""

TRENDING_DOMAINS = """
WITH dated AS (
    SELECT *, timezone('UTC', created_at)::DATE AS log_date,
        max(log_date) OVER () - log_date AS days_ago
    FROM log_voucher
),
weeks AS (
    SELECT new_category, domain, count(*) FILTER (days_ago <= 6) AS this_week,
        count(*) FILTER (days_ago BETWEEN 7 AND 13) AS last_week
    FROM dated WHERE domain IS NOT NULL GROUP BY ALL
)
SELECT *, this_week - last_week AS gain,
    rank() OVER (PARTITION BY new_category ORDER BY this_week - last_week DESC)::INT AS rank
FROM weeks WHERE this_week > last_week QUALIFY rank <= 5
"""
