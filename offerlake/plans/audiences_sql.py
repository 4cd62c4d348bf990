"""DuckDB reference queries for the audience overlap jobs."""

_VISITS = """
visits AS (
    SELECT *, count(*) OVER (PARTITION BY domain) AS visitors
    FROM (SELECT DISTINCT msisdn, domain FROM dpi_events WHERE msisdn <> '' AND domain <> '')
)"""

STORE_AUDIENCE_OVERLAP = """
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY store_id) AS audience
    FROM (SELECT DISTINCT msisdn, store_id FROM log_voucher WHERE msisdn IS NOT NULL)
)
SELECT a.store_id AS store_a, b.store_id AS store_b, a.audience AS audience_a,
    b.audience AS audience_b, count(*) AS shared,
    count(*) / (a.audience + b.audience - count(*)) AS jaccard
FROM members a JOIN members b ON a.msisdn = b.msisdn AND a.store_id < b.store_id
GROUP BY 1, 2, 3, 4
"""

DOMAIN_AFFINITY = f"""
WITH {_VISITS},
total AS (SELECT count(DISTINCT msisdn) AS n FROM visits)
SELECT a.domain AS domain_a, b.domain AS domain_b, a.visitors AS visitors_a,
    b.visitors AS visitors_b, count(*) AS shared,
    count(*) * (SELECT n FROM total) / (a.visitors * b.visitors) AS lift
FROM visits a JOIN visits b ON a.msisdn = b.msisdn AND a.domain < b.domain
WHERE a.visitors >= 5 AND b.visitors >= 5
GROUP BY 1, 2, 3, 4
HAVING count(*) >= 5 AND count(*) * 200 >= (SELECT n FROM total)
"""

SUGGEST_TARGET_DOMAINS = f"""
WITH {_VISITS},
candidates AS (
    SELECT store_id, domain, count(*) AS shared, visitors, count(*) / visitors AS share
    FROM (SELECT DISTINCT msisdn, store_id FROM log_voucher WHERE store_id IS NOT NULL)
    JOIN visits USING (msisdn)
    GROUP BY store_id, domain, visitors HAVING count(*) >= 5
)
SELECT store_id,
    row_number() OVER (PARTITION BY store_id ORDER BY share DESC, shared DESC, domain)::INT
        AS position,
    domain, shared, visitors, share
FROM candidates ANTI JOIN store_target_domains USING (store_id, domain)
QUALIFY position <= 3
"""
