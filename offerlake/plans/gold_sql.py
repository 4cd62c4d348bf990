"""DuckDB reference queries for the gold jobs with their default cutoffs."""

GOLD_WRITES = """
runs(run_no, cutoff) AS (
    VALUES (1, TIMESTAMPTZ '2024-01-11 00:00:00+00'), (2, TIMESTAMPTZ '2024-01-21 00:00:00+00'),
        (3, TIMESTAMPTZ 'infinity')
),
ranked AS (
    SELECT domain, new_category, count(*) AS access_count,
        rank() OVER (PARTITION BY run_no, new_category ORDER BY count(*) DESC)::INT AS rank, run_no
    FROM runs JOIN log_voucher ON created_at < cutoff
    GROUP BY run_no, new_category, domain
    QUALIFY rank <= 5 AND domain IS NOT NULL
),
written AS (
    SELECT * FROM ranked
    QUALIFY row_number() OVER (
        PARTITION BY run_no, domain ORDER BY access_count DESC, new_category NULLS LAST) = 1
),
gold AS (SELECT * FROM written QUALIFY run_no = max(run_no) OVER (PARTITION BY domain)),
gold_after_second_run AS (
    SELECT * FROM written WHERE run_no <= 2 QUALIFY run_no = max(run_no) OVER (PARTITION BY domain)
)"""

REFRESH_GOLD = (
    f"WITH {GOLD_WRITES} SELECT domain, new_category, access_count, rank FROM gold"
)

REFRESH_GOLD_INCREMENTAL = f"WITH {GOLD_WRITES} SELECT * FROM gold"

REFRESH_GOLD_BY_PAIR = f"""
WITH {GOLD_WRITES}
SELECT new_category, domain, access_count, rank, run_no, run_no <> 3 AS stale
FROM ranked QUALIFY run_no = max(run_no) OVER (PARTITION BY new_category, domain)
"""

VIEW_TOP_DOMAINS = f"""
WITH {GOLD_WRITES}
SELECT row_number() OVER (ORDER BY new_category NULLS FIRST, rank, domain)::INT AS position,
    new_category, domain, access_count, rank
FROM gold QUALIFY position <= 50
"""

GOLD_READ_INCREMENTAL = f"""
WITH {GOLD_WRITES}
SELECT domain, g.new_category, g.access_count, g.rank,
    CASE
        WHEN b.run_no IS NULL THEN 'new'
        WHEN g.new_category IS NOT DISTINCT FROM b.new_category
            AND g.access_count = b.access_count AND g.rank = b.rank THEN 'same'
        ELSE 'changed'
    END AS change
FROM gold g LEFT JOIN gold_after_second_run b USING (domain)
WHERE g.run_no > 2
"""

GOLD_AS_OF = f"WITH {GOLD_WRITES} SELECT * FROM gold_after_second_run"

COMPARE_GOLD_READS = f"""
WITH {GOLD_WRITES},
versions AS (SELECT DISTINCT run_no FROM written)
SELECT (SELECT count(*) FROM versions)::INT AS version_count, v.run_no AS begin_version,
    (SELECT count(*) FROM gold) AS full_count,
    (SELECT count(*) FROM gold WHERE gold.run_no > v.run_no) AS incremental_count
FROM versions v ORDER BY v.run_no DESC LIMIT 1 OFFSET 1
"""
