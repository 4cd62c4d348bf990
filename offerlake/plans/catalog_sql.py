"""DuckDB reference queries for the versioned catalog jobs."""

CATALOG_WRITES = """
written AS (
    SELECT domain, category, listed_at, batch_no FROM domain_rows WHERE domain <> ''
    QUALIFY row_number() OVER (
        PARTITION BY batch_no, domain ORDER BY listed_at DESC NULLS LAST, category NULLS LAST) = 1
),
latest AS (SELECT * FROM written QUALIFY batch_no = max(batch_no) OVER (PARTITION BY domain))"""

CATALOG_SNAPSHOT = f"WITH {CATALOG_WRITES} SELECT * FROM latest"

CATALOG_READ_INCREMENTAL = (
    f"WITH {CATALOG_WRITES} SELECT * FROM latest WHERE batch_no > 2"
)

CATALOG_AS_OF = f"""
WITH {CATALOG_WRITES}
SELECT w.*, latest.category AS current_category
FROM written w JOIN latest USING (domain)
WHERE w.batch_no <= 2
QUALIFY w.batch_no = max(w.batch_no) OVER (PARTITION BY domain)
"""

CATALOG_VERSIONS = f"""
WITH {CATALOG_WRITES}
SELECT w.batch_no,
    (SELECT max(batch_no) FROM written WHERE batch_no < w.batch_no) AS previous_batch_no,
    count(*) AS written,
    count(*) FILTER (b.domain IS NULL) AS inserted,
    count(b.domain) FILTER (b.category IS DISTINCT FROM w.category) AS recategorized,
    count(b.domain) FILTER (b.category IS NOT DISTINCT FROM w.category) AS unchanged,
    (SELECT count(DISTINCT domain) FROM written WHERE batch_no <= w.batch_no) AS table_rows
FROM written w ASOF LEFT JOIN written b ON w.domain = b.domain AND w.batch_no > b.batch_no
GROUP BY w.batch_no
"""

OVERWRITE_CATALOG = f"""
WITH {CATALOG_WRITES}
SELECT version, written.*
FROM (SELECT DISTINCT batch_no AS version FROM domain_rows)
JOIN written ON batch_no <= version AND (version < 3 OR batch_no >= 3)
QUALIFY batch_no = max(batch_no) OVER (PARTITION BY version, domain)
"""
