"""DuckDB reference queries for the insert-only dimension loads."""

LOAD_CATALOG_IGNORING_CASE = """
SELECT domain, category, NULL::BIGINT AS row_seq FROM domain_data
UNION ALL
SELECT domain, nullif(category, ''), row_seq
FROM domain_rows
WHERE domain <> ''
    AND lower(strip_accents(domain)) NOT IN (SELECT lower(strip_accents(domain)) FROM domain_data)
QUALIFY row_seq = min(row_seq) OVER (PARTITION BY lower(strip_accents(domain)))
"""

CRM_LOAD_AUDIT = """
WITH cells AS (
    SELECT row_seq, msisdn, [coalesce(age, ''), coalesce(gender, ''), coalesce(address, '')] AS raw
    FROM crm_rows
)
SELECT row_seq, msisdn,
    CASE
        WHEN coalesce(msisdn, '') = '' THEN 'no_key'
        WHEN msisdn IN (SELECT msisdn FROM crm_data) THEN 'already_stored'
        WHEN row_number() OVER same_key > 1 THEN 'repeat'
        ELSE 'inserted'
    END AS outcome,
    CASE WHEN msisdn <> '' THEN first_value(row_seq) OVER same_key END AS first_row_seq,
    CASE WHEN msisdn <> '' THEN raw <> first_value(raw) OVER same_key END AS differs
FROM cells
WINDOW same_key AS (PARTITION BY msisdn ORDER BY row_seq)
"""
