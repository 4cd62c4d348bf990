"""DuckDB reference query for the profile history."""

BUILD_PROFILE_HISTORY = """
WITH timeline AS (
    SELECT *, [age::VARCHAR, gender, address] AS profile
    FROM (FROM crm_data UNION ALL BY NAME FROM crm_updates)
    QUALIFY row_number() OVER (PARTITION BY msisdn, updated_at ORDER BY update_id DESC) = 1
),
changes AS (
    FROM timeline
    QUALIFY profile IS DISTINCT FROM
        lag(profile) OVER (PARTITION BY msisdn ORDER BY updated_at NULLS FIRST)
)
SELECT msisdn, (row_number() OVER own)::INT AS period_no, age, gender, address,
    updated_at AS valid_from, lead(updated_at) OVER own AS valid_to, update_id
FROM changes WINDOW own AS (PARTITION BY msisdn ORDER BY updated_at NULLS FIRST)
"""
