"""DuckDB SQL reference queries for the final output of the streaming voucher dashboards."""

from offerlake.plans.rankings_sql import TOP_DOMAINS

STREAM_VOUCHER_DASHBOARD = """
SELECT to_timestamp(floor(epoch(created_at) / 3600) * 3600) AS hour_start, store_id,
    count(*) AS vouchers, count(*) FILTER (type_ad = 1) AS by_location,
    count(*) FILTER (type_ad = 2) AS by_category, count(*) FILTER (type_ad = 3) AS by_domain,
    max(created_at) AS last_created_at
FROM log_voucher GROUP BY 1, 2
"""

STREAM_TOP_DOMAINS = f"SELECT * EXCLUDE (share) FROM ({TOP_DOMAINS})"
