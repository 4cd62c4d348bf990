"""DuckDB reference queries for the dashboard jobs."""

from offerlake.plans.rankings_sql import AGE_DECADE

VOUCHER_SUMMARY = """
SELECT timezone('UTC', created_at)::DATE AS log_date, store_id, type_ad,
    arg_max(store_name, id) FILTER (store_name IS NOT NULL) AS store_name,
    count(*) AS vouchers, count(DISTINCT msisdn) AS subscribers
FROM log_voucher GROUP BY 1, 2, 3
"""

VOUCHER_CUBE = f"""
SELECT grouping(province_id, gender, age_decade, type_ad)::INT AS level,
    province_id, gender, age_decade, type_ad,
    count(*) AS vouchers, count(DISTINCT msisdn) AS subscribers
FROM (SELECT *, {AGE_DECADE} AS age_decade FROM log_voucher)
GROUP BY CUBE (province_id, gender, age_decade, type_ad)
HAVING count(*) > 0
"""

VOUCHER_FREQUENCY = """
WITH received AS (
    SELECT store_id, count(*) AS n FROM log_voucher
    WHERE store_id IS NOT NULL AND msisdn IS NOT NULL GROUP BY store_id, msisdn
)
SELECT store_id, count(*) AS subscribers, sum(n)::BIGINT AS vouchers,
    count(*) FILTER (n = 1) AS once_only,
    list(n ORDER BY n)[(count(*) + 1) // 2] AS p50,
    list(n ORDER BY n)[(9 * count(*) + 9) // 10] AS p90,
    max(n) AS most
FROM received GROUP BY store_id
"""

VOUCHER_VOLUME_SPIKES = """
WITH marked AS (
    SELECT floor(epoch(created_at) / 3600)::BIGINT AS hour,
        row_number() OVER (
            PARTITION BY msisdn, province_name, province_id, new_category, domain, store_id,
                store_name, gender, age, type_ad
            ORDER BY created_at, id
        ) > 1 AS repeated
    FROM log_voucher
),
hours AS (
    SELECT hour, count(repeated) AS vouchers, count(*) FILTER (repeated) AS repeats
    FROM (SELECT unnest(generate_series(min(hour), max(hour))) AS hour FROM marked)
    LEFT JOIN marked USING (hour) GROUP BY hour
),
compared AS (
    SELECT *, (
        SELECT CASE WHEN count(*) = 7 THEN median(p.vouchers)::BIGINT END FROM hours p
        WHERE h.hour - p.hour IN (24, 48, 72, 96, 120, 144, 168)
    ) AS baseline
    FROM hours h
)
SELECT to_timestamp(hour * 3600) AS hour_start, vouchers, repeats, baseline,
    coalesce(vouchers > 2 * baseline AND vouchers >= baseline + 10, false) AS spike
FROM compared
"""
