"""DuckDB SQL equivalent of the voucher uplift estimate."""

from offerlake.plans.rankings_sql import AGE_DECADE
from offerlake.targeting.rules_sql import DISTANCE_KM, LOCATED_EVENTS

_DAY_MICROS = 86_400_000_000

ESTIMATE_VOUCHER_UPLIFT = f"""
WITH {LOCATED_EVENTS},
sightings AS (
    SELECT msisdn, store_id, epoch_us(event_time) AS t
    FROM located e JOIN ads_config a ON {DISTANCE_KM} <= 0.5
),
vouchers AS (
    SELECT id, msisdn, store_id, type_ad, epoch_us(created_at) AS t,
        t - lag(t) OVER (PARTITION BY msisdn, store_id ORDER BY t, id) AS quiet
    FROM log_voucher SEMI JOIN ads_config USING (store_id) WHERE msisdn <> ''
),
days AS (
    SELECT t // {_DAY_MICROS} AS day, count(*) AS n, min(t) AS first, max(t) AS last
    FROM (
        SELECT epoch_us(least(event_time, received_at)) AS t
        FROM dpi_events WHERE event_time IS NOT NULL
    ) GROUP BY day QUALIFY n >= sum(n * n) OVER () / sum(n) OVER () * 0.1
),
windows AS (
    SELECT id, msisdn, type_ad, shift,
        EXISTS (
            SELECT 1 FROM sightings s WHERE s.msisdn = w.msisdn AND s.store_id = w.store_id
                AND s.t - (w.t + shift) BETWEEN 1 AND {_DAY_MICROS}
        )::DOUBLE AS visited
    FROM (SELECT *, unnest([-7, 0, 7]) * {_DAY_MICROS} AS shift FROM vouchers) w
    WHERE (quiet IS NULL OR quiet >= {_DAY_MICROS})
        AND t + shift >= (SELECT min(first) FROM days)
        AND t + shift + {_DAY_MICROS} <= (SELECT max(last) FROM days)
        AND (t + shift) // {_DAY_MICROS} IN (SELECT day FROM days INTERSECT SELECT day - 1 FROM days)
        AND NOT EXISTS (
            SELECT 1 FROM vouchers v WHERE v.msisdn = w.msisdn AND v.store_id = w.store_id
                AND shift <> 0 AND v.t - (w.t + shift) BETWEEN 1 - {_DAY_MICROS} AND {_DAY_MICROS})
),
episodes AS (
    SELECT id, msisdn, type_ad, max(visited) FILTER (shift = 0) AS treated,
        avg(visited) FILTER (shift <> 0) AS control
    FROM windows GROUP BY id, msisdn, type_ad HAVING treated IS NOT NULL
),
grouped AS (
    SELECT msisdn, type_ad, all_audiences, treated, control, treated - control AS extra,
        CASE WHEN NOT all_audiences AND c.gender IN ('Male', 'Female') THEN c.gender END AS gender,
        CASE WHEN NOT all_audiences THEN {AGE_DECADE} END AS age_decade
    FROM (SELECT *, unnest([true, false]) AS all_audiences FROM episodes)
    LEFT JOIN crm_data c USING (msisdn)
),
residuals AS (
    SELECT *, extra - avg(extra) OVER (PARTITION BY type_ad, gender, age_decade, all_audiences) AS r
    FROM grouped
),
clustered AS (
    SELECT *, sum(r) OVER (PARTITION BY type_ad, all_audiences, msisdn) AS own_total FROM residuals
)
SELECT type_ad, gender, age_decade, all_audiences, count(*) AS episodes, count(extra) AS compared,
    avg(treated) FILTER (extra IS NOT NULL) AS visit_rate, avg(control) AS control_rate,
    avg(extra) AS uplift,
    sqrt(abs(sum(r * own_total))
        * (1 + 1 / nullif(count(DISTINCT msisdn) FILTER (extra IS NOT NULL) - 1, 0))
    ) / count(extra) AS standard_error,
    sum(extra) AS extra_visits
FROM clustered GROUP BY 1, 2, 3, 4
"""
