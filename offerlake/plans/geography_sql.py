"""DuckDB reference queries for the geospatial reports."""

from offerlake.targeting.rules_sql import DISTANCE_KM, LOCATED_EVENTS

_VALID_STORE_COORDINATES = "abs(a.latitude) <= 90 AND abs(a.longitude) <= 180"

NEAREST_STORE = f"""
WITH {LOCATED_EVENTS},
best AS (
    SELECT event_id, min({{'km': {DISTANCE_KM}, 'id': store_id}}) AS store
    FROM located e JOIN ads_config a ON {_VALID_STORE_COORDINATES} GROUP BY event_id
)
SELECT event_id, store.id AS store_id, store.km AS distance_km FROM best
"""

STORE_RADIUS_REACH = f"""
WITH {LOCATED_EVENTS},
near AS (
    SELECT store_id, msisdn, {DISTANCE_KM} AS km
    FROM located e JOIN crm_data USING (msisdn)
    JOIN ads_config a ON age BETWEEN min_age AND max_age AND {_VALID_STORE_COORDINATES}
    WHERE km <= 5
)
SELECT w.store_id, radius_km, count(msisdn) AS events, count(DISTINCT msisdn) AS subscribers
FROM (SELECT store_id, unnest([1, 2, 3, 4, 5]) AS radius_km FROM ads_config) w
LEFT JOIN near ON near.store_id = w.store_id AND km <= radius_km
GROUP BY ALL
"""

VOUCHER_VISITS = f"""
{LOCATED_EVENTS},
voucher_visits AS (
    SELECT l.id, l.msisdn, l.store_id, type_ad, created_at,
        min((epoch_us(event_time) - epoch_us(created_at)) / 60e6) FILTER ({DISTANCE_KM} <= 0.5)
            AS minutes
    FROM log_voucher l
    JOIN ads_config a ON a.store_id = l.store_id
    LEFT JOIN located e ON e.msisdn = nullif(l.msisdn, '')
        AND epoch_us(event_time) - epoch_us(created_at) BETWEEN 1 AND 86400000000
    GROUP BY ALL
)"""

VOUCHER_STORE_VISITS = f"""
WITH {VOUCHER_VISITS}
SELECT store_id, type_ad, count(*) AS vouchers, count(minutes) AS visited,
    avg(minutes) AS mean_minutes
FROM voucher_visits GROUP BY ALL
"""

TRAFFIC_HOTSPOTS = f"""
WITH RECURSIVE {LOCATED_EVENTS},
cells AS (
    SELECT floor(lat * 128)::INT AS cell_y, floor(lon * 128)::INT AS cell_x, count(*) AS events
    FROM located GROUP BY ALL
),
busy AS (
    SELECT *, row_number() OVER (ORDER BY cell_y, cell_x) AS n FROM cells
    WHERE events > (SELECT avg(events) FROM cells)
),
links AS (
    SELECT a.n AS a, b.n AS b FROM busy a JOIN busy b
        ON b.cell_y BETWEEN a.cell_y - 1 AND a.cell_y + 1 AND abs(a.cell_x - b.cell_x) <= 1
),
reached(origin, n) AS (
    SELECT a, a FROM links GROUP BY a HAVING min(b) = a
    UNION
    SELECT origin, b FROM reached JOIN links ON a = n
),
origins AS (SELECT n, min(origin) AS origin FROM reached GROUP BY n)
SELECT c.cell_y, c.cell_x, c.events, o.cell_y AS hotspot_y, o.cell_x AS hotspot_x,
    count(*) OVER (PARTITION BY origin) AS hotspot_cells,
    sum(c.events) OVER (PARTITION BY origin)::BIGINT AS hotspot_events
FROM busy c JOIN origins ON origins.n = c.n JOIN busy o ON o.n = origin
"""
