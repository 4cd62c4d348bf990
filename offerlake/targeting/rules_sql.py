"""The voucher rules as DuckDB CTEs that evaluate every store against every event."""

HAVERSINE_TERM = """(
    pow(sin((radians(a.latitude) - radians(e.lat)) / 2), 2)
    + cos(radians(e.lat)) * cos(radians(a.latitude))
    * pow(sin((radians(a.longitude) - radians(e.lon)) / 2), 2))"""

# Distance between event `e` and campaign `a`; null if any coordinate is null or not finite.
DISTANCE_KM = f"""
CASE WHEN isfinite(e.lat + e.lon + a.latitude + a.longitude) THEN
    6371 * 2 * atan2(sqrt(abs({HAVERSINE_TERM})), sqrt(greatest(1 - {HAVERSINE_TERM}, 0)))
END"""

POSITION = """
try_cast(trim(latitude) AS DOUBLE) AS lat, try_cast(trim(longitude) AS DOUBLE) AS lon"""

LOCATED_EVENTS = f"""
located AS (
    SELECT *, {POSITION} FROM dpi_events WHERE abs(lat) <= 90 AND abs(lon) <= 180
)"""

ENRICHED_EVENTS = """
enriched AS (
    SELECT e.*, c.age, c.gender
    FROM dpi_events e JOIN crm_data c USING (msisdn)
    WHERE c.age IS NOT NULL
)"""

ELIGIBLE_FROM_ENRICHED = f"""
eligible AS (
    SELECT *, {POSITION} FROM enriched WHERE NOT isinf(lat) AND NOT isinf(lon)
)"""

ELIGIBLE_EVENTS = f"{ENRICHED_EVENTS}, {ELIGIBLE_FROM_ENRICHED}"

SERVICE_CAMPAIGNS = (
    "campaigns AS (SELECT *, store_id AS slot, 100 AS divisor FROM ads_config)"
)

WINNERS_FROM_ELIGIBLE = f"""
matches AS (
    SELECT e.*, a.slot, a.store_id, a.store_name, {DISTANCE_KM} AS km,
        CASE
            WHEN km / a.divisor <= a.target_radius AND NOT isnan(a.target_radius)
                AND e.age BETWEEN a.min_age AND a.max_age THEN 1
            WHEN t.domain IS NOT NULL THEN 3
            WHEN e.new_category IS NOT DISTINCT FROM a.target_category
                AND e.age BETWEEN a.min_age AND a.max_age THEN 2
        END AS type_ad
    FROM eligible e
    JOIN campaigns a ON true
    LEFT JOIN (SELECT DISTINCT store_id, domain FROM store_target_domains WHERE domain <> '') t
        ON t.store_id = a.store_id AND t.domain = e.domain
    WHERE type_ad IS NOT NULL
),
winners AS (
    SELECT * FROM matches QUALIFY slot = min(slot) OVER (PARTITION BY event_id)
)"""

WINNERS_FROM_ENRICHED = (
    f"{ELIGIBLE_FROM_ENRICHED}, {SERVICE_CAMPAIGNS}, {WINNERS_FROM_ELIGIBLE}"
)

WINNERS = f"{ENRICHED_EVENTS}, {WINNERS_FROM_ENRICHED}"

VOUCHER_RECORDS = """
SELECT event_id AS id, nullif(msisdn, '') AS msisdn, nullif(province_name, '') AS province_name,
    nullif(province_id, '') AS province_id, nullif(new_category, '') AS new_category,
    nullif(domain, '') AS domain, store_id, nullif(store_name, '') AS store_name,
    nullif(gender, '') AS gender, age, type_ad, received_at AS created_at
FROM winners"""
