"""DuckDB reference queries for the event ingestion jobs."""

from offerlake.schemas import EVENT_FIELDS
from offerlake.targeting.rules_sql import POSITION

_FIELDS = ", ".join(EVENT_FIELDS)
_JSON_FIELDS = ", ".join(
    f"json_extract_string(body, '$.{f}') AS {f}" for f in EVENT_FIELDS
)
_CSV_FIELDS = ", ".join(
    f"d.cells[len(h.cells) + 1 - list_position(list_reverse(h.cells), '{f}')] AS {f}"
    for f in EVENT_FIELDS
)

PARSED_MESSAGES = f"""
bodies AS (
    SELECT message_id, received_at,
        CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\\s*[{{]') THEN payload END
            AS body
    FROM dpi_messages
),
unpacked AS (SELECT *, {_JSON_FIELDS} FROM bodies)"""

DECODE_EVENTS = f"""
WITH {PARSED_MESSAGES},
parsed AS (SELECT *, {POSITION} FROM unpacked)
SELECT message_id,
    CASE
        WHEN body IS NULL THEN 'bad_json'
        WHEN lat IS NULL OR lon IS NULL OR isinf(lat) OR isinf(lon) THEN 'bad_coordinates'
        WHEN isnan(lat) OR isnan(lon) THEN 'nan_position'
        ELSE 'ok'
    END AS status,
    msisdn,
    CASE WHEN status = 'ok' THEN lat END AS latitude,
    CASE WHEN status = 'ok' THEN lon END AS longitude,
    CASE WHEN NOT json_exists(body, '$.domain') THEN '' ELSE domain END AS domain,
    new_category, province_name, province_id
FROM parsed
"""

SCAN_EVENT_CSV = f"""
WITH lines AS (
    SELECT line_id, file_name, line_id = min(line_id) OVER (PARTITION BY file_name) AS is_header,
        regexp_full_match(',' || line_text, '(,("([^"]|"")*"|[^",][^,]*|))*') AS closed,
        list_transform(
            regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1),
            lambda cell: CASE WHEN cell LIKE '"%' THEN replace(cell[2:-2], '""', '"') ELSE cell END
        ) AS cells
    FROM dpi_csv_lines WHERE line_text <> ''
)
SELECT d.line_id, file_name, {_CSV_FIELDS}
FROM lines d JOIN lines h USING (file_name)
WHERE h.is_header AND h.closed AND NOT d.is_header AND d.closed
"""

HEAD_EVENTS = f"""
SELECT row_number() OVER (ORDER BY event_id)::INT AS position, event_id, {_FIELDS}
FROM dpi_events QUALIFY position <= 5
"""

BUILD_SILVER_EVENTS = f"""
WITH kept AS (
    SELECT *, {POSITION}, abs(lat) <= 90 AND abs(lon) <= 180 AS usable
    FROM dpi_events WHERE msisdn <> '' AND event_time IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY event_time, {_FIELDS} ORDER BY received_at, event_id) = 1
)
SELECT event_id, timezone('UTC', event_time)::DATE AS event_date, event_time, msisdn,
    CASE WHEN usable THEN lat END AS latitude, CASE WHEN usable THEN lon END AS longitude,
    nullif(kept.domain, '') AS domain, nullif(new_category, '') AS new_category,
    nullif(province_name, '') AS province_name, nullif(province_id, '') AS province_id,
    age, nullif(gender, '') AS gender, nullif(category, '') AS catalog_category
FROM kept
LEFT JOIN crm_data USING (msisdn)
LEFT JOIN domain_data d ON d.domain = kept.domain AND d.domain <> ''
"""
