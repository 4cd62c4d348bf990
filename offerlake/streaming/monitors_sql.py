"""DuckDB SQL for the final results of the streaming browsing aggregations."""

from offerlake.plans.traffic_sql import SESSIONS_FROM_TIMED

_ON_TIME = "abs(epoch_us(received_at) - epoch_us(event_time)) <= 7200000000"

STREAM_TRAFFIC_WINDOWS = f"""
SELECT to_timestamp((floor(epoch(event_time) / 900) - back) * 900) AS window_start,
    nullif(new_category, '') AS new_category, count(*) AS events,
    count(DISTINCT nullif(msisdn, '')) AS subscribers
FROM (SELECT *, unnest([0, 1, 2, 3]) AS back FROM dpi_events WHERE {_ON_TIME})
GROUP BY 1, 2
"""

STREAM_BROWSING_SESSIONS = f"""
WITH timed AS (SELECT * FROM dpi_events WHERE msisdn <> '' AND {_ON_TIME}),
{SESSIONS_FROM_TIMED}
SELECT msisdn, session_start, session_end, events FROM sessions
"""
