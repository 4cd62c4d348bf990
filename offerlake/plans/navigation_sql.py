"""DuckDB reference queries for the domain transition reports."""

_TRANSITIONS = """
steps AS (
    SELECT domain AS target, lag(domain) OVER w AS source,
        epoch_us(event_time) - lag(epoch_us(event_time)) OVER w AS gap
    FROM dpi_events WHERE msisdn <> '' AND domain <> '' AND event_time IS NOT NULL
    WINDOW w AS (PARTITION BY msisdn ORDER BY event_time, event_id)
),
moves AS (SELECT source, target FROM steps WHERE gap <= 1800000000 AND source <> target),
links AS (SELECT source, target, true AS forward FROM moves
    UNION ALL SELECT target, source, false FROM moves),
nodes AS (
    SELECT target AS domain, count(*) FILTER (forward) AS moves_in,
        count(*) FILTER (NOT forward) AS moves_out, count(*) OVER () AS n
    FROM links GROUP BY target
)"""

DOMAIN_PAGERANK = f"""
WITH RECURSIVE {_TRANSITIONS},
scores(step, domain, score) AS (
    SELECT 0, domain, 1 / n FROM nodes
    UNION ALL
    SELECT step + 1, domain, 0.15 / n + 0.85 * (
        coalesce(received, 0) + sum(CASE WHEN moves_out = 0 THEN score ELSE 0 END) OVER () / n)
    FROM scores JOIN nodes USING (domain)
    LEFT JOIN (
        SELECT target AS domain, sum(score / moves_out) AS received
        FROM scores JOIN nodes USING (domain) JOIN moves ON source = domain GROUP BY target
    ) USING (domain)
    WHERE step < 10
)
SELECT domain, score, moves_in, moves_out FROM scores JOIN nodes USING (domain) WHERE step = 10
"""

SPREAD_DOMAIN_CATEGORIES = f"""
WITH RECURSIVE {_TRANSITIONS},
labels(domain, category, round_no) USING KEY (domain) AS (
    SELECT domain, category, 0 FROM domain_data WHERE category <> ''
    UNION ALL
    SELECT target, category, round_no + 1
    FROM labels JOIN links ON source = domain
    WHERE target NOT IN (SELECT domain FROM recurring.labels)
    GROUP BY target, category, round_no
    QUALIFY row_number() OVER (PARTITION BY target ORDER BY count(*) DESC, category) = 1
)
SELECT domain, category, round_no FROM nodes LEFT JOIN labels USING (domain)
"""
