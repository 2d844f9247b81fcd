WITH marked AS (
    SELECT *, sent_at > lag(sent_at) OVER (PARTITION BY station_id ORDER BY sent_at)
                        + INTERVAL 48 HOURS AS opens
    FROM (${distinct_messages})
    WHERE station_id IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY station_id ORDER BY sent_at) AS spell
    FROM marked
)
SELECT station_id, min(sent_at) AS first_sent, max(sent_at) AS last_sent, count(*) AS messages
FROM numbered
GROUP BY station_id, spell
