WITH versions AS (
    SELECT false AS is_after, * FROM stage_listens
    UNION ALL BY NAME SELECT true AS is_after, * FROM stage_listens
    UNION ALL BY NAME SELECT true AS is_after, * FROM ingest_listens
), gaps AS (
    SELECT is_after, try(make_date(year, month, day)) AS event_date,
           try_cast(floor(duration) AS BIGINT) AS length,
           CASE WHEN userId IS NOT NULL AND sessionId IS NOT NULL
                THEN (epoch_us(lead(ts) OVER session) - epoch_us(ts)) // 1000000 END AS gap
    FROM versions
    WINDOW session AS (
        PARTITION BY is_after, userId, sessionId, year, month, day
        ORDER BY ts, itemInSession, artist, song, duration
    )
), listens AS (
    SELECT *, if(length IS NULL, 0, least(length, gap)) AS heard FROM gaps
)
SELECT event_date, count(*) FILTER (is_after) > count(*) FILTER (NOT is_after) AS reloaded,
       count(*) FILTER (NOT is_after) AS rows_before, count(*) FILTER (is_after) AS rows_after,
       sum(if(is_after, 0, heard))::BIGINT AS seconds_before,
       sum(if(is_after, heard, 0))::BIGINT AS seconds_after
FROM listens
WHERE event_date BETWEEN DATE '2024-02-29' AND DATE '2024-03-29'
GROUP BY ALL
