WITH sightings AS (
    SELECT DISTINCT userId, ts, radians(lat) AS y, radians(lon) AS x
    FROM stage_page_views
    WHERE userId IS NOT NULL AND ts IS NOT NULL
      AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
), moves AS (
    SELECT *, lag(ts) OVER account AS ts0, lag(y) OVER account AS y0, lag(x) OVER account AS x0
    FROM sightings
    WINDOW account AS (PARTITION BY userId ORDER BY ts, y, x)
), quick AS (
    SELECT userId, ts,
           sin((y - y0) / 2) ^ 2 + cos(y) * cos(y0) * sin((x - x0) / 2) ^ 2 AS haversine,
           2 * 6371 * asin(sqrt(least(haversine, 1))) AS km
    FROM moves
    WHERE ts <= ts0 + INTERVAL 30 MINUTE
)
SELECT userId, timezone('UTC', ts)::DATE AS t_date, count(*) AS jumps, min(ts) AS first_jump_ts,
       max(km) AS max_km
FROM quick
WHERE km > 500
GROUP BY ALL
