WITH failed AS (
    SELECT userId, ts, sessionId,
           ts > lag(ts) OVER (PARTITION BY userId ORDER BY ts) + INTERVAL 5 MINUTE AS after_pause
    FROM stage_auth
    WHERE NOT success AND userId IS NOT NULL AND ts IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY userId ORDER BY ts) AS run
    FROM failed
), runs AS (
    SELECT userId, min(ts) AS first_ts, max(ts) AS last_ts, count(DISTINCT ts) AS failures,
           count(DISTINCT sessionId) AS sessions
    FROM numbered
    GROUP BY userId, run
)
SELECT *, EXISTS (
    SELECT 1 FROM stage_auth a
    WHERE a.success AND a.userId = r.userId
      AND a.ts BETWEEN first_ts AND last_ts + INTERVAL 5 MINUTE
) AS got_in
FROM runs r
WHERE failures >= 5
