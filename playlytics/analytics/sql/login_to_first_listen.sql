WITH logins AS (
    SELECT DISTINCT userId, ts AS login_ts
    FROM stage_auth
    WHERE success AND userId IS NOT NULL AND ts IS NOT NULL
)
SELECT a.userId, login_ts, l.ts AS listen_ts, artist, song,
       (epoch_us(l.ts) - epoch_us(login_ts)) // 1000 AS wait_ms
FROM logins a
LEFT JOIN stage_listens l
       ON l.userId = a.userId AND l.ts BETWEEN login_ts AND login_ts + INTERVAL 30 MINUTE
QUALIFY row_number() OVER (PARTITION BY a.userId, login_ts ORDER BY l.ts, artist, song) = 1
