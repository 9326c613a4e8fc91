WITH active AS (
    SELECT DISTINCT username, t_date
    FROM counted_streams
    WHERE username IS NOT NULL AND t_date IS NOT NULL
), starts AS (
    SELECT username, t_date AS first_day
    FROM active
    QUALIFY lag(t_date) OVER (PARTITION BY username ORDER BY t_date) IS DISTINCT FROM t_date - 1
), runs AS (
    SELECT a.username, first_day, count(*) AS days, max(t_date) AS last_day
    FROM active a
    ASOF JOIN starts s ON s.username = a.username AND a.t_date >= s.first_day
    GROUP BY ALL
)
SELECT username, sum(days)::BIGINT AS active_days, count(*) AS streaks, max(days) AS longest_streak,
       first(first_day ORDER BY days DESC, first_day) AS longest_start, max(last_day) AS last_active
FROM runs
GROUP BY ALL
