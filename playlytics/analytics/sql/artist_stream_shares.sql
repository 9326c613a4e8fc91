WITH paid AS (
    SELECT date_trunc('month', t_date)::DATE AS month_start, artist, username
    FROM counted_streams
    WHERE user_type = 'paid' AND t_date IS NOT NULL AND artist IS NOT NULL AND username IS NOT NULL
), weighted AS (
    SELECT *, count(*) OVER (PARTITION BY month_start) AS month_streams,
           count(*) OVER (PARTITION BY month_start, username) AS user_streams,
           count(DISTINCT username) OVER (PARTITION BY month_start) AS subscribers
    FROM paid
)
SELECT month_start, artist, count(*) AS streams, count(*) / month_streams AS pooled_share,
       sum(1 / user_streams) / subscribers AS user_share
FROM weighted
GROUP BY month_start, artist, month_streams, subscribers
