WITH counts AS (
    SELECT t_date, hour(timezone('UTC', event_ts)) AS t_hour, count(*) AS n
    FROM counted_streams
    WHERE t_date IS NOT NULL
    GROUP BY ALL
), hours AS (
    SELECT t_date, t_hour::INTEGER AS t_hour, coalesce(n, 0) AS streams,
           median(coalesce(n, 0)) OVER (PARTITION BY t_hour) AS typical
    FROM (SELECT DISTINCT t_date, unnest(range(24)) AS t_hour FROM counts)
    LEFT JOIN counts USING (t_date, t_hour)
)
SELECT *, median(abs(streams - typical)) OVER (PARTITION BY t_hour) AS spread,
       abs(streams - typical) > 5 * greatest(spread, 1) AS is_anomaly
FROM hours
