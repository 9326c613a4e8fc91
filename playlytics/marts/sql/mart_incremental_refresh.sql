SELECT t_date, artist, count(*) AS streams, count(DISTINCT username) AS listeners,
       t_date IN (
           SELECT timezone('UTC', event_ts)::DATE
           FROM core_listens
           WHERE event_ts >= TIMESTAMPTZ '2024-02-21 12:00:00+00'
       ) AS refreshed
FROM counted_streams
WHERE t_date IS NOT NULL
GROUP BY t_date, artist
