WITH counts AS (
    SELECT t_date, artist, count(*) AS streams
    FROM counted_streams
    WHERE t_date IS NOT NULL
    GROUP BY ALL
)
SELECT t_date, row_number() OVER (day ORDER BY streams DESC, artist)::INTEGER AS position, artist,
       streams, streams / sum(streams) OVER day AS share
FROM counts
WINDOW day AS (PARTITION BY t_date)
QUALIFY position <= 10
