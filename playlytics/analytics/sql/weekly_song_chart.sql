WITH counts AS (
    SELECT date_trunc('week', t_date)::DATE AS week_start, artist, song, count(*) AS streams
    FROM counted_streams
    WHERE t_date IS NOT NULL AND artist IS NOT NULL AND song IS NOT NULL
    GROUP BY ALL
), chart AS (
    SELECT week_start,
           row_number() OVER (PARTITION BY week_start ORDER BY streams DESC, artist, song)::INTEGER
               AS position,
           artist, song, streams
    FROM counts
    QUALIFY position <= 40
)
SELECT c.*, max(e.position) FILTER (e.week_start = c.week_start - 7) AS previous_position,
       count(*) AS weeks_on_chart
FROM chart c
JOIN chart e ON e.artist = c.artist AND e.song = c.song AND e.week_start <= c.week_start
GROUP BY ALL
