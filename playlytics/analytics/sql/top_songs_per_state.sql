WITH counts AS (
    SELECT state, artist, song, count(*) AS streams
    FROM counted_streams
    WHERE state IS NOT NULL AND artist IS NOT NULL AND song IS NOT NULL
    GROUP BY ALL
)
SELECT 'US-' || state AS state_code,
       row_number() OVER (PARTITION BY state ORDER BY streams DESC, artist, song)::INTEGER
           AS position,
       artist, song, streams,
       (streams / sum(streams) OVER (PARTITION BY state))
           / (sum(streams) OVER (PARTITION BY artist, song) / sum(streams) OVER ()) AS lift
FROM counts
QUALIFY position <= 5
