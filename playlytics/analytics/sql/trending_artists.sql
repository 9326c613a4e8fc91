WITH counts AS (
    SELECT t_date, artist, count(*) AS streams
    FROM counted_streams
    WHERE t_date IS NOT NULL AND artist IS NOT NULL
    GROUP BY ALL
), trends AS (
    SELECT c.*, coalesce(sum(p.streams), 0)::BIGINT AS prior_streams,
           7 * c.streams / (prior_streams + 7) AS lift
    FROM counts c
    LEFT JOIN counts p ON p.artist = c.artist AND c.t_date - p.t_date BETWEEN 1 AND 7
    WHERE c.t_date >= (SELECT min(t_date) + 7 FROM counts)
    GROUP BY c.t_date, c.artist, c.streams
)
SELECT t_date,
       row_number() OVER (PARTITION BY t_date ORDER BY lift DESC, streams DESC, artist)::INTEGER
           AS position,
       artist, streams, prior_streams, lift
FROM trends
QUALIFY position <= 10
