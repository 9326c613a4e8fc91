WITH total AS (
    SELECT count(DISTINCT sessionId) AS baskets, greatest(3, baskets / 500) AS needed
    FROM session_artists
), ones AS (
    SELECT sessionId, artist
    FROM session_artists
    QUALIFY count(*) OVER (PARTITION BY artist) >= (SELECT needed FROM total)
), twos AS (
    SELECT sessionId, [a.artist, b.artist] AS grown
    FROM ones a JOIN ones b USING (sessionId)
    WHERE b.artist > a.artist
    QUALIFY count(*) OVER (PARTITION BY a.artist, b.artist) >= (SELECT needed FROM total)
), threes AS (
    SELECT sessionId, list_append(s.grown, artist) AS grown
    FROM twos s JOIN ones USING (sessionId)
    WHERE artist > s.grown[-1]
    QUALIFY count(*) OVER (PARTITION BY s.grown, artist) >= (SELECT needed FROM total)
), fours AS (
    SELECT sessionId, list_append(s.grown, artist) AS grown
    FROM threes s JOIN ones USING (sessionId)
    WHERE artist > s.grown[-1]
    QUALIFY count(*) OVER (PARTITION BY s.grown, artist) >= (SELECT needed FROM total)
)
SELECT grown AS artists, len(grown)::INTEGER AS set_size, count(*) AS sessions,
       count(*) / (SELECT baskets FROM total) AS support
FROM (SELECT * FROM twos UNION ALL SELECT * FROM threes UNION ALL SELECT * FROM fours)
GROUP BY grown
