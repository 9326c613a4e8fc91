WITH reach AS (
    SELECT artist, count(*) AS sessions FROM session_artists GROUP BY ALL
), scored AS (
    SELECT l.*, shared_sessions / (a.sessions + b.sessions - shared_sessions) AS similarity
    FROM artist_links l
    JOIN reach a ON a.artist = l.artist
    JOIN reach b ON b.artist = l.related_artist
)
SELECT artist,
       row_number() OVER (
           PARTITION BY artist ORDER BY similarity DESC, shared_sessions DESC, related_artist
       )::INTEGER AS position,
       related_artist, shared_sessions, similarity
FROM scored
QUALIFY position <= 10
