-- Every pair that the search for similar listeners may return.
WITH songs AS (
    SELECT DISTINCT userId, artist, song
    FROM stage_listens
    WHERE userId IS NOT NULL AND artist IS NOT NULL AND song IS NOT NULL
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY userId) AS size FROM songs QUALIFY size >= 5
)
SELECT a.userId AS user_a, b.userId AS user_b, count(*) AS shared_songs,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM sized a
JOIN sized b USING (artist, song)
WHERE a.userId < b.userId
GROUP BY a.userId, b.userId, a.size, b.size
HAVING similarity >= 0.5
