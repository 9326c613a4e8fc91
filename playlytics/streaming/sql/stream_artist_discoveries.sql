SELECT userId, artist, min(ts) AS first_ts, count(*) AS listens,
       NOT EXISTS (SELECT 1 FROM stage_listens h WHERE h.userId = l.userId) AS new_account
FROM ingest_listens l
WHERE userId IS NOT NULL AND artist IS NOT NULL AND ts IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM stage_listens h WHERE h.userId = l.userId AND h.artist = l.artist)
GROUP BY userId, artist
