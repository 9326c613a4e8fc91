SELECT a.msg_offset AS login_offset, l.msg_offset AS listen_offset, userId, sessionId,
       a.ts AS login_ts, l.ts AS listen_ts, l.artist, l.song
FROM decoded_messages a
JOIN decoded_messages l USING (userId, sessionId)
WHERE a.topic = 'auth_events' AND a.success AND l.topic = 'listen_events'
  AND l.ts BETWEEN a.ts AND a.ts + INTERVAL 10 MINUTE
