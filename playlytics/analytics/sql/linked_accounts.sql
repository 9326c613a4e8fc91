WITH RECURSIVE uses AS (
    SELECT DISTINCT userId, sessionId FROM staged_events WHERE userId IS NOT NULL
), links AS (
    SELECT DISTINCT a.userId AS one, b.userId AS other FROM uses a JOIN uses b USING (sessionId)
), reached (userId, peer) AS (
    SELECT userId, userId FROM uses
    UNION
    SELECT userId, other FROM reached JOIN links ON one = peer
)
SELECT userId, min(peer) AS group_id, count(*) AS group_size
FROM reached
GROUP BY ALL
