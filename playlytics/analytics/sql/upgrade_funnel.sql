WITH entries AS (
    SELECT userId, min(ts) AS entry, min(ts) + INTERVAL 168 HOUR AS deadline
    FROM stage_page_views
    WHERE userId IS NOT NULL AND ts IS NOT NULL AND page = 'Plans' AND level = 'free'
    GROUP BY userId
), checkouts AS (
    SELECT *, (
        SELECT min(ts) FROM stage_page_views v
        WHERE v.userId = e.userId AND page = 'Checkout' AND ts > entry AND ts <= deadline
    ) AS checkout
    FROM entries e
), upgrades AS (
    SELECT *, (
        SELECT min(ts) FROM stage_page_views v
        WHERE v.userId = c.userId AND page = 'Upgraded' AND ts > checkout AND ts <= deadline
    ) AS upgrade
    FROM checkouts c
)
SELECT timezone('UTC', entry)::DATE AS t_date, count(*) AS entered, count(checkout) AS checked_out,
       count(upgrade) AS upgraded, count(upgrade) / count(*) AS conversion
FROM upgrades
GROUP BY ALL
