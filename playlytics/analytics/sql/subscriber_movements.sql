WITH periods AS (
    SELECT *, timezone('UTC', valid_from)::DATE AS t_date,
           timezone('UTC', valid_to)::DATE AS end_date
    FROM user_level_history
)
SELECT t_date, count(*) FILTER (level = 'paid' AND version = 1) AS first_seen_paid,
       count(*) FILTER (level = 'paid' AND version > 1) AS upgrades,
       count(*) FILTER (level = 'free' AND version > 1) AS downgrades,
       (
           SELECT count(*) FROM periods p
           WHERE p.level = 'paid' AND p.t_date <= d.t_date
             AND coalesce(p.end_date > d.t_date, true)
       ) AS subscribers
FROM periods d
GROUP BY t_date
HAVING first_seen_paid + upgrades + downgrades > 0
