WITH named AS (
    SELECT coalesce(firstName || ' ' || lastName, firstName, lastName) AS username, userId,
           timezone('UTC', ts)::DATE AS t_date
    FROM stage_listens
    WHERE userId IS NOT NULL AND username IS NOT NULL
), marked AS (
    SELECT *, count(DISTINCT userId) OVER (PARTITION BY username, t_date) > 1 AS shared FROM named
)
SELECT username, count(DISTINCT userId) AS accounts, min(userId) AS first_user_id,
       count(*) AS listens, count(DISTINCT t_date) FILTER (shared) AS shared_days
FROM marked
GROUP BY ALL
HAVING accounts > 1
