WITH logins AS (
    SELECT DISTINCT *, timezone('UTC', ts)::DATE AS t_date FROM stage_auth WHERE ts IS NOT NULL
), marked AS (
    SELECT *, bool_or(success) OVER (PARTITION BY t_date, state, userId) AS got_in FROM logins
)
SELECT t_date, 'US-' || state AS state_code, count(*) AS attempts,
       count(*) FILTER (success) AS successes, count(*) FILTER (NOT success) AS failures,
       successes / nullif(successes + failures, 0) AS success_rate,
       count(DISTINCT userId) FILTER (NOT got_in) AS locked_out_users
FROM marked
GROUP BY t_date, state
