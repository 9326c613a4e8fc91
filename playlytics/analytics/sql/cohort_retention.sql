WITH accounts AS (
    SELECT userId, date_trunc('week', epoch_ms(min(registration)))::DATE AS cohort_week
    FROM stage_listens
    WHERE userId IS NOT NULL AND registration BETWEEN 0 AND 253402300799999
    GROUP BY userId
), cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_week) AS cohort_size FROM accounts
), weeks AS (
    SELECT userId, cohort_week, cohort_size,
           date_trunc('week', timezone('UTC', ts))::DATE AS active_week,
           ((active_week - cohort_week) // 7)::INTEGER AS week_number
    FROM stage_listens
    JOIN cohorts USING (userId)
)
SELECT cohort_week, week_number, cohort_size, count(DISTINCT userId) AS active_users,
       active_users / cohort_size AS retention
FROM weeks
WHERE week_number >= 0
GROUP BY cohort_week, week_number, cohort_size
