SELECT topic, staged_date, count(*) AS staged_rows, max_date AS high_water_mark,
       staged_date IS NOT NULL AND coalesce(max_date < staged_date, true) AS should_load
FROM staged_events
JOIN high_water_marks USING (topic)
GROUP BY ALL
