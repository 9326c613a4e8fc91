WITH RECURSIVE requests AS (
    SELECT run_no, m.topic, load_date, count(s.topic) AS staged_rows,
           max(timezone('UTC', s.ts)::DATE) AS latest
    FROM (
        VALUES (1, DATE '2024-02-29'), (2, DATE '2024-02-29'), (3, DATE '2024-03-02'),
               (4, DATE '2024-03-01')
    ) days (run_no, load_date)
    JOIN high_water_marks m ON true
    LEFT JOIN staged_events s ON s.topic = m.topic AND s.staged_date = load_date
    GROUP BY ALL
), runs (run_no, topic, load_date, mark_before, loaded, rows_added, table_rows, mark) AS (
    SELECT 0, topic, NULL::DATE, NULL::DATE, false, 0::BIGINT,
           (SELECT count(*) FROM core_events c WHERE c.topic = m.topic), max_date
    FROM high_water_marks m
    UNION ALL
    SELECT r.run_no, r.topic, r.load_date, p.mark, coalesce(p.mark < r.load_date, true) AS loads,
           if(loads, r.staged_rows, 0), p.table_rows + if(loads, r.staged_rows, 0),
           if(loads, greatest(p.mark, r.latest), p.mark)
    FROM runs p
    JOIN requests r ON r.topic = p.topic AND r.run_no = p.run_no + 1
)
SELECT * EXCLUDE (mark) FROM runs WHERE run_no > 0
