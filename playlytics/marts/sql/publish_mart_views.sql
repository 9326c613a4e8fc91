SELECT view_name, t_date, count(*) AS view_rows, sum(counted)::BIGINT AS total
FROM (
    SELECT 'v_users' AS view_name, t_date, amount AS counted FROM mart_users
    UNION ALL SELECT 'v_top_songs', t_date, streams FROM mart_top_songs
    UNION ALL SELECT 'v_top_artists', t_date, streams FROM mart_top_artists
    UNION ALL SELECT 'v_state_activeness', t_date, streams FROM mart_state_activeness
    UNION ALL SELECT 'v_streams_permutation', t_date, streams FROM mart_streams_by_hour
)
GROUP BY ALL
