SELECT timezone('UTC', event_ts)::DATE AS t_date, 'US-' || state AS state_code, count(sk) AS streams
FROM qualified_plays
GROUP BY ALL
