-- The qualified plays that have a key, with their UTC day.
SELECT *, timezone('UTC', event_ts)::DATE AS t_date FROM qualified_plays WHERE sk IS NOT NULL
