-- The warehouse row of every staged login attempt, less its random key.
SELECT NULL::VARCHAR AS artist, state, city, ts AS registration_ts,
       try(make_date(year, month, day)) AS staged_date
FROM stage_auth
