-- The warehouse row of every staged page view, less its random key.
SELECT ts AS event_ts, page, try_cast(floor(duration) AS BIGINT) AS duration, artist, state, city,
       gender AS user_gender, level AS user_type,
       coalesce(firstName || ' ' || lastName, firstName, lastName) AS username,
       try(make_date(year, month, day)) AS staged_date
FROM stage_page_views
