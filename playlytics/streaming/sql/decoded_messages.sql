-- Every message of every topic with every known field; a mistyped field is null.
WITH messages AS (
    SELECT 'listen_events' AS topic, * FROM topic_listens
    UNION ALL SELECT 'page_view_events', * FROM topic_page_views
    UNION ALL SELECT 'auth_events', * FROM topic_auth
), texts AS (
    SELECT *, try(decode(value)) AS body FROM messages
), objects AS (
    SELECT *, if(json_valid(body) AND regexp_matches(body, '^\s*\{'), body, NULL)::JSON AS j
    FROM texts
), fields AS (
    SELECT topic, msg_offset, broker_ts, value, j,
           j ->> 'artist' AS artist, j ->> 'song' AS song, j ->> 'auth' AS auth,
           j ->> 'level' AS level, j ->> 'city' AS city, j ->> 'zip' AS zip,
           j ->> 'state' AS state, j ->> 'userAgent' AS userAgent, j ->> 'page' AS page,
           j ->> 'method' AS method, j ->> 'lastName' AS lastName,
           j ->> 'firstName' AS firstName, j ->> 'gender' AS gender,
           try_cast((j -> 'duration')::VARCHAR AS DOUBLE) AS duration,
           try_cast((j -> 'lon')::VARCHAR AS DOUBLE) AS lon,
           try_cast((j -> 'lat')::VARCHAR AS DOUBLE) AS lat,
           try_cast(regexp_extract(j -> 'ts', '^-?\d+$') AS BIGINT) AS millis,
           try_cast(regexp_extract(j -> 'userId', '^-?\d+$') AS BIGINT) AS userId,
           try_cast(regexp_extract(j -> 'registration', '^-?\d+$') AS BIGINT) AS registration,
           try_cast(regexp_extract(j -> 'itemInSession', '^-?\d+$') AS INTEGER) AS itemInSession,
           try_cast(regexp_extract(j -> 'status', '^-?\d+$') AS INTEGER) AS status,
           coalesce(
               try_cast(regexp_extract(j -> 'sessionId', '^-?\d+$') AS BIGINT),
               CASE WHEN topic = 'listen_events'
                    THEN try_cast(regexp_extract(j -> 'sessionid', '^-?\d+$') AS BIGINT) END
           ) AS sessionId,
           try_cast(regexp_extract(j -> 'success', '^(true|false)$') AS BOOLEAN) AS success
    FROM objects
), timed AS (
    SELECT *, epoch_ms(CASE WHEN millis BETWEEN 0 AND 253402300799999 THEN millis END) AS utc
    FROM fields
)
SELECT *, timezone('UTC', utc) AS ts, utc::DATE AS t_date,
       year(utc)::INTEGER AS year, month(utc)::INTEGER AS month, day(utc)::INTEGER AS day
FROM timed
