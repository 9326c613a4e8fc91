SELECT t_date, gender, level AS type,
       count(DISTINCT coalesce(firstName || ' ' || lastName, firstName, lastName)) AS amount
FROM decoded_messages
WHERE topic = 'listen_events' AND ts IS NOT NULL
GROUP BY ALL
