SELECT topic, year, month, day, count(*) AS staged_rows
FROM decoded_messages
GROUP BY ALL
