SELECT topic, msg_offset, broker_ts,
       CASE WHEN coalesce(octet_length(value), 0) = 0 THEN 'empty'
            WHEN j IS NULL THEN 'malformed'
            WHEN coalesce(json_type(j, '$.ts'), 'NULL') = 'NULL' THEN 'missing_ts'
            ELSE 'bad_ts' END AS reason,
       octet_length(value) AS value_bytes
FROM decoded_messages
WHERE ts IS NULL
