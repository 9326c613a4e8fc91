-- Without a broker, the dataset's messages are staged in its place.
SELECT * FROM ingest_all_topics
