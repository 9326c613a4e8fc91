WITH spellings AS (
    SELECT artist, count(*) AS listens,
           trim(regexp_replace(lower(nfc_normalize(artist)), '[ \t\r\n]+', ' ', 'g'), ' ') AS form
    FROM core_listens
    GROUP BY artist
)
SELECT artist, first_value(artist) OVER (variants ORDER BY listens DESC, artist) AS canonical,
       listens, (sum(listens) OVER variants)::BIGINT AS group_listens
FROM spellings
WHERE form <> ''
WINDOW variants AS (PARTITION BY form)
QUALIFY count(*) OVER variants > 1
