WITH entries AS (
    SELECT file_name,
        lower(unnest(string_split(regexp_replace(file_text, '[\r\n]', '', 'g'), ','))) AS word
    FROM stopword_files
)
SELECT word, count(DISTINCT file_name) AS files FROM entries WHERE word <> '' GROUP BY word
